"""Momentum, spike detection and forecasts over (`entity_id`, `published_date`, `mentions`).

The input, from `watchlist.count_daily_mentions`, has one row per entity and day with mentions, so
every window partition is bounded by the number of days. Missing days count as 0.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.dates import DAYS_PER_WEEK, week_start
from newsframe.scale.scratch import materialize

# Lookback period for an entity's baseline.
BASELINE_DAYS = 28

# Half-life of the exponential decay that weights past weeks in a forecast.
HALF_LIFE_WEEKS = 4

# Seasonality estimated from about a dozen weeks is noisy, so forecasts shrink it by this factor.
SEASONALITY_WEIGHT = 0.7


def weekly_entity_momentum(daily: DataFrame) -> DataFrame:
    """Compute each entity's week-over-week change in mentions, where either week has any."""
    weekly = daily.groupBy("entity_id", week_start("published_date").alias("week")).agg(
        F.sum("mentions").alias("count")
    )
    current_and_next_week = F.stack(
        F.lit(2),
        *(F.col("week"), F.col("count"), F.lit(0).cast("long")),
        *(F.date_add("week", DAYS_PER_WEEK), F.lit(0).cast("long"), F.col("count")),
    )
    change = F.col("mentions") - F.col("previous")
    return (
        weekly.select(
            "entity_id",
            current_and_next_week.alias("week_start", "mentions", "previous"),
        )
        .groupBy("entity_id", "week_start")
        .agg(F.sum("mentions").alias("mentions"), F.sum("previous").alias("previous"))
        .withColumn("direction", F.signum(change).cast("int"))
        .withColumn("growth", F.try_divide(change, "previous"))
    )


def entity_mention_spikes(
    daily: DataFrame,
    days: int = BASELINE_DAYS,
    min_mentions: int = 3,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return days whose mentions reach `min_z_score` relative to the preceding `days` days."""
    baseline_window = (
        Window.partitionBy("entity_id")
        .orderBy(F.unix_date("published_date"))
        .rangeBetween(-days, -1)
    )
    # Integer arithmetic keeps the variance exact, so a constant history has a deviation of exactly 0.
    count = F.col("mentions").cast("decimal(14, 0)")
    total = F.sum(count).over(baseline_window)
    sum_squares = F.sum(count * count).over(baseline_window)
    return (
        daily.withColumns(
            {
                "baseline": total.cast("double") / days,
                "deviation": F.sqrt(sum_squares * days - total * total) / days,
            }
        )
        .withColumn(
            "z", F.try_divide(F.col("mentions") - F.col("baseline"), "deviation")
        )
        .filter((F.col("mentions") >= min_mentions) & (F.round("z", 9) >= min_z_score))
    )


def forecast_entity_mentions(
    daily: DataFrame, watchlist: DataFrame, start: date, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast each entity's mentions for `days` days from `start`, using only earlier data.

    Most entities are too sparse to estimate their own seasonality, so `forecast` is the product of
    the entity's share of all mentions, the recent daily total, and a weekday factor pooled across
    all entities. The share and factor use the full history, weighted by recency. `baseline` is the
    entity's unweighted four-week mean, and `actual` is the count observed so far.
    """
    day = F.col("published_date")
    offset = F.datediff("published_date", F.lit(start))
    daily = materialize(daily.filter(offset < days))
    weight = F.pow(0.5, F.floor((-1 - offset) / DAYS_PER_WEEK) / HALF_LIFE_WEEKS)
    history = daily.filter(offset < 0).withColumn("weight", weight)
    recent_mentions = F.when(offset >= -BASELINE_DAYS, F.col("mentions"))
    aggregates = [
        F.sum(F.col("weight") * F.col("mentions")).alias("weighted"),
        (F.sum(recent_mentions) / BASELINE_DAYS).alias("baseline"),
    ]
    weighted_total, daily_total = history.agg(*aggregates).fillna(0).first()
    level = F.try_divide("weighted", F.lit(weighted_total)) * daily_total
    levels = history.groupBy("entity_id").agg(*aggregates).withColumn("level", level)
    actuals = daily.filter(offset >= 0).select(
        "entity_id", day.alias("forecast_date"), F.col("mentions").alias("actual")
    )
    weekday_factor = F.lit(_weekday_factors(history))[F.weekday("forecast_date")]
    forecast_dates = F.lit(
        [start + timedelta(days_ahead) for days_ahead in range(days)]
    )
    return (
        watchlist.join(levels, "entity_id", "left")
        .withColumn("forecast_date", F.explode(forecast_dates))
        .join(actuals, ["entity_id", "forecast_date"], "left")
        .fillna(0, ["actual", "baseline", "level"])
        .withColumn("forecast", F.col("level") * weekday_factor)
        .select("entity_id", "forecast_date", "actual", "baseline", "forecast")
    )


def _weekday_factors(daily: DataFrame) -> list[float]:
    """Return each weekday's volume relative to the mean, Monday first. Medians resist outliers."""
    medians = dict(
        daily.groupBy("published_date", "weight")
        .agg(F.sum("mentions").alias("total"))
        .groupBy(F.weekday("published_date"))
        .agg(F.percentile("total", 0.5, F.floor(F.col("weight") * 2**30) + 1))
        .collect()
    )
    if not medians:
        return [1.0] * DAYS_PER_WEEK
    mean = sum(medians.values()) / DAYS_PER_WEEK
    return [
        1 + SEASONALITY_WEIGHT * (medians.get(day, 0.0) / mean - 1)
        for day in range(DAYS_PER_WEEK)
    ]
