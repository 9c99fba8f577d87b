"""Mention flags, daily counts, totals and trend lookups for the tracked entities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.dates import to_utc_date
from newsframe.functions.entities import (
    mention_column_name,
    mention_column_name_expr,
    mention_column_names,
    explode_entities,
)
from newsframe.functions.text import count_matching_phrases, quoted
from newsframe.functions.wording import format_trend_summary
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize

# Lookback period for requests that do not specify one.
DEFAULT_LOOKBACK_DAYS = 7

# An entity with more mentions than this in the period counts as rising.
RISING_THRESHOLD = 2


def flag_entity_mentions(
    articles: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Add a 0/1 column per entity that flags titles containing its name (case-insensitive)."""
    flags = [count_matching_phrases("title", [entity]) for entity in entities]
    return articles.withColumns(dict(zip(mention_column_names(entities), flags)))


def trend_aggregates(entities: Sequence[str] = TRACKED_ENTITIES) -> list[Column]:
    """Return aggregate expressions that sum the count columns of the daily trends."""
    count_columns = ["total_articles", *mention_column_names(entities)]
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in map(quoted, count_columns)
    ]


def daily_entity_trends(
    articles: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Count total articles and articles mentioning each entity per `published_date`, even null."""
    return _aggregate_mentions_by("published_date", articles, entities)


def add_daily_metrics(
    trends: DataFrame, articles: DataFrame, **metrics: Column
) -> DataFrame:
    """Join daily aggregates of `articles` onto the trends, using 0 for days with no articles."""
    daily_metrics = articles.groupBy(F.col("published_date").alias("day")).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    same_day = F.col("published_date").eqNullSafe(F.col("day"))
    return (
        trends.join(daily_metrics, same_day, "left")
        .drop("day")
        .fillna(0, list(metrics))
    )


def entity_totals(
    trends: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Return one row per entity with its `total` mentions across all days of the daily trends."""
    totals = trends.agg(*trend_aggregates(entities))
    return totals.select(explode_entities(entities, total=_mention_count_column)).drop(
        "priority"
    )


def rank_entities(
    trends: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Rank entities by total mentions, breaking ties by list order, with a title-cased `label`."""
    totals = trends.agg(*trend_aggregates(entities))
    return totals.select(
        F.posexplode(_rank_entities(entities)).alias("place", "row")
    ).select(
        "row.entity",
        F.initcap("row.entity").alias("label"),
        "row.total",
        (F.col("place") + 1).alias("rank"),
    )


def analytics_summary(
    trends: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Return one row with the article and day counts and the top entity's column name and total."""
    totals = trends.agg(
        F.count("*").alias("days_analyzed"), *trend_aggregates(entities)
    )
    return totals.withColumn("top", _rank_entities(entities)[0]).select(
        "total_articles",
        "days_analyzed",
        mention_column_name_expr("top.entity").alias("top_entity"),
        F.col("top.total").alias("top_total"),
    )


def source_entity_share(
    articles: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Compute mention shares per source and entity.

    `focus` is the share of the source's articles that mention the entity, and `voice` is the
    source's share of all mentions of the entity. Sources with equal mentions get the same `rank`.
    Articles are pre-aggregated, so each window partition has one row per source at any volume.
    """
    entity_window = Window.partitionBy("entity")
    counts = _aggregate_mentions_by("source", articles, entities).select(
        "source",
        F.col("total_articles").alias("articles"),
        explode_entities(entities, mentions=_mention_count_column),
    )
    return counts.select(
        "source",
        "entity",
        "articles",
        "mentions",
        (F.col("mentions") / F.col("articles")).alias("focus"),
        F.try_divide("mentions", F.sum("mentions").over(entity_window)).alias("voice"),
        F.rank().over(entity_window.orderBy(F.desc("mentions"))).alias("rank"),
    )


def entity_trend(
    requests: DataFrame,
    trends: DataFrame,
    entities: Sequence[str] = TRACKED_ENTITIES,
    rising_threshold: int = RISING_THRESHOLD,
) -> DataFrame:
    """Add trend metrics to requests with columns (`request_id`, `entity`, `days`, `requested_at`).

    `total` sums the entity's mentions starting `days` before the request's UTC date, with no upper
    bound, and `days_covered` counts the trend rows in that period. `direction` is 1 if the total
    exceeds `rising_threshold` and -1 otherwise. An entity that is not `tracked` gets 0 for all
    three. The requested name is only compared as a value, never interpolated into SQL.
    """
    entity_key = mention_column_name_expr("entity")
    lookups = requests.withColumn(
        "days", F.coalesce("days", F.lit(DEFAULT_LOOKBACK_DAYS))
    ).withColumns(
        {
            "counter": F.when(
                entity_key.isin(mention_column_names(entities)), entity_key
            ),
            "day": F.unix_date(to_utc_date("requested_at")).cast("long")
            - F.col("days"),
        }
    )
    is_tracked = F.col("counter").isNotNull()
    start_days = lookups.filter(is_tracked).select("counter", "day")
    totals = materialize(_mention_totals_since(start_days, trends, entities))
    total = F.coalesce("total", F.lit(0))
    direction = F.when(~is_tracked, 0).when(total > rising_threshold, 1).otherwise(-1)
    return (
        skew_join(lookups, totals, ["counter", "day"], spread_by="request_id")
        .withColumns({"tracked": is_tracked, "total": total, "direction": direction})
        .fillna({"days_covered": 0})
        .select(*requests.columns, "tracked", "total", "days_covered", "direction")
    )


def trend_context(
    requests: DataFrame, trends: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Return `entity_trend` with a `summary` column that formats the metrics as a sentence."""
    columns = [F.col(name) for name in ("entity", "days", "total", "direction")]
    return entity_trend(requests, trends, entities).withColumn(
        "summary", format_trend_summary(*columns)
    )


def trend_answers(
    requests: DataFrame, trends: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Deduplicate redelivered trend requests and return `trend_context` for each."""
    unique_requests = requests.select(
        "request_id", "entity", "days", "requested_at"
    ).distinct()
    return trend_context(unique_requests, trends, entities).drop("requested_at")


def _mention_totals_since(
    start_days: DataFrame, trends: DataFrame, entities: Sequence[str]
) -> DataFrame:
    """Sum mentions on and after each start day, using a running sum to avoid a range join."""
    daily_mentions = (
        trends.filter(F.col("published_date").isNotNull())
        .select(
            "published_date", explode_entities(entities, mentions=_mention_count_column)
        )
        .select(
            mention_column_name_expr("entity").alias("counter"),
            F.unix_date("published_date").cast("long").alias("day"),
            "mentions",
        )
    )
    day_desc_window = Window.partitionBy("counter").orderBy(F.desc("day"))
    return (
        daily_mentions.unionByName(start_days, allowMissingColumns=True)
        .groupBy("counter", "day")
        .agg(F.sum("mentions").alias("mentions"))
        .withColumn("total", F.sum("mentions").over(day_desc_window))
        .withColumn("days_covered", F.count("mentions").over(day_desc_window))
        .drop("mentions")
    )


def _aggregate_mentions_by(
    group_column: str, articles: DataFrame, entities: Sequence[str]
) -> DataFrame:
    flagged = flag_entity_mentions(articles, entities).withColumn(
        "total_articles", F.lit(1)
    )
    return flagged.groupBy(group_column).agg(*trend_aggregates(entities))


def _mention_count_column(entity: str) -> Column:
    return F.col(quoted(mention_column_name(entity)))


def _rank_entities(entities: Sequence[str]) -> Column:
    """Build an array of entity structs from a row of totals, sorted by mentions descending."""
    structs = [
        F.struct(
            _mention_count_column(entity).alias("total"),
            F.lit(-index).alias("precedence"),
            F.lit(entity).alias("entity"),
        )
        for index, entity in enumerate(entities)
    ]
    return F.sort_array(F.array(*structs), asc=False)
