"""Publishing volume per source over rolling and sliding windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.dates import DAYS_PER_WEEK, to_utc_date
from newsframe.scale.scratch import materialize


def rolling_source_count(
    articles: DataFrame, window_size: int = DAYS_PER_WEEK
) -> DataFrame:
    """Add `rolling_7d_count`, counting the current and up to `window_size - 1` preceding rows.

    The window is per source and counts rows ordered by date and id, not days. Only a source's first
    rows can have less than the full count, so only those are ranked, which avoids sorting a large
    source in a single task.
    """
    source_window = Window.partitionBy("source").orderBy("published_date", "id")
    first_rows = articles.select(
        "id", F.row_number().over(source_window).alias("place")
    ).filter(F.col("place") < window_size)
    return (
        articles.join(materialize(first_rows), "id", "left")
        .withColumn(
            "rolling_7d_count", F.coalesce("place", F.lit(window_size)).cast("long")
        )
        .drop("place")
    )


def rolling_source_volume_7d(articles: DataFrame) -> DataFrame:
    """Count `articles` per source and publication date, with a trailing seven-day total."""
    trailing_week_window = (
        Window.partitionBy("source")
        .orderBy(F.unix_date("published_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    )
    return (
        articles.filter(F.col("published_date").isNotNull())
        .groupBy("source", "published_date")
        .agg(F.count("*").alias("articles"))
        .withColumn("volume_7d", F.sum("articles").over(trailing_week_window))
    )


def sliding_source_volume(
    records: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Count records and bad titles per source in sliding windows of whole UTC days.

    Expects columns `source`, `fetched_at` and `bad_title`. Each window is keyed by its `last_day`.
    Records are pre-aggregated by day, so only the daily counts are exploded into windows.
    """
    daily_counts = records.groupBy(
        "source", to_utc_date("fetched_at").alias("day")
    ).agg(F.count("*").alias("records"), F.count_if("bad_title").alias("bad_titles"))
    return (
        daily_counts.withColumn(
            "last_day", F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
        )
        .groupBy("source", "last_day")
        .agg(F.sum("records").alias("records"), F.sum("bad_titles").alias("bad_titles"))
    )
