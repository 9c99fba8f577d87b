"""Headline revision history, which is lost when a load keeps only the first record per URL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.operators.cleaning import has_url
from newsframe.scale.joins import assign_range_segments, skew_join
from newsframe.scale.scratch import materialize


def headline_revisions(records: DataFrame) -> DataFrame:
    """Return one row per version (SCD Type 2) of each URL whose title changed.

    A version is a maximal run of observations with the same title, ordered by `fetched_at` and
    `seq`. A live page may have more observations than one task can sort, so runs are computed
    within segments and then merged across segment boundaries.
    """
    titled = records.filter(has_url() & F.col("title").isNotNull())
    # Most URLs never change title. Filter them out first to avoid sorting their observations.
    title_hash = F.xxhash64("title")
    revision_flags = titled.groupBy("url").agg(
        (F.min(title_hash) < F.max(title_hash)).alias("revised")
    )
    revised_urls = materialize(revision_flags.filter("revised").select("url"))
    deduplicated = titled.select("url", "fetched_at", "seq", "title").distinct()
    observations = skew_join(
        deduplicated, revised_urls, ["url"], "seq", how="inner", keys_like=titled
    )
    runs = _runs_within_segments(
        assign_range_segments(observations, ["url", "fetched_at", "seq"])
    )
    version = (F.col("earlier_versions") + F.col("run")).cast("int")
    return (
        runs.join(_segment_boundaries(runs), ["url", "segment"])
        .groupBy("url", version.alias("version"), "title")
        .agg(
            F.min("start").alias("valid_from"),
            F.max_by(F.coalesce("next_run_at", "next_segment_at"), "segment").alias(
                "valid_to"
            ),
            F.sum("sightings").alias("sightings"),
        )
    )


def _runs_within_segments(observations: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy("url", "segment")
    time_window = segment_window.orderBy("fetched_at", "seq")
    return (
        observations.withColumn(
            "changed", ~F.col("title").eqNullSafe(F.lag("title").over(time_window))
        )
        .withColumn("run", F.count_if("changed").over(time_window))
        .groupBy("url", "segment", "run", "title")
        .agg(F.min("fetched_at").alias("start"), F.count("*").alias("sightings"))
        .withColumn("next_run_at", F.lead("start").over(segment_window.orderBy("run")))
    )


def _segment_boundaries(runs: DataFrame) -> DataFrame:
    """Return, per URL and segment, the number of versions before its first run and its end time."""
    url_window = Window.partitionBy("url").orderBy("segment")
    is_continuation = F.col("first_title").eqNullSafe(
        F.lag("last_title").over(url_window)
    )
    return (
        runs.groupBy("url", "segment")
        .agg(
            F.min_by("title", "run").alias("first_title"),
            F.max_by("title", "run").alias("last_title"),
            F.max("run").alias("runs"),
            F.min("start").alias("start"),
        )
        .withColumn("begun", F.col("runs") - is_continuation.cast("int"))
        .select(
            "url",
            "segment",
            (F.sum("begun").over(url_window) - F.col("runs")).alias("earlier_versions"),
            F.lead("start").over(url_window).alias("next_segment_at"),
        )
    )
