"""Coverage timing: sessionize mentions into bursts and count mentions that follow a question."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.scale.joins import assign_range_segments

_MICROSECOND = timedelta(microseconds=1)


def aggregate_mention_spans(mentions: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate (`entity_id`, `fetched_at`) into spans of (`first_seen`, `last_seen`, `records`).

    Mentions are grouped into time buckets of length `gap`. Mentions in the same bucket always
    belong to one burst, so an entity has at most one span per bucket, regardless of its volume.
    """
    time_bucket = F.floor(F.unix_micros("fetched_at") / (gap // _MICROSECOND))
    return (
        mentions.groupBy("entity_id", time_bucket.alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("records"),
        )
        .drop("slot")
    )


def compute_burst_changes(
    stored: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Compute the change set for a table's `merge` that applies new spans to the `stored` bursts.

    `spans` is the output of `aggregate_mention_spans`. Spans and bursts at most `gap` apart are
    merged into one burst. Bursts are keyed by start time, so a stored burst is deleted if its start
    moves earlier or it is merged into another.
    """
    intervals = spans.withColumn("is_new", F.lit(True)).unionByName(
        stored.withColumn("is_new", F.lit(False))
    )
    time_window = Window.partitionBy("entity_id").orderBy("first_seen", "is_new")
    previous_end = F.max("last_seen").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_seen") - F.unix_micros(previous_end)
    burst_window = Window.partitionBy("entity_id", "burst")
    is_start, is_new = F.col("opens"), F.col("is_new")
    action = (
        F.when(is_start & is_new, "inserted")
        .when(is_start, "updated")
        .when(~is_new, "deleted")
    )
    return (
        intervals.withColumn(
            "opens", F.coalesce(idle_micros > gap // _MICROSECOND, F.lit(True))
        )
        .withColumn("burst", F.count_if(is_start).over(time_window))
        .select(
            "entity_id",
            "first_seen",
            F.max("last_seen").over(burst_window).alias("last_seen"),
            F.sum("records").over(burst_window).alias("records"),
            F.when(F.bool_or(is_new).over(burst_window), action).alias("action"),
        )
        .dropna(subset="action")
    )


def add_fresh_coverage(
    questions: DataFrame, mentions: DataFrame, horizon: timedelta
) -> DataFrame:
    """Count the mentions of each question's entity fetched within `horizon` after the question.

    Adds `fresh_records` and `first_fresh_at` to (`question_id`, `entity`, `asked_at`), given
    mentions as (`seq`, `entity`, `fetched_at`). To avoid a range join, both inputs are unioned into
    one timeline. The count is the mentions after the question minus those after its horizon.
    """
    asked_micros = F.unix_micros("asked_at")
    bounds = F.stack(
        F.lit(2),
        asked_micros,
        F.lit(1),
        asked_micros + horizon // _MICROSECOND,
        F.lit(-1),
    )
    markers = questions.select(
        "entity", F.col("question_id").alias("id"), bounds.alias("at", "sign")
    ).withColumn("is_mark", F.lit(True))
    arrivals = mentions.select(
        "entity", "seq", F.unix_micros("fetched_at"), F.lit(0), F.lit(False)
    )
    timeline = assign_range_segments(
        markers.union(arrivals), ["entity", "at", "is_mark", "id"]
    ).withColumn("arrival", F.when(~F.col("is_mark"), F.col("at")))

    later_segments_window = (
        Window.partitionBy("entity")
        .orderBy(F.desc("segment"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_segment_totals = (
        timeline.groupBy("entity", "segment")
        .agg(F.count("arrival").alias("arrivals"), F.min("arrival").alias("first"))
        .select(
            "entity",
            "segment",
            F.coalesce(F.sum("arrivals").over(later_segments_window), F.lit(0)).alias(
                "carried"
            ),
            F.min("first").over(later_segments_window).alias("carried_next"),
        )
    )
    later_rows_window = (
        Window.partitionBy("entity", "segment")
        .orderBy(F.desc("at"), F.desc("is_mark"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fresh_count = F.sum(F.col("sign") * (F.col("later") + F.col("carried")))
    first_arrival = F.timestamp_micros(F.min(F.coalesce("next", "carried_next")))
    counts = (
        timeline.withColumn("later", F.count("arrival").over(later_rows_window))
        .withColumn("next", F.min("arrival").over(later_rows_window))
        .filter("is_mark")
        .join(later_segment_totals, ["entity", "segment"])
        .groupBy(F.col("id").alias("question_id"))
        .agg(
            fresh_count.alias("fresh_records"),
            F.when(fresh_count > 0, first_arrival).alias("first_fresh_at"),
        )
    )
    return questions.join(counts, "question_id")
