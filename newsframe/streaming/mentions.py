"""Streaming jobs that track entity mentions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsframe.functions.entities import find_entities, find_first_entity
from newsframe.lexicons import QUESTION_ENTITIES, TRACKED_ENTITIES
from newsframe.operators.arrivals import (
    compute_burst_changes,
    add_fresh_coverage,
    aggregate_mention_spans,
)
from newsframe.operators.trends import daily_entity_trends
from newsframe.operators.watchlist import explode_watchlist_mentions
from newsframe.scale.scratch import cached, materialize
from newsframe.schemas import TIMESTAMP, LONG, TEXT, record
from newsframe.sources.micro_batches import deduplicate_with_ledger, for_each_batch
from newsframe.sources.stores import trends_table
from newsframe.sources.table import Table

# A gap between mentions longer than this ends a burst.
SESSION_GAP = timedelta(hours=1)

# Coverage within this time after a question makes its answer stale.
STALENESS_HORIZON = timedelta(hours=6)

# Length of the time slots used as the lookup key for questions and mentions.
SLOT_DURATION = timedelta(hours=6)

BURSTS_SCHEMA = record(
    entity_id=LONG, first_seen=TIMESTAMP, last_seen=TIMESTAMP, records=LONG
)
FRESHNESS_SCHEMA = record(
    question_id=LONG,
    entity=TEXT,
    asked_at=TIMESTAMP,
    slot=LONG,
    fresh_records=LONG,
    first_fresh_at=TIMESTAMP,
)
_WATCHED_MENTIONS_SCHEMA = record(seq=LONG, entity_id=LONG, fetched_at=TIMESTAMP)
_TRACKED_MENTIONS_SCHEMA = record(
    seq=LONG, entity=TEXT, fetched_at=TIMESTAMP, slot=LONG
)


def burst_table(spark: SparkSession, location: str) -> Table:
    """Return the table of coverage bursts: session windows over each entity's mentions."""
    return Table(
        spark,
        location,
        BURSTS_SCHEMA,
        key=("entity_id", "first_seen"),
        sort_by=("last_seen",),
    )


def freshness_table(spark: SparkSession, location: str) -> Table:
    """Return the table of questions about tracked entities and their subsequent coverage."""
    return Table(spark, location, FRESHNESS_SCHEMA, key=("question_id",), lookup="slot")


def stream_daily_trends(
    articles_df: DataFrame,
    trends_path: str,
    checkpoint: str,
    entities: Sequence[str] = TRACKED_ENTITIES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily trends for all articles, counting late arrivals on their publication date.

    The state holds one row per day, and each batch upserts only the days that changed.
    """

    def upsert_trends(changed_days_df: DataFrame, label: str) -> None:
        # No label is used: the upsert is idempotent, and state is only saved if the batch is read.
        table = trends_table(changed_days_df.sparkSession, trends_path, entities)
        table.merge(
            changed_days_df.withColumn("action", F.lit("updated")).repartition(1)
        )

    daily_trends_df = daily_entity_trends(articles_df, entities)
    return for_each_batch(
        daily_trends_df, upsert_trends, checkpoint, every, output_mode="update"
    )


def stream_entity_bursts(
    records_df: DataFrame,
    watchlist_df: DataFrame,
    bursts_path: str,
    ledger_path: str,
    checkpoint: str,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `burst_table`. A late record may extend a burst or merge two bursts into one."""

    def update_bursts(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        table = burst_table(spark, bursts_path)
        mentions_df = explode_watchlist_mentions(batch_df, watchlist_df, row_id="seq")
        ledger = Table(spark, ledger_path, _WATCHED_MENTIONS_SCHEMA, lookup="seq")
        new_mentions_df = deduplicate_with_ledger(mentions_df, ledger, label)
        start, end = _get_time_bounds(
            new_mentions_df, "fetched_at", before=gap, after=gap
        )
        overlapping_df = table.read().filter(
            (F.col("last_seen") >= start) & (F.col("first_seen") <= end)
        )
        table.merge(
            compute_burst_changes(
                overlapping_df, aggregate_mention_spans(new_mentions_df, gap), gap
            ),
            label,
        )

    return for_each_batch(
        records_df.select("seq", "title", "fetched_at"),
        update_bursts,
        checkpoint,
        every,
    )


def stream_stale_answers(
    questions_df: DataFrame,
    records_df: DataFrame,
    freshness_path: str,
    ledger_path: str,
    checkpoint: str,
    entities: Sequence[str] = QUESTION_ENTITIES,
    horizon: timedelta = STALENESS_HORIZON,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `freshness_table` from the question and raw record streams.

    Each batch counts coverage for its new questions and recomputes it for stored questions that
    its records may affect, so either stream can arrive arbitrarily late.
    """

    def update_freshness(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        table = freshness_table(spark, freshness_path).prepare_lookups()
        ledger = Table(spark, ledger_path, _TRACKED_MENTIONS_SCHEMA, lookup="slot")
        with cached(batch_df):
            new_mentions_df = deduplicate_with_ledger(
                batch_df.dropna(subset="seq"), ledger, label
            )
            affected_df = materialize(
                get_affected_questions(batch_df, new_mentions_df, table, horizon)
            )
            nearby_mentions_df = _filter_to_nearby_slots(
                ledger, affected_df, "asked_at", after=horizon
            )
            coverage_df = add_fresh_coverage(affected_df, nearby_mentions_df, horizon)
            changed_df = coverage_df.filter(
                ~F.col("stored_count").eqNullSafe(F.col("fresh_records"))
            )
            action = F.when(F.col("stored_count").isNull(), "inserted").otherwise(
                "updated"
            )
            table.merge(changed_df.withColumn("action", action), label)

    question_events_df = questions_df.select(
        "question_id",
        find_first_entity("question", entities).alias("entity"),
        "asked_at",
    )
    mention_events_df = records_df.select(
        "seq", F.explode(find_entities("title", entities)).alias("entity"), "fetched_at"
    )
    events_df = question_events_df.unionByName(
        mention_events_df, allowMissingColumns=True
    )
    with_slot_df = events_df.withColumn(
        "slot", to_time_slot(F.coalesce("asked_at", "fetched_at"))
    )
    return for_each_batch(with_slot_df, update_freshness, checkpoint, every)


def to_time_slot(
    timestamp_col: Column | str, offset: timedelta = timedelta()
) -> Column:
    """Return the index of the `SLOT_DURATION` slot containing the timestamp plus `offset`."""
    microsecond = timedelta(microseconds=1)
    return F.floor(
        (F.unix_micros(timestamp_col) + offset // microsecond)
        / (SLOT_DURATION // microsecond)
    )


def get_affected_questions(
    batch_df: DataFrame, new_mentions_df: DataFrame, table: Table, horizon: timedelta
) -> DataFrame:
    """Return the batch's new questions and the stored questions that new mentions may affect.

    A stored question is included if its slot overlaps the `horizon` before a new mention of its
    entity. Only stored questions have a non-null `stored_count`.
    """
    columns = ["question_id", "entity", "asked_at", "slot"]
    incoming_df = batch_df.select(columns).dropna().distinct()
    new_df = incoming_df.join(table.read_for(incoming_df), "question_id", "left_anti")
    affected_df = _filter_to_nearby_slots(
        table, new_mentions_df, "fetched_at", before=horizon
    )
    existing_df = affected_df.select(
        *columns, F.col("fresh_records").alias("stored_count")
    )
    return existing_df.unionByName(new_df, allowMissingColumns=True)


def _filter_to_nearby_slots(
    table: Table,
    df: DataFrame,
    timestamp_col: str,
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> DataFrame:
    """Return table rows that match a row of `df` on entity and lie in a slot near its timestamp."""
    slots = F.sequence(
        to_time_slot(timestamp_col, -before), to_time_slot(timestamp_col, after)
    )
    join_keys_df = materialize(
        df.select("entity", F.explode(slots).alias("slot")).distinct()
    )
    # Safe to broadcast: bounded by the few tracked entities times the number of time slots.
    return table.read_for(join_keys_df).join(
        F.broadcast(join_keys_df), ["entity", "slot"], "left_semi"
    )


def _get_time_bounds(
    df: DataFrame,
    timestamp_col: str,
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> tuple[Column, Column]:
    """Return the min and max timestamps, padded by `before` and `after`, or nulls if `df` is empty.

    The bounds are literals so that filters on them can be pushed down to scans.
    """
    start = F.min(timestamp_col) - F.lit(before)
    end = F.max(timestamp_col) + F.lit(after)
    bounds = df.agg(F.unix_micros(start), F.unix_micros(end)).first()
    return tuple(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
