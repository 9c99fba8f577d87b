"""Streaming jobs that ingest feeds and raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsframe.jobs.ingest import ingest_articles
from newsframe.jobs.report import report_parse_errors
from newsframe.operators.cleaning import bad_title, filter_title_quality
from newsframe.operators.polls import (
    url_observation_aggregates,
    extract_url_observations,
)
from newsframe.operators.volumes import sliding_source_volume
from newsframe.scale.joins import build_aggregate_upserts
from newsframe.scale.scratch import cached
from newsframe.schemas import DATE, BOOLEAN, TIMESTAMP, LONG, RAW_ARTICLES, TEXT, record
from newsframe.sources.combine import tag_with_origin
from newsframe.sources.dataset import read_stream
from newsframe.sources.feeds import parse_feeds
from newsframe.sources.micro_batches import deduplicate_with_ledger, for_each_batch
from newsframe.sources.stores import article_table
from newsframe.sources.table import Table

FEED_REGISTER_SCHEMA = record(
    source=TEXT,
    url=TEXT,
    title=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    polls=LONG,
    first_payload_id=LONG,
)
SOURCE_VOLUME_SCHEMA = record(source=TEXT, last_day=DATE, records=LONG, bad_titles=LONG)
_DELIVERIES_SCHEMA = record(
    seq=LONG, source=TEXT, fetched_at=TIMESTAMP, bad_title=BOOLEAN
)


def feed_register_table(spark: SparkSession, location: str) -> Table:
    """Return the table of first and last seen times, title and poll count per feed and URL."""
    return Table(
        spark, location, FEED_REGISTER_SCHEMA, key=("source", "url"), lookup="url"
    )


def source_volume_table(spark: SparkSession, location: str) -> Table:
    """Return the table of record counts per source for the seven UTC days ending on `last_day`."""
    return Table(
        spark,
        location,
        SOURCE_VOLUME_SCHEMA,
        key=("source", "last_day"),
        lookup="last_day",
    )


def stream_feed_entries(
    payloads_df: DataFrame,
    register_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Parse incoming feeds into `feed_register_table`, writing parse errors to `rejects_path`."""

    def upsert_entries(batch_df: DataFrame, label: str) -> None:
        table = feed_register_table(batch_df.sparkSession, register_path)
        with cached(parse_feeds(batch_df)) as parsed_df:
            report_parse_errors(
                tag_with_origin(parsed_df, "feed", "payload_id"), rejects_path, label
            )
            url_stats_df = (
                extract_url_observations(parsed_df)
                .groupBy(*table.key)
                .agg(*url_observation_aggregates())
            )
            existing_df = table.prepare_lookups().read_for(url_stats_df)
            table.merge(
                build_aggregate_upserts(
                    existing_df, url_stats_df, table.key, url_observation_aggregates()
                ),
                label,
            )

    return for_each_batch(payloads_df, upsert_entries, checkpoint, every)


def stream_ingest_articles(
    spark: SparkSession,
    raw_folder: str,
    articles_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Store the first valid record for each URL, regardless of duplicates or late arrival.

    Each batch includes all available files, so the lowest `seq` is kept regardless of file age or
    size. Validation runs before deduplication, so an invalid record never blocks a valid one.
    """

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        article_table(batch_df.sparkSession, articles_path).prepare_lookups()
        ingest_articles(batch_df, articles_path)

    records_df = read_stream(spark, raw_folder, RAW_ARTICLES, at_once=True)
    return for_each_batch(
        filter_title_quality(records_df), ingest_batch, checkpoint, every
    )


def stream_source_volume(
    records_df: DataFrame,
    volume_path: str,
    ledger_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `source_volume_table`, using a ledger to deduplicate redeliveries by `seq`."""

    def upsert_counts(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        table = source_volume_table(spark, volume_path)
        new_df = deduplicate_with_ledger(
            batch_df, Table(spark, ledger_path, _DELIVERIES_SCHEMA, lookup="seq"), label
        )
        aggregates = [F.sum(name).alias(name) for name in ("records", "bad_titles")]
        increments_df = sliding_source_volume(new_df)
        existing_df = table.prepare_lookups().read_for(increments_df)
        table.merge(
            build_aggregate_upserts(existing_df, increments_df, table.key, aggregates),
            label,
        )

    deliveries_df = records_df.select(
        "seq", "source", "fetched_at", bad_title().alias("bad_title")
    )
    return for_each_batch(deliveries_df, upsert_counts, checkpoint, every)
