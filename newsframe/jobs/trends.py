"""Jobs that maintain the aggregate tables derived from articles and raw records."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsframe.jobs.progress import backlog
from newsframe.jobs.report import JobReport, report_job
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.operators.estimates import daily_url_sketches, sketch_aggregates
from newsframe.operators.trends import (
    analytics_summary,
    daily_entity_trends,
    entity_totals,
    trend_aggregates,
)
from newsframe.operators.watchlist import watchlist_daily_mentions
from newsframe.scale.joins import build_aggregate_upserts
from newsframe.scale.scratch import cached
from newsframe.schemas import BINARY, DATE, DOUBLE, LONG, TEXT, record
from newsframe.sources.stores import article_table, trends_table
from newsframe.sources.table import Table

WATCHLIST_MENTIONS_SCHEMA = record(
    entity_id=LONG,
    published_date=DATE,
    entity=TEXT,
    mentions=LONG,
    sources=LONG,
    share=DOUBLE,
)
URL_SKETCHES_SCHEMA = record(source=TEXT, day=DATE, records=LONG, sketch=BINARY)


def refresh_trends(
    spark: SparkSession,
    articles_path: str,
    trends_path: str,
    entities: Sequence[str] = TRACKED_ENTITIES,
) -> JobReport:
    """Fully refresh the daily trends with a single scan of the article table.

    The reported metrics come from `analytics_summary` and `entity_totals`.
    """
    daily_df = daily_entity_trends(article_table(spark, articles_path).read(), entities)
    written_df = trends_table(spark, trends_path, entities).replace(daily_df)
    summary = analytics_summary(written_df, entities).first().asDict()
    totals = dict(entity_totals(written_df, entities).collect())
    return report_job("trends", written_df, **summary, entity_totals=totals)


def merge_load_into_trends(
    load_df: DataFrame,
    load_id: str,
    trends_path: str,
    entities: Sequence[str] = TRACKED_ENTITIES,
) -> JobReport:
    """Upsert newly loaded articles into the trends by publication date, including late arrivals.

    Only affected days are written. The merge is idempotent per `load_id`.
    """
    if not load_id:
        raise ValueError("a load needs an id, or a rerun would count it twice")
    table = trends_table(load_df.sparkSession, trends_path, entities)
    with cached(daily_entity_trends(load_df, entities)) as increment_df:
        upserts_df = build_aggregate_upserts(
            table.read(), increment_df, table.key, trend_aggregates(entities)
        )
        written_df = table.merge(upserts_df, load_id)
    return report_job("trends", written_df, days_written=written_df.count())


def update_trends(
    spark: SparkSession,
    articles_path: str,
    trends_path: str,
    entities: Sequence[str] = TRACKED_ENTITIES,
) -> JobReport:
    """Update the trends incrementally where possible, with the same result as `refresh_trends`."""
    table = trends_table(spark, trends_path, entities)
    config_fingerprint = (
        "trends-" + hashlib.sha256(repr(list(entities)).encode()).hexdigest()[:16]
    )
    pending = backlog(article_table(spark, articles_path), table, config_fingerprint)
    if not pending.from_scratch:
        return merge_load_into_trends(
            pending.rows, pending.label, trends_path, entities
        )
    written_df = table.replace(
        daily_entity_trends(pending.rows, entities), pending.label
    )
    return report_job("trends", written_df, days_written=written_df.count())


def refresh_watchlist_mentions(
    watchlist_df: DataFrame, articles_path: str, mentions_path: str
) -> JobReport:
    """Overwrite the table at `mentions_path` with daily watchlist mentions across all articles."""
    spark = watchlist_df.sparkSession
    daily_df = watchlist_daily_mentions(
        article_table(spark, articles_path).read(), watchlist_df
    )
    written_df = Table(
        spark, mentions_path, WATCHLIST_MENTIONS_SCHEMA, sort_by=("entity_id",)
    ).replace(daily_df)
    return report_job("watchlist", written_df, rows_written=written_df.count())


def open_url_sketch_table(spark: SparkSession, path: str) -> Table:
    """Open the table that stores one sketch of ingested URLs per source and fetch day."""
    return Table(
        spark, path, URL_SKETCHES_SCHEMA, key=("source", "day"), sort_by=("day",)
    )


def merge_url_sketches(
    records_df: DataFrame, load_id: str, sketches_path: str
) -> JobReport:
    """Merge a batch of raw records into the stored URL sketches, idempotently per `load_id`."""
    table = open_url_sketch_table(records_df.sparkSession, sketches_path)
    upserts_df = build_aggregate_upserts(
        table.read(), daily_url_sketches(records_df), table.key, sketch_aggregates()
    )
    written_df = table.merge(upserts_df, load_id)
    return report_job("sketches", written_df, sketches_written=written_df.count())
