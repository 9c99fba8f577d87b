"""Load raw records into the article table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsframe.jobs.report import (
    JobReport,
    report_job,
    report_merge,
    report_parse_errors,
)
from newsframe.operators import cleaning
from newsframe.scale.scratch import cached, materialize
from newsframe.schemas import ARTICLE_FIELDS
from newsframe.sources.article_files import read_articles_json
from newsframe.sources.combine import ORIGINS, parse_all_sources, parse_live_sources
from newsframe.sources.records import conform_articles, explode_records
from newsframe.sources.stores import article_table
from newsframe.sources.table import Table


def ingest_articles(
    records: DataFrame, articles: str, fail_on_stored: bool = False
) -> JobReport:
    """Append the first record for each new URL to the table at `articles`, if it passes validation.

    Records are deduplicated against the table itself, so reloading a batch is idempotent. With
    `fail_on_stored`, an already stored URL raises ValueError instead. The metrics are
    `cleaning.load_count_aggregates` plus the `appended` row count.
    """
    records = conform_articles(records)
    if fail_on_stored:
        existing_df = article_table(records.sparkSession, articles).read_for(records)
        classified_df = cleaning.classify_records(records, existing_df)
        if conflict := classified_df.filter(
            F.col("outcome") == "already_stored"
        ).first():
            raise ValueError(f"the article {conflict.url!r} is already stored")
    return _load_records(records, articles, ["seq"])


def read_article_files(
    spark: SparkSession, folder: str, rejects: str | None = None
) -> JobReport:
    """Parse a folder of JSON files, reading each once and recording parse errors in `rejects`."""
    files_df = read_articles_json(spark, folder)
    tagged_df = files_df.withColumns(
        {"origin": F.lit("file"), "origin_id": F.col("path")}
    )
    return report_job(
        "read", files_df, unreadable=report_parse_errors(tagged_df, rejects)
    )


def ingest_article_files(
    spark: SparkSession, folder: str, articles: str, rejects: str | None = None
) -> JobReport:
    """Ingest a folder of JSON files like `ingest_articles`, ordered by file ID (path if null)."""
    files_df, metrics = read_article_files(spark, folder, rejects)
    keyed_df = files_df.withColumn(
        "path", F.when(F.col("file_id").isNull(), F.col("path"))
    )
    records = explode_records(keyed_df, "file_id", "path")
    return _load_records(records, articles, ["file_id", "path", "position"], **metrics)


def ingest_live_sources(
    payloads_df: DataFrame,
    responses_df: DataFrame,
    articles: str,
    rejects: str | None = None,
) -> JobReport:
    """Ingest feed payloads and API responses like `ingest_articles`, ordered by fetch time."""
    with cached(parse_live_sources(payloads_df, responses_df)) as parsed_df:
        return _load_parsed_payloads(parsed_df, articles, rejects)


def ingest_all_sources(
    payloads_df: DataFrame,
    responses_df: DataFrame,
    files_df: DataFrame,
    articles: str,
    rejects: str | None = None,
) -> JobReport:
    """Ingest like `ingest_live_sources`, falling back to landed files on days with no live data."""
    return _load_parsed_payloads(
        parse_all_sources(payloads_df, responses_df, files_df), articles, rejects
    )


def upsert_articles(records: DataFrame, articles: str) -> JobReport:
    """Insert new URLs and update existing ones with the latest title and summary, in one commit."""
    table = article_table(records.sparkSession, articles)
    latest_df = materialize(cleaning.get_latest_records(conform_articles(records)))
    changes_df = table.merge(
        cleaning.compute_article_changes(
            latest_df, table.read_for(latest_df), _next_article_id(table)
        )
    )
    return report_merge("upsert", changes_df)


def _load_parsed_payloads(
    parsed_df: DataFrame, articles: str, rejects: str | None
) -> JobReport:
    error_count = report_parse_errors(parsed_df, rejects)
    ranked_df = parsed_df.withColumn(
        "precedence", F.array_position(F.lit(ORIGINS), F.col("origin"))
    )
    order = ["fetched_at", "precedence", "origin_id"]
    records = explode_records(ranked_df, *order)
    return _load_records(
        records, articles, [*order, "position"], unreadable=error_count
    )


def _load_records(
    records: DataFrame, articles: str, order: Sequence[str], **metrics: int
) -> JobReport:
    table = article_table(records.sparkSession, articles)
    with_seq_df = (
        records if "seq" in records.columns else records.withColumn("seq", F.lit(None))
    )
    batch_df = with_seq_df.select(*dict.fromkeys([*order, "seq"]), *ARTICLE_FIELDS)
    observation = Observation()
    classified_df = cleaning.classify_records(
        batch_df, table.read_for(batch_df), order
    ).observe(
        observation,
        *cleaning.load_count_aggregates(rejected=cleaning.defect().isNotNull()),
        F.count_if(F.col("outcome") == "new").alias("appended"),
    )
    new_df = cleaning.project_fact_articles(
        cleaning.select_new_articles(classified_df), _next_article_id(table)
    )
    return report_job("ingest", table.append(new_df), **observation.get, **metrics)


def _next_article_id(table: Table) -> int:
    return cleaning.first_free_id(table.highest("id"), table.read())
