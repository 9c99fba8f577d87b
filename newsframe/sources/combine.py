"""Combine multiple sources into a single batch of records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.dates import to_utc_date
from newsframe.scale.scratch import materialize
from newsframe.schemas import ARTICLE_FIELDS
from newsframe.sources.api_replies import parse_api_replies
from newsframe.sources.article_files import parse_article_files
from newsframe.sources.feeds import parse_feeds
from newsframe.sources.records import explode_records

# Tie-break order for bodies with the same fetch timestamp.
ORIGINS = ["feed", "api", "file"]


def tag_with_origin(parsed_df: DataFrame, origin: str, id_col: str) -> DataFrame:
    """Project parsed bodies onto a common schema, tagged with `origin` and `origin_id`."""
    return parsed_df.select(
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("origin_id"),
        "fetched_at",
        "records",
        "problem",
    )


def parse_live_sources(payloads_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Parse and union feed payloads (`feed`) and search API responses (`api`)."""
    feeds_df = tag_with_origin(parse_feeds(payloads_df), "feed", "payload_id")
    return feeds_df.unionByName(
        tag_with_origin(parse_api_replies(responses_df), "api", "response_id")
    )


def parse_all_sources(
    payloads_df: DataFrame, responses_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Parse the live sources, falling back to files (`file`) on fetch dates with no live records.

    Each body is parsed once, and files are parsed only for the dates that need the fallback.
    """
    live_df = materialize(parse_live_sources(payloads_df, responses_df))
    non_empty_df = live_df.filter(F.exists("records.language", F.isnotnull))
    # Safe to broadcast: there is only one row per date.
    live_dates_df = F.broadcast(
        non_empty_df.select(to_utc_date("fetched_at").alias("run_date")).distinct()
    )
    fallback_df = files_df.join(
        live_dates_df, to_utc_date("fetched_at") == F.col("run_date"), "left_anti"
    )
    return live_df.union(
        materialize(
            tag_with_origin(parse_article_files(fallback_df), "file", "file_id")
        )
    )


def combine_sources(
    payloads_df: DataFrame, responses_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return each fetch date's live records, or its file records if none. Duplicates are kept."""
    parsed_df = parse_all_sources(payloads_df, responses_df, files_df)
    dated_df = parsed_df.withColumn("run_date", to_utc_date("fetched_at"))
    records_df = explode_records(dated_df, "origin", "origin_id", "run_date")
    return records_df.select(
        "origin", "origin_id", "position", "run_date", *ARTICLE_FIELDS
    )
