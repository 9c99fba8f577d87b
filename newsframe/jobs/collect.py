"""Parse landed payloads and write batches of raw article records for downstream ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.jobs.report import JobReport, report_job, report_parse_errors
from newsframe.scale.joins import running_total
from newsframe.scale.scratch import cached
from newsframe.schemas import INT, LONG, TEXT, record
from newsframe.sources.api_replies import parse_api_replies
from newsframe.sources.combine import tag_with_origin
from newsframe.sources.feeds import ENTRIES_PER_POLL, parse_feeds
from newsframe.sources.records import explode_records, land_records
from newsframe.sources.table import Table

# Registry of payloads collected into a raw folder, with the end of each payload's `seq` range.
_PAYLOAD_REGISTRY_SCHEMA = record(
    origin_id=LONG, origin=TEXT, places=INT, last_seq=LONG
)
_PAYLOAD_KEY_COLUMNS = ["origin_id", "origin", "places"]


def collect_feed_articles(
    payloads_df: DataFrame,
    raw_folder: str,
    rejects: str | None = None,
    limit: int = ENTRIES_PER_POLL,
) -> JobReport:
    """Write the first `limit` entries of each feed payload, recording parse errors in `rejects`."""
    parsed_df = tag_with_origin(parse_feeds(payloads_df, limit), "feed", "payload_id")
    return _write_raw_records(parsed_df, raw_folder, rejects)


def collect_api_articles(
    responses_df: DataFrame, raw_folder: str, rejects: str | None = None
) -> JobReport:
    """Write the API response items that have a title, recording parse errors in `rejects`."""
    parsed_df = tag_with_origin(parse_api_replies(responses_df), "api", "response_id")
    return _write_raw_records(parsed_df, raw_folder, rejects)


def _write_raw_records(
    parsed_df: DataFrame, raw_folder: str, rejects: str | None
) -> JobReport:
    with cached(parsed_df.withColumn("places", F.array_size("records"))) as payloads_df:
        error_count = report_parse_errors(payloads_df, rejects)
        sequenced_df = payloads_df.join(
            _assign_seq_ranges(payloads_df, raw_folder), _PAYLOAD_KEY_COLUMNS
        )
        sequenced_df = sequenced_df.withColumn(
            "seq", F.col("last_seq") - F.col("places")
        )
        records_df = explode_records(
            sequenced_df, "origin", "origin_id", "fetched_at", "seq"
        )
        written_df = land_records(
            records_df.withColumn("seq", F.expr("seq + position")), raw_folder
        )
    return report_job(
        "collect", written_df, records=written_df.count(), unreadable=error_count
    )


def _assign_seq_ranges(payloads_df: DataFrame, raw_folder: str) -> DataFrame:
    """Assign `seq` ranges to new payloads in ID order, continuing from the folder's highest `seq`.

    A reprocessed payload reuses its original range, which identifies its rows as duplicates. The
    registry directory has a leading underscore so that readers of the raw folder ignore it.
    """
    registry = Table(
        payloads_df.sparkSession,
        f"{raw_folder}/_bodies",
        _PAYLOAD_REGISTRY_SCHEMA,
        lookup="origin_id",
    )
    incoming_df = (
        payloads_df.filter(F.col("places") > 0).select(_PAYLOAD_KEY_COLUMNS).distinct()
    )
    existing_df = registry.read_for(incoming_df)
    new_df = running_total(
        incoming_df.join(existing_df, _PAYLOAD_KEY_COLUMNS, "left_anti"),
        _PAYLOAD_KEY_COLUMNS,
        F.col("places"),
    )
    last_seq = F.col("total") + registry.highest("last_seq")
    return existing_df.union(registry.append(new_df.withColumn("last_seq", last_seq)))
