"""Job results, metrics logging and parse error reporting."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.schemas import TEXT, record
from newsframe.sources.table import Table

log = logging.getLogger("newsframe.jobs")

PARSE_ERROR_SCHEMA = record(origin=TEXT, origin_id=TEXT, problem=TEXT)


class JobReport(NamedTuple):
    """A job's output `rows`, read back from storage, and its named metrics in `figures`."""

    rows: DataFrame
    figures: dict[str, Any]


def report_job(job_name: str, rows: DataFrame, **metrics: Any) -> JobReport:
    """Log a job's metrics and return its report."""
    log.info("%s: %s", job_name, metrics)
    return JobReport(rows, metrics)


def report_merge(job_name: str, changes_df: DataFrame) -> JobReport:
    """Call `report_job` for a merge, with the row count per `action` as the metrics."""
    return report_job(
        job_name, changes_df, **dict(changes_df.groupBy("action").count().collect())
    )


def report_parse_errors(
    parsed_df: DataFrame, location: str | None, label: str = ""
) -> int:
    """Count and log payloads that failed to parse, appending them to `location` if given."""
    errors_df = parsed_df.filter(F.col("problem").isNotNull())
    error_counts = dict(errors_df.groupBy("problem").count().collect())
    if error_counts:
        log.warning("skipped unreadable input: %s", error_counts)
        if location:
            Table(parsed_df.sparkSession, location, PARSE_ERROR_SCHEMA).append(
                errors_df, label
            )
    return sum(error_counts.values())
