"""Derive dates from publisher strings and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

# The three date formats used by publishers. Year 0000 is rejected as invalid.
_ISO_DATE_PATTERN = r"^ *((?!0000)\d{4}-\d{2}-\d{2})(?:[T ]|\z)"
_COMPACT_DATE_PATTERN = r"^ *(?!0000)(\d{4})(\d{2})(\d{2})T"
_FEED_DATE_PATTERN = (
    r"^ *(?:[A-Za-z]{3}, )?(\d{1,2}) ([A-Za-z]{3}) (?!0000)(\d{4})(?: |\z)"
)

_MONTH_ABBREVIATIONS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def parse_published_date(text: Column) -> Column:
    """Parse the leading date of an ISO, compact or feed string, without time zone conversion.

    `2024-02-08T05:30:00+07:00`, `20240208T053000Z` and `Thu, 08 Feb 2024 05:30:00 +0700` all parse
    to 2024-02-08. Unrecognized formats and invalid dates return null.
    """
    month = F.find_in_set(
        F.lower(F.regexp_extract(text, _FEED_DATE_PATTERN, 2)),
        F.lit(_MONTH_ABBREVIATIONS),
    )
    feed_parts = [
        F.regexp_extract(text, _FEED_DATE_PATTERN, 3),
        month,
        F.regexp_extract(text, _FEED_DATE_PATTERN, 1),
    ]
    compact_parts = [
        F.regexp_extract(text, _COMPACT_DATE_PATTERN, group) for group in (1, 2, 3)
    ]
    return (
        F.when(
            text.rlike(_ISO_DATE_PATTERN), F.regexp_extract(text, _ISO_DATE_PATTERN, 1)
        )
        .when(text.rlike(_FEED_DATE_PATTERN), F.concat_ws("-", *feed_parts))
        .when(text.rlike(_COMPACT_DATE_PATTERN), F.concat_ws("-", *compact_parts))
        .try_cast("date")
    )


def date_form(text: Column) -> Column:
    """Detect the date format of a string: `iso`, `feed`, `compact` or null."""
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), "iso")
        .when(text.rlike(_FEED_DATE_PATTERN), "feed")
        .when(text.rlike(_COMPACT_DATE_PATTERN), "compact")
    )


def parse_strict_date(text: Column) -> Column:
    """Parse a string that is exactly a valid `yyyy-MM-dd` date; return null otherwise."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date_col, F.weekday(date_col))
