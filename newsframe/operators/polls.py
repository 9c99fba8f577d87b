"""Feed health metrics and URL observations. Both operators take the output of `parse_feeds`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.dates import to_utc_date
from newsframe.operators.cleaning import has_url
from newsframe.scale.scratch import materialize

_COUNT_COLUMNS = ("polls", "failed", "entries", "lost_entries", "new_urls")


def feed_health(parsed: DataFrame) -> DataFrame:
    """Count polls, failed polls, parsed and lost entries, and new URLs per feed and UTC day."""
    polls = materialize(
        parsed.select(
            "source",
            to_utc_date("fetched_at").alias("fetch_date"),
            F.lit(1).alias("polls"),
            F.col("problem").isNotNull().cast("int").alias("failed"),
            F.size("records").alias("entries"),
            "lost_entries",
            F.col("records.url").alias("urls"),
        )
    )
    first_seen_urls = (
        polls.select("source", "fetch_date", F.explode("urls").alias("url"))
        .filter(has_url())
        .groupBy("source", "url")
        .agg(F.min("fetch_date").alias("fetch_date"), F.lit(1).alias("new_urls"))
    )
    return (
        polls.unionByName(first_seen_urls, allowMissingColumns=True)
        .groupBy("source", "fetch_date")
        .agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
        )
    )


def extract_url_observations(parsed: DataFrame) -> DataFrame:
    """Return one row per payload and non-empty URL, as input for `url_observation_aggregates`."""
    urls = F.col("records.url")
    deduplicated_entries = F.filter(
        "records",
        lambda entry, index: F.array_position(urls, entry["url"]) == index + 1,
    )
    return (
        parsed.withColumn("entry", F.explode_outer(deduplicated_entries))
        .select(
            "source",
            "entry.url",
            "entry.title",
            F.col("fetched_at").alias("first_seen"),
            F.col("fetched_at").alias("last_seen"),
            F.lit(1).cast("long").alias("polls"),
            F.col("payload_id").alias("first_payload_id"),
        )
        .filter(has_url())
    )


def url_observation_aggregates() -> list[Column]:
    """Return commutative, associative aggregates that merge a feed's observations of a URL."""
    earliest = F.min(F.struct("first_seen", "first_payload_id", "title"))
    return [
        earliest["title"].alias("title"),
        earliest["first_seen"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("polls").alias("polls"),
        earliest["first_payload_id"].alias("first_payload_id"),
    ]
