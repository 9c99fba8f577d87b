"""Approximate distinct counts, quantiles and frequent terms using bounded-size sketches."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.dates import (
    SECONDS_PER_DAY,
    parse_published_date,
    to_utc_date,
    week_start,
)
from newsframe.functions.text import tokens
from newsframe.operators.cleaning import has_url
from newsframe.scale.joins import deduplicate_by_key

# A sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

LAG_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def daily_url_sketches(records: DataFrame) -> DataFrame:
    """Count `records` with a URL and build a HyperLogLog `sketch` per source and UTC fetch day."""
    return (
        records.filter(has_url())
        .groupBy("source", to_utc_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("url", SKETCH_BITS).alias("sketch"),
        )
    )


def sketch_aggregates() -> list[Column]:
    """Return aggregates that merge rows of `daily_url_sketches`."""
    return [
        F.sum("records").alias("records"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]


def distinct_urls_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up each source's record count and estimated distinct URLs by day, week and month."""
    periods = F.stack(
        F.lit(3),
        *(F.lit("day"), F.col("day")),
        *(F.lit("week"), week_start("day")),
        *(F.lit("month"), F.trunc("day", "month")),
    )
    return (
        sketches.select("*", periods.alias("period", "period_start"))
        .groupBy("source", "period", "period_start")
        .agg(*sketch_aggregates())
        .withColumn(
            "distinct_urls", F.least(F.hll_sketch_estimate("sketch"), "records")
        )
        .drop("sketch")
    )


def approx_arrival_lag(records: DataFrame) -> DataFrame:
    """Estimate per-source quantiles of the lag in hours from publication date to first fetch."""
    observations = records.filter(has_url()).select(
        "url", "fetched_at", "seq", "source", "published_at"
    )
    published_seconds = (
        F.unix_date(parse_published_date(F.col("published_at"))).cast("long")
        * SECONDS_PER_DAY
    )
    lag_hours = (F.unix_micros("fetched_at") - published_seconds * 1_000_000) / 3.6e9
    quantiles = F.percentile_approx(
        "hours", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_by_key(observations, ["url"], ["fetched_at", "seq"])
        .select("source", lag_hours.alias("hours"))
        .groupBy("source")
        .agg(
            F.count("hours").alias("articles"),
            *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
        )
        .filter(F.col("articles") > 0)
    )


def approx_headline_terms(
    articles: DataFrame, support: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find the unigrams and bigrams that occur in at least a `support` share of a month's titles.

    Each batch prunes the terms that occur in less than an `error` share of its titles, so the long
    tail of rare terms is never shuffled. Counts are therefore underestimated by at most that share
    of the month's titles and never overestimated. No term below `support - error` is returned.
    """
    words = F.col("words")
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.transform(
        next_words, lambda word, index: F.concat_ws(" ", words[index], word)
    )
    titles = articles.dropna(subset=["title", "published_date"]).select(
        F.trunc("published_date", "month").alias("month_start"),
        tokens("title").alias("words"),
    )

    def count_terms_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_frequent_terms(batch, error).to_batches()

    # Safe to broadcast: there is only one row per month.
    monthly_totals = F.broadcast(
        titles.groupBy("month_start").agg(F.count("*").alias("month_titles"))
    )
    return (
        titles.select("month_start", F.array_union(words, bigrams).alias("terms"))
        .mapInArrow(count_terms_per_batch, "month_start date, term string, titles long")
        .groupBy("month_start", "term")
        .agg(F.sum("titles").alias("titles"))
        .join(monthly_totals, "month_start")
        .filter(F.col("titles") >= (support - error) * F.col("month_titles"))
    )


def _count_frequent_terms(titles: pa.RecordBatch, min_support: float) -> pa.Table:
    months = titles["month_start"].take(pc.list_parent_indices(titles["terms"]))
    terms = pa.table({"month_start": months, "term": titles["terms"].flatten()})
    counts = terms.group_by(["month_start", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    month_counts = titles["month_start"].value_counts()
    totals = month_counts.field("counts").take(
        pc.index_in(counts["month_start"], month_counts.field("values"))
    )
    frequent = counts.filter(
        pc.greater_equal(counts["count_all"], pc.multiply(totals, min_support))
    )
    return frequent.rename_columns({"count_all": "titles"})
