"""Approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from newsframe.jobs.trends import merge_url_sketches, open_url_sketch_table
from newsframe.operators.estimates import approx_headline_terms, distinct_urls_by_period
from newsframe.plans import estimates
from newsframe.plans.shared_sql import with_parsed_dates, deduplicate_by_url
from tests import brute_force
from tests.support import at, read_rows, collect_rows, run_sql, collect_sorted_tuples


def test_distinct_urls(spark, dataset):
    urls_by_key = defaultdict(list)
    for row in read_rows(dataset, "raw_articles"):
        day = row["fetched_at"].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items() if row["url"] else ():
            urls_by_key[(row["source"], *period)].append(row["url"])

    result = collect_sorted_tuples(estimates.approx_distinct_urls(spark, dataset))
    assert {row[:3]: row[3] for row in result} == {
        key: len(urls) for key, urls in urls_by_key.items()
    }
    for *key, _, estimate in result:
        exact_count = len(set(urls_by_key[tuple(key)]))
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_merged_sketches_count_overlapping_urls_once(spark, tmp_path):
    def make_batch(start, stop):
        return spark.range(start, stop).select(
            F.lit(None).cast("string").alias("source"),
            F.concat(F.lit("u"), "id").alias("url"),
            F.lit(at("2024-02-07")).alias("fetched_at"),
        )

    batches = {"first": make_batch(0, 150_000), "second": make_batch(100_000, 200_000)}
    for load_id in ("first", "second", "second"):
        merge_url_sketches(batches[load_id], load_id, str(tmp_path))
    sketches_df = open_url_sketch_table(spark, str(tmp_path)).read()
    assert [len(row["sketch"]) < 17_000 for row in collect_rows(sketches_df)] == [True]
    for row in collect_rows(distinct_urls_by_period(sketches_df)):
        assert row["records"] == 250_000
        assert abs(row["distinct_urls"] - 200_000) < 6_000


def test_arrival_lag(spark, dataset):
    lags_by_source = defaultdict(list)
    first_fetch_sql = with_parsed_dates(
        deduplicate_by_url("FROM raw_articles WHERE url <> ''", "fetched_at, seq")
    )
    for row in run_sql(dataset, first_fetch_sql).to_pylist():
        if row["published_date"]:
            lag = row["fetched_at"] - at(str(row["published_date"]))
            lags_by_source[row["source"]].append(lag / timedelta(hours=1))

    result = collect_sorted_tuples(estimates.approx_arrival_lag(spark, dataset))
    assert {row[0]: row[1] for row in result} == {
        source: len(lags) for source, lags in lags_by_source.items()
    }
    for source, _, *quantiles in result:
        lags = np.array(lags_by_source[source])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert np.isclose(lags, value, rtol=0, atol=1e-9).any()
            assert np.mean(lags < value - 1e-9) <= probability + 0.01
            assert np.mean(lags <= value + 1e-9) >= probability - 0.01


def assert_headline_terms(spark, dataset):
    term_counts = Counter()
    titles_per_month = Counter()
    for row in read_rows(dataset, "fact_articles"):
        if row["title"] is not None and row["published_date"]:
            month, tokens = row["published_date"].replace(day=1), brute_force.tokens(
                row["title"]
            )
            titles_per_month[month] += 1
            term_counts.update(
                (month, term) for term in {*tokens, *map(" ".join, pairwise(tokens))}
            )

    result = collect_sorted_tuples(estimates.approx_headline_terms(spark, dataset))
    result_keys = {row[:2] for row in result}
    assert len(result_keys) == len(result)
    assert result_keys >= {
        key
        for key, count in term_counts.items()
        if 100 * count >= titles_per_month[key[0]]
    }
    for month, term, estimate, month_titles in result:
        assert month_titles == titles_per_month[month]
        assert term_counts[month, term] >= 0.008 * month_titles
        assert 0 <= term_counts[month, term] - estimate <= 0.002 * month_titles


def test_headline_terms(spark, dataset):
    assert_headline_terms(spark, dataset)


def test_headline_terms_over_many_batches(spark, data_root, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1500})
    assert_headline_terms(spark, str(data_root / "sf0.1"))


def test_frequent_term_pruned_from_most_batches_is_still_reported(spark):
    title = F.when((F.col("id") < 91) | (F.col("id") % 1000 == 0), "emas").otherwise(
        "saham"
    )
    articles_df = spark.range(10_000, numPartitions=10).select(
        title.alias("title"), F.lit(date(2024, 1, 9)).alias("published_date")
    )
    terms = collect_sorted_tuples(
        approx_headline_terms(articles_df), "term", "titles", "month_titles"
    )
    assert terms == [("emas", 91, 10_000), ("saham", 9900, 10_000)]
