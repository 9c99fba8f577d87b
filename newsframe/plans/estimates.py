"""Approximate queries that use compact sketches with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from newsframe.jobs.trends import merge_url_sketches, open_url_sketch_table
from newsframe.operators import estimates
from newsframe.plans.workspace import Workspace
from newsframe.sources.dataset import Dataset


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct URLs per day, week and month from stored daily sketches."""
    workspace = Workspace(spark, data_dir)
    sketches_path = workspace.location("sketches")
    merge_url_sketches(workspace.read("raw_articles"), "raw_articles", sketches_path)
    return estimates.distinct_urls_by_period(
        open_url_sketch_table(spark, sketches_path).read()
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from publication to arrival for each source."""
    return estimates.approx_arrival_lag(Dataset(spark, data_dir).read("raw_articles"))


def approx_headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which unigrams and bigrams appear in at least 1% of each month's headlines."""
    return estimates.approx_headline_terms(
        Dataset(spark, data_dir).read("fact_articles")
    )
