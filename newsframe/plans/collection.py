"""Queries that build, audit and repair the vector collection."""

from pyspark.sql import DataFrame, SparkSession

from newsframe.jobs import indexing
from newsframe.plans.workspace import Workspace
from newsframe.sources.dataset import Dataset
from newsframe.vectors import passages


def index_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw records and return the rows added to the collection."""
    workspace = Workspace(spark, data_dir)
    records = workspace.read("raw_articles")
    return indexing.index_articles(
        records, workspace.collection.location, workspace.encoder
    ).rows


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's document count as a health check."""
    return indexing.index_stats(spark, Dataset(spark, data_dir).path("article_vectors"))


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the collection and the article table per source."""
    dataset = Dataset(spark, data_dir)
    return passages.reconcile_index(
        dataset.read("fact_articles"), dataset.read("article_vectors")
    )


def sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the article table into the collection and return its rows with their merge action."""
    workspace = Workspace(spark, data_dir)
    indexing.sync_index(
        spark,
        workspace.path("fact_articles"),
        workspace.collection.location,
        workspace.encoder,
    )
    return workspace.collection.read_with_actions()


def rebuild_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed all stored articles into a new collection and return its rows."""
    workspace = Workspace(spark, data_dir)
    return indexing.rebuild_collection(
        spark,
        workspace.path("fact_articles"),
        workspace.location("collection"),
        workspace.encoder,
    ).rows
