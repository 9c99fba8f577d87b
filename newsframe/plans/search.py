"""Exact search queries over the vector collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.jobs import answers, indexing
from newsframe.plans.workspace import Workspace
from newsframe.schemas import VECTOR
from newsframe.vectors import diversity, reports, search


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's normalized embedding and its number of in-vocabulary tokens."""
    workspace = Workspace(spark, data_dir)
    encoded = search.embed_queries(
        workspace.read("questions"), "question", "question_id", workspace.encoder
    )
    return encoded.select(
        "question_id", F.col("embedding").cast(VECTOR), "known_tokens"
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest articles for each search request."""
    workspace = Workspace(spark, data_dir)
    return search.semantic_search(workspace.read("search_requests"), workspace.searcher)


def semantic_search_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nearest articles published on or after its date filter."""
    workspace = Workspace(spark, data_dir)
    return search.semantic_search_since(
        workspace.read("search_requests"), workspace.searcher
    )


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search request with its hits formatted as a single block of text."""
    workspace = Workspace(spark, data_dir)
    return answers.answer_search_requests(
        workspace.read("search_requests"),
        workspace.path("article_vectors"),
        workspace.encoder,
    )


def search_as_of_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's nearest articles published up to seven days before it was asked."""
    workspace = Workspace(spark, data_dir)
    return search.search_as_of_question(workspace.read("questions"), workspace.searcher)


def index_then_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw records, then return each request's top five hits, flagging new articles."""
    workspace = Workspace(spark, data_dir)
    existing = workspace.collection.read().withColumn("is_new", F.lit(False))
    added, _ = indexing.index_articles(
        workspace.read("raw_articles"), workspace.collection.location, workspace.encoder
    )
    combined = existing.union(added.withColumn("is_new", F.lit(True)))
    hits = search.Searcher(combined, workspace.encoder).hits(
        workspace.read("search_requests"),
        search.SearchSpec("request_id", "query_text"),
        ["title", "is_new"],
    )
    return hits.select("request_id", "rank", "url", "title", "cosine", "is_new")


def diverse_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five relevant but diverse articles for each question."""
    workspace = Workspace(spark, data_dir)
    return diversity.diverse_search_hits(
        workspace.read("questions"), workspace.searcher
    )


def search_relevance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily search quality: mean relevance and the number of requests with no strong hit."""
    workspace = Workspace(spark, data_dir)
    return reports.search_relevance_report(
        workspace.read("search_requests"), workspace.searcher
    )


def keyword_search_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the semantic search hits that keyword matching misses, per watchlist entity."""
    workspace = Workspace(spark, data_dir)
    return reports.keyword_search_gap(workspace.read("watchlist"), workspace.searcher)
