"""Queries that read and ingest landed source data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.functions.dates import to_utc_date
from newsframe.functions.text import null_to_empty
from newsframe.jobs import collect, daily, indexing, ingest, warehouse
from newsframe.jobs.trends import update_trends
from newsframe.operators import cleaning, polls, revisions
from newsframe.operators.trends import add_daily_metrics
from newsframe.plans.workspace import Workspace
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.schemas import ARTICLE_FIELDS, RAW_ARTICLES
from newsframe.sources import combine
from newsframe.sources.article_files import land_article_files
from newsframe.sources.database import Database, in_process_database
from newsframe.sources.dataset import Dataset
from newsframe.sources.feeds import parse_feeds
from newsframe.sources.records import explode_records, land_records
from newsframe.vectors.index import IndexSearcher, VectorIndex
from newsframe.vectors.search import SearchSpec


def collect_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first 50 entries of each parseable feed payload and return the written rows."""
    workspace = Workspace(spark, data_dir)
    result = collect.collect_feed_articles(
        workspace.read("feed_payloads"),
        workspace.location("raw"),
        workspace.location("rejects"),
    )
    return result.rows.select(
        F.col("origin_id").alias("payload_id"), "position", *ARTICLE_FIELDS
    )


def collect_api_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the titled articles of each parseable API response and return the written rows."""
    workspace = Workspace(spark, data_dir)
    result = collect.collect_api_articles(
        workspace.read("api_responses"),
        workspace.location("raw"),
        workspace.location("rejects"),
    )
    return result.rows.select(
        F.col("origin_id").alias("response_id"), "position", *ARTICLE_FIELDS
    )


def read_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived article files into a directory and read their records."""
    workspace = Workspace(spark, data_dir)
    land_article_files(workspace.read("article_files"), workspace.location("files"))
    result = ingest.read_article_files(
        spark, workspace.location("files"), workspace.location("rejects")
    )
    return explode_records(result.rows, "file_id")


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union feed and API records, falling back to file records for fetch dates that have none."""
    dataset = Dataset(spark, data_dir)
    return combine.combine_sources(
        dataset.read("feed_payloads"),
        dataset.read("api_responses"),
        dataset.read("article_files"),
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls, entries dropped by the limit and new URLs per feed and day."""
    return polls.feed_health(
        parse_feeds(Dataset(spark, data_dir).read("feed_payloads"))
    )


def normalize_published_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed publication date and original date format of each distinct raw record."""
    normalized = cleaning.normalize_published_date(
        Dataset(spark, data_dir).read("raw_articles")
    )
    return normalized.select("seq", "published_date", "date_form").distinct()


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by URL, keeping the first record and its number of `copies`."""
    deduplicated = cleaning.dedup_by_url(Dataset(spark, data_dir).read("raw_articles"))
    return deduplicated.select(*RAW_ARTICLES.names, "copies")


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by URL, validate them and parse their dates, without storing them."""
    return cleaning.clean_articles(Dataset(spark, data_dir).read("raw_articles"))


def ingestion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw record would be ingested, or the reason it would be skipped."""
    dataset = Dataset(spark, data_dir)
    return cleaning.ingestion_outcomes(
        dataset.read("raw_articles"), dataset.read("fact_articles")
    )


def ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records received, dropped and retained per fetch date."""
    return cleaning.ingestion_stats(Dataset(spark, data_dir).read("raw_articles"))


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of headlines that changed between fetches."""
    return revisions.headline_revisions(Dataset(spark, data_dir).read("raw_articles"))


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw records and return the article table. New rows have a null `stored_id`."""
    workspace = Workspace(spark, data_dir)
    ingest.ingest_articles(workspace.read("raw_articles"), workspace.articles.location)
    stored_id = F.when(F.col("seq").isNull(), F.col("id"))
    return workspace.articles.read().select(
        stored_id.alias("stored_id"), *cleaning.ARTICLE_COLUMNS
    )


def ingest_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived article files and return the rows appended to the article table."""
    workspace = Workspace(spark, data_dir)
    land_article_files(workspace.read("article_files"), workspace.location("files"))
    result = ingest.ingest_article_files(
        spark,
        workspace.location("files"),
        workspace.articles.location,
        workspace.location("rejects"),
    )
    return result.rows.select(*cleaning.ARTICLE_COLUMNS, "id", "created_at")


def upsert_edited_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw records and return the article table with each row's merge action."""
    workspace = Workspace(spark, data_dir)
    ingest.upsert_articles(workspace.read("raw_articles"), workspace.articles.location)
    stored_id = F.when(F.col("action") != "inserted", F.col("id")).alias("stored_id")
    return workspace.articles.read_with_actions().select(
        stored_id, *cleaning.ARTICLE_COLUMNS, "action"
    )


def feeds_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feeds and API responses into a new article table and return its daily trends."""
    workspace = Workspace(spark, data_dir)
    articles_path = workspace.location("articles")
    ingest.ingest_live_sources(
        workspace.read("feed_payloads"),
        workspace.read("api_responses"),
        articles_path,
        workspace.location("rejects"),
    )
    update_trends(spark, articles_path, workspace.trends.location)
    return workspace.trends.read()


def daily_refresh(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Run the refresh twice and return the trends with daily counts of added articles and vectors.

    The first run processes raw records fetched before `second_run_from`, and the second the rest.
    """
    workspace = Workspace(spark, data_dir)
    articles_snapshot = workspace.articles.snapshot()
    collection_snapshot = workspace.collection.snapshot()
    for batch_predicate in _split_batch_predicates(second_run_from):
        _run_daily_refresh(workspace, batch_predicate)
    new_urls = workspace.collection.appended_since(collection_snapshot.version).select(
        "url"
    )
    embedded_articles = skew_join(
        workspace.articles.read(), new_urls, ["url"], spread_by="id", how="inner"
    )
    new_articles = workspace.articles.appended_since(articles_snapshot.version)
    trends = add_daily_metrics(
        workspace.trends.read(), new_articles, added_articles=F.count("*")
    )
    return add_daily_metrics(trends, embedded_articles, added_vectors=F.count("*"))


def daily_refresh_then_search(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the top five ANN index hits per request after each `run` of `daily_refresh`.

    `added_in` is the run that added the hit to the collection, or 0 if it already existed.
    """
    workspace = Workspace(spark, data_dir)
    index = VectorIndex(spark, workspace.location("index"))
    search_spec = SearchSpec("request_id", "query_text")
    indexing.build_search_index(spark, workspace.collection.location, index.location)
    hits, added_urls = [], []
    for run, batch_predicate in enumerate(_split_batch_predicates(second_run_from), 1):
        previous_version = workspace.collection.snapshot().version
        _run_daily_refresh(workspace, batch_predicate, index.location)
        run_hits = IndexSearcher(index, workspace.encoder).hits(
            workspace.read("search_requests"), search_spec
        )
        hits.append(
            run_hits.select(
                F.lit(run).alias("run"), "request_id", "rank", "url", "cosine"
            )
        )
        new_vectors = workspace.collection.appended_since(previous_version)
        added_urls.append(new_vectors.select("url", F.lit(run).alias("added_in")))
    hits, added_urls = (first.union(second) for first, second in (hits, added_urls))
    # Materialize so that the join's scan for skewed URLs does not recompute the searches.
    hits = materialize(hits)
    annotated_hits = skew_join(hits, added_urls, ["url"], "request_id").fillna(
        {"added_in": 0}
    )
    return annotated_hits.select(*hits.columns, "added_in")


def refresh_warehouse_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the raw records into a database and return its trends with each day's total text length.

    The database is seeded with the dataset's articles. If `database` is None, an in-process
    database is used, which only works in local mode.
    """
    if database is None:
        with in_process_database(spark) as temp_database:
            return materialize(
                refresh_warehouse_database(spark, data_dir, temp_database)
            )

    dataset = Dataset(spark, data_dir)
    warehouse.create_warehouse(database)
    warehouse.copy_articles(dataset.read("fact_articles"), database)
    trends = warehouse.refresh_warehouse(dataset.read("raw_articles"), database).rows
    text_length = F.length(null_to_empty("title")) + F.length(null_to_empty("summary"))
    articles = warehouse.read_warehouse_table(database)
    return add_daily_metrics(trends, articles, text_length=F.sum(text_length))


def _split_batch_predicates(cutoff_date: date) -> tuple[Column, Column]:
    is_second_batch = to_utc_date("fetched_at") >= cutoff_date
    return ~is_second_batch, is_second_batch


def _run_daily_refresh(
    workspace: Workspace, batch_predicate: Column, search_index: str | None = None
) -> None:
    land_records(
        workspace.read("raw_articles").filter(batch_predicate),
        workspace.location("raw"),
    )
    daily.daily_refresh(
        workspace.spark,
        raw_folder=workspace.location("raw"),
        checkpoint=workspace.location("checkpoint"),
        articles=workspace.articles.location,
        trends=workspace.trends.location,
        collection=workspace.collection.location,
        encoder=workspace.encoder,
        search_index=search_index,
        retry_delay=0,
    )
