"""Queries that run a streaming job until it has processed all available input in the dataset."""

from pyspark.sql import DataFrame, SparkSession

from newsframe.plans.workspace import Workspace
from newsframe.streaming import articles, mentions, search
from newsframe.vectors.alerts import SavedSearches


def stream_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each URL was first and last seen in each feed."""
    workspace = Workspace(spark, data_dir)
    register_path, checkpoint_path, rejects_path = map(
        workspace.location, ("register", "checkpoint", "rejects")
    )
    payloads = workspace.stream("feed_payloads")
    articles.stream_feed_entries(
        payloads, register_path, checkpoint_path, rejects_path
    ).awaitTermination()
    return (
        articles.feed_register_table(spark, register_path)
        .read()
        .drop("first_payload_id")
    )


def stream_ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records and return the appended articles, each with its source `seq`."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.articles.snapshot()
    articles.stream_ingest_articles(
        spark,
        workspace.path("raw_articles"),
        snapshot.location,
        workspace.location("checkpoint"),
    ).awaitTermination()
    added = workspace.articles.appended_since(snapshot.version)
    return added.select(
        "url", "seq", "source", "title", "summary", "published_date", "language"
    )


def stream_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source in seven-day sliding windows, ignoring duplicate deliveries."""
    workspace = Workspace(spark, data_dir)
    volume_path, ledger_path, checkpoint_path = map(
        workspace.location, ("volume", "ledger", "checkpoint")
    )
    records = workspace.stream("raw_articles")
    articles.stream_source_volume(
        records, volume_path, ledger_path, checkpoint_path
    ).awaitTermination()
    return articles.source_volume_table(spark, volume_path).read()


def stream_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trends, updated incrementally from a stream of the stored articles."""
    workspace = Workspace(spark, data_dir)
    mentions.stream_daily_trends(
        workspace.stream("fact_articles"),
        workspace.trends.location,
        workspace.location("checkpoint"),
    ).awaitTermination()
    return workspace.trends.read()


def stream_entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each watchlist entity's mentions into bursts, split at gaps over one hour."""
    workspace = Workspace(spark, data_dir)
    bursts_path, ledger_path, checkpoint_path = map(
        workspace.location, ("bursts", "ledger", "checkpoint")
    )
    mentions.stream_entity_bursts(
        workspace.stream("raw_articles"),
        workspace.read("watchlist"),
        bursts_path,
        ledger_path,
        checkpoint_path,
    ).awaitTermination()
    return mentions.burst_table(spark, bursts_path).read()


def stream_stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question about a tracked entity, count its mentions in the following six hours."""
    workspace = Workspace(spark, data_dir)
    freshness_path, ledger_path, checkpoint_path = map(
        workspace.location, ("freshness", "ledger", "checkpoint")
    )
    mentions.stream_stale_answers(
        workspace.stream("questions"),
        workspace.stream("raw_articles"),
        freshness_path,
        ledger_path,
        checkpoint_path,
    ).awaitTermination()
    return (
        mentions.freshness_table(spark, freshness_path).read().drop("asked_at", "slot")
    )


def stream_index_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored articles into the vector collection and return the appended rows."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.collection.snapshot()
    articles_path = workspace.path("fact_articles")
    checkpoint_path = workspace.location("checkpoint")
    search.stream_index_articles(
        spark, articles_path, snapshot.location, workspace.encoder, checkpoint_path
    ).awaitTermination()
    return workspace.collection.appended_since(snapshot.version)


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the stream of questions and return the stored answers."""
    workspace = Workspace(spark, data_dir)
    answers_path, checkpoint_path = map(workspace.location, ("answers", "checkpoint"))
    table_paths = workspace.current_trends.location, workspace.path("article_vectors")
    search.stream_answer_questions(
        workspace.stream("questions"),
        answers_path,
        *table_paths,
        workspace.encoder,
        checkpoint_path
    ).awaitTermination()
    return search.answer_table(spark, answers_path).read().drop("answered_by", "errors")


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for the article stream, treating each search request as a saved search."""
    workspace = Workspace(spark, data_dir)
    alerts_path, checkpoint_path = map(workspace.location, ("alerts", "checkpoint"))
    saved_searches = SavedSearches(workspace.read("search_requests"), workspace.encoder)
    article_stream = workspace.stream("fact_articles")
    search.stream_search_alerts(
        article_stream, saved_searches, alerts_path, checkpoint_path
    ).awaitTermination()
    return search.alert_table(spark, alerts_path).read()
