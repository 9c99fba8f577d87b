"""Queries over the analyst watchlist, which holds hundreds of entities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.jobs.trends import refresh_watchlist_mentions
from newsframe.operators import time_series, watchlist
from newsframe.plans.workspace import Workspace
from newsframe.questions.intents import classify_intent
from newsframe.sources.dataset import Dataset


def watchlist_daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the table of daily mentions per watchlist entity."""
    workspace = Workspace(spark, data_dir)
    return refresh_watchlist_mentions(
        workspace.read("watchlist"),
        workspace.path("fact_articles"),
        workspace.location("mentions"),
    ).rows


def select_recent_by_keyword(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 31)
) -> DataFrame:
    """Return each watchlist entity's 250 latest Indonesian articles since a week before `as_of`."""
    return watchlist.select_recent_by_keyword(
        *_read_articles_and_watchlist(spark, data_dir), as_of
    )


def weekly_entity_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in mentions for each watchlist entity."""
    daily_mentions = watchlist.count_daily_mentions(
        *_read_articles_and_watchlist(spark, data_dir)
    )
    return time_series.weekly_entity_momentum(daily_mentions)


def entity_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a watchlist entity's mentions spike above its four-week baseline."""
    daily_mentions = watchlist.count_daily_mentions(
        *_read_articles_and_watchlist(spark, data_dir)
    )
    return time_series.entity_mention_spikes(daily_mentions)


def forecast_entity_mentions(
    spark: SparkSession, data_dir: str, start: date = date(2024, 1, 22)
) -> DataFrame:
    """Return each watchlist entity's forecast and actual mentions for the week from `start`."""
    articles, entities = _read_articles_and_watchlist(spark, data_dir)
    daily_mentions = watchlist.count_daily_mentions(articles, entities)
    return time_series.forecast_entity_mentions(daily_mentions, entities, start)


def entity_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of watchlist entities that co-occur in headlines, with their lift."""
    return watchlist.entity_co_mentions(*_read_articles_and_watchlist(spark, data_dir))


def compare_question_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent mention counts for the watchlist entities in each comparative question."""
    questions = classify_intent(Dataset(spark, data_dir).read("questions"))
    return watchlist.compare_question_entities(
        questions.filter(F.col("intent") == "comparative"),
        *_read_articles_and_watchlist(spark, data_dir)
    )


def untracked_entity_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested entities that are not tracked, with their matching article counts."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.read("trend_requests")
    articles = dataset.read("fact_articles")
    return watchlist.untracked_entity_demand(requests, articles)


def _read_articles_and_watchlist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.read("fact_articles"), dataset.read("watchlist")
