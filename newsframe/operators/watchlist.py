"""News coverage metrics for a watchlist, an arbitrarily large table of (`entity_id`, `entity`).

An article mentions an entity if its title contains the name as a case-insensitive substring.
Watchlist rows are matched independently, so a name nested inside another name also matches.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.dates import to_utc_date
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.operators.name_matching import match_names
from newsframe.operators.trends import DEFAULT_LOOKBACK_DAYS
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.sources.records import DEFAULT_LANGUAGE

# Default maximum number of articles returned per keyword.
ARTICLES_PER_KEYWORD = 250


def explode_watchlist_mentions(
    df: DataFrame, watchlist: DataFrame, text: str = "title", row_id: str = "id"
) -> DataFrame:
    """Explode each row into one row per entity mentioned in its text, adding `entity_id`."""
    matched = _match_watchlist(df, watchlist, text, row_id)
    return matched.withColumn("entity_id", F.explode("matches")).drop("matches")


def count_daily_mentions(articles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count `mentions` per entity and `published_date`, excluding undated articles."""
    dated_articles = articles.filter(F.col("published_date").isNotNull())
    return (
        explode_watchlist_mentions(
            dated_articles.select("id", "title", "published_date"), watchlist
        )
        .groupBy("entity_id", "published_date")
        .agg(F.count("*").alias("mentions"))
    )


def watchlist_daily_mentions(articles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute `mentions`, distinct `sources` and `share` of the day's articles per entity and day.

    Articles with a null `published_date` form their own group.
    """
    mention_counts = (
        explode_watchlist_mentions(
            articles.select("id", "title", "published_date", "source"), watchlist
        )
        .groupBy("entity_id", "published_date")
        .agg(
            F.count("*").alias("mentions"), F.count_distinct("source").alias("sources")
        )
    )
    daily_totals = articles.groupBy(F.col("published_date").alias("day")).count()
    return (
        mention_counts.join(
            daily_totals, F.col("published_date").eqNullSafe(F.col("day"))
        )
        .join(watchlist, "entity_id")
        .withColumn("share", F.col("mentions") / F.col("count"))
        .select("entity_id", "published_date", "entity", "mentions", "sources", "share")
    )


def select_recent_by_keyword(
    articles: DataFrame,
    watchlist: DataFrame,
    as_of: date,
    days: int = DEFAULT_LOOKBACK_DAYS,
    language: str = DEFAULT_LANGUAGE,
    limit: int = ARTICLES_PER_KEYWORD,
) -> DataFrame:
    """Return the latest `limit` articles per entity in `language` since `days` before `as_of`."""
    recent_articles = articles.filter(
        (F.col("language") == language)
        & (F.col("published_date") >= as_of - timedelta(days))
    ).select("id", "url", "title", "published_date")
    recency_window = Window.partitionBy("entity_id").orderBy(
        F.desc("published_date"), "id"
    )
    return (
        explode_watchlist_mentions(recent_articles, watchlist)
        .select(
            "entity_id",
            F.row_number().over(recency_window).alias("rank"),
            *recent_articles.columns
        )
        .filter(F.col("rank") <= limit)
    )


def entity_co_mentions(articles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return pairs of entities that co-occur in titles, with their `lift`.

    Pairs where one name contains the other co-occur trivially and are excluded. Titles are
    pre-aggregated by entity set, so pairs are generated once per set without an article self-join.
    """
    matched = _match_watchlist(articles.select("id", "title"), watchlist, "title", "id")
    entity_sets = materialize(
        matched.groupBy(F.sort_array("matches").alias("ids")).count()
    )
    total_titles = entity_sets.agg(F.sum("count")).scalar()

    entity_counts = (
        entity_sets.select(F.explode("ids").alias("entity_id"), "count")
        .groupBy("entity_id")
        .agg(F.sum("count").alias("mentions"))
        .join(watchlist.select("entity_id", F.lower("entity")), "entity_id")
    )
    remaining_ids = F.slice("ids", F.col("place") + 2, F.size("ids"))
    pair_counts = (
        entity_sets.select("*", F.posexplode("ids").alias("place", "entity_a"))
        .select("entity_a", F.explode(remaining_ids).alias("entity_b"), "count")
        .groupBy("entity_a", "entity_b")
        .agg(F.sum("count").alias("together"))
    )
    mentions_product = F.col("mentions_a").cast("double") * F.col("mentions_b")
    return (
        pair_counts.join(
            entity_counts.toDF("entity_a", "mentions_a", "name_a"), "entity_a"
        )
        .join(entity_counts.toDF("entity_b", "mentions_b", "name_b"), "entity_b")
        .filter(~F.contains("name_a", "name_b") & ~F.contains("name_b", "name_a"))
        .withColumn(
            "lift", F.col("together").cast("double") * total_titles / mentions_product
        )
        .select("entity_a", "entity_b", "together", "mentions_a", "mentions_b", "lift")
    )


def compare_question_entities(
    questions: DataFrame,
    articles: DataFrame,
    watchlist: DataFrame,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Rank each question's entities by mentions in the lookback period ending on its UTC date."""
    dated_questions = questions.select(
        "question_id", "question", to_utc_date("asked_at").alias("day")
    )
    question_entities = explode_watchlist_mentions(
        dated_questions, watchlist, text="question", row_id="question_id"
    )
    question_entities = materialize(question_entities.drop("question"))
    min_day, max_day = question_entities.agg(F.min("day"), F.max("day")).first()
    in_date_range = F.col("published_date").between(
        F.date_sub(F.lit(min_day), days), max_day
    )

    window_end_day = F.explode(
        F.sequence("published_date", F.date_add("published_date", days))
    )
    rolling_mentions = (
        count_daily_mentions(articles.filter(in_date_range), watchlist)
        .select("entity_id", window_end_day.alias("day"), "mentions")
        .union(question_entities.select("entity_id", "day", F.lit(0)))
        .groupBy("entity_id", "day")
        .agg(F.sum("mentions").alias("mentions"))
        .join(watchlist.select("entity_id", "entity"), "entity_id")
    )
    rank_window = Window.partitionBy("question_id").orderBy(F.desc("mentions"))
    return skew_join(
        question_entities,
        rolling_mentions,
        ["entity_id", "day"],
        spread_by="question_id",
    ).select(
        "question_id",
        "entity_id",
        "entity",
        "mentions",
        F.rank().over(rank_window).alias("rank"),
    )


def untracked_entity_demand(
    requests: DataFrame,
    articles: DataFrame,
    tracked_entities: Sequence[str] = TRACKED_ENTITIES,
) -> DataFrame:
    """Return requested terms that are not tracked, with counts of requests and matching articles."""
    term = F.replace(F.lower("entity"), F.lit("_"), F.lit(" "))
    request_counts = materialize(
        requests.select("request_id", term.alias("term"), "requested_at")
        .filter(
            ~F.col("term").isin("", *[entity.lower() for entity in tracked_entities])
        )
        .groupBy("term")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    titles = articles.select("id", "title")
    article_counts = (
        match_names(
            titles, "title", request_counts, name="term", name_id="term", row_id="id"
        )
        .select(F.explode("matches").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("articles"))
    )
    return request_counts.join(article_counts, "term", "left").fillna({"articles": 0})


def _match_watchlist(
    df: DataFrame, watchlist: DataFrame, text: str, row_id: str
) -> DataFrame:
    return match_names(
        df, text, watchlist, name="entity", name_id="entity_id", row_id=row_id
    )
