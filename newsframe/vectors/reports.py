"""Search quality reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.dates import to_utc_date
from newsframe.functions.wording import relevance_score
from newsframe.operators.watchlist import explode_watchlist_mentions
from newsframe.vectors.search import SearchSpec, Searcher, build_request_search

# Minimum relevance score for a hit to count as strong.
STRONG_RELEVANCE_THRESHOLD = 0.85


def search_relevance_report(
    requests: DataFrame,
    searcher: Searcher,
    strong_threshold: float = STRONG_RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Aggregate requests, hits, mean relevance and requests without a strong hit per UTC day."""
    spec = build_request_search()
    score = relevance_score("cosine")
    search_stats = (
        searcher.nearest(searcher.queries(requests, spec))
        .groupBy("search")
        .agg(
            F.count("*").alias("hits"),
            F.sum(score).alias("scores"),
            F.max(score).alias("top"),
        )
    )
    return (
        spec.attach(requests, search_stats, "left")
        .groupBy(to_utc_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
            (F.sum("scores") / F.sum("hits")).alias("mean_relevance"),
            F.avg("top").alias("mean_top_relevance"),
            (F.count("*") - F.count_if(F.col("top") >= strong_threshold)).alias(
                "weak_requests"
            ),
        )
    )


def keyword_search_gap(
    watchlist: DataFrame, searcher: Searcher, k: int = 20
) -> DataFrame:
    """Compare each watchlist entity's `k` nearest articles with keyword matching on titles.

    `literal_total` counts all articles whose title contains the entity name. `literal_hits` and
    `other_hits` count the hits with and without the name in the title, and `best_other_url` is the
    top-ranked hit that keyword matching would miss.
    """
    is_literal_match = F.lower("title").contains(F.lower("entity"))
    hit_stats = (
        searcher.hits(watchlist, SearchSpec("entity_id", "entity", k), ["title"])
        .groupBy("entity_id")
        .agg(
            F.count_if(is_literal_match).alias("literal_hits"),
            F.count_if(~is_literal_match).alias("other_hits"),
            F.min_by("url", F.when(~is_literal_match, F.col("rank"))).alias(
                "best_other_url"
            ),
        )
    )
    mention_counts = (
        explode_watchlist_mentions(
            searcher.entries.select("url", "title"), watchlist, row_id="url"
        )
        .groupBy("entity_id")
        .agg(F.count("*").alias("literal_total"))
    )
    return (
        watchlist.select("entity_id")
        .join(mention_counts, "entity_id", "left")
        .join(hit_stats, "entity_id", "left")
        .fillna(0)
    )
