"""Find related articles with an approximate nearest-neighbour self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.vectors.arrays import fingerprint
from newsframe.vectors.nearest import NO_DAY, find_nearest_in_cells
from newsframe.vectors.search import collect_hits_per_search
from newsframe.vectors.tree import CellTree, centroids_to_nodes, fit_tree_centroids

# Articles are indexed close to their neighbours, so probing a few cells is enough. Very large
# collections may need more.
RELATED_PROBES = 24


def related_articles(
    collection: DataFrame, k: int = 5, probes: int = RELATED_PROBES
) -> DataFrame:
    """Return the `k` nearest `related_url` for each `url`, with `rank` and exact `cosine`.

    The search is approximate: each article probes about `probes` leaves of a `CellTree`, so the
    cost per article does not grow with the collection. Duplicate embeddings share one query, and
    only the first k + 1 duplicates can appear in any result, so a heavily duplicated article costs
    no more than any other.
    """
    vectors = collection.dropna(subset="embedding").select(
        "url", "embedding", fingerprint("embedding").alias("search")
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("search").orderBy("url"))
    candidates = materialize(
        vectors.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
    )

    no_day = F.lit(NO_DAY)
    tree = CellTree(centroids_to_nodes(fit_tree_centroids(candidates)))
    entries = tree.place(candidates.select("url", "embedding", no_day.alias("day")))
    entries = materialize(entries.repartition("cell").sortWithinPartitions("cell"))
    queries = (
        candidates.filter(F.col("copy") == 1)
        .select("search", "embedding")
        .withColumns(
            {
                "k": F.lit(k + 1),
                "first_day": no_day,
                "last_day": no_day,
                "probes": F.lit(probes),
            }
        )
    )
    routed_queries = CellTree(materialize(tree.counted(entries))).route(queries)
    hit_lists = collect_hits_per_search(find_nearest_in_cells(routed_queries, entries))

    neighbours = F.slice(F.filter("hits", lambda hit: hit["url"] != F.col("url")), 1, k)
    return (
        skew_join(
            vectors.select("url", "search"),
            hit_lists,
            ["search"],
            spread_by="url",
            how="inner",
        )
        .select("url", F.posexplode(neighbours).alias("place", "hit"))
        .select(
            "url",
            (F.col("place") + 1).alias("rank"),
            F.col("hit.url").alias("related_url"),
            "hit.cosine",
        )
    )
