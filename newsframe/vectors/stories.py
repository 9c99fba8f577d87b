"""Cluster highly similar articles from the same or adjacent days into stories."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.dates import parse_strict_date
from newsframe.scale.components import connected_components, union_sets
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import TILE_ROWS
from newsframe.scale.tiles import meet_in_tiles
from newsframe.schemas import BINARY, record
from newsframe.vectors.arrays import fingerprint
from newsframe.vectors.cells import Cells
from newsframe.vectors.pairs import Probes, Vectors

# Minimum cosine similarity for linking two articles into the same story.
LINK_COSINE_THRESHOLD = 0.95

# Cells are sized so that this many fill one tile on the day with the most articles.
_CELLS_PER_TILE = 4


def cluster_stories(
    collection: DataFrame, min_cosine: float = LINK_COSINE_THRESHOLD
) -> DataFrame:
    """Return each `url` with its story's minimum url, article and source counts, and date range.

    Articles are linked if they were published at most one day apart and their cosine similarity is
    at least `min_cosine`. Each connected component is a story, and an undated article forms its
    own. The result is exact. Duplicate embeddings from the same day share one graph node.
    """
    day = parse_strict_date(F.col("published_date"))
    is_linkable = F.col("day").isNotNull() & F.col("embedding").isNotNull()
    node_id = F.when(is_linkable, fingerprint("day", "embedding")).otherwise(
        fingerprint("url")
    )
    articles = collection.withColumn("day", day).withColumn("node", node_id)

    nodes = articles.filter(is_linkable).select(
        "node", F.unix_date("day").alias("day"), "embedding"
    )
    components = connected_components(_build_similarity_edges(nodes, min_cosine))
    members = materialize(
        skew_join(articles, components, ["node"], spread_by="url").select(
            "url", "source", "day", F.coalesce("component", "node").alias("story")
        )
    )
    stories = members.groupBy("story").agg(
        F.min("url").alias("story_url"),
        F.count("*").alias("articles"),
        F.count_distinct("source").alias("sources"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    return skew_join(members.select("url", "story"), stories, ["story"], "url").drop(
        "story"
    )


def _build_similarity_edges(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full similarity graph.

    Each tile emits at most one edge per row. A node is compared only with nodes from the same or
    the next day, and only in cells that could contain a match.
    """
    daily_counts = nodes.groupBy("day").count()
    num_rows, max_daily_rows = (
        daily_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_cells = math.ceil(
        max_daily_rows * _CELLS_PER_TILE / TILE_ROWS.get(nodes.sparkSession)
    )
    cells = Cells.train(nodes, num_rows, num_cells)
    candidate_cells = cells.within_reach("embedding", F.lit(min_cosine))
    assigned_df = materialize(
        nodes.dropDuplicates(["node"]).withColumns(
            {"cell": cells.home("embedding"), "visits": candidate_cells}
        )
    )
    probes_df = assigned_df.withColumn("cell", F.explode("visits")).withColumn(
        "day", F.explode(F.array("day", F.col("day") + 1))
    )

    def build_spanning_forest(probes: pa.Table, members: pa.Table) -> pa.Table:
        tile = pa.concat_tables([probes, members], promote_options="default")
        vectors = Vectors.of(tile)
        days = tile["day"].to_numpy()
        roots = np.arange(len(tile))
        is_probe = roots < len(probes)
        for day in np.unique(days[is_probe]):
            left, right = (
                np.flatnonzero((days == day) & mask) for mask in (is_probe, ~is_probe)
            )
            for rows, columns, _ in Probes(vectors[left]).at_least(
                vectors[right], min_cosine
            ):
                roots = union_sets(roots, left[rows], right[columns])
        edges = pa.table({"a": tile["node"], "b": tile["node"].take(roots)})
        return edges.filter(pc.not_equal(edges["a"], edges["b"]))

    block_key = F.xxhash64("day", "cell").alias("block")
    return meet_in_tiles(
        probes_df.select(block_key, "node", "day", "embedding"),
        assigned_df.select(block_key, "node", "day", "embedding"),
        build_spanning_forest,
        record(a=BINARY, b=BINARY),
        probe_id="node",
        member_id="node",
    )
