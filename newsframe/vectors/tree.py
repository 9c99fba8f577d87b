"""Hierarchical k-means tree whose leaves stay small regardless of the number of vectors.

The tree is stored as a table with one row per internal node: its `cell` ID, its `height` above the
leaves, its `size`, and its `children` with their centroids and daily entry counts. A search
traverses the tree using only the centroids, so no entries are read until its leaves are selected.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import BROADCAST_BYTES, TILE_ROWS
from newsframe.scale.tiles import meet_in_tiles, explode_by_block
from newsframe.schemas import DOUBLE, INT, LONG, VECTOR, record
from newsframe.sources.dataset import create_empty_df
from newsframe.vectors.arrays import (
    group_indices,
    find_nearest_centroids,
    to_matrix,
    normalize_rows,
)
from newsframe.vectors.branches import TreeLevel

# Average number of entries per leaf at build time.
LEAF_ROWS = 128

# A child's ID is its parent's ID followed by this many bits for the child index.
_CHILD_BITS = 10
MOST_CHILDREN = 2**_CHILD_BITS
_ROOT = 1

# At the default tile size, this many tiles hold all entries of a node with the maximum leaf count.
TILES_PER_REGION = 4

# Vectors sampled per child for the k-means run that initializes a node's children.
_SAMPLE_PER_CHILD = 32
_STEPS = 6

CENTRES = record(cell=LONG, height=INT, centre=VECTOR)
_CHILD = record(cell=LONG, centre=VECTOR, days=ArrayType(record(day=INT, entries=LONG)))
NODES = record(cell=LONG, height=INT, size=LONG, children=ArrayType(_CHILD))

_OFFERS = record(offers=ArrayType(record(cell=LONG, cosine=DOUBLE, entries=LONG)))

_NODE_BYTES = (
    "reduce(children, 0L, (s, c) -> s + 4 * size(c.centre) + 12 * size(c.days))"
)

# Takes a tree level and rows, and replaces their `visits` column with the step's output columns.
RoutingStep = Callable[[TreeLevel, pa.Table], pa.Table]

# Maps a leaf ID to a region ID, which is shared by leaves that are searched together.
RegionFunction = Callable[[Column], Column]


def parent_of(cell: Column) -> Column:
    """Return the ID of the cell's parent node."""
    return F.shiftright(cell, _CHILD_BITS)


def fit_tree_centroids(
    vectors: DataFrame, leaf_rows: int = LEAF_ROWS, fan_out: int = MOST_CHILDREN
) -> DataFrame:
    """Fit a tree of sufficient depth to (`url`, `embedding`) rows and return its `CENTRES` rows.

    At each level, one task per node clusters a bounded sample of the node's vectors. A pass over
    all vectors then updates each new centroid to the mean of its members.
    """
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_rows:
        return create_empty_df(vectors.sparkSession, CENTRES)
    leaves = math.ceil(num_rows / leaf_rows)
    depth = max(math.ceil(math.log(leaves, fan_out)), 1)
    if fan_out > MOST_CHILDREN or depth * _CHILD_BITS > 62:
        raise ValueError(
            f"a fan-out of {fan_out} does not suit a tree of {leaves} leaves"
        )

    assigned_df = vectors.select(
        "url", "embedding", F.lit(_ROOT).cast("long").alias("cell")
    )
    with_size_df = assigned_df.withColumn("size", F.lit(num_rows))
    levels = []
    uniform_hash = F.pmod(F.xxhash64("url", "cell"), 2**53) / 2**53
    mean_vector = F.expr(
        f"array({', '.join(f'float(avg(embedding[{i}]))' for i in range(dim))})"
    )
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    for height in reversed(range(depth)):
        num_children = F.least(
            F.ceil(F.col("size") / (leaf_rows * leaves ** (height / depth))),
            F.lit(MOST_CHILDREN),
        )
        sample = with_size_df.filter(
            uniform_hash * F.col("size") < num_children * _SAMPLE_PER_CHILD
        )
        sample = sample.select("cell", "embedding", num_children.alias("children"))
        initial_df = sample.groupBy("cell").applyInArrow(
            _split_node, record(cell=LONG, centre=VECTOR)
        )
        initial_df = materialize(
            centroids_to_nodes(initial_df.withColumn("height", F.lit(height)))
        )
        level = CellTree(initial_df)
        assigned_df = level.descend(assigned_df, height + 1, "url")
        # Recomputing a broadcast level needs no shuffle, so materializing is not worth the cost.
        is_broadcast = level.is_broadcast(height + 1)
        assigned_df = (
            materialize(assigned_df) if height and not is_broadcast else assigned_df
        )
        # Every task emits a partial sum per cell, so coalesce to one task per core.
        cells = assigned_df.coalesce(num_cores).groupBy("cell")
        cells = cells.agg(mean_vector.alias("centre"), F.count("*").alias("size"))
        levels.append(materialize(cells.withColumn("height", F.lit(height))))
        cell_sizes = levels[-1].select("cell", "size")
        if height and is_broadcast:
            with_size_df = assigned_df.join(F.broadcast(cell_sizes), "cell")
        elif height:
            with_size_df = skew_join(assigned_df, cell_sizes, ["cell"], "url", "inner")
    return reduce(DataFrame.union, levels).select(CENTRES.names)


def centroids_to_nodes(
    centroids: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Group `CENTRES` rows by parent into `NODES` rows, joining each `cell`'s `days` if given."""
    empty_days = F.array().cast(_CHILD["days"].dataType)
    if days is None:
        cells = centroids.withColumn("days", empty_days)
    else:
        cells = centroids.join(days, "cell", "left").withColumn(
            "days", F.coalesce("days", empty_days)
        )
    return (
        cells.groupBy(parent_of(F.col("cell")), F.col("height") + 1)
        .agg(
            F.sum(
                F.reduce("days.entries", F.lit(0).cast("long"), lambda acc, x: acc + x)
            ),
            F.sort_array(F.collect_list(F.struct(*_CHILD.names))),
        )
        .toDF(*NODES.names)
    )


class CellTree:
    """Assigns vectors and routes queries to the leaves of a `NODES` table.

    A level within the broadcast limit is broadcast, so rows traverse it without a shuffle. A larger
    level is hash-partitioned into blocks of that size, and each row is shuffled once to every block
    that contains any of its nodes.
    """

    def __init__(self, nodes: DataFrame):
        self._nodes = nodes
        self._limit = BROADCAST_BYTES.get(nodes.sparkSession)
        children_if_small = F.when(
            F.expr(_NODE_BYTES) <= self._limit, F.col("children")
        ).alias("children")
        root_columns = "height", "size", F.size("children"), "cell", children_if_small
        root = nodes.filter(F.col("cell") == _ROOT).select(*root_columns).toArrow()
        self.depth, self.size, self._branching = (
            sum(c.to_pylist()) for c in root.columns[:3]
        )
        self._shared: dict[int, Broadcast] = {}
        if len(root) > root["children"].null_count:
            self._share(self.depth, root)

    @property
    def leaves(self) -> int:
        """Estimated number of leaves, assuming the same branching factor at every level."""
        return self._branching**self.depth if self.depth else 0

    def is_broadcast(self, height: int) -> bool:
        """Return whether the nodes at this height have been broadcast."""
        return height in self._shared

    def place(self, rows: DataFrame, row_id: str = "url") -> DataFrame:
        """Assign each row's `embedding` to a leaf and add its ID as the `cell` column."""
        rows = rows.withColumn("cell", F.lit(_ROOT).cast("long"))
        for height in range(self.depth, 0, -1):
            rows = self.descend(rows, height, row_id)
        return rows

    def descend(self, rows: DataFrame, height: int, row_id: str) -> DataFrame:
        """Reassign each row from its `cell`, a node at `height`, to that node's nearest child."""
        rows = rows.withColumn("visits", F.array("cell")).drop("cell")
        return self._at_nodes(
            rows, height, TreeLevel.nearest_child, record(cell=LONG), row_id
        )

    def counted(self, entries: DataFrame) -> DataFrame:
        """Return the tree's `NODES` with counts recomputed from the given (`cell`, `day`) rows."""
        path_to_root = [
            F.shiftright("cell", _CHILD_BITS * i) for i in range(max(self.depth, 1))
        ]
        daily_counts = (
            entries.select(F.explode(F.array(*path_to_root)).alias("cell"), "day")
            .groupBy("cell", "day")
            .agg(F.count("*").alias("entries"))
            .groupBy("cell")
            .agg(F.sort_array(F.collect_list(F.struct("day", "entries"))).alias("days"))
        )
        children = self._nodes.select(
            (F.col("height") - 1).alias("height"), F.inline("children")
        )
        return centroids_to_nodes(children.drop("days"), daily_counts)

    def route(self, queries: DataFrame) -> DataFrame:
        """Replace each query's `probes` column with `visits`, the leaves to search.

        At each level, a query selects the nearest cells until the entries matching its date filter
        add up to `probes` average-sized cells, and to at least `probes` times its `k`. As a result,
        a narrow date range probes more cells, cells with no matching day are skipped, and every
        top-k list can be filled. Each query is routed independently of the others.
        """
        routed_df = queries.withColumn("visits", F.array(F.lit(_ROOT).cast("long")))
        for level in range(self.depth):
            avg_cell_size = math.ceil(self.size / self._branching ** (level + 1))
            target_entries = F.col("probes").cast("long") * F.greatest(
                "k", F.lit(avg_cell_size)
            )
            requests_df = routed_df.withColumn("wanted", target_entries)
            step = partial(TreeLevel.offer, usual=avg_cell_size)
            candidates_df = self._at_nodes(
                requests_df, self.depth - level, step, _OFFERS, "search"
            )
            if level and not self.is_broadcast(self.depth - level):
                routed_df = _select_nearest_cells(candidates_df, queries.columns)
            else:
                routed_df = candidates_df.select(
                    *queries.columns, F.col("offers.cell").alias("visits")
                )
        return routed_df.drop("probes")

    def regions(self) -> RegionFunction:
        """Return a function that maps leaves to regions so that each search touches few regions.

        Sibling leaves always share a region. In a two-level tree, neighbouring parents are merged
        as long as their entries fit in one task and there is still a region for every core.
        """
        if self.depth != 2 or not self.is_broadcast(self.depth):
            return parent_of
        spark = self._nodes.sparkSession
        entries_per_core = self.size // spark.sparkContext.defaultParallelism
        max_entries = min(entries_per_core, TILES_PER_REGION * TILE_ROWS.get(spark))
        region_by_parent = TreeLevel(self._shared[self.depth].value).regions(
            max_entries
        )
        parent_ids = range(min(region_by_parent), max(region_by_parent) + 1)
        region_ids = F.expr(
            f"array({', '.join(str(region_by_parent.get(cell, 0)) for cell in parent_ids)})"
        )
        return lambda cell: F.get(
            region_ids, (parent_of(cell) - parent_ids.start).cast("int")
        )

    def _at_nodes(
        self,
        rows: DataFrame,
        height: int,
        step: RoutingStep,
        added_fields: StructType,
        row_id: str,
    ) -> DataFrame:
        """Apply `step` at the nodes in each row's `visits`, replacing it with `added_fields`."""
        schema = StructType([*rows.drop("visits").schema, *added_fields]).toNullable()
        nodes = self._nodes.filter(F.col("height") == height).select("cell", "children")
        if height not in self._shared:
            level_bytes = nodes.agg(F.sum(F.expr(_NODE_BYTES))).first()[0] or 0
            if not 0 < level_bytes <= self._limit:
                blocks = level_bytes // max(self._limit, 1) + 1
                return _apply_step_by_block(rows, nodes, blocks, step, schema, row_id)
            self._share(height, nodes.toArrow())
        broadcast_nodes = self._shared[height]

        def apply_to_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            level = TreeLevel(broadcast_nodes.value)
            for batch in batches:
                yield from step(level, pa.table(batch)).to_batches()

        return rows.mapInArrow(apply_to_partition, schema)

    def _share(self, height: int, nodes: pa.Table) -> None:
        sc = self._nodes.sparkSession.sparkContext
        self._shared[height] = sc.broadcast(nodes.select(["cell", "children"]))


def _apply_step_by_block(
    rows: DataFrame,
    nodes: DataFrame,
    blocks: int,
    step: RoutingStep,
    schema: StructType,
    row_id: str,
) -> DataFrame:
    """Hash-partition the nodes into `blocks` blocks and apply `step` to the rows routed to each."""
    columns = rows.columns

    def get_block_id(cell: Column) -> Column:
        return F.pmod(F.xxhash64(cell), blocks)

    def apply_to_block(block_rows: pa.Table, block_nodes: pa.Table) -> pa.Table:
        return step(TreeLevel(block_nodes), block_rows.select(columns))

    probes_df = explode_by_block(materialize(rows), get_block_id)
    nodes = nodes.withColumn("block", get_block_id(F.col("cell")))
    return meet_in_tiles(
        probes_df, nodes, apply_to_block, schema, probe_id=row_id, member_id="cell"
    )


def _select_nearest_cells(candidates_df: DataFrame, columns: list[str]) -> DataFrame:
    """Merge each query's candidates across blocks and keep the nearest cells that cover `wanted`.

    A narrow date range yields thousands of candidate cells, so each block's candidates are shuffled
    as a single row.
    """

    def to_sort_key(candidate: Column) -> Column:
        cell, entries = (candidate[name].alias(name) for name in ("cell", "entries"))
        return F.struct((-candidate["cosine"]).alias("distance"), cell, entries)

    def accumulate(acc: Column, entries: Column) -> Column:
        return F.when(acc[1] > 0, F.array(acc[0] + 1, acc[1] - entries)).otherwise(acc)

    query_columns = [
        F.first(name).alias(name) for name in (*columns, "wanted") if name != "search"
    ]
    ranked = F.sort_array(F.transform(F.flatten(F.collect_list("offers")), to_sort_key))
    merged_df = (
        candidates_df.repartition("search")
        .groupBy("search")
        .agg(*query_columns, ranked.alias("offers"))
    )
    # The accumulator is [cells selected, entries still needed].
    initial_acc = F.array(F.lit(0).cast("long"), "wanted")
    num_cells = F.reduce("offers.entries", initial_acc, accumulate)[0].cast("int")
    return merged_df.select(
        *columns, F.slice("offers.cell", 1, num_cells).alias("visits")
    )


def _split_node(sample: pa.Table) -> pa.Table:
    """Run spherical k-means on one node's deduplicated sample, independent of row order."""
    vectors = normalize_rows(np.unique(to_matrix(sample["embedding"]), axis=0)).astype(
        np.float32
    )
    centroids = np.random.default_rng(0).permutation(vectors)[
        : sample["children"][0].as_py()
    ]
    for _ in range(_STEPS):
        clusters = group_indices(find_nearest_centroids(vectors, centroids))
        centroids = normalize_rows(
            np.array([vectors[indices].sum(axis=0) for indices in clusters])
        )
    cell_ids = (sample["cell"][0].as_py() << _CHILD_BITS) + np.arange(len(centroids))
    return pa.table({"cell": cell_ids, "centre": list(centroids)})
