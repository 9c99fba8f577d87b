"""K-nearest-neighbour join by cosine similarity.

Queries are (`search`, `embedding`, `k`, `first_day`, `last_day`), one row per `search`. Entries are
(`url`, `embedding`, `day`) plus any passthrough columns. An entry is eligible for a query if its
day number is in the query's inclusive date range. Hits are (`search`, `rank`, `cosine`, `url`,
passthrough columns), ranked by rounded cosine and then by url.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsframe.scale.scratch import cached, materialize
from newsframe.scale.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    TILE_ROWS,
    get_parallelism,
)
from newsframe.scale.sizes import estimate_source_bytes
from newsframe.scale.tiles import Batches, meet_in_tiles, explode_by_block, prune_blocks
from newsframe.schemas import BINARY, DOUBLE, INT, record
from newsframe.vectors.arrays import (
    COSINE_DECIMALS,
    group_indices,
    rebatch,
    find_nearest_centroids,
    to_matrix,
)
from newsframe.vectors.cells import Cells
from newsframe.vectors.shortlists import CellTopKAccumulator, TopKAccumulator
from newsframe.vectors.tree import TILES_PER_REGION, RegionFunction, parent_of

# Sentinel day numbers for undated entries and for "after all days". As a range they match every row.
NO_DAY = -(2**31)
LAST_DAY = 2**31 - 1

# Queries whose date range spans at most this many days are joined to the entries by date.
_SHORT_PERIOD = 32

# Estimated size of one top-k slot, counted towards the broadcast limit.
_BYTES_PER_HIT = 64

# A task's top-k state is several times the size of its queries, so each task gets only a slice of
# a full broadcast.
_SLICES_PER_BROADCAST = 4

# Similar queries prune the same entries, so each slice consists of this many query clusters.
_GROUPS_PER_SLICE = 64

# A query whose k exceeds this is weighted as several probes when sizing tiles.
_HITS_PER_PROBE = 8

# A scan with many tasks first samples one in this many entries to get a lower bound for hit cosines.
_SAMPLE_ONE_IN = 64

# With the default tile size, this gives Spark's 128 MiB input split per task.
_SPLIT_BYTES_PER_TILE_ROW = 4096

# Candidates have no embedding, so shuffling about this many costs as much as shuffling one entry.
_CANDIDATES_PER_ENTRY = 3

# Upper limit on the average cell size in exact search, in tiles of entries.
_MOST_TILES_PER_CELL = 8


class QueryWorkload(NamedTuple):
    """Statistics of a batch of queries, used to choose the join strategy.

    `periods` are (first, last) day number ranges that cover all queried days, and `longest` is the
    length in days of the widest date range of any single query.
    """

    fits_broadcast: bool
    most_hits: int
    longest: int
    periods: list[tuple[int, int]]

    @classmethod
    def of(cls, queries: DataFrame, vector_bytes: Column) -> QueryWorkload:
        first = F.col("first_day").cast("long")
        last = F.col("last_day").cast("long")
        size = F.sum(vector_bytes + _BYTES_PER_HIT * F.col("k").cast("long"))
        aggregates = F.min(first), F.max(last), size, F.max("k"), F.max(last - first)
        # Safe to collect: the number of groups is bounded by the range of calendar dates.
        rows = (
            queries.groupBy(F.floor(first / _SHORT_PERIOD)).agg(*aggregates).collect()
        )
        _, first_days, last_days, sizes, max_ks, spans = zip(
            *sorted(rows) or [(0, 0, 0, 0, 1, 0)]
        )
        periods = []
        for start, end in zip(first_days, last_days):
            if periods and start <= periods[-1][1] + 1:
                start = periods[-1][0]
                end = max(end, periods.pop()[1])
            periods.append((start, end))
        fits_broadcast = sum(sizes) <= BROADCAST_BYTES.get(queries.sparkSession)
        return cls(fits_broadcast, max(max_ks), max(spans) + 1, periods)


def nearest(
    queries: DataFrame, entries: DataFrame, workload: QueryWorkload
) -> DataFrame:
    """Return the exact top-k hits for each query. Queries with a null embedding have no hits.

    If the queries fit in a broadcast, the entries are scanned in place a few times and only the
    top-k candidates are shuffled. Larger batches are joined to the entries by date if every date
    range is short. Otherwise the entries are partitioned into cells, and each query is routed to
    the cells that could contain one of its hits.
    """
    queries = queries.dropna(subset="embedding")
    if workload.fits_broadcast:
        if _is_task_input_small(entries):
            queries = _with_sampled_floors(materialize(queries), entries, workload)
        return _ranked(_scan_in_slices(queries.toArrow(), entries), workload)
    if workload.longest <= _SHORT_PERIOD:
        day_columns = "first_day", "last_day", "day"
        first, last, entry_block = (
            F.floor(F.col(name) / workload.longest) for name in day_columns
        )
        probes = materialize(queries).withColumn(
            "block", F.explode(F.sequence(first, last))
        )
        return _ranked(
            _search_in_tiles(
                probes, entries.withColumn("cell", entry_block), TopKAccumulator
            ),
            workload,
        )

    spark = entries.sparkSession
    num_entries = entries.count()
    num_tiles = math.ceil(num_entries / TILE_ROWS.get(spark))
    # A query is replicated to most cells, so make cells as large as possible with one per core.
    tiles_per_cell = min(
        max(num_tiles // spark.sparkContext.defaultParallelism, 1), _MOST_TILES_PER_CELL
    )
    stretch = math.ceil(tiles_per_cell / 2), tiles_per_cell
    cells = Cells.train(entries, num_entries, math.ceil(num_tiles / tiles_per_cell))
    assigned_entries = materialize(entries.withColumn("cell", cells.home("embedding")))
    candidate_cells = cells.within_reach("embedding", F.col("floor"))
    # Materialize in between: two Python steps in one task would keep two workers alive per core.
    bounded_queries = materialize(
        _with_cosine_lower_bounds(queries, assigned_entries, cells, tiles_per_cell)
    )
    routed_queries = materialize(bounded_queries.withColumn("visits", candidate_cells))
    # Safe to broadcast: one row per cell, bounded by `MAX_CELLS`.
    day_ranges = assigned_entries.groupBy("cell").agg(
        F.min("day").alias("oldest"), F.max("day").alias("newest")
    )
    overlaps_cell = F.expr(
        "block = cell AND first_day <= newest AND oldest <= last_day"
    )
    probes = _explode_visits(routed_queries).join(
        F.broadcast(day_ranges), overlaps_cell, "left_semi"
    )
    return _ranked(
        _search_in_tiles(probes, assigned_entries, TopKAccumulator, stretch), workload
    )


def find_nearest_in_cells(
    queries: DataFrame, entries: DataFrame, region_of: RegionFunction = parent_of
) -> DataFrame:
    """Return each query's top-k hits among the entries whose `cell` is in its `visits`.

    If the queries fit in a broadcast, the requested cells are scanned once, in place. Otherwise
    both sides are shuffled by region. The choice of regions never affects the result.
    """
    with cached(queries):
        workload = QueryWorkload.of(
            queries, 8 * (F.size("embedding") + F.size("visits"))
        )
        prepared_queries = (
            queries.toArrow() if workload.fits_broadcast else materialize(queries)
        )
    if not workload.fits_broadcast:
        return _ranked(
            _search_by_region(prepared_queries, entries, region_of), workload
        )

    queries_by_cell = _visitors(prepared_queries)
    pruned_entries = prune_blocks(entries, "cell", list(queries_by_cell))
    return _ranked(
        _scan(
            prepared_queries.drop_columns("visits"),
            pruned_entries,
            CellTopKAccumulator,
            queries_by_cell,
        ),
        workload,
    )


def _search_by_region(
    queries: DataFrame, entries: DataFrame, region_of: RegionFunction
) -> DataFrame:
    """Return candidates from the probed leaves, shuffling each query once per region.

    If the candidates from all regions would cost more than a second shuffle of the entries, search
    in two passes: first the query's home region (that of its first leaf), then the other regions,
    which emit only candidates that could beat the home region's hits.
    """

    def find_candidates(query_df: DataFrame) -> DataFrame:
        probes = explode_by_block(query_df, region_of)
        stretch = (TILES_PER_REGION, TILES_PER_REGION)
        return _search_in_tiles(
            probes, entries, _build_cell_shortlists, stretch, region_of(F.col("cell"))
        )

    def filter_visits(in_home_region: bool) -> DataFrame:
        home_region = region_of(F.get("visits", 0))
        visits = F.filter(
            "visits", lambda cell: (region_of(cell) == home_region) == in_home_region
        )
        return queries.withColumn("visits", visits).filter(F.size("visits") > 0)

    extra_regions = F.size(F.array_distinct(F.transform("visits", region_of))) - 1
    extra_candidates = queries.agg(
        F.sum(F.greatest(extra_regions, F.lit(0)) * F.col("k").cast("double"))
    )
    if (extra_candidates.first()[0] or 0) <= _CANDIDATES_PER_ENTRY * entries.count():
        return find_candidates(queries)

    home_candidates = materialize(find_candidates(filter_visits(in_home_region=True)))
    lower_bound = F.when(
        F.count("*") >= F.max("k"), F.min("cosine") - 10**-COSINE_DECIMALS
    )
    lower_bounds = materialize(
        home_candidates.groupBy("search").agg(lower_bound.alias("floor"))
    )
    remaining_queries = (
        filter_visits(in_home_region=False)
        .join(lower_bounds, "search", "left")
        .fillna({"floor": -math.inf})
    )
    return home_candidates.union(find_candidates(remaining_queries))


def _with_cosine_lower_bounds(
    queries: DataFrame, entries: DataFrame, cells: Cells, num_tiles: int
) -> DataFrame:
    """Add `floor`, the k-th highest cosine within `num_tiles` tiles of the query's home cell.

    This is a lower bound on the true k-th highest cosine. It is -infinity if fewer than k of those
    entries are eligible.
    """
    columns = queries.columns
    tile_rows = TILE_ROWS.get(queries.sparkSession)

    def compute_lower_bounds(probes: pa.Table, tile: Batches) -> Batches:
        accumulator = _feed_entries(TopKAccumulator(probes), tile, tile_rows)
        yield from probes.select(columns).append_column(
            "floor", [accumulator.floors]
        ).to_batches()

    assigned_queries = queries.withColumn("block", cells.home("embedding"))
    return meet_in_tiles(
        materialize(assigned_queries),
        entries.select(F.col("cell").alias("block"), "url", "embedding", "day", "cell"),
        compute_lower_bounds,
        StructType([*queries.schema, *record(floor=DOUBLE)]).toNullable(),
        probe_id="search",
        member_id="url",
        probe_weight=_estimate_probe_weight(queries),
        first_shard_only=True,
        stretch=(1, num_tiles),
        stream_by="cell",
    )


def _is_task_input_small(entries: DataFrame) -> bool:
    """Return whether one task's input is much smaller than the sample used for lower bounds."""
    spark = entries.sparkSession
    num_splits = estimate_source_bytes(entries) / (
        TILE_ROWS.get(spark) * _SPLIT_BYTES_PER_TILE_ROW
    )
    return min(num_splits, get_parallelism(spark)) > 4 * _SAMPLE_ONE_IN


def _with_sampled_floors(
    queries: DataFrame, entries: DataFrame, workload: QueryWorkload
) -> DataFrame:
    """Add `floor`, the k-th highest cosine in a sample, as a lower bound on the true k-th highest.

    Tasks then emit only candidates that reach the bound, so the number of candidates per query no
    longer grows with the cluster size.
    """
    sample = entries.select("url", "embedding", "day").sample(
        1 / _SAMPLE_ONE_IN, seed=1
    )
    hits = _ranked(
        _scan_in_slices(queries.toArrow(), sample.hint("rebalance")), workload
    )
    kth_hits = hits.filter(F.col("rank") == F.col("k"))
    lower_bounds = kth_hits.select(
        "search", (F.col("cosine") - 10**-COSINE_DECIMALS).alias("floor")
    )
    return queries.join(lower_bounds, "search", "left").fillna({"floor": -math.inf})


def _scan_in_slices(queries: pa.Table, entries: DataFrame) -> DataFrame:
    """Split the queries into slices that each scan all entries on a share of the cores.

    Each task then holds top-k state for only one slice, and each query gets candidates from fewer
    tasks.
    """
    spark = entries.sparkSession
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    dimensions = pc.list_value_length(queries["embedding"]).to_numpy()
    query_bytes = 8 * dimensions + _BYTES_PER_HIT * queries["k"].to_numpy().astype(
        np.int64
    )
    broadcast_fraction = min(query_bytes.sum() / max(BROADCAST_BYTES.get(spark), 1), 1)
    min_slices = min(
        math.ceil(broadcast_fraction * _SLICES_PER_BROADCAST), len(queries)
    )
    if min_slices < 2:
        return _scan(queries, entries, TopKAccumulator)

    # Add slices to use any cores that would otherwise be idle.
    num_slices = max(num_cores // max(num_cores // min_slices, 1), min_slices)
    vectors = to_matrix(queries["embedding"])
    pivots = vectors[:: math.ceil(len(vectors) / (num_slices * _GROUPS_PER_SLICE))]
    order = np.argsort(find_nearest_centroids(vectors, pivots), stable=True)
    slices = group_indices(
        (query_bytes[order].cumsum() - 1) * num_slices // query_bytes.sum()
    )
    scans = [
        _scan(queries.take(order[s]), entries, TopKAccumulator, scans=len(slices))
        for s in slices
    ]
    return reduce(DataFrame.union, scans)


def _scan(
    queries: pa.Table,
    entries: DataFrame,
    start: Callable[..., TopKAccumulator],
    *accumulator_args: object,
    scans: int = 1,
) -> DataFrame:
    """Broadcast the queries and return the top-k candidates from each partition of the entries.

    Each task builds its accumulator with `start(queries, *accumulator_args)`. `scans` is the number
    of concurrent scans sharing the cluster.
    """
    spark = entries.sparkSession
    broadcast_args = spark.sparkContext.broadcast((queries, *accumulator_args))
    tile_rows = TILE_ROWS.get(spark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = None
        for block in rebatch(batches, tile_rows):
            accumulator = (accumulator or start(*broadcast_args.value)).show(block)
        if accumulator:
            yield from accumulator.hit_batches()

    # Without lower bounds every task emits a full top-k per query, so the task count must not grow
    # with the number of entries.
    has_lower_bounds = "floor" in queries.column_names
    max_tasks = (
        _get_max_tasks(spark)
        if has_lower_bounds
        else spark.sparkContext.defaultParallelism
    )
    coalesced_entries = (
        entries.coalesce(max(max_tasks // scans, 1))
        if len(queries)
        else entries.limit(0)
    )
    return coalesced_entries.mapInArrow(search_partition, _candidate_schema(entries))


def _search_in_tiles(
    probes: DataFrame,
    entries: DataFrame,
    start: Callable[[pa.Table], TopKAccumulator],
    stretch: tuple[int, int] = (1, 1),
    block: Column | None = None,
) -> DataFrame:
    """Shuffle probes and entries by `block` and return the top-k candidates from each tile.

    An entry's `block` defaults to its `cell`.
    """
    tile_rows = TILE_ROWS.get(entries.sparkSession)

    def search_tile(tile_probes: pa.Table, tile: Batches) -> Batches:
        return _feed_entries(start(tile_probes), tile, tile_rows).hit_batches()

    return meet_in_tiles(
        probes,
        entries.withColumn("block", F.col("cell") if block is None else block),
        search_tile,
        _candidate_schema(entries),
        probe_id="search",
        member_id="url",
        probe_weight=_estimate_probe_weight(probes),
        stretch=stretch,
        stream_by="cell",
    )


def _feed_entries(
    accumulator: TopKAccumulator, entries: Batches, rows: int
) -> TopKAccumulator:
    """Stream the entries into the accumulator in blocks of about `rows` rows."""
    for block in rebatch(entries, rows):
        accumulator.show(block)
    return accumulator


def _explode_visits(queries: DataFrame) -> DataFrame:
    return queries.withColumn("block", F.explode("visits")).drop("visits")


def _visitors(queries: pa.Table) -> dict[int, np.ndarray]:
    """Map each cell to the row indices of the queries whose `visits` contain it."""
    query_indices = (
        pc.list_parent_indices(queries["visits"]).to_numpy().astype(np.int32)
    )
    cell_ids = pc.list_flatten(queries["visits"]).to_numpy()
    return {
        int(cell_ids[group[0]]): query_indices[group]
        for group in group_indices(cell_ids)
    }


def _build_cell_shortlists(probes: pa.Table) -> TopKAccumulator:
    return CellTopKAccumulator(probes, _visitors(probes))


def _get_max_tasks(spark: SparkSession) -> int:
    return 4 * get_parallelism(spark)


def _estimate_probe_weight(queries: DataFrame) -> Column:
    max_hits = F.least("k", F.lit(TILE_ROWS.get(queries.sparkSession)))
    return F.ceil(max_hits / _HITS_PER_PROBE)


def _candidate_schema(entries: DataFrame) -> StructType:
    extra_fields = record(cosine=DOUBLE, search=BINARY, k=INT)
    return StructType(
        [*entries.drop("embedding", "day", "cell").schema, *extra_fields]
    ).toNullable()


def _ranked(candidates: DataFrame, workload: QueryWorkload) -> DataFrame:
    """Rank the candidates and keep the top k per search.

    Searches with a very large k are first reduced within salted groups to limit skew.
    """
    rounded_cosine = F.rint(F.col("cosine") * 10**COSINE_DECIMALS)

    def keep_top_k(rows: DataFrame, *extra_keys: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("search", *extra_keys).orderBy(-rounded_cosine, "url")
        )
        # A literal limit lets Spark drop lower-ranked rows before the shuffle.
        within_limit = rows.withColumn("rank", rank).filter(
            F.col("rank") <= workload.most_hits
        )
        return within_limit.filter(F.col("rank") <= F.col("k"))

    max_tasks = _get_max_tasks(candidates.sparkSession)
    salting_threshold = HOT_KEY_ROWS.get(candidates.sparkSession) // max_tasks
    if workload.most_hits > salting_threshold:
        salt = F.pmod(F.xxhash64("url"), math.isqrt(max_tasks))
        candidates = keep_top_k(
            candidates, F.when(F.col("k") > salting_threshold, salt)
        )
    return keep_top_k(candidates).drop("k")
