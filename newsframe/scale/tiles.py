"""Blocked joins of two DataFrames, split into tiles small enough for one task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import TILE_ROWS, get_parallelism

# Maximum number of block IDs to push down in an IN filter.
_MAX_PUSHDOWN_BLOCKS = 4096

# Approximate row limit per task, since a task sorts all rows of its tiles, including replicas.
_ROWS_PER_TASK = 2**18

_TILE_KEY = ("block", "slice", "shard")

Batches = Iterator[pa.RecordBatch]


def meet_in_tiles(
    probes: DataFrame,
    members: DataFrame,
    compare_fn: (
        Callable[[pa.Table, pa.Table], pa.Table]
        | Callable[[pa.Table, Batches], Batches]
    ),
    schema: StructType,
    *,
    probe_id: str,
    member_id: str,
    probe_weight: Column | None = None,
    first_shard_only: bool = False,
    stretch: tuple[int, int] = (1, 1),
    stream_by: str | None = None,
) -> DataFrame:
    """Cogroup probes and members by `block` and apply `compare_fn` to each tile.

    Within a large block, probes are hash-partitioned by ID into slices and members into shards.
    Each (slice, shard) pair is a tile, so a skewed block is spread over many tasks while every
    probe is still compared with every member of its block exactly once. `probe_weight` lets a
    probe with large output count as several rows. `first_shard_only` limits each probe to one tile.
    `stretch` scales the (slice, shard) row limits, reducing replication of the opposite side.

    With `stream_by`, `compare_fn` receives the members as batches sorted by that column and yields
    batches, so neither a shard nor its result is ever fully held in memory.
    """
    slice_rows, shard_rows = (
        factor * TILE_ROWS.get(probes.sparkSession) for factor in stretch
    )
    weight = F.lit(1) if probe_weight is None else probe_weight
    grid_df = materialize(
        probes.select("block", weight.alias("probes"), F.lit(0).alias("members"))
        .union(members.select("block", F.lit(0), F.lit(1)))
        .groupBy("block")
        .agg(
            F.ceil(F.sum("probes") / slice_rows).alias("slices"),
            F.greatest(F.ceil(F.sum("members") / shard_rows), F.lit(1)).alias("shards"),
            F.sum("probes").alias("probes"),
            F.sum("members").alias("members"),
        )
        .where(F.col("slices") > 0)
    )
    shards_per_probe = F.lit(1).cast("long") if first_shard_only else F.col("shards")
    shuffle_rows = F.col("probes") * shards_per_probe + F.col("members") * F.col(
        "slices"
    )
    rows_by_block = dict(
        grid_df.select("block", shuffle_rows).take(_MAX_PUSHDOWN_BLOCKS + 1)
    )
    has_all_blocks = len(rows_by_block) <= _MAX_PUSHDOWN_BLOCKS
    total_rows = (
        sum(rows_by_block.values())
        if has_all_blocks
        else grid_df.agg(F.sum(shuffle_rows)).first()[0]
    )
    members, grid_df = prune_blocks(
        members, "block", list(rows_by_block)
    ), grid_df.drop("probes", "members")

    probes = (
        skew_join(probes, grid_df, ["block"], probe_id, "inner")
        .withColumn("slice", _hash_to_partition(F.col("slices"), probe_id))
        .withColumn("shard", _replicate_to_partitions(shards_per_probe))
    )
    members = (
        skew_join(members, grid_df, ["block"], member_id, "inner")
        .withColumn("shard", _hash_to_partition(F.col("shards"), member_id))
        .where(F.col("shard") < shards_per_probe)
        .withColumn("slice", _replicate_to_partitions(F.col("slices")))
    )
    num_tasks = total_rows // _ROWS_PER_TASK
    if stream_by:
        return _compare_sorted_tiles(
            probes, members, compare_fn, schema, stream_by, num_tasks
        )

    empty_result = to_arrow_schema(schema).empty_table()

    def compare_tile(tile_probes: pa.Table, tile_members: pa.Table) -> pa.Table:
        return (
            compare_fn(tile_probes, tile_members) if len(tile_probes) else empty_result
        )

    probes, members = (_group_by_tile(df, num_tasks) for df in (probes, members))
    return probes.cogroup(members).applyInArrow(compare_tile, schema)


def explode_by_block(df: DataFrame, block_fn: Callable[[Column], Column]) -> DataFrame:
    """Explode each row by the distinct blocks of its `visits`, filtering `visits` per `block`."""
    blocks = F.array_distinct(F.transform("visits", block_fn))
    block_visits = F.filter("visits", lambda visit: block_fn(visit) == F.col("block"))
    return df.withColumn("block", F.explode(blocks)).withColumn("visits", block_visits)


def prune_blocks(df: DataFrame, column: str, blocks: Sequence[int]) -> DataFrame:
    """Filter to `blocks` for predicate pushdown, unless the list is too long to be worthwhile."""
    if len(blocks) > _MAX_PUSHDOWN_BLOCKS:
        return df
    return df.where(
        f"{column} IN ({', '.join(map(str, blocks))})" if blocks else "false"
    )


def _hash_to_partition(num_partitions: Column, id_col: str) -> Column:
    return F.pmod(F.xxhash64("block", id_col), num_partitions)


def _replicate_to_partitions(num_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_partitions - 1))


def _group_by_tile(df: DataFrame, num_tasks: int) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both sides share a source.
    columns = [
        F.col(name).alias(name)
        for name in df.columns
        if name not in ("slices", "shards")
    ]
    df = df.select(columns)
    if num_tasks > get_parallelism(df.sparkSession):
        df = df.repartition(num_tasks, *_TILE_KEY)
    return df.groupBy(*_TILE_KEY)


def _compare_sorted_tiles(
    probes: DataFrame,
    members: DataFrame,
    compare_fn: Callable[[pa.Table, Batches], Batches],
    schema: StructType,
    order: str,
    num_tasks: int,
) -> DataFrame:
    """Sort each tile's probes before its members, then stream the members to `compare_fn`."""

    def pack_as_struct(df: DataFrame, side: str) -> DataFrame:
        data_cols = df.drop(*_TILE_KEY, "slices", "shards").columns
        return df.select(*_TILE_KEY, F.struct(*data_cols).alias(side))

    def compare_tiles(batches: Batches) -> Batches:
        for _, chunks in groupby(_split_batches_by_tile(batches), key=itemgetter(0)):
            sides = groupby(chunks, key=itemgetter(1))
            side, first_chunks = next(sides)
            if side == "probe":
                tile_probes = pa.Table.from_batches(
                    [batch for *_, batch in first_chunks]
                ).combine_chunks()
                yield from compare_fn(
                    tile_probes,
                    (
                        batch
                        for _, member_chunks in sides
                        for *_, batch in member_chunks
                    ),
                )

    combined_df = pack_as_struct(probes, "probe").unionByName(
        pack_as_struct(members, "member"), allowMissingColumns=True
    )
    partition_args = (
        [num_tasks] if num_tasks > get_parallelism(combined_df.sparkSession) else []
    )
    return (
        combined_df.repartition(*partition_args, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.isnotnull("member"), F.col("member")[order])
        .mapInArrow(compare_tiles, schema)
    )


def _split_batches_by_tile(
    batches: Batches,
) -> Iterator[tuple[list[int], str, pa.RecordBatch]]:
    """Split sorted batches at tile and side boundaries, yielding (tile key, side, chunk)."""
    for batch in filter(len, batches):
        is_member = batch["member"].is_valid().to_numpy(zero_copy_only=False)
        keys = np.column_stack(
            [*(batch[name].to_numpy() for name in _TILE_KEY), is_member]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            side = "member" if is_member[start] else "probe"
            chunk = pa.RecordBatch.from_struct_array(batch[side][start:stop])
            yield keys[start, :-1].tolist(), side, chunk
