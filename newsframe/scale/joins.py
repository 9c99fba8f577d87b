"""Skew-resistant joins and aggregations."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.scale.scratch import materialize
from newsframe.scale.settings import BROADCAST_BYTES, HOT_KEY_ROWS, get_parallelism
from newsframe.scale.sizes import is_auto_broadcastable, estimate_source_bytes

# Any key outside the top 1,000 accounts for at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Assumed row size. Inputs up to `HOT_KEY_ROWS` times this size skip hot key detection.
_BYTES_PER_STORED_ROW = 64

# Memory used by one key hash in a broadcast join's hash table.
_BYTES_PER_HASH = 48


def null_safe_key_match(
    key_cols: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    """Build a null-safe join condition on `key_cols` between two aliased DataFrames."""
    return reduce(
        and_,
        (
            F.col(f"{left_alias}.{c}").eqNullSafe(F.col(f"{right_alias}.{c}"))
            for c in key_cols
        ),
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    Hot keys are salted by `spread_by`, which should be a high-cardinality column, and only their
    lookup rows are replicated. Without hot keys this is a plain `left` or `inner` join. Detecting
    them takes one pass over `df`, or over `keys_like` if given as a cheaper substitute.
    """
    key_hash = _hash_key(df, on)
    sample_source_df = df if keys_like is None else keys_like
    hot_keys = _find_hot_keys(
        sample_source_df.select(key_hash.alias("digest")), lookup_df
    )
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    num_salts_by_hash = F.expr(
        f"map({', '.join(f'{key}L, {num_salts}' for key, num_salts in hot_keys.items())})"
    )
    num_salts = F.coalesce(F.try_element_at(num_salts_by_hash, key_hash), F.lit(1))
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` (null-safe) and rows that cannot.

    Only the candidates need to be shuffled for a join. They are found by broadcasting the key
    hashes. All rows are candidates if the hashes are too large or the join is already cheap.
    """
    spark = df.sparkSession
    is_cheap = _is_cheap_join(df, keys_df)
    if is_cheap or keys_df.count() * _BYTES_PER_HASH > BROADCAST_BYTES.get(spark):
        return df, df.limit(0)
    key_hash = _hash_key(df, keys_df.columns)
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("key_hash")))
    condition = key_hash == F.col("key_hash")
    return df.join(hashes_df, condition, "left_semi"), df.join(
        hashes_df, condition, "left_anti"
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], last: bool = False
) -> DataFrame:
    """Keep the first (or last) row per key by `order`, with the key's row count in `copies`.

    The remaining columns break ties, so the result is independent of partitioning. Partial
    aggregation before the shuffle means a hot key costs only one row per task.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order)]
    agg_fn = F.max if last else F.min
    return (
        df.groupBy(*key_cols)
        .agg(
            agg_fn(F.struct(*order, *other_cols)).alias("picked"),
            F.count("*").alias("copies"),
        )
        .select(*key_cols, "picked.*", "copies")
    )


def assign_range_segments(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `order` into similar sizes and add the partition ID as `segment`.

    A window over an arbitrarily large key can then be computed per (key, segment), with state
    carried across segments through one summary row each.
    """
    partitioned_df = df.repartitionByRange(*order)
    return materialize(partitioned_df.withColumn("segment", F.spark_partition_id()))


def running_total(df: DataFrame, order: Sequence[str], amount: Column) -> DataFrame:
    """Add `total`, the cumulative sum of `amount` by `order`. The ordering must have no ties."""
    segmented_df = assign_range_segments(df, order)
    # This global window is small: it sees only one row per segment.
    offset = F.sum("own").over(Window.orderBy("segment")) - F.col("own")
    segment_totals_df = segmented_df.groupBy("segment").agg(F.sum(amount).alias("own"))
    local_cumsum = F.sum(amount).over(Window.partitionBy("segment").orderBy(*order))
    return (
        segmented_df.join(
            F.broadcast(segment_totals_df.select("segment", offset.alias("earlier"))),
            "segment",
        )
        .withColumn("total", F.col("earlier") + local_cumsum)
        .drop("segment", "earlier")
    )


def build_aggregate_upserts(
    existing_df: DataFrame,
    partial_df: DataFrame,
    key_cols: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Build upserts that add partial aggregates to the existing ones, for a table's `merge`.

    `agg_exprs` combine the rows of each key. Keys absent from `partial_df` produce no upsert.
    """
    matched_df = existing_df.alias("old").join(
        partial_df.alias("new"), null_safe_key_match(key_cols, "old", "new"), "semi"
    )
    combined_df = partial_df.withColumn("stored", F.lit(False)).unionByName(
        matched_df.withColumn("stored", F.lit(True))
    )
    action = F.when(F.bool_or("stored"), "updated").otherwise("inserted")
    return combined_df.groupBy(*key_cols).agg(*agg_exprs, action.alias("action"))


def _hash_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in key_cols]
    )


def _is_cheap_join(df: DataFrame, lookup_df: DataFrame) -> bool:
    small_input_bytes = HOT_KEY_ROWS.get(df.sparkSession) * _BYTES_PER_STORED_ROW
    return estimate_source_bytes(df) <= small_input_bytes or is_auto_broadcastable(
        lookup_df
    )


def _find_hot_keys(hashes_df: DataFrame, lookup_df: DataFrame) -> dict[int, int]:
    """Map each hot key hash (`digest`) to the number of salts needed to join it to `lookup_df`."""
    spark = hashes_df.sparkSession
    threshold = HOT_KEY_ROWS.get(spark)
    if _is_cheap_join(hashes_df, lookup_df):
        return {}
    fraction = min(_SAMPLES_PER_HOT_KEY / threshold, 1.0)
    counts_df = hashes_df.sample(fraction, seed=1).groupBy("digest").count()
    hot_keys = (
        counts_df.filter(F.col("count") > fraction * threshold)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    max_salts = 4 * get_parallelism(spark)
    return {
        key_hash: min(math.ceil(count / fraction / threshold), max_salts)
        for key_hash, count in hot_keys
    }
