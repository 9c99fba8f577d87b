"""Exact top-k inner product search for query and candidate tables of any size.

Queries are partitioned into blocks and candidates into shards, and each (block, shard) pair forms a
tile. Each tile computes a matrix product and emits only the top `k` candidates per query. These
partial results are then merged with a tree aggregation. Nothing is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from newsframe.llm.words import to_list_array, expand_ranges
from newsframe.scale.settings import TILE_ROWS, get_parallelism

# Number of scores computed per batch within a tile's matrix product.
_SCORES_PER_BATCH = 2**21

# Shards with fewer rows than this do not justify the overhead of a separate task.
_MIN_SHARD_SIZE = 128


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own: bool = False,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top `k` candidates for each query by inner product.

    Both inputs need an integer id and a vector column. The output has `query_id`, `rank` (1-based),
    `candidate_id` and `score`. Ties are broken by the smaller id, and `skip_own` excludes the
    candidate with the query's own id. Integer vectors yield exact long scores, clamped to the range
    of that type; other vectors yield doubles. Each task holds about `spark.newsframe.tileRows` rows
    from each side, and each merge combines at most `fan_in` partial results.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids are resolved by keeping the lexicographically smallest
    vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries = _filter_valid_vectors(queries, id_column, vector_column)
    candidates = _filter_valid_vectors(candidates, id_column, vector_column)
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type, dtype = ("long", np.int64) if is_integral else ("double", np.float64)

    spark = queries.sparkSession
    num_candidates = candidates.count()
    tile_rows = TILE_ROWS.get(spark)
    num_blocks = max(math.ceil(queries.count() / tile_rows), 1)
    shards_for_parallelism = min(
        math.ceil(get_parallelism(spark) / num_blocks),
        num_candidates // _MIN_SHARD_SIZE,
    )
    num_shards = max(math.ceil(num_candidates / tile_rows), shards_for_parallelism, 1)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(
            _to_ids_and_matrix(block, dtype),
            _to_ids_and_matrix(shard, dtype),
            shard,
            k,
            skip_own,
        )

    tile_keys = ["block", "shard"]
    tiled_queries = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    tiled_candidates = candidates.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    schema = f"query_id long, branch int, best array<struct<score: {score_type}, not_id: long>>"
    tiles = tiled_queries.groupBy(tile_keys).cogroup(
        tiled_candidates.groupBy(tile_keys)
    )
    partial_results = tiles.applyInArrow(search_tile, schema)

    neighbors = _tree_merge_top_k(partial_results, num_shards, k, fan_in).select(
        "query_id", F.posexplode("best")
    )
    return neighbors.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.bitwise_not("col.not_id").alias("candidate_id"),
        "col.score",
    )


def is_finite(vector: Column | str) -> Column:
    """Check that all components are non-null and finite. Returns null for a null vector."""
    return F.forall(
        vector, lambda x: F.isnotnull(x) & (F.abs(x.cast("double")) < math.inf)
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(F.col(id_column).cast("long"), vector_column).toDF("id", "vector")
    return df.filter(F.isnotnull("id") & is_finite("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _tree_merge_top_k(
    partial_results: DataFrame, num_branches: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's partial results, `fan_in` at a time, into one sorted top-k list.

    Ids are stored as their bitwise complement so that one descending sort also breaks ties by the
    smaller id.
    """
    merged_top_k = F.slice(
        F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k
    )
    while True:
        parent_branch = F.expr(f"branch div {fan_in}").alias("branch")
        partial_results = partial_results.groupBy("query_id", parent_branch).agg(
            merged_top_k.alias("best")
        )
        num_branches = math.ceil(num_branches / fan_in)
        if num_branches == 1:
            return partial_results


def _search_tile(
    queries: tuple[np.ndarray, np.ndarray],
    candidates: tuple[np.ndarray, np.ndarray],
    shard: pa.Table,
    k: int,
    skip_own: bool,
) -> pa.Table:
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = queries, candidates
    effective_k = min(k + skip_own, len(candidate_ids))
    query_ids = query_ids if effective_k else query_ids[:0]
    top_ids = np.empty((len(query_ids), effective_k), np.int64)
    top_scores = np.empty(top_ids.shape, candidate_vectors.dtype)
    batch_size = math.ceil(_SCORES_PER_BATCH / max(len(candidate_ids), 1))
    for start in range(0, len(query_ids), batch_size):
        scores = _inner_products(
            query_vectors[start : start + batch_size], candidate_vectors
        )
        top_indices = _top_k_indices(scores, effective_k)
        top_ids[start : start + batch_size] = candidate_ids[top_indices]
        top_scores[start : start + batch_size] = np.take_along_axis(
            scores, top_indices, axis=1
        )

    keep_mask = (top_ids != query_ids[:, None]) | (not skip_own)
    neighbors = pa.StructArray.from_arrays(
        [top_scores[keep_mask], ~top_ids[keep_mask]], ["score", "not_id"]
    )
    return pa.table(
        {
            "query_id": query_ids,
            "branch": shard["shard"].take(np.zeros(len(query_ids), np.int64)),
            "best": to_list_array(neighbors, keep_mask.sum(axis=1)),
        }
    )


def _to_ids_and_matrix(table: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a zero-padded matrix."""
    ids = table["id"].to_numpy()
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors = np.zeros((len(ids), lengths.max(initial=0)), dtype)
    element_indices = expand_ranges(np.zeros_like(lengths), lengths)
    vectors[element_indices] = pc.list_flatten(table["vector"]).to_numpy()
    unique_ids, row_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        row_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, vectors[row_indices]


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    dim = min(queries.shape[1], candidates.shape[1])
    left = queries[:, :dim]
    right = candidates[:, :dim].T
    if left.dtype == np.float64:
        return left @ right
    # float64 multiplication is much faster, and exact as long as every sum fits in 53 bits.
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        dim * np.abs(left_float).max(initial=0) * np.abs(right_float).max(initial=0)
        < 2**53
    ):
        return (left_float @ right_float).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object))
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, unsorted. Ties favor lower indices."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= cutoff
    excess_ties = is_selected.sum(axis=1) - k
    for row in np.flatnonzero(excess_ties):
        is_selected[
            row, np.flatnonzero(scores[row] == cutoff[row])[-excess_ties[row] :]
        ] = False
    return np.nonzero(is_selected)[1].reshape(-1, k)
