"""Tests that vector operators keep shuffle volume and memory use proportional to their input."""

import inspect
import traceback
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from newsframe.scale.scratch import materialize
from newsframe.scale.settings import BROADCAST_BYTES, TILE_ROWS
from newsframe.scale.tiles import meet_in_tiles
from newsframe.vectors import alerts, nearest, tree
from newsframe.vectors.arrays import to_matrix, to_vectors, normalize_rows
from newsframe.vectors.cells import Cells
from newsframe.vectors.shortlists import TopKAccumulator
from tests.support import physical_plan, collect_sorted_tuples


def random_vectors(count: int, width: int = 8, seed: int = 0) -> pa.Array:
    return to_vectors(
        normalize_rows(np.random.default_rng(seed).normal(size=(count, width)))
    )


def random_entries(spark, count: int):
    urls = [f"{n:05}" for n in range(count)]
    df = spark.createDataFrame(
        pa.table({"url": urls, "embedding": random_vectors(count)})
    )
    return materialize(df.withColumn("day", F.lit(0)).coalesce(2))


def entries_to_queries(entries_df):
    query_exprs = (
        "binary(url) AS search",
        "embedding",
        "5 AS k",
        "0 AS first_day",
        "0 AS last_day",
    )
    return entries_df.filter("url < '00100'").selectExpr(*query_exprs)


@pytest.fixture
def shuffled_probes(monkeypatch):
    """Record the number of probe rows shuffled by each `meet_in_tiles` call."""
    counts = []

    def spy_meet_in_tiles(probes_df, *args, **kwargs):
        counts.append(probes_df.count())
        return meet_in_tiles(probes_df, *args, **kwargs)

    for module in (nearest, tree):
        monkeypatch.setattr(module, "meet_in_tiles", spy_meet_in_tiles)
    return counts


@pytest.fixture(scope="module")
def two_levels(spark):
    """Return nodes and entries of a tree with ten inner cells, plus 100 queries with 24 probes."""
    vectors_df = random_entries(spark, 990)
    cell_tree = tree.CellTree(
        tree.centroids_to_nodes(
            tree.fit_tree_centroids(vectors_df, leaf_rows=10, fan_out=12)
        )
    )
    entries_df = materialize(cell_tree.place(vectors_df))
    queries_df = entries_to_queries(entries_df).withColumn("probes", F.lit(24))
    return materialize(cell_tree.counted(entries_df)), entries_df, queries_df


def test_fitting_two_level_tree_does_not_materialize_vectors(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(tree, "materialize", spy_materialize)
    centroids_df = tree.fit_tree_centroids(
        random_entries(spark, 990), leaf_rows=10, fan_out=12
    )
    assert set(collect_sorted_tuples(centroids_df, "height")) == {(0,), (1,)}
    assert sum(df.count() for df in materialized_dfs) < 2 * centroids_df.count()


def test_routing_does_not_replicate_queries_per_node(
    two_levels, configure, shuffled_probes
):
    nodes_df, _, queries_df = two_levels

    def collect_routes():
        return collect_sorted_tuples(
            tree.CellTree(nodes_df)
            .route(queries_df)
            .select("search", F.sort_array("visits"))
        )

    broadcast_routes = collect_routes()
    assert not shuffled_probes
    configure({BROADCAST_BYTES.key: 3000})
    assert collect_routes() == broadcast_routes
    assert 0 < sum(shuffled_probes) <= 2 * 100


def test_cell_search_does_not_replicate_queries_per_leaf(
    two_levels, configure, shuffled_probes
):
    nodes_df, entries_df, queries_df = two_levels
    routed_df = materialize(tree.CellTree(nodes_df).route(queries_df))
    broadcast_hits = collect_sorted_tuples(
        nearest.find_nearest_in_cells(routed_df, entries_df)
    )
    configure({BROADCAST_BYTES.key: 3000})
    shuffled_probes.clear()
    assert (
        collect_sorted_tuples(nearest.find_nearest_in_cells(routed_df, entries_df))
        == broadcast_hits
    )
    assert 0 < sum(shuffled_probes) <= 10 * 100


def test_entries_are_shuffled_once_for_few_queries(
    two_levels, configure, shuffled_probes
):
    nodes_df, entries_df, queries_df = two_levels
    routed_df = materialize(tree.CellTree(nodes_df).route(queries_df.limit(20)))
    broadcast_hits = collect_sorted_tuples(
        nearest.find_nearest_in_cells(routed_df, entries_df)
    )
    configure({BROADCAST_BYTES.key: 3000})
    assert (
        collect_sorted_tuples(nearest.find_nearest_in_cells(routed_df, entries_df))
        == broadcast_hits
    )
    assert len(shuffled_probes) == 1


def test_queries_are_shuffled_once_per_region(two_levels, configure, shuffled_probes):
    nodes_df, entries_df, queries_df = two_levels
    cell_tree = tree.CellTree(nodes_df)
    routed_df = materialize(cell_tree.route(queries_df))
    broadcast_hits = collect_sorted_tuples(
        nearest.find_nearest_in_cells(routed_df, entries_df)
    )
    with patch.object(SparkContext, "defaultParallelism", 2):
        regions = cell_tree.regions()
    configure({BROADCAST_BYTES.key: 3000})
    assert (
        collect_sorted_tuples(
            nearest.find_nearest_in_cells(routed_df, entries_df, regions)
        )
        == broadcast_hits
    )
    assert 100 < sum(shuffled_probes) <= 3 * 100

    large_k_df = routed_df.withColumn("k", F.lit(200))
    hits_without_regions = collect_sorted_tuples(
        nearest.find_nearest_in_cells(large_k_df, entries_df)
    )
    shuffled_probes.clear()
    assert (
        collect_sorted_tuples(
            nearest.find_nearest_in_cells(large_k_df, entries_df, regions)
        )
        == hits_without_regions
    )
    assert len(shuffled_probes) == 2


def test_kmeans_sample_is_deduplicated_before_coalescing_to_one_partition(spark):
    plans, original_fit = [], KMeans.fit

    def spy_fit(kmeans, points_df):
        plans.append(physical_plan(points_df))
        assert points_df.rdd.getNumPartitions() == 1
        return original_fit(kmeans, points_df)

    with patch.object(KMeans, "fit", spy_fit):
        assert len(Cells.train(random_entries(spark, 300), 300, 3)) == 3
    cached_plan = plans[0].partition("InMemoryRelation")[2]
    assert "HashAggregate" in cached_plan and "Coalesce" not in cached_plan


def test_exact_search_does_not_replicate_queries_per_tile(
    spark, configure, shuffled_probes
):
    num_cores = spark.sparkContext.defaultParallelism
    entries_df = random_entries(spark, 128 * num_cores)
    queries_df = entries_to_queries(entries_df).withColumn(
        "last_day", F.lit(nearest.LAST_DAY)
    )
    workload = nearest.QueryWorkload.of(queries_df, F.lit(64))
    broadcast_hits = collect_sorted_tuples(
        nearest.nearest(queries_df, entries_df, workload)
    )
    configure({TILE_ROWS.key: 16})
    shuffled_hits_df = nearest.nearest(
        queries_df, entries_df, workload._replace(fits_broadcast=False)
    )
    assert collect_sorted_tuples(shuffled_hits_df) == broadcast_hits
    assert shuffled_probes[-1] <= num_cores * 100


@pytest.mark.parametrize("exact", [False, True])
def test_candidate_count_is_bounded_regardless_of_file_count(spark, configure, exact):
    num_cores = spark.sparkContext.defaultParallelism
    entries_df = random_entries(spark, 128 * num_cores).withColumn("cell", F.lit(0))
    queries_df = entries_to_queries(entries_df)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})

    def get_hits_and_candidate_count(num_files: int):
        stored_df = materialize(entries_df.repartition(num_files))
        with patch.object(nearest, "_ranked", wraps=nearest._ranked) as ranking_spy:
            if exact:
                hits_df = nearest.nearest(
                    queries_df,
                    stored_df,
                    nearest.QueryWorkload.of(queries_df, F.lit(64)),
                )
            else:
                hits_df = nearest.find_nearest_in_cells(
                    queries_df.withColumn("visits", F.lit([0])), stored_df
                )
        return collect_sorted_tuples(hits_df), ranking_spy.call_args.args[0].count()

    hits, num_candidates = get_hits_and_candidate_count(4 * num_cores)
    assert hits == get_hits_and_candidate_count(1)[0]
    assert num_candidates <= num_cores * len(hits)


def test_queries_near_broadcast_limit_are_scanned_in_batches(spark, configure):
    entries_df = random_entries(spark, 500)
    queries_df = entries_to_queries(entries_df)
    workload = nearest.QueryWorkload.of(queries_df, F.lit(64))
    unbatched_hits = collect_sorted_tuples(
        nearest.nearest(queries_df, entries_df, workload)
    )
    configure({BROADCAST_BYTES.key: 40_000})
    assert nearest.QueryWorkload.of(queries_df, F.lit(64)).fits_broadcast
    with patch.object(nearest, "_scan", wraps=nearest._scan) as scan_spy:
        assert (
            collect_sorted_tuples(nearest.nearest(queries_df, entries_df, workload))
            == unbatched_hits
        )
    batch_sizes = [len(call.args[0]) for call in scan_spy.call_args_list]
    assert sum(batch_sizes) == 100 and max(batch_sizes) <= 25


def test_accumulator_stores_shared_entries_once():
    text_columns = {"url": list("abcdefgh"), "title": ["x" * 2000] * 8}
    entries = pa.table({**text_columns, "embedding": random_vectors(8), "day": [0] * 8})
    query_params = {"k": [5] * 4000, "first_day": [0] * 4000, "last_day": [0] * 4000}
    queries = pa.table(
        {
            "search": range(4000),
            "embedding": random_vectors(4000, seed=1),
            **query_params,
        }
    )
    baseline_bytes = pa.total_allocated_bytes()
    accumulator = TopKAccumulator(queries).show(entries[:4]).show(entries[4:])
    assert pa.total_allocated_bytes() - baseline_bytes < 10 * entries.nbytes
    assert pa.Table.from_batches(accumulator.hit_batches()) == accumulator.hits()
    assert len(accumulator.hits()) == 5 * 4000


def test_tiled_search_streams_entries_and_hits_in_batches(spark, configure):
    entries_df = random_entries(spark, 4000).withColumns(
        {"cell": F.lit(0), "title": F.lit("x" * 999)}
    )
    probes_df = entries_to_queries(entries_df).withColumn("block", F.lit(0))
    configure({TILE_ROWS.key: 100, "spark.sql.execution.arrow.maxRecordsPerBatch": 100})

    class SizeCheckingAccumulator(TopKAccumulator):
        def show(self, block):
            frames = (
                frame for frame, _ in traceback.walk_stack(inspect.currentframe())
            )
            stack_locals = [
                value for frame in frames for value in frame.f_locals.values()
            ]
            assert (
                max(len(value) for value in stack_locals if isinstance(value, pa.Table))
                <= 200
            )
            return super().show(block)

        def hits(self, part=slice(None)):
            assert part.stop is not None
            return super().hits(part)

    assert (
        nearest._search_in_tiles(
            probes_df, entries_df, SizeCheckingAccumulator, (1, 40)
        ).count()
        == 5 * 100
    )


def test_accumulator_stores_query_vectors_once():
    count, width = 10_000, 64
    entries = pa.table(
        {"url": ["a"], "embedding": random_vectors(1, width), "day": [9]}
    )
    query_params = {
        "k": [1] * count,
        "first_day": np.arange(count) % 10,
        "last_day": [9] * count,
    }
    queries = pa.table(
        {
            "search": range(count),
            "embedding": random_vectors(count, width),
            **query_params,
        }
    )
    tracemalloc.start()
    accumulator = TopKAccumulator(queries).show(entries)
    retained_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(accumulator.hits()) == count
    assert retained_bytes < 1.5 * count * width * (8 + 4)


def test_matching_peak_memory_does_not_scale_with_saved_searches():
    articles = pa.table(
        {"id": range(64), "embedding": random_vectors(64, width=3, seed=1)}
    )

    def measure_peak_bytes(count: int) -> int:
        # Duplicate each vector to create ties; the later copy has the lower id.
        vectors = pa.concat_arrays([random_vectors(count // 2, width=3)] * 2)
        ids = -np.arange(count)
        searches = pa.table(
            {"request_id": ids, "requests": [2] * count, "embedding": vectors}
        )
        tracemalloc.start()
        matches = alerts._match_articles(articles, searches, 0.8)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        cosines = (to_matrix(articles["embedding"]) @ to_matrix(vectors).T).round(9)
        assert matches["searches"].to_pylist() == list(2 * (cosines >= 0.8).sum(axis=1))
        assert matches["best_request_id"].to_pylist() == [
            ids[c == c.max()].min() for c in cosines
        ]
        return peak_bytes

    assert measure_peak_bytes(100_000) < 1.5 * measure_peak_bytes(10_000)
