"""Tests that skewed keys are spread across tasks and plans avoid unneeded scans and shuffles."""

import random
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsframe import schemas
from newsframe.operators.name_matching import match_names
from newsframe.plans import ingestion_sql, search_sql
from newsframe.plans.catalog import all_queries
from newsframe.plans.workspace import Workspace
from newsframe.scale.components import connected_components
from newsframe.scale.joins import assign_range_segments, skew_join
from newsframe.scale.scratch import materialize, create_scratch_folder, scratch_scope
from newsframe.scale.settings import TILE_ROWS, get_parallelism
from newsframe.scale.tiles import meet_in_tiles
from newsframe.vectors import nearest
from newsframe.vectors.cells import Cells
from newsframe.vectors.search import SearchSpec
from newsframe.vectors.stories import cluster_stories
from tests.support import (
    assert_matches_sql,
    make_df,
    physical_plan,
    collect_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(3000).withColumn("key", key)


def max_group_size(df, *columns) -> int:
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_spreads_hot_key_across_partitions(spark, lopsided, as_if_large, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("int(id) AS key", "1 AS value")
    joined_df = skew_join(lopsided, lookup_df, ["key"], "id", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        lopsided.join(lookup_df, "key", how)
    )
    partition_ids_df = materialize(joined_df.withColumn("task", F.spark_partition_id()))
    assert max_group_size(partition_ids_df.filter("key = 0"), "task") < 300


def test_splits_hot_key_into_ordered_segments(lopsided, as_if_large):
    segmented_df = assign_range_segments(lopsided, ["key", "id"])
    segments = [
        row[2] for row in collect_sorted_tuples(segmented_df, "key", "id", "segment")
    ]
    assert segments == sorted(segments)
    assert max_group_size(segmented_df, "key", "segment") < 500


def test_tiles_are_bounded_and_cover_each_pair_once(spark, as_if_large):
    def get_tile_sizes(probes, members):
        return pa.table({"probes": [len(probes)], "members": [len(members)]})

    df = spark.range(300).withColumn(
        "block", F.greatest(F.col("id") - 199, F.lit(0)).cast("int")
    )
    schema = schemas.record(probes=schemas.LONG, members=schemas.LONG)
    tile_sizes = collect_sorted_tuples(
        meet_in_tiles(df, df, get_tile_sizes, schema, probe_id="id", member_id="id")
    )
    assert (
        sum(num_probes * num_members for num_probes, num_members in tile_sizes)
        == 200 * 200 + 100
    )
    assert max(map(max, tile_sizes)) <= 32


def test_tile_partition_count_scales_with_row_count(spark, as_if_large, monkeypatch):
    def count_pairs(probes, members):
        return pa.table({"pairs": [len(probes) * len(members)]})

    monkeypatch.setattr("newsframe.scale.tiles._ROWS_PER_TASK", 10, raising=False)
    num_tasks = get_parallelism(spark) + 2
    df = spark.range(5 * num_tasks).withColumn("block", F.col("id"))
    schema = schemas.record(pairs=schemas.LONG)
    tiles_df = meet_in_tiles(df, df, count_pairs, schema, probe_id="id", member_id="id")
    assert tiles_df.rdd.getNumPartitions() == num_tasks
    assert collect_sorted_tuples(tiles_df) == [(1,)] * 5 * num_tasks


def test_probed_cells_contain_all_vectors_above_similarity_threshold(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"id": np.arange(600), "embedding": vectors.tolist()})
    )
    cells = Cells.train(vectors_df, 600, 30)
    probed_cells = cells.within_reach("embedding", F.lit(0.95))
    assignments = collect_sorted_tuples(
        vectors_df.select("id", cells.home("embedding"), probed_cells)
    )
    for i, j in np.argwhere(vectors @ vectors.T >= 0.95):
        assert assignments[j][1] in assignments[i][2]
    assert np.mean([len(row[2]) for row in assignments]) < 10


def test_sampled_score_lower_bounds_preserve_all_hits(
    spark, configure, data_root, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 300, TILE_ROWS.key: 1})
    sampling_spy = MagicMock(wraps=nearest._with_sampled_floors)
    monkeypatch.setattr(nearest, "_with_sampled_floors", sampling_spy)
    dataset_path = str(data_root / "sf0.1")
    result_df = all_queries()["semantic_search_since"](spark, dataset_path)
    assert_matches_sql(result_df, dataset_path, search_sql.SEMANTIC_SEARCH_SINCE)
    sampling_spy.assert_called_once()


def test_connected_components_handles_long_chain_star_and_pairs(spark, either_scale):
    nodes = random.Random(1).sample(range(10_000), 900)
    groups = [nodes[:500], nodes[500:800], *zip(nodes[800::2], nodes[801::2])]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *[(groups[1][0], n) for n in groups[1]],
        *groups[2:],
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row["nodes"] for row in collect_rows(components_df)) == sorted(
        map(sorted, groups)
    )


def test_story_clustering_is_transitive(spark, either_scale):
    def make_entry(url, day, angle):
        vector = [np.cos(angle), np.sin(angle)]
        return {
            "url": url,
            "embedding": vector,
            "source": url[0],
            "published_date": day,
        }

    chain = [make_entry(f"c{n:02}", f"2024-01-{n:02}", 0.3 * n) for n in range(1, 29)]
    duplicates = [make_entry(f"d{n}", "2024-01-05", 1.5) for n in range(200)]
    singletons = [
        make_entry("gap", "2024-01-30", 8.4),
        make_entry("u1", "", 1.5),
        make_entry("u2", "Mon, 08 Ja", 1.5),
    ]
    stories_df = cluster_stories(
        make_df(spark, chain + duplicates + singletons, schemas.ARTICLE_VECTORS)
    )
    assert set(
        collect_sorted_tuples(stories_df, "story_url", "articles", "sources")
    ) == {
        ("c01", 228, 2),
        ("gap", 1, 1),
        ("u1", 1, 1),
        ("u2", 1, 1),
    }


@pytest.mark.parametrize(
    "name, shuffles, unread",
    [
        ("classify_intent", 0, "asked_at"),
        ("clean_articles", 1, None),
        ("ingestion_stats", 2, "summary"),
        ("reconcile_index", 3, "embedding"),
    ],
)
def test_plans_avoid_python_udfs_limit_shuffles_and_prune_columns(
    spark, odd_dataset, name, shuffles, unread
):
    plan = physical_plan(all_queries()[name](spark, odd_dataset))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert "Python" not in plan and "InArrow" not in plan
    assert plan.count("Exchange") <= shuffles
    assert not any(f"{unread}#" in scan for scan in scans)


def test_exact_search_pushes_down_date_filter_and_rank_limit(spark, data_root):
    plan = physical_plan(
        all_queries()["search_as_of_question"](spark, str(data_root / "sf0.01"))
    )
    assert "GreaterThanOrEqual(published_date" in plan and "WindowGroupLimit" in plan


def test_large_k_does_not_shuffle_index_entries(spark, odd_dataset):
    workspace = Workspace(spark, odd_dataset)
    queries_df = spark.sql("SELECT 1 AS id, 'ihsg' AS text")
    hits_df = workspace.searcher.hits(queries_df, SearchSpec("id", "text", k=2**31 - 1))
    assert "CoGroup" not in physical_plan(hits_df)
    assert hits_df.count() == workspace.searcher.entries.count()


def test_matches_many_names_without_replicating_texts(spark, as_if_large):
    rng = random.Random(2)
    texts, names = (
        ["".join(rng.choices("aB\n😀", k=n % 12)) for n in range(150)] for _ in "ab"
    )
    texts_df = spark.createDataFrame(
        [*enumerate(texts), (-1, None)], "id long, text string"
    )
    names_df = spark.createDataFrame(
        list(enumerate(names)), "name_id long, name string"
    )
    matched_df = match_names(
        texts_df, "text", names_df, name="name", name_id="name_id", row_id="id"
    )
    expected = [
        [name_id for name_id, name in enumerate(names) if name in text]
        for text in texts
    ]
    assert collect_sorted_tuples(matched_df.select("id", F.sort_array("matches"))) == [
        (-1, []),
        *enumerate(expected),
    ]
    assert "CoGroup" not in physical_plan(
        matched_df
    ) and "NestedLoop" not in physical_plan(matched_df)


def test_scratch_data_is_written_to_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": tmp_path})
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        materialize(spark.range(3))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert unscoped_df.count() == 3


def test_stores_and_files_work_on_non_default_file_system(
    spark, configure, odd_dataset, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./run", tmp_path.as_uri()
    )
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": "viewfs://lake/run"})
    for name in ("read_article_files", "upsert_edited_articles"):
        result_df = all_queries()[name](spark, odd_dataset)
        assert any(path.startswith("viewfs:") for path in result_df.inputFiles())
        assert_matches_sql(result_df, odd_dataset, getattr(ingestion_sql, name.upper()))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
