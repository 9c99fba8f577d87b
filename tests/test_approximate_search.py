"""Approximate search returns complete result lists, exact cosine similarities and high recall."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from newsframe.plans import collection_sql, ingestion, ingestion_sql, questions
from newsframe.plans.workspace import Workspace
from newsframe.scale.scratch import materialize
from newsframe.vectors.index import ALL_CELLS, IndexSearcher, VectorIndex
from newsframe.vectors.nearest import NO_DAY
from newsframe.vectors.related import RELATED_PROBES
from newsframe.vectors.search import SearchSpec, Searcher, semantic_search_since
from newsframe.vectors.tree import (
    LEAF_ROWS,
    CellTree,
    centroids_to_nodes,
    fit_tree_centroids,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    physical_plan,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)


def make_reference_collection(dataset, rows=None):
    embedded = [
        row for row in rows or read_rows(dataset, "article_vectors") if row["embedding"]
    ]
    return brute_force.BruteForceCollection(
        embedded, read_rows(dataset, "token_vectors")
    )


def group_hits_by(result_df, column):
    hits_by_key = defaultdict(list)
    for row in sorted(collect_rows(result_df), key=lambda row: row["rank"]):
        hits_by_key[row[column]].append(row)
    return hits_by_key


def validate_and_score_hits(hits, cosines, collection, url_col="url"):
    """Validate one result list and return whether each hit meets the exact top-5 cosine cutoff."""
    top_indices = brute_force.top_k_indices(cosines, 5)
    exact_cosines = cosines[[collection.places[hit[url_col]] for hit in hits]]
    assert len({hit[url_col] for hit in hits}) == len(hits) == len(top_indices)
    assert [hit["rank"] for hit in hits] == list(range(1, len(hits) + 1))
    assert [hit["cosine"] for hit in hits] == pytest.approx(
        list(exact_cosines), abs=1e-12
    )
    sort_keys = list(zip(-exact_cosines.round(9), [hit[url_col] for hit in hits]))
    assert sort_keys == sorted(sort_keys)
    return [cosine >= cosines[top_indices[-1]] - 1e-6 for cosine in exact_cosines]


def test_daily_refresh_then_search(spark, data_root, tmp_path):
    sample_path = str(data_root / "sf0.01")
    result_df = materialize(ingestion.daily_refresh_then_search(spark, sample_path))
    tables = {
        name: read_rows(sample_path, name)
        for name in ("fact_articles", "token_vectors")
    }
    entries = {
        row["url"]: row | {"run": 0}
        for row in read_rows(sample_path, "article_vectors")
    }
    for run in (1, 2):
        raw_rows = read_rows(sample_path, "raw_articles")
        raw_rows = [
            row
            for row in raw_rows
            if (row["fetched_at"] >= at("2024-03-01")) == (run == 2)
        ]
        write_dataset(tmp_path, **tables, raw_articles=raw_rows)
        loaded = (
            run_sql(tmp_path, ingestion_sql.INGEST_ARTICLES)
            .sort_by("stored_id")
            .to_pylist()
        )
        tables["fact_articles"] = [row | {"id": i} for i, row in enumerate(loaded)]
        embedded = run_sql(
            write_dataset(tmp_path, **tables), collection_sql.REBUILD_COLLECTION
        )
        entries = {
            row["url"]: row | {"run": run} for row in embedded.to_pylist()
        } | entries

        collection = make_reference_collection(sample_path, entries.values())
        in_top_k = []
        hits_by_request = group_hits_by(
            result_df.filter(F.col("run") == run), "request_id"
        )
        for request in read_rows(sample_path, "search_requests"):
            hits = hits_by_request[request["request_id"]]
            in_top_k += validate_and_score_hits(
                hits, collection.cosines(request["query_text"]), collection
            )
            assert all(hit["added_in"] == entries[hit["url"]]["run"] for hit in hits)
        assert np.mean(in_top_k) >= 0.95


def test_index_answers_closely_match_exact_answers(spark, data_root):
    sample_path = str(data_root / "sf0.01")
    exact = collect_sorted_tuples(questions.answer_questions(spark, sample_path))
    approximate = collect_sorted_tuples(
        questions.answer_questions_from_index(spark, sample_path)
    )
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert len(set(approximate) & set(exact)) >= 0.95 * len(exact)


@pytest.fixture(scope="module")
def indexed(spark, data_root):
    workspace = Workspace(spark, str(data_root / "sf0.01"))
    return workspace, workspace.index


def test_adding_vectors_is_idempotent(indexed):
    workspace, index = indexed
    before = collect_sorted_tuples(index.entries.read(), "url", "cell")
    assert index.add(workspace.read("article_vectors")).count() == 0
    tree, entries_df = index.open()
    assert (
        collect_sorted_tuples(entries_df, "url", "cell")
        == collect_sorted_tuples(tree.place(entries_df), "url", "cell")
        == before
    )


def test_probing_all_cells_of_deep_tree_matches_exact_search(spark, indexed):
    workspace, _ = indexed
    index = VectorIndex(spark, workspace.location("deep"), leaf_rows=12, fan_out=5)
    index.add(workspace.read("article_vectors"))
    requests_df = workspace.read("search_requests")
    exact_df = materialize(semantic_search_since(requests_df, workspace.searcher))
    exhaustive_searcher, single_probe_searcher = (
        IndexSearcher(index, workspace.encoder, probes) for probes in (ALL_CELLS, 1)
    )
    assert exhaustive_searcher.tree.depth == 3
    assert_same_rows(
        collect_rows(semantic_search_since(requests_df, exhaustive_searcher)),
        collect_rows(exact_df),
    )
    key_cols = "request_id", "rank"
    assert collect_sorted_tuples(
        semantic_search_since(requests_df, single_probe_searcher), *key_cols
    ) == collect_sorted_tuples(exact_df, *key_cols)


def test_single_and_batched_requests_return_same_hits(indexed):
    workspace, index = indexed
    requests_df = workspace.read("search_requests")
    spec = SearchSpec("request_id", "query_text")
    top_query = (
        requests_df.groupBy("query_text").count().sort("count").tail(1)[0].query_text
    )
    is_top_query = requests_df.query_text == top_query
    searcher = IndexSearcher(index, workspace.encoder, 1)
    single_hits_df = searcher.hits(
        materialize(requests_df.filter(is_top_query).limit(1)), spec
    )
    batch_hits_df = searcher.hits(requests_df, spec).filter(is_top_query)
    assert set(collect_sorted_tuples(single_hits_df, "rank", "url")) == set(
        collect_sorted_tuples(batch_hits_df, "rank", "url")
    )


def test_search_scans_entries_once_without_shuffle_and_returns_full_documents(indexed):
    workspace, index = indexed
    requests_df = workspace.read("search_requests")
    spec = SearchSpec("request_id", "query_text")
    hits_df = IndexSearcher(index, workspace.encoder).hits(
        requests_df, spec, ["document"]
    )
    plan = physical_plan(hits_df)
    plan_above_scan, _, scan = plan.partition("MapInArrow")[2].partition("FileScan")
    assert "Exchange" not in plan_above_scan and "In(cell" in scan.splitlines()[0]
    assert (
        plan.count("FileScan") == 1 + len(index.entries.commits())
        and "CoGroup" not in plan
    )
    stored = set(
        collect_sorted_tuples(workspace.read("article_vectors"), "url", "document")
    )
    assert set(collect_sorted_tuples(hits_df, "url", "document")) <= stored


def test_comparisons_per_article_stay_constant_as_collection_grows(spark):
    def measure_avg_comparisons(num_rows: int) -> float:
        embedding = F.array(*(F.randn(seed * 100).cast("float") for seed in range(8)))
        vectors_df = spark.range(num_rows).select(
            F.col("id").alias("url"), embedding.alias("embedding")
        )
        vectors_df = materialize(vectors_df.withColumn("day", F.lit(NO_DAY)))
        tree = CellTree(centroids_to_nodes(fit_tree_centroids(vectors_df)))
        entries_df = materialize(tree.place(vectors_df))
        query_exprs = (
            "url AS search",
            "day AS first_day",
            "day AS last_day",
            "5 AS k",
            "embedding",
        )
        queries_df = vectors_df.filter("url < 100").selectExpr(
            *query_exprs, f"{RELATED_PROBES} AS probes"
        )
        routed_df = CellTree(tree.counted(entries_df)).route(queries_df)
        return (
            routed_df.select(F.explode("visits").alias("cell"))
            .join(entries_df, "cell")
            .count()
            / 100
        )

    for num_rows in (8000, 80_000):
        assert measure_avg_comparisons(num_rows) == pytest.approx(
            RELATED_PROBES * LEAF_ROWS, rel=0.1
        )


def test_recall_report_matches_measured_recall(indexed):
    workspace, index = indexed
    requests_df = workspace.read("search_requests")
    spec = SearchSpec("request_id", "query_text")
    searcher = IndexSearcher(index, workspace.encoder, probes=2)
    probe_counts = [1, 2, ALL_CELLS]
    one_probe, two_probes, all_cells = collect_rows(
        searcher.recall_report(requests_df, spec, probe_counts).sort("probes")
    )

    exact = set(
        collect_sorted_tuples(
            workspace.searcher.hits(requests_df, spec), "request_id", "url"
        )
    )
    approximate = set(
        collect_sorted_tuples(searcher.hits(requests_df, spec), "request_id", "url")
    )
    assert two_probes["recall"] == pytest.approx(len(approximate & exact) / len(exact))
    assert one_probe["recall"] < two_probes["recall"] < all_cells["recall"] == 1
    assert (
        one_probe["share_compared"]
        < two_probes["share_compared"]
        < all_cells["share_compared"]
        <= 1
    )
