"""Index maintenance and search avoid unnecessary shuffles."""

from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from newsframe.scale import joins
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from newsframe.schemas import VECTOR
from newsframe.vectors.arrays import to_vectors, normalize_rows
from newsframe.vectors.encoders import TokenEncoder
from newsframe.vectors.index import IndexSearcher, VectorIndex
from newsframe.vectors.search import SearchSpec
from tests.support import collect_sorted_tuples

EMBEDDING_DIM = 128
VECTOR_BYTES = 4 * EMBEDDING_DIM


def make_collection(spark, num_rows: int):
    vectors = to_vectors(
        normalize_rows(np.random.default_rng(0).normal(size=(num_rows, EMBEDDING_DIM)))
    )
    urls = [f"{n:05}" for n in range(num_rows)]
    df = spark.createDataFrame(pa.table({"url": urls, "embedding": vectors}))
    text_cols = dict.fromkeys(
        ("document", "source", "published_date", "title"), F.lit("")
    )
    df = df.withColumns({"embedding": F.col("embedding").cast(VECTOR), **text_cols})
    return materialize(df.coalesce(2))


def measure_shuffle_writes(spark, action) -> tuple[int, int]:
    """Run `action` and return the total shuffle records and bytes written by its jobs."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


@pytest.fixture
def shuffled_joins(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS.key: 100})


@pytest.mark.usefixtures("shuffled_joins")
def test_added_vectors_are_shuffled_once(spark, tmp_path):
    df = make_collection(spark, 2000)
    index = VectorIndex(spark, str(tmp_path))
    index.add(df.filter("url < '00200'"))
    _, shuffle_bytes = measure_shuffle_writes(
        spark, lambda: index.add(df.filter("url >= '00100'"))
    )
    assert collect_sorted_tuples(index.entries.read(), "url") == collect_sorted_tuples(
        df, "url"
    )
    assert 1800 * VECTOR_BYTES < shuffle_bytes < 1.5 * 1800 * VECTOR_BYTES


@pytest.mark.usefixtures("shuffled_joins")
def test_split_by_keys_preserves_all_rows(spark, configure):
    df = make_collection(spark, 100).withColumn("url", F.nullif("url", F.lit("00000")))
    keys_df = spark.createDataFrame(
        [(None,), ("00007",), ("00007",), ("other",)], "url string"
    )
    matched, unmatched = (
        collect_sorted_tuples(split_df, "url")
        for split_df in joins.split_by_keys(df, keys_df)
    )
    assert matched == [(None,), ("00007",)]
    assert unmatched == [
        url for url in collect_sorted_tuples(df, "url") if url not in matched
    ]
    configure({BROADCAST_BYTES.key: 100})
    assert [split_df.count() for split_df in joins.split_by_keys(df, keys_df)] == [
        100,
        0,
    ]


def test_min_date_filter_does_not_shuffle_one_row_per_leaf(spark, tmp_path, configure):
    day = F.date_from_unix_date(F.col("url").cast("int") % 20).cast("string")
    df = make_collection(spark, 2000).withColumn("published_date", day)
    index = VectorIndex(spark, str(tmp_path), leaf_rows=10, fan_out=16)
    index.add(df)
    query_exprs = (
        "5 AS k",
        "int(url) % 21 AS first_day",
        "99 AS last_day",
        "8 AS probes",
    )
    queries_df = df.filter("url < '00200'").selectExpr(
        "binary(url) AS search", "embedding", *query_exprs
    )
    routes = []

    def route_queries():
        routed_df = index.open()[0].route(queries_df)
        routes.append(
            collect_sorted_tuples(routed_df.select("search", F.posexplode("visits")))
        )

    route_queries()
    configure({BROADCAST_BYTES.key: 200 * VECTOR_BYTES})
    shuffle_records, _ = measure_shuffle_writes(spark, route_queries)
    assert 0 < shuffle_records < 5 * 200
    assert routes[0] == routes[1]


@pytest.mark.usefixtures("shuffled_joins")
def test_recall_report_does_not_shuffle_one_row_per_probed_cell(spark, tmp_path):
    df = make_collection(spark, 1000)
    index = VectorIndex(spark, str(tmp_path), leaf_rows=5)
    index.add(df)
    tokens_df = df.withColumn("token", F.translate("url", "0123456789", "abcdefghij"))
    searcher = IndexSearcher(index, TokenEncoder(tokens_df))
    metrics = []

    def run_recall_report():
        report_df = searcher.recall_report(
            tokens_df.drop("embedding"), SearchSpec("url", "token", 1), [1000]
        )
        metrics.extend(
            collect_sorted_tuples(report_df, "recall", "comparisons", "cells_visited")
        )

    shuffle_records, _ = measure_shuffle_writes(spark, run_recall_report)
    [(recall, comparisons, cells_visited)] = metrics
    assert (recall, comparisons) == (1.0, 1000 * 1000)
    assert 0 < shuffle_records < 1000 * cells_visited / 2
