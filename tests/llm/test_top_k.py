"""Tests that tiled top-k search matches brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.sql.types import ArrayType

from newsframe.llm.top_k import exact_top_k
from newsframe.schemas import DOUBLE, LONG, record
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, physical_plan, collect_sorted_tuples


def table(spark, vectors, element_type=LONG):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors]
    return with_colliding_columns(
        make_df(spark, rows, record(vec_id=LONG, embedding=ArrayType(element_type)))
    )


def brute_force_top_k(queries, candidates, k, exclude_self):
    hits = []
    for query_id, query in sorted(queries):
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in eligible
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("k, skip_own", [(5, True), (400, False)])
def test_tie_breaking_across_tiles_and_merge_levels(spark, either_scale, k, skip_own):
    rng = random.Random(k)
    vectors = [
        (n, rng.choices(range(-2, 3), k=4) if n % 3 else [2] * 4)
        for n in range(-20, 280)
    ]
    queries = table(spark, vectors[::7])
    candidates = table(spark, vectors)
    hits = exact_top_k(queries, candidates, k, skip_own=skip_own, fan_in=3)
    assert collect_sorted_tuples(hits) == brute_force_top_k(
        vectors[::7], vectors, k, skip_own
    )
    assert "Broadcast" not in physical_plan(hits) and "Join" not in physical_plan(hits)


def test_edge_case_vectors(spark):
    valid = [
        (1, [1.5, 2.0]),
        (2, [-1.0]),
        (3, []),
        (-(2**63), [0.0, 1.0, 4.0]),
        (4, [1.0, 1.0]),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = table(spark, [(4, [7.0, 0.0]), *valid, *invalid, valid[0]], DOUBLE)
    assert collect_sorted_tuples(
        exact_top_k(df, df, 3, skip_own=True)
    ) == brute_force_top_k(valid, valid, 3, True)


def test_scores_are_exact_beyond_double_precision_and_saturate_at_long_max(spark):
    candidates = table(spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])])
    hits = exact_top_k(table(spark, [(0, [2**30, 1])]), candidates, 3)
    assert collect_sorted_tuples(hits) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 1),
        (0, 3, 1, 2**60),
    ]


def test_returns_no_hits_for_empty_input_or_only_self_match(spark):
    single_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    for queries, candidates in [
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ]:
        assert (
            collect_sorted_tuples(exact_top_k(queries, candidates, 5, skip_own=True))
            == []
        )
