"""Tests that exponentially tilted sampling rates, rounded to whole copies, meet source targets."""

import math
import random
import re
from collections import defaultdict

import pytest

from newsframe.llm import queries
from newsframe.llm.mixing import mix_sources, plan_mixture
from newsframe.llm.words import WORD_PATTERN
from tests.llm.corpus import documents, make_documents, make_edge_case_rows
from tests.support import physical_plan, read_rows, collect_rows, collect_sorted_tuples


def expected_capped_targets(
    sizes: dict, weights: dict, budget: float, cap: int
) -> dict:
    targets, remaining = dict.fromkeys(sizes, 0), budget * sum(sizes.values())
    weights = {
        source: weights[source] for source in sizes if weights.get(source, 0) > 0
    }
    while weights:
        targets |= {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in weights if targets[source] > cap * sizes[source]
            ]
        ):
            break
        for source in over_cap:
            targets[source] = cap * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_balanced(plan: list[dict], weights=None, budget=1.5, cap=2):
    """Assert that a plan meets each source's target. Rows must include `source` and `text`."""
    by_source = defaultdict(list)
    for row in plan:
        assert row["size"] == len(re.findall(WORD_PATTERN, row["text"] or ""))
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= cap
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = weights or {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }

    base_rate = min(budget, 0.9 * cap)
    for source, target in expected_capped_targets(sizes, weights, budget, cap).items():
        rows = by_source[source]
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert [row["target"] for row in rows] == pytest.approx([target] * len(rows))
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, abs=0.51
        )
        size_by_doc = defaultdict(int)
        for row in rows:
            size_by_doc[row["doc_id"], row["text"]] += row["size"]
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(size_by_doc.values()) / 2 + 0.5
        tilts = [
            math.log(r["rate"] / base_rate) / r["size"]
            for r in rows
            if 1e-200 < r["rate"] < cap
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def flat(plan) -> list[dict]:
    return collect_rows(
        plan.select("*", "row.doc_id", "row.source", "row.text").drop("row")
    )


def make_skewed_rows(num_rows: int) -> list[dict]:
    """Build rows with a hot source, heavy-tailed sizes and names that sort differently in UTF-16 and by code point."""
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["B", "a", "", None, "\uff21", "😀", "é"]
    sizes = [int(rng.paretovariate(0.9)) % 3000 for _ in range(num_rows)]
    return [
        row | {"source": rng.choice(sources)}
        for row in make_documents("w " * s for s in sizes)
    ]


def test_sample_data_plan_is_balanced(spark, data_root):
    docs = {row["doc_id"]: row for row in read_rows(data_root / "sf0.01", "documents")}
    plan = collect_rows(queries.source_mixture(spark, data_root / "sf0.01"))
    assert sorted(row["doc_id"] for row in plan) == sorted(docs)
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan)
    assert_balanced([row | docs[row["doc_id"]] for row in plan])


def test_edge_case_plan_is_independent_of_partitioning(spark, as_if_large):
    docs = documents(
        spark,
        make_skewed_rows(1500)
        + make_edge_case_rows()
        + [{"doc_id": -1, "source": "wordless"}],
    )
    plan = plan_mixture(docs, **queries.MIXTURE_CONFIG)
    assert_balanced(flat(plan))
    assert "Python" not in physical_plan(plan) and "Arrow" not in physical_plan(plan)

    mixed_df = mix_sources(docs.repartition(7), **queries.MIXTURE_CONFIG)
    assert mixed_df.columns == [*docs.columns, "copy"]
    expected_df = plan.filter("copies > 0").selectExpr(
        "row.doc_id", "explode(sequence(1, copies))"
    )
    assert collect_sorted_tuples(mixed_df, "doc_id", "copy") == collect_sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize("budget, cap", [(0.05, 1), (9.0, 4)])
def test_explicit_weights_with_tiny_and_infeasible_budgets(spark, budget, cap):
    weights = {"hot": 1.0, "a": 2.5, None: 1.0, "B": 0.0, "é": -1.0, "absent": 5.0}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    plan = plan_mixture(
        documents(spark, make_skewed_rows(600)), weights_df, budget, cap
    )
    assert_balanced(flat(plan), weights, budget, cap)


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(
            mix_sources(documents(spark, []), **queries.MIXTURE_CONFIG)
        )
        == []
    )
