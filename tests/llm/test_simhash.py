"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from newsframe.llm import queries
from newsframe.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from newsframe.scale.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    random_text,
    replace_words,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return set(map(frozenset, components.values()))


def brute_force_groups(fingerprints, max_distance=3) -> set[frozenset]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def expected_groups(rows) -> list[dict]:
    doc_fingerprints = [
        (row.get("doc_id"), fingerprint(row.get("text"))) for row in rows
    ]
    component_ids = {}
    for group in brute_force_groups({value for _, value in doc_fingerprints}):
        ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        {"doc_id": d, "fingerprint": f, "component_id": component_ids[f]}
        for d, f in doc_fingerprints
    ]


def test_sample_data_matches_brute_force(spark, data_root):
    expected = expected_groups(read_rows(data_root / "sf0.01", "documents"))
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, data_root / "sf0.01")), expected_hex
    )


def test_edge_case_rows_and_near_duplicates(spark):
    base = random_text(1, 600)
    edited = [replace_words(base, {i * 13: "edit"}) for i in range(40)]
    rows = (
        make_documents([*edited, "ONE", "one two", "One\x0btwo", "É", "é"])
        + make_edge_case_rows()
    )
    actual = collect_rows(near_duplicate_groups(documents(spark, rows)))
    actual_unsigned = [
        row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual
    ]
    assert_same_rows(actual_unsigned, expected_groups(rows))


@pytest.mark.parametrize(
    "distance, bucket_rows", [(3, 1024), (3, 40), (0, 1), (6, 1024)]
)
def test_dense_cluster_components_match_brute_force(
    spark, configure, distance, bucket_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng, fingerprints = random.Random(distance), set()
    for center, size in [(-1, 700), *((rng.getrandbits(63), 4) for _ in range(100))]:
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(((center ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_tuples(
        build_hamming_edges(fingerprints_df, distance, bucket_rows)
    )
    assert find_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )
    assert bucket_rows < len(fingerprints) / 2 or len(edges) < (distance + 1) * len(
        fingerprints
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_deduplication_keeps_one_row_per_group(spark, configure, broadcast):
    if not broadcast:
        configure({BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    duplicates = [
        {"doc_id": doc_id, "text": random_text(2, 50)} for doc_id in (7, None, 3, 3, 5)
    ]
    docs = documents(spark, duplicates + make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, -(2**63), 3, 9001, 9004, 9005, 9006, 9007, 9008, 9008]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]
    if broadcast:
        # Expect a single shuffle, containing only duplicate rows already deduplicated within each task.
        _, shuffle_input_plan = physical_plan(deduplicated_df).split(
            "Exchange hashpartitioning"
        )
        assert re.search(
            "WindowGroupLimit.*Partial.*LeftSemi", shuffle_input_plan, re.DOTALL
        )


def test_empty_input(spark):
    assert collect_sorted_tuples(near_duplicate_groups(documents(spark, []))) == []
