"""Tests that the sparse suffix array finds the same repeated passages as a brute-force search."""

import math
import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from newsframe.llm import queries
from newsframe.llm.suffix_array import (
    remove_repeated_passages,
    build_sparse_suffix_array,
)
from newsframe.llm.words import WORD_PATTERN
from tests.llm.corpus import documents, make_documents, make_edge_case_rows, random_text
from tests.support import physical_plan, read_rows, collect_rows, collect_sorted_tuples


def brute_force_repeated_spans(rows, width) -> list[dict]:
    doc_ids_by_window, parsed = defaultdict(set), []
    for row in rows:
        words = list(re.finditer(WORD_PATTERN, row.get("text") or ""))
        tokens = tuple(word[0] for word in words)
        windows = [
            hash(tokens[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        doc_id = math.inf if row.get("doc_id") is None else row["doc_id"]
        parsed.append((row, doc_id, words, windows))
        for window in windows:
            doc_ids_by_window[window].add(doc_id)

    results = []
    for row, doc_id, words, windows in parsed:
        result = {"doc_id": row.get("doc_id"), "text": row.get("text")}
        repeated_starts = [
            pos
            for pos, window in enumerate(windows)
            if len(doc_ids_by_window[window]) > 1
        ]
        removed_starts = [
            pos
            for pos in repeated_starts
            if min(doc_ids_by_window[windows[pos]]) < doc_id
        ]
        for name, starts in (
            ("repeated", repeated_starts),
            ("removed", removed_starts),
        ):
            covered = sorted({pos + shift for pos in starts for shift in range(width)})
            runs = [
                list(run)
                for _, run in groupby(enumerate(covered), lambda p: p[1] - p[0])
            ]
            result[f"{name}_words"] = len(covered)
            result[f"{name}_spans"] = [
                {"start": words[run[0][1]].start(), "end": words[run[-1][1]].end()}
                for run in runs
            ]
        for span in reversed(result["removed_spans"]):
            result["text"] = (
                result["text"][: span["start"]] + result["text"][span["end"] :]
            )
        results.append(result)
    return results


def assert_matches_brute_force(result, rows, width):
    def sort_key(row):
        return repr((row["doc_id"], row["text"]))

    assert sorted(collect_rows(result), key=sort_key) == sorted(
        brute_force_repeated_spans(rows, width), key=sort_key
    )


def test_sample_data_matches_brute_force(spark, data_root):
    result = queries.passages_removed(spark, data_root / "sf0.01")
    assert_matches_brute_force(result, read_rows(data_root / "sf0.01", "documents"), 50)


def test_removes_only_passages_of_at_least_50_words(spark):
    long = random_text(1, 50)
    short = random_text(2, 49)
    texts = [
        f"{long} a {short}",
        f"b {long.replace(' ', '\n ')} c",
        f"d {short} e",
        short + " f",
    ]
    result = remove_repeated_passages(documents(spark, make_documents(texts)))
    assert collect_sorted_tuples(
        result, "doc_id", "text", "repeated_words", "removed_words"
    ) == [
        (0, texts[0], 50, 0),
        (1, "b  c", 50, 50),
        (2, texts[2], 0, 0),
        (3, texts[3], 0, 0),
    ]


@pytest.mark.parametrize("width, head_words", [(14, 2), (14, 14), (1, 12)])
def test_partial_matches_with_small_vocabulary(
    spark, configure, as_if_large, width, head_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = random.Random(width)
    rows = make_documents(
        " ".join(rng.choices("aé", k=rng.randint(0, 90))) for _ in range(120)
    )
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), width, head_words), rows, width
    )


def test_edge_case_rows_and_high_frequency_passage(spark, as_if_large):
    skewed_texts = [
        f"{random_text(seed, seed % 9)} {random_text(0, 70)} {random_text(-seed, 20)}"
        for seed in range(1, 200)
    ]
    duplicate_texts = [
        random_text(9010, 80),
        random_text(9009, 60),
        random_text(9006, 200_000)[-900:],
        "la " * 300,
    ]
    rows = make_documents(skewed_texts + duplicate_texts) + make_edge_case_rows()
    result = remove_repeated_passages(documents(spark, rows))
    assert_matches_brute_force(result, rows, 50)
    assert "ReusedExchange" in physical_plan(result)


def test_suffix_array_is_sparse_and_sorted(spark):
    docs = documents(
        spark, make_documents(random_text(seed, 2000) for seed in range(10))
    )
    prefixes = [
        row["head"] for row in collect_rows(build_sparse_suffix_array(docs, 50, 12))
    ]
    assert prefixes == sorted(prefixes) and len(prefixes) < 20_000 / 15


def test_empty_input(spark):
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []
