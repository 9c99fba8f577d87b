"""Tests that license notices are detected at any position, without false positives."""

import random

import numpy as np
import pytest

from newsframe.llm import queries
from newsframe.llm.license_notices import LICENSE_TEMPLATES
from newsframe.llm.licenses import WindowScale, required_band_count, scan_licenses
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    random_text,
    replace_words,
)
from tests.support import (
    MIN_THRESHOLD_SETTINGS,
    physical_plan,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)

SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_sample_data_matches_substring_search(spark, data_root):
    expected = {
        row["doc_id"]: [
            spdx for spdx, notice in SAMPLE_NOTICES.items() if notice in row["text"]
        ]
        for row in read_rows(data_root / "sf0.1", "documents")
    }
    scanned = queries.document_licenses(spark, data_root / "sf0.1")
    assert dict(collect_sorted_tuples(scanned, "doc_id", "licenses")) == expected


def test_each_template_matches_only_its_own_license(spark, either_scale):
    texts = [
        f"{random_text(n, n % 70)}\n{text.upper().replace(' ', ' \n# ')} {random_text(-n, n % 3)}"
        for n, (_, text) in enumerate(LICENSE_TEMPLATES)
    ]
    scanned = collect_sorted_tuples(
        scan_licenses(documents(spark, make_documents(texts))), "doc_id", "licenses"
    )
    assert scanned == [(n, [spdx]) for n, (spdx, _) in enumerate(LICENSE_TEMPLATES)]


def test_edited_notices_match_only_at_or_above_containment_threshold(spark):
    # Synthetic license templates.
    templates = [
        (f"L{num_words}", random_text(num_words, num_words))
        for num_words in (9, 29, 54, 130, 700)
    ]
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        notice = rng.choice(templates)[1]
        size = len(notice.split())
        positions = rng.sample(range(size), rng.randint(0, size // 15 + 1))
        edited = replace_words(
            notice, {pos: rng.choice(["", "x", "x y"]) for pos in positions}
        )
        texts.append(f"{random_text(1000 + doc_id, rng.randint(0, 900))} {edited} end")
    expected = [
        (doc_id, name, containment)
        for doc_id, text in enumerate(texts)
        for name, notice in templates
        if (
            containment := len(shingles(text) & shingles(notice))
            / len(shingles(notice))
        )
        >= 0.8
    ]
    scanned = scan_licenses(documents(spark, make_documents(texts)), templates)
    notices = scanned.selectExpr("doc_id", "inline(notices)")
    assert (
        collect_sorted_tuples(notices, "doc_id", "license", "containment") == expected
    )
    assert 100 < len(expected) < 350


def test_results_unchanged_when_templates_exceed_broadcast_limit(spark, configure):
    texts = [
        f"{random_text(n % 7, 40)} {LICENSE_TEMPLATES[n % 5][1]}" for n in range(60)
    ]
    docs = documents(
        spark,
        make_documents([*texts, random_text(1, 90), "", None])
        + [{"text": texts[0]}] * 2,
    )
    expected = sorted(collect_rows(scan_licenses(docs)), key=repr)
    configure(MIN_THRESHOLD_SETTINGS)
    scanned = scan_licenses(docs)
    assert sorted(collect_rows(scanned), key=repr) == expected
    assert sum(bool(row["licenses"]) for row in expected) == 62
    assert "Broadcast" not in physical_plan(scanned)


def test_scattered_template_fragments_do_not_match(spark):
    words = random_text(1, 20).split()
    scattered = f" {random_text(2, 200)} ".join(
        " ".join(words[i : i + 8]) for i in range(0, 16, 4)
    )
    scanned = scan_licenses(
        documents(spark, make_documents([scattered])), [("L", " ".join(words))]
    )
    assert collect_sorted_tuples(scanned, "licenses") == [([],)]


def test_lsh_band_collision_rate_matches_target_recall():
    scale = WindowScale(5, 8, required_band_count(0.2, 0.05), np.zeros(0), 1)
    hashes = np.random.default_rng(1).integers(2**64, size=(2000, 20), dtype=np.uint64)
    has_collision = (
        scale.band_keys(hashes[:, :12]) == scale.band_keys(hashes[:, 8:])
    ).any(axis=1)
    assert has_collision.mean() == pytest.approx(0.95, abs=0.015)


def test_edge_case_rows(spark):
    text = f"{random_text(1, 150_000)} All rights reserved. Released under the MIT License."
    rows = [{"text": text}, {"text": text}, *make_edge_case_rows()]
    scanned = collect_rows(scan_licenses(documents(spark, rows)))
    reserved_notice = {
        "start": 150_000,
        "end": 150_003,
        "license": "LicenseRef-All-Rights-Reserved",
    }
    mit_notice = {"start": 150_003, "end": 150_008, "license": "MIT"}
    expected = [
        notice | {"containment": 1.0} for notice in (reserved_notice, mit_notice)
    ]
    assert [row["notices"] for row in scanned if row["licenses"]] == [
        expected,
        expected,
    ]
    assert len(scanned) == len(rows)


def test_empty_documents_or_blank_templates(spark, either_scale):
    assert collect_sorted_tuples(scan_licenses(documents(spark, []))) == []
    docs = documents(spark, make_documents(["All rights reserved."]))
    assert collect_sorted_tuples(scan_licenses(docs, [("blank", " . ")])) == [
        (0, [], [])
    ]
