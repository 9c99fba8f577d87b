"""Tests that spaced-seed matching finds the same overlaps as a brute-force alignment search."""

import random
import re
from itertools import combinations

import pytest

from newsframe.llm import queries
from newsframe.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    make_documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
    replace_words,
)
from tests.support import make_df, read_rows, collect_sorted_tuples


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return with_colliding_columns(make_df(spark, rows, BENCHMARK_SCHEMA))


def brute_force_overlaps(text: str, item: str) -> list[tuple[int, int]]:
    words = text.split()
    item_words = item.split()
    overlaps = []
    if len(item_words) < 8:
        return [(0, len(words))] if words == item_words else []
    min_matches = min(12, len(item_words) - len(item_words) // 4)
    for shift in range(-len(item_words), len(words)):
        positions = range(max(shift, 0), min(shift + len(item_words), len(words)))
        matches = [pos for pos in positions if words[pos] == item_words[pos - shift]]
        windows = (
            [pos for pos in matches if start <= pos < start + 16] for start in matches
        )
        if covered := [
            pos for window in windows if len(window) >= min_matches for pos in window
        ]:
            overlaps.append((min(covered), max(covered) + 1 - min(covered)))
    return overlaps


def test_overlaps_with_substitutions(spark, either_scale):
    items = [(size, random_text(size, size)) for size in (7, 8, 11, 12, 13, 16, 17, 40)]
    rng, texts = random.Random(1), []
    for doc_id in range(500):
        size, item = rng.choice(items)
        positions = rng.sample(range(size), rng.randint(0, size // 2))
        edited = replace_words(item, dict.fromkeys(positions, "x"))
        passage = " ".join(edited.split()[rng.choice([0, 0, 1, 3]) :])
        texts.append(
            f"{random_text(100 + doc_id, doc_id % 4)} {passage} {random_text(doc_id, doc_id % 3)}"
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        for overlap in brute_force_overlaps(text, item)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, make_documents(texts)), benchmark(spark, items)
    )
    assert (
        collect_sorted_tuples(overlaps_df, "doc_key", "item_id", "first_word", "words")
        == expected
    )
    assert 100 < len(expected) < 400


def test_very_short_items_match_only_whole_lines(spark, either_scale):
    # Synthetic benchmark questions.
    items = [(1, "Who wrote Kato Miren?"), (2, "Sulo"), (3, "Name a river.\nThe Banes")]
    texts = [
        "Who wrote Kato Miren?",
        "a quiz\r\n  WHO wrote kato miren\r\nsulo!\nthe end",
        "first\nName a river.\nThe Banes\nlast",
        "name a river: the Banes",
        "nobody knows who wrote Kato Miren",
        "Who wrote Kato Miren first?",
        "Who wrote Kato Dior?",
        "Name a river.\nThe Banes is none",
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, make_documents(texts)), benchmark(spark, items)
    )
    expected = [(0, 1, 0, 4), (1, 1, 2, 4), (1, 2, 6, 1), (2, 3, 1, 5), (3, 3, 0, 5)]
    assert (
        collect_sorted_tuples(overlaps_df, "doc_key", "item_id", "first_word", "words")
        == expected
    )


def test_short_items_match_with_up_to_a_quarter_of_words_substituted(spark):
    items = {
        size: " ".join(f"w{size}n{pos}" for pos in range(size)) for size in range(8, 16)
    }
    edits = [
        (size, positions)
        for size in items
        for num_substitutions in range(size // 4 + 2)
        for positions in combinations(range(size), num_substitutions)
    ]
    texts = [
        replace_words(items[size], dict.fromkeys(positions, "x"))
        for size, positions in edits
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, make_documents(texts)), benchmark(spark, items.items())
    )
    expected = [
        (n, size)
        for n, (size, positions) in enumerate(edits)
        if len(positions) <= size // 4
    ]
    assert collect_sorted_tuples(overlaps_df, "doc_key", "item_id") == expected


def test_sample_data_matches_exact_12_gram_search(spark, data_root):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[shift:] for shift in range(12))))

    sample_dir = data_root / "sf0.01"
    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in read_rows(sample_dir, "benchmark"))
    )
    expected = {
        r["doc_id"]: bool(extract_ngrams(r["text"]) & benchmark_ngrams)
        for r in read_rows(sample_dir, "documents")
    }
    report = queries.benchmark_leaks(spark, sample_dir)
    assert dict(collect_sorted_tuples(report, "doc_id", "contaminated")) == expected


def test_edge_case_documents_and_benchmark_items(spark):
    short = random_text(1, 20)
    long = random_text(2, 30)
    items = [
        (5, short),
        (5, short),
        (None, short),
        (9, long),
        (7, long),
        (1, None),
        (2, ""),
    ]
    contaminated_rows = [
        {
            "doc_id": 1,
            "text": f"{random_text(3, 150_000)} {short} {long.upper().replace(' ', ',\n')}",
        },
        *[{"text": short}] * 2,
    ]
    docs = documents(spark, contaminated_rows + make_edge_case_rows())
    report = contamination_report(docs, benchmark(spark, items))
    assert collect_sorted_tuples(report.filter("contaminated")) == [
        *[(None, True, 2, None, 20)] * 2,
        (1, True, 4, 7, 30),
    ]
    assert report.count() == docs.count()
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        documents(spark, make_edge_case_rows())
    )


def test_empty_documents_or_benchmark(spark):
    docs = documents(spark, make_documents([random_text(1, 20)]))
    items = benchmark(spark, [(1, random_text(1, 20))])
    assert (
        collect_sorted_tuples(contamination_report(documents(spark, []), items)) == []
    )
    assert collect_sorted_tuples(contamination_report(docs, benchmark(spark, []))) == [
        (0, False, 0, None, 0)
    ]


def test_seed_family_rejects_masks_that_could_miss_an_overlap():
    assert SeedFamily(window=16, substitutions=1, masks=("11111111",))
    with pytest.raises(ValueError, match="miss"):
        SeedFamily(window=15, substitutions=1, masks=("11111111",))
