"""Tests that each corpus pipeline stage removes only the content it targets."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from newsframe.scale.scratch import materialize
from newsframe.schemas import INT, LONG, record
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    random_text,
)
from tests.support import arrow, collect_rows, collect_sorted_tuples

LEAKED_TEXT = random_text(5000, 30)

# Synthetic documents, each with a defect that one stage should filter out.
FLAWED_TEXTS = {
    1000: random_text(1000, 90).replace(" ", " $$$ "),
    1001: "subscribe today",
    1002: random_text(7, 120).replace(" ", "  "),
    1003: f"{random_text(1003, 60)} {LEAKED_TEXT} {random_text(1004, 60)}",
}


def write_tables(data_dir, docs) -> str:
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in range(0, 200, 2)] + [{}]
    pq.write_table(arrow(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        arrow(labels, record(doc_id=LONG, quality=INT)), data_dir / "labels.parquet"
    )
    pq.write_table(
        arrow([{"item_id": 1, "text": LEAKED_TEXT}], BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the stages in order and return the input DataFrame followed by each stage's output."""
    texts = {
        n: random_text(n, 120) + "\nsubscribe today" * (n % 3) for n in range(200)
    } | FLAWED_TEXTS
    texts |= {n: random_text(n, 90).replace(" ", " $$$ ") for n in range(2000, 2030)}
    rows = [
        {"doc_id": n, "text": text, "source": f"s{n % 7}", "n_chars": len(text)}
        for n, text in texts.items()
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), [])
    results = [documents(spark, rows + make_edge_case_rows())]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_drops_its_target_and_keeps_clean_documents(stages):
    for stages_run, docs in enumerate(stages[:-1]):
        remaining_ids = [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                docs.filter("doc_id BETWEEN 0 AND 1999"), "doc_id"
            )
        ]
        assert remaining_ids == [*range(200), *list(FLAWED_TEXTS)[stages_run:]]
        assert docs.dtypes == stages[0].dtypes


def test_n_chars_is_recomputed_after_boilerplate_removal(stages):
    cleaned = collect_sorted_tuples(
        stages[2].filter("doc_id BETWEEN 0 AND 199"), "doc_id", "text", "n_chars"
    )
    assert cleaned == [
        (n, random_text(n, 120), len(random_text(n, 120))) for n in range(200)
    ]


def test_edge_case_rows_are_dropped_at_expected_stages(stages):
    blank_ids_by_stage = [
        collect_sorted_tuples(docs.filter("doc_id IN (9001, 9002)"), "doc_id")
        for docs in stages[1:]
    ]
    assert blank_ids_by_stage == [[(9001,), (9002,)]] * 2 + [[(9001,)]] * 2 + [[]]
    assert [docs.filter("doc_id = 9008").count() for docs in stages[1:5]] == [
        3,
        3,
        2,
        2,
    ]


def test_mixing_upsamples_documents_and_preserves_extra_columns(stages):
    copy_counts = collect_rows(
        stages[5].filter("doc_id BETWEEN 0 AND 199").groupBy("doc_id").count()
    )
    assert max(row["count"] for row in copy_counts) == 2
    assert set(collect_sorted_tuples(stages[5], "row", "`a.b`")) == {("mine", "mine")}


def test_syndicated_article_is_deduplicated_to_one_intact_copy(spark, tmp_path):
    article = "\n".join(random_text(seed, 50) for seed in (100, 101, 102))
    texts = [random_text(n, 120) for n in range(6)] + [article] * 12
    rows = [
        {"doc_id": n, "text": f"{text}\nsubscribe today", "source": f"s{n % 9}"}
        for n, text in enumerate(texts)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, documents(spark, rows), str(tmp_path)
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, materialize(stripped_df), str(tmp_path)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == list(
        enumerate(texts[:7])
    )


def test_pipeline_runs_end_to_end_on_sample_data(spark, data_root):
    mixed_df = corpus_pipeline.run(spark, str(data_root / "sf0.01"))
    first_copies = collect_sorted_tuples(mixed_df.filter("copy = 1"), "text")
    assert 500 < len(first_copies) == len(set(first_copies)) < mixed_df.count()


def test_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, write_tables(tmp_path, [])))
        == []
    )
