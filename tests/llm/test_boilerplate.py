"""Test that a line is removed if and only if it appears on enough distinct sites."""

from pyspark.sql import functions as F

from newsframe.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import physical_plan, collect_sorted_tuples


def test_removes_only_lines_that_reach_min_sites(spark, either_scale):
    pages = [
        (1, "a", "menu\nours\n\nthanks\nmenu", "ours\n\nthanks", 2),
        (2, "a", "ours\nthanks\n", "ours\nthanks\n", 0),
        (2, "a", "ours\nmenu\n", "ours\n", 1),
        (3, "b", " menu\r\n\nthanks\nMenu", "\nthanks\nMenu", 1),
        (4, None, "menu", "", 1),
        (4, None, "menu", "", 1),
        (None, None, "\nmenu\nlast", "\nlast", 1),
    ]
    docs = documents(
        spark, [dict(zip(("doc_id", "source", "text"), page)) for page in pages]
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    actual = collect_sorted_tuples(cleaned, "doc_id", "text", "lines_removed")
    assert sorted(actual, key=repr) == sorted(
        ((page[0], *page[3:]) for page in pages), key=repr
    )
    assert "Python" not in physical_plan(cleaned) and "Arrow" not in physical_plan(
        cleaned
    )


def test_duplicate_texts_count_as_one_site(spark, either_scale):
    duplicates = [(1, "c"), (2, "a"), (2, "b"), (3, "d"), (None, "e"), (None, None)]
    pages = [
        (*duplicate, "head\nbody\nmenu", "head\nbody") for duplicate in duplicates
    ] + [
        (4, "f", "head\r\nbody\r\nmenu", "head\r\nbody\r"),
        (5, "g", "head\n\n body\nmenu\n", "head\n\n body\n"),
        (6, "a", "head\nours\nmenu", "head\nours"),
        (7, "b", "theirs\nmenu", "theirs"),
    ]
    docs = documents(
        spark, [dict(zip(("doc_id", "source", "text"), page)) for page in pages]
    )
    actual = collect_sorted_tuples(
        remove_boilerplate(docs, min_sites=3), "doc_id", "source", "text"
    )
    assert sorted(actual, key=repr) == sorted(
        ((*page[:2], page[3]) for page in pages), key=repr
    )


def test_uses_exact_counts_near_threshold_and_sketches_otherwise(spark):
    site_counts = [10, 1999, 2000, 2001, 9000]
    lines = spark.range(1).select(F.explode(F.lit(site_counts)).alias("line"))
    lines = lines.withColumn(
        "doc_key", F.explode(F.sequence(F.lit(1), 2 * F.col("line")))
    )
    lines = lines.withColumn(
        "site", F.xxhash64(F.col("doc_key") % F.col("line"))
    ).repartition(8)
    *exact_rows, (line, estimate, is_exact) = collect_sorted_tuples(
        find_boilerplate_lines(lines, min_sites=2000)
    )
    assert exact_rows == [(2000, 2000, True), (2001, 2001, True)]
    assert (line, is_exact) == (9000, False) and abs(estimate - 9000) < 1500


def test_preserves_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    cleaned = remove_boilerplate(docs.withColumn("lines_removed", F.lit("mine")))
    assert collect_sorted_tuples(cleaned) == collect_sorted_tuples(
        docs.withColumn("lines_removed", F.lit(0))
    )


def test_cleans_long_text_that_is_half_boilerplate(spark):
    unique_lines = [str(i) for i in range(100_000)]
    rows = [
        {"doc_id": 1, "source": "a", "text": "\nad\n".join(unique_lines)},
        {"source": "b", "text": "ad"},
    ]
    cleaned = remove_boilerplate(documents(spark, rows), min_sites=2)
    assert collect_sorted_tuples(cleaned, "text") == [("",), ("\n".join(unique_lines),)]


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(remove_boilerplate(documents(spark, []))) == []
