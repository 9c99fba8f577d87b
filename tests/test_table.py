"""Test that table writes are atomic and never delete existing files."""

import dataclasses
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from newsframe.scale.filesystem import HadoopPath
from newsframe.scale.settings import BUCKET_BYTES
from newsframe.schemas import LONG, TEXT, record
from newsframe.sources.table import Table
from tests.support import make_df, physical_plan, collect_sorted_tuples

SCHEMA = record(key=TEXT, value=LONG)
CHANGES_SCHEMA = record(key=TEXT, value=LONG, action=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, key=("key",), lookup="key")


@pytest.fixture
def rows(spark):
    def make_changes_df(*values):
        return make_df(
            spark,
            [dict(zip(CHANGES_SCHEMA.names, row)) for row in values],
            CHANGES_SCHEMA,
        )

    return make_changes_df


def test_missing_table_reads_as_empty(table):
    assert table.read().dtypes == [("key", "string"), ("value", "bigint")]
    assert collect_sorted_tuples(table.read()) == []


def test_append_adds_rows_and_replace_overwrites(table, rows):
    table.append(rows(("a", 1)))
    assert collect_sorted_tuples(table.append(rows(("b", 2)))) == [("b", 2)]
    before_replace_df = table.read()
    table.replace(rows(("c", 3)))
    assert collect_sorted_tuples(table.read()) == [("c", 3)]
    assert collect_sorted_tuples(before_replace_df) == [("a", 1), ("b", 2)]


def test_merges_apply_in_order_and_match_null_keys(table, rows):
    table.append(rows(("a", 1), ("b", 2), (None, 3), ("", 4)))
    table.merge(
        rows(("a", None, "deleted"), (None, 30, "updated"), ("c", 5, "inserted"))
    )
    table.append(rows(("a", 10)))
    table.merge(rows((None, 300, "updated"), ("c", 5, "deleted"), ("d", 6, "updated")))
    expected = [(None, 300), ("", 4), ("a", 10), ("b", 2), ("d", 6)]
    assert collect_sorted_tuples(table.read()) == expected

    table.compact()
    assert collect_sorted_tuples(table.read()) == expected
    assert "Join" not in physical_plan(table.read())
    assert [Path(directory).is_dir() for directory in table.superseded()] == [True] * 4


def test_repeated_merges_trigger_compaction(table, rows, monkeypatch):
    monkeypatch.setattr("newsframe.sources.table.FEWEST_TO_COMPACT", 3)
    for value in range(4):
        table.merge(rows(("a", value, "updated")), label=f"batch {value}")
    table.merge(rows(("a", 0, "updated")), label="batch 0")
    assert [commit.kind for commit in table.commits()] == ["merge"] * 3 + [
        "compact",
        "merge",
    ]
    assert collect_sorted_tuples(table.read()) == [("a", 3)]


def test_small_writes_are_compacted_without_rewriting_large_write(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr("newsframe.sources.table.FEWEST_TO_COMPACT", 3)
    large_df = table.append(spark.range(50_000).selectExpr("id AS key", "id AS value"))
    table.merge(rows(("1", None, "deleted"), ("2", -2, "updated")))
    for i in range(6):
        table.append(rows((f"new {i}", -1)))
    write_dirs = {path.partition("write=")[2][:8] for path in table.read().inputFiles()}
    assert (
        set(large_df.inputFiles()) < set(table.read().inputFiles())
        and len(write_dirs) <= 4
    )
    expected = [("0", 0), ("2", -2), *[(f"new {i}", -1) for i in range(6)]]
    assert collect_sorted_tuples(table.read().filter("value < 3")) == expected


def test_append_with_same_label_is_idempotent(table, rows):
    label = "load 1/2: a.b"
    table.append(rows(("a", 1)), label)
    assert collect_sorted_tuples(table.append(rows(("b", 2)), label)) == [("a", 1)]
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows(("a", 1)))
    failing_col = F.when(
        F.col("id") == 3, F.raise_error("stopped by the test")
    ).otherwise("x")
    with pytest.raises(PySparkException, match="stopped by the test"):
        table.replace(
            spark.range(4).select(failing_col.alias("key"), F.col("id").alias("value")),
            "x",
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.append(rows(("b", 2)), "x")
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    table.append(rows(("c", 3)))
    assert len(table.superseded()) == 1


def test_write_from_stale_snapshot_raises_conflict(table, rows):
    stale_snapshot = table.snapshot()
    table.append(rows(("a", 1)))
    with pytest.raises(RuntimeError, match="another job"):
        stale_snapshot.append(rows(("b", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_plain_parquet_is_read_in_place_and_requires_adopt_to_write(
    spark, table, rows, tmp_path
):
    parquet_dir = tmp_path / "plain"
    rows(("a", 1), ("b", 2)).drop("action").write.partitionBy("key").parquet(
        str(parquet_dir)
    )
    original_files = sorted(parquet_dir.rglob("*"))
    parquet_table = Table(spark, str(parquet_dir), SCHEMA)
    assert collect_sorted_tuples(parquet_table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="adopt"):
        parquet_table.append(rows(("c", 3)))

    table.adopt(str(parquet_dir)).merge(rows(("a", 10, "updated")))
    assert collect_sorted_tuples(table.adopt(str(parquet_dir)).read()) == [
        ("a", 10),
        ("b", 2),
    ]
    assert sorted(parquet_dir.rglob("*")) == original_files


def test_appended_since_returns_none_after_merge(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)))
    table.compact()
    assert collect_sorted_tuples(table.appended_since(1)) == [("b", 2)]
    assert collect_sorted_tuples(table.appended_since(2)) == []
    table.merge(rows(("a", 5, "updated")))
    assert table.appended_since(2) is None


def test_small_batch_lookup_prunes_files_of_large_table(
    spark, table, rows, configure, tmp_path
):
    configure({BUCKET_BYTES.key: 2000})
    large_df = spark.range(9000).selectExpr(
        "nullif(string(id), '0') AS key", "id AS value"
    )
    large_df.write.parquet(str(tmp_path / "plain"))
    table.adopt(str(tmp_path / "plain")).prepare_lookups()
    table.merge(rows(("17", -17, "updated"), ("18", None, "deleted")))

    batch_df = rows(("17",), ("18",), ("4000",), (None,), ("missing",))
    pruned_df = table.read_for(batch_df)
    matched_df = pruned_df.join(
        batch_df, pruned_df.key.eqNullSafe(batch_df.key), "left_semi"
    )
    assert collect_sorted_tuples(matched_df) == [(None, 0), ("17", -17), ("4000", 4000)]
    assert len(pruned_df.inputFiles()) < len(table.read().inputFiles()) / 5


def test_lookups_exclude_superseded_rows_after_compaction(table, rows, configure):
    configure({BUCKET_BYTES.key: 300})
    table = dataclasses.replace(table, lookup="value")
    table.append(rows(*[(str(value), value) for value in range(12)]))
    table.merge(rows(*[(str(value), value, "updated") for value in range(12)]))
    table.compact(since=2)
    for value in range(3):
        matched_df = table.read_for(rows((None, value))).filter(F.col("value") == value)
        assert collect_sorted_tuples(matched_df) == [(str(value), value)]


def test_max_value_is_cached_per_write(table, rows, monkeypatch):
    assert table.highest("value") == 0
    table.append(rows(("a", 7), ("b", None)))
    table.append(rows(("c", 3)))
    assert table.highest("value") == 7
    monkeypatch.delattr(Table, "_scan")
    assert table.highest("value") == 7


def test_first_writer_to_claim_version_keeps_it_after_crash(table, rows, monkeypatch):
    original_create = HadoopPath.create

    def fail_before_commit_marker(path, text=""):
        if "/commits/" in str(path):
            raise OSError("stopped by the test")
        original_create(path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopPath, "create", fail_before_commit_marker)
        table.append(rows(("a", 1)), "first")
    with pytest.raises(RuntimeError, match="another job"):
        table.append(rows(("b", 2)), "second")
    table.append(rows(("b", 2)), "second")
    assert [commit.label for commit in table.commits()] == ["first", "second"]
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
