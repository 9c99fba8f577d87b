"""Test helpers for building small inputs and comparing results."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from newsframe import schemas
from newsframe.scale import settings

# Thresholds low enough that a few hundred rows exercise the code paths designed for billions.
MIN_THRESHOLD_SETTINGS = {
    settings.BROADCAST_BYTES.key: "600",
    settings.TILE_ROWS.key: "16",
    settings.HOT_KEY_ROWS.key: "4",
    settings.BUCKET_BYTES.key: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def arrow(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema):
    """Create a DataFrame from a list of dicts. Missing keys become null."""
    return spark.createDataFrame(arrow(rows, schema), schema)


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_first_sort_key)


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.DATASET_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in schemas.DATASET_SCHEMAS:
            connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 2e-9
) -> None:
    """Assert rows match in any order: floats within `tolerance`, vectors within float32 precision."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert set(columns) == set(expected[0])

    def sort_key(row):
        return _nulls_first_sort_key(
            [row[name] for name in columns if not isinstance(row[name], float | list)]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx(value, tolerance) for name, value in expected_row.items()
            }


def assert_matches_sql(df, data_dir, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _approx(value, tolerance: float):
    if isinstance(value, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance)
    return pytest.approx(value, abs=2e-7) if isinstance(value, list) else value


def _nulls_first_sort_key(values) -> list:
    return [() if value is None else (type(value).__name__, value) for value in values]


def _column_types(table: pa.Table) -> list[tuple]:
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return "list", data_type.value_type
        return "timestamp" if pa.types.is_timestamp(data_type) else data_type

    return [(field.name, normalize_type(field.type)) for field in table.schema]
