"""Tests that corpus queries return the same schema and rows as their DuckDB SQL equivalents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsframe.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.boilerplate_removed, queries_sql.BOILERPLATE_REMOVED),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["boilerplate", "embeddings"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    sample_dir = data_root / "sf0.1"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(sample_dir / f"{name}.parquet"))
        expected = pa.table(connection.sql(statement))
    actual = query(spark, str(sample_dir)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
