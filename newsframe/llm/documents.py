"""Document keys, and helpers that join per-document results back to the original rows.

Operators work on narrow tables keyed by `DOC_KEY_COLUMNS`, which keeps text out of their shuffles
and avoids name collisions with the caller's columns. Rows with the same `doc_id` and `text` are the
same document; different texts with the same id are distinguished by a 64-bit hash. A null `doc_id`
is treated as the highest id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.scale.scratch import materialize
from newsframe.scale.sizes import fits_broadcast

DOC_KEY_COLUMNS = ["doc_key", "text_key"]
DOC_KEY_SCHEMA = "doc_key long, text_key long"

_MAX_DOC_ID = 2**63 - 1

# Memory used by one document key in a broadcast hash table.
_DOC_KEY_BYTES = 64


def doc_id() -> Column:
    """Return `doc_id` cast to long, regardless of the input's integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key_exprs() -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`. The keys are never null and sort by id."""
    return [
        F.coalesce(doc_id(), F.lit(_MAX_DOC_ID)).alias("doc_key"),
        F.xxhash64("text", F.isnull("doc_id")).alias("text_key"),
    ]


def attach(docs_df: DataFrame, results_df: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to results on the document key, nesting their columns in the `row` struct."""
    return docs_df.select(*doc_key_exprs(), F.struct("*").alias("row")).join(
        results_df, DOC_KEY_COLUMNS, how
    )


def exclude_documents(docs_df: DataFrame, excluded_keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `excluded_keys_df`.

    If the keys are small enough to broadcast, no text is shuffled.
    """
    return attach(docs_df, _materialize_doc_keys(excluded_keys_df), "left_anti").select(
        "row.*"
    )


def select_distinct_documents(docs_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one row per document key in `wanted`, breaking ties on the remaining columns.

    If the keys are small enough to broadcast, each task shuffles at most one row per selected key
    and no other text.
    """
    dedup_window = Window.partitionBy(DOC_KEY_COLUMNS).orderBy(
        F.col("row").cast("string")
    )
    matched_df = attach(docs_df, _materialize_doc_keys(wanted), "left_semi")
    return (
        matched_df.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )


def _materialize_doc_keys(df: DataFrame) -> DataFrame:
    """Materialize the document key columns, adding a broadcast hint if they are small enough."""
    keys_df = materialize(df.select(DOC_KEY_COLUMNS))
    return (
        F.broadcast(keys_df)
        if fits_broadcast(keys_df, F.lit(_DOC_KEY_BYTES))
        else keys_df
    )
