"""Tests that document keys join back to the correct rows when many rows share a doc_id."""

import pytest
from pyspark.sql import functions as F

from newsframe.llm.documents import doc_key_exprs, exclude_documents


@pytest.mark.parametrize("shared_id", [None, 7])
def test_distinct_texts_with_same_id_do_not_collide(spark, shared_id):
    docs = spark.range(600_000).withColumns(
        {
            "doc_id": F.lit(shared_id).cast("long"),
            "text": F.md5(F.col("id").cast("string")),
        }
    )
    remaining_df = exclude_documents(
        docs, docs.filter("id % 2 = 1").select(*doc_key_exprs())
    )
    assert tuple(remaining_df.agg(F.count("*"), F.max(F.col("id") % 2)).first()) == (
        300_000,
        0,
    )
