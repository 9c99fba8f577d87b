"""Record helpers shared by all sources.

Each parser converts a landed body into a `records` array and a `problem` column, which is null if
parsing succeeded. Invalid bodies are therefore reported as data and never fail a job.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.schemas import ARTICLE_FIELDS, RAW_ARTICLES
from newsframe.sources.dataset import conform_to_schema

# Only Indonesian coverage is requested from feeds and the search service.
DEFAULT_LANGUAGE = "id"


def article_record(**fields: Column) -> Column:
    """Build a struct of the six article fields in `ARTICLE_FIELDS` order."""
    return F.struct(*[fields[name].alias(name) for name in ARTICLE_FIELDS])


def is_blank(body: Column) -> Column:
    """Check whether a body is null, empty or only whitespace."""
    return body.isNull() | ~body.rlike(r"\S")


def explode_records(parsed_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per record with `keep_columns`, a 1-based `position` and the article fields.

    Nulls in `records` are records the parser skipped. They are dropped but still count toward
    `position`.
    """
    return (
        parsed_df.select(
            *keep_columns, F.posexplode_outer("records").alias("place", "record")
        )
        .filter(F.col("record").isNotNull())
        .select(*keep_columns, (F.col("place") + 1).alias("position"), "record.*")
    )


def conform_articles(records_df: DataFrame) -> DataFrame:
    """Conform records to the raw article schema, null-filling missing columns and dropping extras."""
    return conform_to_schema(records_df, RAW_ARTICLES)


def land_records(records_df: DataFrame, raw_folder: str) -> DataFrame:
    """Write the records to a new delivery directory under `raw_folder` and read them back."""
    path = f"{raw_folder}/delivery-{uuid.uuid4().hex}"
    records_df.write.parquet(path)
    return records_df.sparkSession.read.schema(records_df.schema).parquet(path)
