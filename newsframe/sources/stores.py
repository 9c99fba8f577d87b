"""The three tables shared across jobs: articles, daily trends and the vector collection."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from newsframe.functions.entities import mention_column_names
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.schemas import ARTICLE_VECTORS, DATE, FACT_ARTICLES, LONG, record
from newsframe.sources.table import Table


def article_table(spark: SparkSession, location: str) -> Table:
    """Return the article table, which includes the `seq` of each article's raw record, if known.

    Files are sorted by date and source to enable data skipping on those columns.
    """
    schema = StructType([*FACT_ARTICLES, *record(seq=LONG)])
    return Table(
        spark, location, schema, ("id",), ("published_date", "source"), lookup="url"
    )


def trends_schema(entities: Sequence[str] = TRACKED_ENTITIES) -> StructType:
    """Build the daily trends schema: date, article count and one mention count per entity."""
    mention_fields = dict.fromkeys(mention_column_names(entities), LONG)
    return record(published_date=DATE, total_articles=LONG, **mention_fields)


def trends_table(
    spark: SparkSession, location: str, entities: Sequence[str] = TRACKED_ENTITIES
) -> Table:
    """Return the daily trends table: one row per publication date, and one for undated articles."""
    return Table(spark, location, trends_schema(entities), key=("published_date",))


def vector_collection(spark: SparkSession, location: str) -> Table:
    """Return the article embeddings table: one row per URL, with its passage and metadata."""
    return Table(
        spark, location, ARTICLE_VECTORS, ("url",), ("published_date",), lookup="url"
    )
