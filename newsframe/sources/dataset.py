"""Batch and streaming Parquet readers that always use an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from newsframe import schemas
from newsframe.functions.text import quoted
from newsframe.scale.filesystem import HadoopPath
from newsframe.scale.settings import BATCH_BYTES


@dataclass(frozen=True)
class Dataset:
    """A directory containing each table in `schemas.DATASET_SCHEMAS` as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self.path(name), schemas.DATASET_SCHEMAS[name])


def read_stream(
    spark: SparkSession, path: str, schema: StructType, at_once: bool = False
) -> DataFrame:
    """Stream the Parquet files at or under `path`, oldest first, in size-limited micro-batches.

    With `at_once`, each micro-batch includes all available files. Use this when a job's result
    depends on row order and file modification times do not reflect that order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if not at_once:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.get(spark))
    if HadoopPath(spark, path).is_file():
        # The file source only accepts directories and globs, so match the single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with null."""
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = quoted(field.name) if field.name in existing_columns else "NULL"
        return (
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_expr, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)
