"""Parse JSON article files into raw article records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsframe.scale.scratch import materialize
from newsframe.scale.settings import get_parallelism
from newsframe.schemas import ARTICLE_FIELDS, RAW_ARTICLES, TEXT, record
from newsframe.sources.strict_json import parse_json_bodies

FILE_SCHEMA = ArrayType(record(**dict.fromkeys(ARTICLE_FIELDS, TEXT)))

_FILE_ID_PATTERN = r"/file_id=(-?\d+)(?:\.json|/[^/]+)$"


def parse_article_files(files: DataFrame) -> DataFrame:
    """Parse each file's `body`, replacing it with `records` and `problem` columns.

    A body that is not a single JSON array of objects yields no records. Values are not trimmed,
    and missing fields are null.
    """
    is_object_array = F.forall("content", lambda element: element.isNotNull())
    problem = F.when(is_object_array, None).otherwise(
        F.coalesce("problem", F.lit("malformed"))
    )
    return (
        parse_json_bodies(files, FILE_SCHEMA)
        .withColumns(
            {"records": F.when(is_object_array, F.col("content")), "problem": problem}
        )
        .drop("content")
    )


def read_articles_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `input_dir` recursively into one row per file: `path`, `file_id`, `records`, `problem`.

    `file_id` is null unless the file or its directory is named `file_id=<number>`. Each file is
    read once. Zero-byte files, which Spark lists but does not read, get the problem `empty`.
    """
    text_df = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    bodies_df = text_df.select(
        _normalize_path("_metadata.file_path"), F.col("value").alias("body")
    )
    files_df = materialize(parse_article_files(bodies_df))
    if files_df.count() < len(paths := text_df.inputFiles()):
        paths_df = spark.createDataFrame(pa.table({"path": paths})).select(
            _normalize_path("path")
        )
        empty_files_df = paths_df.join(files_df, "path", "left_anti").withColumn(
            "problem", F.lit("empty")
        )
        files_df = files_df.unionByName(empty_files_df, allowMissingColumns=True)
    return files_df.withColumn(
        "file_id", F.regexp_extract("path", _FILE_ID_PATTERN, 1).try_cast("long")
    )


def read_articles_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw articles from JSON Lines files, which are splittable at any size.

    A malformed line yields an all-null record, which the load step counts and rejects.
    """
    return spark.read.schema(RAW_ARTICLES).json(input_dir, recursiveFileLookup=True)


def land_article_files(files: DataFrame, output_dir: str) -> None:
    """Write an archive table of (`file_id`, `body`) to a new directory, one file per body.

    Uses Spark's writer, so any file system is supported and failed tasks leave no partial output.
    The writer appends a newline to each file, which JSON parsers ignore.
    """
    bodies_df = files.select("file_id", "body").repartition(
        get_parallelism(files.sparkSession), "file_id"
    )
    bodies_df.write.partitionBy("file_id").text(output_dir)


def _normalize_path(path_col: str) -> Column:
    """Strip the empty URI authority that some listings include, as in `file:///a`."""
    return F.regexp_replace(path_col, "^([^/]+)///", "$1/").alias("path")
