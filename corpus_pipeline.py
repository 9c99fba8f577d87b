"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory
containing `documents`, `labels` and `benchmark`. All stages but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.boilerplate import remove_boilerplate
from newsframe.llm.decontamination import drop_contaminated
from newsframe.llm.mixing import mix_sources
from newsframe.llm.quality import drop_low_quality, featurize_documents
from newsframe.llm.queries import (
    MIXTURE_CONFIG,
    QUALITY_THRESHOLD,
    held_out,
    train_quality_from_labels,
    read_table,
)
from newsframe.llm.simhash import drop_near_duplicates
from newsframe.scale.scratch import create_scratch_folder, scratch_scope
from newsframe.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null and blank texts are kept. If no document is labelled good, nothing is dropped.
    """
    features_df = featurize_documents(docs.filter(~held_out()))
    model = train_quality_from_labels(features_df, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left empty as a result.

    Duplicate texts count as one source, so they are left for the next stage to deduplicate.
    `n_chars` is recomputed for modified texts. Null or blank input texts pass through unchanged.
    """
    wrapped_df = docs.select(
        "doc_id", "source", "text", F.struct("*").alias("original")
    )
    is_modified = F.col("lines_removed") > 0
    cleaned_df = remove_boilerplate(wrapped_df).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(
            F.col("original.n_chars")
        )
        row = row.withField("n_chars", length)
    return cleaned_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights; `copy` indexes the repeats.

    Null and empty texts are dropped, and a null source is treated as a separate source.
    """
    return mix_sources(docs, **MIXTURE_CONFIG)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Stage outputs are written under `spark.checkpoint.dir`; other temp files are deleted per stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    results_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{results_dir}/{name}")
        docs = spark.read.parquet(f"{results_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the dataset folder")
    parser.add_argument("output", help="a new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
