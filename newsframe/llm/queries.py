"""Queries that run the corpus operators on a dataset directory. Each takes `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.boilerplate import remove_boilerplate
from newsframe.llm.decontamination import contamination_report
from newsframe.llm.language import train_language_models
from newsframe.llm.licenses import scan_licenses
from newsframe.llm.mixing import plan_mixture
from newsframe.llm.quality import QualityModel, featurize_documents, train_quality_model
from newsframe.llm.simhash import near_duplicate_groups
from newsframe.llm.suffix_array import remove_repeated_passages
from newsframe.llm.top_k import exact_top_k, is_finite

QUALITY_THRESHOLD = 0.3

# Weights cycle through 3, 1, 2 in source order. The budget is 150% of the total word count, with at
# most two copies of each document.
MIXTURE_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout set, which is excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def train_quality_from_labels(
    features_df: DataFrame, labels: DataFrame
) -> QualityModel:
    """Train a quality model on the training split, using documents with quality 1 as positives."""
    return train_quality_model(
        features_df.filter(~held_out()), labels.filter("quality = 1")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower id."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, counting duplicate documents once."""
    docs = read_table(spark, data_dir, "documents")
    return remove_boilerplate(docs.select("doc_id", "source", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th id, quantizing vectors to 1/256."""
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    neighbors = exact_top_k(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own=True
    )
    return neighbors.withColumnRenamed("candidate_id", "vec_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_models(docs.filter(~held_out())).judge(
        docs.select("doc_id", "text")
    )
    return predictions.select("doc_id", held_out(), "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    features_df = featurize_documents(read_table(spark, data_dir, "documents"))
    model = train_quality_from_labels(
        features_df, read_table(spark, data_dir, "labels")
    )
    scored_df = features_df.select(
        "doc_id", held_out(), model.score("features").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item and, if so, which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIXTURE_CONFIG`."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), **MIXTURE_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )
