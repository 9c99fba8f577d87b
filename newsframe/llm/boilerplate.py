"""Line-level deduplication: remove lines that appear on many different sites.

A line repeated within one site may be real content. A line shared by many sites is boilerplate,
unless those sites only host duplicates of the same text. Uses only built-in DataFrame functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.documents import DOC_KEY_COLUMNS, attach, doc_key_exprs
from newsframe.scale.joins import deduplicate_by_key, skew_join
from newsframe.scale.scratch import materialize

_TRIM_CHARS = " \t\r\f\v"

# Sketch estimates within this many standard errors of the threshold are verified by an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs_df: DataFrame,
    site_col: Column | str = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct sites.

    Lines are split on line feeds and compared exactly after trimming whitespace. Blank lines are
    always kept. Returns all rows and columns plus `lines_removed`, which overwrites any existing
    column of that name. Null text stays null, and text that is entirely boilerplate becomes ''.
    Null sites count as one site, so duplicate rows and null ids do not affect the counts. Empty
    input returns no rows.

    Texts with the same non-blank lines in the same order are duplicates. They count only toward the
    site with the lowest document id, so a syndicated article is not mistaken for boilerplate.
    """
    lines_df = materialize(hash_lines(docs_df, site_col))
    deduped_df = deduplicate_by_key(
        lines_df.drop("text_key", "position"), ["body", "line"], ["doc_key"]
    )
    deduped_df = materialize(deduped_df.select("doc_key", "site", "line"))
    boilerplate_df = find_boilerplate_lines(deduped_df, min_sites, sketch_bits).select(
        "line"
    )
    removals_df = (
        skew_join(lines_df, materialize(boilerplate_df), ["line"], "doc_key", "inner")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(F.collect_set("position").alias("doomed"))
    )
    joined_df = attach(docs_df, removals_df).withColumn(
        "lines", F.when(F.isnotnull("doomed"), F.split("row.text", "\n"))
    )
    # `array_except` runs in linear time, even when many lines are removed from a long text.
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "doomed"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.col("lines")[position]), "\n"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, "row.text"))
        .withField("lines_removed", F.coalesce(F.array_size("doomed"), F.lit(0)))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def hash_lines(docs_df: DataFrame, site_col: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line: document key, `position`, and `line` and `site` hashes.

    `body` is a hash of all non-blank lines in the document, so duplicate documents share it.
    """
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    lines_df = (
        docs_df.select(
            *doc_key_exprs(),
            F.xxhash64(site_col).alias("site"),
            trimmed_lines.alias("lines")
        )
        .withColumn("body", F.xxhash64(F.array_remove("lines", "")))
        .select(
            *DOC_KEY_COLUMNS,
            "site",
            "body",
            F.posexplode_outer("lines").alias("position", "line")
        )
    )
    return lines_df.filter(F.col("line") != "").withColumn("line", F.xxhash64("line"))


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return the `line` values that occur with at least `min_sites` distinct `site` values.

    Each task builds one HyperLogLog sketch of `2 ** sketch_bits` registers per line, and the
    aggregation merges them, so a line on millions of sites costs one small row per task. Only lines
    whose estimate is near the threshold are counted exactly. The result includes the site count
    (`sites`) and whether that count is `exact`.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts_df = lines_df.groupBy("line").agg(approx_sites.alias("sites"))
    candidates_df = materialize(
        approx_counts_df.filter(F.col("sites") >= min_sites - margin)
    )

    is_above_margin = F.col("sites") > min_sites + margin
    borderline_df = candidates_df.filter(~is_above_margin).select("line")
    exact_counts_df = (
        skew_join(lines_df, borderline_df, ["line"], "doc_key", "inner")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return exact_counts_df.withColumn("exact", F.lit(True)).unionByName(
        candidates_df.filter(is_above_margin).withColumn("exact", F.lit(False))
    )
