"""Clean raw records into articles: deduplicate by url, validate titles and parse dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.dates import date_form, parse_published_date, to_utc_date
from newsframe.functions.text import null_safe_join_key
from newsframe.scale.joins import deduplicate_by_key, skew_join
from newsframe.scale.settings import get_parallelism

# Length limits for stored articles, measured in code points without trimming.
SHORT_TITLE_LENGTH = 10
MAX_SOURCE_LENGTH = 100
MAX_LANGUAGE_LENGTH = 10

ARTICLE_COLUMNS = ("url", "source", "title", "summary", "published_date", "language")

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33

# Positive ids are split into 2**15 ranges of 2**48 ids, each far larger than any load needs.
_ID_RANGES = 2**15
_ID_RANGE_BITS = 48


def bad_title() -> Column:
    """Return whether `title` is null or too short."""
    return ~_is_longer_than("title", SHORT_TITLE_LENGTH)


def defect() -> Column:
    """Return the rejection reason (`bad_title` or `too_long`), or null for a valid record."""
    too_long = _is_longer_than("source", MAX_SOURCE_LENGTH) | _is_longer_than(
        "language", MAX_LANGUAGE_LENGTH
    )
    return F.when(bad_title(), "bad_title").when(too_long, "too_long")


def has_url() -> Column:
    """Return a filter condition that excludes null and empty urls."""
    return F.col("url") != ""


def filter_title_quality(records_df: DataFrame) -> DataFrame:
    """Keep records whose title, source and language pass the length checks."""
    return records_df.filter(defect().isNull())


def normalize_published_date(
    records_df: DataFrame, forms: Sequence[str] | None = None
) -> DataFrame:
    """Add `published_date` and `date_form`; both are null if `published_at` cannot be parsed.

    `forms` restricts the accepted date formats to a subset of `iso`, `feed` and `compact`.
    """
    published_at = F.col("published_at")
    parsed_date = parse_published_date(published_at)
    detected_format = date_form(published_at)
    if forms is not None:
        parsed_date = F.when(detected_format.isin(*forms), parsed_date)
    return records_df.withColumn("published_date", parsed_date).withColumn(
        "date_form", F.when(F.col("published_date").isNotNull(), detected_format)
    )


def dedup_by_url(records_df: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the first record per exact url, adding `url_key` and the record count `copies`.

    Null urls and empty urls form two separate groups.
    """
    return deduplicate_by_key(
        records_df.withColumn("url_key", null_safe_join_key("url")), ["url_key"], order
    )


def clean_articles(records_df: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the articles for an initial load. A url is dropped if its first record is invalid."""
    valid_df = filter_title_quality(dedup_by_url(records_df, order))
    return normalize_published_date(valid_df).select(*ARTICLE_COLUMNS)


def split_url_conflicts(deduped_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add `is_stored` to the result of `dedup_by_url`, using a null-safe join on url."""
    stored_keys_df = stored_df.select(
        null_safe_join_key("url").alias("url_key")
    ).distinct()
    return deduped_df.join(
        stored_keys_df.withColumn("is_stored", F.lit(True)), "url_key", "left"
    ).fillna({"is_stored": False})


def classify_records(
    records_df: DataFrame, stored_df: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate by url and add `outcome`: a rejection reason, `already_stored` or `new`."""
    flagged_df = split_url_conflicts(dedup_by_url(records_df, order), stored_df)
    return flagged_df.withColumn("outcome", _record_outcome(defect()))


def select_new_articles(classified_df: DataFrame) -> DataFrame:
    """Return the records that `classify_records` marked as `new`, in the article schema."""
    new_df = classified_df.filter(F.col("outcome") == "new")
    return normalize_published_date(new_df).select(*ARTICLE_COLUMNS, "seq")


def project_fact_articles(articles_df: DataFrame, first_id: int) -> DataFrame:
    """Add a load timestamp and ids starting at `first_id` to new articles; see `first_free_id`.

    With n partitions, each assigns ids in steps of n from its own offset, so ids stay small and
    unique without a shuffle. The ids are nondeterministic until they are written.
    """
    num_partitions = get_parallelism(articles_df.sparkSession)
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    return articles_df.coalesce(num_partitions).withColumns(
        {
            "id": row_index * num_partitions + F.spark_partition_id() + first_id,
            "created_at": F.current_timestamp(),
        }
    )


def load_count_aggregates(rejected: Column) -> list[Column]:
    """Return aggregate expressions that compute a batch's load counts from deduplicated records."""
    initial_count = F.coalesce(F.sum("copies"), F.lit(0))
    final_count = F.count_if(~rejected)
    return [
        initial_count.alias("initial_count"),
        (initial_count - F.count("*")).alias("url_duplicates"),
        F.count_if(rejected).alias("quality_rejects"),
        final_count.alias("final_count"),
        (initial_count - final_count).alias("duplicates_removed"),
    ]


def ingestion_stats(records_df: DataFrame) -> DataFrame:
    """Compute `load_count_aggregates` per UTC fetch date, ignoring other dates and stored rows."""
    flagged_df = records_df.select(
        to_utc_date("fetched_at").alias("run_date"),
        "url",
        "seq",
        defect().isNotNull().alias("rejected"),
    )
    deduped_df = flagged_df.groupBy("run_date", "url").agg(
        F.min_by("rejected", "seq").alias("rejected"), F.count("*").alias("copies")
    )
    return deduped_df.groupBy("run_date").agg(*load_count_aggregates(F.col("rejected")))


def ingestion_outcomes(records_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """For each distinct `seq`, return the `kept_seq` of its url and its expected load outcome."""
    deduped_df = dedup_by_url(records_df.select("seq", "url", defect().alias("defect")))
    url_outcomes_df = split_url_conflicts(deduped_df, stored_df).select(
        "url_key",
        "url",
        F.col("seq").alias("kept_seq"),
        _record_outcome(F.col("defect")).alias("outcome"),
    )
    record_keys_df = records_df.select(
        "seq", null_safe_join_key("url").alias("url_key")
    )
    joined_df = skew_join(
        record_keys_df.distinct(),
        url_outcomes_df,
        ["url_key"],
        "seq",
        keys_like=record_keys_df,
    )
    outcome = F.when(F.col("seq") == F.col("kept_seq"), F.col("outcome")).otherwise(
        "duplicate"
    )
    return joined_df.select("seq", "url", "kept_seq", outcome.alias("outcome"))


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each non-empty url, in the article schema."""
    valid_df = filter_title_quality(records_df.filter(has_url()))
    latest_df = deduplicate_by_key(valid_df, ["url"], ["fetched_at", "seq"], last=True)
    return normalize_published_date(latest_df).select(*ARTICLE_COLUMNS, "seq")


def compute_article_changes(
    latest_df: DataFrame, stored_df: DataFrame, first_id: int
) -> DataFrame:
    """Compute the changes needed to upsert the result of `get_latest_records`.

    New urls are `inserted`. Stored rows whose title or summary differs are `updated` in those
    two columns. `stored_df` must include every stored row whose url appears in `latest_df`.
    """
    new_df = latest_df.join(stored_df.select("url").distinct(), "url", "left_anti")
    inserts_df = project_fact_articles(new_df, first_id).withColumn(
        "action", F.lit("inserted")
    )

    latest_text_df = latest_df.select("url", F.struct("title", "summary").alias("text"))
    updates_df = (
        skew_join(
            stored_df.filter(has_url()),
            latest_text_df,
            ["url"],
            spread_by="id",
            how="inner",
        )
        .filter(F.struct("title", "summary") != F.col("text"))
        .withColumns({"title": F.col("text.title"), "summary": F.col("text.summary")})
        .withColumn("action", F.lit("updated"))
        .drop("text")
    )
    return inserts_df.unionByName(updates_df)


def first_free_id(max_id: int, stored_df: DataFrame) -> int:
    """Return `max_id + 1`. Scan `stored_df` for an unused id range only if `max_id` is near overflow."""
    if max_id >> _ID_RANGE_BITS < _ID_RANGES - 1:
        return max_id + 1
    used_ranges = (
        stored_df.select(F.shiftright("id", _ID_RANGE_BITS)).distinct().collect()
    )
    free_ranges = set(range(_ID_RANGES)) - {row[0] for row in used_ranges}
    if not free_ranges:
        raise ValueError("the stored ids leave no room for new ones")
    return min(free_ranges) << _ID_RANGE_BITS


def _is_longer_than(column: str, length: int) -> Column:
    return F.coalesce(F.length(column) > length, F.lit(False))


def _record_outcome(rejection_reason: Column) -> Column:
    return F.coalesce(
        rejection_reason, F.when(F.col("is_stored"), "already_stored").otherwise("new")
    )
