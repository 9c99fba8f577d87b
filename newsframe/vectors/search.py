"""Batch semantic search of a vector collection for a DataFrame of query texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.dates import parse_strict_date, to_utc_date
from newsframe.functions.text import fill_template, null_to_empty, text_digest
from newsframe.functions.wording import QUERY, SNIPPET_LENGTH, relevance_score
from newsframe.scale.joins import skew_join
from newsframe.vectors.encoders import Encoder
from newsframe.vectors.nearest import LAST_DAY, NO_DAY, QueryWorkload, nearest

# Number of hits returned when a search does not specify k.
DEFAULT_HITS = 5

# Above this many date ranges, the scan filter uses one covering range instead of listing each.
_MAX_PERIODS = 16

_DISPLAY_FIELDS = ("title", "source", "date", "snippet")


@dataclass(frozen=True)
class SearchSpec:
    """Mapping from a DataFrame's columns to search parameters.

    `row_id` and `text` are column names. `k` is the number of hits; values below 1 return none.
    `days` is the inclusive range of day numbers in which a hit must have been published, such as
    the one returned by `days_since`.
    """

    row_id: str
    text: str
    k: Column | int = DEFAULT_HITS
    days: tuple[Column | int, Column | int] = (NO_DAY, LAST_DAY)

    def terms(self) -> list[Column]:
        """Return the columns that fully determine a row's hits."""
        int_params = {"k": self.k, "first_day": self.days[0], "last_day": self.days[1]}
        int_columns = [
            F.lit(value).cast("int").alias(name) for name, value in int_params.items()
        ]
        return [*int_columns, null_to_empty(self.text).alias("text")]

    def attach(self, df: DataFrame, results: DataFrame, how: str) -> DataFrame:
        """Join the results back to the input rows on the `search` key."""
        keyed_df = df.withColumn("search", _search_key(self.terms()))
        return skew_join(keyed_df, results, ["search"], self.row_id, how).drop("search")


class Searcher:
    """Exact cosine search. Identical searches are deduplicated, so each is encoded and run once.

    Hits include `rank`, `url`, `cosine` and the requested `fields`, which can be `date`, `snippet`,
    `vector` or any column of the collection.
    """

    def __init__(self, collection: DataFrame, encoder: Encoder):
        self.entries = to_search_entries(collection)
        self.encoder = encoder

    def hits(
        self, df: DataFrame, spec: SearchSpec, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per input row and hit."""
        results = self.nearest(self.queries(df, spec), fields)
        return spec.attach(df, results, "inner")

    def hit_lists(
        self, df: DataFrame, spec: SearchSpec, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Return each input row with a `hits` array in rank order, or null if it has no hits."""
        results = self.nearest(self.queries(df, spec), fields)
        return spec.attach(df, collect_hits_per_search(results), "left")

    def queries(self, df: DataFrame, spec: SearchSpec) -> DataFrame:
        """Return the distinct searches as queries for `nearest`, with row counts in `askers`."""
        valid_df = df.select(spec.terms()).filter(
            (F.col("k") > 0) & (F.col("first_day") <= F.col("last_day"))
        )
        distinct_df = valid_df.groupBy(valid_df.columns).agg(
            F.count("*").alias("askers")
        )
        keyed_df = distinct_df.withColumn(
            "search", _search_key(list(map(F.col, valid_df.columns)))
        )
        return embed_queries(keyed_df, "text", "search", self.encoder).select(
            "search", "embedding", "k", "first_day", "last_day", "askers"
        )

    def nearest(self, queries: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
        """Return each query's hits, keyed by `search`. The scan is pruned to the queried dates."""
        vector_bytes = F.lit(8 * self.encoder.width)
        workload = QueryWorkload.of(queries, vector_bytes)
        if not workload.fits_broadcast and workload.most_hits > (
            num_entries := self.entries.count()
        ):
            queries = queries.withColumn("k", F.least("k", F.lit(max(num_entries, 1))))
            workload = QueryWorkload.of(queries, vector_bytes)
        entries = self.entries.filter(_published_within(workload.periods))
        return nearest(queries, select_entry_fields(entries, fields), workload)


def embed_queries(
    df: DataFrame, text_column: str, row_id: str, encoder: Encoder
) -> DataFrame:
    """Add the `embedding` of `text_column`, formatted with the query template."""
    return encoder.encode(df, fill_template(QUERY, text=F.col(text_column)), row_id)


def day_number() -> Column:
    """Return `published_date` as days since the Unix epoch, or `NO_DAY` if missing or invalid."""
    return F.coalesce(
        F.unix_date(parse_strict_date(F.col("published_date"))), F.lit(NO_DAY)
    )


def to_search_entries(collection: DataFrame) -> DataFrame:
    """Drop rows without an embedding and add the `day`, `date` and `snippet` columns."""
    return collection.dropna(subset="embedding").withColumns(
        {
            "day": day_number(),
            "date": F.col("published_date"),
            "snippet": F.substring("document", 1, SNIPPET_LENGTH),
        }
    )


def select_entry_fields(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the columns required for search, plus the `fields` to include in each hit."""
    with_vector = entries.withColumn("vector", F.col("embedding"))
    return with_vector.select("url", "embedding", "day", *fields)


def collect_hits_per_search(hits: DataFrame) -> DataFrame:
    """Return one row per `search` with a `hits` array of at most k elements, in rank order."""
    hit = F.struct(
        "rank", *[name for name in hits.columns if name not in ("search", "rank")]
    )
    return hits.groupBy("search").agg(F.sort_array(F.collect_list(hit)).alias("hits"))


def days_since(date_filter: Column) -> tuple[Column, int]:
    """Convert a start date filter to a range of day numbers.

    Null or '' matches all rows, a valid `yyyy-MM-dd` date matches rows dated on or after it, and
    any other value matches nothing.
    """
    first_day = F.unix_date(parse_strict_date(date_filter))
    return (
        F.when(null_to_empty(date_filter) == "", NO_DAY).otherwise(first_day),
        LAST_DAY,
    )


def build_request_search(since: bool = False) -> SearchSpec:
    """Build the spec for search requests from `n_results` and, if `since` is set, `date_filter`."""
    k = F.coalesce("n_results", F.lit(DEFAULT_HITS))
    days = days_since(F.col("date_filter")) if since else SearchSpec.days
    return SearchSpec("request_id", "query_text", k, days)


def semantic_search(requests: DataFrame, searcher: Searcher) -> DataFrame:
    """Return the `n_results` nearest articles for each search request, one row per hit."""
    return format_hits(searcher.hits(requests, build_request_search(), _DISPLAY_FIELDS))


def semantic_search_since(requests: DataFrame, searcher: Searcher) -> DataFrame:
    """Run `semantic_search` over the articles that match each request's `date_filter`."""
    return format_hits(
        searcher.hits(requests, build_request_search(since=True), _DISPLAY_FIELDS)
    )


def format_hits(hits: DataFrame) -> DataFrame:
    """Select the display columns for search request hits."""
    score = relevance_score("cosine").alias("relevance_score")
    return hits.select(
        "request_id", "rank", "url", "title", "source", "date", score, "snippet"
    )


def search_as_of_question(
    questions: DataFrame, searcher: Searcher, lookback_days: int = 7
) -> DataFrame:
    """Return each question's nearest articles as of the UTC date it was asked.

    Only articles published on that date or in the preceding `lookback_days` days are searched.
    """
    asked_on = F.unix_date(to_utc_date("asked_at"))
    spec = SearchSpec(
        "question_id", "question", days=(asked_on - lookback_days, asked_on)
    )
    return searcher.hits(questions, spec, ["date"]).select(
        "question_id",
        "rank",
        "url",
        relevance_score("cosine").alias("relevance_score"),
        (asked_on - F.unix_date(parse_strict_date(F.col("date")))).alias("age_days"),
    )


def _published_within(periods: list[tuple[int, int]]) -> Column:
    """Build a filter on `published_date` that covers the given periods.

    ISO date strings sort chronologically, so the stored string is compared directly to allow
    predicate pushdown.
    """
    if periods[0][0] == NO_DAY:
        return F.lit(True)
    if len(periods) > _MAX_PERIODS:
        periods = [(periods[0][0], periods[-1][1])]

    def to_iso_date(day: int) -> str:
        ordinal = date(1970, 1, 1).toordinal() + day
        return date.fromordinal(min(max(ordinal, 1), date.max.toordinal())).isoformat()

    return reduce(
        or_,
        (
            F.col("published_date").between(*map(to_iso_date, period))
            for period in periods
        ),
    )


def _search_key(terms: Sequence[Column]) -> Column:
    return text_digest(
        F.concat_ws(" ", *[null_to_empty(term.cast("string")) for term in terms])
    )
