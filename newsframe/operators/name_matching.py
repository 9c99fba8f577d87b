"""Multi-pattern substring matching: find the names that occur in each text in a single pass.

A join on "contains" would compare every name with every text. Instead, the names are compiled into
an Aho-Corasick automaton, whose cost per text does not depend on the number of names.
"""

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsframe.functions.text import text_digest
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.sizes import fits_broadcast

# Automaton memory usage per character of a name.
_BYTES_PER_CHARACTER = 48

# A name's join key is an n-gram of the largest of these widths that fits in the name.
_NGRAM_WIDTHS = [0, 1, 3, 6]


def match_names(
    df: DataFrame,
    text_col: str,
    names: DataFrame,
    *,
    name: str,
    name_id: str,
    row_id: str
) -> DataFrame:
    """Add `matches`: the `name_id` of every name that is a case-insensitive substring of the text.

    IDs are distinct and unordered; a null text has no matches. If the names are small enough to
    broadcast, no shuffle is needed. Otherwise they are joined to the distinct texts on an n-gram.
    """
    names = names.select(
        F.col(name_id).alias("id"), F.lower(name).alias("name")
    ).dropna()
    if fits_broadcast(
        names, (F.length("name").cast("long") + 1) * _BYTES_PER_CHARACTER
    ):
        return df.withColumn("matches", _match_by_broadcast(F.lower(text_col), names))
    return _match_by_join(df, F.lower(text_col), row_id, names)


def _match_by_broadcast(text: Column, names: DataFrame) -> Column:
    broadcast_automaton = names.sparkSession.sparkContext.broadcast(
        _build_automaton(names.toArrow())
    )

    @F.arrow_udf(ArrayType(names.schema["id"].dataType))
    def find_name_ids(texts: pa.Array) -> pa.Array:
        return _find_matches(texts, *broadcast_automaton.value)

    # Mark the UDF nondeterministic so the optimizer does not repeat it in filters on its result.
    return find_name_ids.asNondeterministic()(text)


def _match_by_join(
    df: DataFrame, text: Column, row_id: str, names: DataFrame
) -> DataFrame:
    """Join each name to the texts containing its rarest n-gram, then verify the full match."""
    texts = df.select(text.alias("text")).dropna().distinct()
    texts = materialize(texts.withColumn("text_key", text_digest("text")))
    width = F.array_max(F.filter(F.lit(_NGRAM_WIDTHS), lambda n: n <= F.length("name")))
    names = materialize(names.withColumn("width", width))

    widths = F.lit([n for (n,) in names.select("width").distinct().collect()])
    postings = texts.withColumn("width", F.explode(widths)).select(
        "text_key", _explode_ngram_hashes("text")
    )
    postings = materialize(postings)
    name_ngrams = names.select("id", "name", _explode_ngram_hashes("name"))
    rarest_ngrams = materialize(
        skew_join(
            name_ngrams, postings.groupBy("gram").count(), ["gram"], spread_by="id"
        )
        .groupBy("id", "name")
        .agg(F.min_by("gram", F.zeroifnull("count")).alias("gram"))
    )
    candidates = materialize(
        skew_join(postings, rarest_ngrams, ["gram"], "text_key", "inner")
    )
    matches_by_text = (
        skew_join(candidates, texts, ["text_key"], "id", "inner")
        .filter(F.contains("text", "name"))
        .groupBy("text_key")
        .agg(F.collect_set("id").alias("matches"))
    )
    keyed = df.withColumn("text_key", text_digest(text))
    return (
        skew_join(keyed, matches_by_text, ["text_key"], spread_by=row_id)
        .withColumn("matches", F.coalesce("matches", F.array()))
        .drop("text_key")
    )


def _explode_ngram_hashes(text_col: str) -> Column:
    """Explode a text into the hashes of its distinct character n-grams of length `width`."""
    ngrams = F.regexp_extract_all(
        text_col, F.format_string("(?s)(?=(.{%d}))", "width"), 1
    )
    return F.explode(
        F.array_distinct(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)))
    ).alias("gram")


def _build_automaton(
    names: pa.Table,
) -> tuple[ahocorasick.Automaton | None, list[int], pa.Array]:
    """Return an automaton mapping names to row indices, the indices of empty names, and the IDs."""
    indices_by_name = defaultdict(list)
    for index, name in enumerate(names["name"].to_pylist()):
        indices_by_name[name].append(index)
    empty_name_indices = indices_by_name.pop("", [])
    automaton = ahocorasick.Automaton()
    for name, indices in indices_by_name.items():
        automaton.add_word(name, indices)
    automaton.make_automaton()
    return (
        (automaton if indices_by_name else None),
        empty_name_indices,
        names["id"].combine_chunks(),
    )


def _find_matches(
    texts: pa.Array | pa.ChunkedArray,
    automaton: ahocorasick.Automaton | None,
    empty_name_indices: list[int],
    ids: pa.Array,
) -> pa.Array:
    match_indices, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        if text is not None:
            match_indices += empty_name_indices
            if automaton is not None:
                match_indices += {
                    index for _, indices in automaton.iter(text) for index in indices
                }
        offsets.append(len(match_indices))
    return pa.ListArray.from_arrays(
        offsets, ids.take(pa.array(match_indices, pa.int64()))
    )
