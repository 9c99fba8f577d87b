"""Cross-document passage deduplication using a sparse suffix array.

Every window of `min_words` words has a minimizer: the position in the window whose prefix (the next
`head_words` words) has the lowest hash. Identical windows select the same minimizer, so only the
suffixes at minimizers are indexed, about one in twenty (Grabowski and Raniszewski, "Sampled suffix
array with minimizers", 2017). Each suffix covers a *span*: the union of the windows that chose it.

The suffixes are sorted and each is compared with its neighbors:

- No neighbor has the same prefix: no window in the span is repeated.
- A neighbor matches the entire span: the match extends to both ends of the span.
- A neighbor matches the prefix but not the entire span: the match boundaries are unresolved. The
  prefix is extended left and right to every possible window, and those extensions are compared.

Overlapping matches are merged into passages. The result is the same as comparing all windows,
barring a 128-bit hash collision.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    doc_id,
    doc_key_exprs,
)
from newsframe.llm.words import (
    RollingHash,
    TokenizedTexts,
    to_list_array,
    rechunk_batches,
    expand_ranges,
    verbatim,
)
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import get_parallelism

# `start` and `end` are word offsets, `content` is the span hash, and `head` is the prefix hash.
_SPAN_ROW_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, head long, content long"
_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = (
    "doc_id long, text string, repeated_words long, removed_words long, "
    f"repeated_spans {_SPAN_ARRAY_TYPE}, removed_spans {_SPAN_ARRAY_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, head_words: int = 12
) -> DataFrame:
    """Remove passages from each (`doc_id`, `text`) row that also occur in a lower-id document.

    A passage is `min_words` or more consecutive words. Text is tokenized on ASCII whitespace and
    words must match exactly. Repetition within a single document is not removed. Each output row
    has the `doc_id`, the deduplicated `text`, and the word counts and spans of the passages that
    are `repeated` in any other document and of those that were `removed`. Spans are zero-based,
    end-exclusive character offsets into the original text.

    Null, empty and short texts are returned unchanged. Rows with the same `doc_id` are treated as
    one document, so they are not deduplicated against each other. Rows with a null id are treated
    as one document that sorts last. Other columns are ignored, and empty input yields empty output.
    `head_words` does not affect the result.
    """
    if min_words < 1 or head_words < 1:
        raise ValueError("min_words and head_words must be at least 1")
    # Both joins below use the same projection so that Spark shuffles the text only once.
    texts = docs.select(*doc_key_exprs(), doc_id(), "text")
    suffixes = build_sparse_suffix_array(docs, min_words, min(head_words, min_words))
    comparison_schema = (
        f"{_SPAN_ROW_SCHEMA}, shared boolean, copied boolean, unsettled boolean"
    )
    comparisons = materialize(
        suffixes.mapInArrow(_compare_adjacent_suffixes, comparison_schema)
    )

    unresolved = _collect_spans_per_document(
        comparisons.filter("unsettled"), "start", "end", "head"
    )
    extend_fn = partial(_extend_prefixes, min_words=min_words)
    extensions = texts.join(unresolved, DOC_KEY_COLUMNS).mapInArrow(
        extend_fn, _SPAN_ROW_SCHEMA
    )

    matches = comparisons.drop("unsettled").unionByName(_compare_extensions(extensions))
    matches = _collect_spans_per_document(
        matches.filter("shared"), "start", "end", "copied"
    )
    return texts.join(matches, DOC_KEY_COLUMNS, "left").mapInArrow(
        _remove_copied_spans, _RESULT_SCHEMA
    )


def build_sparse_suffix_array(
    docs: DataFrame, min_words: int, head_words: int
) -> DataFrame:
    """Return the suffixes at minimizer positions, globally sorted across partitions.

    Sorting by hash makes equal suffixes adjacent, just as lexicographic order would. The sort key
    includes the document key so that a very common passage is spread across tasks, avoiding skew.
    """
    sample_fn = partial(_sample_suffixes, min_words=min_words, head_words=head_words)
    suffixes = materialize(
        docs.select(*doc_key_exprs(), "text").mapInArrow(sample_fn, _SPAN_ROW_SCHEMA)
    )
    sort_columns = ["head", "content", *DOC_KEY_COLUMNS, "start"]
    return suffixes.repartitionByRange(*sort_columns).sortWithinPartitions(sort_columns)


def _collect_spans_per_document(spans: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's distinct spans into `stretches`. There are at most a few per word."""
    return spans.groupBy(DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct(*fields)).alias("stretches")
    )


def _compare_extensions(extensions: DataFrame) -> DataFrame:
    """Flag extensions that occur in another document (`shared`) or in a lower-id one (`copied`).

    Equal extensions are first compared within salted groups. Only the lowest document of each group
    is then compared across groups, so no single task receives every occurrence of a hot key.
    """
    salt = F.pmod(
        F.xxhash64(*DOC_KEY_COLUMNS), get_parallelism(extensions.sparkSession)
    )
    salted = extensions.withColumns(
        {"salt": salt, "lowest": F.col("doc_key"), "highest": F.col("doc_key")}
    )
    window = Window.partitionBy("head", "content", "salt")
    min_max_exprs = {
        "lowest": F.min("lowest").over(window),
        "highest": F.max("highest").over(window),
    }
    is_copied = F.col("doc_key") > F.col("lowest")
    salted = salted.withColumns(min_max_exprs).withColumn(
        "salt", F.when(is_copied, F.col("salt"))
    )
    return salted.withColumns(min_max_exprs).select(
        *extensions.columns,
        (F.col("lowest") < F.col("highest")).alias("shared"),
        is_copied.alias("copied"),
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, head_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        tokens = TokenizedTexts(batch["text"], verbatim)
        rolling_hash = RollingHash(tokens.hashes)
        prefix_hashes = rolling_hash.every(head_words)
        window_starts = np.flatnonzero(tokens.fits(min_words))
        minimizers = _sliding_window_argmin(prefix_hashes, min_words - head_words + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
        starts = window_starts[run_starts]
        ends = starts + np.diff(run_starts, append=len(window_starts)) - 1 + min_words
        yield _build_span_batch(
            batch,
            tokens,
            rolling_hash,
            starts,
            ends,
            prefix_hashes[minimizers[run_starts]].view(np.int64),
        )


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's first minimum, comparing the upper 32 bits of each hash."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _compare_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted suffixes with a full-span match (`shared`) or an unresolved one (`unsettled`).

    The first and last prefix of a batch may continue in another batch, so they count as unresolved.
    """
    for batch in batches:
        prefix_hashes, span_hashes, doc_keys = (
            batch[c].to_numpy() for c in ("head", "content", "doc_key")
        )
        is_new_prefix = np.append(True, prefix_hashes[1:] != prefix_hashes[:-1])
        is_new_span = is_new_prefix | np.append(
            True, span_hashes[1:] != span_hashes[:-1]
        )

        min_doc_keys, max_doc_keys = _min_max_per_run(doc_keys, is_new_span)
        is_shared = min_doc_keys < max_doc_keys
        is_copied = min_doc_keys < doc_keys
        is_partial_match = np.less(*_min_max_per_run(span_hashes, is_new_prefix))
        is_partial_match &= np.less(*_min_max_per_run(doc_keys, is_new_prefix))
        is_unresolved = ~is_copied & (
            is_partial_match
            | (prefix_hashes == prefix_hashes[0])
            | (prefix_hashes == prefix_hashes[-1])
        )

        flags = {"shared": is_shared, "copied": is_copied, "unsettled": is_unresolved}
        columns = dict(zip(batch.column_names, batch.columns))
        yield pa.record_batch(columns | flags).filter(is_shared | is_unresolved)


def _min_max_per_run(
    values: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each value, the minimum and maximum of the run it belongs to."""
    starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    return (
        np.minimum.reduceat(values, starts)[run_ids],
        np.maximum.reduceat(values, starts)[run_ids],
    )


def _extend_prefixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend each unresolved prefix to every window of `min_words` words within its span."""
    for batch in rechunk_batches(batches):
        tokens = TokenizedTexts(batch["text"], verbatim)
        starts, ends, prefix_hashes = _flatten_spans(batch, tokens, "head")
        span_indices, window_starts = expand_ranges(
            starts, ends - starts - min_words + 1
        )
        rolling_hash = RollingHash(tokens.hashes)
        yield _build_span_batch(
            batch,
            tokens,
            rolling_hash,
            window_starts,
            window_starts + min_words,
            prefix_hashes[span_indices],
        )


def _remove_copied_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        tokens = TokenizedTexts(
            pc.if_else(batch["stretches"].is_valid(), batch["text"], ""), verbatim
        )
        starts, ends, is_copied = _flatten_spans(batch, tokens, "copied")
        repeated_words, repeated_spans = _merge_spans(tokens, starts, ends)
        removed_words, removed_spans = _merge_spans(
            tokens, starts[is_copied], ends[is_copied]
        )

        cleaned_texts = [None] * len(batch)
        for row in np.flatnonzero(removed_words):
            text = tokens.joined.text[
                tokens.joined.offsets[row] : tokens.joined.offsets[row + 1] - 1
            ]
            boundaries = [
                0,
                *(
                    offset
                    for span in removed_spans[row].as_py()
                    for offset in span.values()
                ),
                None,
            ]
            cleaned_texts[row] = "".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.coalesce(
                    pa.array(cleaned_texts, batch["text"].type), batch["text"]
                ),
                "repeated_words": repeated_words,
                "removed_words": removed_words,
                "repeated_spans": repeated_spans,
                "removed_spans": removed_spans,
            }
        )


def _merge_spans(
    tokens: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent spans and return each text's covered word count and spans."""
    num_positions = len(tokens.hashes) + 1
    num_texts = len(tokens.counts)
    coverage = np.cumsum(
        np.bincount(starts, minlength=num_positions)
        - np.bincount(ends, minlength=num_positions)
    )
    is_covered = coverage[:-1] > 0
    row_labels = np.where(is_covered, tokens.rows, -1)
    first_words = np.flatnonzero(is_covered & (np.diff(row_labels, prepend=-1) != 0))
    last_words = np.flatnonzero(is_covered & (np.diff(row_labels, append=-1) != 0))
    rows = tokens.rows[first_words]
    char_offsets = (
        np.array([tokens.starts[first_words], tokens.ends[last_words]])
        - tokens.joined.offsets[rows]
    )
    spans = pa.StructArray.from_arrays(
        list(char_offsets.astype(np.int32)), ["start", "end"]
    )
    word_counts = np.bincount(tokens.rows[is_covered], minlength=num_texts)
    return word_counts, to_list_array(spans, np.bincount(rows, minlength=num_texts))


def _flatten_spans(
    batch: pa.RecordBatch, tokens: TokenizedTexts, field: str
) -> tuple[np.ndarray, ...]:
    """Flatten `stretches` into batch-level start and end word offsets and the values of `field`."""
    spans = batch["stretches"].flatten()
    span_counts = pc.list_value_length(batch["stretches"]).fill_null(0).to_numpy()
    doc_offsets = np.repeat(tokens.first[:-1], span_counts)
    starts, ends, values = (
        spans.field(name).to_numpy(zero_copy_only=False)
        for name in ("start", "end", field)
    )
    return doc_offsets + starts, doc_offsets + ends, values


def _build_span_batch(
    batch: pa.RecordBatch,
    tokens: TokenizedTexts,
    rolling_hash: RollingHash,
    starts: np.ndarray,
    ends: np.ndarray,
    prefix_hashes: np.ndarray,
) -> pa.RecordBatch:
    rows = tokens.rows[starts]
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}
        | {
            "start": (starts - tokens.first[rows]).astype(np.int32),
            "end": (ends - tokens.first[rows]).astype(np.int32),
            "head": prefix_hashes,
            "content": rolling_hash.between(starts, ends).view(np.int64),
        }
    )
