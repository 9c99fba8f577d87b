"""Detect license notices in documents using MinHash LSH over sliding windows.

A notice is a small part of a document, so whole-document similarity to any template is low. Instead,
templates are grouped by size, and for each group the text is split into windows with 50% overlap
that are just large enough to contain a notice at any offset. This gives a lower bound on the Jaccard
similarity between a window and a template it contains, which determines the number of LSH bands.
Candidate pairs that share a band are then verified by exact shingle containment.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    doc_id,
    doc_key_exprs,
)
from newsframe.llm.license_notices import LICENSE_TEMPLATES
from newsframe.llm.words import (
    RollingHash,
    TokenizedTexts,
    folded,
    rechunk_batches,
    matrix_to_list_array,
    splitmix64_finalize,
)
from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import BROADCAST_BYTES

_ROWS_PER_BAND = 2

# A notice is still detected if inserted words, such as a name, lengthen it by up to this factor.
_MAX_SPAN_RATIO = 1.25

# Signatures are computed in batches of this many hash values.
_HASHES_PER_BATCH = 2**20

_WINDOW_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, shingles array<long>, bands array<long>"


@dataclass(frozen=True)
class WindowScale:
    """Windowing and hashing parameters for a group of similarly sized templates.

    A window has `2 * stride` shingles of `shingle_words` words. `known` holds the templates' sorted
    shingles, and a window needs at least `fewest` of them to match any template. If `known` is None,
    every shingle counts as known.
    """

    shingle_words: int
    stride: int
    bands: int
    known: np.ndarray | None
    fewest: int

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each row of shingles and return one key per LSH band."""
        salts = np.arange(self.bands * _ROWS_PER_BAND, dtype=np.uint64) + (
            self.stride << 32
        )
        signatures = splitmix64_finalize(
            shingles[:, :, None] ^ splitmix64_finalize(salts)
        ).min(axis=1)
        return signatures.reshape(len(shingles), self.bands, _ROWS_PER_BAND).sum(axis=2)


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the number of bands needed to meet `miss_probability` at this Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return the sorted `licenses` and the `notices` detected in each (`doc_id`, `text`) row.

    `templates` are (license, text) pairs. A notice is a span containing at least `min_containment`
    of a template's shingles; the false negative rate is at most `miss_probability`. A template
    shorter than `shingle_words` words must match in full. Words are case-insensitive runs of letters
    and numbers. Each notice has a `license`, a `containment`, and word offsets `start` (inclusive)
    and `end` (exclusive). Only a template's best match in a document is reported, and it is dropped
    if it overlaps a better match, as happens when versions 2 and 3 of a license share wording.

    Null and empty texts get empty lists. Duplicate rows are preserved, and rows with a null id are
    scanned like any other. Other columns are ignored, and empty input returns no rows.
    """
    if (
        shingle_words < 1
        or not 0 < min_containment <= 1
        or not 0 < miss_probability < 1
    ):
        raise ValueError(
            "a shingle needs a word, and both shares must lie between 0 and 1"
        )
    scales, template_index = _index_templates(
        templates, shingle_words, min_containment, miss_probability
    )
    # Exploding turns each 8-byte band key into a row about five times that size.
    if 5 * template_index.nbytes <= BROADCAST_BYTES.get(docs.sparkSession):
        find_candidates = _find_candidates_by_broadcast
    else:
        find_candidates, scales = _find_candidates_by_shuffle, [
            replace(scale, known=None) for scale in scales
        ]

    texts = docs.select(*doc_key_exprs(), "text")
    windows = texts.mapInArrow(partial(_hash_windows, scales=scales), _WINDOW_SCHEMA)
    candidates = find_candidates(
        windows, docs.sparkSession.createDataFrame(template_index)
    )
    notices_by_doc = (
        _verify_candidates(candidates, min_containment)
        .groupBy(*DOC_KEY_COLUMNS, "template")
        .agg(F.max("notice").alias("notice"))
        .groupBy(DOC_KEY_COLUMNS)
        .agg(F.collect_list("notice").alias("notices"))
    )
    scanned = docs.select(*doc_key_exprs(), doc_id()).join(
        notices_by_doc, DOC_KEY_COLUMNS, "left"
    )
    scanned = scanned.withColumn(
        "notices", _suppress_overlapping_notices(F.coalesce("notices", F.array()))
    )
    licenses = F.array_sort(F.array_distinct("notices.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "notices")


def _find_candidates_by_broadcast(
    windows: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return the (window, template) pairs that share a band, using broadcast joins."""
    return (
        _explode_bands(windows, *DOC_KEY_COLUMNS, "start", "shingles")
        .join(F.broadcast(_explode_bands(templates, "template")), "band")
        .drop("band")
        .distinct()
        .join(F.broadcast(templates.drop("bands")), "template")
    )


def _find_candidates_by_shuffle(windows: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the same pairs as `_find_candidates_by_broadcast`, for any number of templates.

    Signatures are deduplicated before the band join, and shingles are kept out of that shuffle.
    """
    windows = materialize(windows.withColumn("signature", F.xxhash64("bands")))
    templates = materialize(templates)
    signatures = _explode_bands(
        windows.select("signature", "bands").distinct(), "signature"
    )
    pairs = skew_join(
        signatures,
        _explode_bands(templates, "template"),
        ["band"],
        "signature",
        "inner",
    )
    pairs = materialize(pairs.select("signature", "template").distinct())
    candidates = skew_join(
        windows.drop("bands"), pairs, ["signature"], "doc_key", "inner"
    )
    return skew_join(
        candidates, templates.drop("bands"), ["template"], "doc_key", "inner"
    )


def _explode_bands(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, F.explode("bands").alias("band"))


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Filter candidates by containment and add a `notice` struct that sorts by match quality."""
    matched_shingles = F.array_intersect("shingles", "wanted")
    containment = F.array_size(matched_shingles) / F.array_size("wanted")
    first_pos, last_pos = (
        F.array_position("shingles", F.element_at(matched_shingles, i)) for i in (1, -1)
    )
    notice = F.struct(
        containment.alias("containment"),
        F.array_size(matched_shingles).alias("held"),
        (-F.col("template")).alias("listed_first"),
        (-F.col("start") - first_pos).alias("found_first"),
        "license",
        (F.col("start") + first_pos - 1).cast("int").alias("start"),
        (F.col("start") + last_pos - 1 + F.col("shingle_words"))
        .cast("int")
        .alias("end"),
    )
    return candidates.filter(containment >= min_containment).withColumn(
        "notice", notice
    )


def _suppress_overlapping_notices(notices: Column) -> Column:
    """Drop notices that overlap a better match and sort the rest by position.

    There is at most one notice per template.
    """

    def is_best_match(notice: Column) -> Column:
        return ~F.exists(
            notices,
            lambda n: (n > notice) & (n.start < notice.end) & (notice.start < n.end),
        )

    def select_output_fields(notice: Column) -> Column:
        fields = "start", "end", "license", "containment"
        return F.struct(*(notice[name].alias(name) for name in fields))

    return F.array_sort(
        F.transform(F.filter(notices, is_best_match), select_output_fields)
    )


def _index_templates(
    templates: Sequence[tuple[str, str]],
    shingle_words: int,
    min_containment: float,
    miss_probability: float,
) -> tuple[list[WindowScale], pa.Table]:
    """Return the required window scales and a table of each template's shingles and band keys."""
    templates_by_size = defaultdict(dict)
    for template_id, (_, text) in enumerate(templates):
        word_hashes = TokenizedTexts(pa.array([text], pa.string()), folded).hashes
        if width := min(shingle_words, len(word_hashes)):
            max_shingles = math.ceil(len(word_hashes) * _MAX_SPAN_RATIO) - width + 1
            stride = 1 << (max_shingles - 1).bit_length()
            templates_by_size[width, stride][template_id] = np.unique(
                RollingHash(word_hashes).every(width)
            )

    scales, rows = [], []
    for (width, stride), group in templates_by_size.items():
        min_size = min(map(len, group.values()))
        min_overlap = min_containment * min_size
        num_bands = required_band_count(
            min_overlap / (2 * stride + min_size - min_overlap), miss_probability
        )
        known_shingles = np.unique(np.concatenate(list(group.values())))
        scales.append(
            WindowScale(
                width,
                stride,
                num_bands,
                known_shingles,
                max(math.floor(min_overlap), 1),
            )
        )
        for template_id, shingles in group.items():
            band_keys = scales[-1].band_keys(shingles[None])[0].view(np.int64)
            rows.append(
                (
                    template_id,
                    templates[template_id][0],
                    width,
                    shingles.view(np.int64),
                    band_keys,
                )
            )

    hash_list_type = pa.list_(pa.int64())
    scalar_types = {
        "template": pa.int32(),
        "license": pa.string(),
        "shingle_words": pa.int32(),
    }
    schema = pa.schema(
        scalar_types | {"wanted": hash_list_type, "bands": hash_list_type}
    )
    return scales, pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], scales: list[WindowScale]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        words = TokenizedTexts(batch["text"], folded)
        rolling_hash = RollingHash(words.hashes)
        shingles_by_width = {
            width: rolling_hash.every(width)
            for width in {s.shingle_words for s in scales}
        }
        for scale in scales:
            all_starts = _prefilter_windows(
                words, shingles_by_width[scale.shingle_words], scale
            )
            windows_per_batch = math.ceil(
                _HASHES_PER_BATCH / (2 * scale.stride * scale.bands * _ROWS_PER_BAND)
            )
            for offset in range(0, len(all_starts), windows_per_batch):
                starts = all_starts[offset : offset + windows_per_batch]
                row_indices = words.rows[starts]
                # Pad windows that run past the end of the text by repeating the last shingle.
                last_positions = (
                    words.first[row_indices + 1, None] - scale.shingle_words
                )
                positions = np.minimum(
                    starts[:, None] + np.arange(2 * scale.stride), last_positions
                )
                windows = shingles_by_width[scale.shingle_words][positions]
                window_columns = {
                    "start": (starts - words.first[row_indices]).astype(np.int32),
                    "shingles": matrix_to_list_array(windows.view(np.int64)),
                    "bands": matrix_to_list_array(
                        scale.band_keys(windows).view(np.int64)
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
                    | window_columns
                )


def _prefilter_windows(
    words: TokenizedTexts, shingles: np.ndarray, scale: WindowScale
) -> np.ndarray:
    """Return the start offsets of windows with enough template shingles to be a possible match.

    Any other window would fail verification regardless of band collisions, so skipping its
    signature does not affect recall.
    """
    is_known = words.fits(scale.shingle_words)
    if scale.known is not None:
        is_known &= pc.is_in(shingles, pa.array(scale.known)).to_numpy(
            zero_copy_only=False
        )
    positions = np.flatnonzero(is_known)
    text_starts = words.first[words.rows[positions]]
    window_starts = positions - (positions - text_starts) % scale.stride
    prev_window_starts = (window_starts - scale.stride)[window_starts > text_starts]
    starts, match_counts = np.unique(
        np.append(prev_window_starts, window_starts), return_counts=True
    )
    return starts[match_counts >= scale.fewest]
