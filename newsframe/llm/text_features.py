"""Stylistic text features that are independent of language and topic."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsframe.llm.words import (
    RollingHash,
    TokenizedTexts,
    encode,
    folded,
    split_text,
    iter_chunk_slices,
    matrix_to_list_array,
)

# Additive smoothing keeps very short texts from producing extreme ratios. The pseudocounts are the
# character and word class counts of four words of ordinary prose.
_WORD_SMOOTHING_TOTAL = 4
_CHAR_CLASS_PSEUDOCOUNTS = {
    "letters": 19,
    "capitals": 0,
    "digits": 0,
    "spaces": 4,
    "line_feeds": 0,
    "stops": 1,
    "cries": 0,
    "signs": 0,
}
_WORD_CLASS_PSEUDOCOUNTS = {
    "short": 2,
    "long": 0,
    "stutter": 0,
    "repeated_pairs": 0,
    "repeated_phrases": 0,
}

FEATURE_NAMES = (*_CHAR_CLASS_PSEUDOCOUNTS, *_WORD_CLASS_PSEUDOCOUNTS)

_CHAR_CLASS_INDEX = {name: index for index, name in enumerate(_CHAR_CLASS_PSEUDOCOUNTS)}


def text_features(text: Column | str) -> Column:
    """Compute the feature vector of the full text, in `FEATURE_NAMES` order.

    Each feature is the square root of a character or word class ratio. Returns null for null or
    whitespace-only text.
    """

    @F.arrow_udf("array<float>")
    def text_features_udf(texts: pa.Array) -> pa.Array:
        ratios = np.zeros((len(texts), len(FEATURE_NAMES)), np.float32)
        for chunk in iter_chunk_slices(texts):
            tokens = TokenizedTexts(texts[chunk], folded)
            ratios[chunk] = np.column_stack(
                [_char_class_ratios(tokens), _word_class_ratios(tokens)]
            )
        is_non_blank = pc.match_substring_regex(texts.cast(pa.large_binary()), r"\S")
        return pc.if_else(is_non_blank, matrix_to_list_array(np.sqrt(ratios)), None)

    return text_features_udf(text)


def _char_class_ratios(tokens: TokenizedTexts) -> np.ndarray:
    counts = np.tile(list(_CHAR_CLASS_PSEUDOCOUNTS.values()), (len(tokens.counts), 1))
    row_starts = np.arange(0, counts.size, counts.shape[1])
    for offset, chunk in split_text(tokens.joined.text):
        lengths = np.diff((tokens.joined.offsets - offset).clip(0, len(chunk)))
        flat_indices = np.repeat(row_starts, lengths) + encode(chunk, _classify_char)
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    # Exclude the newline separator added to each text during concatenation.
    counts[:, _CHAR_CLASS_INDEX["line_feeds"]] -= 1
    return counts / counts.sum(axis=1, keepdims=True)


def _word_class_ratios(tokens: TokenizedTexts) -> np.ndarray:
    lengths = tokens.ends - tokens.starts
    rolling_hash = RollingHash(tokens.hashes)
    is_consecutive_repeat = tokens.fits(2) & (tokens.hashes[1:] == tokens.hashes[:-1])
    rows_by_class = [
        tokens.rows[lengths <= 3],
        tokens.rows[lengths >= 12],
        tokens.rows[1:][is_consecutive_repeat],
        _find_repeated_ngram_rows(tokens, rolling_hash, 2),
        _find_repeated_ngram_rows(tokens, rolling_hash, 5),
    ]
    counts = np.column_stack(
        [np.bincount(rows, minlength=len(tokens.counts)) for rows in rows_by_class]
    )
    return (counts + list(_WORD_CLASS_PSEUDOCOUNTS.values())) / (
        tokens.counts[:, None] + _WORD_SMOOTHING_TOTAL
    )


def _find_repeated_ngram_rows(
    tokens: TokenizedTexts, rolling_hash: RollingHash, ngram_size: int
) -> np.ndarray:
    """Return the row index of every n-gram that already occurred earlier in the same text."""
    starts = np.flatnonzero(tokens.fits(ngram_size))
    keys = np.sort(
        tokens.rows[starts] << 40
        | (rolling_hash.every(ngram_size)[starts] >> 24).astype(np.int64)
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 40


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _CHAR_CLASS_INDEX["line_feeds" if character == "\n" else "spaces"]
    if category[0] in "LM":
        return _CHAR_CLASS_INDEX["capitals" if character.isupper() else "letters"]
    if category[0] == "N":
        return _CHAR_CLASS_INDEX["digits"]
    if character in ".,;:'\"()-" or category in ("Pi", "Pf", "Pd"):
        return _CHAR_CLASS_INDEX["stops"]
    return _CHAR_CLASS_INDEX["cries" if character in "!?" else "signs"]
