"""Tests that tokenization and hashing are independent of a text's position in a batch."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsframe.llm.words import (
    WORD_PATTERN,
    RollingHash,
    TokenizedTexts,
    folded,
    split_text,
    iter_chunk_slices,
    decode_texts,
    verbatim,
)

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \t\n\u00a0", max_size=12), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_word_pattern(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()), verbatim)
    expected = [
        (row, w)
        for row, t in enumerate(texts)
        for w in re.findall(WORD_PATTERN, t or "")
    ]
    actual = [
        words.joined.text[start:end] for start, end in zip(words.starts, words.ends)
    ]
    assert list(zip(words.rows, actual)) == expected
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_chunking_and_splitting_preserve_all_rows_and_words(texts, size):
    column = pa.array(texts, pa.string())
    assert [
        text
        for row_slice in iter_chunk_slices(column, size)
        for text in texts[row_slice]
    ] == texts
    full_text = "".join(filter(None, texts))
    split_words = [
        word
        for _, chunk in split_text(full_text, size)
        for word in re.findall(WORD_PATTERN, chunk)
    ]
    assert split_words == re.findall(WORD_PATTERN, full_text)


def test_rolling_hash_is_position_independent():
    short, long = (
        RollingHash(np.array(v, np.uint64)) for v in ([1, 2, 3], [9, 1, 2, 3, 2, 1])
    )
    assert list(long.every(3) == short.every(3)) == [False, True, False, False]
    assert len(short.every(4)) == len(short.every(9)) == 0


def test_folded_words_ignore_case_and_punctuation():
    words = TokenizedTexts(pa.array(["“Élan”—vital, 2.0", "élan VITAL 2 0"]), folded)
    assert list(words.hashes[:4]) == list(words.hashes[4:])


def test_invalid_utf8_bytes_are_replaced():
    # The input is deliberately invalid UTF-8.
    assert decode_texts(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a\ufffdb",
        "",
    ]
