"""Convert a task's texts to arrays of character codes and word hashes, in bounded chunks."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate number of characters processed at a time, so that arrays fit in the CPU cache.
TEXT_CHUNK_SIZE = 2**18

# Maps a word character to its code, and a word separator to 0.
CharEncoder = Callable[[str], int]

_WHITESPACE_RE = re.compile(r"[\x20\x09-\x0D]")
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def verbatim(character: str) -> int:
    """Encode a character without normalization, treating ASCII whitespace as a separator."""
    return 0 if _WHITESPACE_RE.match(character) else ord(character) + 1


def folded(character: str) -> int:
    """Encode a case-folded letter, mark or number, treating anything else as a separator."""
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing null with '' and invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def iter_chunk_slices(
    texts: pa.Array, chunk_size: int = TEXT_CHUNK_SIZE
) -> Iterator[slice]:
    """Yield row slices that each hold under `chunk_size` bytes, excluding their first text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying `iter_chunk_slices` to its `text` column."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def split_text(
    text: str, chunk_size: int = 2 * TEXT_CHUNK_SIZE
) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk), splitting at the first whitespace after `chunk_size` characters."""
    start = 0
    while start < len(text):
        whitespace = _WHITESPACE_RE.search(text, start + chunk_size)
        end = whitespace.end() if whitespace else len(text)
        yield start, text[start:end]
        start = end


def encode(text: str, encoder: CharEncoder) -> np.ndarray:
    """Return the code of each character in a non-empty text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    lookup[distinct_points] = [encoder(chr(point)) for point in distinct_points]
    return lookup[code_points]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (range index, position) arrays covering every position in the given ranges."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


class RollingHash:
    """Rabin-Karp rolling hash that gives a 64-bit hash of any subarray in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _ROLLING_HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers[:-1] * values, out=self._sums[1:])
        # Together, these two factors make a subarray's hash independent of its start position.
        self._falling_powers = powers[::-1]
        self._inverse = pow(_ROLLING_HASH_BASE, -len(values), 2**64)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        sums = self._sums[ends] - self._sums[starts]
        return splitmix64_finalize(sums * self._falling_powers[starts] * self._inverse)

    def every(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of `width` values, indexed by start position."""
        return self.between(slice(None, -width), slice(width, None))


class ConcatenatedTexts:
    """Newline-terminated texts joined into one string. Text `i` starts at `offsets[i]`."""

    def __init__(self, texts: pa.Array):
        parts = decode_texts(texts)
        self.text = "\n".join(parts) + "\n"
        self.offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])


class TokenizedTexts:
    """Flat arrays of the words in several texts. Text `i` spans `first[i]` to `first[i + 1]`.

    Stores each word's hash, the row index of its text, and its start and end offsets in `joined`.
    """

    def __init__(self, texts: pa.Array, encoder: CharEncoder):
        self.joined = ConcatenatedTexts(texts)
        results = []
        for offset, chunk in split_text(self.joined.text):
            codes = encode(chunk, encoder)
            boundaries = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False))
            starts, ends = boundaries[::2], boundaries[1::2]
            results.append(
                (
                    RollingHash(codes).between(starts, ends),
                    starts + offset,
                    ends + offset,
                )
            )
        self.hashes, self.starts, self.ends = map(np.concatenate, zip(*results))
        self.first = np.searchsorted(self.starts, self.joined.offsets)
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask, by start position, of the `width`-word windows within a single text."""
        last_rows = self.rows[width - 1 :]
        return self.rows[: len(last_rows)] == last_rows
