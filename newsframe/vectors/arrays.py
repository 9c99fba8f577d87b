"""Conversions between embedding columns and NumPy matrices, and related array helpers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cosines are rounded to this many decimals before comparison, so that duplicate vectors tie.
COSINE_DECIMALS = 9

# Maximum number of elements in one matrix product, small enough to fit in the CPU cache.
_MAX_PRODUCT_ELEMENTS = 2**21


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, used to group duplicate embeddings."""
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *columns)), 16, "0") for salt in range(2)
    ]
    return F.unhex(F.concat(*hashes))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix. They must be non-null and of equal dimension."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, mapping all-zero rows to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=pa.array(~matrix.any(axis=1))
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def iter_row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that a matrix product with `num_columns` columns fits in cache."""
    chunk_size = max(_MAX_PRODUCT_ELEMENTS // max(num_columns, 1), 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the unit-length centroid with the highest cosine to each vector."""
    chunks = iter_row_chunks(len(vectors), len(centroids))
    return np.concatenate(
        [(vectors[chunk] @ centroids.T).argmax(axis=1) for chunk in chunks]
    )


def rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about `target_rows` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_indices(*keys: np.ndarray) -> list[np.ndarray]:
    """Return an array of row indices for each distinct combination of the keys."""
    order = np.lexsort(keys)
    is_boundary = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    return np.split(order, np.flatnonzero(is_boundary) + 1) if len(order) else []


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run; True marks the start of a run."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))
