"""Tests that per-task search matches brute force for arbitrary vectors, ties and block splits."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsframe.vectors.arrays import to_vectors, normalize_rows
from newsframe.vectors.pairs import Probes, Vectors
from newsframe.vectors.shortlists import TopKAccumulator
from tests import brute_force

examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)
seeds = st.integers(0, 2**32)


def clustered_vectors(rng, count: int, noise: float) -> np.ndarray:
    """Generate vectors clustered around four fixed centroids; zero noise gives exact duplicates."""
    centroids = np.random.default_rng(0).normal(size=(4, 5))
    return centroids[rng.integers(4, size=count)] + noise * rng.normal(size=(count, 5))


def assert_top_k_is_exact(seed, size, blocks, noise, searches):
    rng = np.random.default_rng(seed)
    vectors = clustered_vectors(rng, size, noise)
    days = rng.integers(4, size=size)
    entries = pa.table(
        {
            "url": [f"{n:04}" for n in range(size)],
            "embedding": to_vectors(vectors),
            "day": days,
        }
    )
    queries = pa.table(
        {
            "search": np.arange(searches),
            "embedding": to_vectors(clustered_vectors(rng, searches, 0.5)),
            "k": rng.choice([1, 3, 4, 5, 20, 2**31 - 1], searches).astype(np.int32),
            "first_day": rng.integers(-1, 3, size=searches),
            "last_day": rng.integers(1, 6, size=searches),
        }
    )
    accumulator = TopKAccumulator(queries)
    for block_indices in np.array_split(rng.permutation(size), blocks):
        accumulator.show(entries.take(block_indices))

    expected = set()
    for query in queries.to_pylist():
        cosines = (
            normalize_rows(vectors) @ normalize_rows(np.array([query["embedding"]]))[0]
        )
        cosines[(days < query["first_day"]) | (days > query["last_day"])] = -np.inf
        expected |= {
            (query["search"], n) for n in brute_force.top_k_indices(cosines, query["k"])
        }
    actual = [
        (hit["search"], int(hit["url"])) for hit in accumulator.hits().to_pylist()
    ]
    assert sorted(actual) == sorted(expected)


@examples
@given(
    seeds, st.integers(1, 700), st.integers(1, 4), st.sampled_from([0, 1e-8, 1e-6, 1])
)
def test_top_k_returns_nearest_entries_in_date_range(seed, size, blocks, noise):
    assert_top_k_is_exact(seed, size, blocks, noise, searches=12)


def test_top_k_is_exact_with_many_pivots():
    assert_top_k_is_exact(seed=1, size=1500, blocks=2, noise=0.3, searches=5000)


@examples
@given(seeds, st.sampled_from([0.8, 0.95]))
def test_similarity_threshold_is_accurate_to_nine_decimals(seed, threshold):
    rng = np.random.default_rng(seed)
    offsets = rng.choice([-1e-3, -1e-8, -6e-10, -4e-10, 0, 1e-8], 50)
    cosines = threshold + offsets
    basis = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    members = np.column_stack([cosines, np.sqrt(1 - cosines**2)]) @ basis
    vector_sets = [
        Vectors.of(pa.table({"embedding": to_vectors(matrix)}))
        for matrix in (basis[:1], members)
    ]
    ((_, matched_indices, _),) = Probes(vector_sets[0]).at_least(
        vector_sets[1], threshold
    )
    assert sorted(matched_indices) == list(np.flatnonzero(offsets > -5e-10))
