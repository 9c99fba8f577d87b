"""Task-local similarity search between two blocks of vectors that avoids scoring all pairs.

Probes (the query vectors) are clustered around pivots. By the triangle inequality, a member (a
searched vector) at angle a from a pivot is at least a - b away from a probe at angle b from it,
which prunes most members for the whole cluster at once (Abuzaid et al., "To index or not to index",
2019). The remaining members are scored in float32. Every threshold allows for the worst-case
float32 error, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from newsframe.vectors.arrays import (
    COSINE_DECIMALS,
    group_indices,
    find_nearest_centroids,
    iter_row_chunks,
    to_matrix,
    normalize_rows,
)

# Parallel arrays of probe indices, member indices and cosines.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
NO_PAIRS: Pairs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

# Smaller clusters prune more members, while larger matrix products are more efficient.
_PROBES_PER_PIVOT = 256
_PROBES_PER_PRODUCT = 64

# Number of k-means iterations used to fit the pivots.
_PIVOT_STEPS = 3

# Number of members nearest a pivot that are scored first to bound each probe's k-th best cosine.
_INITIAL_SCAN_SIZE = 512


class Vectors:
    """Unit vectors in float64, with a float32 copy whose cosines are accurate to within `margin`."""

    def __init__(self, exact: np.ndarray, rough: np.ndarray):
        self.exact = exact
        self.rough = rough
        self.margin = (exact.shape[1] + 8) * float(np.finfo(np.float32).eps)

    @classmethod
    def of(cls, rows: pa.Table) -> Vectors:
        exact = normalize_rows(to_matrix(rows["embedding"]))
        return cls(exact, exact.astype(np.float32))

    def __len__(self) -> int:
        return len(self.exact)

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.exact[rows], self.rough[rows])

    def cosines(
        self, rows: np.ndarray, other: Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the float64 cosine of each given pair of rows."""
        result = np.empty(len(rows))
        for chunk in iter_row_chunks(len(rows), self.exact.shape[1]):
            left = self.exact[rows[chunk]]
            right = other.exact[other_rows[chunk]]
            result[chunk] = np.einsum("ij,ij->i", left, right)
        return result


class Probes:
    """Query vectors that are clustered once and can be searched against any number of blocks."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        pivots = vectors.exact[::_PROBES_PER_PIVOT]
        for _ in range(_PIVOT_STEPS):
            self._bunches = group_indices(
                find_nearest_centroids(vectors.rough, pivots.astype(np.float32))
            )
            cluster_sums = [vectors.exact[rows].sum(axis=0) for rows in self._bunches]
            pivots = normalize_rows(np.array(cluster_sums))
        self._pivots = pivots.astype(np.float32)
        self._angles = np.empty(len(vectors))
        for pivot, rows in zip(pivots, self._bunches):
            self._angles[rows] = _cosine_to_angle(vectors.exact[rows] @ pivot)

    def at_least(self, members: Vectors, min_cosine: float) -> Iterator[Pairs]:
        """Yield exactly the pairs whose rounded cosine is at least `min_cosine`.

        The returned cosines are float32.
        """
        for rows, columns, approx_cosines in self.candidates(
            members, np.full(len(self.vectors), min_cosine)
        ):
            is_match = approx_cosines > min_cosine + members.margin
            borderline = np.flatnonzero(~is_match)
            exact_cosines = self.vectors.cosines(
                rows[borderline], members, columns[borderline]
            )
            is_match[borderline] = exact_cosines.round(COSINE_DECIMALS) >= min_cosine
            yield rows[is_match], columns[is_match], approx_cosines[is_match]

    def candidates(
        self, members: Vectors, lower_bounds: np.ndarray, k: np.ndarray | None = None
    ) -> Iterator[Pairs]:
        """Yield pairs that may reach their probe's lower bound and, given `k`, be in its top k.

        Cosines are float32. All pairs for a probe are yielded in the same batch.
        """
        for chunk in iter_row_chunks(len(self._pivots), len(members)):
            for rows, pivot_cosines in zip(
                self._bunches[chunk], self._pivots[chunk] @ members.rough.T
            ):
                thresholds = lower_bounds[rows]
                if (
                    k is not None
                    and np.isinf(thresholds).any()
                    and len(members) > _INITIAL_SCAN_SIZE
                ):
                    closest = members.rough[
                        np.argpartition(-pivot_cosines, _INITIAL_SCAN_SIZE)[
                            :_INITIAL_SCAN_SIZE
                        ]
                    ]
                    thresholds = np.maximum(
                        thresholds,
                        kth_score_lower_bound(
                            self.vectors.rough[rows] @ closest.T, k[rows]
                        ),
                    )
                yield from self._score_bunch(
                    rows, thresholds - members.margin, k, members, pivot_cosines
                )

    def _score_bunch(
        self,
        rows: np.ndarray,
        thresholds: np.ndarray,
        k: np.ndarray | None,
        members: Vectors,
        pivot_cosines: np.ndarray,
    ) -> Iterator[Pairs]:
        """Score a cluster's probes against members, nearest the pivot first, up to their cutoffs."""
        cutoffs = (
            np.cos(np.minimum(self._angles[rows] + _cosine_to_angle(thresholds), np.pi))
            - members.margin
        )
        member_rows = np.flatnonzero(pivot_cosines >= cutoffs.min())
        member_rows = member_rows[np.argsort(-pivot_cosines[member_rows])]
        depths = np.searchsorted(-pivot_cosines[member_rows], -cutoffs, "right")
        sorted_members = members.rough.take(member_rows, axis=0)

        by_depth = np.argsort(depths)[np.count_nonzero(depths == 0) :]
        for start in range(0, len(by_depth), _PROBES_PER_PRODUCT):
            batch = by_depth[start : start + _PROBES_PER_PRODUCT]
            probes, depth = rows[batch], depths[batch[-1]]
            scores = self.vectors.rough[probes] @ sorted_members[:depth].T
            passed = scores >= thresholds[batch, None].astype(np.float32)
            if k is not None and np.count_nonzero(passed) > 3 * k[probes].sum():
                passed &= (
                    scores
                    >= kth_score_lower_bound(scores, k[probes])[:, None]
                    - members.margin
                )
            # Few members pass for any probe, so it is much faster to select those columns first.
            passed_columns = np.flatnonzero(passed.any(axis=0))
            row, column = np.nonzero(passed.take(passed_columns, axis=1))
            yield probes[row], member_rows[passed_columns[column]], scores[
                row, passed_columns[column]
            ]


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def kth_score_lower_bound(scores: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return a close lower bound on each row's k-th highest score, using column group maxima."""
    num_groups = max(128, 4 * int(k.max()))
    group_size = scores.shape[1] // num_groups
    if group_size > 1:
        scores = (
            scores[:, : group_size * num_groups]
            .reshape(len(scores), group_size, num_groups)
            .max(axis=1)
        )
    kth_indices = scores.shape[1] - k
    kth_scores = np.sort(scores, axis=1)[np.arange(len(k)), kth_indices.clip(0)]
    return np.where(kth_indices >= 0, kth_scores, -np.inf)
