"""Partition the vector space into Voronoi cells, each holding the vectors nearest to its centroid.

The cells distribute the work of exact operators. The partitioning never affects results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.scale.scratch import cached
from newsframe.vectors.arrays import (
    find_nearest_centroids,
    iter_row_chunks,
    to_matrix,
    normalize_rows,
)

# The centroids are broadcast, so their number is capped regardless of data size.
MAX_CELLS = 2**16

_SEED = 7

# Target number of distance computations per task in one k-means iteration.
_DISTANCES_PER_TASK = 500_000

# Allows for cosine rounding and double-precision floating-point error.
_TOLERANCE = 2e-9


class Cells:
    """Cell centroids, and the column expressions that assign vectors to cells."""

    def __init__(self, spark: SparkSession, centroids: np.ndarray):
        self.centres = centroids
        self._shared = spark.sparkContext.broadcast(centroids)

    @classmethod
    def train(
        cls,
        vectors: DataFrame,
        num_rows: int,
        num_cells: int,
        rows_per_cell: int = 64,
        steps: int = 6,
    ) -> Cells:
        """Fit up to `num_cells` centroids with k-means on a sample of the `num_rows` vectors.

        The centroids only affect how work is distributed, so an approximate fit is sufficient.
        The sample is deduplicated before fitting.
        """
        spark = vectors.sparkSession
        num_cells = min(num_cells, MAX_CELLS)
        vectors = vectors.select("embedding")
        if min(num_cells, num_rows) < 2:
            centroids = [row["embedding"] for row in vectors.take(1)]
        else:
            sample = vectors.sample(
                min(num_cells * rows_per_cell / num_rows, 1.0), _SEED
            ).distinct()
            kmeans = KMeans(k=num_cells, initMode="random", maxIter=steps, seed=_SEED)
            features = array_to_vector(F.col("embedding")).alias("features")
            num_partitions = math.ceil(
                num_cells * num_cells * rows_per_cell / _DISTANCES_PER_TASK
            )
            with cached(sample.select(features)) as points:
                # Populate the cache first, or the few coalesced tasks would do all the deduplication.
                points.count()
                centroids = kmeans.fit(points.coalesce(num_partitions)).clusterCenters()
        return cls(
            spark,
            normalize_rows(np.array(centroids)) if centroids else np.zeros((0, 0)),
        )

    def __len__(self) -> int:
        return len(self.centres)

    def home(self, embedding: Column | str) -> Column:
        """Return the index of the cell that contains each vector."""
        if len(self) < 2:
            return F.lit(0)
        broadcast_centroids = self._shared

        @F.arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                find_nearest_centroids(to_matrix(vectors), broadcast_centroids.value),
                pa.int32(),
            )

        return assign_cell.asNondeterministic()(embedding)

    def within_reach(self, embedding: str, min_cosine: Column) -> Column:
        """Return the cells that may hold vectors whose cosine to this one is at least `min_cosine`.

        Any other cell lies beyond the hyperplane halfway between its centroid and that of the
        vector's own cell. If the vector is at distance d from that hyperplane, nothing beyond it
        has a cosine above sqrt(1 - d^2). Every cell not pruned by this bound is returned, so there
        are no false negatives.
        """
        if len(self) < 2:
            return F.array(F.lit(0))
        broadcast_centroids = self._shared

        @F.arrow_udf("array<int>")
        def find_candidate_cells(vectors: pa.Array, min_cosines: pa.Array) -> pa.Array:
            return _find_cells_within_bounds(
                normalize_rows(to_matrix(vectors)),
                min_cosines.to_numpy(),
                broadcast_centroids.value,
            )

        return find_candidate_cells.asNondeterministic()(embedding, min_cosine)


def _find_cells_within_bounds(
    vectors: np.ndarray, min_cosines: np.ndarray, centroids: np.ndarray
) -> pa.Array:
    thresholds = min_cosines[:, None] - _TOLERANCE
    radii = np.sqrt(1 - np.clip(thresholds, 0, 1) ** 2)
    counts, cells = [[0]], []
    for chunk in iter_row_chunks(len(vectors), len(centroids)):
        cosines = vectors[chunk] @ centroids.T
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        centroid_distances = np.sqrt(
            2 + _TOLERANCE - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T
        )
        is_candidate = cosine_gaps <= radii[chunk] * centroid_distances + _TOLERANCE
        # No cell can be pruned when the threshold is 0 or less.
        is_candidate |= thresholds[chunk] <= 0
        counts.append(is_candidate.sum(axis=1))
        cells.append(np.nonzero(is_candidate)[1].astype(np.int32))
    offsets = np.concatenate(counts).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(cells))
