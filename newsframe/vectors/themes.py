"""Cluster a collection into a small number of themes (cells) with spherical k-means."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsframe.schemas import DOUBLE, INT, record
from newsframe.sources.table import Table
from newsframe.vectors.arrays import find_nearest_centroids, to_matrix, normalize_rows
from newsframe.vectors.cells import Cells

CENTROIDS_SCHEMA = record(cell=INT, centre=ArrayType(DOUBLE))

_CELL_STATS_SCHEMA = "cell long, size long, moved long, total array<double>, fit double, outlier array<double>"

# A vector this similar to its centroid cannot be used to seed a new cell.
_PERFECT_FIT_COSINE = 1 - 1e-12


class ThemeModel(NamedTuple):
    """Unit vectors (`seeds`) used for cell assignment, plus each cell's mean vector and size."""

    seeds: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def fit_themes(
    collection: DataFrame, num_themes: int = 16, tolerance: float = 0.015
) -> ThemeModel:
    """Fit `num_themes` cells, iterating until at most a `tolerance` fraction of rows change cell.

    An initial fit on a sample does most of the work. Each further iteration scans the whole
    collection once and returns one row per cell. Empty cells are reseeded from the worst-fitting
    vectors. Every iteration that reassigns a row improves the fit, so the loop always converges.
    """
    vectors = collection.select("embedding").dropna()
    num_rows = vectors.count()
    if not num_rows:
        return ThemeModel(np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0, np.int64))

    seeds = Cells.train(
        vectors, num_rows, num_themes, rows_per_cell=2000, steps=15
    ).centres
    prev_model = None
    while True:
        cell_stats = _compute_cell_stats(
            vectors, seeds, seeds if prev_model is None else prev_model.seeds
        )
        if (
            prev_model is not None
            and sum(cell.moved for cell in cell_stats) <= tolerance * num_rows
        ):
            return prev_model
        sizes = np.array([cell.size for cell in cell_stats])
        means = np.array([cell.total for cell in cell_stats]) / sizes[:, None]
        model = ThemeModel(seeds[[cell.cell for cell in cell_stats]], means, sizes)
        worst_fits = sorted(
            cell.worst for cell in cell_stats if cell.worst.fit < _PERFECT_FIT_COSINE
        )
        new_seeds = [
            worst.outlier for worst in worst_fits[: num_themes - len(cell_stats)]
        ]
        seeds = normalize_rows(np.array([*means, *new_seeds]))
        prev_model = None if new_seeds else model


def write_centroids(spark: SparkSession, location: str, model: ThemeModel) -> None:
    """Overwrite the (`cell`, `centre`) table at `location` with the model's centroids."""
    centroids = pa.table(
        {"cell": np.arange(len(model.centres)), "centre": model.centres.tolist()}
    )
    Table(spark, location, CENTROIDS_SCHEMA).replace(
        spark.createDataFrame(centroids, CENTROIDS_SCHEMA).coalesce(1)
    )


def assign_themes(collection: DataFrame, model: ThemeModel) -> DataFrame:
    """Return each `url` with its `cell`, `cosine` similarity to the centroid and `cell_size`."""

    @F.arrow_udf("cell int, cosine double, cell_size long")
    def predict_theme(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings)
        cells = find_nearest_centroids(vectors, model.seeds).astype(np.int32)
        cosines = np.einsum(
            "ij,ij->i", normalize_rows(vectors), normalize_rows(model.centres)[cells]
        )
        columns = [cells, cosines, model.sizes[cells]]
        return pa.StructArray.from_arrays(columns, ["cell", "cosine", "cell_size"])

    vectors = collection.dropna(subset="embedding")
    return vectors.withColumn("theme", predict_theme("embedding")).select(
        "url", "theme.*"
    )


def _compute_cell_stats(
    vectors: DataFrame, seeds: np.ndarray, prev_seeds: np.ndarray
) -> list[Row]:
    """Return each non-empty cell's size, rows `moved` in, vector sum (`total`) and `worst` fit."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["embedding"])
            labels = find_nearest_centroids(matrix, seeds)
            prev_labels = find_nearest_centroids(matrix, prev_seeds)
            rows = []
            for cell in np.unique(labels):
                members = matrix[labels == cell]
                cosines = normalize_rows(members) @ seeds[cell]
                rows.append(
                    {
                        "cell": cell,
                        "size": len(members),
                        "moved": np.count_nonzero(prev_labels[labels == cell] != cell),
                        "total": members.sum(axis=0),
                        "fit": cosines.min(),
                        "outlier": members[cosines.argmin()],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows)

    vector_sum = F.array(*[F.expr(f"sum(total[{i}])") for i in range(seeds.shape[1])])
    stats_df = (
        vectors.mapInArrow(aggregate_batches, _CELL_STATS_SCHEMA)
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            vector_sum.alias("total"),
            F.min(F.struct("fit", "outlier")).alias("worst"),
        )
    )
    return sorted(stats_df.collect())
