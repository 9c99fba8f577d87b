"""Classify article embeddings by entity to find articles that mention one only implicitly.

The model is linear discriminant analysis. It needs only first and second moments, so one scan
trains all entities at once, and the size of the result is independent of the collection size.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.entities import explode_entities
from newsframe.functions.text import holds
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.vectors.arrays import to_matrix

# Fraction of the mean variance added to each dimension, so the model can be fit on few rows.
_RIDGE_PENALTY = 0.01


class MentionModel(NamedTuple):
    """Per-entity log-odds: `embedding @ weights + offsets`, or 0 if there was no training data."""

    entities: tuple[str, ...]
    weights: np.ndarray | None
    offsets: np.ndarray


def fit_mention_model(
    collection: DataFrame, entities: Sequence[str] = TRACKED_ENTITIES
) -> MentionModel:
    """Fit a model that predicts from a row's embedding whether its title mentions each entity."""
    offsets = np.zeros(len(entities))
    labels = F.array(
        F.lit(1.0), *[holds("title", entity).cast("double") for entity in entities]
    )
    moments = _compute_gram_matrix(
        collection.select(labels.alias("labels"), "embedding").dropna()
    )
    if moments is None:
        return MentionModel(tuple(entities), None, offsets)

    features = slice(1 + len(entities), None)
    n_rows = moments[0, 0]
    sums = moments[0, features]
    gram = moments[features, features]
    weights = np.zeros((len(sums), len(entities)))
    for i in range(len(entities)):
        n_pos = moments[0, 1 + i]
        pos_sums = moments[1 + i, features]
        offsets[i] = np.log((n_pos + 0.5) / (n_rows - n_pos + 0.5))
        if 0 < n_pos < n_rows:
            pos_mean = pos_sums / n_pos
            neg_mean = (sums - pos_sums) / (n_rows - n_pos)
            scatter = (
                gram
                - n_pos * np.outer(pos_mean, pos_mean)
                - (n_rows - n_pos) * np.outer(neg_mean, neg_mean)
            )
            ridge = _RIDGE_PENALTY * np.trace(gram) / len(sums) * np.eye(len(sums))
            weights[:, i] = np.linalg.solve(
                (scatter + ridge) / n_rows, pos_mean - neg_mean
            )
            offsets[i] -= weights[:, i] @ (pos_mean + neg_mean) / 2
    return MentionModel(tuple(entities), weights, offsets)


def tag_implicit_mentions(collection: DataFrame, model: MentionModel) -> DataFrame:
    """Return the title match (`named`) and embedding-based `probability` per `url` and `entity`."""

    @F.arrow_udf("array<double>")
    def predict_log_odds(embeddings: pa.Array) -> pa.Array:
        logits = np.tile(model.offsets, (len(embeddings), 1))
        if model.weights is not None:
            logits += np.einsum("ij,jk->ik", to_matrix(embeddings), model.weights)
        list_offsets = np.arange(0, logits.size + 1, logits.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(list_offsets, logits.ravel())

    def probability(entity: str) -> Column:
        return 1 / (1 + F.exp(-F.col("log_odds")[model.entities.index(entity)]))

    tags = explode_entities(
        model.entities, named=partial(holds, "title"), probability=probability
    )
    scored_df = collection.dropna(subset="embedding").withColumn(
        "log_odds", predict_log_odds("embedding")
    )
    return scored_df.select("url", tags).drop("priority")


def _compute_gram_matrix(df: DataFrame) -> np.ndarray | None:
    """Return `X.T @ X`, where X is the concatenated array columns, or None if `df` is empty."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.hstack([to_matrix(column) for column in batch.columns])
            for batch in batches
        )
        gram = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(gram):
            yield pa.record_batch(
                {"place": np.arange(gram.size), "value": gram.ravel()}
            )

    sums_df = (
        df.mapInArrow(compute_partial_gram, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    values = sums_df.toArrow().sort_by("place")["sum(value)"].to_numpy()
    return values.reshape(round(len(values) ** 0.5), -1) if len(values) else None
