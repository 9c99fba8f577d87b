"""Text encoders. A collection must be searched with the same encoder that embedded it."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import null_to_empty, text_digest, tokens
from newsframe.scale.joins import skew_join
from newsframe.scale.settings import BROADCAST_BYTES
from newsframe.vectors.arrays import (
    group_indices,
    to_matrix,
    to_vectors,
    normalize_rows,
)

# Number of texts passed to the model in one call.
MODEL_BATCH_SIZE = 32

# Bounds memory use when summing token vectors, regardless of text length.
_TOKEN_CHUNK_SIZE = 2**17

# A loaded model: maps a list of texts to a matrix with one embedding per row.
Model = Callable[[list[str]], np.ndarray]


class Encoder(Protocol):
    """Interface for encoding texts as unit vectors of a fixed dimension."""

    @property
    def width(self) -> int:
        """The embedding dimension."""

    def encode(self, df: DataFrame, text: Column, id_col: str) -> DataFrame:
        """Add an `embedding` column of doubles, which is null for texts that have no vector."""


class TokenEncoder:
    """Encodes a text as the normalized sum of its token vectors, ignoring unknown tokens.

    `weights` is a table of (`token`, `embedding`). It is broadcast if it fits and joined otherwise.
    """

    def __init__(self, weights: DataFrame):
        self._weights = weights.select("token", "embedding")

    @property
    def width(self) -> int:
        return self._measures["width"] or 1

    def encode(self, df: DataFrame, text: Column, id_col: str) -> DataFrame:
        """Add `embedding` and `known_tokens`, the number of in-vocabulary token occurrences."""
        if (self._measures["bytes"] or 0) > BROADCAST_BYTES.get(df.sparkSession):
            return self._encode_by_join(df, null_to_empty(text), id_col)
        encoded = df.withColumn(
            "encoded", self._encode_tokens(tokens(null_to_empty(text)))
        )
        return encoded.select(*df.columns, "encoded.*")

    @cached_property
    def _measures(self) -> dict:
        width = F.size("embedding")
        size_bytes = F.sum(8 * width + F.octet_length("token"))
        return (
            self._weights.agg(F.max(width).alias("width"), size_bytes.alias("bytes"))
            .first()
            .asDict()
        )

    @cached_property
    def _encode_tokens(self) -> Callable[[Column], Column]:
        table = self._weights.toArrow()
        matrix = to_matrix(table["embedding"]) if len(table) else np.zeros((0, 1))
        sc = self._weights.sparkSession.sparkContext
        broadcast_weights = sc.broadcast((table["token"].combine_chunks(), matrix))

        @F.arrow_udf("embedding array<double>, known_tokens int")
        def encode_tokens(token_lists: pa.Array) -> pa.Array:
            sums, known_counts = _sum_token_vectors(
                token_lists, *broadcast_weights.value
            )
            columns = [
                to_vectors(normalize_rows(sums)),
                pa.array(known_counts, pa.int32()),
            ]
            return pa.StructArray.from_arrays(columns, ["embedding", "known_tokens"])

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
        return encode_tokens.asNondeterministic()

    def _encode_by_join(self, df: DataFrame, text: Column, id_col: str) -> DataFrame:
        token_occurrences = (
            df.select(text.alias("text"))
            .distinct()
            .withColumn("text_key", text_digest("text"))
            .select("text_key", F.explode(tokens("text")).alias("token"))
        )
        vector_sum = F.array(*[F.sum(F.col("embedding")[i]) for i in range(self.width)])
        norm = F.col("length")
        unit_vector = F.when(norm > 0, F.transform("total", lambda value: value / norm))
        vectors = (
            skew_join(
                token_occurrences,
                self._weights,
                ["token"],
                spread_by="text_key",
                how="inner",
            )
            .groupBy("text_key")
            .agg(
                vector_sum.alias("total"),
                F.count("*").cast("int").alias("known_tokens"),
            )
            .withColumn(
                "length",
                F.sqrt(F.reduce("total", F.lit(0.0), lambda acc, x: acc + x * x)),
            )
            .select("text_key", unit_vector.alias("embedding"), "known_tokens")
        )
        keyed = df.withColumn("text_key", text_digest(text))
        encoded = skew_join(keyed, vectors, ["text_key"], spread_by=id_col)
        return encoded.drop("text_key").fillna({"known_tokens": 0})


class ModelEncoder:
    """Encodes texts in batches with any model. `load` runs once per task, on the executors."""

    def __init__(
        self, load: Callable[[], Model], width: int, batch_size: int = MODEL_BATCH_SIZE
    ):
        self.width = width

        @F.arrow_udf("array<double>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for texts in batches:
                vectors = np.zeros((len(texts), width))
                # Batch texts of similar length together to minimize padding.
                length_order = pc.sort_indices(pc.binary_length(texts)).to_numpy()
                for start in range(0, len(texts), batch_size):
                    batch_idx = length_order[start : start + batch_size]
                    vectors[batch_idx] = model(texts.take(batch_idx).to_pylist())
                yield to_vectors(normalize_rows(vectors))

        self._encode_texts = encode_texts.asNondeterministic()

    def encode(self, df: DataFrame, text: Column, id_col: str) -> DataFrame:
        return df.withColumn("embedding", self._encode_texts(null_to_empty(text)))


def _sum_token_vectors(
    token_lists: pa.Array, vocabulary: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed weights and the count of in-vocabulary tokens for each token list."""
    vocab_idx = pc.index_in(token_lists.flatten(), vocabulary)
    token_ids = vocab_idx.drop_null().to_numpy()
    text_idx = (
        pc.list_parent_indices(token_lists).filter(vocab_idx.is_valid()).to_numpy()
    )
    sums = np.zeros((len(token_lists), weights.shape[1]))
    for offset in range(0, len(token_ids), _TOKEN_CHUNK_SIZE):
        chunk = text_idx[offset : offset + _TOKEN_CHUNK_SIZE]
        unique_text_idx, starts, lengths = np.unique(
            chunk, return_index=True, return_counts=True
        )
        # Texts of equal length form a dense array, which is much faster to sum than ragged rows.
        for group in group_indices(lengths):
            positions = offset + starts[group, None] + np.arange(lengths[group[0]])
            sums[unique_text_idx[group]] += weights.take(
                token_ids[positions], axis=0
            ).sum(axis=1)
    return sums, np.bincount(text_idx, minlength=len(token_lists))
