"""Select relevant but diverse search hits using maximal marginal relevance (MMR)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.vectors.arrays import COSINE_DECIMALS, to_matrix, normalize_rows
from newsframe.vectors.search import (
    DEFAULT_HITS,
    SearchSpec,
    Searcher,
    collect_hits_per_search,
)


def diverse_search_hits(
    questions: DataFrame,
    searcher: Searcher,
    num_hits: int = DEFAULT_HITS,
    num_candidates: int = 20,
) -> DataFrame:
    """Rerank each question's nearest `num_candidates` so that duplicates do not fill its context.

    The first `pick` is the nearest hit. Each subsequent pick maximizes its cosine to the question
    minus its highest cosine to an earlier pick; ties are broken by the better `search_rank`.
    """

    @F.arrow_udf("array<int>")
    def select_indices(cosines: pa.Array, vectors: pa.Array) -> pa.Array:
        return _select_diverse_indices(cosines, vectors, num_hits)

    spec = SearchSpec("question_id", "question", num_candidates)
    hit_lists = collect_hits_per_search(
        searcher.nearest(searcher.queries(questions, spec), ["vector"])
    )
    hit = F.col("hits")[F.col("place")]
    selected_hits = (
        hit_lists.withColumn(
            "places", select_indices.asNondeterministic()("hits.cosine", "hits.vector")
        )
        .select("*", F.posexplode("places").alias("turn", "place"))
        .select(
            "search",
            (F.col("turn") + 1).alias("pick"),
            hit["url"].alias("url"),
            hit["rank"].alias("search_rank"),
            hit["cosine"].alias("cosine"),
        )
    )
    return spec.attach(questions, selected_hits, "inner").select(
        "question_id", *selected_hits.columns[1:]
    )


def _select_diverse_indices(
    cosines: pa.Array, vectors: pa.Array, num_hits: int
) -> pa.Array:
    """Return the indices MMR selects from each list. Lists are padded to vectorize each step."""
    lengths = cosines.value_lengths().to_numpy()
    list_idx = np.arange(len(lengths))
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    relevance = np.full(valid_mask.shape, -np.inf)
    relevance[valid_mask] = cosines.flatten().to_numpy()
    unit_vectors = normalize_rows(to_matrix(vectors.flatten()))
    padded = np.zeros((*valid_mask.shape, unit_vectors.shape[1]))
    padded[valid_mask] = unit_vectors

    selected_idx = np.zeros((len(list_idx), num_hits), np.int32)
    max_similarity = np.full(valid_mask.shape, -1.0)
    for step in range(1, num_hits):
        previous_idx = selected_idx[:, step - 1]
        relevance[list_idx, previous_idx] = -np.inf
        max_similarity = np.maximum(
            max_similarity,
            np.einsum("lcd,ld->lc", padded, padded[list_idx, previous_idx]),
        )
        selected_idx[:, step] = (
            (relevance - max_similarity).round(COSINE_DECIMALS).argmax(axis=1)
        )

    output_mask = np.arange(num_hits) < lengths[:, None]
    offsets = np.r_[0, output_mask.sum(axis=1).cumsum()].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, selected_idx[output_mask])
