"""Match articles against saved searches."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.scale.scratch import materialize
from newsframe.scale.settings import TILE_ROWS
from newsframe.scale.sizes import fits_broadcast, repartition_small_input
from newsframe.scale.tiles import meet_in_tiles
from newsframe.schemas import DOUBLE, LONG, record
from newsframe.vectors.arrays import COSINE_DECIMALS, rebatch
from newsframe.vectors.cells import Cells
from newsframe.vectors.encoders import Encoder
from newsframe.vectors.pairs import Probes, Vectors
from newsframe.vectors.passages import passage
from newsframe.vectors.search import embed_queries

# Minimum cosine similarity for an article to match a saved search.
ALERT_COSINE_THRESHOLD = 0.8

ALERTS_SCHEMA = record(id=LONG, searches=LONG, best_request_id=LONG, best_cosine=DOUBLE)

# Number of searches a task unpacks and compares at once, regardless of how many are saved.
_SEARCH_CHUNK_SIZE = 4096

_NO_REQUEST_ID = np.iinfo(np.int64).max


class SavedSearches:
    """Search requests that are encoded once and matched against any number of article batches.

    Searches small enough to broadcast are matched without a shuffle. Larger sets are partitioned
    into cells, and each article is routed to the cells that could contain a match.
    """

    def __init__(
        self,
        requests: DataFrame,
        encoder: Encoder,
        min_cosine: float = ALERT_COSINE_THRESHOLD,
    ):
        spark = requests.sparkSession
        self._encoder = encoder
        self._least_cosine = min_cosine
        distinct_queries = requests.groupBy("query_text").agg(
            F.min("request_id").alias("request_id"), F.count("*").alias("requests")
        )
        searches = embed_queries(distinct_queries, "query_text", "request_id", encoder)
        searches = searches.select("request_id", "requests", "embedding").dropna()
        if fits_broadcast(distinct_queries, F.lit(8 * encoder.width + 16)):
            self._shared = spark.sparkContext.broadcast(searches.toArrow())
        else:
            self._shared = None
            searches = materialize(searches)
            num_searches = searches.count()
            self._cells = Cells.train(
                searches, num_searches, math.ceil(num_searches / TILE_ROWS.get(spark))
            )
            self._placed = materialize(
                searches.withColumn("block", self._cells.home("embedding"))
            )

    def alerts(self, articles: DataFrame) -> DataFrame:
        """Return the number of matching `searches` and the best match for each matched article `id`.

        The best match has the highest rounded cosine; ties are broken by the lowest `request_id`.
        """
        texts = repartition_small_input(articles.select("id", "title", "summary"))
        vectors = (
            self._encoder.encode(texts, passage(), "id")
            .select("id", "embedding")
            .dropna()
        )
        return (
            self._by_cell(vectors)
            if self._shared is None
            else self._by_broadcast(vectors)
        )

    def _by_broadcast(self, vectors: DataFrame) -> DataFrame:
        broadcast_searches = self._shared
        min_cosine = self._least_cosine
        tile_rows = TILE_ROWS.get(vectors.sparkSession)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for articles in rebatch(batches, tile_rows):
                yield from _match_articles(
                    articles, broadcast_searches.value, min_cosine
                ).to_batches()

        return vectors.mapInArrow(match_batches, ALERTS_SCHEMA)

    def _by_cell(self, vectors: DataFrame) -> DataFrame:
        min_cosine = self._least_cosine
        candidate_cells = self._cells.within_reach("embedding", F.lit(min_cosine))
        routed = materialize(vectors.withColumn("visits", candidate_cells))
        tile_alerts = meet_in_tiles(
            routed.select("id", "embedding", F.explode("visits").alias("block")),
            self._placed,
            lambda articles, searches: _match_articles(articles, searches, min_cosine),
            ALERTS_SCHEMA,
            probe_id="id",
            member_id="request_id",
        )
        sort_key = F.struct(-F.col("best_cosine"), "best_request_id")
        return tile_alerts.groupBy("id").agg(
            F.sum("searches").alias("searches"),
            F.min_by("best_request_id", sort_key).alias("best_request_id"),
            F.max("best_cosine").alias("best_cosine"),
        )


def _match_articles(
    articles: pa.Table, searches: pa.Table, min_cosine: float
) -> pa.Table:
    """Return alerts for the given articles and searches, aggregating matches incrementally."""
    match_counts = np.zeros(len(articles), np.int64)
    best_ids = np.full(len(articles), _NO_REQUEST_ID)
    best_cosines, lower_bounds = np.full((2, len(articles)), -np.inf)
    article_vectors = Vectors.of(articles)
    probes = Probes(article_vectors)
    for start in range(0, len(searches), _SEARCH_CHUNK_SIZE):
        chunk = searches.slice(start, _SEARCH_CHUNK_SIZE)
        request_ids = chunk["request_id"].to_numpy()
        request_counts = chunk["requests"].to_numpy()
        search_vectors = Vectors.of(chunk)
        for article_idx, search_idx, approx_cosines in probes.at_least(
            search_vectors, min_cosine
        ):
            np.add.at(match_counts, article_idx, request_counts[search_idx])
            # Single precision gives a lower bound on the best cosine; only the pairs that reach
            # it need to be recomputed in double precision.
            np.maximum.at(
                lower_bounds,
                article_idx,
                approx_cosines.astype(np.float64) - search_vectors.margin,
            )
            is_candidate = approx_cosines >= lower_bounds[article_idx]
            article_idx = article_idx[is_candidate]
            search_idx = search_idx[is_candidate]
            cosines = article_vectors.cosines(
                article_idx, search_vectors, search_idx
            ).round(COSINE_DECIMALS)
            best_ids[article_idx[cosines > best_cosines[article_idx]]] = _NO_REQUEST_ID
            np.maximum.at(best_cosines, article_idx, cosines)
            is_best = cosines == best_cosines[article_idx]
            np.minimum.at(
                best_ids, article_idx[is_best], request_ids[search_idx[is_best]]
            )
    return pa.table(
        [articles["id"], match_counts, best_ids, best_cosines],
        names=ALERTS_SCHEMA.names,
    ).filter(match_counts > 0)
