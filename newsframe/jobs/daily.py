"""Scheduled job that loads new raw files, then updates the trends, embeddings and search index."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsframe.jobs.indexing import build_search_index, update_index
from newsframe.jobs.ingest import ingest_articles
from newsframe.jobs.trends import update_trends
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.scale.scratch import scratch_scope
from newsframe.schemas import RAW_ARTICLES
from newsframe.sources.dataset import read_stream
from newsframe.sources.micro_batches import for_each_batch
from newsframe.vectors.encoders import Encoder

log = logging.getLogger(__name__)

# Seconds to wait before retrying a failed stage. Each stage is retried only once.
RETRY_DELAY = 300


def daily_refresh(
    spark: SparkSession,
    *,
    raw_folder: str,
    checkpoint: str,
    articles: str,
    trends: str,
    collection: str,
    encoder: Encoder,
    search_index: str | None = None,
    entities: Sequence[str] = TRACKED_ENTITIES,
    retry_delay: float = RETRY_DELAY,
) -> dict[str, dict]:
    """Update the articles, trends, vectors and optional `search_index`; return per-stage metrics.

    A stage that fails twice aborts the run. Each stage derives its pending work from stored state
    rather than from the previous stage's result, so the next run resumes where this one stopped.
    """
    stages = {
        "load": lambda: load_landed_files(spark, raw_folder, checkpoint, articles),
        "trends": lambda: update_trends(spark, articles, trends, entities).figures,
        "index": lambda: update_index(spark, articles, collection, encoder).figures,
    }
    if search_index:
        stages["search_index"] = lambda: build_search_index(
            spark, collection, search_index
        ).figures
    with scratch_scope():
        return {
            name: _run_with_one_retry(name, stage, retry_delay)
            for name, stage in stages.items()
        }


def load_landed_files(
    spark: SparkSession, raw_folder: str, checkpoint: str, articles: str
) -> dict:
    """Load all raw files not yet recorded in `checkpoint` as a single batch."""
    metrics = Counter()

    def load_batch(batch_df: DataFrame, label: str) -> None:
        metrics.update(ingest_articles(batch_df, articles).figures)

    stream_df = read_stream(spark, raw_folder, RAW_ARTICLES, at_once=True)
    for_each_batch(stream_df, load_batch, checkpoint).awaitTermination()
    return dict(metrics)


def _run_with_one_retry(name: str, stage: Callable[[], dict], delay: float) -> dict:
    try:
        return stage()
    except Exception:
        log.exception("stage %s failed; trying once more in %s seconds", name, delay)
    time.sleep(delay)
    return stage()
