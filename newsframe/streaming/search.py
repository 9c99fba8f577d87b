"""Streaming jobs for vector indexing, question answering and search alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from newsframe.jobs.answers import answer_questions
from newsframe.jobs.indexing import append_vectors
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.questions.generation import Generator
from newsframe.schemas import FACT_ARTICLES, INT, LONG, TEXT, record
from newsframe.sources.dataset import read_stream
from newsframe.sources.micro_batches import for_each_batch
from newsframe.sources.stores import vector_collection
from newsframe.sources.table import Table
from newsframe.vectors.alerts import ALERTS_SCHEMA, SavedSearches
from newsframe.vectors.encoders import Encoder

ANSWERS_SCHEMA = record(
    question_id=LONG,
    intent=TEXT,
    answer=TEXT,
    context_length=INT,
    answered_by=TEXT,
    errors=ArrayType(TEXT),
)


def answer_table(spark: SparkSession, location: str) -> Table:
    """Return the answer table: one row per question."""
    return Table(
        spark, location, ANSWERS_SCHEMA, key=("question_id",), lookup="question_id"
    )


def alert_table(spark: SparkSession, location: str) -> Table:
    """Return the alert table: one row per article that matches any saved search."""
    return Table(spark, location, ALERTS_SCHEMA, key=("id",))


def stream_index_articles(
    spark: SparkSession,
    article_folder: str,
    collection_path: str,
    encoder: Encoder,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Embed incoming articles whose URL is not yet indexed, making them searchable immediately.

    Each batch includes all available files, so the lowest `id` per URL is kept regardless of file
    age or size.
    """

    def index_batch(batch_df: DataFrame, label: str) -> None:
        table = vector_collection(
            batch_df.sparkSession, collection_path
        ).prepare_lookups()
        append_vectors(batch_df, table, encoder, label)

    articles_df = read_stream(spark, article_folder, FACT_ARTICLES, at_once=True)
    return for_each_batch(articles_df, index_batch, checkpoint, every)


def stream_answer_questions(
    questions_df: DataFrame,
    answers_path: str,
    trends_path: str,
    collection_path: str,
    encoder: Encoder,
    checkpoint: str,
    generators: Sequence[Generator] = (),
    entities: Sequence[str] = TRACKED_ENTITIES,
    every: str | None = None,
) -> StreamingQuery:
    """Answer new questions from the current trends and vectors, appending to `answer_table`."""

    def answer_batch(batch_df: DataFrame, label: str) -> None:
        table = answer_table(batch_df.sparkSession, answers_path).prepare_lookups()
        unanswered_df = batch_df.join(
            table.read_for(batch_df), "question_id", "left_anti"
        )
        answers_df = answer_questions(
            unanswered_df,
            trends_path,
            collection_path,
            encoder,
            generators,
            entities=entities,
        )
        table.append(answers_df, label)

    return for_each_batch(questions_df, answer_batch, checkpoint, every)


def stream_search_alerts(
    articles_df: DataFrame,
    searches: SavedSearches,
    alerts_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert to `alert_table` for each incoming article that matches a saved search."""

    def append_alerts(batch_df: DataFrame, label: str) -> None:
        alert_table(batch_df.sparkSession, alerts_path).append(
            searches.alerts(batch_df), label
        )

    return for_each_batch(
        articles_df.select("id", "title", "summary"), append_alerts, checkpoint, every
    )
