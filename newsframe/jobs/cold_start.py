"""End-to-end pipeline that bootstraps empty stores from landed payloads and answers questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from newsframe.jobs.answers import answer_questions
from newsframe.jobs.indexing import update_index
from newsframe.jobs.ingest import ingest_all_sources
from newsframe.jobs.report import JobReport
from newsframe.jobs.trends import update_trends
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.questions.generation import Generator
from newsframe.scale.scratch import scratch_scope
from newsframe.vectors.encoders import Encoder


def run_cold_start_pipeline(
    payloads_df: DataFrame,
    responses_df: DataFrame,
    files_df: DataFrame,
    questions: DataFrame,
    *,
    articles: str,
    trends: str,
    collection: str,
    encoder: Encoder,
    rejects: str | None = None,
    generators: Sequence[Generator] = (),
    entities: Sequence[str] = TRACKED_ENTITIES,
) -> JobReport:
    """Populate the article, trend and vector stores from all sources, then answer the questions.

    The report contains the answers and per-stage metrics. Every stage is incremental and writes
    only missing data, so an interrupted run can safely be restarted.
    """
    spark = questions.sparkSession
    with scratch_scope():
        metrics = {
            "load": ingest_all_sources(
                payloads_df, responses_df, files_df, articles, rejects
            ).figures,
            "trends": update_trends(spark, articles, trends, entities).figures,
            "index": update_index(spark, articles, collection, encoder).figures,
        }
    answers_df = answer_questions(
        questions, trends, collection, encoder, generators, entities=entities
    )
    return JobReport(answers_df, metrics)
