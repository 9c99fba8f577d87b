"""Batch jobs that answer questions, search requests and trend requests from stored data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsframe.functions.dates import to_utc_date
from newsframe.functions.wording import QUESTION_FIRST_PROMPT
from newsframe.jobs.report import JobReport, report_job
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.operators.trends import trend_answers
from newsframe.questions import intent_model
from newsframe.questions.contexts import search_context
from newsframe.questions.generation import Generator, ask
from newsframe.schemas import DOUBLE, INT, LONG, TEXT, record
from newsframe.sources.stores import trends_table, vector_collection
from newsframe.sources.table import Table
from newsframe.vectors.encoders import Encoder
from newsframe.vectors.index import IndexSearcher, VectorIndex
from newsframe.vectors.search import Searcher, semantic_search_since

SEARCH_HITS_SCHEMA = record(
    request_id=LONG,
    rank=INT,
    **dict.fromkeys(("url", "title", "source", "date"), TEXT),
    relevance_score=DOUBLE,
    snippet=TEXT,
)


def open_searcher(
    spark: SparkSession, location: str, encoder: Encoder, probes: int | None = None
) -> Searcher:
    """Return an ANN searcher if `location` is an index, or an exact searcher for a collection."""
    index = VectorIndex(spark, location)
    if index.exists():
        return IndexSearcher(index, encoder, probes)
    return Searcher(vector_collection(spark, location).read(), encoder)


def answer_questions(
    questions_df: DataFrame,
    trends: str,
    collection: str,
    encoder: Encoder,
    generators: Sequence[Generator] = (),
    template: str = QUESTION_FIRST_PROMPT,
    entities: Sequence[str] = TRACKED_ENTITIES,
) -> DataFrame:
    """Run `ask` against the stored daily trends and a vector collection or its ANN index."""
    spark = questions_df.sparkSession
    trends_df = trends_table(spark, trends, entities).read()
    searcher = open_searcher(spark, collection, encoder)
    return ask(questions_df, trends_df, searcher, generators, template, entities)


def answer_search_requests(
    requests_df: DataFrame, collection: str, encoder: Encoder
) -> DataFrame:
    """Return each search request with its formatted hits from a collection or its ANN index."""
    searcher = open_searcher(requests_df.sparkSession, collection, encoder)
    return search_context(requests_df, searcher).select(
        "request_id", "query_text", "results"
    )


def open_search_hits_table(spark: SparkSession, location: str) -> Table:
    """Open the search hits table, which has one row per hit of each answered request."""
    return Table(
        spark,
        location,
        SEARCH_HITS_SCHEMA,
        key=("request_id", "rank"),
        lookup="request_id",
    )


def store_search_hits(
    requests_df: DataFrame,
    index: str,
    hits: str,
    encoder: Encoder,
    probes: int | None = None,
) -> JobReport:
    """Append each request's top `n_results` hits on or after its `date_filter` to the hits table.

    `index` is the location of an ANN index, searched with `probes` probes, or of a collection,
    searched exactly. Requests that already have hits are skipped, so reruns are idempotent.
    """
    spark = requests_df.sparkSession
    table = open_search_hits_table(spark, hits)
    searcher = open_searcher(spark, index, encoder, probes)
    pending_df = requests_df.join(
        table.read_for(requests_df), "request_id", "left_anti"
    )
    appended_df = table.append(semantic_search_since(pending_df, searcher))
    return report_job("search", appended_df, hits=appended_df.count())


def answer_trend_requests(
    requests_df: DataFrame, trends: str, entities: Sequence[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Return each distinct trend request with its metrics and text summary from the stored trends."""
    trends_df = trends_table(requests_df.sparkSession, trends, entities).read()
    return trend_answers(requests_df, trends_df, entities).drop("days_covered")


def fit_and_save_intent_model(
    questions_df: DataFrame, labels_df: DataFrame, location: str
) -> bool:
    """Fit a model and save it to a new `location`; return False if no questions are labelled."""
    model = intent_model.fit_intent_model(
        intent_model.build_training_examples(questions_df, labels_df)
    )
    if model is not None:
        model.save(location)
    return model is not None


def train_intent_model(
    questions_df: DataFrame, labels_df: DataFrame, location: str, hold_out_from: date
) -> JobReport:
    """Train and save a model on questions asked before `hold_out_from`, and evaluate on the rest.

    The report's rows are the reloaded model's predictions for the holdout set. `accuracy` is
    computed on the labelled holdout questions only.
    """
    is_holdout = to_utc_date("asked_at") >= hold_out_from
    fit_and_save_intent_model(questions_df.filter(~is_holdout), labels_df, location)
    model = intent_model.load_intent_model(location)
    holdout_df = questions_df.filter(is_holdout)
    accuracy = intent_model.model_accuracy(
        intent_model.build_training_examples(holdout_df, labels_df), model
    )
    return report_job(
        "intent model",
        intent_model.predict_intent(holdout_df, model),
        accuracy=accuracy,
    )


def classify_questions(questions_df: DataFrame, model_location: str) -> DataFrame:
    """Classify with the saved model, falling back to rules if it is missing or not confident."""
    model = intent_model.load_intent_model(model_location)
    return intent_model.classify_intent_gated(
        intent_model.predict_intent(questions_df, model)
    )
