"""Queries that classify and answer user questions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.functions.wording import CONTEXT_FIRST_PROMPT, QUESTION_FIRST_PROMPT
from newsframe.jobs import answers, cold_start
from newsframe.plans.workspace import Workspace
from newsframe.questions import contexts, intents
from newsframe.questions.generation import Generator, dry_run_generator
from newsframe.sources.dataset import Dataset

# A primary generator for short prompts and a fallback for longer ones. Neither calls an API.
DRY_RUN = (dry_run_generator("first", "A", 500), dry_run_generator("second", "B", 1200))


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword scores and predicted intent for each question."""
    return intents.classify_intent(_read_question_texts(spark, data_dir)).drop(
        "question"
    )


def intent_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's rule-based intent and a confidence score for all four intents."""
    return intents.intent_confidence(_read_question_texts(spark, data_dir)).drop(
        "question"
    )


def extract_question_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entity from each question, falling back to the question's last word."""
    return intents.extract_question_entity(_read_question_texts(spark, data_dir)).drop(
        "question"
    )


def intent_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword rules against the labels, returning a confusion matrix and accuracy."""
    predictions = intents.classify_intent(_read_question_texts(spark, data_dir))
    return intents.intent_accuracy(
        predictions, Dataset(spark, data_dir).read("intent_labels")
    )


def train_intent_model(
    spark: SparkSession, data_dir: str, hold_out_from: date = date(2024, 2, 5)
) -> DataFrame:
    """Train and save a model on questions before `hold_out_from` and return holdout predictions."""
    workspace = Workspace(spark, data_dir)
    result = answers.train_intent_model(
        workspace.read("questions"),
        workspace.read("intent_labels"),
        workspace.location("model"),
        hold_out_from,
    )
    return result.rows.select("question_id", "model_label", "model_score")


def classify_intent_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify intents with a model trained on all labels, using rules when confidence is low."""
    workspace = Workspace(spark, data_dir)
    model_path = workspace.location("model")
    answers.fit_and_save_intent_model(
        workspace.read("questions"), workspace.read("intent_labels"), model_path
    )
    return answers.classify_questions(workspace.read("questions"), model_path).select(
        "question_id", "rule_intent", "model_label", "model_score", "intent", "method"
    )


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each question's topic as a heading and the three most similar headlines."""
    workspace = Workspace(spark, data_dir)
    summaries = contexts.topic_summary(workspace.read("questions"), workspace.searcher)
    return summaries.select("question_id", "summary")


def rag_context(
    spark: SparkSession, data_dir: str, template: str = CONTEXT_FIRST_PROMPT
) -> DataFrame:
    """Retrieve the most similar snippets as context for each question and build its prompt."""
    workspace = Workspace(spark, data_dir)
    with_context = contexts.rag_context(workspace.read("questions"), workspace.searcher)
    return contexts.build_prompts(with_context, template).select(
        "question_id", "context", "prompt"
    )


def article_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each article is cited in an answer."""
    workspace = Workspace(spark, data_dir)
    return contexts.article_citations(workspace.read("questions"), workspace.searcher)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's intent, context and fallback answer, without calling an LLM."""
    answered = _build_answers(spark, data_dir)
    return answered.select(
        "question_id", "intent", "context", "answer", "context_length"
    )


def answer_questions_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `answer_questions` with an ANN index, for when questions and vectors are both large."""
    workspace = Workspace(spark, data_dir)
    store_paths = workspace.current_trends.location, workspace.index.location
    answered = answers.answer_questions(
        workspace.read("questions"), *store_paths, workspace.encoder
    )
    return answered.select(
        "question_id", "intent", "context", "answer", "context_length"
    )


def feeds_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate new stores from landed feeds, API responses and files, then answer the questions."""
    workspace = Workspace(spark, data_dir)
    tables = map(
        workspace.read, ("feed_payloads", "api_responses", "article_files", "questions")
    )
    store_paths = {
        name: workspace.location(name)
        for name in ("articles", "trends", "collection", "rejects")
    }
    answered = cold_start.run_cold_start_pipeline(
        *tables, **store_paths, encoder=workspace.encoder
    ).rows
    return answered.select(
        "question_id", "intent", "context", "answer", "context_length"
    )


def build_prompts(
    spark: SparkSession, data_dir: str, template: str = QUESTION_FIRST_PROMPT
) -> DataFrame:
    """Build the LLM prompt for each question."""
    return _build_answers(spark, data_dir, template=template).select(
        "question_id", "intent", "prompt", F.length("prompt").alias("prompt_length")
    )


def generate_answers_failover(
    spark: SparkSession, data_dir: str, generators: tuple[Generator, ...] = DRY_RUN
) -> DataFrame:
    """Answer each question with the first generator that succeeds and count the failed attempts."""
    return _build_answers(spark, data_dir, generators).select(
        "question_id", "answer", "answered_by", F.size("errors").alias("failures")
    )


def _read_question_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("questions").select("question_id", "question")


def _build_answers(
    spark: SparkSession,
    data_dir: str,
    generators: tuple[Generator, ...] = (),
    template: str = QUESTION_FIRST_PROMPT,
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    store_paths = workspace.current_trends.location, workspace.path("article_vectors")
    return answers.answer_questions(
        workspace.read("questions"),
        *store_paths,
        workspace.encoder,
        generators,
        template
    )
