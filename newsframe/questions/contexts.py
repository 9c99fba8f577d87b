"""Build the text context for an answer from search hits, headlines or trend statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions import wording
from newsframe.functions.text import fill_template
from newsframe.lexicons import INTENTS, QUESTION_ENTITIES, TRACKED_ENTITIES
from newsframe.operators.trends import DEFAULT_LOOKBACK_DAYS, trend_context
from newsframe.questions.intents import classify_intent, extract_question_entity
from newsframe.scale.scratch import materialize
from newsframe.vectors.search import (
    DEFAULT_HITS,
    SearchSpec,
    Searcher,
    build_request_search,
)

# Number of hits retrieved for a topic summary or a comparative question.
TOPIC_HITS = 3

_HEADLINE_FIELDS = ("title", "source", "date")


def search_context(requests: DataFrame, searcher: Searcher) -> DataFrame:
    """Add `results`: each search request's `n_results` nearest articles, formatted as text."""
    with_hits = searcher.hit_lists(requests, build_request_search(), _HEADLINE_FIELDS)
    return with_hits.withColumn(
        "results", wording.format_search_hits(F.col("hits"))
    ).drop("hits")


def topic_summary(questions: DataFrame, searcher: Searcher) -> DataFrame:
    """Add `summary`: a heading for the question followed by its three nearest headlines."""
    with_hits = searcher.hit_lists(
        questions, SearchSpec("question_id", "question", TOPIC_HITS), _HEADLINE_FIELDS
    )
    summary = wording.format_topic_hits(F.col("question"), F.col("hits"))
    return with_hits.withColumn("summary", summary).drop("hits")


def rag_context(
    questions: DataFrame, searcher: Searcher, k: int = DEFAULT_HITS
) -> DataFrame:
    """Add `context`: the snippets of the question's `k` nearest articles."""
    spec = SearchSpec("question_id", "question", k)
    with_hits = searcher.hit_lists(questions, spec, [*_HEADLINE_FIELDS, "snippet"])
    return with_hits.withColumn("context", wording.format_snippets(F.col("hits"))).drop(
        "hits"
    )


def build_prompts(
    df: DataFrame, template: str = wording.QUESTION_FIRST_PROMPT
) -> DataFrame:
    """Add `prompt`: the template with each row's `{question}` and `{context}` inserted verbatim."""
    prompt = fill_template(
        template, question=F.col("question"), context=F.col("context")
    )
    return df.withColumn("prompt", prompt)


def route_questions(
    questions: DataFrame,
    trends: DataFrame,
    searcher: Searcher,
    entities: Sequence[str] = TRACKED_ENTITIES,
) -> DataFrame:
    """Add a `context` to each question based on its intent.

    If there is no `intent` column, the rule-based classifier adds one. `trend_analysis` gets its
    entity's seven-day trend, `entity_news` gets five hits, `comparative` gets three hits and their
    topic summary, and any other intent gets only the topic summary. `entities` lists the entities
    tracked in `trends`.
    """
    classified = materialize(_ensure_intent(questions))
    intent, hits = F.col("intent"), F.col("hits")

    is_trend_question = intent.eqNullSafe("trend_analysis")
    trend_requests = extract_question_entity(
        classified.filter(is_trend_question), _sort_by_priority(entities)
    )
    trend_requests = trend_requests.withColumns(
        {
            "request_id": F.col("question_id"),
            "requested_at": F.col("asked_at"),
            "days": F.lit(DEFAULT_LOOKBACK_DAYS),
        }
    )
    trend_contexts = trend_context(trend_requests, trends, entities).withColumnRenamed(
        "summary", "context"
    )

    hits_text = wording.format_search_hits(hits)
    summary = wording.format_topic_hits(F.col("question"), hits)
    context = (
        F.when(intent == "entity_news", hits_text)
        .when(intent == "comparative", F.concat_ws("\n\n", hits_text, summary))
        .otherwise(summary)
    )
    with_hits = searcher.hit_lists(
        classified.filter(~is_trend_question), _build_routed_search(), _HEADLINE_FIELDS
    )
    columns = [*classified.columns, "context"]
    return trend_contexts.select(columns).union(
        with_hits.withColumn("context", context).select(columns)
    )


def article_citations(questions: DataFrame, searcher: Searcher) -> DataFrame:
    """Aggregate `citations`, `first_places` and `last_cited_at` per article used in a context."""
    classified = materialize(_ensure_intent(questions))
    return (
        searcher.hits(classified, _build_routed_search(), ["source"])
        .groupBy("url", "source")
        .agg(
            F.count("*").alias("citations"),
            F.count_if(F.col("rank") == 1).alias("first_places"),
            F.max("asked_at").alias("last_cited_at"),
        )
    )


def _ensure_intent(questions: DataFrame) -> DataFrame:
    return (
        questions
        if "intent" in questions.columns
        else classify_intent(questions).drop(*INTENTS)
    )


def _build_routed_search() -> SearchSpec:
    intent = F.col("intent")
    k = F.when(intent == "trend_analysis", 0).when(
        intent == "entity_news", DEFAULT_HITS
    )
    return SearchSpec("question_id", "question", k.otherwise(TOPIC_HITS))


def _sort_by_priority(entities: Sequence[str]) -> list[str]:
    """Return the entities in the order they are matched against a question."""
    prioritized = [entity for entity in QUESTION_ENTITIES if entity in entities]
    return prioritized + [entity for entity in entities if entity not in prioritized]
