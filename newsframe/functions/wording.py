"""Templates and formatters for passages, search results, trend summaries and prompts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsframe.functions.text import fill_template, null_to_empty

# Encoder input templates for articles and search queries.
PASSAGE_TEMPLATE = "passage: {title}. {summary}"
QUERY = "query: {text}"

# Context and answer templates.
SEARCH_HIT_TEMPLATE = (
    "[{source} | {date} | score: {relevance_score}]\nJudul: {title}\nURL: {url}"
)
NO_SEARCH_HITS_MESSAGE = "Tidak ada artikel yang relevan ditemukan."
TOPIC_TEMPLATE = "Artikel terkait '{topic}':\n{hits}"
TOPIC_HIT_TEMPLATE = "- {title} ({source}, {date})"
NO_TOPIC_HITS_MESSAGE = "Tidak ada artikel yang relevan untuk diringkas."
SNIPPET_HIT_TEMPLATE = "[{source} | {date}]\n{snippet}"
TREND_TEMPLATE = (
    "Dalam {days} hari terakhir, '{entity}' disebut {total} kali. Tren: {word}."
)
RISING_LABEL = "meningkat"
FALLING_LABEL = "menurun"
FALLBACK_ANSWER_TEMPLATE = "Berdasarkan data terkini:\n{context}..."

# Maximum lengths of displayed excerpts, in code points.
SNIPPET_LENGTH = 200
FALLBACK_CONTEXT_LENGTH = 300

# Default prompts.
QUESTION_FIRST_PROMPT = (
    "Kamu analis pasar.\n\nPertanyaan: {question}\n\nKonteks:\n{context}\n\n"
    "Jawab dalam 2-3 kalimat."
)
CONTEXT_FIRST_PROMPT = "Kamu analis pasar.\n\nKonteks:\n{context}\n\nPertanyaan: {question}\n\nJawab dengan ringkas."


def relevance_score(cosine: Column | str) -> Column:
    """Round a cosine similarity to three decimals for display, using half-even rounding."""
    return F.bround(cosine, 3)


def format_search_hits(hits: Column) -> Column:
    """Format a ranked array of hits as one string with each hit's score, title and URL."""

    def format_hit(hit: Column) -> Column:
        fields = {name: hit[name] for name in ("source", "date", "title", "url")}
        return fill_template(
            SEARCH_HIT_TEMPLATE,
            relevance_score=relevance_score(hit["cosine"]),
            **fields
        )

    formatted = F.array_join(F.transform(hits, format_hit), "\n\n")
    return F.when(F.size(hits) > 0, formatted).otherwise(NO_SEARCH_HITS_MESSAGE)


def format_topic_hits(topic: Column, hits: Column) -> Column:
    """Format a topic heading followed by one line per hit."""

    def format_hit(hit: Column) -> Column:
        return fill_template(
            TOPIC_HIT_TEMPLATE,
            title=hit["title"],
            source=hit["source"],
            date=hit["date"],
        )

    formatted = fill_template(
        TOPIC_TEMPLATE,
        topic=topic,
        hits=F.array_join(F.transform(hits, format_hit), "\n"),
    )
    return F.when(F.size(hits) > 0, formatted).otherwise(NO_TOPIC_HITS_MESSAGE)


def format_snippets(hits: Column) -> Column:
    """Format each hit's source, date and snippet (title if null); return '' if there are no hits."""

    def format_hit(hit: Column) -> Column:
        snippet = F.coalesce(hit["snippet"], hit["title"])
        return fill_template(
            SNIPPET_HIT_TEMPLATE,
            source=hit["source"],
            date=hit["date"],
            snippet=snippet,
        )

    return null_to_empty(F.array_join(F.transform(hits, format_hit), "\n\n"))


def format_trend_summary(
    entity: Column, days: Column, total: Column, direction: Column
) -> Column:
    """Format the result of a trend lookup as a one-line summary."""
    direction_label = F.when(direction > 0, RISING_LABEL).otherwise(FALLING_LABEL)
    return fill_template(
        TREND_TEMPLATE, entity=entity, days=days, total=total, word=direction_label
    )


def format_fallback_answer(context: Column | str) -> Column:
    """Format the fallback answer used when no LLM responds."""
    return fill_template(
        FALLBACK_ANSWER_TEMPLATE,
        context=F.substring(context, 1, FALLBACK_CONTEXT_LENGTH),
    )
