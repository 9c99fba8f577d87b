"""Tests for intent rules, question routing and generator failover, using synthetic questions."""

import io
import json
import urllib.request
from datetime import date

import pytest
from pyspark.sql import functions as F

from newsframe import schemas
from newsframe.functions.text import fill_template
from newsframe.lexicons import INTENTS
from newsframe.operators.tone import score_headline_sentiment
from newsframe.questions import intents
from newsframe.questions.contexts import route_questions
from newsframe.questions.generation import Generator, ask, generate_answers
from newsframe.questions.hosted import chat_generator
from newsframe.sources.stores import trends_schema
from newsframe.vectors.encoders import TokenEncoder
from newsframe.vectors.search import Searcher
from tests.support import at, make_df, collect_sorted_tuples

# Maps each question to its expected four intent scores, intent and entity.
INTENT_CASES = {
    "bagaimana tren IHSG minggu ini?": (2, 0, 0, 0, "trend_analysis", "IHSG"),
    "KABAR TERBARU ojk": (0, 2, 0, 0, "entity_news", "OJK"),
    "apa itu bi rate?": (0, 0, 0, 2, "factual_query", "BI rate"),
    "bandingkan emas vs perak bulan ini": (1, 0, 2, 0, "comparative", "ini"),
    "Apa sebab kenaikan harga?": (1, 0, 0, 1, "trend_analysis", "harga?"),
    "tren tren Bank Indonesia dan rupiah": (1, 0, 0, 0, "trend_analysis", "rupiah"),
    "minggu ini\tEmas \n": (0, 0, 0, 0, "factual_query", "Emas"),
    "  ": (0, 0, 0, 0, "factual_query", None),
    "": (0, 0, 0, 0, "factual_query", None),
    "x" * 200_000 + " y": (0, 0, 0, 0, "factual_query", "y"),
}


def asked(spark, *texts):
    rows = [
        {
            "question_id": question_id,
            "question": text,
            "asked_at": at("2024-01-08T23:30"),
        }
        for question_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, schemas.QUESTIONS)


def test_classifies_intents_and_extracts_entities(spark):
    classified_df = intents.extract_question_entity(
        intents.classify_intent(asked(spark, *INTENT_CASES))
    )
    actual = collect_sorted_tuples(
        classified_df, "question", *INTENTS, "intent", "entity"
    )
    assert {row[0]: row[1:] for row in actual} == INTENT_CASES


def test_intent_confidence_rounds_half_to_even(spark):
    question_df = asked(spark, "tren naik turun historis fluktuasi berita vs apa")
    confidence_cols = [f"confidence_{intent}" for intent in INTENTS]
    assert collect_sorted_tuples(
        intents.intent_confidence(question_df), *confidence_cols
    ) == [(0.62, 0.12, 0.12, 0.12)]


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    rendered = fill_template("{a}|{other}|{b}|{a}", a=F.lit("{b} %s $1"), b=F.lit(None))
    assert spark.range(1).select(rendered).first()[0] == "{b} %s $1|{other}||{b} %s $1"


@pytest.fixture
def stores(spark):
    mentions = {None: 9, date(2023, 12, 31): 9, date(2024, 1, 1): 2, date.max: 1}
    trend_rows = [
        {"published_date": day, "mentions_ihsg": count}
        for day, count in mentions.items()
    ]
    entries = [
        {
            "url": url,
            "embedding": embedding,
            "title": url.upper(),
            "source": "s",
            "published_date": "d",
        }
        for url, embedding in [
            ("b", [0.6, 0.8]),
            ("a", [0.6, -0.8]),
            ("c", [0, 1]),
            ("d", [-1, 0]),
        ]
    ]
    token_vectors_df = make_df(
        spark, [{"token": "emas", "embedding": [2, 0]}], schemas.TOKEN_VECTORS
    )
    searcher = Searcher(
        make_df(spark, entries, schemas.ARTICLE_VECTORS), TokenEncoder(token_vectors_df)
    )
    return make_df(spark, trend_rows, trends_schema()), searcher


def test_builds_context_for_each_intent(spark, stores):
    questions = [
        "tren IHSG",
        "tren emas?",
        "berita emas",
        "emas vs",
        "emas",
        "berita",
        "perak",
    ]
    hits = [
        f"[s | d | score: {score}]\nJudul: {url.upper()}\nURL: {url}"
        for url, score in [("a", 0.6), ("b", 0.6), ("c", 0.0), ("d", -1.0)]
    ]
    headlines = "\n- A (s, d)\n- B (s, d)\n- C (s, d)"
    expected_contexts = [
        "Dalam 7 hari terakhir, 'IHSG' disebut 3 kali. Tren: meningkat.",
        "Dalam 7 hari terakhir, 'emas?' disebut 0 kali. Tren: menurun.",
        "\n\n".join(hits),
        "\n\n".join([*hits[:3], f"Artikel terkait 'emas vs':{headlines}"]),
        f"Artikel terkait 'emas':{headlines}",
        "Tidak ada artikel yang relevan ditemukan.",
        "Tidak ada artikel yang relevan untuk diringkas.",
    ]
    assert collect_sorted_tuples(
        ask(asked(spark, *questions), *stores), "question_id", "context", "answer"
    ) == [
        (question_id, context, f"Berdasarkan data terkini:\n{context}...")
        for question_id, context in enumerate(expected_contexts)
    ]


def test_explicit_intent_overrides_rules(spark, stores):
    labelled_df = asked(spark, "berita IHSG").withColumn(
        "intent", F.lit("trend_analysis")
    )
    assert (
        route_questions(labelled_df, *stores).first().context.startswith("Dalam 7 hari")
    )


@pytest.mark.parametrize("calls_per_task", [1, 4])
def test_falls_back_to_next_generator_only_on_failure(spark, tmp_path, calls_per_task):
    def primary_reply(prompt, max_tokens):
        return {"fine": f"{max_tokens} tokens", "silent": None}[prompt]

    def secondary_reply(prompt, max_tokens):
        (tmp_path / prompt).touch(exist_ok=False)
        return {"silent": "", "hard": "solved"}[prompt]

    prompts_df = spark.range(1).select(
        F.explode(F.lit(["fine", "silent", "hard", "hopeless"])).alias("prompt"),
        F.lit("😀" * 301).alias("context"),
    )
    reply_fns = {"unset": None, "one": primary_reply, "two": secondary_reply}
    generators = [
        Generator(name, reply_fn, calls_per_task)
        for name, reply_fn in reply_fns.items()
    ]
    answers_df = generate_answers(prompts_df, generators)
    assert collect_sorted_tuples(
        answers_df, "prompt", "answer", "answered_by", "errors"
    ) == [
        ("fine", "512 tokens", "one", []),
        ("hard", "solved", "two", ["one: KeyError('hard')"]),
        (
            "hopeless",
            f"Berdasarkan data terkini:\n{'😀' * 300}...",
            "fallback",
            ["one: KeyError('hopeless')", "two: KeyError('hopeless')"],
        ),
        ("silent", "", "two", ["one: TypeError('the reply is NoneType, not text')"]),
    ]


def test_chat_generator_sends_prompt_and_token_limit(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "jawaban"}}]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL, API key and response are dummy values.
    url = "https://models.example/v1/chat/completions"
    assert chat_generator("a", url, "small", None).reply is None
    assert (
        chat_generator("a", url, "small", "test-key").reply("tanya", 512) == "jawaban"
    )
    assert (requests[0].full_url, requests[0].get_header("Authorization")) == (
        url,
        "Bearer test-key",
    )
    assert json.loads(requests[0].data) == {
        "model": "small",
        "max_tokens": 512,
        "messages": [{"role": "user", "content": "tanya"}],
    }


# Synthetic headlines with hand-labelled sentiment for each entity they mention.
SENTIMENT_CASES = {
    "Rupiah naik": {"rupiah": 1},
    "Inflasi naik": {"inflasi": -1},
    "OJK: pasar lesu": {"OJK": -1},
    "Emas naik": {},
    "Rupiah menguat, inflasi turun": {"rupiah": 1, "inflasi": 1},
    "IHSG naik 1,5 persen tetapi rupiah melemah": {"IHSG": 1, "rupiah": -1},
    "OJK memangkas polis asuransi saat inflasi melaju 4,85 persen": {
        "OJK": 0,
        "inflasi": -1,
    },
    "IHSG dan rupiah anjlok": {"IHSG": -1, "rupiah": -1},
    "Rupiah tidak stabil": {"rupiah": -1},
    "IHSG belum juga pulih": {"IHSG": -1},
    "Emas merosot — BI rate tak naik": {"BI rate": 1},
}


def test_scores_entity_sentiment_per_clause(spark):
    articles_df = make_df(
        spark, [{"title": title} for title in SENTIMENT_CASES], schemas.FACT_ARTICLES
    )
    expected = sorted(
        (title, *label)
        for title in SENTIMENT_CASES
        for label in SENTIMENT_CASES[title].items()
    )
    assert (
        collect_sorted_tuples(
            score_headline_sentiment(articles_df), "title", "entity", "tone"
        )
        == expected
    )
