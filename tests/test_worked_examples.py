"""Edge-case tests for each query, with hand-computed expected results.

All articles and requests are synthetic test data.
"""

import math
from datetime import date, timedelta

import pytest

from newsframe.plans.catalog import all_queries
from tests.support import at, collect_sorted_tuples, write_dataset

# Two-token encoder vocabulary: unit vectors along the x ("timur") and y ("utara") axes.
TOKENS = [
    {"token": "timur", "embedding": [1, 0]},
    {"token": "utara", "embedding": [0, 1]},
]


def january_date(day: int) -> date:
    return date(2024, 1, 1) + timedelta(day - 1)


def rows(columns: str, *values) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def articles(columns: str, *values) -> list[dict]:
    return [
        {"id": article_id, **row}
        for article_id, row in enumerate(rows(columns, *values), 1)
    ]


def make_watchlist_rows(*names: str) -> list[dict]:
    return rows("entity_id entity", *enumerate(names, 1))


def entry(url: str, cosine_to_x_axis: float, **fields) -> dict:
    embedding = [cosine_to_x_axis, math.sqrt(1 - cosine_to_x_axis**2)]
    defaults = dict.fromkeys(("document", "source", "published_date", "title"), "")
    return {"url": url, "embedding": embedding} | defaults | fields


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_tuples(
            all_queries()[name](spark, write_dataset(tmp_path, **tables)), *columns
        )

    return run_query


def test_recent_articles_are_limited_to_250_per_keyword(run):
    article_rows = articles(
        "title language published_date",
        *[("EMAS", "id", january_date(25))] * 250,
        ("emas dan perak", "id", january_date(99)),
        ("perak", "id", january_date(24)),
        ("perak", "id", january_date(23)),
        ("perak", "en", january_date(30)),
    )
    tables = {
        "fact_articles": article_rows,
        "watchlist": make_watchlist_rows("Emas", "perak", "timah"),
    }
    assert run("select_recent_by_keyword", "entity_id", "rank", "id", **tables) == [
        (1, 1, 251),
        *[(1, rank, rank - 1) for rank in range(2, 251)],
        (2, 1, 251),
        (2, 2, 252),
    ]


def test_watchlist_entities_match_as_literal_substrings(run, either_scale):
    article_rows = articles(
        "title source published_date",
        ("bank+ dan BANK+", "a", january_date(1)),
        ("bankk", "a", january_date(1)),
        ("Bank", None, january_date(1)),
        (None, "b", january_date(1)),
        ("bank", None, None),
    )
    watchlist_rows = make_watchlist_rows("Bank", "bank+")
    assert run(
        "watchlist_daily_mentions", fact_articles=article_rows, watchlist=watchlist_rows
    ) == [
        (1, None, "Bank", 1, 0, 1.0),
        (1, january_date(1), "Bank", 3, 1, 0.75),
        (2, january_date(1), "bank+", 1, 1, 0.25),
    ]


def test_weekly_momentum_ends_weeks_on_sunday_and_includes_zero_mention_week(run):
    article_rows = articles(
        "title published_date", *[("emas", january_date(day)) for day in (1, 7, 8, 15)]
    )
    assert run(
        "weekly_entity_momentum",
        fact_articles=article_rows,
        watchlist=make_watchlist_rows("emas"),
    ) == [
        (1, january_date(1), 2, 0, 1, None),
        (1, january_date(8), 1, 2, -1, -0.5),
        (1, january_date(15), 1, 1, 0, 0.0),
        (1, january_date(22), 0, 1, -1, -1.0),
    ]


def test_spike_threshold_includes_exactly_three_standard_deviations(run):
    # Two mentions on 14 of 28 days give mean 1 and stddev 1. Day 0 is outside the baseline window.
    history_rows = [("emas perak", january_date(day)) for day in range(15)] * 2
    spike_day_rows = [("emas perak timah", january_date(29))] * 3 + [
        ("emas", january_date(29))
    ]
    tables = {
        "fact_articles": articles(
            "title published_date", *history_rows, *spike_day_rows
        ),
        "watchlist": make_watchlist_rows("emas", "perak", "timah"),
    }
    assert run("entity_mention_spikes", **tables) == [
        (1, january_date(29), 4, 1.0, 1.0, 3.0)
    ]


def test_co_mentions_exclude_pairs_where_one_name_contains_the_other(run):
    titles = ["perak, emas murni", "emas", "perak dan emas", None, "lain", "lain"]
    tables = {
        "fact_articles": articles("title", *zip(titles)),
        "watchlist": make_watchlist_rows("emas", "Emas Murni", "perak"),
    }
    assert run("entity_co_mentions", **tables) == [
        (1, 3, 2, 3, 2, 2.0),
        (2, 3, 1, 1, 2, 3.0),
    ]


def test_comparison_uses_inclusive_seven_day_lookback(run):
    title_days = [("emas", 2), ("emas", 3), ("perak", 10), ("perak", 11)]
    asked_at = at("2024-01-10T23:59")
    tables = {
        "fact_articles": articles(
            "title published_date", *[(t, january_date(d)) for t, d in title_days]
        ),
        "watchlist": make_watchlist_rows("Emas", "perak", "timah"),
        "questions": rows(
            "question_id question asked_at",
            (1, "emas vs perak vs timah", asked_at),
            (2, "berita emas", asked_at),
        ),
    }
    assert run("compare_question_entities", **tables) == [
        (1, 1, "Emas", 1, 1),
        (1, 2, "perak", 1, 1),
        (1, 3, "timah", 0, 3),
    ]


def test_untracked_terms_are_counted_once_per_request(run, either_scale):
    early = at("2024-01-01T00:00")
    late = at("2024-01-02T00:00")
    requested_entities = ["Batu_Bara", "BI_Rate", "", " ojk", "%", "batu baru"]
    requests = [
        (request_id, entity, early)
        for request_id, entity in enumerate(requested_entities)
    ]
    requests += [requests[0], (9, "batu bara", late)]
    tables = {
        "trend_requests": rows("request_id entity requested_at", *requests),
        "fact_articles": articles(
            "title", *zip(["BATU BARA 5%", "BATU BARA 5%", "OJK", None])
        ),
    }
    assert run("untracked_entity_demand", **tables) == [
        (" ojk", 1, early, 0),
        ("%", 1, early, 2),
        ("batu bara", 2, late, 2),
        ("batu baru", 1, early, 0),
    ]


def test_search_gap_uses_top_20_hits_but_counts_all_title_matches(run):
    vector_rows = [
        entry(
            f"u{n:02}",
            1 - n / 50,
            title="Jawa TIMUR" if n in (1, 2, 20, 21) else "lain",
        )
        for n in range(1, 23)
    ]
    tables = {
        "article_vectors": vector_rows,
        "watchlist": make_watchlist_rows("timur", "Jawa"),
    }
    assert run("keyword_search_gap", token_vectors=TOKENS, **tables) == [
        (1, 4, 3, 17, "u03"),
        (2, 4, 0, 0, None),
    ]


def test_score_that_rounds_to_threshold_is_strong_hit(run):
    day1_end = at("2024-01-01T23:59")
    day2_start = at("2024-01-02T00:00")
    requests = [
        (1, "timur", None, day1_end),
        (2, "utara", 1, day1_end),
        (3, "timur", 0, day2_start),
    ]
    tables = {
        "article_vectors": [entry("a", 0.8496), entry("b", 0.6)],
        "search_requests": rows(
            "request_id query_text n_results requested_at", *requests
        ),
    }
    assert run("search_relevance_report", token_vectors=TOKENS, **tables) == [
        (january_date(1), 2, 3, pytest.approx(0.75), pytest.approx(0.825), 1),
        (january_date(2), 1, 0, None, None, 1),
    ]


def test_as_of_search_uses_inclusive_seven_day_lookback(run, either_scale):
    published_dates = [
        "2024-01-02",
        "2024-01-03",
        "2024-01-10",
        "2024-01-11",
        "2024-01-05x",
        "",
    ]
    tables = {
        "article_vectors": [
            entry(f"u{day}", 0.6, published_date=day) for day in published_dates
        ],
        "questions": rows(
            "question_id question asked_at",
            (1, "timur", at("2024-01-10T23:59")),
            (2, "utara", at("2024-01-19T00:00")),
            (3, "utara", at("2024-01-18T00:00")),
        ),
    }
    assert run("search_as_of_question", token_vectors=TOKENS, **tables) == [
        (1, 1, "u2024-01-03", 0.6, 7),
        (1, 2, "u2024-01-10", 0.6, 0),
        (3, 1, "u2024-01-11", 0.8, 7),
    ]


def test_citation_limit_depends_on_intent(run):
    timestamps = [at(f"2024-01-01T0{hour}:00") for hour in range(4)]
    question_texts = ["berita timur", "jelaskan timur", "utara vs utara", "tren timur"]
    tables = {
        "article_vectors": [entry(f"u{n}", 1 - n / 10) for n in range(1, 10)],
        "questions": rows(
            "question_id question asked_at", *zip(range(4), question_texts, timestamps)
        ),
    }
    assert run("article_citations", token_vectors=TOKENS, **tables) == [
        ("u1", "", 2, 2, timestamps[1]),
        ("u2", "", 2, 0, timestamps[1]),
        ("u3", "", 2, 0, timestamps[1]),
        ("u4", "", 1, 0, timestamps[0]),
        ("u5", "", 1, 0, timestamps[0]),
        ("u7", "", 1, 0, timestamps[2]),
        ("u8", "", 1, 0, timestamps[2]),
        ("u9", "", 1, 1, timestamps[2]),
    ]


def test_intent_accuracy_uses_latest_label_and_breaks_ties_by_sort_order(run):
    early = at("2024-01-01T00:00")
    late = at("2024-01-02T00:00")
    question_texts = ["berita", "berita", "tren", "vs", "tanpa label"]
    tables = {
        "questions": rows("question_id question", *enumerate(question_texts, 1)),
        "intent_labels": rows(
            "question_id intent labelled_at",
            *[(1, "comparative", early), (1, "entity_news", late)],
            *[(2, "entity_news", early), (2, None, late)],
            *[(3, "trend_analysis", late), (3, "entity_news", late)],
            *[(4, "comparative", early), (9, "comparative", early)],
        ),
    }
    assert run("intent_accuracy", **tables) == [
        ("comparative", "comparative", 1, 1.0, 0.75),
        ("entity_news", "entity_news", 2, 2 / 3, 0.75),
        ("entity_news", "trend_analysis", 1, 1 / 3, 0.75),
    ]


def test_ingestion_outcome_uses_first_matching_rule(run):
    valid_title = " " * 11
    raw_rows = rows(
        "seq url title source language",
        *[(1, "a", "😀" * 10, "s" * 101), (2, "a", valid_title), (2, "a", valid_title)],
        *[
            (3, "A", valid_title, "s" * 100, "l" * 10),
            (4, "b", valid_title, "s", "l" * 11),
        ],
        *[
            (5, None, valid_title),
            (6, None, None),
            (7, "", valid_title),
            (8, "c", valid_title, "s" * 101),
        ],
    )
    existing_rows = articles("url", (None,), ("b",))
    assert run(
        "ingestion_outcomes", raw_articles=raw_rows, fact_articles=existing_rows
    ) == [
        (1, "a", 1, "bad_title"),
        (2, "a", 1, "duplicate"),
        (3, "A", 3, "new"),
        (4, "b", 4, "too_long"),
        (5, None, 5, "already_stored"),
        (6, None, 5, "duplicate"),
        (7, "", 7, "new"),
        (8, "c", 8, "too_long"),
    ]
