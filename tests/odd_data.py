"""A small synthetic dataset covering nulls, duplicates, ties and boundary values."""

import json
import random
from datetime import date, timedelta
from xml.sax.saxutils import escape

import numpy as np

from tests import brute_force
from tests.support import at

WORDS = (
    "IHSG|rupiah|Bank Indonesia|BI rate|BI-rate|disinflasi|POJK|emas|saham|kredit|A+|100%|Café"
    "|naik|turun|tidak menguat|lesu|pulih|📉|股市|{context}|$1"
).split("|")
QUESTION_FRAGMENTS = (
    "tren|berita terbaru|bandingkan|vs|apa itu|kenaikan|minggu ini|JELASKAN|\u00a0|\t|?"
).split("|")
URLS = [
    None,
    "",
    " ",
    "U1",
    "ü",
    "\uffee",
    "😀",
    *[f"u{number}" for number in range(60)],
]
SOURCES = [None, "", "kontan", "Kontan", "bisnis", "s" * 100]
EDGE_CASE_TITLES = [
    None,
    "",
    "IHSG turun",
    "IHSG, IHSG!",
    " " * 11,
    "😀" * 10,
    "BI\u00a0rate\nnaik lagi",
]
RAW_DATES = [
    None,
    "",
    "2024",
    "1707370200",
    "2024-02-30",
    "0000-01-01",
    "1970-01-01",
    " 2024-01-25 ",
    "2024-01-26T23:30:00-07:00",
    "2024-01-27X",
    "20240128T053000Z",
    "Mon, 29 Jan 2024 05:30:00 +0700",
    "3 fEb 2024",
    "31 Feb 2024",
    "kemarin",
]
DATE_FILTERS = [
    None,
    None,
    "",
    "2024-01-20",
    "2024-01-27",
    "2030-01-01",
    "2024-02-31",
    "15/01/2024",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all dataset tables. One hot URL, source, title or text fills a third of each large table."""
    rng = random.Random(11)

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def random_phrase(words, count):
        return " ".join(rng.choices(words, k=count))

    def random_title():
        return skewed_choice(
            "IHSG dan rupiah menguat",
            [*EDGE_CASE_TITLES, *[random_phrase(WORDS, 4)] * 20],
        )

    def random_timestamp(start="2024-01-24", days=4):
        return at(start) + timedelta(minutes=30 * rng.randrange(48 * days))

    def random_asked_at():
        return random_timestamp(skewed_choice("2024-02-04", ["2024-01-24"]))

    def random_feed_name():
        return skewed_choice("kontan", SOURCES[1:])

    def random_date():
        typical_date = date(2024, 1, 28) - timedelta(rng.randrange(20))
        return rng.choice(
            [None, date(1970, 1, 1), date(2031, 5, 5), *[typical_date] * 20]
        )

    def make_article():
        return {
            "source": skewed_choice("kontan", SOURCES),
            "title": random_title(),
            "url": skewed_choice("live", URLS + [f"own{rng.random()}"] * 60),
            "summary": rng.choice(
                [None, "", " <p>a & b</p> ", random_phrase(WORDS, 70)]
            ),
            "language": rng.choice([None, "id", "id", "id", "ID", "l" * 10]),
        }

    def make_raw_record():
        oversized_fields = rng.choice(
            [{"source": "s" * 101}, {"language": "l" * 11}, *[{}] * 15]
        )
        return {
            **make_article(),
            "published_at": rng.choice(RAW_DATES),
            **oversized_fields,
        }

    def random_query():
        typical_query = (
            f"{random_phrase(QUESTION_FRAGMENTS, 2)} {random_phrase(WORDS, 2)}"
        )
        return skewed_choice(
            "bandingkan IHSG vs rupiah", ["", "  ", "???", *[typical_query] * 12]
        )

    def make_payloads(serialize, malformed):
        valid = [
            serialize([make_raw_record() for _ in range(size)])
            for size in (0, 1, 7, 7, 12, 55)
        ]
        return enumerate(
            [(random_timestamp(days=2), body) for body in valid + valid[2:3]]
            + [
                (random_timestamp(), body)
                for body in [*malformed, valid[3][:-9], valid[3] + " x"]
            ]
        )

    vocabulary = sorted(
        {*brute_force.tokens(" ".join(WORDS + QUESTION_FRAGMENTS)), "passage"}
        - {"kredit"}
    )
    embedding_matrix = (
        np.random.default_rng(5).normal(size=(len(vocabulary), 6)).astype(np.float32)
    )
    token_embeddings = dict(zip(vocabulary, embedding_matrix.astype(float)))

    fact_rows = [
        {
            "id": 3 * n - 9,
            **make_article(),
            "published_date": random_date(),
            "created_at": random_timestamp("2024-01-22"),
        }
        for n in range(180)
    ]
    raw_rows = [
        {
            "seq": n - 5,
            **make_raw_record(),
            "fetched_at": random_timestamp(skewed_choice("2024-02-28", ["2024-01-24"])),
        }
        for n in range(300)
    ]
    vectors_by_url = {}
    for row in reversed(
        fact_rows[:150]
        + [{**make_article(), "published_date": random_date()} for _ in range(40)]
    ):
        summary = row["summary"] or rng.choice(["", "", "lama"])
        document = f"passage: {row['title'] or ''}. {summary}"
        vectors_by_url[row["url"] or "stray"] = {
            "url": row["url"] or "stray",
            "embedding": brute_force.encode(document, token_embeddings).tolist(),
            "document": document,
            "source": row["source"] or "",
            "published_date": str(
                row["published_date"] or rng.choice(["", "Mon, 08 Ja"])
            ),
            "title": row["title"] or "",
        }
    trend_requests = [
        {
            "request_id": n,
            "entity": skewed_choice(
                "IHSG", [*WORDS, "bi_rate", " ojk", "", "_", "x'; --", "EMAS"]
            ),
            "days": rng.choice([None, 0, 1, 7, -3, 36_500, 2**31 - 1, -(2**31)]),
            "requested_at": random_timestamp(),
        }
        for n in range(90)
    ]
    labels = [
        {
            "question_id": rng.randrange(70),
            "intent": rng.choice(
                [None, "Other", "comparative", "entity_news", "trend_analysis"]
            ),
            "labelled_at": at("2024-02-10") + timedelta(rng.randrange(2)),
        }
        for _ in range(90)
    ]
    return {
        "feed_payloads": [
            {
                "payload_id": n,
                "source": random_feed_name(),
                "fetched_at": fetched_at,
                "body": body,
            }
            for n, (fetched_at, body) in make_payloads(
                _make_feed_xml, [None, "", "<html><body>503</body></html>"]
            )
        ],
        "api_responses": [
            {
                "response_id": n,
                "search_term": "IHSG",
                "fetched_at": fetched_at,
                "body": body,
            }
            for n, (fetched_at, body) in make_payloads(
                _make_json_response, [None, "{}", "Too many calls"]
            )
        ],
        "article_files": [
            {
                "file_id": n,
                "file_name": "../a.json",
                "fetched_at": random_timestamp(),
                "body": body,
            }
            for n, (_, body) in make_payloads(
                lambda rows: json.dumps(rows, indent=1), ["", "[null]"]
            )
        ],
        "raw_articles": rng.sample(raw_rows + raw_rows[:40], 340),
        "fact_articles": fact_rows,
        "article_vectors": list(vectors_by_url.values()),
        "token_vectors": [
            {"token": word, "embedding": list(token_embeddings[word])}
            for word in vocabulary
        ],
        "watchlist": [
            {"entity_id": n, "entity": name}
            for n, name in enumerate(
                [*WORDS[:13], "ihsg", "Bank", "", "a.b", "(tiada)", "📉"]
            )
        ],
        "questions": [
            {
                "question_id": n,
                "question": random_query(),
                "asked_at": random_asked_at(),
            }
            for n in range(60)
        ],
        "intent_labels": labels + labels[:5],
        "search_requests": [
            {
                "request_id": n,
                "query_text": random_query(),
                "n_results": rng.choice([None, None, None, -1, 0, 1, 3, 20, 1200]),
                "date_filter": rng.choice(DATE_FILTERS),
                "requested_at": random_timestamp(),
            }
            for n in range(50)
        ],
        "trend_requests": trend_requests + trend_requests[:9],
    }


def _make_feed_xml(records: list[dict]) -> str:
    """Serialize records as RSS if the record count is odd, or as Atom if it is even."""

    def render_elements(record, **field_by_tag):
        non_null = {
            tag: record[name]
            for tag, name in field_by_tag.items()
            if record[name] is not None
        }
        return "".join(
            f"<{tag}>{escape(value)}</{tag}>" for tag, value in non_null.items()
        )

    if len(records) % 2:
        tags = dict(
            title="title", link="url", pubDate="published_at", description="summary"
        )
        items = "".join(
            f"<item>{render_elements(record, **tags)}</item>" for record in records
        )
        return f'<rss version="2.0"><channel>{items}</channel></rss>'
    tags = dict(title="title", published="published_at", summary="summary")
    entries = "".join(
        f'<entry>{render_elements(record, **tags)}<link href="{record["url"] or ""}"/></entry>'
        for record in records
    )
    return f'<feed xmlns="urn:test">{entries}</feed>'


def _make_json_response(records: list[dict]) -> str:
    articles = [
        {**row, "domain": row["source"], "seendate": row["published_at"]}
        for row in records
    ]
    return json.dumps({"articles": articles})
