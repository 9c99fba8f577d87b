"""Small test corpora. All texts are synthetic."""

import random

from newsframe.schemas import LONG, TEXT, record
from tests.support import make_df

DOCUMENTS_SCHEMA = record(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
BENCHMARK_SCHEMA = record(item_id=LONG, text=TEXT)

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "row",
        "doc_key",
        "text_key",
        "salt",
        "key",
        "size",
        "rate",
        "draw",
        "cut",
        "count",
    ),
    *(
        "line",
        "lines",
        "site",
        "doomed",
        "fingerprint",
        "component",
        "bucket",
        "seed",
        "start",
    ),
    *(
        "score",
        "features",
        "trusted",
        "verdict",
        "id",
        "vector",
        "block",
        "part",
        "written",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Different seeds produce texts with no long n-grams in common."""
    rng = random.Random(str(seed))
    syllables = ("ka", "to", "mi", "ren", "su", "lo", "ba", "nes", "di", "or")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    return " ".join(replacements.get(i, word) for i, word in enumerate(text.split(" ")))


def make_documents(texts, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows with nulls in each column, blank and very long texts, duplicate rows and IDs."""
    return [
        {"doc_id": 9001, "text": None, "lang": "en", "source": "a"},
        {"doc_id": 9002, "text": "", "lang": "en", "source": "a"},
        {"doc_id": 9003, "text": " \t\n\r\n", "source": ""},
        {"doc_id": 9004, "text": "12 + 34 = 46 !!", "lang": "de"},
        {"doc_id": 9005, "text": "Ünï\u00a0çode 股市 😀 \x00 İ", "source": "b"},
        {"doc_id": 9006, "text": random_text(9006, 200_000), "source": "b"},
        {"doc_id": 9007, "text": "x" * 600_000, "source": "b"},
        {"doc_id": 9008, "text": random_text(9008, 80), "source": "a"},
        {"doc_id": 9008, "text": random_text(9008, 80), "source": "a"},
        {"doc_id": 9008, "text": random_text(9009, 80), "source": "a"},
        {"doc_id": None, "text": random_text(9010, 80), "source": "a"},
        {"doc_id": -(2**63), "text": "one"},
        {},
    ]


def with_colliding_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS))


def documents(spark, rows: list[dict]):
    return with_colliding_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
