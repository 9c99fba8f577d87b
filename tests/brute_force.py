"""Naive single-process reference implementations of logic that SQL cannot express."""

import json
from datetime import date
from xml.etree import ElementTree

import numpy as np
import regex

FIELDS = ("source", "title", "url", "summary", "published_at", "language")


def tokens(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def encode(text: str, weights: dict[str, np.ndarray]) -> np.ndarray | None:
    total = sum(weights[token] for token in tokens(text) if token in weights)
    return total / np.linalg.norm(total) if np.any(total) else None


def parse_iso_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if regex.fullmatch(r"\d{4}-\d\d-\d\d", text)
            else None
        )
    except ValueError:
        return None


def parse_feed_entries(body: str | None) -> list[dict] | None:
    """Return all entries of an RSS or Atom feed, or None if the body is not a valid feed."""
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    namespace = root.tag[: root.tag.find("}") + 1]

    def get_entry_url(entry):
        links = [
            link
            for link in entry.findall(f"{namespace}link")
            if link.get("rel") in (None, "alternate")
        ]
        return links[0].get("href") if links else None

    if root.tag == "rss":
        rows = [
            [item.findtext(tag) for tag in ("link", "title", "description", "pubDate")]
            for item in root.findall("channel/item")
        ]
    elif root.tag == f"{namespace}feed":
        tags = ("title", "summary", "published")
        rows = [
            [get_entry_url(entry), *[entry.findtext(namespace + tag) for tag in tags]]
            for entry in root.findall(f"{namespace}entry")
        ]
    else:
        return None
    names = ("url", "title", "summary", "published_at")
    return [
        {n: (text or "").strip(" \t\r\n") for n, text in zip(names, row)}
        for row in rows
    ]


def feed_records(payload: dict) -> list[dict]:
    entries = (parse_feed_entries(payload["body"]) or [])[:50]
    return [
        {"position": position, "source": payload["source"], "language": "id", **entry}
        for position, entry in enumerate(entries, 1)
    ]


def reply_records(reply: dict) -> list[dict]:
    content = _parse_json(reply["body"])
    articles = content.get("articles") if isinstance(content, dict) else None
    return [
        {
            "position": position,
            "source": (
                "gdelt"
                if article.get("domain") is None
                else _to_text(article["domain"])
            ),
            "title": _to_text(article["title"]),
            "url": _to_text(article.get("url")) or "",
            "summary": "",
            "published_at": _to_text(article.get("seendate")) or "",
            "language": "id",
        }
        for position, article in enumerate(
            articles if isinstance(articles, list) else [], 1
        )
        if isinstance(article, dict) and _to_text(article.get("title"))
    ]


def file_records(file: dict) -> list[dict]:
    articles = _parse_json(file["body"])
    if not isinstance(articles, list) or not all(
        isinstance(article, dict) for article in articles
    ):
        return []
    return [
        {"position": position, **{name: _to_text(article.get(name)) for name in FIELDS}}
        for position, article in enumerate(articles, 1)
    ]


class BruteForceCollection:
    """A vector collection that runs exact search by comparing the query with every row."""

    def __init__(self, rows: list[dict], token_vectors: list[dict]):
        self.rows = sorted(rows, key=lambda row: row["url"])
        self.places = {row["url"]: i for i, row in enumerate(self.rows)}
        vectors = np.array([row["embedding"] for row in self.rows])
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.days = np.array(
            [parse_iso_date(row["published_date"]) for row in self.rows], "M8[D]"
        )
        self.weights = {
            row["token"]: np.array(row["embedding"]) for row in token_vectors
        }

    def cosines(self, text: str, date_filter: str | None = None) -> np.ndarray:
        """Return the cosine similarity to each row, or -inf for rows that cannot match."""
        query_vector = encode(f"query: {text}", self.weights)
        if query_vector is None:
            return np.full(len(self.rows), -np.inf)
        date_mask = (
            self.days >= np.datetime64(parse_iso_date(date_filter))
            if date_filter
            else True
        )
        return np.where(date_mask, self.vectors @ query_vector, -np.inf)


def top_k_indices(cosines: np.ndarray, k: int) -> list[int]:
    """Return the indices of the k highest similarities, breaking ties by lowest index."""
    order = np.argsort(-cosines.round(9), kind="stable")[:k]
    return [int(i) for i in order if cosines[i] > -np.inf]


def _parse_json(body: str | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            body or "", parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None


def _to_text(value) -> str | None:
    return json.dumps(value) if isinstance(value, bool) else value
