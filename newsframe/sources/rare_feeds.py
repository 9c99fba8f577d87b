"""Fallback that uses a full XML parser for the few feed bodies Spark's parser rejects."""

from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from newsframe.schemas import TEXT, record

ENTRY_FIELDS = ("url", "title", "summary", "published_at")

_PARSE_RESULT_SCHEMA = record(
    problem=TEXT, entries=ArrayType(record(**dict.fromkeys(ENTRY_FIELDS, TEXT)))
)


def parse_feed_fallback(body: Column) -> Column:
    """Parse a body into a struct with either `problem` or `entries`; both are null for null input.

    Internal entities are expanded, subject to the parser's amplification limit. External entities
    are never fetched and cause the body to be reported as malformed.
    """

    @F.arrow_udf(_PARSE_RESULT_SCHEMA)
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        results = [
            {} if text is None else _parse_feed_body(text)
            for text in bodies.to_pylist()
        ]
        return pa.array(results, to_arrow_type(_PARSE_RESULT_SCHEMA))

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in downstream filters.
    return parse_bodies.asNondeterministic()(body)


def _parse_feed_body(body: str) -> dict:
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return {"problem": "malformed"}
    namespace = root.tag[: root.tag.find("}") + 1]
    if root.tag == "rss":
        tags = "link", "title", "description", "pubDate"
        entries = [
            [_get_inner_xml(item.find(tag)) for tag in tags]
            for item in root.findall("channel/item")
        ]
    elif root.tag == f"{namespace}feed":
        entries = [
            _extract_atom_fields(entry, namespace)
            for entry in root.findall(f"{namespace}entry")
        ]
    else:
        return {"problem": "not_a_feed"}
    return {"entries": [dict(zip(ENTRY_FIELDS, entry)) for entry in entries]}


def _extract_atom_fields(entry: Element, namespace: str) -> list[str | None]:
    links = entry.findall(f"{namespace}link")
    alternate_urls = (
        link.get("href") for link in links if link.get("rel") in (None, "alternate")
    )
    texts = (
        _get_inner_xml(entry.find(namespace + tag))
        for tag in ("title", "summary", "published")
    )
    return [next(alternate_urls, None), *texts]


def _get_inner_xml(element: Element | None) -> str | None:
    """Return an element's text, preserving any nested markup."""
    if element is None:
        return None
    return (element.text or "") + "".join(
        ElementTree.tostring(child, "unicode") for child in element
    )
