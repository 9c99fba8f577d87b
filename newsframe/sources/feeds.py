"""Parse RSS and Atom payloads into raw article records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from newsframe.functions.text import null_to_empty
from newsframe.scale.sizes import repartition_small_input
from newsframe.schemas import TEXT, record
from newsframe.sources.rare_feeds import ENTRY_FIELDS, parse_feed_fallback
from newsframe.sources.records import DEFAULT_LANGUAGE, article_record, is_blank

# Maximum number of entries kept from a single poll of a feed.
ENTRIES_PER_POLL = 50

# Declare every element as an array so repeats neither fail parsing nor overwrite the first value.
_TEXT_ARRAY = ArrayType(TEXT)
_RSS_ITEM = record(
    title=_TEXT_ARRAY, link=_TEXT_ARRAY, pubDate=_TEXT_ARRAY, description=_TEXT_ARRAY
)
_ATOM_LINK = record(_href=TEXT, _rel=TEXT)
_ATOM_ENTRY = record(
    title=_TEXT_ARRAY,
    link=ArrayType(_ATOM_LINK),
    published=_TEXT_ARRAY,
    summary=_TEXT_ARRAY,
)
RSS_SCHEMA = record(
    channel=ArrayType(record(item=ArrayType(_RSS_ITEM))), _malformed=TEXT
)
ATOM_SCHEMA = record(entry=ArrayType(_ATOM_ENTRY), _malformed=TEXT)

_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "_malformed",
    "ignoreSurroundingSpaces": "false",
}

# `from_xml` accepts any root element and ignores content after its end tag, so only trust its
# result when the body is a single <rss> or <feed> document.
_XML_MISC = r"\s++|(?><!--.*?-->)|(?><\?.*?\?>)"
_DOCTYPE = r"(?><!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>)"
_PROLOG = rf"(?s)\A\x{{FEFF}}?(?:{_XML_MISC}|{_DOCTYPE})*+"
_ROOT_NAME = _PROLOG + r"<([^\s/>!?]++)"
_ATTRIBUTES = r"""(?:[^/>"']++|"[^"]*+"|'[^']*+')*+"""
_CDATA_REST = r"(?:[^\]]++|\](?!\]>))*+\]\]>"
_CONTENT = rf"(?:[^<]++|<!\[CDATA\[{_CDATA_REST}|(?><!--.*?-->)|<(?!/\1\s*+>))*+"
_SINGLE_FEED_PATTERN = (
    rf"{_PROLOG}<(rss|feed){_ATTRIBUTES}(?:/>|>{_CONTENT}</\1\s*+>)(?:{_XML_MISC})*+\z"
)

# `from_xml` matches tags case-insensitively. Outside CDATA, miscased tag names are doubled
# (<Title> becomes <TitleTitle>) so they no longer match the schema.
_TAG_NAMES = "channel|item|entry|title|link|pubDate|published|description|summary"
_MISCASED_TAG_PATTERN = (
    rf"<(?:(!\[CDATA\[{_CDATA_REST})|(/?+)(?!{_TAG_NAMES})((?i:{_TAG_NAMES})))"
)


def parse_feeds(payloads_df: DataFrame, limit: int = ENTRIES_PER_POLL) -> DataFrame:
    """Parse each payload, replacing `body` with `records`, `lost_entries` and `problem`.

    `records` holds the first `limit` entries in document order, with trimmed values, '' for
    missing fields and the payload's `source`. `lost_entries` counts the entries over the limit.
    If a body is empty, malformed or not a feed, `problem` gives the reason and no records are
    returned, even if the body starts with complete entries.

    Spark parses most bodies but rejects some well-formed feeds, such as those that declare
    entities. Rejected bodies go to the full XML parser in `parse_feed_fallback`, whose result
    takes precedence.
    """
    body, root = F.col("body"), F.col("root")
    parsed_df = (
        repartition_small_input(payloads_df)
        .withColumn("root", F.regexp_extract(body, _ROOT_NAME, 1))
        .withColumn("rss", _parse_root("rss", RSS_SCHEMA))
        .withColumn("atom", _parse_root("feed", ATOM_SCHEMA))
    )
    is_parsed = F.coalesce("rss._malformed", "atom._malformed").isNull() & body.rlike(
        _SINGLE_FEED_PATTERN
    )
    with_fallback_df = parsed_df.withColumn(
        "verdict", parse_feed_fallback(F.when(~is_parsed & ~is_blank(body), body))
    )
    entries = F.coalesce(
        F.transform(
            "verdict.entries",
            lambda e: _build_feed_record(**{f: e[f] for f in ENTRY_FIELDS}),
        ),
        F.transform(
            F.flatten(F.array_compact("rss.channel.item")), _rss_item_to_record
        ),
        F.transform("atom.entry", _atom_entry_to_record),
    )
    valid_entries = F.coalesce(F.when(F.col("problem").isNull(), entries), F.array())
    return (
        with_fallback_df.withColumn(
            "problem", F.coalesce(F.when(is_blank(body), "empty"), "verdict.problem")
        )
        .withColumn("entries", valid_entries)
        .withColumn("records", F.slice("entries", 1, limit))
        .withColumn("lost_entries", F.greatest(F.size("entries") - limit, F.lit(0)))
        .drop("body", "root", "rss", "atom", "verdict", "entries")
    )


def _parse_root(root_name: str, schema: StructType) -> Column:
    body = F.regexp_replace("body", _MISCASED_TAG_PATTERN, "<$1$2$3$3")
    return F.when(F.col("root") == root_name, F.from_xml(body, schema, _XML_OPTIONS))


def _rss_item_to_record(item: Column) -> Column:
    return _build_feed_record(
        title=F.get(item["title"], 0),
        url=F.get(item["link"], 0),
        summary=F.get(item["description"], 0),
        published_at=F.get(item["pubDate"], 0),
    )


def _atom_entry_to_record(entry: Column) -> Column:
    alternate_links = F.filter(
        entry["link"],
        lambda link: link["_rel"].isNull() | (link["_rel"] == "alternate"),
    )
    return _build_feed_record(
        title=F.get(entry["title"], 0),
        url=F.get(alternate_links["_href"], 0),
        summary=F.get(entry["summary"], 0),
        published_at=F.get(entry["published"], 0),
    )


def _build_feed_record(**raw_fields: Column) -> Column:
    fields = {
        name: F.btrim(null_to_empty(text), F.lit(" \t\r\n"))
        for name, text in raw_fields.items()
    }
    return article_record(
        source=F.col("source"), language=F.lit(DEFAULT_LANGUAGE), **fields
    )
