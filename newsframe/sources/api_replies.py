"""Parse news search API responses into raw article records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsframe.functions.text import null_to_empty
from newsframe.schemas import TEXT, record
from newsframe.sources.records import DEFAULT_LANGUAGE, article_record
from newsframe.sources.strict_json import parse_json_bodies

# Fallback source for articles without a domain.
DEFAULT_SOURCE = "gdelt"

# Array elements are parsed individually so that a non-object element does not invalidate the rest.
REPLY_SCHEMA = record(articles=ArrayType(TEXT))
MEMBER_SCHEMA = record(url=TEXT, title=TEXT, seendate=TEXT, domain=TEXT)

# When read as text, a JSON-encoded string is indistinguishable from an object. In bodies that may
# contain one, prefix every string array element with a character that cannot start valid JSON.
_MAYBE_QUOTED_JSON_PATTERN = r'[\[,]\s*+"[\s\\{\[\x{FEFF}]'
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NEXT_ELEMENT_PATTERN = (
    rf'(?s)\G((?:[^":]++|:\s*+(?:"{_REST_OF_STRING})?+|"{_REST_OF_STRING}(?=\s*+:))*+")'
    rf"({_REST_OF_STRING})"
)


def parse_api_replies(replies: DataFrame) -> DataFrame:
    """Parse each response's `body`, replacing it with `records` and `problem` columns.

    Elements that are not objects or have no title are skipped. The API omits `articles` when there
    are no results, so such a response has no records and is not an error.
    """
    body = F.col("body")
    prefixed_body = F.when(
        body.rlike(_MAYBE_QUOTED_JSON_PATTERN),
        F.regexp_replace(body, _NEXT_ELEMENT_PATTERN, "$1?$2"),
    )
    articles = F.transform(
        "content.articles",
        lambda article_json: F.from_json(article_json, MEMBER_SCHEMA),
    )
    return (
        parse_json_bodies(
            replies.withColumn("body", prefixed_body.otherwise(body)), REPLY_SCHEMA
        )
        .withColumn("records", F.transform(articles, _member_to_record))
        .drop("content")
    )


def _member_to_record(member: Column) -> Column:
    article = article_record(
        source=F.coalesce(member["domain"], F.lit(DEFAULT_SOURCE)),
        title=member["title"],
        url=null_to_empty(member["url"]),
        summary=F.lit(""),
        published_at=null_to_empty(member["seendate"]),
        language=F.lit(DEFAULT_LANGUAGE),
    )
    return F.when(member["title"] != "", article)
