"""Strict JSON parsing that rejects trailing content and preserves number literals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from newsframe.schemas import TEXT, record
from newsframe.sources.records import is_blank

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Spark would read 1.50 as "1.5", 1e3 as "1000.0" and -0 as "0", unless they are quoted first.
_LOSSY_NUMBER_PATTERN = r'"\s*+:\s*+(?:-?\d++[.eE]|-0)'
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?\d))*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


def parse_json_bodies(df: DataFrame, schema: DataType) -> DataFrame:
    """Replace `body` with `content`, parsed using `schema`, and `problem` (empty or malformed).

    `from_json` ignores anything after the first value. To detect trailing content, the body is
    wrapped in an envelope object that ends with a sentinel field holding the body's length. The
    sentinel only parses correctly if the entire body is valid.
    """
    body = F.col("body")
    sentinel = F.octet_length(body).cast("string")
    envelope_json = F.concat(
        F.lit('{"content":'),
        _quote_numbers(body),
        F.lit(',"seal":'),
        sentinel,
        F.lit("}"),
    )
    envelope = F.from_json(
        envelope_json, record(content=schema, seal=TEXT, malformed=TEXT), _JSON_OPTIONS
    )
    is_valid = F.col("envelope.malformed").isNull() & (
        F.col("envelope.seal") == sentinel
    )
    problem = (
        F.when(is_valid, None).when(is_blank(body), "empty").otherwise("malformed")
    )
    return (
        df.withColumn("envelope", envelope)
        .withColumns(
            {"content": F.when(is_valid, F.col("envelope.content")), "problem": problem}
        )
        .drop("body", "envelope")
    )


def _quote_numbers(body: Column) -> Column:
    quoted = F.regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return F.when(body.rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(body)
