"""Text expressions for tokenization, phrase matching, join keys and templating."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split it into alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def count_matching_phrases(column: str, phrases: Iterable[str]) -> Column:
    """Count the phrases that are case-insensitive substrings of a text column; 0 for null."""
    # One SQL expression is much faster to build than a Column per phrase. Hex avoids escaping.
    literals = [f"string(X'{phrase.lower().encode().hex()}')" for phrase in phrases]
    match_exprs = [
        f"int(contains(lower({quoted(column)}), {literal}) <=> true)"
        for literal in literals
    ]
    return F.expr(" + ".join(match_exprs) or "0")


def holds(column: str, phrase: str) -> Column:
    """Check whether a text column contains the phrase, ignoring case; false for null."""
    return count_matching_phrases(column, [phrase]) > 0


def null_safe_join_key(text: Column | str) -> Column:
    """Build a non-null join key that distinguishes null from the empty string.

    A groupBy and a join on this key share one shuffle; a null-safe join would need another.
    """
    return null_to_empty(F.concat(F.lit("="), text))


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest as a compact shuffle and join key; empty bytes for null."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder with its value, rendering null as an empty string.

    The template is split before substitution, so placeholders inside values are never expanded.
    """
    segments = re.split(r"\{(" + "|".join(values) + r")\}", template)
    parts = [
        null_to_empty(values[segment].cast("string")) if i % 2 else F.lit(segment)
        for i, segment in enumerate(segments)
    ]
    return F.concat(*parts)
