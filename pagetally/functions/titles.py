"""Filter predicates for article pages, and title normalization.

Each predicate is true for rows to keep. Rows with a null title are always filtered out.
"""

import operator
import unicodedata
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

# Title prefixes that mark non-article pages in English.
NON_ARTICLE_PREFIXES = (
    "Special:",
    "Image:",
    "Template:",
    "User:",
    "MediaWiki:",
    "File:",
    "Meta:",
    "Talk:",
    "Wikipedia:",
    "Wikinews:",
    "404_error",
)

# Java regex matching titles that contain a colon.
NAMESPACE_PATTERN = ".*:.*"

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def has_no_colon() -> Column:
    """Keep titles without a colon. This works in every language but also drops some articles."""
    return ~col("name").contains(":")


def misses_pattern(pattern: str = NAMESPACE_PATTERN) -> Column:
    """Keep titles that do not fully match the Java regex."""
    return ~col("name").rlike(rf"\A(?:{pattern})\z")


def lacks_prefixes(prefixes: Iterable[str] = NON_ARTICLE_PREFIXES) -> Column:
    """Keep titles that start with none of the case-sensitive prefixes."""
    name = col("name")
    return reduce(
        operator.and_, (~name.startswith(p) for p in prefixes), name.isNotNull()
    )


def percent_decode(name: Column) -> Column:
    """URL-decode once, preserving `+`. Names with invalid escapes or UTF-8 are left unchanged."""
    escaped = replace(name, lit("+"), lit("%2B"))
    has_valid_escapes = name.contains("%") & ~name.rlike("%(?![0-9A-Fa-f]{2})")
    # Invalid UTF-8 decodes to U+FFFD. If one appears, recheck with the input's own U+FFFD masked.
    masked = regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")

    def is_valid_utf8(text: Column) -> Column:
        has_replacement = text.contains(_REPLACEMENT_CHARACTER)
        return ~(
            has_replacement & try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
        )

    decoded = get(F.filter(array(try_url_decode(escaped)), is_valid_utf8), 0)
    return coalesce(when(has_valid_escapes, decoded), name)


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC, for which Spark has no built-in. ASCII text stays in the JVM."""

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFC", value) for value in texts.to_pylist()
        ]
        return pa.array(normalized, texts.type)

    return coalesce(normalize(when(length(text) < octet_length(text), text)), text)
