"""Column expressions for parsing and building WARC records (ISO 28500).

A record is stored in two columns: `headers` holds its raw header fields, each line ending in CRLF,
and `block` holds its content.
"""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    regexp_replace,
    regexp_substr,
    replace,
    sha1,
    substr,
    substring,
    translate,
)


def get_header(name: str, headers: Column | str = "headers") -> Column:
    """Return the first value of header `name` (case-insensitive), unfolded, or null if absent."""
    pattern = rf"\n(?i){re.escape(name)}:[^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+"
    field = regexp_substr(concat(lit("\n"), headers), lit(pattern))
    value = substr(field, lit(len(f"\n{name}:") + 1))
    return btrim(replace(value, lit("\r\n")), lit(" \t"))


def format_headers(fields: Mapping[str, Column]) -> Column:
    """Serialize fields as record `headers`, omitting nulls and percent-encoding line breaks."""

    def format_field(name: str, value: Column) -> Column:
        value = replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(lit(f"{name}: "), value, lit("\r\n"))

    return concat_ws("", *(format_field(name, value) for name, value in fields.items()))


def record_id(name: Column) -> Column:
    """Return a name-based UUID as the record ID, so retried tasks write the same IDs."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha1(name), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def sha1_digest(data: Column | str) -> Column:
    """Return a digest in the conventional WARC format: `sha1:` followed by the Base32 hash."""
    hex_digest = sha1(data)
    groups = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    spark_alphabet = string.digits + string.ascii_uppercase[:22]
    encoded = translate(digits, spark_alphabet, string.ascii_uppercase + "234567")
    return concat(lit("sha1:"), encoded)
