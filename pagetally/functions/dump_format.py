"""Parse hourly dump lines: `lang name views bytes`, delimited by single spaces.

Parsing uses column expressions instead of CSV reader options, so that files, streams and tables
of archived lines share one parser and a malformed line can be kept alongside its parsed fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    split,
    substring,
    when,
)

# A quote opens a field if the next quote ends the field, or if there is no next quote.
# A title such as `"Quoted"_remark` is therefore plain text.
_OPENING_QUOTE = r'"(?=[^"]*(?:" |"?\z))'
_QUOTED_TEXT = r'(?<=")[^"]*'
_FIELD_AFTER_SPACE = rf" (?:{_OPENING_QUOTE})?({_QUOTED_TEXT}|[^ ]*)"


def has_text(line: Column) -> Column:
    """Check for a character above U+0020. The comparison lets most lines skip the regex."""
    return (line >= "!") | line.rlike(r"[^\x00-\x20]")


def split_fields(line: Column, quoting: bool = True) -> Column:
    """Split a line into fields, including empty ones.

    With `quoting`, spaces in a quoted field are preserved and its quotes are stripped; an unclosed
    quote consumes the rest of the line. Otherwise, quotes are treated as literal characters.
    """
    plain_fields = split(line, " ")
    if not quoting:
        return plain_fields
    quoted_fields = regexp_extract_all(concat(lit(" "), line), lit(_FIELD_AFTER_SPACE))
    return when(line.contains('"'), quoted_fields).otherwise(plain_fields)


def typed_fields(fields: Column) -> dict[str, Column]:
    """Map the first four fields to typed columns. Empty, missing or invalid values become null."""
    return {
        "lang": nullif(get(fields, 0), lit("")),
        "name": nullif(get(fields, 1), lit("")),
        "views": _parse_count(get(fields, 2)),
        "bytes": _parse_count(get(fields, 3)),
    }


def _parse_count(field: Column) -> Column:
    """Parse optionally signed ASCII digits. A cast alone would also accept padding such as tabs."""
    first = F.ascii(field)
    last = F.ascii(substring(field, -1, 1))
    is_unpadded = first.between(ord("+"), ord("9")) & last.between(ord("0"), ord("9"))
    return when(is_unpadded, field.try_cast("bigint"))
