"""Column expressions for words and lines. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def remove_lines(df: DataFrame, line_indices: Column) -> DataFrame:
    """Remove lines from `text` by zero-based index. Rows with null `line_indices` are unchanged."""
    lines = col("all_lines")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_indices)
    filtered_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    return (
        df.withColumn("all_lines", when(line_indices.isNotNull(), split_lines("text")))
        .withColumn(
            "text", when(lines.isNotNull(), filtered_text).otherwise(col("text"))
        )
        .drop("all_lines")
    )
