"""Row-level extracts: dump rows that pass each filter, and stored rows for selected languages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetally.functions.numbers import integer_divide
from pagetally.functions.titles import has_no_colon, lacks_prefixes, misses_pattern
from pagetally.operators.cleaning import Rule, keep_languages, filter_rows
from pagetally.operators.parsing import parse_lines
from pagetally.schema import DUMP_COLUMNS
from pagetally.sources.tables import read_table
from pagetally.sql_terms import HAS_LINE_BREAK, HAS_LISTED_PREFIX, COMMON_CTES

_SELECT_LINES_WHERE_SQL = (
    f"{COMMON_CTES} SELECT line_id, lang, name, views, bytes FROM dump_rows WHERE"
)


def preview_filter_rule(rule: Rule, spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed dump lines in `data_dir` that pass `rule`, with their `line_id`."""
    rows = parse_lines(read_table(spark, data_dir, "dump_lines"))
    return filter_rows(rows.select("line_id", *DUMP_COLUMNS), rule)


def filter_colon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dump lines without a colon in the title. This is the default filter for loads."""
    return preview_filter_rule(has_no_colon(), spark, data_dir)


LINES_WITHOUT_COLON_SQL = f"{_SELECT_LINES_WHERE_SQL} NOT contains(name, ':')"


def filter_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dump lines whose title has no English non-article prefix."""
    return preview_filter_rule(lacks_prefixes(), spark, data_dir)


LINES_WITHOUT_PREFIX_SQL = f"{_SELECT_LINES_WHERE_SQL} NOT {HAS_LISTED_PREFIX}"


def filter_titles_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dump lines whose title does not match `.*:.*`, where `.` excludes line terminators."""
    return preview_filter_rule(misses_pattern(), spark, data_dir)


LINES_MISSING_PATTERN_SQL = (
    f"{_SELECT_LINES_WHERE_SQL} NOT contains(name, ':') OR {HAS_LINE_BREAK}"
)


def is_full_page_load(min_bytes_per_view: int = 1000) -> Column:
    """Match rows with a title and enough bytes per view to be full pages, not redirects or errors.

    Divides bytes instead of multiplying views to avoid overflow.
    """
    views = col("views")
    max_views = integer_divide(col("bytes"), min_bytes_per_view)
    return col("name").isNotNull() & (views > 0) & (max_views >= views)


def filter_custom_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dump lines that are full page loads, using a multi-column predicate."""
    return preview_filter_rule(is_full_page_load(), spark, data_dir)


FULL_PAGE_LOADS_SQL = f"{_SELECT_LINES_WHERE_SQL} name IS NOT NULL AND views > 0 AND bytes >= 1000 * views::HUGEINT"


def filter_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows for English, Spanish and Afrikaans (high, medium and low traffic)."""
    return keep_languages(read_table(spark, data_dir, "page_views"), ("en", "es", "af"))


CHOSEN_LANGUAGES_SQL = "SELECT * FROM page_views WHERE lang IN ('en', 'es', 'af')"
