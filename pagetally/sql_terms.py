"""Shared SQL fragments for each query's DuckDB reference implementation.

Jobs never run this SQL. Tests run it on a data directory and compare the result with Spark's.
"""

from pagetally.functions.titles import NON_ARTICLE_PREFIXES
from pagetally.schema import DUMP_COLUMNS

_DUMP_PATH_PATTERN = (
    "'(?:^|/)pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})[^/]*$'"
)

IS_VALID_DUMP_PATH = f"regexp_matches(file_path, {_DUMP_PATH_PATTERN})"
HAS_LISTED_PREFIX = "({})".format(
    " OR ".join(f"starts_with(name, '{prefix}')" for prefix in NON_ARTICLE_PREFIXES)
)
HAS_LINE_BREAK = r"regexp_matches(name, '[\n\r\x{85}\x{2028}\x{2029}]')"


def typed_fields_sql(fields: str, prefix: str = "") -> str:
    """Build a SELECT list that casts and aliases the first four fields of a line."""
    text_exprs = [f"nullif({fields}[{index}], '')" for index in (1, 2)]
    count_exprs = [
        f"CASE WHEN regexp_full_match({fields}[{index}], '[+-]?[0-9]+') "
        f"THEN try_cast({fields}[{index}] AS BIGINT) END"
        for index in (3, 4)
    ]
    return ", ".join(
        f"{sql} AS {prefix}{name}"
        for sql, name in zip(text_exprs + count_exprs, DUMP_COLUMNS)
    )


def rank_sql(partition_by: str, metric: str = "views") -> str:
    """Build a window expression that ranks pages within each group by `metric`, descending."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {metric} DESC NULLS LAST, name)"


def _with_stamp_sql(table: str) -> str:
    return f"""
    SELECT *, unnest(regexp_extract(file_path, {_DUMP_PATH_PATTERN}, ['year', 'month', 'day', 'hour']))
    FROM {table}"""


_CLOCK_HOUR = """CASE WHEN year > '0000' AND hour[:2] < '24'
        THEN try_cast(concat(year, '-', month, '-', day, ' ', hour[:2], ':00:00') AS TIMESTAMP)
        END"""

# Statement prefix. Follow it with `SELECT ...` or `, more AS (...) SELECT ...`.
COMMON_CTES = rf"""
WITH RECURSIVE
line_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_line || ' ', '("[^"]*" |"[^"]*$|[^ ]* )'),
        lambda field: regexp_replace(field[:-2], '^"([^"]*)"?$', '\1')) AS fields
    FROM dump_lines WHERE regexp_matches(raw_line, '[^\x00-\x20]')),
dump_rows AS (SELECT *, {typed_fields_sql("fields")} FROM line_fields),
stamped_rows AS (SELECT * FROM ({_with_stamp_sql("dump_rows")}) WHERE year <> ''),
kept_rows AS (SELECT * FROM stamped_rows WHERE NOT contains(name, ':')),
stamped_files AS (
    SELECT *, {_CLOCK_HOUR} AS clock_hour FROM ({_with_stamp_sql("dump_files")}) WHERE year <> ''),
latest_files AS (
    SELECT * FROM stamped_files
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, hour ORDER BY arrived_at DESC, file_path DESC) = 1),
clocked_rows AS (
    SELECT *, clock_hour::DATE AS view_date
    FROM (SELECT *, {_CLOCK_HOUR} AS clock_hour FROM page_views)
    WHERE clock_hour IS NOT NULL),
timed_views AS (SELECT * FROM clocked_rows WHERE views > 0),
stored_dates AS (SELECT DISTINCT view_date FROM timed_views),
stored_hours AS (SELECT DISTINCT clock_hour FROM timed_views),
page_totals AS (SELECT lang, name, sum(views)::BIGINT AS views FROM page_views GROUP BY ALL),
viewed_totals AS (
    SELECT lang, name, sum(views)::BIGINT AS views FROM page_views WHERE views > 0 GROUP BY ALL),
daily_totals AS (
    SELECT view_date, lang, name, sum(views)::BIGINT AS views FROM timed_views GROUP BY ALL),
hourly_totals AS (
    SELECT clock_hour, lang, name, sum(views)::BIGINT AS views FROM timed_views GROUP BY ALL)
"""
