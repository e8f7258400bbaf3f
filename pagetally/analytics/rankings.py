"""All-time page totals and the rankings derived from them."""

from pyspark.sql import DataFrame, SparkSession

from pagetally.functions.titles import lacks_prefixes
from pagetally.operators.cleaning import Rule, filter_rows
from pagetally.operators.parsing import parse_lines
from pagetally.operators.ranking import rank_all, top_k, top_k_with_ties, top_pages
from pagetally.operators.totals import page_totals, volumes
from pagetally.schema import DUMP_COLUMNS, PAGE_KEY, REPORT_COLUMNS, TOP_K
from pagetally.sources.tables import read_table
from pagetally.sql_terms import HAS_LISTED_PREFIX, COMMON_CTES, rank_sql


def all_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total views of every page in `data_dir`."""
    return page_totals(read_table(spark, data_dir, "page_views"))


PAGE_TOTALS_SQL = f"{COMMON_CTES} SELECT * FROM page_totals"


def most_viewed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per language."""
    return top_pages(read_table(spark, data_dir, "page_views")).select(*REPORT_COLUMNS)


MOST_VIEWED_PAGES_SQL = f"{PAGE_TOTALS_SQL} QUALIFY {rank_sql('lang')} <= 10"


def top_pages_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page with one of the ten highest distinct totals in its language."""
    return top_k_with_ties(all_time_totals(spark, data_dir))


TIED_TOP_PAGES_SQL = f"""{PAGE_TOTALS_SQL}
QUALIFY dense_rank() OVER (PARTITION BY lang ORDER BY views DESC NULLS LAST) <= 10
"""


def bandwidth_leaders(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` pages per language by bytes sent, the best candidates for caching."""
    return top_k(volumes(rows, *PAGE_KEY).drop("row_count"), k, measure="bytes")


def top_pages_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages per language in `data_dir` by bandwidth usage."""
    return bandwidth_leaders(read_table(spark, data_dir, "page_views"))


BANDWIDTH_LEADERS_SQL = f"""
WITH totals AS (
    SELECT lang, name, sum(views)::BIGINT AS views, sum(bytes)::BIGINT AS bytes
    FROM page_views GROUP BY ALL)
SELECT *, {rank_sql("lang", "bytes")} AS place FROM totals QUALIFY place <= 10
"""


def page_ranks(rows: DataFrame) -> DataFrame:
    """Rank pages by views per language, as a row number (`place`) and dense rank (`shared_rank`)."""
    return rank_all(page_totals(rows))


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages in `data_dir`, both with and without tie-breaking."""
    return page_ranks(read_table(spark, data_dir, "page_views"))


PAGE_RANKS_SQL = f"""{COMMON_CTES}
SELECT *, {rank_sql("lang")} AS place,
    dense_rank() OVER (PARTITION BY lang ORDER BY views DESC NULLS LAST) AS shared_rank
FROM page_totals
"""


def query_page_totals(
    rows: DataFrame, statement: str, view: str = "page_totals"
) -> DataFrame:
    """Create or replace a temp view of page totals and run a Spark SQL statement against it."""
    page_totals(rows).createOrReplaceTempView(view)
    return rows.sparkSession.sql(statement)


# Keep the rank filter directly above the window so Spark applies it before shuffling by language.
_TOP_TEN_WEIGHT_STATEMENT = """
SELECT everything.lang, everything.pages, everything.views, leaders.top_views
FROM (SELECT lang, count(*) AS pages, sum(views) AS views FROM page_totals GROUP BY lang) everything
JOIN (
    SELECT lang, sum(views) AS top_views
    FROM (
        SELECT *, row_number() OVER (PARTITION BY lang ORDER BY views DESC NULLS LAST) AS place
        FROM page_totals)
    WHERE place <= 10
    GROUP BY lang) leaders
ON everything.lang <=> leaders.lang
"""


def sql_over_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each language's top-ten views to its total views, using SQL over page totals."""
    return query_page_totals(
        read_table(spark, data_dir, "page_views"), _TOP_TEN_WEIGHT_STATEMENT
    )


TOP_TEN_WEIGHT_SQL = f"""{COMMON_CTES}
SELECT lang, count(*) AS pages, sum(views)::BIGINT AS views,
    (sum(views) FILTER (place <= 10))::BIGINT AS top_views
FROM (SELECT *, {rank_sql("lang")} AS place FROM page_totals)
GROUP BY lang
"""


def query_dump_rows(
    lines: DataFrame, statement: str, view: str = "dump_rows", rule: Rule | None = None
) -> DataFrame:
    """Create or replace a temp view of cleaned, unaggregated dump rows and run Spark SQL on it.

    The default `rule` excludes titles with an English non-article prefix.
    """
    rows = filter_rows(parse_lines(lines), lacks_prefixes() if rule is None else rule)
    rows.select(*DUMP_COLUMNS).createOrReplaceTempView(view)
    return lines.sparkSession.sql(statement)


_TOP_LINES_STATEMENT = """
SELECT lang, name, views
FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY views DESC NULLS LAST, name) AS place
    FROM dump_rows)
WHERE place <= 10
"""


def sql_over_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dump lines per language by views, using SQL over the cleaned rows."""
    return query_dump_rows(
        read_table(spark, data_dir, "dump_lines"), _TOP_LINES_STATEMENT
    )


TOP_LINES_SQL = f"""{COMMON_CTES}
SELECT lang, name, views FROM dump_rows
WHERE NOT {HAS_LISTED_PREFIX} QUALIFY {rank_sql("lang")} <= 10
"""
