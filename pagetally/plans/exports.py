"""Full exports for downstream systems: totals for every page, and all rows globally sorted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetally.functions.titles import lacks_prefixes
from pagetally.operators.cleaning import Rule, filter_rows
from pagetally.operators.parsing import parse_lines
from pagetally.operators.totals import page_totals
from pagetally.schema import REPORT_COLUMNS, REPORT_SCHEMA
from pagetally.sources.csv_files import BACKSLASH, DOUBLED_QUOTE, read_csv, write_csv
from pagetally.sources.filesystem import escape_glob
from pagetally.sources.scratch import new_scratch_path
from pagetally.sources.sorted_files import read_with_row_numbers, write_sorted
from pagetally.sources.tables import read_table
from pagetally.sql_terms import HAS_LISTED_PREFIX, COMMON_CTES

TOTALS_SCHEMA = "lang string, name string, cum_views bigint"


def write_page_totals(
    lines_df: DataFrame,
    output_dir: str,
    rule: Rule | None = None,
    escape: str = DOUBLED_QUOTE,
) -> None:
    """Write total views per page as CSV files with the header `lang,name,cum_views`.

    Dump file names are not validated. `rule` overrides the default filter, which drops titles
    with an English non-article prefix.
    """
    df = filter_rows(parse_lines(lines_df), lacks_prefixes() if rule is None else rule)
    write_csv(
        page_totals(df).withColumnRenamed("views", "cum_views"), output_dir, escape
    )


def export_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export page totals for the dumps in `data_dir` and read the result back."""
    output_dir = new_scratch_path(spark, "page-totals")
    write_page_totals(read_table(spark, data_dir, "dump_lines"), output_dir)
    return read_csv(spark, output_dir, TOTALS_SCHEMA)


DUMP_PAGE_TOTALS_SQL = f"""{COMMON_CTES}
SELECT lang, name, sum(views)::BIGINT AS cum_views
FROM dump_rows WHERE NOT {HAS_LISTED_PREFIX} GROUP BY lang, name
"""


def csv_backslash_quoting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export page totals with backslash-escaped quotes and return the CSV lines without headers."""
    output_dir = new_scratch_path(spark, "page-totals")
    write_page_totals(
        read_table(spark, data_dir, "dump_lines"), output_dir, escape=BACKSLASH
    )
    lines_df = spark.read.text(escape_glob(output_dir), lineSep="\n").toDF("csv_line")
    return lines_df.filter(col("csv_line") != "lang,name,cum_views")


BACKSLASH_LINES_SQL = rf"""
SELECT array_to_string([
    CASE WHEN regexp_matches(field, '[,"]')
        THEN '"' || replace(replace(field, '\', '\\'), '"', '\"') || '"'
        ELSE coalesce(field, '') END
    FOR field IN [lang, name, cum_views::VARCHAR]], ',') AS csv_line
FROM ({DUMP_PAGE_TOTALS_SQL})
"""


def write_sorted_rows(df: DataFrame, output_dir: str) -> None:
    """Write hourly rows as Parquet, sorted ascending by language and then views, with nulls first."""
    write_sorted(df.select(*REPORT_COLUMNS), output_dir, ["lang", "views"])


def sort_by_language_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows in `data_dir` in sorted order and read them back, numbered by `place`."""
    output_dir = new_scratch_path(spark, "sorted-rows")
    write_sorted_rows(read_table(spark, data_dir, "page_views"), output_dir)
    return read_with_row_numbers(spark, output_dir, REPORT_SCHEMA).select(
        "place", *REPORT_COLUMNS
    )


# Ties can appear in any order, so language and views are deterministic per `place` but title is not.
SORTED_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY lang NULLS FIRST, views NULLS FIRST) AS place, lang, views
FROM page_views
"""
