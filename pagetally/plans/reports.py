"""CSV reports of the most viewed pages per language. Writes fail if the output directory exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from pagetally.functions.stamps import ALL_TIME, period_name
from pagetally.functions.titles import lacks_prefixes
from pagetally.operators.cleaning import Rule, filter_rows
from pagetally.operators.ranking import (
    leaderboard_order,
    top_k,
    top_k_with_ties,
    top_pages,
)
from pagetally.operators.totals import page_totals
from pagetally.schema import REPORT_COLUMNS, REPORT_SCHEMA, STAMP_COLUMNS, TOP_K
from pagetally.sources.csv_files import (
    DOUBLED_QUOTE,
    add_empty_results,
    read_csv,
    write_csv,
    write_csv_per_key,
    write_single_csv,
)
from pagetally.sources.dumps import Dumps
from pagetally.sources.scratch import new_scratch_path
from pagetally.sources.store import read_scope, read_store
from pagetally.sources.tables import read_table
from pagetally.sources.updates import UpdateLog
from pagetally.sql_terms import COMMON_CTES, rank_sql

ORDERED_REPORT_SCHEMA = f"place bigint, {REPORT_SCHEMA}, lang_views bigint"


def report_order() -> list[Column]:
    """Return the report sort order: by language, then by views descending."""
    return [asc_nulls_last("lang"), *leaderboard_order()]


def write_report(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    k: int = TOP_K,
    escape: str = DOUBLED_QUOTE,
) -> None:
    """Write the top `k` pages of each language as one file with the header `lang,name,views`.

    `store_dir` is the store, for all time, or any of its year, month, day or hour folders.
    """
    report_df = top_pages(read_store(spark, store_dir), k).select(*REPORT_COLUMNS)
    write_single_csv(report_df, output_dir, report_order(), escape)


def write_report_with_ties(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    k: int = TOP_K,
    escape: str = DOUBLED_QUOTE,
) -> None:
    """Write every page whose total is among the `k` highest for its language, including ties.

    The number of ties is unbounded, so the report may span multiple files.
    """
    write_csv(
        top_k_with_ties(page_totals(read_store(spark, store_dir)), k),
        output_dir,
        escape,
    )


def write_scoped_reports(
    spark: SparkSession,
    store_dir: str,
    scopes: Sequence[str],
    output_dir: str,
    k: int = TOP_K,
    escape: str = DOUBLED_QUOTE,
) -> None:
    """Write one report per scope, such as `all` or `2012/01/31`, partitioned by `scope`."""
    top_pages_df = top_k(scoped_totals(spark, store_dir, scopes), k, ("scope", "lang"))
    _write_reports_per_key(top_pages_df, "scope", scopes, output_dir, escape)


def scoped_totals(
    spark: SparkSession, store_dir: str, scopes: Sequence[str]
) -> DataFrame:
    """Compute page totals per `scope` in a single scan.

    Rows are aggregated by their narrowest matching scope, then rolled up into enclosing scopes.
    """
    if not scopes:
        raise ValueError("no scope was given")
    prefixes = {scope: "" if scope == ALL_TIME else scope for scope in scopes}
    sorted_prefixes = sorted(prefixes.values(), key=len, reverse=True)
    rollup_scopes = [
        [s for s, prefix in prefixes.items() if p.startswith(prefix)]
        for p in sorted_prefixes
    ]
    in_scope = period_name(*STAMP_COLUMNS).startswith
    narrowest_index = coalesce(
        *(when(in_scope(p), i) for i, p in enumerate(sorted_prefixes))
    )
    subtotals_df = page_totals(
        read_scope(spark, store_dir, *scopes), narrowest_index.alias("narrowest")
    )
    scope_col = explode(array(*map(lit, rollup_scopes))[col("narrowest")])
    return page_totals(subtotals_df.withColumn("scope", scope_col), "scope")


def write_dump_reports(
    spark: SparkSession,
    files: Sequence[str],
    output_dir: str,
    k: int = TOP_K,
    rule: Rule | None = None,
    root: str | None = None,
    escape: str = DOUBLED_QUOTE,
) -> None:
    """Write one report directly from each dump file, partitioned by `file_path`.

    This previews dumps without a store and accepts any file name. Rows are ranked without
    aggregation, so a page listed twice in a dump can appear twice. `rule` overrides the default
    filter, which drops only titles with an English non-article prefix. Paths are relative to `root`.
    """
    dumps = Dumps.of_files(spark, files).relative_to(root)
    df = filter_rows(dumps.rows(), lacks_prefixes() if rule is None else rule)
    _write_reports_per_key(
        top_k(df, k, ("file_path", "lang")),
        "file_path",
        dumps.paths,
        output_dir,
        escape,
    )


def _write_reports_per_key(
    top_pages_df: DataFrame,
    key: str,
    values: Sequence[str],
    output_dir: str,
    escape: str,
) -> None:
    report_df = top_pages_df.select(key, *REPORT_COLUMNS)
    write_csv_per_key(report_df, output_dir, [key], report_order(), escape)
    add_empty_results(
        top_pages_df.sparkSession, output_dir, key, values, REPORT_COLUMNS
    )


def read_reports(
    spark: SparkSession,
    reports_dir: str,
    keys: Sequence[str] = (),
    escape: str = DOUBLED_QUOTE,
) -> DataFrame:
    """Read a single report, or a directory of reports partitioned by `keys`."""
    schema = ", ".join([REPORT_SCHEMA, *(f"{key} string" for key in keys)])
    with UpdateLog(spark, reports_dir, len(keys)).one_version():
        return read_csv(spark, reports_dir, schema, escape).select(
            *keys, *REPORT_COLUMNS
        )


def write_ordered_report(
    df: DataFrame, output_dir: str, k: int = TOP_K, escape: str = DOUBLED_QUOTE
) -> None:
    """Write the report with languages sorted by the total views of their top pages, descending.

    `lang_views` is that total and `place` is the row number. Each language has at most `k` rows.
    """
    window = Window.orderBy(desc_nulls_last("lang_views"), *report_order())
    report_df = (
        top_pages(df, k)
        .withColumn("lang_views", F.sum("views").over(Window.partitionBy("lang")))
        .select(row_number().over(window).alias("place"), *REPORT_COLUMNS, "lang_views")
    )
    write_single_csv(report_df, output_dir, ["place"], escape)


def report_by_language_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-time report for `data_dir`, most viewed languages first, and read it back."""
    output_dir = new_scratch_path(spark, "ordered-report")
    write_ordered_report(read_table(spark, data_dir, "page_views"), output_dir)
    return read_csv(spark, output_dir, ORDERED_REPORT_SCHEMA)


ORDERED_REPORT_SQL = f"""{COMMON_CTES},
leaders AS (SELECT * FROM page_totals QUALIFY {rank_sql("lang")} <= 10)
SELECT row_number() OVER (
        ORDER BY lang_views DESC NULLS LAST, lang NULLS LAST, views DESC NULLS LAST, name) AS place,
    lang, name, views, lang_views
FROM (SELECT *, (sum(views) OVER (PARTITION BY lang))::BIGINT AS lang_views FROM leaders)
"""
