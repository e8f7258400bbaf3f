"""Daily top-pages reports, partitioned by `year=/month=/day=` and kept in sync with the store."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetally.operators.cleaning import Rule
from pagetally.operators.ranking import top_pages
from pagetally.plans.ingest import LoadReport, load_dumps
from pagetally.plans.reports import read_reports, report_order
from pagetally.schema import DAY_COLUMNS, REPORT_COLUMNS, TOP_K
from pagetally.sources.csv_files import DOUBLED_QUOTE, write_csv_per_key
from pagetally.sources.filesystem import FileSystem
from pagetally.sources.store import open_store
from pagetally.sources.updates import UpdateLog


def update_daily_reports(
    spark: SparkSession,
    store_dir: str,
    reports_dir: str,
    k: int = TOP_K,
    escape: str = DOUBLED_QUOTE,
) -> list[str]:
    """Write missing or stale reports and return their day partition paths.

    The reports track which store updates they have processed, and each update lists the hours it
    changed. Every load or repair is therefore picked up without reading unaffected days.
    """
    store = open_store(spark, store_dir)
    report_log = UpdateLog(spark, reports_dir, len(DAY_COLUMNS))
    report_log.finish_interrupted()

    join_cond = col("name") == col("source")
    with store.updates.one_version():
        history_df = store.updates.history()
        stored_days = store.folders(depth=len(DAY_COLUMNS))
    changes = (
        history_df.join(report_log.sources(), join_cond, "left_anti")
        .select("name", "folders")
        .collect()
    )
    changed_days = {
        posixpath.dirname(hour) for change in changes for hour in change.folders
    }
    reported_days = FileSystem(spark, reports_dir).descendants(
        reports_dir, len(DAY_COLUMNS)
    )
    days = sorted(changed_days | (set(stored_days) - set(reported_days)))

    if days or changes:
        top_pages_df = top_pages(store.read(days), k, DAY_COLUMNS).select(
            *DAY_COLUMNS, *REPORT_COLUMNS
        )
        with report_log.stage(
            replaces=True, sources=(change.name for change in changes)
        ) as staging_dir:
            write_csv_per_key(
                top_pages_df, staging_dir, DAY_COLUMNS, report_order(), escape
            )
    return days


def load_and_report(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    reports_dir: str,
    k: int = TOP_K,
    rule: Rule | None = None,
    escape: str = DOUBLED_QUOTE,
) -> LoadReport:
    """Load a directory of dumps into the store, then update the daily reports."""
    load_report = load_dumps(spark, landing_dir, store_dir, rule=rule)
    update_daily_reports(spark, store_dir, reports_dir, k, escape)
    return load_report


def read_daily_reports(
    spark: SparkSession, reports_dir: str, escape: str = DOUBLED_QUOTE
) -> DataFrame:
    """Read all daily reports, including the `year`, `month` and `day` partition columns."""
    return read_reports(spark, reports_dir, DAY_COLUMNS, escape)
