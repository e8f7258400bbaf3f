"""Sliding-window traffic totals per language, updated when late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, window, year
from pyspark.sql.streaming import StreamingQuery

from pagetally.operators.joins import join_null_safe
from pagetally.operators.totals import with_valid_time_columns, volumes
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.scratch import cached
from pagetally.streaming.batches import for_each_batch

WINDOWS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, lang string, "
    "row_count bigint, views bigint, bytes bigint, start_month int"
)


def open_language_windows(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the table of the latest totals per window, partitioned by start month."""
    return PartitionedTable(spark, root, WINDOWS_SCHEMA, ["start_month"])


def start_language_windows(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    length: str = "24 hours",
    slide: str = "6 hours",
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert totals per language and window from a stream of stored rows.

    The state has only one entry per window and language, so no watermark is needed to evict it.
    """
    table = open_language_windows(rows.sparkSession, table_dir).for_writing()

    def upsert(updates: DataFrame, _: str) -> None:
        with cached(updates):
            existing = table.read(table.folders_for(updates))
            unchanged = join_null_safe(
                existing, updates, ("window_start", "lang"), "left_anti"
            )
            table.replace(unchanged.unionByName(updates))

    totals = volumes(
        with_valid_time_columns(rows), window("clock_hour", length, slide), "lang"
    )
    window_columns = {
        "window_start": col("window.start"),
        "window_end": col("window.end"),
        "start_month": year("window.start") * 100 + month("window.start"),
    }
    windows = totals.withColumns(window_columns).select(*table.columns)
    return for_each_batch(windows, upsert, checkpoint_dir, interval, "update")
