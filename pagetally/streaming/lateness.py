"""Route dumps that arrive too late for live reports to a separate table and report on lateness."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    dense_rank,
    explode,
    greatest,
    isnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from pagetally.functions.stamps import hour_number
from pagetally.operators.cleaning import Rule, filter_rows
from pagetally.operators.parsing import (
    parse_and_repartition,
    parse_and_filter,
    filter_lines_by_path,
    add_stamp_from_path,
)
from pagetally.operators.totals import with_valid_time_columns, volumes
from pagetally.plans.ingest import append_dumps
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.store import open_store_with_source_path
from pagetally.streaming.batches import for_each_batch, batch_name_prefix

ALLOWED_LATENESS_HOURS = 2


def compute_arrival_delays(listing: DataFrame) -> DataFrame:
    """Compute `hours_behind` for each dump with a valid `clock_hour`.

    The delay is measured against the latest hour among earlier arrivals. This watermark is derived
    from the file listing, so it does not depend on micro-batch boundaries.
    """
    event_hour = hour_number("clock_hour")
    earlier_arrivals = Window.orderBy("arrival").rangeBetween(
        Window.unboundedPreceding, -1
    )
    delay_hours = greatest(
        F.max(event_hour).over(earlier_arrivals) - event_hour, lit(0)
    )
    return (
        with_valid_time_columns(add_stamp_from_path(listing))
        .withColumn("arrival", dense_rank().over(Window.orderBy("arrived_at")))
        .select(
            "file_path", "clock_hour", delay_hours.cast("bigint").alias("hours_behind")
        )
    )


def start_late_routing(
    lines: DataFrame,
    current_listing: Callable[[], DataFrame],
    store_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    *,
    allowed_hours: int = ALLOWED_LATENESS_HOURS,
    rule: Rule | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append on-time rows to the store and late rows to a separate table with the same layout.

    `current_listing` is called for every batch. Unlisted files and files already loaded by another
    job are ignored. Late files are also recorded as loaded in the store, so backfills skip them.
    """
    spark = lines.sparkSession
    store = open_store_with_source_path(spark, store_dir).for_writing()
    late_table = open_store_with_source_path(spark, late_dir).for_writing()
    routing_log = _open_routing_log(spark, late_dir).for_writing()

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        if store.updates.is_done(batch_name):
            return
        files = _files_to_route(
            batch_df, current_listing(), store, batch_name
        ).collect()
        late_paths = [
            file.file_path for file in files if file.hours_behind > allowed_hours
        ]
        on_time_paths = [
            file.file_path for file in files if file.hours_behind <= allowed_hours
        ]
        new_paths = {file.file_path for file in files if file.is_new}

        def append_files(
            table: PartitionedTable, paths: list[str], paths_to_record: set[str]
        ) -> None:
            rows = filter_rows(parse_and_repartition(batch_df, paths), rule)
            rows = rows.withColumnRenamed("file_path", "source_path")
            append_dumps(table, rows, sorted(paths_to_record), name=batch_name)

        if not routing_log.updates.is_done(batch_name):
            file_stats = volumes(
                parse_and_filter(
                    filter_lines_by_path(batch_df, late_paths + on_time_paths), rule
                ),
                "file_path",
            )
            routing_log.append(
                file_stats.withColumn("late", col("file_path").isin(late_paths)),
                batch_name,
            )
        if not late_table.updates.is_done(batch_name):
            append_files(late_table, late_paths, new_paths.intersection(late_paths))
        append_files(store, on_time_paths, new_paths)

    return for_each_batch(lines, route_batch, checkpoint_dir, interval)


def lateness_report(listing: DataFrame, late_dir: str) -> DataFrame:
    """Return the delay, `late` flag, `row_count` and `views` of each routed dump."""
    return (
        _open_routing_log(listing.sparkSession, late_dir)
        .read()
        .groupBy("file_path", "late")
        .agg(F.sum("row_count").alias("row_count"), F.sum("views").alias("views"))
        .join(compute_arrival_delays(listing), "file_path")
        .select("file_path", "clock_hour", "hours_behind", "late", "row_count", "views")
    )


def _open_routing_log(spark: SparkSession, late_dir: str) -> PartitionedTable:
    """Open the per-batch file statistics, stored separately because maintenance may merge rows."""
    schema = "file_path string, row_count bigint, views bigint, late boolean"
    return PartitionedTable(spark, f"{late_dir}/_memory/routed", schema, ["late"])


def _files_to_route(
    batch_df: DataFrame, listing: DataFrame, store: PartitionedTable, batch_name: str
) -> DataFrame:
    """Return the batch's listed files not loaded by another job; `is_new` marks first-time loads."""
    loaded_files = (
        store.updates.history()
        .select("name", explode("sources").alias("file_path"))
        .groupBy("file_path")
        .agg(
            bool_or(col("name").startswith(batch_name_prefix(batch_name))).alias(
                "by_this_stream"
            )
        )
    )
    return (
        batch_df.select("file_path")
        .distinct()
        .join(compute_arrival_delays(listing), "file_path")
        .join(loaded_files, "file_path", "left")
        .withColumn("is_new", isnull("by_this_stream"))
        .filter(col("is_new") | col("by_this_stream"))
    )
