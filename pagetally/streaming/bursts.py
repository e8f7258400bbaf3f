"""Incrementally sessionize each page's hourly views into bursts of activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_union,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    size,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pagetally.functions.stamps import hour_from_number
from pagetally.operators.sizing import compute_num_tasks
from pagetally.operators.timeline import page_history_window
from pagetally.operators.totals import prepare_time_series_rows, total_views
from pagetally.schema import PAGE_KEY, PAGE_KEY_TITLE_FIRST, REPORT_COLUMNS
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.scratch import cached
from pagetally.streaming.batches import for_each_batch

BURSTS_SCHEMA = (
    "lang string, name string, first_hour timestamp_ntz, last_hour timestamp_ntz, "
    "hours array<int>, views bigint, last_date date"
)
MAX_GAP_HOURS = 2
MIN_BURST_VIEWS = 20

_SEGMENT_COLUMNS = (*REPORT_COLUMNS, "hours")


def open_bursts(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the bursts table, partitioned by end date. Small bursts are kept as they may grow."""
    return PartitionedTable(spark, root, BURSTS_SCHEMA, ["last_date"])


def large_bursts(
    spark: SparkSession, root: str, min_views: int = MIN_BURST_VIEWS
) -> DataFrame:
    """Return bursts with at least `min_views` views so far, with their `active_hours` count."""
    active_hours = size("hours").cast("bigint").alias("active_hours")
    bursts_df = open_bursts(spark, root).read().filter(col("views") >= min_views)
    return bursts_df.select(*PAGE_KEY, "first_hour", "last_hour", active_hours, "views")


def start_bursts(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    max_gap_hours: int = MAX_GAP_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges active hours at most `max_gap_hours` apart into stored bursts.

    A late-arriving row can merge two bursts. Regardless of how late it is, only bursts within
    `max_gap_hours` of its hour are recomputed, and only changed date partitions are rewritten.
    """
    table = open_bursts(rows.sparkSession, table_dir).for_writing()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not table.updates.is_done(batch_name):
            _merge_batch(table, batch_df, max_gap_hours, batch_name)

    views_df = prepare_time_series_rows(rows).select(*REPORT_COLUMNS, "hour_number")
    return for_each_batch(views_df, process_batch, checkpoint_dir, interval)


def _merge_batch(
    table: PartitionedTable, batch_df: DataFrame, max_gap_hours: int, name: str
) -> None:
    """Merge a micro-batch into the bursts table, shuffling each row at most once.

    New rows and nearby bursts are partitioned by page; all other bursts are partitioned by date.
    """
    hour_counts = batch_df.groupBy("hour_number").count().toArrow()
    if not hour_counts.num_rows:
        return
    hour_counts_df = table.spark.createDataFrame(hour_counts)
    earliest = hour_from_number(col("hour_number") - max_gap_hours).alias("earliest")
    latest = hour_from_number(col("hour_number") + max_gap_hours).alias("latest")
    bounds = (
        bound.cast("string") for bound in (to_date(F.min(earliest)), F.max(latest))
    )
    min_date, max_hour, num_new_rows = hour_counts_df.agg(
        *bounds, F.sum("count")
    ).first()
    partitions = [
        path for path in table.folders() if path >= table.folder_of([min_date])
    ]
    candidates_df = table.read(partitions).filter(
        col("first_hour") <= lit(max_hour).cast("timestamp_ntz")
    )

    ranges_df = broadcast(hour_counts_df.select(earliest, latest))
    overlaps = (col("last_hour") >= col("earliest")) & (
        col("first_hour") <= col("latest")
    )
    matched_df = candidates_df.join(ranges_df, overlaps, "left_semi").select(
        *_SEGMENT_COLUMNS, "last_date"
    )
    new_df = batch_df.withColumn("hours", array("hour_number"))
    segments_df = matched_df.unionByName(
        new_df.select(*_SEGMENT_COLUMNS), allowMissingColumns=True
    )
    num_tasks = compute_num_tasks(table.spark, matched_df.count() + num_new_rows)
    # Duplicate (page, hour) keys are rare, so aggregating them does not justify a separate shuffle.
    totals_df = total_views(
        segments_df.repartition(num_tasks, *PAGE_KEY_TITLE_FIRST),
        *PAGE_KEY,
        "hours",
        "last_date",
    )
    with cached(_merge_segments(totals_df, max_gap_hours)) as merged_df:
        changed_dates_df = merged_df.select(
            explode("changed_dates").alias("day")
        ).distinct()
        days = sorted(
            day
            for (day,) in changed_dates_df.select(col("day").cast("string")).collect()
        )
        changed_partitions = [table.folder_of([day]) for day in days]
        updated_df = merged_df.filter(
            col("last_date").isin([lit(day).cast("date") for day in days])
        )
        unmatched_df = (
            table.read(changed_partitions)
            .join(ranges_df, overlaps, "left_anti")
            .hint("rebalance", "last_date")
        )
        table.replace(
            unmatched_df.unionByName(updated_df.drop("changed_dates")),
            changed_partitions,
            name,
            as_dealt=True,
        )


def _merge_segments(segments_df: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each page's segments that overlap or are at most `max_gap_hours` apart.

    Only stored segments have a `last_date`. `changed_dates` holds the end dates of the merged
    burst and its stored segments, or null for a stored burst that is unchanged.
    """
    window = page_history_window("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("start") - max_previous_end <= max_gap_hours
    affected_dates = array_union("stored_dates", array("last_date"))
    return (
        segments_df.withColumns(
            {"start": array_min("hours"), "end": array_max("hours")}
        )
        .withColumn("opening", when(is_within_gap, None).otherwise(col("start")))
        .withColumn("burst", F.max("opening").over(window))
        .groupBy(*PAGE_KEY_TITLE_FIRST, "burst")
        .agg(
            hour_from_number(F.max("end")).alias("last_hour"),
            array_distinct(flatten(collect_list("hours"))).alias("hours"),
            F.sum("views").alias("views"),
            collect_set("last_date").alias("stored_dates"),
            ((count("*") > 1) | (count("last_date") == 0)).alias("changed"),
        )
        .withColumns(
            {"first_hour": hour_from_number("burst"), "last_date": to_date("last_hour")}
        )
        .withColumn("changed_dates", when(col("changed"), affected_dates))
        .drop("burst", "stored_dates", "changed")
    )
