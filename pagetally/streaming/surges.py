"""Alert on hour-over-hour surges in page views and retract alerts invalidated by late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, to_date, when
from pyspark.sql.streaming import StreamingQuery

from pagetally.functions.numbers import decimal_multiply
from pagetally.functions.stamps import hour_number, hour_from_number
from pagetally.operators.timeline import page_history_window
from pagetally.operators.totals import page_totals
from pagetally.sources.partitioned import PartitionedTable
from pagetally.streaming.batches import for_each_batch
from pagetally.streaming.hour_log import (
    HourLog,
    date_folders,
    collect_hour_numbers,
    to_log_entries,
)

ALERTS_SCHEMA = (
    "lang string, name string, clock_hour timestamp_ntz, views bigint, previous_views bigint, "
    "view_date date"
)
MIN_SURGE_VIEWS = 20
SURGE_FACTOR = 5


def open_surge_alerts(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the table of currently valid alerts, partitioned by date."""
    return PartitionedTable(spark, root, ALERTS_SCHEMA, ["view_date"])


def start_surge_alerts(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    min_views: int = MIN_SURGE_VIEWS,
    factor: float = SURGE_FACTOR,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert when a page's hourly views reach `min_views` and `factor` times the previous hour's.

    No alerts are raised for the first hour after a gap in the data. A batch can only affect its
    own hours and the hour after each, so only those are re-evaluated.
    """
    table = open_surge_alerts(rows.sparkSession, table_dir).for_writing()
    hour_log = HourLog(rows.sparkSession, table_dir)

    def update_alerts(batch_df: DataFrame, batch_name: str) -> None:
        hours = hour_log.record(batch_df, batch_name)
        affected_hours = hours | {hour + 1 for hour in hours}
        entries = hour_log.read(affected_hours | {hour - 1 for hour in hours})
        comparable_hours = affected_hours & {
            hour + 1 for hour in collect_hour_numbers(entries)
        }
        alerts = _detect_surges(entries, min_views, factor).filter(
            col("hour_number").isin(comparable_hours)
        )

        partitions = date_folders(affected_hours)
        unaffected = table.read(partitions).filter(
            ~hour_number("clock_hour").isin(affected_hours)
        )
        table.replace(unaffected.unionByName(alerts.select(*table.columns)), partitions)

    return for_each_batch(to_log_entries(rows), update_alerts, checkpoint_dir, interval)


def _detect_surges(entries: DataFrame, min_views: int, factor: float) -> DataFrame:
    page_window = page_history_window("hour_number")
    is_consecutive = lag("hour_number").over(page_window) == col("hour_number") - 1
    views = col("views")
    return (
        page_totals(entries, "hour_number")
        .withColumn(
            "previous_views",
            when(is_consecutive, lag(views).over(page_window)).otherwise(0),
        )
        .filter(
            (views >= min_views) & (views >= decimal_multiply("previous_views", factor))
        )
        .withColumn("clock_hour", hour_from_number("hour_number"))
        .withColumn("view_date", to_date("clock_hour"))
    )
