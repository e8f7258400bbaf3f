"""Persistent state for streams that need a page's previously recorded views for a given hour."""

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagetally.functions.stamps import HOURS_PER_DAY
from pagetally.operators.totals import prepare_time_series_rows
from pagetally.schema import REPORT_COLUMNS, REPORT_SCHEMA
from pagetally.sources.partitioned import PartitionedTable


class HourLog:
    """A date-partitioned log of each batch's views, in a hidden directory of the target table."""

    def __init__(self, spark: SparkSession, table_dir: str):
        schema = f"{REPORT_SCHEMA}, hour_number int, batch string, view_date date"
        table = PartitionedTable(
            spark, f"{table_dir}/_memory/hours", schema, ["view_date"]
        )
        self._table = table.for_writing()

    def record(self, entries_df: DataFrame, batch_name: str) -> set[int]:
        """Idempotently append a batch from `to_log_entries` and return its hour numbers."""
        if not self._table.updates.is_done(batch_name):
            batch_df = entries_df.withColumn("batch", lit(batch_name))
            with self._table.updates.stage(
                replaces=False, name=batch_name
            ) as staging_path:
                batch_df.write.partitionBy("view_date").parquet(staging_path)
        return collect_hour_numbers(entries_df)

    def read(self, hours: Collection[int]) -> DataFrame:
        """Read entries for `hours`, including `batch`. A page can have several entries per hour."""
        return self._table.read(date_folders(hours)).filter(
            col("hour_number").isin(list(hours))
        )


def to_log_entries(df: DataFrame) -> DataFrame:
    """Convert page-view store rows to hour log entries."""
    return prepare_time_series_rows(df).select(
        *REPORT_COLUMNS, "hour_number", "view_date"
    )


def collect_hour_numbers(entries_df: DataFrame) -> set[int]:
    """Collect the distinct hour numbers to the driver."""
    return {
        row.hour_number for row in entries_df.select("hour_number").distinct().collect()
    }


def date_folders(hours: Collection[int]) -> list[str]:
    """Return the `view_date` partition paths for the given hour numbers."""
    days = sorted({hour // HOURS_PER_DAY for hour in hours})
    return [f"view_date={np.datetime64(day, 'D')}" for day in days]
