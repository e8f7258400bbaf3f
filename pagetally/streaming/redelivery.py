"""Deduplicate rows from redelivered dumps, regardless of how often or how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from pagetally.functions.stamps import hour_digits
from pagetally.operators.cleaning import Rule
from pagetally.operators.parsing import parse_and_filter, add_stamp_from_path
from pagetally.schema import DAY_COLUMNS, DAY_SCHEMA, DUMP_SCHEMA
from pagetally.sources.partitioned import PartitionedTable
from pagetally.streaming.batches import for_each_batch

DISTINCT_ROWS_SCHEMA = f"{DUMP_SCHEMA}, {DAY_SCHEMA}, hour_of_day string"


def open_distinct_rows(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the table partitioned by two-digit hour, so 010000 and 010001 share a partition."""
    return PartitionedTable(
        spark, root, DISTINCT_ROWS_SCHEMA, (*DAY_COLUMNS, "hour_of_day")
    )


def start_deduplication(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    rule: Rule | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse a stream of dump lines and append the distinct rows not already in the table.

    The table itself is the deduplication state. Duplicates always share an hourly partition, so
    each batch reads only its own partitions and its cost does not grow with the stream's history.
    """
    table = open_distinct_rows(lines.sparkSession, table_dir).for_writing()

    def append_new_rows(batch_df: DataFrame, batch_name: str) -> None:
        if table.updates.is_done(batch_name):
            return
        hours = add_stamp_from_path(batch_df.select("file_path").distinct())
        existing = table.read(
            table.folders_for(hours.withColumn("hour_of_day", hour_digits()))
        )
        incoming = parse_and_filter(batch_df, rule).withColumn(
            "hour_of_day", hour_digits()
        )
        table.append(
            _find_new_rows(incoming.select(*table.columns), existing), batch_name
        )

    return for_each_batch(lines, append_new_rows, checkpoint_dir, interval)


def _find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Like `incoming.subtract(existing)`, but with map-side deduplication before the shuffle."""
    return (
        existing.withColumn("is_stored", lit(True))
        .unionByName(incoming.withColumn("is_stored", lit(False)))
        .groupBy(*existing.columns)
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter(~col("is_stored"))
    )
