"""Maintain one profile per page: first and last active hour, total views and peak hour.

The table is merge-on-read: each batch appends per-page deltas to the `changes` layer, and readers
merge them with the `base` layer. The deltas are compacted into the base once they reach its size,
so the total work stays proportional to the number of streamed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from pagetally.functions.stamps import hour_from_number
from pagetally.schema import PAGE_KEY, PAGE_KEY_TITLE_FIRST
from pagetally.sources.partitioned import PartitionedTable
from pagetally.streaming.batches import for_each_batch
from pagetally.streaming.hour_log import HourLog, to_log_entries

PROFILES_SCHEMA = (
    "lang string, name string, first_hour timestamp_ntz, last_hour timestamp_ntz, "
    "active_hours bigint, views bigint, peak_hour timestamp_ntz, peak_views bigint"
)

_BASE, _CHANGES = "layer=base", "layer=changes"


def read_page_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Return the current profile of every page."""
    table = _open_layers(spark, root)
    return _merge_profiles(table.read()).select(*table.columns[:-1])


def start_page_profiles(
    rows: DataFrame, table_dir: str, checkpoint_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert profiles after every batch of stored rows, which may arrive out of order.

    Each batch reads the hourly history only for the hours it contains.
    """
    table = _open_layers(rows.sparkSession, table_dir).for_writing()
    hour_log = HourLog(rows.sparkSession, table_dir)

    def upsert(batch_df: DataFrame, batch_name: str) -> None:
        if table.updates.is_done(batch_name):
            return
        hours = hour_log.record(batch_df, batch_name)
        deltas = _compute_profile_deltas(hour_log.read(hours), batch_name)
        if table.size(_CHANGES) < table.size(_BASE):
            table.append(
                _merge_profiles(deltas).withColumn("layer", lit("changes")), batch_name
            )
        else:
            compacted = _merge_profiles(table.read().drop("layer").unionByName(deltas))
            table.replace(
                compacted.withColumn("layer", lit("base")), [_CHANGES], batch_name
            )

    return for_each_batch(to_log_entries(rows), upsert, checkpoint_dir, interval)


def _open_layers(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, f"{PROFILES_SCHEMA}, layer string", ["layer"])


def _compute_profile_deltas(entries: DataFrame, batch_name: str) -> DataFrame:
    """Compute the profile delta for each page and hour in a batch.

    An hour counts as active only the first time it appears. Hourly totals never decrease, so
    emitting the updated total as a peak candidate is enough to track the true peak.
    """
    in_current_batch = col("batch") == batch_name
    hour = hour_from_number("hour_number")
    return (
        entries.groupBy(*PAGE_KEY, "hour_number")
        .agg(
            bool_and(in_current_batch).cast("bigint").alias("active_hours"),
            F.sum(when(in_current_batch, col("views"))).alias("views"),
            F.sum("views").alias("peak_views"),
        )
        .filter(col("views").isNotNull())
        .withColumns({"first_hour": hour, "last_hour": hour, "peak_hour": hour})
        .drop("hour_number")
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    peak_sort_key = struct(-col("peak_views"), "peak_hour")
    return profiles.groupBy(*PAGE_KEY_TITLE_FIRST).agg(
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.sum("active_hours").alias("active_hours"),
        F.sum("views").alias("views"),
        min_by("peak_hour", peak_sort_key).alias("peak_hour"),
        F.max("peak_views").alias("peak_views"),
    )
