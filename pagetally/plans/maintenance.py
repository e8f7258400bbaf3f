"""Store maintenance: compact small files left by appends and deduplicate repeated loads.

Both jobs validate their output before overwriting any data and are safe to interrupt and rerun.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    shiftright,
    when,
    xxhash64,
)

from pagetally.functions.numbers import (
    greatest_common_divisor,
    integer_divide,
    overflow_safe_sum,
)
from pagetally.functions.stamps import ALL_TIME, pack_stamp, unpack_stamp
from pagetally.operators.repeating import repeat_rows
from pagetally.operators.sizing import compute_num_tasks
from pagetally.operators.totals import volumes
from pagetally.schema import DUMP_COLUMNS, PAGE_KEY, STAMP_COLUMNS, STORE_COLUMNS
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.scratch import materialize, new_scratch_path
from pagetally.sources.sorted_files import read_sorted, write_sorted
from pagetally.sources.store import open_store_with_source_path, scope_folders

# About 250 MB of Parquet.
MAX_ROWS_PER_FILE = 10_000_000

_MEASURES = ("views", "bytes")


class TotalsMismatchError(RuntimeError):
    """Rewritten partitions do not match the expected totals, so the update was not committed."""


def compact(
    spark: SparkSession,
    store_dir: str,
    scope: str = ALL_TIME,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Compact each hour in scope into the fewest files, with one row per page, sorted by page.

    Rows for the same page are summed, so reports are unaffected. An hour keeps its `source_path`
    if all its rows share the same value. Each month is committed separately, which limits both
    the shuffle size and the work lost on failure.
    """
    store = open_store_with_source_path(spark, store_dir).for_writing()
    scope_partitions = scope_folders(store, scope)
    for month in store.folders(depth=2):
        if month.startswith(tuple(scope_partitions)):
            _compact_folders(store, [month], max_rows_per_file)
        elif subpartitions := [
            folder for folder in scope_partitions if folder.startswith(month)
        ]:
            _compact_folders(store, subpartitions, max_rows_per_file)


def _compact_folders(
    store: PartitionedTable, folders: list[str], max_rows_per_file: int
) -> None:
    df = store.read(folders)
    stamp = pack_stamp().alias("stamp")
    totals_df = materialize(_hour_totals(df, "source_path"), "hour-totals")
    unique_source = when(F.count("*") == 1, F.max("source_path")).alias("source_path")
    row_counts = dict(totals_df.groupBy(stamp).agg(F.sum("row_count")).collect())
    compacted_df = (
        _aggregate_by_output_file(
            df.select(stamp, *DUMP_COLUMNS), row_counts, max_rows_per_file
        )
        # Safe to broadcast: one row per timestamp, for at most one month.
        .join(broadcast(totals_df.groupBy(stamp).agg(unique_source)), "stamp")
        .withColumns(unpack_stamp("stamp"))
        .select(*store.columns)
        .sortWithinPartitions(*STAMP_COLUMNS, *PAGE_KEY)
    )
    with store.updates.stage(replaces=True) as staging_dir:
        writer = compacted_df.write.option("maxRecordsPerFile", max_rows_per_file)
        writer.partitionBy(*STAMP_COLUMNS).parquet(staging_dir)
        expected_df = totals_df.groupBy(*STAMP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
        _require_equal_totals(
            expected_df, _hour_totals(store.at(staging_dir).read()), *_MEASURES
        )


def _aggregate_by_output_file(
    df: DataFrame, row_counts: Mapping[int, int], rows_per_file: int
) -> DataFrame:
    """Aggregate by `stamp` and page, colocating the rows of each output file in one task.

    `row_counts` maps each timestamp to its row count. An hour that already fits in one file is
    aggregated by the task that writes it, after a single shuffle. Only larger hours need to be
    aggregated before they are split into files.
    """

    def aggregate_pages(hours_df: DataFrame) -> DataFrame:
        return volumes(hours_df, "stamp", *PAGE_KEY).drop("row_count")

    large_stamps = [
        stamp for stamp, count in row_counts.items() if count > rows_per_file
    ]
    is_large = col("stamp").isin(large_stamps)
    small_row_count = sum(
        count for count in row_counts.values() if count <= rows_per_file
    )
    num_tasks = compute_num_tasks(df.sparkSession, small_row_count)
    small_df = aggregate_pages(
        df.filter(~is_large).repartitionByRange(num_tasks, "stamp")
    )
    if not large_stamps:
        return small_df
    return small_df.unionByName(
        _repartition_by_output_file(aggregate_pages(df.filter(is_large)), rows_per_file)
    )


def _repartition_by_output_file(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Repartition each timestamp's sorted rows into chunks of `rows_per_file` plus a remainder.

    A row's position within its hour is derived from its offset in a sorted copy, so no task has
    to process an entire hour.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "merged-rows")
    write_sorted(df, scratch_dir, ["stamp", *PAGE_KEY])
    df = read_sorted(spark, scratch_dir, df.schema)
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("stamp").orderBy("part")
    ) - col("rows")
    offsets_df = (
        df.groupBy("stamp", "part")
        .agg(F.count("*").alias("rows"), F.min("row_index").alias("first_index"))
        .select("stamp", "part", (preceding_rows - col("first_index")).alias("shift"))
    )
    file_index = integer_divide(col("row_index") + col("shift"), lit(rows_per_file))
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed_df = df.join(materialize(offsets_df, "hour-runs"), ["stamp", "part"])
    return indexed_df.repartition(num_tasks, "stamp", file_index).drop(
        "part", "row_index", "shift"
    )


def find_duplicate_loads(df: DataFrame) -> DataFrame:
    """Return the inferred number of loads (`copies`) and the `row_count` for each timestamp.

    If an hour was loaded n times, each row's occurrence count is a multiple of n, so `copies` is
    the greatest common divisor of those counts. The list of distinct counts per hour is small:
    shorter than the square root of twice the hour's row count.
    """
    return (
        df.groupBy(*STORE_COLUMNS)
        .count()
        .groupBy(*STAMP_COLUMNS, "count")
        .agg(F.sum("count").alias("row_count"))
        .groupBy(*STAMP_COLUMNS)
        .agg(
            greatest_common_divisor(collect_list("count")).alias("copies"),
            F.sum("row_count").alias("row_count"),
        )
    )


def _flag_suspect_hours(df: DataFrame) -> DataFrame:
    """Return `rows_before` and a `suspect` flag per timestamp, without shuffling the input rows.

    Any sum over an hour loaded n times is a multiple of n, so there are no false negatives. About
    one in 500 correctly loaded hours is a false positive, because its row count and eight
    checksums share a divisor by chance.
    """
    checksums = (
        F.sum(shiftright("digest", bits).bitwiseAND(255)) for bits in range(0, 64, 8)
    )
    divisor = greatest_common_divisor(array(F.count("*"), *checksums))
    return (
        df.withColumn("digest", xxhash64(*DUMP_COLUMNS))
        .groupBy(*STAMP_COLUMNS)
        .agg(F.count("*").alias("rows_before"), (divisor > 1).alias("suspect"))
    )


def undo_double_loads(
    spark: SparkSession, store_dir: str, scope: str = ALL_TIME
) -> DataFrame:
    """Deduplicate hours that were loaded more than once, rewriting only those partitions.

    Duplicate rows within a single load are preserved. Returns one row per timestamp in scope,
    with `copies`, `rows_before`, `rows_after` and `views_after`.
    """
    store = open_store_with_source_path(spark, store_dir).for_writing()
    scope_partitions = scope_folders(store, scope)
    flagged_df = materialize(
        _flag_suspect_hours(store.read(scope_partitions)), "screened-hours"
    )
    suspect_df = store.read(store.folders_for(flagged_df.filter("suspect")))
    duplicates_df = materialize(
        find_duplicate_loads(suspect_df).filter(col("copies") > 1), "double-loads"
    )
    hours = store.folders_for(duplicates_df)
    if hours:
        _deduplicate_loads(store, hours, duplicates_df)

    return (
        flagged_df.join(duplicates_df.drop("row_count"), list(STAMP_COLUMNS), "left")
        .join(
            volumes(store.read(scope_partitions), *STAMP_COLUMNS), list(STAMP_COLUMNS)
        )
        .select(
            *STAMP_COLUMNS,
            coalesce("copies", lit(1)).alias("copies"),
            "rows_before",
            col("row_count").alias("rows_after"),
            col("views").alias("views_after"),
        )
    )


def _deduplicate_loads(
    store: PartitionedTable, hours: list[str], duplicates_df: DataFrame
) -> None:
    counts_df = (
        store.read(hours)
        .groupBy(*STORE_COLUMNS)
        .agg(F.count("*").alias("count"), F.min("source_path").alias("source_path"))
        .join(duplicates_df, list(STAMP_COLUMNS))
    )
    count_per_load = integer_divide(col("count"), col("copies")).alias("per_load")
    expected_df = duplicates_df.withColumn(
        "row_count", integer_divide(col("row_count"), col("copies"))
    )
    with store.updates.stage(replaces=True) as staging_dir:
        staging_table = store.at(staging_dir)
        staging_table.create(
            repeat_rows(counts_df.select(*store.columns, count_per_load), "per_load")
        )
        _require_equal_totals(
            expected_df, _hour_totals(staging_table.read()), "row_count"
        )


def _hour_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    sums = (overflow_safe_sum(measure).alias(measure) for measure in _MEASURES)
    return df.groupBy(*STAMP_COLUMNS, *group_cols).agg(
        F.count("*").alias("row_count"), *sums
    )


def _require_equal_totals(
    expected_df: DataFrame, actual_df: DataFrame, *measures: str
) -> None:
    """Raise `TotalsMismatchError` if the totals differ. Both inputs have one row per timestamp."""
    expected, actual = (
        set(df.select(*STAMP_COLUMNS, *measures).collect())
        for df in (expected_df, actual_df)
    )
    if expected != actual:
        stamps = sorted(
            {"/".join(row[: len(STAMP_COLUMNS)]) for row in expected ^ actual}
        )
        raise TotalsMismatchError(
            f"{' or '.join(measures)} would be wrong for {stamps}"
        )
