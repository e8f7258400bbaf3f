"""A table of daily totals per page, updated incrementally without rereading the hourly store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.stamps import HOURS_PER_DAY
from pagetally.operators.cleaning import Rule
from pagetally.operators.parsing import parse_and_filter, filter_lines_by_path
from pagetally.operators.totals import volumes
from pagetally.plans.ingest import read_loaded_files, iter_pending_batches
from pagetally.schema import DAY_COLUMNS, DAY_SCHEMA, PAGE_KEY
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.scratch import materialize, new_scratch_path
from pagetally.sources.store import read_store
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES

DAILY_TOTALS_SCHEMA = f"{DAY_SCHEMA}, lang string, name string, row_count bigint, views bigint, bytes bigint"


def open_daily_totals(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the daily totals table, which is partitioned by day."""
    return PartitionedTable(spark, root, DAILY_TOTALS_SCHEMA, DAY_COLUMNS)


def create_daily_totals(
    df: DataFrame, totals_dir: str, sources: Iterable[str] = ()
) -> None:
    """Create the table from hourly rows. `sources` lists the dumps already included in `df`."""
    table = open_daily_totals(df.sparkSession, totals_dir).for_writing()
    if table.folders():
        raise FileExistsError(f"{totals_dir} already holds daily totals")
    table.append(volumes(df, *DAY_COLUMNS, *PAGE_KEY), sources=sources)


def initialize_from_store(spark: SparkSession, store_dir: str, totals_dir: str) -> None:
    """Create the table from a store, recording its loaded dumps so they are not merged again."""
    loaded_paths = [
        row.file_path for row in read_loaded_files(spark, store_dir).collect()
    ]
    create_daily_totals(read_store(spark, store_dir), totals_dir, loaded_paths)


def merge_dumps(
    lines_df: DataFrame,
    listing_df: DataFrame,
    totals_dir: str,
    rule: Rule | None = None,
    dumps_per_batch: int | None = None,
) -> list[str]:
    """Merge listed dumps with valid names into the daily totals and return the newly merged paths.

    Only day partitions that receive rows are read and rewritten. The table records every merged
    file, so a file resubmitted in any batch is not counted twice.
    """
    table = open_daily_totals(lines_df.sparkSession, totals_dir).for_writing()
    sums = [
        F.sum(measure).alias(measure) for measure in ("row_count", "views", "bytes")
    ]
    merged_paths = []
    for batch in iter_pending_batches(listing_df, table.updates, dumps_per_batch):
        batch_df = parse_and_filter(filter_lines_by_path(lines_df, batch), rule)
        new_df = materialize(volumes(batch_df, *DAY_COLUMNS, *PAGE_KEY), "added-totals")
        existing_df = table.read(table.folders_for(new_df))
        table.replace(
            existing_df.unionByName(new_df).groupBy(*DAY_COLUMNS, *PAGE_KEY).agg(*sums),
            sources=batch,
        )
        merged_paths += batch
    return merged_paths


def merge_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals of the store in `data_dir` after merging its dumps in batches of 24."""
    totals_dir = new_scratch_path(spark, "daily-totals")
    lines_df = read_table(spark, data_dir, "dump_lines")
    create_daily_totals(read_table(spark, data_dir, "page_views"), totals_dir)
    listing_df = lines_df.select("file_path").distinct()
    merge_dumps(lines_df, listing_df, totals_dir, dumps_per_batch=HOURS_PER_DAY)
    return open_daily_totals(spark, totals_dir).read()


MERGED_DAILY_TOTALS_SQL = f"""{COMMON_CTES}
SELECT year, month, day, lang, name,
    count(*) AS row_count, sum(views)::BIGINT AS views, sum(bytes)::BIGINT AS bytes
FROM (SELECT * FROM page_views UNION ALL BY NAME SELECT * FROM kept_rows)
GROUP BY ALL
"""
