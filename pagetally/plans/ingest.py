"""Load dumps into the store by append, hourly partition overwrite, or exactly-once backfill."""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, explode

from pagetally.functions.stamps import Stamp, has_valid_dump_name
from pagetally.operators.cleaning import Rule, filter_rows
from pagetally.operators.parsing import (
    FILES_PER_DUMP,
    parse_and_repartition,
    get_latest_deliveries,
    add_stamp_from_path,
    list_valid_dump_paths,
)
from pagetally.operators.totals import volumes
from pagetally.schema import STAMP_COLUMNS
from pagetally.sources.dumps import Dumps
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.store import open_store, open_store_with_source_path
from pagetally.sources.updates import UpdateLog

# One month of hourly dumps, which is cheap to reprocess after a failure.
DUMPS_PER_BATCH = 744

logger = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Paths of the files that were loaded, rejected for an invalid name, or skipped as hidden."""

    loaded: list[str]
    refused: list[str]
    skipped: list[str]


def load_dumps(
    spark: SparkSession,
    sources: str | Sequence[str],
    store_dir: str,
    *,
    rule: Rule | None = None,
    quoting: bool = True,
    files_per_dump: int = FILES_PER_DUMP,
    stamp: Stamp | None = None,
) -> LoadReport:
    """Append dump files or directories to the store, partitioned by each file name's timestamp.

    All names are validated first. Files with invalid names are rejected, and the load fails if no
    files remain. Pass `stamp` to load files under that timestamp regardless of name. `rule`
    overrides the default filter, which drops titles with a colon. This is not idempotent: a dump
    loaded twice is counted twice.
    """
    dumps = Dumps.find(spark, sources)
    rejected_paths = [] if stamp else dumps.misnamed
    for path in rejected_paths:
        logger.warning("refused %s: its name holds no stamp", path)
    for path in dumps.skipped:
        logger.warning("skipped %s: it is hidden", path)
    valid_dumps = dumps.without(rejected_paths)
    if not valid_dumps.files:
        raise ValueError(
            f"no file is named like pagecounts-YYYYMMDD-HHMMSS; found {rejected_paths}"
        )
    df = parse_and_repartition(
        valid_dumps.lines(), valid_dumps.paths, files_per_dump, quoting, stamp
    )
    store = open_store(spark, store_dir).for_writing()
    append_dumps(store, filter_rows(df, rule), valid_dumps.paths, stamp)
    return LoadReport(valid_dumps.paths, rejected_paths, list(dumps.skipped))


def append_lines(lines_df: DataFrame, store_dir: str, rule: Rule | None = None) -> None:
    """Append new or late-arriving dumps with valid names, leaving existing data unchanged."""
    store = open_store(lines_df.sparkSession, store_dir).for_writing()
    paths = list_valid_dump_paths(lines_df)
    append_dumps(
        store, filter_rows(parse_and_repartition(lines_df, paths), rule), paths
    )


def append_dumps(
    store: PartitionedTable,
    df: DataFrame,
    paths: Sequence[str],
    stamp: Stamp | None = None,
    name: str | None = None,
) -> None:
    """Append pre-partitioned rows and log their source paths and optional `stamp` in one update."""
    alias = stamp.dump_name if stamp else None
    with store.updates.stage(
        replaces=False, name=name, sources=paths, alias=alias
    ) as staging_dir:
        store.at(staging_dir).create_as_dealt(df)


def replace_hours(
    lines_df: DataFrame, listing_df: DataFrame, store_dir: str, rule: Rule | None = None
) -> None:
    """Overwrite each listed hour partition with its latest delivery to avoid double counting.

    A delivery with no valid rows leaves its partition unchanged. New rows record their dump in
    `source_path`. The operation is idempotent, including when rerun after an interruption.
    """
    store = open_store_with_source_path(lines_df.sparkSession, store_dir).for_writing()
    latest_paths = [
        row.file_path for row in get_latest_deliveries(listing_df).collect()
    ]
    df = filter_rows(
        parse_and_repartition(lines_df, latest_paths), rule
    ).withColumnRenamed("file_path", "source_path")
    processed_paths = []
    with store.updates.stage(replaces=True, sources=processed_paths) as staging_dir:
        store.at(staging_dir).create_as_dealt(df)
        # Log superseded deliveries of overwritten hours too, or a backfill would load them.
        replaced_partitions = set(store.at(staging_dir).folders())
        for path, *stamp in add_stamp_from_path(
            listing_df.select("file_path")
        ).collect():
            if store.folder_of(stamp) in replaced_partitions:
                processed_paths.append(path)


def backfill(
    lines_df: DataFrame,
    listing_df: DataFrame,
    store_dir: str,
    rule: Rule | None = None,
    dumps_per_batch: int | None = None,
) -> list[str]:
    """Load listed dumps with valid names that are not yet in the update log; return their paths.

    Each batch commits its rows and source paths in a single update. If a run is interrupted, the
    next one either completes that update or finds none of its rows in the store.
    """
    store = open_store(lines_df.sparkSession, store_dir).for_writing()
    loaded_paths = []
    for batch in iter_pending_batches(listing_df, store.updates, dumps_per_batch):
        append_dumps(
            store, filter_rows(parse_and_repartition(lines_df, batch), rule), batch
        )
        loaded_paths += batch
    return loaded_paths


def read_loaded_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the load history, with one `file_path` row for each time a file was loaded."""
    return open_store(spark, store_dir).updates.sources().toDF("file_path")


def get_load_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return `file_count` and the stored row and view counts for each logged dump timestamp."""
    store = open_store(spark, store_dir)
    loads_df = store.updates.history().select(
        "alias", explode("sources").alias("source")
    )
    files_df = add_stamp_from_path(
        loads_df.select(coalesce("alias", "source").alias("file_path"))
    )
    totals_df = volumes(store.read(), *STAMP_COLUMNS).drop("bytes")
    return (
        files_df.groupBy(*STAMP_COLUMNS)
        .agg(count("*").alias("file_count"))
        .join(totals_df, list(STAMP_COLUMNS), "left")
        .fillna({"row_count": 0})
    )


def iter_pending_batches(
    listing_df: DataFrame, update_log: UpdateLog, batch_size: int | None = None
) -> Iterator[list[str]]:
    """Yield chronological batches of valid dump paths that no committed update has recorded.

    The default batch size is one month of dumps or two dumps per core, whichever is larger.
    """
    batch_size = batch_size or max(
        DUMPS_PER_BATCH, 2 * listing_df.sparkSession.sparkContext.defaultParallelism
    )
    pending_df = (
        listing_df.filter(has_valid_dump_name())
        .select("file_path")
        .subtract(update_log.sources())
    )
    paths = [row.file_path for row in pending_df.collect()]
    paths.sort(key=lambda path: (Stamp.of_file(path), path))
    for start in range(0, len(paths), batch_size):
        yield paths[start : start + batch_size]
