"""Stream dumps from a landing directory. Files must arrive atomically, for example via rename."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from pagetally.functions.stamps import has_valid_dump_name
from pagetally.operators.cleaning import Rule, filter_rows
from pagetally.operators.parsing import (
    FILES_PER_DUMP,
    parse_and_repartition,
    parse_and_filter,
)
from pagetally.plans.ingest import DUMPS_PER_BATCH, append_dumps, iter_pending_batches
from pagetally.schema import STORE_COLUMNS
from pagetally.sources.dumps import Dumps, input_file_path
from pagetally.sources.filesystem import escape_glob
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.store import open_store
from pagetally.streaming.batches import for_each_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DUMP_GLOB = f"pagecounts-{'[0-9]' * 8}-{'[0-9]' * 6}*"


def stream_lines(
    spark: SparkSession, landing_dir: str, dumps_per_batch: int = DUMPS_PER_BATCH
) -> DataFrame:
    """Stream `raw_line` and `file_path` from incoming plain or gzipped dumps with valid names."""
    reader = _stream_reader(spark, dumps_per_batch).option("pathGlobFilter", _DUMP_GLOB)
    lines_df = reader.text(escape_glob(landing_dir))
    return lines_df.select(
        input_file_path().alias("file_path"), col("value").alias("raw_line")
    )


def stream_rows(
    spark: SparkSession,
    landing_dir: str,
    rule: Rule | None = None,
    dumps_per_batch: int = DUMPS_PER_BATCH,
) -> DataFrame:
    """Stream parsed and filtered rows from incoming dumps, using the store's schema."""
    return parse_and_filter(
        stream_lines(spark, landing_dir, dumps_per_batch), rule
    ).select(*STORE_COLUMNS)


def stream_file_paths(
    spark: SparkSession, landing_dir: str, dumps_per_batch: int = DUMPS_PER_BATCH
) -> DataFrame:
    """Stream the `file_path` of each incoming non-empty file without opening it."""
    reader = (
        _stream_reader(spark, dumps_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(escape_glob(landing_dir)).select(
        input_file_path().alias("file_path")
    )


def _stream_reader(spark: SparkSession, dumps_per_batch: int) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, which can skip copied dumps.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=dumps_per_batch,
        maxFileAge="36500d",
    )


def open_rejected_files(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of files rejected during streaming ingestion."""
    return PartitionedTable(spark, root, "file_path string, reason string", ["reason"])


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    *,
    rule: Rule | None = None,
    files_per_dump: int = FILES_PER_DUMP,
    dumps_per_batch: int = DUMPS_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each incoming dump exactly once and record files with invalid names as rejected.

    The stream contains only file paths, so unexpected files are never opened and cannot fail the
    query. It shares the store's log of ingested files with the backfill job and can resume from
    a backfill. Spark does not stream zero-byte files, so those with invalid names are only
    recorded at the next startup.
    """
    store = open_store(spark, store_dir).for_writing()
    rejected_table = open_rejected_files(spark, rejected_dir).for_writing()

    def record_rejected_files(files_df: DataFrame) -> None:
        invalid_df = files_df.filter(~has_valid_dump_name()).select(
            "file_path", lit("bad_file_name")
        )
        new_rejections_df = invalid_df.toDF(*rejected_table.columns).subtract(
            rejected_table.read()
        )
        if new_rejections_df.count():
            rejected_table.append(new_rejections_df)

    def process_batch(files_df: DataFrame, _: str) -> None:
        record_rejected_files(files_df)
        for paths in iter_pending_batches(files_df, store.updates, dumps_per_batch):
            parsed_df = parse_and_repartition(
                Dumps.find(spark, paths).lines(), paths, files_per_dump
            )
            append_dumps(store, filter_rows(parsed_df, rule), paths)

    record_rejected_files(Dumps.find(spark, landing_dir).listing())
    files_df = stream_file_paths(spark, landing_dir, dumps_per_batch)
    return for_each_batch(files_df, process_batch, checkpoint_dir, interval)
