"""The page-view store: Parquet partitioned as `year=2012/month=01/day=31/hour=230000`."""

import re

from pyspark.sql import DataFrame, SparkSession

from pagetally.functions.stamps import ALL_TIME
from pagetally.schema import DAY_COLUMNS, STAMP_COLUMNS, STORE_SCHEMA
from pagetally.sources.filesystem import FileSystem
from pagetally.sources.partitioned import PartitionedTable

_TIME_PARTITION_PATTERN = re.compile(
    r"/(year=[0-9]+(/month=[0-9]+(/day=[0-9]+(/hour=[0-9]+)?)?)?)$"
)
_SCOPE_PATTERN = re.compile(r"[0-9]{4}(/[0-9]{2}){0,3}")


def open_store(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the store at `root`, which does not have to exist yet."""
    return PartitionedTable(spark, root, STORE_SCHEMA, STAMP_COLUMNS)


def open_store_with_source_path(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the store with an extra `source_path` column identifying each row's source dump.

    The column is null for rows written without it and is not visible to other readers.
    """
    return PartitionedTable(
        spark, root, f"{STORE_SCHEMA}, source_path string", STAMP_COLUMNS
    )


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store or one year, month, day or hour of it, with all four partition columns."""
    folder = _require_existing_folder(spark, folder)
    match = _TIME_PARTITION_PATTERN.search(folder)
    if match:
        return open_store(spark, folder[: match.start()]).read([match.group(1)])
    return open_store(spark, folder).read()


def read_scope(spark: SparkSession, root: str, *scopes: str) -> DataFrame:
    """Read only the partitions covered by `scopes`. Overlapping scopes do not duplicate rows."""
    store = open_store(spark, _require_existing_folder(spark, root))
    with store.updates.one_version():
        partitions = {path for scope in scopes for path in scope_folders(store, scope)}
        prefixes = tuple(f"{path}/" for path in partitions)
        return store.read(
            sorted(path for path in partitions if not path.startswith(prefixes))
        )


def scope_folders(store: PartitionedTable, scope: str) -> list[str]:
    """Return partition paths for `all` or a period like `2012`, `2012/01/31` or `2012/01/31/23`.

    An hour scope matches every `hour` partition value that starts with its two digits.
    """
    if scope == ALL_TIME:
        return store.folders(depth=1)
    if not _SCOPE_PATTERN.fullmatch(scope):
        raise ValueError(
            f"expected {ALL_TIME!r} or a period like 2012/01/31/23, got {scope!r}"
        )
    parts = scope.split("/")
    if len(parts) <= len(DAY_COLUMNS):
        return [store.folder_of(parts)]
    hour_partitions = store.folders(below=store.folder_of(parts[: len(DAY_COLUMNS)]))
    return [path for path in hour_partitions if path.startswith(store.folder_of(parts))]


def _require_existing_folder(spark: SparkSession, folder: str) -> str:
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    return fs.qualified(folder)
