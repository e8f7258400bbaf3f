"""Partitioned Parquet tables that support appends and partition overwrites."""

import dataclasses
import posixpath
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetally.sources.filesystem import FileSystem, escape_glob
from pagetally.sources.updates import UpdateLog


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


@dataclasses.dataclass
class PartitionedTable:
    """A Parquet table with Hive-style `column=value` partitions and an explicit schema.

    Declaring the partition columns prevents strings such as `01` from being inferred as numbers.
    """

    spark: SparkSession
    root: str
    schema: str
    partition_by: Sequence[str]

    def __post_init__(self) -> None:
        self.columns = StructType.fromDDL(self.schema).fieldNames()
        self.updates = UpdateLog(self.spark, self.root, len(self.partition_by))
        self._fs = FileSystem(self.spark, self.root)

    def for_writing(self) -> Self:
        """Complete any interrupted update and return the table."""
        self.updates.finish_interrupted()
        return self

    def at(self, root: str) -> Self:
        """Return a table with the same schema and partitioning at a different root."""
        return dataclasses.replace(self, root=root)

    def folder_of(self, values: Iterable[object]) -> str:
        """Build a relative partition path from the values of the leading partition columns."""
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )

    def folders(self, below: str = "", depth: int | None = None) -> list[str]:
        """List partition paths at or under `below`, at the leaf level or the given `depth`."""
        levels = (depth or len(self.partition_by)) - below.count("=")
        base_dir = posixpath.join(self.root, below)
        if levels == 0:
            return [below] if self._fs.exists(base_dir) else []
        return [
            posixpath.join(below, path)
            for path in self._fs.descendants(base_dir, levels)
        ]

    def folders_for(self, df: DataFrame) -> list[str]:
        """Return the sorted partition paths that `df` would be written to."""
        partition_values = df.select(*self.partition_by).distinct().collect()
        return sorted(self.folder_of(values) for values in partition_values)

    def size(self, partition: str) -> int:
        """Return the size of a partition directory in bytes, or 0 if it is missing."""
        return self._fs.size(f"{self.root}/{partition}")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or list and read only `partitions`. Missing paths read as empty."""
        paths = (
            [self.root]
            if partitions is None
            else [f"{self.root}/{p}" for p in partitions]
        )
        with self.updates.one_version():
            existing_paths = [
                escape_glob(path) for path in paths if self._fs.exists(path)
            ]
            if not existing_paths:
                return empty_dataframe(self.spark, self.schema)
            reader = self.spark.read.schema(self.schema).option("basePath", self.root)
            return reader.parquet(*existing_paths).select(*self.columns)

    def create(self, df: DataFrame) -> None:
        """Write a new table, rebalancing to coalesce small partitions and split large ones."""
        self.create_as_dealt(
            df.select(*self.columns).hint("rebalance", *self.partition_by)
        )

    def create_as_dealt(self, df: DataFrame) -> None:
        """Write a new table without a shuffle. Each task writes one file per table partition."""
        writer = df.select(*self.columns).write.option("maxRecordsPerFile", 0)
        writer.partitionBy(*self.partition_by).parquet(self.root)

    def append(
        self, df: DataFrame, name: str | None = None, sources: Iterable[str] = ()
    ) -> None:
        """Append `df` in a single update, leaving existing files unchanged."""
        with self.updates.stage(
            replaces=False, name=name, sources=sources
        ) as staging_path:
            self.at(staging_path).create(df)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] = (),
        name: str | None = None,
        sources: Iterable[str] = (),
        *,
        as_dealt: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, which may be derived from this table.

        Paths in `partitions` are always overwritten, and end up empty if `df` has no rows for them.
        If `as_dealt` is true, write `df` with its existing partitioning, without a shuffle.
        """
        with self.updates.stage(
            replaces=True, name=name, sources=sources
        ) as staging_path:
            staging_table = self.at(staging_path)
            write = staging_table.create_as_dealt if as_dealt else staging_table.create
            write(df)
            for partition in partitions:
                self._fs.make_folder(f"{staging_path}/{partition}")
