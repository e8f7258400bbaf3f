"""Parquet snapshot tables that are fully overwritten on each update."""

from pyspark.sql import DataFrame, SparkSession

from pagetally.sources.filesystem import FileSystem, escape_glob
from pagetally.sources.partitioned import empty_dataframe
from pagetally.sources.updates import UpdateLog


class SnapshotTable:
    """A Parquet table whose latest snapshot is stored in `<root>/current`."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.updates = UpdateLog(spark, root, depth=1)
        self._spark = spark
        self._schema = schema
        self._current = f"{root}/current"

    def for_writing(self) -> "SnapshotTable":
        """Complete any interrupted update and return the table."""
        self.updates.finish_interrupted()
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if there is none yet.

        Raises `UnfinishedUpdateError` if a commit is incomplete.
        """
        with self.updates.one_version():
            if not FileSystem(self._spark, self._current).exists(self._current):
                return empty_dataframe(self._spark, self._schema)
            return self._spark.read.schema(self._schema).parquet(
                escape_glob(self._current)
            )

    def replace(self, df: DataFrame, name: str | None = None) -> None:
        """Commit `df` as the next snapshot. It may be derived from the current one."""
        with self.updates.stage(replaces=True, name=name) as staging_path:
            df.write.parquet(f"{staging_path}/current")
