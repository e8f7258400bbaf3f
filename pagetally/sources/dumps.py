"""Hourly dump files: headerless UTF-8 text, gzipped if the name ends in `.gz`.

Gzip files are not splittable, so pass many files at once to read them in parallel.
"""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr, url_decode, when

from pagetally.functions.stamps import Stamp
from pagetally.operators.parsing import parse_lines
from pagetally.schema import DUMP_COLUMNS
from pagetally.sources.filesystem import FileInfo, FileSystem, is_hidden, escape_glob
from pagetally.sources.partitioned import empty_dataframe

_LINES_SCHEMA = "file_path string, raw_line string"


@dataclass(frozen=True)
class Dumps:
    """An immutable set of dump files, each identified by its path without the shared `prefix`."""

    spark: SparkSession
    files: tuple[FileInfo, ...]
    prefix: str = ""
    skipped: tuple[str, ...] = ()

    @classmethod
    def find(cls, spark: SparkSession, sources: str | Sequence[str]) -> "Dumps":
        """List the files in `sources`, searching directories recursively.

        Within directories, names starting with `_` or `.` are excluded and recorded in `skipped`,
        since these prefixes usually mark in-progress uploads.
        """
        files, skipped = set(), set()
        for source in [sources] if isinstance(sources, str) else sources:
            fs = FileSystem(spark, source)
            if is_hidden(posixpath.basename(source)) and fs.is_file(source):
                raise ValueError(f"Spark does not read hidden files: {source}")
            files.update(fs.files(source, skipped))
        return cls(spark, tuple(sorted(files)), skipped=tuple(sorted(skipped)))

    @classmethod
    def of_files(cls, spark: SparkSession, paths: Sequence[str]) -> "Dumps":
        """Create an instance from explicit file paths. Directories and hidden files raise an error."""
        files = {FileSystem(spark, path).file(path) for path in paths}
        if hidden_paths := [
            path for path in paths if is_hidden(posixpath.basename(path))
        ]:
            raise ValueError(f"Spark does not read hidden files: {hidden_paths}")
        return cls(spark, tuple(sorted(files)))

    def relative_to(self, base_dir: str | None = None) -> "Dumps":
        """Return a copy with paths relative to `base_dir`, by default the deepest common directory."""
        if base_dir:
            base_dir = FileSystem(self.spark, base_dir).qualified(base_dir).rstrip("/")
        else:
            base_dir = posixpath.commonprefix(self._full_paths).rpartition("/")[0]
        prefix = f"{base_dir}/"
        if not all(path.startswith(prefix) for path in self._full_paths):
            raise ValueError(f"not all dump files lie below {base_dir}")
        files = (
            f._replace(path=(self.prefix + f.path).removeprefix(prefix))
            for f in self.files
        )
        return replace(self, files=tuple(files), prefix=prefix)

    @property
    def _full_paths(self) -> list[str]:
        return [self.prefix + path for path in self.paths]

    @property
    def paths(self) -> list[str]:
        return [file.path for file in self.files]

    @property
    def misnamed(self) -> list[str]:
        """Paths of files whose names contain no valid timestamp."""
        return [path for path in self.paths if Stamp.of_file(path) is None]

    def without(self, paths: Iterable[str]) -> "Dumps":
        excluded_paths = set(paths)
        return replace(
            self, files=tuple(f for f in self.files if f.path not in excluded_paths)
        )

    def listing(self) -> DataFrame:
        """Return one row per file, including empty files. `arrived_at` is the UTC modification time."""
        modified_times = pa.array(
            [file.modified_ms for file in self.files], pa.timestamp("ms")
        )
        table = pa.table(
            {
                "file_path": pa.array(self.paths, pa.string()),
                "arrived_at": modified_times,
            }
        )
        return self.spark.createDataFrame(
            table, "file_path string, arrived_at timestamp_ntz"
        )

    def lines(self) -> DataFrame:
        """Read each `raw_line` with its `file_path`. Filtering on the path prunes entire files."""
        if not self.files:
            return empty_dataframe(self.spark, _LINES_SCHEMA)
        path_col = input_file_path()
        if self.prefix:
            path_col = substr(path_col, lit(len(self.prefix) + 1))
        text_df = self.spark.read.text([escape_glob(path) for path in self._full_paths])
        return text_df.select(
            path_col.alias("file_path"), col("value").alias("raw_line")
        )

    def rows(self, quoting: bool = True) -> DataFrame:
        """Parse each non-blank line, including malformed ones, into a typed row with its `file_path`.

        If `quoting` is false, double quotes are treated as literal characters.
        """
        return parse_lines(self.lines(), quoting).select("file_path", *DUMP_COLUMNS)


def input_file_path() -> Column:
    """Return the full, URL-decoded path of the file being scanned."""
    uri = col("_metadata.file_path")
    decoded = url_decode(F.replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)
