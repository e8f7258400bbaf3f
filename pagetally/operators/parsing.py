"""From the lines of dump files to typed, stamped rows.

`lines` is always a DataFrame, batch or streaming, with the columns `file_path` and `raw_line`.
A `listing` has one row per dump file, with `file_path` and `arrived_at`.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
)

from pagetally.functions.dump_format import has_text, split_fields, typed_fields
from pagetally.functions.evaluation import evaluated_once
from pagetally.functions.stamps import (
    DUMP_NAME_PATTERN,
    Stamp,
    file_name,
    stamp_columns,
)
from pagetally.operators.cleaning import Rule, filter_rows
from pagetally.schema import STAMP_COLUMNS

# Several files per dump let even a report on a single hour read in parallel.
FILES_PER_DUMP = 4


def parse_lines(lines: DataFrame, quoting: bool = True) -> DataFrame:
    """Drop blank lines and read the fields of all others."""
    return with_parsed_fields(lines.filter(has_text(col("raw_line"))), quoting)


def with_parsed_fields(lines: DataFrame, quoting: bool = True) -> DataFrame:
    """Add `lang`, `name`, `views`, `bytes` and `field_count` to every line."""
    return (
        lines.withColumn(
            "fields", evaluated_once(split_fields(col("raw_line"), quoting))
        )
        .withColumns({**typed_fields(col("fields")), "field_count": size("fields")})
        .drop("fields")
    )


def add_stamp_from_path(rows: DataFrame) -> DataFrame:
    """Keep the rows of well-named files and add the stamp that their `file_path` holds."""
    name = col("dump_name")
    named = rows.withColumn("dump_name", evaluated_once(file_name())).filter(
        name.rlike(DUMP_NAME_PATTERN)
    )
    return named.withColumns(stamp_columns(name)).drop("dump_name")


def list_valid_dump_paths(lines: DataFrame) -> list[str]:
    """The sorted paths of the well-named files that have lines."""
    paths = (row.file_path for row in lines.select("file_path").distinct().collect())
    return sorted(filter(Stamp.of_file, paths))


def parse_and_repartition(
    lines: DataFrame,
    paths: Sequence[str],
    files_per_dump: int = FILES_PER_DUMP,
    quoting: bool = True,
    stamp: Stamp | None = None,
) -> DataFrame:
    """The parsed rows of some files, under the stamps in their names or else the given one.

    The lines of each file are dealt in turn to `files_per_dump` tasks of its own, each of which
    will write one file. So the one task that can read a gzipped dump has only to unpack it.
    """
    if files_per_dump < 1:
        raise ValueError(f"files_per_dump must be at least 1, got {files_per_dump}")
    entries = [
        {"file_path": path, "dump": number, **(stamp or Stamp.of_file(path))._asdict()}
        for number, path in enumerate(paths)
    ]
    schema = pa.schema(
        {
            "file_path": "string",
            "dump": "int32",
            **dict.fromkeys(STAMP_COLUMNS, "string"),
        }
    )
    # One short row for each path that the caller already holds, which bounds the broadcasts.
    dumps = lines.sparkSession.createDataFrame(pa.Table.from_pylist(entries, schema))
    task = col("dump") * files_per_dump + pmod(line_id(lines), lit(files_per_dump))
    dealt = (
        filter_lines_by_path(lines, paths)
        .join(broadcast(dumps.select("file_path", "dump")), "file_path")
        .select("dump", task.cast("int").alias("task"), "raw_line")
        .repartitionById(max(len(paths), 1) * files_per_dump, "task")
    )
    return parse_lines(
        dealt.join(broadcast(dumps), "dump").drop("dump", "task"), quoting
    )


def line_id(lines: DataFrame) -> Column:
    """The lines' own `line_id`, or else a unique number that rises with a line's place."""
    return (
        col("line_id") if "line_id" in lines.columns else monotonically_increasing_id()
    )


def parse_and_filter(
    lines: DataFrame, rule: Rule | None = None, quoting: bool = True
) -> DataFrame:
    """The stamped rows that a load stores: those of well-named files that pass the rule."""
    return filter_rows(parse_lines(add_stamp_from_path(lines), quoting), rule)


def get_latest_deliveries(listing: DataFrame) -> DataFrame:
    """The `file_path` that arrived last for each stamp; ties go to the greatest path."""
    latest = max_by("file_path", struct("arrived_at", "file_path"))
    return (
        add_stamp_from_path(listing)
        .groupBy(*STAMP_COLUMNS)
        .agg(latest.alias("file_path"))
    )


def filter_lines_by_path(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """The lines of some files. As a filter rather than a join, it leaves other files unopened."""
    return lines.filter(col("file_path").isin(list(paths)))
