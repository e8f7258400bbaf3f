"""Read and write CSV files with a header. Writes fail if the output directory exists.

Fields are quoted per RFC 4180, so any title round-trips through any CSV reader. Pass a
backslash as `escape` for consumers that expect Spark's default of `\\"` inside quotes.
"""

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from pagetally.sources.filesystem import FileSystem, escape_glob

DOUBLED_QUOTE = '"'
BACKSLASH = "\\"


def write_csv(df: DataFrame, output_dir: str, escape: str = DOUBLED_QUOTE) -> None:
    """Write a DataFrame of any size as CSV, one file per task."""
    _csv_writer(df, escape).csv(output_dir)


def write_single_csv(
    df: DataFrame,
    output_dir: str,
    sort_cols: Sequence[Column | str],
    escape: str = DOUBLED_QUOTE,
) -> None:
    """Write a small DataFrame, such as a leaderboard, as one sorted file.

    Uses `repartition(1)` because `coalesce(1)` would also run the upstream ranking in one task.
    """
    write_csv(df.repartition(1).sortWithinPartitions(*sort_cols), output_dir, escape)


def write_csv_per_key(
    df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    sort_cols: Sequence[Column | str],
    escape: str = DOUBLED_QUOTE,
) -> None:
    """Write many small results in one job, with one sorted file per `key=value` partition."""
    num_tasks = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = df.repartition(num_tasks, *keys).sortWithinPartitions(
        *keys, *sort_cols
    )
    _csv_writer(partitioned_df, escape).partitionBy(*keys).csv(output_dir)


def add_empty_results(
    spark: SparkSession,
    output_dir: str,
    key: str,
    values: Iterable[str],
    header: Sequence[str],
) -> None:
    """Write a header-only file for each partition value that had no rows in `write_csv_per_key`."""
    fs = FileSystem(spark, output_dir)
    existing_values = {
        unquote(name.removeprefix(f"{key}=")) for name in fs.names(output_dir)
    }
    for value in set(values) - existing_values:
        path = f"{output_dir}/{key}={_escape_partition_value(value)}/part-00000.csv"
        fs.write_text(path, ",".join(header) + "\n")


def read_csv(
    spark: SparkSession, input_dir: str, schema: str, escape: str = DOUBLED_QUOTE
) -> DataFrame:
    """Read CSV files written by this module. `schema` should include any partition columns."""
    return spark.read.csv(
        escape_glob(input_dir),
        schema=schema,
        header=True,
        escape=escape,
        multiLine=True,
        lineSep="\n",
        # With the default `nullValue`, a quoted empty string would be read as null like an empty field.
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )


def _csv_writer(df: DataFrame, escape: str) -> DataFrameWriter:
    return df.write.options(
        header=True,
        escape=escape,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _escape_partition_value(value: str) -> str:
    """Escape a partition value. Spark decodes escapes byte by byte, so only ASCII is escaped."""
    return "".join(quote(char, safe="") if char.isascii() else char for char in value)
