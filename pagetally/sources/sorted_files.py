"""Parquet datasets that are globally sorted when read in file name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, substring_index
from pyspark.sql.types import StructType

from pagetally.sources.filesystem import escape_glob


def write_sorted(df: DataFrame, path: str, sort_keys: Sequence[Column | str]) -> None:
    """Globally sort `df` and write it to a new directory.

    The input partition ID breaks ties, so heavily skewed keys are still spread across many
    tasks. Unlike a random salt, it is deterministic across task retries.
    """
    (
        df.withColumn("task", spark_partition_id())
        .orderBy(*sort_keys, "task")
        .drop("task")
        .write.option("maxRecordsPerFile", 0)
        .parquet(path)
    )


def read_sorted(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read rows with their file number (`part`) and position within that file (`row_index`)."""
    part_number = substring_index(
        substring_index("_metadata.file_name", "-", 2), "-", -1
    )
    df = spark.read.schema(schema).parquet(escape_glob(path))
    return df.select("*", part_number.cast("int").alias("part"), "_metadata.row_index")


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read rows with a 1-based global row number (`place`), without shuffling them."""
    df = read_sorted(spark, path, schema)
    row_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    # There is one row per sort task, so the shuffle partition count bounds the broadcast size.
    offsets_df = (
        df.groupBy("part").count().select("part", row_offset.alias("rows_ahead"))
    )
    return (
        df.join(broadcast(offsets_df), "part")
        .withColumn("place", col("rows_ahead") + col("row_index") + 1)
        .drop("part", "row_index", "rows_ahead")
    )
