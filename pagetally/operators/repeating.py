"""Expand a count column into repeated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_BLOCK_ROWS = 100_000


def repeat_rows(
    df: DataFrame, count_col: str, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies in `copy`. Counts must be positive.

    Counts are split into blocks and repartitioned, so a very large count creates neither an
    oversized array nor a straggler task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = col("block_start")
    end = least(start + block_rows - 1, col(count_col))
    return (
        df.withColumn(
            "block_start", explode(sequence(lit(1), count_col, lit(block_rows)))
        )
        .repartition(num_partitions, *df.columns, start)
        .withColumn("copy", explode(sequence(start, end)))
        .drop("block_start")
    )
