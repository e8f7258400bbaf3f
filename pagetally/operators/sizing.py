"""Task counts for stages whose memory use adaptive query execution cannot infer from input size."""

from math import ceil

from pyspark.sql import SparkSession

# Small enough for a task to aggregate and sort in a few hundred MB of memory.
ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 50_000


def compute_num_tasks(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count averaging at most `rows_per_task` rows each, raised to use idle cores.

    The minimum is two, since with a single partition Spark runs all downstream steps in one task.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(2, usable_cores, ceil(row_count / rows_per_task))
