"""Shared streaming helpers for running a handler on each micro-batch with a stable batch name.

These jobs do not set watermarks, because dumps can arrive days late and must still be counted.
Where that would cause unbounded streaming state, history is stored in a Parquet table instead,
and each batch reads only the partitions it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_name)` for each micro-batch.

    The query triggers every `interval` if given; otherwise it processes available input and stops.
    A batch replayed after a restart keeps its name, which allows idempotent writes. The name
    includes the checkpoint's query ID, so names from different streams never collide.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def batch_name_prefix(batch_name: str) -> str:
    """Return the query ID prefix shared by all batch names in a stream."""
    return batch_name.rpartition("-")[0]


def is_first(batch_name: str) -> bool:
    """Return whether this is the first batch of its stream."""
    return batch_name.endswith("-0")
