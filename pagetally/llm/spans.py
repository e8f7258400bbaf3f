"""Half-open ranges of bytes or lines within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) rows into a sorted `spans` array per `key`."""
    key_window = Window.partitionBy("key").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > max_prev_end)
        .withColumn("run", count_if("after_gap").over(key_window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans as a bigint."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
