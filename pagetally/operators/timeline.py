"""Timelines of the dates and hours in a store, and zero-filled time series built on them.

A timeline has one row per date or hour, at most 8,784 a year regardless of the number of pages.
Unpartitioned windows over it are therefore safe, and a full series fits in one array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    element_at,
    flatten,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from pagetally.functions.evaluation import evaluated_once
from pagetally.schema import PAGE_KEY_TITLE_FIRST


def page_history_window(time_col: str) -> WindowSpec:
    """Return a per-page window ordered by `time_col`. Aggregate by time first to bound its size."""
    return Window.partitionBy(*PAGE_KEY_TITLE_FIRST).orderBy(time_col)


def build_timeline(df: DataFrame, time_col: str) -> DataFrame:
    """Return distinct `time_col` values with a 1-based `position` and their count, `positions`."""
    ordered_window = Window.orderBy(time_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.select(time_col)
        .distinct()
        .select(
            time_col,
            row_number().over(ordered_window).alias("position"),
            count("*").over(full_window).cast("int").alias("positions"),
        )
    )


def dates_with_history(df: DataFrame, days: int) -> DataFrame:
    """Return each `view_date` for which all of the preceding `days` dates also have rows."""
    lagged_date = lag("view_date", days).over(Window.orderBy("view_date"))
    return (
        df.select("view_date")
        .distinct()
        .withColumn("distance", datediff("view_date", lagged_date))
        .filter(col("distance") == days)
        .select("view_date")
    )


def join_on_date(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join `df` to a table with one row per `view_date`.

    Four-digit years allow fewer than 3.7 million dates, which bounds the broadcast size.
    """
    return df.join(broadcast(dates), "view_date")


def build_dense_series(indexed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one `series` of views per key, filling missing positions with 0.

    `indexed_df` must be joined to a timeline and have at most one row per key and position.
    """
    points = col("points")

    def zeros(length: Column) -> Column:
        return array_repeat(lit(0).cast("bigint"), length)

    def fill_gap(point: Column, index: Column) -> Column:
        previous_position = coalesce(get(points, index - 1)["position"], lit(0))
        return concat(
            zeros(point["position"] - previous_position - 1), array(point["views"])
        )

    padding = zeros(col("positions") - element_at(points, -1)["position"])
    return (
        indexed_df.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("position", "views"))).alias("points"),
            F.max("positions").alias("positions"),
        )
        .withColumn(
            "series",
            evaluated_once(concat(flatten(transform(points, fill_gap)), padding)),
        )
        .drop("points", "positions")
    )
