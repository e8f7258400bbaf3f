"""View count aggregations. Map-side partial aggregation keeps shuffles small for hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from pagetally.functions.stamps import (
    HOURS_PER_DAY,
    clock_hour,
    hour_digits,
    is_valid_hour,
    stamp_date,
)
from pagetally.schema import PAGE_KEY


def filter_positive_views(df: DataFrame) -> DataFrame:
    """Drop rows whose view count is null, zero or negative."""
    return df.filter(col("views") > 0)


def with_valid_time_columns(df: DataFrame) -> DataFrame:
    """Drop rows with an invalid stamp and add `view_date`, `clock_hour` and `hour_number`."""
    hour_number = unix_date(stamp_date()) * HOURS_PER_DAY + hour_digits().try_cast(
        "int"
    )
    return df.filter(is_valid_hour()).withColumns(
        {
            "view_date": stamp_date(),
            "clock_hour": clock_hour(),
            "hour_number": hour_number,
        }
    )


def prepare_time_series_rows(df: DataFrame) -> DataFrame:
    """Keep stored rows with positive views and a valid stamp, and add the time columns."""
    return with_valid_time_columns(filter_positive_views(df))


def total_views(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `views` per key. Nulls are skipped, and a key with only nulls gets null."""
    return df.groupBy(*keys).agg(F.sum("views").alias("views"))


def page_totals(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum `views` per page and `group_cols`."""
    return total_views(df, *group_cols, *PAGE_KEY)


def daily_totals(df: DataFrame) -> DataFrame:
    """Sum each page's positive views per `view_date`."""
    return page_totals(prepare_time_series_rows(df), "view_date")


def hourly_totals(df: DataFrame) -> DataFrame:
    """Sum each page's positive views per `clock_hour`."""
    return page_totals(prepare_time_series_rows(df), "clock_hour")


def volumes(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the `row_count` and the sums of `views` and `bytes` per key."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.sum("views").alias("views"),
        F.sum("bytes").alias("bytes"),
    )
