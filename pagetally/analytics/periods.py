"""Leaderboards by time period, ranked on full totals rather than merged from shorter periods."""

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, sequence, when

from pagetally.functions.stamps import (
    hour_digits,
    is_valid_hour,
    pack_stamp,
    period_name,
    stamp_between,
    unpack_stamp,
)
from pagetally.operators.ranking import top_k, top_pages
from pagetally.operators.sizing import compute_num_tasks
from pagetally.operators.timeline import join_on_date
from pagetally.operators.totals import (
    daily_totals,
    page_totals,
    prepare_time_series_rows,
)
from pagetally.schema import PAGE_KEY, REPORT_COLUMNS, STAMP_COLUMNS, TOP_K
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES, rank_sql

# Per grain, from hourly up: (timestamp parts in the period name, trailing digits to truncate).
_GRAINS = (
    (STAMP_COLUMNS, 4),
    (STAMP_COLUMNS[:3], 6),
    (STAMP_COLUMNS[:2], 8),
    (STAMP_COLUMNS[:1], 10),
    ((), 14),
)

_COPIES_PER_TASK = 2_000_000


def range_leaders(
    rows: DataFrame, ranges: Mapping[str, tuple[datetime, datetime]], k: int = TOP_K
) -> DataFrame:
    """Return the top pages for named UTC hour ranges, which are inclusive and may overlap.

    All ranges share a single scan, which prunes store partitions outside them.
    """
    if not ranges:
        raise ValueError("no range was given")
    conditions = {
        name: stamp_between(start, end) for name, (start, end) in ranges.items()
    }
    range_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    rows_in_range = (
        rows.filter(reduce(operator.or_, conditions.values()) & is_valid_hour())
        .withColumn("range_name", explode(range_names))
        .filter(col("range_name").isNotNull())
    )
    return top_pages(rows_in_range, k, ["range_name"]).select(
        "range_name", *REPORT_COLUMNS
    )


def top_pages_hour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pages for two hours of New Year's Day 2012 and for the days around it."""
    ranges = {
        "two_hours": (datetime(2012, 1, 1, 1), datetime(2012, 1, 1, 2)),
        "new_year": (datetime(2011, 12, 30, 18), datetime(2012, 1, 2, 5)),
    }
    return range_leaders(read_table(spark, data_dir, "page_views"), ranges)


RANGE_LEADERS_SQL = f"""{COMMON_CTES},
ranges(range_name, first_hour, last_hour) AS (VALUES
    ('two_hours', TIMESTAMP '2012-01-01 01:00:00', TIMESTAMP '2012-01-01 02:00:00'),
    ('new_year', TIMESTAMP '2011-12-30 18:00:00', TIMESTAMP '2012-01-02 05:00:00')),
totals AS (
    SELECT range_name, lang, name, sum(views)::BIGINT AS views
    FROM clocked_rows JOIN ranges ON clock_hour BETWEEN first_hour AND last_hour GROUP BY ALL)
SELECT * FROM totals QUALIFY {rank_sql("range_name, lang")} <= 10
"""


def period_leaders(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top pages for every hour, day, month and year in the data, and for all time.

    Monthly, yearly and all-time totals are each rolled up from the next finer grain. Daily totals
    come from the input rows, because hourly aggregation barely reduces the row count.
    """
    leaderboards = []
    source = rows.withColumn("stamp", pack_stamp())
    for parts, truncated_digits in _GRAINS:
        truncated_stamp = col("stamp") - col("stamp") % 10**truncated_digits
        totals = page_totals(source, truncated_stamp.alias("stamp"))
        leaderboards.append(
            top_k(totals, k, ("stamp", "lang"))
            .withColumns(unpack_stamp("stamp"))
            .withColumn("hour", hour_digits())
            .select(period_name(*parts).alias("period"), *REPORT_COLUMNS, "place")
        )
        if "hour" not in parts:
            source = totals
    return reduce(DataFrame.unionByName, leaderboards)


def top_pages_every_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly, daily, monthly, yearly and all-time leaderboards for `data_dir`."""
    return period_leaders(read_table(spark, data_dir, "page_views"))


PERIOD_LEADERS_SQL = f"""{COMMON_CTES},
in_periods AS (
    SELECT lang, name, views, unnest(['all', year, concat_ws('/', year, month),
        concat_ws('/', year, month, day), concat_ws('/', year, month, day, hour[:2])]) AS period
    FROM page_views),
totals AS (SELECT period, lang, name, sum(views)::BIGINT AS views FROM in_periods GROUP BY ALL)
SELECT *, {rank_sql("period, lang")} AS place FROM totals QUALIFY place <= 10
"""


def rolling_leaders(rows: DataFrame, days: int = 7, k: int = TOP_K) -> DataFrame:
    """Return the top pages over the `days` calendar days ending on each stored `end_date`.

    Eagerly counts the input. Each row may explode into `days` rows after the shuffle, so the
    partition count is based on the exploded row count to keep per-task memory bounded.
    """
    window_end_dates = sequence("view_date", date_add("view_date", days - 1))
    num_partitions = compute_num_tasks(
        rows.sparkSession, rows.count() * days, _COPIES_PER_TASK
    )
    # Partition by page so the exploded rows can be re-aggregated without another shuffle.
    daily_views = daily_totals(rows).repartition(num_partitions, *PAGE_KEY)
    exploded = daily_views.withColumn("view_date", explode(window_end_dates))
    window_rows = join_on_date(
        exploded, prepare_time_series_rows(rows).select("view_date").distinct()
    )
    return top_pages(window_rows, k, ["view_date"]).withColumnRenamed(
        "view_date", "end_date"
    )


def top_pages_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten pages per language over a trailing seven-day window."""
    return rolling_leaders(read_table(spark, data_dir, "page_views"))


ROLLING_LEADERS_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT ends.view_date AS end_date, lang, name, sum(views)::BIGINT AS views
    FROM daily_totals d JOIN stored_dates ends ON ends.view_date - d.view_date BETWEEN 0 AND 6
    GROUP BY ALL)
SELECT *, {rank_sql("end_date, lang")} AS place FROM totals QUALIFY place <= 10
"""
