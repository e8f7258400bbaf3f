"""Leaderboard changes over time. Leaderboards are small: `k` rows per language and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    lit,
    row_number,
    when,
)

from pagetally.operators.ranking import top_pages
from pagetally.operators.timeline import (
    dates_with_history,
    join_on_date,
    page_history_window,
    build_timeline,
)
from pagetally.operators.totals import prepare_time_series_rows
from pagetally.schema import PAGE_KEY, TOP_K
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES, rank_sql


def daily_movements(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return day-over-day ranks and `movement` for each page on either day's leaderboard."""
    leaderboards = materialize(
        top_pages(prepare_time_series_rows(rows), k, ["view_date"]), "daily-boards"
    )
    lag_days = col("age")
    rank = col("place")
    previous_rank = col("previous_place")
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    rank_pairs = (
        leaderboards.withColumn("age", explode(array(lit(0), lit(1))))
        .groupBy(date_add("view_date", lag_days).alias("view_date"), *PAGE_KEY)
        .agg(
            F.min(when(lag_days == 0, rank)).alias("place"),
            F.min(when(lag_days == 1, rank)).alias("previous_place"),
        )
    )
    return join_on_date(rank_pairs, dates_with_history(leaderboards, 1)).withColumn(
        "movement", movement
    )


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages entered, left, rose or fell in each language's daily top ten."""
    return daily_movements(read_table(spark, data_dir, "page_views"))


DAILY_MOVEMENTS_SQL = f"""{COMMON_CTES},
boards AS (SELECT *, {rank_sql("view_date, lang")} AS place FROM daily_totals QUALIFY place <= 10),
compared AS (
    SELECT coalesce(t.view_date, y.view_date + 1) AS view_date, coalesce(t.lang, y.lang) AS lang,
        coalesce(t.name, y.name) AS name, t.place, y.place AS previous_place
    FROM boards t FULL JOIN boards y
        ON t.view_date = y.view_date + 1 AND t.lang IS NOT DISTINCT FROM y.lang AND t.name = y.name)
SELECT *, CASE WHEN previous_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'left'
    WHEN place < previous_place THEN 'up' WHEN place > previous_place THEN 'down'
    ELSE 'same' END AS movement
FROM compared WHERE view_date IN (FROM stored_dates) AND view_date - 1 IN (FROM stored_dates)
"""


def hourly_streaks(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Find each page's streaks of consecutive stored hours on its language's hourly leaderboard.

    Hours missing from the entire store neither break nor extend a streak.
    """
    leaderboards = materialize(
        top_pages(prepare_time_series_rows(rows), k, ["clock_hour"]), "hourly-boards"
    )
    appearance_number = row_number().over(page_history_window("position"))
    return (
        leaderboards.join(build_timeline(leaderboards, "clock_hour"), "clock_hour")
        .withColumn("hours_missed", col("position") - appearance_number)
        .groupBy(*PAGE_KEY, "hours_missed")
        .agg(
            F.min("clock_hour").alias("first_hour"),
            F.max("clock_hour").alias("last_hour"),
            count("*").alias("hours"),
            F.min("place").alias("best_place"),
        )
        .drop("hours_missed")
    )


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many consecutive hours pages stay in their language's hourly top ten."""
    return hourly_streaks(read_table(spark, data_dir, "page_views"))


HOURLY_STREAKS_SQL = f"""{COMMON_CTES},
boards AS (
    SELECT *, {rank_sql("clock_hour, lang")} AS place FROM hourly_totals QUALIFY place <= 10),
steps AS (SELECT *, lag(clock_hour) OVER (ORDER BY clock_hour) AS hour_before FROM stored_hours),
marked AS (
    SELECT *, (lag(clock_hour) OVER (PARTITION BY lang, name ORDER BY clock_hour) = hour_before)
        IS NOT TRUE AS opens
    FROM boards JOIN steps USING (clock_hour)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY lang, name ORDER BY clock_hour) AS streak
    FROM marked)
SELECT lang, name, min(clock_hour) AS first_hour, max(clock_hour) AS last_hour,
    count(*) AS hours, min(place) AS best_place
FROM numbered GROUP BY lang, name, streak
"""
