"""Day-over-day page trends: view gains, traffic spikes and page turnover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    lag,
    lit,
    sort_array,
    unix_date,
    when,
)

from pagetally.functions.numbers import decimal_multiply
from pagetally.operators.ranking import top_k
from pagetally.operators.timeline import (
    dates_with_history,
    join_on_date,
    page_history_window,
)
from pagetally.operators.totals import daily_totals, prepare_time_series_rows
from pagetally.schema import PAGE_KEY, REPORT_COLUMNS, TOP_K
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES, rank_sql

BASELINE_DAYS = 7


def daily_gainers(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` pages per date and language by day-over-day `gain` in views.

    Dates directly after a gap in the store are excluded because every page would appear to gain.
    """
    page_window = page_history_window("view_date")
    has_prev_day = datediff("view_date", lag("view_date").over(page_window)) == 1
    gains = (
        daily_totals(rows)
        .withColumn(
            "previous_views",
            when(has_prev_day, lag("views").over(page_window)).otherwise(0),
        )
        .withColumn("gain", col("views") - col("previous_views"))
        .filter(col("gain") > 0)
    )
    eligible_gains = join_on_date(
        gains, dates_with_history(prepare_time_series_rows(rows), 1)
    )
    return top_k(eligible_gains, k, ("view_date", "lang"), "gain")


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by day-over-day gain per date and language in `data_dir`."""
    return daily_gainers(read_table(spark, data_dir, "page_views"))


DAILY_GAINERS_SQL = f"""{COMMON_CTES},
gains AS (
    SELECT d.*, coalesce(p.views, 0) AS previous_views, d.views - previous_views AS gain
    FROM daily_totals d LEFT JOIN daily_totals p
        ON p.view_date = d.view_date - 1 AND p.lang IS NOT DISTINCT FROM d.lang AND p.name = d.name
    WHERE d.view_date - 1 IN (FROM stored_dates))
SELECT *, {rank_sql("view_date, lang", "gain")} AS place
FROM gains WHERE gain > 0 QUALIFY place <= 10
"""


def daily_spikes(rows: DataFrame, min_views: int = 50, factor: float = 5) -> DataFrame:
    """Find days when a page's views reach `min_views` and exceed `factor` times its baseline.

    The baseline (`usual_views`) is the median of the previous seven days, counting days without
    views as 0. A date is excluded if any of those seven days is missing from the store.
    """
    page_window = page_history_window("day_number")
    full_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_views = collect_list("views").over(
        page_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    # Days without views would sort last, so the median is 0 if fewer than four days had views.
    median = coalesce(
        get(sort_array(prior_views, asc=False), BASELINE_DAYS // 2), lit(0)
    )
    views = col("views")
    spikes = (
        daily_totals(rows)
        .withColumn("day_number", unix_date("view_date"))
        .withColumn("best_day", F.max(views).over(full_window))
        .filter(col("best_day") >= min_views)
        .withColumn("usual_views", median)
        .filter(
            (views >= min_views) & (views > decimal_multiply("usual_views", factor))
        )
    )
    eligible_spikes = join_on_date(
        spikes, dates_with_history(prepare_time_series_rows(rows), BASELINE_DAYS)
    )
    return eligible_spikes.select("view_date", *REPORT_COLUMNS, "usual_views")


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a page had at least 50 views and more than five times its baseline."""
    return daily_spikes(read_table(spark, data_dir, "page_views"))


DAILY_SPIKES_SQL = f"""{COMMON_CTES}
SELECT d.view_date, d.lang, d.name, d.views,
    quantile_disc(coalesce(p.views, 0), 0.5) AS usual_views
FROM daily_totals d
JOIN stored_dates s ON d.view_date - s.view_date BETWEEN 1 AND 7
LEFT JOIN daily_totals p
    ON p.view_date = s.view_date AND p.lang IS NOT DISTINCT FROM d.lang AND p.name = d.name
WHERE d.views >= 50
GROUP BY ALL
HAVING count(*) = 7 AND d.views > 5 * usual_views::HUGEINT
"""


def daily_turnover(rows: DataFrame) -> DataFrame:
    """Count new, retained (also active the day before) and returning pages by date and language."""
    prev_date = lag("view_date").over(page_history_window("view_date"))
    days_since_last = col("days_since_last")
    cumulative_pages = F.sum("new_pages").over(
        Window.partitionBy("lang").orderBy("view_date")
    )
    return (
        prepare_time_series_rows(rows)
        .select("view_date", *PAGE_KEY)
        .distinct()
        .withColumn("days_since_last", datediff("view_date", prev_date))
        .groupBy("view_date", "lang")
        .agg(
            count("*").alias("pages"),
            count_if(days_since_last.isNull()).alias("new_pages"),
            count_if(days_since_last == 1).alias("kept_pages"),
            count_if(days_since_last > 1).alias("returned_pages"),
        )
        .withColumn("pages_so_far", cumulative_pages)
    )


def page_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new, retained and returning pages in `data_dir`."""
    return daily_turnover(read_table(spark, data_dir, "page_views"))


DAILY_TURNOVER_SQL = f"""{COMMON_CTES},
history AS (
    SELECT *, view_date = min(view_date) OVER page AS is_new,
        list_contains(list(view_date) OVER page, view_date - 1) AS is_kept
    FROM daily_totals WINDOW page AS (PARTITION BY lang, name)),
counts AS (
    SELECT view_date, lang, count(*) AS pages, count(*) FILTER (is_new) AS new_pages,
        count(*) FILTER (is_kept) AS kept_pages,
        count(*) FILTER (NOT is_new AND NOT is_kept) AS returned_pages
    FROM history GROUP BY ALL)
SELECT *, (sum(new_pages) OVER (PARTITION BY lang ORDER BY view_date))::BIGINT AS pages_so_far
FROM counts
"""
