"""Dense page time series. Periods missing from the entire store are omitted, not zero-filled."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from pagetally.functions.evaluation import evaluated_once
from pagetally.operators.joins import join_null_safe
from pagetally.operators.ranking import top_pages
from pagetally.operators.timeline import (
    build_dense_series,
    join_on_date,
    build_timeline,
)
from pagetally.operators.totals import (
    daily_totals,
    with_valid_time_columns,
    page_totals,
    prepare_time_series_rows,
    total_views,
)
from pagetally.schema import MAIN_PAGE, PAGE_KEY, PAGE_KEY_TITLE_FIRST, TOP_K
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES, rank_sql


def daily_series(rows: DataFrame) -> DataFrame:
    """Return each page's `daily_views` over all stored dates, total and earliest `peak_date`."""
    dates = materialize(
        build_timeline(prepare_time_series_rows(rows), "view_date"), "stored-dates"
    )
    views = aggregate("series", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (
        build_dense_series(
            join_on_date(daily_totals(rows), dates), PAGE_KEY_TITLE_FIRST
        )
        .withColumn(
            "position", evaluated_once(array_position("series", array_max("series")))
        )
        .join(dates.select("position", col("view_date").alias("peak_date")), "position")
        .select(
            *PAGE_KEY,
            views.alias("views"),
            "peak_date",
            col("series").alias("daily_views"),
        )
    )


def page_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series for each page in `data_dir`, for charts and lookups."""
    return daily_series(read_table(spark, data_dir, "page_views"))


DAILY_SERIES_SQL = f"""{COMMON_CTES},
pages AS (
    SELECT lang, name, sum(views)::BIGINT AS views,
        first(view_date ORDER BY views DESC, view_date) AS peak_date,
        map_from_entries(list((view_date, views))) AS by_date,
        (SELECT list(view_date ORDER BY view_date) FROM stored_dates) AS dates
    FROM daily_totals GROUP BY lang, name)
SELECT lang, name, views, peak_date,
    list_transform(dates, lambda d: coalesce(by_date[d], 0)) AS daily_views
FROM pages
"""


def title_by_hour(rows: DataFrame, title: str = MAIN_PAGE) -> DataFrame:
    """Return a title's `views` and `running_views` per stored hour in each language that has it."""
    valid_rows = with_valid_time_columns(rows)
    hours = build_timeline(valid_rows, "clock_hour")
    totals = total_views(valid_rows.filter(col("name") == title), "lang", "clock_hour")
    series = build_dense_series(
        totals.fillna({"views": 0}).join(hours, "clock_hour"), ["lang"]
    )
    running_total = F.sum("views").over(Window.partitionBy("lang").orderBy("index"))
    return (
        series.select("lang", posexplode("series").alias("index", "views"))
        .withColumns({"running_views": running_total, "position": col("index") + 1})
        .join(hours, "position")
        .select("lang", "clock_hour", "views", "running_views")
    )


def main_page_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly main page views, with a running total for reconciling reports."""
    return title_by_hour(read_table(spark, data_dir, "page_views"))


MAIN_PAGE_BY_HOUR_SQL = f"""{COMMON_CTES},
title AS (SELECT lang, clock_hour, views FROM clocked_rows WHERE name = 'Main_Page'),
zeros AS (
    SELECT lang, unnest((SELECT list(DISTINCT clock_hour) FROM clocked_rows)), 0
    FROM (SELECT DISTINCT lang FROM title)),
sums AS (
    SELECT lang, clock_hour, sum(views)::BIGINT AS views
    FROM (FROM title UNION ALL FROM zeros) GROUP BY ALL)
SELECT *, (sum(views) OVER (PARTITION BY lang ORDER BY clock_hour))::BIGINT AS running_views
FROM sums
"""


def leader_correlations(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute pairwise correlations of hourly views among each language's top `k` pages.

    `correlation` is the Pearson coefficient over all stored hours, or null if either series is
    constant. Only the top pages are compared, so each language yields at most k(k - 1)/2 rows.
    """
    valid_rows = prepare_time_series_rows(rows)
    top_keys = materialize(top_pages(valid_rows, k).select(*PAGE_KEY), "leaders")
    # Spark pushes this join below the aggregation when the keys are small enough to broadcast.
    hourly = join_null_safe(
        page_totals(valid_rows, "hour_number"), top_keys, PAGE_KEY, "left_semi"
    )
    indexed = hourly.join(build_timeline(valid_rows, "hour_number"), "hour_number")
    # With only k series per language, the rest is small but CPU-bound, so use every core.
    by_language = indexed.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "lang"
    )
    standardized = _standardize_series(build_dense_series(by_language, PAGE_KEY))

    sorted_pages = sort_array(collect_list(struct("name", "active", "curve")))
    subsequent_pages = F.slice("board", col("index") + 2, k)
    products = zip_with("a.curve", "b.curve", lambda x, y: x * y)
    return (
        standardized.groupBy("lang")
        .agg(sorted_pages.alias("board"))
        .select("lang", "board", posexplode("board").alias("index", "a"))
        .select("lang", "a", explode(subsequent_pages).alias("b"))
        .select(
            "lang",
            col("a.name").alias("name_a"),
            col("b.name").alias("name_b"),
            size(array_intersect("a.active", "b.active"))
            .cast("bigint")
            .alias("shared_hours"),
            _array_sum(products).alias("correlation"),
        )
    )


def _standardize_series(pages: DataFrame) -> DataFrame:
    """Mean-center and L2-normalize each series so that a dot product gives the correlation.

    The minimum is subtracted before casting to double to preserve precision for very large counts.
    """
    active_indices = array_compact(
        transform("series", lambda views, i: when(views > 0, i))
    )
    squares = transform("curve", lambda x: x * x)
    return (
        pages.withColumn("active", active_indices)
        .withColumn("low", evaluated_once(array_min("series")))
        .withColumn(
            "curve", transform("series", lambda x: (x - col("low")).cast("double"))
        )
        .withColumn("mean", evaluated_once(_array_sum(col("curve")) / size("curve")))
        .withColumn("curve", transform("curve", lambda x: x - col("mean")))
        .withColumn("norm", evaluated_once(sqrt(_array_sum(squares))))
        .withColumn("curve", transform("curve", lambda x: try_divide(x, col("norm"))))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def co_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among each language's top 10 pages in `data_dir`."""
    return leader_correlations(read_table(spark, data_dir, "page_views"))


LEADER_CORRELATIONS_SQL = f"""{COMMON_CTES},
leaders AS (
    SELECT lang, name FROM (SELECT lang, name, sum(views) AS views FROM timed_views GROUP BY ALL)
    QUALIFY {rank_sql("lang")} <= 10),
grid AS (SELECT *, unnest((SELECT list(clock_hour) FROM stored_hours)) AS clock_hour FROM leaders),
series AS (
    SELECT g.*, coalesce(h.views, 0) AS views
    FROM grid g LEFT JOIN hourly_totals h
        ON h.lang IS NOT DISTINCT FROM g.lang AND h.name = g.name AND h.clock_hour = g.clock_hour)
SELECT a.lang, a.name AS name_a, b.name AS name_b,
    count(*) FILTER (a.views > 0 AND b.views > 0) AS shared_hours,
    CASE WHEN min(a.views) < max(a.views) AND min(b.views) < max(b.views)
        THEN corr(a.views, b.views) END AS correlation
FROM series a JOIN series b
    ON a.lang IS NOT DISTINCT FROM b.lang AND a.clock_hour = b.clock_hour AND a.name < b.name
GROUP BY a.lang, a.name, b.name
"""
