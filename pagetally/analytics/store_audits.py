"""Data quality checks for the store: duplicate pages, missing hours and incomplete hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    hour,
    lag,
    lit,
    make_dt_interval,
    median,
    row_number,
    struct,
)

from pagetally.functions.stamps import hour_number, pack_stamp, unpack_stamp
from pagetally.operators.parsing import add_stamp_from_path
from pagetally.operators.totals import with_valid_time_columns
from pagetally.schema import PAGE_KEY, STAMP_COLUMNS
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES


def repeated_pages(rows: DataFrame) -> DataFrame:
    """Find pages with multiple rows in the same hour. `distinct_rows` is 1 for exact duplicates."""
    return (
        rows.groupBy(pack_stamp().alias("stamp"), *PAGE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct("views", "bytes")).alias("distinct_rows"),
            F.sum("views").alias("views"),
            F.max("views").alias("max_views"),
        )
        .filter(col("row_count") > 1)
        .withColumns(unpack_stamp("stamp"))
        .select(
            *STAMP_COLUMNS,
            *PAGE_KEY,
            "row_count",
            "distinct_rows",
            "views",
            "max_views",
        )
    )


def repeated_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the (page, hour) uniqueness constraint in `data_dir`."""
    return repeated_pages(read_table(spark, data_dir, "page_views"))


REPEATED_PAGES_SQL = """
SELECT year, month, day, hour, lang, name, count(*) AS row_count,
    count(DISTINCT (p.views, p.bytes)) AS distinct_rows,
    sum(p.views)::BIGINT AS views, max(p.views) AS max_views
FROM page_views p GROUP BY ALL HAVING count(*) > 1
"""


def coverage_gaps(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Find ranges of hours missing from the store and count those that listed dumps can backfill.

    Both inputs are first reduced to distinct hours, so the window sees at most one row per hour.
    """

    def get_distinct_hours(df: DataFrame, is_stored: bool) -> DataFrame:
        hours = with_valid_time_columns(df.select(*STAMP_COLUMNS).distinct())
        return hours.select("clock_hour", lit(is_stored).alias("is_stored"))

    hour_window = Window.orderBy("clock_hour")
    one_hour = make_dt_interval(hours=lit(1))
    prev_hour = lag("clock_hour").over(hour_window)
    fillable_hours = col("position") - lag("position").over(hour_window) - 1
    return (
        get_distinct_hours(rows, True)
        .unionByName(get_distinct_hours(add_stamp_from_path(listing), False))
        .groupBy("clock_hour")
        .agg(bool_or("is_stored").alias("is_stored"))
        .withColumn("position", row_number().over(hour_window))
        .filter("is_stored")
        .select(
            (prev_hour + one_hour).alias("first_hour"),
            (col("clock_hour") - one_hour).alias("last_hour"),
            (hour_number("clock_hour") - hour_number(prev_hour) - 1)
            .cast("bigint")
            .alias("hours"),
            fillable_hours.cast("bigint").alias("fillable_hours"),
        )
        .filter(col("hours") > 0)
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the store in `data_dir` and count the hours its landing folder can backfill."""
    listing = read_table(spark, data_dir, "dump_files")
    return coverage_gaps(read_table(spark, data_dir, "page_views"), listing)


COVERAGE_GAPS_SQL = f"""{COMMON_CTES},
missing AS (
    SELECT unnest(generate_series(min(clock_hour), max(clock_hour), INTERVAL 1 HOUR)) AS clock_hour
    FROM clocked_rows
    EXCEPT SELECT clock_hour FROM clocked_rows),
runs AS (
    SELECT clock_hour, clock_hour - to_hours(row_number() OVER (ORDER BY clock_hour)) AS run,
        clock_hour IN (SELECT clock_hour FROM stamped_files) AS is_listed
    FROM missing)
SELECT min(clock_hour) AS first_hour, max(clock_hour) AS last_hour, count(*) AS hours,
    count(*) FILTER (is_listed) AS fillable_hours
FROM runs GROUP BY run
"""


def hour_completeness(rows: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Count distinct pages per hour and flag incomplete hours.

    `is_partial` is true when the count is below `min_share` of the median for that hour of day.
    Counting distinct pages prevents a duplicate load from masking a truncated dump.
    """
    median_pages = median("pages").over(Window.partitionBy(hour("clock_hour")))
    return (
        with_valid_time_columns(rows)
        .groupBy("clock_hour", "lang")
        .agg(count_distinct("name").alias("pages"))
        .groupBy("clock_hour")
        .agg(F.sum("pages").alias("pages"), count("*").alias("languages"))
        .withColumn("usual_pages", median_pages)
        .withColumn("is_partial", col("pages") < col("usual_pages") * min_share)
    )


def partial_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored hours in `data_dir` that appear truncated by a failed download or load."""
    return hour_completeness(read_table(spark, data_dir, "page_views"))


HOUR_COMPLETENESS_SQL = f"""{COMMON_CTES},
sizes AS (
    SELECT clock_hour, count(DISTINCT (lang, name)) AS pages, count(DISTINCT [lang]) AS languages
    FROM clocked_rows GROUP BY clock_hour)
SELECT *, median(pages) OVER (PARTITION BY hour(clock_hour)) AS usual_pages,
    pages < usual_pages / 2 AS is_partial
FROM sizes
"""
