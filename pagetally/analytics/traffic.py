"""Language-level traffic aggregates by day, site family and hour of day."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    grouping_id,
    instr,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    to_date,
    try_divide,
    when,
)

from pagetally.analytics.store_audits import hour_completeness
from pagetally.functions.stamps import HOURS_PER_DAY, is_weekend
from pagetally.operators.joins import join_null_safe
from pagetally.operators.totals import (
    page_totals,
    prepare_time_series_rows,
    total_views,
    filter_positive_views,
)
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES


def daily_traffic(rows: DataFrame) -> DataFrame:
    """Compute distinct pages, views, bytes, view share and bytes per view by date and language."""
    views_with_bytes = when(col("bytes").isNotNull(), col("views"))
    daily_total = F.sum(col("views").cast("double")).over(
        Window.partitionBy("view_date")
    )
    return (
        prepare_time_series_rows(rows)
        .groupBy("view_date", "lang")
        .agg(
            count_distinct("name").alias("pages"),
            F.sum("views").alias("views"),
            F.sum("bytes").alias("bytes"),
            F.sum(views_with_bytes).alias("measured_views"),
        )
        .withColumn("view_share", col("views") / daily_total)
        .withColumn("bytes_per_view", col("bytes") / col("measured_views"))
        .drop("measured_views")
    )


def language_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily traffic per language in `data_dir`."""
    return daily_traffic(read_table(spark, data_dir, "page_views"))


DAILY_TRAFFIC_SQL = f"""{COMMON_CTES}
SELECT view_date, lang, count(DISTINCT name) AS pages,
    sum(t.views)::BIGINT AS views, sum(t.bytes)::BIGINT AS bytes,
    sum(t.views) / sum(sum(t.views)) OVER (PARTITION BY view_date) AS view_share,
    sum(t.bytes) / sum(t.views) FILTER (t.bytes IS NOT NULL) AS bytes_per_view
FROM timed_views t GROUP BY view_date, lang
"""


def family_totals(rows: DataFrame) -> DataFrame:
    """Aggregate views and distinct titles over a cube of base language and site family.

    The code `de.b` has base language `de` and family `.b`. Codes without a dot belong to `main`.
    """
    dot_pos = instr("lang", ".")
    grains = array(*map(lit, ("both", "language", "family", "all")))
    return (
        page_totals(filter_positive_views(rows).filter(col("lang").isNotNull()))
        .withColumn("base_lang", substring_index("lang", ".", 1))
        .withColumn(
            "family", when(dot_pos > 0, substr("lang", dot_pos)).otherwise("main")
        )
        .cube("base_lang", "family")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            count_distinct("name").alias("titles"),
            F.sum("views").alias("views"),
        )
        .select("grain", "base_lang", "family", "titles", "views")
    )


def site_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic in `data_dir` by language and site family."""
    return family_totals(read_table(spark, data_dir, "page_views"))


FAMILY_TOTALS_SQL = r"""
SELECT ['both', 'language', 'family', 'all'][grouping(base_lang, family) + 1] AS grain,
    base_lang, family, count(DISTINCT name) AS titles, sum(views)::BIGINT AS views
FROM (
    SELECT name, views, split_part(lang, '.', 1) AS base_lang,
        coalesce(nullif(regexp_extract(lang, '(?s)\..*'), ''), 'main') AS family
    FROM page_views WHERE views > 0 AND lang IS NOT NULL)
GROUP BY CUBE (base_lang, family) HAVING count(*) > 0
"""


def reading_hours(rows: DataFrame) -> DataFrame:
    """Compute each language's mean views per UTC hour of day, split by weekday and weekend.

    Hours missing from the store are excluded from the mean. Stored hours in which a language has
    no views count as 0.
    """
    totals = materialize(
        total_views(prepare_time_series_rows(rows), "lang", "clock_hour"),
        "language-hours",
    )
    # Slots 0-23 are weekday hours and 24-47 are weekend hours, so at most 48 rows are broadcast.
    hourly = totals.withColumn(
        "slot",
        is_weekend("clock_hour").cast("int") * HOURS_PER_DAY + F.hour("clock_hour"),
    )
    coverage = hourly.groupBy("slot").agg(
        count_distinct("clock_hour").alias("stored_hours")
    )
    slot = col("slot")
    views = coalesce(col("views_by_slot")[slot], lit(0))
    return (
        total_views(hourly, "lang", "slot")
        .groupBy("lang")
        .agg(
            map_from_entries(collect_list(struct(slot, "views"))).alias("views_by_slot")
        )
        .withColumn("slot", explode(sequence(lit(0), lit(2 * HOURS_PER_DAY - 1))))
        .join(broadcast(coverage), "slot")
        .select(
            "lang",
            (slot >= HOURS_PER_DAY).alias("weekend"),
            (slot % HOURS_PER_DAY).alias("hour_of_day"),
            "stored_hours",
            views.alias("views"),
            (views / col("stored_hours")).alias("mean_views"),
        )
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-of-day traffic profile for each language in `data_dir`."""
    return reading_hours(read_table(spark, data_dir, "page_views"))


READING_HOURS_SQL = f"""{COMMON_CTES},
slotted AS (
    SELECT *, isodow(clock_hour) >= 6 AS weekend, hour(clock_hour)::INT AS hour_of_day
    FROM timed_views),
slots AS (
    SELECT weekend, hour_of_day, count(DISTINCT clock_hour) AS stored_hours
    FROM slotted GROUP BY ALL),
grid AS (SELECT unnest((SELECT list(DISTINCT lang) FROM slotted)) AS lang, * FROM slots),
sums AS (
    SELECT g.*, coalesce(sum(s.views), 0)::BIGINT AS views
    FROM grid g LEFT JOIN slotted s ON s.lang IS NOT DISTINCT FROM g.lang
        AND s.weekend = g.weekend AND s.hour_of_day = g.hour_of_day
    GROUP BY ALL)
SELECT *, views / stored_hours AS mean_views FROM sums
"""


def full_day_estimates(rows: DataFrame) -> DataFrame:
    """Estimate full-day views per language by imputing missing and partial hours.

    `estimated_views` is the observed `views` plus the shortfall in incomplete hours. Expected views
    come from the language's hourly baseline, scaled by the observed-to-baseline ratio over the
    day's complete hours (`sound_hours`). A missing off-peak hour thus adds less than a peak hour.
    """
    day = to_date("clock_hour").alias("view_date")
    hour = F.hour("clock_hour")
    complete_hours = materialize(
        hour_completeness(rows)
        .filter(~col("is_partial"))
        .select(
            "clock_hour",
            count("*").over(Window.partitionBy(hour)).alias("days_with_hour"),
        ),
        "sound-hours",
    )
    totals = materialize(
        total_views(prepare_time_series_rows(rows), "lang", "clock_hour"),
        "language-hours",
    )

    baselines = (
        totals.join(complete_hours, "clock_hour")
        .groupBy("lang", hour.alias("hour_of_day"))
        .agg(F.sum(col("views") / col("days_with_hour")).alias("views"))
        .groupBy("lang")
        .agg(_collect_views_by_hour("hour_of_day").alias("usual"))
    )
    daily_views = (
        totals.groupBy(day, "lang")
        .agg(
            _collect_views_by_hour(hour).alias("counted"), F.sum("views").alias("views")
        )
        .join(
            complete_hours.groupBy(day).agg(collect_list(hour).alias("sound")),
            "view_date",
            "left",
        )
        .withColumn("sound", coalesce("sound", array()))
    )

    observed, baseline = (
        partial(_views_at_hour, map_col) for map_col in ("counted", "usual")
    )
    scale = try_divide(
        _sum_over_hours("sound", observed), _sum_over_hours("sound", baseline)
    )
    incomplete_hours = array_except(sequence(lit(0), lit(HOURS_PER_DAY - 1)), "sound")
    shortfall = _sum_over_hours(
        incomplete_hours, lambda h: greatest(scale * baseline(h) - observed(h), lit(0))
    )
    return (
        join_null_safe(daily_views, baselines, ["lang"], "left")
        .withColumn("sound_hours", size("sound").cast("bigint"))
        .withColumn("estimated_views", col("views") + shortfall)
        .select("view_date", "lang", "sound_hours", "views", "estimated_views")
    )


def _collect_views_by_hour(hour_of_day: Column | str) -> Column:
    return map_from_entries(collect_list(struct(hour_of_day, "views")))


def _views_at_hour(views_by_hour: str, hour_of_day: Column) -> Column:
    return coalesce(col(views_by_hour)[hour_of_day], lit(0))


def _sum_over_hours(
    hours: Column | str, get_views: Callable[[Column], Column]
) -> Column:
    return aggregate(
        hours, lit(0.0), lambda acc, hour_of_day: acc + get_views(hour_of_day)
    )


def corrected_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views per language in `data_dir`, corrected for missing and partial hours."""
    return full_day_estimates(read_table(spark, data_dir, "page_views"))


FULL_DAY_ESTIMATES_SQL = f"""{COMMON_CTES},
sizes AS (SELECT clock_hour, count(DISTINCT (lang, name)) AS pages FROM clocked_rows GROUP BY ALL),
sound AS (
    SELECT clock_hour FROM sizes
    QUALIFY pages >= median(pages) OVER (PARTITION BY hour(clock_hour)) / 2),
counted AS (FROM timed_views SEMI JOIN sound USING (clock_hour)),
slots AS (SELECT hour(clock_hour) AS slot, count(*) AS days FROM sound GROUP BY ALL),
usual AS (
    SELECT lang, slot, sum(views) / days AS mean_views
    FROM counted JOIN slots ON slot = hour(clock_hour) GROUP BY lang, slot, days),
grid AS (
    SELECT view_date, lang, view_date + to_hours(unnest(range(24))) AS clock_hour
    FROM (SELECT DISTINCT view_date, lang FROM timed_views)),
hourly AS (SELECT lang, clock_hour, sum(views) AS views FROM timed_views GROUP BY ALL),
paced AS (
    SELECT *, sum(views) FILTER (is_sound) OVER d
        / nullif(sum(mean_views) FILTER (is_sound) OVER d, 0) AS pace
    FROM (
        SELECT g.*, coalesce(views, 0) AS views, mean_views,
            g.clock_hour IN (FROM sound) AS is_sound
        FROM grid g
        LEFT JOIN hourly h ON h.lang IS NOT DISTINCT FROM g.lang AND h.clock_hour = g.clock_hour
        LEFT JOIN usual u ON u.lang IS NOT DISTINCT FROM g.lang AND slot = hour(g.clock_hour))
    WINDOW d AS (PARTITION BY view_date, lang))
SELECT view_date, lang, count(*) FILTER (is_sound) AS sound_hours, sum(p.views)::BIGINT AS views,
    sum(greatest(p.views, if(is_sound, 0, pace * mean_views))) AS estimated_views
FROM paced p GROUP BY view_date, lang
"""
