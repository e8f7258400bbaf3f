"""Group pages that surge together into news events, and trace each event's origin and spread.

A surge is a run of hours in which a page's views are far above its baseline. In a large dataset,
unrelated surges start every hour, so timing alone is not enough. Two surges are grouped if

- they start within hours of each other and share a subject: the pages have the same title, are
  linked, or are both linked to a third page; or
- they start in the same hour and language, and more surges start then than expected by chance.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from pagetally.analytics.across_languages import filter_valid_links
from pagetally.functions.stamps import hour_number, hour_from_number
from pagetally.operators.graphs import connected_components
from pagetally.operators.joins import join_null_safe
from pagetally.operators.timeline import page_history_window
from pagetally.operators.totals import page_totals, prepare_time_series_rows
from pagetally.schema import MAIN_PAGE, PAGE_KEY
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table


@dataclass(frozen=True)
class EventDetectionConfig:
    """Thresholds for detecting surges and grouping them into events."""

    # An hour is anomalous if views reach both `min_hourly_views` and `factor` times the baseline.
    min_hourly_views: int = 5
    factor: float = 5.0
    # The baseline is the page's mean over the observed hours within this distance on either side.
    normal_reach_hours: int = 168
    # A surge needs at least `min_hot_hours` anomalous hours, each within `max_gap_hours` of the last.
    min_hot_hours: int = 4
    max_gap_hours: int = 2
    # Surges that share a subject are grouped if they start at most this many hours apart.
    max_lag_hours: int = 6
    # Surges with the same language and onset are grouped if their count exceeds `crowd_factor` times
    # the mean (more than daily seasonality explains) and its p-value is at most `max_chance`.
    crowd_factor: float = 5.0
    max_chance: float = 1e-4


def news_events(
    rows: DataFrame,
    links: DataFrame,
    rules: EventDetectionConfig = EventDetectionConfig(),
) -> DataFrame:
    """Return one row per surge that belongs to an event with at least two pages.

    An event is identified by its first surge: `began_at`, `origin_lang` and `origin_name`. Each row
    also includes the event's size and the surge's onset, peak hour and total views.
    """
    coverage = materialize(_compute_hour_coverage(rows, rules), "stored-hours")
    surges = materialize(
        _detect_surges(rows, coverage, rules).withColumn(
            "vertex", monotonically_increasing_id()
        ),
        "surges",
    )
    edges = _build_subject_edges(surges, links, rules).union(
        _build_cooccurrence_edges(surges, coverage, rules)
    )
    members = materialize(
        surges.join(connected_components(edges), "vertex"), "event-members"
    )

    origin = F.min(struct("onset_hour", -col("views"), *PAGE_KEY))
    events = members.groupBy("component").agg(
        origin["onset_hour"].alias("began_at"),
        origin["lang"].alias("origin_lang"),
        origin["name"].alias("origin_name"),
        count_distinct(struct(*PAGE_KEY)).alias("event_pages"),
        count_distinct(struct("lang")).alias("event_languages"),
        F.sum("views").alias("event_views"),
    )
    delay = (
        (col("onset") - hour_number("began_at"))
        .cast("bigint")
        .alias("hours_after_start")
    )
    multi_page_events = materialize(events.filter(col("event_pages") > 1), "events")
    return members.join(multi_page_events, "component").select(
        *events.columns[1:],
        *PAGE_KEY,
        "onset_hour",
        delay,
        "peak_hour",
        "last_hour",
        "views"
    )


def _rolling_sum(value: Column, window: WindowSpec, radius: int) -> Column:
    """Compute a centered rolling sum from two cumulative sums, which Spark evaluates in linear time."""
    sum_through_end, sum_before_start = (
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (radius, -radius - 1)
    )
    return sum_through_end - coalesce(sum_before_start, lit(0))


def _compute_hour_coverage(rows: DataFrame, rules: EventDetectionConfig) -> DataFrame:
    """For each observed hour, count those in its baseline window and flag whether it follows a gap."""
    hour_window = Window.orderBy("hour")
    return (
        prepare_time_series_rows(rows)
        .select(col("hour_number").alias("hour"))
        .distinct()
        .withColumn(
            "hours_nearby", _rolling_sum(lit(1), hour_window, rules.normal_reach_hours)
        )
        .withColumn(
            "after_gap", ~lag("hour").over(hour_window).eqNullSafe(col("hour") - 1)
        )
    )


def _detect_surges(
    rows: DataFrame, coverage: DataFrame, rules: EventDetectionConfig
) -> DataFrame:
    page_window = page_history_window("hour")
    hour, views = col("hour"), col("views")
    continues_surge = hour - lag(hour).over(page_window) <= rules.max_gap_hours
    articles = prepare_time_series_rows(rows).filter(col("name") != MAIN_PAGE)
    return (
        page_totals(articles, col("hour_number").alias("hour"))
        .withColumn(
            "views_nearby", _rolling_sum(views, page_window, rules.normal_reach_hours)
        )
        .filter(views >= rules.min_hourly_views)
        .join(coverage, "hour")
        .filter(views >= rules.factor * col("views_nearby") / col("hours_nearby"))
        .withColumn("opening", when(continues_surge, None).otherwise(hour))
        .withColumn("onset", F.max("opening").over(page_window))
        .groupBy(*PAGE_KEY, "onset")
        .agg(
            hour_from_number(F.min(hour)).alias("onset_hour"),
            hour_from_number(min_by(hour, struct(-views, hour))).alias("peak_hour"),
            hour_from_number(F.max(hour)).alias("last_hour"),
            F.sum(views).alias("views"),
            count("*").alias("hot_hours"),
        )
        .filter(col("hot_hours") >= rules.min_hot_hours)
    )


def _build_subject_edges(
    surges: DataFrame, links: DataFrame, rules: EventDetectionConfig
) -> DataFrame:
    """Connect surges to one representative per subject and onset, and chain those close in time.

    Only direct links are used, because a few bad links would transitively merge unrelated topics.
    """
    links = filter_valid_links(links).select(*PAGE_KEY, "to_lang", "to_name")
    symmetric_links = links.union(links.select("to_lang", "to_name", *PAGE_KEY))
    # A subject is either a page or, when the language is null, a title in any language.
    own_subjects = surges.select(
        "vertex", "onset", explode(array("lang", lit(None))), "name"
    )
    linked_subjects = surges.join(symmetric_links, list(PAGE_KEY)).select(
        "vertex", "onset", "to_lang", "to_name"
    )
    surge_subjects = own_subjects.union(linked_subjects).toDF("a", "onset", *PAGE_KEY)

    representatives = surge_subjects.groupBy(*PAGE_KEY, "onset").agg(
        F.min("a").alias("b")
    )
    subject_window = page_history_window("onset")
    within_lag = col("onset") - lag("onset").over(subject_window) <= rules.max_lag_hours
    temporal_edges = representatives.select(
        when(within_lag, lag("b").over(subject_window)).alias("a"), "b"
    ).dropna()
    return (
        join_null_safe(surge_subjects, representatives, (*PAGE_KEY, "onset"))
        .select("a", "b")
        .union(temporal_edges)
    )


def _build_cooccurrence_edges(
    surges: DataFrame, coverage: DataFrame, rules: EventDetectionConfig
) -> DataFrame:
    """Connect surges with the same language and onset when their count is significantly high.

    The first hour after a data gap is excluded, since surges that began in the gap appear to start
    there.
    """
    starts = col("starts")
    num_hours = max(coverage.count(), 1)
    expected = F.sum(starts).over(Window.partitionBy("lang")) / num_hours
    # Chernoff bound on the Poisson upper tail, Bonferroni-corrected across all observed hours.
    log_tail = starts - expected - starts * log(starts / expected)
    log_p_value = when(
        starts > rules.crowd_factor * expected, log_tail + math.log(num_hours)
    )
    significant_onsets = (
        surges.groupBy("lang", "onset")
        .agg(count("*").alias("starts"), F.min("vertex").alias("b"))
        .withColumn("log_chance", log_p_value)
        .filter(col("log_chance") <= math.log(rules.max_chance))
        .join(coverage.filter("after_gap"), col("onset") == col("hour"), "left_anti")
    )
    return join_null_safe(surges, significant_onsets, ("lang", "onset")).select(
        col("vertex").alias("a"), "b"
    )


def group_spikes_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect news events in `data_dir`, returning one row per page surge in each event."""
    links = read_table(spark, data_dir, "language_links")
    return news_events(read_table(spark, data_dir, "page_views"), links)
