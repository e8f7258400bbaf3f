"""Cluster frequently viewed pages by their hourly traffic profile.

Runs k-means on each page's share of views per hour of day. Instead of using random centers,
clusters are initialized by bucketing peak hours into equal intervals. Runs are therefore
reproducible, cluster IDs follow the time of day, and the cost never exceeds that of the initial
buckets. MLlib's k-means does not support this initialization.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zip_with,
)

from pagetally.functions.stamps import HOURS_PER_DAY, hour_digits
from pagetally.operators.totals import prepare_time_series_rows
from pagetally.schema import PAGE_KEY, REPORT_COLUMNS
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table

# Stop once an iteration reduces the sum of squared distances by no more than this fraction.
_TOLERANCE = 2e-3

Centers = dict[int, np.ndarray]


def rhythm_clusters(
    rows: DataFrame, clusters: int = 6, min_views: int = 100
) -> DataFrame:
    """Cluster pages with at least `min_views` views by hourly profile.

    Returns each page's `peak_hour`, `cluster_id` and `distance` to its cluster mean.
    """
    pages = materialize(_build_hourly_profiles(rows, min_views), "hour-profiles")
    assignment = floor(col("peak_hour") * clusters / HOURS_PER_DAY).cast("int")
    means, cost = _compute_cluster_means(pages, assignment)
    while means:
        centers = _reinitialize_empty_cluster(pages, means, clusters)
        assignment = _nearest_center(centers)["cluster_id"]
        previous_cost, (means, cost) = cost, _compute_cluster_means(pages, assignment)
        threshold = _TOLERANCE * previous_cost if len(means) == clusters else 0.0
        if previous_cost - cost <= threshold:
            break

    cluster_mean = _centers_to_map(means)[col("cluster_id")]
    return (
        pages.withColumn("cluster_id", assignment)
        .withColumn("distance", sqrt(_squared_distance(cluster_mean)))
        .select(*REPORT_COLUMNS, "peak_hour", "cluster_id", "distance")
    )


def _build_hourly_profiles(rows: DataFrame, min_views: int) -> DataFrame:
    hourly_sums = [
        F.sum(when(col("hour_of_day") == hour, col("views")).otherwise(0))
        for hour in range(HOURS_PER_DAY)
    ]
    return (
        prepare_time_series_rows(rows)
        .withColumn("hour_of_day", hour_digits().cast("int"))
        .groupBy(*PAGE_KEY)
        .agg(F.sum("views").alias("views"), array(*hourly_sums).alias("sums"))
        .filter(col("views") >= min_views)
        .select(
            *REPORT_COLUMNS,
            (array_position("sums", array_max("sums")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("sums", lambda views: views / col("views")).alias("profile"),
        )
    )


def _compute_cluster_means(
    pages: DataFrame, assignment: Column
) -> tuple[Centers, float]:
    """Return the mean profile of each non-empty cluster and the within-cluster sum of squares."""
    hourly_stats = (
        pages.withColumn("cluster_id", assignment)
        .select("cluster_id", posexplode("profile").alias("hour", "share"))
        .groupBy("cluster_id", "hour")
        .agg(
            avg("share").alias("mean"), (var_pop("share") * count("*")).alias("spread")
        )
        .collect()
    )
    means: Centers = {}
    for row in hourly_stats:
        means.setdefault(row.cluster_id, np.zeros(HOURS_PER_DAY))[row.hour] = row.mean
    return means, sum(row.spread for row in hourly_stats)


def _reinitialize_empty_cluster(
    pages: DataFrame, means: Centers, clusters: int
) -> Centers:
    """Reinitialize the first empty cluster, if any, at the page farthest from its nearest mean."""
    empty_clusters = [cluster for cluster in range(clusters) if cluster not in means]
    if not empty_clusters:
        return means
    scored_profile = struct(_nearest_center(means)["squared_distance"], "profile")
    (profile,) = pages.agg(F.max(scored_profile)["profile"]).first()
    return means | {empty_clusters[0]: np.array(profile)}


def _centers_to_map(centers: Centers) -> Column:
    """Return the centers as a constant map, using JSON to add them to the plan in a single call."""
    entries = [
        {"key": cluster, "value": center.tolist()}
        for cluster, center in centers.items()
    ]
    schema = "array<struct<key: int, value: array<double>>>"
    return map_from_entries(from_json(lit(json.dumps(entries)), schema))


def _nearest_center(centers: Centers) -> Column:
    def score_center(center: Column) -> Column:
        distance = _squared_distance(center["value"])
        return struct(
            distance.alias("squared_distance"), center["key"].alias("cluster_id")
        )

    return array_min(transform(map_entries(_centers_to_map(centers)), score_center))


def _squared_distance(center: Column) -> Column:
    squares = zip_with(
        "profile", center, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squares, lit(0.0), lambda acc, x: acc + x)


def cluster_daily_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pages in `data_dir` with at least 100 views into six clusters by hourly profile."""
    return rhythm_clusters(read_table(spark, data_dir, "page_views"))
