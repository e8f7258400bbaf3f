"""Forecast each language's hourly views from its daily and weekly seasonality.

Each language gets its own ridge regression of ln(1 + views) on the time of day and the day of the
week, weighted towards recent hours. All languages share the stored hours, so they share the design
matrix too, and a forecast is a weighted sum of the language's history. The weights are computed
once from the calendar; one join and one aggregation then fit and apply every model.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, lit, log1p, posexplode

from pagetally.functions.stamps import HOURS_PER_DAY, hour_from_number
from pagetally.operators.totals import prepare_time_series_rows
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table

HALF_LIFE_DAYS = 21
HALF_WEIGHT_RATIO = 1.4

_EPOCH = date(1970, 1, 1)
_DAILY_HARMONICS = 3
# Ridge penalties, expressed as the hours of data at which a coefficient is shrunk by half.
_SEASONALITY_PENALTY = 10.0
_DETAIL_PENALTY = 60.0
# Stored days on each side of the rolling median that gives an hour's expected row count.
_NEIGHBOR_DAYS = 3


def hourly_forecast(
    rows: DataFrame,
    forecast_date: date,
    half_life_days: float = HALF_LIFE_DAYS,
    half_trust_ratio: float = HALF_WEIGHT_RATIO,
) -> DataFrame:
    """Forecast each language's hourly `predicted_views` for a date, using only earlier rows.

    No hour is excluded. An hour with an outlier row count may be a duplicate or partial load, so it
    is downweighted: by half when the count is off by a factor of `half_trust_ratio` either way.
    """
    history = materialize(
        prepare_time_series_rows(rows)
        .filter(col("view_date") < forecast_date)
        .groupBy("lang", "hour_number")
        .agg(log1p(F.sum("views")).alias("log_views"), count("*").alias("row_count")),
        "language-hours",
    )
    calendar = (
        history.groupBy("hour_number")
        .agg(F.sum("row_count").alias("row_count"))
        .toArrow()
    )
    hours, row_counts = (
        calendar[column].to_numpy() for column in ("hour_number", "row_count")
    )
    start_hour = (forecast_date - _EPOCH).days * HOURS_PER_DAY
    target_hours = start_hour + np.arange(HOURS_PER_DAY)
    weights = []
    if len(hours):
        recency = 0.5 ** ((hours.max() - hours) / HOURS_PER_DAY / half_life_days)
        deviation = np.log(
            row_counts / _expected_row_counts(hours, row_counts)
        ) / np.log(half_trust_ratio)
        weights = _compute_forecast_weights(
            hours, recency / (1 + deviation**2), target_hours
        )
    weights_df = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "hour_number": hours,
                "weights": pa.array(list(weights), pa.list_(pa.float64())),
            }
        )
    )

    return (
        history.join(weights_df, "hour_number")
        .select(
            "lang", "log_views", posexplode("weights").alias("hour_of_day", "weight")
        )
        .groupBy("lang", "hour_of_day")
        .agg(F.sum(col("weight") * col("log_views")).alias("log_forecast"))
        .select(
            "lang",
            hour_from_number(col("hour_of_day") + start_hour).alias("clock_hour"),
            greatest(expm1("log_forecast"), lit(0.0)).alias("predicted_views"),
        )
    )


def _compute_forecast_weights(
    hours: np.ndarray, sample_weights: np.ndarray, target_hours: np.ndarray
) -> np.ndarray:
    """Return the weight of each stored hour (row) in the forecast for each target hour (column)."""
    design, penalties = _build_design_matrix(hours)
    weighted_design = design * sample_weights[:, None]
    normal_matrix = design.T @ weighted_design + np.diag(penalties)
    return weighted_design @ np.linalg.solve(
        normal_matrix, _build_design_matrix(target_hours)[0].T
    )


def _expected_row_counts(hours: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Estimate row counts with a rolling median per hour of day, which tracks real growth."""
    expected = np.empty(len(hours))
    sorted_indices = np.argsort(hours)
    for hour_of_day in range(HOURS_PER_DAY):
        hour_indices = sorted_indices[
            hours[sorted_indices] % HOURS_PER_DAY == hour_of_day
        ]
        for day, index in enumerate(hour_indices):
            window_indices = hour_indices[
                max(day - _NEIGHBOR_DAYS, 0) : day + _NEIGHBOR_DAYS + 1
            ]
            expected[index] = np.median(row_counts[window_indices])
    return expected


def _build_design_matrix(hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix for the given epoch hours and the ridge penalty of each column."""
    angles = np.outer(hours % HOURS_PER_DAY, np.arange(1, _DAILY_HARMONICS + 1))
    angles = 2 * np.pi * angles / HOURS_PER_DAY
    fourier_terms = np.hstack([np.sin(angles), np.cos(angles)])
    weekday = (hours // HOURS_PER_DAY + _EPOCH.weekday()) % 7
    is_weekend = (weekday >= 5)[:, None]
    terms = (
        (np.ones((len(hours), 1)), 0.0),
        (fourier_terms, _SEASONALITY_PENALTY),
        (is_weekend, _SEASONALITY_PENALTY),
        (fourier_terms * is_weekend, _DETAIL_PENALTY),
        (np.eye(7)[weekday], _DETAIL_PENALTY),
    )
    penalties = [np.full(block.shape[1], penalty) for block, penalty in terms]
    return np.hstack([block for block, _ in terms]), np.concatenate(penalties)


def forecast_language_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each language's hourly views for 8 January 2012 from earlier rows in `data_dir`."""
    return hourly_forecast(read_table(spark, data_dir, "page_views"), date(2012, 1, 8))
