"""Forecast every page's views for a day.

Most pages have too few views for their own model, so one regression is trained on all of them. For
each stored date, a training example pairs a page's prior history with its views on that date.
Histories are summarized as exponentially weighted moving averages (EWMAs) of ln(1 + views).
"""

from datetime import date
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    expm1,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from pagetally.functions.evaluation import evaluated_once
from pagetally.functions.stamps import is_weekend
from pagetally.operators.timeline import join_on_date
from pagetally.operators.totals import page_totals, prepare_time_series_rows
from pagetally.schema import PAGE_KEY
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table

# Half-life of each EWMA in days. `regularity` is the fraction of days with any views.
_HALF_LIVES = {"recent": 2, "long_term": 14, "regularity": 14}
# Half-life of a training example's sample weight, in stored dates.
_EXAMPLE_HALF_LIFE = 7
# Ridge penalty, in examples. It shrinks the forecast towards the page's long-term mean.
_RIDGE_PENALTY = 10.0


def daily_forecast(rows: DataFrame, forecast_date: date) -> DataFrame:
    """Return `predicted_views` for a date and `previous_views` for each page seen before it.

    Uses all rows before `forecast_date` and none on or after it.
    """
    past_df = prepare_time_series_rows(rows).filter(col("view_date") < forecast_date)
    daily_df = materialize(page_totals(past_df, "view_date"), "daily-totals")
    stored_dates = sorted(
        row.view_date for row in daily_df.select("view_date").distinct().collect()
    )
    calendar = _build_calendar(rows.sparkSession, [*stored_dates, forecast_date])
    histories = materialize(
        _build_page_histories(daily_df, calendar, len(stored_dates)), "page-histories"
    )
    examples = _build_examples(histories, calendar)

    is_training = col("position") < len(stored_dates)
    features = _build_features()
    weight = F.pow(0.5, (len(stored_dates) - col("position")) / _EXAMPLE_HALF_LIFE)
    residual = col("outcome") - col("long_term")
    coefficients = _fit_ridge(examples.filter(is_training), features, residual, weight)
    prediction = sum(
        (coef * x for coef, x in zip(coefficients, features)), col("long_term")
    )

    # A linear model can overshoot on outliers, so cap at roughly three times the page's daily peak.
    clipped = least(greatest(prediction, lit(0.0)), col("best_day") + 1)
    inference_df = examples.filter(~is_training)
    return inference_df.select(
        *PAGE_KEY, "previous_views", expm1(clipped).alias("predicted_views")
    )


def _build_calendar(spark: SparkSession, dates: list[date]) -> DataFrame:
    """Return each date's `position` and, for each EWMA, the total weight of the preceding dates."""
    columns = {"view_date": dates, "position": pa.array(range(len(dates)), pa.int32())}
    for name, half_life in _HALF_LIVES.items():
        weight_sums = [0.0, 1.0]
        for previous_day, day in pairwise(dates):
            weight_sums.append(
                weight_sums[-1] * 0.5 ** ((day - previous_day).days / half_life) + 1
            )
        columns[f"{name}_days"] = weight_sums[:-1]
    return spark.createDataFrame(
        pa.table({**columns, "last_stored": [dates[0], *dates[:-1]]})
    )


def _apply_decay(total: Column, days: Column, name: str) -> Column:
    return total * F.pow(0.5, days / _HALF_LIVES[name])


def _build_page_histories(
    daily_df: DataFrame, calendar: DataFrame, last_position: int
) -> DataFrame:
    """Return one row per page and date with views, with its decayed sums and next such position."""

    def append_decayed_sums(acc: Column, day: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        log_views = log1p(day["views"])
        gap_days = datediff(day["view_date"], previous["seen"])
        fields = {
            "seen": day["view_date"],
            "best_day": greatest(previous["best_day"], log_views),
        }
        for name in _HALF_LIVES:
            decayed_sum = coalesce(
                _apply_decay(previous[name], gap_days, name), lit(0.0)
            )
            fields[name] = decayed_sum + (1 if name == "regularity" else log_views)
        return array_append(
            acc, struct(*(value.alias(n) for n, value in fields.items()))
        )

    def build_history_record(day: Column, index: Column) -> Column:
        next_day = get("days", index + 1)
        end_position = coalesce(next_day["position"], lit(last_position))
        return (
            col("sums")[index]
            .withField("views", day["views"])
            .withField("since", day["position"] + 1)
            .withField("until", end_position)
            .withField("next_views", next_day["views"])
        )

    fields_ddl = ", ".join(f"{name}: double" for name in ("best_day", *_HALF_LIVES))
    empty_sums = array().cast(f"array<struct<seen: date, {fields_ddl}>>")
    return (
        join_on_date(daily_df, calendar.select("view_date", "position"))
        .repartition(*PAGE_KEY)
        .groupBy(*PAGE_KEY)
        .agg(
            sort_array(collect_list(struct("position", "view_date", "views"))).alias(
                "days"
            )
        )
        .withColumn(
            "sums", evaluated_once(aggregate("days", empty_sums, append_decayed_sums))
        )
        .select(*PAGE_KEY, inline(transform("days", build_history_record)))
    )


def _build_examples(histories: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build an example and `outcome` per page for each date after its first, without a shuffle."""
    age_days = datediff("last_stored", "seen")
    means = {
        name: _apply_decay(col(name), age_days, name) / col(f"{name}_days")
        for name in _HALF_LIVES
    }
    previous_views = when(datediff("view_date", "seen") == 1, col("views")).otherwise(0)
    outcome = when(col("position") == col("until"), log1p("next_views")).otherwise(0.0)
    return (
        histories.withColumn("position", explode(sequence("since", "until")))
        # The calendar has one row per date, so it is small enough to broadcast.
        .join(broadcast(calendar), "position").withColumns(
            {**means, "previous_views": previous_views, "outcome": outcome}
        )
    )


def _build_features() -> list[Column]:
    """Build the features. Interactions with `regularity` separate steady traffic from spikes."""
    base_features = [log1p("previous_views"), *map(col, ("best_day", *_HALF_LIVES))]
    weekend = when(is_weekend("view_date"), col("long_term")).otherwise(0.0)
    return [
        lit(1.0),
        weekend,
        *base_features,
        *(x * col("regularity") for x in base_features),
    ]


def _fit_ridge(
    rows: DataFrame, features: list[Column], label: Column, weight: Column
) -> list[float]:
    """Solve the ridge normal equations in one pass over the data. Empty input gives all zeros."""
    values = [
        (value * sqrt(weight)).alias(f"x{n}")
        for n, value in enumerate([*features, label])
    ]
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    products = (f"coalesce(sum(x{i} * x{j}), 0)" for i, j in pairs)
    gram_matrix = np.zeros((len(values), len(values)))
    for (i, j), total in zip(pairs, rows.select(*values).selectExpr(*products).first()):
        gram_matrix[i, j] = gram_matrix[j, i] = total
    normal_matrix = gram_matrix[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(features))
    return np.linalg.solve(normal_matrix, gram_matrix[:-1, -1]).tolist()


def forecast_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every page's views for 8 January 2012 from earlier rows in `data_dir`."""
    return daily_forecast(read_table(spark, data_dir, "page_views"), date(2012, 1, 8))
