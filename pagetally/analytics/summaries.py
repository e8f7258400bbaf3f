"""Approximate distinct counts, heavy hitters and quantiles from bounded-size summaries.

Daily summaries are written once and merged to answer queries over longer periods, at a cost
independent of the number of pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
)

from pagetally.functions.numbers import integer_divide, decimal_multiply
from pagetally.functions.stamps import period_name
from pagetally.operators.joins import join_lookup, join_null_safe
from pagetally.operators.totals import page_totals, total_views, filter_positive_views
from pagetally.schema import DAY_COLUMNS, REPORT_COLUMNS
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
# A daily summary keeps pages with more than 1/capacity of their language's views.
HEAVY_HITTER_CAPACITY = 1000
# KLL sketch size that gives a normalized rank error of about 0.02%.
KLL_SIZE = 16384

# Each scan task emits a sketch per language, too many to merge in one task, so pre-merge in groups.
_SKETCH_MERGE_GROUPS = 1024
_DAY_AND_LANGUAGE = (*DAY_COLUMNS, "lang")


def daily_page_sketches(rows: DataFrame, precision: int = HLL_PRECISION) -> DataFrame:
    """Build a HyperLogLog `sketch` of titles per day and language."""
    # Hash the titles first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), precision)
    return rows.groupBy(*_DAY_AND_LANGUAGE).agg(sketch.alias("sketch"))


def distinct_pages_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each language's distinct `pages` for every day, month and year, and for all time."""
    periods = array(
        *(period_name(*DAY_COLUMNS[:depth]) for depth in range(len(DAY_COLUMNS) + 1))
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", "lang")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("pages"))
    )


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pages per language and period using materialized daily sketches."""
    sketches = daily_page_sketches(read_table(spark, data_dir, "page_views"))
    return distinct_pages_by_period(materialize(sketches, "page-sketches"))


def daily_heavy_pages(rows: DataFrame, slots: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Build a heavy-hitter summary per day and language.

    `lang_views` is the exact total, and `pages` lists the pages with more than 1/`slots` of it.
    Fewer than `slots` pages can qualify. An omitted page is undercounted by at most that share of
    the day's views, so the same error bound holds over any set of days.
    """
    totals = page_totals(filter_positive_views(rows), *DAY_COLUMNS)
    # A second scan without the title column is cheaper than reshuffling the page totals.
    lang_totals = total_views(
        filter_positive_views(rows), *_DAY_AND_LANGUAGE
    ).withColumnRenamed("views", "lang_views")
    lang_days = materialize(lang_totals, "language-days")
    heavy_hitters = (
        join_lookup(totals, lang_days, _DAY_AND_LANGUAGE)
        .filter(col("views") > integer_divide(col("lang_views"), slots))
        .groupBy(*_DAY_AND_LANGUAGE)
        .agg(collect_list(struct("name", "views")).alias("pages"))
    )
    return join_null_safe(lang_days, heavy_hitters, _DAY_AND_LANGUAGE, "left")


def heavy_pages(
    summaries: DataFrame, min_share: float = 0.01, slots: int = HEAVY_HITTER_CAPACITY
) -> DataFrame:
    """Find all pages with at least `min_share` of their language's views over the summarized days.

    `views` is undercounted by at most 1/`slots` of `lang_views`. Pages that fall below the
    threshold by no more than that margin may be included as false positives.
    """
    if min_share * slots <= 1:
        raise ValueError(
            f"summaries with {slots} slots cannot find a share of {min_share}"
        )
    lang_totals = summaries.groupBy("lang").agg(F.sum("lang_views").alias("lang_views"))
    candidates = page_totals(summaries.select("lang", inline("pages")))
    return (
        join_null_safe(candidates, lang_totals, ["lang"])
        .filter(
            decimal_multiply("views", slots)
            >= decimal_multiply("lang_views", min_share * slots - 1)
        )
        .select(*REPORT_COLUMNS, "lang_views")
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least 1% of their language's views using materialized daily summaries."""
    summaries = daily_heavy_pages(read_table(spark, data_dir, "page_views"))
    return heavy_pages(materialize(summaries, "heavy-pages"))


def hourly_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of hourly `views` and `bytes` per language.

    KLL sketches store the values as bigints, so each `estimate` is an observed value.
    """
    measures = ("views", "bytes")
    sketches = (
        rows.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("lang", "merger")
        .agg(
            *(
                kll_sketch_agg_bigint(measure, KLL_SIZE).alias(measure)
                for measure in measures
            )
        )
        .groupBy("lang")
        .agg(
            *(
                kll_merge_agg_bigint(measure, KLL_SIZE).alias(measure)
                for measure in measures
            )
        )
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    return (
        sketches.unpivot("lang", list(measures), "measure", "sketch")
        .withColumn("value_count", kll_sketch_get_n_bigint("sketch"))
        .filter(col("value_count") > 0)
        .select("*", posexplode(estimates).alias("index", "estimate"))
        .withColumn("percentile", lit(list(percentiles))[col("index")])
        .select("lang", "measure", "percentile", "value_count", "estimate")
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of hourly counts per language in `data_dir`."""
    return hourly_quantiles(read_table(spark, data_dir, "page_views"))
