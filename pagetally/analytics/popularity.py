"""Distribution of views between the head and the long tail of each language.

Pages are grouped by view total instead of being sorted individually. A language with S views has
fewer than sqrt(2S) distinct totals, so its window partition stays small.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from pagetally.functions.numbers import integer_divide
from pagetally.operators.repeating import repeat_rows
from pagetally.operators.totals import page_totals, filter_positive_views
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES


def _view_count_distribution(rows: DataFrame) -> DataFrame:
    """Count pages (`tied`) per language and `total`, with sums over higher and over all totals."""
    running_window = Window.partitionBy("lang").orderBy(desc("total"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tied = col("tied")
    group_views = col("total") * tied
    return (
        page_totals(filter_positive_views(rows))
        .groupBy("lang", col("views").alias("total"))
        .agg(count("*").alias("tied"))
        .withColumns(
            {
                "pages_above": F.sum(tied).over(running_window) - tied,
                "views_above": F.sum(group_views).over(running_window) - group_views,
                "pages": F.sum(tied).over(full_window),
                "views": F.sum(group_views).over(full_window),
            }
        )
    )


def concentration(rows: DataFrame) -> DataFrame:
    """Compute the exact median and p99, pages covering 80% of views, and Gini per language."""
    total, tied, pages, views = map(col, ("total", "tied", "pages", "views"))
    pages_above = col("pages_above")

    def percentile(percent: int) -> Column:
        return F.min(when((pages - pages_above) * 100 >= pages * percent, total))

    views_needed = views - integer_divide(views, 5) - col("views_above")
    pages_needed = when(
        views_needed > 0, least(tied, integer_divide(views_needed - 1, total) + 1)
    )
    # Over a group of tied pages, the Gini weights 2i - n - 1 sum to group size * (below - above).
    gini_weight = (pages - tied - 2 * pages_above).cast("decimal(18,0)")
    gini_numerator = F.sum((total * tied).cast("decimal(19,0)") * gini_weight)
    return (
        _view_count_distribution(rows)
        .groupBy("lang", "pages", "views")
        .agg(
            percentile(50).alias("median_views"),
            percentile(99).alias("p99_views"),
            F.sum(pages_needed).alias("pages_for_80"),
            (gini_numerator.cast("double") / pages / views).alias("gini"),
        )
    )


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-view concentration metrics for each language in `data_dir`."""
    return concentration(read_table(spark, data_dir, "page_views"))


CONCENTRATION_SQL = f"""{COMMON_CTES},
numbered AS (
    SELECT lang, views::HUGEINT AS x, row_number() OVER ascending AS i,
        sum(views) OVER ascending AS up_to_here,
        count(*) OVER (PARTITION BY lang) AS n, sum(views) OVER (PARTITION BY lang) AS s
    FROM viewed_totals WINDOW ascending AS (PARTITION BY lang ORDER BY views, name))
SELECT lang, n AS pages, s::BIGINT AS views,
    (max(x) FILTER (i = (n + 1) // 2))::BIGINT AS median_views,
    (max(x) FILTER (i = (99 * n + 99) // 100))::BIGINT AS p99_views,
    count(*) FILTER (5 * (s - up_to_here) < 4 * s) AS pages_for_80,
    sum((2 * i - n - 1) * x) / (n * s) AS gini
FROM numbered GROUP BY lang, n, s
"""


def power_law_fits(rows: DataFrame) -> DataFrame:
    """Fit ln(views) = intercept - exponent * ln(rank) per language, weighting pages equally.

    A language whose pages all have the same total has no slope and is excluded.
    """
    distribution = _view_count_distribution(rows).filter(col("tied") < col("pages"))
    log_views = log("total")
    log_rank = log(col("pages_above") + col("copy"))
    return (
        repeat_rows(distribution.select("lang", "total", "pages_above", "tied"), "tied")
        .groupBy("lang")
        .agg(
            count("*").alias("pages"),
            (-regr_slope(log_views, log_rank)).alias("exponent"),
            regr_intercept(log_views, log_rank).alias("intercept"),
            regr_r2(log_views, log_rank).alias("r_squared"),
        )
    )


def fit_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law of views against rank for each language in `data_dir`."""
    return power_law_fits(read_table(spark, data_dir, "page_views"))


POWER_LAW_FITS_SQL = f"""{COMMON_CTES},
points AS (
    SELECT lang, views, ln(views) AS y,
        ln(row_number() OVER (PARTITION BY lang ORDER BY views DESC)) AS x
    FROM viewed_totals)
SELECT lang, count(*) AS pages, -regr_slope(y, x) AS exponent,
    regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM points GROUP BY lang HAVING min(views) < max(views)
"""
