"""Score pages for automated traffic, which would otherwise distort the leaderboards.

Bot traffic lacks daily seasonality, arrives in bursts and often transfers few bytes per view.
A logistic regression trained on manually reviewed pages learns the weights of these features.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    hypot,
    isnull,
    lit,
    log,
    log1p,
    max_by,
    sin,
    sqrt,
    stddev_pop,
    when,
)

from pagetally.functions.stamps import HOURS_PER_DAY, is_weekend
from pagetally.operators.ranking import top_k
from pagetally.operators.totals import prepare_time_series_rows
from pagetally.schema import PAGE_KEY, REPORT_COLUMNS, TOP_K
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table

# A label is held out for testing if its review ID is a multiple of this value.
HOLDOUT_MODULUS = 5

_REGULARIZATION = 1e-3
# The labeled set is small, so training uses few partitions, sorted to make fits reproducible.
_EXAMPLES_PER_TASK = 100_000


def get_page_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed page's latest non-null `automated` label and its train/test `split`."""
    is_holdout = F.max("review_id") % HOLDOUT_MODULUS == 0
    return (
        reviews.filter(col("automated").isNotNull())
        .groupBy(*PAGE_KEY)
        .agg(
            max_by("automated", "review_id").alias("automated"),
            when(is_holdout, "test").otherwise("train").alias("split"),
        )
    )


def automation_scores(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each viewed page's `views`, `split` and `score`, from 0 (human) to 1 (automated).

    The model is fit on the `train` split only. If that split does not contain both classes, all
    pages get the same score.
    """
    label = when(col("split") == "train", col("automated").cast("double"))
    page_stats = materialize(
        _compute_traffic_statistics(rows)
        .join(get_page_labels(reviews), list(PAGE_KEY), "left")
        .withColumn("label", label)
        .drop("automated")
        .fillna({"split": "unlabelled"}),
        "page-statistics",
    )
    num_labeled, num_automated = page_stats.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    if 0 < num_automated < num_labeled:
        features = _build_features()
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        examples = assembler.transform(page_stats.withColumns(features))
        training_examples = (
            examples.filter(col("label").isNotNull())
            .repartition(math.ceil(num_labeled / _EXAMPLES_PER_TASK), *PAGE_KEY)
            .sortWithinPartitions(*PAGE_KEY)
        )
        model = LogisticRegression(regParam=_REGULARIZATION).fit(training_examples)
        scored_pages = model.transform(examples).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored_pages = page_stats.withColumn(
            "score", lit((num_automated + 1) / (num_labeled + 2))
        )
    return scored_pages.select(*PAGE_KEY, "views", "split", "score")


def _compute_traffic_statistics(rows: DataFrame) -> DataFrame:
    """Aggregate traffic statistics per page in a single pass.

    Each row counts as a separate hour, so an hour that was loaded twice does not look like a burst.
    """
    log_views = log("views")
    log_size = log1p(when(col("bytes") >= 0, col("bytes") / col("views")))
    angle = col("hour_number") % HOURS_PER_DAY * (2 * math.pi / HOURS_PER_DAY)
    span_hours = F.max("hour_number") - F.min("hour_number") + 1
    return (
        prepare_time_series_rows(rows)
        .groupBy(*PAGE_KEY)
        .agg(
            F.sum("views").alias("views"),
            count("*").alias("hours"),
            span_hours.alias("span_hours"),
            avg(log_views).alias("level"),
            stddev_pop(log_views).alias("level_spread"),
            F.max(log_views).alias("peak"),
            avg((col("views") == 1).cast("int")).alias("single_share"),
            avg(log_size).alias("size"),
            hypot(avg(sin(angle)), avg(cos(angle))).alias("daily_rhythm"),
            avg(is_weekend("view_date").cast("int")).alias("weekend_share"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build the features, plus interactions with log(hours) because small samples are less reliable."""
    names = (
        "level",
        "level_spread",
        "peak",
        "single_share",
        "daily_rhythm",
        "weekend_share",
    )
    features = {name: col(name) for name in names} | {
        "known_size": coalesce("size", lit(0.0)),
        "size_missing": isnull("size").cast("double"),
        "density": col("hours") / col("span_hours"),
        "root_level": sqrt("level"),
        "evidence": log("hours"),
    }
    return features | {
        f"proven_{name}": feature * log("hours") for name, feature in features.items()
    }


def detect_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the automation score of every page in `data_dir`."""
    reviews = read_table(spark, data_dir, "page_reviews")
    return automation_scores(read_table(spark, data_dir, "page_views"), reviews).drop(
        "views"
    )


def human_leaders(
    rows: DataFrame, reviews: DataFrame, k: int = TOP_K, max_score: float = 0.5
) -> DataFrame:
    """Return the top `k` pages per language, excluding pages with automated traffic.

    Manual labels take precedence; unlabeled pages are excluded if they score above `max_score`.
    """
    labels = get_page_labels(reviews).drop("split")
    pages = automation_scores(rows, reviews).join(labels, list(PAGE_KEY), "left")
    is_automated = coalesce("automated", col("score") > max_score)
    return top_k(pages.filter(~is_automated).select(*REPORT_COLUMNS), k)


def top_pages_without_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages per language in `data_dir`, excluding those with automated traffic."""
    reviews = read_table(spark, data_dir, "page_reviews")
    return human_leaders(read_table(spark, data_dir, "page_views"), reviews)
