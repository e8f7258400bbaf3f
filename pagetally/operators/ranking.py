"""Top-k and ranking operators that avoid shuffling a whole language into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from pagetally.operators.joins import join_null_safe
from pagetally.operators.totals import page_totals
from pagetally.schema import TOP_K
from pagetally.sources.scratch import materialize, new_scratch_path
from pagetally.sources.sorted_files import read_sorted, write_sorted


def leaderboard_order(measure: str = "views") -> list[Column]:
    """Return the leaderboard sort order: `measure` descending with nulls last, then the title."""
    return [desc_nulls_last(measure), asc_nulls_last("name")]


def top_k(
    df: DataFrame,
    k: int = TOP_K,
    group_cols: Sequence[str] = ("lang",),
    measure: str = "views",
) -> DataFrame:
    """Keep the top `k` rows of each group and add their 1-based rank as `place`.

    Each partition is limited to `k` rows per group before the shuffle. Spark does this itself up
    to `windowGroupLimitThreshold`; for a larger `k`, the limit is applied explicitly.
    """
    order = leaderboard_order(measure)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _filter_top_k_per_partition(df, row_number(), group_cols, order, k)
    top_df = _filter_top_k(df, row_number(), group_cols, order, k)
    return top_df.withColumn("place", col("place").cast("bigint"))


def _filter_top_k(
    df: DataFrame,
    rank_expr: Column,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rank = rank_expr.over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def _filter_top_k_per_partition(
    df: DataFrame,
    rank_expr: Column,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
) -> DataFrame:
    """Keep the rows that rank in the top `k` of their group within each partition."""
    tagged_df = df.withColumn("task", spark_partition_id())
    return _filter_top_k(tagged_df, rank_expr, (*group_cols, "task"), order, k).drop(
        "task", "place"
    )


def top_pages(
    df: DataFrame, k: int = TOP_K, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` most viewed pages per language and `group_cols`.

    Views are summed before ranking, since a page can lead a day without leading any hour.
    """
    return top_k(page_totals(df, *group_cols), k, (*group_cols, "lang"))


def top_k_with_ties(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Keep every page that has one of the `k` highest distinct totals of its language.

    Any number of pages can tie, so a language's pages are never shuffled into one partition. Only
    its distinct totals are ranked together, then each partition's candidates are joined to them.
    """
    order = [desc_nulls_last("views")]
    candidates = materialize(
        _filter_top_k_per_partition(totals, dense_rank(), ["lang"], order, k), "ties"
    )
    distinct_totals = candidates.select("lang", "views").distinct()
    top_totals = _filter_top_k(distinct_totals, row_number(), ["lang"], order, k)
    return join_null_safe(candidates, top_totals, ("lang", "views"), "left_semi")


def rank_all(totals: DataFrame) -> DataFrame:
    """Add each page's row number (`place`) and dense rank (`shared_rank`) within its language.

    Pages are sorted into evenly sized files, regardless of language skew or ties. The window only
    processes one row per run of equal totals; `place` is derived from a page's offset in its run.
    """
    sorted_dir = new_scratch_path(totals.sparkSession, "ranked-pages")
    write_sorted(totals, sorted_dir, ["lang", *leaderboard_order()])
    pages = read_sorted(totals.sparkSession, sorted_dir, totals.schema)

    run_keys = ("part", "lang", "views")
    lang_window = Window.partitionBy("lang")
    views_desc = desc_nulls_last("views")
    preceding_count = F.sum("pages").over(
        lang_window.orderBy(views_desc, "part")
    ) - col("pages")
    runs = (
        pages.groupBy(*run_keys)
        .agg(count("*").alias("pages"), F.min("row_index").alias("first_index"))
        .select(
            *run_keys,
            (preceding_count - col("first_index") + 1).alias("shift"),
            dense_rank()
            .over(lang_window.orderBy(views_desc))
            .cast("bigint")
            .alias("shared_rank"),
        )
    )
    return join_null_safe(pages, materialize(runs, "rank-runs"), run_keys).select(
        *totals.columns, (col("row_index") + col("shift")).alias("place"), "shared_rank"
    )
