"""Test ranking, row numbering and arithmetic against brute force, including on skewed data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from pagetally.analytics.rankings import query_page_totals
from pagetally.functions.numbers import greatest_common_divisor, overflow_safe_sum
from pagetally.operators.joins import join_lookup
from pagetally.operators.ranking import rank_all, top_k, top_k_with_ties
from pagetally.operators.repeating import repeat_rows
from pagetally.operators.totals import page_totals
from pagetally.schema import REPORT_SCHEMA
from pagetally.sources.sorted_files import (
    read_with_row_numbers,
    read_sorted,
    write_sorted,
)
from tests.building import row_multiset, make_df, view
from tests.comparing import physical_plan


def skewed_totals():
    rng = random.Random(1)
    langs = ["en"] * 8 + ["af", None]
    views = [1] * 12 + [2, 2, 3, 50, -1, None]
    return [(rng.choice(langs), f"P{i}", rng.choice(views)) for i in range(3000)]


def reference_ranking(totals):
    for lang in {row[0] for row in totals}:
        pages = [row for row in totals if row[0] == lang]
        pages.sort(key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
        distinct_views = list(dict.fromkeys(row[2] for row in pages))
        for row_number, row in enumerate(pages, 1):
            yield (*row, row_number, distinct_views.index(row[2]) + 1)


def test_top_k_breaks_cutoff_ties_by_title_or_includes_all_ties(spark):
    tied_rows = [("af", f"P{i:02}", 1) for i in range(1, 13)]
    totals_df = make_df(spark, [("af", "Top", 9), *reversed(tied_rows)], REPORT_SCHEMA)
    assert set(row_multiset(top_k(totals_df), "lang", "name", "views")) == {
        ("af", "Top", 9),
        *tied_rows[:9],
    }
    assert top_k_with_ties(totals_df).count() == 13
    assert top_k_with_ties(totals_df, k=1).count() == 1


@pytest.mark.parametrize("k", [1, 10, 1000, 1500])
def test_top_k_does_not_depend_on_partitioning(spark, many_tasks, k):
    totals = skewed_totals()
    expected = {row[:4] for row in reference_ranking(totals) if row[3] <= k}
    assert (
        set(
            row_multiset(top_k(make_df(spark, totals, REPORT_SCHEMA).repartition(5), k))
        )
        == expected
    )


def test_ranks_are_contiguous_across_partitions(spark, many_tasks):
    totals = skewed_totals()
    assert row_multiset(rank_all(make_df(spark, totals, REPORT_SCHEMA))) == Counter(
        reference_ranking(totals)
    )


def test_sort_distributes_skewed_key_across_partitions(spark, many_tasks, output):
    df = spark.range(0, 8000, numPartitions=16).select(
        (col("id") % 10 == 0).alias("rare")
    )
    write_sorted(df, output, ["rare"])
    assert (
        max(row_multiset(read_sorted(spark, output, "rare boolean"), "part").values())
        < 2000
    )
    actual = dict(
        read_with_row_numbers(spark, output, "rare boolean")
        .select("place", "rare")
        .collect()
    )
    assert actual == {row_number: row_number > 7200 for row_number in range(1, 8001)}


@pytest.mark.parametrize(
    "limit, strategy", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_join_is_broadcast_or_salted_based_on_size(
    spark, many_tasks, limit, strategy
):
    lang = when(col("id") > 1, "en").when(col("id") == 1, "af").alias("lang")
    df = spark.range(0, 4002, numPartitions=16).select(lang)
    lookup_df = make_df(spark, [("en", 1), (None, 2)], "lang string, code bigint")
    joined_df = join_lookup(df, lookup_df, ["lang"], "left", max_broadcast_bytes=limit)
    assert strategy in physical_plan(joined_df)
    assert row_multiset(joined_df) == {("en", 1): 4000, (None, 2): 1, ("af", None): 1}
    assert max(row_multiset(joined_df.select(spark_partition_id())).values()) < 2000


def test_rows_are_repeated_across_blocks(spark):
    df = make_df(spark, [(1,), (4,), (5,), (11,)], "n bigint")
    expected = Counter((n, copy) for n in (1, 4, 5, 11) for copy in range(1, n + 1))
    assert row_multiset(repeat_rows(df, "n", block_rows=4)) == expected


def test_greatest_common_divisor_handles_worst_case_input(spark):
    consecutive_fibonacci = [4660046610375530309, 7540113804746346429]
    cases = [[7], [4, 6], [6, 10, 15], [3 * 2**40, 9 * 2**20], consecutive_fibonacci]
    counts_df = make_df(spark, [(case,) for case in cases], "counts array<bigint>")
    for case, divisor in counts_df.select(
        "*", greatest_common_divisor(col("counts"))
    ).collect():
        assert divisor == math.gcd(*case)


def test_page_totals_raises_on_bigint_overflow_but_safe_sum_does_not(spark):
    df = make_df(
        spark, [view("A", 0, views) for views in (2**63 - 1, 2**63 - 1, -5, None)]
    )
    assert df.agg(overflow_safe_sum("views")).first()[0] == 2**64 - 7
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        page_totals(df).collect()


def test_totals_view_is_replaced_and_supports_subqueries(spark):
    query = "SELECT name FROM totals WHERE views = (SELECT max(views) FROM totals)"
    for top_page in ("A", "B"):
        df = make_df(
            spark, [view(top_page, 0, 2), view(top_page, 1, 2), view("C", 0, 3)]
        )
        assert row_multiset(query_page_totals(df, query, view="totals")) == {
            (top_page,): 1
        }
