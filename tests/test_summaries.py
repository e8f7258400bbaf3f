"""Check that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lpad

from pagetally.analytics import summaries
from pagetally.sql_terms import COMMON_CTES
from tests.building import row_multiset, make_df, view
from tests.comparing import run_sql, sorted_rows


def generate_rows(spark, num_rows, name, views):
    """Generate rows for one language over 28 days; `name` and `views` may reference column `id`."""
    day = lpad((col("id") % 28 + 1).cast("string"), 2, "0")
    constant_cols = {"lang": lit("en"), "year": lit("2012"), "month": lit("02")}
    return spark.range(0, num_rows, numPartitions=8).withColumns(
        {
            **constant_cols,
            "day": day,
            "name": name.cast("string"),
            "views": views,
            "bytes": -views,
        }
    )


def test_approx_distinct_pages_is_within_tolerance_for_every_period(spark, any_dir):
    exact_sql = """
        SELECT period, lang, count(DISTINCT name) FROM (
            SELECT lang, name, unnest(['all', year, concat_ws('/', year, month),
                concat_ws('/', year, month, day)]) AS period FROM page_views)
        GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in sorted_rows(run_sql(exact_sql, any_dir))}
    estimates = summaries.approx_distinct_pages(spark, any_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for period, lang, pages in estimates:
        assert abs(pages - exact[period, lang]) <= max(1, 0.05 * exact[period, lang])


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    df = generate_rows(spark, 900_000, col("id") % 300_001, lit(1))
    sketches = summaries.daily_page_sketches(df)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    estimate = (
        summaries.distinct_pages_by_period(sketches)
        .filter("period = 'all'")
        .first()
        .pages
    )
    assert abs(estimate - 300_001) < 0.03 * 300_001


def test_heavy_hitters_satisfy_error_bounds(spark, any_dir):
    page_totals = sorted_rows(run_sql(f"{COMMON_CTES} FROM viewed_totals", any_dir))
    lang_totals = Counter()
    for lang, _, views in page_totals:
        lang_totals[lang] += views
    reported = {
        row[:2]: row for row in summaries.approx_heavy_pages(spark, any_dir).collect()
    }
    for lang, name, views in page_totals:
        if row := reported.pop((lang, name), None):
            assert row.lang_views == lang_totals[lang]
            assert 1000 * views >= 9 * lang_totals[lang]
            assert 0 <= 1000 * (views - row.views) <= lang_totals[lang]
        else:
            assert 100 * views < lang_totals[lang]
    assert not reported


def test_detects_heavy_hitter_missing_from_some_daily_summaries(spark):
    first_day = [view("Steady", 0, 19), *(view(f"A{n}", 0, 9) for n in range(109))]
    second_day = [view("Steady", 24, 1), *(view(f"B{n}", 24, 1) for n in range(999))]
    daily_df = summaries.daily_heavy_pages(make_df(spark, first_day + second_day))
    assert {len(row.pages or []) for row in daily_df.collect()} == {110, 0}
    assert row_multiset(summaries.heavy_pages(daily_df)) == {
        ("en", "Steady", 19, 2000): 1
    }


def assert_within_rank_error(row, values):
    target_rank = len(values) * row.percentile / 100
    tolerance = 0.001 * len(values) + 1
    min_rank = bisect_left(values, row.estimate) + 1
    max_rank = bisect_right(values, row.estimate)
    assert row.value_count == len(values)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    exact_sql = """
        SELECT lang, measure, list(n ORDER BY n)
        FROM page_views UNPIVOT (n FOR measure IN (views, bytes)) GROUP BY ALL"""
    values = {row[:2]: row[2] for row in sorted_rows(run_sql(exact_sql, any_dir))}
    estimates = summaries.approx_view_quantiles(spark, any_dir).collect()
    expected_keys = Counter(
        (*key, percentile) for key in values for percentile in (50, 90, 99)
    )
    assert Counter(row[:3] for row in estimates) == expected_keys
    for row in estimates:
        assert_within_rank_error(row, values[row[:2]])


def test_quantiles_stay_within_rank_error_beyond_sketch_capacity(spark):
    start, count = 2**60, 1_000_000
    df = generate_rows(spark, count, lit("A"), col("id") + start)
    values = {
        "views": range(start, start + count),
        "bytes": range(1 - start - count, 1 - start),
    }
    for row in summaries.hourly_quantiles(df).collect():
        assert_within_rank_error(row, values[row.measure])
