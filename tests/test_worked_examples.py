"""Test analytics on small datasets with hand-computed expected results and non-default parameters."""

import statistics
from datetime import date

import pytest

from pagetally.analytics.across_languages import title_overlaps
from pagetally.analytics.board_history import daily_movements, hourly_streaks
from pagetally.analytics.periods import rolling_leaders
from pagetally.analytics.popularity import concentration, power_law_fits
from pagetally.analytics.series import daily_series, leader_correlations, title_by_hour
from pagetally.analytics.spellings import article_leaders
from pagetally.analytics.store_audits import coverage_gaps
from pagetally.analytics.traffic import full_day_estimates
from pagetally.analytics.trends import daily_gainers, daily_spikes, daily_turnover
from pagetally.sources.tables import SCHEMAS, read_table
from tests.building import at, row_multiset, make_df, view


def january(day):
    return date(2012, 1, day)


def days(name, views_by_day, lang="en"):
    return [
        view(name, 24 * (day - 1), views, lang) for day, views in views_by_day.items()
    ]


def hours(name, *views):
    return [view(name, hour, count) for hour, count in enumerate(views)]


def test_daily_gainers_skips_day_after_gap(spark):
    df = make_df(spark, days("A", {1: 5, 2: 9, 4: 99}) + days("B", {2: 3}))
    assert row_multiset(daily_gainers(df, k=1)) == {
        (january(2), "en", "A", 9, 5, 4, 1): 1
    }


def test_zero_view_days_lower_spike_baseline(spark):
    steady_rows = days("Steady", dict.fromkeys(range(1, 9), 10))
    sparse_rows = days("Sparse", {1: 4, 3: 6, 5: 7, 7: 9, 8: 9})
    spikes_df = daily_spikes(
        make_df(spark, steady_rows + sparse_rows), min_views=9, factor=2.2
    )
    assert row_multiset(spikes_df) == {(january(8), "en", "Sparse", 9, 4): 1}


def test_daily_turnover_counts_page_as_returning_after_missing_day(spark):
    df = make_df(spark, days("A", {1: 1, 2: 1, 4: 1}) + days("B", {4: 1}))
    assert set(row_multiset(daily_turnover(df).drop("lang"))) == {
        (january(1), 1, 1, 0, 0, 1),
        (january(2), 1, 0, 1, 0, 1),
        (january(4), 2, 1, 0, 1, 2),
    }


def test_rolling_window_uses_calendar_days(spark):
    df = make_df(spark, days("A", {1: 5}) + days("B", {2: 2, 3: 2, 5: 1}))
    leaders = row_multiset(
        rolling_leaders(df, days=2, k=1), "end_date", "name", "views"
    )
    expected = [(1, "A", 5), (2, "A", 5), (3, "B", 4), (5, "B", 1)]
    assert set(leaders) == {
        (january(day), name, views) for day, name, views in expected
    }


def test_daily_movements_classifies_all_movement_types(spark):
    views = {
        "Same": (9, 9),
        "Down": (8, 6),
        "Up": (7, 7),
        "Left": (6, 1),
        "Entered": (1, 5),
    }
    rows = [
        row
        for name, (old, new) in views.items()
        for row in days(name, {1: old, 2: new})
    ]
    movements = row_multiset(
        daily_movements(make_df(spark, rows), k=4), "name", "movement"
    )
    assert set(movements) == {(name, name.lower()) for name in views}


def test_streak_spans_missing_hour_but_ends_when_page_leaves_top_k(spark):
    df = make_df(spark, hours("A", 5, 0, 5, 1, 5) + hours("B", 0, 0, 0, 2))
    assert set(
        row_multiset(
            hourly_streaks(df, k=1), "name", "first_hour", "last_hour", "hours"
        )
    ) == {
        ("A", at(0), at(2), 2),
        ("B", at(3), at(3), 1),
        ("A", at(4), at(4), 1),
    }


def test_series_zero_fill_periods_without_views_and_skip_coverage_gaps(spark):
    df = make_df(spark, days("A", {2: 3, 5: 3}) + days("B", {1: 1, 4: 1, 9: 2}))
    (page,) = daily_series(df).filter("name = 'A'").collect()
    assert page[2:] == (6, january(2), [0, 3, 0, 3, 0])
    hourly_rows = title_by_hour(df, "A").orderBy("clock_hour").collect()
    assert [row.running_views for row in hourly_rows] == [0, 3, 3, 6, 6]


def test_correlations_handle_large_counts_and_constant_series(spark):
    offset = 2**60
    rows = (
        hours("A", offset + 1, offset + 2, offset + 3)
        + hours("B", 2, 1, 0)
        + hours("C", 7, 7, 7)
    )
    actual = {
        row[1:3]: row[3:] for row in leader_correlations(make_df(spark, rows)).collect()
    }
    anticorrelated = (2, pytest.approx(-1))
    assert actual == {
        ("A", "B"): anticorrelated,
        ("A", "C"): (3, None),
        ("B", "C"): (2, None),
    }


def test_concentration_and_fit_on_exact_power_law(spark):
    df = make_df(spark, [view(f"P{rank}", 0, 12 // rank) for rank in (1, 2, 3, 4)])
    assert concentration(df).first()[1:] == (4, 25, 4, 12, 3, pytest.approx(0.29))
    fit = power_law_fits(df).first()
    assert (fit.exponent, fit.r_squared) == pytest.approx((1, 1))


def test_overlap_union_includes_unshared_titles_and_excludes_main_page(spark):
    titles = {
        "de": ["A", "B", "Main_Page"],
        "en": ["A", "C", "D", "Main_Page"],
        "fr": ["E"],
    }
    df = make_df(
        spark, [view(name, 0, 1, lang) for lang in titles for name in titles[lang]]
    )
    assert row_multiset(title_overlaps(df)) == {("de", "en", 1, 0.25): 1}


def test_coverage_gap_across_year_boundary_counts_distinct_listed_hours(spark):
    timestamps = [
        "20111231-230000",
        "20111231-230001",
        "20120101-020000",
        "20120101-090000",
    ]
    dump_files_df = make_df(
        spark, [(f"pagecounts-{s}", at(9)) for s in timestamps], SCHEMAS["dump_files"]
    )
    df = make_df(spark, [view("A", -2, None), view("A", 2, -1)])
    assert row_multiset(coverage_gaps(df, dump_files_df)) == {(at(-1), at(1), 3, 1): 1}


def test_full_day_estimate_imputes_missing_peak_hour(spark):
    rows = [
        view("A", hour, 77 if hour % 24 == 20 else 1)
        for hour in range(72)
        if hour != 44
    ]
    (estimate,) = (
        full_day_estimates(make_df(spark, rows)).filter("sound_hours < 24").collect()
    )
    assert estimate == (january(2), "en", 23, 23, pytest.approx(100))


def test_article_leaders_merges_title_variants_before_ranking(spark):
    views = {"Rival": 8, "Café": 3, "Caf%C3%A9": 3, "Coffee_house": 3}
    df = make_df(spark, [view(name, 0, count) for name, count in views.items()])
    redirects_df = make_df(
        spark, [("en", "Coffee_house", "Caf%C3%A9")], SCHEMAS["page_redirects"]
    )
    assert row_multiset(article_leaders(df, redirects_df, k=1)) == {
        ("en", "Café", 9, 1): 1
    }


def test_canonical_title_redirect_takes_precedence_for_all_variants(spark):
    views = {"Café": 3, "Caf%C3%A9": 4, "Coffee_house": 5}
    df = make_df(spark, [view(name, 0, count) for name, count in views.items()])
    targets = {
        "Café": "Coffee%20house",
        "Caf%c3%a9": "Bar",
        "Coffee house": "Coffee_house",
    }
    redirects_df = make_df(
        spark, [("en", *pair) for pair in targets.items()], SCHEMAS["page_redirects"]
    )
    assert row_multiset(article_leaders(df, redirects_df)) == {
        ("en", "Coffee_house", 12, 1): 1
    }


def test_partial_hour_estimate_is_at_least_observed_views(spark):
    rows = [
        view(name, hour, 1)
        for name in "ABCD"
        for hour in range(72)
        if hour not in (30, 31)
    ]
    rows += [view("A", 30, 500), view("A", 31, 1)]
    (estimate,) = (
        full_day_estimates(make_df(spark, rows)).filter("sound_hours < 24").collect()
    )
    assert estimate == (january(2), "en", 22, 88 + 501, pytest.approx(88 + 500 + 4))


def test_median_estimate_error_with_missing_hours_is_below_ten_percent(
    spark, large_dir
):
    def get_estimates_by_lang(df):
        estimates = full_day_estimates(df).filter("view_date = '2012-01-04'").collect()
        return {row.lang: row.estimated_views for row in estimates}

    df = read_table(spark, large_dir, "page_views")
    baseline = get_estimates_by_lang(df)
    with_gap = get_estimates_by_lang(
        df.filter("day <> '04' OR hour NOT BETWEEN '16' AND '22'")
    )
    top_langs = sorted(baseline, key=baseline.get)[-20:]
    assert (
        statistics.median(
            abs(with_gap[lang] / baseline[lang] - 1) for lang in top_langs
        )
        < 0.1
    )
    assert full_day_estimates(df).filter("estimated_views < views").isEmpty()
