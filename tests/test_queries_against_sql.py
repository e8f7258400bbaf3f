"""Check SQL-expressible queries against DuckDB on realistic, edge-case and empty tables."""

import re

import pytest

from pagetally.analytics import (
    across_languages,
    board_history,
    dump_audits,
    extracts,
    namespaces,
    periods,
    popularity,
    rankings,
    series,
    spellings,
    store_audits,
    traffic,
    trends,
)
from pagetally.plans import checked_ingest, daily_totals, exports, reports
from tests.comparing import (
    assert_matches_sql,
    assert_same_table,
    physical_plan,
    run_sql,
)

REFERENCE_SQL_BY_QUERY = {
    across_languages.cross_language_titles: across_languages.SHARED_TITLES_SQL,
    across_languages.language_title_overlap: across_languages.TITLE_OVERLAPS_SQL,
    board_history.leaderboard_changes: board_history.DAILY_MOVEMENTS_SQL,
    board_history.leaderboard_streaks: board_history.HOURLY_STREAKS_SQL,
    checked_ingest.ingest_strict: checked_ingest.FILE_VALIDATION_SQL,
    checked_ingest.ingest_with_quarantine: checked_ingest.QUARANTINED_LINES_SQL,
    daily_totals.merge_daily_totals: daily_totals.MERGED_DAILY_TOTALS_SQL,
    dump_audits.compare_title_filters: dump_audits.TITLE_RULE_VERDICTS_SQL,
    dump_audits.diff_redelivered_hours: dump_audits.REDELIVERY_DIFFERENCES_SQL,
    dump_audits.quote_handling_audit: dump_audits.QUOTING_DIFFERENCES_SQL,
    dump_audits.validate_dump_names: dump_audits.CHECKED_NAMES_SQL,
    exports.csv_backslash_quoting: exports.BACKSLASH_LINES_SQL,
    exports.export_page_totals: exports.DUMP_PAGE_TOTALS_SQL,
    extracts.filter_colon: extracts.LINES_WITHOUT_COLON_SQL,
    extracts.filter_custom_predicate: extracts.FULL_PAGE_LOADS_SQL,
    extracts.filter_languages: extracts.CHOSEN_LANGUAGES_SQL,
    extracts.filter_prefixes: extracts.LINES_WITHOUT_PREFIX_SQL,
    extracts.filter_titles_by_pattern: extracts.LINES_MISSING_PATTERN_SQL,
    namespaces.namespace_traffic: namespaces.TRAFFIC_BY_KIND_SQL,
    namespaces.top_pages_local_namespaces: namespaces.TOP_ARTICLES_SQL,
    periods.top_pages_every_period: periods.PERIOD_LEADERS_SQL,
    periods.top_pages_hour_range: periods.RANGE_LEADERS_SQL,
    periods.top_pages_rolling_week: periods.ROLLING_LEADERS_SQL,
    popularity.fit_popularity_curve: popularity.POWER_LAW_FITS_SQL,
    popularity.view_concentration: popularity.CONCENTRATION_SQL,
    rankings.all_time_totals: rankings.PAGE_TOTALS_SQL,
    rankings.most_viewed_pages: rankings.MOST_VIEWED_PAGES_SQL,
    rankings.rank_pages: rankings.PAGE_RANKS_SQL,
    rankings.sql_over_dump_rows: rankings.TOP_LINES_SQL,
    rankings.sql_over_page_totals: rankings.TOP_TEN_WEIGHT_SQL,
    rankings.top_pages_by_bytes: rankings.BANDWIDTH_LEADERS_SQL,
    rankings.top_pages_with_ties: rankings.TIED_TOP_PAGES_SQL,
    reports.report_by_language_total: reports.ORDERED_REPORT_SQL,
    series.co_trending_pages: series.LEADER_CORRELATIONS_SQL,
    series.main_page_hourly_series: series.MAIN_PAGE_BY_HOUR_SQL,
    series.page_daily_series: series.DAILY_SERIES_SQL,
    spellings.decoded_title_totals: spellings.MERGED_SPELLINGS_SQL,
    spellings.redirect_resolved_totals: spellings.MERGED_REDIRECTS_SQL,
    spellings.top_articles_resolved: spellings.ARTICLE_LEADERS_SQL,
    store_audits.missing_hours: store_audits.COVERAGE_GAPS_SQL,
    store_audits.partial_hours: store_audits.HOUR_COMPLETENESS_SQL,
    store_audits.repeated_page_audit: store_audits.REPEATED_PAGES_SQL,
    traffic.corrected_daily_traffic: traffic.FULL_DAY_ESTIMATES_SQL,
    traffic.hour_of_day_profile: traffic.READING_HOURS_SQL,
    traffic.language_daily_traffic: traffic.DAILY_TRAFFIC_SQL,
    traffic.site_family_rollup: traffic.FAMILY_TOTALS_SQL,
    trends.page_turnover: trends.DAILY_TURNOVER_SQL,
    trends.traffic_spikes: trends.DAILY_SPIKES_SQL,
    trends.trending_pages: trends.DAILY_GAINERS_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_and_uses_only_equi_joins(spark, any_dir, query):
    result = query(spark, any_dir)
    assert not re.search("CartesianProduct|NestedLoop", physical_plan(result))
    assert_matches_sql(result, REFERENCE_SQL_BY_QUERY[query], any_dir)


def test_sorted_export_assigns_positions_and_preserves_all_rows(spark, any_dir):
    result = exports.sort_by_language_views(spark, any_dir).toArrow()
    assert_same_table(
        result.drop_columns("name"), run_sql(exports.SORTED_ROWS_SQL, any_dir)
    )
    unsorted = run_sql("SELECT lang, name, views FROM page_views", any_dir)
    assert_same_table(result.drop_columns("place"), unsorted)
