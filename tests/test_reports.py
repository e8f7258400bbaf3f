"""Tests for the files written by report and export jobs."""

import csv
import io
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pagetally.plans.daily_reports import load_and_report, update_daily_reports
from pagetally.plans.daily_totals import initialize_from_store
from pagetally.plans.exports import write_page_totals, write_sorted_rows
from pagetally.plans.ingest import load_dumps
from pagetally.plans.maintenance import compact
from pagetally.plans.reports import (
    write_dump_reports,
    write_ordered_report,
    write_report,
    write_scoped_reports,
)
from pagetally.schema import REPORT_SCHEMA
from pagetally.sources.csv_files import read_csv, write_csv
from pagetally.sources.dumps import Dumps
from pagetally.sources.store import read_scope, read_store
from pagetally.sources.tables import read_table
from tests.building import (
    TWO_HOUR_DUMPS,
    row_multiset,
    make_df,
    read_single_file_lines,
    view,
    read_visible_files,
    write_dumps,
    write_store,
)

HEADER = "lang,name,views"
DAY_REPORT = [
    HEADER,
    "de,Berlin,25",
    "de,Hamburg,25",
    "en,Main_Page,250",
    "en,Comet,120",
    'en,"Paris,_Texas",80',
    "en,Harbor,70",
    "en,404_error/x,40",
    "en.b,Main_Page,7",
]


@pytest.fixture(scope="module")
def two_hours(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("two_hours")
    load_dumps(
        spark,
        write_dumps(base_dir / "landing", TWO_HOUR_DUMPS),
        str(base_dir / "store"),
    )
    return str(base_dir / "store")


def corrupt_files(directory):
    """Corrupt the visible files in a directory to verify that a job does not read them."""
    for path in read_visible_files(directory):
        Path(directory, path).write_bytes(b"not Parquet")


def test_daily_report_sums_hourly_views(spark, two_hours, output):
    write_report(spark, f"{two_hours}/year=2012/month=01/day=01", output)
    assert read_single_file_lines(output) == DAY_REPORT
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_report(spark, two_hours, output)


def test_base_path_is_not_parsed_as_glob_or_partition(spark, tmp_path):
    base_dir = tmp_path / "run=1" / "a [b] {c,d} 50%*"
    store = str(base_dir / "store")
    reports = str(base_dir / "reports")
    write_dumps(base_dir / "landing", TWO_HOUR_DUMPS)
    load_and_report(spark, str(base_dir / "landing"), store, reports)
    compact(spark, store)
    assert update_daily_reports(spark, store, reports) == ["year=2012/month=01/day=01"]
    assert read_single_file_lines(reports) == DAY_REPORT


def test_report_from_daily_totals_matches_report_from_store(
    spark, two_hours, store, output
):
    initialize_from_store(spark, two_hours, store)
    write_report(spark, f"{store}/year=2012", output)
    assert read_single_file_lines(output) == DAY_REPORT


def test_overall_top_k_can_include_page_outside_every_hourly_top_k(
    spark, two_hours, output
):
    write_report(spark, two_hours, output, k=2)
    assert "en,Comet,120" in read_single_file_lines(output)


def test_reading_partition_directory_preserves_all_partition_columns(spark, two_hours):
    df = read_store(spark, f"{two_hours}/year=2012/month=01/day=01/hour=010000/")
    assert row_multiset(df, "year", "month", "day", "hour") == {
        ("2012", "01", "01", "010000"): 5
    }


def test_report_is_header_only_for_empty_store_and_fails_for_missing_store(
    spark, store, output
):
    with pytest.raises(FileNotFoundError):
        write_report(spark, store, output)
    write_store(spark, store, [])
    write_report(spark, store, output)
    assert read_single_file_lines(output) == [HEADER]


def test_writes_one_sorted_file_per_scope_even_when_empty(spark, two_hours, output):
    write_scoped_reports(spark, two_hours, ["2012/01", "2011"], output)
    assert read_single_file_lines(f"{output}/scope=2012%2F01") == DAY_REPORT
    assert read_single_file_lines(f"{output}/scope=2011") == [HEADER]


def test_hour_scope_reads_all_matching_partitions_and_prunes_others(spark, store):
    same_hour_row = ("en", "B", 1, 0, "2012", "01", "01", "020001")
    write_store(spark, store, [view("A", 2, 1), same_hour_row, view("C", 3, 1)])
    corrupt_files(f"{store}/year=2012/month=01/day=01/hour=030000")
    assert set(row_multiset(read_scope(spark, store, "2012/01/01/02"), "name")) == {
        ("A",),
        ("B",),
    }
    with pytest.raises(ValueError):
        read_scope(spark, store, "2012/1")


def test_dump_reports_apply_prefix_filter_without_aggregating(spark, tmp_path, output):
    first_hour = next(iter(TWO_HOUR_DUMPS.values()))
    dumps = {"first.gz": first_hour, "twice": ["en A 1 1"] * 2, "in/empty": []}
    write_dump_reports(spark, write_dumps(tmp_path / "landing", dumps), output)
    assert read_single_file_lines(f"{output}/file_path=first.gz") == [
        HEADER,
        "de,Spezial:Suche,300",
        "de,Berlin,20",
        "en,Main_Page,100",
        "en,Harbor,70",
        "en,Comet,60",
        "en.b,Main_Page,7",
    ]
    assert read_single_file_lines(f"{output}/file_path=twice") == [
        HEADER,
        "en,A,1",
        "en,A,1",
    ]
    assert read_single_file_lines(f"{output}/file_path=in%2Fempty") == [HEADER]


@pytest.mark.parametrize("name", ["", "missing"])
def test_dump_reports_reject_directories_and_missing_files(
    spark, tmp_path, output, name
):
    with pytest.raises(FileNotFoundError):
        write_dump_reports(spark, [str(tmp_path / name)], output)


def test_ordered_report_is_sorted_by_position(spark, two_hours, output):
    write_ordered_report(read_store(spark, two_hours), output, k=2)
    assert read_single_file_lines(output) == [
        "place,lang,name,views,lang_views",
        "1,en,Main_Page,250,370",
        "2,en,Comet,120,370",
        "3,de,Berlin,25,50",
        "4,de,Hamburg,25,50",
        "5,en.b,Main_Page,7,7",
    ]


def test_daily_reports_reprocess_only_days_with_new_rows(
    spark, tmp_path, store, output
):
    day1, day2, day3 = (f"year=2012/month=01/day=0{day}" for day in (1, 2, 3))
    write_dumps(
        tmp_path / "in", {**TWO_HOUR_DUMPS, "pagecounts-20120102-000000": ["en A 5 0"]}
    )
    load_and_report(spark, str(tmp_path / "in"), store, output)
    assert read_single_file_lines(f"{output}/{day1}") == DAY_REPORT
    original_files = read_visible_files(f"{output}/{day1}")

    corrupt_files(f"{store}/{day1}")
    write_store(spark, store, [view("B", 25, 9), view("C", 50, 1)])
    assert update_daily_reports(spark, store, output) == [day2, day3]
    assert update_daily_reports(spark, store, output) == []
    assert read_single_file_lines(f"{output}/{day2}") == [HEADER, "en,B,9", "en,A,5"]
    assert read_visible_files(f"{output}/{day1}") == original_files


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_csv_round_trip_preserves_titles(spark, output, escape):
    fragments = ["", "a", ",", '"', "\\", " ", "\t", "\n", "\r", "#", "\u2028"]
    titles = {"".join(parts) for parts in product(fragments, repeat=3)}
    rows = [(lang, title, None) for title in titles for lang in (title, None)]
    write_csv(make_df(spark, rows, REPORT_SCHEMA), output, escape)
    assert row_multiset(read_csv(spark, output, REPORT_SCHEMA, escape)) == Counter(rows)


def test_export_writes_standard_csv_with_header_in_every_file(spark, tmp_path, output):
    titles = ["a,b", 'a"b"', "a\\", 'a\\",', "Spezial:Suche"]
    files = write_dumps(
        tmp_path, {"any": [f"en {title} 2 0" for title in [*titles * 2, "Talk:A"]]}
    )
    write_page_totals(Dumps.find(spark, files).lines(), output)
    buffers = (
        io.StringIO(content.decode()) for content in read_visible_files(output).values()
    )
    totals = {
        row["name"]: row["cum_views"]
        for buffer in buffers
        for row in csv.DictReader(buffer)
    }
    assert totals == dict.fromkeys(titles, "4")


def test_sorted_export_is_globally_sorted_in_file_name_order(
    spark, many_tasks, small_dir, output
):
    write_sorted_rows(read_table(spark, small_dir, "page_views").dropna(), output)
    files = [
        pq.read_table(f"{output}/{path}").to_pylist()
        for path in read_visible_files(output)
    ]
    sort_keys = [(row["lang"], row["views"]) for rows in files for row in rows]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
