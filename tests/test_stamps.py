"""Tests for file name timestamp parsing, calendar validation and range filtering."""

from datetime import datetime, timedelta, timezone
from itertools import product

import pytest

from pagetally.functions.stamps import (
    Stamp,
    hour_number,
    hour_from_number,
    stamp_between,
)
from pagetally.operators.parsing import add_stamp_from_path
from pagetally.operators.totals import with_valid_time_columns
from pagetally.schema import STAMP_COLUMNS
from tests.building import at, row_multiset, make_df, view

STAMPS_BY_PATH = {
    "/data/pagecounts-20120101-000000.gz": ("2012", "01", "01", "000000"),
    "pagecounts-20120101-020001": ("2012", "01", "01", "020001"),
    "pagecounts-20121399-999999.gz": ("2012", "13", "99", "999999"),
    "pagecounts-20120101-0100007.bak": ("2012", "01", "01", "010000"),
    "pagecounts-20120101-01.gz": None,
    "old-pagecounts-20120101-000000.gz": None,
    "Pagecounts-20120101-000000.gz": None,
    "pagecounts-2012010\u0661-000000.gz": None,
    "/pagecounts-20120101-000000/part-00000.csv.gz": None,
}


def test_spark_and_python_parse_file_names_identically(spark):
    assert {path: Stamp.of_file(path) for path in STAMPS_BY_PATH} == STAMPS_BY_PATH
    parsed_df = add_stamp_from_path(
        make_df(spark, [(path,) for path in STAMPS_BY_PATH], "file_path string")
    )
    assert set(row_multiset(parsed_df)) == {
        (path, *stamp) for path, stamp in STAMPS_BY_PATH.items() if stamp
    }


def test_stamp_parse_requires_exact_format():
    assert Stamp.parse("20120131-230000") == ("2012", "01", "31", "230000")
    with pytest.raises(ValueError):
        Stamp.parse("20120131-2300001")


def test_timestamp_validation_follows_gregorian_calendar(spark):
    years = ("0000", "0001", "1582", "1900", "2000", "2011", "2012", "9999")
    months, days = ([f"{number:02}" for number in range(limit)] for limit in (14, 33))
    stamps = list(
        product(years, months, days, ("000000", "020001", "239999", "240000"))
    )
    expected = set()
    for year, month, day, hour in stamps:
        try:
            ts = datetime(int(year), int(month), int(day), int(hour[:2]))
        except ValueError:
            continue
        epoch_hour = (ts - datetime(1970, 1, 1)) // timedelta(hours=1)
        expected.add(
            (year, month, day, hour, ts.date(), ts, epoch_hour, ts, epoch_hour)
        )

    valid_df = with_valid_time_columns(
        make_df(spark, stamps, ", ".join(f"{part} string" for part in STAMP_COLUMNS))
    )
    actual = valid_df.select(
        "*", hour_from_number("hour_number"), hour_number("clock_hour")
    ).toArrow()
    assert set(zip(*(column.to_pylist() for column in actual.columns))) == expected


def test_hour_range_is_inclusive_across_year_boundary(spark):
    df = make_df(spark, [view("A", hours, hours) for hours in range(-60, 60)])
    end = at(26 + 2).replace(tzinfo=timezone(timedelta(hours=2)))
    filtered_df = df.filter(stamp_between(at(-30), end))
    assert sorted(row.views for row in filtered_df.collect()) == list(range(-30, 27))
