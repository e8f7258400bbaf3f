"""Tests for parsing dump lines. The malformed lines are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetally.operators.parsing import parse_lines
from pagetally.schema import DUMP_COLUMNS, DUMP_SCHEMA
from pagetally.sources.dumps import Dumps
from tests.building import row_multiset, make_df, write_dumps
from tests.comparing import run_sql

MALFORMED_LINES = {
    "en Short 5": ("en", "Short", 5, None),
    "en Long 5 50 extra": ("en", "Long", 5, 50),
    "en BadViews x 50": ("en", "BadViews", None, 50),
    "en Huge 9223372036854775808 50": ("en", "Huge", None, 50),
    "en Edge -9223372036854775808 +007": ("en", "Edge", -(2**63), 7),
    "en Padded \t5 5\t": ("en", "Padded", None, None),
    "en  5 50": ("en", None, 5, 50),
    "en": ("en", None, None, None),
    "en Two Words 5 50": ("en", "Two", None, 5),
    'en "Two Words" 5 50': ("en", "Two Words", 5, 50),
    'en "Open 5 50': ("en", "Open 5 50", None, None),
    'en "Nick"_Name 5 50': ("en", '"Nick"_Name', 5, 50),
    'en A_"B" 5 50': ("en", 'A_"B"', 5, 50),
}


def parse_and_collect(spark, lines, quoting=True):
    parsed_df = parse_lines(
        make_df(spark, [(line,) for line in lines], "raw_line string"), quoting
    )
    return {
        row.raw_line: tuple(row[column] for column in DUMP_COLUMNS)
        for row in parsed_df.collect()
    }


def reference_parse_line(line):
    fields, rest = [], line
    while rest is not None:
        quoted_text, closing_quote, tail = rest[1:].partition('"')
        if rest.startswith('"') and tail[:1] in ("", " "):
            field = quoted_text
            rest = tail[1:] if closing_quote and tail else None
        else:
            field, delimiter, tail = rest.partition(" ")
            rest = tail if delimiter else None
        fields.append(field)
    lang, name, *counts = (fields + [""] * 3)[:4]
    numbers = (
        int(text) if re.fullmatch("[+-]?[0-9]+", text) else 2**63 for text in counts
    )
    return (
        lang or None,
        name or None,
        *(n if -(2**63) <= n < 2**63 else None for n in numbers),
    )


def test_malformed_lines_retain_parseable_fields(spark):
    assert (
        parse_and_collect(spark, [*MALFORMED_LINES, "", "  ", "\t\x00"])
        == MALFORMED_LINES
    )


def test_quotes_are_literal_when_quoting_is_disabled(spark):
    assert parse_and_collect(spark, ['en "Open 5 50', 'en "Q" 1 2'], quoting=False) == {
        'en "Open 5 50': ("en", '"Open', 5, 50),
        'en "Q" 1 2': ("en", '"Q"', 1, 2),
    }


_FIELDS = st.lists(st.text('"a\t+-.e019\u0665\u2028\x7f', max_size=4), max_size=6)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(_FIELDS.map(" ".join), min_size=60, max_size=60))
def test_parse_lines_matches_reference_parser(spark, lines):
    expected = {
        line: reference_parse_line(line)
        for line in lines
        if max(line, default=" ") > " "
    }
    assert parse_and_collect(spark, lines) == expected


def test_parsing_real_dumps_matches_spark_csv_reader(spark, sample_dir, tmp_path):
    lines = run_sql("SELECT raw_line FROM dump_lines", sample_dir)[
        "raw_line"
    ].to_pylist()
    files = write_dumps(tmp_path, {"plain": lines[::2], "packed.gz": lines[1::2]})
    expected_df = spark.read.csv(files, schema=DUMP_SCHEMA, sep=" ")
    assert row_multiset(Dumps.find(spark, files).rows(), *DUMP_COLUMNS) == row_multiset(
        expected_df
    )


def test_rows_and_listing_match_for_paths_with_special_characters(spark, tmp_path):
    names = ["a b/100%+[x].gz", "{a,b}*", "year=1/c%20d"]
    write_dumps(
        tmp_path, {name: ["en A 1 2"] for name in [*names, "_upload", ".hidden/a"]}
    )
    dumps = Dumps.find(spark, str(tmp_path))
    assert row_multiset(dumps.rows(), "file_path") == row_multiset(
        dumps.listing(), "file_path"
    )
    assert row_multiset(dumps.relative_to().rows()) == {
        (name, "en", "A", 1, 2): 1 for name in names
    }


def test_empty_directory_returns_no_rows(spark, tmp_path):
    dumps = Dumps.find(spark, str(tmp_path))
    assert dumps.rows().collect() == dumps.listing().collect() == []


def test_find_raises_on_missing_or_hidden_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dumps.find(spark, str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="hidden"):
        Dumps.find(spark, write_dumps(tmp_path, {"_dump": ["en A 1 2"]}))
