"""Tests for title filters, custom predicates and percent-decoding."""

import re
from itertools import product
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql.functions import col

from pagetally.analytics.extracts import FULL_PAGE_LOADS_SQL, preview_filter_rule
from pagetally.functions.titles import (
    has_no_colon,
    lacks_prefixes,
    misses_pattern,
    percent_decode,
)
from pagetally.operators.cleaning import keep_languages, filter_rows
from tests.building import row_multiset, make_df, view
from tests.comparing import assert_matches_sql

# Whether each title passes the colon, pattern and prefix filters, in that order.
EXPECTED_FILTER_RESULTS = {
    "Main_Page": (True, True, True),
    "Special:Search": (False, False, False),
    "special:x": (False, False, True),
    "Spezial:Suche": (False, False, True),
    "User_talk:A": (False, False, True),
    "Alien:_Saga": (False, False, True),
    "404_error/x": (True, True, False),
    "Talk%3AX": (True, True, True),
    "A:B\u2028C": (False, True, True),
    "A:B\n": (False, True, True),
    None: (False, False, False),
}


@pytest.mark.parametrize(
    "index, rule", [(0, has_no_colon), (1, misses_pattern), (2, lacks_prefixes)]
)
def test_title_filters_match_documented_behavior(spark, index, rule):
    titles_df = make_df(
        spark, [(title,) for title in EXPECTED_FILTER_RESULTS], "name string"
    )
    actual = {row.name for row in filter_rows(titles_df, rule()).collect()}
    assert actual == {
        title for title, passes in EXPECTED_FILTER_RESULTS.items() if passes[index]
    }


def test_regex_alternation_requires_full_title_match(spark):
    titles_df = make_df(spark, [("a",), ("ab",), ("cb",), ("b",)], "name string")
    assert set(row_multiset(filter_rows(titles_df, misses_pattern("a|b")))) == {
        ("ab",),
        ("cb",),
    }


def test_python_predicate_receives_exact_counts_and_nulls(spark, awkward_dir):
    def is_full_page_load(lang, name, views, size):
        if views is None or size is None:
            return None
        return name is not None and views > 0 and size >= 1000 * views

    filtered_df = preview_filter_rule(is_full_page_load, spark, awkward_dir)
    assert_matches_sql(filtered_df, FULL_PAGE_LOADS_SQL, awkward_dir)


def test_language_filter_matches_exactly_without_duplicating_rows(spark):
    df = make_df(
        spark, [view("A", 0, 1, lang) for lang in ("en", "en", "EN", "en.b", None)]
    )
    assert row_multiset(keep_languages(df, ["en", "en"]), "lang") == {("en",): 2}


def reference_decode_title(name):
    if re.search("%(?![0-9A-Fa-f]{2})", name):
        return name
    try:
        return unquote_to_bytes(name).decode()
    except UnicodeDecodeError:
        return name


def test_percent_decoding_requires_valid_escapes_and_utf8(spark):
    # Synthetic fragments, many of them deliberately malformed.
    fragments = [
        "",
        "a",
        "+",
        "%",
        "%2",
        "%25",
        "%+1",
        "%C3",
        "%a9",
        "é",
        "\ufffd",
        "%EF%BF%bd",
    ]
    fragments += ["%ED%A0%80", "%C0%80", "%F0%9F%98%80", "%F4%90%80%80", "%00"]
    names = {"".join(parts) for parts in product(fragments, repeat=3)}
    titles_df = make_df(spark, [(name,) for name in names], "name string")
    actual = dict(titles_df.select("name", percent_decode(col("name"))).collect())
    assert actual == {name: reference_decode_title(name) for name in names}
