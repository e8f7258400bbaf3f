"""Tests for the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest

from pagetally.analytics import extracts
from pagetally.analytics.board_history import hourly_streaks
from pagetally.analytics.dump_audits import redelivery_differences
from pagetally.analytics.periods import range_leaders, rolling_leaders
from pagetally.operators.parsing import parse_and_filter
from pagetally.operators.ranking import top_pages
from pagetally.plans.reports import scoped_totals
from pagetally.sources.dumps import Dumps
from pagetally.sources.scratch import new_scratch_path
from pagetally.sources.store import read_store
from tests.building import TWO_HOUR_DUMPS, at, make_df, view, write_dumps, write_store
from tests.comparing import physical_plan


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("plans") / "store")
    write_store(spark, store, [view("A", hours, 1) for hours in range(3)])
    return read_store(spark, store)


@pytest.fixture
def dumps(spark, tmp_path):
    return Dumps.find(spark, write_dumps(tmp_path, TWO_HOUR_DUMPS))


def test_top_pages_applies_partial_sum_and_partial_limit_before_shuffles(stored):
    plan = physical_plan(top_pages(stored))
    steps = re.findall(r"partial_sum|Exchange|Partial|Final\b", plan)
    assert steps == ["Final", "Exchange", "Partial", "Exchange", "partial_sum"]
    assert "ReadSchema: struct<lang:string,name:string,views:bigint>" in plan


def test_large_k_still_applies_per_task_limit_first(stored):
    assert re.search(
        r"hashpartitioning\(lang#\d+, task#", physical_plan(top_pages(stored, 5000))
    )


def test_time_filters_prune_partitions(stored, dumps):
    range_leaders_df = range_leaders(stored, {"one": (at(1), at(1))})
    differences_df = redelivery_differences(stored, dumps.lines(), dumps.listing())
    for df in (range_leaders_df, differences_df):
        assert re.search(r"PartitionFilters: \[[^\]]", physical_plan(df))


def test_rolling_window_does_not_shuffle_exploded_rows(stored):
    plan_above_explode = physical_plan(rolling_leaders(stored)).partition(
        "Generate explode"
    )[0]
    assert plan_above_explode.count("Exchange") == 1


def test_partition_count_scales_with_row_count_and_window_length(spark):
    def count_partitions(num_pages, days):
        names_df = spark.range(num_pages).selectExpr("string(id) AS name")
        df = names_df.crossJoin(make_df(spark, [view("A", 0, 1)]).drop("name"))
        plan = physical_plan(rolling_leaders(df, days))
        return int(re.search(r"(\d+)\), REPARTITION_BY_", plan).group(1))

    assert (
        count_partitions(80_000_000, 7)
        == count_partitions(40_000_000, 14)
        == 2 * count_partitions(40_000_000, 7)
    )


def test_nested_scopes_share_one_scan_and_count_each_row_once(spark, store):
    write_store(spark, store, [view("A", hours, 1) for hours in (-1, 2, 3, 30, 800)])
    expected = {"all": 5, "2011": 1, "2012/01": 3, "2012/01/01": 2, "2012/01/01/02": 1}
    totals_df = scoped_totals(spark, store, list(expected))
    assert physical_plan(totals_df).count("FileScan") == 1
    assert dict(totals_df.select("scope", "views").collect()) == expected


def test_streaks_read_each_stored_row_once(spark, stored):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        hourly_streaks(stored.mapInArrow(count_rows, stored.schema)).first().hours == 3
    )
    assert rows_read.value == 3


def test_language_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "PushedFilters: [In(lang" in physical_plan(
        extracts.filter_languages(spark, small_dir)
    )


def test_lines_are_split_once_in_the_jvm_without_a_shuffle(dumps):
    plan = physical_plan(parse_and_filter(dumps.lines()))
    assert plan.count("split(") == 1
    assert not re.search("Exchange|Python", plan)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    scratch_path = new_scratch_path(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "edges"
    )
    assert scratch_path.startswith("hdfs:///shared/pagetally/app/edges-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session({}), "edges")
