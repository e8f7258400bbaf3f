"""Tests for streaming output after each micro-batch, covering late data, restarts and replays."""

import os
import random
from collections import Counter, defaultdict
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagetally.operators.ranking import top_k
from pagetally.plans.ingest import backfill, load_dumps
from pagetally.plans.maintenance import compact
from pagetally.schema import STORE_SCHEMA
from pagetally.session import ROCKSDB_STATE_SETTINGS
from pagetally.sources.dumps import Dumps
from pagetally.sources.store import read_store
from pagetally.streaming import leaderboard
from pagetally.streaming.bursts import large_bursts, start_bursts
from pagetally.streaming.landing import open_rejected_files, start_ingest, stream_lines
from pagetally.streaming.lateness import lateness_report, start_late_routing
from pagetally.streaming.leaderboard import open_leaderboard, start_leaderboard
from pagetally.streaming.profiles import read_page_profiles, start_page_profiles
from pagetally.streaming.redelivery import open_distinct_rows, start_deduplication
from pagetally.streaming.surges import open_surge_alerts, start_surge_alerts
from pagetally.streaming.windows import open_language_windows, start_language_windows
from tests.building import (
    make_arrow_table,
    at,
    row_multiset,
    view,
    read_visible_files,
    write_dumps,
)
from tests.stopping import stopped_before_move

INVALID_ROWS = [view("A", 0, 0), ("en", "A", 5, 0, "2012", "02", "30", "000000")]


def dump_file_name(hour):
    return f"pagecounts-20120101-{hour:02}0000"


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def feed(spark, landing, output, checkpoint):
    """Write any given rows to `landing`, then stream all available input into `output`."""
    file_ids = count()

    def run_stream(start_query, rows=None):
        if rows is not None:
            pq.write_table(
                make_arrow_table(rows, STORE_SCHEMA),
                landing / f"{next(file_ids)}.parquet",
            )
        stream_df = spark.readStream.schema(STORE_SCHEMA).parquet(str(landing))
        start_query(stream_df, output, checkpoint).awaitTermination()

    return run_stream


@pytest.fixture
def feed_with_crash(feed):
    """Like `feed`, but fail the batch after a write (the first by default), then replay it."""

    def crash_and_replay(start_query, rows, writes_before_crash=1):
        with stopped_before_move("/done/", writes_before_crash):
            feed(start_query, rows)
        feed(start_query)

    return crash_and_replay


def test_correction_promotes_unranked_page_to_leaderboard(
    spark, feed, feed_with_crash, output
):
    def start_query(*args):
        return start_leaderboard(*args, k=1)

    leaderboard_table = open_leaderboard(spark, output)
    feed(
        start_query,
        [view("A", 0, 9), view("B", 0, 5), view("C", 0, 4), view("N", 0, None, None)],
    )
    assert set(row_multiset(leaderboard_table.read())) == {
        ("en", "A", 9, 1),
        (None, "N", None, 1),
    }
    feed_with_crash(start_query, [view("A", 1, -6)])
    assert set(row_multiset(leaderboard_table.read())) == {
        ("en", "B", 5, 1),
        (None, "N", None, 1),
    }
    feed(start_query, [view("C", 2, 2), view("M", 2, -1, None)])
    assert set(row_multiset(leaderboard_table.read())) == {
        ("en", "C", 6, 1),
        (None, "M", -1, 1),
    }


def test_page_with_increased_views_is_ranked_only_against_current_top_k(
    spark, feed, output, monkeypatch
):
    ranked_row_counts = []

    def counting_top_k(totals, k):
        ranked_row_counts.append(totals.count())
        return top_k(totals, k)

    monkeypatch.setattr(leaderboard, "top_k", counting_top_k)
    pages = [view(f"P{n}", 0, n, lang) for n in range(100) for lang in ("en", None)]
    feed(start_leaderboard, pages)
    feed(start_leaderboard, [view("P3", 1, 200)])
    feed(start_leaderboard, [view("P99", 2, -50, None)])
    assert ranked_row_counts == [200, 20 + 1, 10 + 100]
    leaderboard_rows = row_multiset(open_leaderboard(spark, output).read())
    assert ("en", "P3", 203, 1) in leaderboard_rows and (
        None,
        "P89",
        89,
        10,
    ) in leaderboard_rows


def test_leaderboard_uses_rocksdb_state_store_without_session_config(
    spark, feed, output, checkpoint
):
    for key in ROCKSDB_STATE_SETTINGS:
        spark.conf.unset(key)
    try:
        feed(start_leaderboard, [view(f"P{n}", 0, n) for n in range(11)])
        feed(start_leaderboard, [view("P10", 1, -11)])
        assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS)
    finally:
        for key, value in ROCKSDB_STATE_SETTINGS.items():
            spark.conf.set(key, value)
    assert list(Path(checkpoint).rglob("*.changelog"))
    assert ("en", "P0", 0, 10) in row_multiset(open_leaderboard(spark, output).read())


def test_profiles_are_written_incrementally_until_changes_exceed_base(
    spark, feed, output
):
    feed(start_page_profiles, [view(f"P{n}", 0, n + 1) for n in range(500)])
    base_files = read_visible_files(output)
    feed(start_page_profiles, [view("P0", 1, 5)])
    (added_file,) = read_visible_files(output).items() - base_files.items()
    assert pq.read_metadata(f"{output}/{added_file[0]}").num_rows == 1

    feed(start_page_profiles, [view(f"Q{n}", 2, n + 1) for n in range(900)])
    feed(start_page_profiles, [view("P0", 1, 2)])
    assert not read_visible_files(f"{output}/layer=changes")
    profiles = row_multiset(read_page_profiles(spark, output))
    assert (
        len(profiles) == 1400 and ("en", "P0", at(0), at(1), 2, 8, at(1), 7) in profiles
    )


def test_very_late_row_rewrites_only_its_date_partition(spark, feed, output):
    feed(
        start_bursts,
        [view(name, 24 * day + 5, 20) for name in "AB" for day in (0, 1, 40, 90)],
    )
    files_before = read_visible_files(output)
    feed(start_bursts, [view("A", 7, 1)])
    changed_partitions = {
        path.split("/")[0]
        for path, _ in files_before.items() ^ read_visible_files(output).items()
    }
    assert changed_partitions == {"last_date=2012-01-01"}
    assert row_multiset(large_bursts(spark, output), "views") == {(20,): 7, (21,): 1}


def test_burst_plan_has_no_shuffle_join_or_post_merge_shuffle(feed, page_writes):
    feed(start_bursts, [view("A", 5, 20), view("B", 15, 20)])
    feed(start_bursts, [view("A", 6, 1)])
    _, plan = page_writes
    assert "Exchange" not in plan.partition("Union")[0]
    assert "HashJoin" not in plan and "SortMergeJoin" not in plan


def test_duplicate_rows_merge_into_burst_without_shuffle_by_hour(
    spark, feed, output, page_writes
):
    feed(start_bursts, [view("A", 5, 4, None)] * 3)
    feed(start_bursts, [view("A", 5, 4, None)] * 2)
    assert row_multiset(
        large_bursts(spark, output), "lang", "active_hours", "views"
    ) == {(None, 1, 20): 1}
    _, plan = page_writes
    assert (
        "hashpartitioning(name" in plan and "hashpartitioning(hour_number" not in plan
    )


def test_moving_burst_to_next_date_partition_preserves_other_pages(spark, feed, output):
    long_burst_rows = [view("Long", hour, 1) for hour in range(20, 60, 2)]
    feed(
        start_bursts,
        [view("A", 23, 20), view("Near", 23, 21), view("Far", 3, 22), *long_burst_rows],
    )
    last_partition_files = read_visible_files(f"{output}/last_date=2012-01-03")
    feed(start_bursts, [view("A", 25, 3)])
    assert (
        last_partition_files
        and read_visible_files(f"{output}/last_date=2012-01-03") == last_partition_files
    )
    assert row_multiset(
        large_bursts(spark, output), "name", "last_hour", "views"
    ) == Counter(
        [
            ("A", at(25), 23),
            ("Near", at(23), 21),
            ("Far", at(3), 22),
            ("Long", at(58), 20),
        ]
    )


def test_late_rows_update_only_their_windows(spark, feed, feed_with_crash, output):
    feed(start_language_windows, [view("A", 7, 1, None), view("A", 1000, 2, None)])
    feed_with_crash(start_language_windows, [view("B", 0, 10, None), INVALID_ROWS[1]])
    windows = row_multiset(
        open_language_windows(spark, output).read(), "window_start", "views"
    )
    early_window_views = {-18: 10, -12: 11, -6: 11, 0: 11, 6: 1}
    expected = early_window_views | dict.fromkeys((978, 984, 990, 996), 2)
    assert windows == Counter((at(start), views) for start, views in expected.items())


@pytest.mark.parametrize("writes", [1, 2])
def test_profile_counts_hour_split_across_batches_once(
    spark, feed, feed_with_crash, output, writes
):
    feed(
        start_page_profiles, [view("A", 30, 6), view("A", 5, 4), view("B", 1, 1, None)]
    )
    assert ("en", "A", at(5), at(30), 2, 10, at(30), 6) in row_multiset(
        read_page_profiles(spark, output)
    )
    feed_with_crash(
        start_page_profiles, [view("A", 5, 2), view("A", -2, 1), *INVALID_ROWS], writes
    )
    assert set(row_multiset(read_page_profiles(spark, output))) == {
        ("en", "A", at(-2), at(30), 3, 13, at(5), 6),
        (None, "B", at(1), at(1), 1, 1, at(1), 1),
    }


def test_late_row_merges_two_bursts_without_rewriting_old_partitions(
    spark, feed, feed_with_crash, output
):
    def read_bursts():
        return row_multiset(large_bursts(spark, output).drop("lang"))

    feed(start_bursts, [view("Old", -90, 1), view("A", 22, 20), view("A", 26, 9)])
    assert read_bursts() == {("A", at(22), at(22), 1, 20): 1}
    old_files = read_visible_files(f"{output}/last_date=2011-12-28")
    feed_with_crash(
        start_bursts, [view("A", 24, 1), view("A", 26, 1), view("A", 29, 19)]
    )
    feed(start_bursts, INVALID_ROWS)
    assert read_bursts() == {("A", at(22), at(26), 3, 31): 1}
    assert (
        old_files and read_visible_files(f"{output}/last_date=2011-12-28") == old_files
    )


def test_alerts_are_raised_updated_and_retracted(spark, feed, feed_with_crash, output):
    def read_alerts():
        return row_multiset(
            open_surge_alerts(spark, output).read().drop("lang", "view_date")
        )

    feed(start_surge_alerts, [view("A", 24, 20), view("B", 30, 50), view("C", 29, 1)])
    initial_alerts = {("B", at(30), 50, 0): 1}
    assert read_alerts() == initial_alerts
    feed(start_surge_alerts, [view("C", 23, 1)])
    assert read_alerts() == initial_alerts | {("A", at(24), 20, 0): 1}
    feed_with_crash(start_surge_alerts, [view("A", 23, 4)])
    assert read_alerts() == initial_alerts | {("A", at(24), 20, 4): 1}
    feed(start_surge_alerts, [view("A", 23, 1)])
    feed(start_surge_alerts, INVALID_ROWS)
    assert read_alerts() == initial_alerts


def profiles_by_hand(pages):
    for page, hourly_views in pages.items():
        peak = min(hourly_views, key=lambda hour: (-hourly_views[hour], hour))
        yield (
            *page,
            at(min(hourly_views)),
            at(max(hourly_views)),
            len(hourly_views),
            hourly_views.total(),
            at(peak),
            hourly_views[peak],
        )


def bursts_by_hand(pages):
    for page, hourly_views in pages.items():
        start_hours = sorted(
            hour
            for hour in hourly_views
            if not hourly_views[hour - 1] + hourly_views[hour - 2]
        )
        end_hours = sorted(
            hour
            for hour in hourly_views
            if not hourly_views[hour + 1] + hourly_views[hour + 2]
        )
        for start_hour, end_hour in zip(start_hours, end_hours):
            views = [
                hourly_views[hour]
                for hour in hourly_views
                if start_hour <= hour <= end_hour
            ]
            if sum(views) >= 20:
                yield (*page, at(start_hour), at(end_hour), len(views), sum(views))


def alerts_by_hand(pages):
    stored_hours = set().union(*pages.values())
    for page, hourly_views in pages.items():
        for hour, views in hourly_views.items():
            if hour - 1 in stored_hours and views >= max(
                20, 5 * hourly_views[hour - 1]
            ):
                yield (*page, at(hour), views, hourly_views[hour - 1], at(hour).date())


@pytest.mark.parametrize(
    "start, read, by_hand",
    [
        (start_page_profiles, read_page_profiles, profiles_by_hand),
        (start_bursts, large_bursts, bursts_by_hand),
        (
            start_surge_alerts,
            lambda *args: open_surge_alerts(*args).read(),
            alerts_by_hand,
        ),
    ],
    ids=["profiles", "bursts", "alerts"],
)
def test_out_of_order_rows_match_brute_force_result(
    spark, feed, output, start, read, by_hand
):
    rng = random.Random(5)
    pages, rows = defaultdict(Counter), []
    hours = rng.sample(range(-40, 60), 80)
    for _ in range(900):
        lang = rng.choice(["en", None])
        name = rng.choice("ABCDEFG")
        hour = rng.choice(hours)
        views = rng.choice([1, 2, 4, 15])
        pages[lang, name][hour] += views
        rows.append(view(name, hour, views, lang))
    for batch in range(3):
        feed(start, rows[batch::3])
    assert row_multiset(read(spark, output)) == Counter(by_hand(pages))


def test_ingest_loads_each_dump_exactly_once_across_restarts(
    spark, landing, store, output, checkpoint
):
    def run_ingest(checkpoint_dir=checkpoint):
        start_ingest(
            spark, str(landing), store, output, checkpoint_dir
        ).awaitTermination()

    load_dumps(spark, write_dumps(landing, {dump_file_name(0): ["en A 1 0"]}), store)
    write_dumps(
        landing,
        {
            f"a b/{dump_file_name(1)}.gz": ["en A 1 0", "en Talk:A 1 0"],
            dump_file_name(5): [],
        },
    )
    # Deliberately corrupt gzip file that cannot be read.
    (landing / "stray.gz").write_bytes(b"not gzip")
    with stopped_before_move("/store/_updates/done/"):
        run_ingest()
    write_dumps(landing, {"empty stray": []})
    (backdated_path,) = write_dumps(landing, {dump_file_name(1): ["en A 1 0"]})
    os.utime(backdated_path, (1, 1))
    run_ingest()
    run_ingest(f"{checkpoint}-fresh")
    assert row_multiset(read_store(spark, store)) == {
        view("A", 0, 1): 1,
        view("A", 1, 1): 2,
    }
    rejected_files = row_multiset(
        open_rejected_files(spark, output).read(), "file_path"
    )
    assert rejected_files == {
        (f"file:{landing}/{name}",): 1 for name in ("stray.gz", "empty stray")
    }


def test_redelivered_rows_are_deduplicated(spark, landing, output, checkpoint):
    def run_deduplication():
        start_deduplication(
            stream_lines(spark, str(landing)), output, checkpoint
        ).awaitTermination()

    write_dumps(landing, {dump_file_name(1): [" A 1", " A 1", "en B 1 1"]})
    with stopped_before_move("/done/"):
        run_deduplication()
    write_dumps(
        landing,
        {
            "pagecounts-20120101-010001.gz": [" A 1", "en B 2 1"],
            dump_file_name(2): [" A 1"],
        },
    )
    run_deduplication()
    rows = row_multiset(
        open_distinct_rows(spark, output).read(), "name", "views", "hour_of_day"
    )
    assert rows == Counter(
        [("A", 1, "01"), ("B", 1, "01"), ("B", 2, "01"), ("A", 1, "02")]
    )


def test_first_batch_of_new_stream_is_not_treated_as_replay(spark, tmp_path, output):
    for name in "AB":
        write_dumps(tmp_path / name, {dump_file_name(1): [f"en {name} 1 1"]})
        lines_df = stream_lines(spark, str(tmp_path / name))
        start_deduplication(
            lines_df, output, str(tmp_path / f"checkpoint-{name}")
        ).awaitTermination()
    assert row_multiset(open_distinct_rows(spark, output).read(), "name") == {
        ("A",): 1,
        ("B",): 1,
    }


def test_dumps_exceeding_allowed_lateness_are_routed_to_side_table(
    spark, landing, store, output, checkpoint
):
    def list_dumps():
        return Dumps.find(spark, str(landing)).listing()

    def run_late_routing():
        lines_df = stream_lines(spark, str(landing), dumps_per_batch=2)
        start_late_routing(
            lines_df, list_dumps, store, output, checkpoint
        ).awaitTermination()

    for hour, arrival_time in {9: 1, 1: 1, 7: 2, 6: 3}.items():
        (path,) = write_dumps(
            landing, {dump_file_name(hour): [] if hour == 9 else ["en A 1 0"]}
        )
        os.utime(path, (arrival_time, arrival_time))
    with stopped_before_move("/done/", 3):
        run_late_routing()
    run_late_routing()
    compact(spark, store)
    (empty_dump_path,) = backfill(
        Dumps.find(spark, str(landing)).lines(), list_dumps(), store
    )
    assert empty_dump_path.endswith(dump_file_name(9))
    assert row_multiset(read_store(spark, store)) == {
        view("A", 1, 1): 1,
        view("A", 7, 1): 1,
    }
    assert set(
        row_multiset(lateness_report(list_dumps(), output).drop("file_path"))
    ) == {
        (at(1), 0, False, 1, 1),
        (at(7), 2, False, 1, 1),
        (at(6), 3, True, 1, 1),
    }
    assert row_multiset(read_store(spark, output)) == {view("A", 6, 1): 1}


def test_late_routing_skips_dumps_loaded_by_another_job(
    spark, landing, store, output, checkpoint
):
    first_dump_path, _ = write_dumps(
        landing, {dump_file_name(hour): ["en A 1 0"] for hour in range(2)}
    )
    load_dumps(spark, first_dump_path, store)
    lines_df = stream_lines(spark, str(landing))
    list_dumps = Dumps.find(spark, str(landing)).listing
    start_late_routing(
        lines_df, list_dumps, store, output, checkpoint
    ).awaitTermination()
    assert row_multiset(read_store(spark, store)) == {
        view("A", 0, 1): 1,
        view("A", 1, 1): 1,
    }
