"""Crash recovery: rerunning an interrupted job gives the same result as an uninterrupted run."""

from collections import Counter
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark import TaskContext

from pagetally.plans.daily_reports import read_daily_reports, update_daily_reports
from pagetally.plans.daily_totals import merge_dumps, open_daily_totals
from pagetally.plans.ingest import (
    backfill,
    load_dumps,
    read_loaded_files,
    replace_hours,
)
from pagetally.plans.maintenance import compact, undo_double_loads
from pagetally.plans.reports import write_report, write_scoped_reports
from pagetally.schema import STORE_SCHEMA
from pagetally.sources.dumps import Dumps
from pagetally.sources.snapshots import SnapshotTable
from pagetally.sources.store import open_store, read_store
from pagetally.sources.updates import UnfinishedUpdateError, UpdateLog
from tests.building import (
    row_multiset,
    make_df,
    read_single_file_lines,
    view,
    read_visible_files,
    write_dumps,
    write_store,
)
from tests.stopping import stopped_before_move

HOURLY_ROWS = [view("A", 0, 1), view("A", 1, 1)]


@pytest.fixture
def dumps(spark, tmp_path):
    files = {f"pagecounts-20120101-0{hour}0000": ["en A 1 0"] for hour in range(2)}
    return Dumps.find(spark, write_dumps(tmp_path / "landing", files))


@pytest.mark.parametrize("move", range(1, 6))
@pytest.mark.parametrize("replaces", [True, False])
def test_interrupted_update_is_applied_exactly_once(spark, tmp_path, replaces, move):
    write_dumps(tmp_path, {"p=1/old": ["old"], "p=3/old": ["old"]})
    update_log = UpdateLog(spark, str(tmp_path), depth=1)

    def run_job():
        update_log.finish_interrupted()
        if not update_log.is_done("job"):
            with update_log.stage(replaces=replaces, name="job") as staging_dir:
                write_dumps(Path(staging_dir), {"p=1/a": [], "p=1/b": [], "p=2/a": []})

    with stopped_before_move("", move):
        run_job()
    run_job()
    run_job()
    with pytest.raises(FileExistsError), update_log.stage(
        replaces=replaces, name="job"
    ):
        pass
    retained = set() if replaces else {"p=1/old"}
    assert set(read_visible_files(tmp_path)) == {
        "p=1/a",
        "p=1/b",
        "p=2/a",
        "p=3/old",
        *retained,
    }
    assert len(list(tmp_path.rglob("old"))) == 2


def test_task_retry_does_not_lose_or_duplicate_rows(spark, tmp_path, store):
    def fail_first_attempt(lang, name, views, size):
        if name == "Page_25000" and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")
        return True

    lines = [f"en Page_{number} 1 0" for number in range(30_000)]
    files = write_dumps(tmp_path, {"pagecounts-20120101-000000.gz": lines})
    load_dumps(spark, files, store, rule=fail_first_attempt)
    stored_df = read_store(spark, store)
    assert stored_df.count() == stored_df.distinct().count() == len(lines)


@pytest.mark.parametrize("step", ["/ready/", "/store/year=", "/done/"])
def test_resumed_backfill_loads_each_file_once(spark, dumps, store, step):
    with stopped_before_move(step, 2):
        backfill(dumps.lines(), dumps.listing(), store, dumps_per_batch=1)
    backfill(dumps.lines(), dumps.listing(), store)
    assert row_multiset(read_store(spark, store)) == Counter(HOURLY_ROWS)
    assert row_multiset(read_loaded_files(spark, store)) == row_multiset(
        dumps.listing(), "file_path"
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            lambda dumps, store: replace_hours(dumps.lines(), dumps.listing(), store),
            HOURLY_ROWS,
        ),
        (lambda dumps, store: undo_double_loads(dumps.spark, store), HOURLY_ROWS),
        (
            lambda dumps, store: compact(dumps.spark, store),
            [view("A", 0, 2), view("A", 1, 2)],
        ),
    ],
    ids=["reload", "repair", "compact"],
)
def test_rewrite_recovers_from_crash_during_partition_swap(
    spark, dumps, store, job, expected
):
    write_store(spark, store, HOURLY_ROWS * 2)
    with stopped_before_move("/store/year=", 2):
        job(dumps, store)
    job(dumps, store)
    assert row_multiset(read_store(spark, store)) == Counter(expected)


def test_unfinished_update_blocks_reads_and_later_updates(spark, store):
    with stopped_before_move("/store/year=", 2):
        write_store(spark, store, HOURLY_ROWS)
    with pytest.raises(UnfinishedUpdateError):
        read_store(spark, store)
    with pytest.raises(UnfinishedUpdateError, match="must come first"):
        open_store(spark, store).replace(make_df(spark, HOURLY_ROWS[:1]))
    write_store(spark, store, [])
    assert row_multiset(read_store(spark, store)) == Counter(HOURLY_ROWS)


@pytest.mark.parametrize("move", range(1, 7))
def test_report_is_complete_or_fails_after_interrupted_rewrite(
    spark, tmp_path, store, move
):
    rows = [view("A", 0, 1), view("A", 1, 100)]
    write_store(spark, store, rows)
    with stopped_before_move("", move):
        open_store(spark, store).replace(make_df(spark, rows))
    report_writers = {
        "all": lambda output_dir: write_report(spark, store, output_dir),
        "year": lambda output_dir: write_report(
            spark, f"{store}/year=2012", output_dir
        ),
        "scoped": lambda output_dir: write_scoped_reports(
            spark, store, ["2012/01"], output_dir
        ),
        "daily": lambda output_dir: update_daily_reports(spark, store, output_dir),
    }
    for name, write in report_writers.items():
        with pytest.raises(UnfinishedUpdateError) if move > 1 else nullcontext():
            write(str(tmp_path / name))
            assert read_single_file_lines(tmp_path / name)[1:] == ["en,A,101"]


@pytest.mark.parametrize("move", range(1, 5))
def test_snapshot_read_is_complete_or_fails_after_interrupted_swap(spark, output, move):
    table = SnapshotTable(spark, output, STORE_SCHEMA)
    table.replace(make_df(spark, HOURLY_ROWS))
    with stopped_before_move("", move):
        table.replace(make_df(spark, HOURLY_ROWS[:1]))
    with pytest.raises(UnfinishedUpdateError) if move > 1 else nullcontext():
        assert row_multiset(table.read()) == Counter(HOURLY_ROWS)


def test_detects_concurrent_update_during_file_listing(spark, store):
    write_store(spark, store, HOURLY_ROWS)
    with pytest.raises(UnfinishedUpdateError), open_store(
        spark, store
    ).updates.one_version():
        write_store(spark, store, HOURLY_ROWS)


def test_restart_logs_orphaned_staging_data(spark, store, caplog):
    with stopped_before_move("/ready/"):
        write_store(spark, store, HOURLY_ROWS)
    write_store(spark, store, HOURLY_ROWS)
    (orphaned_path,) = open_store(spark, store).updates.leftovers()
    assert orphaned_path in caplog.text
    assert row_multiset(read_store(spark, store)) == Counter(HOURLY_ROWS)


@pytest.mark.parametrize("step", ["/output/year=", "/done/"])
def test_resumed_merge_does_not_double_count_batches(spark, dumps, output, step):
    with stopped_before_move(step, 2):
        merge_dumps(dumps.lines(), dumps.listing(), output, dumps_per_batch=1)
    merge_dumps(dumps.lines(), dumps.listing(), output)
    assert row_multiset(
        open_daily_totals(spark, output).read(), "row_count", "views"
    ) == {(2, 2): 1}


def test_stale_report_is_refreshed_after_interrupted_update(spark, store, output):
    write_store(spark, store, HOURLY_ROWS)
    update_daily_reports(spark, store, output)
    write_store(spark, store, HOURLY_ROWS)
    with stopped_before_move("/ready/"):
        update_daily_reports(spark, store, output)
    update_daily_reports(spark, store, output)
    assert row_multiset(read_daily_reports(spark, output)) == {
        ("2012", "01", "01", "en", "A", 4): 1
    }
