"""Tests for ingesting files from disk into a store. Corrupt files and lines are synthetic."""

import os
import random
from pathlib import Path
from unittest import mock

import pytest

from pagetally.functions.stamps import Stamp
from pagetally.plans.checked_ingest import (
    load_strict,
    load_with_quarantine,
    open_quarantine,
)
from pagetally.plans.ingest import (
    append_lines,
    backfill,
    load_dumps,
    get_load_status,
    read_loaded_files,
    replace_hours,
)
from pagetally.sources.dumps import Dumps
from pagetally.sources.filesystem import FileSystem
from pagetally.sources.store import open_store_with_source_path, read_store
from tests.building import (
    TWO_HOUR_DUMPS,
    row_multiset,
    count_files_per_folder,
    view,
    read_visible_files,
    write_dumps,
    write_store,
)
from tests.stopping import stopped_before_move

MIDNIGHT, ONE, TWO = (f"pagecounts-20120101-0{hour}0000" for hour in range(3))
NEW_YEAR_PARTITION = "year=2012/month=01/day=01"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_dumps_are_partitioned_by_timestamp_with_four_files_each(spark, landing, store):
    load_dumps(spark, write_dumps(landing, TWO_HOUR_DUMPS), store)
    assert count_files_per_folder(store) == {
        f"{NEW_YEAR_PARTITION}/hour=000000": 4,
        f"{NEW_YEAR_PARTITION}/hour=010000": 4,
    }
    rows = row_multiset(read_store(spark, store))
    assert rows.total() == 11
    assert rows["en", "Main_Page", 150, 1500, "2012", "01", "01", "010000"] == 1
    assert not os.listdir(f"{store}/_updates/staged")


def test_dump_split_across_tasks_preserves_all_rows(spark, landing, store):
    files = write_dumps(landing, {ONE: [f"en Page_{i} 1 1" for i in range(3000)]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        load_dumps(spark, files, store, files_per_dump=2)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(read_visible_files(store)) == 2
    assert row_multiset(read_store(spark, store), "name") == {
        (f"Page_{i}",): 1 for i in range(3000)
    }


@pytest.mark.parametrize("files", [1, 4, 6])
def test_large_and_small_dumps_respect_file_count_with_one_rename_each(
    spark, landing, store, files
):
    rng = random.Random(1)
    large_dump = [f"en {rng.randbytes(100).hex()} 1 1" for _ in range(60_000)]
    write_dumps(landing, {f"{ONE}.gz": large_dump, f"{TWO}.gz": ["en Same 1 1"] * 9})
    with mock.patch.object(
        FileSystem, "move", autospec=True, side_effect=FileSystem.move
    ) as mock_move:
        load_dumps(spark, str(landing), store, files_per_dump=files)
    assert list(count_files_per_folder(store).values()) == [files, files]
    assert sum("/hour=" in call.args[2] for call in mock_move.call_args_list) == 2
    assert row_multiset(read_store(spark, store), "hour") == {
        ("010000",): 60_000,
        ("020000",): 9,
    }


def test_repeated_load_appends_without_modifying_existing_files(spark, landing, store):
    files = write_dumps(landing, TWO_HOUR_DUMPS)
    load_dumps(spark, files, store)
    files_before = read_visible_files(store)
    load_dumps(spark, files[0], store)
    append_lines(Dumps.find(spark, files[0]).lines(), store)
    assert files_before.items() < read_visible_files(store).items()
    main_page_df = read_store(spark, store).filter("lang = 'en' AND name = 'Main_Page'")
    assert row_multiset(main_page_df, "views") == {(100,): 3, (150,): 1}


def test_misnamed_and_hidden_files_are_reported_and_never_opened(spark, landing, store):
    write_dumps(landing, {ONE: ["en A 1 1"], f"_late/{TWO}": ["en B 1 1"]})
    (landing / "notes.gz").write_bytes(b"not gzip")
    result = load_dumps(spark, str(landing), store)
    names = [[Path(path).name for path in paths] for paths in result]
    assert names == [[ONE], ["notes.gz"], ["_late"]]


@pytest.mark.parametrize(
    "load",
    [
        lambda dumps, store: load_dumps(dumps.spark, dumps.paths, store),
        lambda dumps, store: append_lines(dumps.lines(), store),
        lambda dumps, store: replace_hours(dumps.lines(), dumps.listing(), store),
        lambda dumps, store: load_strict(dumps.lines(), store),
        lambda dumps, store: load_with_quarantine(
            dumps.lines(), store, f"{store}-aside"
        ),
    ],
    ids=["ingest", "append", "reload", "strict", "quarantine"],
)
def test_loaders_reject_invalid_file_names_and_record_loaded_files(
    spark, landing, store, load
):
    names = [ONE, f"{TWO} é 5%", f"copy of {ONE}", f"%70{ONE[1:]}", f"é{ONE}"]
    dumps = Dumps.find(spark, write_dumps(landing, dict.fromkeys(names, ["en A 1 0"])))
    load(dumps, store)
    assert backfill(dumps.lines(), dumps.listing(), store) == []
    assert row_multiset(read_store(spark, store)) == {
        view("A", 1, 1): 1,
        view("A", 2, 1): 1,
    }


def test_load_without_valid_file_names_raises_and_writes_nothing(spark, landing, store):
    with pytest.raises(ValueError, match="notes"):
        load_dumps(spark, write_dumps(landing, {"notes": ["en A 1 1"]}), store)
    assert not os.path.exists(store)


def test_custom_timestamp_filter_rule_and_quoting_override_defaults(
    spark, landing, store
):
    files = write_dumps(landing, {"rescued": ['en "Talk:A 5 1', "en B 1 1"]})
    timestamp = Stamp.parse("20120101-030000")
    load_dumps(
        spark,
        files,
        store,
        stamp=timestamp,
        quoting=False,
        rule=lambda *row: row[2] > 1,
    )
    assert row_multiset(read_store(spark, store)) == {
        ("en", '"Talk:A', 5, 1, *timestamp): 1
    }
    assert row_multiset(get_load_status(spark, store)) == {(*timestamp, 1, 1, 5): 1}


def test_failed_load_writes_no_rows_and_marks_no_files_as_loaded(spark, landing, store):
    write_dumps(landing, {ONE: ["en A 1 1"]})
    (landing / f"{TWO}.gz").write_bytes(b"not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_dumps(spark, str(landing), store)
    assert not read_visible_files(store)
    assert read_loaded_files(spark, store).count() == 0


def test_backfill_does_not_read_already_loaded_files(spark, landing, store):
    loaded_path, *_ = write_dumps(
        landing, {f"a/{ONE}.gz": ["en A 1 1"], ONE: ["en A 1 1"], TWO: []}
    )
    load_dumps(spark, loaded_path, store)
    Path(loaded_path).write_bytes(b"not gzip")
    dumps = Dumps.find(spark, str(landing))
    assert len(backfill(dumps.lines(), dumps.listing(), store)) == 2
    assert backfill(dumps.lines(), dumps.listing(), store) == []
    assert row_multiset(read_store(spark, store), "name", "hour") == {
        ("A", "010000"): 2
    }


def test_only_latest_usable_dump_overwrites_hour_partition(spark, landing, store):
    write_store(spark, store, [view("Old", hours, 1) for hours in range(3)])
    unaffected_files = {
        k: v for k, v in read_visible_files(store).items() if "hour=010000" not in k
    }
    lines_by_file = {
        f"a/{ONE}": ["en Last 2 0"],
        f"b/{ONE}": ["en First 3 0"],
        TWO: ["en A:B 1 0"],
    }
    latest_path, earliest_path, _ = write_dumps(landing, lines_by_file)
    os.utime(earliest_path, (1, 1))
    dumps = Dumps.find(spark, str(landing))
    for _ in range(2):
        replace_hours(dumps.lines(), dumps.listing(), store)
        rows = row_multiset(
            open_store_with_source_path(spark, store).read(), "name", "source_path"
        )
        assert rows == {("Old", None): 2, ("Last", f"file:{latest_path}"): 1}
    assert unaffected_files.items() < read_visible_files(store).items()
    assert backfill(dumps.lines(), dumps.listing(), store) == [f"file:{landing}/{TWO}"]


def test_strict_load_rejects_entire_dump_with_one_malformed_line(spark, landing, store):
    write_dumps(
        landing, {ONE: ["en A -1 1", "", "en T:B 1 1"], TWO: ["en C 1 1", "en D 1 1 "]}
    )
    status_df = load_strict(
        Dumps.find(spark, str(landing)).relative_to().lines(), store
    )
    assert set(row_multiset(status_df)) == {
        (ONE, "loaded", 2, 0, 1),
        (TWO, "bad_lines", 2, 1, 0),
    }
    assert row_multiset(read_store(spark, store), "name") == {("A",): 1}


def test_every_line_is_stored_dropped_or_quarantined(spark, landing, store, output):
    lines = ["en A 1 1", "en A 1 1", "en T:B 1 1", "", "en T:C -1 1", "en  1 1"]
    write_dumps(landing, {MIDNIGHT: lines, "notes": ["en D 1 1"]})
    dumps = Dumps.find(spark, str(landing)).relative_to()
    counts_df = load_with_quarantine(dumps.lines(), store, output)
    assert set(row_multiset(counts_df)) == {(MIDNIGHT, 2, 1, 2), ("notes", 0, 0, 1)}
    assert row_multiset(read_store(spark, store), "name") == {("A",): 2}
    assert set(
        row_multiset(open_quarantine(spark, output).read(), "raw_line", "reason")
    ) == {
        ("en T:C -1 1", "negative_count"),
        ("en  1 1", "no_name"),
        ("en D 1 1", "bad_file_name"),
    }


@pytest.mark.parametrize("step", ["/output/_updates/done/", "/store/_updates/ready/"])
def test_quarantine_load_is_idempotent_after_crash(spark, landing, store, output, step):
    lines_df = Dumps.find(
        spark, write_dumps(landing, {ONE: ["bad", "en A 1 0", "bad"]})
    ).lines()
    with stopped_before_move(step):
        load_with_quarantine(lines_df, store, output)
    for _ in range(2):
        load_with_quarantine(lines_df, store, output)
    assert row_multiset(open_quarantine(spark, output).read(), "line_id") == {
        (0,): 1,
        (2,): 1,
    }
    assert row_multiset(read_store(spark, store)) == {view("A", 1, 1): 1}
