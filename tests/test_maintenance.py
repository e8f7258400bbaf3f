"""Tests for compaction, duplicate load repair and the daily totals table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from pagetally.operators.totals import volumes
from pagetally.plans import maintenance
from pagetally.plans.daily_totals import (
    merge_dumps,
    open_daily_totals,
    initialize_from_store,
)
from pagetally.plans.ingest import load_dumps
from pagetally.plans.maintenance import TotalsMismatchError, compact, undo_double_loads
from pagetally.sources.dumps import Dumps
from pagetally.sources.store import open_store_with_source_path, read_store
from tests.building import (
    row_multiset,
    count_files_per_folder,
    make_df,
    view,
    read_visible_files,
    write_dumps,
    write_store,
)


def test_compaction_aggregates_rows_and_respects_scope_and_file_size(spark, store):
    first_hour_rows = [view(f"P{i}", 0, i, None, None) for i in range(5)]
    for _ in range(2):
        write_store(
            spark, store, [*first_hour_rows, view("A", 1, None), view("A", 24, 1)]
        )
    compact(spark, store, "2012/01/01", max_rows_per_file=3)
    assert list(count_files_per_folder(store).values()) == [2, 1, 2]
    aggregated_rows = [view(f"P{i}", 0, 2 * i, None, None) for i in range(5)]
    expected = Counter(
        [*aggregated_rows, view("A", 1, None), view("A", 24, 1), view("A", 24, 1)]
    )
    assert row_multiset(read_store(spark, store)) == expected


def test_year_scope_compacts_all_months_of_that_year_only(spark, store):
    write_store(spark, store, [view("A", hours, 1) for hours in (-1, 0, 800)] * 2)
    compact(spark, store, "2012")
    expected = {view("A", -1, 1): 2, view("A", 0, 2): 1, view("A", 800, 2): 1}
    assert row_multiset(read_store(spark, store)) == expected


def test_large_partition_is_compacted_by_multiple_tasks(spark, store):
    rows = [view(f"P{i}", 0, 1) for i in range(400)]
    write_store(spark, store, rows)
    compact(spark, store, max_rows_per_file=10)
    assert len({path.split("part-")[1][:5] for path in read_visible_files(store)}) > 1
    assert row_multiset(read_store(spark, store)) == Counter(rows)


@pytest.mark.parametrize(
    "pages, copies, files", [(10, 20, 1), (50, 1, 5), (401, 2, 41)]
)
def test_compaction_minimizes_file_count(
    spark, store, many_tasks, pages, copies, files
):
    rows = [view(f"P{i}", hours, 1) for i in range(pages) for hours in range(2)]
    write_store(spark, store, rows * copies)
    compact(spark, store, max_rows_per_file=10)
    assert list(count_files_per_folder(store).values()) == [files, files]
    assert all(
        pq.read_metadata(f"{store}/{file}").num_rows <= 10
        for file in read_visible_files(store)
    )


def test_partitions_that_fit_in_one_file_are_shuffled_and_written_once(
    spark, store, page_writes
):
    write_store(
        spark, store, [view(name, hours, 1) for name in "AAB" for hours in range(2)]
    )
    page_writes.clear()
    compact(spark, store)
    (plan,) = page_writes
    assert plan.partition("BroadcastExchange")[0].count("Exchange") == 1


def test_small_and_large_partitions_preserve_source_path_and_are_sorted_by_page(
    spark, store
):
    table = open_store_with_source_path(spark, store)
    names_by_hour = {0: "CABA", 1: "EDCBAA", 2: "BABABA"}
    rows = [
        (*view(name, hour, 1), f"{hour}.gz")
        for hour in names_by_hour
        for name in names_by_hour[hour]
    ]
    table.append(make_df(spark, rows, table.schema))
    compact(spark, store, max_rows_per_file=4)
    files = [
        pq.ParquetFile(f"{store}/{file}").read().to_pydict()
        for file in read_visible_files(store)
    ]
    actual = [
        (*set(file["source_path"]), "".join(file["name"]), file["views"])
        for file in files
    ]
    assert sorted(actual) == [
        ("0.gz", "ABC", [2, 1, 1]),
        ("1.gz", "ABCD", [2, 1, 1, 1]),
        ("1.gz", "E", [1]),
        ("2.gz", "AB", [3, 3]),
    ]


@pytest.mark.parametrize("upkeep", [compact, undo_double_loads])
def test_maintenance_preserves_source_path(spark, store, upkeep):
    table = open_store_with_source_path(spark, store)
    rows = [(*view("A", 0, 1), "first.gz"), (*view("A", 1, 1), None)]
    table.append(make_df(spark, rows * 2, table.schema))
    upkeep(spark, store)
    assert row_multiset(table.read(), "source_path") == {("first.gz",): 1, (None,): 1}


def test_compaction_leaves_store_unchanged_on_totals_mismatch(
    spark, store, monkeypatch
):
    write_store(spark, store, [view("A", 0, 1), view("B", 0, 2)])
    files_before = read_visible_files(store)
    monkeypatch.setattr(
        maintenance, "volumes", lambda *args: volumes(*args).filter("name = 'A'")
    )
    with pytest.raises(TotalsMismatchError, match="2012/01/01/000000"):
        compact(spark, store)
    assert read_visible_files(store) == files_before


def test_repair_preserves_duplicates_within_a_load_and_skips_unaffected_partitions(
    spark, store
):
    single_load_rows = [view("A", 0, None, None)] * 2 + [view("B", 0, 5)] * 3
    unaffected_rows = [view("A", 1, 1), view("A", 1, 1), view("B", 1, 1)]
    write_store(spark, store, single_load_rows * 2 + unaffected_rows)
    unaffected_files = read_visible_files(
        f"{store}/year=2012/month=01/day=01/hour=010000"
    )

    report = row_multiset(undo_double_loads(spark, store).drop("year", "month", "day"))
    assert set(report) == {("000000", 2, 10, 5, 15), ("010000", 1, 3, 3, 3)}
    assert row_multiset(read_store(spark, store)) == Counter(
        single_load_rows + unaffected_rows
    )
    assert (
        read_visible_files(f"{store}/year=2012/month=01/day=01/hour=010000")
        == unaffected_files
    )

    files_after_repair = read_visible_files(store)
    undo_double_loads(spark, store)
    assert read_visible_files(store) == files_after_repair


def test_daily_totals_merge_each_dump_once_and_preserve_other_days(
    spark, tmp_path, store, output
):
    landing = tmp_path / "landing"
    initial_dumps = {f"pagecounts-2012010{day}-000000": [" A 1 10"] for day in (1, 2)}
    load_dumps(spark, write_dumps(landing, initial_dumps), store)
    initialize_from_store(spark, store, output)
    first_day_files = read_visible_files(f"{output}/year=2012/month=01/day=01")

    new_dumps = {
        "20120101-010000": ["en T:A 1 1"],
        "20120102-010000": [" A 2 x", "en B 3 30"],
    }
    write_dumps(
        landing,
        {f"pagecounts-{timestamp}": lines for timestamp, lines in new_dumps.items()},
    )
    dumps = Dumps.find(spark, str(landing))
    assert (
        len(merge_dumps(dumps.lines(), dumps.listing(), output, dumps_per_batch=1)) == 2
    )
    assert merge_dumps(dumps.lines(), dumps.listing(), output) == []
    assert set(
        row_multiset(open_daily_totals(spark, output).read().drop("year", "month"))
    ) == {
        ("01", None, "A", 1, 1, 10),
        ("02", None, "A", 2, 3, 10),
        ("02", "en", "B", 1, 3, 30),
    }
    assert read_visible_files(f"{output}/year=2012/month=01/day=01") == first_day_files
    with pytest.raises(FileExistsError):
        initialize_from_store(spark, store, output)
