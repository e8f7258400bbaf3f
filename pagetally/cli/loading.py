"""CLI commands for ingestion and store maintenance."""

from argparse import Namespace

from pyspark.sql import SparkSession

from pagetally.cli.options import (
    add_command,
    add_output_option,
    add_filter_options,
    write_or_preview,
    build_row_filter,
)
from pagetally.functions.stamps import ALL_TIME, Stamp
from pagetally.operators.parsing import FILES_PER_DUMP
from pagetally.plans.checked_ingest import load_strict, load_with_quarantine
from pagetally.plans.daily_totals import merge_dumps, initialize_from_store
from pagetally.plans.ingest import (
    LoadReport,
    backfill,
    load_dumps,
    get_load_status,
    replace_hours,
)
from pagetally.plans.maintenance import MAX_ROWS_PER_FILE, compact, undo_double_loads
from pagetally.sources.dumps import Dumps
from pagetally.sources.store import open_store


def add_commands(commands) -> None:
    parser = add_command(commands, "ingest", _ingest, "dumps...", "store")
    add_filter_options(parser)
    parser.add_argument(
        "--literal-quotes", action="store_true", help="read quotes as plain text"
    )
    parser.add_argument("--files-per-dump", type=int, default=FILES_PER_DUMP)
    parser.add_argument(
        "--stamp", type=Stamp.parse, help="YYYYMMDD-HHMMSS, for misnamed files"
    )

    add_filter_options(add_command(commands, "backfill", _backfill, "landing", "store"))
    add_filter_options(add_command(commands, "reload", _reload, "dumps...", "store"))
    add_output_option(
        add_command(commands, "ingest-strict", _ingest_strict, "dumps...", "store")
    )
    add_output_option(
        add_command(
            commands,
            "ingest-sound",
            _ingest_with_quarantine,
            "dumps...",
            "store",
            "quarantine",
        )
    )
    add_output_option(add_command(commands, "status", _show_status, "store"))
    add_command(commands, "recover", _recover, "table")

    parser = add_command(commands, "compact", _compact, "store")
    parser.add_argument("--scope", default=ALL_TIME, help="a period such as 2012/01")
    parser.add_argument("--max-rows-per-file", type=int, default=MAX_ROWS_PER_FILE)

    parser = add_command(commands, "repair", _repair, "store")
    parser.add_argument("--scope", default=ALL_TIME, help="a period such as 2012/01")
    add_output_option(parser)

    add_command(commands, "start-totals", _init_totals, "store", "totals")
    add_filter_options(
        add_command(commands, "merge-totals", _merge_totals, "landing", "totals")
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append dump files, or directories of them, to the store."""
    outcome = load_dumps(
        spark,
        args.dumps,
        args.store,
        rule=build_row_filter(args),
        quoting=not args.literal_quotes,
        files_per_dump=args.files_per_dump,
        stamp=args.stamp,
    )
    _print_load_summary(outcome)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load dumps from a landing directory that have not been ingested yet; safe to rerun."""
    dumps = Dumps.find(spark, args.landing)
    loaded = backfill(
        dumps.lines(), dumps.listing(), args.store, build_row_filter(args)
    )
    _print_load_summary(LoadReport(loaded, dumps.misnamed, list(dumps.skipped)))


def _print_load_summary(outcome: LoadReport) -> None:
    print(
        ", ".join(
            f"{status} {len(paths)}" for status, paths in outcome._asdict().items()
        )
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Reload dumps, overwriting the stored hours with the same timestamp."""
    dumps = Dumps.find(spark, args.dumps)
    replace_hours(dumps.lines(), dumps.listing(), args.store, build_row_filter(args))


def _ingest_strict(spark: SparkSession, args: Namespace) -> None:
    """Append only dumps with no malformed lines and report each dump's validation result."""
    write_or_preview(
        load_strict(Dumps.find(spark, args.dumps).lines(), args.store), args.output
    )


def _ingest_with_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Append valid dump lines to the store and write invalid ones to a quarantine table."""
    lines = Dumps.find(spark, args.dumps).lines()
    write_or_preview(
        load_with_quarantine(lines, args.store, args.quarantine), args.output
    )


def _show_status(spark: SparkSession, args: Namespace) -> None:
    """Show the number of dumps loaded and a summary of the stored data for each hour."""
    write_or_preview(get_load_status(spark, args.store), args.output)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Complete an interrupted update to the store or any other table."""
    open_store(spark, args.table).updates.finish_interrupted()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the store into fewer files, with one row per page and hour."""
    compact(spark, args.store, args.scope, args.max_rows_per_file)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate hours that were loaded more than once."""
    write_or_preview(undo_double_loads(spark, args.store, args.scope), args.output)


def _init_totals(spark: SparkSession, args: Namespace) -> None:
    """Create the table of daily page totals from the store."""
    initialize_from_store(spark, args.store, args.totals)


def _merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge new dumps from a landing directory into the daily totals; safe to rerun."""
    dumps = Dumps.find(spark, args.landing)
    merged = merge_dumps(
        dumps.lines(), dumps.listing(), args.totals, build_row_filter(args)
    )
    print(f"merged {len(merged)} dumps")
