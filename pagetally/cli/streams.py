"""CLI commands that run streaming queries over a landing directory."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from pagetally.cli.options import add_command, add_filter_options, build_row_filter
from pagetally.sources.dumps import Dumps
from pagetally.streaming.bursts import start_bursts
from pagetally.streaming.landing import start_ingest, stream_lines, stream_rows
from pagetally.streaming.lateness import ALLOWED_LATENESS_HOURS, start_late_routing
from pagetally.streaming.leaderboard import start_leaderboard
from pagetally.streaming.profiles import start_page_profiles
from pagetally.streaming.redelivery import start_deduplication
from pagetally.streaming.surges import start_surge_alerts
from pagetally.streaming.windows import start_language_windows

LIVE_TABLES = {
    "leaderboard": start_leaderboard,
    "windows": start_language_windows,
    "profiles": start_page_profiles,
    "bursts": start_bursts,
    "surges": start_surge_alerts,
}


def add_commands(commands) -> None:
    def add_stream_command(name: str, handler, *output_args: str) -> ArgumentParser:
        parser = add_command(
            commands, name, handler, "landing", *output_args, "checkpoint"
        )
        parser.add_argument(
            "--every", help="keep running, such as '5 minutes'; default: catch up"
        )
        add_filter_options(parser)
        return parser

    add_stream_command("watch", _stream_ingest, "store", "refusals")
    add_stream_command("watch-distinct", _stream_deduplicate, "table")
    late_parser = add_stream_command("watch-late", _late, "store", "late")
    late_parser.add_argument(
        "--allowed-hours", type=int, default=ALLOWED_LATENESS_HOURS
    )
    table_parser = add_stream_command("watch-table", _stream_live_table, "table")
    table_parser.add_argument("--keep", choices=LIVE_TABLES, required=True)


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load each dump into the store exactly once as it arrives."""
    paths = (args.landing, args.store, args.refusals, args.checkpoint)
    start_ingest(
        spark, *paths, rule=build_row_filter(args), interval=args.every
    ).awaitTermination()


def _stream_deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated rows to a table, even if a dump is redelivered."""
    lines = stream_lines(spark, args.landing)
    start_deduplication(
        lines,
        args.table,
        args.checkpoint,
        rule=build_row_filter(args),
        interval=args.every,
    ).awaitTermination()


def _late(spark: SparkSession, args: Namespace) -> None:
    """Route on-time dumps to the store and late-arriving dumps to a separate table."""
    start_late_routing(
        stream_lines(spark, args.landing),
        lambda: Dumps.find(spark, args.landing).listing(),
        args.store,
        args.late,
        args.checkpoint,
        allowed_hours=args.allowed_hours,
        rule=build_row_filter(args),
        interval=args.every,
    ).awaitTermination()


def _stream_live_table(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live leaderboard, sliding-window totals, page profiles, bursts or surge alerts."""
    rows = stream_rows(spark, args.landing, build_row_filter(args))
    start_query = LIVE_TABLES[args.keep]
    start_query(
        rows, args.table, args.checkpoint, interval=args.every
    ).awaitTermination()
