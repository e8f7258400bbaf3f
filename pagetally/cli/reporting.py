"""CLI commands that write reports and exports."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from pagetally.analytics.rankings import query_dump_rows, query_page_totals
from pagetally.cli.options import (
    add_command,
    add_top_k_option,
    add_output_option,
    add_filter_options,
    write_or_preview,
    build_row_filter,
)
from pagetally.plans import daily_reports, exports, reports
from pagetally.sources.csv_files import DOUBLED_QUOTE
from pagetally.sources.dumps import Dumps
from pagetally.sources.store import read_store


def add_commands(commands) -> None:
    def add_csv_command(name: str, handler, *path_args: str) -> ArgumentParser:
        parser = add_command(commands, name, handler, *path_args)
        parser.add_argument(
            "--escape", default=DOUBLED_QUOTE, help="what precedes a quoted quote"
        )
        return parser

    parser = add_csv_command("report", _write_report, "store", "output")
    add_top_k_option(parser)
    parser.add_argument(
        "--ties", action="store_true", help="keep all pages that tie at the cut"
    )

    add_top_k_option(
        add_csv_command(
            "report-scopes", _write_scoped_reports, "store", "output", "scopes..."
        )
    )
    add_top_k_option(
        add_csv_command("report-ordered", _write_ordered_report, "store", "output")
    )

    parser = add_csv_command("report-daily", _write_daily_reports, "store", "reports")
    add_top_k_option(parser)
    parser.add_argument(
        "--load", metavar="LANDING", help="first append this folder of dumps"
    )

    parser = add_csv_command("direct", _write_dump_reports, "dumps...", "output")
    add_top_k_option(parser)
    add_filter_options(parser, default="prefixes")

    add_filter_options(
        add_csv_command("export", _export_totals, "dumps...", "output"),
        default="prefixes",
    )
    add_command(commands, "sort", _export_sorted, "store", "output")
    add_output_option(add_command(commands, "sql", _query_totals, "store", "statement"))

    parser = add_command(commands, "sql-dumps", _query_dumps, "dumps...", "statement")
    add_filter_options(parser, default="prefixes")
    add_output_option(parser)


def _write_report(spark: SparkSession, args: Namespace) -> None:
    """Write the top pages per language as CSV, for the store or one of its time partitions."""
    write = reports.write_report_with_ties if args.ties else reports.write_report
    write(spark, args.store, args.output, args.k, args.escape)


def _write_scoped_reports(spark: SparkSession, args: Namespace) -> None:
    """Write one report for each scope, such as all, 2012/01 or 2012/01/31/23."""
    reports.write_scoped_reports(
        spark, args.store, args.scopes, args.output, args.k, args.escape
    )


def _write_ordered_report(spark: SparkSession, args: Namespace) -> None:
    """Write the report with the most-viewed languages first."""
    reports.write_ordered_report(
        read_store(spark, args.store), args.output, args.k, args.escape
    )


def _write_daily_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the daily reports that are missing or out of date."""
    if args.load:
        paths = (args.load, args.store, args.reports)
        daily_reports.load_and_report(spark, *paths, args.k, escape=args.escape)
    else:
        daily_reports.update_daily_reports(
            spark, args.store, args.reports, args.k, args.escape
        )


def _write_dump_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the top rows per language for each dump file, bypassing the store."""
    predicate = build_row_filter(args)
    reports.write_dump_reports(
        spark, args.dumps, args.output, args.k, predicate, escape=args.escape
    )


def _export_totals(spark: SparkSession, args: Namespace) -> None:
    """Export per-page totals from the dumps as CSV."""
    lines = Dumps.find(spark, args.dumps).lines()
    exports.write_page_totals(lines, args.output, build_row_filter(args), args.escape)


def _export_sorted(spark: SparkSession, args: Namespace) -> None:
    """Export all stored rows as Parquet, sorted by language and views."""
    exports.write_sorted_rows(read_store(spark, args.store), args.output)


def _query_totals(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL statement over the view page_totals(lang, name, views)."""
    write_or_preview(
        query_page_totals(read_store(spark, args.store), args.statement), args.output
    )


def _query_dumps(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL statement over the view dump_rows(lang, name, views, bytes), without a store."""
    lines = Dumps.find(spark, args.dumps).lines()
    write_or_preview(
        query_dump_rows(lines, args.statement, rule=build_row_filter(args)), args.output
    )
