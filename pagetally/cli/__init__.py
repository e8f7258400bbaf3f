"""Load hourly page-view dumps into a Parquet store, maintain the store and generate reports."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from pagetally.cli import analyses, loading, reporting, streams
from pagetally.session import build_session
from pagetally.sources.updates import UnfinishedUpdateError


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser. Each subcommand sets a `run(spark, args)` handler."""
    parser = argparse.ArgumentParser(prog="pagetally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; default: as submitted"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (loading, reporting, analyses, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(args.master), args)
    except (AnalysisException, OSError, UnfinishedUpdateError, ValueError) as error:
        print(f"pagetally: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
