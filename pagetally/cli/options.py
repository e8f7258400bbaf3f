"""Options and helpers shared by the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pagetally.functions.titles import (
    NAMESPACE_PATTERN,
    has_no_colon,
    lacks_prefixes,
    misses_pattern,
)
from pagetally.schema import TOP_K

_PREVIEW_ROWS = 50


def add_command(
    commands,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    *path_args: str
) -> ArgumentParser:
    """Add a subcommand with the given path arguments. Those ending in `...` take multiple paths."""
    parser = commands.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for path_arg in path_args:
        parser.add_argument(
            path_arg.rstrip("."), nargs="+" if path_arg.endswith("...") else None
        )
    return parser


def add_top_k_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "-k", type=int, default=TOP_K, help="pages per language (%(default)s)"
    )


def add_filter_options(parser: ArgumentParser, default: str = "colon") -> None:
    parser.add_argument(
        "--drop",
        choices=("colon", "prefixes", "pattern", "nothing"),
        default=default,
        help="which titles to drop (%(default)s)",
    )
    parser.add_argument(
        "--pattern", default=NAMESPACE_PATTERN, help="regex for --drop pattern"
    )
    parser.add_argument("--languages", help="keep only these codes, such as en,es,af")
    parser.add_argument("--where", help="keep only rows that meet this SQL condition")


def build_row_filter(args: Namespace) -> Column:
    """Build a filter predicate from the options defined by `add_filter_options`."""
    predicate = {
        "colon": has_no_colon,
        "prefixes": lacks_prefixes,
        "pattern": lambda: misses_pattern(args.pattern),
        "nothing": col("name").isNotNull,
    }[args.drop]()
    if args.languages:
        predicate &= col("lang").isin(args.languages.split(","))
    if args.where:
        predicate &= expr(args.where)
    return predicate


def add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: preview"
    )


def write_or_preview(df: DataFrame, output_path: str | None) -> None:
    """Write the DataFrame as Parquet, or print its first rows if no output path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_PREVIEW_ROWS, truncate=60)
