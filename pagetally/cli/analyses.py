"""The `analyze` command: run an analysis or model on a store, landing folder and lookup tables."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from pagetally.analytics import (
    across_languages,
    board_history,
    dump_audits,
    namespaces,
    periods,
    popularity,
    rankings,
    series,
    spellings,
    store_audits,
    summaries,
    traffic,
    trends,
)
from pagetally.cli.options import add_output_option, write_or_preview
from pagetally.models import (
    automation,
    events,
    language_forecast,
    page_forecast,
    rhythms,
)
from pagetally.sources.dumps import Dumps
from pagetally.sources.store import read_store
from pagetally.sources.tables import read_as


def _parse_hour_ranges(_: SparkSession, text: str) -> dict[str, tuple[datetime, ...]]:
    return {
        span: tuple(map(datetime.fromisoformat, span.split("/")))
        for span in text.split(",")
    }


# Maps each input type to (CLI argument name, help text, reader function).
_INPUTS = {
    "store": ("store", "the store or one of its time folders", read_store),
    "dump_rows": (
        "dumps",
        "a dump or a folder",
        lambda *args: Dumps.find(*args).rows(),
    ),
    "lines": ("dumps", "a dump or a folder", lambda *args: Dumps.find(*args).lines()),
    "listing": (
        "dumps",
        "a dump or a folder",
        lambda *args: Dumps.find(*args).listing(),
    ),
    "prefixes": (
        "prefixes",
        "a Parquet table",
        partial(read_as, name="namespace_prefixes"),
    ),
    "redirects": (
        "redirects",
        "a Parquet table",
        partial(read_as, name="page_redirects"),
    ),
    "links": ("links", "a Parquet table", partial(read_as, name="language_links")),
    "reviews": ("reviews", "a Parquet table", partial(read_as, name="page_reviews")),
    "summaries": (
        "summaries",
        "written summaries",
        lambda spark, path: spark.read.parquet(path),
    ),
    "date": ("date", "such as 2012-01-08", lambda _, text: date.fromisoformat(text)),
    "ranges": (
        "ranges",
        "such as 2011-12-31T18/2012-01-01T05, comma-separated",
        _parse_hour_ranges,
    ),
    "title": ("title", "such as Main_Page", lambda _, text: text),
}

ANALYSES = {
    "names": (dump_audits.check_names, "listing"),
    "quotes": (dump_audits.quoting_differences, "lines"),
    "title-rules": (dump_audits.title_rule_verdicts, "dump_rows"),
    "redeliveries": (dump_audits.redelivery_differences, "store", "lines", "listing"),
    "repeated-pages": (store_audits.repeated_pages, "store"),
    "missing-hours": (store_audits.coverage_gaps, "store", "listing"),
    "partial-hours": (store_audits.hour_completeness, "store"),
    "ranks": (rankings.page_ranks, "store"),
    "bandwidth": (rankings.bandwidth_leaders, "store"),
    "ranges": (periods.range_leaders, "store", "ranges"),
    "periods": (periods.period_leaders, "store"),
    "rolling-week": (periods.rolling_leaders, "store"),
    "top-articles": (namespaces.top_articles, "dump_rows", "prefixes"),
    "namespaces": (namespaces.traffic_by_kind, "dump_rows", "prefixes"),
    "spellings": (spellings.merged_spellings, "store"),
    "redirects": (spellings.merged_redirects, "store", "redirects"),
    "top-resolved": (spellings.article_leaders, "store", "redirects"),
    "gainers": (trends.daily_gainers, "store"),
    "spikes": (trends.daily_spikes, "store"),
    "turnover": (trends.daily_turnover, "store"),
    "movements": (board_history.daily_movements, "store"),
    "streaks": (board_history.hourly_streaks, "store"),
    "daily-series": (series.daily_series, "store"),
    "title-series": (series.title_by_hour, "store", "title"),
    "correlations": (series.leader_correlations, "store"),
    "daily-traffic": (traffic.daily_traffic, "store"),
    "full-days": (traffic.full_day_estimates, "store"),
    "families": (traffic.family_totals, "store"),
    "reading-hours": (traffic.reading_hours, "store"),
    "concentration": (popularity.concentration, "store"),
    "power-law": (popularity.power_law_fits, "store"),
    "shared-titles": (across_languages.shared_titles, "store"),
    "overlaps": (across_languages.title_overlaps, "store"),
    "topics": (across_languages.topic_totals, "store", "links"),
    "page-sketches": (summaries.daily_page_sketches, "store"),
    "distinct-pages": (summaries.distinct_pages_by_period, "summaries"),
    "heavy-summaries": (summaries.daily_heavy_pages, "store"),
    "heavy-pages": (summaries.heavy_pages, "summaries"),
    "quantiles": (summaries.hourly_quantiles, "store"),
    "language-forecast": (language_forecast.hourly_forecast, "store", "date"),
    "page-forecast": (page_forecast.daily_forecast, "store", "date"),
    "rhythms": (rhythms.rhythm_clusters, "store"),
    "automation": (automation.automation_scores, "store", "reviews"),
    "top-human": (automation.human_leaders, "store", "reviews"),
    "events": (events.news_events, "store", "links"),
}


def add_commands(subparsers) -> None:
    summary = "Run an audit, analysis or model; see analyze --help."
    analysis_parsers = subparsers.add_parser("analyze", help=summary).add_subparsers(
        title="analyses", dest="analysis", metavar="ANALYSIS", required=True
    )
    for name, (analysis, *input_keys) in ANALYSES.items():
        first_line = analysis.__doc__.splitlines()[0].replace("%", "%%")
        parser = analysis_parsers.add_parser(
            name, help=first_line, description=analysis.__doc__
        )
        parser.set_defaults(run=_analyze)
        for arg, help_text in dict(_INPUTS[key][:2] for key in input_keys).items():
            parser.add_argument(arg, help=help_text)
        for param, default in _get_numeric_params(analysis).items():
            flag = "-k" if param == "k" else f"--{param.replace('_', '-')}"
            param_type = analysis.__annotations__[param]
            parser.add_argument(
                flag, type=param_type, default=default, help="default: %(default)s"
            )
        add_output_option(parser)


def _get_numeric_params(analysis: Callable) -> dict[str, float]:
    """Return an analysis's numeric parameters and their defaults, to expose as CLI options."""
    parameters = inspect.signature(analysis).parameters.values()
    return {p.name: p.default for p in parameters if p.annotation in (int, float)}


def _analyze(spark: SparkSession, args: Namespace) -> None:
    analysis, *input_keys = ANALYSES[args.analysis]
    inputs = [
        reader(spark, getattr(args, arg))
        for arg, _, reader in map(_INPUTS.get, input_keys)
    ]
    params = {param: getattr(args, param) for param in _get_numeric_params(analysis)}
    write_or_preview(analysis(*inputs, **params), args.output)
