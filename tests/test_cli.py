"""End-to-end tests for the CLI commands, using files on disk."""

import inspect

import pytest

from pagetally import cli
from pagetally.cli.analyses import ANALYSES
from pagetally.sources.store import read_store
from tests.building import (
    TWO_HOUR_DUMPS,
    row_multiset,
    read_single_file_lines,
    view,
    read_visible_files,
    write_dumps,
    write_store,
)
from tests.stopping import stopped_before_move


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    write_dumps(tmp_path / "landing", TWO_HOUR_DUMPS)

    def run_command(command, *extra_args):
        return cli.main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )

    return run_command


def test_ingest_then_report(run, output):
    options = "--drop prefixes --languages en,de --files-per-dump 1 --where"
    assert run(f"ingest @landing @store {options}", "views > 20") == 0
    assert run("report @store/year=2012 @output -k 1") == 0
    assert read_single_file_lines(output) == [
        "lang,name,views",
        "de,Spezial:Suche,300",
        "en,Main_Page,250",
    ]


def test_user_errors_print_message_and_return_nonzero_exit_code(run, capsys):
    assert run("report @missing @output") == 1
    assert run("export @landing @landing") == 1
    assert capsys.readouterr().err.count("pagetally: ") == 2


def test_report_fails_until_interrupted_load_is_recovered(spark, run, store):
    with stopped_before_move("/store/year=", 2):
        write_store(spark, store, [view("A", 0, 1), view("A", 1, 1)])
    assert run("report @store @output") == 1
    assert run("recover @store") == run("report @store @output") == 0


@pytest.mark.parametrize(
    "commands",
    [
        ["backfill @landing @store", "watch @landing @store @refusals @checkpoint"],
        ["ingest-strict @landing @store", "reload @landing @store"],
        [
            "ingest-sound @landing @store @aside",
            "ingest @landing @store",
            "repair @store",
        ],
        ["watch-late @landing @store @late @checkpoint", "compact @store --scope 2012"],
    ],
    ids=lambda commands: commands[-1].split()[0],
)
def test_load_workflows_leave_no_duplicates(spark, run, store, commands):
    assert [run(command) for command in commands] == [0] * len(commands)
    assert list(row_multiset(read_store(spark, store)).values()) == [1] * 11


@pytest.mark.parametrize(
    "command",
    [
        "report @store @output --ties",
        "report-scopes @store @output all 2012/01",
        "report-ordered @store @output",
        "report-daily @other @output --load @landing",
        "direct @landing/pagecounts-20120101-000000.gz @output",
        "export @landing @output --drop pattern --pattern Main.*",
        "sort @store @output",
        "status @store --output @output",
        "start-totals @store @output",
        "merge-totals @landing @output",
        "watch-distinct @landing @output @checkpoint",
        "watch-table @landing @output @checkpoint --keep leaderboard",
        "analyze ranges @store 2012-01-01T00/2012-01-01T01 --output @output",
        "analyze redeliveries @store @landing --output @output",
        "analyze language-forecast @store 2012-01-02 --output @output",
    ],
    ids=lambda command: " ".join(command.split()[:2]),
)
def test_commands_write_their_output(run, output, command):
    if "@store" in command:
        run("ingest @landing @store --files-per-dump 1")
    assert run(command) == 0
    assert read_visible_files(output)


def test_analysis_accepts_thresholds_as_options(spark, run, output):
    run("ingest @landing @store")
    assert run("analyze bandwidth @store -k 1 --output @output") == 0
    assert set(row_multiset(spark.read.parquet(output), "name")) == {
        ("Main_Page",),
        ("Berlin",),
    }


def test_sql_prints_result_preview(run, capsys):
    run("ingest @landing @store")
    run("sql @store", "SELECT max(views) AS most FROM page_totals")
    assert "250" in capsys.readouterr().out


def test_sql_dumps_queries_cleaned_rows_before_aggregation(spark, run, output):
    query = "SELECT views FROM dump_rows WHERE lang = 'en' AND views >= 100"
    assert run("sql-dumps --output @output @landing", query) == 0
    assert row_multiset(spark.read.parquet(output)) == {(100,): 1, (150,): 1}


@pytest.mark.parametrize(
    "command",
    [
        "report @store @output",
        "report-scopes @store @output 2012",
        "report-ordered @store @output",
        "report-daily @store @output",
        "direct @quoted/pagecounts-20120101-000000 @output",
        "export @quoted @output",
    ],
    ids=lambda command: command.split()[0],
)
def test_csv_writers_support_backslash_escaping(run, tmp_path, output, command):
    write_dumps(
        tmp_path / "quoted", {"pagecounts-20120101-000000": ['en 12"_single 3 0']}
    )
    run("ingest @quoted @store")
    assert run(f"{command} --escape", "\\") == 0
    assert 'en,"12\\"_single",3' in read_single_file_lines(output)[1]


def test_every_analysis_receives_required_inputs_and_has_help(capsys):
    for name, (analysis, *inputs) in ANALYSES.items():
        inspect.signature(analysis).bind(*inputs)
        with pytest.raises(SystemExit, match="0"):
            cli.main(["analyze", name, "--help"])
        assert "--output" in capsys.readouterr().out
