"""Tests for the command-line interface."""

import pytest

from citeflow import cli
from citeflow.sinks.csv import read_csv_with_schema


@pytest.mark.parametrize("job", [None, *cli.discover_jobs()])
def test_every_command_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"] if job else ["--help"])
    assert "usage: citeflow" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, odd, tmp_path):
    assert (
        cli.main(
            [
                "rising-keywords",
                odd.dir,
                "--count",
                "1",
                "--save-csv",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert {
        row.rank for row in read_csv_with_schema(spark, str(tmp_path / "out")).collect()
    } == {1}


def test_result_is_printed_by_default(spark, odd, capsys):
    assert cli.main(["profile-table", odd.path("drugs"), "--column", "generic"]) == 0
    assert (
        "|generic|6|2|2|3||aspirin,β-blocker|0|17|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_parses_boolean_flags_and_grouped_options():
    parse = cli.build_parser().parse_args
    assert parse(["keyword-rows-keep-null", "data", "--keep-empty"]).keep_empty is True
    assert parse(["keyword-rows-keep-null", "data"]).keep_empty is False
    assert (
        parse(["follow-changes", "in", "out", "--poll-seconds", "60"]).poll_seconds
        == 60
    )


def test_missing_config_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert cli.main(["build-configured-table", str(tmp_path / "missing.toml")]) == 1
    assert "missing.toml" in capsys.readouterr().err
