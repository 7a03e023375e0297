"""Tests for the command-line interface."""

from datetime import date

import pytest

from tarry import PresenceRules, cli
from tarry.jobs import discover_jobs
from tarry.streaming import StreamOptions
from tests.compare import rows
from tests.tables import make_visit_rows


def parse_job_settings(command):
    return cli.get_job_kwargs(cli.build_parser().parse_args(command.split()))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in discover_jobs())
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_parses_flat_flags_into_rules_and_stream_options():
    options = "--output-dir out --min-rssi -75 --mode follow --lateness-seconds 30 --max-files-per-batch none"
    assert parse_job_settings(f"stream_probe_lines_to_stored_visits in {options}") == {
        "output_dir": "out",
        "options": StreamOptions(mode="follow", lateness_seconds=30),
        "rules": PresenceRules(min_rssi=-75.0),
    }


def test_parses_date_and_list_arguments():
    assert parse_job_settings("incremental_daily_visits in --day 2024-05-03")[
        "day"
    ] == date(2024, 5, 3)
    assert parse_job_settings("timeout_sweep in --timeouts 20 40") == {
        "timeouts": [20, 40]
    }


def test_requires_secret_environment_variable(monkeypatch, capsys):
    monkeypatch.delenv(cli.SECRET_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        cli.main(["pseudonymize_visits", "in"])
    assert cli.SECRET_VARIABLE in capsys.readouterr().err
    # Dummy secret for testing only.
    monkeypatch.setenv(cli.SECRET_VARIABLE, "not-a-real-secret")
    assert parse_job_settings("pseudonymize_visits in")["secret"] == "not-a-real-secret"


def test_prints_or_saves_result(spark, tables, output_dir, capsys):
    data_dir = tables(
        visits=make_visit_rows([("aa", 5, 0, 9)]), zones=[(5, "North", None)]
    )
    command = [
        "visits_in_zone",
        data_dir,
        "--zone-id",
        "5",
        "--start",
        "2024-01-01",
        "--end",
        "2024-01-01 10:00:09",
    ]
    cli.main(command, spark)
    assert "North" in capsys.readouterr().out
    cli.main([*command, "--save", output_dir], spark)
    assert rows(spark.read.parquet(output_dir)) == [("North", 1)]
