"""Tests for the command-line interface."""

import shlex
from dataclasses import asdict
from datetime import date
from pathlib import Path

import pytest

from dialmart import Rules
from dialmart.cli import discover_jobs, get_job_options, main, parse_option
from tests.records import version
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("7", 7),
        ("2025-06-01", date(2025, 6, 1)),
        ("[100, 104]", (100, 104)),
        ('["2025-06-01"]', (date(2025, 6, 1),)),
        ("1 minute", "1 minute"),
    ],
)
def test_parse_option_infers_value_type(text, value):
    assert parse_option(f"name={text}") == ("name", value)


def test_lists_and_describes_jobs(capsys):
    main(["list"])
    assert "fact_sales_daily " in capsys.readouterr().out
    main(["show", "fact_sales_restatement"])
    assert "--set first=2025-06-01" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["fact_sales_incremental", "dynamic_target_setting", "stream_intake_ingest"]
)
def test_printed_defaults_round_trip_through_parse_option(capsys, name):
    main(["show", name])
    printed_options = [
        shlex.split(line)[1]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  --set")
    ]
    assert dict(map(parse_option, printed_options)) == {
        **get_job_options(discover_jobs()[name]),
        **asdict(Rules()),
    }


@pytest.mark.parametrize(
    "arguments", [["agent_leaderbord"], ["agent_leaderboard", "--set", "place=3"]]
)
def test_rejects_unknown_job_or_option_before_starting_spark(capsys, arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--source", "raw", "--warehouse", "stored"])
    assert "see `dialmart " in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_run_applies_rule_overrides_and_saves_queryable_table(
    spark, sandbox, capsys, monkeypatch
):
    monkeypatch.setattr("dialmart.cli.build_session", lambda master: spark)
    sandbox.deliver(agent_roster_scd=[version(end=date(2025, 2, 1))])
    path_args = ["--source", sandbox.source_dir, "--warehouse", sandbox.warehouse_dir]
    main(
        [
            "run",
            "roster_reporting_chain",
            *path_args,
            "--set",
            "period_end=2025-01-31",
            "--save-as",
            "chain",
        ]
    )
    assert "x000900" in capsys.readouterr().out
    assert collect_sorted_rows(sandbox.stored("chain")) == [
        ("x000001", "x000900", 1, True)
    ]
    main(
        [
            "sql",
            "SELECT first_name, superior FROM chain JOIN agent_roster_scd ON person = lower(agent_id)",
            *path_args,
        ]
    )
    assert "|Ana       |x000900 |" in capsys.readouterr().out
