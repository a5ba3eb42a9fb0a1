"""Test the CLI and the Spark session helpers."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from roomnights import session
from roomnights.catalogue import discover_queries
from roomnights.cli import main
from roomnights.schemas import CALENDAR
from roomnights.sources.tables import read_table
from tests.support import settings, write_csv


@pytest.fixture
def run(spark, tmp_path, awkward_market, capsys):
    def run_job(*args: str) -> tuple[int, list[dict]]:
        exit_code = main(
            [
                *args,
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--tables",
                str(awkward_market),
            ]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_job


@pytest.mark.parametrize(
    "command",
    [
        "load-weather",
        "load-weather --mode historical --run-date 2026-04-13",
        "merge-events",
        "register-users",
        "replace-snapshot 2025-09-14",
        "compact-calendar",
        "build-features --period 2026-01-01,2026-03-31",
        "build-pricing-features",
        "run-stream daily-events",
    ],
)
def test_job_succeeds_and_prints_report(run, command):
    exit_code, report = run(*command.split())
    assert exit_code == 0 and report


def test_partial_load_failure_returns_nonzero_exit_code(run, tmp_path):
    exit_code, report = run("load-holidays", "--years", "2025, 2031")
    assert exit_code == 1 and {line["year"]: line["status"] for line in report} == {
        2025: "skipped",
        2031: "error",
    }
    assert run("load-snapshots", "--landing", str(tmp_path))[0] == 1


@pytest.mark.parametrize(
    "commands",
    [["load-events"] * 2, [f"run-night --run-date 2026-04-0{day}" for day in (2, 3)]],
)
def test_failed_event_run_returns_nonzero_exit_code_only_once(run, commands):
    assert [run(*command.split())[0] for command in commands] == [1, 0]


def test_builds_pricing_features_from_csv_end_to_end(spark, tmp_path, capsys):
    snapshot = date(2026, 3, 15)
    landing = tmp_path / "landing"
    root = str(tmp_path / "warehouse")
    listing_rows = [
        ("1", "$90", 41.4, 2.1),
        ("2", "$70", 41.4, 2.1),
        ("3", "", 41.4, 2.1),
    ]
    write_csv(
        landing / "raw_listings",
        snapshot,
        ["id", "price", "latitude", "longitude"],
        listing_rows,
    )
    calendar_rows = [
        (listing_id, "2026-04-01", price) for listing_id, price, _, _ in listing_rows
    ]
    write_csv(
        landing / "raw_calendar",
        snapshot,
        ["listing_id", "date", "price"],
        calendar_rows,
    )
    write_csv(
        landing / "raw_reviews",
        snapshot,
        ["listing_id", "id", "date"],
        [("1", "7", "2026-03-10")],
    )

    load_args = [
        "--warehouse",
        root,
        "--landing",
        str(landing),
        "--snapshots",
        str(snapshot),
    ]
    assert (
        main(
            [
                "load-snapshots",
                *load_args,
                "--reviews",
                "--single-line",
                "calendar_days",
            ]
        )
        == 0
    )
    assert main(["replace-snapshot", str(snapshot), *load_args]) == 0
    assert main(["build-pricing-features", "--warehouse", root]) == 0
    query = "SELECT concat_ws('/', listing_id, reviews_last_30d, avg_price_nearby) FROM daily_listing_features"
    assert main(["sql", query, "--tables", root]) == 0
    stdout = capsys.readouterr().out
    assert "1/1/70.0" in stdout and "2/0/90.0" in stdout and "3/0" not in stdout


def test_query_reads_data_loaded_by_job(spark, run, tmp_path):
    _, actions = run("merge-events")
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "events_staged",
                "--tables",
                str(tmp_path / "warehouse"),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == sum(line["count"] for line in actions)


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


def test_user_config_overrides_defaults(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "123"}):
        assert (
            session.open_session().conf.get("spark.sql.files.openCostInBytes") == "123"
        )


def test_read_table_does_not_modify_session_config(spark, awkward_market):
    isolated_session = spark.newSession()
    original_conf = isolated_session.conf.getAll
    read_table(isolated_session, str(awkward_market), CALENDAR)
    assert isolated_session.conf.getAll == original_conf


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        session.shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(session.shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_fake_session("yarn", {}))
