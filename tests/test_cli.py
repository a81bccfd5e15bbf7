"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from signalyard import jobs
from signalyard.cli import JOBS, parse_job_arguments, main
from signalyard.settings import Settings
from tests.rows import item
from tests.support import ago, collect_values


def test_every_job_is_listed_with_description_and_accepts_default_arguments(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == jobs.__all__
    assert all(line.endswith(".") for line in lines)
    for job in JOBS.values():
        parse_job_arguments(job, "store", [])


def test_overrides_apply_to_job_arguments_settings_and_stream_options():
    overrides = [
        "as_of=2025-06-01",
        "with_logs=False",
        "capacity_ids=",
        "log_types=a,b",
        "max_applications=5",
    ]
    assert parse_job_arguments(jobs.cycle_spark_drilldown, "store", overrides) == {
        "store_dir": "store",
        "settings": Settings(
            as_of=ago(), capacity_ids=(), log_types=("a", "b"), max_applications=5
        ),
        "with_logs": False,
    }
    arguments = parse_job_arguments(jobs.stream_gateway_silence, "store", ["every=5m"])
    assert arguments["options"].every == timedelta(minutes=5)
    assert datetime.now(UTC) - arguments["as_of"] < timedelta(minutes=1)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["slow_runs", "--set", "speed=2"], "no parameter speed"),
        (["slow_runs", "--set", "factor=much"], "factor cannot be 'much'"),
        (["ingest_ml_items"], "needs --store"),
        (
            ["ingest_ml_items", "--store", "unused", "--set", "lookback_hours=0"],
            "between 1 and 720",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "--data", "unused", *arguments])
    assert complaint in capsys.readouterr().err


def test_cli_loads_inspects_and_expires_store(
    spark, raw, tmp_path, store_dir, capsys, stop_before_publishing
):
    raw.land(
        "workspace_items",
        item("new", "MLModel"),
        item("old", "MLModel", fetched_at=ago(days=61)),
    )
    cycle_args = [
        "run",
        "cycle_advanced_workloads",
        "--data",
        raw.dir,
        "--store",
        store_dir,
    ]
    stop_before_publishing("mirroring")
    assert main([*cycle_args, "--rows", "0"]) == 1
    assert capsys.readouterr().out == ""
    assert main([*cycle_args, "--out", str(tmp_path / "out")]) == 0
    assert collect_values(spark.read.parquet(str(tmp_path / "out")), "ingested") == [
        0,
        0,
        2,
    ]

    assert main(["tables", "--store", store_dir]) == 0
    assert (
        "mirroring (kept 60 days by time_generated): mirrored_db_id, "
        in capsys.readouterr().out
    )
    assert main(["history", "--store", store_dir]) == 0
    assert "machine_learning_items/load_id=load-000000001" in capsys.readouterr().out
    assert main(["expire", "--store", store_dir, "--as-of", "2025-06-01"]) == 0
    assert [Path(line).name for line in capsys.readouterr().out.splitlines()] == [
        "event_date=2025-04-01"
    ]
