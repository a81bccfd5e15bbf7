"""Tests for store writes, reruns, failure recovery and retention."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from signalyard import jobs
from signalyard.inventory.loads import MACHINE_LEARNING_ITEMS
from signalyard.runs.state import RUN_STATE, upsert_polls, read_run_states
from signalyard.settings import Settings
from signalyard.sources.raw import read_raw
from signalyard.storage.retention import expire
from signalyard.storage.store import Store
from signalyard.storage.tables import Table
from signalyard.storage.writing import WriteOptions, WriteReport
from tests.rows import item, run
from tests.support import ago, make_df, iso_ago, collect_rows, collect_values

READINGS = Table(
    "readings",
    "time_generated timestamp, name string, value int",
    retention_days=2,
    required=("name",),
)


def append_times(store: Store, *timestamps: datetime) -> None:
    df = make_df(
        store.spark,
        "time_generated timestamp",
        [(timestamp,) for timestamp in timestamps],
    )
    store.append(READINGS, df, store.ledger.next_load(READINGS.name, "test"))


def test_append_conforms_rows_to_schema_and_reports_counts(spark, store):
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    df = make_df(
        spark,
        "value string, extra int, bad boolean, name string, time_generated timestamp",
        [
            ("1", 0, None, "a", ago()),
            ("x", 0, False, None, min_timestamp),
            ("3", 0, True, "b", ago()),
            ("4", 0, False, "c", None),
        ],
    )
    report = store.append(
        READINGS,
        df,
        store.ledger.next_load("readings", "test"),
        options=WriteOptions(("bad",)),
    )
    assert report == WriteReport(
        "readings", collected=4, written=2, failed=2, invalid=1, flags={"bad": 1}
    )
    assert collect_rows(store.read(READINGS)) == [
        (min_timestamp, None, None),
        (ago(), "a", 1),
    ]
    assert collect_rows(store.ledger.history(), "table", "success_rate", "status") == [
        ("readings", 50.0, "partial")
    ]
    assert store.tables() == [READINGS]


def test_interrupted_write_leaves_no_data(store, store_dir, stop_before_publishing):
    stop_before_publishing("readings")
    with pytest.raises(OSError):
        append_times(store, ago())
    assert store.read(READINGS).isEmpty()
    assert not list(Path(store_dir).rglob("*.parquet"))


def test_conflicting_write_to_same_load_fails(spark, store):
    load = store.ledger.next_load("readings", "test")
    df = make_df(spark, "time_generated timestamp", [(ago(),)])
    store.append(READINGS, df, load)
    with pytest.raises(FileExistsError):
        store.append(READINGS, df, load)
    assert store.read(READINGS).count() == 1


def test_rerun_loads_only_new_files_and_preserves_source_duplicates(
    spark, raw, store, store_dir
):
    raw.land("workspace_items", item("flow", "Dataflow"))
    raw.land("job_runs", run("a"), run("a"))
    for _ in range(2):
        assert collect_values(
            jobs.ingest_flow_runs(spark, raw.dir, store_dir), "run_id"
        ) == ["a", "a"]
    raw.land("job_runs", run("a"), run("b")).rename(
        raw.path("job_runs") / "odd [1] {a,b} 100%+é.parquet"
    )
    for _ in range(2):
        assert collect_values(
            jobs.ingest_flow_runs(spark, raw.dir, store_dir), "run_id"
        ) == ["a", "a", "a", "b"]
    assert len(store.ledger.last_note("data_flow_runs")["files"]) == 1


def test_ledger_skips_notes_covered_by_snapshot(store, store_dir, monkeypatch):
    monkeypatch.setattr("signalyard.storage.ledger.LOADS_PER_SNAPSHOT", 2)
    for count, file in enumerate("abc", start=1):
        store.ledger.add_note("readings", "test", {"files": [file]})
        assert store.ledger.unread("readings", "test", list("abcd")) == list(
            "abcd"[count:]
        )
    Path(store_dir, store.ledger.loads("readings")[0], "_note/note.json").write_text(
        "spoilt by the test"
    )
    assert store.ledger.unread("readings", "test", list("abcd")) == ["d"]


def test_filter_change_warns_that_loaded_files_are_not_reprocessed(
    spark, raw, store_dir, caplog
):
    raw.land("job_runs", run("a"))
    jobs.ingest_flow_runs(spark, raw.dir, store_dir)
    jobs.ingest_flow_runs(spark, raw.dir, store_dir, Settings(as_of=ago(hours=-1)))
    assert "changed" not in caplog.text
    jobs.ingest_flow_runs(spark, raw.dir, store_dir, Settings(lookback_hours=48))
    assert (
        "data_flow_runs: lookback_hours changed, but only new files are read"
        in caplog.text
    )


def test_warns_about_file_modified_after_load(spark, raw, store_dir, caplog):
    loaded_file = raw.land("job_runs", run("a"))
    jobs.ingest_flow_runs(spark, raw.dir, store_dir)
    raw.land("job_runs", run("a"), run("b")).replace(loaded_file)
    raw.land("job_runs", run("c"))
    jobs.ingest_flow_runs(spark, raw.dir, store_dir)
    assert (
        f"1 files changed after they were loaded, such as {loaded_file}" in caplog.text
    )


def test_inventory_rerun_adds_new_items_without_restoring_expired_ones(
    spark, raw, store, store_dir
):
    raw.land(
        "workspace_items",
        item("old", "MLModel", fetched_at=ago(days=61)),
        item("a", "MLModel"),
    )
    assert collect_values(
        jobs.ingest_ml_items(spark, raw.dir, store_dir), "item_id"
    ) == ["a", "old"]
    expire(store, MACHINE_LEARNING_ITEMS.table, ago())
    raw.land("workspace_items", item("b", "MLExperiment"))
    assert collect_values(
        jobs.ingest_ml_items(spark, raw.dir, store_dir), "item_id"
    ) == ["a", "b"]


def test_current_state_is_preserved_when_retention_rewrites_partition(
    spark, raw, store, store_dir
):
    fetch_times = {
        "expired": ago(days=60, hours=7),
        "kept": ago(days=60, hours=5),
        "new": ago(hours=9),
    }
    raw.land(
        "workspace_items",
        *(
            item(name, "MLModel", fetched_at=timestamp)
            for name, timestamp in fetch_times.items()
        ),
    )
    jobs.ingest_ml_items(spark, raw.dir, store_dir)
    expire(store, MACHINE_LEARNING_ITEMS.table, ago(hours=6))
    assert collect_values(store.current(MACHINE_LEARNING_ITEMS.table), "item_id") == [
        "kept",
        "new",
    ]
    assert store.current(MACHINE_LEARNING_ITEMS.table, "stranger").isEmpty()


def test_cutoff_within_partition_deletes_only_older_rows_from_disk(
    spark, store, store_dir
):
    append_times(
        store,
        ago(days=5),
        ago(days=2, hours=6, microseconds=1),
        ago(days=2, hours=6),
        ago(days=1),
    )
    for _ in range(2):
        expire(store, READINGS, ago(hours=6))
    on_disk_df = spark.read.parquet(f"{store_dir}/readings")
    assert collect_values(on_disk_df, "time_generated") == [
        ago(days=2, hours=6),
        ago(days=1),
    ]
    assert len(store.ledger.loads("readings", "revision")) == 1


def test_retention_soft_deletes_files_from_previous_run_and_logs_it(
    spark, store, store_dir, caplog
):
    append_times(Store(spark, store_dir), ago(days=9), ago(days=4), ago(days=1))
    expire(store, READINGS, ago(days=5))
    expire(store, READINGS, ago())
    assert collect_values(store.read(READINGS), "time_generated") == [ago(days=1)]
    assert [Path(store_dir, folder).is_dir() for folder in store.retired(READINGS)] == [
        True,
        True,
    ]
    assert (
        "readings: 2 folders of earlier runs are retired but still on disk"
        in caplog.text
    )


def test_table_without_time_column_is_fully_overwritten(spark, store, store_dir):
    table = replace(READINGS, time_column=None)
    Store(spark, store_dir).replace(table, make_df(spark, "value int", [(1,)]))
    assert collect_values(
        store.replace(table, store.read(table).selectExpr("value + 1 AS value")),
        "value",
    ) == [2]


def test_retention_is_idempotent(spark, raw, store_dir):
    raw.land(
        "job_runs",
        *(
            run(str(hours), fetched_at=ago(days=30, hours=hours))
            for hours in (1, 6, 7, 30)
        ),
    )
    settings = Settings(as_of=ago(hours=6))
    count_columns = ("rows_kept", "rows_removed")
    assert collect_rows(
        jobs.apply_retention(spark, raw.dir, store_dir, settings), *count_columns
    ) == [(0, 1), (2, 1)]
    assert collect_rows(
        jobs.apply_retention(spark, raw.dir, store_dir, settings), *count_columns
    ) == [(2, 0)]
    assert read_raw(spark, raw.dir, "job_runs").count() == 4


POLLS = (
    run("a", status="InProgress", failure_reason="slow", fetched_at=ago(days=9)),
    run("b", fetched_at=ago(days=8)),
    run("a", status=None, end_time_utc=iso_ago(minutes=59), fetched_at=ago(days=1)),
)
STATE_COLUMNS = (
    "run_id",
    "status",
    "failure_reason",
    "duration_ms",
    "first_seen",
    "last_seen",
)
FINAL_STATE = [
    ("a", None, None, 60_000, ago(days=9), ago(days=1)),
    ("b", "Completed", None, None, ago(days=8), ago(days=8)),
]


def test_upsert_handles_out_of_order_and_replayed_polls(spark, raw, store):
    for poll in (*reversed(POLLS), POLLS[0]):
        upsert_polls(store, spark.read.parquet(str(raw.land("job_runs", poll))))
    assert collect_rows(read_run_states(store), *STATE_COLUMNS) == FINAL_STATE


def test_upsert_writes_only_polled_runs_until_compaction(
    spark, raw, store, monkeypatch
):
    monkeypatch.setattr("signalyard.runs.state.MERGES_PER_COMPACTION", 3)
    for polls, expected_count in ((POLLS[:2], 2), (POLLS[2:], 3), (POLLS[2:], 2)):
        upsert_polls(store, spark.read.parquet(str(raw.land("job_runs", *polls))))
        assert store.read(RUN_STATE).count() == expected_count
    assert collect_rows(store.read(RUN_STATE), *STATE_COLUMNS) == FINAL_STATE


def test_interrupted_upsert_preserves_state_and_resumes_on_restart(
    spark, raw, store, store_dir, stop_before_publishing
):
    raw.land("job_runs", *POLLS)
    stop_before_publishing("revision-000000001")
    with pytest.raises(OSError):
        jobs.upsert_run_state(spark, raw.dir, store_dir)
    assert collect_rows(read_run_states(store), "run_id", "status") == [
        ("a", "InProgress"),
        ("b", "Completed"),
    ]
    for _ in range(2):
        assert (
            collect_rows(
                jobs.upsert_run_state(spark, raw.dir, store_dir), *STATE_COLUMNS
            )
            == FINAL_STATE
        )
    assert len(store.ledger.loads(RUN_STATE.name)) == 2
