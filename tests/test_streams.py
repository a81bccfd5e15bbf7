"""Tests that streaming results are unaffected by batching, input order, duplicates and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from signalyard import jobs
from signalyard.crosscheck import expand_fragments
from signalyard.settings import SettingsError
from signalyard.streaming.activity import HOURLY_INCREMENTS
from signalyard.streaming.gateways import ACTIVE_INTERVALS
from signalyard.streaming.outbound import ADMIN_OUTBOUND_ALERTS
from signalyard.streaming.runner import StreamOptions
from signalyard.streaming.runs import QUARANTINED_RUN_PAGES, RUN_STATUSES
from tests.rows import (
    make_event,
    execution,
    make_grant,
    log,
    make_page,
    run,
    make_snapshot,
)
from tests.support import ago, iso_ago, collect_rows, run_sql, collect_values

INPUTS = {
    "stream_access_point_enabled": ["workspace_snapshots"],
    "stream_admin_outbound": [
        "audit_events",
        "session_logs",
        "role_assignments",
        "workspace_snapshots",
    ],
    "stream_compliance_counts": ["workspace_snapshots"],
    "stream_gateway_failure_rate": ["gateway_lines"],
    "stream_gateway_resource_pressure": ["gateway_lines"],
    "stream_gateway_silence": ["gateway_lines"],
    "stream_hourly_activity": ["audit_events"],
    "stream_landed_runs": ["landed_pages"],
    "stream_notebook_outbound": ["audit_events", "session_logs"],
    "stream_workspace_exposure": ["workspace_snapshots"],
}


def sample_rows(sample_data, table: str) -> list[dict]:
    rows = pq.read_table(sample_data / "sf0.01" / f"{table}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    return rows


def test_dedup_keeps_one_source_poll_per_run_and_status(
    spark, sample_data, store, store_dir
):
    data_dir = sample_data / "sf0.01"
    time_exprs = [
        f"epoch_us({name}) AS {name}"
        for name in ("start_time", "end_time", "fetched_at")
    ]
    sql = (
        f"SELECT run_id, coalesce(status, ''), item_id, {', '.join(time_exprs)}"
        + " FROM {{run_polls}} WHERE is_recent"
    )
    polls = {
        tuple(row.values())
        for row in run_sql(expand_fragments(sql), data_dir).to_pylist()
    }

    result_df = jobs.stream_dedup_runs(spark, str(data_dir), store_dir)
    spark_time_exprs = (expr.replace("epoch_us", "unix_micros") for expr in time_exprs)
    stored_rows = collect_rows(
        result_df.selectExpr("run_id", "status", "item_id", *spark_time_exprs)
    )
    assert [row[:2] for row in stored_rows] == sorted({poll[:2] for poll in polls})
    assert set(stored_rows) <= polls
    assert len(store.ledger.loads(RUN_STATUSES.name)) == 3


def test_replaying_uncommitted_batch_does_not_duplicate_rows(
    spark, raw, tmp_path, store_dir
):
    raw.land("job_runs", run("a"), run("a"), run("a", status=None))
    jobs.stream_dedup_runs(spark, raw.dir, store_dir)
    for commit in (tmp_path / "store/_streams/dedup_runs/checkpoint/commits").iterdir():
        commit.unlink()
    raw.land("job_runs", run("a"), run("a", status=""), run("b"))
    statuses = collect_rows(
        jobs.stream_dedup_runs(spark, raw.dir, store_dir), "run_id", "status"
    )
    assert statuses == [("a", ""), ("a", "Completed"), ("b", "Completed")]


def test_dedup_handles_late_rows_and_late_duplicates_without_state_store(
    spark, raw, tmp_path, store_dir
):
    for i, days in enumerate((1, 100, 300, 1)):
        file = raw.land(
            "job_runs",
            run(
                str(days), start_time_utc=iso_ago(days=days), fetched_at=ago(days=days)
            ),
        )
        os.utime(file, (0, ago(days=900 - 300 * i).timestamp()))
    runs_df = jobs.stream_dedup_runs(
        spark, raw.dir, store_dir, StreamOptions(batches=4)
    )
    assert collect_values(runs_df, "run_id") == ["1", "100", "300"]
    assert not (tmp_path / "store/_streams/dedup_runs/checkpoint/state").exists()


def test_notebook_creations_join_outbound_calls_across_batches(spark, raw):
    for i in range(4):
        raw.land(
            "audit_events",
            *(make_event(name, activity="CreateNotebook") for name in (str(i), "0")),
        )
        raw.land("session_logs", log(i, "outbound"))
    assert (
        jobs.stream_notebook_outbound(
            spark, raw.dir, options=StreamOptions(batches=4)
        ).count()
        == 16
    )


def test_late_gateway_line_is_counted_in_its_window(spark, raw):
    for mtime, hours in enumerate((900, 1, 1, 900)):
        os.utime(
            raw.land("gateway_lines", execution("false", fetched_at=ago(hours=hours))),
            (mtime, mtime),
        )
    alerts_df = jobs.stream_gateway_failure_rate(
        spark, raw.dir, options=StreamOptions(batches=4)
    )
    assert collect_values(alerts_df, "total_queries") == [2] * 6


def test_overwritten_single_file_source_streams_only_new_rows(
    spark, raw, tmp_path, store_dir
):
    for copies in (2, 3, 3):
        raw.land("gateway_lines", *[execution("false")] * copies).replace(
            tmp_path / "gateway_lines.parquet"
        )
        alerts_df = jobs.stream_gateway_failure_rate(spark, str(tmp_path), store_dir)
        assert collect_values(alerts_df, "total_queries") == [copies] * 3


def test_late_baseline_triggers_access_point_alert_within_exclusive_bounds(
    spark, raw, store_dir
):
    ages = {
        "day": {"days": 1},
        "over a day": {"days": 1, "microseconds": 1},
        "week": {"days": 7},
    }
    ages["under a week"] = {"days": 7, "microseconds": -1}
    enabled_snapshots = [
        make_snapshot(name, settings={"access_point_enabled": True}, fetched_at=ago())
        for name in ages
    ]
    raw.land("workspace_snapshots", *enabled_snapshots * 2)
    assert jobs.stream_access_point_enabled(spark, raw.dir, store_dir).isEmpty()
    raw.land(
        "workspace_snapshots",
        *(make_snapshot(name, fetched_at=ago(**age)) for name, age in ages.items()),
    )
    alerts_df = jobs.stream_access_point_enabled(spark, raw.dir, store_dir)
    assert collect_values(alerts_df, "workspace_id") == ["over a day", "under a week"]


def test_late_role_grant_triggers_admin_outbound_alert(spark, raw, store, store_dir):
    grant_times = {
        "early": ago(days=7),
        "first": ago(days=7, microseconds=-1),
        "late": ago(hours=-23),
    }
    grant_times["last"] = ago(hours=-23, microseconds=1)
    raw.land(
        "audit_events",
        *(
            make_event(user, user_id=user, activity="CreateNotebook")
            for user in grant_times
        ),
    )
    raw.land("session_logs", log(1, " Outbound \nOutbound\nother", fetched_at=ago()))
    raw.land(
        "workspace_snapshots",
        make_snapshot("w", settings={"access_point_enabled": True}),
    )
    assert jobs.stream_admin_outbound(spark, raw.dir, store_dir).isEmpty()
    raw.land(
        "role_assignments",
        *(
            make_grant(user, fetched_at=timestamp)
            for user, timestamp in grant_times.items()
        ),
    )
    alerts_df = jobs.stream_admin_outbound(spark, raw.dir, store_dir)
    assert collect_rows(alerts_df, "user_id", "log_message") == [
        ("first", "Outbound"),
        ("last", "Outbound"),
    ]
    assert all(collect_values(store.read(ADMIN_OUTBOUND_ALERTS), "alert_description"))


def test_midnight_poll_counts_toward_compliance_window_ending_at_midnight(spark, raw):
    fetch_times = [ago(days=1), ago(days=1, microseconds=-1), ago(), ago()]
    raw.land(
        "workspace_snapshots",
        *(
            make_snapshot("w", lake_access_enabled=True, fetched_at=timestamp)
            for timestamp in fetch_times
        ),
    )
    checks = collect_rows(jobs.stream_compliance_counts(spark, raw.dir))
    assert checks == [(ago(days=1), "", False, 1), (ago(), "", False, 3)]


def test_hourly_activity_applies_failure_updates_and_counts_dropped_rows(
    spark, raw, store, store_dir
):
    raw.land(
        "audit_events",
        make_event("a"),
        make_event("late", creation_time=iso_ago(days=2)),
        make_event("odd", creation_time="2025"),
    )
    raw.land(
        "audit_events",
        make_event("a", is_success=False),
        make_event("a", is_success=False),
        make_event("b", workspace_id=None),
    )
    hourly_df = jobs.stream_hourly_activity(spark, raw.dir, store_dir)
    assert collect_rows(hourly_df) == [
        ("", ago(hours=1), 1, 0),
        ("w", ago(hours=1), 1, 1),
    ]
    assert store.read(HOURLY_INCREMENTS).groupBy().sum(
        "late_rows", "unreadable_rows"
    ).first() == (1, 1)


def test_redelivered_page_is_not_loaded_or_quarantined_twice(
    spark, raw, store, store_dir
):
    # The second page's JSON body is intentionally truncated.
    pages = [
        make_page(1, "job_instances", [{"id": "a"}]),
        make_page(2, "job_instances", '[{"id": "b"'),
    ]
    for _ in range(2):
        raw.land("landed_pages", *pages, *pages)
    assert collect_values(
        jobs.stream_landed_runs(spark, raw.dir, store_dir), "run_id"
    ) == ["a"]
    assert collect_rows(store.read(QUARANTINED_RUN_PAGES), "reason", "raw_text") == [
        ("broken", '[{"id": "b"')
    ]


def test_streams_pages_and_reports_directly_from_landed_files(
    spark, raw, tmp_path, store_dir
):
    def write_file(path: str, content: str) -> None:
        file = tmp_path / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
        os.utime(file, (0, ago().timestamp()))

    page_options = StreamOptions(landed_files=f"{tmp_path}/pages")
    report_options = StreamOptions(landed_files=f"{tmp_path}/*/{{service,profile}}")
    for count, folder in enumerate(("service", "profile"), start=1):
        write_file(
            f"pages/feed=job_instances/workspace_id=w/item_id=flow/{count}.json",
            '{"value":\n[{"id": "a"}]}',
        )
        write_file(f"pages/feed=custom/workspace_id=w/1{count}.json", "[{}]")
        write_file(
            f"pc/{folder}/QueryExecutionReport.csv", execution("false")["raw_data"]
        )
        runs_df = jobs.stream_landed_runs(spark, raw.dir, store_dir, page_options)
        alerts_df = jobs.stream_gateway_failure_rate(
            spark, raw.dir, store_dir, report_options
        )
        assert (
            collect_values(runs_df, "item_id"),
            collect_values(alerts_df, "failed_queries"),
        ) == (["flow"] * count, [count] * 3)


def test_new_file_with_old_modification_time_is_processed(spark, raw, store_dir):
    raw.land("job_runs", run("a"))
    jobs.stream_dedup_runs(spark, raw.dir, store_dir)
    os.utime(raw.land("job_runs", run("b")), (0, ago(days=365).timestamp()))
    assert collect_values(
        jobs.stream_dedup_runs(spark, raw.dir, store_dir), "run_id"
    ) == ["a", "b"]


def test_late_success_retracts_failure_rate_alert(spark, raw, store_dir):
    raw.land("gateway_lines", execution("false"), *[execution("unknown")] * 8)
    assert jobs.stream_gateway_failure_rate(spark, raw.dir, store_dir).count() == 3
    raw.land("gateway_lines", execution("true"))
    assert jobs.stream_gateway_failure_rate(spark, raw.dir, store_dir).isEmpty()


def test_late_gateway_line_updates_or_retracts_silence_alert(spark, raw, store_dir):
    def ingest_and_get_gaps(*hours_ago: int) -> list[tuple]:
        raw.land(
            "gateway_lines",
            *(execution(fetched_at=ago(hours=hours)) for hours in hours_ago),
        )
        return collect_rows(
            jobs.stream_gateway_silence(spark, raw.dir, store_dir),
            "last_seen",
            "resumed_at",
        )

    assert ingest_and_get_gaps(5, 2) == [
        (ago(hours=5), ago(hours=2)),
        (ago(hours=2), None),
    ]
    assert ingest_and_get_gaps(4, 1) == [(ago(hours=4), ago(hours=2))]
    assert ingest_and_get_gaps(3) == []


def test_running_stream_emits_silence_alert_without_new_input(
    spark, raw, store, store_dir
):
    alert_at = datetime.now(UTC) + timedelta(seconds=4)
    raw.land("gateway_lines", execution(fetched_at=alert_at - timedelta(hours=1)))
    options = StreamOptions(every=timedelta(seconds=0.5))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_gateway_silence, spark, raw.dir, store_dir, options
        )
        time.sleep(4)
        seen_loads = set()
        while (
            len(seen_loads) < 4
            and not future.done()
            and datetime.now(UTC) < alert_at + timedelta(minutes=2)
        ):
            seen_loads.update(store.ledger.loads(ACTIVE_INTERVALS.name))
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
        assert collect_rows(future.result(), "alert_at", "resumed_at") == [
            (alert_at, None)
        ]


def test_rejects_invalid_stream_options(spark, raw):
    with pytest.raises(SettingsError, match="every.*batches"):
        jobs.stream_dedup_runs(
            spark, raw.dir, options=StreamOptions(batches=0, every=timedelta())
        )
