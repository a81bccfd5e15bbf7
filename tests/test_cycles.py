"""Tests for ingestion cycles: row count reconciliation, source failures, restarts and strategies."""

import shutil
from pathlib import Path

import pytest

from signalyard import jobs
from signalyard.activity.loads import USER_ACTIVITY
from signalyard.inventory.loads import SEMANTIC_MODELS
from signalyard.plans.adaptive import SKIPPED_SOURCES
from signalyard.plans.cycling import CYCLE_SUMMARIES
from signalyard.plans.drilldown import RECENT_LOG_LINES, SESSION_PROBLEMS
from signalyard.session import as_work_table
from signalyard.settings import Settings
from signalyard.storage.retention import expire
from tests.rows import make_event, item, log, response, run, session, make_snapshot
from tests.support import ago, iso_ago, get_physical_plan, collect_rows, collect_values


@pytest.fixture
def tenant(raw):
    """Create two workspaces with one record for most sources; "m" has built-in monitoring and "w" does not."""
    for workspace in "mw":
        scope, kinds = {"workspace_id": workspace}, (
            "Dataflow",
            "SemanticModel",
            "Notebook",
            "MLModel",
        )
        raw.land(
            "workspace_items",
            *(item(workspace + kind, kind, **scope) for kind in kinds)
        )
        raw.land(
            "job_runs",
            *(
                run(workspace + kind, workspace + kind, workspace_id="other")
                for kind in kinds
            )
        )
        raw.land("audit_events", make_event(workspace, **scope))
        raw.land(
            "role_assignments",
            *({"assignment_type": kind, **scope} for kind in ("Workspace", "Capacity"))
        )
    raw.land(
        "capacity_polls",
        {"poll_id": 1, "capacity_id": "c", "workloads": [{"name": "Models"}, None]},
    )
    raw.land("detail_responses", response(1, "monitoring", "m", {}))
    return raw


def test_capacity_source_is_skipped_when_not_configured(
    spark, tenant, store, store_dir
):
    reconciliation_df = jobs.cycle_full(
        spark, tenant.dir, store_dir, Settings(capacity_ids=())
    )
    counts = {"dataset_refreshes": 2, "flow_runs": 1, "user_activity": 1}
    assert collect_rows(reconciliation_df) == [
        (source, scope, count, count)
        for source, count in counts.items()
        for scope in "mw"
    ]
    summary = store.ledger.last_note(CYCLE_SUMMARIES)
    assert (summary["status"], summary["total_ingested"]) == ("completed", 8)
    assert summary["skipped"] == {"capacity_utilization": "no capacity is configured"}


def test_corrupt_source_file_does_not_block_other_sources(
    spark, tenant, store, store_dir
):
    # Simulate corruption with a file that is not valid Parquet.
    (tenant.path("audit_events") / "corrupt.parquet").write_text("not Parquet")
    loaded_sources = set(
        collect_values(jobs.cycle_full(spark, tenant.dir, store_dir), "source_name")
    )
    assert loaded_sources == {"capacity_utilization", "dataset_refreshes", "flow_runs"}
    assert store.ledger.last_note(CYCLE_SUMMARIES)["status"] == "partial"


def test_cycle_writes_summary_when_all_sources_fail(
    spark, tenant, store, store_dir, stop_before_publishing
):
    stop_before_publishing("real_time_items", "mirroring", "machine_learning_items")
    assert jobs.cycle_advanced_workloads(spark, tenant.dir, store_dir).isEmpty()
    assert len(store.ledger.last_note(CYCLE_SUMMARIES)["errors"]) == 3


def test_restart_completes_sources_that_failed_in_any_phase(
    spark, tenant, store, store_dir, stop_before_publishing
):
    stop_before_publishing("notebook_runs", "permissions", "machine_learning_items")
    jobs.cycle_comprehensive(spark, tenant.dir, store_dir)
    errors = store.ledger.last_note(CYCLE_SUMMARIES)["errors"]
    assert [error.partition(":")[0] for error in errors] == [
        "notebooks",
        "permissions",
        "ml_ai",
    ]

    totals_df = jobs.cycle_comprehensive(spark, tenant.dir, store_dir)
    assert collect_rows(totals_df) == [
        (workspace, 2, 7, 1, 10, 10) for workspace in "mw"
    ]
    summary = store.ledger.last_note(CYCLE_SUMMARIES)
    ingested_counts = {
        source: count for source, count in summary["ingested"].items() if count
    }
    assert (summary["status"], ingested_counts) == (
        "completed",
        {"notebooks": 2, "permissions": 4, "ml_ai": 2},
    )


def test_incomplete_cycle_resumes_with_original_as_of_time(
    spark, tenant, store, store_dir, stop_before_publishing
):
    stop_before_publishing("permissions")
    for minutes, expected_ages in ((3, {3}), (2, {3}), (1, {1, 3})):
        reconciliation_rows = collect_rows(
            jobs.cycle_compliance(
                spark, tenant.dir, store_dir, Settings(as_of=ago(minutes=minutes))
            )
        )
        assert [
            row[2:] for row in reconciliation_rows if row[0] == "semantic_models"
        ] == [(2, 2), (2, 2)]
        stored_timestamps = collect_values(
            store.read(SEMANTIC_MODELS.table), "time_generated"
        )
        assert stored_timestamps == sorted(
            [ago(minutes=age) for age in expected_ages] * 4
        )


def test_reconciliation_accounts_for_retention_and_other_jobs_but_detects_missing_files(
    spark, tenant, store, store_dir
):
    def reconcile_user_activity() -> tuple:
        reconciliation_df = jobs.cycle_full(spark, tenant.dir, store_dir)
        return reconciliation_df.where(
            "source_name = 'user_activity' AND scope_id = 'w'"
        ).first()[2:]

    jobs.ingest_user_activity(spark, tenant.dir, store_dir)
    tenant.land(
        "audit_events",
        *(
            make_event(str(days), creation_time=None, fetched_at=ago(days=days))
            for days in (5, 40)
        )
    )
    assert reconcile_user_activity() == (3, 3)
    expire(store, USER_ACTIVITY.table, ago())
    shutil.rmtree(next(Path(store_dir).glob("user_activity/*/event_date=2025-05-27")))
    assert reconcile_user_activity() == (2, 1)


def test_all_run_tables_share_one_scan_of_new_runs(spark, tenant, monkeypatch):
    plans = []

    def as_work_table_spy(df, *partition_by):
        plans.append(get_physical_plan(df))
        return as_work_table(df, *partition_by)

    monkeypatch.setattr("signalyard.session.as_work_table", as_work_table_spy)
    jobs.cycle_full(spark, tenant.dir)
    assert sorted("start_time_utc" in plan for plan in plans) == [False, True]


def test_monitoring_detection_falls_back_to_inventory_on_unreadable_responses(
    spark, tenant, store, store_dir
):
    # Simulate corruption with a file that is not valid Parquet.
    (tenant.path("detail_responses") / "corrupt.parquet").write_text("not Parquet")
    assert collect_rows(jobs.cycle_by_strategy(spark, tenant.dir, store_dir)) == [
        (name, False, 8, 0, 6) for name in "mw"
    ]
    summary = store.ledger.last_note(CYCLE_SUMMARIES)
    failed_sources = [error.partition(":")[0] for error in summary["errors"]]
    assert summary["status"] == "partial"
    # There is no lakehouse, so the lake_storage load may succeed without reading the responses.
    assert [source for source in failed_sources if source != "lake_storage"] == [
        "monitoring_detection",
        "git_integration",
    ]


@pytest.mark.parametrize(
    ("strategy", "monitored", "unmonitored", "with_activity"),
    [
        ("no such strategy", (6, 2, 3), (8, 0, 6), ["w"]),
        ("FULL", (8, 0, 6), (8, 0, 6), ["m", "w"]),
        ("complement", (2, 6, 1), (4, 4, 4), ["w"]),
        ("minimal", (2, 6, 1), (2, 6, 1), []),
    ],
)
def test_strategy_loads_selected_sources_and_records_skipped_sources(
    spark, tenant, store, store_dir, strategy, monitored, unmonitored, with_activity
):
    result_df = jobs.cycle_by_strategy(spark, tenant.dir, store_dir, strategy=strategy)
    assert collect_rows(result_df) == [
        ("m", True, *monitored),
        ("w", False, *unmonitored),
    ]
    assert (
        collect_values(store.read(USER_ACTIVITY.table), "workspace_id") == with_activity
    )
    reasons = collect_values(store.read(SKIPPED_SOURCES), "skip_reason")
    assert len(reasons) == monitored[1] + unmonitored[1] and all(reasons)


def test_adaptive_cycle_is_idempotent(spark, tenant, store, store_dir):
    first_run_rows = collect_rows(jobs.cycle_by_strategy(spark, tenant.dir, store_dir))
    assert (
        collect_rows(jobs.cycle_by_strategy(spark, tenant.dir, store_dir))
        == first_run_rows
    )
    assert store.read(SKIPPED_SOURCES).count() == 2


def test_monitoring_endpoint_takes_precedence_over_inventory(spark, raw):
    eventhouses = (
        item(name, "EVENTHOUSE", workspace_id=name, display_name="Monitoring")
        for name in ("no", "denied")
    )
    raw.land("workspace_items", *eventhouses)
    raw.land("workspace_snapshots", make_snapshot("unlisted"))
    raw.land(
        "detail_responses",
        response(1, "monitoring", "no", {}, http_status=404),
        response(2, "monitoring", "denied", {}, http_status=403),
    )
    assert collect_rows(jobs.detect_workspace_monitoring(spark, raw.dir)) == [
        ("denied", "enabled", "items_scan", "denied", 1),
        ("no", "disabled", "direct_api", None, 1),
        ("unlisted", "unknown", None, None, 0),
    ]


@pytest.fixture
def sessions(raw):
    age_hours = {"newest": 1, "newer": 2, "third": 3, "old": 7}
    raw.land(
        "livy_sessions",
        *(
            session(name, app_id=name, submission_time=iso_ago(hours=age_hours[name]))
            for name in age_hours
        )
    )
    log_texts = [
        ("newest", "superseded"),
        ("newest", "line\n" * 600),
        ("newer", None),
        ("third", "not chosen"),
    ]
    raw.land(
        "session_logs",
        *(
            log(log_id, text, session_id=name)
            for log_id, (name, text) in enumerate(log_texts)
        )
    )
    raw.land(
        "detail_responses",
        response(1, "history_jobs", "newest", [{}, {}]),
        response(2, "history_jobs", "newer", [{}], http_status=500),
    )
    return raw


def test_drilldown_reports_failing_session_and_is_idempotent(
    spark, sessions, store, store_dir
):
    for _ in range(2):
        drilldown_df = jobs.cycle_spark_drilldown(
            spark, sessions.dir, store_dir, per_workspace=2
        )
        assert collect_rows(
            drilldown_df, "session_id", "log_lines", "metric_records"
        ) == [("newer", 0, 0), ("newest", 499, 2)]
    row_counts = {table.name: store.read(table).count() for table in store.tables()}
    assert row_counts.pop(RECENT_LOG_LINES.name) == 499
    assert row_counts == {
        "spark_applications": 4,
        "history_metrics": 2,
        "drilldown_problems": 2,
    }
    assert collect_values(store.read(SESSION_PROBLEMS), "problem") == [
        "executor log has no text",
        "history_jobs failed",
    ]


def test_failed_drilldown_source_has_null_count(
    spark, sessions, stop_before_publishing
):
    stop_before_publishing(RECENT_LOG_LINES.name)
    drilldown_df = jobs.cycle_spark_drilldown(spark, sessions.dir, per_workspace=1)
    assert collect_rows(drilldown_df, "log_lines", "metric_records") == [(None, 2)]


def test_drilldown_can_skip_logs_and_metrics(spark, sessions, store, store_dir):
    drilldown_df = jobs.cycle_spark_drilldown(
        spark, sessions.dir, store_dir, with_logs=False, with_metrics=False
    )
    assert collect_rows(drilldown_df, "log_lines", "metric_records") == [(0, 0)] * 3
    assert not store.holds(RECENT_LOG_LINES)
