"""Tests for ingestion edge cases, settings and write reports. The malformed response bodies are synthetic."""

import json
import os
from datetime import datetime

import pytest

from signalyard import jobs
from signalyard.activity.loads import WIDE_ACTIVITY
from signalyard.inventory.loads import NOTEBOOKS
from signalyard.runs.loads import REFRESH_REPORT_DATASETS
from signalyard.sessions.history import HISTORY_METRICS
from signalyard.sessions.logs import UNSUPPORTED_LOGS
from signalyard.settings import Settings, SettingsError
from tests.rows import (
    make_event,
    item,
    log,
    make_page,
    make_report_line,
    response,
    run,
    sample,
    session,
    make_snapshot,
)
from tests.support import ago, make_guid, iso_ago, collect_rows, collect_values


def get_last_write_report(store, table: str) -> dict:
    return store.ledger.last_note(table)["report"]


def test_all_invalid_settings_are_reported_before_reading_input(spark):
    settings = Settings(
        as_of=datetime(2025, 1, 1),
        lookback_hours=0,
        item_ids=("x",),
        max_applications=0,
        log_types=(),
    )
    with pytest.raises(
        SettingsError,
        match="lookback_hours.*max_applications.*item_ids.*as_of.*log_types",
    ):
        jobs.ingest_flow_runs(spark, "no such folder", settings=settings)


def test_runs_require_known_item_and_valid_start_within_lookback(
    spark, raw, store, store_dir, caplog
):
    raw.land(
        "workspace_items", item("flow", "Dataflow"), item("other case", "dataflow")
    )
    raw.land(
        "job_runs",
        run(
            "at the edge",
            start_time_utc=iso_ago(hours=24, minutes=10),
            end_time_utc="pending",
            status=None,
        ),
        run("ends first", end_time_utc=iso_ago(hours=1, seconds=2)),
        run("too old", start_time_utc=iso_ago(hours=24, minutes=11)),
        run("no start", start_time_utc="10:00"),
        run("wrong type", "other case"),
        run("deleted item", "gone"),
    )
    runs_df = jobs.ingest_flow_runs(spark, raw.dir, store_dir)
    assert collect_rows(runs_df, "run_id", "time_generated", "duration_ms") == [
        ("at the edge", ago(hours=24, minutes=10), None),
        ("ends first", ago(hours=1, seconds=2), -2000),
    ]
    assert get_last_write_report(store, "data_flow_runs")["invalid"] == 1
    assert "1 rows were written without workspace_id or run_id or status" in caplog.text


def test_runs_can_be_filtered_by_item_workspace_and_lookback(spark, raw):
    flow_id = make_guid(1)
    pipeline_id = make_guid(2)
    workspace = {"workspace_id": make_guid(9)}
    raw.land(
        "workspace_items",
        item(flow_id, "Dataflow", **workspace),
        item(pipeline_id, "DataPipeline"),
    )
    raw.land(
        "job_runs",
        run("a", flow_id, **workspace),
        run("b", pipeline_id),
        run("c", pipeline_id, start_time_utc=iso_ago(hours=30)),
    )
    expected = {
        Settings(item_ids=(pipeline_id,)): ["b"],
        Settings(workspace_ids=(make_guid(9),)): ["a"],
        Settings(lookback_hours=48): ["a", "b", "c"],
    }
    for settings, run_ids in expected.items():
        assert (
            collect_values(
                jobs.ingest_flow_runs(spark, raw.dir, settings=settings), "run_id"
            )
            == run_ids
        )


def test_notebooks_are_listed_with_or_without_runs(spark, raw, store, store_dir):
    raw.land("workspace_items", item("used", "Notebook"), item("unused", "Notebook"))
    raw.land("job_runs", run("a", "used", status=None))
    runs_df = jobs.ingest_notebook_runs(spark, raw.dir, store_dir)
    assert collect_rows(runs_df, "time_generated", "notebook_name", "status") == [
        (ago(minutes=10), "", "")
    ]
    assert collect_values(store.read(NOTEBOOKS.table), "item_id") == ["unused", "used"]


def test_activity_run_fields_are_normalized_and_malformed_pages_counted(
    spark, raw, store, store_dir
):
    timing = {
        "startTimeUtc": "",
        "activityRunStart": iso_ago(minutes=5),
        "ActivityRunEnd": iso_ago(),
        "durationInMs": 0,
    }
    activities = [
        {
            "activityName": "",
            "ActivityName": "a",
            **timing,
            "output": {"dataRead": 0, "rowsRead": 7, "bytesWritten": 0},
        },
        {
            "activityName": "b",
            "DurationInMs": 0,
            "output": {},
            "error": {"code": "E1", "message": 5},
        },
        {"activityName": "c", "durationInMs": "9", "output": "text", "error": "plain"},
    ]
    bodies = [
        {"value": activities[:2]},
        [None, activities[2]],
        '{"value": [{"activityName": "cut off"}',
        {"value": None},
    ]
    raw.land("workspace_items", item("flow", "DataPipeline"))
    raw.land("job_runs", run("r"), run("r", fetched_at=ago()))
    raw.land(
        "landed_pages",
        *(
            make_page(page_id, "activity_runs", body, run_id="r")
            for page_id, body in enumerate(bodies)
        ),
    )
    activities_df = jobs.ingest_activity_runs(spark, raw.dir, store_dir)
    columns = (
        "activity_name",
        "duration_ms",
        "data_read",
        "data_written",
        "error_code",
        "error_message",
    )
    assert collect_rows(activities_df, *columns) == [
        ("a", 300_000, 7, 0, None, None),
        ("b", 0, None, None, "E1", None),
        ("c", None, None, None, None, None),
    ]
    assert (
        json.loads(collect_values(activities_df, "execution_statistics")[2])
        == activities[0]["output"]
    )
    assert get_last_write_report(store, "activity_runs")["flags"] == {"broken_page": 1}


def test_refresh_report_distinguishes_missing_job_type_from_null(
    spark, raw, store, store_dir
):
    recent = {"startTimeUtc": iso_ago(days=6)}
    records = [
        {
            "id": "absent",
            **recent,
            "failureReason": {"errorCode": "E", "message": "object"},
        },
        {
            "id": "named",
            **recent,
            "jobType": "DefaultDatasetRefresh",
            "endTimeUtc": "",
            "failureReason": "text",
        },
        {"id": "null", **recent, "jobType": None},
        {"id": "unreadable end", **recent, "endTimeUtc": "pending"},
        {"id": "too old", "startTimeUtc": iso_ago(days=8)},
    ]
    raw.land(
        "workspace_items",
        item("model", "SemanticModel", display_name="", model_name="second name"),
    )
    raw.land("landed_pages", make_page(1, "job_instances", records, item_id="model"))
    refreshes_df = jobs.ingest_refresh_report(spark, raw.dir, store_dir)
    assert collect_rows(refreshes_df, "refresh_id", "error_code", "error_message") == [
        ("absent", "E", "object"),
        ("named", None, "text"),
    ]
    assert collect_values(
        store.read(REFRESH_REPORT_DATASETS.table), "dataset_name"
    ) == ["second name"]


def test_latest_detail_response_is_used_even_if_it_failed(spark, raw, store, store_dir):
    expected = {
        "absent": "Unknown",
        "failed": "Unknown",
        "missing": "Unknown",
        "null": None,
        "tie": "second",
    }
    raw.land("workspace_items", *(item(name, "MirroredDatabase") for name in expected))
    raw.land(
        "detail_responses",
        response(1, "mirror_status", "absent", {}),
        response(
            2,
            "mirror_status",
            "failed",
            {"status": "from an error report"},
            http_status=500,
        ),
        response(
            3, "mirror_status", "failed", {"status": "older"}, fetched_at=ago(days=1)
        ),
        response(4, "mirror_status", "null", {"status": None}),
        response(6, "mirror_status", "tie", {"status": "second"}),
        response(5, "mirror_status", "tie", {"status": "first"}),
    )
    assert (
        dict(
            collect_rows(
                jobs.ingest_mirror_status(spark, raw.dir, store_dir),
                "mirrored_db_id",
                "status",
            )
        )
        == expected
    )
    assert get_last_write_report(store, "mirroring")["flags"] == {"no_details": 2}


def test_git_conflicts_are_changes_with_a_conflict_type(spark, raw):
    changes = [
        {"conflictType": kind} for kind in ("None", "none", "", None, 3, "Conflict")
    ] + ["text"]
    raw.land(
        "detail_responses",
        response(1, "git_status", "w", {"changes": changes, "workspaceHead": None}),
        response(2, "git_connection", "w", {"gitProviderDetails": None}),
        response(3, "git_status", "list", []),
    )
    columns = (
        "unsynced_changes",
        "conflicted_items",
        "workspace_head",
        "remote_commit_hash",
        "branch_name",
    )
    assert collect_rows(jobs.ingest_git_status(spark, raw.dir), *columns) == [
        (7, 2, None, "", "")
    ]


def test_falls_back_to_limited_response_only_when_admin_call_is_denied(
    spark, raw, store, store_dir
):
    admin_status = {"allowed": 200, "denied": 403, "down": 500}
    admin = [
        make_snapshot(name, http_status=status) for name, status in admin_status.items()
    ]
    limited = [
        make_snapshot(name, endpoint="limited", display_name="few")
        for name in (*admin_status, "never asked")
    ]
    raw.land("workspace_snapshots", *admin, *admin, *limited)
    configs_df = jobs.ingest_workspace_config(spark, raw.dir, store_dir)
    assert collect_rows(
        configs_df, "workspace_id", "workspace_name", "is_limited", "git_enabled"
    ) == [
        ("allowed", "", False, False),
        ("denied", "few", True, False),
    ]
    assert get_last_write_report(store, "workspace_configs")["failed"] == 2


def test_admin_and_limited_responses_can_arrive_in_separate_loads(
    spark, raw, store_dir
):
    raw.land(
        "workspace_snapshots",
        make_snapshot("w", http_status=403),
        make_snapshot("w", fetched_at=ago(days=1)),
    )
    assert collect_values(
        jobs.ingest_workspace_config(spark, raw.dir, store_dir), "is_limited"
    ) == [False]
    raw.land("workspace_snapshots", make_snapshot("w", endpoint="limited"))
    assert collect_values(
        jobs.ingest_workspace_config(spark, raw.dir, store_dir), "is_limited"
    ) == [False, True]


@pytest.mark.parametrize("is_first_load", [True, False])
def test_incomplete_and_duplicate_config_polls_are_counted_once(
    spark, raw, store, store_dir, is_first_load
):
    raw.land("workspace_snapshots")
    if not is_first_load:
        assert (
            collect_rows(jobs.ingest_workspace_config(spark, raw.dir, store_dir)) == []
        )
    usable = [
        make_snapshot(None, created_date="2025"),
        make_snapshot(
            "denied",
            endpoint="limited",
            display_name=" few ",
            created_date=iso_ago(days=3),
        ),
        *[make_snapshot("denied", http_status=403)] * 2000,
    ]
    failed = [
        make_snapshot("no time", fetched_at=None),
        make_snapshot("no status", http_status=None),
        make_snapshot("no status", endpoint="limited"),
        make_snapshot("no endpoint", endpoint=None),
        make_snapshot("denied twice", http_status=403),
        make_snapshot("denied twice", endpoint="limited", http_status=403),
    ]
    for _ in range(2):
        raw.land("workspace_snapshots", *usable, *failed)
    configs_df = jobs.ingest_workspace_config(spark, raw.dir, store_dir)
    assert collect_rows(
        configs_df,
        "workspace_id",
        "workspace_name",
        "created_date",
        "is_compliant",
        "is_limited",
    ) == [
        (None, "", None, False, False),
        ("denied", " few ", ago(days=3), False, True),
    ]
    report = get_last_write_report(store, "workspace_configs")
    assert (report["written"], report["flags"]) == (2, {"unusable_poll": 3})
    # Incremental loads filter on the poll time, so they never read the row with a null fetched_at.
    assert report["failed"] == (4 if is_first_load else 3)


def test_incomplete_grants_are_loaded_and_counted_by_type(spark, raw, store, store_dir):
    complete = {
        "assignment_type": "Item",
        "principal_id": "p",
        "role_name": "Viewer",
        "item_id": "unknown",
    }
    raw.land(
        "role_assignments",
        complete,
        complete,
        {"assignment_type": "Workspace"},
        {"assignment_type": "item"},
    )
    assert jobs.ingest_access_permissions(spark, raw.dir, store_dir).count() == 3
    report = get_last_write_report(store, "permissions")
    assert report["invalid"] == 1
    assert (
        report["flags"]
        == report["written_flags"]
        == {"workspace_grants": 1, "item_grants": 2, "capacity_grants": 0}
    )


def test_activity_lookback_is_capped_at_one_day_and_keeps_unparseable_timestamps(
    spark, raw
):
    undated = make_event("undated", creation_time="", workspace_id="")
    raw.land(
        "audit_events",
        undated,
        *(
            make_event(str(hours), creation_time=iso_ago(hours=hours))
            for hours in (5, 30)
        ),
    )
    for hours, expected in {
        1: [("undated", "caller")],
        72: [("5", "w"), ("undated", "caller")],
    }.items():
        activity_df = jobs.ingest_user_activity(
            spark, raw.dir, settings=Settings(lookback_hours=hours)
        )
        assert collect_rows(activity_df, "activity_id", "workspace_id") == expected


def test_audit_pages_share_table_with_fallback_and_workspace_filter_is_optional(
    spark, raw, store, store_dir
):
    records = [
        {"Id": "a", "WorkspaceId": "w"},
        {"Id": "b", "WorkspaceId": "W"},
        {"Id": "c"},
    ]
    raw.land("workspace_items", item("one", "Report"), item("two", "Report"))
    raw.land(
        "landed_pages",
        make_page(1, "audit_feed", {"activityEventEntities": records}),
        make_page(2, "audit_feed", ""),
    )
    raw.land(
        "workspace_snapshots",
        make_snapshot("w"),
        make_snapshot("w", endpoint="limited", display_name="loses the tie"),
    )
    unfiltered_df = jobs.ingest_audit_pages(
        spark, raw.dir, settings=Settings(monitored_workspaces_only=False)
    )
    assert collect_values(unfiltered_df, "activity_id") == ["a", "b", "c"]
    for _ in range(2):
        assert collect_values(
            jobs.ingest_access_fallback(spark, raw.dir, store_dir), "workspace_name"
        ) == ["Unknown"]
    assert collect_values(
        jobs.ingest_audit_pages(spark, raw.dir, store_dir), "activity_id"
    ) == ["a"]
    assert collect_values(store.read(WIDE_ACTIVITY), "activity_id") == [
        "a",
        "workspace-access-w-1748736000",
    ]


def test_session_timestamps_are_coalesced_before_parsing(spark, raw):
    raw.land(
        "livy_sessions",
        session(
            "a",
            created_at="pending",
            created_time=iso_ago(hours=1),
            app_id="",
            application_id="x",
            logs=["line"],
        ),
        session(
            "b",
            item_id="gone",
            created_time=iso_ago(hours=1),
            submission_time=iso_ago(days=9),
            log_tail=[],
        ),
        session(
            "too old", submission_time=iso_ago(days=9), created_time=iso_ago(hours=1)
        ),
        session("bad row", workspace_id=None),
    )
    columns = (
        "session_id",
        "time_generated",
        "application_id",
        "item_type",
        "item_name",
        "log_lines",
    )
    assert collect_rows(jobs.ingest_livy_sessions(spark, raw.dir), *columns) == [
        ("a", ago(minutes=10), "x", "Workspace", "w", ["line"]),
        ("b", ago(hours=1), None, None, None, None),
    ]


def test_max_applications_limits_distinct_applications_across_loads(
    spark, raw, store_dir
):
    def land_and_ingest(*hours_ago: int) -> list[tuple]:
        raw.land(
            "livy_sessions",
            *(
                session(str(hours), submission_time=iso_ago(hours=hours))
                for hours in hours_ago
            ),
        )
        applications_df = jobs.ingest_spark_applications(
            spark, raw.dir, store_dir, Settings(max_applications=2)
        )
        return collect_rows(applications_df, "session_id", "tags")

    assert (
        land_and_ingest(3, 1, 1, 1, 2)
        == land_and_ingest(4)
        == [("1", "{}")] * 3 + [("2", "{}")]
    )


def test_log_tail_is_numbered_before_blank_lines_are_dropped(
    spark, raw, store, store_dir
):
    logs = [
        log(1, "cut\n a\r\n\xa0\nb\n", log_type="LIVY"),
        log(2, None),
        log(3, "x", log_type="gc"),
        log(4, "short"),
    ]
    raw.land("session_logs", *logs)
    lines_df = jobs.ingest_session_logs(
        spark, raw.dir, store_dir, Settings(log_tail_lines=4)
    )
    assert collect_rows(lines_df, "log_id", "line_number", "log_message") == [
        (1, 1, "a"),
        (1, 3, "b"),
        (4, 1, "short"),
    ]
    assert get_last_write_report(store, "session_log_lines")["flags"] == {
        "unsupported_type": 1
    }
    assert collect_rows(store.read(UNSUPPORTED_LOGS.table), "log_id", "log_type") == [
        (3, "gc")
    ]


def test_one_failed_history_endpoint_does_not_stop_the_others(
    spark, raw, store, store_dir
):
    raw.land(
        "detail_responses",
        response(1, "history_application", "app", {"name": "etl"}),
        response(
            2, "history_executors", "app", {"id": "an object where a list is due"}
        ),
        response(3, "history_jobs", "app", [{"jobId": 1}, {"jobId": 1}, 7]),
    )
    metrics = collect_rows(
        jobs.ingest_history_metrics(spark, raw.dir, store_dir),
        "metric_category",
        "completed",
        "job_id",
    )
    assert metrics == [("Application", False, None), ("Job", None, 1), ("Job", None, 1)]
    assert get_last_write_report(store, "history_metrics")["failed"] == 1


def test_history_metrics_use_latest_response_and_skip_stale_late_arrivals(
    spark, raw, store, store_dir
):
    for hours, expected in ((5, [5]), (9, [5]), (1, [1, 5])):
        history_response = response(
            hours,
            "history_jobs",
            "app",
            [{"jobId": hours}],
            fetched_at=ago(hours=hours),
        )
        raw.land("detail_responses", history_response)
        assert (
            collect_values(
                jobs.ingest_history_metrics(spark, raw.dir, store_dir), "job_id"
            )
            == expected[:1]
        )
        assert collect_values(store.read(HISTORY_METRICS.table), "job_id") == expected


def test_resource_usage_has_one_row_per_reading_in_time_range(spark, raw):
    raw.land(
        "resource_samples",
        sample(
            "in range",
            sample_time=iso_ago(hours=2),
            aggregates={},
            executors=[None, {"executor_id": "7"}],
        ),
        sample("too late", sample_time=iso_ago(hours=1), aggregates={}),
        sample("nothing", sample_time=iso_ago(hours=2), executors=[]),
    )
    settings = Settings(samples_from=ago(hours=2), samples_until=ago(hours=1))
    usage_df = jobs.ingest_resource_usage(spark, raw.dir, settings=settings)
    assert collect_rows(usage_df, "resource_type", "executor_id") == [
        ("aggregate", None),
        ("executor", "7"),
    ]


def test_gateway_report_keeps_short_long_and_header_lines(spark, raw):
    lines = [
        "Id,Gateway,Source,Type,Ms,Ms,Success",
        None,
        'q,g,s,t, 7 ,x,0,"a,b",2025-01-01',
    ]
    backup = make_report_line("", "q", file_name="QueryExecutionReport_1.csv.bak")
    raw.land(
        "gateway_lines",
        backup,
        *(make_report_line("QueryExecutionReport", line) for line in lines),
    )
    columns = (
        "query_tracking_id",
        "execution_ms",
        "success",
        "error_message",
        "end_time",
    )
    assert collect_rows(jobs.ingest_gateway_executions(spark, raw.dir), *columns) == [
        ("", None, None, "", None),
        ("Id", None, None, "", None),
        ("q", 7, False, '"a', None),
    ]


@pytest.mark.parametrize(
    ("job", "report", "line"),
    [
        (jobs.ingest_gateway_executions, "QueryExecutionReport", "q,{},s"),
        (jobs.ingest_gateway_query_starts, "QueryStartReport", "q,{}"),
        (
            jobs.ingest_gateway_counters,
            "SystemCounterAggregationReport",
            "{},SystemCPUPercent",
        ),
    ],
)
def test_reports_are_read_as_text_files_from_both_folders(
    spark, tmp_path, store_dir, job, report, line
):
    def write_report_file(folder: str, file_name: str, gateway: str) -> None:
        path = tmp_path / "pc 1" / folder / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(line.format(gateway) + "\r\n")
        os.utime(path, (0, ago().timestamp()))

    def ingest_reports() -> list[tuple]:
        settings = Settings(
            report_folders=(f"{tmp_path}/*/service", f"{tmp_path}/*/profile")
        )
        return collect_rows(
            job(spark, "unused", store_dir, settings),
            "gateway_id",
            "computer",
            "time_generated",
        )

    write_report_file("service", f"{report}_1.csv", "a")
    write_report_file("profile", f"{report}_1.csv", "b")
    write_report_file("profile", f"{report}_1.csv.bak", "backup")
    assert ingest_reports() == [(gateway, "pc 1", ago()) for gateway in "ab"]
    write_report_file("service", f"{report}_2.csv", "c")
    assert ingest_reports() == [(gateway, "pc 1", ago()) for gateway in "abc"]
