"""Boundary and tie-breaking tests for reports, alerts and ingestion jobs, with hand-written expected rows."""

from datetime import date

from pyspark.sql import functions as F

from signalyard import jobs
from signalyard.inventory.catalog import WAREHOUSES, WORKSPACE_TOTALS
from signalyard.settings import Settings
from signalyard.workspaces.review import SECURITY_ALERTS
from tests.rows import (
    make_event,
    execution,
    make_grant,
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
from tests.support import ago, iso_ago, collect_rows, collect_values

POLLED_AT = ago(minutes=10)


def window_boundary_times(**duration: float) -> tuple:
    """Return the timestamps one microsecond before, exactly at, and one microsecond after a lookback window's start."""
    return tuple(ago(**duration, microseconds=offset) for offset in (1, 0, -1))


def make_capacity_poll(poll_id: int, *workloads: tuple | None, **fields) -> dict:
    records = [
        workload and dict(zip(("name", "state", "max_memory_percentage"), workload))
        for workload in workloads
    ]
    return {"poll_id": poll_id, "capacity_id": "c", "workloads": records, **fields}


def counter(name: str, value: str, minutes: float = 9, **fields) -> dict:
    return make_report_line(
        "SystemCounterAggregationReport",
        f"g,{name},0,0,{value},{iso_ago(minutes=minutes)},",
        **fields,
    )


def test_workspace_reports_exclude_window_start(spark, raw):
    settings = {"access_point_enabled": True, "public_internet_access": "TRUE"}
    exposed_fields = {"lake_access_enabled": True, "settings": settings}
    times = [
        *window_boundary_times(days=7),
        *window_boundary_times(days=1),
        *window_boundary_times(hours=1),
    ]
    raw.land(
        "workspace_snapshots",
        *(
            make_snapshot(str(i), fetched_at=time, **exposed_fields)
            for i, time in enumerate(times)
        ),
    )
    raw.land(
        "workspace_snapshots",
        make_snapshot("8", endpoint="limited", capacity_id="c", **exposed_fields),
        make_snapshot(
            "padded",
            lake_access_enabled=True,
            settings={"public_internet_access": " Enabled"},
        ),
        make_snapshot("refused", http_status=403, **exposed_fields),
    )
    last_seen = collect_rows(
        jobs.access_point_last_seen(spark, raw.dir),
        "workspace_id",
        "last_seen",
        "capacity_count",
    )
    assert last_seen == [
        *((str(i), times[i], 0) for i in range(2, 8)),
        ("8", POLLED_AT, 1),
    ]
    assert collect_rows(jobs.compliance_exposure_counts(spark, raw.dir)) == [
        ("", False, 1),
        ("", True, 5),
    ]
    status = collect_rows(
        jobs.workspace_access_status(spark, raw.dir), "workspace_id", "time_generated"
    )
    assert status == [*((str(i), times[i]) for i in range(5, 9)), ("padded", POLLED_AT)]
    public_access_alerts = collect_rows(jobs.alert_public_access(spark, raw.dir))
    assert public_access_alerts == [
        (time, "8", "", True, "", "Medium") for time in (times[8], POLLED_AT)
    ]
    alert_counts_df = (
        jobs.stream_workspace_exposure(spark, raw.dir)
        .groupBy("alert_name", "alert_severity")
        .count()
    )
    assert collect_rows(alert_counts_df) == [
        ("missing_label", "Low", 11),
        ("public_access", "Medium", 10),
    ]


def test_capacity_reports_match_states_exactly_and_break_ties_by_poll_id_and_position(
    spark, raw
):
    _, window_start, in_window = window_boundary_times(days=1)
    raw.land(
        "capacity_polls",
        make_capacity_poll(
            2,
            ("A", "Disabled", 90),
            ("A", "Enabled", 51),
            None,
            fetched_at=window_start,
        ),
        make_capacity_poll(
            1,
            ("A", "Enabled", 99),
            ("Dataflows", "enabled", 50),
            fetched_at=window_start,
        ),
        make_capacity_poll(
            3, ("A", None, 0), (None, "Enabled", None), fetched_at=in_window
        ),
        make_capacity_poll(4),
    )
    raw.land("workspace_items", item("flow", "DataPipeline"), item("other", "Dataflow"))
    starts = {"at the edge": window_start, "inside": in_window}
    runs = (
        run(name + item_id, item_id, start_time_utc=starts[name].isoformat())
        for name in starts
        for item_id in ("flow", "other")
    )
    raw.land("job_runs", *[*runs] * 2)
    assert collect_rows(jobs.capacity_enabled_workloads(spark, raw.dir)) == [
        ("c", 3, 2, False)
    ]
    assert collect_rows(jobs.capacity_high_memory(spark, raw.dir)) == [
        ("c", "A", 51, window_start)
    ]
    assert collect_rows(jobs.capacity_state_counts(spark, raw.dir)) == [
        ("", "Enabled", 1, 1),
        ("A", "", 1, 1),
    ]
    assert collect_rows(jobs.capacity_run_correlation(spark, raw.dir)) == [
        (in_window, window_start, "c", "", None, 1)
    ]
    memory_percentages = collect_values(
        jobs.ingest_capacity_workloads(spark, raw.dir), "max_memory_percentage"
    )
    assert memory_percentages == [None, 0, 50, 51, 90, 99]


def test_gateway_reports_include_window_start(spark, raw):
    before_window, window_start, _ = window_boundary_times(days=1)
    failures = [
        make_report_line("QueryExecutionReport", f"q,g,other,Import,x,1,0,{message},")
        for message in "jihgfedcbaZj"
    ]
    raw.land(
        "gateway_lines",
        *failures,
        execution("false", 1000, fetched_at=before_window),
        execution(" TRUE ", " 7 ", fetched_at=window_start),
        execution("maybe", 2**31, fetched_at=ago(hours=1)),
        counter("SystemCPUPercent", "99", fetched_at=before_window),
        *(
            counter("SystemCPUPercent", value, fetched_at=window_start)
            for value in ("10", " 20.5 ", "1e3")
        ),
        counter("systemmemusedpercent", "50"),
    )
    performance = collect_rows(jobs.gateway_source_performance(spark, raw.dir))
    assert performance == [("other", 12, 0.0, None), ("source", 2, 100.0, 7.0)]
    assert collect_rows(jobs.gateway_counter_pivot(spark, raw.dir)) == [
        ("g", 15.25, None)
    ]
    top_errors = collect_rows(
        jobs.gateway_top_errors(spark, raw.dir), "error_rank", "error_message"
    )
    assert top_errors == list(enumerate("jZabcdefgh", start=1))
    record_counts = collect_rows(
        jobs.gateway_collection_check(spark, raw.dir), "log_type", "severity", "records"
    )
    assert record_counts == [("query_execution", "", 13), ("system_counters", "", 1)]
    arrivals_df = jobs.audit_arrivals(spark, raw.dir).where("total_rows > 0")
    assert collect_rows(arrivals_df) == [("gateway_lines", 20, 14, 13, 0, POLLED_AT)]


def test_query_trace_spans_earliest_start_to_latest_end(spark, raw):
    starts = [
        ("a", iso_ago(seconds=9)),
        ("a", iso_ago(seconds=8)),
        ("b", iso_ago()),
        ("c", "2025"),
        ("d", iso_ago()),
        ("", iso_ago()),
    ]
    ends = [
        ("a", iso_ago(seconds=2)),
        ("a", iso_ago(seconds=1)),
        ("c", iso_ago()),
        ("d", iso_ago(microseconds=1999)),
    ]
    raw.land(
        "gateway_lines",
        *(
            make_report_line("QueryStartReport", f"{query_id},g,,,,{time}")
            for query_id, time in starts
        ),
    )
    raw.land(
        "gateway_lines",
        *(
            make_report_line("QueryExecutionReport", f"{query_id},g,,,,,,,{time}")
            for query_id, time in ends
        ),
    )
    traces = collect_rows(
        jobs.gateway_query_trace(spark, raw.dir),
        "query_tracking_id",
        "elapsed_ms",
        "trace_state",
    )
    assert traces == [
        ("a", 8000, "matched"),
        ("b", None, "no_end"),
        ("c", None, "no_start"),
        ("d", -1, "matched"),
    ]


def test_gateway_alerts_fire_only_above_threshold(spark, raw):
    at_threshold = [
        execution(success, 30_000, fetched_at=ago(hours=2))
        for success in ["0"] + ["1"] * 9
    ]
    above_threshold = [
        execution(success, 30_001, fetched_at=ago(hours=1))
        for success in ["0"] + ["1"] * 8
    ]
    cpu = [
        counter("SystemCPUPercent", value, minutes)
        for value, minutes in (("80", 11), ("99", 20), ("80.1", 10))
    ]
    memory = [
        counter("SystemMEMUsedPercent", value, minutes)
        for value, minutes in (("90", 6), ("91", 5), ("x", 4))
    ]
    stale_execution = execution(
        computer="silent", fetched_at=ago(hours=1, microseconds=1)
    )
    raw.land("gateway_lines", *at_threshold, *above_threshold, *cpu, *memory)
    window_starts = [ago(minutes=minutes) for minutes in (70, 65, 60)]
    assert (
        collect_values(jobs.alert_gateway_failure_rate(spark, raw.dir), "window_start")
        == window_starts
    )
    assert (
        collect_values(jobs.stream_gateway_slow_queries(spark, raw.dir), "window_start")
        == window_starts
    )
    pressure_alerts = collect_rows(
        jobs.stream_gateway_resource_pressure(spark, raw.dir),
        "alert_name",
        "window_start",
        "readings",
    )
    assert pressure_alerts == [
        ("cpu", ago(minutes=10), 1),
        ("memory", ago(minutes=5), 1),
    ]
    raw.land("gateway_lines", stale_execution)
    assert collect_values(jobs.alert_gateway_silence(spark, raw.dir), "computer") == [
        "silent"
    ]


def test_gateway_events_are_filtered_by_channel_provider_and_level(spark, raw):
    operational = [("Operational", None, level) for level in (1, 1, 3, 4, None)] + [
        ("operational", None, 1)
    ]
    application = [
        ("Application", "GatewayService", level) for level in (2, 4, None)
    ] + [("Application", "Other", 1)]
    columns = ("channel", "provider", "event_level")
    raw.land(
        "gateway_lines",
        *(
            {"computer": "pc", **dict(zip(columns, event))}
            for event in operational + application
        ),
    )
    raw.land("gateway_lines", execution("0"))
    severities = collect_values(jobs.ingest_gateway_events(spark, raw.dir), "severity")
    assert severities == [
        "Critical",
        "Critical",
        "Error",
        "Information",
        "Unknown",
        "Warning",
    ]
    for job in (jobs.alert_gateway_service_errors, jobs.stream_gateway_service_errors):
        assert collect_rows(job(spark, raw.dir)) == [
            ("pc", POLLED_AT, "Critical", "", 2),
            ("pc", POLLED_AT, "Error", "", 1),
        ]
    health = collect_rows(jobs.cycle_gateway_health(spark, raw.dir))
    assert health == [("pc", date(2025, 5, 31), 0, 1, 1, 5.0, None, None, 3)]


def test_session_reports_use_latest_poll(spark, raw):
    _, window_start, in_window = window_boundary_times(days=1)
    raw.land(
        "livy_sessions",
        session("recovered", session_state="dead", fetched_at=ago(hours=1)),
        session("recovered"),
        session(
            "old",
            session_state="error",
            last_updated_at=window_start.isoformat(),
            created_at=iso_ago(),
        ),
        *[
            session(
                "new",
                session_state="killed",
                last_updated_at="10:00",
                created_time=in_window.isoformat(),
            )
        ]
        * 2,
        session("capital", session_state="Dead"),
    )
    assert collect_rows(jobs.failed_sessions(spark, raw.dir)) == [
        ("new", in_window, "w", None, "killed", None)
    ]
    assert collect_values(jobs.recent_sessions(spark, raw.dir), "session_id") == [
        "capital",
        "new",
        "recovered",
    ]
    state_counts = collect_rows(jobs.session_state_counts(spark, raw.dir))
    assert state_counts == [
        ("w", state, 1) for state in ("Dead", "error", "killed", "unknown")
    ]


def test_executor_capacity_waste_ignores_missing_metrics(spark, raw):
    readings = [(0, 30, 40), (None, None, 100), (1, 5, 0)]
    executors = [
        dict(zip(("tasks_active", "memory_used_mb", "memory_total_mb"), reading))
        for reading in readings
    ]
    earlier_sample = sample(
        "a", executors=[{}], sample_time="2025-05-31T01:00:00+02:00"
    )
    raw.land(
        "resource_samples",
        *[sample("a", executors=[*executors, None])] * 2,
        earlier_sample,
        sample("b", executors=[]),
    )
    waste = collect_rows(jobs.executor_capacity_waste(spark, raw.dir))
    assert waste == [
        ("w", date(2025, 5, 30), 1, 1, 0, None),
        ("w", date(2025, 5, 31), 1, 6, 2, 0.25),
    ]


def test_recent_runs_keeps_latest_twenty_per_type_and_breaks_ties_by_id(spark, raw):
    raw.land("workspace_items", item("flow", "Dataflow"), item("chain", "DataPipeline"))
    raw.land(
        "job_runs",
        *[run(f"{i:02d}") for i in range(21)] * 2,
        run("z", end_time_utc=iso_ago(minutes=59)),
    )
    raw.land(
        "job_runs",
        *(
            run(str(time), "chain", start_time_utc=time.isoformat())
            for time in window_boundary_times(days=1)
        ),
    )
    dataflow_runs = [
        ("Dataflow", rank, run_id)
        for rank, run_id in enumerate(["z", *(f"{i:02d}" for i in range(19))], start=1)
    ]
    recent_runs = collect_rows(
        jobs.recent_runs(spark, raw.dir), "item_type", "recency_rank", "run_id"
    )
    assert recent_runs == [
        ("DataPipeline", 1, str(window_boundary_times(days=1)[2])),
        *dataflow_runs,
    ]


def test_throughput_uses_latest_page_per_run_and_prefers_rows_read_over_data_read(
    spark, raw
):
    activities = [
        {
            "activityType": "",
            "ActivityType": "Copy",
            "Status": "Failed",
            "output": {"dataRead": 9, "rowsRead": 2},
        },
        {
            "activityType": "Copy",
            "status": "failed",
            "output": {"rowsWritten": 0, "recordsWritten": 5},
        },
    ]
    pages = [
        (1, "a", [{}]),
        (2, "a", activities),
        (2, "a", activities),
        (3, "b", activities),
        (4, "b", None),
        (5, None, activities),
    ]
    raw.land(
        "landed_pages",
        *(
            make_page(page_id, "activity_runs", body, run_id=run_id)
            for page_id, run_id, body in pages
        ),
    )
    assert collect_rows(jobs.activity_throughput(spark, raw.dir)) == [
        ("", "Copy", 2, 1, 2, 5)
    ]


def test_event_deduplication_keeps_earliest_poll(spark, raw):
    raw.land(
        "audit_events",
        make_event("a", user_id="Ann", workspace_id="", fetched_at=ago(hours=1)),
        make_event("a", user_id="other", is_success=False),
        make_event(
            "b",
            user_id="ANN",
            workspace_id=None,
            is_success=False,
            creation_time="2999",
        ),
    )
    assert collect_rows(jobs.user_activity_summary(spark, raw.dir)) == [
        ("caller", "", 2, 1, 1, ago(hours=1))
    ]


def test_activity_summary_keeps_null_keys_and_deduplicates_rows(spark, raw):
    assert collect_rows(jobs.user_activity_summary(spark, raw.dir)) == []
    events = [
        make_event("moved", user_id="É", fetched_at=ago(hours=1)),
        make_event("moved", workspace_id="only in a later poll"),
        make_event("stayed", user_id="é", is_success=False),
        make_event("upper", workspace_id="W", user_id=""),
        make_event(
            "blank", workspace_id=None, caller_workspace_id="", creation_time=None
        ),
        make_event(None, workspace_id="", caller_workspace_id=None, activity="View"),
    ]
    raw.land("audit_events", *events, *events)
    raw.land("audit_events", *events)
    assert collect_rows(jobs.user_activity_summary(spark, raw.dir)) == [
        (None, "View", 1, 0, 0, ago(hours=1)),
        ("", "", 1, 0, 0, None),
        ("W", "", 1, 0, 1, ago(hours=1)),
        ("w", "", 2, 1, 2, ago(hours=1)),
    ]


def test_activity_summary_separates_workspaces_on_hash_collision(spark, raw):
    # Synthetic IDs constructed to have the same xxhash64 value.
    first_id = "DSjp2kxfyOjVuCjb"
    second_id = "workspace-000001"
    null_workspace_event = make_event("c", workspace_id=None, caller_workspace_id=None)
    raw.land(
        "audit_events",
        make_event("a", workspace_id=first_id),
        make_event("b", workspace_id=second_id),
        null_workspace_event,
    )
    assert (
        spark.range(1)
        .where(F.xxhash64(F.lit(first_id)) == F.xxhash64(F.lit(second_id)))
        .count()
        == 1
    )
    summary_df = jobs.user_activity_summary(spark, raw.dir)
    assert collect_rows(summary_df, "workspace_id", "event_count") == [
        (None, 1),
        (first_id, 1),
        (second_id, 1),
    ]


def test_strategies_skip_potentially_overlapping_sources(spark, raw):
    raw.land("workspace_items", item("a", "Report"))
    raw.land(
        "workspace_snapshots", make_snapshot("unlisted"), make_snapshot("unlisted too")
    )
    source_counts = {
        "auto": (9, 7),
        "complement": (5, 3),
        "full": (9, 9),
        "minimal": (3, 3),
    }
    assert collect_rows(jobs.strategy_comparison(spark, raw.dir)) == [
        row
        for strategy, (disabled_count, unknown_count) in source_counts.items()
        for row in (
            (strategy, "disabled", 1, disabled_count, 9),
            (strategy, "unknown", 2, 2 * unknown_count, 18),
        )
    ]
    skipped_df = jobs.collection_recommendations(spark, raw.dir).where(
        "strategy = 'auto' AND NOT should_collect"
    )
    reasons = set(collect_rows(skipped_df, "source_name", "conflict_level"))
    assert reasons == {("dataset_refresh", "unknown"), ("user_activity", "unknown")}


def test_inventory_ingestion_matches_types_exactly_and_uses_latest_response(spark, raw):
    item_types = {
        "null": "Lakehouse",
        "none": "Lakehouse",
        "low": "lakehouse",
        "live": "Eventstream",
        "pad": "Eventhouse ",
    }
    raw.land(
        "workspace_items",
        *(
            item(item_id, item_type, description="own")
            for item_id, item_type in item_types.items()
        ),
    )
    raw.land(
        "detail_responses",
        response(2, "lakehouse", "null", {"description": None}),
        response(1, "lakehouse", "null", {"description": "tied but earlier"}),
        response(
            3,
            "lineage",
            "live",
            {"upstreamItems": [{}, {}, 7], "downstreamItems": {"no": "list"}},
        ),
        response(4, "session_detail", "s", {"numExecutors": 3, "duration": 8}),
        response(5, "git_status", "w", []),
    )
    before_window, window_start, _ = (
        time.isoformat() for time in window_boundary_times(hours=24, minutes=10)
    )
    polls = [
        ("s", "low", window_start),
        ("early", "low", before_window),
        ("of a stream", "live", None),
    ]
    raw.land(
        "livy_sessions",
        *(
            session(session_id, item_id=item_id, submission_time=time)
            for session_id, item_id, time in polls
        ),
    )
    lakehouses = collect_rows(
        jobs.ingest_lakehouse_inventory(spark, raw.dir),
        "lakehouse_id",
        "lakehouse_name",
        "description",
    )
    assert lakehouses == [("none", "", ""), ("null", "", None)]
    assert collect_rows(jobs.ingest_realtime_items(spark, raw.dir)) == [
        ("live", POLLED_AT, "w", "", "Eventstream", "own")
    ]
    lineage_counts = collect_rows(
        jobs.ingest_item_lineage(spark, raw.dir), "upstream_count", "downstream_count"
    )
    assert lineage_counts == [(0, 0)] * 4 + [(3, 0)]
    applications_df = jobs.ingest_item_applications(spark, raw.dir)
    assert collect_rows(
        applications_df, "session_id", "item_type", "executor_count", "duration_ms"
    ) == [("s", "lakehouse", 3, 8)]
    assert collect_rows(jobs.cycle_operational(spark, raw.dir)) == [
        ("lake_storage", "w", 2, 2)
    ]


def test_lookback_is_relative_to_poll_for_run_ingestion_and_to_now_for_model_summary(
    spark, raw
):
    raw.land(
        "workspace_items",
        item("model", "SemanticModel", workspace_id="owner"),
        item("job", "SparkJobDefinition"),
    )
    starts = [
        time.isoformat()
        for time in (
            *window_boundary_times(hours=24, minutes=10)[:2],
            *window_boundary_times(days=1)[:2],
        )
    ]
    for item_id in ("model", "job"):
        raw.land(
            "job_runs",
            *(
                run(item_id + time, item_id, start_time_utc=time, status="FAILED")
                for time in starts
            ),
        )
        raw.land(
            "job_runs",
            run(
                item_id,
                item_id,
                job_type="Other",
                status=None,
                end_time_utc=iso_ago(hours=1, microseconds=1999),
            ),
        )
    raw.land(
        "role_assignments",
        *(
            make_grant("a", assignment_type=scope)
            for scope in ("Item", "Item", "Capacity", "item")
        ),
    )
    refreshes = collect_rows(
        jobs.ingest_dataset_refreshes(spark, raw.dir), "record_kind", "workspace_id"
    )
    assert refreshes == [("metadata", "owner")] + [("refresh", "owner")] * 3
    spark_runs = collect_rows(
        jobs.ingest_spark_job_runs(spark, raw.dir),
        "time_generated",
        "status",
        "duration_ms",
    )
    assert spark_runs == [(POLLED_AT, "", -1)] + [(POLLED_AT, "FAILED", None)] * 3
    models_df = jobs.ingest_semantic_models(spark, raw.dir)
    assert collect_rows(
        models_df, "configured_by", "total_refreshes", "failed_refreshes"
    ) == [(None, 1, 1), ("", None, None)]
    assert collect_rows(
        jobs.cycle_compliance(spark, raw.dir), "source_name", "scope_id", "collected"
    ) == [
        ("capacity_permissions", "", 1),
        ("data_lineage", "owner", 1),
        ("data_lineage", "w", 1),
        ("item_permissions", "w", 2),
        ("semantic_models", "owner", 2),
    ]


def test_run_reliability_prefers_failure_on_tie_and_starts_streak_after_last_success(
    spark, raw, store_dir
):
    raw.land("workspace_items", item("flow", "Dataflow"))
    raw.land(
        "job_runs",
        run(
            "ended", start_time_utc=iso_ago(hours=2), end_time_utc=iso_ago(minutes=119)
        ),
        run("ended", start_time_utc=iso_ago(hours=2), status="Failed"),
        run(
            "backwards", start_time_utc=iso_ago(hours=3), end_time_utc=iso_ago(hours=4)
        ),
        run("at the success", start_time_utc=iso_ago(hours=2), status="failed"),
        *(
            run("tied", status=status)
            for status in ("Completed", "FAILED", "InProgress")
        ),
    )
    expected = [("flow", "Dataflow", "", 4, 2, 50.0, 60_000.0, ago(hours=2), 1)]
    assert (
        collect_rows(jobs.stored_run_reliability(spark, raw.dir, store_dir)) == expected
    )
    assert collect_rows(jobs.run_reliability(spark, store_dir)) == expected


def test_security_cycle_reviews_workspaces_and_stores_alerts_with_descriptions(
    spark, raw, store, store_dir
):
    enabled_snapshot = make_snapshot(
        "w", lake_access_enabled=True, settings={"access_point_enabled": True}
    )
    raw.land(
        "workspace_snapshots",
        enabled_snapshot,
        make_snapshot("w", fetched_at=ago(days=2)),
        make_snapshot("x", endpoint="limited"),
    )
    raw.land(
        "role_assignments",
        make_grant("lapsed", fetched_at=ago(days=7)),
        make_grant("far", workspace_id="x"),
        make_grant(None),
    )
    raw.land(
        "role_assignments",
        make_grant("near"),
        make_grant("near"),
        make_grant("lower", role_name="admin"),
    )
    notebook_events = [
        make_event(user, user_id=user, activity="CreateNotebook")
        for user in ("lapsed", "far", "far")
    ]
    raw.land(
        "audit_events", *notebook_events, make_event("timeless", creation_time=None)
    )
    assert collect_rows(jobs.cycle_security(spark, raw.dir, store_dir)) == [
        ("w", POLLED_AT, "", True, 1, 2, 1)
    ]
    alerts = collect_rows(
        store.read(SECURITY_ALERTS).where("alert_description != ''"),
        "alert_name",
        "alert_severity",
    )
    assert alerts == [("access_point_enabled", "High"), ("missing_label", "Low")]


def test_session_diagnosis_filters_by_application_and_uses_latest_logs_and_responses(
    spark, raw, store_dir
):
    raw.land(
        "livy_sessions",
        session("s", app_id="", application_id="app"),
        session("bare", spark_application_id=""),
    )
    raw.land(
        "session_logs",
        log(1, "ERROR superseded"),
        log(2, "ERROR cut\nERROR\nerror\n\xa0\n", log_type="EXECUTOR"),
    )
    raw.land(
        "detail_responses",
        response(
            1,
            "history_jobs",
            "app",
            [{"status": "FAILED"}, {"status": "FAILED"}, {"status": "failed"}, 7],
        ),
        response(2, "history_application", "app", {"duration": 5}),
        response(3, "history_executors", "app", [{}], http_status=500),
    )
    args = (spark, raw.dir, store_dir, Settings(log_tail_lines=4))
    expected = [
        ("bare", "w", None, None, 0, 0, None, 0, 0, 0),
        ("s", "w", None, "app", 2, 1, 5, 0, 3, 2),
    ]
    assert (
        collect_rows(jobs.session_diagnosis(*args, application_ids=("app",)))
        == expected[1:]
    )
    assert collect_rows(jobs.session_diagnosis(*args)) == expected


def test_catalog_and_lineage_links_are_enriched_with_available_metadata(
    spark, raw, store, store_dir
):
    raw.land(
        "workspace_items",
        item("a", "Warehouse", display_name="", model_name="second"),
        item("b", "Report"),
    )
    raw.land(
        "workspace_snapshots",
        *(
            make_snapshot("w", endpoint=name, display_name=name)
            for name in ("limited", "admin")
        ),
    )
    raw.land(
        "detail_responses",
        response(
            1,
            "lineage",
            "a",
            {
                "downstreamItems": [
                    {"itemId": item_id} for item_id in ("a", "b", "", "unknown")
                ]
            },
        ),
        response(
            2, "lineage", "b", {"upstreamItems": [{"itemId": "a"}]}, fetched_at=ago()
        ),
    )
    catalog = collect_rows(
        jobs.ingest_item_catalog(spark, raw.dir, store_dir),
        "item_name",
        "workspace_name",
    )
    assert catalog == [("", "admin"), ("second", "admin")]
    assert collect_rows(store.read(WORKSPACE_TOTALS.table)) == [
        ("w", POLLED_AT, 2, ["Report", "Warehouse"])
    ]
    assert collect_values(store.read(WAREHOUSES.table), "item_type") == ["Warehouse"]
    links = collect_rows(
        jobs.ingest_lineage_links(spark, raw.dir),
        "target_id",
        "time_generated",
        "crosses_workspaces",
    )
    assert links == [("b", ago(), False), ("unknown", POLLED_AT, None)]
