"""Edge cases for reports and alerts: ties, thresholds, nulls and duplicates."""

import math
from dataclasses import replace

from signalyard import jobs
from signalyard.gateways.alerts import SLOW_QUERIES
from signalyard.lineage.impact import LINEAGE_LINKS
from tests.rows import (
    make_event,
    execution,
    log,
    make_report_line,
    response,
    run,
    sample,
    make_snapshot,
)
from tests.support import ago, iso_ago, collect_rows, collect_values

OPEN_ACCESS_FIELDS = {"settings": {"access_point_enabled": True}}


def test_access_point_baseline_window_excludes_both_bounds(spark, raw):
    disabled_at = {
        "inside": ago(days=3),
        "a week ago": ago(days=7),
        "a day ago": ago(days=1),
    }
    polls = [
        make_snapshot(name, fetched_at=timestamp)
        for name, timestamp in disabled_at.items()
    ]
    polls += [make_snapshot(name, **OPEN_ACCESS_FIELDS) for name in disabled_at]
    raw.land("workspace_snapshots", *polls, *polls)
    assert collect_values(
        jobs.alert_access_point_enabled(spark, raw.dir), "workspace_id"
    ) == ["inside", "inside"]


def test_missing_label_alert_matches_only_null_empty_and_exact_placeholder(spark, raw):
    public_fields = {"settings": {"public_internet_access": "TRUE"}}
    labels = (None, "", "N/A", "n/a")
    snapshots = (
        make_snapshot(
            str(label), sensitivity_label={"label_id": label}, **public_fields
        )
        for label in labels
    )
    raw.land(
        "workspace_snapshots",
        *snapshots,
        make_snapshot("padded", settings={"public_internet_access": " true"}),
    )
    assert collect_values(jobs.alert_missing_label(spark, raw.dir), "workspace_id") == [
        "",
        "N/A",
        "None",
    ]


def test_admin_outbound_alerts_once_per_workspace_name_and_distinct_call(spark, raw):
    old_snapshot = make_snapshot(
        "w", display_name="earlier", fetched_at=ago(days=2), **OPEN_ACCESS_FIELDS
    )
    raw.land(
        "workspace_snapshots",
        make_snapshot("w", **OPEN_ACCESS_FIELDS),
        make_snapshot("w", **OPEN_ACCESS_FIELDS),
        old_snapshot,
    )
    roles = (
        {"principal_id": role, "role_name": role, "assignment_type": "Capacity"}
        for role in ("Admin", "admin")
    )
    raw.land("role_assignments", *roles)
    event_fields = {"activity": "CreateNotebook", "creation_time": iso_ago(hours=5)}
    raw.land(
        "audit_events",
        *(
            make_event(user, user_id=user, **event_fields)
            for user in ("Admin", "Admin", "admin")
        ),
    )
    log_texts = {
        5: "outbound at once",
        3: "calm\nOUTBOUND call\r\n OUTBOUND call",
        1: "outbound after four hours",
    }
    raw.land(
        "session_logs",
        *(
            log(hours, text, fetched_at=ago(hours=hours))
            for hours, text in log_texts.items()
        ),
    )
    alerts = collect_rows(
        jobs.alert_admin_outbound(spark, raw.dir),
        "user_id",
        "workspace_name",
        "log_message",
    )
    assert alerts == [
        ("Admin", "", "OUTBOUND call"),
        ("Admin", "earlier", "OUTBOUND call"),
    ]


def test_reverting_config_starts_new_version(spark, raw, as_on_a_cluster):
    classifications = {9: None, 8: "", 7: "Secret", 6: None, 5: None, 4: None}
    polls = [
        make_snapshot("w", data_classification=value, fetched_at=ago(days=days))
        for days, value in classifications.items()
    ]
    raw.land("workspace_snapshots", *polls, *polls)
    history_df = jobs.workspace_config_history(spark, raw.dir)
    assert collect_rows(
        history_df, "version_number", "valid_from", "valid_to", "snapshots"
    ) == [
        (1, ago(days=9), ago(days=7), 2),
        (2, ago(days=7), ago(days=6), 1),
        (3, ago(days=6), None, 3),
    ]


def test_capacity_state_changes_handle_old_polls_and_null_states(
    spark, raw, as_on_a_cluster
):
    def make_poll(poll_id: int, days_ago: float, *states: str | None) -> dict:
        workloads = [{"name": "Dataflows", "state": state} for state in states]
        return {
            "poll_id": poll_id,
            "capacity_id": "c",
            "workloads": workloads,
            "fetched_at": ago(days=days_ago),
        }

    polls = [
        make_poll(1, 30, "Disabled"),
        make_poll(2, 20, "Enabled"),
        make_poll(3, 0.5, "Enabled", "Disabled"),
        make_poll(4, 0.5, None),
    ]
    raw.land("capacity_polls", *polls, *polls)
    changes = collect_rows(
        jobs.capacity_state_changes(spark, raw.dir),
        "poll_id",
        "previous_state",
        "is_alert",
    )
    assert changes == [(3, "Enabled", True), (4, "Disabled", False)]
    assert collect_values(
        jobs.capacity_workload_overview(spark, raw.dir), "workload_state"
    ) == [None]


def test_mean_at_threshold_alerts_only_after_threshold_is_lowered(spark, raw):
    raw.land(
        "gateway_lines",
        *(execution(milliseconds=value) for value in (20_000, 40_000, "n/a")),
    )
    assert jobs.alert_gateway_slow_queries(spark, raw.dir).isEmpty()
    stricter_rule = replace(SLOW_QUERIES, condition="avg_duration_ms > 10000")
    alerts_df = stricter_rule.alerts(spark, raw.dir)
    assert collect_rows(alerts_df, "window_start", "timed_queries") == [
        (ago(minutes=minutes), 2) for minutes in (20, 15, 10)
    ]


def test_single_reading_at_threshold_suppresses_pressure_alert(spark, raw):
    readings = [(20, "80.5"), (11, "99"), (12, "n/a"), (10, "80"), (5, "99")]
    lines = (
        f"g,SystemCPUPercent,,,{value},{iso_ago(minutes=minutes)}"
        for minutes, value in readings
    )
    raw.land(
        "gateway_lines",
        *(make_report_line("SystemCounterAggregationReport", line) for line in lines),
    )
    alerts_df = jobs.alert_gateway_resource_pressure(spark, raw.dir)
    assert collect_rows(alerts_df) == [
        ("g", "cpu", ago(minutes=20), ago(minutes=10), 2, 80.5)
    ]


def test_slow_runs_exceed_three_times_exact_median(spark, raw, as_on_a_cluster):
    durations = [1, 1, 2, 3, 7.5, 7.501]
    runs = [
        run(str(i), start_time_utc=iso_ago(seconds=seconds), end_time_utc=iso_ago())
        for i, seconds in enumerate(durations)
    ]
    raw.land("job_runs", *runs, runs[-1], runs[-1])
    slow_runs_df = jobs.slow_runs(spark, raw.dir)
    assert collect_rows(slow_runs_df, "duration_ms", "item_runs", "median_ms") == [
        (7501, 6, 2500.0)
    ]


def test_bottlenecks_ignore_nan_and_prefer_cpu_on_ties(spark, raw):
    executors = [
        {"cpu_usage_percent": 90.0, "memory_usage_percent": 90.0},
        {"cpu_usage_percent": math.nan, "disk_used_mb": 85, "disk_total_mb": 100},
        {"memory_usage_percent": 80.0, "disk_used_mb": 5, "disk_total_mb": 0},
    ]
    raw.land("resource_samples", sample("app", executors=executors))
    assert collect_rows(jobs.resource_bottlenecks(spark, raw.dir)) == [
        ("w", "cpu", 1, 0.9),
        ("w", "disk", 1, 0.85),
    ]
    assert collect_rows(
        jobs.session_resource_summary(spark, raw.dir), "readings", "max_cpu", "avg_cpu"
    ) == [(3, 90, 90)]


def test_lineage_links_are_deduplicated_across_upstream_and_downstream(
    spark, raw, store, store_dir
):
    entries = [{"itemId": item_id} for item_id in ("b", "b", "a", "", None, 5)]
    raw.land(
        "detail_responses",
        response(1, "lineage", "a", {"downstreamItems": entries}),
        response(
            2,
            "lineage",
            "b",
            {
                "upstreamItems": [{"itemId": "a"}, {"itemId": "c"}],
                "downstreamItems": {},
            },
        ),
    )
    components_df = jobs.lineage_components(spark, raw.dir, store_dir)
    assert collect_rows(components_df) == [
        ("a", "a", 3, 0, 1),
        ("b", "a", 3, 2, 0),
        ("c", "a", 3, 0, 1),
    ]
    assert collect_rows(store.read(LINEAGE_LINKS)) == [("a", "b"), ("c", "b")]
