"""Incremental loads into a persistent or shared store produce the same rows as a load into a fresh store."""

import random

import pyarrow.parquet as pq
import pytest

from signalyard import jobs
from signalyard.activity.loads import DENIED_WORKSPACES
from signalyard.crosscheck import load_crosscheck_sql
from signalyard.inventory.loads import MIRRORED_DATABASES
from signalyard.sessions.resources import RESOURCE_USAGE_TABLE
from signalyard.settings import Settings
from signalyard.sources.schemas import RAW_SCHEMAS
from tests.rows import (
    make_event,
    item,
    log,
    make_page,
    response,
    run,
    sample,
    session,
    make_snapshot,
)
from tests.support import (
    LandingFolder,
    ago,
    assert_same_rows,
    make_guid,
    collect_rows,
    run_sql,
    collect_values,
)

LOAD_JOBS = [
    name
    for name in jobs.JOBS
    if name.startswith(("ingest_", "cycle_", "stored_", "session_diag", "flatten_"))
]


@pytest.fixture(scope="module")
def after_three_landings(request, spark, sample_data, tmp_path_factory, for_each_job):
    """Land every sample table in three random batches, running each selected job on its own store after each batch."""
    base_dir = tmp_path_factory.mktemp("landings")
    raw = LandingFolder(base_dir / "raw")
    for batch_index in range(3):
        for table in RAW_SCHEMAS:
            rows = pq.read_table(
                sample_data / "sf0.001" / f"{table}.parquet"
            ).to_pylist()
            random.Random(0).shuffle(rows)
            raw.land(table, *rows[batch_index::3])
        results = for_each_job(
            request, lambda name: jobs.JOBS[name](spark, raw.dir, str(base_dir / name))
        )
    return results


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_out_of_order_incremental_loads_match_full_load(
    after_three_landings, sample_data, name
):
    expected = run_sql(load_crosscheck_sql()[name], sample_data / "sf0.001")
    assert_same_rows(after_three_landings[name].result().toArrow(), expected)


def test_run_with_late_arriving_item_is_deferred_then_loaded_once(
    spark, raw, store_dir
):
    raw.land("job_runs", run("a"), run("a"), run("b", "later")).rename(
        raw.path("job_runs") / "odd [1] 100%+é.parquet"
    )
    for item_id, expected in (
        ("other", []),
        ("flow", ["a", "a"]),
        ("more", ["a", "a"]),
        ("later", ["a", "a", "b"]),
    ):
        raw.land("workspace_items", item(item_id, "Dataflow"))
        assert (
            collect_values(jobs.ingest_flow_runs(spark, raw.dir, store_dir), "run_id")
            == expected
        )


def test_mirror_status_tracks_latest_response_when_status_reverts(
    spark, raw, store, store_dir
):
    raw.land("workspace_items", item("m", "MirroredDatabase"))
    for response_id, status in enumerate(("Running", "Failed", "Running")):
        raw.land(
            "detail_responses",
            response(response_id, "mirror_status", "m", {"status": status}),
        )
        assert collect_values(
            jobs.ingest_mirror_status(spark, raw.dir, store_dir), "status"
        ) == [status]
    assert collect_values(store.read(MIRRORED_DATABASES.table), "status") == [
        "Failed",
        "Running",
    ]


def test_usage_includes_only_currently_active_sessions(spark, raw, store, store_dir):
    raw.land("resource_samples", *[sample(name, aggregates={}) for name in "abc"] * 2)
    for hours, states in (
        (2, ("busy", "not_started", "idle")),
        (1, ("dead", "busy", "busy")),
    ):
        for name, state in zip("abc", states):
            raw.land(
                "livy_sessions",
                session(
                    name, app_id=name, session_state=state, fetched_at=ago(hours=hours)
                ),
            )
        usage_df = jobs.ingest_active_session_usage(spark, raw.dir, store_dir)
    assert (
        collect_rows(usage_df, "session_id", "session_state")
        == [("b", "busy")] * 2 + [("c", "busy")] * 2
    )
    assert collect_values(store.read(RESOURCE_USAGE_TABLE), "session_id") == list(
        "aabbcc"
    )


def test_audit_source_switches_from_feed_to_fallback_and_back(
    spark, raw, store, store_dir
):
    raw.land(
        "workspace_items",
        item("a", "Report"),
        item("b", "Report", workspace_id="unreachable"),
    )
    raw.land(
        "workspace_snapshots",
        make_snapshot("w", endpoint="limited"),
        make_snapshot("unreachable", http_status=403),
    )
    for hours, status, origins in (
        (3, 200, ["feed"]),
        (2, 403, ["fallback"]),
        (1, 500, ["feed"] * 3),
    ):
        raw.land("landed_pages", make_page(hours, "audit_feed", [{"WorkspaceId": "w"}]))
        raw.land(
            "workspace_snapshots",
            make_snapshot("w", http_status=status, fetched_at=ago(hours=hours)),
        )
        assert (
            collect_values(
                jobs.ingest_audit_or_fallback(spark, raw.dir, store_dir), "origin"
            )
            == origins
        )
    assert collect_rows(
        store.current(DENIED_WORKSPACES), "workspace_id", "has_fallback"
    ) == [("unreachable", False)]


@pytest.mark.parametrize(
    "pair",
    [
        ("cycle_by_strategy", "cycle_full"),
        ("cycle_spark_drilldown", "ingest_session_logs"),
        ("cycle_spark_drilldown", "ingest_history_metrics"),
        ("ingest_access_fallback", "ingest_audit_pages"),
        ("ingest_active_session_usage", "ingest_resource_usage"),
    ],
    ids="-".join,
)
def test_jobs_sharing_a_store_are_order_independent(spark, raw, tmp_path, pair):
    raw.land(
        "workspace_items",
        item("model", "SemanticModel"),
        item("other", "Report", workspace_id="caller"),
    )
    raw.land("job_runs", run("a", "model"))
    raw.land(
        "audit_events", make_event("skipped"), make_event("nameless", workspace_id=None)
    )
    raw.land(
        "detail_responses",
        response(1, "monitoring", "w", {}),
        response(2, "history_jobs", "app", [{}, {}]),
    )
    raw.land("livy_sessions", session("s", app_id="app", session_state="busy"))
    raw.land("session_logs", log(1, "one\ntwo"))
    raw.land("resource_samples", sample("app", aggregates={}))
    raw.land("workspace_snapshots", make_snapshot("w"))
    raw.land("landed_pages", make_page(1, "audit_feed", [{"WorkspaceId": "w"}]))
    forward, backward = (
        {
            name: collect_rows(
                jobs.JOBS[name](spark, raw.dir, str(tmp_path / order[0]))
            )
            for name in order
        }
        for order in (pair, pair[::-1])
    )
    assert forward == backward and all(forward.values())


def test_workspace_filter_uses_resolved_workspace_id(spark, raw):
    selected, other = make_guid(1), make_guid(2)
    cases = {
        "own": (selected, other),
        "null": (None, selected),
        "empty": ("", selected),
        "foreign": (other, selected),
    }
    raw.land(
        "audit_events",
        *(
            make_event(key, workspace_id=w, caller_workspace_id=c)
            for key, (w, c) in cases.items()
        ),
    )
    records = [
        {"Id": "own", "WorkspaceId": selected},
        {"Id": "foreign", "WorkspaceId": other},
    ]
    raw.land("landed_pages", make_page(1, "audit_feed", records, workspace_id=other))
    settings = Settings(workspace_ids=(selected,), monitored_workspaces_only=False)
    for job, expected in (
        (jobs.ingest_user_activity, ["empty", "null", "own"]),
        (jobs.ingest_audit_pages, ["own"]),
    ):
        assert (
            collect_values(job(spark, raw.dir, None, settings), "activity_id")
            == expected
        )


def test_gateway_reports_and_alerts_match_when_read_from_stored_tables(
    spark, sample_data, store_dir
):
    data_dir = str(sample_data / "sf0.01")
    health_df = jobs.cycle_gateway_health(spark, data_dir, store_dir)
    assert_same_rows(
        jobs.gateway_health(spark, store_dir).toArrow(), health_df.toArrow()
    )
    for name, job in jobs.JOBS.items():
        if name.startswith(("gateway_", "alert_gateway_")):
            assert_same_rows(
                job(spark, store_dir, stored=True).toArrow(),
                run_sql(load_crosscheck_sql()[name], data_dir),
            )
