"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import math
import random
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalyard import jobs
from signalyard.activity import forecast
from signalyard.crosscheck import expand_fragments
from signalyard.runs import failure_model
from signalyard.sessions.profiles import USAGE_PROFILES
from signalyard.sources.raw import read_raw
from tests.rows import make_event, make_grant, log, run, sample, session
from tests.support import ago, make_df, iso_ago, collect_rows, run_sql, collect_values


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in run_sql(expand_fragments(sql), data_dir).to_pylist()
    )


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    sql = """
        WITH seen AS (
            SELECT DISTINCT coalesce(capacity_id, '') AS capacity, created::DATE AS day, lower(user_id) AS who
            FROM {{events}} WHERE created IS NOT NULL AND user_id <> ''
        )
        SELECT capacity, days.day, count(*) FILTER (seen.day = days.day) AS daily, count(DISTINCT who) AS weekly
        FROM (SELECT DISTINCT capacity, day FROM seen) days JOIN seen USING (capacity)
        WHERE days.day - seen.day BETWEEN 0 AND 6 GROUP BY ALL"""
    for estimate, exact in zip(
        collect_rows(jobs.approx_active_users(spark, data_dir)),
        query_exact_rows(sql, data_dir),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_percentiles_are_observed_durations_within_one_percent_rank_error(
    spark, data_dir
):
    sql = """
        SELECT item_type, start_time::DATE, list(duration_ms ORDER BY duration_ms)
        FROM {{runs}} JOIN workspace_items USING (item_id)
        WHERE lower(status) = 'completed' AND end_time >= start_time GROUP BY ALL"""
    estimates = collect_rows(jobs.approx_run_duration_percentiles(spark, data_dir))
    for estimate, (item_type, day, durations) in zip(
        estimates, query_exact_rows(sql, data_dir), strict=True
    ):
        count = len(durations)
        assert (*estimate[:3], estimate[-1]) == (item_type, day, count, durations[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:6]):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert value in durations[max(min_rank - 1, 0) : max_rank]


def test_failure_model_beats_base_rate_on_held_out_week(
    spark, data_dir, store, store_dir
):
    sql = """
        SELECT run_id, item_id, lower(status) = 'failed', start_time >= TIMESTAMP '2025-05-25' AS held_out
        FROM {{runs}} WHERE start_time IS NOT NULL AND lower(status) IN ('completed', 'failed')"""
    runs = query_exact_rows(sql, data_dir)
    predictions = collect_rows(jobs.run_failure_model(spark, data_dir, store_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in runs if row[3]]
    assert all(0 <= probability <= 1 for *_, probability in predictions)

    base_rate = fmean(failed for *_, failed, held_out in runs if not held_out)
    model_error = fmean(
        (failed - probability) ** 2 for *_, failed, probability in predictions
    )
    baseline_error = fmean((failed - base_rate) ** 2 for *_, failed, _ in predictions)
    assert model_error <= 0.95 * baseline_error
    saved_metrics = store.ledger.last_note(failure_model.EVALUATIONS)
    assert (
        saved_metrics["model_error"],
        saved_metrics["baseline_error"],
    ) == pytest.approx((model_error, baseline_error))


def test_saved_model_scores_new_runs_without_label_leakage(
    spark, raw, store, store_dir
):
    train_fields = {"start_time_utc": iso_ago(days=10)}
    for batch in range(2):
        raw.land(
            "job_runs",
            *(run(f"s{batch}{i}", "steady", **train_fields) for i in range(10)),
        )
        raw.land(
            "job_runs",
            *(
                run(f"f{batch}{i}", "flaky", status="Failed", **train_fields)
                for i in range(10)
            ),
        )
    raw.land(
        "job_runs", run("failed", "flaky", status="Failed"), run("completed", "flaky")
    )
    held_out_probabilities = collect_values(
        jobs.run_failure_model(spark, raw.dir, store_dir), "failure_probability"
    )

    new_runs = [
        (item_id, ago(hours=1), None) for item_id in ("flaky", "steady", "unknown")
    ]
    new_runs_df = make_df(
        spark, "item_id string, start_time timestamp, invoke_type string", new_runs
    )
    features_df = failure_model.with_features(
        new_runs_df, read_raw(spark, raw.dir, "workspace_items")
    )
    probabilities = dict(
        collect_rows(
            failure_model.score(store, features_df), "item_id", "failure_probability"
        )
    )
    assert (
        probabilities["steady"]
        < probabilities["unknown"]
        == 0.5
        < probabilities["flaky"]
    )
    assert held_out_probabilities == [probabilities["flaky"]] * 2


def test_forecast_beats_weekly_seasonal_naive_baseline(
    spark, data_dir, store, store_dir
):
    sql = """
        SELECT capacity_id, created::DATE, count(*)
        FROM (SELECT * FROM {{events}} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at) = 1)
        WHERE capacity_id <> '' AND created IS NOT NULL GROUP BY ALL"""
    counts = {
        (capacity, day.toordinal()): count
        for capacity, day, count in query_exact_rows(sql, data_dir)
    }
    predictions = collect_rows(jobs.capacity_load_forecast(spark, data_dir, store_dir))
    assert len(predictions) == 7 * len(
        {capacity for capacity, day in counts if day < ago(days=7).toordinal()}
    )
    for capacity, day, *observed, predicted in predictions:
        assert observed == [
            counts.get((capacity, day.toordinal() - lag_days), 0) for lag_days in (0, 7)
        ]
        assert 0 <= predicted < math.inf

    squared_error = sum(
        (actual - predicted) ** 2 for *_, actual, _, predicted in predictions
    )
    assert squared_error <= 0.95 * sum(
        (actual - baseline) ** 2 for *_, actual, baseline, _ in predictions
    )
    assert store.ledger.last_note(forecast.EVALUATIONS)[
        "forecast_error"
    ] == pytest.approx(squared_error)


def test_tenant_forecast_extrapolates_seasonality_and_trend():
    def simulate_event_count(day: int) -> int:
        return round(100_000 * (9, 9, 9, 9, 7, 2, 0)[day % 7] * 1.02**day)

    history = {
        day: simulate_event_count(day)
        for day in range(-28, 0)
        if simulate_event_count(day)
    }
    assert forecast.forecast_daily_events(history) == pytest.approx(
        [simulate_event_count(day) for day in range(7)], rel=0.001
    )


def test_forecast_has_no_leakage_from_held_out_week(spark, raw, sample_data):
    raw.land(
        "audit_events",
        *pq.read_table(sample_data / "sf0.001" / "audit_events.parquet").to_pylist(),
    )
    before = collect_rows(jobs.capacity_load_forecast(spark, raw.dir))
    raw.land(
        "audit_events",
        *(make_event(str(i), capacity_id=before[0][0]) for i in range(500)),
    )
    after = collect_rows(jobs.capacity_load_forecast(spark, raw.dir))
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_usage_clusters_are_compact_and_assign_applications_to_nearest_centroid(
    spark, sample_data, store, store_dir, scale
):
    result = jobs.usage_profile_clusters(
        spark, str(sample_data / scale), store_dir
    ).toPandas()
    points = result[["avg_cpu", "avg_memory", "avg_disk"]].to_numpy()
    cluster_ids = result["cluster_id"].to_numpy()
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert result["centre_distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_profiles = np.array(collect_rows(store.read(USAGE_PROFILES)))
    assert saved_profiles[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(cluster_ids), centroids])
    )


def test_identical_applications_share_a_cluster_and_invalid_readings_are_dropped(
    spark, raw
):
    valid_reading = {
        "cpu_usage_percent": 10.0,
        "memory_usage_percent": 20.0,
        "disk_used_mb": 3,
        "disk_total_mb": 10,
    }
    overrides = [
        {"cpu_usage_percent": math.nan},
        {"memory_usage_percent": -math.inf},
        {"disk_total_mb": 0},
    ]
    invalid_readings = [None, *(valid_reading | override for override in overrides)]
    executors = {
        "a": [valid_reading],
        "b": [valid_reading, *invalid_readings],
        "c": invalid_readings,
    }
    raw.land(
        "resource_samples",
        *(sample(app_id, executors=readings) for app_id, readings in executors.items()),
    )
    assert collect_rows(jobs.usage_profile_clusters(spark, raw.dir)) == [
        (app_id, 10, 20, 30, 0, 0) for app_id in "ab"
    ]


def test_burst_is_suspicious_only_when_it_deviates_from_user_baseline(spark, raw):
    def make_daily_events(
        user: str, days: int, count: int, hour: int, **fields
    ) -> list[dict]:
        time = iso_ago(days=days, hours=-hour)
        return [
            make_event(f"{user} {days} {i}", user_id=user, creation_time=time, **fields)
            for i in range(count)
        ]

    export_kwargs = {"count": 12, "hour": 2, "activity": "ExportReport"}
    daytime = [
        event
        for user in "abcdefgh"
        for days in range(2, 30)
        for event in make_daily_events(user, days, count=3, hour=10)
    ]
    nightly = [
        event
        for days in range(1, 30)
        for event in make_daily_events("nightly job", days, **export_kwargs)
    ]
    raw.land(
        "audit_events",
        *daytime,
        *nightly,
        *make_daily_events("A", 1, **export_kwargs),
        *make_daily_events("b", 1, count=4, hour=10) * 9,
    )
    scores_df = jobs.suspicious_user_scores(spark, raw.dir).where(
        "activity_date = '2025-05-31'"
    )
    assert collect_rows(scores_df, "user_id", "events", "is_suspicious") == [
        ("a", 12, True),
        ("b", 4, False),
        ("nightly job", 12, False),
    ]


def test_sample_night_bursts_are_flagged_and_overall_flag_rate_is_low(spark, data_dir):
    user_days = collect_rows(
        jobs.suspicious_user_scores(spark, data_dir), "night_events", "is_suspicious"
    )
    assert {flagged for night_events, flagged in user_days if night_events >= 20} == {
        True
    }
    assert fmean(flagged for _, flagged in user_days) < 0.005


def test_log_templates_are_extracted_and_correlated_with_failures(spark, raw):
    # The log lines are synthetic.
    rng = random.Random(0)
    tables = ["fleet", "ledger", "quotes", "stock", "tariffs"]
    logs, sessions = [], []
    for i in range(40):
        failed, table = i < 10, tables[i % len(tables)]
        lines = [
            f"{iso_ago(minutes=i)} INFO wrote {rng.randrange(999)} rows to {table}\r",
            "\xa0",
            "DEBUG plan" + f" merge({table} daily)" * rng.randrange(3, 20_000),
            *[f"ERROR lost /lake/{table}/part-{i}"] * failed,
        ]
        logs.append(log(i, "\n".join(lines), session_id=str(i)))
        sessions.append(session(str(i), session_state="dead" if failed else "success"))
    raw.land("session_logs", *logs, *logs[:5], log(99, None))
    raw.land("livy_sessions", *sessions)
    templates_df = jobs.log_message_templates(spark, raw.dir)
    assert collect_rows(
        templates_df, "template", "lines", "failed_sessions", "goes_with_failure"
    ) == [
        ("DEBUG plan merge(<*>) <repeated>", 40, 10, False),
        ("ERROR lost <path>", 10, 10, True),
        ("INFO wrote <*> rows to <*>", 40, 10, False),
    ]


def test_log_templates_mask_covarying_tokens_and_keep_low_cardinality_tokens(
    spark, raw
):
    # The log lines are synthetic.
    names = ["".join(letters) for letters in product("bcdfg", "aeiou", "lmnprs")]
    patterns = [
        "ERROR user {} cannot open table {}",
        "ERROR user {} cannot drop table {}",
        "INFO moved {} {} {}",
    ]
    lines = [pattern.format(*names[i::50]) for i in range(50) for pattern in patterns]
    raw.land("diagnostic_logs", log(1, "\n".join(lines)))
    templates = collect_rows(
        jobs.diagnostic_log_templates(spark, raw.dir), "template", "lines"
    )
    assert templates == sorted(
        (pattern.replace("{}", "<*>"), 50) for pattern in patterns
    )


def test_later_events_and_grants_do_not_change_earlier_scores(spark, raw):
    events = [(user, days) for user in "ab" for days in (5, 4)] + [("a", 3)] * 9
    raw.land(
        "audit_events",
        *(
            make_event(str(i), user_id=user, creation_time=iso_ago(days=days))
            for i, (user, days) in enumerate(events)
        ),
    )
    before = collect_rows(jobs.suspicious_user_scores(spark, raw.dir))
    raw.land("role_assignments", make_grant("a"))
    raw.land(
        "audit_events", *(make_event(f"later {i}", user_id="b") for i in range(50))
    )
    assert (
        collect_rows(
            jobs.suspicious_user_scores(spark, raw.dir).where(
                "activity_date < '2025-05-31'"
            )
        )
        == before
    )
