"""Tests for the physical plan properties that determine whether the jobs scale."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from signalyard import jobs
from signalyard.jobs import JOBS
from signalyard.sources.raw import read_raw
from signalyard.workspaces.loads import workspace_configs
from tests.rows import run, make_snapshot
from tests.support import ago, make_guid, get_physical_plan, collect_values

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "store_dir" not in inspect.signature(job).parameters
]
# These jobs broadcast only bounded data: the static strategy rules, or at most two rows per sorted slice.
BOUNDED_BROADCASTS = {
    "capacity_state_changes",
    "collection_recommendations",
    "slow_runs",
    "strategy_comparison",
    "workspace_config_history",
}


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    spark, data_dir, as_on_a_cluster, name
):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)
    assert ("BroadcastExchange" in plan) == (name in BOUNDED_BROADCASTS)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (jobs.alert_public_access, "managed_virtual_network"),
        (jobs.capacity_state_counts, "poll_id"),
        (jobs.gateway_source_performance, "computer"),
    ],
)
def test_time_filters_are_pushed_down_and_unused_columns_pruned(
    spark, data_dir, job, unread
):
    plan = get_physical_plan(job(spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThan(OrEqual)?\(fetched_at", plan)
    assert unread not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize(
    "name",
    ["executor_capacity_waste", "resource_bottlenecks", "session_resource_summary"],
)
def test_resource_reports_prune_unused_metrics(spark, data_dir, set_conf, name):
    set_conf({"spark.sql.debug.maxToStringFields": "100"})
    assert "gc_time_ms" not in get_physical_plan(JOBS[name](spark, data_dir))


def test_filter_on_parsed_field_does_not_repeat_split(spark, data_dir):
    assert (
        get_physical_plan(jobs.gateway_top_errors(spark, data_dir)).count("split(") == 1
    )


def test_activity_summary_drops_workspace_id_before_shuffling_events(
    spark, data_dir, as_on_a_cluster
):
    plan = get_physical_plan(jobs.user_activity_summary(spark, data_dir))
    event_shuffle_inputs = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        if "activity#" in columns
    ]
    assert event_shuffle_inputs
    assert not any("workspace_id#" in columns for columns in event_shuffle_inputs)
    assert "row_number(), 1, Partial" in plan


def test_date_partitioned_input_is_pruned_by_reports_and_readable_by_other_jobs(
    spark, raw
):
    def land_in_partition(day: str, table: str, row: dict) -> None:
        partition_dir = raw.path(table) / f"event_date={day}"
        partition_dir.mkdir()
        raw.land(table, row).rename(partition_dir / "part.parquet")

    for day in ("2025-05-30", "2025-05-31"):
        land_in_partition(
            day, "workspace_snapshots", make_snapshot(day, lake_access_enabled=True)
        )
        land_in_partition(day, "job_runs", run(day))
    # Both rows have a recent poll time, so only partition pruning can exclude the first one.
    assert collect_values(jobs.alert_missing_label(spark, raw.dir), "workspace_id") == [
        "2025-05-31"
    ]
    for job in (jobs.upsert_run_state, jobs.stream_dedup_runs):
        assert collect_values(job(spark, raw.dir), "run_id") == [
            "2025-05-30",
            "2025-05-31",
        ]


@pytest.mark.parametrize(
    "name",
    [
        "ingest_capacity_workloads",
        "ingest_gateway_executions",
        "ingest_session_logs",
        "ingest_user_activity",
    ],
)
def test_map_only_loads_write_and_count_each_table_in_one_stage(
    spark, data_dir, store, store_dir, name
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        JOBS[name](spark, data_dir, store_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_counts = [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(name)
    ]
    assert stage_counts == [1] * len(store.tables())


def test_initial_config_load_shuffles_and_sorts_once(
    spark, data_dir, store_dir, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        # Reproduce the sort that a partitioned write adds unless the rows are already sorted.
        plans.append(get_physical_plan(df.sortWithinPartitions("event_date")))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    jobs.ingest_workspace_config(spark, data_dir, store_dir)
    (plan,) = plans
    assert re.findall(r"\) (Exchange|Sort)\n", plan) == ["Exchange", "Sort"]
    assert "data_access_roles" not in plan


def test_partitions_stay_balanced_with_hot_date_hot_workspace_and_duplicate_polls(
    spark, raw, as_on_a_cluster
):
    uniform_rows = [
        make_snapshot(make_guid(i), fetched_at=ago(days=1 + i % 4)) for i in range(1000)
    ]
    hot_rows = [
        make_snapshot("busy", fetched_at=ago(seconds=1 + i)) for i in range(3000)
    ]
    raw.land(
        "workspace_snapshots",
        *uniform_rows,
        *hot_rows,
        *[make_snapshot("repeated")] * 8000,
    )
    configs_df = workspace_configs(
        read_raw(spark, raw.dir, "workspace_snapshots"), gathered=True
    )
    rows_per_file = collect_values(
        configs_df.groupBy(F.spark_partition_id(), "event_date").count(), "count"
    )
    assert sum(rows_per_file) == 4001
    assert max(rows_per_file) < 800
    assert len(rows_per_file) < 8 + 4
