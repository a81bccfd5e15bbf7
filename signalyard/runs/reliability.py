"""Run reliability metrics for each scheduled item, computed from the stored tables only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import is_any_of
from signalyard.inventory.loads import build_item_loader
from signalyard.inventory.records import DATA_FLOW, ORCHESTRATION, SEMANTIC_MODEL
from signalyard.operators.joins import join_lookup
from signalyard.operators.latest import latest_by
from signalyard.runs.loads import DATA_FLOW_RUNS, DATASET_REFRESHES, ORCHESTRATION_RUNS
from signalyard.session import as_work_table
from signalyard.storage.store import Store

# Stored runs keep the item name as of load time; this table provides the current name.
SCHEDULED_ITEMS = build_item_loader(
    "scheduled_items", (ORCHESTRATION, DATA_FLOW, SEMANTIC_MODEL), retention_days=30
)


def _read_finished_runs(store: Store) -> DataFrame:
    """Read completed and failed runs, deduplicated by latest start time, then end time, preferring failures on ties."""
    outcome_columns = ["status", "start_time", "end_time", "duration_ms"]
    flow_runs = store.read(ORCHESTRATION_RUNS.table).union(
        store.read(DATA_FLOW_RUNS.table)
    )
    refreshes = store.read(DATASET_REFRESHES.table).select(
        "dataset_id", "refresh_id", *outcome_columns
    )
    polls = flow_runs.select("item_id", "run_id", *outcome_columns).union(refreshes)
    finished_runs = polls.where(is_any_of("status", ["completed", "failed"]))
    flagged_runs = finished_runs.withColumn("did_fail", is_any_of("status", ["failed"]))
    return latest_by(
        flagged_runs, ["item_id", "run_id"], ["start_time", "end_time", "did_fail"]
    ).drop("run_id", "status")


def run_reliability(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report each item's success rate, mean duration, and number of failed runs since its last success."""
    store = Store(spark, store_dir)
    runs = as_work_table(_read_finished_runs(store))
    item_stats = runs.groupBy("item_id").agg(
        F.expr("count(*) AS finished_runs"),
        F.expr("count_if(did_fail) AS failed_runs"),
        F.expr("100 * count_if(NOT did_fail) / count(*) AS success_rate"),
        F.expr(
            "avg(duration_ms) FILTER (WHERE NOT did_fail AND end_time >= start_time) AS avg_duration_ms"
        ),
        F.expr("max(start_time) FILTER (WHERE NOT did_fail) AS last_success"),
    )
    failures = join_lookup(
        runs.where("did_fail"), item_stats.select("item_id", "last_success"), "item_id"
    )
    streaks = (
        failures.where("last_success IS NULL OR start_time > last_success")
        .groupBy("item_id")
        .count()
    )
    items = store.current(SCHEDULED_ITEMS.table).select(
        "item_id", "item_type", "item_name"
    )
    report = items.join(item_stats, "item_id").join(
        streaks.toDF("item_id", "failure_streak"), "item_id", "left"
    )
    return report.fillna({"failure_streak": 0})
