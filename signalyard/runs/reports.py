"""Reports on the current state of runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.times import DAY
from signalyard.inventory.records import DATA_FLOW, ORCHESTRATION, select_item_labels
from signalyard.operators.joins import join_lookup
from signalyard.operators.latest import top_per_key
from signalyard.operators.ordered import OrderedRows
from signalyard.runs.records import get_completed_runs, get_recent_current_runs
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import RawTables, read_raw

# The relative rank error of ``percentile_approx`` is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def get_last_day_runs(
    raw: RawTables, as_of: datetime, item_types: list[str]
) -> DataFrame:
    """Return current runs of ``item_types`` whose end time (start time if null) is after ``as_of`` minus one day."""
    runs = get_recent_current_runs(
        raw["job_runs"], F.col("time_generated") > as_of - DAY
    )
    return runs.join(select_item_labels(raw["workspace_items"], *item_types), "item_id")


def recent_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, limit: int = 20
) -> DataFrame:
    """Return the latest orchestration and data flow runs from the last day, up to ``limit`` per item type."""
    runs = get_last_day_runs(
        RawTables(spark, data_dir), as_of, [ORCHESTRATION, DATA_FLOW]
    )
    latest_runs = top_per_key(
        runs, ["item_type"], [F.desc("time_generated"), "run_id"], limit, "recency_rank"
    )
    return latest_runs.select(
        "item_type",
        "recency_rank",
        "time_generated",
        "run_id",
        "item_id",
        "status",
        "root_activity_id",
        "failure_reason",
    )


def slow_runs(
    spark: SparkSession, data_dir: str, factor: float = 3, min_runs: int = 5
) -> DataFrame:
    """Find the completed runs that took more than ``factor`` times the median duration of their item.

    The median is exact. It is computed from the middle rows of a distributed sort, because Spark's ``median`` buffers
    all of an item's durations in the memory of a single task.
    """
    runs = get_completed_runs(read_raw(spark, data_dir, "job_runs")).select(
        "run_id", "item_id", "duration_ms"
    )
    ordered_runs = OrderedRows.of(runs, ["item_id"], ["duration_ms"])
    ranked_runs = ordered_runs.with_position("position", group_size="item_runs").rows
    medians = (
        ranked_runs.where("position IN ((item_runs + 1) DIV 2, item_runs DIV 2 + 1)")
        .groupBy("item_id", "item_runs")
        .agg(F.avg("duration_ms").alias("median_ms"))
        .where((F.col("item_runs") >= min_runs) & (F.col("median_ms") > 0))
    )
    runs_with_median = join_lookup(ordered_runs.rows, medians, "item_id", how="inner")
    return runs_with_median.where(
        F.col("duration_ms") > factor * F.col("median_ms")
    ).selectExpr(
        "run_id",
        "item_id",
        "duration_ms",
        "item_runs",
        "median_ms",
        "duration_ms / median_ms AS slowdown",
    )


def approx_run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 durations of completed runs per item type and day, using mergeable sketches."""
    raw = RawTables(spark, data_dir)
    runs = get_completed_runs(raw["job_runs"]).join(
        select_item_labels(raw["workspace_items"]), "item_id"
    )
    daily_stats = runs.groupBy(
        "item_type", F.to_date("start_time").alias("run_date")
    ).agg(
        F.count("*").alias("run_count"),
        F.percentile_approx(
            "duration_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
        ).alias("cuts"),
        F.max("duration_ms").alias("max_ms"),
    )
    return daily_stats.selectExpr(
        "item_type",
        "run_date",
        "run_count",
        "cuts[0] AS p50_ms",
        "cuts[1] AS p95_ms",
        "cuts[2] AS p99_ms",
        "max_ms",
    )
