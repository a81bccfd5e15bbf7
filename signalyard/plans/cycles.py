"""Predefined collection cycles, each loading a fixed set of sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.loads import USER_ACTIVITY
from signalyard.capacities.loads import CAPACITY_WORKLOADS
from signalyard.functions.text import ascii_lower
from signalyard.inventory import loads as inventory
from signalyard.lineage.links import ITEM_LINEAGE
from signalyard.plans.cycling import (
    CycleReport,
    Source,
    aggregate_source_counts,
    open_cycle,
    run_cycle,
    get_source_counts,
)
from signalyard.runs import loads as runs
from signalyard.settings import DEFAULTS, Settings
from signalyard.workspaces.loads import GIT_STATES, PERMISSIONS

ACTIVITY = Source("user_activity", [USER_ACTIVITY])
FLOW_RUNS = Source("flow_runs", [runs.ORCHESTRATION_RUNS, runs.DATA_FLOW_RUNS])
DATASETS = Source("dataset_refreshes", [runs.DATASET_REFRESHES, runs.DATASET_METADATA])
CAPACITY = Source("capacity_utilization", [CAPACITY_WORKLOADS])

CORE = (ACTIVITY, FLOW_RUNS, DATASETS, CAPACITY)
OPERATIONAL = (
    Source("spark_jobs", [runs.SPARK_JOB_RUNS, inventory.SPARK_JOBS]),
    Source("notebooks", [runs.NOTEBOOK_RUNS, inventory.NOTEBOOKS]),
    Source("lake_storage", [inventory.LAKEHOUSES]),
    Source("git_integration", [GIT_STATES]),
)
COMPLIANCE = (
    Source(
        "permissions",
        [PERMISSIONS],
        lambda: F.concat(ascii_lower("assignment_type"), F.lit("_permissions")),
    ),
    Source("data_lineage", [ITEM_LINEAGE]),
    Source("semantic_models", [inventory.SEMANTIC_MODELS]),
)
ADVANCED = (
    Source("real_time_intelligence", [inventory.REAL_TIME_ITEMS]),
    Source("mirroring", [inventory.MIRRORED_DATABASES]),
    Source("ml_ai", [inventory.MACHINE_LEARNING_ITEMS]),
)
PHASES = {"operational": OPERATIONAL, "compliance": COMPLIANCE, "advanced": ADVANCED}


def find_unconfigured_sources(settings: Settings) -> dict[str, str]:
    """Return the skip reason for each unconfigured source, keyed by source name."""
    return {} if settings.has_capacity else {CAPACITY.name: "no capacity is configured"}


def cycle_full(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load runs, refreshes, user activity and capacities in one cycle, and return reconciliation counts."""
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_full")
    report = run_cycle(
        job,
        "cycle_full",
        CORE,
        report=CycleReport(skipped=find_unconfigured_sources(settings)),
    )
    return aggregate_source_counts(get_source_counts(job, report.succeeded(CORE)))


def cycle_operational(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load lakehouses, Spark jobs, notebooks and Git state in one cycle, and return reconciliation counts."""
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_operational")
    report = run_cycle(job, "cycle_operational", OPERATIONAL)
    return aggregate_source_counts(
        get_source_counts(job, report.succeeded(OPERATIONAL))
    ).withColumnRenamed("scope_id", "workspace_id")


def cycle_compliance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load permissions, lineage and semantic models in one governance cycle, and return reconciliation counts."""
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_compliance")
    report = run_cycle(job, "cycle_compliance", COMPLIANCE)
    return aggregate_source_counts(get_source_counts(job, report.succeeded(COMPLIANCE)))


def cycle_advanced_workloads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load real-time, mirrored and machine learning items in one cycle, and return counts for every workspace."""
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_advanced_workloads")
    loaded_sources = run_cycle(job, "cycle_advanced_workloads", ADVANCED).succeeded(
        ADVANCED
    )
    zero_counts_df = job.raw["workspace_items"].select(
        F.explode(F.lit([source.name for source in loaded_sources])).alias(
            "source_name"
        ),
        F.col("workspace_id").alias("scope_id"),
        F.lit(0).alias("collected"),
        F.lit(0).alias("ingested"),
    )
    return aggregate_source_counts(
        get_source_counts(job, loaded_sources).unionByName(zero_counts_df)
    ).withColumnRenamed("scope_id", "workspace_id")


def cycle_comprehensive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the operational, compliance and advanced cycles sequentially as one job, with totals per listed workspace."""
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_comprehensive")
    report = run_cycle(job, "cycle_comprehensive", *PHASES.values())
    phase_count_dfs = (
        get_source_counts(job, report.succeeded(phase)).withColumn("phase", F.lit(name))
        for name, phase in PHASES.items()
    )
    workspace_counts_df = reduce(DataFrame.union, phase_count_dfs).where(
        "source_name != 'capacity_permissions'"
    )
    totals_df = workspace_counts_df.groupBy(
        F.col("scope_id").alias("workspace_id")
    ).agg(
        *(
            F.sum(F.when(F.col("phase") == name, F.col("collected"))).alias(
                f"{name}_records"
            )
            for name in PHASES
        ),
        F.sum("collected").alias("total_collected"),
        F.sum("ingested").alias("total_ingested"),
    )
    return (
        job.raw["workspace_items"]
        .select("workspace_id")
        .distinct()
        .join(totals_df, "workspace_id", "left")
        .fillna(0)
    )
