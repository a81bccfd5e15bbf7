"""Cycles that load tables and then build a report from the store. Each report can also be run on its own."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.gateways import loads as gateways
from signalyard.gateways.reports import gateway_health
from signalyard.plans import cycles
from signalyard.plans.cycling import Source, open_cycle, run_cycle
from signalyard.plans.loading import Job, Loader
from signalyard.runs.loads import DATA_FLOW_RUNS, DATASET_REFRESHES, ORCHESTRATION_RUNS
from signalyard.runs.reliability import SCHEDULED_ITEMS, run_reliability
from signalyard.session import WorkTableCache
from signalyard.settings import DEFAULTS, Settings
from signalyard.workspaces.loads import PERMISSIONS, WORKSPACE_CONFIGS
from signalyard.workspaces.review import (
    SECURITY_ALERTS,
    build_configuration_alerts,
    security_review,
)

SECURITY_SOURCES = (
    Source("workspace_config", [WORKSPACE_CONFIGS]),
    Source("permissions", [PERMISSIONS]),
    cycles.ACTIVITY,
)
GATEWAY_SOURCES = (
    Source("gateway_executions", [gateways.GATEWAY_EXECUTIONS]),
    Source("gateway_query_starts", [gateways.GATEWAY_QUERY_STARTS]),
    Source("gateway_counters", [gateways.GATEWAY_COUNTERS]),
    Source("gateway_events", [gateways.GATEWAY_EVENTS]),
)


def cycle_security(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load configuration, permissions and user activity, store the configuration alerts, and review every workspace."""
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_security")
    alerts_loader = Loader(
        SECURITY_ALERTS,
        lambda raw, settings: build_configuration_alerts(job.store, settings.as_of),
    )
    run_cycle(
        job,
        "cycle_security",
        SECURITY_SOURCES,
        [Source("alerts", [alerts_loader])],
        with_counts=False,
    )
    return security_review(spark, job.store.folder.root, job.settings.as_of)


def cycle_gateway_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all four gateway tables in one cycle and report daily health per machine."""
    job = Job.open(spark, data_dir, store_dir, settings)
    run_cycle(job, "cycle_gateway_health", GATEWAY_SOURCES, with_counts=False)
    return gateway_health(spark, job.store.folder.root)


def stored_run_reliability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load orchestration runs, data flow runs and model refreshes, and report reliability per item."""
    job = Job.open(spark, data_dir, store_dir, settings, WorkTableCache())
    job.run_all(
        [ORCHESTRATION_RUNS, DATA_FLOW_RUNS, DATASET_REFRESHES, SCHEDULED_ITEMS]
    )
    return run_reliability(spark, job.store.folder.root)
