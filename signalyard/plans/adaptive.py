"""Adaptive collection cycle that selects the sources to load for each workspace based on a strategy."""

from dataclasses import replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.loads import STATED_WORKSPACE, USER_ACTIVITY
from signalyard.plans import cycles
from signalyard.plans.cycling import CycleReport, Source, open_cycle, run_cycle
from signalyard.plans.loading import Job, Loader
from signalyard.plans.strategy import (
    MONITORING_STATES,
    decide_collection,
    normalize_strategy,
    detect_monitoring_states,
    with_decisions,
)
from signalyard.runs.loads import DATA_FLOW_RUNS, ORCHESTRATION_RUNS
from signalyard.session import as_work_table
from signalyard.settings import Settings
from signalyard.sources.schemas import RAW_SCHEMAS
from signalyard.storage.tables import Table

WITHOUT_CAPACITY = Settings(capacity_ids=())

WORKSPACE_SOURCES = (
    replace(cycles.ACTIVITY, loaders=[replace(USER_ACTIVITY, scope=STATED_WORKSPACE)]),
    Source("pipeline_execution", [ORCHESTRATION_RUNS]),
    Source("dataflow_execution", [DATA_FLOW_RUNS]),
    replace(cycles.DATASETS, name="dataset_refresh"),
    *cycles.OPERATIONAL,
)
# Raw table and workspace ID column for each source that does not get its workspace from the inventory.
WORKSPACE_COLUMNS = {
    "user_activity": ("audit_events", "workspace_id"),
    "git_integration": ("detail_responses", "object_id"),
}

SKIPPED_SOURCES = Table(
    "skipped_sources",
    """time_generated timestamp, workspace_id string, strategy string, source_name string, monitoring_state string,
    skip_reason string""",
)


def _restrict_to_workspaces(source: Source, workspaces_df: DataFrame) -> Source:
    """Return a copy of the source filtered to the given workspaces, which must be distinct."""
    table, column = WORKSPACE_COLUMNS.get(
        source.name, ("workspace_items", "workspace_id")
    )
    workspace_ids_df = workspaces_df.select("workspace_id")
    return replace(
        source,
        loaders=[
            loader.only_for(table, column, workspace_ids_df)
            for loader in source.loaders
        ],
    )


def _detect_monitoring(job: Job, report: CycleReport) -> DataFrame:
    """Detect monitoring states. If the responses are unreadable, use only the inventory and mark the cycle partial."""
    items_df = job.raw["workspace_items"]
    try:
        return as_work_table(
            detect_monitoring_states(items_df, job.raw["detail_responses"])
        )
    except (PySparkException, Py4JJavaError) as error:
        report.add_error("monitoring_detection", error)
        empty_responses_df = job.store.spark.read.schema(
            RAW_SCHEMAS["detail_responses"]
        ).parquet()
        return as_work_table(detect_monitoring_states(items_df, empty_responses_df))


def _choose_sources(
    strategy: str, states_df: DataFrame
) -> tuple[list[Source], dict[str, str]]:
    """Return the sources filtered to the workspaces that collect them, and reasons for those skipped everywhere."""
    selected_sources, skip_reasons = [], {}
    for source in WORKSPACE_SOURCES:
        eligible_states = [
            state
            for state in MONITORING_STATES
            if decide_collection(strategy, source.name, state).should_collect
        ]
        if not eligible_states:
            skip_reasons[source.name] = decide_collection(
                strategy, source.name, "disabled"
            ).skip_reason
        elif (
            len(eligible_states) == len(MONITORING_STATES)
            and source.name not in WORKSPACE_COLUMNS
        ):
            selected_sources.append(source)
        else:
            selected_sources.append(
                _restrict_to_workspaces(
                    source,
                    states_df.where(F.col("monitoring_state").isin(eligible_states)),
                )
            )
    return selected_sources, skip_reasons


def cycle_by_strategy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = WITHOUT_CAPACITY,
    strategy: str | None = "auto",
) -> DataFrame:
    """Detect built-in monitoring in each listed workspace, then load only the sources selected by the strategy.

    "full" collects everything, "minimal" only the core sources, "complement" only sources known not to overlap with
    built-in monitoring, and "auto" all sources unlikely to overlap. Each skip is stored with its reason.
    """
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_by_strategy")
    strategy = normalize_strategy(strategy)
    report = CycleReport(skipped=cycles.find_unconfigured_sources(settings))
    states_df = _detect_monitoring(job, report)
    decisions_df = with_decisions(states_df, strategy).where(
        ~F.col("source_name").isin(list(report.skipped))
    )
    skipped_df = decisions_df.where("NOT should_collect").withColumn(
        "time_generated", F.lit(job.settings.as_of)
    )
    job.run(Loader(SKIPPED_SOURCES, lambda raw, settings: skipped_df))

    selected_sources, skip_reasons = _choose_sources(strategy, states_df)
    report.skipped |= skip_reasons
    run_cycle(
        job,
        "cycle_by_strategy",
        [*selected_sources, cycles.CAPACITY],
        report=report,
        with_counts=False,
    )

    # Other jobs may have loaded a source for a workspace that skips it here, so filter the counts by the decisions.
    stored_dfs = (
        job.stored(loader).select(*source.account_keys(loader))
        for source in report.succeeded(selected_sources)
        for loader in source.loaders
    )
    join_keys = ["source_name", "workspace_id"]
    counts_df = (
        reduce(DataFrame.union, stored_dfs, decisions_df.select(*join_keys).limit(0))
        .groupBy(*join_keys)
        .count()
    )
    return (
        decisions_df.join(counts_df, join_keys, "left")
        .groupBy("workspace_id")
        .agg(
            F.bool_or(F.col("monitoring_state") == "enabled").alias(
                "monitoring_enabled"
            ),
            F.count_if("should_collect").cast("int").alias("collected_sources"),
            F.count("skip_reason").cast("int").alias("skipped_sources"),
            F.zeroifnull(F.sum(F.when(F.col("should_collect"), F.col("count")))).alias(
                "total_records"
            ),
        )
    )
