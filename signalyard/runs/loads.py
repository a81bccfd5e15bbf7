"""Run history loaders for each item type. Polls overlap, so a run appears once per poll that returned it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.text import first_non_empty, is_non_empty
from signalyard.functions.times import in_lookback, read_time
from signalyard.inventory.loads import NOTEBOOKS, SPARK_JOBS
from signalyard.inventory.records import (
    DATA_FLOW,
    NOTEBOOK,
    ORCHESTRATION,
    SEMANTIC_MODEL,
    SPARK_JOB,
    select_item_labels,
    filter_by_type,
)
from signalyard.plans.loading import Job, Loader
from signalyard.plans.waiting import RowDependency
from signalyard.runs.records import (
    REFRESH_JOB_TYPE,
    is_refresh,
    paged_runs,
    filter_recently_started,
)
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.pages import filter_by_feed, extract_records_and_broken_pages
from signalyard.sources.raw import RawTables
from signalyard.storage.tables import Table

_OUTCOME_DDL = (
    "status string, start_time timestamp, end_time timestamp, duration_ms bigint"
)
_CAUSE_DDL = "invoke_type string, job_type string, root_activity_id string, failure_reason string"
# The item's workspace in the inventory. Cycles attribute rows to it, since a poll may report a different workspace.
_ITEM_WORKSPACE_COLUMN = "item_workspace_id"
_TYPES_WITH_RUNS = (ORCHESTRATION, DATA_FLOW, SEMANTIC_MODEL, NOTEBOOK, SPARK_JOB)


def get_selected_items(raw: RawTables, settings: Settings) -> DataFrame:
    """Return the inventory items, filtered to ``settings.item_ids`` if set."""
    items = raw["workspace_items"]
    return (
        items.where(F.col("item_id").isin(*settings.item_ids))
        if settings.item_ids
        else items
    )


ITEM_DEPENDENCY = RowDependency(
    "item_id", lambda raw, settings: get_selected_items(raw, settings).select("item_id")
)


def get_runs_by_item_type(
    raw: RawTables, settings: Settings, item_type: str
) -> DataFrame:
    """Return recently started runs of one item type, joined to item labels. Runs of unknown items are deferred."""
    runs = raw["job_runs"].join(
        select_item_labels(get_selected_items(raw, settings), *_TYPES_WITH_RUNS),
        "item_id",
    )
    return filter_by_type(
        raw.shared(filter_recently_started(runs, settings.lookback_hours), "item_type"),
        item_type,
    )


def _build_flow_run_loader(table_name: str, item_type: str) -> Loader:
    ddl = f"""time_generated timestamp, workspace_id string, item_type string, item_id string, item_name string,
        run_id string, {_OUTCOME_DDL}, {_CAUSE_DDL}, {_ITEM_WORKSPACE_COLUMN} string"""
    return Loader(
        Table(table_name, ddl, required=("workspace_id", "run_id", "status")),
        lambda raw, settings: get_runs_by_item_type(raw, settings, item_type),
        follows="job_runs",
        awaits=ITEM_DEPENDENCY,
        scope=_ITEM_WORKSPACE_COLUMN,
    )


def _build_poll_time_loader(table_name: str, item_type: str, prefix: str) -> Loader:
    def build_runs(raw: RawTables, settings: Settings) -> DataFrame:
        runs = get_runs_by_item_type(raw, settings, item_type).fillna(
            "", ["item_name", "status"]
        )
        renamed_runs = runs.withColumnsRenamed(
            {"item_id": f"{prefix}_id", "item_name": f"{prefix}_name"}
        )
        return renamed_runs.withColumn("time_generated", F.col("fetched_at"))

    ddl = f"""time_generated timestamp, workspace_id string, {prefix}_id string, {prefix}_name string,
        run_id string, {_OUTCOME_DDL}, {_ITEM_WORKSPACE_COLUMN} string"""
    table = Table(table_name, ddl, required=("workspace_id", "run_id"))
    return Loader(
        table,
        build_runs,
        follows="job_runs",
        awaits=ITEM_DEPENDENCY,
        scope=_ITEM_WORKSPACE_COLUMN,
    )


def _build_dataset_refreshes(raw: RawTables, settings: Settings) -> DataFrame:
    refreshes = (
        get_runs_by_item_type(raw, settings, SEMANTIC_MODEL)
        .where(is_refresh())
        .withColumn("workspace_id", F.col(_ITEM_WORKSPACE_COLUMN))
    )
    return refreshes.withColumnsRenamed(
        {"item_id": "dataset_id", "item_name": "dataset_name", "run_id": "refresh_id"}
    )


def _build_dataset_metadata(raw: RawTables, settings: Settings) -> DataFrame:
    datasets = filter_by_type(get_selected_items(raw, settings), SEMANTIC_MODEL)
    parsed_datasets = datasets.withColumns(
        {column: read_time(column) for column in ("created_date", "modified_date")}
    )
    return parsed_datasets.withColumnsRenamed(
        {
            "item_id": "dataset_id",
            "display_name": "dataset_name",
            "fetched_at": "time_generated",
        }
    )


def _build_report_datasets(raw: RawTables, settings: Settings) -> DataFrame:
    return filter_by_type(get_selected_items(raw, settings), SEMANTIC_MODEL).select(
        F.col("fetched_at").alias("time_generated"),
        "workspace_id",
        F.col("item_id").alias("dataset_id"),
        first_non_empty("display_name", "model_name").alias("dataset_name"),
        "description",
        "item_type",
    )


def _build_report_refreshes(raw: RawTables, settings: Settings) -> DataFrame:
    dataset_names = _build_report_datasets(raw, settings).select(
        "dataset_id", "dataset_name"
    )
    pages = raw["landed_pages"].withColumnRenamed("item_id", "dataset_id")
    runs = paged_runs(
        extract_records_and_broken_pages(pages.join(dataset_names, "dataset_id"))
    ).withColumn(
        "time_generated",
        F.when(is_non_empty("end_time_utc"), F.col("end_time")).otherwise(
            F.col("start_time")
        ),
    )
    # The page JSON distinguishes a missing job type, which counts as a refresh, from an explicit null, which does not.
    is_recent_refresh = (
        js.get_or_default("record", "jobType", REFRESH_JOB_TYPE) == REFRESH_JOB_TYPE
    ) & in_lookback("time_generated", settings.refresh_report_hours)
    return runs.where(is_recent_refresh | F.col("broken_page")).withColumnsRenamed(
        {"run_id": "refresh_id", "invoke_type": "refresh_type"}
    )


ORCHESTRATION_RUNS = _build_flow_run_loader("orchestration_runs", ORCHESTRATION)
DATA_FLOW_RUNS = _build_flow_run_loader("data_flow_runs", DATA_FLOW)
NOTEBOOK_RUNS = _build_poll_time_loader("notebook_runs", NOTEBOOK, "notebook")
SPARK_JOB_RUNS = _build_poll_time_loader("spark_job_runs", SPARK_JOB, "job_definition")

DATASET_REFRESHES = Loader(
    Table(
        "dataset_refreshes",
        f"""time_generated timestamp, workspace_id string, dataset_id string, dataset_name string,
        refresh_id string, {_OUTCOME_DDL}, {_CAUSE_DDL}""",
        required=("workspace_id", "refresh_id", "status"),
    ),
    _build_dataset_refreshes,
    follows="job_runs",
    awaits=ITEM_DEPENDENCY,
)

DATASET_METADATA = Loader(
    Table(
        "dataset_metadata",
        """time_generated timestamp, workspace_id string, dataset_id string, dataset_name string,
        description string, created_date timestamp, modified_date timestamp, created_by string, modified_by string""",
        required=("workspace_id", "dataset_name"),
    ),
    _build_dataset_metadata,
    in_time_order=True,
)

REFRESH_REPORT = Loader(
    Table(
        "refresh_report",
        f"""time_generated timestamp, workspace_id string, dataset_id string, dataset_name string,
        refresh_id string, refresh_type string, {_OUTCOME_DDL}, root_activity_id string, error_code string,
        error_message string""",
    ),
    _build_report_refreshes,
    follows="landed_pages",
    unpack=lambda pages: filter_by_feed(pages, "job_instances"),
    awaits=ITEM_DEPENDENCY,
    skip_flags=("broken_page",),
)

REFRESH_REPORT_DATASETS = Loader(
    Table(
        "refresh_report_datasets",
        """time_generated timestamp, workspace_id string, dataset_id string, dataset_name string,
        description string, item_type string""",
    ),
    _build_report_datasets,
    in_time_order=True,
)


def ingest_flow_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load polled orchestration and data flow runs, with item names and durations, into separate tables."""
    job = Job.open(spark, data_dir, store_dir, settings)
    job.run_all([ORCHESTRATION_RUNS, DATA_FLOW_RUNS])
    return (
        job.store.read(ORCHESTRATION_RUNS.table)
        .unionByName(job.store.read(DATA_FLOW_RUNS.table))
        .drop(_ITEM_WORKSPACE_COLUMN)
    )


def ingest_notebook_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load notebooks and their runs, using the poll time as each run's ``time_generated``."""
    return (
        Job.open(spark, data_dir, store_dir, settings)
        .load(NOTEBOOK_RUNS, NOTEBOOKS)
        .drop(_ITEM_WORKSPACE_COLUMN)
    )


def ingest_spark_job_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load Spark job definitions and their runs, using the poll time as each run's ``time_generated``."""
    return (
        Job.open(spark, data_dir, store_dir, settings)
        .load(SPARK_JOB_RUNS, SPARK_JOBS)
        .drop(_ITEM_WORKSPACE_COLUMN)
    )


def ingest_dataset_refreshes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load refresh history and metadata for all semantic models and return their union, tagged by ``record_kind``."""
    job = Job.open(spark, data_dir, store_dir, settings)
    job.run_all([DATASET_REFRESHES, DATASET_METADATA])
    refreshes = job.store.read(DATASET_REFRESHES.table).selectExpr(
        "'refresh' AS record_kind", "*"
    )
    metadata = job.store.read(DATASET_METADATA.table).selectExpr(
        "'metadata' AS record_kind", "*"
    )
    return refreshes.unionByName(metadata, allowMissingColumns=True)


def ingest_refresh_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load a week of refreshes from the landed run pages, parsing each failure into an error code and message."""
    return Job.open(spark, data_dir, store_dir, settings).load(
        REFRESH_REPORT, REFRESH_REPORT_DATASETS
    )
