"""CPU, memory and disk usage of Spark applications: ingestion, summaries and unused capacity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import is_non_empty
from signalyard.functions.times import DAY, HOUR, read_time
from signalyard.inventory.records import select_item_labels, with_item_labels
from signalyard.plans.loading import Job, Loader
from signalyard.sessions.records import (
    ACTIVE_STATES,
    application_id,
    get_current_sessions,
    filter_submitted_since,
)
from signalyard.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from signalyard.sources.raw import RawTables, read_samples
from signalyard.sources.schemas import build_measures_ddl
from signalyard.storage.tables import Table
from signalyard.storage.writing import repartition_by_day

# Measures needed to compute CPU, memory and disk utilization.
UTILIZATION_MEASURES = (
    "cpu_usage_percent",
    "memory_usage_percent",
    "disk_used_mb",
    "disk_total_mb",
)


def with_sample_time(samples: DataFrame) -> DataFrame:
    """Add ``time_generated`` from ``sample_time``, falling back to ``fetched_at`` if it cannot be parsed."""
    return samples.withColumn(
        "time_generated", F.coalesce(read_time("sample_time"), "fetched_at")
    )


def readings(samples: DataFrame) -> DataFrame:
    """Explode each sample into one row per driver, executor and aggregate, with ``resource_type`` and the measures.

    Apply joins, filters and shuffles before this step, while there is still one row per sample.
    """

    def build_reading_sql(
        source: str, resource_type: str, executor_id: str = "string(NULL)"
    ) -> str:
        fields = {"resource_type": f"'{resource_type}'", "executor_id": executor_id}
        fields.update(
            (name, f"{source}.{name}")
            for name in samples.schema["aggregates"].dataType.names
        )
        fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
        return f"IF({source} IS NULL, NULL, struct({fields_sql}))"

    driver_and_aggregate_sql = f"array({build_reading_sql('driver', 'driver')}, {build_reading_sql('aggregates', 'aggregate')})"
    executors_sql = f"transform(coalesce(executors, array()), each -> {build_reading_sql('each', 'executor', 'each.executor_id')})"
    other_columns = samples.drop("driver", "executors", "aggregates").columns
    return samples.selectExpr(
        *other_columns, f"inline(concat({driver_and_aggregate_sql}, {executors_sql}))"
    ).where(F.isnotnull("resource_type"))


def explode_executor_readings(samples: DataFrame) -> DataFrame:
    """Explode each sample into one row per executor, with the reading in the ``executor`` struct."""
    return samples.withColumn("executor", F.explode("executors")).where(
        F.isnotnull("executor")
    )


def _build_usage_in_range(raw: RawTables, settings: Settings) -> DataFrame:
    samples = with_sample_time(raw["resource_samples"])
    if settings.samples_from:
        samples = samples.where(F.col("time_generated") >= settings.samples_from)
    if settings.samples_until:
        samples = samples.where(F.col("time_generated") < settings.samples_until)
    labelled = samples.join(
        select_item_labels(raw["workspace_items"]), "item_id", "left"
    )
    return readings(repartition_by_day(labelled, "time_generated"))


def _get_active_sessions(raw: RawTables, settings: Settings) -> DataFrame:
    sessions = get_current_sessions(
        raw["livy_sessions"].withColumn("application_id", application_id())
    )
    recent = filter_submitted_since(
        sessions, settings.as_of - settings.lookback_hours * HOUR
    )
    active = recent.where(
        is_non_empty("application_id") & F.col("session_state").isin(*ACTIVE_STATES)
    )
    return active.select(
        "application_id", "session_id", "workspace_id", "session_state"
    )


def _build_active_session_usage(raw: RawTables, settings: Settings) -> DataFrame:
    """Build active session usage with a full scan, since a session may become active after its samples have landed."""
    samples = raw["resource_samples"].withColumn(
        "file_hash", F.xxhash64("_metadata.file_path")
    )
    app_samples = with_sample_time(samples).drop("workspace_id", "session_id")
    return readings(
        repartition_by_day(
            app_samples.join(_get_active_sessions(raw, settings), "application_id"),
            "time_generated",
        )
    )


# Both loaders append to this table; only the active session loader populates ``session_state`` and ``file_hash``.
RESOURCE_USAGE_TABLE = Table(
    "resource_usage",
    f"""time_generated timestamp, workspace_id string, session_id string, application_id string, item_id string,
    item_type string, item_name string, session_state string, resource_type string, executor_id string,
    {build_measures_ddl()}, file_hash bigint""",
)
RESOURCE_USAGE = Loader(
    RESOURCE_USAGE_TABLE,
    _build_usage_in_range,
    follows="resource_samples",
    relabel=lambda usage, raw: with_item_labels(usage, raw["workspace_items"]),
    in_time_order=True,
)
ACTIVE_USAGE = Loader(
    RESOURCE_USAGE_TABLE,
    _build_active_session_usage,
    identity=("application_id", "session_id", "file_hash"),
    in_time_order=True,
    name="active",
)


def ingest_resource_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the resource samples as one row per Spark driver, executor and application total."""
    usage = Job.open(spark, data_dir, store_dir, settings).load(RESOURCE_USAGE)
    return usage.where(F.isnull("session_state")).drop("session_state", "file_hash")


def ingest_active_session_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load resource usage for active sessions only, with their current state."""
    job = Job.open(spark, data_dir, store_dir, settings)
    usage = job.load(ACTIVE_USAGE).drop(
        "item_id", "item_type", "item_name", "file_hash"
    )
    # Readings are written only once, so the stored session state may be stale.
    usage_without_state = usage.drop("workspace_id", "session_state")
    return usage_without_state.join(
        _get_active_sessions(job.raw, settings), ["application_id", "session_id"]
    ).select(*usage.columns)


def _get_last_day_readings(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    samples = with_sample_time(
        read_samples(spark, data_dir, *UTILIZATION_MEASURES, "memory_used_mb")
    )
    recent = readings(samples.where(F.col("time_generated") > as_of - DAY))
    return recent.selectExpr(
        "*",
        "nanvl(cpu_usage_percent, NULL) AS cpu",
        "nanvl(memory_usage_percent, NULL) AS memory",
    ).withColumn("disk", disk_percent())


def disk_percent() -> Column:
    """Return disk utilization as a percentage, or null if the total size is missing or not positive."""
    return F.expr("IF(disk_total_mb > 0, 100D * disk_used_mb / disk_total_mb, NULL)")


def session_resource_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the last day's CPU, memory and disk usage per session and resource type."""
    recent = _get_last_day_readings(spark, data_dir, as_of)
    return recent.groupBy("session_id", "resource_type").agg(
        F.count("*").alias("readings"),
        *(
            F.expr(f"{agg}({measure}) AS {agg}_{measure}")
            for measure in ("cpu", "memory")
            for agg in ("min", "max", "avg")
        ),
        *(
            F.sum(F.zeroifnull(measure)).alias(f"total_{measure}")
            for measure in ("memory_used_mb", "disk_used_mb")
        ),
    )


def resource_bottlenecks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    above_percent: float = 80,
) -> DataFrame:
    """Count, per workspace, the last day's readings with CPU, memory or disk utilization over ``above_percent``.

    The most utilized resource is the bottleneck type, and its utilization ratio is the severity.
    """
    recent = _get_last_day_readings(spark, data_dir, as_of).withColumn(
        "peak", F.greatest("cpu", "memory", "disk")
    )
    bottleneck_type = F.expr(
        "CASE peak WHEN cpu THEN 'cpu' WHEN memory THEN 'memory' ELSE 'disk' END AS bottleneck_type"
    )
    return (
        recent.where(F.col("peak") > above_percent)
        .groupBy("workspace_id", bottleneck_type)
        .agg(
            F.count("*").alias("readings"),
            F.avg(F.col("peak") / 100).alias("avg_severity"),
        )
    )


def executor_capacity_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track idle executors and unused executor memory per workspace and day to identify overprovisioned pools."""
    samples = read_samples(
        spark, data_dir, "memory_used_mb", "memory_total_mb", "tasks_active"
    )
    executors = explode_executor_readings(with_sample_time(samples))
    used_mb = F.col("executor.memory_used_mb")
    total_mb = F.col("executor.memory_total_mb")
    is_measured = used_mb.isNotNull() & (total_mb > 0)
    return executors.groupBy(
        "workspace_id", F.to_date("time_generated").alias("usage_date")
    ).agg(
        F.count_distinct("application_id").alias("applications"),
        F.count("*").alias("readings"),
        F.count_if(F.col("executor.tasks_active") == 0).alias("idle_readings"),
        (
            1
            - F.sum(F.when(is_measured, used_mb)) / F.sum(F.when(is_measured, total_mb))
        ).alias("unused_memory_share"),
    )
