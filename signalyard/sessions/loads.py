"""Ingestion jobs for Spark sessions and their applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import first_non_empty, is_any_of
from signalyard.functions.times import in_lookback, read_time
from signalyard.inventory.records import (
    LAKEHOUSE,
    NOTEBOOK,
    SPARK_JOB,
    select_item_labels,
    with_item_labels,
)
from signalyard.operators.joins import semi_join
from signalyard.operators.latest import top_per_key
from signalyard.plans.loading import Job, Loader
from signalyard.plans.waiting import RowDependency
from signalyard.sessions.records import (
    SESSION_DETAILS,
    TIME_COLUMN_ALIASES,
    application_id,
    last_log_lines,
    with_sizing,
)
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.raw import RawTables
from signalyard.storage.tables import Table

_APPLICATION_DDL = """
    session_id string, application_id string, application_name string, session_state string,
    submission_time timestamp, kind string, spark_version string, driver_cores int, driver_memory string,
    executor_cores int, executor_memory string, executor_count int"""


def normalize_polled_sessions(
    polls: DataFrame, items: DataFrame, lookback_hours: int
) -> DataFrame:
    """Coalesce session field aliases into canonical columns. Sessions with no item are attributed to the workspace."""
    is_workspace_session = F.isnull("item_id")
    normalized = polls.withColumns(
        {
            "created_time": read_time(first_non_empty("created_at", "created_time")),
            "last_updated_time": read_time(first_non_empty(*TIME_COLUMN_ALIASES)),
            "application_id": application_id(),
            "spark_ui_url": first_non_empty("spark_ui_url", "app_info.spark_ui_url"),
            "log_lines": last_log_lines(),
        }
    )
    start_time = F.when(is_workspace_session, read_time("submission_time")).otherwise(
        F.col("created_time")
    )
    recent = normalized.where(
        in_lookback(start_time, lookback_hours, keep_missing=True)
    )
    return recent.join(select_item_labels(items), "item_id", "left").withColumns(
        {
            "time_generated": F.coalesce(
                "last_updated_time", "created_time", "fetched_at"
            ),
            "item_type": F.when(is_workspace_session, "Workspace").otherwise(
                F.col("item_type")
            ),
            "item_name": F.when(is_workspace_session, F.col("workspace_id")).otherwise(
                F.col("item_name")
            ),
            "item_id": F.coalesce("item_id", "workspace_id"),
            "unidentified": F.isnull("session_id") | F.isnull("workspace_id"),
        }
    )


def _relabel_sessions(sessions: DataFrame, raw: RawTables) -> DataFrame:
    is_workspace_session = F.equal_null("item_type", F.lit("Workspace"))
    item_sessions = with_item_labels(
        sessions.where(~is_workspace_session), raw["workspace_items"]
    )
    return item_sessions.unionByName(
        sessions.where(is_workspace_session), allowMissingColumns=True
    )


def _refresh_sizing(stored: DataFrame, raw: RawTables) -> DataFrame:
    return with_sizing(stored.drop(*SESSION_DETAILS), raw["detail_responses"])


def _filter_recently_submitted(polls: DataFrame, settings: Settings) -> DataFrame:
    parsed = polls.drop("application_id").withColumn(
        "submission_time", read_time("submission_time")
    )
    return parsed.where(
        in_lookback("submission_time", settings.lookback_hours, keep_missing=True)
    )


def _apply_application_limit(
    df: DataFrame, raw: RawTables, settings: Settings, group_key: str
) -> DataFrame:
    """Keep all rows of the latest ``max_applications`` sessions per key, if set. Ranking uses the full poll history."""
    if not settings.max_applications:
        return df
    polls = _filter_recently_submitted(raw.whole("livy_sessions"), settings)
    sessions = polls.groupBy(group_key, "session_id").agg(
        F.max("submission_time").alias("submitted")
    )
    latest = top_per_key(
        sessions,
        [group_key],
        [F.desc("submitted"), "session_id"],
        settings.max_applications,
        "rank",
    )
    return semi_join(df, latest, group_key, "session_id").select(*df.columns)


def applications(
    polls: DataFrame, raw: RawTables, settings: Settings, capped_per: str
) -> DataFrame:
    """Build application records from recently submitted sessions, enriched with sizing from the detail responses."""
    recent = _apply_application_limit(
        _filter_recently_submitted(polls, settings), raw, settings, capped_per
    )
    enriched = with_sizing(recent, raw["detail_responses"]).fillna({"tags": "{}"})
    return enriched.withColumnsRenamed(
        {
            "fetched_at": "collected_at",
            "app_id": "application_id",
            "session_name": "application_name",
        }
    )


def _build_item_applications(raw: RawTables, settings: Settings) -> DataFrame:
    spark_items = raw["workspace_items"].where(
        is_any_of("item_type", [NOTEBOOK, SPARK_JOB, LAKEHOUSE])
    )
    return applications(
        raw["livy_sessions"].join(select_item_labels(spark_items), "item_id"),
        raw,
        settings,
        capped_per="item_id",
    )


SESSIONS = Loader(
    Table(
        "spark_sessions",
        """time_generated timestamp, workspace_id string, session_id string, application_id string,
        item_type string, item_id string, item_name string, owner_id string, proxy_user string, kind string,
        session_state string, driver_log_url string, spark_ui_url string, log_lines array<string>,
        created_time timestamp, last_updated_time timestamp""",
    ),
    lambda raw, settings: normalize_polled_sessions(
        raw["livy_sessions"], raw["workspace_items"], settings.lookback_hours
    ),
    follows="livy_sessions",
    relabel=_relabel_sessions,
    skip_flags=("unidentified",),
)

APPLICATIONS = Loader(
    Table(
        "spark_applications",
        f"collected_at timestamp, workspace_id string, {_APPLICATION_DDL}, tags string",
        time_column="collected_at",
    ),
    lambda raw, settings: applications(
        raw["livy_sessions"], raw, settings, capped_per="workspace_id"
    ),
    follows="livy_sessions",
    relabel=_refresh_sizing,
    count_flags=("no_details",),
)

ITEM_APPLICATIONS = Loader(
    Table(
        "item_applications",
        f"""collected_at timestamp, workspace_id string, item_id string, item_type string, {_APPLICATION_DDL},
        duration_ms bigint, tags string""",
        time_column="collected_at",
    ),
    _build_item_applications,
    follows="livy_sessions",
    awaits=RowDependency(
        "item_id", lambda raw, settings: raw["workspace_items"].select("item_id")
    ),
    relabel=_refresh_sizing,
    count_flags=("no_details",),
)


def ingest_livy_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the polled Spark sessions of workspaces and items, with normalized field names."""
    return Job.open(spark, data_dir, store_dir, settings).load(SESSIONS)


def ingest_spark_applications(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the Spark applications of all workspaces with their allocated cores and memory."""
    job = Job.open(spark, data_dir, store_dir, settings)
    return _apply_application_limit(
        job.load(APPLICATIONS), job.raw, settings, "workspace_id"
    )


def ingest_item_applications(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the Spark applications of notebooks, job definitions and lakehouses, with sizing and duration."""
    job = Job.open(spark, data_dir, store_dir, settings)
    return _apply_application_limit(
        job.load(ITEM_APPLICATIONS), job.raw, settings, "item_id"
    )
