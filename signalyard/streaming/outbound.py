"""Streams that join notebook creation events to subsequent outbound calls, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.records import FEED_WINDOW_HOURS
from signalyard.functions.times import DAY, WEEK, in_lookback, interval
from signalyard.operators.joins import join_observations_between
from signalyard.storage.tables import Table
from signalyard.streaming.runner import (
    CATCH_UP,
    TableSnapshot,
    Stream,
    StreamOptions,
    expand_dates,
    union_streams,
)
from signalyard.workspaces import alerts
from signalyard.workspaces.records import extract_configurations

_CREATION_DDL = "workspace_id string, user_id string, notebook_created timestamp"
_CALL_DDL = "workspace_id string, session_id string, network_call timestamp"

CREATIONS = Table(
    "notebook_creations", f"event_id string, {_CREATION_DDL}", "notebook_created"
)
OUTBOUND_CALL_LOGS = Table(
    "logs_with_outbound_calls",
    f"log_id bigint, {_CALL_DDL}, outbound_lines int",
    "network_call",
)
NOTEBOOK_CALLS = Table(
    "notebook_outbound_calls",
    f"event_id string, log_id bigint, {_CREATION_DDL}, session_id string, network_call timestamp, outbound_lines int",
    "network_call",
)

NAMED_CREATIONS = Table(
    "named_notebook_creations", f"{_CREATION_DDL}, item_name string", "notebook_created"
)
CALL_LINES = Table(
    "outbound_call_lines", f"{_CALL_DDL}, log_message string", "network_call"
)
ADMIN_OBSERVATIONS = Table(
    "admin_sightings", "user_id string, seen_at timestamp", "seen_at"
)
OPEN_ACCESS_OBSERVATIONS = Table(
    "open_sightings",
    "workspace_id string, workspace_name string, seen_at timestamp",
    "seen_at",
)
ADMIN_OUTBOUND_ALERTS = Table(
    "admin_outbound_alerts",
    """user_id string, workspace_id string, workspace_name string, notebook_created timestamp, item_name string,
    network_call timestamp, session_id string, log_message string, alert_severity string, alert_description string""",
    "notebook_created",
)


def _join_creations_to_calls(creations: DataFrame, calls: DataFrame) -> DataFrame:
    return alerts.join_calls_after_creations(
        creations.drop("is_new"), calls.drop("is_new")
    )


def stream_notebook_outbound(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Join each notebook creation to logs from the same workspace with outbound calls in the next four hours.

    Each micro-batch joins new creations to stored calls from the same or next day, and new calls to previously stored
    creations from the same or previous day. A log's call count is stored instead of its text.
    """
    stream = Stream(spark, data_dir, store_dir, "notebook_outbound", options)
    id_columns = ["event_id", "workspace_id", "user_id"]
    events = stream.read(
        "audit_events", *id_columns, "activity", "creation_time", "fetched_at"
    )
    inputs = {
        CREATIONS: alerts.notebook_creations(events).where(
            in_lookback("notebook_created", FEED_WINDOW_HOURS)
        ),
        OUTBOUND_CALL_LOGS: alerts.filter_logs_with_calls(
            stream.read("session_logs")
        ).withColumn("outbound_lines", F.size("calls")),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        creations, calls = stream.remember(inputs, batch, batch_id)
        new_creation_matches = _join_creations_to_calls(
            creations.new, calls.on(expand_dates(creations.new_days, after=1))
        )
        new_call_matches = _join_creations_to_calls(
            creations.on(expand_dates(calls.new_days, before=1)).where("NOT is_new"),
            calls.new,
        )
        stream.append(
            NOTEBOOK_CALLS, new_creation_matches.unionByName(new_call_matches), batch_id
        )

    stream.run(union_streams(inputs), process_batch)
    return stream.store.read(NOTEBOOK_CALLS)


def _build_admin_alerts(
    creations: TableSnapshot,
    calls: TableSnapshot,
    admins: TableSnapshot,
    open_polls: TableSnapshot,
) -> DataFrame:
    """Build alerts for every notebook creation date that new rows in any of the four inputs could affect."""
    days = creations.new_days | expand_dates(calls.new_days, before=1)
    days |= expand_dates(admins.new_days | open_polls.new_days, before=1, after=7)
    pairs = _join_creations_to_calls(
        creations.on(days), calls.on(expand_dates(days, after=1))
    )
    observation_days = expand_dates(days, 7, 1)
    time_bounds = F.col("network_call") - interval(WEEK), F.col(
        "notebook_created"
    ) + interval(DAY)
    admin_pairs = join_observations_between(
        pairs,
        admins.on(observation_days).drop("is_new"),
        "user_id",
        *time_bounds,
        how="left_semi",
    )
    matches = join_observations_between(
        admin_pairs,
        open_polls.on(observation_days).drop("is_new"),
        "workspace_id",
        *time_bounds,
    )
    return matches.withColumns(
        {
            "alert_severity": F.lit("High"),
            "alert_description": F.lit(alerts.ADMIN_OUTBOUND_DESCRIPTION),
        }
    )


def stream_admin_outbound(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert when an admin creates a notebook in a workspace with an open access point and an outbound call follows.

    The admin role and the open access point must each have been observed between a week before the call and a day
    after the creation. The alert is emitted as soon as all four inputs have arrived, and is stored with a description.
    """
    stream = Stream(spark, data_dir, store_dir, "admin_outbound", options)
    events = stream.read(
        "audit_events",
        "workspace_id",
        "user_id",
        "item_name",
        "activity",
        "creation_time",
    )
    grants = stream.read(
        "role_assignments", "principal_id", "role_name", "fetched_at"
    ).where("role_name = 'Admin'")
    open_polls = extract_configurations(stream.read("workspace_snapshots")).where(
        "access_point_enabled"
    )
    inputs = {
        NAMED_CREATIONS: alerts.notebook_creations(events).where(
            "notebook_created IS NOT NULL"
        ),
        CALL_LINES: alerts.extract_call_lines(stream.read("session_logs")),
        ADMIN_OBSERVATIONS: grants.selectExpr(
            "principal_id AS user_id", "fetched_at AS seen_at"
        ),
        OPEN_ACCESS_OBSERVATIONS: open_polls.withColumnRenamed(
            "time_generated", "seen_at"
        ),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream.raise_once(
            ADMIN_OUTBOUND_ALERTS,
            _build_admin_alerts(*stream.remember(inputs, batch, batch_id)),
            batch_id,
        )

    stream.run(union_streams(inputs), process_batch)
    return stream.store.read(ADMIN_OUTBOUND_ALERTS).drop("alert_description")
