"""Workspace security review and alerts, computed from stored tables only."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.loads import USER_ACTIVITY
from signalyard.functions.times import DAY, HOUR, WEEK
from signalyard.operators.joins import semi_join
from signalyard.operators.latest import latest_by
from signalyard.settings import DEFAULT_AS_OF
from signalyard.storage.store import Store
from signalyard.storage.tables import Table
from signalyard.workspaces import alerts
from signalyard.workspaces.loads import PERMISSIONS, WORKSPACE_CONFIGS
from signalyard.workspaces.records import with_public_access

SECURITY_ALERTS = Table("security_alerts", alerts.ALERT_COLUMNS)


def build_configuration_alerts(store: Store, as_of: datetime) -> DataFrame:
    """Apply the access point, public access and missing label alert rules to the stored configurations."""
    last_week_df, last_day_df, last_hour_df = (
        with_public_access(store.read_after(WORKSPACE_CONFIGS.table, as_of - lookback))
        for lookback in (WEEK, DAY, HOUR)
    )
    return (
        alerts.apply_poll_rules(
            alerts.filter_previously_closed_polls(last_week_df, as_of),
            alerts.ACCESS_POINT_ON,
        )
        .unionByName(alerts.apply_poll_rules(last_hour_df, alerts.PUBLIC_ACCESS))
        .unionByName(alerts.apply_poll_rules(last_day_df, alerts.MISSING_LABEL))
    )


def security_review(
    spark: SparkSession, store_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join each workspace's latest configuration with its admin count (last week) and event count (last day).

    ``admin_notebooks`` counts the notebooks created in the workspace by users with an Admin role on any resource.
    """
    store = Store(spark, store_dir)
    polls = latest_by(
        store.read(WORKSPACE_CONFIGS.table), ["workspace_id"], ["time_generated"]
    )
    grants = store.read_after(PERMISSIONS.table, as_of - WEEK).where(
        "role_name = 'Admin'"
    )
    admins = grants.selectExpr("workspace_id", "principal_id AS user_id")
    events = store.read_after(USER_ACTIVITY.table, as_of - DAY).where(
        "creation_time IS NOT NULL"
    )
    admin_notebooks = semi_join(
        events.where("activity = 'CreateNotebook'"), admins, "user_id"
    )

    review = polls.selectExpr(
        "workspace_id",
        "time_generated AS last_polled",
        "workspace_name",
        "access_point_enabled",
    )
    count_specs = {
        "admins": (admins, "user_id"),
        "event_count": (events, "activity_id"),
        "admin_notebooks": (admin_notebooks, "activity_id"),
    }
    for name, (df, id_column) in count_specs.items():
        workspace_counts = df.groupBy("workspace_id").agg(
            F.count_distinct(id_column).alias(name)
        )
        review = review.join(workspace_counts, "workspace_id", "left")
    return review.fillna(0, list(count_specs))
