"""Security alerts for workspaces at risk of data exfiltration."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import mentions, trim_white_space
from signalyard.functions.times import DAY, HOUR, WEEK, read_time
from signalyard.operators.joins import join_followed_by, join_lookup, semi_join
from signalyard.sessions.logs import split_lines
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import read_polled_after, read_raw
from signalyard.workspaces.records import read_configurations_since

# Log line keywords that indicate a session made an outbound network call.
OUTBOUND_MARKERS = ("outbound", "googleapis.com")
# Time window after a notebook's creation in which an outbound call is attributed to it.
OUTBOUND_WINDOW = 4 * HOUR
ADMIN_OUTBOUND_DESCRIPTION = "An admin created a notebook behind an open access point, and a call went out within four hours."

ALERT_COLUMNS = """time_generated timestamp, workspace_id string, workspace_name string, alert_name string,
    alert_severity string, alert_description string"""


@dataclass(frozen=True)
class PollRule:
    """An alert rule for configuration polls, with a SQL ``condition`` and extra output columns (``shown``)."""

    name: str
    severity: str
    description: str
    condition: str
    shown: tuple[str, ...] = ("lake_access_enabled", "public_access")

    def labels(self) -> dict[str, Column]:
        """Return the alert's name, severity and description as literal columns."""
        return {
            f"alert_{field}": F.lit(getattr(self, field))
            for field in ("name", "severity", "description")
        }

    def alerts(self, polls: DataFrame) -> DataFrame:
        """Return one alert for each poll that matches the condition."""
        matches = polls.where(self.condition).withColumns(self.labels())
        return matches.select(
            "time_generated",
            "workspace_id",
            "workspace_name",
            *self.shown,
            "alert_severity",
        )


ACCESS_POINT_ON = PollRule(
    name="access_point_enabled",
    severity="High",
    description="The lake access point is on, although it was off at some time in the week before.",
    condition="access_point_enabled",
)
PUBLIC_ACCESS = PollRule(
    name="public_access",
    severity="Medium",
    description="The workspace's lake can be reached from the public internet.",
    condition="public_access AND lake_access_enabled",
    shown=("access_point_enabled", "sensitivity_label"),
)
MISSING_LABEL = PollRule(
    name="missing_label",
    severity="Low",
    description="The workspace exposes data, but nobody has labelled how sensitive that is.",
    condition="(public_access OR lake_access_enabled) AND sensitivity_label IN ('', 'N/A')",
)


def apply_poll_rules(polls: DataFrame, *rules: PollRule) -> DataFrame:
    """Return one row per poll and matching rule, with that rule's ``labels``."""
    rule_results = (
        F.struct(
            *(label.alias(name) for name, label in rule.labels().items()),
            F.expr(rule.condition).alias("is_met"),
        )
        for rule in rules
    )
    return (
        polls.select("*", F.inline(F.array(*rule_results)))
        .where("is_met")
        .drop("is_met")
    )


def filter_previously_closed_polls(polls: DataFrame, as_of: datetime) -> DataFrame:
    """Filter a week of polls to the last hour, keeping workspaces whose access point was disabled over a day ago."""
    closed_polls = polls.where(
        ~F.col("access_point_enabled") & (F.col("time_generated") < as_of - DAY)
    )
    return semi_join(
        polls.where(F.col("time_generated") > as_of - HOUR),
        closed_polls,
        "workspace_id",
    )


def notebook_creations(events: DataFrame) -> DataFrame:
    """Filter audit events to notebook creations and add the event time as ``notebook_created``."""
    return events.where("activity = 'CreateNotebook'").withColumn(
        "notebook_created", read_time("creation_time")
    )


def filter_logs_with_calls(logs: DataFrame) -> DataFrame:
    """Return logs with outbound calls, with the matching lines as ``calls`` and the fetch time as ``network_call``."""

    def has_outbound_call(text: Column | str) -> Column:
        return mentions(text, OUTBOUND_MARKERS)

    outbound_logs = logs.where(has_outbound_call("log_text")).withColumnRenamed(
        "fetched_at", "network_call"
    )
    return outbound_logs.withColumn(
        "calls", F.filter(split_lines("log_text"), has_outbound_call)
    )


def extract_call_lines(logs: DataFrame) -> DataFrame:
    """Extract each outbound call line as a trimmed ``log_message``, with its workspace, session and timestamp."""
    lines = filter_logs_with_calls(logs).withColumn("line", F.explode("calls"))
    return lines.select(
        "workspace_id",
        "network_call",
        "session_id",
        trim_white_space("line").alias("log_message"),
    )


def join_calls_after_creations(creations: DataFrame, calls: DataFrame) -> DataFrame:
    """Join each notebook creation to subsequent calls from the same workspace within ``OUTBOUND_WINDOW``."""
    return join_followed_by(
        creations,
        calls,
        "workspace_id",
        "notebook_created",
        "network_call",
        OUTBOUND_WINDOW,
    )


def alert_access_point_enabled(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Alert when a lake access point is enabled but was observed as disabled between a week and a day ago."""
    return ACCESS_POINT_ON.alerts(
        filter_previously_closed_polls(
            read_configurations_since(spark, data_dir, as_of - WEEK), as_of
        )
    )


def alert_public_access(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Alert when polls from the last hour show both public internet access and lake access enabled."""
    return PUBLIC_ACCESS.alerts(
        read_configurations_since(spark, data_dir, as_of - HOUR)
    )


def alert_missing_label(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Alert when polls from the last day show a workspace that exposes data but has no sensitivity label."""
    return MISSING_LABEL.alerts(read_configurations_since(spark, data_dir, as_of - DAY))


def alert_admin_outbound(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = 24
) -> DataFrame:
    """Alert when an admin creates a notebook in a workspace with an open access point and an outbound call follows.

    This sequence indicates possible data exfiltration from the lake. The lookback window is ``hours`` for audit events
    and logs, and one week for configuration and role assignments.
    """
    since = as_of - hours * HOUR
    open_polls = read_configurations_since(spark, data_dir, as_of - WEEK).where(
        "access_point_enabled"
    )
    admins = read_polled_after(spark, data_dir, "role_assignments", as_of - WEEK).where(
        "role_name = 'Admin'"
    )

    recent = notebook_creations(read_raw(spark, data_dir, "audit_events")).where(
        F.col("notebook_created") > since
    )
    distinct_creations = recent.select(
        "user_id", "workspace_id", "notebook_created", "item_name"
    ).distinct()
    admin_creations = semi_join(
        distinct_creations,
        admins.withColumnRenamed("principal_id", "user_id"),
        "user_id",
    )
    open_workspaces = open_polls.select("workspace_id", "workspace_name").distinct()
    creations = join_lookup(
        admin_creations, open_workspaces, "workspace_id", how="inner"
    )

    calls = extract_call_lines(
        read_polled_after(spark, data_dir, "session_logs", since)
    ).distinct()
    return join_calls_after_creations(creations, calls).select(
        "user_id",
        "workspace_id",
        "workspace_name",
        "notebook_created",
        "item_name",
        "network_call",
        "session_id",
        "log_message",
        F.lit("High").alias("alert_severity"),
    )
