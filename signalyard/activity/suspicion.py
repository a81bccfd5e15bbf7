"""Anomaly scores for days on which a user's activity deviates from their own baseline.

Each user-day is described by a few signal counts. The baseline for each is the mean over that user's earlier active
days, shrunk toward the tenant mean while history is short. A count above its baseline adds its Poisson deviance to
the score; other counts add nothing. Scoring is point-in-time correct: it uses only what was known by the end of the
day, so later events and grants never change an earlier score.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.activity.records import deduplicate_events
from signalyard.functions.text import ascii_lower, is_any_of, is_non_empty
from signalyard.operators.joins import join_lookup
from signalyard.session import truncate_lineage
from signalyard.sources.raw import RawTables

# Activities that export data, delete it or change access to it.
SENSITIVE_ACTIVITIES = (
    "ExportReport",
    "ShareReport",
    "DeleteArtifact",
    "UpdateWorkspaceAccess",
)
WORKING_HOURS_UTC = (6, 21)
SIGNALS = (
    "events",
    "night_events",
    "failed_events",
    "sensitive_events",
    "client_addresses",
    "ungranted_workspaces",
)

# Weight of the tenant mean in the baseline, in equivalent days of the user's own history.
PRIOR_DAYS = 3
# Admin scores are weighted up because the same behaviour can do more harm.
ADMIN_WEIGHT = 1.5


def _flag_granted_as_of_date(
    df: DataFrame, grants: DataFrame, *join_keys: str, flag: str
) -> DataFrame:
    first_seen = grants.groupBy(*join_keys).agg(
        F.min(F.to_date("fetched_at")).alias(flag)
    )
    return join_lookup(df, first_seen, *join_keys).withColumn(
        flag, F.expr(f"({flag} <= activity_date) IS TRUE")
    )


def _compute_cumulative_tenant_means(user_days: DataFrame) -> DataFrame:
    """Compute each signal's cumulative mean over all user-days by date. The window input has one row per date."""
    totals = user_days.groupBy("activity_date").agg(
        F.count("*").alias("days"), *(F.sum(col).alias(col) for col in SIGNALS)
    )
    window = Window.orderBy("activity_date")
    means = (
        (F.sum(col).over(window) / F.sum("days").over(window)).alias(f"mean_{col}")
        for col in SIGNALS
    )
    return totals.select("activity_date", *means)


def aggregate_daily_user_signals(events: DataFrame, grants: DataFrame) -> DataFrame:
    """Count signals per user and day. A workspace is ungranted if no poll up to that day shows the user's role in it."""
    normalised = events.withColumns(
        {
            "user_id": ascii_lower("user_id"),
            "workspace_id": F.nullif(ascii_lower("workspace_id"), F.lit("")),
            "is_sensitive": is_any_of("activity", SENSITIVE_ACTIVITIES),
        }
    )
    valid_events = deduplicate_events(normalised).where(
        is_non_empty("user_id") & F.isnotnull("created")
    )
    dated_events = valid_events.withColumn("activity_date", F.to_date("created"))
    return (
        _flag_granted_as_of_date(
            dated_events, grants, "user_id", "workspace_id", flag="is_granted"
        )
        .groupBy("user_id", "activity_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~F.hour("created").between(*WORKING_HOURS_UTC)).alias(
                "night_events"
            ),
            F.count_if(~F.col("is_success")).alias("failed_events"),
            F.count_if("is_sensitive").alias("sensitive_events"),
            F.count_distinct("client_ip").alias("client_addresses"),
            F.count_distinct(F.when(~F.col("is_granted"), F.col("workspace_id"))).alias(
                "ungranted_workspaces"
            ),
        )
    )


def _excess_poisson_deviance(signal: str) -> Column:
    actual, expected = signal, f"usual_{signal}"
    return F.expr(
        f"IF({actual} > {expected}, 2 * ({actual} * ln({actual} / {expected}) - ({actual} - {expected})), 0)"
    )


def suspicious_user_scores(
    spark: SparkSession, data_dir: str, threshold: float = 60.0
) -> DataFrame:
    """Score each user's active days against their own baseline and identify the top contributing signal.

    Returns one row per lowercased ``user_id`` and ``activity_date``, with the signal counts, ``usual_events``,
    ``score``, ``main_signal`` (null when the score is 0) and ``is_suspicious`` (score above ``threshold``).
    """
    raw = RawTables(spark, data_dir)
    grants = raw["role_assignments"].withColumns(
        {
            "user_id": ascii_lower("principal_id"),
            "workspace_id": ascii_lower("workspace_id"),
        }
    )
    user_days = truncate_lineage(
        aggregate_daily_user_signals(raw["audit_events"], grants)
    )
    user_days = join_lookup(
        user_days, _compute_cumulative_tenant_means(user_days), "activity_date"
    )

    # There is only one row per user and day here, so high event volumes do not skew the window partitions.
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("activity_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_days = F.count("*").over(history_window) + PRIOR_DAYS
    baselines = {
        f"usual_{signal}": (
            F.zeroifnull(F.sum(signal).over(history_window))
            + PRIOR_DAYS * F.col(f"mean_{signal}")
        )
        / total_days
        for signal in SIGNALS
    }
    admins = grants.where(is_any_of("role_name", ["admin"]))
    features = _flag_granted_as_of_date(
        user_days.withColumns(baselines), admins, "user_id", flag="is_admin"
    )

    deviances = {signal: _excess_poisson_deviance(signal) for signal in SIGNALS}
    score = reduce(add, deviances.values()) * F.when(
        F.col("is_admin"), ADMIN_WEIGHT
    ).otherwise(1.0)
    contributions = (
        F.struct(value.alias("surprise"), F.lit(signal).alias("signal"))
        for signal, value in deviances.items()
    )
    return features.select(
        "user_id",
        "activity_date",
        "is_admin",
        *SIGNALS,
        "usual_events",
        score.alias("score"),
        F.when(score > 0, F.greatest(*contributions)["signal"]).alias("main_signal"),
        (score > threshold).alias("is_suspicious"),
    )
