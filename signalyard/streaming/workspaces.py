"""Streaming alerts and compliance counts for workspace configuration."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.times import DAY, WEEK, interval
from signalyard.operators.joins import join_observations_between
from signalyard.storage.tables import Table
from signalyard.storage.writing import TIME_ORDERED_INPUT
from signalyard.streaming.runner import (
    CATCH_UP,
    Stream,
    StreamOptions,
    expand_dates,
    union_streams,
)
from signalyard.workspaces.alerts import (
    ACCESS_POINT_ON,
    ALERT_COLUMNS,
    MISSING_LABEL,
    PUBLIC_ACCESS,
    apply_poll_rules,
)
from signalyard.workspaces.records import extract_configurations

EXPOSURE_ALERTS = Table("exposure_alerts", ALERT_COLUMNS)

_POLL_DDL = """workspace_id string, endpoint string, time_generated timestamp, workspace_name string,
    lake_access_enabled boolean, public_access boolean"""
OPEN_POLLS = Table("open_access_polls", _POLL_DDL)
CLOSED_ACCESS_OBSERVATIONS = Table(
    "closed_sightings", "workspace_id string, seen_at timestamp", "seen_at"
)
ACCESS_POINT_ALERTS = Table(
    "access_point_alerts",
    f"{_POLL_DDL}, alert_severity string, alert_description string",
)

# Partial counts from each micro-batch for each daily compliance check.
COMPLIANCE_INCREMENTS = Table(
    "compliance_counts",
    "check_time timestamp, workspace_name string, public_access boolean, count bigint",
    time_column="check_time",
)


def stream_workspace_exposure(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Check each incoming configuration poll for public lake access and a missing sensitivity label."""
    stream = Stream(spark, data_dir, store_dir, "workspace_exposure", options)
    alerts = apply_poll_rules(
        extract_configurations(stream.read("workspace_snapshots")),
        PUBLIC_ACCESS,
        MISSING_LABEL,
    )
    stream.run(
        EXPOSURE_ALERTS.conform(alerts),
        partial(stream.append, EXPOSURE_ALERTS, options=TIME_ORDERED_INPUT),
    )
    return stream.store.read(EXPOSURE_ALERTS).drop("alert_description")


def stream_access_point_enabled(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert on each poll showing an enabled lake access point that was disabled between a week and a day earlier.

    Polls can arrive out of order. If the poll showing it disabled arrives last, the alert is emitted at that point.
    """
    stream = Stream(spark, data_dir, store_dir, "access_point_enabled", options)
    polls = extract_configurations(stream.read("workspace_snapshots"))
    inputs = {
        OPEN_POLLS: polls.where("access_point_enabled"),
        CLOSED_ACCESS_OBSERVATIONS: polls.where(
            "NOT access_point_enabled"
        ).withColumnRenamed("time_generated", "seen_at"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        open_polls, closed_polls = stream.remember(inputs, batch, batch_id)
        days = open_polls.new_days | expand_dates(closed_polls.new_days, after=7)
        baselines = closed_polls.on(expand_dates(days, before=7)).drop("is_new")
        time_bounds = (F.col("time_generated") - interval(age) for age in (WEEK, DAY))
        newly_enabled = join_observations_between(
            open_polls.on(days),
            baselines,
            "workspace_id",
            *time_bounds,
            how="left_semi",
        )
        stream.raise_once(
            ACCESS_POINT_ALERTS,
            newly_enabled.withColumns(ACCESS_POINT_ON.labels()),
            batch_id,
        )

    stream.run(union_streams(inputs), process_batch)
    return stream.store.read(ACCESS_POINT_ALERTS)


def stream_compliance_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Incrementally maintain daily counts of polls with public or lake access enabled, by workspace name.

    Each check covers the 24 hours up to and including midnight UTC.
    """
    stream = Stream(spark, data_dir, store_dir, "compliance_counts", options)
    exposed = extract_configurations(stream.read("workspace_snapshots")).where(
        "public_access OR lake_access_enabled"
    )
    check_time = F.expr(
        "date_trunc('day', time_generated - INTERVAL 1 MICROSECOND) + INTERVAL 1 DAY"
    )
    group_keys = ["check_time", "workspace_name", "public_access"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream.append(
            COMPLIANCE_INCREMENTS, batch.groupBy(*group_keys).count(), batch_id
        )

    stream.run(
        exposed.withColumn("check_time", check_time).select(*group_keys), process_batch
    )
    return (
        stream.store.read(COMPLIANCE_INCREMENTS)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("snapshots"))
    )
