"""Detect gateway machines that have stopped reporting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.times import HOUR, interval
from signalyard.gateways.records import EXECUTION_REPORT, filter_report_lines
from signalyard.gateways.sources import read_records
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import read_raw

INACTIVITY_THRESHOLD = HOUR


def extract_execution_times(lines: DataFrame) -> DataFrame:
    """Select ``computer`` and ``time_generated`` for each execution without parsing the report lines."""
    return filter_report_lines(lines, EXECUTION_REPORT).selectExpr(
        "computer", "fetched_at AS time_generated"
    )


def aggregate_heartbeats(executions: DataFrame) -> DataFrame:
    """Aggregate executions into ``first_seen`` and ``last_seen`` per ``computer`` and tumbling window.

    The window length equals the inactivity threshold, so no gap within a window can trigger an alert. These two
    timestamps are therefore sufficient, regardless of how many lines a machine sends.
    """
    time_window = F.window(
        "time_generated", f"{INACTIVITY_THRESHOLD.total_seconds():.0f} seconds"
    )
    bounds = F.min("time_generated").alias("first_seen"), F.max("time_generated").alias(
        "last_seen"
    )
    return executions.groupBy("computer", time_window).agg(*bounds).drop("window")


def merge_active_intervals(heartbeats: DataFrame) -> DataFrame:
    """Merge each machine's heartbeat intervals that overlap or are at most the inactivity threshold apart."""
    window_spec = Window.partitionBy("computer").orderBy("first_seen", "last_seen")
    prev_last_seen = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        heartbeats.withColumn(
            "ends_silence",
            F.col("first_seen") > prev_last_seen + interval(INACTIVITY_THRESHOLD),
        )
        .withColumn("stretch", F.count_if("ends_silence").over(window_spec))
        .groupBy("computer", "stretch")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("stretch")
    )


def evaluate_inactivity_gaps(active_intervals: DataFrame, as_of: Column) -> DataFrame:
    """Add ``alert_at``, ``resumed_at`` (null if still inactive) and ``is_alert`` for the gap after each interval."""
    gaps = active_intervals.withColumns(
        {
            "alert_at": F.col("last_seen") + interval(INACTIVITY_THRESHOLD),
            "resumed_at": F.lead("first_seen").over(
                Window.partitionBy("computer").orderBy("first_seen")
            ),
        }
    )
    return gaps.withColumn(
        "is_alert", F.coalesce("resumed_at", as_of) > F.col("alert_at")
    )


def select_inactivity_alerts(gaps: DataFrame) -> DataFrame:
    """Return the gaps that exceed the inactivity threshold."""
    return gaps.where("is_alert").select(
        "computer", "last_seen", "alert_at", "resumed_at"
    )


def alert_gateway_silence(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    stored: bool = False,
) -> DataFrame:
    """Alert whenever a gateway machine reports no queries for more than an hour."""
    if stored:
        executions = read_records(spark, data_dir, stored, "executions")
    else:
        executions = extract_execution_times(read_raw(spark, data_dir, "gateway_lines"))
    return select_inactivity_alerts(
        evaluate_inactivity_gaps(aggregate_heartbeats(executions), F.lit(as_of))
    )
