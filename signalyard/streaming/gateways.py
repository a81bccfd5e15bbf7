"""Streaming gateway alerts.

A late-arriving log line can trigger, update or retract an alert, so stored alerts are never final.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.gateways import alerts
from signalyard.gateways.silence import (
    merge_active_intervals,
    evaluate_inactivity_gaps,
    extract_execution_times,
    aggregate_heartbeats,
    select_inactivity_alerts,
)
from signalyard.gateways.sources import RECORD_SOURCES
from signalyard.settings import DEFAULT_AS_OF
from signalyard.storage.store import Store
from signalyard.storage.tables import Table
from signalyard.streaming.runner import CATCH_UP, Stream, StreamOptions

# One row per interval of continuous activity on a machine, with the inactivity gap that follows it.
ACTIVE_INTERVALS = Table(
    "gateway_active_stretches",
    """computer string, first_seen timestamp, last_seen timestamp, alert_at timestamp, resumed_at timestamp,
    is_alert boolean""",
    time_column=None,
)


def stream_alerts(
    rule: alerts.AlertRule,
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    options: StreamOptions,
) -> DataFrame:
    """Evaluate an alert rule on incoming gateway log lines and return the alerts still valid when the stream ends.

    Each micro-batch appends its partial aggregates (counts, sums and minima) to ``<rule name>_parts``. Affected groups
    that meet the alert condition at that point are appended to ``<rule name>_alerts`` with the batch ID.
    """
    stream, (_, parse) = (
        Stream(spark, data_dir, store_dir, rule.name, options),
        RECORD_SOURCES[rule.kind],
    )
    readings = rule.readings(parse(stream.read("gateway_lines")))
    partial_aggs = rule.parts_of(readings)
    partial_agg_table = Table(
        f"{rule.name}_parts", partial_aggs.schema.toNullable().toDDL(), rule.time_key
    )
    alert_schema = (
        f"{rule.raised(partial_aggs).schema.toNullable().toDDL()}, batch_id bigint"
    )
    alert_table = Table(f"{rule.name}_alerts", alert_schema, rule.time_key)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = stream.append(partial_agg_table, rule.parts_of(batch), batch_id)
        affected = snapshot.on(snapshot.new_days).join(
            snapshot.new, list(rule.keys), "left_semi"
        )
        stream.append(
            alert_table,
            rule.raised(rule.merged(affected)).withColumn("batch_id", F.lit(batch_id)),
            batch_id,
        )

    stream.run(readings, process_batch)
    return rule.raised(rule.merged(stream.store.read(partial_agg_table)))


def stream_gateway_failure_rate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert when over 10% of gateway queries fail in a 15-minute window that slides every 5 minutes."""
    return stream_alerts(alerts.FAILURE_RATE, spark, data_dir, store_dir, options)


def stream_gateway_slow_queries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert when a gateway's queries average over 30 seconds in a 15-minute window that slides every 5 minutes."""
    return stream_alerts(alerts.SLOW_QUERIES, spark, data_dir, store_dir, options)


def stream_gateway_resource_pressure(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert when incoming counter reports show high CPU or memory usage on a gateway for an entire window."""
    return stream_alerts(alerts.RESOURCE_PRESSURE, spark, data_dir, store_dir, options)


def stream_gateway_service_errors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert once on each distinct critical or error entry from the gateway service as it arrives."""
    return stream_alerts(alerts.SERVICE_ERRORS, spark, data_dir, store_dir, options)


def update_heartbeat_gaps(
    store: Store, now: Column | None, new_heartbeats: DataFrame | None = None
) -> None:
    """Merge any new heartbeats into the stored active intervals and re-evaluate the gaps between them.

    If ``now`` is ``None``, the latest heartbeat across all machines is used as the current time. The merge is
    idempotent.
    """
    intervals = store.read(ACTIVE_INTERVALS).select(
        "computer", "first_seen", "last_seen"
    )
    if new_heartbeats is not None:
        intervals = intervals.unionByName(new_heartbeats)
    if now is None:
        now = intervals.select(F.max("last_seen")).scalar()
    store.replace(
        ACTIVE_INTERVALS,
        evaluate_inactivity_gaps(merge_active_intervals(intervals), now),
    )


def stream_gateway_silence(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Alert when a gateway machine reports no queries for over an hour, without waiting for it to report again.

    Alerts are re-evaluated after every micro-batch. In catch-up mode, the current time is the latest event time across
    all machines, with a final evaluation at ``as_of``. A long-running stream uses wall-clock time, even while idle.
    State is limited to one row per machine and inactivity gap.
    """
    stream = Stream(spark, data_dir, store_dir, "gateway_silence", options)
    now = F.current_timestamp() if options.every else None
    stream.run(
        extract_execution_times(
            stream.read("gateway_lines", "computer", "file_name", "fetched_at")
        ),
        on_batch=lambda queries, batch_id: update_heartbeat_gaps(
            stream.store, now, aggregate_heartbeats(queries)
        ),
        on_idle=lambda: update_heartbeat_gaps(stream.store, now),
    )
    if options.every is None:
        update_heartbeat_gaps(stream.store, F.lit(as_of))
    return select_inactivity_alerts(stream.store.read(ACTIVE_INTERVALS))
