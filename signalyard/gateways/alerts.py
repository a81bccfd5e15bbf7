"""Threshold alerts on gateway health. Each rule supports both batch and streaming evaluation.

With ``stored``, a batch alert treats its directory as a store and reads the loaded tables instead of the raw lines.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.gateways.records import CPU_COUNTER, MEMORY_COUNTER
from signalyard.gateways.sources import read_records

WINDOW_COLUMNS = ("window_start", "window_end")


@dataclass(frozen=True)
class AlertRule:
    """A rule that aggregates readings by key and raises an alert for each group that meets a condition.

    Attributes:
        name: Name used for the rule's stream and tables.
        kind: Type of gateway record that the rule evaluates.
        readings: Transforms those records into rows with the ``keys`` and the input columns for ``parts``.
        keys: Grouping columns that identify an alert.
        parts: Maps each column name to a partial aggregate in SQL and the function that merges its results.
        measures: Maps each metric name to a SQL expression over the merged partial aggregates.
        condition: SQL predicate over the keys and measures. Use ``dataclasses.replace`` to change the threshold.
        time_key: Key column that holds the alert's event time.
    """

    name: str
    kind: str
    readings: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    parts: Mapping[str, tuple[str, str]]
    measures: Mapping[str, str]
    condition: str = "true"
    time_key: str = "window_end"

    def parts_of(self, readings: DataFrame) -> DataFrame:
        """Compute the partial aggregates for each group of readings."""
        return readings.groupBy(*self.keys).agg(
            *(F.expr(agg_sql).alias(name) for name, (agg_sql, _) in self.parts.items())
        )

    def merged(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates from any number of batches into one row per group."""
        merge_exprs = (
            F.expr(f"{merge_fn}({name}) AS {name}")
            for name, (_, merge_fn) in self.parts.items()
        )
        return partial_aggs.groupBy(*self.keys).agg(*merge_exprs)

    def raised(self, aggregates: DataFrame) -> DataFrame:
        """Compute the measures from final aggregates and return the groups that meet the alert condition."""
        measure_exprs = (
            F.expr(measure_sql).alias(name)
            for name, measure_sql in self.measures.items()
        )
        return aggregates.select(*self.keys, *measure_exprs).where(self.condition)

    def alerts(
        self, spark: SparkSession, source_dir: str, stored: bool = False
    ) -> DataFrame:
        """Evaluate the rule over all records in a data directory or store and return the alerts."""
        return self.raised(
            self.parts_of(
                self.readings(read_records(spark, source_dir, stored, self.kind))
            )
        )


def _executions_by_window(executions: DataFrame) -> DataFrame:
    """Assign executions to 15-minute windows sliding every 5 minutes, so each falls in three windows."""
    windowed = executions.withColumn(
        "window", F.window("time_generated", "15 minutes", "5 minutes")
    )
    return windowed.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )


def _counters_by_window(counters: DataFrame) -> DataFrame:
    """Assign counter readings to tumbling windows: 10 minutes for CPU and 5 minutes for memory."""
    readings = counters.where(F.col("counter_name").isin(CPU_COUNTER, MEMORY_COUNTER))
    is_cpu = F.col("counter_name") == CPU_COUNTER
    start_seconds = F.unix_seconds("start_time")
    window_seconds = F.when(is_cpu, 600).otherwise(300)
    window_start = start_seconds - F.pmod(start_seconds, window_seconds)
    return readings.where(F.isnotnull("start_time")).withColumns(
        {
            "alert_name": F.when(is_cpu, "cpu").otherwise("memory"),
            "window_start": F.timestamp_seconds(window_start),
            "window_end": F.timestamp_seconds(window_start + window_seconds),
        }
    )


def _filter_service_errors(events: DataFrame) -> DataFrame:
    return events.where("event_level IN (1, 2)").fillna({"event_message": ""})


FAILURE_RATE = AlertRule(
    name="gateway_failure_rate",
    kind="executions",
    readings=_executions_by_window,
    keys=WINDOW_COLUMNS,
    parts={
        "queries": ("count(*)", "sum"),
        "failures": ("count_if(NOT success)", "sum"),
    },
    measures={
        "total_queries": "queries",
        "failed_queries": "failures",
        "failure_rate": "100 * failures / queries",
    },
    condition="failure_rate > 10",
)
SLOW_QUERIES = AlertRule(
    name="gateway_slow_queries",
    kind="executions",
    readings=_executions_by_window,
    keys=("gateway_id", *WINDOW_COLUMNS),
    parts={
        "timed": ("count(execution_ms)", "sum"),
        "total_ms": ("sum(execution_ms)", "sum"),
    },
    measures={
        "timed_queries": "timed",
        "avg_duration_ms": "try_divide(total_ms, timed)",
    },
    condition="avg_duration_ms > 30000",
)
RESOURCE_PRESSURE = AlertRule(
    name="gateway_resource_pressure",
    kind="counters",
    readings=_counters_by_window,
    keys=("gateway_id", "alert_name", *WINDOW_COLUMNS),
    parts={"counted": ("count(avg_value)", "sum"), "lowest": ("min(avg_value)", "min")},
    measures={"readings": "counted", "lowest_value": "lowest"},
    condition="lowest_value > IF(alert_name = 'cpu', 80, 90)",
)
SERVICE_ERRORS = AlertRule(
    name="gateway_service_errors",
    kind="events",
    readings=_filter_service_errors,
    keys=("computer", "time_generated", "severity", "event_message"),
    parts={"entries": ("count(*)", "sum")},
    measures={"occurrences": "entries"},
    time_key="time_generated",
)


def alert_gateway_failure_rate(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Alert on 15-minute windows in which the query failure rate across all gateways exceeds 10 percent."""
    return FAILURE_RATE.alerts(spark, data_dir, stored)


def alert_gateway_slow_queries(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Alert on 15-minute windows in which a gateway's average query duration exceeds 30 seconds."""
    return SLOW_QUERIES.alerts(spark, data_dir, stored)


def alert_gateway_resource_pressure(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Alert when a gateway's CPU stays above 80 percent for 10 minutes, or its memory above 90 percent for 5."""
    return RESOURCE_PRESSURE.alerts(spark, data_dir, stored)


def alert_gateway_service_errors(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Alert once for each distinct critical or error event from the gateway service."""
    return SERVICE_ERRORS.alerts(spark, data_dir, stored)
