"""Loaders for gateway reports and event logs. With ``Settings.report_folders``, reports are read as text files."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.gateways.records import (
    counters,
    executions,
    query_starts,
    service_events,
)
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.raw import GATEWAY_REPORTS
from signalyard.storage.tables import Table

_ORIGIN_COLUMNS = "time_generated timestamp, computer string"
_QUERY_COLUMNS = (
    "query_tracking_id string, gateway_id string, data_source string, query_type string"
)

GATEWAY_EXECUTIONS = Loader(
    Table(
        "gateway_performance",
        f"""{_ORIGIN_COLUMNS}, {_QUERY_COLUMNS}, execution_ms int, processing_ms int, success boolean, error_message string,
        end_time timestamp, log_type string""",
    ),
    lambda raw, settings: executions(raw[GATEWAY_REPORTS]),
    follows=GATEWAY_REPORTS,
    in_time_order=True,
)

GATEWAY_QUERY_STARTS = Loader(
    Table(
        "gateway_queries",
        f"{_ORIGIN_COLUMNS}, {_QUERY_COLUMNS}, query_text_base64 string, query_text string, start_time timestamp, log_type string",
    ),
    lambda raw, settings: query_starts(raw[GATEWAY_REPORTS]),
    follows=GATEWAY_REPORTS,
    in_time_order=True,
)

GATEWAY_COUNTERS = Loader(
    Table(
        "gateway_counters",
        f"""{_ORIGIN_COLUMNS}, gateway_id string, counter_name string, max_value double, min_value double, avg_value double,
        start_time timestamp, end_time timestamp, log_type string""",
    ),
    lambda raw, settings: counters(raw[GATEWAY_REPORTS]),
    follows=GATEWAY_REPORTS,
    in_time_order=True,
)

GATEWAY_EVENTS = Loader(
    Table(
        "gateway_events",
        f"""{_ORIGIN_COLUMNS}, channel string, provider string, event_level int, severity string, event_message string,
        log_type string""",
    ),
    lambda raw, settings: service_events(raw["gateway_lines"]),
    follows="gateway_lines",
    in_time_order=True,
)


def ingest_gateway_executions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the query execution reports, with each query's duration and success status."""
    return Job.open(spark, data_dir, store_dir, settings).load(GATEWAY_EXECUTIONS)


def ingest_gateway_query_starts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the query start reports, with the text of each query decoded."""
    return Job.open(spark, data_dir, store_dir, settings).load(GATEWAY_QUERY_STARTS)


def ingest_gateway_counters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the gateway system counter reports, such as CPU and memory usage."""
    return Job.open(spark, data_dir, store_dir, settings).load(GATEWAY_COUNTERS)


def ingest_gateway_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the gateway service's event log entries with their severity labels."""
    return Job.open(spark, data_dir, store_dir, settings).load(GATEWAY_EVENTS)
