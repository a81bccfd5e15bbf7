"""Parse gateway report lines and event log entries into typed rows.

The reports are not standard CSV: every comma is a delimiter and quoting is not supported. Header lines and lines
with missing fields are retained; fields that cannot be parsed as their type become null.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.once import with_pushdown_barrier
from signalyard.functions.text import decode_base64, read_decimal, read_flag, read_int
from signalyard.functions.times import read_time

# File name prefixes of the three reports, and the log type for each.
EXECUTION_REPORT = "QueryExecutionReport"
START_REPORT = "QueryStartReport"
COUNTER_REPORT = "SystemCounterAggregationReport"
LOG_TYPES = {
    EXECUTION_REPORT: "query_execution",
    START_REPORT: "query_start",
    COUNTER_REPORT: "system_counters",
}

# Counters monitored by the alert rules.
CPU_COUNTER = "SystemCPUPercent"
MEMORY_COUNTER = "SystemMEMUsedPercent"

# Severity label for each event log level.
SEVERITIES = {1: "Critical", 2: "Error", 3: "Warning", 4: "Information"}

# Each report's fields in positional order, mapped to their parsers (None for string fields).
FieldParsers = Mapping[str, Callable[[Column], Column] | None]
QUERY_FIELDS: FieldParsers = dict.fromkeys(
    ["query_tracking_id", "gateway_id", "data_source", "query_type"]
)
EXECUTION_FIELDS: FieldParsers = {
    **QUERY_FIELDS,
    "execution_ms": read_int,
    "processing_ms": read_int,
    "success": read_flag,
    "error_message": None,
    "end_time": read_time,
}
START_FIELDS: FieldParsers = {
    **QUERY_FIELDS,
    "query_text_base64": None,
    "start_time": read_time,
}
COUNTER_FIELDS: FieldParsers = {
    "gateway_id": None,
    "counter_name": None,
    "max_value": read_decimal,
    "min_value": read_decimal,
    "avg_value": read_decimal,
    "start_time": read_time,
    "end_time": read_time,
}


def filter_report_lines(lines: DataFrame, report_prefix: str) -> DataFrame:
    """Return the lines from files matching ``<report_prefix>*.csv``."""
    return lines.where(
        F.col("file_name").startswith(report_prefix)
        & F.col("file_name").endswith(".csv")
    )


def _parse_report(
    lines: DataFrame, report_prefix: str, field_parsers: FieldParsers
) -> DataFrame:
    split_lines = filter_report_lines(lines, report_prefix).withColumn(
        "fields", with_pushdown_barrier(F.split("raw_data", ","))
    )
    raw_fields = split_lines.selectExpr(
        "fetched_at AS time_generated",
        "computer",
        *(
            f"coalesce(get(fields, {index}), '') AS {field}"
            for index, field in enumerate(field_parsers)
        ),
        f"'{LOG_TYPES[report_prefix]}' AS log_type",
    )
    return raw_fields.withColumns(
        {
            field: parser(F.col(field))
            for field, parser in field_parsers.items()
            if parser
        }
    )


def executions(lines: DataFrame) -> DataFrame:
    """Parse the query execution reports, which have one line per finished query."""
    return _parse_report(lines, EXECUTION_REPORT, EXECUTION_FIELDS)


def query_starts(lines: DataFrame) -> DataFrame:
    """Parse the query start reports and decode the base64 query text."""
    starts = _parse_report(lines, START_REPORT, START_FIELDS)
    return starts.withColumn("query_text", decode_base64("query_text_base64"))


def counters(lines: DataFrame) -> DataFrame:
    """Parse the system counter reports, which have one line per counter and interval."""
    return _parse_report(lines, COUNTER_REPORT, COUNTER_FIELDS)


def service_events(lines: DataFrame) -> DataFrame:
    """Return Operational channel events of warning severity or higher, and all gateway Application channel events."""
    events = lines.where(
        "(channel = 'Operational' AND event_level IN (1, 2, 3))"
        " OR (channel = 'Application' AND provider = 'GatewayService')"
    )
    when_clauses = " ".join(
        f"WHEN {level} THEN '{severity}'" for level, severity in SEVERITIES.items()
    )
    return events.selectExpr(
        "fetched_at AS time_generated",
        "computer",
        "channel",
        "provider",
        "event_level",
        f"CASE event_level {when_clauses} ELSE 'Unknown' END AS severity",
        "raw_data AS event_message",
        "'event_log' AS log_type",
    )
