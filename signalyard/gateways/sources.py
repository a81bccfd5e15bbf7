"""Read the input records for gateway reports and alerts from either raw lines or stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from signalyard.gateways import loads, records
from signalyard.sources.raw import read_raw
from signalyard.storage.store import Store

# Maps each record type to its stored table and its raw line parser.
RECORD_SOURCES = {
    "executions": (loads.GATEWAY_EXECUTIONS.table, records.executions),
    "query_starts": (loads.GATEWAY_QUERY_STARTS.table, records.query_starts),
    "counters": (loads.GATEWAY_COUNTERS.table, records.counters),
    "events": (loads.GATEWAY_EVENTS.table, records.service_events),
}


def read_records(
    spark: SparkSession,
    source_dir: str,
    stored: bool,
    record_type: str,
    since: datetime | None = None,
) -> DataFrame:
    """Read records of one type collected at or after ``since``. If ``stored``, ``source_dir`` is a store."""
    table, parser = RECORD_SOURCES[record_type]
    if not stored:
        return parser(read_raw(spark, source_dir, "gateway_lines", polled_from=since))
    store = Store(spark, source_dir)
    return (
        store.read_after(table, since - timedelta.resolution)
        if since
        else store.read(table)
    )
