"""Reports on gateway queries and gateway machine health.

With ``stored``, a report treats its directory as a store and reads the loaded tables instead of parsing raw lines.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.times import DAY, HOUR, duration_ms
from signalyard.gateways.records import CPU_COUNTER, MEMORY_COUNTER
from signalyard.gateways.sources import RECORD_SOURCES, read_records
from signalyard.settings import DEFAULT_AS_OF

_COUNTER_AVG_COLUMNS = {
    "avg_cpu_percent": CPU_COUNTER,
    "avg_memory_percent": MEMORY_COUNTER,
}


def _counter_avg_exprs() -> list[Column]:
    counter = F.col("counter_name")
    return [
        F.avg(F.when(counter == name, F.col("avg_value"))).alias(column)
        for column, name in _COUNTER_AVG_COLUMNS.items()
    ]


def _read_all_records(
    spark: SparkSession, source_dir: str, stored: bool, since: datetime | None = None
) -> DataFrame:
    dfs = (
        read_records(spark, source_dir, stored, record_type, since)
        for record_type in RECORD_SOURCES
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def gateway_source_performance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    stored: bool = False,
) -> DataFrame:
    """Report the last day's query volume, success rate and average duration for each data source."""
    queries = read_records(spark, data_dir, stored, "executions", as_of - DAY)
    return queries.groupBy("data_source").agg(
        F.count("*").alias("total_queries"),
        F.try_divide(100 * F.count_if("success"), F.count("success")).alias(
            "success_rate"
        ),
        F.avg("execution_ms").alias("avg_duration_ms"),
    )


def gateway_counter_pivot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    stored: bool = False,
) -> DataFrame:
    """Pivot the last day's counters into average CPU and memory usage columns for each gateway."""
    readings = read_records(spark, data_dir, stored, "counters", as_of - DAY)
    usage_readings = readings.where(
        F.col("counter_name").isin(*_COUNTER_AVG_COLUMNS.values())
    )
    return usage_readings.groupBy("gateway_id").agg(*_counter_avg_exprs())


def gateway_top_errors(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limit: int = 10,
    stored: bool = False,
) -> DataFrame:
    """Rank the last day's most frequent query errors by message and data source."""
    failures = read_records(spark, data_dir, stored, "executions", as_of - DAY).where(
        "NOT success"
    )
    error_counts = failures.groupBy("error_message", "data_source").agg(
        F.count("*").alias("error_count")
    )
    sort_cols = [F.desc("error_count"), "error_message", "data_source"]
    # Limit first: each task computes a local top N, so the unpartitioned window only ranks the final N rows.
    top_errors = error_counts.orderBy(*sort_cols).limit(limit)
    return top_errors.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("error_rank"), "*"
    )


def gateway_query_trace(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Match query start and end records to compute elapsed time and identify unfinished queries.

    Uses a union and a single aggregation rather than a join, so duplicate lines cannot cause fan-out.
    """
    key_cols = ["query_tracking_id", "gateway_id"]
    starts = read_records(spark, data_dir, stored, "query_starts").select(
        *key_cols, "start_time"
    )
    ends = read_records(spark, data_dir, stored, "executions").select(
        *key_cols, "end_time"
    )
    traces = (
        starts.unionByName(ends, allowMissingColumns=True)
        .where("query_tracking_id != ''")
        .groupBy(*key_cols)
        .agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
        )
        .where("start_time IS NOT NULL OR end_time IS NOT NULL")
    )
    state = (
        F.when(F.isnull("end_time"), "no_end")
        .when(F.isnull("start_time"), "no_start")
        .otherwise("matched")
    )
    return traces.withColumns(
        {"elapsed_ms": duration_ms("start_time", "end_time"), "trace_state": state}
    )


def gateway_collection_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    stored: bool = False,
) -> DataFrame:
    """Count the last hour's records by machine, log type and severity to verify that all logs are being collected."""
    records = _read_all_records(spark, data_dir, stored, as_of - HOUR).fillna(
        {"severity": ""}
    )
    return records.groupBy("computer", "log_type", "severity").agg(
        F.count("*").alias("records"), F.max("time_generated").alias("last_seen")
    )


def gateway_health(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report daily query metrics, resource usage and service errors per gateway machine, using only stored tables."""
    records = _read_all_records(spark, store_dir, stored=True)
    return records.groupBy(
        "computer", F.to_date("time_generated").alias("report_date")
    ).agg(
        F.expr("count_if(log_type = 'query_start') AS query_starts"),
        F.expr("count_if(log_type = 'query_execution') AS executions"),
        F.expr("count_if(NOT success) AS failed_queries"),
        F.avg("execution_ms").alias("avg_duration_ms"),
        *_counter_avg_exprs(),
        F.expr("count_if(event_level IN (1, 2)) AS service_errors"),
    )
