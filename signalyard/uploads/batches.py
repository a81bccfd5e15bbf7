"""Build upload batches limited by record count or byte size, and summarize upload results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.latest import earliest_by
from signalyard.operators.ordered import OrderedRows
from signalyard.operators.packing import (
    batch_number_for_position,
    pack_by_count,
    pack_in_order,
)
from signalyard.session import as_work_table, truncate_lineage
from signalyard.sessions.logs import split_lines
from signalyard.settings import SettingsError
from signalyard.sources.raw import read_raw
from signalyard.sources.schemas import RAW_SCHEMAS
from signalyard.storage.store import Store
from signalyard.storage.tables import Table

# Per-request limits of the log store.
MAX_RECORDS = 10_000
MAX_BYTES = 1_000_000

BATCHED_EVENTS = Table(
    "batched_events",
    f"batch_number bigint, position bigint, {RAW_SCHEMAS['audit_events']}",
    time_column=None,
)
BATCHED_LOGS = Table(
    "batched_logs",
    f"batch_number int, bytes bigint, {RAW_SCHEMAS['session_logs']}",
    time_column=None,
)

CHUNK_KEYS = ["workspace_id", "chunk_number"]
_CHUNK_DDL = "workspace_id string, chunk_number int"
REFUSED_CHUNKS = Table(
    "refused_chunks",
    f"{_CHUNK_DDL}, records bigint, bytes bigint, error string",
    time_column=None,
)
UPLOADED_LINES = Table(
    "uploaded_lines",
    f"{_CHUNK_DDL}, position bigint, log_id bigint, line string",
    time_column=None,
)


def _check_limits(records: int = MAX_RECORDS, max_bytes: int = MAX_BYTES) -> None:
    if not 1 <= records <= MAX_RECORDS:
        raise SettingsError(
            f"a batch must hold between 1 and {MAX_RECORDS} records, not {records}"
        )
    if max_bytes < 1:
        raise SettingsError("max_bytes must be at least 1")


def batch_by_count(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Split audit events, in polling order, into batches of ``batch_size`` records and summarize each batch.

    Every record is stored in that order with its batch number.
    """
    _check_limits(records=batch_size)
    batched_events = pack_by_count(
        read_raw(spark, data_dir, "audit_events"),
        ["fetched_at", "event_id"],
        batch_size,
    )
    stored = Store(spark, store_dir).replace(BATCHED_EVENTS, batched_events)
    return stored.groupBy("batch_number").agg(
        F.count("*").cast("int").alias("records"),
        F.min_by("event_id", "position").alias("first_event_id"),
        F.max_by("event_id", "position").alias("last_event_id"),
    )


def batch_by_bytes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Pack each workspace's logs, in arrival order, into batches of at most ``max_bytes`` and summarize each batch.

    A log that exceeds the limit gets its own batch, flagged as ``oversize``. Every log is stored in arrival order with
    its batch number.
    """
    _check_limits(max_bytes=max_bytes)
    logs = read_raw(spark, data_dir, "session_logs").withColumn(
        "bytes", F.zeroifnull(F.octet_length("log_text"))
    )
    batched_logs = pack_in_order(logs, "workspace_id", ["log_id"], "bytes", max_bytes)
    stored = Store(spark, store_dir).replace(BATCHED_LOGS, batched_logs)
    return stored.groupBy("workspace_id", "batch_number").agg(
        F.count("*").cast("int").alias("records"),
        F.sum("bytes").alias("batch_bytes"),
        F.min("log_id").alias("first_log_id"),
        F.max("log_id").alias("last_log_id"),
        (F.sum("bytes") > max_bytes).alias("oversize"),
    )


def assign_line_chunks(logs: DataFrame, chunk_size: int) -> DataFrame:
    """Explode deduplicated logs into non-empty lines with a per-workspace ``position`` and ``chunk_number``.

    Offsets come from a running total of per-log line counts, so log text is shuffled and split once and never sorted.
    """
    lines = F.array_remove(split_lines("log_text"), "")
    line_count = F.zeroifnull(F.regexp_count("log_text", F.lit(r"[^\n]+")))
    counts = logs.select("workspace_id", "log_id", line_count.alias("lines")).distinct()
    running_totals = (
        OrderedRows.of(counts, ["workspace_id"], ["log_id"])
        .with_running_total("total", "lines")
        .rows
    )
    offsets = truncate_lineage(
        running_totals.selectExpr("log_id", "total - lines AS lines_before")
    )
    distinct_logs = earliest_by(logs, ["log_id"], ["fetched_at"])
    exploded = distinct_logs.join(offsets, "log_id").select(
        "*", F.posexplode(lines).alias("place", "line")
    )
    numbered = exploded.selectExpr(
        "workspace_id", "lines_before + place + 1 AS position", "log_id", "line"
    )
    return numbered.withColumn(
        "chunk_number",
        batch_number_for_position(F.col("position"), chunk_size).cast("int"),
    )


def summarize_chunks(chunks: DataFrame) -> DataFrame:
    """Summarize upload status, record counts and failed chunks per workspace."""
    totals = chunks.groupBy("workspace_id").agg(
        F.sum("records").alias("total_count"),
        F.sum(F.when(F.isnull("error"), F.col("records")).otherwise(0)).alias(
            "ingested_count"
        ),
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("error"), F.col("chunk_number")))
        ).alias("failed_chunks"),
    )
    total = F.col("total_count")
    ingested = F.col("ingested_count")
    # Use decimal division so exact halves round up; a floating-point result may fall just below the midpoint.
    success_rate = F.round(
        F.try_divide(100 * ingested.cast("decimal(19)"), total), 2
    ).cast("double")
    return totals.select(
        "workspace_id",
        F.when(total == 0, "skipped")
        .when(ingested < total, "partial")
        .otherwise("completed")
        .alias("status"),
        total,
        ingested,
        (total - ingested).alias("failed_count"),
        success_rate.alias("success_rate"),
        "failed_chunks",
    )


def upload_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    chunk_size: int = 1000,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Split each workspace's log lines into upload chunks, reject oversized chunks and summarize the results.

    Both accepted lines and rejected chunks are stored, the latter with their size and rejection reason.
    """
    _check_limits(chunk_size, max_bytes)
    logs = read_raw(spark, data_dir, "session_logs")
    store = Store(spark, store_dir)
    lines = as_work_table(assign_line_chunks(logs, chunk_size))
    sizes = lines.groupBy(*CHUNK_KEYS).agg(
        F.count("*").alias("records"), F.sum(F.octet_length("line")).alias("bytes")
    )
    error = F.when(
        F.col("bytes") > max_bytes,
        F.format_string(f"%d bytes exceed the limit of {max_bytes}", "bytes"),
    )
    chunks = truncate_lineage(sizes.withColumn("error", error))
    rejected_chunks = store.replace(REFUSED_CHUNKS, chunks.where(F.isnotnull("error")))
    store.replace(UPLOADED_LINES, lines.join(rejected_chunks, CHUNK_KEYS, "left_anti"))

    workspace_zero_counts = logs.select("workspace_id", F.lit(0).alias("records"))
    return summarize_chunks(
        chunks.unionByName(workspace_zero_counts, allowMissingColumns=True)
    )
