"""Export records as JSON array files, each sized to fit in a single request."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.ordered import row_index_in_partition
from signalyard.operators.packing import pack_into_bins
from signalyard.plans.loading import Job
from signalyard.session import gather_results
from signalyard.settings import DEFAULTS, Settings, SettingsError
from signalyard.storage.ledger import load_id

log = logging.getLogger(__name__)

PAYLOAD_BYTES = 950_000
EXPORTS = "event_exports"
EXPORTER = "export"
MANIFEST_SCHEMA = "event_id string, fetched_at timestamp, record_bytes bigint, payload_id string, payload_bytes bigint"


def pack_payloads(events: DataFrame, max_bytes: int, id_prefix: str) -> DataFrame:
    """Bin-pack events into one row per payload with its ID, size and ``records`` (event ID, poll time, ``json``)."""
    event_json = F.to_json(
        F.struct(*events.drop("fetched_at").columns), {"ignoreNullFields": "false"}
    )
    records = events.select("event_id", "fetched_at", event_json.alias("json"))
    # Reserve one byte per record for the following comma or closing bracket, plus one for the opening bracket.
    bins = pack_into_bins(
        records.withColumn("size", F.octet_length("json") + 1), "size", max_bytes - 1
    )
    # Bins are checkpointed, so their partition ID and row index are stable across writes and match the file names.
    payload_id = F.format_string(
        f"{id_prefix}%05d-c%03d", F.spark_partition_id(), row_index_in_partition()
    )
    return bins.select(
        payload_id.alias("payload_id"),
        (F.col("bin_size") + 1).alias("payload_bytes"),
        "records",
    )


def _write_files(payloads: DataFrame, url: str) -> dict[str, int]:
    """Write one JSON array file per payload and return the record and payload counts.

    The text writer appends a line separator to every row, so the closing bracket is passed as ``lineSep``.
    """
    metrics = Observation()
    observed_payloads = payloads.observe(
        metrics,
        F.zeroifnull(F.sum(F.size("records"))).alias("records_sent"),
        F.count("*").alias("payloads_written"),
    )
    serialized = observed_payloads.selectExpr(
        "concat('[', array_join(records.json, ',')) AS value"
    )
    serialized.write.option("maxRecordsPerFile", 1).text(f"{url}/payloads", lineSep="]")
    return metrics.get


def _write_manifest(payloads: DataFrame, url: str) -> None:
    records = payloads.select("payload_id", "payload_bytes", F.inline("records"))
    records_with_size = records.withColumn(
        "record_bytes", F.octet_length("json").cast("bigint")
    )
    records_with_size.drop("json", "size").write.parquet(f"{url}/manifest")


def export_json_payloads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    max_bytes: int = PAYLOAD_BYTES,
) -> DataFrame:
    """Export new audit events as JSON arrays of at most ``max_bytes`` and return the event-to-payload manifest.

    Each export is a directory with one file per payload under ``payloads``, a ``manifest``, and metadata with the
    record and payload counts. It is published atomically, so rerunning after an interruption creates no duplicates.
    Payload ID ``<export>-00007-c012`` maps to the file ``part-00007-*-c012.txt`` in that export.
    """
    if max_bytes < len("[{}]"):
        raise SettingsError("max_bytes must leave room for a record")
    job = Job.open(spark, data_dir, store_dir, settings)
    ledger = job.store.ledger
    export_path = ledger.next_load(EXPORTS, EXPORTER)
    if files := ledger.unread(EXPORTS, EXPORTER, job.raw.files("audit_events")):
        events = job.raw.only_files("audit_events", files)["audit_events"]
        payloads = pack_payloads(
            events, max_bytes, id_prefix=f"{load_id(export_path)}-"
        )
        with ledger.publishing(export_path, {"files": files}) as staged_export:
            write_tasks = [
                partial(write, payloads, staged_export.url)
                for write in (_write_files, _write_manifest)
            ]
            staged_export.note["totals"], _ = gather_results(spark, write_tasks)
        log.info("exported %s", staged_export.note["totals"])
    manifests = [
        job.store.folder.url(f"{load_path}/manifest")
        for load_path in ledger.loads(EXPORTS, EXPORTER)
    ]
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*manifests)
