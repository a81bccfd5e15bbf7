"""Tests for batching, JSON payload exports and upload summaries."""

import json
import math
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from signalyard import jobs
from signalyard.settings import SettingsError
from signalyard.uploads.batches import (
    BATCHED_EVENTS,
    BATCHED_LOGS,
    REFUSED_CHUNKS,
    UPLOADED_LINES,
)
from signalyard.uploads.payloads import EXPORTS, PAYLOAD_BYTES
from tests.rows import make_event, log
from tests.support import ago, collect_rows, collect_values


def compact(record: dict) -> bytes:
    return json.dumps(
        record, ensure_ascii=False, separators=(",", ":"), sort_keys=True
    ).encode()


def assert_valid_export(
    manifest_df, store_dir: str, source_path: Path, limit: int
) -> None:
    """Assert that the payload files contain exactly the source records and match the manifest sizes."""
    paths = Path(store_dir, EXPORTS).glob("*/payloads/part-*.txt")
    payloads = {
        "-".join(
            re.search(r"=(.*)/payloads/part-(\d+).*-(c\d+)", str(p)).groups()
        ): p.read_bytes()
        for p in paths
    }
    exported_records = [
        (payload_id, record)
        for payload_id, content in payloads.items()
        for record in json.loads(content)
    ]
    source_records = pq.read_table(source_path).drop_columns("fetched_at").to_pylist()
    assert Counter(compact(record) for _, record in exported_records) == Counter(
        map(compact, source_records)
    )
    assert collect_rows(
        manifest_df, "payload_id", "payload_bytes", "event_id", "record_bytes"
    ) == sorted(
        (
            payload_id,
            len(payloads[payload_id]),
            record["event_id"],
            len(compact(record)),
        )
        for payload_id, record in exported_records
    )
    assert all(
        len(content) <= limit or len(json.loads(content)) == 1
        for content in payloads.values()
    )
    assert len(payloads) <= 2 * math.ceil(sum(map(len, payloads.values())) / limit)


def test_exported_payloads_match_source_events(spark, sample_data, store, store_dir):
    data_dir = sample_data / "sf0.01"
    manifest_df = jobs.export_json_payloads(spark, str(data_dir), store_dir)
    assert_valid_export(
        manifest_df, store_dir, data_dir / "audit_events.parquet", PAYLOAD_BYTES
    )
    payload_ids = collect_values(manifest_df, "payload_id")
    totals = store.ledger.last_note(EXPORTS)["totals"]
    assert totals == {
        "records_sent": len(payload_ids),
        "payloads_written": len(set(payload_ids)),
    }


def test_special_character_and_oversized_records_export_once_after_failure(
    spark, raw, store_dir, stop_before_publishing
):
    # Synthetic value covering both characters that require JSON escaping and those that do not.
    special_event = make_event("odd", item_name='"\\/\b\t\n\f\r\x01\x7f é😀')
    raw.land(
        "audit_events",
        special_event,
        special_event,
        make_event("oversize", item_name="x" * 5000),
    )
    jobs.export_json_payloads(spark, raw.dir, store_dir, max_bytes=3000)
    for i in range(8):
        raw.land("audit_events", make_event(str(i)))
    stop_before_publishing(EXPORTS)
    with pytest.raises(OSError):
        jobs.export_json_payloads(spark, raw.dir, store_dir, max_bytes=3000)
    for _ in range(2):
        manifest_df = jobs.export_json_payloads(
            spark, raw.dir, store_dir, max_bytes=3000
        )
        assert_valid_export(manifest_df, store_dir, raw.path("audit_events"), 3000)


def test_batch_by_count_orders_by_poll_time_then_id(spark, raw, store, store_dir):
    raw.land(
        "audit_events",
        make_event("b"),
        make_event("a"),
        make_event("z", fetched_at=ago(days=1)),
        make_event("a"),
        make_event("c"),
    )
    batches_df = jobs.batch_by_count(spark, raw.dir, store_dir, batch_size=2)
    assert collect_rows(batches_df) == [
        (1, 2, "z", "a"),
        (2, 2, "a", "b"),
        (3, 1, "c", "c"),
    ]
    assert collect_values(store.read(BATCHED_EVENTS), "batch_number") == [1, 1, 2, 2, 3]


@pytest.mark.parametrize("batch_size", [0, 10_001])
def test_rejects_out_of_range_batch_size(spark, batch_size):
    with pytest.raises(SettingsError):
        jobs.batch_by_count(spark, "no such folder", batch_size=batch_size)


def test_batch_by_bytes_allows_exact_fit_and_isolates_oversized_log(
    spark, raw, store, store_dir
):
    log_texts = ["éé", "123456", None, "x" * 11, "", "y"]
    raw.land(
        "session_logs", *(log(log_id, text) for log_id, text in enumerate(log_texts))
    )
    batches_df = jobs.batch_by_bytes(spark, raw.dir, store_dir, max_bytes=10).drop(
        "workspace_id"
    )
    assert collect_rows(batches_df) == [
        (1, 3, 10, 0, 2, False),
        (2, 1, 11, 3, 3, True),
        (3, 2, 1, 4, 5, False),
    ]
    assert collect_rows(store.read(BATCHED_LOGS), "log_id", "log_text") == list(
        enumerate(log_texts)
    )


def test_rejected_chunk_is_recorded_and_does_not_block_later_chunks(
    spark, raw, store, store_dir
):
    first_log = log(1, "a\n\n \ntoo long\n")
    raw.land(
        "session_logs",
        log(2, "b\nc\nd"),
        first_log,
        first_log,
        log(3, None, workspace_id="idle"),
    )
    summary_df = jobs.upload_summary(
        spark, raw.dir, store_dir, chunk_size=2, max_bytes=8
    )
    assert collect_rows(summary_df) == [
        ("idle", "skipped", 0, 0, 0, None, []),
        ("w", "partial", 6, 4, 2, 66.67, [2]),
    ]
    assert collect_rows(store.read(UPLOADED_LINES), "chunk_number", "line") == [
        (1, " "),
        (1, "a"),
        (3, "c"),
        (3, "d"),
    ]
    assert collect_rows(store.read(REFUSED_CHUNKS)) == [
        ("w", 2, 2, 9, "9 bytes exceed the limit of 8")
    ]
