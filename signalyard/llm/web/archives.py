"""Write pages to WARC files with payload deduplication, and read WARC files into a DataFrame."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from signalyard.llm.support.files import (
    create_folder,
    list_files,
    open_file,
    partition_file_name,
    publishing_file,
)
from signalyard.llm.support.workers import prepare_workers
from signalyard.llm.web.records import (
    build_member,
    compute_labelled_digest,
    read_records,
)
from signalyard.operators.joins import join_lookup
from signalyard.operators.latest import latest_by
from signalyard.session import as_work_table

MIN_REVISIT_BYTES = 1000
MAX_RECORD_BYTES = 2**30
PAGE_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADERS = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": _HEADERS,
        "http_headers": _HEADERS,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 * 2**20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 6,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new directory and return each ``file`` with its ``n_records``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the highest ID is a response record and the rest are revisit records referencing it. Only digests are
    grouped, so a payload can have any number of duplicates. Each task writes one file atomically.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. URL characters not allowed in
    a header are percent-encoded. Every row produces a record; rows tied for the highest ID and rows with a null ID are
    all responses. Other columns are ignored. Empty input leaves the directory empty.
    """
    spark = prepare_workers(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload).withColumn(
        "content", F.sha2("payload", 256)
    )
    candidates = as_work_table(
        hashed.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = latest_by(candidates, ["content"], ["page_id", "url"]).toDF(
        "original_id", "original_url", "content"
    )
    revisits = join_lookup(
        candidates.drop("url"), originals, "content", how="inner"
    ).where("page_id < original_id")
    annotated = hashed.join(
        as_work_table(revisits.distinct()), ["page_id", "content"], "left"
    )
    output_path = create_folder(spark, output_dir)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            file_name = partition_file_name(".warc.gz")
            n_records = 0
            with publishing_file(output_path, file_name) as file:
                for batch in chain([first_batch], batches):
                    for page in batch.to_pylist():
                        file.write(
                            build_member(
                                *_build_page_record(page, date), compression_level
                            )
                        )
                    n_records += len(batch)
            yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    return as_work_table(
        annotated.mapInArrow(write_partition, "file string, n_records long")
    )


def _build_page_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=punctuation)

    def build_record_id(page_id: int | None, url: str | None) -> str:
        name = f"{encode_uri(url)} {date} {page_id} {page['content']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_HEADER: page["page_id"],
    }
    if page["original_id"] is None:
        return headers, http_head + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["original_id"], page["original_url"]),
        "WARC-Refers-To-Target-URI": encode_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_head


def read_archives(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*.warc.gz",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the matching WARC files under ``input_dir`` into one row per record. Each file is streamed by one task.

    Returns the file ``path``, the gzip member's ``offset`` and ``length``, the ``headers`` and ``http_headers`` maps
    with lowercase keys, ``payload`` and ``error``. ``error`` is null only if the member decompresses to exactly one
    record that fits in ``max_record_bytes`` and matches its declared length and digests. Corrupt data yields an error
    row instead of failing the read, so every byte is accounted for. The result is empty if no files match.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                for record in read_records(file, max_record_bytes):
                    rows.append({"path": path, **vars(record)})
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = list_files(prepare_workers(spark), input_dir, pattern).select("path")
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or corrupt member from ``read_archives``, with revisits resolved.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to``,
    ``url`` and ``error``. A revisit inherits the size and digest of the valid response it references, whose page ID
    becomes ``refers_to``. If no such response has the revisit's declared digest, these are null and ``error`` is set.
    """
    headers = F.col("headers")
    entries = records.where(
        headers["warc-type"].isin("response", "revisit") | F.isnotnull("error")
    ).select(
        headers[PAGE_HEADER.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        "error",
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "holder"
        ),
        headers["warc-payload-digest"].alias("stated_digest"),
    )
    entries = as_work_table(entries)
    is_revisit = F.equal_null("record_type", F.lit("revisit"))
    keys = ["holder", "stated_digest"]
    fields = ["payload_bytes", "payload_digest"]
    valid = entries.where(~is_revisit & F.isnull("error")).select(
        *keys, *fields, F.col("page_id").alias("refers_to")
    )
    resolved = join_lookup(
        entries.where(is_revisit).drop(*fields),
        latest_by(valid, keys, ["refers_to"]),
        *keys,
    )
    checked = resolved.withColumn(
        "error",
        F.coalesce("error", F.when(F.isnull("payload_digest"), "no such response")),
    )
    indexed = entries.where(~is_revisit).unionByName(checked, allowMissingColumns=True)
    return indexed.select(
        "page_id", *fields, "record_type", "refers_to", "url", "error"
    )
