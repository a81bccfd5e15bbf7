import gzip
import hashlib
import io
import random
import zlib
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

from signalyard.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from signalyard.llm.web.archives import index_pages, read_archives, write_archives
from signalyard.llm.web.records import build_member, read_records
from tests.support import assert_same_rows, make_df, collect_rows, collect_values

PAGES_SCHEMA = "page_id long, url string, html string, payload string"
CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)


def round_trip_warc(spark, tmp_path, pages):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(*page, "clash") for page in pages]
    ).repartition(3)
    assert sum(
        collect_values(
            write_archives(pages_df, str(tmp_path / "warc"), CAPTURED_AT), "n_records"
        )
    ) == len(pages)
    return read_archives(spark, str(tmp_path / "warc"))


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        assert_same_rows(
            archived_pages(spark, corpus_dir).toArrow(),
            pa.table(connection.sql(ARCHIVED_PAGES_SQL)),
        )


def test_duplicate_payloads_of_1000_bytes_become_revisits_of_max_id(
    spark, tmp_path, as_on_a_cluster
):
    large, small = "é" * 500, "x" * 999
    pages = [
        (1, large),
        (5, large),
        (9, large),
        (9, large),
        (None, large),
        (2, small),
        (3, small),
        (4, None),
        (6, ""),
    ]
    records = round_trip_warc(
        spark,
        tmp_path,
        [(page_id, f"http://example.org/{page_id}", html) for page_id, html in pages],
    )

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (1, 5) else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
            None,
        )

    assert sorted(collect_rows(index_pages(records).drop("url")), key=str) == sorted(
        (make_expected_row(*page) for page in pages), key=str
    )
    revisits = records.where("headers['warc-type'] = 'revisit'")
    assert collect_values(revisits, "payload") == [b"", b""]
    assert (
        collect_rows(index_pages(revisits), "refers_to", "error")
        == [(None, "no such response")] * 2
    )


def test_adversarial_and_very_long_pages_round_trip_as_one_gzip_member_each(
    spark, tmp_path
):
    # Synthetic data: content that mimics WARC framing, and a URL that attempts header injection.
    pages = [
        (
            1,
            "http://example.org/ä b\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        ),
        (2, None, random.Random(0).randbytes(3_000_000).hex()),
    ]
    records = round_trip_warc(spark, tmp_path, pages)
    assert collect_values(records, "payload") == sorted(
        html.encode() for *_, html in pages
    )
    urls = collect_values(index_pages(records), "url")
    assert urls == [
        "about:blank",
        "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20revisit",
    ]
    for path, offset, length in collect_rows(records, "path", "offset", "length"):
        member = (tmp_path / "warc" / path.rpartition("/")[2]).read_bytes()[
            offset : offset + length
        ]
        assert zlib.decompress(member, 31).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )


def test_reader_reports_corrupt_records_and_continues():
    # Deliberately corrupted records interleaved with valid ones.
    valid_member = build_member({"WARC-Type": "resource"}, b"some content", 6)
    decompressed = gzip.decompress(valid_member)
    sha256 = "sha256:" + hashlib.sha256(b"abc").hexdigest()
    members = [
        (valid_member, None),
        (
            gzip.compress(decompressed.replace(b"some content", b"same content")),
            "wrong block digest",
        ),
        (
            gzip.compress(decompressed.replace(b"Length: 12", b"Length: 11")),
            "wrong content length",
        ),
        (gzip.compress(decompressed + decompressed), "wrong content length"),
        (build_member({"WARC-Payload-Digest": sha256}, b"abc", 6), None),
        (
            build_member({"WARC-Payload-Digest": sha256}, b"abd", 6),
            "wrong payload digest",
        ),
        (gzip.compress(b"hello"), "not a WARC record"),
        (build_member({}, bytes(100_000), 6), "record too large"),
        (valid_member[:40] + b"junk" * 10_000, "damaged gzip member"),
        (valid_member, None),
        (valid_member[:-3], "damaged gzip member"),
    ]
    records = read_records(
        io.BytesIO(b"".join(member for member, _ in members)), max_record_bytes=50_000
    )
    assert [(record.length, record.error) for record in records] == [
        (len(member), error) for member, error in members
    ]


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert collect_rows(index_pages(round_trip_warc(spark, tmp_path, []))) == []
