"""Serialize WARC records (ISO 28500) as gzip members and read them sequentially from a file."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, so this also bounds the decompressed size of each read.
_READ_BYTES = 2**14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A WARC record read from one gzip member of an archive.

    Attributes:
        offset: Byte offset of the member in the file.
        length: Compressed size in bytes.
        headers: WARC headers, with lowercase names.
        http_headers: HTTP headers, with lowercase names, if the content block is an HTTP message.
        payload: Raw HTTP body, or the whole content block for non-HTTP records.
        error: Parsing or validation error, or None if the record is valid.
    """

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


class _CorruptRecordError(Exception):
    pass


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member, adding its content length and block digest and omitting null headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_headers.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        mtime=0,
    )


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield a record per gzip member, holding one in memory at a time. Resume at the next member after corrupt data."""
    while chunk := file.read(_READ_BYTES):
        record = Record(file.tell() - len(chunk), 0)
        try:
            _fill(record, _inflate(file, chunk, max_record_bytes))
        except zlib.error:
            record.error = "damaged gzip member"
            _seek_next_member(file, record.offset + 1)
        except _CorruptRecordError as exc:
            record.error = str(exc)
        record.length = file.tell() - record.offset
        yield record


def _inflate(file: BinaryIO, chunk: bytes, max_record_bytes: int) -> bytes:
    """Decompress the gzip member that starts with ``chunk``, leaving the file positioned at the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    parts = []
    size = 0
    while chunk:
        size += len(part := decompressor.decompress(chunk))
        if size <= max_record_bytes:
            parts.append(part)
        chunk = b"" if decompressor.eof else file.read(_READ_BYTES)
    if not decompressor.eof:
        raise zlib.error("the file ends within a member")
    file.seek(file.tell() - len(decompressor.unused_data))
    if size > max_record_bytes:
        raise _CorruptRecordError("record too large")
    return b"".join(parts)


def _seek_next_member(file: BinaryIO, offset: int) -> None:
    while True:
        file.seek(offset)
        chunk = file.read(_READ_BYTES + len(_GZIP_MAGIC))
        if _GZIP_MAGIC in chunk:
            file.seek(offset + chunk.index(_GZIP_MAGIC))
        if _GZIP_MAGIC in chunk or len(chunk) <= _READ_BYTES:
            return
        offset += _READ_BYTES


def _fill(record: Record, content: bytes) -> None:
    head, _, rest = content.partition(_BLANK_LINE)
    if not head.startswith(b"WARC/"):
        raise _CorruptRecordError("not a WARC record")
    headers = record.headers = _parse_headers(head)
    content_length = headers.get("content-length", "")
    if not (
        content_length.isdecimal()
        and len(content_length) < 20
        and rest[int(content_length) :] == _BLANK_LINE
    ):
        raise _CorruptRecordError("wrong content length")
    block = record.payload = rest[: int(content_length)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_headers(http_head)
    _verify_digest(block, headers.get("warc-block-digest"), "block")
    # A revisit's payload digest describes the referenced record, so it cannot be verified here.
    if headers.get("warc-type") != "revisit":
        _verify_digest(record.payload, headers.get("warc-payload-digest"), "payload")


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines. Duplicates keep the last value."""
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_digest(content: bytes, digest_header: str | None, digest_type: str) -> None:
    if digest_header is None:
        return
    label, _, expected = digest_header.lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        raise _CorruptRecordError(f"unknown {digest_type} digest")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise _CorruptRecordError(f"wrong {digest_type} digest")
