"""Readers that map landed text and JSON files to the raw table schemas.

A file's modification time is used as ``fetched_at``, and files must be immutable once landed.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

PAGE_ARGUMENTS = ("feed", "workspace_id", "item_id", "run_id", "record_kind")

# Batch readers take a list of paths; streaming readers take a single path. Paths may be globs.
Reader = DataFrameReader | DataStreamReader
Paths = list[str] | str


def _extract_from_path(pattern: str) -> Column:
    encoded_value = F.nullif(
        F.regexp_extract("_metadata.file_path", pattern, 1), F.lit("")
    )
    return F.url_decode(F.replace(encoded_value, F.lit("+"), F.lit("%2B")))


def read_report_files(reader: Reader, paths: Paths) -> DataFrame:
    """Read the gateway reports at ``.../<computer>/<report folder>/*.csv``, one row per line."""
    return reader.text(paths, pathGlobFilter="*Report*.csv").select(
        _extract_from_path(r"([^/]+)/[^/]+/[^/]+\z").alias("computer"),
        _extract_from_path(r"([^/]+)/[^/]+\z").alias("folder"),
        _extract_from_path(r"([^/]+)\z").alias("file_name"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("provider"),
        F.lit(None).cast("int").alias("event_level"),
        F.col("value").alias("raw_data"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )


def read_page_files(reader: Reader, paths: Paths) -> DataFrame:
    """Read the pages at ``.../feed=<feed>/workspace_id=<id>/<page_id>.json``, one row per page.

    Additional ``key=value`` directories may supply the request's ``item_id``, ``run_id`` and ``record_kind``. If the
    file name is not a landing sequence number, ``page_id`` is a hash of the path. Spark skips zero-byte files.
    """
    files = reader.text(
        paths, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    sequence_number = _extract_from_path(r"/(\d+)\.json\z").try_cast("bigint")
    return files.select(
        F.coalesce(sequence_number, F.xxhash64("_metadata.file_path")).alias("page_id"),
        *(
            _extract_from_path(f"/{argument}=([^/]*)/").alias(argument)
            for argument in PAGE_ARGUMENTS
        ),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )


# Raw tables that can be read from landed files instead.
FILE_READERS = {"gateway_lines": read_report_files, "landed_pages": read_page_files}
