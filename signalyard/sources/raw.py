"""Readers for the raw tables, each stored as a Parquet file or directory ``<name>.parquet`` in one data directory.

A table directory may be partitioned. When partitioned by ``event_date`` (the UTC poll date), reports over a recent
time range scan only the matching partitions.
"""

import copy
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Self
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.functions.text import first_non_empty
from signalyard.session import WorkTableCache, configure_session
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.landed_files import read_page_files, read_report_files
from signalyard.sources.schemas import RAW_SCHEMAS, build_samples_schema
from signalyard.storage.tables import EVENT_DATE

# Gateway report lines are read from text files if report folders are configured, otherwise from ``gateway_lines``.
GATEWAY_REPORTS = "gateway_reports"

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def path_of(uri: str) -> str:
    """Extract the decoded path from a file URI, since Spark does not format URIs consistently."""
    return unquote(urlsplit(uri).path)


def read_raw(
    spark: SparkSession, data_dir: str, name: str, polled_from: datetime | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, optionally limited to rows polled at or after ``polled_from``."""
    return _read_parquet(
        configure_session(spark),
        RAW_SCHEMAS[name],
        [raw_path(data_dir, name)],
        polled_from,
    )


def read_polled_after(
    spark: SparkSession, data_dir: str, name: str, cutoff: datetime
) -> DataFrame:
    """Read the rows of a raw table polled strictly after ``cutoff``."""
    return read_raw(spark, data_dir, name, polled_from=cutoff).where(
        F.col("fetched_at") > cutoff
    )


def read_samples(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read resource samples with only the given measures, since Spark does not prune fields of exploded structs."""
    return _read_parquet(
        configure_session(spark),
        build_samples_schema(measures),
        [raw_path(data_dir, "resource_samples")],
    )


def _read_parquet(
    spark: SparkSession,
    ddl: str,
    paths: Sequence[str],
    polled_from: datetime | None = None,
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    df = spark.read.schema(schema).parquet(*paths)
    if polled_from:
        df = df.where(F.col("fetched_at") >= polled_from)
        if EVENT_DATE in df.columns:
            df = df.where(F.col(EVENT_DATE) >= polled_from.astimezone(UTC).date())
    return df.drop(*(column for column in df.columns if column not in schema.names))


class RawTables:
    """A per-job view of the raw tables. File listings are cached, so files that arrive later go to the next job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        cache: WorkTableCache | None = None,
    ):
        self._spark = configure_session(spark)
        self._data_dir = data_dir
        self._settings = settings
        self._shared = cache
        self._listed: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._replaced[name] if name in self._replaced else self.whole(name)

    def whole(self, name: str) -> DataFrame:
        """Return a table with all its files, ignoring any file restriction or override."""
        if name in self._listed:
            return self._listed[name]
        # Loaders run in threads; if two list a table concurrently, both get the listing that was cached first.
        return self._listed.setdefault(name, self._read(name))

    def shared(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Share an intermediate DataFrame across loaders, computing it once if the job has a ``WorkTableCache``."""
        return self._shared.once(df, *partition_by) if self._shared else df

    def files(self, name: str) -> list[str]:
        """Return the sorted URIs of a table's input files."""
        return sorted(self[name].inputFiles())

    def files_modified_after(self, name: str, cutoff: datetime) -> set[str]:
        """Return the paths of the table's non-empty files modified after ``cutoff``, without opening other files."""
        modified_df = self[name].where(
            F.col("_metadata.file_modification_time") > cutoff
        )
        return {
            path_of(uri)
            for (uri,) in modified_df.select("_metadata.file_path").distinct().collect()
        }

    def replacing(self, name: str, df: DataFrame) -> Self:
        """Return a copy with one table overridden by ``df``."""
        updated = copy.copy(self)
        updated._replaced = self._replaced | {name: df}
        return updated

    def only_files(self, name: str, uris: Sequence[str]) -> Self:
        """Return a view with one table restricted to a subset of its ``files``."""
        if list(uris) == self.files(name):
            return self
        if not uris:
            return self.replacing(name, self[name].where("false"))
        return self.replacing(
            name,
            self._read(
                name, [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
            ),
        )

    def polled_since_files(self, name: str, uris: Sequence[str]) -> Self:
        """Return a view with one table filtered to rows polled at or after the earliest poll in the given files."""
        if list(uris) == self.files(name):
            return self
        min_fetched_at = (
            self.only_files(name, uris)[name].select(F.min("fetched_at")).scalar()
        )
        return self.replacing(
            name, self[name].where(F.col("fetched_at") >= min_fetched_at)
        )

    def _read(self, name: str, paths: Sequence[str] = ()) -> DataFrame:
        settings = self._settings
        if name == GATEWAY_REPORTS and settings.report_folders:
            df = read_report_files(
                self._spark.read, list(paths or settings.report_folders)
            )
        elif name == GATEWAY_REPORTS:
            df = self._read("gateway_lines", paths)
        elif name == "landed_pages" and settings.page_folder:
            df = read_page_files(
                self._spark.read, list(paths or [settings.page_folder])
            )
        else:
            df = _read_parquet(
                self._spark,
                RAW_SCHEMAS[name],
                paths or [raw_path(self._data_dir, name)],
            )
        if settings.workspace_ids and "workspace_id" in df.columns:
            df = df.where(_build_workspace_filter(name, settings.workspace_ids))
        return df


def _build_workspace_filter(name: str, workspace_ids: Sequence[str]) -> Column:
    """Build a predicate that selects the given workspaces.

    Audit events without a workspace fall back to the collector's. Audit pages can contain events from any workspace,
    so they always pass and are filtered downstream.
    """
    workspace = (
        first_non_empty("workspace_id", "caller_workspace_id")
        if name == "audit_events"
        else F.col("workspace_id")
    )
    is_selected = workspace.isin(*workspace_ids)
    return (
        is_selected | (F.col("feed") == "audit_feed")
        if name == "landed_pages"
        else is_selected
    )
