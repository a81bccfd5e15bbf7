"""A commit log of completed writes that makes jobs safe to restart.

Each write is a *load*: the directory ``<table>/load_id=<writer>-<number>``, which contains the data and a small JSON
metadata file (the *note*) listing the input files and row counts. A single rename commits data and metadata together,
so an interrupted job leaves both or neither. This also covers a load's *parts*: small auxiliary Parquet tables for
information too large for the metadata file.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.storage.files import Folder

LOAD_ID = "load_id"
# The leading underscore makes Spark skip the metadata file when reading the data.
_NOTE = "_note/note.json"
_PARTS = "_parts"
# Compact the input file lists into a snapshot after this many loads, to avoid rereading their metadata.
LOADS_PER_SNAPSHOT = 50
_SNAPSHOTS = "_files_read"


def load_id(load: str) -> str:
    """Extract the ``load_id`` partition value from a load path."""
    return load.rpartition("=")[2]


@dataclass(frozen=True)
class StagedLoad:
    """An uncommitted load: its staging location and the metadata to commit with it."""

    url: str
    note: dict[str, Any]

    def write_part(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as a named part of the load."""
        df.write.parquet(f"{self.url}/{_PARTS}/{name}")


class Ledger:
    """The commit log of the loads under one root directory. Each load is identified by its relative path."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder

    def loads(self, table: str, writer: str = "*") -> list[str]:
        """List a table's loads, oldest first within each writer."""
        return self._folder.glob(f"{table}/{LOAD_ID}={writer}-[0-9]*")

    def loads_with(self, part: str, table: str, writer: str) -> list[str]:
        """List a writer's loads that contain the given part, oldest first."""
        part_paths = self._folder.glob(
            f"{table}/{LOAD_ID}={writer}-[0-9]*/{_PARTS}/{part}"
        )
        return [path.removesuffix(f"/{_PARTS}/{part}") for path in part_paths]

    def read_part(self, part: str, ddl: str, loads: Sequence[str]) -> DataFrame:
        """Read a part from all the given loads."""
        return self._spark.read.schema(ddl).parquet(
            *(self._folder.url(f"{load}/{_PARTS}/{part}") for load in loads)
        )

    def last_part(
        self, part: str, ddl: str, table: str, writer: str
    ) -> DataFrame | None:
        """Read a part from a writer's latest load, or return ``None`` if it is missing."""
        latest = [
            load
            for load in self.loads(table, writer)[-1:]
            if self._folder.exists(f"{load}/{_PARTS}/{part}")
        ]
        return self.read_part(part, ddl, latest) if latest else None

    def numbered(self, table: str, writer: str, sequence_number: int) -> str:
        """Build the load path for a writer and sequence number. The load need not exist."""
        return f"{table}/{LOAD_ID}={writer}-{sequence_number:09d}"

    def next_load(self, table: str, writer: str) -> str:
        """Return a writer's next load path. If concurrent jobs get the same path, only the first can commit it."""
        loads = self.loads(table, writer)
        return self.numbered(
            table, writer, int(loads[-1].rpartition("-")[2]) + 1 if loads else 0
        )

    @contextmanager
    def publishing(
        self, load: str, metadata: Mapping[str, Any] | None = None
    ) -> Iterator[StagedLoad]:
        """Yield a staged load and commit it as ``load`` on success."""
        with self._folder.publishing(load) as staging_path:
            staged = StagedLoad(self._folder.url(staging_path), dict(metadata or {}))
            yield staged
            commit_info = {"load": load, "finished_at": datetime.now(UTC).isoformat()}
            self._folder.write_json(
                f"{staging_path}/{_NOTE}", staged.note | commit_info
            )

    def add_note(self, table: str, writer: str, metadata: Mapping[str, Any]) -> None:
        """Commit a metadata-only load."""
        with self.publishing(self.next_load(table, writer)) as staged:
            staged.note.update(metadata)

    def last_note(self, table: str, writer: str = "*") -> dict[str, Any]:
        """Return the metadata of a writer's latest load, or an empty dict if there is none."""
        loads = self.loads(table, writer)
        return self._folder.read_json(f"{loads[-1]}/{_NOTE}") if loads else {}

    def unread(self, table: str, writer: str, files: Sequence[str]) -> list[str]:
        """Return the sorted unprocessed input files: those not listed under ``files`` in the writer's load metadata."""
        if not files or not (loads := self.loads(table, writer)):
            return sorted(files)
        snapshots = self.loads(f"{_SNAPSHOTS}/{table}", writer)[-1:]
        new_loads = [
            load
            for load in loads
            if f"{_SNAPSHOTS}/{load}" > max(snapshots, default="")
        ]
        processed_df = self._spark.read.schema("file string").parquet(
            *map(self._folder.url, snapshots)
        )
        processed_df = processed_df.union(
            self._notes(new_loads, "files array<string>").select(F.explode("files"))
        )
        if len(new_loads) >= LOADS_PER_SNAPSHOT:
            with suppress(FileExistsError), self._folder.publishing(
                f"{_SNAPSHOTS}/{new_loads[-1]}"
            ) as staging_path:
                processed_df.write.parquet(self._folder.url(staging_path))
        candidates_df = self._spark.createDataFrame(pa.table({"file": files}))
        return sorted(
            row.file
            for row in candidates_df.join(processed_df, "file", "left_anti").collect()
        )

    def history(self) -> DataFrame:
        """Return one row per table write, with its row counts, ``success_rate`` and ``status``."""
        counts_ddl = "collected bigint, written bigint, failed bigint, invalid bigint, flags map<string, bigint>"
        schema = f"load string, finished_at timestamp, report struct<table string, {counts_ddl}>"
        metadata_df = self._notes(self.loads("[!_]*"), schema)
        writes_df = metadata_df.select("load", "finished_at", "report.*").where(
            F.isnotnull("table")
        )
        status = (
            F.when(F.col("collected") == 0, "skipped")
            .when(F.col("failed") > 0, "partial")
            .otherwise("completed")
        )
        success_rate = F.round(F.try_divide(100 * F.col("written"), "collected"), 2)
        return writes_df.withColumns({"success_rate": success_rate, "status": status})

    def _notes(self, loads: Sequence[str], schema: str) -> DataFrame:
        paths = [self._folder.url(f"{load}/{_NOTE}") for load in loads]
        return self._spark.read.schema(schema).json(paths, mode="FAILFAST")
