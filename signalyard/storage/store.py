"""A store of Parquet tables, each partitioned by load and date.

Loads are append-only. To update or expire rows, a *revision* load retires (logically deletes) date partitions of
earlier loads, which ``Store.read`` then excludes.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.joins import semi_join, anti_join
from signalyard.session import new_work_folder, configure_session, gather_results
from signalyard.storage.files import Folder
from signalyard.storage.ledger import LOAD_ID, Ledger, load_id
from signalyard.storage.tables import EVENT_DATE, Table
from signalyard.storage.writing import (
    CLUSTER_BY_DAY,
    WriteOptions,
    WriteReport,
    write_rows,
)

log = logging.getLogger(__name__)

REVISION = "revision"
# The part of a state-history load that lists the ``row_digest`` of every current row. A table's first load can omit it.
CURRENT = "current"
_DIGEST = "row_digest"


def row_digest(table: Table, key_columns: Sequence[str]) -> Column:
    """Return a null-aware 128-bit hash of a row's time column and ``key_columns``."""
    hash_args = ", ".join(
        f"isnull(`{name}`), `{name}`" for name in (table.time_column, *key_columns)
    )
    return F.expr(f"array(xxhash64(1, {hash_args}), xxhash64(2, {hash_args}))").alias(
        _DIGEST
    )


class Store:
    """The stored tables under ``root``. Without a root, a new folder under ``spark.checkpoint.dir`` is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, root or new_work_folder(spark))
        self.ledger = Ledger(spark, self.folder)

    def tables(self) -> list[Table]:
        """List the stored tables, using the definitions in their load metadata."""
        load_metadata = (
            self.ledger.last_note(name) for name in self.folder.glob("[!_]*")
        )
        return [
            Table.from_json(metadata["table"])
            for metadata in load_metadata
            if "table" in metadata
        ]

    def holds(self, table: Table) -> bool:
        """Return whether any load has been committed to the table."""
        return bool(self.ledger.loads(table.name))

    def read(self, table: Table, *, with_date: bool = False) -> DataFrame:
        """Read the table's current contents. ``with_date`` includes ``event_date`` to allow partition pruning."""
        if table.time_column is None:
            latest = self.ledger.loads(table.name, REVISION)[-1:]
            return self.spark.read.schema(table.ddl).parquet(
                *map(self.folder.url, latest)
            )
        df = self.read_with_folders(table).drop(LOAD_ID)
        return df if with_date else df.drop(EVENT_DATE)

    def read_with_folders(self, table: Table) -> DataFrame:
        """Read a table that has a time column, including its ``load_id`` and ``event_date`` partition columns."""
        paths = [self.folder.url(table.name)] if self.folder.exists(table.name) else []
        df = self.spark.read.schema(
            f"{table.ddl}, {LOAD_ID} string, {EVENT_DATE} date"
        ).parquet(*paths)
        return self.without_retired(table, df)

    def read_after(self, table: Table, cutoff: datetime) -> DataFrame:
        """Read rows with a timestamp strictly after ``cutoff``, pruning earlier date partitions."""
        pruned_df = self.read(table, with_date=True).where(
            F.col(EVENT_DATE) >= F.to_date(F.lit(cutoff))
        )
        return pruned_df.where(F.col(table.time_column) > cutoff).drop(EVENT_DATE)

    def current(self, table: Table, writer: str = "load") -> DataFrame:
        """Return the rows of a state-history table that were current as of the writer's latest load."""
        current_digests_df = self.ledger.last_part(
            CURRENT, f"{_DIGEST} array<bigint>", table.name, writer
        )
        if current_digests_df is None:
            return self._written_by(table, writer)
        digest = row_digest(
            table, self.ledger.last_note(table.name, writer)["identity"]
        )
        return semi_join(
            self.read(table).select("*", digest), current_digests_df, _DIGEST
        ).drop(_DIGEST)

    def without_retired(self, table: Table, rows: DataFrame) -> DataFrame:
        """Filter out rows in retired partitions. ``rows`` must include ``load_id`` and ``event_date``."""
        if not (retired := self.retired(table)):
            return rows
        partition_path = F.expr(
            f"concat('{table.name}/{LOAD_ID}=', {LOAD_ID}, '/{EVENT_DATE}=', {EVENT_DATE})"
        )
        return rows.where(~partition_path.isin(retired))

    def days(self, table: Table) -> set[str]:
        """Return the dates (``YYYY-MM-DD``) of the table's active partitions."""
        return {
            _partition_date(path)
            for path in set(self._day_folders(table)) - set(self.retired(table))
        }

    def retired(self, table: Table) -> list[str]:
        """List the table's retired directories, whether or not they have been physically deleted."""
        return self.last_revision(table).get("retired", [])

    def last_revision(self, table: Table) -> dict[str, Any]:
        """Return the metadata of the table's latest revision, or an empty dict if there is none."""
        return self.ledger.last_note(table.name, REVISION)

    def unexpired(self, table: Table, rows: DataFrame) -> DataFrame:
        """Filter out rows older than the last retention cutoff applied to the table."""
        timestamp = F.col(table.time_column)
        cutoff = self.last_revision(table).get("kept_from")
        return (
            rows.where(
                timestamp.isNull() | (timestamp >= datetime.fromisoformat(cutoff))
            )
            if cutoff
            else rows
        )

    def unseen(
        self, table: Table, rows: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Deduplicate ``rows`` against the stored table by timestamp and ``key_columns``, and drop expired rows.

        Those columns must match the table's types. Only stored rows within the input's time range are read.
        """
        if not self.holds(table):
            return rows
        rows = self.unexpired(table, rows)
        timestamp = F.col(table.time_column)
        digest = row_digest(table, key_columns)
        time_bounds = rows.agg(
            F.unix_micros(F.min(timestamp)), F.unix_micros(F.max(timestamp))
        ).first()
        start, end = (
            F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in time_bounds
        )
        is_in_range = F.col(EVENT_DATE).between(
            F.to_date(start), F.to_date(end)
        ) & timestamp.between(start, end)
        stored_digests_df = (
            self.read(table, with_date=True).where(is_in_range).select(digest)
        )
        return anti_join(rows.select("*", digest), stored_digests_df, _DIGEST).drop(
            _DIGEST
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load: str,
        note: Mapping[str, Any] | None = None,
        options: WriteOptions = CLUSTER_BY_DAY,
        parts: Mapping[str, DataFrame] | None = None,
    ) -> WriteReport:
        """Conform rows to the table schema and commit them as ``load``. Failed or invalid rows only log a warning."""
        with self.ledger.publishing(load, note) as staged:
            part_writes = (
                partial(staged.write_part, *part) for part in (parts or {}).items()
            )
            report, *_ = gather_results(
                self.spark,
                [partial(write_rows, table, rows, staged.url, options), *part_writes],
            )
            staged.note.update(table=asdict(table), report=asdict(report))
        log.log(logging.WARNING if report.failed else logging.INFO, "%s", report)
        if report.invalid:
            log.warning(
                "%s: %d rows were written without %s",
                table.name,
                report.invalid,
                " or ".join(table.required),
            )
        return report

    def replace(
        self, table: Table, rows: DataFrame, note: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite a table that has no time column with ``rows`` and return the stored result."""
        load = self.ledger.next_load(table.name, REVISION)
        previous_loads = self.ledger.loads(table.name, REVISION)
        self.append(table, rows, load, {**(note or {}), "retired": previous_loads})
        self._discard(table, previous_loads)
        return self.read(table)

    def revise(
        self,
        table: Table,
        days: Collection[str],
        rows: DataFrame | None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Retire the partitions for ``days`` (``YYYY-MM-DD``) and append ``rows``, if given, in a single commit."""
        load = self.ledger.next_load(table.name, REVISION)
        last_revision = self.last_revision(table)
        prior_retired = set(last_revision.get("retired", ()))
        retired = [
            path
            for path in self._day_folders(table)
            if path in prior_retired or _partition_date(path) in days
        ]
        note = {
            "kept_from": last_revision.get("kept_from"),
            **(note or {}),
            "retired": retired,
            "table": asdict(table),
        }
        if rows is None:
            self.ledger.add_note(table.name, REVISION, note)
        else:
            self.append(table, rows, load, note)
        self._discard(table, retired)

    def _written_by(self, table: Table, writer: str) -> DataFrame:
        """Return a writer's rows. Rows rewritten by a revision are included only if it is the table's sole writer."""
        writer_loads, revisions = (
            self.ledger.loads(table.name, name) for name in (writer, REVISION)
        )
        if writer_loads and {*writer_loads, *revisions} == set(
            self.ledger.loads(table.name)
        ):
            return self.read(table)
        df = self.read_with_folders(table).where(
            F.col(LOAD_ID).isin([load_id(load) for load in writer_loads])
        )
        return df.drop(LOAD_ID, EVENT_DATE)

    def _discard(self, table: Table, retired: Sequence[str]) -> None:
        """Delete retired directories written by this run. Cleanup for earlier runs is left to the storage owner."""
        if remaining := [path for path in retired if not self.folder.discard(path)]:
            level = logging.WARNING if table.time_column else logging.INFO
            log.log(
                level,
                "%s: %d folders of earlier runs are retired but still on disk",
                table.name,
                len(remaining),
            )

    def _day_folders(self, table: Table) -> list[str]:
        return self.folder.glob(f"{table.name}/{LOAD_ID}=*/{EVENT_DATE}=*")


def _partition_date(path: str) -> str:
    return path.rpartition("=")[2]
