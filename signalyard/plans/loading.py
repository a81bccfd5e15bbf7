"""Incremental, idempotent loads from raw tables into stored tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.plans.waiting import PENDING, PENDING_SCHEMA, RowDependency, PendingRows
from signalyard.session import WorkTableCache, truncate_lineage, gather_results
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.raw import RawTables, path_of
from signalyard.storage.ledger import LOAD_ID, load_id
from signalyard.storage.store import CURRENT, Store, row_digest
from signalyard.storage.tables import EVENT_DATE, Table
from signalyard.storage.writing import WriteOptions, WriteReport

log = logging.getLogger(__name__)

# Name of the ledger part that stores a load's input row counts, grouped by date and any requested columns.
COUNTS = "counts"


@dataclass(frozen=True)
class Loader:
    """Configuration for loading one target table from the raw tables.

    Attributes:
        table: The target table to append to.
        build: Transforms the raw tables into the target rows, plus any flag columns.
        follows: The raw source table to load incrementally. Each file is loaded once; a rerun reads only new files.
        unpack: Preprocesses the source rows before ``awaits`` and ``build`` are applied.
        awaits: The dependency a source row needs before it can be loaded. Pending rows are retried on every load.
        relabel: Refreshes the columns of stored rows that ``build`` looked up in tables that may have grown since.
        identity: The key columns that, with the table's time column, deduplicate against stored rows. A loader
            without ``follows`` loads a snapshot of current state, and its key defaults to the whole row.
        with_later_polls: Also read all rows polled since the oldest row in the new files, because they may
            complete or supersede a new row. Requires ``follows`` and ``identity``.
        skip_flags: See ``WriteOptions``.
        count_flags: See ``WriteOptions``.
        in_time_order: See ``WriteOptions``. Applies when the loader does not shuffle, or loads a single listing.
        scope: The column or SQL expression by which cycles group their row counts.
        name: Distinguishes loaders that share a target table.
        build_gathered: Variant of ``build`` whose output is already ``gathered`` (see ``WriteOptions``), avoiding a
            shuffle on write. Not used when deduplicating against stored rows, as that join undoes the date partitioning.
    """

    table: Table
    build: Callable[[RawTables, Settings], DataFrame]
    follows: str | None = None
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df
    awaits: RowDependency | None = None
    relabel: Callable[[DataFrame, RawTables], DataFrame] | None = None
    identity: tuple[str, ...] = ()
    with_later_polls: bool = False
    skip_flags: tuple[str, ...] = ()
    count_flags: tuple[str, ...] = ()
    in_time_order: bool = False
    scope: str = "workspace_id"
    name: str = "load"
    build_gathered: Callable[[RawTables, Settings], DataFrame] | None = None

    def only_for(self, table: str, column: str, allowed_keys_df: DataFrame) -> Self:
        """Return a copy of the loader that filters a raw table to rows whose ``column`` is in ``allowed_keys_df``.

        Rows excluded from the incremental source stay pending, so a later unfiltered load still picks them up.
        """

        def filter_raw(raw: RawTables) -> RawTables:
            return raw.replacing(
                table,
                raw[table].join(allowed_keys_df.toDF(column), column, "left_semi"),
            )

        def get_known_keys(raw: RawTables, settings: Settings) -> DataFrame | None:
            return (
                allowed_keys_df
                if table == self.follows
                else self.awaits.known(filter_raw(raw), settings)
            )

        dependency = (
            RowDependency(self.awaits.key, get_known_keys) if self.follows else None
        )
        filtered_loader = replace(
            self,
            build=lambda raw, settings: self.build(filter_raw(raw), settings),
            awaits=dependency,
        )
        return replace(filtered_loader, in_time_order=False, build_gathered=None)

    def written(self, df: DataFrame) -> DataFrame:
        """Drop rows with a skip flag set and conform the rest to the table schema, as a write would."""
        for flag in self.skip_flags:
            df = df.where(~F.col(flag).eqNullSafe(True))
        return self.table.conform(df)


@dataclass(frozen=True)
class Job:
    """A single run that loads from a data directory into a store."""

    raw: RawTables
    store: Store
    settings: Settings

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        settings: Settings = DEFAULTS,
        cache: WorkTableCache | None = None,
    ) -> Self:
        """Create a job, validating the settings before any data is read."""
        settings.check()
        return cls(
            RawTables(spark, data_dir, settings, cache),
            Store(spark, store_dir),
            settings,
        )

    def run(self, loader: Loader, count_by: Sequence[Column] = ()) -> WriteReport:
        """Append the rows that the loader has not loaded yet."""
        table = loader.table
        # Assign the load ID first, so that if two jobs race for the same input only one can commit it.
        load = self.store.ledger.next_load(table.name, loader.name)
        if not (
            new_input := (
                self._new_input(loader) if loader.follows else (self.raw, {}, {})
            )
        ):
            log.info("%s: no new files", table.name)
            return WriteReport(table.name)
        raw, metadata, parts = new_input
        key_columns = (
            loader.identity if loader.follows else loader.identity or table.columns
        )
        needs_dedup = bool(key_columns) and self.store.holds(table)
        is_prepartitioned = bool(loader.build_gathered) and not needs_dedup
        built_df = new_df = (
            loader.build_gathered if is_prepartitioned else loader.build
        )(raw, self.settings)
        if needs_dedup:
            built_df = truncate_lineage(
                table.conform(new_df, *loader.skip_flags, *loader.count_flags)
            )
            new_df = self.store.unseen(table, built_df, key_columns)
        # Incremental loads track only their new rows; snapshot loads track the full current state.
        tracked_df = loader.written(
            new_df if loader.follows else self.store.unexpired(table, built_df)
        )
        if needs_dedup and not loader.follows:
            digests_df = tracked_df.select(row_digest(table, key_columns))
            metadata["identity"], parts[CURRENT] = key_columns, (
                digests_df.distinct() if loader.identity else digests_df
            )
        if count_by:
            partition_columns = [
                F.lit(load_id(load)).alias(LOAD_ID),
                F.to_date(table.time_column).alias(EVENT_DATE),
            ]
            parts[COUNTS] = tracked_df.groupBy(*partition_columns, *count_by).count()
        options = WriteOptions(
            loader.skip_flags,
            loader.count_flags,
            loader.in_time_order,
            is_prepartitioned,
        )
        return self.store.append(table, new_df, load, metadata, options, parts)

    def run_all(self, loaders: Sequence[Loader]) -> list[WriteReport]:
        """Run several loaders concurrently."""
        actions = [partial(self.run, loader) for loader in loaders]
        return gather_results(self.store.spark, actions, self.settings.parallel_writes)

    def stored(self, loader: Loader) -> DataFrame:
        """Read the loader's target table. For a snapshot loader, return only the current rows."""
        return (
            self.store.read(loader.table)
            if loader.follows
            else self.store.current(loader.table, loader.name)
        )

    def load(self, loader: Loader, *other_loaders: Loader) -> DataFrame:
        """Run the loaders and return the first one's ``stored`` rows, with up-to-date lookup columns."""
        is_stale = loader.relabel and self.store.holds(loader.table)
        self.run_all([loader, *other_loaders])
        stored_df = self.stored(loader)
        return (
            loader.table.conform(loader.relabel(stored_df, self.raw))
            if is_stale
            else stored_df
        )

    def _new_input(
        self, loader: Loader
    ) -> tuple[RawTables, dict, dict[str, DataFrame]] | None:
        """Return the raw tables, metadata and ledger parts for an incremental load, or ``None`` if nothing is new.

        The source table is limited to new rows and pending rows whose dependency is now resolved.
        """
        ledger = self.store.ledger
        source_name = loader.follows
        source_df = self.raw[loader.follows]
        new_files = ledger.unread(
            loader.table.name, loader.name, self.raw.files(source_name)
        )
        self._warn_of_changes(loader, new_files)
        filter_raw = (
            self.raw.polled_since_files
            if loader.with_later_polls
            else self.raw.only_files
        )
        new_df = filter_raw(source_name, new_files)[source_name]
        resolved_df = None
        parts = {}
        if loader.awaits:
            entries_df = ledger.last_part(
                PENDING, PENDING_SCHEMA, loader.table.name, loader.name
            )
            known_keys_df = loader.awaits.known(self.raw, self.settings)
            pending = PendingRows(
                loader.awaits.key, known_keys_df, entries_df, loader.unpack
            )
            resolved_df = pending.released(source_df)
            parts = (
                {}
                if known_keys_df is None
                else {PENDING: self.raw.shared(pending.remaining(new_df))}
            )
        if not new_files and resolved_df is None:
            return None
        input_df = (
            loader.unpack(new_df)
            if resolved_df is None
            else loader.unpack(new_df).unionByName(resolved_df)
        )
        return (
            self.raw.replacing(source_name, input_df),
            {"files": new_files, "filters": self.settings.filters},
            parts,
        )

    def _warn_of_changes(self, loader: Loader, new_files: Sequence[str]) -> None:
        """Warn if the filters or any loaded files changed since the last load, because files are not reprocessed."""
        table_name = loader.table.name
        if not (last_load := self.store.ledger.last_note(table_name, loader.name)):
            return
        if changed_filters := [
            key
            for key, value in self.settings.filters.items()
            if last_load["filters"].get(key) != value
        ]:
            log.warning(
                "%s: %s changed, but only new files are read",
                table_name,
                ", ".join(changed_filters),
            )
        modified = self.raw.files_modified_after(
            loader.follows, datetime.fromisoformat(last_load["finished_at"])
        )
        if changed := modified - set(map(path_of, new_files)):
            log.warning(
                "%s: %d files changed after they were loaded, such as %s",
                table_name,
                len(changed),
                min(changed),
            )
