"""Run streaming queries from raw tables into stored tables with exactly-once semantics.

These queries keep no state in Spark. State is stored in tables, and each micro-batch reads only the date partitions
it needs. As a result, there is no cutoff for late data or deduplication, and memory use does not grow with history.
"""

import math
import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.session import truncate_lineage, gather_results
from signalyard.settings import SettingsError
from signalyard.sources.landed_files import FILE_READERS
from signalyard.sources.raw import raw_path, read_raw
from signalyard.storage.files import Folder
from signalyard.storage.ledger import LOAD_ID, load_id
from signalyard.storage.store import Store
from signalyard.storage.tables import EVENT_DATE, Table
from signalyard.storage.writing import CLUSTER_BY_DAY, WriteOptions

# By default, Spark ignores a newly added file whose modification time is over a week older than the newest file's.
UNLIMITED_FILE_AGE = "36500d"
_TABLE_COLUMN = "_table"
# PySpark initializes its callbacks on the first ``foreachBatch`` call, which is not thread-safe.
_FIRST_CALLBACK_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batching and source options for a stream.

    Attributes:
        every: Trigger interval for a long-running stream. ``None`` processes the available files and stops
            (catch-up mode).
        batches: Approximate number of micro-batches in catch-up mode.
        max_files_per_batch: Maximum number of files per micro-batch.
        landed_files: Directory or glob to read instead of the raw table, with gateway reports as text files or pages
            as JSON files.
    """

    every: timedelta | None = None
    batches: int = 3
    max_files_per_batch: int = 1000
    landed_files: str | None = None

    def check(self) -> None:
        """Raise a ``SettingsError`` listing every integer or duration option that is not positive."""
        errors = [
            f"{name} must be positive"
            for name, value in vars(self).items()
            if isinstance(value, int | timedelta) and value <= type(value)(0)
        ]
        if errors:
            raise SettingsError("; ".join(errors))


CATCH_UP = StreamOptions()


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def expand_dates(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each date by ``before`` days back and ``after`` days forward, within the supported date range."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def union_streams(inputs: Mapping[Table, DataFrame]) -> DataFrame:
    """Union streams, conforming each to its target table's schema and tagging it for ``Stream.remember``."""
    tagged = (
        table.conform(rows).withColumn(_TABLE_COLUMN, F.lit(table.name))
        for table, rows in inputs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


@dataclass(frozen=True)
class TableSnapshot:
    """A snapshot of a table immediately after a micro-batch was appended.

    Attributes:
        rows: All rows in the table, with ``event_date`` and an ``is_new`` flag marking rows from that micro-batch.
        new_days: The event dates of the new rows.
    """

    rows: DataFrame
    new_days: set[date]

    def on(self, days: Iterable[date]) -> DataFrame:
        """Return the rows for the given dates, pruning all other partitions."""
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days)) or "NULL"
        return self.rows.where(f"{EVENT_DATE} IN ({date_literals})").drop(EVENT_DATE)

    @property
    def new(self) -> DataFrame:
        """The rows appended by the micro-batch."""
        return self.rows.where("is_new").drop(EVENT_DATE, "is_new")


class Stream:
    """A named streaming query that resumes from its checkpoint in the store when rerun."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        name: str,
        options: StreamOptions,
    ):
        options.check()
        self.store = Store(spark, store_dir)
        self._options = options
        self._data_dir = data_dir
        self._name = name

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read a raw table as a file stream, selecting the given columns (all by default)."""
        spark = self.store.spark
        options = self._options
        projection = columns or ("*",)
        reader = spark.readStream.options(
            maxFilesPerTrigger=options.max_files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        if options.landed_files:
            if table not in FILE_READERS:
                raise SettingsError(f"landed_files cannot stand in for {table}")
            return FILE_READERS[table](reader, options.landed_files).select(*projection)

        rows = read_raw(spark, self._data_dir, table).select(*projection)
        url = raw_path(self._data_dir, table)
        if Folder(spark, self._data_dir).is_file(f"{table}.parquet"):
            url = self._split_for_replay(table, rows)
            rows = spark.read.schema(rows.schema).parquet(url, recursiveFileLookup=True)
        files_per_batch = math.ceil(len(rows.inputFiles()) / options.batches)
        if options.every is None and 0 < files_per_batch < options.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(rows.schema).parquet(url, recursiveFileLookup=True)

    def _split_for_replay(self, table: str, rows: DataFrame) -> str:
        """Copy a single-file table into several files, since one file cannot be monitored or split into batches.

        If the source file has since been replaced, only the rows missing from earlier copies are added.
        """
        spark = self.store.spark
        folder = self.store.folder
        replay_dir = f"_streams/{self._name}/{table}"
        version_dir = (
            f"{replay_dir}/{Folder(spark, self._data_dir).version(f'{table}.parquet')}"
        )
        if not folder.exists(version_dir):
            if folder.exists(replay_dir):
                existing_rows = spark.read.schema(rows.schema).parquet(
                    folder.url(replay_dir), recursiveFileLookup=True
                )
                rows = rows.exceptAll(existing_rows)
            with folder.publishing(version_dir) as staging_dir:
                rows_per_file = math.ceil(rows.count() / self._options.batches)
                rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    folder.url(staging_dir)
                )
        return folder.url(replay_dir)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch_id: int,
        options: WriteOptions = CLUSTER_BY_DAY,
    ) -> TableSnapshot:
        """Append a micro-batch idempotently, skipping the write if an earlier attempt already committed it."""
        store = self.store
        load_path = self.store.ledger.numbered(table.name, self._name, batch_id)
        if not store.folder.exists(load_path):
            store.append(table, rows, load_path, options=options)
        stored = (
            store.read_with_folders(table)
            .withColumn("is_new", F.col(LOAD_ID) == load_id(load_path))
            .drop(LOAD_ID)
        )
        partition_dirs = store.folder.glob(f"{load_path}/{EVENT_DATE}=[0-9]*")
        return TableSnapshot(
            stored,
            {date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs},
        )

    def append_unseen(
        self, table: Table, rows: DataFrame, batch_id: int
    ) -> TableSnapshot:
        """Deduplicate a micro-batch and append the rows that are not already in the table."""
        return self.append(
            table,
            self.store.unseen(table, table.conform(rows), table.columns).distinct(),
            batch_id,
        )

    def raise_once(self, table: Table, alerts: DataFrame, batch_id: int) -> None:
        """Append alerts not emitted by an earlier micro-batch, evaluating the expensive alert query only once."""
        self.append_unseen(
            table,
            truncate_lineage(alerts) if self.store.holds(table) else alerts,
            batch_id,
        )

    def remember(
        self, tables: Iterable[Table], batch: DataFrame, batch_id: int
    ) -> list[TableSnapshot]:
        """Split a ``union_streams`` micro-batch by target table and append the rows not already stored in each."""
        splits = {
            table: batch.where(F.col(_TABLE_COLUMN) == table.name) for table in tables
        }
        return gather_results(
            self.store.spark,
            [partial(self.append_unseen, *item, batch_id) for item in splits.items()],
        )

    def run(
        self,
        rows: DataFrame,
        on_batch: Callable[[DataFrame, int], object],
        on_idle: Callable[[], None] = lambda: None,
    ) -> None:
        """Call ``on_batch`` for each micro-batch until the stream catches up or, if ``every`` is set, is stopped.

        If ``every`` is set, ``on_idle`` is also called at that interval whether or not files arrive, but never
        concurrently with a micro-batch.
        """
        interval = self._options.every
        callback_lock = threading.Lock()

        def process_batch_with_lock(batch: DataFrame, batch_id: int) -> None:
            with callback_lock:
                on_batch(batch, batch_id)

        with _FIRST_CALLBACK_LOCK:
            writer = rows.writeStream.foreachBatch(process_batch_with_lock)
        writer = (
            writer.trigger(processingTime=_format_interval(interval))
            if interval
            else writer.trigger(availableNow=True)
        )
        query = writer.start(
            checkpointLocation=self.store.folder.url(
                f"_streams/{self._name}/checkpoint"
            )
        )
        try:
            while interval and not query.awaitTermination(interval.total_seconds()):
                with callback_lock:
                    on_idle()
            query.awaitTermination()
        finally:
            query.stop()
