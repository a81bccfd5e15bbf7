"""Tracking of rows that cannot be loaded until their parent item, run or workspace arrives.

Their source files are still marked as processed. To avoid losing these rows, each load records the source file and
dependency key of every pending row. The next load rereads the rows whose key has since become known.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import semi_join, anti_join
from signalyard.settings import Settings
from signalyard.sources.raw import RawTables

PENDING = "waiting"
PENDING_SCHEMA = "source_file string, awaited string"
_ENTRY_COLUMNS = ("source_file", "awaited")
_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class RowDependency:
    """A source row's dependency on a key that may arrive late. The loader must not emit output for pending rows.

    Attributes:
        key: SQL expression for the string key that a row depends on. Rows with a null key are never pending.
        known: Returns the available keys as a single-column DataFrame, or ``None`` if all keys count as available.
    """

    key: str
    known: Callable[[RawTables, Settings], DataFrame | None]


@dataclass(frozen=True)
class PendingRows:
    """A loader's pending rows during a single load.

    Attributes:
        key: See ``RowDependency``.
        known: See ``RowDependency``.
        entries: The pending entries recorded by the previous load, if any.
        unpack: Transforms raw rows into rows on which the key can be evaluated.
    """

    key: str
    known: DataFrame | None
    entries: DataFrame | None
    unpack: Callable[[DataFrame], DataFrame]

    def released(self, source_df: DataFrame) -> DataFrame | None:
        """Return the unpacked rows whose dependency is now resolved, or ``None``. Only their source files are read."""
        if self.entries is None:
            return None
        resolved_df = self.entries
        if self.known is not None:
            resolved_df = semi_join(resolved_df, self.known.toDF("awaited"), "awaited")
        if not (
            files := [
                file
                for (file,) in resolved_df.select("source_file").distinct().collect()
            ]
        ):
            return None
        return (
            self._keyed(source_df.where(F.col(_FILE_PATH_COLUMN).isin(files)))
            .join(resolved_df, list(_ENTRY_COLUMNS), "left_semi")
            .drop(*_ENTRY_COLUMNS)
        )

    def remaining(self, new_df: DataFrame) -> DataFrame:
        """Return the entries still pending after this load: previous and new entries whose key is not in ``known``."""
        entries_df = self._keyed(new_df).select(*_ENTRY_COLUMNS).dropna().distinct()
        if self.entries is not None:
            entries_df = entries_df.unionByName(self.entries)
        return anti_join(entries_df, self.known.toDF("awaited"), "awaited")

    def _keyed(self, df: DataFrame) -> DataFrame:
        return self.unpack(
            df.withColumn("source_file", F.col(_FILE_PATH_COLUMN))
        ).withColumn("awaited", F.expr(self.key))
