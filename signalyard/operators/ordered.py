"""Compute row numbers, running totals and lag values over groups that are too large for one task.

A window partitioned by key sends all rows for a key to one task. This module instead range-partitions rows by key and
sort order into evenly sized *slices*, so a hot key spans many tasks. Each window is evaluated within a slice, then
combined with the key's aggregate over preceding slices, computed from one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalyard.session import truncate_lineage

SLICE_ID = "_slice"
_PRECEDING = "_earlier"
_WHOLE = "_whole"

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def sort_into_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows into one slice per partition, adding the partition ID as ``SLICE_ID``.

    Ties are ordered arbitrarily. The input partition ID is appended to the range key so that even large groups of ties
    can be split. Range boundaries are sampled, so the result is checkpointed to keep them the same for all consumers.
    """
    partitioned = df.withColumn(SLICE_ID, F.spark_partition_id()).repartitionByRange(
        *order_by, SLICE_ID
    )
    return truncate_lineage(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            SLICE_ID, F.spark_partition_id()
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers ordered by ``order_by``. Shuffles rows once and collects one count per slice."""
    sliced = sort_into_slices(df, order_by)
    counts = dict(sliced.groupBy(SLICE_ID).count().collect())
    offsets = list(
        accumulate(
            (counts.get(slice_id, 0) for slice_id in range(max(counts, default=0))),
            initial=1,
        )
    )
    return sliced.withColumn(
        output_col, F.get(F.lit(offsets), SLICE_ID) + row_index_in_partition()
    ).drop(SLICE_ID)


@dataclass(frozen=True)
class OrderedRows:
    """Builder for adding window columns to rows with a fixed order within each key. Keys must not be null.

    Attributes:
        sliced: Rows with their slice ID, used to compute per-slice aggregates.
        placed: The same rows explicitly partitioned by slice, so the planner can reuse that partitioning for windows.
    """

    sliced: DataFrame
    placed: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Sort ``df`` into slices. The input should contain only the required columns."""
        sliced = sort_into_slices(df, [*keys, *order_by])
        return cls(
            sliced,
            sliced.repartitionById(max(sliced.rdd.getNumPartitions(), 1), SLICE_ID),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.sliced.drop(SLICE_ID)

    def with_running_total(self, output_col: str, value: Column | str) -> Self:
        """Add the cumulative sum of ``value`` per key, including the current row. ``value`` must not be null."""
        local_sum = F.sum(value).over(
            self._in_slice().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._with_columns(
            {output_col: local_sum + F.zeroifnull(_PRECEDING)}, F.sum(value), F.sum
        )

    def with_position(self, output_col: str, group_size: str) -> Self:
        """Add the 1-based row number within each key as ``output_col`` and the key's row count as ``group_size``."""
        columns = {
            output_col: F.row_number().over(self._in_slice())
            + F.zeroifnull(_PRECEDING),
            group_size: F.coalesce(
                _WHOLE, F.count("*").over(Window.partitionBy(SLICE_ID, *self.keys))
            ),
        }
        return self._with_columns(columns, F.count("*"), F.sum)

    def with_previous(self, output_col: str, *columns: str) -> Self:
        """Add a struct of the previous row's ``columns``, which is null only for the first row of each key."""
        values = F.struct(*columns)
        previous = F.coalesce(F.lag(values).over(self._in_slice()), _PRECEDING)
        return self._with_columns(
            {output_col: previous}, F.max_by(values, F.struct(*self.order)), F.last
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE_ID, *self.keys).orderBy(*self.order)

    def _with_columns(
        self,
        columns: dict[str, Column],
        slice_agg: Column,
        combine: Callable[[str], Column],
    ) -> Self:
        """Add columns that may reference the cross-slice aggregates ``_PRECEDING`` and ``_WHOLE``.

        These combine ``slice_agg`` over a key's preceding slices and over all its slices, respectively. Both are null
        for a key contained in a single slice.
        """
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_ID)
        all_slices = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        summaries = self.sliced.groupBy(SLICE_ID, *self.keys).agg(
            slice_agg.alias("summary")
        )
        cross_slice_aggs = summaries.select(
            SLICE_ID,
            *self.keys,
            combine("summary")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(_PRECEDING),
            F.when(
                F.count("*").over(all_slices) > 1, combine("summary").over(all_slices)
            ).alias(_WHOLE),
        ).where(F.isnotnull(_WHOLE))
        # Only a slice's first and last keys can span slices, so this broadcasts at most two rows per shuffle partition.
        joined = self.placed.join(
            F.broadcast(cross_slice_aggs), [SLICE_ID, *self.keys], "left"
        )
        result = joined.withColumns(columns).drop(_PRECEDING, _WHOLE)
        return replace(self, sliced=result, placed=result)
