"""Split records into batches bounded by record count or total size."""

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from signalyard.operators.ordered import SLICE_ID, sort_into_slices, with_row_numbers
from signalyard.session import truncate_lineage, ship_library

# Number of underfilled bins to repack per task.
BINS_PER_REPACK = 256


def batch_number_for_position(position: Column, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based record ``position``."""
    return F.call_function("div", position - 1, F.lit(batch_size)) + 1


def pack_by_count(df: DataFrame, order_by: Sequence[str], batch_size: int) -> DataFrame:
    """Add ``position`` and ``batch_number`` columns for consecutive fixed-size batches, sorted by ``order_by``."""
    return with_row_numbers(df, order_by, "position").withColumn(
        "batch_number", batch_number_for_position(F.col("position"), batch_size)
    )


def pack_into_bins(df: DataFrame, size_col: str, capacity: int) -> DataFrame:
    """Bin-pack rows in arbitrary order, returning ``bin_id``, ``bin_size`` and a ``records`` array per bin.

    A bin exceeds ``capacity`` only if it holds a single record, and at most one bin is less than half full. Each task
    packs its own partition, so only the few underfilled bins are shuffled for repacking.
    """
    packed_dfs = []
    for pass_number in itertools.count():
        is_underfilled = 2 * F.col("bin_size") < capacity
        observation = Observation()
        bin_id = F.format_string(
            f"p{pass_number}-%012x", F.monotonically_increasing_id()
        )
        filled_df = _fill_bins(df, size_col, capacity).withColumn("bin_id", bin_id)
        bins_df = truncate_lineage(
            filled_df.observe(observation, F.count_if(is_underfilled).alias("sparse"))
        )
        underfilled_count = observation.get["sparse"]
        if underfilled_count <= 1:
            return reduce(DataFrame.union, packed_dfs, bins_df)
        packed_dfs.append(bins_df.where(~is_underfilled))
        df = (
            bins_df.where(is_underfilled)
            .select(F.inline("records"))
            .repartition(math.ceil(underfilled_count / BINS_PER_REPACK))
        )


def _fill_bins(df: DataFrame, size_col: str, capacity: int) -> DataFrame:
    def build_bins(
        records: pa.RecordBatch, offsets: np.ndarray, boundaries: list[int]
    ) -> pa.RecordBatch:
        record_lists = pa.ListArray.from_arrays(boundaries, records.to_struct_array())
        return pa.record_batch(
            {"bin_size": np.diff(offsets[boundaries]), "records": record_lists}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bin = []
        for batch in batches:
            records = pa.concat_batches([*open_bin, batch])
            offsets = np.append(0, records[size_col].to_numpy().cumsum(dtype="int64"))
            overflow_indices = (
                offsets.searchsorted(offsets + capacity, side="right") - 1
            )
            boundaries = [0]
            while (
                boundary := max(overflow_indices[boundaries[-1]], boundaries[-1] + 1)
            ) < len(records):
                boundaries.append(int(boundary))
            yield build_bins(records, offsets, boundaries)
            open_bin = [records.slice(boundaries[-1])]
        if open_bin:
            yield build_bins(records, offsets, [boundaries[-1], len(records)])

    schema = (
        StructType()
        .add("bin_size", LongType())
        .add("records", ArrayType(df.schema.toNullable()))
    )
    return df.mapInArrow(pack_partition, schema)


def pack_in_order(
    df: DataFrame, key_col: str, order_by: Sequence[str], size_col: str, limit: int
) -> DataFrame:
    """Add a 1-based ``batch_number`` within each key by greedily packing records in order.

    A record starts a new batch if it would push the current one over ``limit``. Although this rule is sequential, a key
    need not be processed by a single task: each slice computes its state transition for every possible incoming fill
    level, the transitions are chained to get each slice's carryover, and all slices then assign batch numbers in
    parallel. Rows are shuffled once, and only the key and size columns, which must not be null, are sent to Python.
    """
    ship_library(df.sparkSession)
    sliced_df = sort_into_slices(df, [key_col, *order_by])
    carryover_df = _compute_slice_carryover(
        _compute_slice_transitions(sliced_df, key_col, size_col, limit), key_col, limit
    )
    # Safe to broadcast: at most two carryover rows per shuffle partition. A key without one starts a new batch.
    joined_df = sliced_df.join(
        F.broadcast(carryover_df), [SLICE_ID, key_col], "left"
    ).fillna({"_fill": limit + 1, "_batches": 0})

    @F.pandas_udf("int")
    def assign_batch_numbers(
        chunks: Iterator[tuple[pd.Series, ...]],
    ) -> Iterator[pd.Series]:
        last_key, fill_level, batch_count = None, 0, 0
        for keys, sizes, carryover_fills, carryover_batch_counts in chunks:
            if keys.iloc[0] != last_key:
                fill_level = carryover_fills.iloc[0]
                batch_count = carryover_batch_counts.iloc[0]
            group_ids = (keys != keys.shift()).cumsum().to_numpy()
            is_start, fill_level = _find_batch_starts(
                group_ids, sizes.to_numpy("int64"), fill_level, limit
            )
            batch_numbers = pd.Series(is_start).groupby(
                group_ids
            ).cumsum() + batch_count * (group_ids == 1)
            last_key = keys.iloc[-1]
            batch_count = batch_numbers.iloc[-1]
            yield batch_numbers

    # The UDF depends on preceding rows, so the optimizer must not push a filter or limit below it.
    batch_number = assign_batch_numbers.asNondeterministic()(
        key_col, size_col, "_fill", "_batches"
    )
    return joined_df.select(*df.columns, batch_number.alias("batch_number"))


def _find_batch_starts(
    group_ids: np.ndarray, sizes: np.ndarray, initial_fill: int, limit: int
) -> tuple[np.ndarray, int]:
    """Return a mask of batch starts and the last batch's fill level. The first group resumes from ``initial_fill``.

    Each candidate start points to the start of the next batch, and that chain is marked by pointer doubling.
    """
    end_offsets = sizes.cumsum()
    record_count = len(sizes)
    group_ends = group_ids.searchsorted(group_ids, side="right")
    overflow_indices = end_offsets.searchsorted(
        end_offsets - sizes + limit, side="right"
    )
    next_start = np.append(
        overflow_indices.clip(np.arange(record_count) + 1, group_ends), record_count
    )
    is_start = np.zeros(record_count + 1, bool)
    is_start[
        min(end_offsets.searchsorted(limit - initial_fill, side="right"), group_ends[0])
    ] = True
    for _ in range(record_count.bit_length()):
        is_start[next_start[is_start]] = True
        next_start = next_start[next_start]
    start_indices = np.flatnonzero(is_start[:record_count])
    return is_start[:record_count], (
        sizes[start_indices[-1] :].sum()
        if len(start_indices)
        else initial_fill + end_offsets[-1]
    )


def _compute_slice_transitions(
    sliced_df: DataFrame, key_col: str, size_col: str, limit: int
) -> DataFrame:
    """Compute state transitions for each slice's first and last key, the only keys that can span slices.

    Each row describes a record that could be the first to start a batch, with the number of batches ``opened`` and the
    final ``fill``. ``reach`` is the cumulative size through that record, which starts a batch if the carried-over batch
    has less remaining capacity than that.
    """

    def compute_key_transitions(sizes: np.ndarray) -> pd.DataFrame:
        end_offsets = sizes.cumsum()
        indices = np.arange(len(sizes))
        start_offsets = end_offsets - sizes
        next_start = np.maximum(
            indices + 1, end_offsets.searchsorted(start_offsets + limit, side="right")
        )
        has_next = next_start < len(sizes)
        # Traverse all chains of batch starts at once using pointer doubling.
        last_start = np.where(has_next, next_start, indices)
        extra_batches = has_next.astype("int64")
        for _ in range(len(sizes).bit_length()):
            last_start, extra_batches = (
                last_start[last_start],
                extra_batches + extra_batches[last_start],
            )
        transitions = pd.DataFrame(
            {
                "reach": end_offsets,
                "opened": extra_batches + 1,
                "fill": end_offsets[-1] - start_offsets[last_start],
            }
        )
        # Among records with the same reach, all but the first have size zero and cannot be the first to overflow.
        return (
            transitions[start_offsets <= limit]
            .drop_duplicates("reach")
            .drop_duplicates(["opened", "fill"], keep="last")
        )

    def summarize_slice(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes_by_key = {}
        for chunk in chunks:
            for boundary_key in chunk[key_col].iloc[[0, -1]].unique():
                sizes_by_key.setdefault(boundary_key, []).append(
                    chunk.loc[chunk[key_col] == boundary_key, size_col].to_numpy(
                        "int64"
                    )
                )
            for interior_key in list(sizes_by_key)[1:-1]:
                del sizes_by_key[interior_key]
        for boundary_key, size_arrays in sizes_by_key.items():
            yield compute_key_transitions(np.concatenate(size_arrays)).assign(
                **{SLICE_ID: chunk[SLICE_ID].iloc[0], key_col: boundary_key}
            )

    schema = f"reach bigint, opened bigint, fill bigint, {sliced_df.select(SLICE_ID, key_col).schema.toDDL()}"
    return sliced_df.select(SLICE_ID, key_col, size_col).mapInPandas(
        summarize_slice, schema
    )


def _compute_slice_carryover(
    transitions_df: DataFrame, key_col: str, limit: int
) -> DataFrame:
    """Compute the batch count and last-batch fill level carried over from earlier slices, per key and slice.

    Transitions are streamed in sorted order, so a task keeps only its output in memory.
    """

    def accumulate_carryover(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for chunk in chunks for row in chunk.itertuples(index=False, name=None)
        )
        carryover_rows = []
        for key, key_rows in itertools.groupby(rows, itemgetter(0)):
            fill_level, batch_count = limit + 1, 0
            for slice_id, slice_rows in itertools.groupby(key_rows, itemgetter(1)):
                carryover_rows.append((key, slice_id, fill_level, batch_count))
                for _, _, cumulative_size, batches_opened, final_fill in slice_rows:
                    if fill_level + cumulative_size > limit:
                        fill_level = final_fill
                        batch_count = batch_count + batches_opened
                        break
                else:
                    fill_level += cumulative_size
        yield pd.DataFrame(
            carryover_rows, columns=[key_col, SLICE_ID, "_fill", "_batches"]
        )

    sorted_df = transitions_df.repartition(key_col).sortWithinPartitions(
        key_col, SLICE_ID, "reach"
    )
    schema = f"{transitions_df.select(key_col, SLICE_ID).schema.toDDL()}, _fill bigint, _batches bigint"
    return sorted_df.select(key_col, SLICE_ID, "reach", "opened", "fill").mapInPandas(
        accumulate_carryover, schema
    )
