"""Pack documents into training sequences with minimal padding, splitting only documents that exceed the capacity.

Run ``tokenize_and_chunk``, ``assign_chunks_to_sequences`` and ``assemble_sequences`` in that order. Packing is planned
globally from the chunk length histogram, and each chunk is assigned a slot by its rank among chunks of the same length.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.support.buffers import lengths_to_offsets
from signalyard.llm.support.workers import prepare_workers
from signalyard.llm.tokens.bpe import pack_ids, broadcast_codec
from signalyard.llm.tokens.fillings import PackingPattern, plan_packing_patterns
from signalyard.session import as_work_table

CAPACITY = 1024

# Bucket rows by dropping these low row ID bits, which caps each ranking window at about a million rows despite skew.
_LANE_BITS = 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    The first chunk holds the remainder. Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one chunk with only the end
    token. Each input row is a separate document, even if its ID is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    codec = broadcast_codec(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, doc_offsets = codec.value.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(chunk_counts)[doc_index]
            )
            end = (
                doc_lengths[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pack_ids(
                        np.insert(token_ids, doc_offsets[1:], end_id),
                        lengths_to_offsets(length),
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Only ``length`` is used, so drop any columns not needed downstream first. Sequences are numbered from 0 and filled
    contiguously from offset 0. Chunks of equal length get slots in input order, and duplicate rows get separate slots.
    Both columns are null if the length is null or not between 1 and ``capacity``. Empty input yields an empty result.
    """
    prepare_workers(chunks.sparkSession)
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    numbered = chunks.select(
        length.alias("length"),
        F.monotonically_increasing_id().alias("number"),
        F.struct("*"),
    )
    materialized = as_work_table(numbered.toDF("length", "number", "row"))
    bucketed = materialized.withColumn("lane", F.shiftright("number", _LANE_BITS))
    counts = as_work_table(bucketed.groupBy("length", "lane").count())
    histogram = counts.where("length > 0").groupBy("length").agg(F.sum("count"))
    slot_index = _SlotIndex(
        plan_packing_patterns(dict(histogram.collect()), capacity), capacity
    )

    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("number")) - 1
    )
    ranked = bucketed.join(
        counts.withColumn("earlier", base_rank), ["length", "lane"]
    ).withColumn("in_lane", rank)

    @F.arrow_udf("sequence_id long, offset long")
    def find_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return slot_index.find(lengths.to_numpy(), ranks.to_numpy())

    assigned = ranked.select(
        "row", find_slots("length", F.col("earlier") + F.col("in_lane")).alias("place")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("place.sequence_id"))
        .withField("offset", F.col("place.offset"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate assigned chunks into one row per sequence with ``sequence_id``, ``ids`` and chunk ``offsets``."""
    grouped = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


class _SlotIndex:
    """Index of a packing plan's slots, sorted by chunk length and stored as one run per length and pattern."""

    def __init__(self, pattern_counts: Counter[PackingPattern], capacity: int):
        runs_by_length = defaultdict(list)
        first_sequence = 0
        for pattern, num_sequences in pattern_counts.items():
            offset = 0
            for length, count in Counter(pattern).items():
                runs_by_length[length].append(
                    (length, first_sequence, offset, count, num_sequences * count)
                )
                offset += length * count
            first_sequence += num_sequences
        runs = [
            (0, 0, 0, 1, 0),
            *(
                run
                for length in sorted(runs_by_length)
                for run in runs_by_length[length]
            ),
        ]
        lengths, self._sequence, self._offset, self._each, slot_counts = np.array(
            runs, np.int64
        ).T
        self._run_start = lengths_to_offsets(slot_counts)
        self._length_start = self._run_start[
            np.searchsorted(lengths, np.arange(capacity + 1))
        ]

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.Array:
        """Look up each chunk's sequence ID and offset by length and rank within that length. Length 0 yields null."""
        slots = self._length_start[lengths] + ranks
        run = np.searchsorted(self._run_start[:-1], slots, side="right") - 1
        sequence_index, chunk_index = np.divmod(
            slots - self._run_start[run], self._each[run]
        )
        columns = [
            self._sequence[run] + sequence_index,
            self._offset[run] + chunk_index * lengths,
        ]
        return pa.StructArray.from_arrays(
            columns, ["sequence_id", "offset"], mask=pa.array(lengths == 0)
        )
