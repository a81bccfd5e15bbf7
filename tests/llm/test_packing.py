import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from signalyard.llm.queries import packed_documents, read_table
from signalyard.llm.tokens.fillings import plan_packing_patterns
from signalyard.llm.tokens.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import make_df, collect_rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for seq_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[seq_id] and offset + length <= capacity
        sequence_lengths[seq_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 7, 50, 1024])
def test_plan_uses_each_chunk_once_and_is_no_worse_than_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(25):
        max_length = rng.randint(1, capacity)
        lengths = [rng.randint(1, max_length) for _ in range(rng.randrange(120))]
        plan = plan_packing_patterns(Counter(lengths), capacity)
        assert sorted(
            length for pattern in plan.elements() for length in pattern
        ) == sorted(lengths)
        assert all(sum(pattern) <= capacity for pattern in plan)
        assert plan.total() <= best_fit_decreasing(lengths, capacity)


def test_pair_and_triple_packing_beats_best_fit_at_large_counts():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert best_fit_decreasing(list(Counter(counts).elements()), 100) == 11
    plan = plan_packing_patterns(
        {length: count * 10**10 for length, count in counts.items()}, 100
    )
    assert plan == {(51, 26, 23): 6 * 10**10, (27, 27, 23, 23): 3 * 10**10}


def test_query_chunks_and_packs_sample_corpus(
    spark, corpus_dir, library_tokenizer, as_on_a_cluster
):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = [*library_tokenizer.encode(text).ids, 2]
        start = 0
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, chunk_index, start, end - start, checksum))
            start = end
    packed_df = packed_documents(spark, corpus_dir)
    assert (
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = [row[3] for row in expected]
    assert (
        math.ceil(sum(lengths) / 1024)
        <= count_gapless_sequences(packed_df, 1024)
        <= best_fit_decreasing(lengths, 1024)
    )


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer_file, library_tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, "b"),
        (5, "b"),
        (None, "c"),
        (6, generate_text(1, 20_000)),
    ]
    docs = make_df(
        spark, f"{DOCS_SCHEMA}, length string", [(*row, "clash") for row in rows]
    )
    packed_df = assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer_file, end_id=9, capacity=16), 16
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    recovered = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, _, seq_id, offset, length in collect_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        recovered[doc_id] += struct.unpack_from(
            f"<{length}I", sequences[seq_id], 4 * offset
        )
    for doc_id, text in rows:
        expected[doc_id] += [*library_tokenizer.encode(text or "").ids, 9]
    assert recovered == expected
    assert collect_rows(
        packed_df.where("doc_id IN (3, 4)"), "doc_id", "start", "length"
    ) == [(3, 0, 16), (4, 0, 1), (4, 1, 16)]


def test_ranks_skewed_lengths_across_partitions_and_leaves_invalid_lengths_unassigned(
    spark,
):
    rows = [(length, "clash") for length in [3] * 3000 + [1] * 1000 + [None, 0, 11]]
    packed_df = assign_chunks_to_sequences(
        make_df(spark, "length long, offset string", rows).repartition(7), 10
    )
    assert (
        count_gapless_sequences(packed_df.where("sequence_id IS NOT NULL"), 10) == 1000
    )
    assert collect_rows(packed_df.where("sequence_id IS NULL"), "length", "offset") == [
        (None, None),
        (0, None),
        (11, None),
    ]


def test_empty_input_returns_no_chunks(spark, tokenizer_file):
    assert (
        collect_rows(
            assign_chunks_to_sequences(
                tokenize_and_chunk(make_df(spark, DOCS_SCHEMA, []), tokenizer_file, 2)
            )
        )
        == []
    )
