"""Find near-duplicate texts using SimHash fingerprints and a binary trie self-join.

Allowing the full Hamming distance from the root would pair nearly every subtree with every other. Instead, the bits
are treated as a ring of ``max_distance + 1`` segments. From some starting segment, two matching fingerprints differ in
no bits of the first segment, in at most one bit of the first two, and so on (Qin and Xiao, "Pigeonring", 2018). One
trie is built per starting segment. Its top levels must match exactly, so its subtrees are joined in separate tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.dedup.trie import KEY_BITS, BinaryTrie
from signalyard.llm.support.cells import group_into_cells
from signalyard.llm.support.ids import deduplicate_by_key
from signalyard.llm.support.workers import prepare_workers
from signalyard.operators.graph import components, union_sets
from signalyard.operators.joins import join_lookup
from signalyard.session import as_work_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 500_000
_HASH_SEED = 42
_VOTES_PER_BATCH = 2**16 - 1


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into connected components of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` (64 bits, as a long) and ``component_id``. Text is lowercased and split on
    whitespace, both ASCII-only. Each shingle of ``shingle_words`` words is hashed with XXH64 and weighted by frequency;
    a shorter text is a single shingle. A fingerprint bit is set if a strict majority of the hashes have it, so ties
    give 0. Documents within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum id in
    the component.

    Null and blank texts have fingerprint 0 and are linked as usual. Duplicate ids resolve to the text that sorts first.
    Rows with a null id are never linked and have a null ``component_id``. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    return _fingerprint_and_group(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"),
        shingle_words,
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document per ``group_near_duplicates`` group and all null-id rows, with all their columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = (
        _fingerprint_and_group(docs, shingle_words, max_distance)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    duplicates = as_work_table(duplicates)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    fingerprints = texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(as_work_table(fingerprints), max_distance)


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = b"".join(
            _compute_simhash(text or b"", shingle_words)
            for text in batch["text"].to_pylist()
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, np.int64)}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(KEY_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _VOTES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, KEY_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with one ``fingerprint`` per unique ``doc_id``.

    Fingerprints are deduplicated before the tries are built. Subtrees with more than ``block_rows`` fingerprints are
    split further, and each task emits only a spanning forest of the links it finds.
    """
    if not 0 <= max_distance < KEY_BITS // 2:
        raise ValueError(f"the distance must lie between 0 and {KEY_BITS // 2 - 1}")
    by_fingerprint = fingerprints.where("doc_id IS NOT NULL").groupBy("fingerprint")
    leaves = as_work_table(
        by_fingerprint.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    node_components = components(
        as_work_table(_find_spanning_links(leaves, max_distance, block_rows))
    )
    duplicates = join_lookup(leaves, node_components, "node").where(
        "copies > 1 OR component != node"
    )
    canonical_ids = duplicates.select(
        "fingerprint", F.coalesce("component", "node").alias("first_id")
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("first_id", "doc_id"))
    return join_lookup(fingerprints, canonical_ids, "fingerprint").select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def _find_spanning_links(
    leaves: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    spark = prepare_workers(leaves.sparkSession)
    n_segments = max_distance + 1
    segment_starts = [KEY_BITS * segment // n_segments for segment in range(n_segments)]
    n_subtrees = max(
        2 * leaves.count() / block_rows,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2,
    )
    prefix_bits = min(math.ceil(math.log2(n_subtrees)), KEY_BITS // n_segments)
    rotated = leaves.withColumn("start", F.explode(F.lit(segment_starts))).selectExpr(
        "node",
        "start",
        f"shiftleft(fingerprint, start) | shiftrightunsigned(fingerprint, {KEY_BITS} - start) AS key",
    )
    subtree_id = F.shiftrightunsigned("key", KEY_BITS - prefix_bits) * KEY_BITS + F.col(
        "start"
    )

    def join_subtree(cell: pa.Table) -> pa.Table:
        keys = cell["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        nodes = cell["node"].to_numpy()[order]
        roots = np.arange(len(keys))
        for left, right in BinaryTrie(keys[order]).close_pairs(
            _error_budget(segment_starts, cell["start"][0].as_py())
        ):
            roots = union_sets(roots, left, right)
        is_non_root = nodes != nodes[roots]
        return pa.table(
            {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
        )

    cells = group_into_cells(rotated.withColumn("bucket", subtree_id), block_rows)
    return cells.applyInArrow(join_subtree, "source long, target long")


def _error_budget(segment_starts: list[int], first_start: int) -> np.ndarray:
    """Return the maximum Hamming distance at each depth: one bit per segment the prefix overlaps after the first."""
    later_starts = sorted((start - first_start) % KEY_BITS for start in segment_starts)[
        1:
    ]
    return np.searchsorted(later_starts, np.arange(KEY_BITS + 1))
