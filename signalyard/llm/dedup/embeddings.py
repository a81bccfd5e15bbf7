"""Find near-duplicate embeddings by filtering candidates on binary codes and verifying them in double precision.

Only the codes are shuffled to the locality-sensitive hashing (LSH) buckets, where a similarity estimate and its
confidence bound prune nearly every pair. Full vectors are fetched only for the remaining candidate pairs. These are
stored as one bitmask per vector, so a group of near-duplicates never explodes into one row per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.dedup.binary_codes import CODE_COLUMNS, BinaryCodes
from signalyard.llm.dedup.crowds import SAMPLE_ROWS, DenseClusters
from signalyard.llm.support.buffers import (
    binary_array_to_matrix,
    matrix_to_binary_array,
    build_list_array,
    flatten_list_array,
)
from signalyard.llm.support.cells import CELL_KEYS, group_into_cells
from signalyard.llm.support.ids import deduplicate_by_key
from signalyard.llm.support.workers import prepare_workers
from signalyard.operators.graph import components, union_sets
from signalyard.operators.joins import join_lookup
from signalyard.session import as_work_table, leaves_one_table

_ENCODED_SCHEMA = (
    f"vec_id long, digest binary, crowd int, {CODE_COLUMNS}, keys array<int>"
)
_CANDIDATE_SCHEMA = (
    "bucket long, low int, high int, node long, copies long, partners binary"
)
_CONFIRMED_LINK_SCHEMA = "source long, target long, n_links long"
_ROWS_PER_BATCH = 256
# Larger inputs need more hash tables for the same recall. Processing them in passes bounds the size of each shuffle.
_TABLES_PER_PASS = 20


@leaves_one_table
def group_close_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_probability: float = 1e-5,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Two vectors are linked if their cosine similarity is
    at least ``threshold``. There are no false positives. A pair exactly at the threshold is missed with probability at
    most ``miss_probability`` regardless of input size, and more similar pairs far less often. ``component_id`` is the
    minimum id in the component, and that vector is flagged as ``kept``.

    Null, empty and zero vectors, and vectors with null or non-finite values, are never linked. Rows with a null id are
    never linked either, and are kept with a null ``component_id``. Vectors of different dimensions are not linked.
    Duplicate ids resolve to the vector that sorts first. Other columns are ignored; empty input produces empty output.

    Identical vectors are searched once. Buckets with more than ``block_rows`` distinct vectors are split across tasks.
    Members of a dense cluster covering about 1% or more of the rows are compared only with vectors outside it. Cluster
    centroids come from a sample of at most ``SAMPLE_ROWS`` vectors, which does not affect the resulting links.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    prepare_workers(embeddings.sparkSession)
    vectors = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    n_rows = max(vectors.count(), 1)
    sample = (
        vectors.select("embedding")
        .sample(min(SAMPLE_ROWS / n_rows, 1.0), seed)
        .limit(SAMPLE_ROWS)
        .toArrow()
    )
    clusters = DenseClusters.among(
        (matrix for _, matrix in _iter_valid_vectors(sample["embedding"])), threshold
    )
    key_bits = min(max(math.ceil(math.log2(2 * n_rows / block_rows)), 2), 31)
    search = _Search(threshold, miss_probability / 2, key_bits, seed, clusters)

    encoded = as_work_table(
        vectors.where("vec_id IS NOT NULL").mapInArrow(search.encode, _ENCODED_SCHEMA)
    )
    digest_groups = as_work_table(
        encoded.groupBy("digest").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    distinct = (
        encoded.drop("digest")
        .withColumnRenamed("vec_id", "node")
        .join(digest_groups.drop("digest"), "node")
    )
    passes = (
        _find_candidates(distinct, search, first_table, block_rows)
        for first_table in range(0, search.tables, _TABLES_PER_PASS)
    )
    candidates = reduce(DataFrame.union, passes)
    candidate_cells = candidates.join(
        vectors.withColumnRenamed("vec_id", "node"), "node"
    ).groupBy(*CELL_KEYS)
    verified_links = candidate_cells.applyInArrow(
        lambda cell: search.confirm(cell), _CONFIRMED_LINK_SCHEMA
    )
    links = as_work_table(
        verified_links.unionByName(_link_within_dense_clusters(distinct))
    )

    link_counts = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    node_components = link_counts.join(
        components(links.where("source != target")), "node"
    )
    assignments = digest_groups.join(node_components, "node", "left").select(
        "digest",
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    members = join_lookup(
        encoded.select("vec_id", "digest"),
        assignments.where("n_links > 0"),
        "digest",
        how="inner",
    )
    result = vectors.join(members, "vec_id", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.equal_null("vec_id", "component_id"))


def _link_within_dense_clusters(encoded: DataFrame) -> DataFrame:
    """Link each member to its cluster's minimum node. ``n_links`` counts all members except its exact duplicates."""
    members = encoded.where("crowd IS NOT NULL").select("crowd", "node", "copies")
    totals = members.groupBy("crowd").agg(
        F.min("node").alias("target"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: the sample size bounds the number of clusters.
    return members.join(F.broadcast(totals), "crowd").selectExpr(
        "node AS source", "target", "size - copies AS n_links"
    )


def _find_candidates(
    encoded: DataFrame, search: "_Search", first_table: int, block_rows: int
) -> DataFrame:
    """Generate near-duplicate candidates for one pass of hash tables, starting at ``first_table``."""
    keyed = encoded.select("*", F.posexplode("keys").alias("table", "key"))
    entries = keyed.where(
        F.col("table").between(first_table, first_table + _TABLES_PER_PASS - 1)
    ).withColumns(
        {
            "bucket": F.xxhash64("dims", "table", "key"),
            "earlier_keys": F.slice("keys", 1, F.col("table")),
        }
    )
    cells = group_into_cells(
        entries.drop("keys", "table", "key"), block_rows, crowd="crowd"
    )
    # Use a lambda: Spark would count a bound method's ``self`` as a parameter and also pass the grouping key.
    return as_work_table(
        cells.applyInArrow(lambda cell: search.screen(cell), _CANDIDATE_SCHEMA)
    )


@dataclass(frozen=True)
class _Search:
    """The executor-side steps of the LSH search: encoding, candidate filtering and verification.

    In each hash table, a vector's key holds the signs of ``key_bits`` random hyperplane projections. For a pair at the
    threshold, ``miss_probability`` bounds both the chance of sharing no key and that of failing the confidence bound.
    """

    threshold: float
    miss_probability: float
    key_bits: int
    seed: int
    crowds: DenseClusters

    @property
    def tables(self) -> int:
        collision_probability = (
            1 - math.acos(self.threshold) / math.pi
        ) ** self.key_bits
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the digest, dense cluster id, binary code and LSH keys of each valid vector."""
        for batch in batches:
            for indices, vectors in _iter_valid_vectors(batch["embedding"]):
                rng = np.random.default_rng(
                    [self.seed, vectors.shape[1], self.key_bits]
                )
                hash_bits = (
                    vectors
                    @ rng.standard_normal(
                        (vectors.shape[1], self.tables * self.key_bits)
                    )
                    > 0
                )
                keys = hash_bits.reshape(-1, self.key_bits) @ (
                    1 << np.arange(self.key_bits, dtype=np.int32)
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].take(indices),
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, vectors), pa.binary()
                        ),
                        "crowd": self.crowds.numbers(vectors),
                        **BinaryCodes.of(vectors, self.seed).columns(),
                        "keys": build_list_array(
                            keys, np.arange(len(indices) + 1) * self.tables
                        ),
                    }
                )

    def screen(self, cell: pa.Table) -> pa.Table:
        """Filter pairs on their codes, returning each candidate with a bitmask of its matches among later candidates.

        To avoid double counting, a pair is emitted only for the first hash table in which it collides, by the cell for
        its two blocks. Pairs within the same dense cluster are skipped.
        """
        cell = cell.sort_by("node")
        codes = BinaryCodes.from_columns(cell)
        signs = codes.corrected_signs()
        dequantized = codes.rounded()
        lower_bounds = codes.least_estimates(self.threshold, self.miss_probability)
        cluster_keys = pc.coalesce(
            cell["crowd"], pa.array(~np.arange(len(cell), dtype=np.int32))
        ).to_numpy()
        exclusion_keys = [
            cluster_keys,
            *flatten_list_array(cell["earlier_keys"])[0].reshape(len(cell), -1).T,
        ]
        if cell["low"][0] != cell["high"][0]:
            exclusion_keys.append(cell["block"].to_numpy())
        pair_mask = np.zeros((len(cell), len(cell)), bool)
        for start in range(0, len(cell), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            left, right = start + np.array(
                np.nonzero(
                    np.triu(
                        signs[batch] @ dequantized[start:].T
                        >= lower_bounds[batch, None],
                        1,
                    )
                )
            )
            for keys in exclusion_keys:
                keys_differ = keys[left] != keys[right]
                left = left[keys_differ]
                right = right[keys_differ]
            pair_mask[left, right] = True
        candidates = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
        bitmasks = matrix_to_binary_array(
            np.packbits(pair_mask[np.ix_(candidates, candidates)], axis=1)
        )
        return (
            cell.select([*CELL_KEYS, "node", "copies"])
            .take(candidates)
            .append_column("partners", bitmasks)
        )

    def confirm(self, cell: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact cosine, returning each linked vector's link count and union-find root."""
        cell = cell.sort_by("node")
        ((_, vectors),) = _iter_valid_vectors(cell["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        copy_counts = cell["copies"].to_numpy()
        pair_mask = np.unpackbits(
            binary_array_to_matrix(cell["partners"]), axis=1, count=len(cell)
        ).view(bool)
        n_links = np.zeros(len(cell), np.int64)
        roots = np.arange(len(cell))
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            neighbours = np.flatnonzero(pair_mask[i])
            neighbours = neighbours[
                vectors[neighbours] @ vectors[i] / (norms[neighbours] * norms[i])
                >= self.threshold
            ]
            n_links[i] += copy_counts[neighbours].sum()
            n_links[neighbours] += copy_counts[i]
            roots = union_sets(roots, np.full_like(neighbours, i), neighbours)
        nodes = cell["node"].to_numpy()
        return pa.table(
            {"source": nodes, "target": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _iter_valid_vectors(
    list_array: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 matrix of the finite, non-zero vectors, grouped by dimension.

    Each vector is scaled by a power of two to prevent norm overflow or underflow without changing cosine similarity.
    """
    values, offsets = flatten_list_array(list_array)
    lengths = np.diff(offsets)
    for dims in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == dims)
        vectors = values[offsets[indices, None] + np.arange(dims)].astype(np.float64)
        max_abs = np.abs(vectors).max(axis=1)
        if (is_valid := np.isfinite(max_abs) & (max_abs > 0)).any():
            yield indices[is_valid], np.ldexp(
                vectors[is_valid], -np.frexp(max_abs[is_valid, None])[1]
            )
