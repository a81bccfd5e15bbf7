import math

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm.dedup.binary_codes import BinaryCodes
from signalyard.llm.dedup.crowds import DenseClusters
from signalyard.llm.dedup.embeddings import group_close_vectors
from signalyard.llm.queries import EMBEDDING_GROUPS_SQL, embedding_groups
from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows, make_df, collect_rows, run_sql

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_vector_with_similarity(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_estimates_are_unbiased_and_satisfy_confidence_bound():
    base_vector = np.eye(33)[0]
    pair = np.array(
        [
            base_vector,
            make_vector_with_similarity(base_vector, 0.8, np.random.default_rng(0)),
        ]
    )
    codes = [
        BinaryCodes.from_columns(pa.table(BinaryCodes.of(pair, seed).columns()))
        for seed in range(2000)
    ]
    estimates = np.array(
        [
            pair_codes.corrected_signs()[0] @ pair_codes.rounded()[1]
            for pair_codes in codes
        ]
    )
    assert abs(estimates.mean() - 0.8) < 3 * estimates.std() / math.sqrt(len(codes))
    assert (
        np.mean(
            estimates
            < [pair_codes.least_estimates(0.8, 0.05)[0] for pair_codes in codes]
        )
        <= 0.05
    )


def test_confidence_bound_prunes_nearly_all_unrelated_pairs():
    codes = BinaryCodes.of(np.random.default_rng(0).standard_normal((1000, 64)), 0)
    is_candidate = (
        codes.corrected_signs() @ codes.rounded().T
        >= codes.least_estimates(0.95, 1e-5)[:, None]
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1010


@pytest.mark.parametrize(("block_rows", "tables_per_pass"), [(2048, 20), (60, 6)])
def test_neighbour_counts_and_groups_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, block_rows, tables_per_pass
):
    monkeypatch.setattr(
        "signalyard.llm.dedup.embeddings._TABLES_PER_PASS", tables_per_pass
    )
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((300, 48)))
    vectors += [
        3 * make_vector_with_similarity(vector, rng.uniform(0.945, 0.955), rng)
        for vector in vectors[:150]
    ]
    vectors += [
        make_vector_with_similarity(vectors[0], 0.975, rng) for _ in range(250)
    ] + [vectors[1]] * 100
    for _ in range(30):
        vectors.append(make_vector_with_similarity(vectors[-1], 0.96, rng))
    # Add two adjacent dense clusters, each with duplicate members and some vectors just outside its boundary.
    for centre in (vectors[2], make_vector_with_similarity(vectors[2], 0.94, rng)):
        vectors += [
            make_vector_with_similarity(centre, rng.uniform(0.98, 1), rng)
            for _ in range(200)
        ] + [centre] * 3
    embeddings = rng.permutation(np.array(vectors, np.float32))
    unit_vectors = embeddings / np.linalg.norm(
        embeddings.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = reference_connected_components(
        range(len(embeddings)), np.argwhere(adjacency).tolist()
    )
    result = group_close_vectors(
        make_df(spark, VECTORS_SCHEMA, enumerate(embeddings.tolist())),
        block_rows=block_rows,
    )
    assert collect_rows(result) == [
        (i, adjacency[i].sum() - 1, groups[i], groups[i] == i) for i in sorted(groups)
    ]


def test_dense_cluster_includes_close_vectors_and_all_pairs_meet_threshold():
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(3)
    cosines = np.linspace(0.9, 1, 500)
    vectors = np.array(
        [make_vector_with_similarity(centre, cosine, rng) for cosine in cosines]
    )
    is_member = (
        DenseClusters.among([vectors[-100:]], 0.95)
        .numbers(vectors)
        .is_valid()
        .to_numpy(zero_copy_only=False)
    )
    assert (
        is_member[cosines > 0.992].all()
        and 0.95 <= (vectors[is_member] @ vectors[is_member].T).min() < 0.96
    )


def test_sample_embedding_groups_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        embedding_groups(spark, corpus_dir).toArrow(),
        run_sql(EMBEDDING_GROUPS_SQL, corpus_dir),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [3e38, 3e38]),
        (22, [1e-44, 1e-44]),
        (23, [1.0, 1.0, 0.0]),
    ]
    rows += [(24, [2.0]), (25, [7.0]), (25, [8.0]), (26, [-1.0]), (None, [1.0, 1.0])]
    result = group_close_vectors(
        make_df(
            spark, f"{VECTORS_SCHEMA}, node string", [(*row, "clash") for row in rows]
        )
    )
    singleton_rows = [
        (vec_id, 0, vec_id, True) for vec_id in (None, *range(12), 23, 26)
    ]
    grouped_rows = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert sorted(collect_rows(result), key=str) == sorted(
        singleton_rows + grouped_rows, key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(group_close_vectors(make_df(spark, VECTORS_SCHEMA, []))) == []
