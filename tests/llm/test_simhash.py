import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from signalyard.llm.dedup.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from signalyard.llm.dedup.trie import BinaryTrie
from signalyard.llm.queries import read_table, simhash_groups
from tests.llm.support import DOCS_SCHEMA, generate_text, reference_connected_components
from tests.support import make_df, collect_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def generate_clustered_keys(count: int) -> list[int]:
    rng, keys = random.Random(3), [0, 2**64 - 1]
    while len(keys) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([0, 1, 3, 4, 4, 4, 5, 5, 32]))
        )
        keys.append(rng.choice(keys) ^ flip_mask)
    return keys


def test_trie_join_finds_each_pair_within_hamming_distance_once():
    keys = sorted(set(generate_clustered_keys(700)))
    batches = BinaryTrie(np.array(keys, np.uint64)).close_pairs(np.full(65, 4))
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(keys)), 2)
        if (keys[a] ^ keys[b]).bit_count() <= 4
    ]


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(4, 10_000), (4, 150), (0, 10_000), (7, 10_000)]
)
def test_groups_match_brute_force_regardless_of_trie_partitioning(
    spark, distance, block_rows
):
    fingerprints = dict(enumerate(generate_clustered_keys(1500)))
    signed_rows = zip(
        fingerprints,
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist(),
    )
    groups = group_fingerprints(
        make_df(spark, "doc_id long, fingerprint long", signed_rows),
        distance,
        block_rows,
    )
    assert dict(collect_rows(groups, "doc_id", "component_id")) == reference_groups(
        fingerprints, distance
    )


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir, as_on_a_cluster):
    texts = dict(
        collect_rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(reference_groups(fingerprints).items())
    ]
    assert collect_rows(simhash_groups(spark, corpus_dir)) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


def test_handles_short_empty_and_very_long_texts_and_tied_bits(spark):
    texts = [
        None,
        "",
        " \t\x0b\n",
        "One",
        "oNE\r\n",
        "Ä b\x1cc",
        "a b c",
        "a b c d e",
        generate_text(1, 140_000),
    ]
    groups = collect_rows(
        group_near_duplicates(make_df(spark, DOCS_SCHEMA, enumerate(texts)))
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in groups] == list(
        map(plain_fingerprint, texts)
    )
    assert [component_id for *_, component_id in groups] == [0, 0, 0, 3, 3, 5, 6, 7, 8]


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 300)
    rows = [
        ("a", 7, text + " more"),
        ("b", 3, text),
        ("b", 3, text),
        ("c", 9, other_text),
        ("d", None, other_text),
    ]
    docs = make_df(spark, "component_id string, doc_id long, text string", rows)
    assert collect_rows(drop_near_duplicates(docs)) == [
        ("b", 3, text),
        ("c", 9, other_text),
        ("d", None, other_text),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(group_near_duplicates(make_df(spark, DOCS_SCHEMA, []))) == []
