import hashlib
import json
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm.queries import read_table, token_round_trip
from signalyard.llm.tokens.bpe import Codec, decode_ids, encode_texts
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import make_df, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1!=' \n\t\x00\x1c\x85\xa0 é²中😀",
    "  ",
    "\r\n",
    "'s",
    "re",
    "ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def assert_encodes_alike(tokenizer_file, library_tokenizer):
    codec = Codec(Path(tokenizer_file).read_text())

    def assert_matches_library(texts: list[str]) -> None:
        ids, offsets = codec.encode(pa.array(texts, pa.string()))
        expected = library_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for text, (start, end), encoding in zip(
            texts, pairwise(offsets), expected, strict=True
        ):
            assert ids[start:end].tolist() == encoding.ids, repr(text[:200])

    return assert_matches_library


def test_encoding_matches_library_on_edge_case_combinations(assert_encodes_alike):
    rng = random.Random(0)
    random_combinations = (
        rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)) for _ in range(10_000)
    )
    assert_encodes_alike(
        list(
            map(
                "".join, [*product(EDGE_CASE_FRAGMENTS, repeat=3), *random_combinations]
            )
        )
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text()))
def test_encoding_matches_library_on_arbitrary_unicode(assert_encodes_alike, texts):
    assert_encodes_alike(texts)


def test_encoding_backtracks_on_concatenated_tokens_and_long_words(
    assert_encodes_alike, library_tokenizer
):
    rng = random.Random(0)
    tokens = sorted(token for token in library_tokenizer.get_vocab() if token.isascii())
    concatenated = ["".join(rng.choices(tokens, k=6)) for _ in range(5000)]
    assert_encodes_alike(
        [
            *concatenated,
            "b" + "a" * 5001,
            " " + "=" * 3001,
            "".join(rng.choices("ACGT", k=5000)),
        ]
    )


def test_text_column_round_trips(spark, tokenizer_file, library_tokenizer):
    texts = [None, "", "twice", "twice", "a<|endoftext|>ü", generate_text(1, 100_000)]
    docs = make_df(
        spark,
        f"{DOCS_SCHEMA}, ids string",
        [(doc_id, text, "clash") for doc_id, text in enumerate(texts)],
    )
    decoded_df = decode_ids(
        encode_texts(docs, tokenizer_file), tokenizer_file, text="back"
    )
    expected = [
        (text, library_tokenizer.encode(text or "").ids, text or "") for text in texts
    ]
    assert [row[1:] for row in collect_rows(decoded_df)] == expected
    assert (
        collect_rows(
            decode_ids(encode_texts(docs.limit(0), tokenizer_file), tokenizer_file)
        )
        == []
    )


def test_decoding_matches_library_on_invalid_and_unknown_ids(
    spark, tokenizer_file, library_tokenizer
):
    rng = random.Random(0)
    id_lists = [
        None,
        [],
        [None, 64, -5],
        [50256, 50257, 99_999],
        *(rng.choices(range(256), k=5) for _ in range(500)),
    ]
    decoded_df = decode_ids(
        make_df(spark, "doc_id long, ids array<int>", enumerate(id_lists)),
        tokenizer_file,
    )
    filtered_ids = (
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    )
    assert [text for *_, text in collect_rows(decoded_df)] == [
        library_tokenizer.decode(ids, False) for ids in filtered_ids
    ]


def test_round_trip_query_digests_match_library(spark, corpus_dir, library_tokenizer):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_rows(token_round_trip(spark, corpus_dir)) == expected


def test_rejects_unsupported_tokenizer(tokenizer_file):
    definition = json.loads(Path(tokenizer_file).read_text()) | {
        "normalizer": {"type": "NFC"}
    }
    with pytest.raises(ValueError, match="plain byte-level"):
        Codec(json.dumps(definition))
