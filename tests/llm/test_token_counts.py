import random

import numpy as np
import pytest

from signalyard.llm.tokens.counting import count_document_tokens
from tests.support import collect_rows

SEPARATOR_TOKEN_ID = 0x0101


def reference_token_counts(token_ids: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR_TOKEN_ID:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    return documents + [(len(documents), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 16), (">u4", 7), ("<i8", 2**22)]
)
def test_counts_match_reference_regardless_of_block_boundaries(
    spark, tmp_path, as_on_a_cluster, dtype, block_tokens
):
    files = {
        "empty.bin": [],
        "long.bin": [5] * 320 + [SEPARATOR_TOKEN_ID] + [5] * 14 + [SEPARATOR_TOKEN_ID],
        # The separator's byte pattern also occurs across token boundaries here and must not match there.
        "mixed.bin": random.Random(0).choices(
            [0x0100, 0x0001, 7, SEPARATOR_TOKEN_ID], k=400
        )
        + [7],
        "separators.bin": [SEPARATOR_TOKEN_ID] * 3,
        "unended.bin": [5] * 32,
    }
    (tmp_path / "a shard").mkdir()
    for name, token_ids in files.items():
        (tmp_path / "a shard" / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\1" * (name == "long.bin")
        )
    (tmp_path / "notes.txt").write_text("not tokens")
    counts = collect_rows(
        count_document_tokens(
            spark, str(tmp_path), SEPARATOR_TOKEN_ID, dtype, block_tokens=block_tokens
        )
    )
    expected = [
        (name, *document)
        for name, token_ids in files.items()
        for document in reference_token_counts(token_ids)
    ]
    assert [
        (path.rpartition("/")[2], *document) for path, *document in counts
    ] == expected


def test_empty_folder_returns_no_documents(spark, tmp_path):
    assert (
        collect_rows(count_document_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID))
        == []
    )


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError):
        count_document_tokens(spark, str(tmp_path), 2**16)
