"""Encode and decode text columns with a byte-level BPE tokenizer, producing the same ids as ``tokenizers``.

Each task splits a batch of texts into words, encodes each distinct word once, and gathers the ids for the whole batch.
"""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.support.buffers import (
    lengths_to_offsets,
    build_binary_array,
    build_list_array,
    flatten_binary_array,
    flatten_list_array,
)
from signalyard.llm.support.workers import prepare_workers
from signalyard.llm.tokens.backtracking import BacktrackingEncoder
from signalyard.llm.tokens.words import find_word_boundaries

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_TO_LATIN_1 = dict(enumerate(_NON_PRINTABLE_BYTES, start=0x100))


def encode_texts(
    df: DataFrame, tokenizer_file: str, text: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Tokenize the ``text`` column into ``ids_col``, replacing any existing column of that name.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to their ids. Null or
    empty text gives an empty array. Rows are encoded independently, so duplicates are kept and empty input gives empty
    output.
    """
    codec = broadcast_codec(df.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return build_list_array(*codec.value.encode(texts))

    return df.withColumn(ids_col, encode_udf(text))


def decode_ids(
    df: DataFrame, tokenizer_file: str, ids_col: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode ``ids_col`` into the ``text`` column, keeping special tokens and replacing any column of that name.

    Null and unknown ids are skipped, and a null array gives an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    codec = broadcast_codec(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(*flatten_list_array(id_lists))

    return df.withColumn(text, decode_udf(ids_col))


def encode_and_decode(
    df: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Round-trip the ``text`` column, adding its ``ids`` in ``pack_ids`` format and the ``decoded`` text.

    Combines ``encode_texts`` and ``decode_ids`` in one step, to verify that a corpus is tokenized losslessly.
    Edge cases are handled as in those functions, and existing ``ids`` and ``decoded`` columns are replaced.
    """
    codec = broadcast_codec(df.sparkSession, tokenizer_file)

    @F.arrow_udf("ids binary, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encoded = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [pack_ids(*encoded), codec.value.decode(*encoded)], ["ids", "decoded"]
        )

    result = round_trip_udf(text)
    return df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each row's ids as little-endian uint32, the format used for training and checksums."""
    return build_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


class Codec:
    """A batch encoder and decoder built from the contents of a ``tokenizer.json`` file."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        raw_bytes = {
            text: text.translate(_TO_LATIN_1).encode("latin-1")
            for text in config["model"]["vocab"]
        }
        vocabulary = {
            raw_bytes[text]: token for text, token in config["model"]["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._encoder = BacktrackingEncoder(
            vocabulary, [(raw_bytes[left], raw_bytes[right]) for left, right in merges]
        )
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        # Decoding table: all token bytes in one buffer, ordered by id, with a trailing empty entry for unknown ids.
        bytes_by_id = {
            token: text for text, token in (vocabulary | self._specials).items()
        }
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 2)
        ]
        self._token_bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._token_offsets = lengths_to_offsets(np.array(list(map(len, token_bytes))))

    def encode(
        self, texts: pa.Array, match_specials: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning flat token ids and their per-text offsets."""
        data, offsets = flatten_binary_array(texts)
        starts, ends, special_ids = self._find_specials(
            data if match_specials else data[:0], offsets
        )
        is_boundary = find_word_boundaries(
            data, np.concatenate([offsets, starts, ends])
        )
        for start, end in zip(starts, ends):
            is_boundary[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()

        ids, id_offsets = self._encoder.encode(*flatten_binary_array(words.dictionary))
        encodings = pa.concat_arrays(
            [
                pack_ids(ids, id_offsets),
                pack_ids(special_ids, np.arange(len(starts) + 1)),
            ]
        )
        indices = words.indices.to_numpy().copy()
        indices[np.searchsorted(word_offsets, starts)] = np.arange(
            len(words.dictionary), len(encodings)
        )
        packed, packed_offsets = flatten_binary_array(encodings.take(indices))
        return (
            packed.view("<i4"),
            packed_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flat token ids into one string per row, as delimited by ``offsets``."""
        table = build_binary_array(self._token_bytes, self._token_offsets)
        indices = np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1).astype(
            np.int32
        )
        data, token_offsets = flatten_binary_array(table.take(indices))
        texts = build_binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and ids of the special tokens in the texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
        )
        text_spans = (
            zip(offsets.tolist(), offsets[1:].tolist()) if self._specials else ()
        )
        matches = (
            match
            for start, end in text_spans
            for match in pattern.finditer(data.data, start, end)
        )
        token_spans = [
            (*match.span(), self._specials[bytes(match[0])]) for match in matches
        ]
        return np.array(token_spans, np.int64).reshape(-1, 3).T


def broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Broadcast[Codec]:
    """Load and broadcast the codec (about 250 bytes per token). Only the driver needs access to the file."""
    return prepare_workers(spark).sparkContext.broadcast(
        _load_codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    )


@lru_cache(maxsize=2)
def _load_codec(definition: str) -> Codec:
    return Codec(definition)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
