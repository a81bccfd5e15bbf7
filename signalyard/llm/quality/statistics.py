"""Vectorized text quality statistics, computed over the full text of every document in a batch."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalyard.llm.support.buffers import (
    matrix_to_binary_array,
    build_binary_array,
    flatten_binary_array,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_capitals",
    "n_digits",
)
REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_BYTES = string.whitespace.encode()
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Words are split on ASCII whitespace, and lines on line feeds.

    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``: characters in ``#*$%&|<>``, A-Z and 0-9, respectively.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that repeats within the text, including its first occurrence.
    - ``n_echo_words``: words identical to the previous word.
    """
    content, offsets = flatten_binary_array(texts)
    raw_bytes = content.tobytes()

    def build_byte_mask(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return count_per_text(np.flatnonzero(build_byte_mask(byte_set)))

    word_starts, _, word_codes = _encode_byte_runs(
        content, offsets, ~build_byte_mask(_WHITESPACE_BYTES)
    )
    line_starts, line_ends, line_codes = _encode_byte_runs(
        content, offsets, content != ord("\n")
    )
    has_word = np.searchsorted(word_starts, line_starts) < np.searchsorted(
        word_starts, line_ends
    )
    line_starts = line_starts[has_word]
    line_codes = line_codes[has_word]
    return {
        "n_words": count_per_text(word_starts),
        "word_chars": np.diff(offsets)
        - count_bytes(_WHITESPACE_BYTES + _UTF8_CONTINUATION_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": count_per_text(
            np.delete(line_starts, np.unique(line_codes, return_index=True)[1])
        ),
        "n_repeat_words": count_per_text(word_starts[_in_repeated_window(word_codes)]),
        "n_lines": count_per_text(line_starts),
        "n_echo_words": count_per_text(
            word_starts[1:][word_codes[1:] == word_codes[:-1]]
        ),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
    }


def _encode_byte_runs(
    content: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets, end offsets and codes of the contiguous byte runs selected by ``mask``.

    Each code packs the text index into the high 32 bits and the run's dictionary-encoded content into the low 32 bits.
    """
    continues_run = np.zeros(len(content) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    runs_and_gaps = build_binary_array(
        content, np.append(np.column_stack([starts, ends]), len(content))
    )
    content_ids = (
        runs_and_gaps.take(2 * np.arange(len(starts)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return starts, ends, text_indices << 32 | content_ids


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated windows. Candidates are found by hash, then compared exactly.

    A window that spans a text boundary is always unique, since each code includes its text index.
    """
    if len(word_codes) <= REPEAT_WINDOW:
        return np.zeros(len(word_codes), bool)
    windows = np.lib.stride_tricks.sliding_window_view(word_codes, REPEAT_WINDOW)
    hashes = np.zeros(len(windows), np.int64)
    for column in windows.T:
        hashes = (hashes + column) * _HASH_MULTIPLIER
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = np.flatnonzero(
        pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    window_ids = (
        matrix_to_binary_array(windows[candidates].view(np.uint8))
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = candidates[np.bincount(window_ids)[window_ids] > 1]
    covered = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
