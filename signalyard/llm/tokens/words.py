"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into the words that merges operate on.

A word is a run of letters, numbers or other symbols with an optional leading space, an English contraction, or a run
of whitespace. A whitespace run followed by non-whitespace excludes its last character.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _SIGN, _SPACE = range(4)
# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_word_boundaries(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a word boundary mask for the UTF-8 texts delimited by ``offsets``, covering every byte and the end."""
    size = len(content)
    padded = np.pad(content, (0, 3))
    char_classes = _classify_bytes(padded)[:size]
    same_text = np.ones(len(padded), bool)
    same_text[offsets] = False
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:size] = (char_classes[1:] != char_classes[:-1]) | ~same_text[1:size]

    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & same_text[1:size])
    is_boundary[last_spaces + 1] = content[last_spaces] != ord(" ")
    for _ in range(2):
        last_spaces -= content[last_spaces] >> 6 == 0b10
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((content == ord("'")) & is_boundary[:size])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, start=1):
            matches = matches[
                (padded[matches + distance] == byte) & same_text[matches + distance]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


def _classify_bytes(padded: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. Invalid UTF-8 bytes are labeled ``_SIGN``."""
    class_table = bytes(
        _classify_code_point(byte) if byte < 0x80 else _SIGN for byte in range(256)
    )
    char_classes = np.frombuffer(bytearray(padded).translate(class_table), np.uint8)
    lead_indices = np.flatnonzero(padded >= 0xC0)
    widths = (
        2 + (padded[lead_indices] >= 0xE0) + (padded[lead_indices] >= 0xF0).astype(int)
    )
    for width in (2, 3, 4):
        indices = lead_indices[widths == width, None] + np.arange(width)
        indices = indices[(padded[indices[:, 1:]] >> 6 == 0b10).all(axis=1)]
        code_points = (
            padded[indices] & [0x7F >> width, *[0x3F] * (width - 1)]
        ) @ 64 ** np.arange(width)[::-1]
        distinct, inverse = np.unique(code_points, return_inverse=True)
        char_classes[indices] = np.array(
            list(map(_classify_code_point, distinct.tolist())), np.uint8
        )[inverse, None]
    return char_classes


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point by probing ``tokenizers``, so both implementations use the same Unicode version."""
    if 0xD800 <= point <= 0xDFFF or point > 0x10FFFF:
        return _SIGN
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    return next(
        (
            category
            for category, sample in samples.items()
            if len(split(sample + chr(point) * 2)) == 1
        ),
        _SPACE,
    )
