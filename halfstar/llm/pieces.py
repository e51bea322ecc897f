"""Pre-tokenise text into the pieces within which BPE merges are applied.

The boundaries match those of `SPLIT_PATTERN`. They are computed from character classes, vectorised
over a whole batch, which is many times faster than matching the regex word by word.
"""

from __future__ import annotations

import numpy as np
import regex

from halfstar.llm.arrays import TextArray

# The GPT-2 pre-tokenisation pattern and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

KIND_PATTERN = regex.compile(r"(\p{White_Space})|(\p{L})|(\p{N})|(.)")
BLANK = 1


def _classify_code_point(point: int) -> int:
    return KIND_PATTERN.match(chr(point)).lastindex


BYTE_KINDS = bytes(map(_classify_code_point, range(256)))


def piece_bounds(texts: TextArray) -> np.ndarray:
    """Return the starting byte offset of each piece, followed by the total byte count."""
    data = texts.values
    char_classes = _classify_bytes(texts)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.bounds] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before more text. If it is a space, it becomes the
    # prefix of the next piece.
    is_whitespace = char_classes == BLANK
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
    is_start[1:-1] &= ~is_prefix_space
    is_start[:-2] |= is_prefix_space
    standalone_idx = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    while (is_continuation := data[standalone_idx] & 0xC0 == 0x80).any():
        standalone_idx -= is_continuation
    is_start[standalone_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        match_idx = apostrophes
        for offset, byte in enumerate(suffix, 1):
            match_idx = match_idx[~is_text_boundary[match_idx + offset]]
            match_idx = match_idx[data[match_idx + offset] == byte]
        is_start[match_idx + 1], is_start[match_idx + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


def _classify_bytes(texts: TextArray) -> np.ndarray:
    """Return, for each UTF-8 byte, the character class of the code point it belongs to."""
    char_classes = texts.translated(BYTE_KINDS)
    non_ascii_idx = np.flatnonzero(texts.values >= 0x80)
    code_points = np.frombuffer(
        texts.values[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    point_classes = np.array(
        [_classify_code_point(point) for point in distinct.tolist()], np.uint8
    )[inverse]
    char_classes[non_ascii_idx] = np.repeat(
        point_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes
