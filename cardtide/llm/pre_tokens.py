"""Pre-tokenization: split texts into the pieces that byte-pair encoding merges independently."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

# The GPT-2 pre-tokenizer pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _DIGIT, _BLANK = range(4)


def split(texts: Sequence[str], pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the pattern's matches in each text as UTF-8 bytes.

    The default pattern uses a vectorized implementation, which produces the same matches without
    allocating a Python object for each one.
    """
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0].encode() for match in regex.finditer(pattern, text)]
            for text in texts
        ]
        return pa.array(matches, pa.list_(pa.binary()))
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    boundaries = _find_boundaries(joined, text_offsets)
    data = joined.encode()
    is_char_start = np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
    byte_offsets = np.flatnonzero(is_char_start)[boundaries].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets).astype(np.int32), pieces
    )


def _find_boundaries(joined: str, text_offsets: np.ndarray) -> np.ndarray:
    """Return pre-token start offsets and the final end offset, in code points.

    A pre-token never spans two texts.
    """
    code_points = np.frombuffer(f"{joined} ".encode("utf-32-le"), "<u4")
    classes = _character_classes()[code_points]
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. A space prefixes the next pre-token.
    is_whitespace = classes == _BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:]
    )
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[
                (code_points[starts + offset] == ord(letter))
                & ~is_text_boundary[starts + offset]
            ]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


@cache
def _character_classes() -> np.ndarray:
    """Build a code point to character class lookup table, using the pattern's own regex engine."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes
