"""Vectorised tokenisation of text batches into 64-bit word and shingle hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cardtide.llm.batches import RaggedArray, concat_ranges

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def make_fold_table(separators: bytes) -> bytes:
    """Build a byte translation table that maps the separators to spaces and lowercases A-Z."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_FOLD_TABLE = make_fold_table(b"\t\n\v\f\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer tag into a new hash."""
    return mix64(hashes + tags.astype(np.uint64) * _HASH_MULTIPLIER)


class WordSpans:
    """Word offsets and lengths in UTF-8 texts normalised with a :func:`make_fold_table` table."""

    def __init__(self, texts: Sequence[bytes], table: bytes = WHITESPACE_FOLD_TABLE):
        data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, text_starts)
        self._eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hashes(self) -> RaggedArray:
        """Return each text's word hashes, computed over the whole word in 8-byte chunks."""
        sums = mix64(self._read(self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            chunk_counts = (self.lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, chunk_counts)
            offsets = 8 * (concat_ranges(chunk_counts) + 1)
            chunks = self._read(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
            chunks = hash_with_tags(mix64(chunks), offsets)
            sums[long_words] += np.add.reduceat(
                chunks, np.cumsum(chunk_counts) - chunk_counts
            )
        return RaggedArray(hash_with_tags(sums, self.lengths), self.bounds)

    def stems(self, length: int) -> RaggedArray:
        """Hash the first ``length`` bytes (at most eight) of each word, skipping shorter words."""
        starts = RaggedArray(self.starts, self.bounds).where(self.lengths >= length)
        return RaggedArray(mix64(self._read(starts.values, length)), starts.bounds)

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def shingle_sets(texts: Sequence[bytes], width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return each text's distinct shingles of ``width`` words, as sorted hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width``
    words has a single shingle of all its words, and a text without words has none.
    """
    words = WordSpans(texts).hashes()
    padded = np.zeros(len(words.values) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.values)) + width * words.owners] = words.values
    rolling_hashes = padded[:-width]
    for offset in range(1, width):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + padded[offset : offset - width]
        )
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    shingles = mix64(
        rolling_hashes[np.repeat(text_starts, counts) + concat_ranges(counts)]
    )
    return distinct(RaggedArray.of_sizes(shingles, counts))


def unpack_sets(packed: Sequence[bytes]) -> RaggedArray:
    """Deserialise sets of hashes from the binary format used to pass them between tasks."""
    values = np.frombuffer(b"".join(packed), np.uint64)
    return RaggedArray.of_sizes(
        values, [len(shingles) // values.itemsize for shingles in packed]
    )


def distinct(lists: RaggedArray) -> RaggedArray:
    """Sort each list in place and return the deduplicated lists."""
    for values in lists.split():
        values.sort()
    is_first = np.ones(len(lists.values) + 1, bool)
    is_first[1:-1] = lists.values[1:] != lists.values[:-1]
    is_first[lists.bounds] = True
    return lists.where(is_first[:-1])
