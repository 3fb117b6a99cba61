"""Simple-8b encoding (Anh and Moffat, 2010) with escapes and independently decodable blocks.

The top four bits of each 64-bit word are a selector that determines how many ids are packed into
the remaining 60 bits. An all-ones slot is an *escape*: its id is the next entry in a separate array.
This keeps an outlier from widening the neighbouring slots and supports ids wider than 60 bits.

Each block starts on a word boundary and records how many words and escapes precede it. This allows
packing to be vectorised across blocks, and any range of ids to be unpacked without decoding earlier
blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 1024

# Slot count and bits per slot for each selector. The first two selectors encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_WORD_BITS = 64
_PAYLOAD_BITS = np.uint64(60)
_ALL_ONES = ((1 << WIDTHS) - 1).astype(np.uint64)
_SHIFTS = [
    (width * np.arange(slots)).astype(np.uint64) for slots, width in zip(SLOTS, WIDTHS)
]
_BLOCKS_PER_BATCH = 512
# Typical overhead of a packed id beyond its bit length. Affects only file size, not correctness.
_SPARE_BITS = 4
_SAMPLE_SIZE = 4096


class PackedIds(NamedTuple):
    """A sequence of ``count`` ids encoded as ``words`` and ``escapes``.

    ``offsets`` holds the number of words and escapes before each block, followed by their totals.
    """

    count: int
    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the blocks containing them."""
        stop = self.count if stop is None else min(stop, self.count)
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        word_slice, escape_slice = map(
            slice, self.offsets[start_block], self.offsets[stop_block]
        )
        ids = _unpack_words(self.words[word_slice], self.escapes[escape_slice])
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]


def pack(ids: np.ndarray) -> PackedIds:
    """Pack ids from 0 to 2**64 - 1. Escapes use the smallest dtype that fits the largest id."""
    if ids.min(initial=0) < 0:
        raise ValueError("ids must not be negative")
    ids = ids.astype(np.min_scalar_type(ids.max(initial=0)), copy=False)
    batch_size = IDS_PER_BLOCK * _BLOCKS_PER_BATCH
    return _concat_packed(
        [
            _pack_blocks(ids[i : i + batch_size])
            for i in range(0, len(ids) or 1, batch_size)
        ]
    )


def _pack_blocks(ids: np.ndarray) -> PackedIds:
    starts, selectors = _choose_selectors(ids)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    is_escape = np.zeros(len(ids), bool)
    for selector in np.flatnonzero(
        WIDTHS * np.bincount(selectors, minlength=len(WIDTHS))
    ):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices] + np.arange(SLOTS[selector])[:, None]
        slots = np.minimum(ids[positions], _ALL_ONES[selector])
        is_escape[positions] = slots == _ALL_ONES[selector]
        words[word_indices] |= np.bitwise_or.reduce(slots << _SHIFTS[selector][:, None])
    escape_indices = np.flatnonzero(is_escape)
    block_bounds = [*range(0, len(ids), IDS_PER_BLOCK), len(ids)]
    offsets = np.column_stack(
        [
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_indices, block_bounds),
        ]
    )
    return PackedIds(len(ids), words, ids[escape_indices], offsets)


def _choose_selectors(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and selector of each word.

    Greedily picks the selector that saves the most bits relative to the expected cost per id.
    Selectors whose slots are too narrow for most of the ids are skipped.
    """
    sample = np.sort(ids[:: len(ids) // _SAMPLE_SIZE + 1]) if len(ids) else np.zeros(1)
    expected_bits = np.log2(sample + 1.0).mean() + _SPARE_BITS
    limits = np.maximum(_ALL_ONES, 1)
    candidates = np.flatnonzero((limits > sample[len(sample) // 4]) | (SLOTS == 1))
    slot_counts = SLOTS[candidates]

    # These cumulative counts wrap around at 256, which is safe because no word has that many slots.
    escape_counts = np.zeros((len(candidates), len(ids) + SLOTS[0] + 1), np.uint8)
    for counts, limit in zip(escape_counts, limits[candidates].tolist()):
        if (needs_escape := ids >= limit).any():
            np.cumsum(
                needs_escape.view(np.uint8),
                dtype=np.uint8,
                out=counts[1 : len(ids) + 1],
            )
    row_offsets = escape_counts.shape[1] * np.arange(len(candidates))
    escape_bits = np.where(WIDTHS[candidates] > 0, 8.0 * ids.itemsize, 2.0**30)

    selectors = np.full(len(ids), -1, np.int8)
    cursors = np.arange(0, len(ids), IDS_PER_BLOCK)
    block_ends = np.minimum(cursors + IDS_PER_BLOCK, len(ids))
    while len(cursors):
        flat_indices = cursors[:, None] + row_offsets
        costs = escape_bits * (
            escape_counts.take(flat_indices + slot_counts)
            - escape_counts.take(flat_indices)
        )
        costs += _WORD_BITS - expected_bits * slot_counts
        costs[slot_counts > (block_ends - cursors)[:, None]] = np.inf
        best = selectors[cursors] = candidates[costs.argmin(axis=1)]
        cursors = cursors + SLOTS[best]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )
    starts = np.flatnonzero(selectors >= 0)
    return starts, selectors[starts]


def _concat_packed(parts: Sequence[PackedIds]) -> PackedIds:
    counts, words, escapes, offsets = zip(*parts)
    deltas = np.concatenate(
        [[[0, 0]], *(np.diff(part_offsets, axis=0) for part_offsets in offsets)]
    )
    return PackedIds(
        sum(counts),
        np.concatenate(words),
        np.concatenate(escapes),
        deltas.cumsum(axis=0),
    )


def _unpack_words(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = SLOTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.uint64)
    is_escape = np.zeros(counts.sum(), bool)
    for selector in np.flatnonzero(
        WIDTHS * np.bincount(selectors, minlength=len(WIDTHS))
    ):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices] + np.arange(SLOTS[selector])[:, None]
        slots = words[word_indices] >> _SHIFTS[selector][:, None] & _ALL_ONES[selector]
        ids[positions], is_escape[positions] = slots, slots == _ALL_ONES[selector]
    ids[is_escape] = escapes
    return ids
