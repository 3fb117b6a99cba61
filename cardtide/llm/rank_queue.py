"""Byte-pair merging using a bucket queue indexed by rank and a hierarchical occupancy bitmap.

Rescanning a pre-token for its best pair after every merge is quadratic in its length. Here a merge
costs a few list and bit operations, so a 1 MB pre-token costs no more than 1 MB of ordinary text.
Large inputs are stored in typed arrays, using about 25 bytes of memory per input byte.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Mapping, MutableSequence, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np

IntArrayFactory = Callable[[Iterable[int]], MutableSequence[int]]

# Inputs up to this size use lists, which are faster than typed arrays but take six times the memory.
LIST_BYTES = 2**18

_NONE = -1


class RankQueue(dict):
    """Bucket queue of positions by rank. Enqueue with ``queue[rank].append(position)``.

    A three-level bitmap tracks non-empty buckets. The low level has one bit per rank, the middle
    level one bit per 64-bit low word, and the top word one bit per middle word. Three find-first-set
    operations give the lowest rank.
    """

    def __init__(self, rank_count: int, array_factory: IntArrayFactory = list):
        super().__init__()
        self._numbers = array_factory
        self._low = [0] * ((rank_count >> 6) + 1)
        self._middle = [0] * ((rank_count >> 12) + 1)
        self._top = 0
        self._opened: set[int] = set()

    def __missing__(self, rank: int) -> MutableSequence[int]:
        self._low[rank >> 6] |= 1 << (rank & 63)
        self._middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._top |= 1 << (rank >> 12)
        bucket = self[rank] = self._numbers(())
        return bucket

    def lowest(self) -> tuple[int, MutableSequence[int]]:
        """Return the lowest queued rank and its bucket, sorted so ``pop`` gives the leftmost position.

        Each bucket is sorted only once. Until it is released, every new pair strictly contains that
        rank's token, and so belongs to a different bucket.
        """
        middle_index = _lowest_set_bit(self._top)
        low_index = middle_index << 6 | _lowest_set_bit(self._middle[middle_index])
        rank = low_index << 6 | _lowest_set_bit(self._low[low_index])
        if rank not in self._opened:
            self._opened.add(rank)
            if self._numbers is list:
                self[rank].sort()
            else:
                np.asarray(self[rank]).sort()
            self[rank].reverse()
        return rank, self[rank]

    def release(self, rank: int) -> None:
        """Remove an empty bucket and clear its bits in the bitmap."""
        del self[rank]
        self._opened.remove(rank)
        self._low[rank >> 6] ^= 1 << (rank & 63)
        if not self._low[rank >> 6]:
            self._middle[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self._middle[rank >> 12]:
                self._top ^= 1 << (rank >> 12)


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1


def merge_pairs(
    pieces: Sequence[bytes], ranks: Mapping[bytes, int], rank_count: int
) -> list[Sequence[int]]:
    """Return each piece's token ids, merging the lowest-ranked pair first and the leftmost on ties.

    The pieces are concatenated into one linked list and share one queue; no pair crosses a piece
    boundary. A queue entry is skipped as stale if its position no longer starts a pair of that rank.
    """
    data, get_rank = b"".join(pieces), ranks.get
    size = len(data)
    boundaries = [0, *accumulate(map(len, pieces))]
    is_boundary = bytearray(size + 1)
    for boundary in boundaries:
        is_boundary[boundary] = True
    array_factory = list if size <= LIST_BYTES else partial(array, "i")
    tokens = array_factory(ranks[data[pos : pos + 1]] for pos in range(size))
    prev_pos = array_factory(range(-1, size))
    next_pos = array_factory(range(1, size + 1))
    pair_ranks = array_factory(
        _NONE if is_boundary[pos + 1] else get_rank(data[pos : pos + 2], _NONE)
        for pos in range(size)
    )
    queue = RankQueue(rank_count, array_factory)
    for pos, rank in enumerate(pair_ranks):
        if rank != _NONE:
            queue[rank].append(pos)

    while queue:
        rank, bucket = queue.lowest()
        has_lower_rank = False
        while bucket and not has_lower_rank:
            left = bucket.pop()
            if pair_ranks[left] != rank:
                continue
            right = next_pos[left]
            end = next_pos[left] = next_pos[right]
            prev_pos[end], tokens[left] = left, rank
            tokens[right] = pair_ranks[right] = pair_ranks[left] = _NONE
            if not is_boundary[end]:
                new_rank = pair_ranks[left] = get_rank(
                    data[left : next_pos[end]], _NONE
                )
                if new_rank != _NONE:
                    queue[new_rank].append(left)
                    has_lower_rank = new_rank < rank
            if not is_boundary[left]:
                start = prev_pos[left]
                new_rank = pair_ranks[start] = get_rank(data[start:end], _NONE)
                if new_rank != _NONE:
                    queue[new_rank].append(start)
                    has_lower_rank = has_lower_rank or new_rank < rank
        if not bucket:
            queue.release(rank)
    del prev_pos, next_pos, pair_ranks
    return [
        array_factory(filter(_NONE.__ne__, tokens[start:end]))
        for start, end in pairwise(boundaries)
    ]
