"""Line alignment between two documents using patience diff."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

Match = tuple[int, int]

_HASH_MODULUS = 2**64 - 59
_HASH_BASE = 0x9E3779B97F4A7C15


class LineFingerprints:
    """Hashes and sizes of selected document lines, keyed by line number. Omitted lines never match."""

    def __init__(
        self,
        line_numbers: Sequence[int],
        hashes: Sequence[Hashable],
        sizes: Sequence[int],
    ):
        self.hashes = dict(zip(line_numbers, hashes))
        self.sizes = dict(zip(line_numbers, sizes))
        self.places: dict[Hashable, list[int]] = defaultdict(list)
        for line_no, line_hash in zip(line_numbers, hashes):
            self.places[line_hash].append(line_no)

    def only(self, line_numbers: Iterable[int]) -> LineFingerprints:
        selected = sorted(line_no for line_no in line_numbers if line_no in self.hashes)
        return LineFingerprints(
            selected,
            [*map(self.hashes.get, selected)],
            [*map(self.sizes.get, selected)],
        )


def hash_shortest_blocks(
    lines: LineFingerprints, min_bytes: int
) -> Iterator[tuple[range, int]]:
    """Yield the shortest blocks of at least ``min_bytes`` that start or end at each line.

    Each block comes with a 64-bit hash. The blocks inside a longer block cover all of its lines.
    A rolling hash avoids rehashing every line of each block.
    """
    for run_start in (
        line_no for line_no in lines.hashes if line_no - 1 not in lines.hashes
    ):
        offsets, prefix_hashes, line_no = [0], [0], run_start
        while line_no in lines.hashes:
            offsets.append(offsets[-1] + lines.sizes[line_no])
            prefix_hashes.append(
                (prefix_hashes[-1] * _HASH_BASE + hash((lines.hashes[line_no],)))
                % _HASH_MODULUS
            )
            line_no += 1
        if offsets[-1] < min_bytes:
            continue
        spans = set()
        for i in range(line_no - run_start):
            spans.add((i, bisect_left(offsets, offsets[i] + max(min_bytes, 1))))
            spans.add(
                (bisect_right(offsets, offsets[i + 1] - max(min_bytes, 1)) - 1, i + 1)
            )
        for start, end in spans:
            if start >= 0 and end < len(offsets):
                key = (
                    prefix_hashes[end]
                    - prefix_hashes[start] * pow(_HASH_BASE, end - start, _HASH_MODULUS)
                ) % _HASH_MODULUS
                yield range(run_start + start, run_start + end), key - 2**63


def find_common_blocks(
    later: LineFingerprints, earlier: LineFingerprints, min_bytes: int
) -> Iterator[range]:
    """Yield the line ranges in ``later`` of at least ``min_bytes`` that also occur in ``earlier``.

    Blocks are extended in both directions from the lines that the diff aligns. This finds every
    block containing a line that is unique in ``earlier``. Patience diff has no anchor for a block
    whose lines all repeat in ``earlier``, so only those blocks fall back to a hash lookup.
    """
    covered: set[int] = set()

    def lines_match(line_no: int, offset: int) -> bool:
        return line_no in later.hashes and later.hashes[line_no] == earlier.hashes.get(
            line_no + offset
        )

    for later_no, earlier_no in _align_lines(later, earlier, covered):
        start, end = later_no, later_no + 1
        while lines_match(start - 1, earlier_no - later_no):
            start -= 1
        while lines_match(end, earlier_no - later_no):
            end += 1
        covered.update(block := range(start, end))
        if sum(later.sizes[line_no] for line_no in block) >= max(min_bytes, 1):
            yield block

    repeated_hashes = [
        line_hash
        for line_hash in later.places
        if len(earlier.places.get(line_hash, ())) > 1
    ]
    later_repeats, earlier_repeats = (
        side.only(
            line_no
            for line_hash in repeated_hashes
            for line_no in side.places[line_hash]
        )
        for side in (later, earlier)
    )
    earlier_keys = {key for _, key in hash_shortest_blocks(earlier_repeats, min_bytes)}
    yield from (
        block
        for block, key in hash_shortest_blocks(later_repeats, min_bytes)
        if key in earlier_keys
    )


def _align_lines(
    later: LineFingerprints, earlier: LineFingerprints, covered: set[int]
) -> Iterator[Match]:
    """Yield aligned line number pairs, skipping lines the caller has added to ``covered`` so far.

    A diff preserves order and uses each line once, so moved and repeated lines stay unmatched.
    These are split in half and realigned, which takes O(n log n) steps even for reversed text.
    """
    stack = [
        sorted(
            line_no
            for line_no, line_hash in later.hashes.items()
            if line_hash in earlier.places
        )
    ]
    while stack:
        later_lines = [line_no for line_no in stack.pop() if line_no not in covered]
        hashes = [*map(later.hashes.get, later_lines)]
        earlier_lines = sorted(
            line_no
            for line_hash in set(hashes)
            for line_no in earlier.places[line_hash]
        )
        for i, j in patience_diff(hashes, [*map(earlier.hashes.get, earlier_lines)]):
            if later_lines[i] not in covered:
                yield later_lines[i], earlier_lines[j]
        if len(later_lines) > 1:
            anchors = [
                line_no
                for line_no, line_hash in zip(later_lines, hashes)
                if len(earlier.places[line_hash]) == 1
            ]
            stack += filter(
                None, (anchors[len(anchors) // 2 :], anchors[: len(anchors) // 2])
            )


def patience_diff(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of aligned equal items, ascending in both sequences.

    The common prefix and suffix are matched first. The longest common subsequence of the items that
    are unique on both sides then provides anchors, and the gaps between them are aligned likewise.
    """
    matches = []
    gaps = [(range(len(a)), range(len(b)))]
    while gaps:
        left, right = gaps.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and a[left[edge]] == b[right[edge]]:
                matches.append((left[edge], right[edge]))
                left, right = left[rest], right[rest]
        unique_a, unique_b = _index_unique_items(a, left), _index_unique_items(b, right)
        anchors = _longest_increasing_subsequence(
            [
                (pos, unique_b[item])
                for item, pos in unique_a.items()
                if item in unique_b
            ]
        )
        if anchors:
            matches += anchors
            starts = [(left.start - 1, right.start - 1), *anchors]
            for (i, j), (next_i, next_j) in zip(
                starts, [*anchors, (left.stop, right.stop)]
            ):
                if next_i - i > 1 and next_j - j > 1:
                    gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return sorted(matches)


def _index_unique_items(items: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    counts = Counter(items[i] for i in span)
    return {items[i]: i for i in span if counts[items[i]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (predecessor := predecessors[subsequence[-1]]):
        subsequence.append(predecessor)
    return subsequence[::-1]
