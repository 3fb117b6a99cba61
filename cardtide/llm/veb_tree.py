"""An aligned subtree of a Merkle tree, stored in van Emde Boas layout (Prokop, 1999).

The tree is split at half its height. The top tree is stored first, followed by each bottom tree,
and each is laid out recursively. The layout is cache-oblivious: a leaf-to-root path touches few
pages or cache lines, whatever their size. A node's address depends only on its depth and index.

A parent is the SHA-256 of its children's concatenated hex digests. A trailing node without a
sibling is hashed alone.
"""

from __future__ import annotations

import hashlib
from binascii import hexlify

import numpy as np

DIGEST_BYTES = 32

# A proof step is one of these bytes, giving the sibling's position, followed by the sibling's digest.
NO_SIBLING, ON_THE_LEFT, ON_THE_RIGHT = range(3)
STEP_BYTES = 1 + DIGEST_BYTES


def address(levels: int, depth: int, indices: np.ndarray) -> np.ndarray:
    """Return the storage addresses of the nodes at ``depth`` with these left-to-right indices."""
    if depth == 0:
        return np.zeros_like(indices)
    top_levels = levels // 2
    if depth < top_levels:
        return address(top_levels, depth, indices)
    bottom_levels = levels - top_levels
    tree_indices, local_indices = np.divmod(indices, 2 ** (depth - top_levels))
    return (
        2**top_levels
        - 1
        + tree_indices * (2**bottom_levels - 1)
        + address(bottom_levels, depth - top_levels, local_indices)
    )


class Subtree:
    """The ``nodes`` of a subtree whose first ``width`` leaves are populated. The root has address 0."""

    def __init__(self, nodes: bytes | bytearray, width: int):
        self.nodes = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST_BYTES)
        self.width = width
        self.height = len(self.nodes).bit_length() - 1

    @classmethod
    def build(cls, leaves: bytes, min_height: int = 0) -> Subtree:
        """Build a tree of at least ``min_height`` bottom-up from concatenated leaf digests."""
        width = len(leaves) // DIGEST_BYTES
        height = max(min_height, (width - 1).bit_length())
        tree = cls(bytearray(DIGEST_BYTES * (2 ** (height + 1) - 1)), width)
        tree._store(0, leaves)
        for level in range(height):
            children = hexlify(
                tree.nodes[tree._places(level, np.arange(tree._count(level)))]
            )
            pair_size = 4 * DIGEST_BYTES
            pairs = (
                children[start : start + pair_size]
                for start in range(0, len(children), pair_size)
            )
            tree._store(
                level + 1, b"".join(hashlib.sha256(pair).digest() for pair in pairs)
            )
        return tree

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def proofs(self, leaf_indices: np.ndarray) -> list[bytes]:
        """Return the inclusion proof of each given leaf, with steps ordered from leaf to root."""
        steps = np.zeros((len(leaf_indices), self.height, STEP_BYTES), np.uint8)
        for level in range(self.height):
            siblings = (leaf_indices >> level) ^ 1
            sides = np.where(siblings & 1, ON_THE_RIGHT, ON_THE_LEFT)
            steps[:, level, 0] = np.where(
                siblings < self._count(level), sides, NO_SIBLING
            )
            steps[:, level, 1:] = self.nodes[self._places(level, siblings)]
        return [proof.tobytes() for proof in steps]

    def _count(self, level: int) -> int:
        return -(-self.width >> level)

    def _places(self, level: int, indices: np.ndarray) -> np.ndarray:
        return address(self.height + 1, self.height - level, indices)

    def _store(self, level: int, digests: bytes) -> None:
        rows = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)
        self.nodes[self._places(level, np.arange(len(rows)))] = rows
