"""Bit-sliced arithmetic (O'Neil and Quass, 1997): exact dot products using AND and popcount.

An integer vector is stored as one bitmap per bit position, called a bit plane. The dot product of
two vectors is the sum, over all pairs of planes, of the popcount of their AND times both planes'
place values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardtide.llm.batches import RaggedArray, concat_ranges

_WORD_BITS = 64


class BitPlanes(NamedTuple):
    """Bitmaps stored as rows of 64-bit words, each with its place value and vector index."""

    bits: np.ndarray
    place_values: np.ndarray
    owners: np.ndarray


def encode_signed_planes(vector: np.ndarray) -> BitPlanes:
    """Encode a vector in two's complement, giving the highest plane a negative place value."""
    num_planes = int(np.maximum(vector, ~vector).max(initial=0)).bit_length() + 1
    plane_indices, columns = np.nonzero(vector >> np.arange(num_planes)[:, None] & 1)
    place_values = 1 << np.arange(num_planes)
    place_values[-1] *= -1
    return BitPlanes(
        _build_bitmaps(plane_indices, columns, num_planes, len(vector)),
        place_values,
        np.zeros(num_planes, int),
    )


def encode_count_planes(lists: RaggedArray, width: int) -> BitPlanes:
    """Encode each list's counts of the values below ``width``, using as few planes as it needs."""
    flat_indices, counts = np.unique(
        lists.owners * width + lists.values, return_counts=True
    )
    list_indices, columns = np.divmod(flat_indices, width)
    plane_counts = np.zeros(len(lists.sizes), np.int32)
    np.maximum.at(plane_counts, list_indices, np.frexp(counts)[1])
    planes = RaggedArray.of_sizes(1 << concat_ranges(plane_counts), plane_counts)
    plane_indices, flat_indices = np.nonzero(
        counts >> np.arange(plane_counts.max(initial=0))[:, None] & 1
    )
    rows = planes.bounds[list_indices[flat_indices]] + plane_indices
    return BitPlanes(
        _build_bitmaps(rows, columns[flat_indices], plane_counts.sum(), width),
        planes.values,
        planes.owners,
    )


def dot_products(vectors: BitPlanes, query: BitPlanes, num_vectors: int) -> np.ndarray:
    """Compute the dot product of each of ``vectors`` with a single ``query`` vector."""
    plane_products = np.zeros(len(vectors.bits), np.int64)
    for plane, place_value in zip(query.bits, query.place_values):
        plane_products += place_value * np.bitwise_count(vectors.bits & plane).sum(
            axis=1, dtype=np.int64
        )
    products = np.zeros(num_vectors, np.int64)
    np.add.at(products, vectors.owners, plane_products * vectors.place_values)
    return products


def _build_bitmaps(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, width: int
) -> np.ndarray:
    bitmaps = np.zeros((num_rows, -(-width // _WORD_BITS)), np.uint64)
    word_indices, bit_offsets = np.divmod(columns, _WORD_BITS)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + word_indices,
        1 << bit_offsets.astype(np.uint64),
    )
    return bitmaps
