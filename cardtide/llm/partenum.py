"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share a signature.

Sets of similar size that meet a Jaccard threshold differ in few elements. The element domain is
hash-partitioned into groups, and each group into three parts. Every two-part subset of a group
yields a signature: a hash of the set's elements in those parts. A differing element changes only
the two signatures that cover its part, and there are more signatures than all differences can change.

The number of groups depends on the size band, whose upper bound is a power of two. A pair is
matched in the band of its larger set, so a set also emits signatures for any higher band that
could contain a similar set.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from cardtide.llm.batches import RaggedArray, concat_ranges
from cardtide.llm.words import mix64, hash_with_tags

_PARTS_PER_GROUP = 3
_SUBSETS = [
    list(subset)
    for subset in combinations(range(_PARTS_PER_GROUP), _PARTS_PER_GROUP - 1)
]
_SIGNATURES_LOST_PER_DIFFERENCE = sum(0 in subset for subset in _SUBSETS)

# Small sets share one band with many groups, so that their few elements hash to different groups.
_BAND_UPPER_BOUNDS = 2 ** np.arange(7, 40)


class SetSignatures(NamedTuple):
    """One entry per (set, band): the set index, the band, and the set's signatures in that band.

    Two similar sets still share a signature after each drops its last ``spare`` signatures, as long
    as all sets use the same signature ordering.
    """

    sets: np.ndarray
    bands: np.ndarray
    signatures: RaggedArray
    spare: np.ndarray


def compute_signatures(sets: RaggedArray, threshold: Fraction) -> SetSignatures:
    """Compute the signatures of non-empty sets of 64-bit hashes."""
    max_match_sizes = sets.sizes * threshold.denominator // threshold.numerator
    base_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
    band_counts = np.searchsorted(_BAND_UPPER_BOUNDS, max_match_sizes) - base_bands + 1
    set_ids = np.repeat(np.arange(len(band_counts)), band_counts)
    bands = base_bands[set_ids] + concat_ranges(band_counts)
    sizes = sets.sizes[set_ids]

    group_counts = (
        7 * _max_differences(2 * _BAND_UPPER_BOUNDS[bands], threshold) // 8 + 1
    )
    elements = sets.values[
        np.repeat(sets.bounds[set_ids], sizes) + concat_ranges(sizes)
    ]
    subset_hashes = _enumerate_subsets(
        RaggedArray.of_sizes(elements, sizes), group_counts
    )
    tags = (
        concat_ranges(subset_hashes.sizes) * len(_BAND_UPPER_BOUNDS)
        + bands[subset_hashes.owners]
    )

    match_sizes = np.minimum(max_match_sizes[set_ids], _BAND_UPPER_BOUNDS[bands])
    min_signatures = (
        _SIGNATURES_LOST_PER_DIFFERENCE
        * _max_differences(sizes + match_sizes, threshold)
        + 1
    )
    signatures = RaggedArray(
        hash_with_tags(subset_hashes.values, tags), subset_hashes.bounds
    )
    signatures = signatures.where(
        _select_subsets_to_sign(subset_hashes, min_signatures)
    )
    return SetSignatures(set_ids, bands, signatures, signatures.sizes - min_signatures)


def _max_differences(combined_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return combined_sizes * ratio.numerator // ratio.denominator


def _enumerate_subsets(sets: RaggedArray, group_counts: np.ndarray) -> RaggedArray:
    """Hash each set's elements in each subset of parts. Empty subsets hash to 0."""
    parts = RaggedArray.of_sizes(
        np.zeros(_PARTS_PER_GROUP * group_counts.sum(), np.uint64),
        _PARTS_PER_GROUP * group_counts,
    )
    set_ids = sets.owners
    part_indices = (sets.values % parts.sizes.astype(np.uint64)[set_ids]).astype(
        np.int64
    )
    np.add.at(parts.values, parts.bounds[set_ids] + part_indices, mix64(sets.values))
    subset_hashes = parts.values.reshape(-1, _PARTS_PER_GROUP)[:, _SUBSETS].sum(axis=2)
    return RaggedArray.of_sizes(subset_hashes.ravel(), len(_SUBSETS) * group_counts)


def _select_subsets_to_sign(
    subset_hashes: RaggedArray, min_signatures: np.ndarray
) -> np.ndarray:
    """Return a mask of all non-empty subsets, plus enough empty ones to reach ``min_signatures``.

    Empty subsets collide across unrelated sets, so they are only used as padding.
    """
    is_empty = subset_hashes.values == 0
    empty_cumsum = np.concatenate([[0], np.cumsum(is_empty)])
    empty_at_bounds = empty_cumsum[subset_hashes.bounds]
    shortfall = min_signatures - (subset_hashes.sizes - np.diff(empty_at_bounds))
    return ~is_empty | (
        empty_cumsum[:-1] < (empty_at_bounds[:-1] + shortfall)[subset_hashes.owners]
    )
