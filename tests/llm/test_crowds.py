from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardtide.llm import crowds, jaccard_join
from cardtide.llm.batches import RaggedArray
from cardtide.llm.jaccard_join import SimilarityConfig
from cardtide.llm.words import shingle_sets
from tests.llm.corpus import documents, generate_text
from tests.llm.test_jaccard_join import (
    edited,
    least_reachable,
    brute_force_similar_pairs,
)


def make_near_duplicates(
    count: int, edit_counts: tuple[int, ...], words: int = 300
) -> list[str]:
    rng = random.Random(count)
    template = generate_text(0, words)
    return [edited(template, rng.choice(edit_counts), rng) for _ in range(count)]


hash_sets = st.sets(st.integers(0, 2**64 - 1), max_size=200)


@settings(max_examples=60, deadline=None)
@given(hash_sets, hash_sets, hash_sets, st.integers(1, 9))
def test_bitmap_filter_never_prunes_pair_within_slack(common, only_a, only_b, words):
    a, b = common | only_a, common | only_b
    sets = RaggedArray.of_sizes(np.array([*a, *b], np.uint64), [len(a), len(b)])
    bitmaps = crowds.build_parity_bitmaps(
        sets, np.array([words, words])
    ).values.reshape(2, -1)
    sketches = crowds.BitmapSketches(
        bitmaps, np.array([len(a ^ b) + 3, -3]), np.arange(2)
    )
    assert crowds.find_candidate_groups(
        sketches, np.array([1]), np.array([0])
    ).tolist() == [0, 0]


@pytest.mark.parametrize("asking, asked", [([], [0, 1]), ([0, 1], []), ([0], [1])])
def test_no_grouping_without_cross_component_pair(asking, asked):
    sketches = crowds.BitmapSketches(
        np.zeros((2, 4), np.uint64), np.zeros(2, int), np.zeros(2, int)
    )
    groups = crowds.find_candidate_groups(
        sketches, np.array(asking, int), np.array(asked, int)
    )
    assert groups.tolist() == [0, 1]


def test_splitting_multi_tile_bucket_keeps_similar_pairs_and_prunes_most_sets(spark):
    texts, rng = make_near_duplicates(200, (8,)), random.Random(1)
    texts += [edited(text, 8, rng) for text in texts[:30]]
    packed_sets = [
        hashes.tobytes()
        for hashes in shingle_sets([text.encode() for text in texts]).split()
    ]
    sets_df = spark.createDataFrame(
        list(enumerate(packed_sets)), "key long, shingles binary"
    ).coalesce(2)
    members_df = sets_df.selectExpr(
        "0L AS home", "key", "key AS component", "true AS asks"
    )

    bucket_by_key = dict(
        crowds.split(members_df, sets_df, Fraction(3, 4), tile_words=200).collect()
    )

    similar_pairs = brute_force_similar_pairs(texts, 75)
    assert len(similar_pairs) >= 30
    assert all(bucket_by_key[a] == bucket_by_key[b] for a, b in similar_pairs)
    assert len(bucket_by_key) < len(texts) / 2


def test_templated_document_groups_match_brute_force(spark):
    texts = make_near_duplicates(400, (3,), words=100)
    component_ids = least_reachable(len(texts), brute_force_similar_pairs(texts, 75))
    docs = documents(spark, list(enumerate(texts)))

    groups_df = jaccard_join.find_near_duplicate_groups(
        docs, SimilarityConfig(tile_sets=3)
    )

    assert 100 < len(set(component_ids)) < len(texts) - 5
    assert [row.component_id for row in sorted(groups_df.collect())] == component_ids


def test_templated_sets_are_replicated_to_few_cells(spark, monkeypatch):
    original_check = jaccard_join._check
    row_counts = []

    def check_spy(cells, *args):
        row_counts.append(cells.count())
        return original_check(cells, *args)

    monkeypatch.setattr(jaccard_join, "_check", check_spy)
    texts = make_near_duplicates(1000, (8,))
    docs = documents(spark, list(enumerate(texts)))
    jaccard_join.find_near_duplicate_groups(docs, SimilarityConfig(tile_sets=32))
    assert sum(row_counts) < 5 * len(texts)
