from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardtide.llm import jaccard_join, partenum
from cardtide.llm.batches import RaggedArray
from cardtide.llm.components import connected_components
from cardtide.llm.jaccard_join import SimilarityConfig
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    shingles,
    with_clashing_columns,
)


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Near duplicates above and below the threshold, chains, exact duplicates, a shared passage."""
    rng = random.Random(5)
    texts = [edited(generate_text(0, 120), rng.randint(0, 7), rng) for _ in range(70)]
    texts += [
        generate_text(1, length)
        for length in (1, 4, 5, 7, 8, 10, 12, 100, 132, 133, 175, 300)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(n, n % 25)}" for n in range(100, 140)
    ]
    texts += [
        generate_text(n // 2, 30).upper() if n % 2 else generate_text(n // 2, 30)
        for n in range(400, 410)
    ]
    texts += [generate_text(n, 50) for n in range(500, 520)] + [
        generate_text(3, 2500)
    ] * 3
    for _ in range(8):
        texts.append(edited(texts[-1], 60, rng))
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(
    texts: list[str], threshold_pct: int
) -> dict[tuple[int, int], float]:
    sets = [shingles(text) for text in texts]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
    }


def least_reachable(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([20, 50, 75, 90, 100]),
    st.randoms(),
)
def test_similar_sets_still_share_a_signature_after_pruning(
    num_common, split_ratio, threshold_pct, rng
):
    num_differing = 100 * num_common // threshold_pct - num_common
    step = rng.choice([1, 99 * 195 * 384])
    elements = [
        step * n for n in rng.sample(range(1, 2**32), num_common + num_differing)
    ]
    split_index = num_common + round(split_ratio * num_differing)
    a = elements[:split_index]
    b = elements[:num_common] + elements[split_index:]

    sets = RaggedArray.of_sizes(np.array(a + b, np.uint64), [len(a), len(b)])
    result = partenum.compute_signatures(sets, Fraction(threshold_pct, 100))

    signature_sets = [set(array.tolist()) for array in result.signatures.split()]
    frequencies = Counter(
        signature for signatures in signature_sets for signature in signatures
    )
    retained = [set(), set()]
    for set_index, signatures, num_prunable in zip(
        result.sets, signature_sets, result.spare
    ):
        assert num_prunable >= 0
        retained[set_index].update(
            sorted(signatures, key=lambda s: (-frequencies[s], s))[num_prunable:]
        )
    assert retained[0] & retained[1]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(60, tile_sets=6)]
)
def test_near_duplicate_groups_match_brute_force(spark, texts, similarity):
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, list(enumerate(texts))), similarity
    )
    component_ids = least_reachable(
        len(texts), brute_force_similar_pairs(texts, similarity.percent)
    )
    expected = [
        (n, len(shingles(text)), component_ids[n]) for n, text in enumerate(texts)
    ]
    assert sorted(map(tuple, groups_df.collect())) == expected


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    pairs_df = jaccard_join.find_similar_pairs(docs, SimilarityConfig(tile_sets=16))
    first_ids = {texts.index(text) for text in texts}
    expected = [
        (*pair, jaccard)
        for pair, jaccard in brute_force_similar_pairs(texts, 75).items()
        if {*pair} <= first_ids
    ]
    assert 0.75 in {jaccard for *_, jaccard in expected}
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_connected_components_when_edges_exceed_per_task_limit(spark):
    edges = [(n, n + 1) for n in range(100) if n != 40] + [
        (200, n) for n in range(201, 240)
    ]
    edges_df = spark.createDataFrame(edges, "left long, right long").coalesce(2)
    labels = dict(connected_components(edges_df, links_per_task=40).collect())
    expected_labels = least_reachable(240, edges)
    assert len(labels) == 141
    assert len(set(labels.values())) == 3
    assert len({(expected_labels[key], label) for key, label in labels.items()}) == 3


def test_empty_input_has_no_groups(spark):
    assert jaccard_join.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    docs = documents(spark, [(n, generate_text(n % 3, 30)) for n in range(5)])
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]
    assert "hashpartitioning" not in get_physical_plan(deduped_df)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(7, 40)),
        (30, generate_text(5, 55_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    component_by_duplicate = {rows[-2]: 7, rows[-1]: 5}

    actual = jaccard_join.find_near_duplicate_groups(docs).collect()
    deduped_df = jaccard_join.drop_near_duplicates(docs)

    expected = [
        (row[0], len(shingles(row[1])), component_by_duplicate.get(row, row[0]))
        for row in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert deduped_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        set(make_edge_case_rows())
    )
