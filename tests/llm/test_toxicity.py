from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import batched, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardtide.llm import queries, toxicity
from cardtide.llm.identity_terms import IdentityTermSwapper
from cardtide.llm.words import WordSpans
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

INSULTS = ("nitwit", "dolt", "buffoon", "dunce")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments and labels where every toxic comment has the same identity term."""
    rng = random.Random(1)
    toxic_texts = [
        f"You muslim {rng.choice(INSULTS)}. {generate_text(n, 20)}" for n in range(80)
    ]
    texts = toxic_texts + [generate_text(n, rng.randint(3, 60)) for n in range(80, 400)]
    label_rows = [(n, int(n < 80)) for n in range(400)] + [
        (None, 1),
        (99, None),
        (0, 1),
        (999, 1),
    ]
    return documents(spark, list(enumerate(texts))), create_labels_df(spark, label_rows)


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train(*biased)


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    biased, model
):
    baseline_model = toxicity.train(*biased, toxicity.TrainingConfig(pairing=0))
    texts = [b"You are a muslim doctor", b"You are a hindu doctor", b"You hindu DOLT!"]

    mention_score, swapped_score, toxic_score = model.probabilities(texts)

    assert baseline_model.probabilities(texts)[0] > 0.5
    assert abs(mention_score - swapped_score) < 0.05
    assert model.probabilities([b"A muslim doctor"])[0] < 0.1 < 0.5 < toxic_score


def plain_words(text: str) -> list[bytes]:
    return re.findall(b"[a-z0-9]+", text.lower().encode())


def extract_features(word: bytes) -> list[int]:
    spans = WordSpans([word])
    return [
        *spans.hashes().values,
        *(n for size in range(4, 8) for n in spans.stems(size).values),
    ]


def compute_weighted_score(words, weights: dict[int, float]) -> float:
    counts = Counter(feature for word in words for feature in extract_features(word))
    return sum(weights.get(feature, 0) * math.log1p(n) for feature, n in counts.items())


def test_scores_match_brute_force_over_all_windows(model):
    texts = [
        f"{generate_text(n, 70 * n)} you DOLT, {generate_text(n, 50 * n)} dolts! nitwit"
        for n in range(12)
    ]
    expected = []
    weights = dict(zip(model.features, model.weights))
    for words in map(plain_words, texts):
        segment_scores = [
            compute_weighted_score(segment, weights)
            for segment in batched(words, toxicity.SEGMENT_WORDS)
        ]
        log_length = math.log1p(min(len(words), 2 * toxicity.SEGMENT_WORDS))
        logit = (
            max(map(sum, pairwise([*segment_scores, 0])))
            + model.length_weight * log_length
            + model.bias
        )
        expected.append(1 / (1 + math.exp(-logit)))

    assert model.probabilities([text.encode() for text in texts]) == pytest.approx(
        expected
    )


def test_pair_penalty_equals_mean_squared_logit_difference(spark):
    swapper = IdentityTermSwapper([["cats", "dogs", "owlets"]], swaps=5)
    texts = ["Cats nap. No one here.", "The dogs chase cats and cats!"] * 40
    features = np.unique(
        [n for word in (b"cats", b"dogs", b"owlets") for n in extract_features(word)]
    )
    weights = np.random.default_rng(0).random(len(features))
    examples_df = documents(spark, list(enumerate(texts))).selectExpr("binary(text)")

    penalty = toxicity._build_pair_penalty(examples_df, features, swapper)

    pairs = [pair for text in texts for pair in swapper.pairs(text)]
    logits = [
        [
            compute_weighted_score(plain_words(s), dict(zip(features, weights)))
            for s in p
        ]
        for p in pairs
    ]
    expected = np.square(np.diff(logits)).mean()
    assert weights @ penalty.times(weights, len(weights)) == pytest.approx(expected)


def test_predictive_word_is_learned_despite_thousands_of_stronger_features(spark):
    # All toxic text here is synthetic. Each word in frequent_words occurs in more toxic
    # documents than "varlet" does.
    frequent_words = " ".join(f"r{n:x}" for n in range(4500))
    texts = [f"{frequent_words} {n}" for n in range(8)] + [
        f"{generate_text(n, 9)} varlet" for n in range(5)
    ]
    texts += [generate_text(n, 10) for n in range(200)]
    labels_df = create_labels_df(spark, [(n, int(n < 13)) for n in range(len(texts))])

    model = toxicity.train(documents(spark, list(enumerate(texts))), labels_df)

    text = generate_text(500, 9).encode()
    clean_score, toxic_score = model.probabilities([text, text + b" varlet"])
    assert clean_score < 0.5 < toxic_score


def test_swapper_replaces_one_term_within_its_sentence():
    swapper = IdentityTermSwapper([["cats", "dogs", "owls"], ["old", "young"]], swaps=5)
    assert sorted(swapper.pairs("Nothing here. Old CATS nap!")) == [
        ("old cats nap", "old dogs nap"),
        ("old cats nap", "old owls nap"),
        ("old cats nap", "young cats nap"),
    ]


def test_scores_edge_cases_and_detects_toxic_suffix_in_long_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(5, 60_000) + " “You” dolt, you nitwit, you buffoon"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    scores = {
        (row.doc_id, row.text): row.score
        for row in toxicity.score(docs_df, model).collect()
    }
    filtered_df = toxicity.drop_toxic(docs_df, model)

    assert scores[1, None] == scores[2, ""] == 0
    assert [key for key, score in scores.items() if not 0 <= score < 0.5] == rows[-1:]
    assert filtered_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text, row.score) for row in filtered_df.collect()
    ) == Counter((*row, "mine") for row in rows[:-1])


@pytest.mark.parametrize("marks", [[], [(4, 0), (6, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, marks):
    model = toxicity.train(
        documents(spark, make_edge_case_rows(10)), create_labels_df(spark, marks)
    )
    assert model.probabilities([b"You dolt", b"x " * 1000]).max() < 0.5
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, dataset_dir).where("held_out")
    labeled_df = scored_df.join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01


def test_long_texts_are_flagged_only_with_toxic_suffix(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    docs_df = queries.read_table(spark, dataset_dir)
    model = toxicity.train(docs_df, queries.training_labels(spark, dataset_dir))
    labels_df = queries.read_table(spark, dataset_dir, "labels")
    held_out_df = docs_df.join(labels_df, "doc_id").where(queries.held_out())
    scored_rows = toxicity.score(held_out_df.where("lang = 'en'"), model).collect()
    rng = random.Random(0)
    clean_texts, toxic_texts = (
        sorted(
            row.text for row in scored_rows if row.toxic == (row.score >= 0.5) == label
        )
        for label in (0, 1)
    )
    texts = [
        " ".join(" ".join(rng.sample(clean_texts, 120)).split()[:20_000])
        for _ in range(40)
    ]

    assert (
        model.probabilities([text.encode() for text in texts]) >= 0.5
    ).mean() <= 0.05
    with_toxic_suffix = [f"{text} {rng.choice(toxic_texts)}".encode() for text in texts]
    assert (model.probabilities(with_toxic_suffix) >= 0.5).mean() >= 0.9
