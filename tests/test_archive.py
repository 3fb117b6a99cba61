"""Test substring search and language filtering against brute-force reference implementations."""

from __future__ import annotations

import random
import re

from cardtide.loads.cards import load_graded
from cardtide.operators.matching import build_ngram_index, match_substrings
from cardtide.plans import cards, loads
from cardtide.sources import Folder, Store
from tests.comparing import to_sorted_tuples
from tests.samples import create_df, graded_card, land, response, write_tables


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_ngram_index_matches_brute_force_substring_search(spark):
    rng = random.Random(1)
    vocabulary, substrings = (
        {
            "".join(rng.choices("abé炎", k=rng.randint(1, max_length)))
            for _ in range(300)
        }
        for max_length in (9, 6)
    )
    ngram_index = build_ngram_index(
        create_df(spark, {"word": "string"}, zip(vocabulary))
    )

    actual_df = match_substrings(
        ngram_index, create_df(spark, {"piece": "string"}, zip(substrings))
    )

    assert to_sorted_tuples(actual_df) == sorted(
        (s, word) for s in substrings for word in vocabulary if s in word
    )


def test_card_search_with_partial_and_language_options_matches_brute_force(
    spark, tmp_path
):
    rng = random.Random(2)
    names = ["Mirel ex", "MIRÉL", "Tavo (Alt Art)", "Ramirela", "炎の竜 V", "", None]
    card_rows = [
        (
            f"{n:02}",
            rng.choice(names),
            rng.choice(["Ember", "Dusk ex", None]),
            f"{n % 7}/10",
        )
        for n in range(40)
    ]
    languages_by_card = {
        f"{n:02}": rng.sample(["japanese", None], rng.randint(1, 2)) for n in range(25)
    }
    responses = [
        response("search", "x", graded_card(card_id), language=language)
        for card_id, languages in languages_by_card.items()
        for language in languages
    ]
    input_dir = write_tables(tmp_path, graded_cards=card_rows, feed_responses=responses)
    search_texts = [
        "mirel",
        "EX  mir",
        "é",
        "e",
        "3/10",
        "の",
        "alt-tavo",
        "?!",
        "mirelex",
    ]

    def brute_force_search(partial, language):
        def is_match(text, card):
            card_words = words(" ".join(filter(None, card[1 : 3 + partial])))
            languages = {
                lang or "english" for lang in languages_by_card.get(card[0], [None])
            }
            term_matches = (
                any(term in w if partial else term == w for w in card_words)
                for term in words(text)
            )
            return words(text) and all(term_matches) and language in (None, *languages)

        hits_by_text = {
            text: [card for card in card_rows if is_match(text, card)]
            for text in search_texts
        }
        return sorted(
            (text, rank, *card[:3], len(hits))
            for text, hits in hits_by_text.items()
            for rank, card in enumerate(hits[:5], 1)
        )

    for options in ((True, None), (True, "japanese"), (False, "english")):
        actual_df = cards.card_search(spark, input_dir, search_texts, 5, *options)
        assert to_sorted_tuples(actual_df) == brute_force_search(*options)


def test_archive_search_matches_renamed_card_by_new_name_only(spark, tmp_path):
    def build_search_response(name, **overrides):
        return response("search", "typed", graded_card("1", name), **overrides)

    def get_matched_search_texts():
        results_df = cards.card_search(
            spark, store, ["irel", "avo"], partial=True, language="japanese"
        )
        return [row.search_text for row in results_df.collect()]

    landing_dir = write_tables(
        tmp_path, feed_responses=[build_search_response("Mirel", language="japanese")]
    )
    store = Store.open(spark, str(tmp_path / "store"))
    loads.archive_search(spark, landing_dir, store.path)
    assert get_matched_search_texts() == ["irel"]

    land(landing_dir, "later", build_search_response("Tavo", run_id=2))
    load_graded(Folder(spark, landing_dir), store, ["search"])
    assert get_matched_search_texts() == ["avo"]
    loads.archive_search(spark, landing_dir, store.path)
    assert get_matched_search_texts() == ["avo"]
