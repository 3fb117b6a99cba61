"""The searchable card archive: cards from search results, their languages, and a text index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardtide.analytics import search
from cardtide.feeds import accounts, graded
from cardtide.feeds.responses import SEARCH
from cardtide.loads.cards import save_graded
from cardtide.loads.reports import JobReport, write_job_report
from cardtide.loads.steps import StepRunner
from cardtide.operators.matching import build_ngram_index
from cardtide.operators.merge import write_order
from cardtide.scratch import staged
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.sources.following import consume_changes, is_up_to_date
from cardtide.tables import (
    CARD_LANGUAGES,
    CARD_WORDS,
    FEED_RESPONSES,
    GRADED_CARDS,
    WORD_GRAMS,
)


def load_archive(landing: Tables, store: Store) -> list[JobReport]:
    """Archive new search results, and index the cards that any job has added or renamed."""
    reports = StepRunner(landing, store, [FEED_RESPONSES]).run(
        "archive", _load, FEED_RESPONSES
    )
    consume_changes(
        store, GRADED_CARDS, CARD_WORDS, lambda cards: _update_text_index(store, cards)
    )
    return reports


def get_text_index(tables: Tables) -> search.TextIndex:
    """Return the stored text index if it is up to date; otherwise compute it from the cards."""
    if is_up_to_date(tables, GRADED_CARDS, CARD_WORDS):
        return search.TextIndex(tables.read(CARD_WORDS), tables.read(WORD_GRAMS))
    words = search.card_words(tables.read(GRADED_CARDS))
    return search.TextIndex(words, build_ngram_index(words))


def card_languages(tables: Tables) -> DataFrame:
    """Return each card with every language it was found in.

    Reads the stored table if it exists, and otherwise falls back to the search responses.
    """
    if tables.has(CARD_LANGUAGES) or not tables.has(FEED_RESPONSES):
        return tables.read(CARD_LANGUAGES)
    responses = tables.read(FEED_RESPONSES)
    return search.extract_card_languages(
        graded.parse_lookup_cards(responses, SEARCH), responses
    )


def _load(landing: Tables, store: Store) -> list[JobReport]:
    responses = landing.read(FEED_RESPONSES)
    with staged(graded.parse(responses, SEARCH)) as entries:
        cards = graded.search_writes(entries)
        languages = search.extract_card_languages(cards, responses).select(
            "*", write_order("0")
        )
        *_, report = run_concurrently(
            store.spark,
            lambda: save_graded(store, entries, cards),
            lambda: store.upsert(CARD_LANGUAGES, languages, cards),
            lambda: write_job_report(store, accounts.search(entries)),
        )
    return [report]


def _update_text_index(store: Store, cards: DataFrame) -> None:
    """Replace the indexed words of the given cards. Orphaned n-grams are harmless and are kept."""
    words = search.card_words(cards)
    run_concurrently(
        store.spark,
        lambda: store.exchange(CARD_WORDS, cards.select("tcgplayer_id"), words),
        lambda: store.exchange(
            WORD_GRAMS, words.select("word").distinct(), build_ngram_index(words)
        ),
    )
