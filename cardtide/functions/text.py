"""Column expressions for tokens, n-grams, labels and search terms from card and listing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtide.functions import ColumnOrName

# Parenthesized words in a card name that distinguish editions and are kept in its search term.
EDITION_WORDS = "vmax vstar ex gx v alt art secret full alternate shining mega".split()
MAX_SEARCH_TERM_WORDS = 4

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_TOKEN_PATTERN = r"(?U)\S+"
_WHOLE_WORD_TEMPLATE = r"(?<![\p{L}\p{N}_])%s(?![\p{L}\p{N}_])"
_COLLECTOR_NUMBER_OR_SEPARATOR_PATTERN = r"\p{Nd}+/\p{Nd}+|[-/]"
_SET_CODE_PATTERN = _WHOLE_WORD_TEMPLATE % r"[a-z]{1,3}\p{Nd}+"
_BARE_NUMBER_PATTERN = _WHOLE_WORD_TEMPLATE % r"\p{Nd}+"
_PARENTHESES_PATTERN = r"\(([^)]*)\)"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving accents."""
    return _extract_all_matches(F.lower(text), _WORD_PATTERN)


def word_ngrams(tokens: ColumnOrName, length: ColumnOrName) -> Column:
    """Return the distinct n-grams of ``length`` words, each joined by single spaces."""
    windows = F.transform(tokens, lambda _, start: F.slice(tokens, start + 1, length))
    ngrams = F.filter(
        windows, lambda window: F.equal_null(F.array_size(window), length)
    )
    return F.array_distinct(F.transform(ngrams, lambda ngram: F.array_join(ngram, " ")))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def card_label(name: ColumnOrName, set_name: ColumnOrName) -> Column:
    """Format the ``name (set)`` label shown in card pickers; null if the name is null."""
    return F.concat(name, F.lit(" ("), null_to_empty(set_name), F.lit(")"))


def card_caption(
    set_name: ColumnOrName, number: ColumnOrName, rarity: ColumnOrName
) -> Column:
    """Format ``set #number · rarity``, leaving null parts blank."""
    return F.concat(
        null_to_empty(set_name),
        F.lit(" #"),
        null_to_empty(number),
        F.lit(" · "),
        null_to_empty(rarity),
    )


def search_term(name: ColumnOrName) -> Column:
    """Build a short search query from a card name. The result may be empty.

    Removes collector numbers, set codes, possessives and parenthesized text, then appends any
    edition words from the parentheses. ``Ka-Ru V 12/90 (Full Art)`` becomes ``ka ru v full``.
    """
    cleaned_name = _replace_with_space(
        _replace_with_space(
            F.lower(null_to_empty(name)), _COLLECTOR_NUMBER_OR_SEPARATOR_PATTERN
        ),
        _SET_CODE_PATTERN,
    )
    title = F.replace(
        _replace_with_space(cleaned_name, _PARENTHESES_PATTERN), F.lit("'s")
    )
    parenthesized_text = F.array_join(
        _extract_all_matches(cleaned_name, _PARENTHESES_PATTERN, group=1), " "
    )

    title_words = _extract_all_matches(
        _replace_with_space(title, _BARE_NUMBER_PATTERN), _TOKEN_PATTERN
    )
    edition_words = F.filter(
        _extract_all_matches(parenthesized_text, _TOKEN_PATTERN),
        lambda word: word.isin(EDITION_WORDS) & ~F.array_contains(title_words, word),
    )
    return F.array_join(
        F.slice(F.concat(title_words, edition_words), 1, MAX_SEARCH_TERM_WORDS), " "
    )


def _replace_with_space(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, " ")


def _extract_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)
