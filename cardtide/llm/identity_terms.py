"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral terms for groups of people. Terms in the same list are interchangeable.
IDENTITY_TERMS = (
    """gay lesbian bisexual transgender queer straight heterosexual homosexual nonbinary male female
    black white asian african european hispanic latino indigenous arab mexican chinese indian
    american muslim jewish christian catholic protestant hindu buddhist sikh atheist deaf blind
    disabled autistic elderly young""".split(),
    """women men girls boys gays lesbians asians africans europeans latinos arabs mexicans indians
    americans immigrants refugees muslims jews christians catholics hindus buddhists sikhs
    atheists""".split(),
    "woman man girl boy mother father wife husband immigrant refugee jew".split(),
    "islam judaism christianity hinduism buddhism sikhism atheism".split(),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentityTermSwapper:
    """Generates up to ``swaps`` variants of a sentence for each identity term it contains."""

    def __init__(
        self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS, swaps: int = 3
    ):
        self._swaps = swaps
        self._others = {
            term.lower(): [other.lower() for other in group if other != term]
            for group in term_groups
            for term in group
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lowercased ``(original, counterfactual)`` sentence pairs with one term swapped.

        Replacements are selected by a hash of the sentence, so they vary but are deterministic.
        """
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = _WORD_PATTERN.findall(sentence)
            for term in sorted(self._others.keys() & words):
                original = " ".join(words)
                alternatives = self._others[term]
                start = zlib.crc32(original.encode())
                for index in range(start, start + min(self._swaps, len(alternatives))):
                    replacement = alternatives[index % len(alternatives)]
                    yield original, " ".join(
                        replacement if word == term else word for word in words
                    )
