from __future__ import annotations

from itertools import product

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cardtide.llm.pre_tokens import SPLIT_PATTERN, split

TEXT_FRAGMENTS = [
    *"' '  astmdrvelS9½-é日😀\n\t\x00\x1c\x85\xa0　́",
    "'s",
    "'re",
    "'ve",
    "'ll",
]


def matches(texts: list[str]) -> list[list[bytes]]:
    pattern = regex.compile(SPLIT_PATTERN)
    return [[token.encode() for token in pattern.findall(text)] for text in texts]


def test_split_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nslre1-", repeat=length)
    ]
    assert split(texts).to_pylist() == matches(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_split_matches_regex_on_arbitrary_text(texts):
    assert split(texts).to_pylist() == matches(texts)


def test_pre_tokens_do_not_cross_text_boundaries():
    texts = ["we'", "ll", "", "go  ", "on", "'r", "e", ""]
    assert split(texts).to_pylist() == matches(texts)
    assert split([]).to_pylist() == []


def test_custom_pattern_returns_full_matches():
    assert split(["12345 é", ""], r"(\d){1,3}|\D+").to_pylist() == [
        [b"123", b"45", " é".encode()],
        [],
    ]
