from __future__ import annotations

import random
import re
from collections import Counter
from re import _constants as op
from re import _parser

import pytest

from cardtide.llm import licenses, queries
from cardtide.llm.license_rules import RULES, parse
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    with_clashing_columns,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "Under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "© 2020 Somebody. Tous droits réservés.": "copyright,reserved",
    "This is not licensed under the GPL.": "",
    "The general went to the public library by Apache helicopter.": "",
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_license_stats(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def generate_matching_text(nodes, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regular expression."""
    text = ""
    for opcode, value in nodes:
        if opcode is op.LITERAL:
            text += chr(value)
        elif opcode is op.NOT_LITERAL:
            text += "x"
        elif opcode is op.RANGE:
            text += chr(rng.randint(*value))
        elif opcode is op.IN:
            text += generate_matching_text([rng.choice(value)], rng)
        elif opcode is op.BRANCH:
            text += generate_matching_text(rng.choice(value[1]), rng)
        elif opcode in (op.MAX_REPEAT, op.MIN_REPEAT):
            min_repeats, max_repeats, subpattern = value
            repeats = rng.randint(min_repeats, min(max_repeats, 4))
            text += "".join(
                generate_matching_text(subpattern, rng) for _ in range(repeats)
            )
    return text


def generate_rule_examples(per_rule: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    parsed = [_parser.parse(rule.pattern) for rule in RULES]
    return [
        (i, generate_matching_text(nodes, rng))
        for i, nodes in enumerate(parsed)
        for _ in range(per_rule)
    ]


def resolve_overlaps_pairwise(text: str) -> list[tuple[int, int, int, bool]]:
    normalized = " ".join(tokenize_words(text)) + " "
    spans = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern}) ", normalized)
    ]
    outermost = [
        a
        for a in spans
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (b[:2] != a[:2] or b < a) for b in spans
        )
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[2] < a[2] and b[0] < a[1] and a[0] < b[1] for b in outermost)
    ]
    return sorted((*span, span not in unsuppressed) for span in spans)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(rows):
        docs = with_clashing_columns(documents(spark, rows))
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        return queries.license_report(spark, str(tmp_path))

    return run_report


def test_every_rule_match_contains_a_rule_keyword():
    assert len(RULES) > 200
    patterns_missing_keyword = {
        RULES[rule_index].pattern
        for rule_index, text in generate_rule_examples(40)
        if not set(RULES[rule_index].keywords) & set(text.split())
    }
    assert not patterns_missing_keyword


def test_notices_get_most_specific_label(report):
    rows = report(list(enumerate(LICENSE_NOTICES))).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(LICENSE_NOTICES.values())
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)


def test_detections_match_brute_force_reference(spark):
    rng = random.Random(1)
    examples = [text for _, text in generate_rule_examples(1)]
    texts = [" ".join(rng.sample(examples, 6)) for _ in range(60)] + [
        ", ".join(examples)
    ]

    scanned = licenses.detect_licenses(
        with_clashing_columns(documents(spark, list(enumerate(texts))))
    )

    for row in scanned.collect():
        actual = [
            (match.start, match.end, match.priority, match.suppressed)
            for match in row.detections
        ]
        assert actual == resolve_overlaps_pairwise(row.text) and row.words == "mine"


def test_earlier_rule_wins_partial_overlap_but_loses_to_enclosing_match(spark):
    rules = parse("first b b c\nsecond a a b\nthird x x b c", 1.0)
    scanned = licenses.detect_licenses(
        documents(spark, [(1, "a b c, x b c")]), rules
    ).first()
    assert [match.label for match in scanned.detections if not match.suppressed] == [
        "first",
        "third",
    ]


def test_base_phrase_stats_match_reference_on_edge_case_rows(report):
    rows = make_edge_case_rows() + [
        (20, "CC_BY cc\nby, acc by, cc byé, ALL-Rights:reserved!"),
        (21, "ALL RİGHTS RESERVED, cc by, Lesser General Public License"),
        (22, "cc by " * 20_000),
    ]
    report_df = report(rows)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report_df))
    assert Counter(row[:6] for row in report_df.collect()) == Counter(
        reference_license_stats(*r) for r in rows
    )


def test_empty_input_returns_empty_report(report):
    assert report([]).isEmpty()
