"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cardtide.llm import queries, secret_scan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}

IDENTIFIERS = (
    """internationalization getElementsByClassName ConcurrentModificationException
    MAXIMUM_RETRY_ATTEMPTS shopping_basket_total docs/guides/getting-started
    Donaudampfschifffahrt quarterly-report-2023-final 12345678901234567 --------------------
    AbstractSingletonProxyFactoryBean unsubscribeFromNewsletter""".split()
)


def reference_secret_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(n, generate_text(n, 200)) for n in range(10)])
    return secret_scan.train(secret_scan.build_training_samples(docs))


def test_log_likelihood_ratio_matches_reference_markov_chains(spark):
    samples = [
        ("xQ7z", True),
        ("Q7Q7", True),
        ("name", False),
        ("names", False),
        ("a_name", False),
    ]
    num_states = 67
    tokens = ["Q7z", "name", "x_", "nQ7a"]

    def log_likelihood(token: str, is_random: bool) -> float:
        transitions = [
            pair
            for s, label in samples
            if label == is_random
            for pair in pairwise(f"^{s}")
        ]
        state_counts = Counter(state for state, _ in transitions)
        probs = (
            (transitions.count(t) + 1) / (state_counts[t[0]] + num_states)
            for t in pairwise(f"^{token}")
        )
        return sum(math.log(0.9 * prob + 0.1 / num_states) for prob in probs)

    ratio_model = secret_scan.train(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    actual = (
        documents(spark, list(enumerate(tokens)))
        .select(ratio_model.of(F.col("text")))
        .collect()
    )

    expected = [
        log_likelihood(token, True) - log_likelihood(token, False) for token in tokens
    ]
    assert [value for (value,) in actual] == pytest.approx(expected, abs=0.002)


def test_detects_unseen_random_keys_but_not_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(200)]
    docs = documents(
        spark, [(n, f"é😀 {token}.") for n, token in enumerate(keys + IDENTIFIERS)]
    )

    scanned = secret_scan.scan_secrets(with_clashing_columns(docs), model)
    spans_by_token = {
        row.text[3:-1]: list(map(tuple, row.secrets)) for row in scanned.collect()
    }

    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scanned))
    assert sum(spans_by_token[key] == [("random", 3, 35)] for key in keys) >= 190
    assert [name for name in IDENTIFIERS if spans_by_token[name]] == []


def test_trains_on_arbitrary_labelled_strings(spark):
    samples = [
        ("qz" * 80, True),
        ("ab" * 80, False),
        (None, True),
        ("x", None),
        ("", True),
    ]
    model = secret_scan.train(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    scanned = secret_scan.scan_secrets(
        documents(spark, [(1, f"{'ab' * 10} {'qz' * 10}")]), model
    )
    assert list(map(tuple, scanned.first().secrets)) == [("random", 21, 41)]


def test_rule_based_detections_match_reference_regexes(spark, tmp_path):
    rng = random.Random(4)
    parts = "token|TOKEN|Api_Key|passwd|ſecret|toKen|=|:| |'|\"|abc|a1b2c3|😀|\n|AKIA".split(
        "|"
    )
    parts += [
        "X7Q9Z",
        "0123456789ab",
        "0123456789ab" * 2,
        "AKIA" + "Z" * 15,
        "token:",
        "secret = ",
    ]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(parts, k=30))) for n in range(100, 300)
    ]
    rows += [
        (20, "token:token:abcdefgh"),
        (21, "token=abcdef " * 10_000),
        (22, "f" * 200_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        spans = reference_secret_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            tuple(spans),
        )

    def parse_report_row(row):
        return *row[:5], tuple(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))

    report = queries.secret_report(spark, str(tmp_path)).collect()
    assert Counter(map(parse_report_row, report)) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_token_inside_rule_based_match_is_not_reported_twice(spark, model):
    scanned = secret_scan.scan_secrets(
        documents(spark, [(1, "secret: 9fQx2LmZ7vKp0RtY4bNc8WsD")]), model
    )
    assert [span.kind for span in scanned.first().secrets] == ["assign"]


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    model = secret_scan.train(secret_scan.build_training_samples(docs, generated=0))
    assert secret_scan.scan_secrets(docs, model).isEmpty()
