"""Column expression tests against known cases and Python reference calculations."""

from __future__ import annotations

import itertools
import json
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardtide.functions import grades, money, ragged_json, text
from cardtide.functions.dates import release_date, utc_date, utc_hour
from cardtide.tables import MONEY
from tests.samples import create_df, usd


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate the expression for each input value, provided as column ``x``."""
    df = create_df(spark, {"x": data_type}, [(value,) for value in inputs])
    return df.select(expression).toArrow().column(0).to_pylist()


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def wrap_json_reader(reader):
    """Wrap the JSON value ``x`` in a document's single-element array and apply ``reader`` to it."""
    document = """concat('{"list": [', x, ']}')"""
    fields = ragged_json.document_fields(ragged_json.parse_document(document))
    items = ragged_json.items(ragged_json.extract_container(fields, "'list'", document))
    return F.expr(f"transform({items}, item -> {reader('item')})[0]")


def test_price_accepts_only_numbers_and_numeric_strings(spark):
    valid = {
        "2.675": 2.67,
        "2.665": 2.67,
        "0.125": 0.12,
        "1.005": 1.00,
        "-3.456": -3.46,
        "-0.001": 0,
        "0": 0,
        "1e3": 1000,
        "9999999999.99": "9999999999.99",
        '" 12.5 "': 12.5,
        r'"\t7.\n"': 7,
        r'" +.5"': 0.5,
        '"2E2"': 200,
    }
    invalid = [
        '"1,200"',
        '"12d"',
        '"0x10"',
        '"NaN"',
        '"inf"',
        '"1e999"',
        '""',
        '"1 2"',
        r'"\"5\""',
    ]
    invalid += ["1e15", "9999999999.999", "true", "null", "[5]", '{"a":5}']
    cases = {raw_value: usd(valid.get(raw_value)) for raw_value in [*valid, *invalid]}
    check(spark, wrap_json_reader(ragged_json.price), cases)


def test_price_rounding_uses_exact_binary_value(spark):
    rng = random.Random(1)
    values = [n / 1000 for n in range(-3000, 3000)]
    values += [rng.randrange(10**12) / 100 + 0.005 for _ in range(3000)]
    actual = evaluate_expression(
        spark, wrap_json_reader(ragged_json.price), map(json.dumps, values)
    )
    assert actual == [Decimal(f"{value:.2f}") for value in values]


def test_counts_are_plain_32_bit_integers(spark):
    cases = {"7": 7, '"7"': 7, "-2147483648": -(2**31), "0": 0}
    cases |= dict.fromkeys(
        ["7.0", '"7.0"', "1e2", "2147483648", '"many"', "true", "[]", "9" * 30]
    )
    check(spark, wrap_json_reader(ragged_json.integer), cases)


def test_text_and_presence_depend_on_json_type(spark):
    unsupported = dict.fromkeys(["null", "true", "[1]", '{"a":1}'])
    valid = {
        '"a"': "a",
        '" "': " ",
        '"0"': "0",
        "12": "12",
        '"true"': "true",
        '"[1]"': "[1]",
    }
    check(
        spark,
        wrap_json_reader(ragged_json.text),
        valid | unsupported | {'""': "", "0": "0"},
    )
    falsy = dict.fromkeys(['""', "0", "0.0", "-0.0"])
    check(spark, wrap_json_reader(ragged_json.present), valid | unsupported | falsy)


@pytest.mark.parametrize("escaped", [False, True])
def test_json_like_strings_round_trip_unchanged(spark, escaped):
    tokens = [
        "",
        "~",
        '"',
        "\\",
        "[",
        "{",
        "}",
        ":",
        ",",
        "0",
        "-0.0",
        "true",
        "null",
        "ñ",
    ]
    texts = ["".join(parts) for parts in itertools.product(tokens, repeat=3)]

    def encode_json(value):
        escapes = "".join(f"\\u{ord(character):04x}" for character in value)
        return f'"{escapes}"' if escaped else json.dumps(value)

    assert (
        evaluate_expression(
            spark, wrap_json_reader(ragged_json.text), map(encode_json, texts)
        )
        == texts
    )
    present = evaluate_expression(
        spark, wrap_json_reader(ragged_json.present), map(encode_json, texts)
    )
    assert present == [value or None for value in texts]


@pytest.mark.parametrize("places", [0, 1])
def test_percent_change_is_exact(spark, places):
    rng = random.Random(2)
    pairs = [
        (20, 20.09),
        (16, 15),
        (8, 9),
        (-4, 2),
        (0.01, "9999999999.99"),
        (0, 5),
        (None, 1),
    ]
    pairs += [
        (rng.randrange(1, 4000) / 100, rng.randrange(4000) / 100) for _ in range(5000)
    ]
    df = create_df(spark, {"old": MONEY, "new": MONEY}, pairs)

    for old, new, change in df.select(
        "*", money.percent_change("old", "new", places)
    ).collect():
        step = Decimal(1).scaleb(-places)
        assert change == (
            (100 * (new - old) / old).quantize(step, ROUND_HALF_UP) if old else None
        )


def test_converts_and_formats_prices_in_three_currencies(spark):
    cases = {
        1234.5: "US$1,234.50 · MX$22,838 · ¥185,175",
        1: "US$1.00 · MX$18 · ¥150",
        3: "US$3.00 · MX$56 · ¥450",
        -0.01: "US$-0.01 · MX$-0 · ¥-2",
        None: "-",
    }
    check(spark, money.price_text("x", money.ExchangeRates()), cases, MONEY)
    check(
        spark,
        money.convert_to_whole_units("x", 18.5),
        {1: 18, 3: 56, None: None},
        MONEY,
    )


def test_purchase_range_rounds_half_up(spark):
    check(
        spark,
        money.scale_price("x", money.BUY_LOW_RATIO),
        {40: usd(34), 1.1: usd(0.94)},
        MONEY,
    )
    check(
        spark,
        money.scale_price("x", money.BUY_HIGH_RATIO),
        {40: usd(36), 1.05: usd(0.95)},
        MONEY,
    )


def test_formats_grade_keys_as_labels(spark):
    labels = {
        "psa10": "PSA 10",
        "PSA_9": "PSA 9",
        "CGC9.5": "CGC 9.5",
        "bgs9_5": "BGS 9.5",
        "cgc10pristine": "CGC 10",
        "psa1.0": "PSA 10",
        "psa10.0": "PSA 100",
        "psa05": "PSA 0.5",
        "Ungraded": "Ungraded -",
        "raw": "RAW -",
        "psa 10": "PSA 10 -",
        "9psa8": "9PSA8 -",
        "": " -",
    }
    check(spark, grades.grade_label(F.expr(grades.normalized_grade_sql("x"))), labels)


def test_extracts_one_and_two_word_grades_from_titles(spark):
    cases = {
        "Carta PSA-10 psa10": ["psa10"],
        "psa 9 y CGC 10": ["psa9", "cgc10"],
        "psa 100 xpsa9 psa x 9": [],
        None: None,
    }
    check(spark, grades.grades_in_title(text.words("x"), grades.RESALE_GRADES), cases)


def test_search_terms(spark):
    terms = {
        "Pyrodon ex - 199/165": "pyrodon ex",
        "Umbrak VMAX (Alternate Art Secret)": "umbrak vmax alternate art",
        "Team Comet's Mirel ex - 231/182": "team comet mirel ex",
        "Voltik - QRTX020": "voltik qrtx020",
        "Mirel TG05/TG30": "mirel",
        "Ka-Ru V 12/90 (Full Art)": "ka ru v full",
        "Mirel (Art) (Art)": "mirel art art",
        "Mirel ex (ex Promo)": "mirel ex",
        "Mirel (mega (alt) art)": "mirel art) mega",
        "Mirel (secret": "mirel (secret",
        "Polyk2 a1_b ٣": "polyk2 a1_b",
        "Zoréx2 V": "zoréx2 v",
        "Mirel’s 7's": "mirel’s",
        "(Full Art)": "full art",
        "151": "",
        None: "",
    }
    check(spark, text.search_term("x"), terms)


def test_tokenization_and_ngrams(spark):
    check(
        spark, text.words("x"), {"¡Añil-GX_7 ½ 炎!": ["añil", "gx", "7", "炎"], "": []}
    )
    bigrams = {"a b a b": ["a b", "b a"], "a": [], None: None}
    check(spark, text.word_ngrams(text.words("x"), F.lit(2)), bigrams)


def test_release_dates(spark):
    cases = {"2024/02/29": date(2024, 2, 29), "2024-01/05": date(2024, 1, 5)}
    cases |= dict.fromkeys(
        [
            "2023/02/29",
            "0000/01/01",
            "2024/1/5",
            "2024",
            "2024/01/05\n",
            " 2024/01/05",
            "",
            None,
        ]
    )
    check(spark, release_date("x"), cases)


def test_dates_and_hours_use_utc(spark):
    late = datetime(2025, 6, 30, 23, 59, 59, 999999, UTC)
    early = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    check(spark, utc_date("x"), {late: late.date(), early: early.date()}, "timestamp")
    hours = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in (late, early)}
    check(spark, utc_hour("x"), hours, "timestamp")
