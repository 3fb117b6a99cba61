"""Generate a small synthetic market dataset in which nearly every row is an edge case.

Values are sampled from low-cardinality pools, so ties, duplicate keys, nulls and boundary values
are common. Each table is split across several files so that groups of rows span multiple tasks.
"""

from __future__ import annotations

import itertools
import math
import random
from pathlib import Path

from tests.samples import at, day, interest_frame, listing, response, write_tables

IDS = ["1", "2", "3", "10", "11", "20", "c-a", "ñ"]
CARD_NAMES = [
    None,
    "",
    "Mirel ex",
    "Mirel ex",
    "mirel EX ",
    "Añil's V 1/2 (Alt Art)",
    "151",
    "炎 🃏",
    "ｚ",
]
SET_NAMES = [None, "", "Dusk Vale", " dusk vale", "Ember", "Ember"]
CARD_NUMBERS = [None, "", "001/020", "1", "1", " 01 /9", "000", "TG-5"]
GRADES = [
    "psa10",
    "psa9",
    "psa8",
    "cgc10",
    "cgc10pristine",
    "bgs95",
    "psa 10",
    "ungraded",
    "raw",
]
PRICES = [
    None,
    0,
    -4,
    0.5,
    1,
    1.1,
    9,
    10,
    15,
    16,
    20,
    20.09,
    34,
    40,
    42.5,
    100,
    1000,
    12345.67,
]
RAW_PRICES = [*PRICES, 2.675, 0.0, "0", "", " 7.125 ", "N/A", "1,200", 1e15, [], True]
RAW_IDS = [*IDS, 1, 2, 30, "0", 0, "", None, [1]]
SEARCH_TERMS = [
    "mirel ex",
    "Mirel ex",
    "añil v alt art",
    "ember",
    "dusk vale",
    "炎 🃏",
    "",
]
CATEGORIES = ["mostActive", "newLows", "fallingKnives", "staffPicks"]
DAY_OFFSETS = [-45, -1, 0, 1, 10, 15, 16, 17, 18, 21, 22, 23, 24, 25, 28, 29, 30]


def write_messy_market(folder: Path, seed: int) -> str:
    draw = random.Random(seed)
    pick = draw.choice

    def sample_rows(rows, fraction):
        return [row for row in rows if draw.random() < fraction]

    def duplicate_and_shuffle(rows):
        rows = rows + sample_rows(rows, 0.2)
        return draw.sample(rows, len(rows))

    def random_run_metadata():
        run_id = pick([1, 2, 258])
        fetch_day = pick([29, 30, 31])
        hour = pick([0, 9, 23.9])
        return {"run_id": run_id, "fetched_at": at(fetch_day, hour)}

    def random_watchlist(*choices):
        return [
            (i, *map(pick, choices), pick([True, True, True, False, None]))
            for i in range(14)
        ]

    grade_keys = sample_rows(
        itertools.product([*IDS[1:], "orphan"], map(day, DAY_OFFSETS), GRADES), 0.75
    )
    variants = ["holofoil", "Holofoil", "normal"]
    variant_keys = sample_rows(
        itertools.product(IDS, map(day, DAY_OFFSETS), variants), 0.7
    )
    market_keys = sample_rows(
        itertools.product(SEARCH_TERMS, map(day, range(1, 31)), map(day, [9, 29, 30])),
        0.9,
    )
    base_cards = [(card_id, pick(CARD_NAMES), pick(SET_NAMES)) for card_id in IDS]

    return write_tables(
        folder,
        parts=3,
        feed_responses=duplicate_and_shuffle(
            [_random_response(draw, random_run_metadata()) for _ in range(420)]
        ),
        interest_frames=duplicate_and_shuffle(
            [
                row
                for _ in range(90)
                for row in _random_interest_frame(draw, random_run_metadata())
            ]
        ),
        listing_results=duplicate_and_shuffle(
            [_random_listing(draw) for _ in range(500)]
        ),
        catalog_watch_sets=random_watchlist(["s1", "s2", "", None], SET_NAMES),
        graded_watch=random_watchlist(
            [*IDS[:3], "", None], [*CARD_NAMES[:4]], CARD_NAMES
        ),
        trends_watch_terms=random_watchlist([*SEARCH_TERMS[:5], None, "?"], CARD_NAMES),
        catalog_cards=[
            (*card, pick(["s1", "s2", None]), pick(CARD_NUMBERS))
            for card in base_cards[1:]
        ],
        graded_cards=[
            (
                *card,
                pick(CARD_NUMBERS),
                pick(["Rare", None]),
                pick(["a.png", None]),
                pick(PRICES),
            )
            for card in base_cards
        ],
        catalog_price_snapshots=[
            (*key, *draw.choices(PRICES, k=4)) for key in variant_keys
        ],
        graded_price_snapshots=[
            (*key, pick(PRICES), pick(PRICES), pick([None, -1, 0, 3, 3, 2**31 - 1]))
            for key in grade_keys
        ],
        trends_snapshots=[
            (*key, pick([None, 0, 5, 40, 100]))
            for key in sample_rows(
                itertools.product(SEARCH_TERMS, map(day, range(-40, 4))), 0.95
            )
        ],
        market_trends=[
            (
                *key,
                pick([None, "3", *"2222222"]),
                pick(CARD_NAMES),
                pick([None, 0, 0, 1, 2, 100]),
            )
            for key in market_keys
        ],
    )


def _random_payload(draw: random.Random, **choices: list) -> object:
    """Return a dict with most of the given fields or, occasionally, a malformed value."""
    if draw.random() < 0.1:
        return draw.choice([None, 7, "text", [], {}, [{"market": 1}]])
    return {
        name: draw.choice(values)
        for name, values in choices.items()
        if draw.random() < 0.85
    }


def _random_graded_card(draw: random.Random) -> object:
    grade_keys = draw.sample(
        ["psa10", "PSA_10", "psa1.0", "psa9", "Psa9", "cgc9.5", "PSA 10"], k=4
    )
    counts = [None, 0, 5, "5", 900, 1.0, "many", 2**31]
    sales = {
        key: _random_payload(
            draw, medianPrice=RAW_PRICES, averagePrice=RAW_PRICES, count=counts
        )
        for key in grade_keys
    }
    return _random_payload(
        draw,
        tcgPlayerId=RAW_IDS,
        id=[None, "", 0] * 20 + ["c-a", "c-b", "c-c", 20],
        name=[*CARD_NAMES, 0, 151],
        setName=SET_NAMES,
        set=[_random_payload(draw, name=SET_NAMES)],
        cardNumber=[*CARD_NUMBERS, 0],
        number=[*CARD_NUMBERS, 0],
        rarity=[None, "", "Rare", False],
        imageCdnUrl400=[None, "", "400.png"],
        imageCdnUrl200=[None, "", "200.png"],
        images=[_random_payload(draw, small=["", "small.png"])],
        imageUrl=["", "thumb.png"],
        prices=[_random_payload(draw, market=RAW_PRICES)],
        currentPrice=RAW_PRICES,
        ebay=[_random_payload(draw, salesByGrade=[sales, sales, sales, []])],
    )


def _random_catalog_card(draw: random.Random) -> object:
    price_fields = dict.fromkeys(["market", "low", "mid", "high"], RAW_PRICES)
    prices = {
        variant: _random_payload(draw, **price_fields)
        for variant in ("normal", "holofoil", "Holofoil")
    }
    dates = [
        "2024/02/29",
        "2023/02/29",
        "2024-1-5",
        "0000/01/01",
        "0001/01/01",
        "",
        2024,
    ]
    return _random_payload(
        draw,
        id=RAW_IDS,
        name=CARD_NAMES,
        number=[*CARD_NUMBERS, 4],
        rarity=[None, "Rare"],
        set=[_random_payload(draw, id=["s1", "s2"], name=SET_NAMES, releaseDate=dates)],
        images=[_random_payload(draw, small=["small.png"])],
        tcgplayer=[_random_payload(draw, url=["", "page"], prices=[prices])],
    )


def _random_response(draw: random.Random, run_metadata: dict) -> dict:
    pick = draw.choice
    feed = pick(
        ["catalog", "sets", "watch", "search", "mover_list", "mover_detail", "fx"]
    )
    cards = [_random_graded_card(draw) for _ in range(pick([0, 1, 2, 3]))]
    page = pick([0, 1, 1, 1, 2, 2, 3, 5])
    if feed == "catalog":
        cards = [_random_catalog_card(draw) for _ in cards]
        total = pick([None, 250, 600, 600, "600", 2000])
        row = response(
            feed, pick(["s1", "s2", "s3", ""]), cards, page=page, total=total
        )
    elif feed == "sets":
        row = response(
            feed, pick(SET_NAMES[2:]), cards + [None] * pick([0, 48, 50]), page=page
        )
    elif feed == "mover_list":
        row = response(
            feed, pick(CATEGORIES), dict.fromkeys(draw.sample(CATEGORIES, 3), cards)
        )
    elif feed == "fx":
        mxn, jpy = draw.choices(["17.25", '"141.5"', "0", '""', "null", '"?"'], k=2)
        row = response(feed, "USD", body=f'{{"rates": {{"MXN": {mxn}, "JPY": {jpy}}}}}')
    else:
        request_keys = IDS + (
            [] if feed == "mover_detail" else [*CARD_NAMES[1:], "ex, MIREL ember", "?"]
        )
        row = response(
            feed, pick(request_keys), pick([cards, _random_graded_card(draw)])
        )
    failure_override = pick(
        [{}] * 20 + [{"status": s} for s in (None, 429)] + [{"body": None}]
    )
    truncation_override = {"body": row["body"][:-1]} if draw.random() < 0.03 else {}
    return row | run_metadata | failure_override | truncation_override


def _random_interest_frame(draw: random.Random, run_metadata: dict) -> list[dict]:
    job = draw.choice(["terms", "market"])
    terms = draw.choices(SEARCH_TERMS, k=1 if job == "terms" else 4)
    columns = [draw.choice([term] * 5 + ["respelled", "date"]) for term in terms] + [
        "isPartial"
    ]
    values = [None, math.nan, math.inf, 3e9, -0.5, 0, 7.9, 50, 100]
    length = draw.choice([0, 3, 5])
    series = {
        name: draw.choices(values, k=length)
        for name in draw.sample(columns, len(columns))
    }
    return interest_frame(
        job, "|".join(terms), series, failed=draw.random() < 0.15, **run_metadata
    )


def _random_listing(draw: random.Random) -> dict:
    pick = draw.choice
    grades = ["PSA-10", "psa9", "cgc 10 psa 9", "psa"]
    title_parts = [pick(CARD_NAMES), pick(CARD_NUMBERS), pick(SET_NAMES), pick(grades)]
    return listing(
        draw.randrange(120),
        " ".join(filter(None, title_parts)) if draw.random() < 0.95 else None,
        search_term=pick(["a", "A", ""]),
        price_mxn=pick([*PRICES, 629, 666]),
        sold_quantity=pick([None, 0, 5, 50, -(2**31), 2**31 - 1]),
        visits=pick([None, 9]),
        fetched_at=at(pick([15, 16, 29, 30]), pick([0, 23.9])),
    )
