"""Feed parsing tests using handcrafted responses. The malformed bodies are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date

from cardtide.feeds import catalog, graded, interest, movers, pages, rates, watchlists
from cardtide.feeds.cards import explode_price_list
from cardtide.feeds.responses import classify_responses, explode_entries
from cardtide.tables import FEED_RESPONSES, GRADED_WATCH, INTEREST_FRAMES
from tests.comparing import to_sorted_tuples
from tests.samples import at, day, create_df, graded_card, interest_frame, response, usd


def create_responses_df(spark, *responses):
    return create_df(spark, FEED_RESPONSES, responses)


def test_classifies_response_outcomes(spark):
    bodies = {
        "ok": ['{"data":[1]}', ' {"data":{"a":null}}\n', '{"data":[{"a":1,"a":2}]}'],
        "empty": ["{}", '{"data":[ ]}', '{"data":{ }}', '{"data":7}', '{"Data":[1]}']
        + ['{"data":"[down]"}', json.dumps({"data": '{"id":1}'})],
        "malformed": [
            None,
            "",
            "null",
            "[]",
            '"x"',
            "<html>",
            '{"data":[{"a":1}',
            "{'data':[1]}",
        ]
        + [
            '{"data":[NaN]}',
            '{"data":[tru,1]}',
            '{"data":[1]} x',
            '{"data":[1]},{"data":[1]}',
        ]
        + ['{"id":1},null]}', '{"id":1},{"id":2}]}'],
    }
    rows = [
        response("search", key, body=body)
        for key, samples in bodies.items()
        for body in samples
    ]
    rows += [response("search", "no_answer", [1], status=None)]
    rows += [response("search", "http_error", [1], status=503)]
    rows += [
        response("fx", "ok", body='{"rates":{"MXN":1}}'),
        response("fx", "empty", [1]),
    ]

    result = classify_responses(create_responses_df(spark, *rows, rows[0])).collect()

    assert [
        (row.body, row.outcome) for row in result if row.outcome != row.request_key
    ] == []
    assert sorted(row.copies for row in result) == [1] * (len(rows) - 1) + [2]


def reference_outcome(body):
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    data = document.get("data")
    return "ok" if data and isinstance(data, list | dict) else "empty"


def test_corrupted_body_classification_matches_strict_json_parser(spark):
    rng = random.Random(9)
    card = graded_card(1, 'Añil "GX"', grades={"psa9": 2.5})
    payloads = [[card, None], card, [], {}, "[1]", json.dumps([card]), 0, [[]]]
    tokens = ["", *"{}[],:\"\\ \n\t0-.e'/#", "null", "NaN", "\x01", "/**/", "{}", "]}"]
    bodies = set()
    for _ in range(6000):
        body = json.dumps(
            {"data": rng.choice(payloads), "n": 1}, indent=rng.choice([None, 1])
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(body))
            body = (
                body[:start]
                + rng.choice(tokens)
                + body[start + rng.choice([0, 0, 1, 999]) :]
            )
        bodies.add(body)
    responses_df = create_responses_df(
        spark, *(response("search", "x", body=body) for body in bodies)
    )

    outcomes = dict(
        to_sorted_tuples(classify_responses(responses_df).select("body", "outcome"))
    )

    assert outcomes == {body: reference_outcome(body) for body in bodies}
    assert len({row.ingest_seq for row in graded.parse(responses_df).collect()}) == len(
        bodies
    )


def test_pagination_stops_at_first_non_full_page(spark):
    def make_page(request_key, page_number, size, **overrides):
        return response("sets", request_key, [0] * size, page=page_number, **overrides)

    first_page = make_page("surplus", 1, 50)
    responses_df = create_responses_df(
        spark,
        *(
            first_page,
            first_page,
            make_page("surplus", 2, 20),
            make_page("surplus", 3, 50),
        ),
        *(
            make_page("retried", 1, 50, status=429),
            make_page("retried", 1, 50),
            make_page("retried", 2, 0),
        ),
        *(
            make_page("twice", 1, 3),
            make_page("twice", 1, 50),
            make_page("twice", 2, 9, body='{"data":['),
        ),
        *(
            make_page("gap", 1, 50),
            make_page("gap", 3, 50),
            make_page("headless", 2**31 - 1, 50),
        ),
        make_page("zero", 0, 50),
        response("catalog", "more", [0], total="251"),
        response("catalog", "exact", [0], total=250),
        response("catalog", "fraction", [0], total=600.5),
        response("catalog", "object", {"id": "a"}, total=600),
    )
    summaries_df = pages.summarize_fetches(explode_entries(responses_df)).drop(
        "run_id", "feed"
    )
    assert to_sorted_tuples(summaries_df) == [
        ("exact", 1, 1, 1, "complete"),
        ("fraction", 1, 1, 1, "complete"),
        ("gap", 1, 50, 2, "missing"),
        ("headless", 0, 0, 1, "missing"),
        ("more", 1, 1, 2, "missing"),
        ("object", 0, 0, 1, "empty"),
        ("retried", 1, 50, 2, "empty"),
        ("surplus", 2, 70, 2, "complete"),
        ("twice", 2, 53, 2, "failed"),
        ("zero", 0, 0, 1, "missing"),
    ]


def test_wrong_field_type_does_not_affect_other_fields(spark):
    cards = [
        7,
        {"id": 0},
        json.dumps({"id": "in quotes"}),
        {
            "id": "0",
            "set": "none",
            "images": [],
            "name": ["x"],
            "rarity": ' "Rare" {a}',
        },
        {
            "set": {"name": 151, "releaseDate": "2024/02/29"},
            "tcgplayer": None,
            "id": 5,
            "name": "",
        },
    ]
    entries_df = catalog.parse(
        create_responses_df(spark, response("catalog", "s", cards))
    )
    columns = ("entry_no", "card_id", "name", "set_name", "rarity", "release_date")
    assert to_sorted_tuples(
        catalog.filter_accepted_cards(entries_df).select(*columns)
    ) == [
        (4, "0", None, None, ' "Rare" {a}', None),
        (5, "5", "", "151", None, date(2024, 2, 29)),
    ]


def test_duplicate_grade_keys_keep_last_object(spark):
    sales = """{"psa10": {"medianPrice": 1}, "total": 7, "psa9": {}, "PSA_10": {"medianPrice": 2},
        "bgs9_5": {"count": 1}, "bgs9_5": {"count": "4"}, "bgs9.5": null,
        "Psa 8": {"count": 1.5}}"""
    body = f'{{"data": {{"id": "c", "ebay": {{"salesByGrade": {sales}}}}}}}'
    entries_df = graded.parse(
        create_responses_df(spark, response("search", "x", body=body))
    )
    assert to_sorted_tuples(
        explode_price_list(entries_df, "grades").drop("average_usd")
    ) == [
        ("bgs95", None, 4),
        ("psa 8", None, None),
        ("psa10", usd(2), None),
        ("psa9", None, None),
    ]


def test_lookups_keep_first_entry_and_searches_keep_all(spark):
    cards = [
        {"tcgPlayerId": 0, "id": "second"},
        {},
        "text",
        {"name": "no id"},
        {"tcgPlayerId": 12},
    ]
    responses_df = create_responses_df(
        spark,
        response("search", "all", cards),
        response("watch", "first", cards),
        response("watch", "first is no card", cards[1:]),
        response("mover_detail", "lone", cards[-1]),
        response("search", "refused", cards, status=404),
        response("search", "nothing", {}),
    )
    cards_df = graded.parse_lookup_cards(responses_df).select(
        "request_key", "entry_no", "tcgplayer_id"
    )
    assert to_sorted_tuples(cards_df) == [
        ("all", 1, "second"),
        ("all", 4, None),
        ("all", 5, "12"),
        ("first", 1, "second"),
        ("lone", 1, "12"),
    ]


def test_missing_fields_use_feed_specific_fallbacks(spark):
    card = graded_card(
        "1", "", setName="", cardNumber=0, imageCdnUrl200="", prices={"market": 0}
    )
    card |= {"set": {"name": "Spare"}, "number": "7", "images": {"small": "small"}}
    list_entry = {
        "tcgPlayerId": 2,
        "name": "Listed",
        "cardNumber": "",
        "imageUrl": "thumb",
    }
    responses_df = create_responses_df(
        spark,
        *(
            response(feed, "2", [card])
            for feed in ("watch", "sets", "search", "mover_detail")
        ),
        response(
            "mover_list", "newLows", {"newLows": [list_entry | {"currentPrice": "4.5"}]}
        ),
        response("mover_detail", "2", [card | {"prices": {"market": "N/A"}}]),
        response("mover_detail", "2", [card], run_id=2),
        response("watch", "inactive", [card]),
    )
    watchlist_df = create_df(
        spark,
        GRADED_WATCH,
        [(1, "", "2", "", True), (2, "2", "", "", True), (3, "inactive")],
    )

    writes_df = graded.card_writes(
        graded.parse(responses_df), watchlists.active_cards(watchlist_df)
    )

    assert to_sorted_tuples(
        writes_df.select("feed", *graded.CARD_COLUMNS).drop("rarity")
    ) == [
        ("mover_detail", "2", "Listed", None, "", "thumb", None),
        ("mover_detail", "2", "Listed", None, "", "thumb", usd(4.5)),
        ("search", "1", "", "", "0", "", None),
        ("sets", "1", "", "", "0", "", usd(0)),
        ("watch", "1", "", "Spare", "7", "small", usd(0)),
    ]


def test_mover_deduplication_keeps_first_mention(spark):
    def make_mover_list(category, ids, payload_key=None, **overrides):
        entries = [{"tcgPlayerId": card_id, "id": "unused"} for card_id in ids]
        return response(
            "mover_list", category, {payload_key or category: entries}, **overrides
        )

    responses_df = create_responses_df(
        spark,
        make_mover_list("volumeMovers", [1, 3, "", 0], fetched_at=at(29)),
        make_mover_list("volumeMovers", [3], fetched_at=at(28)),
        make_mover_list("mostActive", [2, "1", 1]),
        make_mover_list("staffPicks", [4]),
        make_mover_list("newHighs", [5], payload_key="newLows"),
    )
    deduped_df = movers.deduplicate_mentions(
        movers.mentions(graded.parse(responses_df)), "category", "entry_no"
    )
    assert to_sorted_tuples(deduped_df.drop("run_id")) == [
        ("1", "mostActive", 2, 3),
        ("2", "mostActive", 1, 1),
        ("3", "volumeMovers", 1, 2),
    ]


def test_interest_points_are_truncated_with_optional_column_fallback(spark):
    rows = [
        *interest_frame("terms", "a|b", {"a|b": [57.9, math.nan, -0.5, None, 3e9]}),
        *interest_frame("market", "x||y|x", {"isPartial": [1], "Y": [8], "x": [5]}),
        *interest_frame("market", "own null", {"other": [1], "own null": [None]}),
        *interest_frame("terms", "only flags", {"isPartial": [1]}),
        *interest_frame("terms", "failed", {"failed": [1]}, failed=True),
        *interest_frame("terms", "empty", {}),
    ]
    frames_df = create_df(spark, INTEREST_FRAMES, rows)
    exact_matches = [
        ("a|b", day(1), 57, False),
        ("a|b", day(3), 0, False),
        ("x", day(1), 5, False),
    ]

    def collect_points(allow_fallback):
        points_df = interest.points(frames_df, allow_fallback)
        return to_sorted_tuples(
            points_df.select("term", "trend_date", "interest", "borrowed")
        )

    assert collect_points(allow_fallback=True) == [
        *exact_matches,
        ("y", day(1), 8, True),
    ]
    assert collect_points(allow_fallback=False) == exact_matches


def test_rates_fall_back_to_defaults_individually_or_together(spark):
    cases = {
        '{"rates":{"MXN":17}}': (17, 150),
        '{"rates":{"MXN":0,"JPY":"140.5"}}': (18.5, 140.5),
        '{"rates":{"MXN":"","JPY":140}}': (18.5, 140),
        '{"rates":{"MXN":"x","JPY":140}}': (18.5, 150),
        '{"rates":{"MXN":17,"JPY":"1e999"}}': (18.5, 150),
        '{"rates":{"MXN":17,"JPY":140}': (18.5, 150),
        '{"rates":{"MXN":true,"JPY":false}}': (1, 150),
        '{"rates":{"MXN":{ },"JPY":140}}': (18.5, 140),
        '{"rates":{"MXN":[17],"JPY":140}}': (18.5, 150),
        '{"rates":{"MXN":"true","JPY":140}}': (18.5, 150),
        None: (18.5, 150),
    }
    rows = [response("fx", "USD", body=body, status=500) for body in cases]
    rows[1]["fetched_at"] = rows[0]["fetched_at"] = at(31)

    history = to_sorted_tuples(
        rates.history(create_responses_df(spark, *rows, rows[1]))
    )

    assert [row[2:4] for row in history] == list(cases.values())
    assert [row[0] for row in history if row[4]] == [rows[1]["ingest_seq"]]


def test_numbers_in_text_fields_preserve_their_digits(spark):
    raw_ids = [12345678.0, "1.2345678E7", 0.0005, 2.5, 12345678901234567890]
    cards_df = graded.parse_lookup_cards(
        create_responses_df(
            spark, response("search", "x", [*map(graded_card, raw_ids)])
        )
    )
    assert [row.tcgplayer_id for row in cards_df.orderBy("entry_no").collect()] == [
        *map(str, raw_ids)
    ]


def test_watch_outcomes_are_partitioned_across_all_cores(spark):
    runs_df = spark.range(1000).toDF("run_id")
    entries_df = spark.range(8000).selectExpr(
        "id AS watch_id", "string(id) AS request_key"
    )
    cards_df = graded.parse_lookup_cards(
        create_responses_df(spark, response("watch", "1", graded_card(1)))
    )

    outcomes_df = graded.compute_watch_outcomes(runs_df, cards_df, entries_df)

    tasks_df = outcomes_df.selectExpr("spark_partition_id() AS task", "outcome")
    partition_sizes = [
        row[1] for row in tasks_df.groupBy("task").agg({"outcome": "count"}).collect()
    ]
    assert sum(partition_sizes) == 8_000_000
    assert (
        len(partition_sizes) >= spark.sparkContext.defaultParallelism
        and max(partition_sizes) < 1_500_000
    )
