"""Compare the generic operators with brute-force results on skewed inputs."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cardtide.operators.components import connected_components
from cardtide.operators.matching import match_phrases, match_word_sets
from cardtide.operators.membership import split_by_ids
from cardtide.operators.ranking import rank_by_count, top_n
from cardtide.operators.series import count_distinct_days
from cardtide.operators.skew import (
    aggregate_with_median,
    join_skewed,
    with_group_totals,
)
from cardtide.operators.versions import build_version_history
from tests.comparing import get_final_plan, settings, to_sorted_tuples
from tests.samples import create_df

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 2000) AS key", "xxhash64(id) AS n"
    )
    lookup_df = (
        spark.range(4000)
        .groupBy(F.expr("id % 2000 AS key"))
        .agg(F.max("id").alias("extra"))
    )

    def aggregate(joined_df):
        return joined_df.groupBy("key").agg(F.max("n"), F.sum("extra"))

    with settings(spark, SKEW_JOIN_CONF):
        baseline_df = aggregate(skewed_df.join(lookup_df, "key"))
        result_df = aggregate(join_skewed(skewed_df, lookup_df, ["key"]))
        assert "skew=true" not in get_final_plan(baseline_df)
        assert "skew=true" in get_final_plan(result_df)
        assert to_sorted_tuples(result_df) == to_sorted_tuples(baseline_df)


@pytest.mark.parametrize("slots", [2**30, 70_000, 64])
def test_split_by_ids_has_no_false_negatives_for_any_slot_count(spark, slots):
    target_ids = [-(2**63), -5, 0, 7, 8, 32_767, 32_768, 100_001, 2**63 - 1]
    keys = [*target_ids, 7, None, *range(-20, 80), *range(32_760, 32_780), 70_007]
    df = spark.createDataFrame(
        [(key, str(key)) for key in keys], "key long, body string"
    )
    ids_df = spark.createDataFrame([(key,) for key in [*target_ids, None]], "key long")

    candidates_df, unmatched_df = split_by_ids(
        df.coalesce(1), ids_df.coalesce(1), "key", slots
    )

    occupied_slots = {key % slots for key in target_ids}
    expected = Counter(
        key for key in keys if key is not None and key % slots in occupied_slots
    )
    assert Counter(row.key for row in candidates_df.collect()) == expected
    assert (
        Counter(row.key for row in unmatched_df.collect()) == Counter(keys) - expected
    )


def test_group_totals_are_null_for_null_keys(spark):
    df = create_df(
        spark, {"key": "string", "n": "int"}, [("a", 2), ("a", 1), ("b", 5), (None, 9)]
    )
    result_df = with_group_totals(df, ["key"], F.min("n").alias("least"))
    assert to_sorted_tuples(result_df) == [
        (None, 9, None),
        ("a", 1, 1),
        ("a", 2, 1),
        ("b", 5, 5),
    ]


@pytest.mark.parametrize("small_group", [0, 100, 10**9])
def test_medians_are_exact_for_any_small_group_threshold(spark, small_group):
    rng = random.Random(3)
    groups = {
        "even": [rng.lognormvariate(0, 2) for _ in range(60_000)],
        "odd": [rng.gauss(0, 1) for _ in range(30_001)],
        "two far clusters": [rng.random() + 1e6 * (i % 2) for i in range(20_000)],
        "ties": [float(rng.randrange(3)) for _ in range(5000)],
        "unpriced": [None, None],
        None: [4.0, None, 1.0],
        **{f"of {size}": [rng.random() for _ in range(size)] for size in range(1, 8)},
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(spark, {"name": "string", "value": "double"}, rows).repartition(7)

    result_df = aggregate_with_median(
        df, ["name"], "value", F.count("*"), small_group=small_group
    )

    actual = {name: (median, size) for name, median, size in result_df.collect()}
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        assert actual[name] == (
            statistics.median(non_null) if non_null else None,
            len(values),
        )


def test_count_distinct_days_ignores_duplicate_dates(spark):
    rng = random.Random(8)
    days = [date(1970, 1, 1) + timedelta(n) for n in range(-130, 130)]
    keys = ["hot", "hot", "k", None]
    rows = [(rng.choice(keys), rng.choice(days), n % 7 or None) for n in range(900)]
    df = create_df(spark, {"key": "string", "day": "date", "n": "int"}, rows)

    for key, total_days, filtered_days in count_distinct_days(
        df, ["key"], "day", every="true", some="n > 4"
    ).collect():
        assert total_days == len({day for k, day, _ in rows if k == key})
        assert filtered_days == len(
            {day for k, day, n in rows if k == key and (n or 0) > 4}
        )


def test_rank_by_count_and_top_n(spark):
    counts = [("a", 5), ("a", 5), ("a", 9), ("a", 0), ("b", 1)]
    df = create_df(spark, {"kind": "string", "n": "bigint"}, counts)
    expected = [("a", 0, 4), ("a", 5, 2), ("a", 5, 2), ("a", 9, 1), ("b", 1, 1)]
    assert to_sorted_tuples(rank_by_count(df, "kind", "n")) == expected
    assert to_sorted_tuples(top_n(df, 2, F.desc("n"))) == [(1, "a", 9), (2, "a", 5)]


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_version_history_is_independent_of_slice_count(spark, slices):
    rng = random.Random(4)
    log, name = [], "x"
    for seq in range(600):
        name = rng.choice(["x", "", None]) if rng.random() < 0.1 else name
        log.append(
            (rng.choice(["hot", "hot", "hot", f"k{seq % 9}"]), seq // 40, seq, name)
        )
    schema = {"key": "string", "at": "int", "seq": "int", "name": "string"}

    expected = []
    for key, writes in groupby(sorted(log), lambda write: write[0]):
        runs = [list(run) for _, run in groupby(writes, lambda write: write[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, version, run[0][3], run[0][1], end_time, len(run)))

    history_df = build_version_history(
        create_df(spark, schema, log), "key", ["at", "seq"], ["name"], slices
    )
    assert to_sorted_tuples(history_df) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(300)]
    edges += [("hub", f"spoke{i}") for i in range(500)] + [("alone", "alone")]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(220)]

    groups = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    edges_df = create_df(
        spark, {"one": "string", "other": "string"}, edges + edges[:50]
    )
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    expected = {tuple(sorted(group)) for group in groups.values()}
    assert sorted(tuple(sorted(group)) for group in actual.values()) == sorted(expected)


@pytest.fixture
def word_lists():
    rng = random.Random(6)

    def generate_lists(count, max_length):
        return [
            rng.choices("aaaabbcdef", k=rng.randint(1, max_length))
            for _ in range(count)
        ]

    return generate_lists(80, 12), generate_lists(60, 4) + [
        ["unknown"],
        ["a", "unknown"],
    ]


def create_tokenized_df(spark, texts):
    df = create_df(
        spark, {"id": "int", "text": "string"}, enumerate(map(" ".join, texts))
    )
    return df.select("id", F.split("text", " ").alias("words"))


def test_phrases_match_consecutive_words_once(spark, word_lists):
    texts, queries = word_lists
    phrases = {" ".join(words) for words in queries}
    matches_df = match_phrases(
        create_tokenized_df(spark, texts),
        create_df(spark, {"phrase": "string"}, zip(phrases)),
    )
    assert to_sorted_tuples(matches_df.select("id", "phrase")) == sorted(
        (i, phrase)
        for i, words in enumerate(texts)
        for phrase in phrases
        if f" {phrase} " in f" {' '.join(words)} "
    )


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_word_sets_match_in_any_order(spark, word_lists, crowd):
    texts, queries = word_lists
    queries_df = create_tokenized_df(spark, queries).selectExpr("words AS query")
    matches_df = match_word_sets(create_tokenized_df(spark, texts), queries_df, crowd)
    assert to_sorted_tuples(matches_df.select("id", "query")) == sorted(
        (i, list(query))
        for i, words in enumerate(texts)
        for query in set(map(tuple, queries))
        if set(query) <= set(words)
    )
