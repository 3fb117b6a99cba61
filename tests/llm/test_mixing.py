from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cardtide.llm import mixing
from cardtide.llm.frames import with_running_total
from cardtide.llm.mixing import MixConfig
from cardtide.llm.queries import DEFAULT_MIX_CONFIG
from tests.comparing import get_final_plan, settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def test_running_totals_continue_across_range_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    df = spark.range(300).withColumn("source", F.when(F.col("id") % 10 > 0, "hot"))
    spark.conf.set(conf_key, "false")
    try:
        totals = with_running_total(
            df, "sum", F.col("id"), ["id"], ["source"]
        ).collect()
    finally:
        spark.conf.unset(conf_key)
    for source in ("hot", None):
        ids, sums = zip(
            *sorted((row.id, row.sum) for row in totals if row.source == source)
        )
        assert list(sums) == list(accumulate(ids))


def test_schedule_matches_sequential_weighted_fair_queuing(spark):
    rows = [
        (n, generate_text(n, n % 37), ["a", "b", "b", None][n % 4]) for n in range(200)
    ]
    plan_df, schedule_df = mixing.build_schedule(
        documents(spark, rows), DEFAULT_MIX_CONFIG
    )
    queues, served, expected = {}, Counter(), []
    for row in (
        plan_df.where("size > 0").orderBy("row_key").collect()
        * DEFAULT_MIX_CONFIG.max_epochs
    ):
        queues.setdefault(row.queue, []).append(row)

    budget = DEFAULT_MIX_CONFIG.volume * sum(n % 37 for n in range(200))
    while served.total() <= budget:
        heads = (queue[0] for queue in queues.values() if queue)
        next_row = min(
            heads, key=lambda h: ((served[h.queue] + h.size) / h.target, h.row_key)
        )
        served[next_row.queue] += queues[next_row.queue].pop(0).size
        expected.append((served.total(), next_row.row_id))

    assert sorted(schedule_df.select("position", "row_id").collect()) == expected[:-1]


def test_small_source_is_capped_at_max_epochs_and_remainder_is_redistributed(spark):
    counts = {"B": 10, "a": 100, "é": 150, None: 140}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark, [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    )

    usage = mixing.account(docs, DEFAULT_MIX_CONFIG).collect()

    # Of the 6,000-word budget, B is capped at 200 and the null source at 2,800. The rest is split 1:2.
    targets = {"B": 200, "a": 1000, "é": 2000, None: 2800}
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 10
        )
    assert {(row.size, row.taken) for row in usage} <= {(10, 0), (10, 10), (10, 20)}
    assert Counter(
        mixing.account(docs.repartition(5), DEFAULT_MIX_CONFIG).collect()
    ) == Counter(usage)


def test_every_stream_prefix_matches_target_proportions(spark):
    rows = [
        (n, generate_text(n, 1 + n % 9), ("web", None, "spam")[n % 3])
        for n in range(600)
    ]
    docs = with_clashing_columns(documents(spark, rows))

    stream = mixing.mix_documents(
        docs, MixConfig({"web": 3, None: 1}, volume=0.5, max_epochs=2)
    ).collect()

    word_counts = Counter()
    for row in stream:
        word_counts[row.source] += len(row.text.split())
        assert row.position == word_counts.total() and row.size == "mine"
        assert abs(word_counts["web"] - 3 * word_counts[None]) <= 3 * 9
    assert 1500 - 9 < word_counts.total() <= 1500 and "spam" not in word_counts
    first_epoch_ids = [
        row.doc_id for row in stream if row.source == "web" and row.epoch == 0
    ]
    assert sorted(first_epoch_ids) == list(range(0, 600, 3)) != first_epoch_ids


def test_heavily_duplicated_row_is_split_across_tasks_by_skew_join(spark):
    ids = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    docs = ids.selectExpr("doc_id", "string(doc_id) AS text", "'web' AS source")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }

    with settings(spark, skew_join_conf):
        stream = mixing.mix_documents(docs, MixConfig({"web": 1}))
        assert "SortMergeJoin(skew=true) [key_hash" in get_final_plan(stream)
        rows = stream.collect()

    assert [row.position for row in rows] == list(range(1, 9001))
    assert Counter(row[:3] for row in rows) == Counter(map(tuple, docs.collect()))


def test_empty_input_returns_empty_usage_report(spark):
    docs = documents(spark, []).withColumn("source", F.lit("web"))
    assert mixing.account(docs, DEFAULT_MIX_CONFIG).isEmpty()


def test_handles_edge_case_rows(spark):
    rows = [
        (*row, None if len((row[1] or "").split()) else "blank")
        for row in make_edge_case_rows()
    ]
    docs = with_clashing_columns(documents(spark, rows))

    usage = mixing.account(docs, MixConfig([1], volume=5, max_epochs=2)).collect()

    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    expected = Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert Counter((row.doc_id, row.size, row.taken) for row in usage) == expected


@pytest.mark.parametrize(
    "options", [{"weights": []}, {"weights": {"a": -1}}, {"max_epochs": 0}]
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": [1], **options})
