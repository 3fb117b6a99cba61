from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardtide.llm import queries, resampling
from cardtide.llm.batches import RaggedArray
from cardtide.llm.bit_planes import (
    encode_count_planes,
    dot_products,
    encode_signed_planes,
)
from cardtide.llm.resampling import SamplingConfig, NgramFeatures
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_resample(rows, target, config, features=NgramFeatures()) -> Counter:
    """Compute each row's doc_id, n_features, weight, score and rank in pure Python."""
    num_buckets = features.buckets

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(1, features.longest + 1)
        ngrams = (words[i : i + n] for n in lengths for i in range(len(words) - n + 1))
        return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(r)) for r in ratios) // max(
            len(ratios), 1
        )
        hash_key = f"{config.seed}" if doc_id is None else f"{config.seed}:{doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        scored.append(
            (
                len(tokenize(text)) >= config.min_words,
                doc_id,
                len(ratios),
                weight,
                score,
            )
        )
    scored.sort(key=lambda row: (not row[0], -row[4], row[1] is None, row[1], row[2]))
    sample_size = sum(row[0] for row in scored) * config.percent // 100
    return Counter(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


def counted(df) -> Counter:
    return Counter(map(tuple, df.drop("n_words").collect()))


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**40), 2**40), min_size=70, max_size=70),
    st.lists(st.lists(st.integers(0, 69), max_size=200), max_size=6),
)
def test_bit_plane_dot_products_are_exact_for_signed_weights(weights, bucket_lists):
    values = np.array(
        [bucket for buckets in bucket_lists for bucket in buckets], np.int64
    )
    planes = encode_count_planes(
        RaggedArray.of_sizes(values, list(map(len, bucket_lists))), len(weights)
    )

    products = dot_products(
        planes, encode_signed_planes(np.array(weights)), len(bucket_lists)
    )

    assert products.tolist() == [
        sum(weights[bucket] for bucket in buckets) for buckets in bucket_lists
    ]


def test_each_list_gets_one_plane_per_bit_of_its_max_count():
    planes = encode_count_planes(
        RaggedArray.of_sizes(np.array([9999] * 5 + [0, 64]), [6, 0, 1]), 10_000
    )
    assert planes.bits.shape == (4, 157)
    assert (planes.owners.tolist(), planes.place_values.tolist()) == (
        [0, 0, 0, 2],
        [1, 2, 4, 1],
    )
    assert np.bitwise_count(planes.bits).sum(axis=1).tolist() == [2, 0, 1, 1]


def test_resample_matches_brute_force_on_sample_corpus(spark, data_dir):
    folder = data_dir / "sf0.01"
    docs = pq.read_table(folder / "documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"]))
    target = pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()

    result_df = queries.resampled_documents(spark, str(folder))

    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert counted(result_df) == brute_force_resample(
        rows, target, queries.DEFAULT_SAMPLING_CONFIG
    )


@pytest.mark.parametrize(
    "features", [NgramFeatures(), NgramFeatures(buckets=97, longest=3)]
)
def test_handles_edge_case_rows_ties_and_heavily_duplicated_row(spark, features):
    rows = make_edge_case_rows(20_000) + [
        (n, generate_text(n, n % 40)) for n in range(100, 300)
    ]
    rows += [(50, generate_text(1, 30))] * 100
    target = [generate_text(1, 30), None, "", "A_b-C ÄÖ`x"]
    config = SamplingConfig(percent=25, min_words=5, seed=7)
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS weight", "0 AS rank"
    )

    result_df = resampling.resample(
        docs, documents(spark, list(enumerate(target))), config, features
    )

    assert counted(result_df) == brute_force_resample(rows, target, config, features)


def test_sample_documents_returns_one_full_row_per_rank(spark):
    rows = (
        make_edge_case_rows(50)
        + [(n, generate_text(n, 10)) for n in range(100, 130)]
        + [(50, generate_text(1, 30))] * 20
    )
    target = [generate_text(1, 30), generate_text(8, 40), generate_text(9, 40)]
    config = SamplingConfig(percent=60, min_words=0)
    docs = with_clashing_columns(documents(spark, rows)).selectExpr("*", "0 AS rank")

    sampled_df = resampling.sample_documents(
        docs, documents(spark, list(enumerate(target))), config
    )

    sampled_rows = sampled_df.collect()
    expected = [
        (row[-1], row[0])
        for row in brute_force_resample(rows, target, config)
        if row[-1]
    ]
    assert sampled_df.columns == docs.columns
    assert sorted((row.rank, row.doc_id) for row in sampled_rows) == sorted(expected)
    assert Counter((row.doc_id, row.text) for row in sampled_rows) <= Counter(rows)


@pytest.mark.parametrize("percent", [0, 100])
def test_handles_empty_source_and_target(spark, percent):
    config = SamplingConfig(percent)
    empty_df = documents(spark, [])
    result_df = resampling.resample(
        documents(spark, make_edge_case_rows(50)), empty_df, config
    )
    assert counted(result_df) == brute_force_resample(
        make_edge_case_rows(50), [], config
    )
    assert resampling.resample(empty_df, empty_df, config).isEmpty()
