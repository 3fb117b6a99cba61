from __future__ import annotations

import base64
import hashlib
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardtide.llm import bpe, queries
from cardtide.llm.rank_queue import RankQueue, merge_pairs
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def rank_file() -> str:
    return queries.default_rank_file()


@pytest.fixture(scope="module")
def tokenizer(rank_file):
    return bpe.Tokenizer.from_file(rank_file)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def naive_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [a + b for a, b in zip(parts, parts[1:])]
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]


def test_rank_queue_returns_ranks_in_order_across_bitmap_words():
    ranks = [70_000, 0, 4096, 63, 64, 4095, 299_999]
    queue = RankQueue(300_000)
    popped = []
    for rank in ranks:
        queue[rank] += [5, 9, 2]
    while queue:
        rank, bucket = queue.lowest()
        popped.append((rank, bucket.pop()))
        queue.release(rank)
    assert popped == [(rank, 2) for rank in sorted(ranks)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=30), max_size=4),
)
def test_merge_pairs_matches_naive_bpe_even_when_longer_tokens_rank_lower(
    tokens, texts
):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 300 * i for i, token in enumerate(tokens)
    }
    pieces = [text.encode() for text in texts]
    merged = merge_pairs(pieces, ranks, max(ranks.values()) + 1)
    assert merged == [naive_bpe_merge(piece, ranks) for piece in pieces]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cardtide.llm.rank_queue.LIST_BYTES", 0)
        assert (
            list(map(list, merge_pairs(pieces, ranks, max(ranks.values()) + 1)))
            == merged
        )


def test_long_pre_token_has_bounded_memory_per_byte():
    piece = b"ab" * 150_000
    ranks = BYTE_RANKS | {b"ab": 256, b"abab": 257}
    tracemalloc.start()
    try:
        (ids,) = merge_pairs([piece], ranks, len(ranks))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(ids) == [257] * 75_000 and peak < 25 * len(piece)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab'stlvE é日😀19½.-_\n\t\r\x1c\x85\xa0\u3000\u0301", max_size=40))
)
def test_encode_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_pre_tokens(tokenizer, expected_ids):
    letters = "".join(random.Random(0).choices("etaoinshr", k=200_000))
    texts = ["a" * 20_001, " " * 5000, letters[:20_000]]
    assert tokenizer.encode(texts).to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(tokenizer.encode([letters])).to_pylist() == [
        letters.encode()
    ]


def test_pre_token_cache_eviction_does_not_change_ids(
    tokenizer, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 20)
    for text in (generate_text(seed % 3, 100) for seed in range(6)):
        assert tokenizer.encode([text]).to_pylist() == [expected_ids(text)]


def test_token_digests_handles_edge_case_rows(spark, tmp_path, expected_ids):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def compute_expected_digests(doc_id, text):
        ids = expected_ids(text or "")
        hash_inputs = ",".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    actual = Counter(map(tuple, queries.token_digests(spark, str(tmp_path)).collect()))
    assert actual == Counter(
        compute_expected_digests(*row) for row in make_edge_case_rows()
    )


def test_invalid_input_decodes_to_replacement_characters(
    spark, rank_file, expected_ids
):
    # The invalid UTF-8 byte and the invalid token ids are synthetic test data.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(unhex('61ff')) AS text")
    invalid_id_rows = [(2, None), (3, [*expected_ids("ok"), None, -1, 10**6])]
    encoded_df = bpe.encode(invalid_utf8_df, rank_file).union(
        spark.createDataFrame(
            invalid_id_rows, "doc_id long, token_ids array<int>"
        ).coalesce(1)
    )
    decoded = {
        row.doc_id: row.decoded.decode()
        for row in bpe.decode(encoded_df, rank_file).collect()
    }
    assert decoded == {1: "a\ufffd", 2: "", 3: "ok" + "\ufffd" * 3}
    assert bpe.decode(bpe.encode(documents(spark, []), rank_file), rank_file).isEmpty()
