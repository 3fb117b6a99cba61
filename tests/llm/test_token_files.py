from __future__ import annotations

import fnmatch
import os
import shutil
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cardtide.llm import queries, simple8b, token_files
from cardtide.llm.token_files import TokenFile
from cardtide.llm.token_ids import PieceCache, TextEncoder
from tests.comparing import settings as spark_settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

END = 2
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85　\x1c'sStlé×Ǆ1.,-日😀",
    "  ",
    "'re",
    "word",
    "<|endoftext|>",
]


def load_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_encoder(queries.default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(queries.default_tokenizer_file())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write a corpus to many token files from several tasks and return its rows, path and index.

    The corpus includes edge cases and one duplicated row that makes up a third of all rows.
    """
    rows = make_edge_case_rows(8000) + [
        (n, generate_text(n, n % 90)) for n in range(400, 100, -1)
    ]
    rows += [(50, "again and again")] * 150
    path = tmp_path_factory.mktemp("tokens") / "out"
    docs_df = with_clashing_columns(documents(spark, rows).repartition(4))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index_df = token_files.write(
            docs_df, str(path), queries.default_tokenizer_file(), END, 2000
        )
    return rows, path, index_df.orderBy("start").collect()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8),
    st.randoms(),
)
def test_simple8b_round_trips_any_slice(runs, rng):
    ids = [
        rng.choice([rng.getrandbits(bits), 2**bits - 1, rng.getrandbits(bits // 2)])
        for bits, length in runs
        for _ in range(length)
    ]
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))

    packed = simple8b.pack(np.array(ids, np.uint64))

    assert packed.unpack().tolist() == ids
    assert packed.unpack(start, stop).tolist() == ids[start:stop]


def test_simple8b_matches_hand_computed_words():
    packed_with_outlier = simple8b.pack(np.array([600, 601, 50_000, 602, 603, 604]))
    slots = [600, 601, 1023, 602, 603, 604]
    assert packed_with_outlier.words.tolist() == [
        10 << 60 | sum(v << 10 * n for n, v in enumerate(slots))
    ]
    assert packed_with_outlier.escapes.tobytes() == (50_000).to_bytes(2, "little")
    assert simple8b.pack(np.zeros(360, int)).words.tolist() == [0, 1 << 60]
    with pytest.raises(ValueError, match="negative"):
        simple8b.pack(np.array([-1]))


def test_simple8b_blocks_decode_independently():
    ids = np.random.default_rng(0).zipf(1.2, 600_000) % 50_000
    packed = simple8b.pack(ids)
    (block_start, _), (block_end, _) = packed.offsets[550:552]
    packed.words[:block_start] = packed.words[block_end:] = 0
    start = 550 * simple8b.IDS_PER_BLOCK + 5
    assert (
        packed.unpack(start, start + 900).tolist() == ids[start : start + 900].tolist()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded.split()] == list(map(ids_of, texts))


def test_encoding_handles_chunk_boundaries_within_and_between_texts(
    encoder, ids_of, monkeypatch
):
    monkeypatch.setattr("cardtide.llm.token_ids._PIECES_AT_ONCE", 3)
    texts = ["", "one two three", "", generate_text(1, 50), "".join(TEXT_FRAGMENTS), ""]
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded.split()] == list(map(ids_of, texts))


def test_peak_memory_for_long_text_is_small_multiple_of_input_size(encoder):
    paragraph = f"{generate_text(1, 1000)}\n".encode()
    encoder.encode([paragraph])
    tracemalloc.start()
    encoder.encode([paragraph * 2000])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 15 * 2000 * len(paragraph)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.sampled_from([b"a", b"\0", b"ab"]), st.integers(1, 26)))
    )
)
def test_full_cache_with_hash_collisions_returns_correct_ids(batches):
    cache = PieceCache(slot_bits=2, capacity=60)
    for pieces in ([unit * repeats for unit, repeats in batch] for batch in batches):
        encoded = cache.recall(
            b"".join(pieces), np.cumsum([0, *map(len, pieces)]), list
        )
        assert [bytes(ids.tolist()) for ids in encoded.split()] == pieces


def test_other_tokenizers_encode_full_text_and_invalid_utf8_is_replaced(
    encoder, ids_of
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's  A Test.\n"
    assert TextEncoder.from_file(path).encode([text.encode()]).values.tolist() == (
        load_reference_encoder(path)(text)
    )
    assert encoder.encode([b"a\xc3 b"]).values.tolist() == ids_of("a� b")


def test_documents_round_trip_in_id_order_with_offsets(spark, written, ids_of):
    rows, path, _ = written

    actual_rows = token_files.read(spark, str(path)).orderBy("start").collect()

    assert Counter((row.doc_id, *row.token_ids) for row in actual_rows) == Counter(
        (doc_id, *ids_of(text), END) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in actual_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in actual_rows] == [
        0,
        *accumulate(row.n_tokens for row in actual_rows[:-1]),
    ]


def test_files_form_contiguous_stream_readable_without_spark(spark, written):
    _, path, index = written
    files = [
        TokenFile.parse((path / "tokens" / entry.file).read_bytes()) for entry in index
    ]
    stream = np.concatenate([file.ids.unpack() for file in files])

    ordered_rows = token_files.read(spark, str(path)).orderBy("start").collect()

    assert stream.tolist() == [token for row in ordered_rows for token in row.token_ids]
    assert all(file.bounds[-2] < 2000 for file in files)
    assert len({file.header.part for file in files if 50 in file.doc_ids}) > 1


def test_range_read_prunes_files(spark, written):
    _, path, index = written
    expected_df = token_files.read(spark, str(path)).where("doc_id BETWEEN 200 AND 230")

    pruned_df = token_files.read(spark, str(path), between=(200, 230))

    assert sorted(pruned_df.collect()) == sorted(expected_df.collect())
    assert (
        0 < sum("/tokens/" in name for name in pruned_df.inputFiles()) < len(index) / 3
    )
    assert token_files.read(spark, str(path), between=(900, 999)).isEmpty()


def test_range_read_prunes_by_task_when_file_limit_is_exceeded(
    spark, written, monkeypatch
):
    _, path, index = written
    expected_df = token_files.read(spark, str(path)).where("doc_id BETWEEN 200 AND 230")
    monkeypatch.setattr(token_files, "_FILES_BY_NAME", 0)

    pruned_df = token_files.read(spark, str(path), between=(200, 230))

    assert sorted(pruned_df.collect()) == sorted(expected_df.collect())
    assert 0 < sum("/tokens/" in name for name in pruned_df.inputFiles()) < len(index)


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (7, 1234), (0, 100_000), (98_765, 123_457)]
)
def test_glob_patterns_are_compact_and_match_exact_task_range(start, stop):
    names = [f"{number:05d}" for number in range(124_000)]
    patterns = list(token_files._range_glob_patterns(start, stop))
    assert len(patterns) < 80
    assert [
        name for pattern in patterns for name in fnmatch.filter(names, pattern)
    ] == names[start:stop]


def test_missing_file_raises_only_when_in_requested_range(spark, written, tmp_path):
    _, path, _ = written
    index_df = token_files.index(spark, str(path))
    missing_entry = index_df.where("first_doc_id > 230").orderBy("start").first()
    copy_path = str(
        shutil.copytree(
            path, tmp_path / "copy", ignore=shutil.ignore_patterns(missing_entry.file)
        )
    )

    for id_range in (None, (missing_entry.first_doc_id, missing_entry.last_doc_id)):
        with pytest.raises(FileNotFoundError, match=missing_entry.file):
            token_files.read(spark, copy_path, id_range)
    assert not token_files.read(spark, copy_path, between=(200, 230)).isEmpty()


def test_corrupt_file_raises_error_with_file_name(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1, 99))])
    tokenizer_path = queries.default_tokenizer_file()
    (entry,) = token_files.write(docs_df, str(tmp_path), tokenizer_path, END).collect()
    content = (tmp_path / "tokens" / entry.file).read_bytes()
    # Simulate corruption by flipping one bit.
    corrupted = content[:200] + bytes([content[200] ^ 1]) + content[201:]
    (tmp_path / "tokens/damaged").write_bytes(corrupted)

    with pytest.raises(PythonException, match="damaged: not a whole"):
        token_files.read(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile.parse(content[:-8])


def test_empty_input_produces_empty_index(spark, tmp_path):
    tokenizer_path = queries.default_tokenizer_file()
    assert token_files.write(
        documents(spark, []), str(tmp_path), tokenizer_path, END
    ).isEmpty()
    assert token_files.read(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir, ids_of):
    docs = (
        pq.read_table(data_dir / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected, start = [], 0
    for doc in docs:
        ids = np.array([*ids_of(doc["text"]), END], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    actual_df = queries.packed_tokens(spark, str(data_dir / "sf0.001"))

    assert sorted(map(tuple, actual_df.collect())) == expected
