from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardtide.llm import fingerprints
from cardtide.llm.neighbours import with_next_text
from cardtide.llm.words import shingle_sets
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    shingles,
    with_clashing_columns,
)

WORDS = [
    "a",
    "A",
    "a\x00",
    "É",
    "é",
    "abcdefgh",
    "abcdefghi",
    "abcdefghabcdefgh1",
    "x\xa0y",
]
TEXTS = st.lists(
    st.sampled_from([*WORDS, " ", " ", " ", "\n", "\x0b"]), max_size=30
).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashed_sets = shingle_sets([text.encode() for text in texts], width).split()
    reference_sets = [shingles(text, width) for text in texts]
    assert [len(hashes) for hashes in hashed_sets] == [
        len(shingle_set) for shingle_set in reference_sets
    ]
    overlaps = [len(set(a) & set(b)) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in reference_sets for b in reference_sets]


def test_sketch_contains_all_hashes_below_sampling_threshold(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    rows = fingerprints.fingerprint_documents(docs, fraction=0.25).collect()

    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        hashes = shingle_sets([(row.text or "").encode()]).values.tolist()
        assert row.sketch == [value for value in hashes if value < 2**62]
        assert row.fingerprint == ",".join(map(str, row.sketch))
    assert fingerprints.fingerprint_documents(documents(spark, [])).isEmpty()


def test_containment_for_texts_of_very_different_lengths(spark):
    passage = generate_text(1, 1500)
    book = f"{generate_text(2, 50_000)} {generate_text(1, 1500)} {generate_text(3, 50_000)}"
    half_contained = f"{passage} {generate_text(4, 1500)}"
    pairs = [
        (passage, book),
        (half_contained, book),
        (book, passage),
        (None, ""),
        (None, book),
        (book, ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "part string, whole string").coalesce(1)

    is_same_text = F.expr("coalesce(part, '') = coalesce(whole, '')")
    containment = fingerprints.containment(
        *map(fingerprints.sketch, pairs_df.columns), is_same_text
    )
    scores = [row[0] for row in pairs_df.select(containment).collect()]

    assert scores == [
        1,
        pytest.approx(0.5, abs=0.08),
        pytest.approx(0.015, abs=0.005),
        1,
        0,
        0,
    ]


def test_empty_sketches_match_only_for_equal_texts(spark):
    pairs = [
        ("red fox", "red fox"),
        ("red fox", "blue jay"),
        ("red fox", ""),
        ("red fox", None),
    ]
    pairs_df = spark.createDataFrame(pairs, "part string, whole string").coalesce(1)
    part_sketch, whole_sketch = map(fingerprints.sketch, pairs_df.columns)

    containment = fingerprints.containment(
        part_sketch, whole_sketch, F.col("part") == F.col("whole")
    )

    assert pairs_df.select(part_sketch, whole_sketch, containment).collect() == [
        ([], [], score) for score in (1, 0, 0, 0)
    ]


def test_merged_sketch_covers_union_of_members(spark):
    members = [(n, generate_text(n, 1000), "ab"[n // 2]) for n in range(4)]
    probes = [
        (1, f"{generate_text(0, 1000)} {generate_text(1, 1000)}"),
        (2, generate_text(2, 1000)),
        (3, None),
    ]
    sketches_df = fingerprints.fingerprint_documents(documents(spark, members))
    merged_df = fingerprints.merge_sketches(sketches_df, ["source"]).where(
        F.col("source") == "a"
    )

    result_df = fingerprints.estimate_containment(
        fingerprints.fingerprint_documents(documents(spark, probes)), merged_df
    )

    assert dict(result_df.collect()) == {1: pytest.approx(1, abs=0.02), 2: 0, 3: None}


def test_similarity_to_next_document_matches_set_based_reference(spark):
    def sample_hashes(text):
        shingle_hashes = shingle_sets(
            [" ".join(shingle).encode() for shingle in shingles(text)]
        )
        return {
            value
            for value in shingle_hashes.values.tolist()
            if value < 2**64 * fingerprints.DEFAULT_SAMPLE_FRACTION
        }

    rows = make_edge_case_rows(3000) + [
        (n**7, generate_text(n // 3, 40 + n % 3 * 90)) for n in range(10, 310)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        sketch = sample_hashes(text)
        is_same_text = (text or "") == (next_text or "")
        expected.append(
            (
                doc_id,
                (
                    len(sketch & sample_hashes(next_text)) / len(sketch)
                    if sketch
                    else is_same_text
                ),
            )
        )

    result_df = fingerprints.compare_text_columns(
        with_next_text(documents(spark, rows)), next="next_text"
    )

    assert Counter(result_df.select("doc_id", "near_next").collect()) == Counter(
        expected
    )
