from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from cardtide.llm import line_dedup
from cardtide.llm.line_dedup import OverlapConfig, remove_duplicate_blocks
from cardtide.llm.patience import LineFingerprints, find_common_blocks, patience_diff
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def line(seed: int) -> str:
    return generate_text(seed, 14)


def outline(*lines: str) -> LineFingerprints:
    return LineFingerprints(range(len(lines)), lines, [len(text) for text in lines])


def test_patience_diff_anchors_on_unique_lines_then_fills_gaps():
    assert patience_diff("x}}a}b}y", "a}b}}}") == [(3, 0), (4, 1), (5, 2), (6, 3)]
    assert patience_diff("abcde", "dabce") == [(0, 1), (1, 2), (2, 3), (4, 4)]


@settings(deadline=None)
@given(st.text("abcdefgh", max_size=14), st.text("abcdefgh", max_size=14))
def test_aligned_items_are_equal_and_in_order(a, b):
    matches = patience_diff(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))


def test_short_lines_match_only_within_blocks_including_moved_blocks():
    earlier = outline("aaaaaa", "}", "x", "bbbb", "cccc", "y", "}")
    later = outline("bbbb", "cccc", "new", "aaaaaa", "}", "newer", "}", "z", "bbbb")
    blocks = sorted(
        (block.start, block.stop) for block in find_common_blocks(later, earlier, 6)
    )
    assert blocks == [(0, 2), (3, 5)]


@settings(deadline=None, max_examples=500)
@given(
    st.text("abcdefghij ", max_size=16),
    st.text("abcdefghij ", max_size=16),
    st.integers(1, 3),
)
def test_common_blocks_cover_exactly_the_common_runs(a, b, min_bytes):
    spans = (range(i, j) for i, j in combinations(range(len(a) + 1), 2) if a[i:j] in b)
    expected = {
        n for span in spans if sum(a[n] != " " for n in span) >= min_bytes for n in span
    }
    later, earlier = (outline(*map(str.strip, text)) for text in (a, b))
    assert {
        n for block in find_common_blocks(later, earlier, min_bytes) for n in block
    } == expected


def test_blocks_with_unique_line_are_found_only_by_patience_diff(monkeypatch):
    later = outline("ccc", "", "bbb", "x", "aaa")
    earlier = outline("aaa", "", "bbb", "", "ccc")
    assert sorted(map(list, find_common_blocks(later, earlier, 3))) == [
        [0],
        [1, 2],
        [4],
    ]
    monkeypatch.setattr("cardtide.llm.patience.patience_diff", lambda *_: [])
    assert list(find_common_blocks(later, earlier, 3)) == []


def test_blank_lines_do_not_fan_out_to_every_overlapping_document(spark, monkeypatch):
    source_lines = [line(n) for n in range(2000)]
    original_fn = line_dedup._meetings
    entry_counts = []
    overlapping_rows = [
        (n, f"own {n}\n\n{text}") for n, text in enumerate(source_lines[1:], 1)
    ]

    def counting_spy(*args):
        entry_counts.append(
            original_fn(*args).selectExpr("sum(size(number))").first()[0]
        )
        return original_fn(*args)

    monkeypatch.setattr(line_dedup, "_meetings", counting_spy)
    cleaned = remove_duplicate_blocks(
        documents(spark, [(0, "\n\n".join(source_lines)), *overlapping_rows])
    )

    assert cleaned.where("text != concat('own ', doc_id)").count() == 1
    assert entry_counts[0] < 25 * len(source_lines)


def test_removes_duplicate_blocks_from_later_document(spark):
    footer = "This footer stands under a great many of the documents."
    block = [line(1), "", "ok", line(2)]
    texts = {
        1: [line(10), *block, line(11), "Thanks!"],
        2: ["Thanks!", line(20), *(f"  {text}\r" for text in block), line(21)],
        3: [line(21), line(30), line(11)],
        **{n: [line(n), footer] for n in range(100, 110)},
        **{n: [line(200), line(201)] for n in range(200, 240)},
    }
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()]
    )

    cleaned = {
        row.doc_id: row
        for row in remove_duplicate_blocks(docs, OverlapConfig(40)).collect()
    }

    assert cleaned[2].text == "\n".join(["Thanks!", line(20), line(21)])
    assert (cleaned[2].removed_lines, cleaned[2].overlaps) == ([2, 3, 4, 5], [1])
    assert (cleaned[3].text, cleaned[3].overlaps) == (line(30), [1, 2])
    assert all(cleaned[n].text == "\n".join(texts[n]) for n in (1, 100, 200))
    assert all(
        (cleaned[n].text, cleaned[n].overlaps) == (line(n), [100])
        for n in range(101, 110)
    )
    assert all(
        (cleaned[n].text, cleaned[n].overlaps) == ("", [200]) for n in range(201, 240)
    )


def test_removes_block_regardless_of_duplicate_count(spark):
    blocks = {
        100: "a" * 60,
        101: "b" * 60,
        102: f"{'c' * 30}\n{'d' * 30}",
        999: "e" * 40,
    }
    ids = [1000 * copies + n for copies in blocks for n in range(copies)]
    texts = {n: f"own {n}\n{blocks[n // 1000]}" for n in ids}

    cleaned = remove_duplicate_blocks(documents(spark, list(texts.items())))

    expected = {n: f"own {n}" if n % 1000 else texts[n] for n in ids}
    assert dict(cleaned.select("doc_id", "text").collect()) == expected


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    a, b = "a" * 25, "b" * 25
    docs = documents(spark, [(1, a), (2, b), (3, f"{a}\n{b}"), (4, f"{a}\n{b}")])

    cleaned = remove_duplicate_blocks(docs).orderBy("doc_id").select("text", "overlaps")

    assert cleaned.collect() == [(a, []), (b, []), (f"{a}\n{b}", []), ("", [3])]


def test_removes_exactly_the_lines_of_previously_seen_blocks(spark):
    rng = random.Random(4)
    pool = ["", "}", *(letter * rng.choice([5, 12, 25, 45]) for letter in "abcdefghij")]
    texts = [rng.choices([*pool, f"own {n}"], k=rng.randint(1, 20)) for n in range(200)]
    expected, seen = [], set()
    for lines in texts:
        runs = {
            range(i, j): tuple(lines[i:j])
            for i, j in combinations(range(len(lines) + 1), 2)
        }
        expected.append(
            sorted({n for span, run in runs.items() if run in seen for n in span})
        )
        seen.update(run for run in runs.values() if sum(map(len, run)) >= 40)

    docs = documents(spark, [(n, "\n".join(lines)) for n, lines in enumerate(texts)])
    cleaned = remove_duplicate_blocks(docs, OverlapConfig(slice_lines=4)).orderBy(
        "doc_id"
    )

    assert [row.removed_lines for row in cleaned.collect()] == expected


def test_long_lines_are_kept_only_in_first_containing_document(spark):
    rng = random.Random(2)
    texts = [
        [generate_text(rng.randrange(150), 30) for _ in range(rng.randint(1, 12))]
        for _ in range(80)
    ]
    expected, seen = [], set()
    for lines in texts:
        expected.append("\n".join(text for text in lines if text not in seen))
        seen.update(lines)

    docs = documents(spark, [(n, "\n".join(lines)) for n, lines in enumerate(texts)])
    cleaned = remove_duplicate_blocks(docs).orderBy("doc_id")

    assert [row.text for row in cleaned.collect()] == expected


def test_result_is_independent_of_slice_size(spark):
    rng = random.Random(3)
    pool = [
        rng.choice([line(n), line(n), generate_text(n, 2), "}", ""]) for n in range(300)
    ]
    excerpts = [
        pool[(start := rng.randrange(300)) : start + rng.randint(1, 6)]
        for _ in range(120)
    ]
    texts = [*excerpts[:40], pool, *excerpts[40:], pool[150:] + pool[:150]]
    docs = documents(spark, [(n, "\n".join(lines)) for n, lines in enumerate(texts)])

    unsliced, sliced = (
        remove_duplicate_blocks(docs, OverlapConfig(slice_lines=size))
        .orderBy("doc_id")
        .collect()
        for size in (1000, 2)
    )

    assert sliced == unsliced
    assert sum(40 in row.overlaps for row in unsliced) > 20


def test_handles_large_document_with_every_line_duplicated_elsewhere(spark):
    source_lines = [line(n) for n in range(10_000)]
    overlapping_rows = [
        (n, f"own {n}\n{text}") for n, text in enumerate(source_lines, 1)
    ]

    cleaned = remove_duplicate_blocks(
        documents(spark, [(0, "\n".join(source_lines)), *overlapping_rows])
    )

    expected = {0: "\n".join(source_lines)} | {
        n: f"own {n}" for n, _ in overlapping_rows
    }
    assert dict(cleaned.select("doc_id", "text").collect()) == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    unchanged_rows = [*make_edge_case_rows(), (30, long_text)]
    duplicate_rows = [(31, long_text), (31, long_text), (None, generate_text(6, 40))]
    docs = with_clashing_columns(documents(spark, unchanged_rows + duplicate_rows))

    cleaned = remove_duplicate_blocks(docs).collect()

    emptied_rows = [(doc_id, "") for doc_id, _ in duplicate_rows]
    assert Counter((row.doc_id, row.text) for row in cleaned) == Counter(
        unchanged_rows + emptied_rows
    )
    assert {(row.doc, row.is_removed) for row in cleaned} == {("mine", "mine")}
    assert remove_duplicate_blocks(documents(spark, [])).isEmpty()
