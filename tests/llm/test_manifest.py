from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cardtide.llm.manifest import ManifestLayout, Manifest
from cardtide.llm.veb_tree import NO_SIBLING, ON_THE_LEFT, STEP_BYTES, Subtree, address
from tests.llm import merkle
from tests.llm.corpus import make_edge_case_rows, generate_text, with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(rows, merkle.DOC_SCHEMA).coalesce(2)


def count_verification_results(manifest, df) -> Counter:
    results = manifest.verify(df).collect()
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof or ())), *row[5:]) for row in results
    )


def expected_verified_counts(rows) -> Counter:
    first_result_by_row = {}
    for row, leaf, subroot, root, proof in merkle.entries(rows):
        first_result_by_row.setdefault(
            row, (row[0], leaf, subroot, root, tuple(proof), root, True)
        )
    return Counter(map(first_result_by_row.get, rows))


def build_tree_layout(
    levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    if levels == 1:
        return [(depth, index)]
    top = levels // 2
    bottom_layouts = (
        build_tree_layout(levels - top, depth + top, (index << top) + n)
        for n in range(2**top)
    )
    return sum(bottom_layouts, build_tree_layout(top, depth, index))


@pytest.mark.parametrize("levels", range(1, 10))
def test_addresses_follow_van_emde_boas_layout(levels):
    addresses = [
        address(levels, depth, np.array([index]))[0]
        for depth, index in build_tree_layout(levels)
    ]
    assert addresses == list(range(2**levels - 1))


def test_root_to_leaf_path_crosses_at_most_one_page_boundary():
    leaves = np.arange(2**15)
    pages = np.array(
        [address(16, depth, leaves >> 15 - depth) // 255 for depth in range(16)]
    )
    assert (np.diff(pages, axis=0) != 0).sum(axis=0).max() == 1


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 13, 33])
def test_subtree_root_and_proofs_match_reference_merkle_tree(width):
    def decode_step(step: bytes) -> tuple[str, str]:
        sibling = "" if step[0] == NO_SIBLING else step[1:].hex()
        return (sibling, "") if step[0] == ON_THE_LEFT else ("", sibling)

    leaves = [merkle.sha256_hex(str(n)) for n in range(width)]
    subtree = Subtree.build(bytes.fromhex("".join(leaves)))
    proofs = [
        [
            decode_step(proof[offset : offset + STEP_BYTES])
            for offset in range(0, len(proof), STEP_BYTES)
        ]
        for proof in subtree.proofs(np.arange(width))
    ]
    assert (subtree.root.hex(), proofs) == merkle.build_merkle_tree(leaves)


@pytest.mark.parametrize("block_height", [2, 11])
def test_tiered_blocks_match_reference_trees_on_edge_case_rows(
    spark, tmp_path, block_height
):
    rows_per_lang = {
        None: 5,
        "": 1,
        "-": 2,
        "en": 70,
        "z": 16,
        "é": 17,
        "a long name": 4,
        "1:a": 3,
    }
    langs = [lang for lang, count in rows_per_lang.items() for _ in range(count)]
    rows = [
        (n * 37 % 1000 + 10, "web", lang, n, generate_text(n, 5))
        for n, lang in enumerate(langs)
    ]
    rows += [(doc_id, None, "de", None, text) for doc_id, text in make_edge_case_rows()]
    docs = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "0 AS tree", "0 AS digest"
    )

    Manifest.build(docs, str(tmp_path), ManifestLayout(block_height=block_height))

    assert count_verification_results(
        Manifest(spark, str(tmp_path)), docs
    ) == expected_verified_counts(rows)


def test_modified_and_unknown_rows_fail_verification(spark, tmp_path):
    rows = [(n, "web", "en" if n % 3 else "de", 2, "ab") for n in range(20)]
    manifest = Manifest.build(
        table(spark, rows), str(tmp_path), ManifestLayout(block_height=2)
    )
    modified = [
        (1, "web", "en", 2, "aB"),
        (2, "web", "de", 2, "ab"),
        (4, "web", "en", None, "ab"),
    ]
    entries_by_id = {row[0]: entry for row, *entry in merkle.entries(rows)}

    actual = count_verification_results(
        manifest, table(spark, [*modified, rows[7], (99, "web", "en", 2, "ab")])
    )

    expected = Counter([(99, None, None, manifest.root, (), None, False)])
    for row in (*modified, rows[7]):
        *digests, proof = entries_by_id[row[0]]
        expected[
            row[0],
            *digests,
            tuple(proof),
            merkle.compute_root_from_proof(row, proof),
            row == rows[7],
        ] += 1
    assert actual == expected


def test_reports_deleted_inserted_and_modified_rows(spark, tmp_path):
    def diff_leaf_counts(left_rows, right_rows) -> set:
        leaf_counts = Counter(
            (row[0], leaf) for row, leaf, *_ in merkle.entries(left_rows)
        )
        leaf_counts.subtract(
            (row[0], leaf) for row, leaf, *_ in merkle.entries(right_rows)
        )
        return {(*leaf, delta) for leaf, delta in leaf_counts.items() if delta}

    null_row = (None, None, None, None, None)
    old = [(n, "web", "en" if n % 3 else "de", 2, "ab") for n in range(40)] + [
        null_row
    ] * 3
    new = [
        *old[:7],
        (7, "web", "en", 2, "aB"),
        *old[8:30],
        *old[31:41],
        (50, "web", "fr", 0, ""),
    ]
    old_manifest, new_manifest = (
        Manifest.build(
            table(spark, rows), str(tmp_path / name), ManifestLayout(block_height=3)
        )
        for name, rows in (("old", old), ("new", new))
    )

    changes = set(map(tuple, new_manifest.changes_since(old_manifest).collect()))
    missing = old_manifest.missing(with_clashing_columns(table(spark, new))).collect()

    assert changes == diff_leaf_counts(new, old)
    assert {(row.id, row.copies) for row in missing} == {(7, 1), (30, 1), (None, 2)}
    assert set(map(tuple, missing)) <= diff_leaf_counts(old, new)
    assert new_manifest.changes_since(new_manifest).isEmpty()


def test_incremental_update_matches_full_rebuild(spark, tmp_path):
    old = [(n, "web", "en" if n % 3 else "de", 2, "ab") for n in range(20)]
    old += [(None, None, None, None, None)] * 2 + [
        (30, "web", "fr", 1, "a"),
        old[4],
        old[5],
    ]
    upserts = [
        (4, "web", "de", 2, "ab"),
        (None, "web", "en", 0, ""),
        *[(-1, "", "ja", 0, "")] * 2,
    ]
    deletes_df = spark.createDataFrame(
        [(4,), (8,), (8,), (30,), (99,)], "doc_id int"
    ).coalesce(1)
    old_manifest = Manifest.build(
        table(spark, old), str(tmp_path / "old"), ManifestLayout(block_height=3)
    )

    upserts_df = with_clashing_columns(table(spark, upserts))
    new_manifest = old_manifest.revised(str(tmp_path / "new"), upserts_df, deletes_df)

    release = [row for row in old if row[0] not in (None, 4, 8, 30)] + upserts
    assert count_verification_results(
        new_manifest, table(spark, release)
    ) == expected_verified_counts(release)
    assert (
        new_manifest.revised(str(tmp_path / "same"), table(spark, [])).root
        == new_manifest.root
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, tmp_path):
    rows = [(1, "web", "en", 0, "")]
    single = Manifest.build(table(spark, rows), str(tmp_path / "lone"))
    empty = Manifest.build(table(spark, []), str(tmp_path / "empty"))

    assert (single.root, empty.root) == (
        merkle.sha256_hex("1:1", "3:web", "2:en", "1:0", "0:"),
        None,
    )
    assert count_verification_results(
        single, table(spark, rows)
    ) == expected_verified_counts(rows)
    assert count_verification_results(empty, table(spark, rows)) == {
        (1, None, None, None, (), None, False): 1
    }
    assert empty.verify(table(spark, [])).isEmpty()
    assert list(map(tuple, empty.changes_since(single).collect())) == [
        (1, single.root, -1)
    ]
    assert list(map(tuple, single.missing(table(spark, [])).collect())) == [
        (1, single.root, 1)
    ]
