"""Pure-Python reference implementation of the Merkle manifest, used as a test oracle."""

from __future__ import annotations

import hashlib

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof, as one (left, right) sibling pair per level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            i = leaf_index >> level
            proof.append(
                (nodes[i - 1], "") if i % 2 else ("", "".join(nodes[i + 1 : i + 2]))
            )
        nodes, level = [
            sha256_hex(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def entries(rows: list[tuple]) -> list[tuple]:
    """Return each row with its leaf hash, subtree root, root and proof, in leaf order."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda lang: () if lang is None else (lang,)
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], leaf_of(row)))
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [build_merkle_tree(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(row: tuple, proof: list[tuple[str, str]]) -> str:
    node = leaf_of(row)
    for left, right in proof:
        node = sha256_hex(left, node, right)
    return node
