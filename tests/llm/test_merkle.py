"""Tests for the Merkle manifest against a list-based reference implementation that hashes level by level."""

from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from awardlens.llm.merkle import layout
from awardlens.llm.merkle.manifest import (
    find_missing_documents,
    proof_digest,
    read_manifest,
    verify,
    write_manifest,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_and_proofs(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's inclusion proof, as its left and right siblings at each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [nodes[start : start + 8] for start in range(0, len(nodes), 8)]
    root, parent_proofs = compute_root_and_proofs(
        [digest(*group) for group in sibling_groups]
    )
    steps = [
        (group[:index], group[index + 1 :])
        for group in sibling_groups
        for index in range(len(group))
    ]
    return root, [
        [step, *parent_proofs[index // 8]] for index, step in enumerate(steps)
    ]


def brute_force(rows: list[tuple], tamper=lambda row: row) -> list[tuple]:
    """Return each row's expected ID, leaf, subroot, root, proof digest, recomputed root and verification result."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
    rows.sort(key=lambda row: (row[2] is not None, (row[2] or "").encode()))
    language_groups = [list(group) for _, group in groupby(rows, lambda row: row[2])]
    subtrees = [
        compute_root_and_proofs(list(map(leaf_of, group))) for group in language_groups
    ]
    root, subroot_proofs = compute_root_and_proofs([subroot for subroot, _ in subtrees])
    results = []
    for group, (subroot, proofs), subroot_proof in zip(
        language_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            node, siblings = leaf_of(tamper(row)), []
            for left, right in proof + subroot_proof:
                node = digest(*left, node, *right)
                siblings = siblings + left + right
            results.append(
                (
                    row[0],
                    leaf_of(row),
                    subroot,
                    root,
                    digest(*siblings),
                    node,
                    node == root,
                )
            )
    return results


def collect_verification_results(docs_df, manifest) -> list[tuple]:
    columns = (
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof"),
        "folded_root",
        "verified",
    )
    return collect_sorted_tuples(verify(docs_df, manifest), *columns)


def recursive_order(
    levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    subtrees = (
        recursive_order(
            levels - top_levels, depth + top_levels, index * 8**top_levels + child
        )
        for child in range(8**top_levels)
    )
    return [
        *recursive_order(top_levels, depth, index),
        *(node for subtree in subtrees for node in subtree),
    ]


@pytest.mark.parametrize("levels", range(1, 7))
def test_node_offsets_follow_van_emde_boas_layout(levels):
    offset_by_node = {
        node: offset for offset, node in enumerate(recursive_order(levels))
    }
    assert len(offset_by_node) == layout.tree_size(levels)
    for depth in range(levels):
        expected = [offset_by_node[depth, index] for index in range(8**depth)]
        assert (
            layout.node_offsets(levels, depth, np.arange(8**depth)).tolist() == expected
        )


@pytest.mark.parametrize(
    ("block_height", "session"),
    [(1, "spark"), (4, "spark"), (2, "spark_without_broadcast")],
)
def test_roots_proofs_and_verification_match_brute_force(
    request, tmp_path, block_height, session
):
    spark = request.getfixturevalue(session)
    doc_counts = {
        None: 65,
        "": 1,
        "en": 513,
        "é": 8,
        "😀": 9,
        "～": 64,
        "a": 2,
        "b": 1,
        "Z": 7,
        "zz": 1,
    }
    languages = [
        language for language, count in doc_counts.items() for _ in range(count)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(i, 3) for i in range(len(languages))),
    ]
    rows = [
        (i * 7919 % 1009 - 500, None, language, i, texts[i])
        for i, language in enumerate(languages)
    ]

    def tamper(row: tuple) -> tuple:
        return (*row[:2], "xx", *row[3:]) if row[0] % 5 == 0 else row

    manifest_dir = str(tmp_path / "manifest")
    write_manifest(
        with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows)),
        manifest_dir,
        block_height=block_height,
    )
    tampered_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, map(tamper, rows))
    )
    assert_same_rows(
        collect_verification_results(tampered_df, read_manifest(spark, manifest_dir)),
        brute_force(rows, tamper),
    )


def test_handles_duplicate_null_unknown_and_missing_ids(spark, tmp_path):
    rows = [
        (None,) * 5,
        *[(1, "s", "en", 1, "a")] * 2,
        (1, "s", "en", 1, "b"),
        (2, "s", "en", 0, ""),
    ]
    manifest = write_manifest(
        frame(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path / "manifest"), block_height=1
    )
    assert manifest.root == brute_force(rows)[0][3]
    forged_rows = [(1, "s", "en", i, "c") for i in range(40)]
    tampered_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows[:4], *forged_rows, (None, "", None, None, None), (3, "s", "en", 0, "")],
    )
    assert collect_sorted_tuples(
        verify(tampered_df, manifest).selectExpr(
            "doc_id", "verified", "copies", "proof IS NULL"
        )
    ) == [
        *[(1, False, 1, False)] * 40,
        (1, True, 1, False),
        (1, True, 2, False),
        (3, False, 1, True),
        (None, False, 1, False),
        (None, True, 1, False),
    ]
    assert collect_sorted_tuples(find_missing_documents(tampered_df, manifest)) == [
        (2,)
    ]


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark, tmp_path):
    row = (7, "s", "en", 1, "é")
    single_row_df = frame(spark, DOCUMENTS_SCHEMA, [row])
    empty_df = frame(spark, DOCUMENTS_SCHEMA, [])
    leaf = digest("1:7", "1:s", "2:en", "1:1", "2:é")
    assert collect_verification_results(
        single_row_df, write_manifest(single_row_df, f"{tmp_path}/one")
    ) == [(7, leaf, leaf, leaf, digest(), leaf, True)]
    assert collect_verification_results(
        single_row_df, write_manifest(empty_df, f"{tmp_path}/none")
    ) == [(7, None, None, None, None, None, False)]
    assert (
        collect_verification_results(empty_df, read_manifest(spark, f"{tmp_path}/one"))
        == []
    )
    with pytest.raises(FileNotFoundError, match="no complete manifest"):
        read_manifest(spark, f"{tmp_path}/one/trees")
