from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, nullif

from pawtally.llm.manifest import (
    PROOF_PLACEHOLDER,
    build_manifest,
    document_leaf,
    compute_root_from_proof,
)
from pawtally.llm.queries import verify_copied_text
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import get_executed_plan, frame, collect_sorted_rows


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[str]]:
    """Return the Merkle root and each node's proof (concatenated sibling hashes up to the root)."""
    if len(nodes) == 1:
        return nodes[0], [""]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = build_merkle_tree([digest(*group) for group in groups], arity)
    return root, [
        "".join(group[:i] + group[i + 1 :]) + parent_proof
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def compute_expected_manifest(rows: list[tuple], arity: int = 16) -> list[tuple]:
    """Return the expected ID, leaf hash, subroot, root and proof digest for each document."""
    sorted_rows = collect_sorted_rows(
        (row[3], row[0], compute_leaf_hash(*row)) for row in rows
    )
    source_groups = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row[0])
    ]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group], arity)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return collect_sorted_rows(
        (doc_id, leaf, subroot, root, digest(leaf_proof, subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    )


def assert_manifest_matches(manifest_df, rows, arity):
    entries = manifest_df.withColumn(
        "refolded", compute_root_from_proof("leaf", "proof")
    ).collect()
    actual = (
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            digest("".join(row.proof).replace(PROOF_PLACEHOLDER, "")),
        )
        for row in entries
    )
    assert collect_sorted_rows(actual) == compute_expected_manifest(rows, arity)
    assert all(
        row.verified and row.folded_root == row.refolded == row.root for row in entries
    )


@pytest.mark.parametrize(("arity", "levels"), [(16, 1), (4, 2)])
def test_handles_source_sizes_at_tree_level_boundaries(
    spark, as_if_large, arity, levels
):
    sizes = [*range(1, 18), 32, 33, 64, 65, 256, 257]
    rows = [
        (7 * i - size, f"t{i}", "en", f"s{size}", i)
        for size in sizes
        for i in range(size)
    ]
    manifest_df = build_manifest(
        frame(spark, DOCUMENT_SCHEMA, rows), arity=arity, superblock_levels=levels
    )
    assert_manifest_matches(manifest_df, rows, arity)
    assert get_executed_plan(manifest_df).count("FlatMapCoGroupsInPandas") == 1


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    manifest_df = build_manifest(
        odd_docs.withColumn("leaf", lit(1)), arity=3, superblock_levels=1
    )
    assert_manifest_matches(manifest_df, EDGE_CASE_DOCUMENTS, 3)


def test_modified_text_yields_root_of_dataset_with_only_that_change(spark):
    rows = [(i, "" if i == 3 else f"Text {i}", "en", "ab"[i % 2], 6) for i in range(40)]
    changes = {3: None, 8: "text 8"}
    rows_with_copies = [(*row, changes.get(row[0], row[1])) for row in rows]
    docs_df = frame(spark, f"{DOCUMENT_SCHEMA}, copied_text string", rows_with_copies)
    actual = collect_sorted_rows(verify_copied_text(docs_df))
    assert [row[:5] for row in actual] == compute_expected_manifest(rows)
    assert [row[0] for row in actual if not row[6]] == list(changes)
    for i, text in changes.items():
        modified_rows = [*rows[:i], (i, text, *rows[i][2:]), *rows[i + 1 :]]
        assert actual[i][5] == compute_expected_manifest(modified_rows)[0][3]


def test_single_leaf_is_root_and_null_claim_fails_verification(spark):
    row = (1, "only", None, None, None)
    docs_df = frame(spark, DOCUMENT_SCHEMA, [row])
    (entry,) = build_manifest(
        docs_df, claimed=nullif(document_leaf(), document_leaf())
    ).collect()
    assert (entry.subroot, entry.root, entry.proof) == (
        compute_leaf_hash(*row),
        compute_leaf_hash(*row),
        [],
    )
    assert entry.verified is False


def test_handles_empty_input(no_docs):
    assert build_manifest(no_docs).collect() == []
