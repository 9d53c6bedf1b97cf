"""Merkle manifest with a root hash for the dataset and an inclusion proof for each document.

Each source's leaves are sorted by ``doc_id``. Every group of ``arity`` consecutive nodes is hashed
into a parent (the SHA-256 of their concatenated hex digests) until only the source's subroot
remains. The subroots, sorted by source, are reduced to the root in the same way.

Nearly all nodes are in the lowest levels, so those levels are never stored as DataFrames. Leaves
are partitioned into superblocks, each an entire subtree. Only the superblock roots are reduced
with joins, giving each superblock the proof suffix shared by all its leaves. A single cogroup with
the leaves then reduces each subtree, assembles the full proofs and recomputes the root from each
claimed leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    replace,
    sha2,
    sort_array,
    struct,
)

from pawtally.operators.ordered import running_sum, with_running_aggregates
from pawtally.operators.skew import join_lookup
from pawtally.workspace import keeps_only_its_result, materialize

# Marks the position of the current node among its siblings in a proof step.
PROOF_PLACEHOLDER = "*"

_DIGEST_CHARS = 64
_SUPERBLOCK_KEY = ["source", "superblock"]
_ENTRY_SCHEMA = (
    "doc_id string, source string, leaf string, subroot string, root string, "
    "proof array<string>, folded_root string"
)


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>`` (``-`` if null)."""
    string_cols = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        concat(octet_length(text), lit(":"), text) for text in string_cols
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def document_leaf(text: Column | str = "text") -> Column:
    return leaf_digest("doc_id", "source", "lang", "n_chars", text)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, to verify rows against a saved manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(replace(step, lit(PROOF_PLACEHOLDER), node), 256),
    )


def build_manifest(
    docs: DataFrame,
    leaf: Column | None = None,
    claimed: Column | None = None,
    arity: int = 16,
    superblock_levels: int = 3,
) -> DataFrame:
    """Build a Merkle tree from each row's ``leaf`` and verify each ``claimed`` leaf against it.

    ``leaf`` defaults to `document_leaf`, and ``claimed`` to ``leaf``. Returns ``doc_id``,
    ``source``, ``leaf``, ``subroot``, ``root``, ``proof`` (the sibling digests at each level, with
    `PROOF_PLACEHOLDER` for the node itself), ``folded_root`` (the root recomputed from the claimed
    leaf) and ``verified`` (whether the two roots match). ``superblock_levels`` limits how many
    leaves are held in memory at once and does not affect the result.

    Every row becomes a leaf, including duplicates. Null IDs and sources sort first, and ties on
    both are broken by leaf digest. Null and empty fields hash differently, and texts are never
    truncated. Other columns are ignored. Empty input has no root and returns no rows.
    """
    if arity < 2 or superblock_levels < 1:
        raise ValueError(
            "a node needs room for two children, and a superblock for one level"
        )
    leaf = document_leaf() if leaf is None else leaf
    claimed = leaf if claimed is None else claimed
    digests = docs.select(
        "doc_id", "source", leaf.alias("leaf"), claimed.alias("claimed")
    )
    leaves = _assign_leaf_positions(digests, arity**superblock_levels)
    superblock_proofs = _build_superblock_proofs(leaves, arity, superblock_levels)

    def build_entries(
        leaves_pdf: pd.DataFrame, proof_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _build_leaf_proofs(
            leaves_pdf, proof_pdf.iloc[0], arity, superblock_levels
        )

    # Cast IDs to string so that pandas does not lose precision when the column contains nulls.
    superblocks = leaves.withColumn("doc_id", col("doc_id").cast("string")).groupBy(
        _SUPERBLOCK_KEY
    )
    entries = superblocks.cogroup(
        superblock_proofs.groupBy(_SUPERBLOCK_KEY)
    ).applyInPandas(build_entries, _ENTRY_SCHEMA)
    return entries.withColumns(
        {
            "doc_id": col("doc_id").cast("long"),
            "verified": col("folded_root") == col("root"),
        }
    )


@keeps_only_its_result
def _assign_leaf_positions(digests: DataFrame, superblock_size: int) -> DataFrame:
    """Add ``place`` (index within the source), ``superblock`` and ``width`` (source leaf count)."""
    # The row ID lets the sort spread heavily duplicated rows across tasks, avoiding skew.
    leaves = materialize(
        digests.fillna("", "claimed").withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    sort_cols = ["doc_id", "leaf", "claimed", "row_id"]
    ranked = with_running_aggregates(
        leaves, ["source"], sort_cols, rank=running_sum(lit(1))
    )
    leaf_counts = leaves.groupBy(_tree_join_key()).agg(count("*").alias("width"))
    position = col("rank") - 1
    return join_lookup(
        ranked.select("*", _tree_join_key()), leaf_counts, ["tree"]
    ).select(
        *digests.columns,
        position.alias("place"),
        floor(position / superblock_size).alias("superblock"),
        "width",
    )


@keeps_only_its_result
def _build_superblock_proofs(leaves: DataFrame, arity: int, levels: int) -> DataFrame:
    """Return the ``subroot``, ``root`` and inclusion ``proof`` for each superblock's root node."""

    def compute_superblock_root(leaves_pdf: pd.DataFrame) -> pd.DataFrame:
        *_, root_level = _iter_subtree_levels(
            leaves_pdf.sort_values("place"), arity, levels
        )
        return leaves_pdf.iloc[:1][[*_SUPERBLOCK_KEY, "width"]].assign(
            digest=root_level
        )

    superblock_roots = materialize(
        leaves.drop("doc_id", "claimed")
        .groupBy(_SUPERBLOCK_KEY)
        .applyInPandas(
            compute_superblock_root,
            "source string, superblock long, width long, digest string",
        )
    )
    width = ceil(col("width") / arity**levels).alias("width")
    source_proofs = materialize(
        _compute_roots_and_proofs(
            superblock_roots.select(
                _tree_join_key(), col("superblock").alias("place"), width, "digest"
            ),
            arity,
        )
    )

    subroots = source_proofs.where(col("place") == 0).select(
        "tree", col("top").alias("digest")
    )
    ranked = materialize(
        with_running_aggregates(subroots, [], ["tree"], rank=running_sum(lit(1)))
    )
    ranked = ranked.withColumn("place", col("rank") - 1)
    global_proofs = _compute_roots_and_proofs(
        ranked.withColumns({"tree": lit(0), "width": lit(ranked.count())}), arity
    )
    subroot_proofs = ranked.join(global_proofs.drop("tree"), "place").select(
        "tree", col("top").alias("root"), col("proof").alias("proof_of_subroot")
    )
    return join_lookup(source_proofs, subroot_proofs, ["tree"]).select(
        "tree.source",
        col("place").alias("superblock"),
        col("top").alias("subroot"),
        "root",
        concat("proof", "proof_of_subroot").alias("proof"),
    )


def _compute_roots_and_proofs(nodes: DataFrame, arity: int) -> DataFrame:
    """Compute each node's tree root (``top``) and inclusion ``proof``, recursing level by level.

    Each node has a ``tree`` key, a ``digest`` and an index (``place``) among the ``width`` nodes
    at its level of the tree.
    """
    empty_proof = array().cast("array<string>")
    roots = nodes.where(col("width") == 1).select(
        "tree", "place", col("digest").alias("top"), empty_proof.alias("proof")
    )
    children = nodes.where(col("width") > 1).withColumn(
        "parent", floor(col("place") / arity)
    )
    if children.isEmpty():
        return roots
    ordered_digests = sort_array(collect_list(struct("place", "digest")))["digest"]
    sibling_groups = materialize(
        children.groupBy("tree", col("parent").alias("place"), "width")
        .agg(array_join(ordered_digests, "").alias("run"))
        .withColumns({"width": ceil(col("width") / arity), "digest": sha2("run", 256)})
    )
    parent_proofs = _compute_roots_and_proofs(sibling_groups.drop("run"), arity)
    parents = sibling_groups.join(parent_proofs, ["tree", "place"]).withColumnRenamed(
        "place", "parent"
    )
    start = (col("place") % arity * _DIGEST_CHARS + 1).cast("int")
    proof = array_prepend(
        "proof", overlay("run", lit(PROOF_PLACEHOLDER), start, _DIGEST_CHARS)
    )
    child_proofs = children.join(parents, ["tree", "parent"]).select(
        "tree", "place", "top", proof
    )
    return roots.union(child_proofs)


def _tree_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("tree")


def _build_leaf_proofs(
    leaves_pdf: pd.DataFrame, superblock_row: pd.Series, arity: int, levels: int
) -> pd.DataFrame:
    leaves_pdf = leaves_pdf.sort_values("place")
    *lower_levels, _ = _iter_subtree_levels(leaves_pdf, arity, levels)
    proofs = [list(superblock_row["proof"])]
    for nodes in reversed(lower_levels):
        proofs = [
            [
                "".join([*siblings[:index], PROOF_PLACEHOLDER, *siblings[index + 1 :]]),
                *parent_proof,
            ]
            for siblings, parent_proof in zip(
                _group_siblings(nodes, arity), proofs, strict=True
            )
            for index in range(len(siblings))
        ]
    computed_roots = [
        reduce(
            lambda node, step: _sha256_hex(step.replace(PROOF_PLACEHOLDER, node, 1)),
            proof,
            claimed,
        )
        for claimed, proof in zip(leaves_pdf["claimed"], proofs, strict=True)
    ]
    return leaves_pdf[["doc_id", "source", "leaf"]].assign(
        subroot=superblock_row["subroot"],
        root=superblock_row["root"],
        proof=proofs,
        folded_root=computed_roots,
    )


def _iter_subtree_levels(
    leaves_pdf: pd.DataFrame, arity: int, levels: int
) -> Iterator[list[str]]:
    """Yield a superblock's levels from its sorted leaves up. Small sources yield fewer levels."""
    nodes, width = leaves_pdf["leaf"].tolist(), leaves_pdf["width"].iloc[0]
    yield nodes
    for level in range(levels):
        if width > arity**level:
            nodes = [
                _sha256_hex("".join(siblings))
                for siblings in _group_siblings(nodes, arity)
            ]
            yield nodes


def _group_siblings(nodes: list[str], arity: int) -> list[list[str]]:
    return [nodes[start : start + arity] for start in range(0, len(nodes), arity)]


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()
