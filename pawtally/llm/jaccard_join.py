"""Exact Jaccard self-join on documents' word n-grams, using a grouped prefix filter.

All sets use one global order, rarest shingles first, so similar sets must share a shingle in their
short prefixes. Documents with the same size and prefix get identical filter results, so they are
collapsed into a group; pairs of groups are filtered, and only then expanded into members and
verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", VLDB 2012).

A shingle unique to one document cannot match, so it is only counted. Documents whose prefix has
only unique shingles are pruned, which removes most of a corpus regardless of shared boilerplate.

To avoid comparing groups once per shared shingle, each shingle is assigned a leader: the document
with the lowest fraction of unique shingles among those with it in their prefix. Groups are compared
once per leader, in that leader's candidate cluster. Large clusters are split into blocks. Each
block is first compared with the leader, which connects any number of near-duplicates in linear
time. Only documents that remain disconnected are then compared with the other blocks.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pawtally.llm.batches import chunks
from pawtally.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
    exclude_by_ids,
)
from pawtally.llm.jaccard_blocks import EDGE_SCHEMA, join_blocks
from pawtally.llm.memory import Batches, in_small_batches, map_batches
from pawtally.llm.shingles import (
    describe_sets,
    find_shared_shingles,
    label_documents,
    shingle_sets,
)
from pawtally.operators.components import update_components, connected_components
from pawtally.operators.skew import join_lookup
from pawtally.workspace import materialize

BLOCK_SHINGLES = 256_000

# Per-document overhead, in shingles, which bounds the row count of a block of short documents.
_ROW_WEIGHT = 256

# Blocks compared only with the leader are not replicated, so they can be smaller at no cost.
_FIRST_BLOCK_FRACTION = 1 / 16


@in_small_batches
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its component.

    A document's set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is one shingle. Two documents share an edge if their Jaccard
    similarity is at least ``min_percent``. There are no false negatives. ``block_shingles`` bounds
    per-task memory and does not affect the result.

    A text that is null or has no words has no edges. Texts are never truncated. Rows with a null id
    are dropped, and duplicate ids keep the text that sorts last. Other columns are ignored, and
    empty input returns no rows.
    """
    doc_digests, sets, clusters = _prepare_shingle_sets(
        docs, shingle_words, min_percent
    )
    first_block_size = block_shingles * _FIRST_BLOCK_FRACTION
    is_leader = col("doc_id") == col("leader")
    initial_edges = _find_similar_pairs(
        clusters, is_leader, first_block_size, min_percent
    )
    labels = connected_components(initial_edges.select("a", "b"))

    labelled = clusters.drop("component").join(
        labels.toDF("doc_id", "component"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    unresolved = materialize(_find_unresolved_clusters(labelled, first_block_size))
    if not unresolved.isEmpty():
        is_outside_main = col("component") != col("main")
        new_edges = _find_similar_pairs(
            labelled.join(unresolved, "leader"),
            is_outside_main,
            block_shingles,
            min_percent,
        )
        new_edges = materialize(new_edges.select("a", "b"))
        labels = (
            labels
            if new_edges.isEmpty()
            else materialize(update_components(labels, new_edges))
        )
    return label_documents(doc_digests, sets, labels)


@in_small_batches
def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the edges of `jaccard_components`, as ids ``a < b`` with ``n_common`` and ``n_union``.

    Documents with identical sets are represented by the smallest id, which has an edge to each of
    the others. All edges between distinct sets are listed, so n near-duplicates produce about
    n^2 / 2 rows.
    """
    doc_digests, sets, clusters = _prepare_shingle_sets(
        docs, shingle_words, min_percent
    )
    is_non_leader = col("doc_id") != col("leader")
    edges = _find_similar_pairs(
        clusters, is_non_leader, block_shingles, min_percent, every_link=True
    ).distinct()
    duplicate_edges = _find_exact_duplicates(doc_digests, sets).select(
        "original", "doc_id", "n_shingles", "n_shingles"
    )
    return edges.union(duplicate_edges)


def _prepare_shingle_sets(
    docs: DataFrame, width: int, min_percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document set sizes and digests, the distinct sets, and the candidate clusters."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and a link a share above 0 and up to 100 percent"
        )

    def compute_digests(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            columns = describe_sets(shingle_sets(chunk["text"], width))
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts = deduplicate_by_id(select_id_and_text(docs))
    doc_digests = materialize(
        map_batches(
            texts, compute_digests, "doc_id long, n_shingles long, set_digest binary"
        )
    )
    sets = materialize(
        doc_digests.where(col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = _order_shingles_by_frequency(
        exclude_by_ids(texts, _find_exact_duplicates(doc_digests, sets)),
        sets,
        width,
        min_percent,
    )
    return doc_digests, sets, _build_candidate_clusters(members, min_percent)


def _find_exact_duplicates(doc_digests: DataFrame, sets: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an ``original`` that has a smaller id."""
    originals = sets.select("set_digest", col("doc_id").alias("original"))
    return doc_digests.join(originals, "set_digest").where(
        col("doc_id") != col("original")
    )


@in_small_batches
def _order_shingles_by_frequency(
    texts: DataFrame, sets: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the sets with enough ``shared`` shingles to match, with those sorted rarest first."""
    shingles = find_shared_shingles(
        texts, width, sets.agg(F.sum("n_shingles")).first()[0] or 0
    )
    candidates = materialize(
        sets.join(shingles.per_document(), "doc_id")
        .where(100 * col("n_shared") >= min_percent * col("n_shingles"))
        .select("doc_id", "n_shingles", "n_shared")
    )
    rarest_first = sort_array(collect_list(struct("frequency", "shingle")))["shingle"]
    size_and_prefix = array_prepend(_prefix_shingles(min_percent), col("n_shingles"))
    return (
        filter_by_ids(shingles.holders, candidates)
        .join(shingles.frequencies, "shingle")
        .groupBy("doc_id")
        .agg(rarest_first.alias("shared"))
        .join(candidates, "doc_id")
        .withColumn("group_digest", unhex(sha2(size_and_prefix.cast("string"), 256)))
    )


def _prefix_shingles(min_percent: int) -> Column:
    """Return the prefix: shared shingles whose suffix is long enough for the minimum overlap."""
    min_overlap = floor((col("n_shingles") * min_percent + 99) / 100)
    return F.slice("shared", 1, (col("n_shared") - min_overlap + 1).cast("int"))


def _build_candidate_clusters(members: DataFrame, min_percent: int) -> DataFrame:
    """Return a row per member and ``leader`` of its ``group``, with prefix positions in ``places``.

    ``places`` covers only the shingles assigned to that leader. A group is identified by its
    smallest id. A shingle's leader is the group with the lowest fraction of unique shingles.
    """
    groups = materialize(
        members.groupBy("group_digest").agg(
            F.min("doc_id").alias("group"),
            first(_prefix_shingles(min_percent)).alias("prefix"),
            first(1 - col("n_shared") / col("n_shingles")).alias("own_share"),
        )
    )
    postings = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    leaders = postings.groupBy("shingle").agg(
        min_by("group", struct("own_share", "group")).alias("leader")
    )
    group_leaders = materialize(
        join_lookup(postings, leaders, ["shingle"])
        .groupBy("group_digest", "group", "leader")
        .agg(collect_list("place").alias("places"))
    )
    return members.join(group_leaders, "group_digest").withColumn(
        "component", col("doc_id")
    )


def _find_unresolved_clusters(labelled: DataFrame, block: float) -> DataFrame:
    """Return clusters that span multiple blocks and components, with their ``main`` component."""
    return (
        labelled.groupBy("leader", "component")
        .agg(F.sum(_member_weight()).alias("weight"))
        .groupBy("leader")
        .agg(
            max_by("component", "weight").alias("main"),
            ((count("*") > 1) & (F.sum("weight") > block)).alias("is_unsettled"),
        )
        .where("is_unsettled")
    )


def _find_similar_pairs(
    clusters: DataFrame,
    is_probe: Column,
    block: float,
    min_percent: int,
    every_link: bool = False,
) -> DataFrame:
    """Within each cluster, join the members matching ``is_probe`` with all members, in blocks.

    Probe blocks are numbered first, and each is paired with every later block.
    """
    block_counts = clusters.groupBy("leader").agg(
        ceil(F.sum(when(is_probe, _member_weight())) / block).alias("travelling"),
        ceil(F.sum(when(~is_probe, _member_weight())) / block).alias("staying"),
    )
    n_probe = col("travelling")
    n_other = col("staying")
    doc_hash = xxhash64("doc_id")
    block_id = when(is_probe, pmod(doc_hash, n_probe)).otherwise(
        n_probe + pmod(doc_hash, n_other)
    )
    paired_block_ids = sequence(
        lit(0), n_probe + when(is_probe, n_other).otherwise(0) - 1
    )
    # Use one composite key: with the leader as a separate key, its pairs could all stay in one task.
    pair_keys = transform(
        array_remove(paired_block_ids, block_id),
        lambda other_id: array(
            least(block_id, other_id), greatest(block_id, other_id), "leader"
        ),
    )
    member = struct("doc_id", "group", "component", "n_shingles", "shared", "places")
    block_pairs = (
        clusters.join(materialize(block_counts.dropna()), "leader")
        .select(explode(pair_keys).alias("meeting"), member.alias("member"))
        .groupBy("meeting")
        .agg(collect_list("member").alias("members"))
    )
    join_fn = partial(join_blocks, min_percent=min_percent, every_link=every_link)
    return map_batches(
        block_pairs.select("members"), join_fn, from_arrow_schema(EDGE_SCHEMA)
    )


def _member_weight() -> Column:
    return col("n_shared") + _ROW_WEIGHT
