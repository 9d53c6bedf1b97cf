"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Documents with identical shingle sets are deduplicated before any join. The rest are bucketed by
each `SignatureIndex` key. A bucket's leader is its document with the smallest id, and a leader's
followers are the other members of all the buckets it leads. Comparison takes two passes:

1. Compare every follower with its leader. This runs in linear time and connects a cluster of
   near-duplicates of any size.
2. Where a leader's followers still span several connected components, compare the cross-component
   pairs in blocks.

Pages built from the same template share many leaders without being similar, which would make pass 2
quadratic. These hot buckets are pruned first by counting shingles: a document with too many
unshared shingles cannot match any other there. The remaining pairs are compared only under their
first common leader.

Every pair within the signature distance is thus compared, already connected or provably dissimilar.
A comparison exits early if the sketches rule the pair out, and otherwise uses the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pawtally.llm.batches import (
    encode_bitsets,
    chunks,
    concat_ranges,
    slice_by_cost,
    lengths_to_offsets,
)
from pawtally.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
    exclude_by_ids,
)
from pawtally.llm.memory import in_small_batches, map_batches
from pawtally.llm.parcels import Occurrences, find_duplicate_occurrences
from pawtally.llm.shingles import (
    count_unshared_shingles,
    describe_sets,
    label_documents,
    shingle_sets,
)
from pawtally.llm.signatures import Screen, SignatureIndex, sketch_sets
from pawtally.operators.components import update_components, connected_components
from pawtally.workspace import materialize

_PAIR_SCHEMA = "a long, b long"
_PAIRS_PER_BATCH = 20_000
_KEYS_PER_BATCH = 250_000

# Above this many followers outside the largest component, counting shingles is cheaper than
# comparing pairs.
_HOT_BUCKET_THRESHOLD = 32


@in_small_batches
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: SignatureIndex | None = None,
    block_rows: int = 250,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicate pairs.

    A shingle is a run of ``shingle_words`` words with ASCII letters lowercased; a shorter text is
    a single shingle. Two documents match if their shingle sets have a Jaccard similarity of at
    least ``min_percent`` percent. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest id) and ``kept`` (true for the document with that id). Other columns are ignored.

    Texts that are null or have no words never match, and long texts are not truncated. Rows with a
    null id are dropped, and duplicate ids keep their greatest text. Empty input gives an empty
    result. ``block_rows`` limits memory use and does not affect the result.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    index = index or SignatureIndex.for_similarity(min_percent / 100)
    texts = deduplicate_by_id(select_id_and_text(docs))
    sketched_docs = materialize(
        map_batches(
            texts,
            partial(_sketch_batches, width=shingle_words, index=index),
            "doc_id long, n_shingles long, set_digest binary, sketch binary",
        )
    )
    distinct_sets = materialize(
        sketched_docs.filter(col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sketches = distinct_sets.select("doc_id", "sketch")
    screen = Screen(index, min_percent)
    verify = partial(
        _verify_pairs, texts=texts, width=shingle_words, min_percent=min_percent
    )

    followers = materialize(_find_followers(sketches, screen))
    labels = connected_components(
        verify(_find_leader_candidate_pairs(followers, sketches, screen))
    )
    memberships = materialize(
        _find_bucket_memberships(followers, labels).join(
            distinct_sets.drop("set_digest"), "doc_id"
        )
    )
    unresolved = _with_probe_flags(
        materialize(_prune_hot_buckets(memberships, texts, shingle_words, min_percent))
    )
    new_edges = materialize(
        verify(_find_cross_component_pairs(unresolved, screen, block_rows))
    )
    if not new_edges.isEmpty():
        labels = materialize(update_components(labels, new_edges))

    labelled_docs = label_documents(sketched_docs, distinct_sets, labels)
    return labelled_docs.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the row with the smallest id in each of the `near_duplicate_groups`, unchanged."""
    docs = deduplicate_by_id(docs)
    groups = near_duplicate_groups(docs, shingle_words, min_percent)
    return exclude_by_ids(docs, groups.filter(~col("kept")))


def _find_followers(sketches: DataFrame, screen: Screen) -> DataFrame:
    """Return each follower's sketch and its ``leaders``, at most one per index key."""
    num_entries = sketches.count() * len(screen.index.key_symbols())
    members = find_duplicate_occurrences(
        sketches, partial(_emit_index_keys, screen=screen), num_entries, bundled=True
    )
    leaders = members.groupBy("doc_id").agg(collect_set("first_doc").alias("leaders"))
    return sketches.join(leaders, "doc_id")


def _find_leader_candidate_pairs(
    followers: DataFrame, sketches: DataFrame, screen: Screen
) -> DataFrame:
    """Return the pairs of leader ``a`` and follower ``b`` that pass the sketch filter."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches_a = screen.read(batch["of_a"])
            sketches_b = screen.read(batch["sketch"])
            passed, _ = screen.apply(
                sketches_a, np.arange(len(batch)), sketches_b, np.arange(len(batch))
            )
            yield batch.select(["a", "b"]).take(passed)

    pairs = followers.select(
        explode("leaders").alias("a"), col("doc_id").alias("b"), "sketch"
    )
    return map_batches(
        pairs.join(sketches.toDF("a", "of_a"), "a"), filter_candidates, _PAIR_SCHEMA
    )


def _find_bucket_memberships(followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each follower's ``component`` and its memberships (``seats``) under unresolved leaders.

    A leader is unresolved if its followers span several components. ``is_stray`` marks the
    followers outside the component that holds the most of them.
    """
    labelled = followers.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        explode("leaders").alias("leader"),
        coalesce("component", "doc_id").alias("component"),
        "doc_id",
    )
    minority_count = F.sum("count") - F.max("count")
    unresolved_leaders = materialize(
        labelled.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(max_by("component", "count").alias("main"), minority_count.alias("strays"))
        .filter(col("strays") > 0)
    )
    membership = struct(
        "leader",
        (col("component") != col("main")).alias("is_stray"),
        (col("strays") > _HOT_BUCKET_THRESHOLD).alias("is_crowded"),
    )
    per_follower = labelled.join(unresolved_leaders, "leader").groupBy(
        "doc_id", "component"
    )
    return per_follower.agg(collect_list(membership).alias("seats"))


def _prune_hot_buckets(
    memberships: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Remove documents from hot buckets if they share too few shingles to match any member.

    The smaller set in a matching pair needs a higher overlap; ``is_anchor`` marks sets that have it.
    """
    hot_docs = memberships.filter(
        exists("seats", lambda membership: membership.is_crowded)
    )
    num_entries = hot_docs.agg(F.sum("n_shingles")).first()[0] or 0
    unshared_counts = count_unshared_shingles(
        filter_by_ids(texts, hot_docs), width, num_entries
    )
    size = col("n_shingles")
    num_shared = col("n_shingles") - zeroifnull("n_own")
    can_match = 100 * num_shared >= min_percent * size
    return memberships.join(unshared_counts, "doc_id", "left").withColumns(
        {
            "seats": F.filter(
                "seats", lambda membership: can_match | ~membership.is_crowded
            ),
            "is_anchor": (100 + min_percent) * num_shared >= 2 * min_percent * size,
        }
    )


def _with_probe_flags(memberships: DataFrame) -> DataFrame:
    """Explode to one row per membership and flag the probe side of the self-join with ``seeks``.

    Every missing edge has an ``is_stray`` endpoint and an anchor endpoint, so the smaller of these
    two groups is the probe side: ``seekers`` of the leader's ``size`` followers. ``earlier`` lists
    the follower's hot-bucket leaders with a smaller id than the current leader.
    """
    members = memberships.select("*", inline("seats"))
    is_anchor = col("is_anchor") | ~col("is_crowded")
    minority_count = count_if("is_stray")
    anchor_count = count_if(is_anchor)
    counts = members.groupBy("leader").agg(
        count("*").alias("size"),
        least(minority_count, anchor_count).alias("seekers"),
        (anchor_count < minority_count).alias("anchors_seek"),
    )
    earlier = F.filter(
        "seats",
        lambda membership: membership.is_crowded & (membership.leader < col("leader")),
    )
    return (
        members.withColumn("earlier", earlier.leader)
        .join(materialize(counts.filter(col("seekers") > 0)), "leader")
        .withColumn(
            "seeks", when(col("anchors_seek"), is_anchor).otherwise(col("is_stray"))
        )
    )


def _find_cross_component_pairs(
    unresolved: DataFrame, screen: Screen, block_rows: int
) -> DataFrame:
    """Find cross-component candidates by comparing each leader's probe and follower blocks."""
    is_probe = col("seeks")
    left_blocks, right_blocks = (
        ceil(col(name) / block_rows) for name in ("seekers", "size")
    )
    left, right = (
        pmod(xxhash64("doc_id"), blocks) for blocks in (left_blocks, right_blocks)
    )

    def make_block_key(i: Column, j: Column) -> Column:
        """Build a single-column key; a separate leader key would keep its block pairs in one task."""
        return array(i, j, "leader")

    follower_keys = transform(
        sequence(lit(0), left_blocks - 1), lambda i: make_block_key(i, right)
    )
    probe_keys = transform(
        sequence(lit(0), right_blocks - 1), lambda j: make_block_key(left, j)
    )
    block_keys = when(is_probe, array_union(follower_keys, probe_keys)).otherwise(
        follower_keys
    )
    replicated = unresolved.select(
        explode(block_keys).alias("meeting"),
        array(when(is_probe, left), right).alias("blocks"),
        struct("doc_id", "component", "seeks", "sketch", "earlier").alias("member"),
    )

    def collect_members(side: int) -> Column:
        in_block = col("blocks")[side] == col("meeting")[side]
        return collect_list(when(in_block, col("member")))

    block_pairs = replicated.groupBy("meeting").agg(
        collect_members(0).alias("left"), collect_members(1).alias("right")
    )
    return map_batches(
        block_pairs, partial(_compare_blocks, screen=screen), _PAIR_SCHEMA
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Filter pairs by the exact Jaccard similarity of their full, unhashed shingle sets."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[offset:] for offset in range(min(width, len(words)))))
            )

        def is_similar(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
            a = get_shingles(text_a.as_py())
            b = get_shingles(text_b.as_py())
            num_shared = len(a & b)
            return 100 * num_shared >= min_percent * (len(a) + len(b) - num_shared)

        for batch in batches:
            mask = pa.array(map(is_similar, batch["of_a"], batch["of_b"]), pa.bool_())
            yield batch.select(["a", "b"]).filter(mask)

    pairs = materialize(pairs)
    doc_ids = pairs.select(explode(array("a", "b")).alias("doc_id"))
    pair_texts = materialize(
        filter_by_ids(texts, doc_ids).select("doc_id", col("text").cast("binary"))
    )
    # Many pairs share the same ``a``, so join its text last to avoid shuffling it once per pair.
    with_texts = pairs.join(pair_texts.toDF("b", "of_b"), "b").join(
        pair_texts.toDF("a", "of_a"), "a"
    )
    return map_batches(with_texts, verify_batches, _PAIR_SCHEMA)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int, index: SignatureIndex
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        packed = [row.tobytes() for row in sketch_sets(sets, index)]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], **describe_sets(sets), "sketch": packed}
        )


def _emit_index_keys(
    batches: Iterator[pa.RecordBatch], screen: Screen
) -> Iterator[Occurrences]:
    key_indices = np.arange(len(screen.index.key_symbols()))
    for batch in batches:
        for rows in slice_by_cost(
            np.full(len(batch), len(key_indices)), _KEYS_PER_BATCH
        ):
            doc_id = batch["doc_id"][rows].to_numpy()
            keys = screen.index.keys(screen.read(batch["sketch"][rows])["signature"])
            yield keys.ravel(), doc_id.repeat(len(key_indices)), np.tile(
                key_indices, len(doc_id)
            )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], screen: Screen
) -> Iterator[pa.RecordBatch]:
    def unpack_fields(blocks: pa.ListArray) -> list[np.ndarray]:
        *scalar_fields, sketch, _ = blocks.flatten().flatten()
        return [
            *(field.to_numpy(zero_copy_only=False) for field in scalar_fields),
            screen.read(sketch),
        ]

    for batch in batches:
        left_id, left_component, _, left_sketches = unpack_fields(batch["left"])
        right_id, right_component, right_is_probe, right_sketches = unpack_fields(
            batch["right"]
        )
        earlier = [batch[side].flatten().field("earlier") for side in ("left", "right")]
        left_earlier, right_earlier = np.split(
            encode_bitsets(pa.concat_arrays(earlier)), [len(left_id)]
        )
        block_idx = pc.list_parent_indices(batch["left"]).to_numpy()
        right_sizes = pc.list_value_length(batch["right"]).to_numpy().astype(np.int64)
        right_starts = lengths_to_offsets(right_sizes)[block_idx]
        pair_counts = right_sizes[block_idx]

        for rows in slice_by_cost(pair_counts, _PAIRS_PER_BATCH):
            i = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
            j = concat_ranges(right_starts[rows], pair_counts[rows])
            # A pair of probe rows appears in both orders, so keep only one.
            mask = ~right_is_probe[j] | (left_id[i] < right_id[j])
            mask &= left_component[i] != right_component[j]
            i, j = i[mask], j[mask]
            is_first = ~(left_earlier[i] & right_earlier[j]).any(axis=1)
            i, j = screen.apply(left_sketches, i[is_first], right_sketches, j[is_first])
            if len(i):
                yield pa.record_batch({"a": left_id[i], "b": right_id[j]})
