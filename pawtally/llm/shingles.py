"""Convert documents to sets of word n-grams for the set-similarity operators.

A shingle is an ASCII-lowercased word n-gram, identified by a 64-bit hash. A text with fewer than n
words produces a single shingle, and a text with no words produces none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from pawtally.llm.batches import (
    chunks,
    hash_windows,
    hash_words,
    concat_ranges,
    find_run_starts,
    lengths_to_offsets,
)
from pawtally.llm.memory import Batches, map_batches
from pawtally.llm.parcels import (
    RoutedEntries,
    Entries,
    ShuffleRoute,
    Occurrences,
    bucket_count,
    assign_buckets,
    shuffle_to_buckets,
    find_duplicate_occurrences,
    unpack,
)
from pawtally.operators.skew import join_lookup
from pawtally.workspace import materialize

_POSTING_FIELDS = {"key": pa.int64(), "doc_id": pa.int64(), "is_shared": pa.bool_()}


class SharedShingles(NamedTuple):
    """The ``doc_id`` postings and document ``frequency`` of shingles found in multiple documents."""

    holders: DataFrame
    frequencies: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``n_shared`` per document, an upper bound on its overlap with any other document."""
        return self.holders.groupBy("doc_id").agg(F.count("*").alias("n_shared"))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of ``width`` words for each text."""
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    window_hashes = hash_windows(word_hashes, width)
    sets = []
    for start, count in zip(
        lengths_to_offsets(word_counts).tolist(), word_counts.tolist()
    ):
        if count >= width:
            shingles = np.sort(window_hashes[start : start + count - width + 1])
            sets.append(shingles[find_run_starts(shingles)])
        else:
            sets.append(hash_windows(word_hashes[start : start + count], max(count, 1)))
    return sets


def describe_sets(sets: list[np.ndarray]) -> dict[str, list]:
    """Compute the ``n_shingles`` and ``set_digest`` columns for the given shingle sets."""
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "set_digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
    }


def find_shared_shingles(
    texts: DataFrame, width: int, num_entries: int
) -> SharedShingles:
    """Find the shingles that occur in multiple documents, with their document frequencies.

    ``num_entries`` is the approximate total size of all shingle sets.
    """
    duplicates = find_duplicate_occurrences(
        texts, partial(_emit_shingle_occurrences, width=width), num_entries
    )
    first_occurrences = materialize(
        duplicates.groupBy("first_doc", "first_pos").count()
    )
    shingle_id = xxhash64("first_doc", "first_pos").alias("shingle")
    return SharedShingles(
        duplicates.select("doc_id", shingle_id).union(
            first_occurrences.select("first_doc", shingle_id)
        ),
        first_occurrences.select(shingle_id, (col("count") + 1).alias("frequency")),
    )


def count_unshared_shingles(
    texts: DataFrame, width: int, num_entries: int
) -> DataFrame:
    """Count the shingles unique to each document as ``n_own``, omitting documents with none.

    This is cheaper than `find_shared_shingles` because postings of shared shingles are discarded.
    """
    num_buckets = bucket_count(num_entries)

    def deduplicate(postings: Entries) -> Iterator[RoutedEntries]:
        _, first_idx, counts = np.unique(
            postings["key"], return_index=True, return_counts=True
        )
        distinct = {name: values[first_idx] for name, values in postings.items()}
        distinct["is_shared"] |= counts > 1
        yield assign_buckets(distinct["key"].view(np.uint64), num_buckets), distinct

    route = ShuffleRoute(_POSTING_FIELDS, num_buckets, deduplicate)

    def pack_postings(batches: Batches) -> Batches:
        for key, doc_id, _ in _emit_shingle_occurrences(batches, width):
            postings = zip(
                _POSTING_FIELDS, (key.view(np.int64), doc_id, np.zeros(len(key), bool))
            )
            yield from (
                route.pack(bucket, **entries)
                for bucket, entries in deduplicate(dict(postings))
            )

    def count_unshared(packed: pa.Table) -> pa.Table:
        ((_, postings),) = deduplicate(
            dict(zip(_POSTING_FIELDS, unpack(packed, *_POSTING_FIELDS)))
        )
        doc_id, unshared_counts = np.unique_counts(
            postings["doc_id"][~postings["is_shared"]]
        )
        return pa.table({"doc_id": doc_id, "n_own": unshared_counts})

    grouped = shuffle_to_buckets(map_batches(texts, pack_postings, route.schema), route)
    partial_counts = grouped.applyInArrow(count_unshared, "doc_id long, n_own long")
    return partial_counts.groupBy("doc_id").agg(F.sum("n_own").alias("n_own"))


def _emit_shingle_occurrences(batches: Batches, width: int) -> Iterator[Occurrences]:
    for chunk in chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        yield np.concatenate(sets), chunk["doc_id"].to_numpy().repeat(
            sizes
        ), concat_ranges(0, sizes)


def label_documents(
    doc_summaries: DataFrame, distinct_sets: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum ID in its component.

    ``distinct_sets`` holds the minimum ``doc_id`` per ``set_digest``, and ``labels`` maps those IDs
    to connected components.
    """
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    doc_components = join_lookup(labels, min_ids, ["component"]).withColumnRenamed(
        "node", "doc_id"
    )
    set_components = distinct_sets.join(doc_components, "doc_id", "left").select(
        "set_digest", coalesce("smallest", "doc_id").alias("smallest")
    )
    return doc_summaries.join(set_components, "set_digest", "left").select(
        "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias("component_id")
    )
