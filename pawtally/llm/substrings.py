"""Substring deduplication using a compacted De Bruijn graph of the corpus.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1, so a document is a walk through the graph. Edges that occur more than once form the repeat
graph. Its nonbranching paths are compacted into spans, and each occurrence of a span is then
verified against the source text.

An edge is identified by the position of its first occurrence. Every walk traverses a nonbranching
path in full, so the path's edges have consecutive IDs and can be ordered directly. Arbitrary IDs
would require pointer jumping, with one join for each doubling of the path length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    lead,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from pawtally.llm.batches import (
    chunks,
    hash_windows,
    hash_words,
    concat_ranges,
    lengths_to_offsets,
)
from pawtally.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    estimate_corpus_bytes,
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
    extract_words,
)
from pawtally.llm.memory import in_small_batches
from pawtally.llm.parcels import Occurrences, find_duplicate_occurrences
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.operators.skew import join_lookup
from pawtally.workspace import materialize

WINDOW_WORDS = 20

_BYTES_PER_WORD = 6
_EDGE_KEY = ["first_doc", "first_pos"]


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position in the input text. Returns the
    documents with deduplicated ``text`` and an ``n_removed`` count, overwriting any existing column
    of that name. Words are removed with their trailing whitespace; other columns pass through.

    Texts that are null, empty or shorter than the window are unchanged, and long texts are never
    truncated. Rows with a null ID are dropped, and duplicate IDs keep the row with the greatest
    text. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    # The collected list is bounded: a document has at most one span per word.
    spans_by_doc = (
        _find_repeated_spans(select_id_and_text(docs), window)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("cuts"))
    )
    df = docs.select("doc_id", struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )

    has_repeats = col("cuts").isNotNull()
    words_with_whitespace = regexp_extract_all(
        "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    df = with_column_evaluated_once(
        df, "words", when(has_repeats, words_with_whitespace)
    )
    df = with_column_evaluated_once(
        df, "kept", when(has_repeats, _drop_words_in_spans(col("words"), col("cuts")))
    )
    text = when(has_repeats, array_join("kept", "")).otherwise(col("row.text"))
    n_removed = (
        when(has_repeats, size("words") - size("kept")).otherwise(0).cast("long")
    )
    updated_row = col("row").withField("text", text).withField("n_removed", n_removed)
    return df.select(updated_row.alias("row")).select("row.*")


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the spans that `remove_repeated_spans` removes, one row per duplicate occurrence.

    The words in ``[start, end)`` of ``doc_id`` first occur at ``first_start`` of ``first_doc``.
    Consecutive spans overlap by the words of their shared graph node.
    """
    return _find_repeated_spans(deduplicate_by_id(select_id_and_text(docs)), window)


@in_small_batches
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    duplicate_edges = find_duplicate_occurrences(
        texts,
        partial(_emit_edge_occurrences, window=window),
        estimate_corpus_bytes(texts) // _BYTES_PER_WORD,
    )
    paths = materialize(compact_paths(duplicate_edges))
    first_occurrences = paths.withColumns(
        {"doc_id": col("first_doc"), "pos": col("first_pos")}
    )
    occurrences = duplicate_edges.join(paths, _EDGE_KEY).unionByName(first_occurrences)
    end = col("pos") + col("n_edges") + (window - 1)
    spans = occurrences.select("doc_id", col("pos").alias("start"), end.alias("end"))
    return verify_spans(materialize(spans), texts)


def _emit_edge_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Occurrences]:
    for chunk in chunks(batches):
        word_hashes, word_counts = hash_words(chunk["text"])
        edge_counts = np.maximum(word_counts - window + 1, 0)
        edge_hashes = hash_windows(word_hashes, window)[
            concat_ranges(lengths_to_offsets(word_counts), edge_counts)
        ]
        yield edge_hashes, np.repeat(
            chunk["doc_id"].to_numpy(), edge_counts
        ), concat_ranges(0, edge_counts)


def compact_paths(duplicate_edges: DataFrame) -> DataFrame:
    """Return the first edge and ``n_edges`` of each maximal nonbranching path of repeated edges.

    Each input row records that edge ``(first_doc, first_pos)`` recurs at ``(doc_id, pos)``.
    Each incoming edge of a node is joined to the next outgoing edge in the same walk. Unmatched
    rows mark branch points, where a walk merges, diverges, starts or ends.
    """
    incoming = duplicate_edges.withColumns(
        {"pos": col("pos") + 1, "first_pos": col("first_pos") + 1, "arrives": lit(1)}
    )
    outgoing = duplicate_edges.withColumn("departs", lit(1))
    walk_count_delta = zeroifnull("departs") - zeroifnull("arrives")
    branch_points = (
        incoming.join(outgoing, ["pos", "doc_id", *_EDGE_KEY], "full")
        .filter(walk_count_delta != 0)
        .groupBy(*_EDGE_KEY)
        .agg(F.sum(walk_count_delta).alias("joining"))
    )
    # Window partitions are bounded: a document has at most one branch point per word.
    doc_window = Window.partitionBy("first_doc").orderBy("first_pos")
    segments = branch_points.select(
        *_EDGE_KEY,
        (lead("first_pos").over(doc_window) - col("first_pos")).alias("n_edges"),
        F.sum("joining").over(doc_window).alias("later_walks"),
    )
    return segments.filter(col("later_walks") > 0).drop("later_walks")


def verify_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep only the spans whose words in the source text match those of an earlier span.

    Edges are matched by 64-bit hashes, which collide in a large corpus. Comparing SHA-256 digests
    of the actual words prevents those collisions from removing text.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("at")
    )
    candidate_docs = filter_by_ids(texts, spans.select("doc_id").distinct()).join(
        spans_by_doc, "doc_id"
    )

    def with_digest(span: Column) -> Column:
        span_text = array_join(
            F.slice("words", span.start + 1, span.end - span.start), " "
        )
        return span.withField("digest", unhex(sha2(span_text, 256)))

    hashed_spans = materialize(
        with_column_evaluated_once(
            candidate_docs, "words", extract_words("text")
        ).select("doc_id", inline(transform("at", with_digest)))
    )
    position = struct("doc_id", "start")
    first_occurrences = hashed_spans.groupBy("digest").agg(
        F.min(position).alias("first")
    )
    return (
        join_lookup(hashed_spans, first_occurrences, ["digest"])
        .filter(position != col("first"))
        .select(
            "doc_id",
            "start",
            "end",
            col("first.doc_id").alias("first_doc"),
            col("first.start").alias("first_start"),
        )
    )


def _drop_words_in_spans(words: Column, spans: Column) -> Column:
    """Return the words outside all spans. Spans never nest, so sorted starts imply sorted ends."""
    gap_starts = array_prepend(spans.end, 0)
    gap_ends = array_append(spans.start, size(words))
    return flatten(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(words, start + 1, greatest(end - start, lit(0))),
        )
    )
