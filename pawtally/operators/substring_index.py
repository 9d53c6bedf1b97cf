"""Substring search for many terms at once, using an inverted n-gram index.

A text that contains a term contains all of the term's n-grams. Candidates therefore come from the
posting list of the term's rarest n-gram, and each is verified against the full term.

A term of up to three characters is looked up directly, and longer terms use trigrams. The number
of distinct trigrams is limited, though, so in a large corpus even a term's rarest trigram has a
long posting list. Terms of six or more characters therefore use 6-grams.

Posting lists are stored as `row_sets`. Each chunk is built in the partition that holds its block of
texts, which avoids a shuffle, and a very common term never needs one row per matching text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    broadcast,
    col,
    explode,
    isnull,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    substring,
    transform,
    when,
    zeroifnull,
)

from pawtally.operators.columns import union_by_name
from pawtally.operators.row_sets import (
    BLOCK_BITS,
    BLOCK_SIZE,
    CHUNK_SCHEMA,
    block_id,
    members,
    to_row_number,
    pack_sorted,
    block_offset,
)
from pawtally.operators.skew import (
    broadcast_if_small,
    join_lookup,
    get_shuffle_partitions,
)
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import materialize

SHORT_GRAM, LONG_GRAM = 3, 6
MAX_BROADCAST_PROBES = 500_000

# A block of long texts is indexed in chunks of about this many characters.
_CHUNK_CHARACTERS = 1 << 20


@dataclass(frozen=True)
class SubstringIndex:
    """Texts keyed by ``text_no``, and each n-gram's posting list chunks with their ``frequency``."""

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, folder: str, order: Sequence[Column] = ()
    ) -> SubstringIndex:
        """Index the ``text`` column and save both tables under ``folder``.

        Null and empty texts produce no postings. If results will be numbered in a known order,
        pass it as ``order`` so that `find_sets` returns fewer chunks.
        """
        num_partitions = get_shuffle_partitions(df)
        if order:
            partitioned = df.repartitionByRange(
                num_partitions, *order
            ).sortWithinPartitions(*order)
        else:
            partitioned = df.repartition(num_partitions)
        numbered = partitioned.withColumn("text_no", monotonically_increasing_id())
        texts = overwrite_table(numbered, f"{folder}/texts")

        postings = _with_block_offsets(texts).mapInArrow(
            _build_posting_lists, f"gram string, {CHUNK_SCHEMA}"
        )
        with_frequency = postings.withColumn("frequency", array_size("places"))
        return cls(texts, overwrite_table(with_frequency, f"{folder}/postings"))

    @classmethod
    def open(cls, spark: SparkSession, *folders: str) -> SubstringIndex:
        """Load the indexes saved in ``folders`` as a single combined index."""
        texts, postings = [], []
        for i, folder in enumerate(folders):
            text_no = to_row_number(
                block_id("text_no") * len(folders) + i, block_offset("text_no")
            )
            texts.append(
                spark.read.parquet(f"{folder}/texts").withColumn("text_no", text_no)
            )
            block = col("block") * len(folders) + i
            postings.append(
                spark.read.parquet(f"{folder}/postings").withColumn("block", block)
            )
        return cls(union_by_name(texts), union_by_name(postings))

    def find(self, terms: DataFrame) -> DataFrame:
        """Pair each distinct ``term`` once with every row whose text has it as an exact substring.

        Null and empty terms never match.
        """
        probes = self.probes(terms)
        texts = self.texts_under(probes)
        return members(self.find_sets(probes, texts, "text_no"), "text_no").join(
            texts, "text_no"
        )

    def find_sets(
        self, probes: DataFrame, texts: DataFrame, row_no_col: str
    ) -> DataFrame:
        """Return, for each ``term``, the row set of the given indexed ``texts`` that contain it.

        Set members are taken from ``row_no_col``, whose values must be unique and non-negative.
        """
        combined = union_by_name(
            [
                _with_block_offsets(texts, col(row_no_col).alias("number")),
                self._lists(probes),
            ]
        )
        texts_first = combined.repartition("block").sortWithinPartitions(
            "block", isnull("place")
        )
        return texts_first.mapInArrow(
            _verify_candidates, f"term string, {CHUNK_SCHEMA}"
        )

    def candidates(self, terms: DataFrame) -> DataFrame:
        """Return the posting list entries that must be read for each term."""
        return members(self._lists(self.probes(terms)), "text_no")

    def texts_under(self, probes: DataFrame) -> DataFrame:
        """Return the candidate texts, or all texts if there are too many postings to broadcast."""
        (posting_count,) = probes.agg(zeroifnull(F.sum("frequency"))).first()
        if posting_count > MAX_BROADCAST_PROBES:
            return self.texts
        candidate_ids = members(self._lists(probes), "text_no").select("text_no")
        return materialize(
            self.texts.join(broadcast(candidate_ids), "text_no", "left_semi")
        )

    def probes(self, terms: DataFrame) -> DataFrame:
        """Return the rarest ``gram`` and its frequency for each distinct, non-empty ``term``."""
        length = F.length("term")
        width = when(length >= LONG_GRAM, LONG_GRAM).otherwise(
            least(length, lit(SHORT_GRAM))
        )
        gram = explode(_ngrams(col("term"), width, length - width + 1))
        term_grams = terms.filter(length > 0).select("term", gram.alias("gram"))
        # Filter to the terms' n-grams first to avoid shuffling the entire index.
        query_grams = broadcast_if_small(
            term_grams.select("gram"), MAX_BROADCAST_PROBES
        )
        chunks = self.postings.join(query_grams, "gram", "left_semi")
        frequencies = chunks.groupBy("gram").agg(F.sum("frequency").alias("frequency"))
        frequency = zeroifnull("frequency")
        return materialize(
            join_lookup(term_grams, frequencies, ["gram"], "left")
            .groupBy("term")
            .agg(
                min_by("gram", frequency).alias("gram"),
                F.min(frequency).alias("frequency"),
            )
        )

    def _lists(self, probes: DataFrame) -> DataFrame:
        query_grams = broadcast_if_small(
            probes.select("term", "gram"), MAX_BROADCAST_PROBES
        )
        return self.postings.drop("frequency").join(query_grams, "gram")


def _ngrams(text: Column, width: Column, count: Column) -> Column:
    """Return the substrings of up to ``width`` characters at the first ``count`` positions."""
    placeholders = array_repeat(lit(0), count)
    return transform(placeholders, lambda _, i: substring(text, i + 1, width))


def _with_block_offsets(texts: DataFrame, *columns: Column) -> DataFrame:
    return texts.filter(col("text") != "").select(
        block_id("text_no").alias("block"),
        block_offset("text_no").alias("place"),
        make_valid_utf8("text").alias("text"),
        *columns,
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``block``, yielding each block ID with its record batches."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["block"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:end] for start, end in pairwise(boundaries.tolist()))

    block_batches = (
        block_batch for batch in batches for block_batch in split_by_block(batch)
    )
    return groupby(block_batches, lambda batch: batch["block"][0].as_py())


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, block_batches in _iter_blocks(batches):
        texts, char_count = {}, 0
        for batch in block_batches:
            for offset, text in zip(
                batch["place"].to_numpy().tolist(), batch["text"].to_pylist()
            ):
                if char_count >= _CHUNK_CHARACTERS:
                    yield from _build_block_postings(block, texts)
                    texts, char_count = {}, 0
                texts[offset] = text
                char_count += len(text)
        yield from _build_block_postings(block, texts)


def _build_block_postings(
    block: int, texts: dict[int, str]
) -> Iterator[pa.RecordBatch]:
    """Build posting lists for texts keyed by block offset, forming n-grams from two shorter ones."""
    lengths = np.fromiter(map(len, texts.values()), np.int64)
    block_offsets = np.repeat(np.fromiter(texts, np.int64), lengths)
    remaining_chars = np.repeat(lengths.cumsum(), lengths) - np.arange(
        len(block_offsets)
    )

    def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(keys).dictionary_encode()
        unique_keys, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        return unique_keys, ranks[encoded.indices.to_numpy()]

    code_points, gram_ids = factorize(
        np.frombuffer("".join(texts.values()).encode("utf-32-le"), "<u4")
    )
    grams = {1: (pa.array(list(map(chr, code_points.tolist()))), gram_ids)}
    for prefix_len, suffix_len in ((1, 1), (2, 1), (SHORT_GRAM, SHORT_GRAM)):
        (prefixes, prefix_ids), (suffixes, suffix_ids) = (
            grams[prefix_len],
            grams[suffix_len],
        )
        starts = np.flatnonzero(remaining_chars >= prefix_len + suffix_len)
        gram_ids = np.full(len(block_offsets), -1)
        pairs, gram_ids[starts] = factorize(
            prefix_ids[starts] * len(suffixes) + suffix_ids[starts + prefix_len]
        )
        prefix_indices, suffix_indices = np.divmod(pairs, len(suffixes))
        vocabulary = pc.binary_join_element_wise(
            prefixes.take(prefix_indices), suffixes.take(suffix_indices), ""
        )
        grams[prefix_len + suffix_len] = vocabulary, gram_ids

    for vocabulary, gram_ids in grams.values():
        postings = np.sort((gram_ids << BLOCK_BITS | block_offsets)[gram_ids >= 0])
        postings = postings[np.diff(postings, prepend=-1) > 0]
        text_numbers = block << BLOCK_BITS | postings & (BLOCK_SIZE - 1)
        chunk_gram_ids, chunk_columns = pack_sorted(
            postings >> BLOCK_BITS, text_numbers
        )
        yield pa.RecordBatch.from_pydict(
            {"gram": vocabulary.take(chunk_gram_ids), **chunk_columns}
        )


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify candidate postings against their texts, buffering one block of texts at a time."""
    for _, block_batches in _iter_blocks(batches):
        texts = [""] * BLOCK_SIZE
        row_numbers = np.full(BLOCK_SIZE, -1)
        for batch in block_batches:
            text_rows = batch[: batch["term"].null_count]
            postings = batch[batch["term"].null_count :]
            offsets = text_rows["place"].to_numpy()
            row_numbers[offsets] = text_rows["number"].to_numpy()
            for offset, text in zip(offsets.tolist(), text_rows["text"].to_pylist()):
                texts[offset] = text
            if len(postings):
                yield _match_batch(postings, texts, row_numbers)


def _match_batch(
    postings: pa.RecordBatch, texts: list[str], row_numbers: np.ndarray
) -> pa.RecordBatch:
    list_ends = postings["places"].value_lengths().to_numpy().cumsum()
    candidates = np.split(postings["places"].flatten().to_numpy(), list_ends[:-1])
    matches = []
    for term, gram, offsets in zip(
        postings["term"].to_pylist(), postings["gram"].to_pylist(), candidates
    ):
        if term != gram:
            offsets = [offset for offset in offsets.tolist() if term in texts[offset]]
        matches.append(np.sort(row_numbers[offsets]))
    term_indices = np.repeat(np.arange(len(matches)), list(map(len, matches)))
    matched_ids = np.concatenate(matches)
    chunk_term_indices, chunk_columns = pack_sorted(
        term_indices[matched_ids >= 0], matched_ids[matched_ids >= 0]
    )
    return pa.RecordBatch.from_pydict(
        {"term": postings["term"].take(chunk_term_indices), **chunk_columns}
    )
