"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Tokens are words with ASCII letters lowercased, plus an end token, which is also the context for a
text's first word. Every n-gram of every training document is counted; nothing is pruned.

A token's probability interpolates the relative frequencies of its n-grams, all read from the filter
by repeated probes. An order's weight grows with its context count, and the remaining weight goes to
the next lower order, down to unigrams with add-0.5 smoothing. Exact word counts are stored
alongside the filter to provide a unigram baseline score.

The filter grows with the corpus, but the broadcast must stay bounded. Shards are broadcast up to a
fixed size; for the rest, document groups shuffle their distinct n-grams to the owning shard. The
plan is the same at every size, and the scores do not depend on where a shard is probed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pawtally.llm.batches import (
    chunks,
    combine,
    hash_words,
    concat_ranges,
    find_run_starts,
    lengths_to_offsets,
)
from pawtally.llm.bloom import LogFrequencyCode
from pawtally.llm.documents import (
    estimate_corpus_bytes,
    select_id_and_text,
    deduplicate_by_id,
)
from pawtally.llm.memory import in_small_batches, map_batches, release_freed_memory
from pawtally.llm.parcels import (
    RoutedEntries,
    Entries,
    ShuffleRoute,
    bucket_count,
    assign_buckets,
    repartition_evenly,
    shuffle_to_buckets,
    group_evenly,
    route_through_hubs,
    unpack,
)
from pawtally.operators.columns import union_by_name

MAX_BROADCAST_BYTES = 24 << 20
CHUNK_BYTES = 4 << 20

_BYTES_PER_DISTINCT_NGRAM = 8
_END_TOKEN = 1
_MAX_COUNT_PER_ENTRY = 2**31 - 1

_COUNT_FIELDS = dict(key=pa.int64(), count=pa.int32())
_REQUEST_FIELDS = dict(key=pa.int64(), group=pa.int32())
_RESPONSE_FIELDS = dict(shard=pa.int32(), level=pa.int32(), word_count=pa.int64())
_SHARD_SCHEMA = (
    "shard int, bits binary, words binary, word_counts binary, "
    "tokens long, vocabulary long, size long"
)
_SHARD_ARRAY_COLUMNS = ("bits", "words", "word_counts")
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Maps sorted keys to their filter levels and, for unigrams, their exact counts.
LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ModelSettings:
    """Maximum n-gram order, count encoding and interpolation weights.

    An order's weight is at most ``max_weight``, and reaches half of that when its context was seen
    ``half_weight_count`` times.
    """

    order: int = 2
    code: LogFrequencyCode = LogFrequencyCode()
    max_weight: float = 0.5
    half_weight_count: float = 100.0

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or not 0 <= self.max_weight < 1
            or self.half_weight_count <= 0
        ):
            raise ValueError(
                "a model needs an order, and some weight left for unseen n-grams"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A table of Bloom filter ``shards``, with the training token count and vocabulary size."""

    shards: DataFrame
    shard_count: int
    settings: ModelSettings
    tokens: int
    vocabulary: int


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count all n-grams and build the filter. With empty input, every token is out of vocabulary.

    Input rows are handled as in `score_documents`.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    estimated_ngrams = (
        estimate_corpus_bytes(texts)
        * max(settings.order - 1, 1)
        / _BYTES_PER_DISTINCT_NGRAM
    )
    shard_count = bucket_count(estimated_ngrams)
    shards = _build_shards(texts, shard_count, settings)
    totals = shards.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    return LanguageModel(
        shards, shard_count, settings, *(total or 0 for total in totals)
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute log10 probabilities: ``score`` from the model, ``base_score`` from exact unigrams.

    Also returns ``doc_id``, ``n_tokens`` and ``n_known``, the number of in-vocabulary tokens. Other
    columns are ignored. A null or empty text is just the end token, and texts are never truncated.
    Rows with a null id are dropped, and duplicate ids keep the text that sorts last. Empty input
    returns no rows.
    """
    sizes = sorted(model.shards.select("shard", "size").collect())
    n_local = int(
        np.searchsorted(np.cumsum([size for _, size in sizes]), max_broadcast_bytes)
    )
    first_remote = sizes[n_local].shard if n_local < len(sizes) else model.shard_count
    local_shards = [
        row.asDict()
        for row in model.shards.filter(col("shard") < first_remote).collect()
    ]
    broadcast = docs.sparkSession.sparkContext.broadcast(local_shards)
    try:
        return _score_groups(
            deduplicate_by_id(select_id_and_text(docs)), model, broadcast, first_remote
        )
    finally:
        broadcast.destroy()


def build_count_route(shard_count: int) -> ShuffleRoute:
    """Build a route that pre-aggregates n-gram counts at hubs, splitting sums that overflow int32."""

    def sum_counts(entries: Entries) -> Iterator[RoutedEntries]:
        keys, inverse = np.unique(entries["key"], return_inverse=True)
        sums = np.bincount(inverse, entries["count"]).astype(np.int64)
        n_parts = (sums - 1) // _MAX_COUNT_PER_ENTRY + 1
        keys = keys.repeat(n_parts)
        remaining = (
            sums.repeat(n_parts) - concat_ranges(0, n_parts) * _MAX_COUNT_PER_ENTRY
        )
        counts = np.minimum(remaining, _MAX_COUNT_PER_ENTRY).astype(np.int32)
        yield assign_buckets(keys.view(np.uint64), shard_count), {
            "key": keys,
            "count": counts,
        }

    return ShuffleRoute(_COUNT_FIELDS, shard_count, sum_counts)


@in_small_batches
def _build_shards(
    texts: DataFrame, shard_count: int, settings: ModelSettings
) -> DataFrame:
    route = build_count_route(shard_count)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            keys = np.sort(_ngram_keys(chunk["text"], settings.order)[0], axis=None)
            starts = find_run_starts(keys)
            keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(
                np.int32
            )
            yield route.pack(
                assign_buckets(keys, shard_count), key=keys.view(np.int64), count=counts
            )

    def build_shard(packed_counts: pa.Table) -> pa.Table:
        keys, counts = _unpack_sorted_by_key(packed_counts, "count")
        starts = find_run_starts(keys)
        keys = keys[starts]
        counts = np.add.reduceat(counts.astype(np.int64), starts)
        is_word = _is_unigram(keys)
        n_tokens = counts[is_word].sum()
        shard = {
            "shard": packed_counts["bucket"][0],
            "bits": settings.code.build(keys, counts).tobytes(),
            "words": keys[is_word].tobytes(),
            "word_counts": counts[is_word]
            .astype(np.min_scalar_type(n_tokens))
            .tobytes(),
            "tokens": n_tokens,
            "vocabulary": is_word.sum(),
        }
        return pa.Table.from_pylist(
            [shard | {"size": sum(len(shard[name]) for name in _SHARD_ARRAY_COLUMNS)}]
        )

    packed_counts = map_batches(texts, count_ngrams, route.schema)
    return shuffle_to_buckets(packed_counts, route).applyInArrow(
        build_shard, _SHARD_SCHEMA
    )


def _look_up(
    shards: Iterable[Mapping],
    shard_count: int,
    code: LogFrequencyCode,
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in shard table rows (see `LookupFn`). Empty shards have no row."""
    levels = np.zeros(len(keys), np.int32)
    counts = np.zeros(len(keys), np.int64)
    shard_ids = assign_buckets(keys, shard_count).astype(np.int64)
    for shard in shards:
        start, end = np.searchsorted(shard_ids, [shard["shard"], shard["shard"] + 1])
        levels[start:end] = code.read(
            np.frombuffer(shard["bits"], np.uint64), keys[start:end]
        )
        unigram_idx = start + np.flatnonzero(_is_unigram(keys[start:end]))
        counts[unigram_idx] = _lookup_exact_counts(shard, keys[unigram_idx])
    return levels, counts


def _lookup_exact_counts(shard: Mapping, keys: np.ndarray) -> np.ndarray:
    words = np.frombuffer(shard["words"], np.uint64)
    if not len(words):
        return np.zeros(len(keys))
    counts = np.frombuffer(shard["word_counts"], np.min_scalar_type(shard["tokens"]))
    idx = np.searchsorted(words, keys) % len(words)
    return np.where(words[idx] == keys, counts[idx], 0)


@in_small_batches
def _score_groups(
    texts: DataFrame, model: LanguageModel, local_shards: Broadcast, first_remote: int
) -> DataFrame:
    settings = model.settings
    shard_count = model.shard_count
    smoothed_total = model.tokens + 0.5 * (model.vocabulary + 1)
    n_groups = max(1, ceil(estimate_corpus_bytes(texts) / CHUNK_BYTES))
    grouped = texts.withColumn(
        "group", pmod(xxhash64("doc_id"), lit(n_groups)).cast("int")
    )

    def score_group(docs: pa.Table, responses: pa.Table) -> pa.Table:
        shard_ids, *remote = unpack(responses, *_RESPONSE_FIELDS)
        # Responses carry no keys. Shards are key ranges and each responds in key order, so a
        # stable sort by shard restores the overall key order.
        order = np.argsort(shard_ids, kind="stable")

        def lookup_keys(keys: np.ndarray) -> tuple[np.ndarray, ...]:
            local_keys = keys[: len(keys) - len(order)]
            local = _look_up(local_shards.value, shard_count, settings.code, local_keys)
            return tuple(
                np.append(local_col, remote_col[order])
                for local_col, remote_col in zip(local, remote)
            )

        doc_id, text = (docs[name].combine_chunks() for name in ("doc_id", "text"))
        scores = _score_batch(doc_id, text, lookup_keys, settings, smoothed_total)
        release_freed_memory()
        return pa.table(scores)

    to_groups = ShuffleRoute(_RESPONSE_FIELDS, n_groups)
    responses = shuffle_to_buckets(
        _query_shards(grouped, model, first_remote, to_groups), to_groups
    )
    cogrouped = group_evenly(grouped, "group", n_groups).cogroup(responses)
    return cogrouped.applyInArrow(score_group, _SCORE_SCHEMA)


@in_small_batches
def _query_shards(
    grouped: DataFrame, model: LanguageModel, first_remote: int, to_groups: ShuffleRoute
) -> DataFrame:
    """Look up each group's distinct n-grams in the remote shards.

    Shards process requests one batch at a time, so no task holds all requests for a hot n-gram.
    """
    settings = model.settings
    shard_count = model.shard_count
    to_shards = ShuffleRoute(_REQUEST_FIELDS, shard_count)

    def build_requests(docs: pa.Table) -> pa.Table:
        keys = np.sort(
            _ngram_keys(docs["text"].combine_chunks(), settings.order)[0], axis=None
        )
        keys = keys[find_run_starts(keys)]
        keys = keys[assign_buckets(keys, shard_count) >= first_remote]
        group_ids = np.full(len(keys), docs["group"][0].as_py(), np.int32)
        shard_ids = assign_buckets(keys, shard_count)
        return pa.table(
            to_shards.pack(shard_ids, key=keys.view(np.int64), group=group_ids)
        )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = []
        for batch in batches:
            # A shard row precedes its requests, which may span batches, so carry the last one over.
            shards = shards[-1:] + batch.filter(batch["shard"].is_valid()).to_pylist()
            keys, group_ids = _unpack_sorted_by_key(batch, "group")
            levels, counts = _look_up(shards, shard_count, settings.code, keys)
            shard_ids = assign_buckets(keys, shard_count).astype(np.int32)
            yield to_groups.pack(
                group_ids, shard=shard_ids, level=levels, word_count=counts
            )

    doc_groups = group_evenly(grouped, "group", to_groups.buckets)
    requests = route_through_hubs(
        doc_groups.applyInArrow(build_requests, to_shards.schema), to_shards
    )
    shards = model.shards.filter(col("shard") >= first_remote).withColumn(
        "bucket", col("shard")
    )
    colocated = repartition_evenly(
        union_by_name([shards, requests]), "bucket", shard_count
    )
    sorted_rows = colocated.sortWithinPartitions("bucket", col("shard").isNull())
    return map_batches(sorted_rows, process_requests, to_groups.schema)


def _unpack_sorted_by_key(
    packed: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    keys, *columns = unpack(packed, "key", *names)
    order = np.argsort(keys.view(np.uint64))
    return [values[order] for values in (keys.view(np.uint64), *columns)]


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of unigram keys, which are odd; higher-order n-gram keys are even."""
    return keys & 1 == 1


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, by order, and each text's token count."""
    words, counts = hash_words(pc.ascii_lower(texts))
    tokens = np.insert(words | 1, np.cumsum(counts), _END_TOKEN)
    keys = [tokens]
    for n in range(2, order + 1):
        context = np.roll(keys[-1], 1)
        context[lengths_to_offsets(counts + 1)] = _END_TOKEN
        keys.append(combine(context + np.uint64(n), tokens) & ~np.uint64(1))
    return np.stack(keys), counts + 1


def _score_batch(
    doc_id: pa.Array,
    texts: pa.Array,
    lookup_fn: LookupFn,
    settings: ModelSettings,
    smoothed_total: float,
) -> pa.RecordBatch:
    keys, lengths = _ngram_keys(texts, settings.order)
    offsets = lengths_to_offsets(lengths)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    levels, word_counts = lookup_fn(distinct_keys)
    inverse = inverse.reshape(keys.shape)
    counts = settings.code.typical_counts(levels)[inverse]
    exact_counts = word_counts[inverse[0]]

    probability = (counts[0] + 0.5) / smoothed_total
    for n in range(1, settings.order):
        context = np.roll(counts[n - 1], 1)
        context[offsets] = counts[0][-1]
        # Cap each n-gram's count at its prefix and suffix counts to correct many false positives.
        counts[n] = np.minimum(counts[n], np.minimum(context, counts[n - 1]))
        weight = settings.max_weight * context / (context + settings.half_weight_count)
        probability = (
            weight * counts[n] / np.maximum(context, 1) + (1 - weight) * probability
        )

    per_token = {
        "n_known": (exact_counts > 0).astype(np.int64),
        "base_score": np.log10((exact_counts + 0.5) / smoothed_total),
        "score": np.log10(np.minimum(probability, 1)),
    }
    totals = {
        name: np.add.reduceat(values, offsets) for name, values in per_token.items()
    }
    return pa.record_batch(
        {"doc_id": doc_id, "n_tokens": lengths.astype(np.int64), **totals}
    )
