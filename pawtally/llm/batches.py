"""Vectorized tokenization and hashing of Arrow text batches, run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pawtally.llm.documents import ROW_BYTES

# Intermediate arrays use about fifteen times the chunk size in memory.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices that cost at most ``limit``, excluding each slice's last item."""
    bounds = [*find_run_starts(lengths_to_offsets(costs) // limit), len(costs)]
    return (slice(start, end) for start, end in pairwise(bounds))


def encode_bitsets(sets: pa.ListArray) -> np.ndarray:
    """Encode each list as a bitset of 64-bit words, one bit per distinct value across all lists."""
    value_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    bitsets = np.zeros((len(sets), value_ids.max(initial=0) // 64 + 1), np.uint64)
    word_indices = (
        pc.list_parent_indices(sets).to_numpy() * bitsets.shape[1] + value_ids // 64
    )
    np.bitwise_or.at(
        bitsets.ravel(),
        word_indices,
        np.uint64(1) << (value_ids % 64).astype(np.uint64),
    )
    return bitsets


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text``."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        yield from (batch[rows] for rows in slice_by_cost(row_sizes, target_bytes))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize on ASCII whitespace, returning all words in order and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    # Leading or trailing whitespace produces empty tokens.
    is_empty = pc.equal(pc.binary_length(words), 0)
    offsets = token_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(
        pc.indices_nonzero(is_empty).to_numpy(), offsets
    )
    return words.dictionary_encode().filter(pc.invert(is_empty)), np.diff(offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize like `split_words`, but return a 64-bit hash in place of each word."""
    words, counts = split_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()], counts


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive word hashes."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with a value into a new, order-sensitive hash."""
    return mix64(
        hashes * _GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer: a bijection whose output bits depend on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
