"""A log-frequency Bloom filter that stores approximate counts in about two bytes per key.

Counts are quantised on a logarithmic scale. A key of level q is inserted once for each level up to
q, and its level is read by probing successive levels until the first miss (Talbot and Osborne,
"Smoothed Bloom filter language models", EMNLP 2007). Levels are never underestimated, and each
level of overestimation requires an additional false positive.

The filter is sharded by key range, with each shard sized for its contents, so it can be built in
parallel and its error rate does not grow with the corpus. All bits of a probe fall in one 64-bit
word, so each probe takes a single memory access.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np

from pawtally.llm.batches import combine, concat_ranges, mix64

_BITS_PER_PROBE = 6
_MAX_COUNT = 2**53


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encoder and decoder for filter shards, with level thresholds growing by a factor of ``base``.

    At 16 bits per insertion, the false positive rate is about 1 in 250 probes.
    """

    base: float = 1.5
    bits_per_insertion: int = 16

    def __post_init__(self) -> None:
        if self.base <= 1 or self.bits_per_insertion < 1:
            raise ValueError(
                "the base must exceed 1, and an insertion needs at least one bit"
            )

    def thresholds(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        powers = self.base ** np.arange(ceil(log(_MAX_COUNT, self.base)))
        return np.unique(np.ceil(powers)).astype(np.int64)

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.thresholds(), counts, side="right")

    def typical_counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric mean of each level's count bounds, or 0 for level 0."""
        lower_bounds = np.append(0, self.thresholds()).astype(float)
        upper_bounds = np.append(lower_bounds[1:] - 1, lower_bounds[-1])
        return np.sqrt(lower_bounds * upper_bounds)[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a shard, as an array of 64-bit words, from distinct keys and their counts."""
        levels = self.quantise(counts)
        shard = np.zeros(
            max(1, ceil(levels.sum() * self.bits_per_insertion / 64)), np.uint64
        )
        word_indices, masks = _compute_probe_masks(
            np.repeat(keys, levels), concat_ranges(1, levels), len(shard)
        )
        np.bitwise_or.at(shard, word_indices, masks)
        return shard

    def read(self, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key in a shard."""
        levels = np.zeros(len(keys), np.int32)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self.thresholds()) + 1):
            word_indices, masks = _compute_probe_masks(
                keys[active_indices], level, len(shard)
            )
            active_indices = active_indices[shard[word_indices] & masks == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def _compute_probe_masks(
    keys: np.ndarray, level: np.ndarray | int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key at the given level."""
    hashes = combine(keys, level)
    hash_bits = mix64(hashes)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hash_bits & 63)
        hash_bits >>= 6
    return (((hashes >> 32) * np.uint64(n_words)) >> 32).astype(np.int64), masks
