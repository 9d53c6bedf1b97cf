"""b-bit MinHash signatures, and index keys for finding all pairs within a Hamming distance.

A signature stores a few bits (a symbol) of each of a set's MinHash values (Li and König, "b-Bit
minwise hashing", WWW 2010). It is split into m chunks. By the pigeonhole principle, signatures that
differ in fewer than m (e + 1) symbols have a chunk in which they differ in at most e (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012). Each chunk
gets one key per combination of e error positions, so such signatures are guaranteed to share a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from pawtally.llm.batches import combine, mix64

_SYMBOLS = 252
_MAX_FALSE_NEGATIVE_RATE = 1e-6
_MEMBERS_IN_CACHE = 512
_PARITY_BITS = 2048


@dataclass(frozen=True)
class SignatureIndex:
    """The layout of signatures and their index keys. Defaults target a similarity of 0.8."""

    chunks: int = 42
    chunk_symbols: int = 6
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 8 and 0 <= self.chunk_errors < self.chunk_symbols):
            raise ValueError(
                "a symbol has 1 to 8 bits, and a chunk more symbols than errors"
            )

    @classmethod
    def for_similarity(cls, similarity: float) -> SignatureIndex:
        """Return the most selective layout with a false negative rate <= 1e-6 at ``similarity``."""
        for chunk_size in range(12, 1, -1):
            index = cls(_SYMBOLS // chunk_size, chunk_size)
            if index.miss_chance(similarity) <= _MAX_FALSE_NEGATIVE_RATE:
                return index
        raise ValueError(f"signatures cannot find pairs of similarity {similarity}")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance, in symbols, at which signatures always share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity exceeds `max_distance`."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.symbols
        tail_distances = range(self.max_distance + 1, n + 1)
        return sum(
            comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d)
            for d in tail_distances
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row for each set of uniformly distributed 64-bit hashes."""
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        multipliers = (
            mix64(np.arange(1, self.symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.full(
            (len(sets), self.symbols), np.iinfo(np.uint32).max, np.uint32
        )
        for set_minhashes, members in zip(minhashes, sets):
            odd_hashes = (members.astype(np.uint32) | 1)[:, None]
            for start in range(0, len(odd_hashes), _MEMBERS_IN_CACHE):
                permuted = odd_hashes[start : start + _MEMBERS_IN_CACHE] * multipliers
                np.minimum(set_minhashes, permuted.min(axis=0), out=set_minhashes)
        return (mix64(minhashes.astype(np.uint64)) >> (64 - self.bits)).astype(np.uint8)

    def key_symbols(self) -> np.ndarray:
        """Return the symbol positions used by each key: one chunk minus its error positions."""
        chunk_size = self.chunk_symbols
        offsets = np.array(
            list(combinations(range(chunk_size), chunk_size - self.chunk_errors))
        )
        return np.concatenate(
            [offsets + chunk * chunk_size for chunk in range(self.chunks)]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of 64-bit index keys for each signature."""
        positions = self.key_symbols()
        keys = mix64(np.arange(1, len(positions) + 1, dtype=np.uint64))
        for column in positions.T:
            keys = combine(keys, signatures[:, column])
        return keys

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = (
            (left != right).view(np.uint8).sum(1, np.min_scalar_type(self.symbols))
        )
        return distances <= self.max_distance


def sketch_sets(sets: list[np.ndarray], index: SignatureIndex) -> np.ndarray:
    """Build a sketch of each set: its ``size``, ``signature`` and ``parities`` per hash bucket."""
    sketches = np.zeros(len(sets), _sketch_dtype(index))
    sketches["signature"] = index.sign(sets)
    for sketch, members in zip(sketches, sets):
        hash_buckets = (members >> 32).astype(np.int64) % _PARITY_BITS
        parities = (
            np.bincount(hash_buckets, minlength=_PARITY_BITS).astype(np.uint8) & 1
        )
        sketch["size"], sketch["parities"] = len(members), np.packbits(parities).view(
            np.uint64
        )
    return sketches


@dataclass(frozen=True)
class Screen:
    """Filters candidate pairs to those with close signatures that may reach ``min_percent`` similarity.

    The signature distance threshold has to be loose, so texts that merely share a long passage
    often pass it, leaving too many pairs to verify. Both the size difference and the Hamming
    distance between parity bitmaps are lower bounds on the size of the symmetric difference (Sandes,
    Teodoro and Melo, "Bitmap filter", Information Systems 2020). These bounds always hold, so
    pruning with them adds no false negatives.
    """

    index: SignatureIndex
    min_percent: int

    def read(self, sketches: pa.Array) -> np.ndarray:
        packed = b"".join(sketches.to_numpy(zero_copy_only=False))
        return np.frombuffer(packed, _sketch_dtype(self.index))

    def apply(
        self, left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the pairs ``left[i], right[j]``, cheapest check first, and return their indices."""

        def can_meet_threshold(differences: np.ndarray) -> np.ndarray:
            total_sizes = left["size"][i] + right["size"][j]
            return (100 + self.min_percent) * differences <= (
                100 - self.min_percent
            ) * total_sizes

        mask = can_meet_threshold(np.abs(left["size"][i] - right["size"][j]))
        i, j = i[mask], j[mask]
        mask = self.index.are_close(left["signature"][i], right["signature"][j])
        i, j = i[mask], j[mask]
        mask = can_meet_threshold(
            np.bitwise_count(left["parities"][i] ^ right["parities"][j]).sum(1, int)
        )
        return i[mask], j[mask]


def _sketch_dtype(index: SignatureIndex) -> np.dtype:
    parities = ("<u8", _PARITY_BITS // 64)
    signature = ("u1", (index.symbols,))
    return np.dtype(
        [("size", "<i8"), ("parities", *parities), ("signature", *signature)]
    )
