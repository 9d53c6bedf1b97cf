"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are hash-partitioned into pools of a few megabytes, which also mixes the sources. Each
pool is tokenized once and packed in four steps:

1. Split each document into full windows of the largest size, and route the remainder to the
   smallest tier that fits it.
2. Pack the tiers, largest first, starting each window with the longest pending piece.
3. Fill the rest of each window with best-fit pieces from the smaller tiers. The shortest piece is
   split only when none fits, so windows are exactly full and long documents stay intact.
4. Distribute each tier's windows across steps with equal token counts and similar attention cost.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from pawtally.llm.batches import lengths_to_offsets
from pawtally.llm.documents import (
    estimate_corpus_bytes,
    has_duplicate_ids,
    select_id_and_text,
)
from pawtally.llm.parcels import group_evenly
from pawtally.llm.tokenizing import Encoder

POOL_BYTES = 4 << 20

_PIECE_FIELDS = ("doc_id", "copy", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
    }
)
_IDS_PER_POOL = 1 << 32


@dataclass(frozen=True)
class Tiers:
    """Context sizes and the token budget per training step. Each step uses a single size."""

    sizes: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 16_384

    def __post_init__(self) -> None:
        if not self.sizes or any(
            size < 1 or self.step_tokens % size for size in self.sizes
        ):
            raise ValueError(
                "every context size must be positive and divide a step's tokens"
            )

    def route(self, length: int) -> int:
        return min(size for size in self.sizes if size >= length)

    def windows_per_step(self, size: int) -> int:
        return self.step_tokens // size


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` of the pool's document at index ``row``."""

    length: int
    row: int
    start: int


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: Tiers = Tiers(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, append the EOS token ``end_id`` to each and pack them into sequences.

    ``tokenizer`` is the content of a `tokenizers` JSON file, serialized with the task closure.

    Returns one row per sequence: ``sequence_id``, ``tier`` (the context size), ``step_id``,
    ``token_ids`` as little-endian uint32 values, and the ordered ``pieces``. Only a pool's last
    sequence can be shorter than its tier, and only its last step can be incomplete. Ids are unique
    but not consecutive. The result does not depend on how the input is partitioned.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Length ties are broken by ``doc_id``. Duplicate rows are all packed and numbered by ``copy``.
    Rows with a null id are dropped, other columns are ignored, and empty input gives no sequences.
    """
    texts = select_id_and_text(docs)
    num_pools = max(1, ceil(estimate_corpus_bytes(texts) / pool_bytes))
    pool_id = pmod(xxhash64("doc_id", "copy"), lit(num_pools)).cast("int")
    encoder_cache: list[Encoder] = []

    def pack(pool: pa.Table) -> pa.Table:
        # Each task gets its own copy of the list, so its pools share one encoder and word cache.
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer))
        return _pack_pool(pool, encoder_cache[0], end_id, tiers)

    pools = group_evenly(
        _with_copy_index(texts).withColumn("pool", pool_id), "pool", num_pools
    )
    return pools.applyInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))


def _with_copy_index(texts: DataFrame) -> DataFrame:
    """Add a ``copy`` index that salts duplicate rows so they spread across pools."""
    if not has_duplicate_ids(texts):
        return texts.withColumn("copy", lit(0).cast("long"))
    copy_idx = explode(sequence(lit(0), col("count") - 1))
    return (
        texts.groupBy("doc_id", "text")
        .count()
        .select("doc_id", "text", copy_idx.alias("copy"))
    )


def fill_windows(lengths: list[int], tiers: Tiers) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents of the given token lengths into windows, keyed by tier size."""
    max_size = max(tiers.sizes)
    windows, waiting = defaultdict(list), []
    for row, length in enumerate(lengths):
        remainder = length % max_size
        windows[max_size] += [
            [Piece(max_size, row, start)]
            for start in range(0, length - remainder, max_size)
        ]
        if remainder:
            waiting.append(Piece(remainder, row, length - remainder))

    waiting.sort()
    size = max_size
    while waiting:
        # Switch tiers only at a step boundary; until then, fill the current tier with shorter pieces.
        if len(windows[size]) % tiers.windows_per_step(size) == 0:
            size = tiers.route(waiting[-1].length)
        windows[size].append(list(_take_tokens(waiting, size)))
    return windows


def _take_tokens(waiting: list[Piece], gap: int) -> Iterator[Piece]:
    """Pop up to ``gap`` tokens from the sorted ``waiting`` list, longest fitting piece first."""
    while gap and waiting:
        num_fitting = bisect_right(waiting, gap, key=attrgetter("length"))
        piece = waiting.pop(max(num_fitting - 1, 0))
        if not num_fitting:
            insort(waiting, Piece(piece.length - gap, piece.row, piece.start + gap))
            piece = piece._replace(length=gap)
        gap -= piece.length
        yield piece


def attention_cost(window: list[Piece]) -> int:
    """Return the sum of squared piece lengths, since pieces do not attend to each other."""
    return sum(piece.length**2 for piece in window)


def balance_steps(
    windows: list[list[Piece]], windows_per_step: int
) -> list[list[list[Piece]]]:
    """Assign one window per step in each round, giving the costliest to the least loaded step."""
    num_full_steps = len(windows) // windows_per_step
    unassigned = sorted(
        windows[: num_full_steps * windows_per_step], key=attention_cost
    )
    steps = [[] for _ in range(num_full_steps)]
    costs = [0] * num_full_steps
    while unassigned:
        for step in sorted(range(num_full_steps), key=costs.__getitem__):
            costs[step] += attention_cost(unassigned[-1])
            steps[step].append(unassigned.pop())
    partial_step = windows[num_full_steps * windows_per_step :]
    return [*steps, partial_step] if partial_step else steps


def _pack_pool(pool: pa.Table, encoder: Encoder, end_id: int, tiers: Tiers) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "copy", "text")])
    token_ids, counts = encoder.encode(pool["text"].combine_chunks())
    token_ids = np.insert(token_ids, np.cumsum(counts), end_id).astype(
        "<u4", copy=False
    )
    lengths = (counts + 1).tolist()
    doc_starts = lengths_to_offsets(counts + 1).tolist()
    doc_ids = pool["doc_id"].to_pylist()
    copy_indices = pool["copy"].to_pylist()

    def serialize_window(window: list[Piece]) -> dict:
        offsets = accumulate((piece.length for piece in window), initial=0)
        return {
            "token_ids": b"".join(
                token_ids[doc_starts[row] + start :][:n].data
                for n, row, start in window
            ),
            "pieces": [
                (doc_ids[row], copy_indices[row], start, length, lengths[row], offset)
                for (length, row, start), offset in zip(window, offsets)
            ],
        }

    steps = [
        (size, step)
        for size, windows in fill_windows(lengths, tiers).items()
        for step in balance_steps(windows, tiers.windows_per_step(size))
    ]
    base_id = pool["pool"][0].as_py() * _IDS_PER_POOL
    sequences = []
    for step_id, (size, step) in enumerate(steps, base_id):
        for window in step:
            metadata = {
                "sequence_id": base_id + len(sequences),
                "tier": size,
                "step_id": step_id,
            }
            sequences.append(metadata | serialize_window(window))
    return pa.Table.from_pylist(sequences, _SEQUENCE_SCHEMA)
