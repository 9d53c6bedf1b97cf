"""Shuffle utilities for data with one entry per word of a corpus.

Shuffling one row per entry would cost several times the size of the data. Instead, each task sorts
its entries by bucket and emits one packed row of arrays per bucket. The bucket count is chosen so
that each bucket fits in memory. When there are so many buckets that packed rows would be nearly
empty, the shuffle runs in two stages: entries first go to a hub, which repacks them for a range of
buckets. Hubs also pre-aggregate the entries from thousands of map tasks by key, so that a hot key
cannot overload a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pawtally.llm.batches import combine, find_run_starts, lengths_to_offsets
from pawtally.llm.memory import map_batches, release_freed_memory
from pawtally.operators.skew import get_shuffle_partitions
from pawtally.workspace import materialize

BUCKET_ENTRIES = 1_000_000
MAX_FAN_OUT = 8192

# Unsigned 64-bit keys, with the document ID and position of each occurrence.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]

# Columnar entries (one array per field), and entries paired with their destination buckets.
Entries = dict[str, np.ndarray]
RoutedEntries = tuple[np.ndarray, Entries]


def bucket_count(num_entries: float) -> int:
    return max(1, ceil(num_entries / BUCKET_ENTRIES))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Split uniformly distributed 64-bit keys into equal-range buckets, preserving key order."""
    return (((keys >> 32) * np.uint64(buckets)) >> 32).astype(
        np.min_scalar_type(buckets)
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for shuffling entries with the given ``fields`` into ``buckets`` buckets.

    Hubs pre-aggregate entries that have a ``key`` with ``condense`` and forward the result.
    """

    fields: Mapping[str, pa.DataType]
    buckets: int
    condense: Callable[[Entries], Iterable[RoutedEntries]] | None = None

    @property
    def schema(self) -> StructType:
        return from_arrow_schema(self._arrow_schema)

    @property
    def buckets_per_hub(self) -> int:
        return ceil(self.buckets / MAX_FAN_OUT)

    @property
    def has_hubs(self) -> bool:
        return self.buckets_per_hub > 1

    def pack(self, bucket: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row per destination bucket or hub. Omitted fields are null."""
        if not self.has_hubs:
            return self._parcels(bucket, fields)
        hub = bucket // self.buckets_per_hub
        return self._parcels(hub, fields | {"to": bucket.astype(np.int32)})

    def repack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repack a hub's input rows by destination bucket."""
        for batch in batches:
            valid = np.column_stack([batch[name].is_valid() for name in self.fields])
            for pattern in np.unique(valid, axis=0):
                names = list(compress(self.fields, pattern))
                bucket, *values = unpack(
                    batch.filter((valid == pattern).all(axis=1)), "to", *names
                )
                entries = dict(zip(names, values))
                if self.condense and "key" in entries:
                    yield from (
                        self._parcels(*routed) for routed in self.condense(entries)
                    )
                else:
                    yield self._parcels(bucket, entries)

    @property
    def _arrow_schema(self) -> pa.Schema:
        list_types = {
            name: pa.list_(dtype)
            for name, dtype in {**self.fields, "to": pa.int32()}.items()
        }
        return pa.schema({"bucket": pa.int32(), **list_types})

    def _parcels(self, address: np.ndarray, fields: Entries) -> pa.RecordBatch:
        order = np.argsort(address, kind="stable")
        starts = find_run_starts(address[order])
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        columns = {
            field.name: pa.nulls(len(starts), field.type)
            for field in self._arrow_schema
        }
        columns["bucket"] = pa.array(address[order[starts]].astype(np.int32))
        for name, values in fields.items():
            columns[name] = pa.ListArray.from_arrays(offsets, values[order])
        return pa.record_batch(columns, schema=self._arrow_schema)


def shuffle_to_buckets(packed: DataFrame, route: ShuffleRoute) -> GroupedData:
    """Shuffle packed rows and group them by destination bucket."""
    return group_evenly(route_through_hubs(packed, route), "bucket", route.buckets)


def route_through_hubs(packed: DataFrame, route: ShuffleRoute) -> DataFrame:
    """If the route uses hubs, shuffle packed rows to them and repack by destination bucket."""
    if not route.has_hubs:
        return packed
    # Salt each hub to spread it over as many tasks as it has buckets.
    salt = spark_partition_id() % route.buckets_per_hub
    # Sort so that a retried task pre-aggregates the same rows together.
    hub_rows = packed.repartition("bucket", salt).sortWithinPartitions(
        "bucket", *route.fields
    )
    return map_batches(hub_rows, route.repack, route.schema)


def unpack(packed: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [
        pc.list_flatten(packed[name]).to_numpy(zero_copy_only=False) for name in names
    ]


def group_evenly(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    return repartition_evenly(df, column, num_groups).groupBy(column)


def repartition_evenly(df: DataFrame, column: str, num_groups: int) -> DataFrame:
    """Partition directly by an ID below ``num_groups``, avoiding the skew of hash partitioning."""
    return df.repartitionById(min(num_groups, get_shuffle_partitions(df)), column)


_IS_REPRESENTATIVE = "speaks_for_others"
_POSITION_FIELDS = dict(
    doc_id=pa.int64(), pos=pa.int32(), first_doc=pa.int64(), first_pos=pa.int32()
)
_OCCURRENCE_FIELDS = {
    "key": pa.int64(),
    _IS_REPRESENTATIVE: pa.bool_(),
    **_POSITION_FIELDS,
}
_DUPLICATE_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, _IS_REPRESENTATIVE: pa.bool_(), "is_final": pa.bool_()}
)


def find_duplicate_occurrences(
    df: DataFrame,
    emit_occurrences: Callable[[Iterator[pa.RecordBatch]], Iterator[Occurrences]],
    num_entries: int,
    bundled: bool = False,
) -> DataFrame:
    """Return each ``(doc_id, pos)`` that repeats a key, with the key's ``(first_doc, first_pos)``.

    ``emit_occurrences`` converts the rows into batches of occurrences, about ``num_entries`` in
    total. Within a batch, only the first occurrence of each key is sent to the key's bucket, as the
    representative of the rest. Hubs deduplicate representatives in the same way, so a bucket
    receives only one entry per key per batch, however frequent the key is.

    If ``bundled`` is set, duplicates that share a representative are collected into one row,
    bounded by the batch size, before the join that resolves their first occurrence. The result is
    the same, but this is faster when duplicates come in large groups.
    """
    route = build_occurrence_route(bucket_count(num_entries))

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, doc_id, pos in emit_occurrences(batches):
            occurrences = {
                "key": key.view(np.int64),
                "doc_id": doc_id,
                "pos": pos.astype(np.int32),
            }
            for bucket, entries in route.condense(
                occurrences | {_IS_REPRESENTATIVE: np.zeros(len(key), bool)}
            ):
                yield route.pack(bucket, **entries)

    def find_bucket_duplicates(packed: pa.Table) -> pa.Table:
        bucket_duplicates = _find_duplicates(packed)
        release_freed_memory()
        return bucket_duplicates

    # Sort the input so that a retried task chooses the same representatives.
    buckets = shuffle_to_buckets(
        map_batches(df.sortWithinPartitions("doc_id"), pack_occurrences, route.schema),
        route,
    )
    duplicates = materialize(
        buckets.applyInArrow(
            find_bucket_duplicates, from_arrow_schema(_DUPLICATE_SCHEMA)
        )
    )
    resolved = duplicates.where("is_final")
    pending = duplicates.where(~col("is_final"))
    if route.has_hubs:
        resolved = _resolve_duplicates(
            pending.where(_IS_REPRESENTATIVE), resolved, bundled
        )
    return _resolve_duplicates(
        pending.where(~col(_IS_REPRESENTATIVE)), resolved, bundled
    ).select(*_POSITION_FIELDS)


def build_occurrence_route(buckets: int) -> ShuffleRoute:
    return ShuffleRoute(
        _OCCURRENCE_FIELDS, buckets, partial(_choose_representatives, buckets=buckets)
    )


def _resolve_duplicates(
    pending: DataFrame, resolved: DataFrame, bundled: bool
) -> DataFrame:
    """Resolve the first occurrence of each pending duplicate and union with ``resolved``.

    Each duplicate's representative must be in ``resolved`` or be its key's first occurrence.
    """
    superseded_representatives = resolved.where(_IS_REPRESENTATIVE).select(
        col("doc_id").alias("first_doc"),
        col("pos").alias("first_pos"),
        struct("first_doc", "first_pos").alias("earlier"),
    )
    join_keys = ["first_doc", "first_pos"]
    if bundled:
        bundle = collect_list(struct("doc_id", "pos", _IS_REPRESENTATIVE)).alias(
            "bundle"
        )
        bundles = (
            pending.groupBy(join_keys)
            .agg(bundle)
            .join(superseded_representatives, join_keys, "left")
        )
        joined = bundles.select("*", inline("bundle"))
    else:
        joined = pending.join(superseded_representatives, join_keys, "left")
    first_occurrence = {name: coalesce(f"earlier.{name}", name) for name in join_keys}
    newly_resolved = joined.withColumns(first_occurrence).select(
        *_POSITION_FIELDS, _IS_REPRESENTATIVE
    )
    return resolved.select(newly_resolved.columns).union(materialize(newly_resolved))


def _choose_representatives(seen: Entries, buckets: int) -> Iterator[RoutedEntries]:
    """Route each key's first occurrence to the key's bucket, and spread duplicates evenly."""
    positions, is_duplicate, is_repeated_key = _with_first_occurrences(
        seen["key"], seen["doc_id"], seen["pos"]
    )
    representatives = _filter_entries(
        seen | {_IS_REPRESENTATIVE: seen[_IS_REPRESENTATIVE] | is_repeated_key},
        ~is_duplicate,
    )
    yield assign_buckets(
        representatives["key"].view(np.uint64), buckets
    ), representatives
    duplicates = _filter_entries(
        positions | {_IS_REPRESENTATIVE: seen[_IS_REPRESENTATIVE]}, is_duplicate
    )
    yield assign_buckets(
        combine(duplicates["doc_id"].view(np.uint64), 1), buckets
    ), duplicates


def _filter_entries(entries: Entries, mask: np.ndarray) -> Entries:
    return {name: values[mask] for name, values in entries.items()}


def _find_duplicates(packed: pa.Table) -> pa.Table:
    has_key = packed["key"].is_valid()
    *occurrences, is_representative = unpack(
        packed.filter(has_key), "key", "doc_id", "pos", _IS_REPRESENTATIVE
    )
    positions, is_duplicate, _ = _with_first_occurrences(*occurrences)
    resolved = [
        values[is_duplicate]
        for values in (*positions.values(), is_representative, is_duplicate)
    ]

    pending = unpack(
        packed.filter(pc.invert(has_key)), *_POSITION_FIELDS, _IS_REPRESENTATIVE
    )
    pending.append(np.zeros(len(pending[0]), bool))
    return pa.concat_tables(
        pa.table(columns, schema=_DUPLICATE_SCHEMA) for columns in (resolved, pending)
    )


def _with_first_occurrences(
    key: np.ndarray, doc_id: np.ndarray, pos: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Pair each occurrence with the first occurrence of its key.

    Returns the position columns, a mask of duplicates (excluding first occurrences), and a mask of
    all occurrences whose key appears more than once.
    """
    order = np.argsort(key)
    starts = find_run_starts(key[order])
    sizes = np.diff(starts, append=len(key))
    repeated_idx = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    starts = lengths_to_offsets(sizes)

    first_doc = doc_id.copy()
    first_pos = pos.copy()
    is_repeated_key = np.zeros(len(key), bool)
    first_doc[repeated_idx] = np.repeat(
        np.minimum.reduceat(doc_id[repeated_idx], starts), sizes
    )
    pos_in_first_doc = np.where(
        doc_id[repeated_idx] == first_doc[repeated_idx],
        pos[repeated_idx],
        pos.max(initial=0),
    )
    first_pos[repeated_idx] = np.repeat(
        np.minimum.reduceat(pos_in_first_doc, starts), sizes
    )
    is_repeated_key[repeated_idx] = True
    positions = {
        "doc_id": doc_id,
        "pos": pos,
        "first_doc": first_doc,
        "first_pos": first_pos,
    }
    return positions, (doc_id != first_doc) | (pos != first_pos), is_repeated_key
