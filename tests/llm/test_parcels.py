"""Tests for shuffling hot keys through intermediate hubs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from pawtally.llm import parcels
from pawtally.llm.batches import mix64
from pawtally.llm.language_model import build_count_route
from pawtally.llm.parcels import (
    find_duplicate_occurrences,
    build_occurrence_route,
    route_through_hubs,
    unpack,
)
from tests.support import frame, collect_rows, settings, collect_sorted_rows

NUM_SENDERS = 500
NUM_BUCKETS = 3 * parcels.MAX_FAN_OUT
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_parcel_per_sender(
    route: parcels.ShuffleRoute, **fields: np.ndarray
) -> pa.Table:
    """Build one parcel per sender, each containing a single entry for key 0."""
    fields["key"] = buckets = np.zeros(NUM_SENDERS, np.int64)
    batches = (
        route.pack(
            buckets[[i]], **{name: values[[i]] for name, values in fields.items()}
        )
        for i in range(NUM_SENDERS)
    )
    return pa.Table.from_batches(batches).combine_chunks()


def make_single_key_occurrences(route: parcels.ShuffleRoute) -> pa.Table:
    return make_parcel_per_sender(
        route,
        doc_id=np.arange(NUM_SENDERS, 0, -1),
        pos=np.zeros(NUM_SENDERS, np.int32),
        speaks_for_others=np.zeros(NUM_SENDERS, bool),
    )


def test_hub_routes_one_occurrence_to_key_bucket_and_distributes_duplicates():
    route = build_occurrence_route(NUM_BUCKETS)
    representatives, duplicates = route.repack(
        make_single_key_occurrences(route).to_batches()
    )
    assert representatives.select(
        ["bucket", "doc_id", "speaks_for_others"]
    ).to_pylist() == [{"bucket": 0, "doc_id": [1], "speaks_for_others": [True]}]
    doc_ids, first_doc_ids = unpack(duplicates, "doc_id", "first_doc")
    assert sorted(doc_ids) == list(range(2, NUM_SENDERS + 1)) and set(
        first_doc_ids
    ) == {1}
    assert len(duplicates) > 0.9 * NUM_SENDERS


@pytest.mark.parametrize(
    ("count", "entries"), [(1, 1), (10_000_000, 3), (2**31 - 1, NUM_SENDERS)]
)
def test_hub_aggregates_counts_without_overflow(count, entries):
    route = build_count_route(NUM_BUCKETS)
    input_table = make_parcel_per_sender(
        route, count=np.full(NUM_SENDERS, count, np.int32)
    )
    (counts,) = unpack(*route.repack(input_table.to_batches()), "count")
    assert (len(counts), sum(counts.tolist())) == (entries, NUM_SENDERS * count)


def test_hub_output_is_independent_of_input_order(spark):
    route = build_occurrence_route(NUM_BUCKETS)
    parcels_df = spark.createDataFrame(make_single_key_occurrences(route)).coalesce(1)
    with settings(spark, {ARROW_BATCH_SIZE_KEY: "30"}):
        original_result, reordered_result = (
            collect_rows(
                route_through_hubs(
                    df.mapInArrow(lambda batches: batches, route.schema), route
                )
            )
            for df in (parcels_df, parcels_df.sortWithinPartitions(xxhash64("doc_id")))
        )
    assert original_result == reordered_result


@pytest.mark.parametrize("fan_out", [3, 1000])
@pytest.mark.parametrize("bundled", [False, True])
def test_duplicates_map_to_first_occurrence_of_key(
    spark, monkeypatch, fan_out, bundled
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "BUCKET_ENTRIES", 100)
    keys_by_doc = list(
        enumerate((np.random.default_rng(0).zipf(1.4, (80, 12)) % 300).tolist())
    )
    first_occurrences, expected = {}, []
    for doc_id, keys in keys_by_doc:
        for pos, key in enumerate(keys):
            if first_occurrences.setdefault(key, (doc_id, pos)) != (doc_id, pos):
                expected.append((doc_id, pos, *first_occurrences[key]))

    def extract_occurrences(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = mix64(np.array(row["keys"], np.uint64))
            yield keys, np.full(len(keys), row["doc_id"]), np.arange(len(keys))

    keys_df = frame(spark, "doc_id long, keys array<long>", keys_by_doc).repartition(4)
    with settings(spark, {ARROW_BATCH_SIZE_KEY: "10"}):
        assert (
            collect_sorted_rows(
                find_duplicate_occurrences(
                    keys_df, extract_occurrences, 80 * 12, bundled=bundled
                )
            )
            == expected
        )
