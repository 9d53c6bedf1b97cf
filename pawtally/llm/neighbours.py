"""Approximate nearest neighbour search by Euclidean distance, using multi-probe p-stable LSH.

Each vector is assigned to one bucket per hash table, and each query is routed to the buckets it
probes. Buckets are hash-partitioned into cells with a bounded row count; an oversized cell is split
into parts, and its probes are replicated to each part. Each part reranks its candidates by exact
distance and emits only its top k per query, so candidate pairs are never shuffled.

The slot width is tuned for typical queries. Outlier queries, whose neighbours lie outside the
search radius, are retried with progressively wider slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from math import ceil, isinf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from pawtally.llm.batches import concat_ranges, find_run_starts, slice_by_cost
from pawtally.llm.documents import deduplicate_by_id
from pawtally.llm.multiprobe import HashTables
from pawtally.llm.parcels import assign_buckets
from pawtally.operators.columns import union_by_name
from pawtally.operators.ranking import top_per_group
from pawtally.sources.tables import create_empty_df
from pawtally.workspace import keeps_only_its_result, materialize

_PROBES_PER_BATCH = 256_000
_DISTANCES_PER_BATCH = 100_000
_MAX_BUFFERED_RESULTS = 1_000_000
_MAX_BROADCAST_PROBES = 1_000_000
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# The fitted width meets the recall target on average. A query whose hit probability is below this
# threshold is treated as an outlier.
_BASELINE_PROBABILITY = 0.5

# Well above the relative rounding error of a dot product.
_CANDIDATE_TOLERANCE = 1e-9


@keeps_only_its_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    sample_queries: int = 100,
    cell_rows: int = 20_000,
    tables: HashTables | None = None,
    sample_vectors: int = 5000,
) -> DataFrame:
    """Find the approximate ``k`` nearest vectors for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``; ties go to the smaller id.
    Unless ``tables`` is given, the slot width is tuned to achieve ``recall`` against a brute-force
    search for up to ``sample_queries`` queries. Projections and probes are tuned to reduce the
    cost of those queries, estimated from up to ``sample_vectors`` vectors.

    A query is compared only with vectors of the same dimension. Vectors that are null, empty or all
    zero, or that contain a null or non-finite value, are skipped. Rows with a null id are dropped,
    and the rest are deduplicated by id. If either input is empty, the result is empty.
    """
    if min(k, sample_vectors) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "a search needs a positive k and sample, and a recall above 0, up to 1"
        )
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    embedding_size = size("embedding")
    results = [create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)]
    for dimension, count in vectors.groupBy(embedding_size).count().collect():
        dim_vectors = vectors.filter(embedding_size == dimension)
        dim_queries = queries.filter(embedding_size == dimension)
        if count <= k:
            fitted = exhaustive(dimension)
        elif tables:
            fitted = replace(tables, dimension=dimension)
        else:
            query_sample = materialize(
                dim_queries.orderBy(xxhash64("vec_id")).limit(sample_queries)
            )
            exact = materialize(
                _search(
                    dim_vectors,
                    query_sample,
                    count,
                    exhaustive(dimension),
                    k,
                    cell_rows,
                )
            )
            fitted = _fit_tables(
                exact,
                query_sample,
                dim_vectors,
                dimension,
                count,
                sample_vectors,
                recall,
            )
        results += _search_expanding_radius(
            dim_vectors, dim_queries, count, fitted, k, cell_rows, recall
        )
    return union_by_name(results)


def exhaustive(dimension: int) -> HashTables:
    """Return tables for a blocked brute-force search, the ground truth for measuring recall."""
    return HashTables(dimension, tables=1, projections=0)


def measure_recall(found: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were found, or ``None`` if ``exact`` is empty."""
    hits = found.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(avg(zeroifnull("hit"))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    df = df.select(col("vec_id").cast("long"), "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    return df.filter(
        forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    )


def _fit_tables(
    exact: DataFrame,
    query_sample: DataFrame,
    vectors: DataFrame,
    dimension: int,
    count: int,
    sample_vectors: int,
    recall: float,
) -> HashTables:
    """Fit hash tables to the sampled queries' exact neighbours in the full dataset.

    The full dataset is needed because neighbour distances shrink as it grows. At most k rows per
    sampled query are broadcast; the driver collects those plus up to ``sample_vectors`` rows.
    """
    ground_truth = broadcast(
        exact.join(query_sample.toDF("query_id", "query"), "query_id")
    )
    pairs = vectors.join(ground_truth, "vec_id").toArrow()
    tables = HashTables(dimension)
    if not len(pairs):
        return tables
    pairs = pairs.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    starts = find_run_starts(pairs["query_id"].to_numpy())
    ranks = np.arange(np.diff(starts, append=len(pairs)).min())
    queries = _to_matrix(pairs, dimension, "query")
    neighbours = _to_matrix(pairs, dimension)
    queries = queries[starts]
    neighbours = neighbours[starts[:, None] + ranks]
    # Sort descending to avoid overlap with the query sample, which takes the lowest hashes.
    vector_sample = (
        vectors.orderBy(xxhash64("vec_id").desc()).limit(sample_vectors).toArrow()
    )
    return tables.sized_for(
        queries, neighbours, recall, _to_matrix(vector_sample, dimension), count
    )


def _search_expanding_radius(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    tables: HashTables,
    k: int,
    cell_rows: int,
    recall: float,
) -> Iterator[DataFrame]:
    """Yield each round's results for the queries whose top ``k`` lie within its search radius."""
    probability = min(recall, _BASELINE_PROBABILITY)
    growth = 4.0
    broadcast_probes = False
    while True:
        results = materialize(
            _search(vectors, queries, count, tables, k, cell_rows, broadcast_probes)
        )
        radius = tables.reach(probability)
        if isinf(radius):
            yield results
            return
        resolved_ids = results.filter(
            (col("rank") == k) & (col("score") <= radius)
        ).select("query_id")
        yield results.join(resolved_ids, "query_id", "semi")

        queries = materialize(
            queries.join(resolved_ids.toDF("vec_id"), "vec_id", "anti")
        )
        if not (num_pending := queries.count()):
            return
        tables = replace(tables, width=tables.width * growth)
        probability = recall
        growth *= growth / 2
        broadcast_probes = (
            num_pending * tables.tables * tables.probes <= _MAX_BROADCAST_PROBES
        )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    tables: HashTables,
    k: int,
    cell_rows: int,
    broadcast_probes: bool = False,
) -> DataFrame:
    """Run one search round. ``broadcast_probes`` avoids shuffling vectors in unprobed buckets."""
    cells = max(1, ceil(count * tables.tables / cell_rows))

    def build_schema(df: DataFrame, extra_fields: str) -> str:
        return f"vec_id long, embedding {df.schema['embedding'].dataType.simpleString()}, {extra_fields}"

    index = vectors.mapInArrow(
        partial(_index_vectors, tables=tables, cells=cells),
        build_schema(vectors, "cell int, bucket long"),
    )
    probes = queries.mapInArrow(
        partial(_generate_probes, tables=tables, cells=cells),
        build_schema(queries, "cell int, buckets array<long>"),
    )
    if broadcast_probes:
        probed = probes.select(explode("buckets").alias("bucket"))
        index = index.join(broadcast(probed), "bucket", "semi")
    part_counts = materialize(
        index.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).alias("parts"))
    )
    index = index.join(part_counts, "cell").withColumn(
        "part", pmod(xxhash64("vec_id"), "parts")
    )
    probes = probes.join(part_counts, "cell").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    local_top_k = (
        index.drop("parts")
        .groupBy("cell", "part")
        .cogroup(probes.drop("parts").groupBy("cell", "part"))
        .applyInArrow(
            lambda index_rows, probe_rows: _rerank(
                index_rows, probe_rows, tables.dimension, k
            ),
            "query_id long, vec_id long, score double",
        )
    )
    merged = local_top_k.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_per_group(merged, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _to_matrix(
    rows: pa.Table | pa.RecordBatch, dimension: int, name: str = "embedding"
) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy().astype(float).reshape(-1, dimension)


def _index_vectors(
    batches: Iterator[pa.RecordBatch], tables: HashTables, cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch, tables.dimension)
        for table in range(tables.tables):
            buckets = tables.buckets(vectors, table)
            with_cell = batch.append_column(
                "cell", assign_buckets(buckets, cells).astype(np.int32)
            )
            yield with_cell.append_column("bucket", buckets.view(np.int64))


def _generate_probes(
    batches: Iterator[pa.RecordBatch], tables: HashTables, cells: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell, listing the buckets the query probes in that cell."""
    for batch in batches:
        for rows in slice_by_cost(
            np.full(len(batch), tables.probes), _PROBES_PER_BATCH
        ):
            queries = batch[rows]
            vectors = _to_matrix(queries, tables.dimension)
            probes = np.hstack(
                [tables.probe_sequence(vectors, t) for t in range(tables.tables)]
            )
            buckets = np.sort(probes, axis=1).ravel()
            query_idx = np.repeat(np.arange(len(queries)), probes.shape[1])
            cell = assign_buckets(buckets, cells).astype(np.int32)
            starts = find_run_starts(query_idx * cells + cell)
            bucket_lists = pa.ListArray.from_arrays(
                np.append(starts, len(cell)), buckets.view(np.int64)
            )
            with_cell = queries.take(query_idx[starts]).append_column(
                "cell", cell[starts]
            )
            yield with_cell.append_column("buckets", bucket_lists)


def _rerank(
    index_rows: pa.Table, probe_rows: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest vectors in its probed buckets, by exact distance."""
    vectors = _to_matrix(index_rows, dimension)
    vec_ids = index_rows["vec_id"].to_numpy()
    queries = _to_matrix(probe_rows, dimension)
    query_ids = probe_rows["vec_id"].to_numpy()
    buffer = [(query_ids[:0], vec_ids[:0], np.empty(0))]
    count = 0
    for bucket_vectors, bucket_queries in _iter_bucket_query_batches(
        index_rows, probe_rows
    ):
        # Select k + 1 candidates because a query may match itself.
        query_idx, vector_idx = _select_candidates(
            queries[bucket_queries], vectors[bucket_vectors], k + 1
        )
        query_idx = bucket_queries[query_idx]
        vector_idx = bucket_vectors[vector_idx]
        scores = np.sqrt(
            np.square(queries[query_idx] - vectors[vector_idx]).sum(axis=1)
        )
        buffer.append((query_ids[query_idx], vec_ids[vector_idx], scores))
        count += len(scores)
        if count > _MAX_BUFFERED_RESULTS:
            buffer, count = [_merge_top_k(buffer, k)], 0
    return pa.table(
        list(_merge_top_k(buffer, k)), names=["query_id", "vec_id", "score"]
    )


def _iter_bucket_query_batches(
    index_rows: pa.Table, probe_rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vector and query row indices of each probed bucket, in bounded query batches."""
    bucket_ids = index_rows["bucket"].to_numpy()
    probed = pc.list_flatten(probe_rows["buckets"]).to_numpy()
    vector_idx = np.argsort(bucket_ids)
    probe_order = np.argsort(probed)
    bucket_ids, probed = bucket_ids[vector_idx], probed[probe_order]
    query_idx = pc.list_parent_indices(probe_rows["buckets"]).to_numpy()[probe_order]
    starts = find_run_starts(bucket_ids)
    probe_starts, probe_ends = (
        np.searchsorted(probed, bucket_ids[starts], side) for side in ("left", "right")
    )
    for start, end, probe_start, probe_end in zip(
        starts, [*starts[1:], len(bucket_ids)], probe_starts, probe_ends
    ):
        for rows in slice_by_cost(
            np.full(probe_end - probe_start, end - start), _DISTANCES_PER_BATCH
        ):
            yield vector_idx[start:end], query_idx[probe_start:probe_end][rows]


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that may be in a query's top ``k``, allowing for dot product rounding."""
    query_norms = np.square(queries).sum(axis=1)[:, None]
    vector_norms = np.square(vectors).sum(axis=1)
    squared_distances = query_norms + vector_norms - 2 * queries @ vectors.T
    tolerance = _CANDIDATE_TOLERANCE * (query_norms + vector_norms)
    kth = min(k, len(vectors)) - 1
    upper_bound = np.partition(squared_distances + tolerance, kth, axis=1)[:, [kth]]
    return np.nonzero(~(squared_distances - tolerance > upper_bound))


def _merge_top_k(
    results: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    query_id, vec_id, score = map(np.concatenate, zip(*results))
    order = np.lexsort((vec_id, score, query_id))
    order = order[query_id[order] != vec_id[order]]
    order = order[
        np.union1d(find_run_starts(query_id[order]), find_run_starts(vec_id[order]))
    ]
    starts = find_run_starts(query_id[order])
    order = order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
    return query_id[order], vec_id[order], score[order]
