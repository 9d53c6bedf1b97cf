"""Numerical kernels that run in Python workers on bounded-size input.

This module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EDGES_IN_MEMORY = 2_000_000


def is_small_graph(edge_count: int) -> bool:
    """Return whether the edge count is well within the memory limit of `nominate_leaders`."""
    return edge_count <= _MAX_EDGES_IN_MEMORY // 20


def nominate_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each node's lowest-ranked connected node per buffer of ``(a, b, a_rank, b_rank)`` edges."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield _find_local_leaders(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _find_local_leaders(pa.Table.from_batches(buffer))


def _find_local_leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )

    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    roots = _find_component_roots(a, b, len(nodes))
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(roots), "rank": ranks[rank_order][roots]}
    )


def _find_component_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest index in each node's component, using union-find with path compression."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def least_squares(
    observations: pa.Table, target_col: str, feature_cols: Sequence[str]
) -> pa.Array:
    """Return ordinary least-squares coefficients, or all nulls if the fit is not unique."""
    design = np.column_stack(
        [observations[column].to_numpy() for column in feature_cols]
    ).astype(float)
    # Normalise the columns so that large counts do not make the matrix appear rank-deficient.
    scale = np.maximum(np.linalg.norm(design, axis=0), 1.0)
    solution, _, rank, _ = np.linalg.lstsq(
        design / scale, observations[target_col].to_numpy()
    )
    return (
        pa.array(solution / scale)
        if rank == len(feature_cols)
        else pa.nulls(len(feature_cols), pa.float64())
    )
