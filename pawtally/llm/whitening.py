"""PCA whitening: project embeddings onto principal components scaled to unit variance.

Components are computed by Chebyshev-filtered subspace iteration. In each pass, every task centres
its rows X and accumulates X.T @ (X @ Q) for the current block Q. A pass therefore costs
O(rows x dimension x block width), and each task receives and returns one block regardless of its
row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, lit, size

from pawtally.llm.memory import Batches
from pawtally.llm.subspace import compute_top_eigenpairs
from pawtally.operators.skew import get_shuffle_partitions
from pawtally.workspace import materialize, scratch_scope

# Larger values could overflow a sum of squares.
_MAX_ABS_VALUE = 1e60

# Rounding-error tolerances for variances, relative to the largest variance and the squared mean.
_NOISE_OF_VARIANCE, _NOISE_OF_MEAN = 1e-11, 1e-28


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``count`` vectors with the given ``mean``.

    The columns of ``components`` are unit vectors in descending order of variance. They are exact
    for a covariance matrix that differs from the true one by about ``residual``.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residual: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int = 32, seed: int = 0) -> Whitening:
    """Fit the top principal components of ``embedding``, using population covariance (divisor n).

    Null vectors and vectors containing a null, a non-finite value or a magnitude above 1e60 are
    excluded. Shorter vectors, including empty ones, are zero-padded to the maximum length.
    Duplicate rows and rows without an ID are included, and other columns are ignored.

    Zero-variance directions cannot be whitened, so the result may have fewer components than
    requested, and has none for empty input or identical vectors. Tied variances get an arbitrary
    orthonormal basis of their eigenspace. Each component's largest-magnitude entry is positive.
    """
    if components < 1:
        raise ValueError(f"whitening needs at least one component, not {components}")
    with scratch_scope():
        valid_df = materialize(_filter_valid_vectors(vectors).select("embedding"))
        count, dimension = valid_df.agg(F.count("*"), F.max(size("embedding"))).first()
        if not dimension:
            return Whitening(
                count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0
            )
        mean = _sum_over_batches(valid_df, dimension, lambda x: x.sum(axis=0)) / count
        variances = (
            _sum_over_batches(
                valid_df, dimension, lambda x: np.square(x - mean).sum(axis=0)
            )
            / count
        )

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            def compute_batch_product(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ block)

            return _sum_over_batches(valid_df, dimension, compute_batch_product) / count

        ritz = compute_top_eigenpairs(
            multiply_by_covariance, dimension, components, seed=seed
        )

    above_tolerance = ritz.values > _NOISE_OF_VARIANCE * ritz.values[
        0
    ] + _NOISE_OF_MEAN * (mean @ mean)
    eigenvectors = ritz.vectors[:, above_tolerance]
    signs = np.where(eigenvectors.max(axis=0) >= -eigenvectors.min(axis=0), 1, -1)
    return Whitening(
        count,
        mean,
        eigenvectors * signs,
        ritz.values[above_tolerance],
        variances.sum(),
        ritz.residuals.max(),
    )


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and the ``whitened`` array for each valid vector.

    Vectors are filtered as in `fit_whitening`, but need not come from the training data. Entries
    beyond the fitted dimension are ignored.
    """

    def project(batches: Batches) -> Batches:
        for batch in batches:
            whitened = whitening.apply(_to_matrix(batch, len(whitening.mean)))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
            yield batch.append_column(
                "whitened", pa.ListArray.from_arrays(offsets, whitened.ravel())
            )

    valid_df = _filter_valid_vectors(vectors).select("vec_id", "embedding")
    output_template = valid_df.withColumn("whitened", lit(None).cast("array<double>"))
    return valid_df.mapInArrow(project, output_template.schema)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this validates the fit; on new data it measures drift.
    """
    valid_df = _filter_valid_vectors(vectors).select("embedding")
    dimension = len(whitening.mean)
    count = valid_df.count()
    if not (count and len(whitening.variances)):
        return 0.0
    mean = (
        _sum_over_batches(valid_df, dimension, lambda x: whitening.apply(x).sum(axis=0))
        / count
    )

    def compute_scatter_matrix(x: np.ndarray) -> np.ndarray:
        centred = whitening.apply(x) - mean
        return centred.T @ centred

    covariance = _sum_over_batches(valid_df, dimension, compute_scatter_matrix) / count
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    within_bounds = forall(
        "embedding", lambda x: F.abs(x.cast("double")) <= _MAX_ABS_VALUE
    )
    return vectors.filter(within_bounds)


def _sum_over_batches(
    df: DataFrame, dimension: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all batches, merging per-partition sums in a shuffle."""
    zero = batch_fn(np.zeros((0, dimension)))

    def sum_partition(batches: Batches) -> Batches:
        total = sum((batch_fn(_to_matrix(batch, dimension)) for batch in batches), zero)
        yield pa.record_batch({"entry": np.arange(total.size), "part": total.ravel()})

    num_partitions = max(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = df.coalesce(num_partitions).mapInArrow(
        sum_partition, "entry long, part double"
    )
    sums = (
        partial_sums.groupBy("entry")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    return sums["total"].to_numpy().reshape(zero.shape)


def _to_matrix(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    value_mask = np.arange(lengths.max(initial=dimension)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = batch["embedding"].flatten().to_numpy()
    return matrix[:, :dimension]
