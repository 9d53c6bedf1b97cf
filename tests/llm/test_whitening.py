from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from pawtally.llm.queries import compute_whitened_components
from pawtally.llm.subspace import compute_top_eigenpairs
from pawtally.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpora import with_conflicting_columns
from tests.support import frame, collect_sorted_rows

SPECTRA = {
    "nearly flat": np.linspace(1.1, 0.9, 200),
    "power law": 1 / np.arange(1, 201) ** 2,
    "one dominant": np.append(1e9, np.linspace(2, 1, 199)),
    "low rank": np.append(np.arange(5, 0, -1), np.zeros(195)),
    "flat with a hole": np.append(np.linspace(1.1, 0.9, 199), 0),
    "cluster past the block": np.append(
        1 - 1e-7 * np.arange(80), np.linspace(0.5, 0, 120)
    ),
    "all equal": np.ones(200),
    "zero": np.zeros(200),
}


def create_embeddings_df(spark, vectors, element_type="double"):
    return frame(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(vectors)
    )


def make_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return rotation * eigenvalues @ rotation.T


@pytest.mark.parametrize("name", SPECTRA)
def test_returns_top_eigenpairs_for_each_spectrum(name):
    eigenvalues = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    result = compute_top_eigenpairs(lambda block: matrix @ block, len(eigenvalues), 16)
    assert result.values == pytest.approx(eigenvalues[:16], abs=1e-12 * eigenvalues[0])
    assert (
        np.abs(matrix @ result.vectors - result.vectors * result.values).max()
        <= 1e-12 * eigenvalues[0]
    )
    assert result.vectors.T @ result.vectors == pytest.approx(np.eye(16), abs=1e-12)


def test_filter_converges_faster_than_power_iteration_without_widening_block():
    eigenvalues = SPECTRA["nearly flat"]
    block_widths = []
    matrix = make_matrix_with_spectrum(eigenvalues)
    compute_top_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or matrix @ block, 200, 32
    )
    power_iterations = np.log(1e-13) / np.log(eigenvalues[48] / eigenvalues[31])
    assert len(block_widths) < power_iterations / 15 and sorted(block_widths)[-2] == 48


def test_quantised_vectors_with_large_offset_match_dense_solver(spark):
    rng = np.random.default_rng(0)
    x = (
        np.floor(rng.standard_normal((300, 56)) * np.geomspace(900, 3, 56)).astype(int)
        + 10**9
    )
    result_df = compute_whitened_components(
        create_embeddings_df(spark, x.tolist(), "long").repartition(3)
    )
    columns = [
        np.reshape(column, (300, 32)) for column in zip(*collect_sorted_rows(result_df))
    ]
    _, component, n, deviation, whitened, explained_variance_ratio, error = columns

    centred = (300 * x - x.sum(axis=0)) / 300
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-6
    )
    assert explained_variance_ratio[0] == pytest.approx(
        eigenvalues[:-33:-1] / eigenvalues.sum(), rel=1e-9
    )
    assert (deviation[:, 0] == np.square(300 * x - x.sum(axis=0)).sum(axis=1)).all()
    assert (
        (component == np.arange(1, 33)).all()
        and (n == 300).all()
        and error.max() < 1e-10
    )


def test_handles_edge_case_vectors_ties_duplicate_rows_and_conflicting_columns(spark):
    invalid = [None, [1.0, None], [nan, 1.0], [inf, 1.0], [1e300, 1.0]]
    valid = [[2.0], [-2.0, 0.0, 0.0], [0.0, 2.0], [0.0, -2.0]]
    rows = [*enumerate(valid + invalid), (None, []), *[(20, [0.0])] * 3]
    vectors_df = with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<double>", rows)
    )
    whitening = fit_whitening(vectors_df)
    assert (whitening.count, whitening.variances.tolist()) == (8, pytest.approx([1, 1]))

    norms = [
        (row[0], np.hypot(*row[2]))
        for row in collect_sorted_rows(whiten(vectors_df, whitening))
    ]
    assert norms == [
        (None, 0),
        *((i, pytest.approx(2)) for i in range(4)),
        *[(20, 0)] * 3,
    ]
    assert identity_error(
        create_embeddings_df(spark, valid), whitening
    ) == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[7, 1]] * 3])
def test_zero_variance_returns_no_components(spark, vectors):
    assert (
        compute_whitened_components(
            create_embeddings_df(spark, vectors, "long")
        ).collect()
        == []
    )
