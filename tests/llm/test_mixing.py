from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pawtally.llm.mixing import apply_mix, plan_mix
from pawtally.llm.queries import source_mix, plan_weighted_mix
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS_BY_ID,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import LARGE_DATA_CONF, frame, settings, collect_sorted_rows


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle((3, 1, 2)))), {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in allocations
            if allocations[name] > 2 * sizes[name]
        }
        targets |= capped or allocations
        weights = {source: w for source, w in weights.items() if source not in targets}
    return targets


def check_plan_and_get_relative_errors(
    plan: list, docs_by_id: dict[int, tuple[str | None, str | None]]
) -> list[float]:
    """Validate a plan against each ID's ``(text, source)`` and return per-source relative errors."""
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for text, source in docs_by_id.values():
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_expected_targets(source_sizes)
    assert sorted(row.doc_id for row in plan) == sorted(docs_by_id)
    for row in plan:
        text, source = docs_by_id[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(float(targets[source]), rel=1e-12)
        assert row.copies in (0, 1, 2) and abs(row.copies - row.rate) < 1
        assert row.taken == row.copies * row.size
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in targets
    )
    return [
        float(abs(sampled_sizes[source] / target - 1))
        for source, target in targets.items()
        if target
    ]


def test_sample_mix_meets_targets_and_is_deterministic(
    spark, sample_dir, sample_documents
):
    docs_by_id = {
        row["doc_id"]: (row["text"], row["source"]) for row in sample_documents
    }
    plan_df = source_mix(spark, sample_dir)
    assert max(check_plan_and_get_relative_errors(plan_df.collect(), docs_by_id)) < 0.03
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            source_mix(spark, sample_dir)
        ) == collect_sorted_rows(plan_df)


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    plan_df = plan_weighted_mix(odd_docs)
    check_plan_and_get_relative_errors(
        plan_df.collect(),
        {doc_id: (row[1], row[3]) for doc_id, row in EDGE_CASE_ROWS_BY_ID.items()},
    )
    mixed_df = apply_mix(odd_docs, plan_df)
    assert mixed_df.columns == odd_docs.columns
    expected = [
        EDGE_CASE_ROWS_BY_ID[row.doc_id]
        for row in plan_df.collect()
        for _ in range(row.copies)
    ]
    assert collect_sorted_rows(
        row[:5] for row in mixed_df.collect()
    ) == collect_sorted_rows(expected)


def test_adjusts_sampling_rates_to_preserve_language_distribution(spark):
    """Uniform sampling within each source would raise English from 50% to 60% of the words."""
    doc_counts = {("a", "en"): 70, ("a", "fr"): 30, ("b", "en"): 30, ("b", "fr"): 70}
    doc_strata = [
        stratum for stratum, count in doc_counts.items() for _ in range(count)
    ]
    rows = [
        (i, generate_text(i, 10), lang, source, 0)
        for i, (source, lang) in enumerate(doc_strata)
    ]
    weights = when(col("source") == "a", 3).otherwise(1)
    plan = plan_mix(
        frame(spark, DOCUMENT_SCHEMA, rows), weights, max_copies=4
    ).collect()

    rates = {doc_strata[row.doc_id]: row.rate for row in plan}
    word_counts = {
        stratum: 10 * doc_counts[stratum] * rate for stratum, rate in rates.items()
    }
    assert word_counts["a", "en"] + word_counts["a", "fr"] == pytest.approx(
        1500, rel=1e-5
    )
    assert word_counts["b", "en"] + word_counts["b", "fr"] == pytest.approx(
        500, rel=1e-5
    )
    assert word_counts["a", "en"] + word_counts["b", "en"] == pytest.approx(
        1000, rel=0.01
    )
    logits = {stratum: log(rate / (4 - rate)) for stratum, rate in rates.items()}
    assert logits["a", "en"] - logits["a", "fr"] == pytest.approx(
        logits["b", "en"] - logits["b", "fr"]
    )


def test_rates_match_dense_solver_for_100_languages(spark):
    sizes = np.random.default_rng(0).integers(1, 40, (3, 100))
    rows = [
        (100 * source + lang, generate_text(0, size), f"l{lang}", f"s{source}", 0)
        for (source, lang), size in np.ndenumerate(sizes)
    ]
    plan_df = plan_mix(frame(spark, DOCUMENT_SCHEMA, rows), (3, 1, 2))
    actual_rates = np.array(
        [rate for _, rate in collect_sorted_rows(plan_df.select("doc_id", "rate"))]
    )

    # Fit all logit offsets jointly with Newton's method. Language targets are soft constraints
    # that relax by 1% per unit of offset.
    design_matrix = np.hstack(
        [np.eye(3).repeat(100, axis=0), np.tile(np.eye(100), (3, 1))]
    )
    targets = np.append(sizes.sum() * np.array([3, 1, 2]) / 6, sizes.sum(axis=0))
    l2_penalty = np.append(np.zeros(3), 0.01 * targets[3:])
    offsets = np.zeros(103)
    for _ in range(30):
        expected_rates = 2 / (1 + np.exp(-design_matrix @ offsets))
        word_counts = sizes.ravel() * expected_rates
        hessian = design_matrix.T * (
            word_counts * (1 - expected_rates / 2)
        ) @ design_matrix + np.diag(l2_penalty)
        offsets += np.linalg.solve(
            hessian, targets - word_counts @ design_matrix - l2_penalty * offsets
        )
    assert actual_rates == pytest.approx(expected_rates, abs=1e-5)
    assert (sizes.ravel() * actual_rates) @ design_matrix == pytest.approx(
        targets, rel=0.02
    )


def test_source_targets_take_precedence_over_language_balance(spark):
    """Each source has a distinct language, and one source contains no words."""
    rows = [
        (i, generate_text(i, i % 40), f"l{i % 40}", f"s{i % 40}", 0) for i in range(400)
    ]
    plan = plan_weighted_mix(frame(spark, DOCUMENT_SCHEMA, rows)).collect()
    check_plan_and_get_relative_errors(plan, {row[0]: (row[1], row[3]) for row in rows})


def test_excessive_total_share_is_capped_at_max_copies(spark):
    plan_df = plan_mix(
        create_documents_df(spark, ["a b", "c"]), total_share=5, balance=None
    )
    assert collect_sorted_rows(plan_df.select("doc_id", "target", "copies")) == [
        (0, 6.0, 2),
        (1, 6.0, 2),
    ]


def test_handles_empty_input(no_docs):
    assert plan_weighted_mix(no_docs).collect() == []
