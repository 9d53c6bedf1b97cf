"""Mix sources to target weights using entropy balancing.

Each document can be sampled up to ``max_copies`` times. The sampling rates must meet each source's
target word count and preserve the corpus distribution of a second column, such as language. The
maximum-entropy solution is an exponential tilt: the odds of sampling each possible copy are
``exp(source tilt + stratum tilt)`` (Hainmueller, "Entropy balancing for causal effects", 2012; the
bounded form is from Deville and Särndal, 1992). The tilts minimise a convex dual.

The dual is solved with Newton's method. The source block of the Hessian is diagonal, so each
source's step is computed within its own row, which scales to any number of sources. The system for
the strata is solved by conjugate gradients, with one pass over the sources per Hessian-vector
product, so the driver only holds a few values per stratum.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from math import inf, log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pawtally.functions.arrays import let
from pawtally.llm.documents import deduplicate_by_id, word_count
from pawtally.operators.ordered import running_sum, with_running_aggregates
from pawtally.operators.skew import join_lookup
from pawtally.workspace import keeps_only_its_result, materialize

# Source targets are hard constraints and can make the stratum shares infeasible. This penalty
# on the tilt lets a stratum deviate from its target by one percent per unit of tilt.
_STRATUM_SLACK = 0.01

_MAX_NEWTON_STEPS = 100
_TILT_TOLERANCE = 1e-3
_STEP_TOLERANCE = 1e-4

# Up to this many strata, compute the full Hessian in one pass instead of one pass per product.
_PRODUCTS_PER_PASS = 8


@keeps_only_its_result
def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Column = (1.0,),
    total_share: float = 1.0,
    max_copies: int = 2,
    balance: str | None = "lang",
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``total_share`` times the corpus size.

    Sizes are word counts. The total is allocated to sources by ``weights``: either an expression
    over ``source``, or a sequence that is cycled over the sorted sources (nulls last). Targets are
    capped at ``max_copies`` times the source size, and the excess is redistributed by weight.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``rate``
    (expected copies), ``copies`` and ``taken`` (sampled words). Each source ends up within half a
    document of its target, and usually within a few words. The result is deterministic.

    The distribution of ``balance`` is preserved as far as the targets allow. A null source or
    stratum forms its own group. Null or empty text has size 0, and texts are never truncated.
    Rounding ties go to the smaller ID. Rows with a null ID are dropped, and the rest are
    deduplicated by ID, keeping the greatest text. Other columns are ignored. Empty input returns
    no rows.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError(
            "a mix needs room for one copy, and a share that is not negative"
        )
    # Wrap the source and stratum in structs to get null-safe join and grouping keys.
    label = (col(balance) if balance else lit(None)).cast("string").alias("label")
    doc_sizes = materialize(
        deduplicate_by_id(docs).select(
            "doc_id",
            struct("source").alias("origin"),
            struct(label).alias("stratum"),
            word_count("text").alias("size"),
        )
    )
    strata, shares = _index_strata(doc_sizes)
    sources = materialize(
        _with_weights(_compute_source_sizes(doc_sizes, strata), weights)
    )
    sources, total_target = _with_targets(sources, total_share, max_copies)
    rates = _solve_sampling_rates(sources, total_target * shares, max_copies)
    doc_rates = join_lookup(doc_sizes, rates, ["origin", "stratum"]).drop("stratum")
    return _round_to_copies(materialize(doc_rates), seed).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, unchanged, according to its ``copies`` in the plan."""
    unique_docs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    planned_docs = unique_docs.join(plan.select("doc_id", "copies"), "doc_id")
    copies = array_repeat("row", col("copies").cast("int"))
    return planned_docs.select(explode(copies).alias("row")).select("row.*")


def _index_strata(doc_sizes: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return each ``stratum`` with its index (``number``), and the word shares in index order."""
    stratum_sizes = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("words"))
    sorted_strata = stratum_sizes.repartition(1).sortWithinPartitions("stratum")
    strata = materialize(
        sorted_strata.withColumn("number", monotonically_increasing_id().cast("int"))
    )
    word_counts = np.array(
        [total for _, total in sorted(strata.select("number", "words").collect())]
    )
    return strata.drop("words"), word_counts / max(word_counts.sum(), 1)


def _compute_source_sizes(doc_sizes: DataFrame, strata: DataFrame) -> DataFrame:
    """Return one row per source with its total word count and per-stratum counts (``cells``)."""
    cells = doc_sizes.groupBy("origin", "stratum").agg(F.sum("size").alias("size"))
    return (
        cells.join(strata, "stratum")
        .groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            sort_array(collect_list(struct("number", "size", "stratum"))).alias(
                "cells"
            ),
        )
    )


def _with_weights(sources: DataFrame, weights: Sequence[float] | Column) -> DataFrame:
    sources = sources.withColumn("source", col("origin.source"))
    if not isinstance(weights, Column):
        sources = with_running_aggregates(
            sources, [], [asc_nulls_last("source")], rank=running_sum(lit(1))
        )
        weights = _double_array_literal(weights)[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
    return sources.withColumn("weight", greatest(weights.cast("double"), lit(0.0)))


def _with_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> tuple[DataFrame, float]:
    """Return the sources with a ``target`` column, and the sum of the targets.

    Uses water-filling: raise the words per unit of weight until no more sources reach capacity.
    """
    capacity = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        corpus_size, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, capacity))),
            zeroifnull(F.sum(when(~is_capped, col("weight")))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(capacity, col("weight") * words_per_weight)
            return (
                sources.withColumn("target", target),
                capped_words + uncapped_weight * words_per_weight,
            )
        words_per_weight = max(
            words_per_weight,
            (total_share * corpus_size - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _solve_sampling_rates(
    sources: DataFrame, stratum_targets: np.ndarray, max_copies: int
) -> DataFrame:
    """Solve for the sampling ``rate`` per source and stratum using Newton's method on the dual."""
    capacity = col("source_size") * max_copies
    is_interior = (col("target") > 0) & (col("target") < capacity)
    initial_tilt = when(
        is_interior, log(col("target") / (capacity - col("target")))
    ).otherwise(when(col("target") > 0, inf).otherwise(-inf))
    state = sources.select(
        "origin", "source_size", "target", "cells", initial_tilt.alias("tilt")
    )
    tilts = np.zeros(len(stratum_targets))

    for _ in range(_MAX_NEWTON_STEPS):
        terms = materialize(_newton_terms(state, tilts, max_copies))
        stratum_steps = _solve_strata_newton_step(terms, tilts, stratum_targets)
        source_step = -(
            col("excess") + _array_sum(_hessian_vector_product(stratum_steps))
        ) / col("curvature")
        source_step = when(is_interior, source_step).otherwise(0.0)

        # Damping a step of size d to log(1 + d) guarantees descent on the dual of a logistic
        # model without a line search (Sun and Tran-Dinh, Mathematical Programming 2019).
        step_extremes = (
            F.abs(source_step + extremum(_map_strata_to_cells(stratum_steps)))
            for extremum in (array_min, array_max)
        )
        step_norm = (
            terms.filter(is_interior).agg(F.max(greatest(*step_extremes))).first()[0]
            or 0.0
        )
        damping = log1p(step_norm) / step_norm if step_norm else 1.0
        tilts = tilts + damping * stratum_steps
        state = terms.withColumn("tilt", col("tilt") + damping * source_step).select(
            state.columns
        )
        if step_norm < _TILT_TOLERANCE:
            # Round away floating-point noise from the nondeterministic summation order of tasks.
            rates = transform(
                _sampling_fractions(tilts),
                lambda fraction: F.round(fraction * max_copies, 9),
            )
            cell_rates = arrays_zip(
                col("cells.stratum").alias("stratum"), rates.alias("rate")
            )
            return state.select("origin", "source_size", "target", inline(cell_rates))
    raise ArithmeticError(
        f"entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _map_strata_to_cells(stratum_values: np.ndarray) -> Column:
    return transform(
        "cells.number", lambda index: _double_array_literal(stratum_values)[index]
    )


def _hessian_vector_product(stratum_steps: np.ndarray) -> Column:
    """Return the first-order change in each cell's sampled words for the stratum tilt steps."""
    return zip_with(
        "curvatures", _map_strata_to_cells(stratum_steps), lambda h, step: h * step
    )


def _sampling_fractions(tilts: np.ndarray) -> Column:
    """Return the fraction of possible copies sampled from each of a source's cells."""
    return transform(
        _map_strata_to_cells(tilts), lambda tilt: 1 / (1 + exp(-(col("tilt") + tilt)))
    )


def _newton_terms(state: DataFrame, tilts: np.ndarray, max_copies: int) -> DataFrame:
    """Add sampled words and second derivatives per cell, and gradient and curvature per source."""
    return (
        state.withColumn("shares", _sampling_fractions(tilts))
        .withColumn(
            "taken", zip_with("cells.size", "shares", lambda n, p: n * p * max_copies)
        )
        .withColumn("curvatures", zip_with("taken", "shares", lambda n, p: n * (1 - p)))
        .withColumn("excess", _array_sum(col("taken")) - col("target"))
        .withColumn("curvature", greatest(_array_sum(col("curvatures")), lit(1e-30)))
    )


def _solve_strata_newton_step(
    terms: DataFrame, tilts: np.ndarray, stratum_targets: np.ndarray
) -> np.ndarray:
    """Solve for the stratum Newton step, with each source tilt adjusting to meet its target."""
    penalty = _STRATUM_SLACK * np.maximum(stratum_targets, 1)

    def sum_by_stratum(*cell_terms: Column) -> np.ndarray:
        col_names = [f"term_{n}" for n in range(len(cell_terms))]
        cells = arrays_zip(col("cells.number").alias("number"), *col_names)
        exploded = terms.withColumns(dict(zip(col_names, cell_terms))).select(
            inline(cells)
        )
        sums = np.zeros((len(col_names), len(stratum_targets)))
        for index, *totals in exploded.groupBy("number").sum(*col_names).collect():
            sums[:, index] = totals
        return sums

    def subtract_excess(cell_words: Column, excess: Column) -> Column:
        """Subtract a source's excess words from its cells in proportion to their curvature."""

        def apply_source_step(step: Column) -> Column:
            return zip_with(cell_words, "curvatures", lambda n, h: n - h * step)

        return let(excess / col("curvature"), apply_source_step)

    def apply_schur_complement(steps: np.ndarray) -> Column:
        product = _hessian_vector_product(steps)
        return subtract_excess(product, _array_sum(product))

    basis_vectors = (
        np.eye(len(stratum_targets))
        if len(stratum_targets) <= _PRODUCTS_PER_PASS
        else []
    )
    sampled_words, curvatures, *hessian_rows = sum_by_stratum(
        subtract_excess(col("taken"), col("excess")),
        col("curvatures"),
        *map(apply_schur_complement, basis_vectors),
    )

    def apply_hessian(steps: np.ndarray) -> np.ndarray:
        return (
            steps @ hessian_rows
            if hessian_rows
            else sum_by_stratum(apply_schur_complement(steps))[0]
        ) + penalty * steps

    return _conjugate_gradients(
        apply_hessian,
        stratum_targets - sampled_words - penalty * tilts,
        curvatures + penalty,
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, preconditioned with its approximate ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_error = error = residual @ direction
    while error > _STEP_TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return solution


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round each rate down or up to an integer copy count so each source is close to its target.

    Documents are ranked by random odds divided by their odds of being rounded up (Rosén's Pareto
    sampling), then rounded up in that order while they fit within the source's deficit. The
    unselected document closest in size to the remaining gap is also rounded up if that reduces
    the error.
    """
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    pareto_key = try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    deficits = doc_rates.groupBy("origin").agg(
        (F.max("target") - F.sum(base_copies * col("size"))).alias("missing")
    )
    ranked = join_lookup(doc_rates.withColumn("turn", pareto_key), deficits, ["origin"])
    ranked = with_running_aggregates(
        ranked,
        ["origin"],
        [asc_nulls_last("turn"), "doc_id"],
        served=running_sum("size"),
    )
    fits_deficit = (fraction > 0) & (col("served") <= col("missing"))
    ranked = materialize(ranked.withColumn("fits", fits_deficit))

    unselected = ranked.filter((fraction > 0) & ~col("fits"))
    gaps = unselected.groupBy("origin").agg(
        F.max(col("missing") - col("served") + col("size")).alias("gap")
    )
    best_fit_docs = (
        join_lookup(unselected, gaps, ["origin"])
        .withColumn("miss", F.abs(col("size") - col("gap")))
        .filter(col("miss") < col("gap"))
        .groupBy("origin")
        .agg(min_by("doc_id", struct("miss", "doc_id")).alias("doc_id"))
        .select("doc_id", lit(True).alias("closes"))
    )
    extra_copy = (col("fits") | col("closes").isNotNull()).cast("int")
    return ranked.join(best_fit_docs, "doc_id", "left").withColumn(
        "copies", base_copies + extra_copy
    )


def _double_array_literal(values: Sequence[float] | np.ndarray) -> Column:
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
