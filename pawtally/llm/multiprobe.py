"""Multi-probe locality-sensitive hashing (LSH) with p-stable hash tables.

Each table quantizes a few Gaussian projections into equal-width slots (Datar et al., SoCG 2004). A
nearby vector outside the query's bucket has most likely crossed the slot boundaries closest to the
query. Perturbed buckets are therefore ranked by the sum of the squared distances to the boundaries
crossed (Lv et al., "Multi-probe LSH", VLDB 2007).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache
from math import inf, sqrt

import numpy as np

from pawtally.llm.batches import combine

_SLOT_LIMIT = 2.0**62
_PERTURBATIONS = np.array([0, -1, 1])
_WIDTH_PRECISION = 1.05
_TRIALS = 16

# Cost of generating and shuffling one probe, in approximate number of distance computations.
_PROBE_COST = 30
_PROJECTION_INCREMENT = 4
_MIN_COST_REDUCTION = 0.1

# Distances in units of slot width.
_DISTANCE_GRID = np.geomspace(1 / 64, 4, 33)


@dataclass(frozen=True)
class HashTables:
    """A set of LSH ``tables``, each with ``projections`` projections and ``probes`` probes per query.

    A table with no projections has a single bucket, which makes the search exhaustive.
    """

    dimension: int
    width: float = 1.0
    tables: int = 8
    projections: int = 14
    probes: int = 512
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the 64-bit bucket id of each vector."""
        slots, _ = self._slots(vectors, table)
        bucket_ids = np.full(len(vectors), table + 1, np.uint64)
        for slot in slots.T:
            bucket_ids = combine(bucket_ids, slot)
        return bucket_ids

    def probe_sequence(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets to probe for each vector, most likely to hold a neighbour first.

        Scores are additive across projections, so it is enough to keep and extend only the best
        partial perturbations after each projection.
        """
        slots, offsets = self._slots(vectors, table)
        bucket_ids = np.full((len(vectors), 1), table + 1, np.uint64)
        scores = np.zeros((len(vectors), 1))
        for slot, offset in zip(slots.T, offsets.T):
            penalties = np.column_stack(
                [np.zeros_like(offset), offset**2, (1 - offset) ** 2]
            )
            scores = (scores[:, :, None] + penalties[:, None, :]).reshape(
                len(vectors), -1
            )
            best = np.argsort(scores, axis=1, kind="stable")[:, : self.probes]
            scores = np.take_along_axis(scores, best, axis=1)
            prefix_idx, step_idx = np.divmod(best, len(_PERTURBATIONS))
            bucket_ids = combine(
                np.take_along_axis(bucket_ids, prefix_idx, 1),
                slot[:, None] + _PERTURBATIONS[step_idx],
            )
        return bucket_ids

    def fitted_to(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> HashTables:
        """Return a copy with roughly the smallest slot width that achieves ``recall`` on ``queries``.

        ``neighbours`` holds a matrix of ground-truth neighbours for each query.
        """
        distances = np.linalg.norm(neighbours - queries[:, None], axis=2)
        distances = distances[(distances > 0) & np.isfinite(distances)]
        if not len(distances):
            return self

        def meets_recall(width: float) -> bool:
            return (
                replace(self, width=width)._are_found(queries, neighbours).mean()
                >= recall
            )

        low = high = float(np.quantile(distances, recall))
        while not meets_recall(high):
            low, high = high, 2 * high
        while low * _WIDTH_PRECISION < high < inf:
            mid = sqrt(low) * sqrt(high)
            low, high = (low, mid) if meets_recall(mid) else (mid, high)
        return replace(self, width=high)

    def sized_for(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
        sample: np.ndarray,
        count: int,
    ) -> HashTables:
        """Like `fitted_to`, but also add projections and probes while the estimated cost falls.

        Probe cost is independent of dataset size, whereas the candidates per query grow with it.
        Their number is estimated from a ``sample`` of the dataset's ``count`` vectors.
        """

        def estimate_probe_cost(tables: HashTables) -> int:
            return _PROBE_COST * tables.tables * tables.probes

        @cache
        def estimate_cost(tables: HashTables) -> float:
            return estimate_probe_cost(tables) + count * tables.meetings_per_pair(
                queries, sample
            )

        best = self.fitted_to(queries, neighbours, recall)
        while estimate_cost(best) > 2 * estimate_probe_cost(best):
            refined = replace(
                best, projections=best.projections + _PROJECTION_INCREMENT
            )
            configs = refined, replace(refined, probes=2 * refined.probes)
            refined = min(
                (config.fitted_to(queries, neighbours, recall) for config in configs),
                key=estimate_cost,
            )
            if estimate_cost(refined) > (1 - _MIN_COST_REDUCTION) * estimate_cost(best):
                break
            best = refined
        return best

    def meetings_per_pair(self, queries: np.ndarray, vectors: np.ndarray) -> float:
        """Return the mean number of tables in which a query probes a vector's bucket."""
        collisions = 0
        for table in range(self.tables):
            bucket_ids = np.sort(self.buckets(vectors, table))
            probed = self.probe_sequence(queries, table)
            collisions += np.sum(
                bucket_ids.searchsorted(probed, "right")
                - bucket_ids.searchsorted(probed)
            )
        return collisions / (len(queries) * len(vectors))

    def reach(self, probability: float) -> float:
        """Estimate the search radius within which a vector is found with the given ``probability``.

        Gaussian projections are rotation-invariant, so the estimate can use random vectors.
        """
        if not self.projections:
            return inf
        rng = np.random.default_rng(self.seed)
        queries = rng.standard_normal((_TRIALS, self.dimension))
        directions = rng.standard_normal((_TRIALS, 1, _TRIALS, self.dimension))
        directions /= np.linalg.norm(directions, axis=-1, keepdims=True)
        neighbours = queries[:, None, None] + _DISTANCE_GRID[:, None, None] * directions
        unit_tables = replace(self, width=1.0)
        found = unit_tables._are_found(
            queries, neighbours.reshape(_TRIALS, -1, self.dimension)
        )
        hit_rates = found.reshape(neighbours.shape[:-1]).mean(axis=(0, 2))
        radii = _DISTANCE_GRID[np.minimum.accumulate(hit_rates) >= probability]
        return self.width * float(radii.max(initial=_DISTANCE_GRID[0]))

    def _are_found(self, queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        found = np.zeros(neighbours.shape[:2], bool)
        for table in range(self.tables):
            bucket_ids = self.buckets(np.concatenate(neighbours), table).reshape(
                found.shape
            )
            probed = self.probe_sequence(queries, table)
            found |= (bucket_ids[:, :, None] == probed[:, None, :]).any(axis=2)
        return found

    def _slots(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's slot index and fractional offset within the slot, per projection."""
        rng = np.random.default_rng([self.seed, table])
        directions = rng.standard_normal((self.dimension, self.projections))
        projected = vectors @ directions / self.width + rng.random(self.projections)
        projected = np.clip(np.nan_to_num(projected), -_SLOT_LIMIT, _SLOT_LIMIT)
        slots = np.floor(projected)
        return slots.astype(np.int64), projected - slots
