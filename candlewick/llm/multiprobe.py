"""Multi-probe LSH with p-stable projections for maximum inner product search.

The hash functions follow Datar et al. (2004) and the probing sequence follows Lv et al. (2007).
Indexed vectors are scaled into the unit ball and mapped onto the unit sphere with an extra
coordinate (Neyshabur and Srebro, 2015), so the nearest neighbour has the largest inner product.
"""

from typing import NamedTuple

import numpy as np

from candlewick.llm.arrays import find_equal_runs, expand_ranges

TABLES = 12
PROJECTIONS = 10


class HashFamily(NamedTuple):
    """The hash functions for all tables, and the number of buckets a query probes per table."""

    dimensions: int
    max_norm: float
    width: float
    probes: int
    seed: int = 0

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys differ between tables."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        positions, multipliers = self._project(np.column_stack([scaled, extra_coord]))
        return _keys(positions, multipliers)

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most likely first."""
        unit_queries = queries / np.hypot.reduce(
            queries, axis=1, keepdims=True, initial=0
        )
        positions, multipliers = self._project(np.pad(unit_queries, [(0, 0), (0, 1)]))
        slot_offsets = positions % 1
        boundary_order = np.argsort(np.minimum(slot_offsets, 1 - slot_offsets), axis=2)
        key_deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -multipliers, multipliers), boundary_order, 2
        )
        return (
            _keys(positions, multipliers)[..., None]
            + key_deltas @ PERTURBATIONS[: self.probes].T
        )

    def _project(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return slot positions per table and projection, and the multipliers for bucket keys."""
        rng = np.random.default_rng(self.seed)
        shape = (TABLES, PROJECTIONS)
        directions = rng.standard_normal((self.dimensions + 1, TABLES * PROJECTIONS))
        positions = (points @ directions).reshape(-1, *shape) / self.width + rng.random(
            shape
        )
        return positions, rng.integers(-(2**63), 2**63, shape) | 1


class HashTables:
    """An LSH index over one shard of vectors, covering all hash tables."""

    def __init__(self, family: HashFamily, vectors: np.ndarray):
        keys = family.bucket_keys(vectors).ravel()
        order = np.argsort(keys)
        self._size = len(vectors)
        self._members = order // TABLES
        self._starts, self._counts = find_equal_runs(keys[order])
        self._keys = keys[order[self._starts]]

    def candidates(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the vectors in any probed bucket of any table."""
        indices = np.minimum(
            np.searchsorted(self._keys, probe_keys), len(self._keys) - 1
        )
        buckets = indices[self._keys[indices] == probe_keys]
        is_candidate = np.zeros(self._size, bool)
        is_candidate[
            self._members[expand_ranges(self._starts[buckets], self._counts[buckets])]
        ] = True
        return is_candidate


def tune_hash_family(
    queries: np.ndarray,
    neighbours: np.ndarray,
    max_norm: float,
    recall: float,
    seed: int = 0,
) -> HashFamily:
    """Find the smallest slot width, then the fewest probes, that reach ``recall`` on the pairs."""
    family = HashFamily(queries.shape[1], max_norm, 2.0**-6, len(PERTURBATIONS), seed)
    unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
    while True:
        hits = (
            family.probe_keys(unique_queries)[inverse]
            == family.bucket_keys(neighbours)[..., None]
        )
        cumulative_recall = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= recall:
            return family._replace(
                probes=int(np.searchsorted(cumulative_recall, recall)) + 1
            )
        family = family._replace(width=family.width * 1.2)


def _keys(positions: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash slot indices into bucket keys, with a large offset to avoid collisions across tables."""
    return ((np.floor(positions).astype(np.int64) + 2**31 - 1) * multipliers).sum(
        axis=2
    )


def _generate_perturbations(count: int) -> np.ndarray:
    """Return the ``count`` most likely perturbation vectors, starting with the zero vector.

    Column j is the projection whose slot boundary is the j-th nearest to the query: 1 crosses that
    boundary and -1 crosses the opposite one. The smaller the expected sum of squared distances to
    the crossed boundaries, the more likely the bucket is to contain a neighbour.
    """
    rank = np.arange(1, PROJECTIONS + 1)
    near_cost = rank * (rank + 1) / (4 * (PROJECTIONS + 1) * (PROJECTIONS + 2))
    far_cost = 1 - rank / (PROJECTIONS + 1) + near_cost
    deltas = np.indices([3] * PROJECTIONS).reshape(PROJECTIONS, -1).T - 1
    return deltas[
        np.argsort((deltas > 0) @ near_cost + (deltas < 0) @ far_cost, kind="stable")[
            :count
        ]
    ]


PERTURBATIONS = _generate_perturbations(64)
