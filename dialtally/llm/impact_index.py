"""Impact-ordered index of integer vectors with score-at-a-time search (Anh and Moffat, 2006).

Each dimension's postings are grouped into segments by quantised value. A segment's impact is its
value times the query weight, and segments are processed in tiers of decreasing absolute impact. A
vector's accumulator plus the maximum remaining impact in each dimension is an upper bound on its
score, while the exact scores of the current top k give a lower bound on the k-th score. The search
terminates early once these bounds prune all but a few candidates, which are then rescored exactly.
"""

from __future__ import annotations

import numpy as np

from dialtally.llm.texts import lengths_to_offsets, concat_ranges

# Quantised values range from -LEVELS to LEVELS.
LEVELS = 64

# A tier holds the segments whose impact is at least this fraction of the largest remaining impact.
_TIER = 0.5

# Stop pruning once at most this many candidates remain per requested result.
_POSSIBLE_PER_RESULT = 32

# Well above the relative rounding error of double-precision sums.
_ROUNDING_TOLERANCE = 1e-9

_LONG = np.iinfo(np.int64)


class ImpactIndex:
    """Inverted index over the rows of an integer matrix, identified by ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.postings_read = 0
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions].astype(float)
        self._largest = np.abs(values).max(initial=1.0)
        levels = (
            np.sign(values) * np.ceil(np.abs(values) / self._largest * LEVELS)
        ).astype(int)
        segments = dimensions * (2 * LEVELS + 1) + levels
        order = np.argsort(segments, kind="stable")
        self._rows = rows[order]
        self._sizes = np.unique(segments, return_counts=True)[1]
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._dimensions = dimensions[order][self._starts]
        self._lows = np.minimum.reduceat(values[order], self._starts)
        self._highs = np.maximum.reduceat(values[order], self._starts)

    def search(
        self, query: np.ndarray, k: int, without_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores by inner product, breaking ties by smallest id."""
        eligible = np.flatnonzero(self.ids != without_id)
        candidates = (
            self._possible_members(query, k, eligible)
            if len(eligible) > k
            else eligible
        )
        scores = self._exact(query, candidates)
        top_k = np.lexsort((self.ids[candidates], ~scores))[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        weights = query[self._dimensions].astype(float)
        impacts = weights * np.where(weights > 0, self._highs, self._lows)
        pending = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        tolerance = _ROUNDING_TOLERANCE * self._reach(query)
        accumulators = np.zeros(len(self.ids))
        while len(pending):
            magnitudes = np.abs(impacts[pending])
            tier, pending = np.split(
                pending, [np.count_nonzero(magnitudes >= _TIER * magnitudes[0])]
            )
            rows = self._rows[concat_ranges(self._starts[tier], self._sizes[tier])]
            contributions = np.repeat(impacts[tier], self._sizes[tier])
            accumulators += np.bincount(rows, contributions, len(accumulators))
            self.postings_read += len(rows)

            max_remaining = np.zeros(len(query))
            np.maximum.at(max_remaining, self._dimensions[pending], impacts[pending])
            upper_bounds = accumulators[candidates] + max_remaining.sum() + tolerance
            top_k = candidates[np.argpartition(upper_bounds, -k)[-k:]]
            lower_bound = self._exact(query, top_k).min()
            candidates = candidates[np.maximum(upper_bounds, _LONG.min) >= lower_bound]
            if len(candidates) <= _POSSIBLE_PER_RESULT * k:
                break
        return candidates

    def _exact(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self._reach(query) < _LONG.max / 2:
            return self.vectors[rows] @ query
        unclipped_scores = self.vectors[rows].astype(object) @ query.astype(object)
        return unclipped_scores.clip(_LONG.min, _LONG.max).astype(np.int64)

    def _reach(self, query: np.ndarray) -> float:
        """Return an upper bound on the absolute value of any score for the query."""
        return np.abs(query.astype(float)).sum() * self._largest
