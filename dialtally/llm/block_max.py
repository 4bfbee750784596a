"""Exact nearest neighbours of sparse vectors via a block-max inverted index (Ding and Suel, 2011).

Posting lists are split into blocks at the same vector boundaries, and each block stores its maximum
weight. This gives an upper bound on a query's score in every block. Blocks are scored in descending
order of their bound, stopping once the bound falls below the k-th best score.
"""

from __future__ import annotations

import numpy as np

from dialtally.llm.texts import concat_ranges

BLOCK = 64

# Scores are rounded so that sums differing only by floating-point error count as ties.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index over ``(vector_id, term, weight)`` entries. Weights must be positive."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ):
        # Cluster vectors by their highest-weighted term to keep the other blocks' bounds low. The
        # most frequent term is the least discriminative, so it is ranked last.
        is_most_frequent = terms == np.bincount(terms, minlength=1).argmax()
        by_weight = np.lexsort((-weights, is_most_frequent, vector_ids))
        unique_ids, first_indices = np.unique(vector_ids[by_weight], return_index=True)
        top_entries = by_weight[first_indices]
        order = np.lexsort((-weights[top_entries], terms[top_entries]))
        self._numbers = unique_ids[order]
        positions = np.argsort(order)[np.searchsorted(unique_ids, vector_ids)]

        n_blocks = -(-len(unique_ids) // BLOCK)
        postings = np.lexsort((positions, terms))
        self._seats = positions[postings]
        self._weights = weights[postings]
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima, (terms, positions // BLOCK), weights)
        self._sizes = np.zeros((n_terms, n_blocks), np.int32)
        np.add.at(self._sizes, (terms, positions // BLOCK), 1)
        self._starts = (
            self._sizes.cumsum(dtype=np.int32).reshape(n_terms, n_blocks) - self._sizes
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores by positive inner product. Lower ids win ties."""
        bounds = weights @ self._maxima[terms]
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        ids, scores = np.empty(0, np.int64), np.empty(0)
        batch_size = 1
        while len(pending):
            batch_ids, batch_scores = self._score_blocks(
                terms, weights, pending[:batch_size]
            )
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending = pending[bounds[pending] >= scores[-1] - 10.0**-_DECIMALS]
        return ids, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[terms[:, None], blocks]
        postings = concat_ranges(
            self._starts[terms[:, None], blocks].ravel(), sizes.ravel()
        )
        positions, inverse = np.unique(self._seats[postings], return_inverse=True)
        products = self._weights[postings] * np.repeat(weights, sizes.sum(axis=1))
        return self._numbers[positions], np.bincount(inverse, products).round(_DECIMALS)
