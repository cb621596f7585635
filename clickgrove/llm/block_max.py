"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections import Counter

import numpy as np

from clickgrove.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 256

_QUERY_BATCH_SIZE = 256
# Bounds and block scores are matrix products and round differently from final scores, so prune with a safety margin.
_PRUNING_FACTOR = 1 - 1e-9


class BlockMaxIndex:
    """Index that groups postings into blocks of consecutive vectors and stores each term's maximum weight per block.

    Vector ``i`` is the ``i``-th segment of ``terms`` and ``weights``, of length ``sizes[i]``. Weights must be positive.
    """

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_terms: int
    ):
        self._terms = terms.astype(np.int32)
        self._weights = weights
        self._offsets = sizes_to_offsets(sizes)
        self._n_terms = n_terms
        self._n_blocks = len(sizes) // BLOCK_SIZE + 1
        self._earlier_copies = _earlier_copies(self._terms, weights, self._offsets)
        keys = terms.astype(np.int64) * self._n_blocks + np.repeat(
            np.arange(len(sizes)) // BLOCK_SIZE, sizes
        )
        order = np.argsort(keys)
        run_keys, run_starts = np.unique(keys[order], return_index=True)
        self._run_blocks = run_keys % self._n_blocks
        self._run_maxima = np.maximum.reduceat(weights[order], run_starts)
        self._term_offsets = np.searchsorted(
            run_keys // self._n_blocks, np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and scores of up to ``k`` vectors with the highest positive inner products. Lower IDs win ties."""
        return self.nearest_to_each(terms, weights, np.array([len(terms)]), k)[1:]

    def nearest_to_each(
        self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run ``nearest`` for many queries and return query IDs, vector IDs and scores, ordered by query.

        Queries use the same layout as the indexed vectors. They are scored against each block in batches, so terms
        present in every vector cost one matrix product rather than a postings scan per query.
        """
        offsets = sizes_to_offsets(sizes)
        nonempty_ids = np.flatnonzero(sizes)
        results = []
        for batch in np.split(
            nonempty_ids, range(_QUERY_BATCH_SIZE, len(nonempty_ids), _QUERY_BATCH_SIZE)
        ):
            entries = concat_ranges(offsets[batch], sizes[batch])
            queries = np.zeros((len(batch), self._n_terms))
            queries[np.repeat(np.arange(len(batch)), sizes[batch]), terms[entries]] = (
                weights[entries]
            )
            query_ids, vector_ids = self._contenders(queries, k)
            scores = self._products(queries, query_ids, vector_ids)
            order = np.lexsort((vector_ids, -scores, query_ids))
            top_k = order[positions_within_runs(query_ids[order]) < k]
            results.append((batch[query_ids[top_k]], vector_ids[top_k], scores[top_k]))
        return tuple(map(np.concatenate, zip(*results)))

    def _contenders(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, vector) pairs that reach the query's k-th best score, within tolerance.

        Each query scores the block with the highest upper bound first, then skips blocks that cannot reach its top k.
        """
        is_query_term = queries.any(axis=0)
        bounds = self._bounds(queries, np.flatnonzero(is_query_term))
        top_scores = np.zeros((len(queries), k))
        thresholds = np.full(len(queries), np.finfo(float).tiny)
        is_best_block = np.arange(self._n_blocks) == bounds.argmax(axis=1)[:, None]
        candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for pass_bounds in (bounds * is_best_block, bounds * ~is_best_block):
            for block in np.flatnonzero(
                (pass_bounds >= thresholds[:, None]).any(axis=0)
            ):
                query_ids = np.flatnonzero(pass_bounds[:, block] >= thresholds)
                vector_ids, terms, matrix = self._block(block, is_query_term, k)
                scores = queries[query_ids[:, None], terms] @ matrix
                competitive = np.flatnonzero(
                    scores.max(axis=1, initial=0) >= thresholds[query_ids]
                )
                query_ids = query_ids[competitive]
                scores = scores[competitive]
                top_scores[query_ids] = np.partition(
                    np.hstack([top_scores[query_ids], scores]), -k, axis=1
                )[:, -k:]
                thresholds[query_ids] = np.maximum(
                    thresholds[query_ids], top_scores[query_ids, 0] * _PRUNING_FACTOR
                )
                rows, columns = np.nonzero(scores >= thresholds[query_ids, None])
                candidates.append(
                    (query_ids[rows], vector_ids[columns], scores[rows, columns])
                )
        query_ids, vector_ids, scores = map(np.concatenate, zip(*candidates))
        meets_threshold = scores >= thresholds[query_ids]
        return query_ids[meets_threshold], vector_ids[meets_threshold]

    def _bounds(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return upper bounds on the inner products, with shape (queries, blocks)."""
        n_runs = self._term_offsets[terms + 1] - self._term_offsets[terms]
        runs = concat_ranges(self._term_offsets[terms], n_runs)
        maxima = np.zeros((len(terms), self._n_blocks))
        maxima[np.repeat(np.arange(len(terms)), n_runs), self._run_blocks[runs]] = (
            self._run_maxima[runs]
        )
        return queries[:, terms] @ maxima

    def _block(
        self, block: int, is_query_term: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's vector IDs, the query terms it contains, and a weight matrix of shape (terms, vectors).

        Vectors with at least ``k`` earlier duplicates are skipped because tie-breaking keeps them out of the top k.
        """
        start = block * BLOCK_SIZE
        vector_ids = start + np.flatnonzero(
            self._earlier_copies[start : start + BLOCK_SIZE] < k
        )
        vector_positions, postings = self._postings(vector_ids)
        block_terms = self._terms[postings]
        is_shared = np.zeros(self._n_terms, bool)
        is_shared[block_terms] = mask = is_query_term[block_terms]
        terms = np.flatnonzero(is_shared)
        matrix = np.zeros((len(terms), len(vector_ids)))
        matrix[np.cumsum(is_shared)[block_terms[mask]] - 1, vector_positions[mask]] = (
            self._weights[postings[mask]]
        )
        return vector_ids, terms, matrix

    def _products(
        self, queries: np.ndarray, query_ids: np.ndarray, vector_ids: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's inner product term by term, so that rounding does not depend on query batching."""
        scores = np.zeros(len(vector_ids))
        pairs = np.arange(len(vector_ids))
        postings = self._offsets[vector_ids]
        ends = self._offsets[vector_ids + 1]
        while len(pairs):
            scores[pairs] += (
                self._weights[postings]
                * queries[query_ids[pairs], self._terms[postings]]
            )
            has_next = postings + 1 < ends[pairs]
            pairs = pairs[has_next]
            postings = postings[has_next] + 1
        return scores

    def _postings(self, vector_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each posting of the given vectors, return its vector's position in ``vector_ids`` and its own index."""
        sizes = self._offsets[vector_ids + 1] - self._offsets[vector_ids]
        return np.repeat(np.arange(len(vector_ids)), sizes), concat_ranges(
            self._offsets[vector_ids], sizes
        )


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values. Input must be sorted ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _earlier_copies(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    seen = Counter()
    counts = np.zeros(len(offsets) - 1, np.int32)
    for vector_id, span in enumerate(map(slice, offsets, offsets[1:])):
        vector_key = terms[span].tobytes(), weights[span].tobytes()
        counts[vector_id] = seen[vector_key]
        seen[vector_key] += 1
    return counts
