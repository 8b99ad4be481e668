"""An inverted index of BM25 weights, searched with block-max WAND (Ding and Suel, 2011).

The search is vectorized: all queries in a batch advance their cursors in lockstep, so each step
takes a few array operations regardless of the number of queries.
"""

from __future__ import annotations

import numpy as np

from tastemill.functions import arrays
from tastemill.llm.words import owners

# Standard values of the BM25 parameters k1 and b.
SATURATION = 1.2
LENGTH_EFFECT = 0.75

BLOCK_POSTINGS = 32

# Weights are scaled so that every item's threshold equals this value, then rounded up to integers.
_THRESHOLD = 1 << 20


def compute_term_weights(
    term_frequency: np.ndarray,
    holders: np.ndarray,
    relative_length: np.ndarray,
    items: int,
) -> np.ndarray:
    """Compute BM25 posting weights, given document frequency `holders` and corpus size `items`."""
    idf = np.log1p((items - holders + 0.5) / (holders + 0.5))
    length_norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * relative_length)
    return idf * term_frequency * (SATURATION + 1) / (term_frequency + length_norm)


class BlockMaxIndex:
    """Posting lists over zero-based term and item IDs, with a score threshold for each item."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        self.thresholds = thresholds
        self.end = len(thresholds)
        impacts = np.ceil(weights / thresholds[items] * _THRESHOLD).astype(np.int64)
        # Terminate each posting list with a zero-weight sentinel whose item ID is `end`.
        sentinels = np.arange(terms.max(initial=-1) + 1) << 32 | self.end
        keys = np.concatenate((terms << 32 | items, sentinels))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.impacts = np.append(impacts, np.zeros_like(sentinels))[order]
        self.items = self.keys & 0xFFFFFFFF
        positions = arrays.places(self.keys >> 32)
        block_starts = np.flatnonzero(positions % BLOCK_POSTINGS == 0)
        self.term_max = np.maximum.reduceat(
            self.impacts, np.flatnonzero(positions == 0)
        )
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_last = np.maximum.reduceat(self.keys, block_starts)

    def search(self, queries: np.ndarray, terms: np.ndarray) -> arrays.ColumnArrays:
        """Return the query, item and score of every match that reaches the item's threshold.

        `queries` and `terms` are parallel arrays listing the distinct terms of each query.
        """
        cursors = self.keys.searchsorted(terms << 32)
        results = [(queries[:0], terms[:0], terms[:0])]
        while len(cursors):
            order = np.argsort(queries << 32 | self.items[cursors])
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            items = self.items[cursors]
            starts = arrays.find_run_starts(queries)
            query_idx = owners(np.diff(starts, append=len(queries)))

            # The pivot is the first item whose cumulative upper bound reaches the threshold.
            upper_bounds = self.term_max[terms]
            cumulative_bounds = np.cumsum(upper_bounds)
            cumulative_bounds -= (cumulative_bounds - upper_bounds)[starts][query_idx]
            pivots = np.minimum.reduceat(
                np.where(cumulative_bounds >= _THRESHOLD, items, self.end), starts
            )
            is_leading = items <= pivots[query_idx]

            # The blocks covering the pivot give a tighter bound, valid until one of them ends.
            blocks = self.block_last.searchsorted(terms << 32 | pivots[query_idx])
            is_candidate = (
                np.add.reduceat(self.block_max[blocks] * is_leading, starts)
                >= _THRESHOLD
            )
            boundaries = np.where(
                is_leading, (self.block_last[blocks] & 0xFFFFFFFF) + 1, items
            )

            is_aligned = items[starts] == pivots
            scores = np.add.reduceat(self.impacts[cursors] * is_leading, starts)
            hits = is_aligned & (scores >= _THRESHOLD)
            results.append((queries[starts[hits]], pivots[hits], scores[hits]))

            skip_targets = np.minimum.reduceat(boundaries, starts)
            targets = np.where(is_candidate, pivots + is_aligned, skip_targets).clip(
                max=self.end
            )
            cursors[is_leading] = self.keys.searchsorted(
                (terms << 32 | targets[query_idx])[is_leading]
            )
            is_active = self.items[cursors] < self.end
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
        queries, items, scores = map(np.concatenate, zip(*results))
        return queries, items, scores * self.thresholds[items] / _THRESHOLD
