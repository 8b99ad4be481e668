"""Compressed posting lists with Block-Max MaxScore search (Chakrabarti et al., 2011).

A query's posting lists are sorted by their maximum score contribution. The lowest-scoring lists,
which together cannot reach the query's current k-th best score, are non-essential; only the
essential lists generate candidates. Each candidate is then looked up in the non-essential lists in
descending order of maximum score. It is pruned as soon as the maximum of the block that would
contain it is too low, without decompressing that block.

A shard's documents are processed one window at a time, vectorized across queries. Documents are
numbered from longest to shortest, so the last one in a block has the smallest length normalization.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastemill.functions import arrays
from tastemill.llm import words

BLOCK_POSTINGS = 64

# Skip entry, readable without decompressing the block: last document, maximum term frequency, size
# in bytes and number of postings.
_SKIP = np.dtype(
    [("last", "<u4"), ("most", "<u4"), ("bytes", "<u2"), ("postings", "u1")]
)

# Initial and maximum window size, in documents.
_FIRST_WINDOW, _WIDEST_WINDOW = 64, 1024

# Fraction of a candidate's remaining lists evaluated per step, so long queries need few steps.
_LISTS_PER_STEP = 1 / 32

_DOCUMENT = 0xFFFFFFFF


def _encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint bytes (seven data bits plus a continuation bit) and each number's byte size."""
    sizes = 1 + sum((numbers >= 1 << bits).view(np.uint8) for bits in range(7, 31, 7))
    data = np.empty(sizes.sum(), np.uint8)
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    while len(offsets):
        has_more = numbers > 0x7F
        data[offsets] = numbers & 0x7F | has_more.view(np.uint8) << 7
        offsets, numbers = offsets[has_more] + 1, numbers[has_more] >> 7
    return data, sizes


def _decode_varints(data: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.flatnonzero(data <= 0x7F), prepend=-1)
    shifted = (data & 0x7F).astype(np.int64) << 7 * arrays.concat_ranges(
        np.zeros_like(sizes), sizes
    )
    return np.add.reduceat(shifted, np.cumsum(sizes) - sizes)


def compress(
    terms: np.ndarray, documents: np.ndarray, term_freqs: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compress sorted postings into per-term document frequencies (`holders`), `skips` and `blocks`."""
    list_starts = arrays.find_run_starts(terms)
    block_starts = np.flatnonzero(arrays.places(terms) % BLOCK_POSTINGS == 0)
    gaps = np.diff(documents, prepend=documents[:1])
    gaps[list_starts] = 0
    data, sizes = _encode_varints(np.column_stack((gaps, term_freqs)).ravel())
    skips = np.empty(len(block_starts), _SKIP)
    skips["last"] = np.maximum.reduceat(documents, block_starts)
    skips["most"] = np.maximum.reduceat(term_freqs, block_starts)
    skips["bytes"] = np.add.reduceat(sizes, 2 * block_starts, dtype=np.uint16)
    skips["postings"] = np.diff(block_starts, append=len(terms))
    block_offsets = np.append(block_starts.searchsorted(list_starts), len(block_starts))
    byte_offsets = np.append(0, np.cumsum(skips["bytes"], dtype=np.int64))
    return {
        "holders": np.diff(list_starts, append=len(terms)),
        "skips": words.strings(
            skips.view(np.uint8), block_offsets * _SKIP.itemsize
        ).view(pa.binary()),
        "blocks": words.strings(data, byte_offsets[block_offsets]).view(pa.binary()),
    }


def compute_impact(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
    """Return the saturated term frequency in millionths, given `length_norms` in thousandths."""
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


class PostingLists:
    """A subset of one shard's posting lists, indexed from 0. Blocks are decompressed lazily."""

    def __init__(self, table: pa.Table, length_norms: np.ndarray) -> None:
        skips, skip_offsets = words.buffers(table["skips"].combine_chunks())
        last_docs, max_term_freqs, self._bytes, self._sizes = (
            skips.view(_SKIP)[name].astype(np.int64) for name in _SKIP.names
        )
        self._data = words.buffers(table["blocks"].combine_chunks())[0]
        self._damping = length_norms
        self._first_byte = np.cumsum(self._bytes) - self._bytes
        self._first_posting = np.cumsum(self._sizes) - self._sizes
        self._edges = skip_offsets // _SKIP.itemsize
        self._last_keys = words.owners(np.diff(self._edges)) << 32 | last_docs
        self._block_max = compute_impact(max_term_freqs, length_norms[last_docs])
        self.list_max = np.maximum.reduceat(self._block_max, self._edges[:-1])
        self.is_decompressed = np.zeros(len(last_docs), bool)
        # Postings use their block's last key until it is decompressed, which keeps the keys sorted.
        self._keys = np.repeat(self._last_keys, self._sizes)
        self._impacts = np.zeros(len(self._keys), np.int64)

    def _decompress(self, blocks: np.ndarray) -> None:
        blocks = arrays.distinct(blocks[~self.is_decompressed[blocks]])
        if not len(blocks):
            return
        data = self._data[
            arrays.concat_ranges(self._first_byte[blocks], self._bytes[blocks])
        ]
        gaps, term_freqs = _decode_varints(data).reshape(-1, 2).T
        sizes = self._sizes[blocks]
        cumulative_gaps = np.cumsum(gaps)
        indices = arrays.concat_ranges(self._first_posting[blocks], sizes)
        self._keys[indices] -= (
            np.repeat(cumulative_gaps[np.cumsum(sizes) - 1], sizes) - cumulative_gaps
        )
        self._impacts[indices] = compute_impact(
            term_freqs, self._damping[self._keys[indices] & _DOCUMENT]
        )
        self.is_decompressed[blocks] = True

    def between(
        self, list_ids: np.ndarray, start: int, end: int
    ) -> arrays.ColumnArrays:
        """Return (index into `list_ids`, document, impact) for postings of documents in [start, end)."""
        min_keys = list_ids << 32 | start
        max_keys = list_ids << 32 | end - 1
        starts = self._last_keys.searchsorted(min_keys)
        ends = np.minimum(
            self._last_keys.searchsorted(max_keys) + 1, self._edges[list_ids + 1]
        )
        self._decompress(arrays.concat_ranges(starts, ends - starts))
        starts = self._keys.searchsorted(min_keys)
        counts = self._keys.searchsorted(max_keys, "right") - starts
        indices = arrays.concat_ranges(starts, counts)
        return (
            words.owners(counts),
            self._keys[indices] & _DOCUMENT,
            self._impacts[indices],
        )

    def _blocks_of(
        self, list_ids: np.ndarray, documents: np.ndarray
    ) -> arrays.ColumnArrays:
        blocks = self._last_keys.searchsorted(list_ids << 32 | documents)
        return blocks, blocks < self._edges[list_ids + 1]

    def bounds(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the maximum impact of the block that would contain each (list, document) pair."""
        blocks, exists = self._blocks_of(list_ids, documents)
        return self._block_max.take(blocks, mode="clip") * exists

    def impacts(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the impact of each (list, document) pair, or 0 if it has no posting."""
        blocks, exists = self._blocks_of(list_ids, documents)
        self._decompress(blocks[exists])
        keys = list_ids << 32 | documents
        indices = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        return self._impacts[indices] * (self._keys[indices] == keys)


class TopKHeaps:
    """Tracks the top-k (query, document ID, score) rows in `best` and score thresholds in `floors`."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.k = k
        self.floors = np.ones(num_queries, np.int64)
        self.best = (np.empty(0, np.int64),) * 3

    def offer(self, *rows: np.ndarray) -> None:
        """Merge in `rows` and keep the top `k` scores per query, breaking ties by lowest ID."""
        query, doc_id, score = map(np.concatenate, zip(self.best, rows))
        order = np.lexsort((doc_id, -score, query))
        rank = arrays.places(query[order])
        top_k = order[rank < self.k]
        kth_best = order[rank == self.k - 1]
        self.best = query[top_k], doc_id[top_k], score[top_k]
        self.floors[query[kth_best]] = score[kth_best]


class _Cursors:
    """Each query's posting lists, in ascending order of maximum score (`most`).

    `weaker` holds the sum of the maximum scores of the preceding lists in the same query.
    """

    def __init__(
        self,
        postings: PostingLists,
        queries: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        order = np.lexsort((weights * postings.list_max[list_ids], queries))
        self.postings = postings
        self.queries = queries[order]
        self.lists = list_ids[order]
        self.weights = weights[order]
        self.most = self.weights * postings.list_max[self.lists]
        prefix_sums = np.cumsum(self.most) - self.most
        self.weaker = prefix_sums - prefix_sums[self.queries.searchsorted(self.queries)]

    def candidates(
        self, thresholds: np.ndarray, start: int, end: int
    ) -> arrays.ColumnArrays:
        """Return each candidate's query, document, essential-list score and non-essential list count."""
        is_essential = self.weaker + self.most >= thresholds[self.queries]
        essential = np.flatnonzero(is_essential)
        list_index, document, impacts = self.postings.between(
            self.lists[essential], start, end
        )
        scores = np.zeros((len(thresholds), end - start), np.int64)
        flat_indices = (
            self.queries[essential][list_index] * (end - start) + document - start
        )
        np.add.at(
            scores.ravel(), flat_indices, self.weights[essential][list_index] * impacts
        )
        query, doc_offset = np.nonzero(scores)
        non_essential_counts = np.bincount(
            self.queries[~is_essential], minlength=len(thresholds)
        )
        return (
            query,
            start + doc_offset,
            scores[query, doc_offset],
            non_essential_counts[query],
        )

    def _sums(
        self,
        score_fn,
        first_cursor: np.ndarray,
        count: np.ndarray,
        documents: np.ndarray,
    ):
        """Return each document's weighted sum of `score_fn` over `count` cursors from `first_cursor`."""
        indices = arrays.concat_ranges(first_cursor, count)
        values = self.weights[indices] * score_fn(
            self.lists[indices], np.repeat(documents, count)
        )
        return np.add.reduceat(values, np.cumsum(count) - count)

    def survivors(
        self, thresholds: np.ndarray, start: int, end: int
    ) -> arrays.ColumnArrays:
        """Return (query, document, score) for documents in [start, end) that meet a query's threshold."""
        query, document, score, remaining_lists = self.candidates(
            thresholds, start, end
        )
        query_start = self.queries.searchsorted(query)
        active = np.flatnonzero(remaining_lists)
        while len(active):
            count = np.ceil(remaining_lists[active] * _LISTS_PER_STEP).astype(np.int64)
            first_cursor = query_start[active] + remaining_lists[active] - count
            upper_bound = self._sums(
                self.postings.bounds, first_cursor, count, document[active]
            )
            is_competitive = (
                score[active] + upper_bound + self.weaker[first_cursor]
                >= thresholds[query[active]]
            )
            active = active[is_competitive]
            first_cursor = first_cursor[is_competitive]
            count = count[is_competitive]
            score[active] += self._sums(
                self.postings.impacts, first_cursor, count, document[active]
            )
            remaining_lists[active] -= count
            active = active[remaining_lists[active] > 0]
        meets_threshold = score >= thresholds[query]
        return query[meets_threshold], document[meets_threshold], score[meets_threshold]


def search_shard(
    postings: PostingLists,
    doc_ids: np.ndarray,
    terms: arrays.ColumnArrays,
    heaps: TopKHeaps,
) -> None:
    """Search a shard and update `heaps` in place. `terms` holds query, list ID and weight arrays."""
    cursors = _Cursors(postings, *terms)
    start = 0
    window_size = _FIRST_WINDOW
    while start < len(doc_ids):
        query, document, score = cursors.survivors(
            heaps.floors, start, start + window_size
        )
        heaps.offer(query, doc_ids[document], score)
        start = start + window_size
        window_size = min(2 * window_size, _WIDEST_WINDOW)
