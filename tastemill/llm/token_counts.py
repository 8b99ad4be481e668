"""Token counting for SentencePiece BPE models, with merges vectorized across pre-tokens.

The distinct pre-tokens in a chunk of texts are concatenated into one array. Each round merges the
lowest-ranked pair of every pre-token. Pre-tokens with no mergeable pair drop out, and their
remaining symbol count is recorded.

Each round is linear in the sequence length, so long pre-tokens are first split between characters
that are not adjacent in any piece, since no merge can cross such a boundary. The `sentencepiece`
package is only used to load and validate the model.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tastemill.llm import words
from tastemill.llm.frames import chunk_by_bytes, make_text_udf

# Bytes of text per batch. Pre-tokens are deduplicated within a batch, so each is merged only once.
BATCH_BYTES = 12 << 20

# Pre-tokens with up to this many symbols finish in a few rounds and are not worth splitting.
WHOLE_SYMBOLS = 24

# Unsplittable sequences longer than this use a heap, because vectorized rounds would be quadratic.
LOCKSTEP_SYMBOLS = 512

_SPACE_MARK = "▁"
_PROBES = [
    "",
    "  Unbelievably  ﬁne,\tCafé\r\n\n2024 <s> \U0001f9a4 internationalization ",
]


class PieceModel:
    """Vocabulary and merge tables of a BPE model with byte fallback and no input normalization.

    The model file is read on the driver, and the lookup tables are serialized with the tasks.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        model_ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in reserved_checks)
        ]
        piece_ids = {
            model.id_to_piece(model_id): idx for idx, model_id in enumerate(model_ids)
        }
        if any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) or "\n" in piece[1:]
            for piece in piece_ids
        ):
            raise ValueError("pieces that span several words are not supported")

        # Sentinel id for an unknown character, an unmergeable pair or the end of a pre-token.
        self.none = len(piece_ids)
        _, ranks = np.unique(
            [-model.get_score(n) for n in model_ids], return_inverse=True
        )
        self.rank = np.append(ranks, self.none)
        char_ids = {
            ord(piece): idx for piece, idx in piece_ids.items() if len(piece) == 1
        }
        char_ids[words.SPACE] = piece_ids[_SPACE_MARK]
        merges = {
            piece_ids[piece[:split]] << 32 | piece_ids[piece[split:]]: idx
            for piece, idx in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        adjacent = {
            piece_ids.get(a, -1) << 32 | piece_ids.get(b, -1)
            for piece in piece_ids
            for a, b in pairwise(piece)
        }
        self.adjacent = pd.Index(sorted(adjacent))
        self.letters = pd.Index(list(char_ids))
        self.pairs = pd.Index(list(merges))
        self.of_letter = np.array([*char_ids.values(), self.none])
        self.of_pair = np.array([*merges.values(), self.none])
        if self.count(pa.array(_PROBES)).to_pylist() != [
            len(model.encode(p)) for p in _PROBES
        ]:
            raise ValueError(
                "only BPE models with byte fallback and no normalizer are supported"
            )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.of_pair[self.pairs.get_indexer(left << 32 | right)]

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's symbol count after all merges. Rank ties go to the leftmost pair."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        symbols = np.insert(symbols, np.cumsum(lengths), self.none)
        merged = self._merged(symbols, np.roll(symbols, -1))
        while len(active):
            widths = counts[active] + 1
            priorities = self.rank[merged] << 32 | np.arange(len(merged))
            best_pos = (
                np.minimum.reduceat(priorities, np.cumsum(widths) - widths) & 0xFFFFFFFF
            )
            has_pair = merged[best_pos] != self.none
            pos, active = best_pos[has_pair], active[has_pair]
            counts[active] -= 1
            symbols[pos] = merged[pos]
            merged[pos - 1] = self._merged(symbols[pos - 1], symbols[pos])
            merged[pos] = self._merged(symbols[pos], symbols[pos + 2])
            keep_mask = np.repeat(has_pair, widths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            merged = merged[keep_mask]
        return counts

    def _survivors_of_long(self, sequence: np.ndarray) -> int:
        """Compute `_survivors` for one sequence using a heap, with the same merge order."""
        symbols = [self.none, *sequence.tolist(), self.none]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap, count = [], len(sequence)

        def push_pair(pos: int) -> None:
            if (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in self.pairs:
                merged = self.of_pair.item(self.pairs.get_loc(pair))
                heapq.heappush(heap, (self.rank.item(merged), pos, pair, merged))

        for pos in range(1, count):
            push_pair(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            if symbols[pos] << 32 | symbols[right := next_pos[pos]] == pair:
                symbols[pos], symbols[right] = merged, self.none
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                count -= 1
                push_pair(prev_pos[pos])
                push_pair(pos)
        return count

    def _part_starts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return part start offsets, splitting long sequences at boundaries no merge can cross."""
        is_start = np.zeros(len(symbols), bool)
        is_long = np.repeat(lengths > WHOLE_SYMBOLS, lengths)
        pair_keys = np.roll(symbols, 1)[is_long] << 32 | symbols[is_long]
        is_start[is_long] = self.adjacent.get_indexer(pair_keys) < 0
        is_start[np.cumsum(lengths) - lengths] = True
        return np.flatnonzero(is_start)

    def _count_parts(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        lengths = np.diff(starts, append=len(symbols))
        counts = np.zeros_like(lengths)
        is_short = lengths <= LOCKSTEP_SYMBOLS
        counts[is_short] = self._survivors(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for idx in np.flatnonzero(~is_short):
            counts[idx] = self._survivors_of_long(
                symbols[starts[idx] : starts[idx] + lengths[idx]]
            )
        return counts

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points, lengths = words.to_code_points(pre_tokens)
        symbols = self.of_letter[self.letters.get_indexer(code_points.astype(np.int64))]
        starts = self._part_starts(symbols, lengths)
        ends = np.cumsum(lengths)
        first_parts = starts.searchsorted(ends - lengths)
        counts = np.add.reduceat(self._count_parts(symbols, starts), first_parts)
        # Byte fallback: an unknown character was counted once but needs one token per UTF-8 byte.
        unknown_pos = np.flatnonzero(symbols == self.none)
        extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown_pos], "right"
        )
        np.add.at(counts, ends.searchsorted(unknown_pos, "right"), extra_bytes)
        return counts

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
        pre_tokens, offsets = words.split_segments(prefixed)
        distinct = pre_tokens.dictionary
        counts = np.zeros(len(distinct), np.int64)
        for chunk in chunk_by_bytes(distinct):
            counts[chunk] = self._count_pre_tokens(distinct[chunk])
        cumulative_counts = np.append(
            0, np.cumsum(counts[pre_tokens.indices.to_numpy()])
        )
        return pa.array(np.diff(cumulative_counts[offsets]))


def count_tokens(
    docs: DataFrame, model: PieceModel, *, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each untruncated text, without a shuffle.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text. Null
    and empty texts have zero tokens. Duplicate rows are counted independently. Empty input produces
    empty output, and other columns pass through unless an output column has the same name.
    """
    count_udf = make_text_udf(model.count, "bigint", BATCH_BYTES)
    return docs.withColumn("n_tokens", count_udf(make_valid_utf8(text)))
