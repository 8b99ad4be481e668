"""Tokenize a task's texts and count terms in batches of a few megabytes, comparing terms bytewise."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions import arrays
from tastemill.llm import words
from tastemill.llm.frames import ROW_BYTES, iter_text_chunks


class TokenizedBatch(NamedTuple):
    """A batch of dictionary-encoded texts.

    `rows` holds the non-text columns, `lengths` the term count of each text, and `terms` the
    distinct terms. `codes` holds the concatenated texts as indices into `terms`.
    """

    rows: pa.Table
    lengths: np.ndarray
    terms: pa.Array
    codes: np.ndarray

    def postings(self, order: np.ndarray) -> arrays.ColumnArrays:
        """Return term index, text index and term frequency arrays, sorted by term and text.

        Texts are numbered by their position in `order`.
        """
        keys = np.repeat(np.argsort(order), self.lengths)
        keys |= self.codes.astype(np.int64) << 32
        keys.sort()
        starts = arrays.find_run_starts(keys)
        term_freqs = np.diff(starts, append=len(keys))
        keys = keys[starts]
        return (
            (keys >> 32).astype(np.int32),
            keys.astype(np.int32),
            term_freqs.astype(np.int32),
        )


def _merged(parts: list[tuple[pa.RecordBatch, np.ndarray, pa.Array]]) -> TokenizedBatch:
    rows, lengths, token_strings = zip(*parts)
    encoded = pa.concat_arrays(token_strings).dictionary_encode()
    terms = pc.ascii_rtrim(encoded.dictionary, " ")
    codes = encoded.indices.to_numpy()
    return TokenizedBatch(
        pa.Table.from_batches(rows), np.concatenate(lengths), terms, codes
    )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], translation: bytes, target_bytes: int
) -> Iterator[TokenizedBatch]:
    """Tokenize the `text` column with `words.split`, yielding batches of about `target_bytes`.

    A text is never split across batches.
    """
    parts, buffered_bytes = [], 0
    for chunk, texts in iter_text_chunks(batches, target_bytes // 32 + 1):
        tokens = words.split(texts, translation)
        token_strings = words.strings(tokens.data, tokens.bounds)
        # take() copies the rows, so the source batch and its text buffers can be freed.
        rows = chunk.drop_columns("text").take(np.arange(chunk.num_rows))
        parts.append((rows, tokens.counts, token_strings))
        buffered_bytes += len(tokens.data) + ROW_BYTES * chunk.num_rows
        if buffered_bytes >= target_bytes:
            tokenized_batch = _merged(parts)
            parts = []
            buffered_bytes = 0
            yield tokenized_batch
    if parts:
        yield _merged(parts)
