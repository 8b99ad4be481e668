"""Word tokenization, hashing and n-grams, computed directly on Arrow string buffers.

Null texts are treated as empty strings.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions import arrays

SPACE = ord(" ")

# Constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Second-to-last UTF-8 byte of every non-ASCII whitespace character and of the space marker U+2581.
_MAY_BE_BLANK = np.isin(np.arange(256), (0x80, 0x81, 0x96, 0x9A, 0xC2))


def _make_separator_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Byte translation tables that map word separators to spaces.
AS_WRITTEN = _make_separator_table(string.whitespace)
ASCII_LOWERED = AS_WRITTEN.lower()
ALPHANUMERIC = _make_separator_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)
ALPHABETIC = _make_separator_table(
    "".join(c for c in map(chr, range(128)) if not c.isalpha())
)


class Words(NamedTuple):
    """The words of a batch of texts, concatenated with one space after each word."""

    data: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mixed(blocks[starts] & _FIRST_BYTES.take(ends - starts, mode="clip"))

        starts, ends = self.bounds[:-1], self.bounds[1:]
        hashes = hash_blocks(starts, ends)
        long_idx = np.flatnonzero(ends - starts > 8)
        extra_blocks = (ends[long_idx] - starts[long_idx] - 1) // 8
        block_offsets = 8 * arrays.concat_ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        tail_hashes = hash_blocks(
            np.repeat(starts[long_idx], extra_blocks) + block_offsets,
            np.repeat(ends[long_idx], extra_blocks),
        )
        tail_hashes = mixed(tail_hashes + block_offsets.view(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, np.cumsum(extra_blocks) - extra_blocks
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share an id only if their bytes are equal."""
        return strings(self.data, self.bounds).dictionary_encode().indices.to_numpy()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `size`-word window within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return owners(window_counts), arrays.concat_ranges(self.firsts, window_counts)

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range [start, end), including the trailing space."""
        data = self.data.tobytes()
        byte_ranges = zip(self.bounds[starts].tolist(), self.bounds[ends].tolist())
        return [data[start:end] for start, end in byte_ranges]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their start offsets, plus the final end offset."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of `buffers`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the length of each text. Texts must not be null."""
    utf32 = buffers(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<i4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def from_space_delimited(data: np.ndarray, counts: np.ndarray) -> Words:
    """Build `Words` from bytes that already have exactly one space after each word."""
    return Words(data, np.append(0, np.flatnonzero(data == SPACE) + 1), counts)


def split(texts: pa.Array, translation: bytes = AS_WRITTEN) -> Words:
    """Apply the byte `translation` table and split the texts into words on spaces."""
    data, offsets = buffers(pc.binary_join_element_wise(texts.fill_null(""), "", " "))
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    is_space = data == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    words = from_space_delimited(data[~is_extra_space], offsets)
    return words._replace(counts=np.diff(np.searchsorted(words.bounds, offsets)))


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace Latin-1 symbols and general punctuation with spaces."""
    data, offsets = buffers(pc.utf8_lower(texts))
    data = data.copy()
    symbol_pos = np.flatnonzero(data == 0xC2)
    punct_pos = np.flatnonzero((data | 1) == 0xE3)
    punct_pos = punct_pos[data[punct_pos + 1] == 0x80]
    data[
        np.concatenate(
            (symbol_pos, symbol_pos + 1, punct_pos, punct_pos + 1, punct_pos + 2)
        )
    ] = SPACE
    return strings(data, offsets)


def split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts wherever a space or a line feed follows a visible character.

    No subword token crosses such a boundary. Returns the dictionary-encoded segments and each
    text's offset into them.
    """
    data, offsets = buffers(texts)
    space_pos = np.flatnonzero((data == SPACE) | (data == ord("\n")))
    prev_byte = data.take(space_pos - 1, mode="clip")
    second_prev_byte = data.take(space_pos - 2, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_pos] = (prev_byte > SPACE) & (
        (prev_byte < 0x80) | ~_MAY_BE_BLANK[second_prev_byte]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    numbers = numbers + _GOLDEN
    for shift, multiplier in zip((30, 27), _MIXERS):
        numbers ^= numbers >> shift
        numbers *= multiplier
    return numbers ^ numbers >> 31


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of `size` hashes into one n-gram hash."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count] * _GOLDEN
    for offset in range(1, size):
        ngram_hashes += hashes[offset : offset + count]
        ngram_hashes *= _GOLDEN
    return ngram_hashes


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def count_cells(
    cells: np.ndarray, rows: int, column_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count cells encoded as `row << column_bits | column`.

    Returns the column indices, counts and row offsets in CSR layout.
    """
    cells = np.sort(cells)
    starts = arrays.find_run_starts(cells)
    unique_cells = cells[starts].astype(np.int64)
    offsets = np.searchsorted(unique_cells, np.arange(rows + 1) << column_bits)
    return (
        unique_cells & (1 << column_bits) - 1,
        np.diff(starts, append=len(cells)),
        offsets,
    )
