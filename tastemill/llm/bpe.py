"""Byte-pair encoding (BPE) via one depth-first traversal of a trie of distinct words, and decoding.

Removing the last token of a text's encoding gives the encoding of the remaining prefix (Berglund
and van der Merwe, 2023). Each trie node therefore stores only the last token of its prefix, derived
from the last tokens of its ancestors, and a prefix shared by several words is encoded only once.

Normalization and pre-tokenization are delegated to the `tokenizers` package, so that the Unicode
tables match those used to train the vocabulary. The package is not used to apply merges.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from tastemill.functions import arrays
from tastemill.llm import words
from tastemill.llm.frames import chunk_by_bytes, make_text_udf, with_struct_fields

# Bytes of input text per trie. Larger values increase prefix sharing but use more memory.
TRIE_BYTES = 3 << 20

# Number of segments converted to Python objects at a time.
_STEP = 1 << 13

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

# In the trie, each special token is represented by a single code point, starting at this one.
_FIRST_SPECIAL_CODE_POINT = max(_CODE_POINT_TO_BYTE) + 1

# Latin, Greek and Cyrillic letters, no two of which combine under Unicode normalization.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

_NO_TOKEN = -1
_PROBE_TEXT = "It's  a camelCase Café,\n\n12 世界\xa0 (ends).\nHere?!\nΟΔΟΣ "


class Trie(NamedTuple):
    """A trie stored as its non-root nodes in depth-first order, plus each word's terminal node.

    Nodes are numbered from 1; the root is node 0.
    """

    depths: np.ndarray
    symbols: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of_sorted(cls, symbols: np.ndarray, lengths: np.ndarray) -> Trie:
        """Build a trie from sorted, distinct words, branching where consecutive words diverge."""
        lengths = lengths.astype(np.int32)
        ends = np.cumsum(lengths, dtype=np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        word_idx = np.repeat(positions[: len(lengths)], lengths)
        depths = positions + 1 - np.repeat(ends - lengths, lengths)
        prev_lengths = np.repeat(np.insert(lengths, 0, 0)[:-1], lengths)
        differs = (depths > prev_lengths) | (
            symbols != symbols[positions - prev_lengths]
        )
        is_new = np.maximum.accumulate(np.where(differs, word_idx, -1)) == word_idx
        return cls(
            depths[is_new], symbols[is_new], np.cumsum(is_new, dtype=np.int32)[ends - 1]
        )


class MergeTable:
    """BPE merge rules in rank order, given as (left, right, result) token IDs."""

    def __init__(
        self, merges: list[tuple[int, int, int]], vocabulary_size: int
    ) -> None:
        self.size = vocabulary_size
        self.result_of = {
            left * self.size + right: result for left, right, result in merges
        }
        self.rank = [-1] * self.size
        self.right_part = [_NO_TOKEN] * self.size
        self.length = [1] * self.size
        pending = {result for _, _, result in merges}
        for rank, (left, right, result) in enumerate(merges):
            if left in pending or right in pending or result not in pending:
                raise ValueError(
                    "every token must come from one merge of earlier tokens"
                )
            pending.remove(result)
            self.rank[result], self.right_part[result] = rank, right
            self.length[result] = self.length[left] + self.length[right]

    def _grown(self, prev_token: int, token: int) -> int:
        """Return the first merge result for `token` following `prev_token`, or `_NO_TOKEN`.

        As merges were applied, the preceding text ended in successively longer right parts of
        `prev_token`. One of them merges with `token` if that merge ranks ahead of the merge that
        produced the next longer part.
        """
        first_merge = _NO_TOKEN
        rank_limit = len(self.result_of)
        while prev_token != _NO_TOKEN:
            merged = self.result_of.get(prev_token * self.size + token)
            if merged is not None and self.rank[merged] < rank_limit:
                first_merge = merged
            rank_limit = self.rank[prev_token]
            prev_token = self.right_part[prev_token]
        return first_merge

    def _last_tokens(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's last token and a backpointer to the node ending the previous token."""
        vocabulary_size = self.size
        token_lengths = self.length
        merge_cache = {}
        tokens = array("i", [_NO_TOKEN])
        backpointers = array("i", [0])
        path = [0] * (trie.depths.max(initial=0) + 1)
        nodes = zip(memoryview(trie.depths), memoryview(trie.symbols))
        for node, (depth, token) in enumerate(nodes, 1):
            while ancestor := path[depth - token_lengths[token]]:
                pair_key = tokens[ancestor] * vocabulary_size + token
                if (merged := merge_cache.get(pair_key)) is None:
                    merged = merge_cache[pair_key] = self._grown(
                        tokens[ancestor], token
                    )
                if merged == _NO_TOKEN:
                    break
                token = merged
            path[depth] = node
            tokens.append(token)
            backpointers.append(ancestor)
        return np.asarray(tokens), np.asarray(backpointers)

    def encode(self, trie: Trie) -> pa.ListArray:
        """Return the tokens of each word in the trie by backtracking from its terminal node."""
        tokens, backpointers = self._last_tokens(trie)
        backtrace = [(np.arange(len(trie.word_ends)), trie.word_ends)]
        while (nodes := backpointers[backtrace[-1][1]]).any():
            backtrace.append((backtrace[-1][0][nodes > 0], nodes[nodes > 0]))
        word_idx, nodes = map(np.concatenate, zip(*reversed(backtrace)))
        ordered_nodes = nodes[np.argsort(word_idx, kind="stable")]
        return arrays.to_list_array(tokens[ordered_nodes], np.bincount(word_idx))


def _concat_selected_lists(
    lists: pa.ListArray, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at `indices` and concatenate those between consecutive `offsets`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    special_tokens = spec["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if any(model.get(option) for option in unsupported_options):
        raise ValueError(f"the model options {unsupported_options} are not supported")
    if any(
        token[flag] or re.search(r"\s", token["content"])
        for token in special_tokens
        for flag in unsupported_flags
    ):
        raise ValueError(
            "special tokens must be matched literally and hold no white space"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level decoder, or none, is supported")


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE tokenizer file in the `tokenizers` format.

    The file is read on the driver, and its lookup tables are serialized with the tasks. Empty input
    produces empty output, and other columns pass through unless a result column has the same name.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        model = spec["model"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        vocab = model["vocab"] | special_tokens
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        vocabulary_size = max(vocab.values()) + 1
        self.merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs],
            vocabulary_size,
        )

        # Token ID by code point: row 0 applies inside a word, and row 1 at the end of a word.
        self.symbols = np.zeros(
            (2, _FIRST_SPECIAL_CODE_POINT + len(special_tokens)), np.int32
        )
        for row, suffix in zip(self.symbols, ("", model["end_of_word_suffix"] or "")):
            row[list(_CODE_POINT_TO_BYTE)] = [
                vocab[chr(code_point) + suffix] for code_point in _CODE_POINT_TO_BYTE
            ]
            row[_FIRST_SPECIAL_CODE_POINT:] = list(special_tokens.values())
        self.special_letters = {
            text: chr(code_point)
            for code_point, text in enumerate(special_tokens, _FIRST_SPECIAL_CODE_POINT)
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self.special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        tokenizer = Tokenizer.from_file(path)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        letter_map = {
            c: self._words(c)[0] for c in _LETTERS if len(self._words(f"a{c}a")) == 1
        }
        self.plain_spelling = str.maketrans(
            letter_map | {" ": self._words(" a")[0][:-1]}
        )
        self.plain_pattern = re.compile(f"(\n?)( ?[{''.join(letter_map)}]+)([!-/:-@]*)")
        segments, _ = words.split_segments(pa.array([_PROBE_TEXT]))
        if self._split(segments).values.to_pylist() != self._words(_PROBE_TEXT):
            raise ValueError(
                "the tokenizer must split at white space and around runs of letters"
            )

        bytes_by_id = [b""] * vocabulary_size
        for token, token_id in vocab.items():
            is_byte_level = spec["decoder"] and token not in special_tokens
            token_bytes = (
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
            bytes_by_id[token_id] = token_bytes
        self.spellings = pa.array(bytes_by_id)
        self.separator = b"" if spec["decoder"] else b" "

    def _words(self, segment: str) -> list[str]:
        pre_tokens = []
        for part in self.special_pattern.split(segment):
            if part in self.special_letters:
                pre_tokens.append(self.special_letters[part])
            else:
                normalized = (
                    part
                    if self.normalizer is None
                    else self.normalizer.normalize_str(part)
                )
                pre_tokens += [
                    word for word, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def _split(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into words, with a lookup-table fast path for plain letter runs."""
        split_affix = cache(self._words)

        def split_segment(segment: str) -> list[str]:
            if not (plain_match := self.plain_pattern.fullmatch(segment)):
                return self._words(segment)
            prefix, letters, suffix = plain_match.groups()
            return [
                *split_affix(prefix),
                letters.translate(self.plain_spelling),
                *split_affix(suffix),
            ]

        boundaries = [0, *range(_STEP, len(segments), _STEP), len(segments)]
        chunks = (
            segments[start:end].to_numpy(False) for start, end in pairwise(boundaries)
        )
        list_type = pa.list_(pa.string())
        return pa.concat_arrays(
            [pa.array(map(split_segment, chunk), list_type) for chunk in chunks]
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        segment_words = self._split(segments)
        distinct_words, word_idx = arrays.encode(segment_words.values)
        code_points, lengths = words.to_code_points(distinct_words)
        is_word_end = np.zeros(len(code_points), np.int8)
        is_word_end[np.cumsum(lengths) - 1] = 1
        word_tokens = self.merges.encode(
            Trie.of_sorted(self.symbols[is_word_end, code_points], lengths)
        )
        return _concat_selected_lists(word_tokens, word_idx, segment_words.offsets)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode all texts with a single trie and yield their token IDs in chunks."""
        segments, offsets = words.split_segments(texts)
        encoded = self._encode_segments(segments.dictionary)
        for chunk in chunk_by_bytes(texts):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            yield _concat_selected_lists(
                encoded,
                segments.indices[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = pc.list_flatten(ids).fill_null(_NO_TOKEN).to_numpy()
        unknown_idx = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self.spellings)))
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        offsets = pa.array(offsets - unknown_idx.searchsorted(offsets), pa.int32())
        token_bytes = self.spellings.take(np.delete(flat_ids, unknown_idx))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), self.separator
        )
        return pa.array(
            (raw.as_py().decode(errors="replace") for raw in joined), pa.string()
        )

    def round_trip(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Yield the token IDs of each text together with their decoded text."""
        for ids in self.encode(texts):
            yield pa.StructArray.from_arrays(
                [ids, self.decode(ids)], ["token_ids", "decoded"]
            )


def encode(
    docs_df: DataFrame, codec: BytePairCodec, *, text: str = "text"
) -> DataFrame:
    """Tokenize each text in full and add the result as `token_ids`, without a shuffle.

    Special token strings in the text are encoded as those tokens; none are added automatically.
    Null and empty texts produce no tokens. Rows are encoded independently, including duplicates.
    """
    encode_udf = make_text_udf(codec.encode, "array<int>", TRIE_BYTES)
    return docs_df.withColumn("token_ids", encode_udf(make_valid_utf8(text)))


def decode(
    df: DataFrame, codec: BytePairCodec, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add the `decoded` text for each list of token IDs, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown IDs are
    skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")(token_ids))


def round_trip(
    docs_df: DataFrame, codec: BytePairCodec, *, text: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF."""
    round_trip_udf = make_text_udf(
        codec.round_trip, "token_ids array<int>, decoded string", TRIE_BYTES
    )
    return with_struct_fields(docs_df, round_trip_udf(make_valid_utf8(text)))
