"""Substring deduplication using super-k-mer partitioning (Li et al., 2013).

A window is k consecutive words, and its minimizer is the word n-gram in it with the lowest hash.
Equal windows have equal minimizers, so partitioning by minimizer puts all copies of a window in the
same bucket. Consecutive windows usually share a minimizer, and each such *run* is shuffled as one
string, which moves about three times the input size instead of k times. The runs that a chunk of
documents sends to one bucket are serialized into one compressed block (a *parcel*). Within a bucket,
windows are sorted by hash and matches are verified word by word, so hash collisions cannot cause
false removals.

With very many buckets, per-bucket blocks would be too small to compress well. In that case runs are
packed per destination task, and each task splits them into its own few buckets after the shuffle.

A hot minimizer that would overload one bucket is salted by document across several. Each salted
bucket deduplicates its own copies and emits one row per window, with its positions in the earliest
document. A grouped minimum, which Spark can partially aggregate, then resolves those few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    when,
)

from tastemill.functions import arrays
from tastemill.functions.keys import uniform
from tastemill.llm import words
from tastemill.llm.frames import (
    broadcast_if_small,
    chunk_by_bytes,
    deduplicate_by_id,
    iter_sorted_groups,
    iter_text_chunks,
    join_results,
)
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.session import shuffle_partition_count
from tastemill.sources.scratch import materialize, materialize_with_metrics

MINIMIZER_WORDS = 4

# Target bytes of input text per bucket. A task sorts each bucket's windows in memory.
BUCKET_BYTES = 3 << 20
MIN_BUCKETS_PER_TASK = 4

# Number of runs to buffer before packing them into blocks.
PARCEL_RUNS = 200_000

# Minimum average runs per block. Below this, runs are packed per task and split after the shuffle.
FEWEST_RUNS = 64

# Fraction of documents sampled to detect hot minimizers. Affects load balancing only.
SCOUTED_SHARE = 1 / 32
MIN_SIGHTINGS = 8
MAX_COMMON_MINIMIZERS = 1 << 20

_PARCEL_SCHEMA = "bucket bigint, origins binary, strings binary"
_SPANS = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, spans {_SPANS}, undecided binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_minimizer_runs(tokens: words.Words, window: int) -> arrays.ColumnArrays:
    """Return the text index, first word index, window count and minimizer of each run."""
    ngram_size = min(MINIMIZER_WORDS, window)
    text_idx, starts = tokens.windows(window)
    ngram_hashes = words.mixed(words.gram_hashes(tokens.hashes(), ngram_size))
    minimizers = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts].view(
        np.int64
    )
    run_starts = arrays.find_run_starts(text_idx, minimizers)
    return (
        text_idx[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
        minimizers[run_starts],
    )


def _merge_spans_by_key(
    keys: np.ndarray, starts: np.ndarray, mask: np.ndarray, window: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Group the windows selected by `mask` by key, merging consecutive windows into word spans.

    Returns the index of one representative window and the list of spans for each key.
    """
    order = np.flatnonzero(mask)[np.lexsort((starts[mask], keys[mask]))]
    keys, starts = keys[order], starts[order]
    run_starts = arrays.find_run_starts(keys, starts - np.arange(len(starts)))
    ends = starts[run_starts] + np.diff(run_starts, append=len(starts)) + window - 1
    spans = pa.record_batch(
        {"start": starts[run_starts], "end": ends}
    ).to_struct_array()
    key_starts = arrays.find_run_starts(keys[run_starts])
    return order[run_starts[key_starts]], arrays.to_list_array(
        spans, np.diff(key_starts, append=len(run_starts))
    )


@dataclass(frozen=True)
class _Partitioning:
    """Plan for assigning runs to buckets.

    `salts` holds the salt count of each hot minimizer in `common`, followed by a default of 1.
    """

    window: int
    buckets: int
    common: pd.Index
    salts: np.ndarray

    def _routed(self, chunk: pa.RecordBatch, texts: pa.Array) -> arrays.ColumnArrays:
        tokens = words.split(texts)
        text_idx, starts, window_counts, minimizers = find_minimizer_runs(
            tokens, self.window
        )
        doc_ids = arrays.values(chunk, "doc_id")[text_idx]
        salt_counts = self.salts[self.common.get_indexer(minimizers)]
        salt = words.mixed(doc_ids.view(np.uint64)) % salt_counts
        buckets = (
            words.mixed(minimizers.view(np.uint64)) % self.buckets + salt
        ) % self.buckets
        strings = np.array(
            tokens.spelled(starts, starts + window_counts + self.window - 1), object
        )
        positions = starts - tokens.firsts[text_idx]
        return buckets.astype(np.int64), doc_ids, positions, salt_counts > 1, strings

    def pack(
        self, batches: Iterator[pa.RecordBatch], num_tasks: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Pack the texts' runs into blocks per bucket, or per task if `num_tasks` is given."""
        bucketed_runs = (self._routed(*chunk) for chunk in iter_text_chunks(batches))
        return _pack_runs(bucketed_runs, num_tasks or self.buckets)

    def split_up(
        self, batches: Iterator[pa.RecordBatch], num_tasks: int
    ) -> Iterator[pa.RecordBatch]:
        """Repack blocks that were packed for `num_tasks` tasks into per-bucket blocks."""
        decompress = zstandard.ZstdDecompressor().decompress

        def decode_block(block: dict) -> arrays.ColumnArrays:
            quotients, *origins = _decode_origins([decompress(block["origins"])])
            strings = np.array(decompress(block["strings"]).split(b"\n")[:-1], object)
            return quotients * num_tasks + block["bucket"], *origins, strings

        runs = (decode_block(block) for batch in batches for block in batch.to_pylist())
        return _pack_runs(runs, self.buckets)

    def settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans in each bucket.

        The earliest windows of hot minimizers are also emitted, with their text in `undecided`,
        because another salted bucket may hold an earlier copy.
        """
        for bucket in iter_sorted_groups(batches, "bucket"):
            runs, (_, doc_ids, run_offsets, is_hot) = _unpack_runs(bucket)
            run_idx, starts = runs.windows(self.window)
            doc_ids = doc_ids[run_idx]
            positions = starts + (run_offsets - runs.firsts)[run_idx]
            canonical_idx = find_canonical_windows(runs, starts, self.window)
            min_doc_ids = doc_ids.copy()
            np.minimum.at(min_doc_ids, canonical_idx, doc_ids)
            is_duplicate = doc_ids > min_doc_ids[canonical_idx]
            names = ["doc_id", "spans", "undecided"]

            first_idx, spans = _merge_spans_by_key(
                doc_ids, positions, is_duplicate, self.window
            )
            yield pa.record_batch(
                [doc_ids[first_idx], spans, pa.nulls(len(first_idx), pa.binary())],
                names,
            )
            first_idx, spans = _merge_spans_by_key(
                canonical_idx,
                positions,
                (is_hot[run_idx] > 0) & ~is_duplicate,
                self.window,
            )
            window_texts = pa.array(
                runs.spelled(starts[first_idx], starts[first_idx] + self.window),
                pa.binary(),
            )
            yield pa.record_batch([doc_ids[first_idx], spans, window_texts], names)


def _pack_runs(
    runs: Iterable[arrays.ColumnArrays], num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Serialize runs into compressed blocks of newline-delimited `strings` and byte-plane `origins`.

    A run goes to partition `bucket % num_partitions`. The quotient is stored as the first field of
    its origin so that the bucket can be reconstructed.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    for buckets, *origins, strings in arrays.rebatch(runs, PARCEL_RUNS):
        quotients, partition_ids = np.divmod(buckets, num_partitions)
        order = np.argsort(partition_ids, kind="stable")
        block_starts = arrays.find_run_starts(partition_ids[order])
        origins, strings = (
            np.column_stack((quotients, *origins))[order].view(np.uint8),
            strings[order],
        )
        block_slices = [
            slice(*bounds) for bounds in pairwise([*block_starts, len(order)])
        ]
        columns = {
            "bucket": partition_ids[order[block_starts]],
            "origins": [compress(origins[rows].T.tobytes()) for rows in block_slices],
            "strings": [
                compress(b"\n".join(strings[rows]) + b"\n") for rows in block_slices
            ],
        }
        yield pa.record_batch(columns)


def _decode_origins(origins: Iterable[bytes]) -> np.ndarray:
    """Decode origins into four rows: bucket quotient, document id, word offset and hot-key flag."""
    planes = [
        np.frombuffer(encoded, np.uint8).reshape(4 * 8, -1) for encoded in origins
    ]
    return np.hstack(planes).T.copy().view(np.int64).T


def _unpack_runs(blocks: pa.Table) -> tuple[words.Words, np.ndarray]:
    """Return the words of all runs in the blocks and their origins (see `_decode_origins`)."""
    decompress = zstandard.ZstdDecompressor().decompress
    origins = _decode_origins(map(decompress, blocks["origins"].to_pylist()))
    lines = np.frombuffer(
        b"".join(map(decompress, blocks["strings"].to_pylist())), np.uint8
    )
    offsets = np.append(0, np.flatnonzero(lines == ord("\n")) + 1)
    return words.split(words.strings(lines, offsets)), origins


def find_canonical_windows(
    runs: words.Words, starts: np.ndarray, window: int
) -> np.ndarray:
    """Map each window to the index of one canonical window with the same words.

    Windows are grouped by hash and then compared word by word. Hash collisions are regrouped.
    """
    word_ids = runs.numbers()
    hashes = words.gram_hashes(words.mixed(word_ids.astype(np.uint64)), window)[starts]
    canonical_idx = np.empty(len(starts), np.int64)
    pending = np.argsort(hashes)
    while len(pending):
        group_starts = arrays.find_run_starts(hashes[pending])
        canonical_idx[pending] = np.repeat(
            pending[group_starts], np.diff(group_starts, append=len(pending))
        )
        pending = np.delete(pending, group_starts)
        pending_starts = starts[pending]
        canonical_starts = starts[canonical_idx[pending]]
        differs = np.zeros(len(pending), bool)
        for offset in range(window):
            differs |= (
                word_ids[offset:][pending_starts] != word_ids[offset:][canonical_starts]
            )
        pending = pending[differs]
    return canonical_idx


def _plan_partitioning(texts: DataFrame, window: int) -> _Partitioning:
    """Choose the bucket count, and salt counts that cap a minimizer's load at a quarter bucket."""

    def compute_run_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_text_chunks(batches):
            *_, window_counts, minimizers = find_minimizer_runs(
                words.split(chunk), window
            )
            yield pa.record_batch(
                {"minimizer": minimizers, "load": window_counts + window - 1}
            )

    sampled_text = when(uniform(0, "scouting", "doc_id") < SCOUTED_SHARE, col("text"))
    with_sizes = texts.select(
        octet_length("text").alias("size"), sampled_text.alias("text")
    )
    sample, corpus_metrics = materialize_with_metrics(with_sizes, size=F.sum("size"))
    min_buckets = MIN_BUCKETS_PER_TASK * shuffle_partition_count(texts.sparkSession)
    num_buckets = max(
        min_buckets, math.ceil((corpus_metrics["size"] or 0) / BUCKET_BYTES)
    )

    run_loads = sample.dropna().mapInArrow(
        compute_run_loads, "minimizer bigint, load bigint"
    )
    run_loads, sample_metrics = materialize_with_metrics(run_loads, load=F.sum("load"))
    target_load = (sample_metrics["load"] or 0) / min(
        4 * num_buckets, MAX_COMMON_MINIMIZERS
    )
    max_load = max(MIN_SIGHTINGS * window, target_load)
    salt_counts = run_loads.groupBy("minimizer").agg(
        ceil(F.sum("load") / max_load).alias("salts")
    )
    hot_minimizers = salt_counts.where(col("salts") > 1).toArrow()
    salts = np.append(arrays.values(hot_minimizers, "salts"), 1).astype(np.uint64)
    return _Partitioning(
        window, num_buckets, pd.Index(arrays.values(hot_minimizers, "minimizer")), salts
    )


def _shuffle_runs(texts: DataFrame, plan: _Partitioning) -> DataFrame:
    """Pack and shuffle all runs so that each bucket's blocks are contiguous in one partition."""
    num_tasks = shuffle_partition_count(texts.sparkSession)
    pack_tasks = num_tasks if plan.buckets * FEWEST_RUNS > PARCEL_RUNS else None
    blocks = texts.mapInArrow(
        lambda batches: plan.pack(batches, pack_tasks), _PARCEL_SCHEMA
    )
    shuffled = blocks.repartitionById(num_tasks, col("bucket").cast("int"))
    if pack_tasks:
        shuffled = shuffled.mapInArrow(
            lambda batches: plan.split_up(batches, num_tasks), _PARCEL_SCHEMA
        )
    return shuffled.sortWithinPartitions("bucket")


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return rows of `doc_id` and word `spans` to remove from that document. Spans may overlap."""
    plan = _plan_partitioning(texts, window)
    bucket_results = materialize(
        _shuffle_runs(texts, plan).mapInArrow(plan.settle, _RESULT_SCHEMA)
    )
    unresolved = bucket_results.where(isnotnull("undecided"))
    window_stats = unresolved.groupBy("undecided").agg(
        F.min("doc_id").alias("earliest"), count("*").alias("buckets")
    )
    cross_bucket = unresolved.join(
        prepare_for_skew_join(window_stats.where("buckets > 1")), "undecided"
    )
    duplicates = cross_bucket.where(col("doc_id") > col("earliest")).select(
        "doc_id", "spans"
    )
    return bucket_results.where(isnull("undecided")).drop("undecided").union(duplicates)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each document's `spans` and merge those that are adjacent or overlap."""
    for batch in batches:
        row_idx = words.owners(arrays.spans(batch, "spans")[1])
        # Word offsets fit in 32 bits, so prefixing the row index lets one sort cover all documents.
        base, flat_spans = row_idx << 32, batch["spans"].flatten()
        starts, ends = (
            np.sort(base + flat_spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        group_starts = np.flatnonzero(starts > np.append(-1, ends)[:-1])
        merged = {
            "start": (starts - base)[group_starts],
            "end": np.maximum.reduceat(ends - base, group_starts),
        }
        span_counts = np.bincount(row_idx[group_starts], None, batch.num_rows)
        spans = arrays.to_list_array(
            pa.record_batch(merged).to_struct_array(), span_counts
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the `_merged` spans from the texts and return the `remove_repeated_substrings` columns."""
    data, offsets = words.buffers(texts)
    is_word = (
        np.frombuffer(data.tobytes().translate(words.AS_WRITTEN), np.uint8)
        != words.SPACE
    )
    follows_word = np.append(False, is_word)
    follows_word[offsets] = False
    word_starts = np.flatnonzero(is_word & ~follows_word[:-1])
    word_offsets = word_starts.searchsorted(offsets)

    text_idx = words.owners(pc.list_value_length(spans).fill_null(0).to_numpy())
    starts, ends = (
        word_offsets[text_idx] + bound.to_numpy() for bound in spans.flatten().flatten()
    )

    # Remove each word together with its trailing whitespace.
    byte_starts = word_starts[starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[ends], offsets[text_idx + 1]
    )
    removed_bytes = np.bincount(text_idx, byte_ends - byte_starts, len(texts))
    remaining_data = np.delete(
        data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    removed_spans = pa.record_batch(
        {"start": starts - word_offsets[text_idx], "end": ends - word_offsets[text_idx]}
    )
    deduplicated = words.strings(
        remaining_data, offsets - np.append(0, np.cumsum(removed_bytes))
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), deduplicated, None),
        "n_words": np.diff(word_offsets),
        "n_removed": np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        "removed_spans": arrays.to_list_array(
            removed_spans.to_struct_array(), np.bincount(text_idx, None, len(texts))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def remove_repeated_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each `text` the words covered by a window that also occurs in a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. The remaining text keeps its spacing. Adds the original `n_words`, `n_removed`,
    and the removed word ranges [`start`, `end`) as `removed_spans`. Repetition within a single
    document does not trigger removal.

    A null text has no words and stays null. Rows with the same integer id are treated as one
    document, using the text that sorts last. Rows with a null id are not compared with other rows
    and keep their full text. Long texts are not truncated. Empty input produces empty output, and
    other columns pass through unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def remove_spans_in_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield from (
                _remove_spans(texts[rows], spans[rows])
                for rows in chunk_by_bytes(texts)
            )

    def build_result_column(match: Column) -> Column:
        return_type = (
            f"text string, n_words bigint, n_removed bigint, removed_spans {_SPANS}"
        )
        return arrow_udf(remove_spans_in_batches, return_type)("text", match["spans"])

    docs = deduplicate_by_id(docs, "doc_id", "text")
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    by_document = _find_repeated_spans(texts, window).groupBy("doc_id")
    spans = by_document.agg(flatten(collect_list("spans")).alias("spans"))
    spans, metrics = materialize_with_metrics(
        spans.mapInArrow(_merged, f"doc_id bigint, spans {_SPANS}"),
        spans=coalesce(F.sum(size("spans")), lit(0)),
    )
    return join_results(
        docs,
        col("doc_id"),
        broadcast_if_small(spans, metrics["spans"]),
        build_result_column,
    )
