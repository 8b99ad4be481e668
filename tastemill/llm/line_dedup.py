"""Remove the blocks of lines that a document shares with an earlier document.

Each document pair is aligned by patience diff on its line hashes, and the aligned blocks are
removed from the later document. The result equals an all-pairs comparison, but only a few pairs are
aligned. A rare line, or a minimal run of lines large enough to form a block, pairs every document
containing it with the earliest such document. A document that still has lines from a duplicate run
is then compared with the other documents containing its lines, in growing batches, until those
lines are removed or no remaining document could match them.
Text is processed only twice: to compute 64-bit line hashes, and to remove the duplicate lines.

The shorter document of a pair (`guest`) is shuffled to the longer one (`host`). A *tile* contains
one host, indexed once, and a bounded number of guest lines. A page that aggregates lines from
thousands of others therefore costs roughly its own length in total, rather than once per pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    asc_nulls_first,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemill.functions import arrays
from tastemill.functions.keys import explode_block_ids, hash_block
from tastemill.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    iter_sorted_groups,
    join_results,
)
from tastemill.llm.words import mixed, owners
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate limit on guest lines per tile. The host's line count is used instead if it is larger.
TILE_LINES = 128

# Factor by which the number of documents checked per line grows with each pass.
_REACH_GROWTH = 16

_RESULT_ROWS = 1 << 16

# The positions of a matching line in the left and right sequences.
Match = tuple[int, int]


def _find_unique_line_positions(
    lines: Sequence[int], start: int, end: int
) -> dict[int, int]:
    counts = Counter(lines[start:end])
    return {lines[pos]: pos for pos in range(start, end) if counts[lines[pos]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence increasing on both sides, using patience sorting.

    `matches` must already be sorted by left position.
    """
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile + 1 : pile + 2] = [(match, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def find_patience_matches(left: Sequence[int], right: Sequence[int]) -> list[Match]:
    """Return the sorted position pairs of the lines aligned by patience diff.

    The common prefix and suffix of a range are matched first. In the remainder, the anchors are the
    longest increasing subsequence of the lines that occur exactly once on each side. The gaps
    between anchors are then processed in the same way.
    """
    matches = []
    pending_ranges = [(0, 0, len(left), len(right))]
    while pending_ranges:
        a, b, a_end, b_end = pending_ranges.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a < a_end and b < b_end:
            a_unique, b_unique = _find_unique_line_positions(
                left, a, a_end
            ), _find_unique_line_positions(right, b, b_end)
            unique_matches = [
                (pos, b_unique[line])
                for line, pos in a_unique.items()
                if line in b_unique
            ]
            if anchors := _longest_increasing_subsequence(unique_matches):
                matches += anchors
                gap_bounds = pairwise([(a - 1, b - 1), *anchors, (a_end, b_end)])
                pending_ranges += [
                    (low[0] + 1, low[1] + 1, *high) for low, high in gap_bounds
                ]
    return sorted(matches)


def common_blocks(matches: list[Match]) -> list[list[int]]:
    """Return the left positions of each run of matches that is contiguous on both sides."""
    runs = groupby(
        enumerate(matches), lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    )
    return [[left_pos for _, (left_pos, _) in run] for _, run in runs]


def _find_duplicate_positions(
    left: Sequence[int],
    right: Sequence[int | None],
    sizes: Sequence[int],
    min_block_bytes: int,
) -> Iterator[int]:
    """Yield the left positions in aligned blocks that reach `min_block_bytes` or span all of `left`."""
    for block in common_blocks(find_patience_matches(left, right)):
        if (
            len(block) == len(left)
            or sum(sizes[pos] for pos in block) >= min_block_bytes
        ):
            yield from block


class SequencePruner:
    """Indexes a line sequence once so it can be pruned for alignment with many other sequences."""

    def __init__(self, lines: Sequence[int]) -> None:
        self._length = len(lines)
        self._places = defaultdict(list)
        for pos, line in enumerate(lines):
            self._places[line].append(pos)

    def places_for(self, other_lines: Sequence[int]) -> list[int]:
        """Return the positions of the shared lines, plus one position per run of unshared lines.

        An unshared run only separates shared lines, so collapsing it preserves the alignment.
        """
        shared_positions = [
            pos for line in set(other_lines) for pos in self._places.get(line, ())
        ]
        return sorted(
            {0, *shared_positions, *(pos + 1 for pos in shared_positions)}
            - {self._length}
        )


def _find_duplicates_in_tile(
    tile: pa.Table, min_block_bytes: int
) -> arrays.ColumnArrays:
    """Return the document ID and line number of each line to remove. The host must be the first row."""
    lengths = arrays.values(tile, "n_lines")
    host, *guests = (
        range(*bounds) for bounds in pairwise(accumulate(lengths.tolist(), initial=0))
    )
    hashes, sizes = (
        arrays.flatten_list_column(tile, name).tolist() for name in ("hashes", "sizes")
    )
    pruner = SequencePruner(hashes[: host.stop])
    duplicate_positions = set()
    for guest, is_later in zip(guests, tile["is_later"].to_pylist()[1:]):
        pruned_host = pruner.places_for(hashes[guest.start : guest.stop])
        later, earlier = (guest, pruned_host) if is_later else (pruned_host, guest)
        later_hashes = [hashes[pos] for pos in later]
        earlier_hashes = [hashes[pos] for pos in earlier]
        matched = _find_duplicate_positions(
            later_hashes, earlier_hashes, [sizes[pos] for pos in later], min_block_bytes
        )
        duplicate_positions.update(later[pos] for pos in matched)
    indices = np.fromiter(duplicate_positions, np.int64)
    doc_ids = tile["doc_id"].combine_chunks().take(owners(lengths)[indices])
    return doc_ids, arrays.flatten_list_column(tile, "numbers")[indices]


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _build_line_fingerprints(docs: DataFrame) -> DataFrame:
    """Return the `numbers`, `hashes`, `sizes` and count (`n_lines`) of each document's non-blank lines."""
    trimmed = transform(
        _split_lines(col("text")), lambda line: btrim(line, lit(" \t\r"))
    )
    line_structs = transform(
        trimmed,
        lambda line, number: struct(
            number.alias("numbers"),
            xxhash64(line).alias("hashes"),
            octet_length(line).alias("sizes"),
        ),
    )
    non_blank_lines = F.filter(line_structs, lambda line: line["sizes"] > 0).alias(
        "lines"
    )
    fingerprints = (
        docs.select("doc_id", "text").dropna().select("doc_id", non_blank_lines)
    )
    columns = (
        "lines.numbers",
        "lines.hashes",
        "lines.sizes",
        size("lines").alias("n_lines"),
    )
    return materialize(fingerprints.select("doc_id", *columns))


def _find_shortest_runs(
    lengths: np.ndarray, sizes: np.ndarray, min_bytes: int
) -> arrays.ColumnArrays:
    """Find the shortest runs of at least `min_bytes` that start or end at each line.

    Returns the row, start and length of each run. Any block of at least `min_bytes` is fully
    covered by the runs it contains.
    """
    line_rows = np.append(owners(lengths), -1)
    indices = np.arange(len(sizes))
    byte_offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    last = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes) - 1
    first = np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, "right") - 1
    forward = line_rows[last] == line_rows[indices]
    backward = (line_rows[first] == line_rows[indices]) & (last[first] != indices)
    starts = np.append(indices[forward], first[backward])
    lasts = np.append(last[forward], indices[backward])
    return line_rows[starts], starts, lasts - starts + 1


def _find_candidate_runs(
    lengths: np.ndarray, sizes: np.ndarray, min_bytes: int
) -> arrays.ColumnArrays:
    """Extend `_find_shortest_runs` with a single-line run for each line under `min_bytes`.

    Also returns the number of removable lines per run. A short line is removable on its own only
    if its document is too small to have any other run.
    """
    line_rows = owners(lengths)
    short_lines = np.flatnonzero(sizes < min_bytes)
    rows, starts, run_lengths = _find_shortest_runs(lengths, sizes, min_bytes)
    removable_counts = np.append(run_lengths, ~np.isin(line_rows[short_lines], rows))
    run_lengths = np.append(run_lengths, np.ones_like(short_lines))
    return (
        np.append(rows, line_rows[short_lines]),
        np.append(starts, short_lines),
        run_lengths,
        removable_counts,
    )


def _encode_run_layouts(
    rows: np.ndarray, run_hashes: np.ndarray, boundary_flags: np.ndarray
) -> np.ndarray:
    """Encode how often each run occurs in its document and whether it is at the start (1) or end (2)."""
    order = np.lexsort((run_hashes, rows))
    layouts = np.empty(len(rows), np.int64)
    starts = arrays.find_run_starts(rows[order], run_hashes[order])
    totals = np.add.reduceat(4 + boundary_flags[order], starts)
    layouts[order] = np.repeat(totals, np.diff(starts, append=len(rows)))
    return layouts


def _extract_runs(fingerprints: DataFrame, min_block_bytes: int) -> DataFrame:
    """Return `doc_id`, `n_lines`, hash (`run`), `layout` and removable line `numbers` per candidate run."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (doc_starts, n_lines), sizes = arrays.spans(
                batch, "sizes"
            ), arrays.flatten_list_column(batch, "sizes")
            rows, starts, lengths, removable_counts = _find_candidate_runs(
                n_lines, sizes, max(min_block_bytes, 1)
            )
            if not len(rows):
                continue
            indices = arrays.concat_ranges(starts, lengths)
            offsets = starts - doc_starts[rows]
            positional_hashes = (
                arrays.flatten_list_column(batch, "hashes")[indices]
                + indices
                - np.repeat(starts, lengths)
            )
            run_hashes = np.add.reduceat(
                mixed(positional_hashes.view(np.uint64)), np.cumsum(lengths) - lengths
            )
            boundary_flags = (offsets == 0) + 2 * (offsets + lengths == n_lines[rows])
            numbers = arrays.flatten_list_column(batch, "numbers")[
                arrays.concat_ranges(starts, removable_counts)
            ]
            run_columns = {
                "run": run_hashes.view(np.int64),
                "layout": _encode_run_layouts(rows, run_hashes, boundary_flags),
                "numbers": arrays.to_list_array(numbers, removable_counts),
            }
            doc_columns = {
                name: batch[name].take(rows) for name in ("doc_id", "n_lines")
            }
            yield pa.record_batch(doc_columns | run_columns)

    columns_ddl = "n_lines int, run bigint, layout bigint, numbers array<int>"
    return fingerprints.mapInArrow(
        extract_from_batches,
        f"doc_id {dict(fingerprints.dtypes)['doc_id']}, {columns_ddl}",
    )


def _earliest_doc_aggregates(name: str, lines: str) -> tuple[Column, Column]:
    return F.min("doc_id").alias(name), min_by("n_lines", "doc_id").alias(lines)


def _find_duplicate_runs(
    fingerprints: DataFrame, rare_up_to: int, min_block_bytes: int
) -> DataFrame:
    """Find the runs that also occur in an earlier document.

    Returns `doc_id`, `n_lines` and `numbers`, with the ID (`earlier`) and line count
    (`their_lines`) of the document to compare against.

    One aggregation counts both single lines and longer runs. A line that is not removable on its
    own generates a pair only if it is rare. Patience diff aligns a repeated run best with a
    document that repeats it the same way, so `earlier` is the first document with the same layout,
    falling back to the first document that contains the run.
    """
    runs = materialize(_extract_runs(fingerprints, min_block_bytes))
    total = F.count("*").alias("total")
    run_stats = runs.groupBy("run").agg(
        *_earliest_doc_aggregates("first", "first_lines"), total
    )
    is_candidate = (col("total") <= rare_up_to) | (size("numbers") > 0)
    shared_runs = materialize(
        runs.join(materialize(run_stats.filter("total > 1")), "run").filter(
            is_candidate
        )
    )
    earliest_by_layout = shared_runs.groupBy("run", "layout").agg(
        *_earliest_doc_aggregates("earlier", "their_lines")
    )
    duplicate_runs = shared_runs.filter("first < doc_id").join(
        materialize(earliest_by_layout), ["run", "layout"]
    )
    has_layout_match = col("earlier") < col("doc_id")
    earlier_doc_columns = (
        when(has_layout_match, col(name)).otherwise(col(fallback)).alias(name)
        for name, fallback in [("earlier", "first"), ("their_lines", "first_lines")]
    )
    return materialize(
        duplicate_runs.select("doc_id", "n_lines", *earlier_doc_columns, "numbers")
    )


def _assign_pairs_to_tiles(pairs: DataFrame) -> DataFrame:
    """Return `tile`, `doc_id` and whether the document `is_later` than the host (null for the host)."""
    is_later = col("n_lines") <= col("their_lines")
    oriented_pairs = materialize(
        pairs.select(
            when(is_later, col("earlier")).otherwise(col("doc_id")).alias("host"),
            when(is_later, col("doc_id")).otherwise(col("earlier")).alias("guest"),
            least("n_lines", "their_lines").alias("guest_lines"),
            greatest("n_lines", "their_lines", lit(TILE_LINES)).alias("room"),
            is_later.alias("is_later"),
        )
    )
    hosts = oriented_pairs.groupBy("host").agg(
        ceil(F.sum("guest_lines") / F.max("room")).alias("tiles")
    )
    guests = oriented_pairs.join(prepare_for_skew_join(hosts), "host")
    guests = guests.withColumn("number", hash_block("guest", col("tiles")))
    tile_key = concat_ws(" ", "host", "number").alias("tile")
    hosts = hosts.withColumn("number", explode_block_ids(col("tiles"))).select(
        tile_key, "host", lit(None)
    )
    return guests.select(tile_key, col("guest").alias("doc_id"), "is_later").union(
        hosts
    )


def _find_duplicate_lines(
    pairs: DataFrame, fingerprints: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Return `doc_id` and line `number` for each duplicate line, once per tile that finds it."""

    def align_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_results = (
            _find_duplicates_in_tile(tile, min_block_bytes)
            for tile in iter_sorted_groups(batches, "tile")
        )
        for columns in arrays.rebatch(tile_results, _RESULT_ROWS):
            yield pa.record_batch(list(columns), ["doc_id", "number"])

    tiled_docs = (
        _assign_pairs_to_tiles(pairs).join(fingerprints, "doc_id").repartition("tile")
    )
    hosts_first = tiled_docs.sortWithinPartitions("tile", asc_nulls_first("is_later"))
    return hosts_first.mapInArrow(
        align_tiles, f"doc_id {dict(pairs.dtypes)['doc_id']}, number int"
    )


def _filter_unresolved(
    pending_docs: DataFrame, duplicate_lines: DataFrame
) -> DataFrame:
    """Remove `duplicate_lines` from the unresolved (`open`) lines and keep documents with any left."""
    duplicates_by_doc = duplicate_lines.groupBy("doc_id").agg(
        collect_set("number").alias("lost")
    )
    unresolved_lines = array_except("open", coalesce("lost", array()))
    updated = pending_docs.join(duplicates_by_doc, "doc_id", "left").withColumn(
        "open", unresolved_lines
    )
    return updated.filter(size("open") > 0).drop("lost")


def _filter_possible_duplicates(
    pending_docs: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Keep documents where an `open` line could still be removed by matching only `unmet` lines.

    `unmet` lists the lines that may occur in documents not yet compared. The best possible match is
    a copy of the document with all other lines masked: no document sharing only `unmet` lines can
    align a line that this copy does not.
    """

    def may_have_duplicates(row: dict) -> bool:
        unchecked_lines = {entry["line"] for entry in row["unmet"]}
        hashes = row["hashes"]
        masked_hashes = [line if line in unchecked_lines else None for line in hashes]
        positions = _find_duplicate_positions(
            hashes, masked_hashes, row["sizes"], min_block_bytes
        )
        return not set(row["open"]).isdisjoint(row["numbers"][pos] for pos in positions)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(map(may_have_duplicates, batch.to_pylist()), pa.bool_())
            )

    return pending_docs.mapInArrow(filter_batches, pending_docs.schema)


def _iter_remaining_duplicates(
    pending_docs: DataFrame, fingerprints: DataFrame, min_block_bytes: int
) -> Iterator[DataFrame]:
    """Yield `_find_duplicate_lines` results for unresolved documents against other earlier documents.

    The documents containing a line are hashed into as many buckets (`turn`) as there are such
    documents, and each pass checks a range of buckets. The occurrences of a frequent line are
    therefore scanned only until the pending document is resolved.
    """
    pending_docs, count = materialize_with_count(pending_docs)
    if not count:
        return
    pending_docs = materialize(fingerprints.join(pending_docs, "doc_id"))
    line_hash = explode(array_distinct("hashes")).alias("line")
    pending_lines = pending_docs.select("doc_id", line_hash)
    all_lines = fingerprints.select("doc_id", "n_lines", line_hash).toDF(
        "earlier", "their_lines", "line"
    )
    postings = materialize(
        all_lines.join(materialize(pending_lines.select("line").distinct()), "line")
    )
    line_stats = postings.groupBy("line").agg(F.count("*"), F.min("earlier"))
    line_stats = materialize(
        line_stats.toDF("line", "holders", "first").filter("holders > 1")
    )
    bucket = hash_block("earlier", col("holders")).alias("turn")
    bucketed_postings = materialize(
        postings.join(line_stats, "line").select(*postings.columns, bucket)
    )
    shared_lines = pending_lines.join(line_stats, "line").filter(
        col("first") < col("doc_id")
    )
    unchecked_lines = collect_list(struct("line", "holders")).alias("unmet")
    pending_docs = pending_docs.join(
        shared_lines.groupBy("doc_id").agg(unchecked_lines), "doc_id"
    )
    bucket_start = 0
    while True:
        pending_docs, count = materialize_with_count(
            _filter_possible_duplicates(pending_docs, min_block_bytes)
        )
        if not count:
            return
        bucket_end = max(bucket_start, 1) * _REACH_GROWTH
        buckets = sequence(lit(bucket_start), least("holders", lit(bucket_end)) - 1)
        lookups = pending_docs.select("doc_id", "n_lines", inline("unmet"))
        pairs = lookups.withColumn("turn", explode(buckets)).join(
            bucketed_postings, ["line", "turn"]
        )
        pairs = (
            pairs.filter("earlier < doc_id").drop("line", "turn", "holders").distinct()
        )
        yield (
            duplicate_lines := materialize(
                _find_duplicate_lines(pairs, fingerprints, min_block_bytes)
            )
        )
        unchecked_lines = F.filter("unmet", lambda entry: entry["holders"] > bucket_end)
        pending_docs = _filter_unresolved(pending_docs, duplicate_lines).withColumn(
            "unmet", unchecked_lines
        )
        bucket_start = bucket_end


def _find_lines_to_remove(
    fingerprints: DataFrame, rare_up_to: int, min_block_bytes: int
) -> DataFrame:
    """Return `doc_id` and line `number` for every line to remove. Rows may be repeated."""
    runs = _find_duplicate_runs(fingerprints, rare_up_to, min_block_bytes)
    duplicate_lines = materialize(
        _find_duplicate_lines(
            runs.drop("numbers").distinct(), fingerprints, min_block_bytes
        )
    )
    candidate_lines = runs.select("doc_id", explode("numbers").alias("number"))
    candidate_docs = candidate_lines.groupBy("doc_id").agg(
        collect_set("number").alias("open")
    )
    remaining_duplicates = _iter_remaining_duplicates(
        _filter_unresolved(candidate_docs, duplicate_lines),
        fingerprints,
        min_block_bytes,
    )
    return reduce(DataFrame.union, remaining_duplicates, duplicate_lines)


def _remove_lines(text: Column, numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return transform(array(_split_lines(text)), join_remaining_lines)[0]


def remove_common_blocks(
    docs: DataFrame,
    *,
    rare_up_to: int = 100,
    min_block_bytes: int = 30,
) -> DataFrame:
    """Remove the blocks each `text` shares with a lower `doc_id`, and add `removed_lines`.

    `removed_lines` contains the zero-based numbers of the removed lines. Lines are split on line
    feeds and trimmed before comparison. Blank lines do not break a block and are never removed.
    Alignment always uses the original texts, so the earliest document containing a line keeps it.

    Every block that patience diff aligns with any earlier document is removed, regardless of how
    often it occurs. Blocks under `min_block_bytes` are ignored as coincidental matches unless they
    span the whole document. A line that occurs at most `rare_up_to` times generates document pairs
    in the first pass regardless of its size; this affects the processing order, not the result.

    Null and empty texts are unchanged. Rows with the same ID are treated as one document, using the
    text that sorts last. Rows with a null ID are not compared and are left intact. Long texts are
    not truncated. Empty input produces empty output, and other columns pass through unless an
    output column has the same name.
    """

    def build_result(match: Column) -> Column:
        text = when(match.isNull(), col("text"))
        return struct(
            text.otherwise(_remove_lines(col("text"), match["numbers"])).alias("text"),
            coalesce(match["numbers"], array()).alias("removed_lines"),
        )

    docs = deduplicate_by_id(docs, "doc_id", "text")
    lines_by_doc = _find_lines_to_remove(
        _build_line_fingerprints(docs), rare_up_to, min_block_bytes
    ).groupBy("doc_id")
    removed_lines, metrics = materialize_with_metrics(
        lines_by_doc.agg(sort_array(collect_set("number")).alias("numbers")),
        lines=coalesce(F.sum(size("numbers")), lit(0)),
    )
    return join_results(
        docs,
        col("doc_id"),
        broadcast_if_small(removed_lines, metrics["lines"]),
        build_result,
    )
