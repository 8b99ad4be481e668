"""NumPy helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.stats import CONSTANT_TOLERANCE, DECIMALS

Batch = pa.Table | pa.RecordBatch

# Some rows, as one array per column.
ColumnArrays = tuple[np.ndarray, ...]


def values(batch: Batch, name: str) -> np.ndarray:
    """A plain column."""
    return batch[name].to_numpy(zero_copy_only=False)


def flatten_list_column(batch: Batch, name: str) -> np.ndarray:
    """The elements of a list column, row after row."""
    return pc.list_flatten(batch[name]).to_numpy(zero_copy_only=False)


def spans(batch: Batch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each row of a list column starts in `flat`, and its length."""
    lengths = (
        pc.list_value_length(batch[name])
        .to_numpy(zero_copy_only=False)
        .astype(np.int64)
    )
    return np.cumsum(lengths) - lengths, lengths


def matrix(batch: Batch, name: str) -> np.ndarray:
    """A non-empty list column whose rows are equally long, as a matrix."""
    return flatten_list_column(batch, name).reshape(batch.num_rows, -1)


def to_list_array(
    elements: np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """The inverse of `flat`."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(elements))


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    """The inverse of `matrix`."""
    return to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))


def encode(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """A column's distinct values in rising order, and each row's position among them."""
    known = pc.unique(column).sort()
    return known, pc.index_in(column, known).to_numpy(zero_copy_only=False).astype(
        np.int64
    )


def encode_small_ints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`encode` for small non-negative numbers, without hashing or sorting."""
    occurs = np.bincount(numbers) > 0
    return np.flatnonzero(occurs), (np.cumsum(occurs) - 1).take(numbers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The index ranges [start, start + length), concatenated."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values, in all the columns, begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """For rows sorted by a column, the batches of each of its values. No run is ever gathered."""

    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [*find_run_starts(values(batch, name)), batch.num_rows]
            yield from (batch[start:end] for start, end in pairwise(edges))

    return (run for _, run in groupby(pieces(), lambda piece: piece[name][0].as_py()))


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct values in rising order; on short arrays much quicker than `np.unique`."""
    ordered = np.sort(numbers)
    return ordered[find_run_starts(ordered)]


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost about `budget`, which bounds temporary arrays."""
    chunk_of = (np.cumsum(costs) - costs) // budget
    edges = np.append(find_run_starts(chunk_of), len(costs))
    return map(slice, edges[:-1], edges[1:])


def chunk_by_fixed_cost(count: int, cost_each: int, budget: int) -> Iterator[slice]:
    """`chunks` for items that all cost the same."""
    step = max(1, budget // max(1, cost_each))
    return (slice(start, start + step) for start in range(0, count, step))


def rebatch(parts: Iterable[ColumnArrays], size: int) -> Iterator[ColumnArrays]:
    """Small sets of rows joined into ones of about `size` rows; empty ones are left out."""
    waiting, count = [], 0
    for part in parts:
        waiting.append(part)
        count += len(part[0])
        if count >= size:
            yield tuple(map(_concat_arrays, zip(*waiting)))
            waiting, count = [], 0
    if count:
        yield tuple(map(_concat_arrays, zip(*waiting)))


def _concat_arrays(pieces):
    return (
        pa.concat_arrays(pieces)
        if isinstance(pieces[0], pa.Array)
        else np.concatenate(pieces)
    )


def aggregate_mean(batches: Iterable[pa.RecordBatch], name: str, size: int) -> pa.Table:
    """The mean of a column for each combination of the others, over at least one row.

    The rows are folded about `size` at a time, so repeats take no memory.
    """
    first = next(batches := iter(batches))
    keys = [key for key in first.column_names if key != name]
    held = []
    names = [*keys, "total", "rows"]
    sums = [("total", "sum"), ("rows", "sum")]
    parts = (
        tuple(batch.select([*keys, name]).columns) for batch in chain([first], batches)
    )
    for part in rebatch(parts, size):
        rows = pa.concat_tables(
            [*held, pa.table([*part, np.ones(len(part[0]))], names)]
        )
        folded = rows.group_by(keys, use_threads=False).aggregate(sums)
        held = [folded.select([*keys, "total_sum", "rows_sum"]).rename_columns(names)]
    return (
        held[0]
        .select(keys)
        .append_column(name, pc.divide(held[0]["total"], held[0]["rows"]))
    )


def places(groups: np.ndarray) -> np.ndarray:
    """Each element's place within its run of equal values, from 0."""
    starts = find_run_starts(groups)
    return np.arange(len(groups)) - np.repeat(
        starts, np.diff(starts, append=len(groups))
    )


def round_scores(scores: np.ndarray) -> np.ndarray:
    """`stats.rounded` for an array: halves go away from zero."""
    scale = 10.0**DECIMALS
    return np.copysign(np.floor(np.abs(scores) * scale + 0.5), scores) / scale + 0.0


def pearson_from_sums(
    n: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    xx: np.ndarray,
    yy: np.ndarray,
    xy: np.ndarray,
) -> np.ndarray:
    """`stats.pearson` for arrays, with NaN where the correlation is undefined."""
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        spread_x = n * xx - x * x
        spread_y = n * yy - y * y
        noise = n * CONSTANT_TOLERANCE
        defined = (spread_x > noise * (xx + n)) & (spread_y > noise * (yy + n))
        correlation = (n * xy - x * y) / np.sqrt(spread_x * spread_y)
    return np.where(defined, np.clip(correlation, -1.0, 1.0), np.nan)
