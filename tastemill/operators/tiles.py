"""Block matrix products: run a NumPy kernel on bounded-size blocks of two tables.

Rows are paired only within their bucket. A bucket that exceeds the size limit is hashed into blocks
on each side, and every pair of blocks (a tile) is processed independently. A hot bucket therefore
gets more tasks rather than a larger one, and only the kernel's output is converted to rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, floor, greatest, least, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions import arrays
from tastemill.functions.keys import explode_block_ids, hash_block
from tastemill.session import empty_df, task_slots
from tastemill.sources.scratch import materialize_with_metrics

# Target block size: the number of array elements that one tile reads from each side.
BLOCK_ENTRIES = 2_000_000

# Maximum task count. With more tiles than this, a task processes several sequentially.
_MOST_TASKS = 100_000

_OUTPUT_ROWS_AT_ONCE = 50_000

# Maps a tile's left and right rows, each sorted by its key, to batches of result rows.
Kernel = Callable[[pa.Table, pa.Table], Iterable[arrays.ColumnArrays]]

# Like `Kernel`, but takes a tile's buffered rows and an iterator over its streamed batches.
StreamingKernel = Callable[
    [pa.Table, Iterator[pa.RecordBatch]], Iterable[arrays.ColumnArrays]
]


@dataclass(frozen=True)
class TileInput:
    """One input of `map_tiles`. It is read twice, so it should come from a materialized table.

    Rows with the same `key` stay in one block, and `entries` is a row's size in array elements.
    An optional integer column `bucket` restricts pairing to rows in the same bucket.
    """

    rows: DataFrame
    key: str
    entries: Column

    def bucketed(self) -> DataFrame:
        """Return the rows, adding a constant `bucket` column if there is none."""
        has_buckets = "bucket" in self.rows.columns
        return self.rows if has_buckets else self.rows.withColumn("bucket", lit(0))

    def sizes(self, name: str) -> DataFrame:
        """Return each row's `bucket` and its entry count, aliased as `name`."""
        return self.bucketed().select("bucket", self.entries.alias(name))


def block_count_for(entry_count: float) -> int:
    """Return the number of blocks needed to keep each within `BLOCK_ENTRIES`."""
    return max(1, math.ceil(entry_count / BLOCK_ENTRIES))


def round_up_to_full_waves(tasks: int, slots: int) -> int:
    """Round the task count up to a multiple of `slots` so the last wave leaves no slot idle."""
    return math.ceil(tasks / slots) * slots


def _block_count_column(size_col: str) -> Column:
    """Return `block_count_for` as a column expression."""
    return greatest(lit(1), ceil(col(size_col) / BLOCK_ENTRIES))


@dataclass(frozen=True)
class _BucketStats:
    """Materialized entry totals and summary metrics for the buckets with rows on every side."""

    totals: DataFrame
    figures: dict[str, Any]

    @classmethod
    def measure(cls, sizes: DataFrame, min_tiles: Column) -> _BucketStats:
        """Sum `TileInput.sizes` per bucket; `min_tiles` derives the tiles needed from the totals."""
        sums = (F.sum(name).alias(name) for name in sizes.columns if name != "bucket")
        totals, metrics = materialize_with_metrics(
            sizes.groupBy("bucket").agg(*sums).dropna(),
            count=F.count("*"),
            mean_tiles=avg(min_tiles),
            **{name: F.max(name) for name in sizes.columns},
        )
        return cls(totals, metrics)

    @property
    def count(self) -> int:
        return self.figures["count"]

    @property
    def slots_each(self) -> int:
        """The number of cluster task slots per bucket, rounded up."""
        return math.ceil(task_slots(self.totals.sparkSession) / self.count)

    def rows_of(self, side: TileInput) -> DataFrame:
        """Join the side's rows to their bucket totals. A single bucket uses a filter instead."""
        if self.count > 1:
            return side.bucketed().join(self.totals, "bucket")
        literals = {name: lit(self.figures[name]) for name in self.totals.columns}
        return (
            side.bucketed()
            .where(col("bucket") == literals.pop("bucket"))
            .withColumns(literals)
        )

    def by_tile(self, copies: DataFrame) -> GroupedData:
        """Group by tile, assigning a bucket's tiles to consecutive tasks by `_tile`'s integer part."""
        tasks_per_bucket = round_up_to_full_waves(
            round(self.figures["mean_tiles"]), self.slots_each
        )
        tasks = min(self.count * tasks_per_bucket, _MOST_TASKS)
        task_id = (
            col("bucket").cast("bigint") * tasks_per_bucket + col("_tile")
        ) % tasks
        partitioned = copies.withColumn("_task", task_id.cast("int")).repartitionById(
            tasks, "_task"
        )
        return partitioned.groupBy("_task", "_tile", "bucket")


def map_tiles(
    left: TileInput, right: TileInput, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply `kernel` to all tiles, pairing a bucket's rows exactly once. Output NaNs become null."""
    left_blocks = _block_count_column("_left")
    right_blocks = _block_count_column("_right")
    sizes = left.sizes("_left").unionByName(
        right.sizes("_right"), allowMissingColumns=True
    )
    buckets = _BucketStats.measure(sizes, left_blocks * right_blocks)
    if not buckets.count:
        return empty_df(left.rows.sparkSession, schema)

    # Fill idle slots by further splitting the side with larger blocks, which replicates the other.
    target_tiles = (
        ceil(left_blocks * right_blocks / buckets.slots_each) * buckets.slots_each
    )
    split_left = col("_left") / left_blocks >= col("_right") / right_blocks
    grid = {
        "_across": when(split_left, floor(target_tiles / right_blocks)).otherwise(
            left_blocks
        ),
        "_down": when(split_left, right_blocks).otherwise(
            floor(target_tiles / left_blocks)
        ),
    }

    def replicate(side: TileInput, is_left: bool) -> DataFrame:
        """Replicate each row once per block of the other side."""
        own_count_col, other_count_col = (
            ("_across", "_down") if is_left else ("_down", "_across")
        )
        own_block = hash_block(side.key, col(own_count_col))
        other_block = col("_other")
        grid_row, grid_column = (
            (own_block, other_block) if is_left else (other_block, own_block)
        )
        return (
            buckets.rows_of(side)
            .withColumns(grid)
            .withColumn("_other", explode_block_ids(col(other_count_col)))
            .select(
                *side.bucketed().columns,
                (grid_row * col("_down") + grid_column).alias("_tile"),
            )
            .withColumns({"_on_left": lit(is_left), "_on_right": lit(not is_left)})
        )

    copies = replicate(left, True).unionByName(
        replicate(right, False), allowMissingColumns=True
    )
    return buckets.by_tile(copies).applyInArrow(
        _make_tile_function(left, right, kernel, schema), schema
    )


def map_self_tiles(side: TileInput, kernel: Kernel, schema: str) -> DataFrame:
    """Apply `map_tiles` to a table and itself, with half the shuffle volume.

    Each unordered pair of blocks is shuffled to one tile, where the kernel runs in both directions.
    """

    def pair_count(n: Column) -> Column:
        return floor(n.cast("bigint") * (n - 1) / 2)

    buckets = _BucketStats.measure(
        side.sizes("_size"), pair_count(_block_count_column("_size") + 1)
    )
    if not buckets.count:
        return empty_df(side.rows.sparkSession, schema)

    block_count = greatest(
        _block_count_column("_size"), lit(math.isqrt(2 * buckets.slots_each))
    )
    own_block = hash_block(side.key, block_count)
    other_block = col("_other")
    low = least(own_block, other_block)
    high = greatest(own_block, other_block)
    # A diagonal tile (a block paired with itself) is half the work, so two of them share a task.
    tile_id = when(
        own_block == other_block, pair_count(block_count) + own_block / 2
    ).otherwise(pair_count(high) + low)
    copies = (
        buckets.rows_of(side)
        .withColumn("_other", explode_block_ids(block_count))
        .withColumns(
            {
                "_tile": tile_id,
                "_on_left": own_block == low,
                "_on_right": own_block == high,
            }
        )
        .drop("_size", "_other")
    )
    process_tile = _make_tile_function(side, side, kernel, schema, both_ways=True)
    return buckets.by_tile(copies).applyInArrow(process_tile, schema)


def map_passing(
    held: DataFrame,
    passing: DataFrame,
    kernel: StreamingKernel,
    schema: str,
    order: Sequence[Column | str],
    tasks: int,
) -> DataFrame:
    """Apply a streaming `kernel` to tiles assigned by the caller in both tables' `tile` column.

    A task buffers only a tile's `held` rows. The `passing` rows are streamed, so there may be any
    number of them, or none. Both sides are sorted by `order`, and are read and shuffled only once.
    """
    held_columns = held.drop("tile").columns
    passing_columns = passing.drop("tile").columns
    output = to_arrow_schema(StructType.fromDDL(schema))
    tasks = min(tasks, _MOST_TASKS)

    def process_tile(
        tile_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[arrays.ColumnArrays]:
        sides = arrays.group_sorted_batches(tile_batches, "_passes")
        first_batch = next(first_side := next(sides))
        if not first_batch["_passes"][0].as_py():
            held_rows = pa.Table.from_batches([first_batch, *first_side]).select(
                held_columns
            )
            yield from kernel(
                held_rows, (batch.select(passing_columns) for batch in next(sides, ()))
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            chain.from_iterable(
                map(process_tile, arrays.group_sorted_batches(batches, "tile"))
            ),
            output,
        )

    return (
        held.withColumn("_passes", lit(False))
        .unionByName(passing.withColumn("_passes", lit(True)), allowMissingColumns=True)
        .repartitionById(tasks, (col("tile") % tasks).cast("int"))
        .sortWithinPartitions("tile", "_passes", *order)
        .mapInArrow(process_partition, schema)
    )


def map_batches(
    rows: DataFrame,
    kernel: Callable[[pa.Table], Iterable[arrays.ColumnArrays]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each non-empty Arrow batch, without shuffling."""
    output = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (kernel(pa.table(batch)) for batch in batches if batch.num_rows)
        return _to_record_batches(chain.from_iterable(results), output)

    return rows.mapInArrow(process_partition, schema)


def _to_record_batches(
    results: Iterable[arrays.ColumnArrays], output: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in arrays.rebatch(results, _OUTPUT_ROWS_AT_ONCE):
        arrow_arrays = [
            pa.array(c, field.type, from_pandas=True)
            for c, field in zip(columns, output)
        ]
        yield pa.record_batch(arrow_arrays, schema=output)


def _make_tile_function(
    left: TileInput,
    right: TileInput,
    kernel: Kernel,
    schema: str,
    both_ways: bool = False,
):
    """Build the function that splits a tile into its two sides and streams the kernel's results."""
    layouts = [(side.rows.columns, side.key) for side in (left, right)]
    output = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        on_left = arrays.values(rows, "_on_left")
        on_right = arrays.values(rows, "_on_right")
        if not (on_left.any() and on_right.any()):
            return
        # Sort so that a retried task sees its rows in the same order as the first attempt.
        left_rows, right_rows = (
            rows.select(columns).filter(mask).sort_by(key)
            for (columns, key), mask in zip(layouts, (on_left, on_right))
        )
        block_pairs = [(left_rows, right_rows)]
        if both_ways and not on_left.all():
            block_pairs.append((right_rows, left_rows))
        yield from _to_record_batches(
            chain.from_iterable(kernel(*pair) for pair in block_pairs), output
        )

    return process_tile
