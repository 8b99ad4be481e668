"""Shared Spark helpers for corpus operators: running kernels, handling ids and joining results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, to_json

from tastemill.functions import arrays
from tastemill.operators.ranking import first_per_group
from tastemill.sources.scratch import materialize_with_count

# Bytes of text per kernel call. A kernel's temporary arrays are tens of times larger.
CHUNK_BYTES = 1 << 19

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 64

# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = 2_000_000

# Maps texts to one value each, returned as a single array or in batches if the values are large.
Kernel = Callable[[pa.Array], pa.Array | Iterator[pa.Array]]


def chunk_by_bytes(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` bytes, without splitting any text."""
    yield from arrays.chunk_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield a partition's rows in chunks, each paired with its `text` column."""
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], target_bytes):
            yield batch[rows], batch["text"][rows].cast(pa.string())


def make_text_udf(
    kernel: Kernel, return_type: str, target_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to chunks of texts."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_by_bytes(texts, target_bytes):
                values = kernel(texts[rows].cast(pa.string()))
                yield from [values] if isinstance(values, pa.Array) else values

    # Mark as nondeterministic, or a filter on the result would rerun the UDF in a second worker.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield each group from batches sorted by `key`; far cheaper per group than a grouped map."""

    def iter_group_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = arrays.values(batch, key)
            starts = arrays.find_run_starts(keys)
            for start, end in zip(starts, np.append(starts[1:], len(keys))):
                yield keys[start], batch[start:end]

    for _, group in groupby(iter_group_slices(), lambda keyed_slice: keyed_slice[0]):
        yield pa.Table.from_batches([rows for _, rows in group])


def get_unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `rows` as a top-level column."""
    temp_col = get_unused_column_name(rows)
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left join `results` to `rows` and add the struct fields from `build_output` as columns.

    `build_output` receives, as a struct, the row of `results` whose first column equals `key`, or
    null if there is no match.
    """
    # Computing the join key up front lets Spark prune the columns it was derived from.
    rows = rows.withColumn(key_col := get_unused_column_name(rows), key)
    packed = results.select(
        F.struct("*").alias(result_col := get_unused_column_name(rows))
    )
    joined = rows.join(
        packed, col(key_col) == col(result_col)[results.columns[0]], "left"
    )
    return with_struct_fields(joined, build_output(col(result_col))).drop(
        key_col, result_col
    )


def broadcast_if_small(numbers: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count, `rows`, is at most `BROADCAST_ROWS`.

    Broadcasting avoids shuffling the texts it is joined to. Above the limit, the join shuffles
    both sides.
    """
    return broadcast(numbers) if rows <= BROADCAST_ROWS else numbers


def materialize_for_join(numbers: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, then apply `broadcast_if_small`."""
    return broadcast_if_small(*materialize_with_count(numbers))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return the rows whose `doc_id` is (`left_semi`) or is not (`left_anti`) in `ids`."""
    id_col = get_unused_column_name(docs)
    return docs.join(
        materialize_for_join(ids.toDF(id_col)), col("doc_id") == col(id_col), how
    )


def deduplicate_by_id(rows: DataFrame, key: str, content_col: str) -> DataFrame:
    """Keep the row whose `content_col` sorts last for each id. Rows with a null id are all kept."""
    id_col = get_unused_column_name(rows)
    id_counts = rows.groupBy(col(key).alias(id_col)).count().dropna()
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        id_counts.filter(col("count") > 1).select(id_col)
    )
    if not num_duplicate_ids:
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids, num_duplicate_ids)
    same_id = col(key) == col(id_col)
    duplicate_rows = rows.join(duplicate_ids, same_id, "left_semi").select(
        col(key).alias("id"),
        col(content_col).alias("content"),
        F.struct("*").alias("row"),
    )
    deduplicated = first_per_group(
        duplicate_rows, ["id"], [desc("content"), to_json("row")]
    )
    return rows.join(duplicate_ids, same_id, "left_anti").union(
        deduplicated.select("row.*")
    )
