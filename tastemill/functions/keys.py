"""Column name escaping, composite keys, hash partitioning and deterministic random numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_FRACTION_BITS = 53


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _composite_key(first: Column, second: Column) -> Column:
    # Unlike concat_ws, concat returns null if any part is null, so incomplete keys cannot collide.
    return concat(first.cast("string"), lit("_"), second.cast("string"))


def service_key(service_id: Column, category_id: Column) -> Column:
    """Build a composite service key such as `2_0`. Service ids are only unique per category."""
    return _composite_key(service_id, category_id)


def year_month(timestamp: Column) -> Column:
    """Extract yyyy-MM from a `timestamp_ntz` or its string form, ignoring the session time zone."""
    return substring(timestamp.cast("string"), 1, 7)


def basket_key(user_id: Column, month: Column) -> Column:
    """Build the composite key of a user's monthly basket, such as `7256_2017-08`."""
    return _composite_key(user_id, month)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the arguments.

    Use this instead of `rand`, whose values change with partitioning and task retries. Different
    salts give independent values for the same seed and keys.
    """
    hash_value = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def hash_block(key: Column | str, num_blocks: Column | int) -> Column:
    """Hash a key to a block id from 0 to `num_blocks` - 1."""
    return pmod(xxhash64(key), lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: Column | int) -> Column:
    """Generate one row per block id, from 0 to `num_blocks` - 1."""
    return explode(sequence(lit(0), lit(num_blocks) - 1))


def lookup_by_index(values: Iterable[int], index: Column | str) -> Column:
    """Look up `index` in a short literal array of integers, returning null if out of bounds."""
    return get(
        expr(f"array({', '.join(map(str, values))})").cast("array<bigint>"), index
    )
