"""Data profiling: column statistics, numeric summaries, previews and random samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tastemill.functions.keys import column_named, uniform
from tastemill.functions.stats import nan_to_null
from tastemill.operators.ranking import with_running_total
from tastemill.session import single_row_df
from tastemill.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_TYPE_CATEGORIES = {
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
    "time": (TimestampType, TimestampNTZType, DateType),
}


def _get_type_category(field: StructField) -> str:
    matches = (
        category
        for category, types in _TYPE_CATEGORIES.items()
        if isinstance(field.dataType, types)
    )
    return next(matches, field.dataType.typeName())


def _nan_as_null_column(field: StructField) -> Column:
    column = column_named(field.name)
    can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
    return nan_to_null(column) if can_be_nan else column


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type category and the row, non-null and distinct counts of every table column."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(_get_type_category(field)).alias("kind"),
                count("*").alias("row_count"),
                count(_nan_as_null_column(field)).alias("non_null"),
                count_distinct(_nan_as_null_column(field)).alias("distinct_values"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    profiles = reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )
    return profiles.withColumn("has_values", col("non_null") > 0)


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    numeric_df = df.select(
        *(_nan_as_null_column(f).cast("double").alias(f.name) for f in df.schema)
    )
    return (
        numeric_df.unpivot([], None, "column_name", "value")
        .dropna()
        .groupBy(lit(table_name).alias("table_name"), "column_name", "value")
        .agg(count("*").alias("copies"))
    )


def _interpolated_quantile(probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over values and their cumulative counts."""
    position = (col("value_count") - 1) * probability
    start = col("through") - col("copies")
    end = col("through")

    def value_at(index: Column) -> Column:
        return F.max(when((start <= index) & (index < end), col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(interpolated)


def summarize_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    Spark's exact `percentile` collects a column's distinct values in a single task. Here the values
    stay range-partitioned, and cumulative counts are used to locate each quartile.
    """
    keys = ["table_name", "column_name"]
    value, frequency = col("value"), col("copies")
    value_counts = materialize(
        reduce(DataFrame.union, (_value_counts(*item) for item in tables.items()))
    )
    means = value_counts.groupBy(keys).agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
    variance = try_divide(
        F.sum(F.pow(value - col("mean"), 2) * frequency), F.sum(frequency) - 1
    )
    summaries = (
        with_running_total(value_counts, keys, ["value"], "copies", "through")
        # Safe to broadcast: one row per summarized column.
        .join(broadcast(means), keys)
        .groupBy(*keys, "value_count", "mean")
        .agg(
            sqrt(variance).alias("std"),
            F.min(value).alias("minimum"),
            *(
                _interpolated_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("maximum"),
        )
    )
    column_keys = [
        struct(lit(name).alias(keys[0]), lit(column).alias(keys[1]))
        for name, df in tables.items()
        for column in df.columns
    ]
    all_columns = single_row_df(value_counts.sparkSession).select(
        inline(array(*column_keys))
    )
    return all_columns.join(summaries, keys, "left").fillna({"value_count": 0})


def approximate_quantiles(
    measures: DataFrame, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of `value` per `measure` using a mergeable, fixed-accuracy sketch."""
    # Use a quarter of the error budget to leave headroom for merging partial sketches.
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], round(4 / rank_error)
    )
    return (
        measures.groupBy("measure")
        .agg(count("value").alias("value_count"), quantiles.alias("quantile"))
        .withColumn("percent", lit(list(percentiles)))
        .select("measure", "value_count", inline(arrays_zip("percent", "quantile")))
        .select("measure", "percent", "value_count", "quantile")
    )


def head_and_tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first and last `n` rows ordered by a unique column, with `side` and `position`."""
    row_struct = struct(order_by, *(name for name in df.columns if name != order_by))

    def take_rows(side: str, ascending: bool, position: Column) -> DataFrame:
        return (
            df.orderBy(order_by, ascending=ascending)
            .limit(n)
            .agg(sort_array(collect_list(row_struct), ascending).alias("rows"))
            .select(posexplode("rows").alias("offset", "row"))
            .select(lit(side).alias("side"), position.alias("position"), "row.*")
        )

    offset = col("offset").cast("bigint")
    return take_rows("head", True, offset + 1).union(
        take_rows("tail", False, df.count() - offset)
    )


def sample_one_per_kind(members: DataFrame, seed: int) -> DataFrame:
    """Sample one random `member` per `kind` and report the number of distinct members."""
    random_sort_key = struct(uniform(seed, "draw", "member"), "member")
    return (
        members.distinct()
        .groupBy("kind")
        .agg(
            F.min(random_sort_key)["member"].alias("drawn"),
            count("*").alias("population"),
        )
    )
