"""Numeric column expressions: rounding, correlation, vectors and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, nanvl, sqrt, when

# Scores are compared and reported at this precision, so that floating-point summation order never
# affects tie-breaking or threshold checks.
DECIMALS = 9

# Tolerance for that rounding when a bound is used for pruning.
SCORE_TOLERANCE = 10.0**-DECIMALS

# A variance below this fraction of the mean square is floating-point noise and is treated as zero.
CONSTANT_TOLERANCE = 1e-12


def round_score(score: Column | str, decimals: int = DECIMALS) -> Column:
    """Round a score to comparison precision. Adding zero normalizes -0.0 to 0.0."""
    return F.round(score, decimals) + 0.0


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def clip(value: Column, bounds: tuple[float, float]) -> Column:
    """Clip a value to the (low, high) bounds, preserving nulls."""
    low, high = map(float, bounds)
    return when(value < low, low).when(value > high, high).otherwise(value)


def pearson(
    n: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Compute the Pearson correlation from the count and sums, or null if x or y is constant."""
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    tolerance = n * CONSTANT_TOLERANCE
    is_defined = (scaled_var_x > tolerance * (sum_xx + n)) & (
        scaled_var_y > tolerance * (sum_yy + n)
    )
    correlation = when(
        is_defined, (n * sum_xy - sum_x * sum_y) / sqrt(scaled_var_x * scaled_var_y)
    )
    return clip(nan_to_null(correlation), (-1, 1))


def dot(left: Column, right: Column, size: int) -> Column:
    """Compute the dot product of two arrays of length `size`, unrolled to enable Spark codegen."""
    return sum((left[i] * right[i] for i in range(size)), lit(0.0))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(actual - predicted, 2)))


def mae(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(actual - predicted))
