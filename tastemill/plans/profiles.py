"""Data quality checks and profiling of the input tables, to run before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import profiling, rating_log, rating_matrix
from tastemill.sources.tables import load


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with missing values, out-of-range values, unknown movies or duplicates."""
    return rating_log.build_quality_report(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "movies")
    )


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users and titles at each stage from the raw ratings to the rating matrix."""
    return rating_matrix.compute_stage_counts(
        load(spark, data_dir, "movies"), load(spark, data_dir, "ratings")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, non-null count and distinct count of each column in the four main inputs."""
    table_names = ("ratings", "movies", "movie_metadata", "service_purchases")
    return profiling.profile_columns(
        {name: load(spark, data_dir, name) for name in table_names}
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of purchase IDs and ratings."""
    columns_by_table = {
        "service_purchases": ["user_id", "service_id", "category_id"],
        "ratings": ["rating"],
    }
    return profiling.summarize_numbers(
        {
            name: load(spark, data_dir, name).select(columns)
            for name, columns in columns_by_table.items()
        }
    )


def metadata_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five records of the movie metadata."""
    metadata_df = load(spark, data_dir, "movie_metadata").select(
        "row_no", "title", "overview"
    )
    return profiling.head_and_tail(metadata_df, "row_no")


def approx_title_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters of each title, per year and overall."""
    return rating_log.estimate_distinct_raters(
        load(spark, data_dir, "movies"), load(spark, data_dir, "ratings")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user activity, movie popularity and ratings, to help set thresholds."""
    measures = rating_log.compute_activity_measures(load(spark, data_dir, "ratings"))
    return profiling.approximate_quantiles(measures, (25, 50, 75, 90, 99))
