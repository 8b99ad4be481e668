"""Jobs that profile the inputs and run data quality checks before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastemill.jobs.output import Output
from tastemill.operators.profiling import profile_columns
from tastemill.operators.rating_log import RATING_SCALE, build_quality_report
from tastemill.operators.rating_matrix import RARE_TITLE_THRESHOLD, compute_stage_counts
from tastemill.sources.scratch import clears_scratch
from tastemill.sources.tables import InputFormat, read_movies, read_ratings


@clears_scratch
def profile_ratings(
    spark: SparkSession,
    movies: str,
    ratings: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    scale: Sequence[float] = RATING_SCALE,
    rare_up_to: int = RARE_TITLE_THRESHOLD,
) -> Output:
    """Run data quality checks on the ratings and report how many pass the popularity filter.

    Writes `quality` with the rows that fail each check, `columns` with a profile of both inputs,
    and `shapes` with the row, user and title counts at each stage of building the rating matrix.
    """
    output_store = Output(spark, output)
    movies_df = read_movies(spark, movies, input_format, output_store.quarantine)
    ratings_df = read_ratings(spark, ratings, input_format, output_store.quarantine)
    output_store.write(
        "quality", build_quality_report(ratings_df, movies_df, tuple(scale))
    )
    output_store.write(
        "columns", profile_columns({"ratings": ratings_df, "movies": movies_df})
    )
    output_store.write(
        "shapes", compute_stage_counts(movies_df, ratings_df, rare_up_to)
    )
    return output_store
