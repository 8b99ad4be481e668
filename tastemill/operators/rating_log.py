"""Views and data quality checks for the raw rating log: `user_id`, `movie_id`, `rating`, `rated_at`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    isnotnull,
    isnull,
    lit,
    lpad,
    try_divide,
    when,
    year,
)

from tastemill.functions.stats import nan_to_null
from tastemill.operators.ranking import first_per_group

# The declared rating scale, and the rating that marks a movie as a favorite.
RATING_SCALE = (1.0, 5.0)
FAVORITE_RATING = 5.0

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def is_valid_rating() -> Column:
    """Return a predicate for rows with a non-null user and a non-null, non-NaN rating."""
    return isnotnull("user_id") & isnotnull("rating") & ~isnan("rating")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that have both a user and a rating."""
    return ratings.filter(is_valid_rating())


def is_rated_before(cutoff: str) -> Column:
    """Return a predicate for ratings made before `cutoff`; null if `rated_at` is null."""
    return col("rated_at") < lit(cutoff).cast("timestamp_ntz")


def count_rows_per_movie(ratings: DataFrame) -> DataFrame:
    """Return the `row_count` per `movie_id`, including incomplete rows."""
    return ratings.groupBy("movie_id").agg(count("*").alias("row_count"))


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Compute `rating_sum` and `rating_count` per user and movie.

    Aggregating repeated ratings up front limits each user to one row per movie.
    """
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.sum("rating").alias("rating_sum"), count("*").alias("rating_count"))
    )


def filter_favorite_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null user and a rating equal to `FAVORITE_RATING`."""
    return ratings.filter(isnotnull("user_id") & (col("rating") == FAVORITE_RATING))


def get_latest_favorites(ratings: DataFrame) -> DataFrame:
    """Return each user's latest favorite.

    Null timestamps are treated as oldest, and ties are broken by the lowest `movie_id`.
    """
    favorites = filter_favorite_ratings(ratings).select(
        "user_id", "movie_id", "rated_at"
    )
    return first_per_group(
        favorites, ["user_id"], [desc_nulls_last("rated_at"), "movie_id"]
    )


def get_ratings_for_titles(
    movies: DataFrame, ratings: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return the valid ratings of all movies matching `titles`, with the `title` column added."""
    matched_movies = movies.select("movie_id", "title").join(
        titles.select("title"), "title", "left_semi"
    )
    return filter_valid_ratings(ratings).join(matched_movies, "movie_id")


def build_quality_report(
    ratings: DataFrame, movies: DataFrame, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Compute the count and fraction of rows failing each data quality check in a single scan."""
    rating = col("rating")
    frequency = col("copies")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    pair_stats = (
        ratings.groupBy(
            "user_id", "movie_id", nan_to_null(rating).alias("rating"), "rated_at"
        )
        .agg(count("*").alias("copies"))
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum(frequency).alias("copies"),
            count_rows_where(isnull("user_id")).alias("no_user"),
            count_rows_where(rating.isNull()).alias("no_rating"),
            count_rows_where(isnull("rated_at")).alias("no_time"),
            count_rows_where(~rating.between(*scale)).alias("off_scale"),
            F.sum(frequency - 1).alias("repeated_row"),
            when(isnotnull("user_id"), F.sum(frequency) - 1)
            .otherwise(0)
            .alias("repeated_pair"),
        )
    )
    check_cols = pair_stats.columns[3:]
    totals = (
        pair_stats.groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in ("copies", *check_cols)))
        .join(
            movies.select("movie_id", lit(True).alias("catalogued")), "movie_id", "left"
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("copies", *check_cols)),
            count_rows_where(isnull("catalogued")).alias("unknown_movie"),
        )
        .fillna(0)
    )
    return totals.unpivot("copies", None, "check_name", "failing").select(
        "check_name", "failing", try_divide("failing", "copies").alias("share")
    )


def compute_activity_measures(ratings: DataFrame) -> DataFrame:
    """Return (`measure`, `value`) rows of valid ratings: counts `per_user` and `per_movie`, and each `rating`."""
    valid_ratings = filter_valid_ratings(ratings)

    def select_measure(name: str, df: DataFrame, value_col: str) -> DataFrame:
        return df.select(
            lit(name).alias("measure"), col(value_col).cast("double").alias("value")
        )

    return (
        select_measure("per_user", valid_ratings.groupBy("user_id").count(), "count")
        .union(
            select_measure(
                "per_movie", valid_ratings.groupBy("movie_id").count(), "count"
            )
        )
        .union(select_measure("rating", valid_ratings, "rating"))
    )


def estimate_distinct_raters(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct `raters` per title, by year and for `all` years.

    Only fixed-size HyperLogLog sketches are shuffled. Yearly sketches are merged for the overall count.
    """
    period = coalesce(lpad(col("year").cast("string"), 4, "0"), lit("undated"))
    approx_raters = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        ratings.filter(isnotnull("user_id"))
        .groupBy("movie_id", year("rated_at").alias("year"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
        .join(movies.select("movie_id", "title"), "movie_id")
        .withColumn("period", explode(array(period, lit("all"))))
        .groupBy("title", "period")
        .agg(F.sum("rows").alias("row_count"), approx_raters.alias("raters"))
    )
