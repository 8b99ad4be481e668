"""Streaming jobs that read from file source directories.

Each job processes the files added since its last run and then stops. If a trigger interval is given
as `every` (e.g. "1 minute"), it keeps running. All jobs except `stream_rating_files` read Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.factor_model import FactorModel
from tastemill.operators.itemsets import MIN_SUPPORT
from tastemill.operators.rating_matrix import RARE_TITLE_THRESHOLD
from tastemill.sources.state import BUCKETS
from tastemill.sources.stored import StoredTable
from tastemill.sources.tables import read_movies, read_stream
from tastemill.streaming.base import StreamJob
from tastemill.streaming.purchases import (
    MonthlyBaskets,
    PairRules,
    PurchaseRecommendations,
)
from tastemill.streaming.ratings import (
    FactorEstimates,
    LatestFavorites,
    RatingCells,
    RatingFiles,
    TitlePopularity,
)


def _run_stream(
    job: StreamJob, stream_df: DataFrame, trigger_interval: str | None
) -> StreamJob:
    job.start(stream_df, trigger_interval).awaitTermination()
    return job


def stream_rating_files(
    spark: SparkSession, folder: str, output: str, *, every: str | None = None
) -> StreamJob:
    """Ingest each rating CSV file once, as it arrives.

    Maintains `ratings`, `quarantine` and `load_log`.
    """
    job = RatingFiles(spark, output)
    return _run_stream(job, job.watch(folder), every)


def stream_baskets(
    spark: SparkSession, purchases: str, output: str, *, every: str | None = None
) -> StreamJob:
    """Incrementally update the monthly baskets.

    Maintains `baskets`.
    """
    stream_df = read_stream(spark, "service_purchases", purchases)
    return _run_stream(MonthlyBaskets(spark, output), stream_df, every)


def stream_pair_counts(
    spark: SparkSession,
    purchases: str,
    output: str,
    *,
    min_support: float = MIN_SUPPORT,
    every: str | None = None,
) -> StreamJob:
    """Incrementally update the co-occurrence counts used for pairwise association rules.

    Maintains `baskets`, `pair_counts` and `basket_total`.
    """
    stream_df = read_stream(spark, "service_purchases", purchases)
    return _run_stream(PairRules(spark, output, min_support), stream_df, every)


def stream_offers(
    spark: SparkSession,
    purchases: str,
    output: str,
    *,
    rules: str | None = None,
    every: str | None = None,
) -> StreamJob:
    """Recommend a follow-up service for each purchase.

    Maintains `answers`. The first run requires the path of a stored `rules` table; later runs reuse
    those rules unless new ones are provided.
    """
    job = PurchaseRecommendations(spark, output)
    if rules:
        job.use_rules(StoredTable(spark, rules).read())
    return _run_stream(job, read_stream(spark, "service_purchases", purchases), every)


def stream_popularity(
    spark: SparkSession,
    movies: str,
    ratings: str,
    output: str,
    *,
    rare_up_to: int = RARE_TITLE_THRESHOLD,
    every: str | None = None,
) -> StreamJob:
    """Incrementally update the rating count and mean rating of each title.

    Maintains `movies` and `titles`.
    """
    job = TitlePopularity(
        spark, output, read_movies(spark, movies, "parquet"), rare_up_to
    )
    return _run_stream(job, read_stream(spark, "ratings", ratings), every)


def stream_matrix(
    spark: SparkSession,
    movies: str,
    ratings: str,
    output: str,
    *,
    rare_up_to: int = RARE_TITLE_THRESHOLD,
    buckets: int = BUCKETS,
    every: str | None = None,
) -> StreamJob:
    """Incrementally update the user-by-title rating matrix.

    Maintains `cells` (bucketed by user into `buckets` buckets) and `movie_rows`.
    """
    job = RatingCells(
        spark, output, read_movies(spark, movies, "parquet"), rare_up_to, buckets
    )
    return _run_stream(job, read_stream(spark, "ratings", ratings), every)


def stream_favorites(
    spark: SparkSession, ratings: str, output: str, *, every: str | None = None
) -> StreamJob:
    """Incrementally update each user's latest five-star movie.

    Maintains `favorites`.
    """
    return _run_stream(
        LatestFavorites(spark, output), read_stream(spark, "ratings", ratings), every
    )


def stream_estimates(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    model: str | None = None,
    every: str | None = None,
) -> StreamJob:
    """Predict a rating for each requested user-movie pair.

    Maintains `answers`. The first run requires the path of a stored `model`; later runs reuse that
    model unless a new one is provided.
    """
    job = FactorEstimates(spark, output)
    if model:
        job.use_model(FactorModel.load(StoredTable(spark, model)))
    return _run_stream(job, read_stream(spark, "pair_requests", requests), every)
