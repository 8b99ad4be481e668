"""Jobs that train, evaluate and apply the latent-factor model.

If `movie_ids` is given, the model is trained only on the ratings of those movies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tastemill.functions.stats import mae, rmse
from tastemill.jobs.output import Output
from tastemill.operators import tuning
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.factor_training import Training, fit
from tastemill.operators.rating_log import RATING_SCALE, filter_valid_ratings
from tastemill.operators.splits import FOLDS, TEST_SHARE, split_of
from tastemill.sources.scratch import clears_scratch
from tastemill.sources.stored import StoredTable
from tastemill.sources.tables import (
    InputFormat,
    to_id_df,
    read_movies,
    read_pair_requests,
    read_ratings,
)


def _load_training_ratings(
    output_store: Output,
    ratings: str,
    input_format: InputFormat,
    movie_ids: Sequence[int] | DataFrame | None,
) -> DataFrame:
    ratings_df = read_ratings(
        output_store.spark, ratings, input_format, output_store.quarantine
    )
    if movie_ids is None:
        return ratings_df
    return ratings_df.join(
        to_id_df(output_store.spark, "movie_id", movie_ids), "movie_id", "left_semi"
    )


@clears_scratch
def evaluate_holdout(
    spark: SparkSession,
    ratings: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    movie_ids: Sequence[int] | DataFrame | None = None,
    test_share: float = TEST_SHARE,
    scale: Sequence[float] = RATING_SCALE,
    seed: int = Training.seed,
    rank: int = Training.rank,
    passes: int = Training.passes,
    regularization: float = Training.regularization,
) -> Output:
    """Fit a model on a training split of the ratings and evaluate it on the holdout set.

    Writes `predictions` for all valid ratings, and a `report` with the test metrics. The metrics
    include cold-start rows, whose user or movie was not seen in training.
    """
    output_store = Output(spark, output)
    ratings_df = filter_valid_ratings(
        _load_training_ratings(output_store, ratings, input_format, movie_ids)
    ).select("user_id", "movie_id", "rating", split_of(seed, test_share).alias("split"))
    is_test = col("split") == "test"
    model = fit(
        ratings_df.filter(~is_test),
        Training(rank, passes, regularization, seed, tuple(scale)),
    )
    predictions_df = output_store.write("predictions", model.estimate(ratings_df))
    metrics_df = predictions_df.filter(is_test).agg(
        F.count("*").alias("test_rows"),
        count_if(col("known") != "both").alias("rows_with_unseen_ids"),
        rmse(col("rating"), col("estimate")).alias("rmse"),
        mae(col("rating"), col("estimate")).alias("mae"),
        rmse(col("rating"), lit(model.mean)).alias("mean_rmse"),
    )
    output_store.report(**metrics_df.first().asDict())
    return output_store


@clears_scratch
def train_model(
    spark: SparkSession,
    ratings: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    movie_ids: Sequence[int] | DataFrame | None = None,
    scale: Sequence[float] = RATING_SCALE,
    seed: int = Training.seed,
    rank: int = Training.rank,
    passes: int = Training.passes,
    regularization: float = Training.regularization,
) -> Output:
    """Train on all valid ratings and save the model for serving.

    Writes `model`, which can be read with `FactorModel.load`.
    """
    output_store = Output(spark, output)
    params = Training(rank, passes, regularization, seed, tuple(scale))
    fit(
        _load_training_ratings(output_store, ratings, input_format, movie_ids), params
    ).save(output_store.table("model"))
    return output_store


@clears_scratch
def tune_and_estimate(
    spark: SparkSession,
    ratings: str,
    requests: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    movie_ids: Sequence[int] | DataFrame | None = None,
    passes: Sequence[int] = tuning.PASSES_GRID,
    regularizations: Sequence[float] = tuning.REGULARIZATION_GRID,
    folds: int = FOLDS,
    choose_by: tuning.Measure = "rmse",
    scale: Sequence[float] = RATING_SCALE,
    seed: int = Training.seed,
    rank: int = Training.rank,
) -> Output:
    """Tune hyperparameters by cross-validation, refit on all ratings and score the requests.

    Writes `grid` with the metrics for every combination, the refitted `model`, and `estimates`.
    """
    output_store = Output(spark, output)
    ratings_df = _load_training_ratings(output_store, ratings, input_format, movie_ids)
    base_params = Training(rank=rank, seed=seed, scale=tuple(scale))
    grid_df = tuning.grid_search(
        ratings_df, passes, regularizations, base_params, folds, choose_by
    )
    best_params, cv_rmse = tuning.best_training(
        output_store.write("grid", grid_df), base_params
    )
    model = fit(ratings_df, best_params)
    model.save(output_store.table("model"))
    tuning_columns = {
        "passes": lit(best_params.passes),
        "setting": lit(best_params.regularization),
        "cv_rmse": lit(cv_rmse).cast("double"),
    }
    requests_df = read_pair_requests(
        spark, requests, input_format, output_store.quarantine
    )
    output_store.write(
        "estimates", model.estimate(requests_df).withColumns(tuning_columns)
    )
    return output_store


@clears_scratch
def estimate_ratings(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
) -> Output:
    """Predict ratings for the requested user-movie pairs with a saved model.

    Writes `estimates`.
    """
    output_store = Output(spark, output)
    requests_df = read_pair_requests(
        spark, requests, input_format, output_store.quarantine
    )
    output_store.write(
        "estimates", FactorModel.load(StoredTable(spark, model)).estimate(requests_df)
    )
    return output_store


@clears_scratch
def recommend_by_factors(
    spark: SparkSession,
    model: str,
    movies: str,
    ratings: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
    count: int = 10,
) -> Output:
    """Recommend the top-scoring unrated movies for every user in a saved model.

    Writes `recommendations`.
    """
    output_store = Output(spark, output)
    movies_df = read_movies(spark, movies, input_format, output_store.quarantine)
    ratings_df = read_ratings(spark, ratings, input_format, output_store.quarantine)
    recommendations_df = FactorModel.load(StoredTable(spark, model)).top_picks(
        movies_df, ratings_df, count
    )
    output_store.write("recommendations", recommendations_df)
    return output_store
