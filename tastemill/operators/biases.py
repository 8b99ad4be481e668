"""User and movie biases: offsets from the global mean rating, regularized towards zero."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tastemill.functions.stats import clip, mae, rmse
from tastemill.operators.rating_blocks import Block, RatingBlocks, rating_blocks
from tastemill.operators.rating_log import RATING_SCALE, filter_valid_ratings
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.sources.scratch import materialize, materialize_with_metrics

# Regularization strength: each user or movie gets this many pseudo-ratings at the expected value.
DAMPING = 10.0


def compute_baseline_errors(
    train: DataFrame,
    test: DataFrame,
    damping: float = DAMPING,
    scale: tuple[float, float] = RATING_SCALE,
) -> DataFrame:
    """Return test RMSE and MAE for the training mean, plus movie biases, plus user biases."""
    train = filter_valid_ratings(train)
    movie_stats, metrics = materialize_with_metrics(
        train.groupBy("movie_id").agg(
            F.sum("rating").alias("total"), count("*").alias("rows")
        ),
        mean=F.sum("total") / F.sum("rows"),
    )
    mean = lit(metrics["mean"]).cast("double")
    movie_bias = (col("total") - mean * col("rows")) / (col("rows") + damping)
    movies = movie_stats.select("movie_id", movie_bias.alias("movie_bias"))
    user_bias = F.sum(col("rating") - mean - col("movie_bias")) / (count("*") + damping)
    users = (
        train.join(movies, "movie_id")
        .groupBy("user_id")
        .agg(user_bias.alias("user_bias"))
    )

    predictions = {
        "mean": mean,
        "movie": mean + col("movie_bias"),
        "movie_user": mean + col("movie_bias") + col("user_bias"),
    }
    errors = (
        struct(
            lit(name).alias("predictor"),
            count("*").alias("test_rows"),
            rmse(col("rating"), clip(prediction, scale)).alias("rmse"),
            mae(col("rating"), clip(prediction, scale)).alias("mae"),
        )
        for name, prediction in predictions.items()
    )
    return (
        filter_valid_ratings(test)
        .join(movies, "movie_id", "left")
        .join(prepare_for_skew_join(users), "user_id", "left")
        .fillna(0.0, ["movie_bias", "user_bias"])
        .agg(array(*errors).alias("errors"))
        .select(inline("errors"))
    )


def _solve_user_biases(block: Block, offsets: np.ndarray, damping: float) -> np.ndarray:
    return block.per_user(block.weight * offsets) / (
        block.per_user(block.weight) + damping
    )


def _sum_residuals_by_movie(
    block: Block, offsets: np.ndarray, damping: float
) -> np.ndarray:
    """Sum the weighted residuals per movie after subtracting the optimal user biases."""
    user_biases = _solve_user_biases(block, offsets, damping)[block.user]
    return block.per_movie(block.weight * (offsets - user_biases))


def _solve_movie_biases(
    blocks: RatingBlocks, damping: float, tolerance: float
) -> DataFrame:
    """Solve for movie biases by preconditioned conjugate gradients, with user biases eliminated.

    Alternating user and movie updates converges slowly when the biases of heavy raters and popular
    movies are strongly coupled. This method needs about ten passes regardless.
    """
    mean = blocks.mean()

    def compute_initial_state(_, block: Block, __) -> pa.Table:
        user_share = block.weight / (block.per_user(block.weight) + damping)[block.user]
        return pa.table(
            {
                "movie_id": block.movie_ids,
                "residual": _sum_residuals_by_movie(
                    block, block.rating - mean, damping
                ),
                "diagonal": block.per_movie(block.weight * (1 - user_share)),
            }
        )

    def compute_matvec(_, block: Block, vectors: np.ndarray) -> pa.Table:
        matvec = _sum_residuals_by_movie(block, vectors[block.movie, 0], damping)
        return pa.table({"movie_id": block.movie_ids, "image": matvec})

    bias, residual, diagonal, direction, matvec = map(
        col, ("bias", "residual", "diagonal", "direction", "image")
    )
    movies = materialize(blocks.movies().withColumn("bias", lit(0.0)))
    state, metrics = materialize_with_metrics(
        blocks.apply(
            movies.withColumn("vector", array(bias)),
            compute_initial_state,
            "movie_id bigint, residual double, diagonal double",
        )
        .groupBy("movie_id")
        .agg(
            F.sum(residual).alias("residual"),
            (F.sum(diagonal) + damping).alias("diagonal"),
        )
        .join(movies, "movie_id")
        .withColumn("direction", residual / diagonal),
        error=F.sum(residual * residual / diagonal),
    )
    # error / damping approximates the squared distance from the solution.
    error = metrics["error"] or 0.0
    while error > damping * tolerance**2:
        search_vectors = state.withColumn("vector", array(direction))
        with_matvec, metrics = materialize_with_metrics(
            blocks.apply(
                search_vectors, compute_matvec, "movie_id bigint, image double"
            )
            .groupBy("movie_id")
            .agg(F.sum(matvec).alias("image"))
            .join(state, "movie_id")
            .withColumn("image", matvec + damping * direction),
            error=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / diagonal),
            size=F.sum(matvec * matvec / diagonal),
        )
        step = metrics["error"] / metrics["curvature"]
        error = (
            metrics["error"]
            - 2 * step * metrics["overlap"]
            + step * step * metrics["size"]
        )
        state = (
            with_matvec.withColumns(
                {"bias": bias + step * direction, "residual": residual - step * matvec}
            )
            .withColumn(
                "direction", residual / diagonal + error / metrics["error"] * direction
            )
            .drop("image")
        )
    return state


def fit_biases(
    ratings: DataFrame, damping: float = DAMPING, tolerance: float = 1e-7
) -> DataFrame:
    """Fit user and movie biases by least squares with an L2 penalty weighted by `damping`.

    Returns one row per user and one per movie, with `kind`, `id`, `rating_count` and `baseline`
    (the global mean plus the bias).
    """
    with rating_blocks(ratings) as blocks:
        mean = blocks.mean()
        movies = _solve_movie_biases(blocks, damping, tolerance)

        def compute_user_biases(_, block: Block, vectors: np.ndarray) -> pa.Table:
            offsets = block.rating - mean - vectors[block.movie, 0]
            return pa.table(
                {
                    "id": block.user_ids,
                    "rating_count": block.per_user(block.weight).astype(np.int64),
                    "bias": _solve_user_biases(block, offsets, damping),
                }
            )

        movie_vectors = movies.withColumn("vector", array("bias"))
        users = materialize(
            blocks.apply(
                movie_vectors,
                compute_user_biases,
                "id bigint, rating_count bigint, bias double",
            )
        )

    def select_baselines(kind: str, biases: DataFrame) -> DataFrame:
        baseline = (col("bias") + mean).alias("baseline")
        return biases.select(lit(kind).alias("kind"), "id", "rating_count", baseline)

    return select_baselines("user", users).union(
        select_baselines("movie", movies.withColumnRenamed("movie_id", "id"))
    )
