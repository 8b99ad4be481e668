"""Item-based, user-based and hybrid collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnull

from tastemill.jobs import collaborative as jobs
from tastemill.jobs.correlation_store import CorrelationStore
from tastemill.operators import (
    comparison,
    item_based,
    unseen_movies,
    user_based,
    user_similarity,
)
from tastemill.operators.rating_log import is_rated_before
from tastemill.operators.rating_matrix import RatingMatrix
from tastemill.plans import CUTOFF
from tastemill.sources.scratch import scratch_path
from tastemill.sources.tables import load, table_path


def _load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix(
        load(spark, data_dir, "movies"), load(spark, data_dir, "ratings")
    )


def _load_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "user_requests")


def _run_recommendation_job(
    job, spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    paths = table_path(data_dir, "movies"), table_path(data_dir, "ratings")
    return job(spark, *paths, scratch_path(spark, job.__name__), **options)[
        "recommendations"
    ]


def title_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title-to-title correlation matrix, with one row per unordered pair."""
    pairs = item_based.title_correlations(_load_rating_matrix(spark, data_dir))
    unique_pairs = pairs.filter(col("seed_title") < col("title"))
    return unique_pairs.toDF("title_1", "title_2", "shared_users", "correlation")


def requested_title_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested title's correlation matrix row, including undefined correlations."""
    titles = load(spark, data_dir, "title_requests")
    return item_based.title_correlations(_load_rating_matrix(spark, data_dir), titles)


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most correlated titles for each popular title, including the title itself."""
    return _run_recommendation_job(jobs.recommend_by_item, spark, data_dir)


def requested_title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-based recommendations for the requested titles, without computing other pairs."""
    titles = load(spark, data_dir, "title_requests")
    return _run_recommendation_job(
        jobs.recommend_by_item, spark, data_dir, titles=titles
    )


def neighborhood_rating_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each requested rating from correlated titles, and report the most correlated one."""
    paths = (
        table_path(data_dir, name) for name in ("movies", "ratings", "pair_requests")
    )
    return jobs.estimate_by_item(spark, *paths, scratch_path(spark, "estimates"))[
        "estimates"
    ]


def favorite_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five titles most correlated with each user's latest five-star movie."""
    return item_based.recommend_from_favorite(_load_rating_matrix(spark, data_dir))


def title_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who receive each popular title as a favorite-based recommendation."""
    return item_based.title_exposure(_load_rating_matrix(spark, data_dir))


def favorite_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest favorite-based recommendations against what users later rated and liked."""
    ratings = load(spark, data_dir, "ratings")
    train_matrix = RatingMatrix(
        load(spark, data_dir, "movies"), ratings.filter(is_rated_before(CUTOFF))
    )
    return item_based.backtest_favorites(
        train_matrix, ratings.filter(~is_rated_before(CUTOFF))
    )


def correlated_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group popular titles into connected components linked by strong correlations."""
    return item_based.correlated_groups(_load_rating_matrix(spark, data_dir))


def refresh_title_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial correlations, apply later ratings incrementally and return the changes."""
    movies = load(spark, data_dir, "movies")
    ratings = load(spark, data_dir, "ratings")
    in_initial_load = is_rated_before(CUTOFF) | isnull("rated_at")
    store = CorrelationStore(spark, scratch_path(spark, "correlations"))
    store.apply(0, movies, ratings.filter(in_initial_load))
    store.apply(1, movies, ratings.filter(~in_initial_load))
    return store.changes(1)


def overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested user, count the other users by number of shared titles, including zero."""
    profiles = _load_rating_matrix(spark, data_dir).profiles
    return user_similarity.overlap_histogram(
        profiles, _load_user_requests(spark, data_dir)
    )


def overlap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate neighbors: users who watched over 60% of a requested user's titles."""
    return user_similarity.overlap_candidates(
        _load_rating_matrix(spark, data_dir), _load_user_requests(spark, data_dir)
    )


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all neighbors of each requested user, ranked by rating correlation."""
    return user_similarity.ranked_neighbors(
        _load_rating_matrix(spark, data_dir), _load_user_requests(spark, data_dir)
    )


def distinct_correlation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each requested user's candidates by correlation, with a count for each value."""
    return user_similarity.distinct_correlations(
        _load_rating_matrix(spark, data_dir), _load_user_requests(spark, data_dir)
    )


def candidate_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-to-user correlation matrix among each requested user's closest candidates."""
    return user_similarity.candidate_correlations(
        _load_rating_matrix(spark, data_dir), _load_user_requests(spark, data_dir)
    )


def approx_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten approximate nearest neighbors per user, without comparing all pairs."""
    return user_similarity.some_neighbors(_load_rating_matrix(spark, data_dir))


def user_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested user, recommend all movies that similar users rate highly."""
    return _run_recommendation_job(
        jobs.recommend_by_user,
        spark,
        data_dir,
        users=_load_user_requests(spark, data_dir),
    )


def user_based_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-based recommendations, excluding movies the requested user has already rated."""
    users = _load_user_requests(spark, data_dir)
    return _run_recommendation_job(
        jobs.recommend_by_user, spark, data_dir, users=users, exclude_seen=True
    )


def user_based_other_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-based recommendations under the fixed-overlap, strict and top-five settings."""
    settings = {
        name: user_based.SETTINGS[name]
        for name in ("shared_count", "strict", "top_five")
    }
    return user_based.recommend_under(
        _load_rating_matrix(spark, data_dir),
        _load_user_requests(spark, data_dir),
        settings,
    )


def unseen_recommendations_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, recommend the top five movies from their neighbors that they have not rated."""
    recommendations = unseen_movies.recommend_unseen(
        _load_rating_matrix(spark, data_dir)
    )
    return recommendations.withColumn(
        "movie_ids", array_join(col("movie_ids").cast("array<string>"), ",")
    )


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five user-based and five favorite-based recommendations for each requested user."""
    return _run_recommendation_job(
        jobs.recommend_hybrid,
        spark,
        data_dir,
        users=_load_user_requests(spark, data_dir),
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five recommenders and a popularity baseline on a time-based train/test split."""
    ratings = load(spark, data_dir, "ratings")
    is_holdout = is_rated_before(CUTOFF).eqNullSafe(False)
    train_matrix = RatingMatrix(
        load(spark, data_dir, "movies"), ratings.filter(~is_holdout)
    )
    text_tables = load(spark, data_dir, "movie_metadata"), load(
        spark, data_dir, "stop_words"
    )
    return comparison.compare_recommenders(
        train_matrix, ratings.filter(is_holdout), *text_tables
    )
