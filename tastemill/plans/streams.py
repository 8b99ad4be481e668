"""Plans that run each streaming job until it has processed all available data in a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tastemill.operators.baskets import clean_purchases, monthly_baskets
from tastemill.operators.factor_training import fit
from tastemill.operators.rules import mine_rules
from tastemill.sources.scratch import scratch_path
from tastemill.sources.tables import load, read_stream, table_path
from tastemill.streaming import purchases, ratings
from tastemill.streaming.base import StreamJob


def _run_stream_job(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    return job.catch_up(
        read_stream(job.spark, table_name, table_path(data_dir, table_name))
    )


def stream_monthly_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's monthly basket from the purchase stream."""
    job = purchases.MonthlyBaskets(spark, scratch_path(spark, "baskets"))
    return _run_stream_job(job, data_dir, "service_purchases").select(
        "basket_id",
        array_join("items", ",").alias("services"),
        "purchases",
        "last_purchase",
    )


def stream_service_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update support, confidence and lift of service pairs as purchases arrive."""
    job = purchases.PairRules(spark, scratch_path(spark, "pair-rules"))
    return _run_stream_job(job, data_dir, "service_purchases")


def stream_purchase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming purchase with its top recommendation from precomputed rules."""
    rules_df = mine_rules(
        monthly_baskets(clean_purchases(load(spark, data_dir, "service_purchases")))
    )
    job = purchases.PurchaseRecommendations(
        spark, scratch_path(spark, "answers")
    ).use_rules(rules_df)
    return _run_stream_job(job, data_dir, "service_purchases")


def stream_title_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain rating counts and means per title, flagging those above the popularity threshold."""
    job = ratings.TitlePopularity(
        spark, scratch_path(spark, "popularity"), load(spark, data_dir, "movies")
    )
    return _run_stream_job(job, data_dir, "ratings")


def stream_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the user-by-title matrix from the rating stream."""
    job = ratings.RatingCells(
        spark, scratch_path(spark, "cells"), load(spark, data_dir, "movies")
    )
    return _run_stream_job(job, data_dir, "ratings")


def stream_latest_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest five-star movie, handling out-of-order ratings."""
    job = ratings.LatestFavorites(spark, scratch_path(spark, "favorites"))
    return _run_stream_job(job, data_dir, "ratings")


def stream_factor_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with a saved latent-factor model."""
    model = fit(load(spark, data_dir, "ratings"))
    job = ratings.FactorEstimates(spark, scratch_path(spark, "estimates")).use_model(
        model
    )
    return _run_stream_job(job, data_dir, "pair_requests")
