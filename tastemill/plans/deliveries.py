"""Ingestion plans for the CSV files stored in the `csv_deliveries` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemill.jobs import loading
from tastemill.sources import csv_files
from tastemill.sources.landing import land_deliveries
from tastemill.sources.scratch import scratch_path
from tastemill.sources.tables import load, table_path
from tastemill.streaming.ratings import RatingFiles


def _land_dataset(spark: SparkSession, data_dir: str, dataset: str) -> str:
    landing_dir = scratch_path(spark, "landing")
    land_deliveries(load(spark, data_dir, "csv_deliveries"), dataset, landing_dir)
    return landing_dir


def load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered rating records, parsed and tagged with their validation status."""
    landing_dir = _land_dataset(spark, data_dir, "ratings")
    outputs = loading.load_ratings(spark, landing_dir, scratch_path(spark, "ratings"))
    columns = ["file_name", *csv_files.RATING_FIELDS]
    valid_df = outputs["ratings"].select(*columns, lit(csv_files.OK).alias("status"))
    return valid_df.union(outputs["quarantine"].select(*columns, "reason"))


def load_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid delivered purchases, with the keys needed for rule mining."""
    landing_dir = _land_dataset(spark, data_dir, "purchases")
    outputs = loading.load_purchases(
        spark, landing_dir, scratch_path(spark, "purchases")
    )
    return outputs["purchases"].select(
        "file_name", "user_id", "created_at", "service", "month", "basket_id"
    )


def load_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered movie descriptions, each with its record number in the source file."""
    landing_dir = _land_dataset(spark, data_dir, "metadata")
    outputs = loading.load_descriptions(
        spark, landing_dir, scratch_path(spark, "descriptions")
    )
    return outputs["descriptions"]


def merge_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered entries into the catalog and return each movie with its change type."""
    landing_dir = _land_dataset(spark, data_dir, "movies")
    movies_path = table_path(data_dir, "movies")
    return loading.merge_catalog(
        spark, landing_dir, movies_path, scratch_path(spark, "catalog")
    )["changes"]


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered rating files as a stream and return the load log."""
    job = RatingFiles(spark, scratch_path(spark, "rating-files"))
    return job.catch_up(job.watch(_land_dataset(spark, data_dir, "ratings")))
