"""Streaming jobs on ratings and rating prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
)

from tastemill.functions.stats import nan_to_null
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.rating_log import (
    filter_favorite_ratings,
    count_rows_per_movie,
    filter_valid_ratings,
)
from tastemill.operators.rating_matrix import RARE_TITLE_THRESHOLD, compute_title_totals
from tastemill.operators.skew import broadcast_if_small, prepare_for_skew_join
from tastemill.sources import csv_files
from tastemill.sources.csv_records import scan_lines
from tastemill.sources.scratch import materialize_with_count, materialize_with_metrics
from tastemill.sources.state import BUCKETS
from tastemill.sources.stored import StoredTable
from tastemill.sources.tables import SCHEMAS, stream_reader
from tastemill.streaming.base import StreamJob


class RatingFiles(StreamJob):
    """Ingests each rating CSV file exactly once, with a quarantine table and a load log."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        record_schema = f"file_name string, record_no bigint, {SCHEMAS['ratings']}"
        self.ratings = self._table("ratings", record_schema)
        self.quarantine = self._table(
            "quarantine", f"{record_schema}, reason string, record string"
        )
        self.log = self._table(
            "load_log",
            "file_name string, records bigint, accepted bigint, rejected bigint",
        )

    def watch(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the files arriving in `landing_dir`, in this job's input format."""
        return scan_lines(stream_reader(self.spark, files_per_batch), landing_dir)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = csv_files.parse_records(batch_df, csv_files.RATING_FIELDS)
        self.ratings.append(csv_files.accepted(records_df), batch_id)
        self.quarantine.append(csv_files.rejected(records_df), batch_id)
        is_ok = col("status") == csv_files.OK
        load_log_df = records_df.groupBy("file_name").agg(
            count("*").alias("records"),
            count_if(is_ok).alias("accepted"),
            count_if(~is_ok).alias("rejected"),
        )
        self.log.append(load_log_df, batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


class TitlePopularity(StreamJob):
    """Maintains `row_count`, `mean_rating`, `last_rated_at` and `is_popular` per rated title."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        rare_up_to: int = RARE_TITLE_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.movies = movies.select("movie_id", "title")
        self.rare_up_to = rare_up_to
        self.per_movie = self._state(
            "movies",
            "movie_id bigint, row_count bigint, rating_sum double, rating_count bigint,"
            " last_rated_at timestamp_ntz",
            "movie_id",
        )
        self.titles = self._state(
            "titles",
            "title string, row_count bigint, mean_rating double, last_rated_at timestamp_ntz,"
            " is_popular boolean",
            "title",
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("movie_id").agg(
            count("*").alias("row_count"),
            F.sum(nan_to_null("rating")).alias("rating_sum"),
            count(nan_to_null("rating")).alias("rating_count"),
            F.max("rated_at").alias("last_rated_at"),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_df = self.per_movie.upsert(batch_df, batch_id)
        affected_titles_df = (
            self.movies.join(updated_df, "movie_id", "left_semi")
            .select("title")
            .distinct()
        )
        count_with_unrated = F.sum(coalesce("row_count", lit(1)))
        title_stats_df = (
            self.movies.join(prepare_for_skew_join(affected_titles_df), "title")
            .join(self.per_movie.read(batch_id), "movie_id", "left")
            .groupBy("title")
            .agg(
                F.sum("row_count").alias("row_count"),
                try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias(
                    "mean_rating"
                ),
                F.max("last_rated_at").alias("last_rated_at"),
                (count_with_unrated > self.rare_up_to).alias("is_popular"),
            )
        )
        self.titles.upsert(title_stats_df, batch_id)

    def result(self) -> DataFrame:
        return self.titles.read()


class RatingCells(StreamJob):
    """Maintains the user-by-title rating matrix.

    Rare titles are aggregated too, so a title that crosses the popularity threshold includes all
    its earlier ratings. There are nearly as many cells as ratings, so they are kept only in the
    stored table rather than duplicated in Spark's state store. That table is bucketed by user into
    `buckets` buckets, and each micro-batch reads only the buckets of the users it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        rare_up_to: int = RARE_TITLE_THRESHOLD,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, folder)
        self.movies = movies.select("movie_id", "title")
        self.rare_up_to = rare_up_to
        schema = "user_id bigint, title string, rating_sum double, rating_count bigint"
        self.cells = self._state("cells", schema, "user_id", "title", buckets=buckets)
        self.movie_rows = self._state(
            "movie_rows", "movie_id bigint, row_count bigint", "movie_id"
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", "movie_id", "rating")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, num_rows = materialize_with_count(batch_df)
        delta_cols = col("rating").alias("rating_sum"), lit(1).cast("bigint").alias(
            "rating_count"
        )
        ratings_df = filter_valid_ratings(batch_df).join(self.movies, "movie_id")
        self.cells.add_up(
            ratings_df.select("user_id", "title", *delta_cols), batch_id, num_rows
        )
        self.movie_rows.add(count_rows_per_movie(batch_df), batch_id)

    def result(self) -> DataFrame:
        # The row counts are written last, so their latest batch has been committed to both tables.
        batch_id = self.movie_rows.last_number()
        totals_df = compute_title_totals(self.movies, self.movie_rows.read(batch_id))
        popular_df, metrics = materialize_with_metrics(
            totals_df.filter(col("row_count") > self.rare_up_to).select(
                "title", "row_count"
            ),
            titles=count("*"),
            rows=F.sum("row_count"),
        )
        mean_rating = (col("rating_sum") / col("rating_count")).alias("rating")
        cells_df = self.cells.rows_of(
            broadcast_if_small(popular_df, metrics["titles"]), batch_id, metrics["rows"]
        )
        return cells_df.select("user_id", "title", mean_rating, "rating_count")


class LatestFavorites(StreamJob):
    """Maintains each user's latest favorite by rating time and their `top_ratings` count."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id bigint, movie_id bigint, rated_at timestamp_ntz, top_ratings bigint"
        self.favorites = self._state("favorites", schema, "user_id")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        # Null timestamps sort lowest. The bitwise NOT breaks ties in favor of the lower movie ID.
        sort_key = struct("rated_at", bitwise_not("movie_id").alias("flipped_id"))
        return (
            filter_favorite_ratings(stream_df)
            .groupBy("user_id")
            .agg(F.max(sort_key).alias("latest"), count("*").alias("top_ratings"))
            .select(
                "user_id",
                bitwise_not("latest.flipped_id").alias("movie_id"),
                "latest.rated_at",
                "top_ratings",
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.favorites.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.favorites.read()


class FactorEstimates(StreamJob):
    """Scores each user-movie request exactly once, using the model stored in the job's folder."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model = StoredTable(spark, f"{folder}/model")
        self.answers = self._table(
            "answers", f"{SCHEMAS['pair_requests']}, known string, estimate double"
        )
        self._model_in_use: FactorModel | None = None

    def use_model(self, model: FactorModel) -> FactorEstimates:
        """Use this model from the next query start. The stored model applies until replaced."""
        model.save(self.model)
        return self

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        self._model_in_use = FactorModel.load(self.model)
        return stream_df

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.append(self._model_in_use.estimate(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()
