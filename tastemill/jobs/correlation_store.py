"""A persisted title correlation table, updated incrementally without rescanning all past ratings.

Correlations are derived from sums to which each user contributes independently. A batch therefore
subtracts the previous contributions of the affected users and adds their new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastemill.jobs.output import Output
from tastemill.operators.cooccurrence import VALUE_SUMS, pair_sums
from tastemill.operators.item_based import correlations_of
from tastemill.operators.rating_log import pair_totals, count_rows_per_movie
from tastemill.operators.rating_matrix import RARE_TITLE_THRESHOLD, with_title_totals
from tastemill.sources.scratch import (
    clears_scratch,
    materialize,
    materialize_with_count,
)
from tastemill.sources.state import BUCKETS, KeyedState
from tastemill.sources.stored import StoredTable
from tastemill.sources.tables import InputFormat, read_movies, read_ratings

_SUM_COLUMNS = ("n", *VALUE_SUMS)


class CorrelationStore:
    """Correlation and state tables under `base_dir`. Batches are applied in order, starting at 0.

    `correlations` is written last and acts as the commit marker for a batch. Every step reads the
    state as of the previous batch, so an interrupted batch can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rare_up_to: int = RARE_TITLE_THRESHOLD,
        buckets: int = BUCKETS,
    ):
        def make_table(name: str, schema: str) -> StoredTable:
            return StoredTable(spark, f"{base_dir}/{name}", schema)

        self.rare_up_to = rare_up_to
        self.movie_rows = make_table("movie_rows", "movie_id bigint, row_count bigint")
        self.popular = make_table(
            "popular_movies", "movie_id bigint, title_id bigint, title string"
        )
        totals_schema = (
            "user_id bigint, movie_id bigint, rating_sum double, rating_count bigint"
        )
        key_columns = "user_id", "movie_id"
        self.totals = KeyedState(
            spark, f"{base_dir}/pair_totals", totals_schema, key_columns, buckets
        )
        value_sums_schema = ", ".join(f"{name} double" for name in VALUE_SUMS)
        self.sums = make_table(
            "title_sums", f"item_1 string, item_2 string, n bigint, {value_sums_schema}"
        )
        self.correlations = make_table(
            "correlations",
            "title_1 string, title_2 string, shared_users bigint, correlation double",
        )

    def apply(self, batch: int, movies: DataFrame, ratings: DataFrame) -> None:
        """Merge a batch of ratings using the current catalog. No-op if it was already applied."""
        if not self.correlations.awaits(batch):
            return
        popular_df = self._update_popular(batch, movies, ratings)
        batch_totals_df = materialize(pair_totals(ratings))
        self.totals.add(batch_totals_df, batch)
        if batch == 0:
            sums_df = self._contributions(batch_totals_df, popular_df)
        else:
            sums_df = self._updated_sums(batch, batch_totals_df, popular_df)
        correlations_df = correlations_of(self.sums.replace(sums_df, batch))
        column_mapping = {"item_1": "title_1", "item_2": "title_2"}
        self.correlations.replace(
            correlations_df.withColumnsRenamed(column_mapping), batch
        )

    def changes(self, batch: int) -> DataFrame:
        """Return the correlations as of `batch`, with each previous value as `old_correlation`."""
        previous_df = self.correlations.read(batch - 1).select(
            "title_1", "title_2", col("correlation").alias("old_correlation")
        )
        return self.correlations.read(batch).join(
            previous_df, ["title_1", "title_2"], "left"
        )

    def _update_popular(
        self, batch: int, movies: DataFrame, ratings: DataFrame
    ) -> DataFrame:
        combined_counts_df = self.movie_rows.read(batch - 1).unionByName(
            count_rows_per_movie(ratings)
        )
        movie_counts_df = self.movie_rows.replace(
            combined_counts_df.groupBy("movie_id").agg(
                F.sum("row_count").alias("row_count")
            ),
            batch,
        )
        popular_df = with_title_totals(movies, movie_counts_df).filter(
            col("row_count") > self.rare_up_to
        )
        return self.popular.replace(
            popular_df.select("movie_id", "title_id", "title"), batch
        )

    def _updated_sums(
        self, batch: int, batch_totals_df: DataFrame, popular_df: DataFrame
    ) -> DataFrame:
        prev_popular_df = self.popular.read(batch - 1)
        changed_movies_df, num_changes = materialize_with_count(
            popular_df.exceptAll(prev_popular_df).union(
                prev_popular_df.exceptAll(popular_df)
            )
        )
        affected_totals_df = batch_totals_df.join(popular_df, "movie_id", "left_semi")
        if num_changes:
            # A movie that became popular or changed its title affects every user who ever rated it.
            affected_totals_df = affected_totals_df.unionByName(
                self.totals.rows_of(changed_movies_df, batch - 1)
            )
        affected_users_df = materialize(affected_totals_df.select("user_id").distinct())
        prev_totals_df = materialize(self.totals.rows_of(affected_users_df, batch - 1))
        prev_contributions_df = self._contributions(prev_totals_df, prev_popular_df)
        return (
            self.sums.read(batch - 1)
            .unionByName(
                prev_contributions_df.withColumns(
                    {name: -col(name) for name in _SUM_COLUMNS}
                )
            )
            .unionByName(
                self._contributions(
                    prev_totals_df.unionByName(batch_totals_df), popular_df
                )
            )
            .groupBy("item_1", "item_2")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
            .filter(col("n") > 0)
        )

    @staticmethod
    def _contributions(totals_df: DataFrame, popular_df: DataFrame) -> DataFrame:
        """Compute the sums per title pair (in code-point order) over the users in `totals_df`."""
        titles_df = popular_df.filter(col("movie_id") == col("title_id")).select(
            "title", "title_id"
        )
        mean_ratings_df = (
            totals_df.join(popular_df, "movie_id")
            .groupBy("user_id", "title_id")
            .agg(F.sum("rating_sum") / F.sum("rating_count"))
        )
        return (
            pair_sums(
                mean_ratings_df.toDF("row", "item", "value"),
                totals_df.count(),
                titles_df.count(),
            )
            .join(titles_df.toDF("title_1", "item_1"), "item_1")
            .join(titles_df.toDF("title_2", "item_2"), "item_2")
            .filter(col("title_1") < col("title_2"))
            .select(
                col("title_1").alias("item_1"),
                col("title_2").alias("item_2"),
                *_SUM_COLUMNS,
            )
        )


@clears_scratch
def refresh_correlations(
    spark: SparkSession,
    movies: str,
    ratings: str,
    output: str,
    *,
    batch: int,
    input_format: InputFormat = "parquet",
    rare_up_to: int = RARE_TITLE_THRESHOLD,
    buckets: int = BUCKETS,
) -> Output:
    """Merge a batch of ratings into the stored title correlations. Batch 0 is the initial load.

    Updates `correlations` and its state tables, and writes `changes` for this batch. The rating
    history is hashed by user into `buckets` buckets, and a batch reads the buckets of its users.
    """
    output_store = Output(spark, output)
    correlation_store = CorrelationStore(spark, output, rare_up_to, buckets)
    movies_df = read_movies(spark, movies, input_format, output_store.quarantine)
    correlation_store.apply(
        batch,
        movies_df,
        read_ratings(spark, ratings, input_format, output_store.quarantine),
    )
    output_store.write("changes", correlation_store.changes(batch))
    return output_store
