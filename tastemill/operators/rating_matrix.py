"""The user-by-title rating matrix shared by all neighborhood-based recommenders."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tastemill.functions.stats import nan_to_null
from tastemill.operators.ranking import rank_rows
from tastemill.operators.rating_log import (
    is_valid_rating,
    count_rows_per_movie,
    filter_valid_ratings,
)
from tastemill.operators.skew import (
    broadcast_if_small,
    repartition_for_join,
    group_for_collect_list,
    prepare_for_skew_join,
)
from tastemill.sources.scratch import materialize, materialize_with_metrics

# Titles with at most this many rows are considered rare and excluded from the matrix.
RARE_TITLE_THRESHOLD = 1000

# Pipeline stages from the raw log to the matrix. Each stage narrows the previous one.
STAGES = ("ratings", "catalogued", "popular", "cells")

# Length of the keyword prefix used as the join key. Matches are then checked against the full keyword.
_SEARCH_KEY_LENGTH = 3


def compute_title_totals(movies: DataFrame, movie_row_counts: DataFrame) -> DataFrame:
    """Compute `title_id` (the lowest movie ID), `movie_count` and `row_count` per `title`.

    A movie missing from `movie_row_counts` counts as one row, matching left join semantics.
    """
    return (
        movies.join(movie_row_counts, "movie_id", "left")
        .groupBy("title")
        .agg(
            F.min("movie_id").alias("title_id"),
            count("*").alias("movie_count"),
            F.sum(coalesce("row_count", lit(1))).alias("row_count"),
        )
    )


def with_title_totals(movies: DataFrame, movie_row_counts: DataFrame) -> DataFrame:
    """Add the per-title aggregates from `compute_title_totals` to each movie."""
    return movies.join(
        prepare_for_skew_join(compute_title_totals(movies, movie_row_counts)), "title"
    )


def _average_ratings(entries: DataFrame, *extra_keys: str) -> DataFrame:
    return entries.groupBy("user_id", "title_id", *extra_keys).agg(
        avg("rating").alias("rating")
    )


def build_user_profiles(cells: DataFrame) -> DataFrame:
    """Return one row per user with aligned `title_ids` and `ratings` arrays and a `watched` count.

    Row size is bounded by the number of popular titles, regardless of how many ratings a user gave.
    """
    return (
        group_for_collect_list(cells, "user_id")
        .agg(collect_list(struct("title_id", "rating")).alias("cells"))
        .select(
            "user_id",
            col("cells.title_id").alias("title_ids"),
            col("cells.rating").alias("ratings"),
            size("cells").cast("bigint").alias("watched"),
        )
    )


@dataclass(frozen=True)
class RatingMatrix:
    """Sparse matrix of each user's mean rating per popular title, in long format.

    Movies with the same title are merged, and intermediate steps identify titles by `title_id`.
    Intermediate tables are computed on first use and cached. To avoid recomputing the cells, pass
    the `titled_cells` of a previous run on the same inputs as `stored_cells`.
    """

    movies: DataFrame
    ratings: DataFrame
    rare_up_to: int = RARE_TITLE_THRESHOLD
    stored_cells: DataFrame | None = None

    @cached_property
    def _popular(self) -> tuple[DataFrame, dict]:
        movies = with_title_totals(
            self.movies.select("movie_id", "title"), count_rows_per_movie(self.ratings)
        )
        is_canonical_movie = col("movie_id") == col("title_id")
        return materialize_with_metrics(
            movies.filter(col("row_count") > self.rare_up_to),
            movies=count("*"),
            titles=count_if(is_canonical_movie),
            rows=F.sum(when(is_canonical_movie, col("row_count"))),
        )

    @property
    def popular_movies(self) -> DataFrame:
        """`movie_id`, `title_id` and `title` of every movie with a popular title."""
        return self._popular[0].select("movie_id", "title_id", "title")

    @property
    def titles(self) -> DataFrame:
        """`title_id` and `title` of every popular title."""
        return self.popular_movies.filter(col("movie_id") == col("title_id")).drop(
            "movie_id"
        )

    @property
    def title_sizes(self) -> DataFrame:
        """`title_id` and `row_count` of every popular title."""
        return (
            self._popular[0]
            .filter("movie_id = title_id")
            .select("title_id", "row_count")
        )

    def as_lookup(self, df: DataFrame, rows_per_movie: int = 1) -> DataFrame:
        """Add a broadcast hint if `df` is small, assuming at most `rows_per_movie` rows per popular movie."""
        return broadcast_if_small(df, rows_per_movie * self._popular[1]["movies"])

    @property
    def rated_titles(self) -> DataFrame:
        """The `titles` that have at least one cell."""
        return self.titles.join(
            self.popular_ratings.select("title_id").distinct(), "title_id"
        )

    @property
    def title_count(self) -> int:
        """The number of popular titles."""
        return self._popular[1]["titles"]

    @property
    def row_count(self) -> int:
        """The total row count of popular titles, an upper bound on the number of cells."""
        return self._popular[1]["rows"] or 0

    @property
    def popular_ratings(self) -> DataFrame:
        """The valid ratings of popular titles, with `title_id` and `title`."""
        return filter_valid_ratings(self.ratings).join(self.popular_movies, "movie_id")

    @property
    def cells(self) -> DataFrame:
        """The mean `rating` and `rating_count` per `user_id` and `title_id`."""
        if self.stored_cells is not None:
            return self.stored_cells.join(self.titles, "title").drop("title")
        return self.popular_ratings.groupBy("user_id", "title_id").agg(
            avg("rating").alias("rating"), count("*").alias("rating_count")
        )

    def cells_of(self, users: DataFrame | None) -> DataFrame:
        """Return the cells for `users` (all users if None), with each title's `row_count`.

        The user filter is applied before aggregation.
        """
        entries = self._entries
        if users is not None:
            entries = entries.join(users.select("user_id"), "user_id", "left_semi")
        return _average_ratings(entries, "row_count")

    def cells_to_meet(self, users: DataFrame, num_rows: int) -> DataFrame:
        """Return cells to join with `users`, partitioned by user into partitions of bounded size.

        `num_rows` is the row count of `users`. The result may also include other users' cells.
        """
        user_ids = users.select("user_id")
        return _average_ratings(
            repartition_for_join(self.entries, self.row_count, user_ids, num_rows)
        )

    def cells_in(self, titles: DataFrame) -> DataFrame:
        """Return the cells for each `title_id` in `titles`, keeping that table's other columns."""
        matched_entries = self.entries.join(titles, "title_id")
        return _average_ratings(matched_entries, *titles.drop("title_id").columns)

    @property
    def entries(self) -> DataFrame:
        """The unshuffled `user_id`, `title_id` and `rating` rows that are averaged into cells."""
        return self._entries.select("user_id", "title_id", "rating")

    @property
    def _entries(self) -> DataFrame:
        """The rows that are averaged into cells, with each title's `row_count`."""
        popular_movies = self._popular[0].select(
            "movie_id", "title_id", "title", "row_count"
        )
        if self.stored_cells is None:
            return filter_valid_ratings(self.ratings).join(
                self.as_lookup(popular_movies), "movie_id"
            )
        return self.stored_cells.join(
            self.as_lookup(popular_movies.filter("movie_id = title_id")), "title"
        )

    @property
    def titled_cells(self) -> DataFrame:
        """`cells` with `title` in place of `title_id`."""
        return self.cells.join(self.titles, "title_id").select(
            "user_id", "title", "rating", "rating_count"
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """The materialized result of `build_user_profiles` over all cells."""
        return materialize(build_user_profiles(self.cells))


def join_movies_with_ratings(
    movies: DataFrame, ratings: DataFrame, rare_threshold: int = RARE_TITLE_THRESHOLD
) -> DataFrame:
    """Left-join movies to their ratings and flag rare titles with `is_rare`.

    Spark cannot split a skewed key on the nullable side of an outer join, so this inner-joins the
    rated movies and unions the result with the unrated ones.
    """
    movie_row_counts = materialize(count_rows_per_movie(ratings))
    is_rare = col("row_count") <= rare_threshold
    catalogue = materialize(
        with_title_totals(movies, movie_row_counts).withColumn("is_rare", is_rare)
    )
    rated = ratings.withColumn("rating", nan_to_null("rating")).join(
        catalogue, "movie_id"
    )
    unrated = catalogue.join(movie_row_counts, "movie_id", "left_anti")
    return rated.unionByName(unrated, allowMissingColumns=True).select(
        "movie_id", "title", "genres", "user_id", "rating", "rated_at", "is_rare"
    )


def rank_titles(
    movies: DataFrame, ratings: DataFrame, rare_threshold: int = RARE_TITLE_THRESHOLD
) -> DataFrame:
    """Rank all titles by row count and include the exact number of distinct `raters`."""
    catalogue = materialize(
        with_title_totals(
            movies.select("movie_id", "title"), count_rows_per_movie(ratings)
        )
    )
    title_totals = catalogue.filter(col("movie_id") == col("title_id"))
    rater_counts = (
        ratings.join(catalogue.select("movie_id", "title_id"), "movie_id")
        .groupBy("title_id")
        .agg(count_distinct("user_id").alias("raters"))
    )
    title_stats = title_totals.join(rater_counts, "title_id", "left").fillna(
        {"raters": 0}
    )
    return rank_rows(title_stats, [], [desc("row_count"), "title"]).select(
        "title",
        "rank",
        "movie_count",
        "row_count",
        "raters",
        (col("row_count") <= rare_threshold).alias("is_rare"),
    )


def compute_stage_counts(
    movies: DataFrame, ratings: DataFrame, rare_threshold: int = RARE_TITLE_THRESHOLD
) -> DataFrame:
    """Compute the `row_count` and the distinct `users` and `titles` at each of the `STAGES`.

    Each row, user and title is counted once, tagged with the `first` and `last` stage it appears in.
    """
    raw_stage, catalogued_stage, popular_stage, cells_stage = map(
        lit, range(len(STAGES))
    )
    last_stage = (
        when(isnull("title_id"), raw_stage)
        .when(col("row_count") <= rare_threshold, catalogued_stage)
        .when(~is_valid_rating(), popular_stage)
        .otherwise(cells_stage)
    )
    movie_row_counts = materialize(count_rows_per_movie(ratings))
    catalogue = materialize(
        with_title_totals(movies, movie_row_counts).select(
            "movie_id", "title_id", "row_count"
        )
    )
    log_rows = ratings.join(catalogue, "movie_id", "left").withColumn(
        "first", raw_stage
    )
    unrated = catalogue.join(movie_row_counts, "movie_id", "left_anti").withColumn(
        "first", catalogued_stage
    )
    rows = log_rows.unionByName(unrated, allowMissingColumns=True).withColumn(
        "last", last_stage
    )

    def get_stage_ranges(key: str, measure: str) -> DataFrame:
        stage_ranges = (
            rows.dropna(subset=key).groupBy(key).agg(F.min("first"), F.max("last"))
        )
        return stage_ranges.withColumn(key, lit(measure))

    # Rows that reach the final stage are deduplicated to one cell per user and title.
    distinct_cells = (
        rows.filter(col("last") == cells_stage).select("user_id", "title_id").distinct()
    )
    range_counts = (
        rows.select(lit("row_count"), "first", least("last", popular_stage))
        .union(distinct_cells.select(lit("row_count"), cells_stage, cells_stage))
        .union(get_stage_ranges("user_id", "users"))
        .union(get_stage_ranges("title_id", "titles"))
        .toDF("measure", "first", "last")
        .groupBy("measure", "first", "last")
        .count()
    )

    def summarize_stage(index: int, stage: str) -> Column:
        in_stage = lit(index).between(col("first"), col("last"))
        sums = (
            F.sum(when(in_stage & (col("measure") == name), col("count"))).alias(name)
            for name in ("row_count", "users", "titles")
        )
        return struct(lit(stage).alias("stage"), *sums)

    stage_summaries = array(
        *(summarize_stage(index, stage) for index, stage in enumerate(STAGES))
    )
    return (
        range_counts.agg(stage_summaries.alias("shapes"))
        .select(inline("shapes"))
        .fillna(0)
    )


def search_titles(matrix: RatingMatrix, keywords: DataFrame) -> DataFrame:
    """Match each distinct `keyword` to the matrix titles that contain it as a literal substring.

    Titles are indexed by their character n-grams so the search runs as an equi-join.
    """
    title = col("title")

    def extract_ngrams(length: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(title) + 1), lambda pos: title.substr(pos, length)
        )

    ngrams = flatten(
        transform(sequence(lit(0), lit(_SEARCH_KEY_LENGTH)), extract_ngrams)
    )
    ngram_index = matrix.rated_titles.select(
        title, explode(array_distinct(ngrams)).alias("key")
    )
    return (
        keywords.select("keyword")
        .distinct()
        .withColumn("key", substring("keyword", 1, _SEARCH_KEY_LENGTH))
        .join(ngram_index, "key")
        .filter(title.contains(col("keyword")))
        .select("keyword", title)
    )


def lookup_ratings(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Add the `title` and the user's mean `rating` of it to each (`user_id`, `movie_id`) request."""
    enriched_requests = materialize(
        requests.join(
            matrix.movies.select("movie_id", "title"), "movie_id", "left"
        ).join(matrix.popular_movies.drop("title"), "movie_id", "left")
    )
    join_keys = ["user_id", "title_id"]
    mean_ratings = (
        matrix.popular_ratings.join(enriched_requests, join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(avg("rating").alias("rating"))
    )
    return enriched_requests.join(
        prepare_for_skew_join(mean_ratings), join_keys, "left"
    ).select(*requests.columns, "title", "rating")


def get_rating_vectors(matrix: RatingMatrix, titles: DataFrame) -> DataFrame:
    """Return (`title`, `user_id`, `rating`) cells for `titles` without computing the full matrix."""
    matched_ratings = matrix.popular_ratings.join(
        titles.select("title"), "title", "left_semi"
    )
    return matched_ratings.groupBy("title", "user_id").agg(
        avg("rating").alias("rating")
    )


def get_axis_labels(matrix: RatingMatrix) -> DataFrame:
    """Return every user and title that has a cell, as (`kind`, `member`) string pairs."""
    users = matrix.popular_ratings.select("user_id").distinct()
    return (
        users.select(lit("user"), col("user_id").cast("string"))
        .union(matrix.rated_titles.select(lit("title"), "title"))
        .toDF("kind", "member")
    )


def build_watch_lists(matrix: RatingMatrix, overlap_percent: float = 60) -> DataFrame:
    """Return each user's sorted `titles`, their count, and the overlap a candidate must exceed."""
    return group_for_collect_list(matrix.titled_cells, "user_id").agg(
        count("*").alias("watched"),
        sort_array(collect_list("title")).alias("titles"),
        (count("*") * overlap_percent / 100).alias("overlap_threshold"),
    )
