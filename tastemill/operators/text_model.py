"""A fitted TF-IDF model of the movie overviews that can be saved and reused across queries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from tastemill.functions.stats import round_score
from tastemill.operators import tfidf
from tastemill.sources.scratch import materialize
from tastemill.sources.stored import StoredTable


class TextModel(NamedTuple):
    """A TF-IDF model: document `titles`, vocabulary `terms`, term `counts` and L2 norms (`lengths`).

    The weights are not stored; each is computed as count * idf / length.
    """

    titles: DataFrame
    terms: DataFrame
    counts: DataFrame
    lengths: DataFrame

    @classmethod
    def fit(cls, descriptions: DataFrame, stop_words: DataFrame) -> TextModel:
        """Fit the model on the overviews in `descriptions`."""
        counts = materialize(tfidf.term_counts(descriptions, stop_words))
        terms = tfidf.term_table(counts, descriptions.count())
        l2_norm = sqrt(F.sum(F.pow(col("occurrences") * col("idf"), 2))).alias("length")
        lengths = counts.join(terms, "term").groupBy("row_no").agg(l2_norm)
        return cls(
            descriptions.select("row_no", "movie_id", "title"), terms, counts, lengths
        )

    def save(self, path: str) -> None:
        """Overwrite the model at `path`. The old one stays current until all tables are written."""
        tables = self._tables(self.titles.sparkSession, path)
        version = tables[-1].last_number() + 1
        for table, df in zip(tables, self):
            table.replace(df, version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        """Load the latest model saved at `path`."""
        tables = cls._tables(spark, path)
        version = tables[-1].last_number()
        return cls(*(table.read(version) for table in tables))

    @classmethod
    def _tables(cls, spark: SparkSession, path: str) -> list[StoredTable]:
        return [StoredTable(spark, f"{path}/{name}") for name in cls._fields]

    def seed_scores(self, seeds: DataFrame) -> DataFrame:
        """Return `seed`, `row_no` and cosine `score` for rows sharing a term with one of a few seeds."""
        seed_counts = self.counts.join(
            seeds.select(col("seed").alias("row_no")), "row_no", "left_semi"
        )
        seed_terms = tfidf.unit_weights(seed_counts, self.terms).select(
            col("row_no").alias("seed"),
            "term",
            expr("unit_weight * idf").alias("worth"),
        )
        return (
            self.counts.join(materialize(seed_terms), "term")
            .groupBy("seed", "row_no")
            .agg(F.sum(col("occurrences") * col("worth")).alias("product"))
            .join(self.lengths, "row_no")
            .select(
                "seed",
                "row_no",
                round_score(col("product") / col("length")).alias("score"),
            )
        )

    def vectors(self, new_documents: DataFrame | None = None) -> DataFrame:
        """Return search vectors for the fitted rows, or for `new_documents` (`row_no`, `overview`).

        New documents are weighted without refitting, so out-of-vocabulary terms are ignored.
        """
        counts = (
            self.counts if new_documents is None else tfidf.term_counts(new_documents)
        )
        return tfidf.as_vectors(tfidf.unit_weights(counts, self.terms))
