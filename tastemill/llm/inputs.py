"""Helpers for loading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemill.session import PLAN_SETTINGS, apply_default_settings
from tastemill.sources.tables import table_path

WORD_BPE_FILE = "word_bpe_49k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

# Cap the Arrow batch size: each batch sent to Python is copied several times, all off-heap.
TEXT_SETTINGS = PLAN_SETTINGS | {"spark.sql.execution.arrow.maxBytesPerBatch": "12m"}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the defaults for large text rows where unset, and return the session."""
    return apply_default_settings(spark, TEXT_SETTINGS)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `benchmark` table with all its columns."""
    return configure_for_text(spark).read.parquet(table_path(data_dir, table_name))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, using each item's text as `question` with a null `answer`."""
    null_answer = lit(None).cast("string").alias("answer")
    items_df = load(spark, data_dir, "benchmark")
    return items_df.select("item_id", col("text").alias("question"), null_answer)


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
