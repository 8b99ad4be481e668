"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous stage's full output.

Every stage handles texts of any length without truncation and returns an empty DataFrame for empty
input. All stages except the last return exactly their input columns, including any extra ones.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, sha2, size, struct, when

from tastemill.functions.keys import column_named
from tastemill.llm import bpe
from tastemill.llm.decontamination import drop_contaminated
from tastemill.llm.frames import filter_by_ids
from tastemill.llm.inputs import (
    WORD_BPE_FILE,
    load_benchmark_items,
    load,
    get_tokenizer_path,
    configure_for_text,
)
from tastemill.llm.language_id import fit_language_model, identify_languages
from tastemill.llm.line_dedup import remove_common_blocks
from tastemill.llm.minhash import find_duplicate_ids, drop_near_duplicates
from tastemill.session import build_session
from tastemill.sources.scratch import scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _make_stage(step: Stage) -> Stage:
    """Wrap a stage to configure the Spark session first, since any stage may be run standalone."""

    @wraps(step)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return step(configure_for_text(spark), docs, sf_dir)

    return wrapper


def _materialize(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of `build_df` to Parquet, clean up its scratch tables, and read it back."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        (df := build_df()).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `doc_id` and `text` into a `row` struct so output columns cannot overwrite them."""
    extra_cols = [
        column_named(name) for name in docs.columns if name not in ("doc_id", "text")
    ]
    return docs.select("doc_id", "text", struct(*extra_cols).alias("row"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse `_pack_columns`, restoring the columns of `docs` in their original order."""
    return packed_df.select("doc_id", "text", "row.*").select(
        *map(column_named, docs.columns)
    )


@_make_stage
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the `lang` labels and drop texts that are far from every language.

    Texts that are null or contain no letters are also dropped. Documents with a null `lang` are
    classified like any other. Rows are evaluated independently, so duplicate rows are all kept or
    all dropped. If two languages tie for nearest, the text is checked against the typical distance
    of the one that sorts first.
    """
    classified_df = identify_languages(_pack_columns(docs), fit_language_model(docs))
    return _unpack_columns(classified_df.filter(~col("rejected")), docs)


@_make_stage
def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and update `n_chars` if present.

    Documents with all their lines removed are dropped, and rows are deduplicated by id.
    """
    deduped_df = remove_common_blocks(_pack_columns(docs))
    is_unchanged = size("removed_lines") == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(char_length("text"))
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S")), docs
    )


@_make_stage
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster linked by a similarity of 0.8 or more.

    Line deduplication removes the lines a near-duplicate shares with its original, so the two are
    no longer similar. Documents are therefore compared in two passes: first on their raw text,
    looked up by id in `sf_dir`, then the remaining ones on their current text.

    Texts with no words and rows with a null id are all kept. Rows that share an id are
    deduplicated, keeping the one whose text sorts last.
    """
    raw_df = load(spark, sf_dir, "documents").select("doc_id", "text")
    dup_ids = _materialize(
        spark,
        lambda: find_duplicate_ids(
            filter_by_ids(raw_df, docs.select("doc_id"), "left_semi")
        ),
    )
    return drop_near_duplicates(filter_by_ids(docs, dup_ids, "left_anti"))


@_make_stage
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any item from the benchmark in `sf_dir`. Null texts are kept.

    Rows are evaluated independently, so duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


@_make_stage
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return `doc_id`, `n_tokens`, `token_ids` and the SHA-256 of the decoded text.

    Null texts produce no tokens, and duplicate rows are each encoded separately.
    """
    return bpe.round_trip(
        docs, bpe.BytePairCodec(get_tokenizer_path(WORD_BPE_FILE))
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_copied_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _materialize(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    paths = parser.parse_args()
    run(build_session(), paths.data_dir).write.parquet(paths.output)
