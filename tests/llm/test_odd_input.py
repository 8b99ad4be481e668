"""Test how each operator handles nulls, duplicates, extra columns and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from tastemill.llm import bpe, frames
from tastemill.llm.decontamination import flag_contaminated
from tastemill.llm.embedding_dedup import find_similar_vectors
from tastemill.llm.language_id import fit_language_model, identify_languages
from tastemill.llm.line_dedup import remove_common_blocks
from tastemill.llm.minhash import find_near_duplicates
from tastemill.llm.quality import fit_quality_model, score_quality
from tastemill.llm.sharding import assign_shards
from tastemill.llm.substring_dedup import remove_repeated_substrings
from tastemill.llm.token_counts import count_tokens

TEXT = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
SCHEMA = "doc_id bigint, text string, lang string, embedding array<float>"
ROWS = [
    (None, TEXT, "aa", [1, 2]),
    (1, TEXT, "aa", [1, 2]),
    (1, TEXT, "aa", [1, 2]),
    (2, "another text under the same id", None, [0, 1]),
    (2, TEXT, "aa", [1, 2]),
    (3, None, None, None),
]

# Column names that could collide with the operators' temporary or output columns.
EXTRA_COLUMNS = "_work0 _WORK1 a.b id node row size position range bucket label count score kept".split()

# Operators keyed by document ID, mapped to an output column and its expected values in ID order.
ID_KEYED_CASES = {
    "near_duplicates": ("component_id", [None, 1, 1, 3]),
    "similar_vectors": ("component_id", [None, 1, 1, 3]),
    "common_blocks": ("text", [TEXT, TEXT, "", None]),
    "repeated_substrings": ("text", [TEXT, TEXT, "", None]),
}
ROW_WISE_CASES = ["shards", "encoding", "token_counts", "leaks", "quality", "languages"]


@pytest.fixture(scope="module")
def operators(codec, piece_model):
    def make_benchmark_items(df):
        return df.select("doc_id", "text", "text").toDF("item_id", "question", "answer")

    def make_labels(df):
        return df.select("doc_id", (col("doc_id") % 2).alias("quality"))

    return {
        "near_duplicates": find_near_duplicates,
        "similar_vectors": lambda df: find_similar_vectors(df, 0.98, key="doc_id"),
        "common_blocks": remove_common_blocks,
        "repeated_substrings": lambda df: remove_repeated_substrings(df, 13),
        "shards": lambda df: assign_shards(df, 2),
        "encoding": lambda df: bpe.round_trip(df, codec),
        "token_counts": lambda df: count_tokens(df, piece_model),
        "leaks": lambda df: flag_contaminated(df, make_benchmark_items(df)),
        "quality": lambda df: score_quality(df, fit_quality_model(df, make_labels(df))),
        "languages": lambda df: identify_languages(df, fit_language_model(df)),
    }


@pytest.mark.parametrize("name", [*ID_KEYED_CASES, *ROW_WISE_CASES])
def test_handles_nulls_duplicates_and_extra_columns(
    table, operators, monkeypatch, name
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    docs_df = table(SCHEMA, ROWS).withColumns(
        dict.fromkeys(EXTRA_COLUMNS, lit("foreign"))
    )
    result_df = operators[name](docs_df)
    rows = result_df.orderBy("doc_id").collect()
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    overwritten_columns = {
        column for column in EXTRA_COLUMNS for row in rows if row[column] != "foreign"
    }
    assert overwritten_columns in (set(), {"size"}, {"score"}, {"kept"})
    if name in ID_KEYED_CASES:
        column, expected = ID_KEYED_CASES[name]
        assert [row[column] for row in rows] == expected
    else:
        assert [row.doc_id for row in rows] == [row[0] for row in ROWS]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "only nulls"]
)
@pytest.mark.parametrize("name", [*ID_KEYED_CASES, *ROW_WISE_CASES])
def test_preserves_row_count_for_empty_or_null_input(table, operators, name, rows):
    assert len(operators[name](table(SCHEMA, rows)).collect()) == len(rows)
