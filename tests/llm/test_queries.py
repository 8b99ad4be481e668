import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemill.llm import queries, queries_sql
from tastemill.llm.__main__ import main
from tastemill.llm.inputs import PIECE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from tastemill.sources.tables import table_path
from tests.support import assert_rows, assert_same_table, run_sql


@pytest.fixture(scope="module")
def column_of(data_dir):
    """Return a function that reads a column into a dict keyed by the table's first column."""

    def read_column(table_name, column):
        arrow_table = pq.read_table(table_path(data_dir, table_name))
        return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))

    return read_column


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.deduplicated_substrings, queries_sql.DEDUPLICATED_SUBSTRINGS),
        (queries.similar_vector_groups, queries_sql.SIMILAR_VECTOR_GROUPS),
        (queries.source_divergence, queries_sql.SOURCE_DIVERGENCE),
        (queries.benchmark_search, queries_sql.BENCHMARK_SEARCH),
    ],
    ids=["near duplicates", "substrings", "vectors", "divergence", "search"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(data_dir, sql))


def test_nearest_embeddings_have_high_recall(spark, data_dir):
    actual = queries.nearest_embeddings(spark, data_dir).toArrow()
    expected = run_sql(data_dir, queries_sql.EXACT_NEAREST_EMBEDDINGS)
    assert (
        actual.schema.types == expected.schema.types
        and actual.num_rows == expected.num_rows
    )
    matched = actual.join(
        expected, ["query_id", "vec_id"], join_type="inner", right_suffix="_true"
    )
    assert matched.num_rows >= 0.95 * expected.num_rows > 0
    assert matched["score"].to_pylist() == pytest.approx(
        matched["score_true"].to_pylist(), abs=1e-14
    )


def test_token_digests_and_counts_match_reference_tokenizers(
    spark, data_dir, column_of
):
    texts = column_of("documents", "text")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    token_ids = {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }
    assert_rows(
        queries.bpe_round_trip(spark, data_dir),
        [
            (
                n,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(tokenizer.decode(ids, False)),
            )
            for n, ids in token_ids.items()
        ],
    )
    sp_processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE_FILE))
    counts = {n: len(sp_processor.encode(text)) for n, text in texts.items()}
    expected = [
        (n, len(texts[n].encode()), count, count > 4096) for n, count in counts.items()
    ]
    assert_rows(queries.token_counts(spark, data_dir), expected)


def test_shards_are_balanced_and_contain_every_document(
    spark, data_dir, column_of, tmp_path
):
    texts = {n: text.encode() for n, text in column_of("documents", "text").items()}
    main(["balanced_shards", data_dir, str(tmp_path / "shards")])
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(n, len(text) + 8, zlib.crc32(text)) for n, text in texts.items()]
    assert_rows(shards_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = [size for _, size in shards_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 24 and max(sizes) < 1.2 * min(sizes)


def test_flags_all_verbatim_leaks_and_only_high_overlap_documents(
    spark, data_dir, column_of
):
    items = column_of("benchmark", "text").values()
    texts = column_of("documents", "text")
    verbatim_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    flagged_rows = (
        queries.benchmark_leaks(spark, data_dir).filter("contaminated").collect()
    )
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in flagged_rows}
    assert all(row.question_overlap > 0.5 for row in flagged_rows)


def test_line_dedup_preserves_distinct_lines_and_removes_duplicate_texts(
    spark, data_dir, column_of
):
    def distinct_lines(texts):
        return {line.strip() for text in texts for line in text.split("\n")} - {""}

    deduped_texts = [
        row.text for row in queries.deduplicated_lines(spark, data_dir).collect()
    ]
    assert distinct_lines(deduped_texts) == distinct_lines(
        column_of("documents", "text").values()
    )
    long_texts = [text for text in deduped_texts if len(text) > 200]
    assert len(long_texts) == len(set(long_texts)) > 0.8 * len(deduped_texts)


@pytest.mark.parametrize(
    "query, guess, truth",
    [
        (queries.quality_scores, "predicted", ("labels", "quality")),
        (queries.predicted_languages, "lang_pred", ("documents", "lang")),
    ],
)
def test_held_out_accuracy(spark, data_dir, column_of, query, guess, truth):
    labels = column_of(*truth)
    held_out = query(spark, data_dir).filter("held_out").collect()
    is_correct = [
        row[guess] == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 50
