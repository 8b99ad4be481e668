import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tastemill.llm.inputs import WORD_BPE_FILE, get_tokenizer_path
from tastemill.sources.scratch import scratch_path, scratch_scope
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text(random.Random(17), 30)


@pytest.fixture
def folder(table, tmp_path):
    benchmark_df = table(
        "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_filters_bad_documents_and_tokenizes_clean_ones(spark, table, folder):
    rng = random.Random(18)
    clean_texts = [random_text(rng, 150) for _ in range(40)]
    unique_line = random_text(rng, 100)
    lines = [random_text(rng, 60) for _ in range(8)]
    clean_texts.append("\n".join(lines))
    bad_texts = [
        None,
        "1 2 3",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{random_text(rng, 100)} {BENCHMARK_ITEM}",
    ]
    # Line deduplication removes half of this near duplicate before it is compared with the original.
    bad_texts.append(
        "\n".join(line + " more" * (i % 2) for i, line in enumerate(lines))
    )
    texts = [*clean_texts, f"{clean_texts[2]}\n{unique_line}", *bad_texts]
    rows = [(n, text, "aa", "web", len(text or "")) for n, text in enumerate(texts)]
    rows.append((99, random_text(rng, 150, "cc"), None, None, None))
    table(DOCUMENT_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")

    with scratch_scope(spark):
        result = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
        scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
        assert len(list(scratch_dir.iterdir())) == len(corpus_pipeline.STAGES)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [*clean_texts, unique_line]
    ]
    assert [(row.doc_id, row.token_ids) for row in result] == list(enumerate(expected))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_extra_columns_and_empty_input(
    spark, table, folder, name, stage
):
    rows = [
        (n, text, "aa", None, len(text or ""))
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    docs_df = table(DOCUMENT_SCHEMA, [*rows, *rows[-3:], (None,) * 5])
    docs_df.write.parquet(f"{folder}/documents.parquet")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["rejected", "removed_lines", "row", "a.b"], lit("x"))
    )
    result_df = stage(spark, docs_df, folder)
    output_rows = result_df.collect()
    assert output_rows and not stage(spark, docs_df.limit(0), folder).collect()
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row[5:] == ("x",) * 4 for row in output_rows)
        assert all(row.n_chars == len(row.text) for row in output_rows if row.text)


def test_line_dedup_requires_only_id_and_text_columns(spark, documents, folder):
    deduped_df = corpus_pipeline.remove_copied_lines(
        spark, documents([BENCHMARK_ITEM, f"own\n{BENCHMARK_ITEM}"]), folder
    )
    assert_rows(deduped_df, [(0, BENCHMARK_ITEM), (1, "own")])
