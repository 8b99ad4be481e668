"""Decontamination tests. All questions and answers are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tastemill.llm import bm25, decontamination
from tests.llm.samples import random_words, random_text
from tests.support import assert_rows

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_postings", [1, 3, 32])
def test_block_max_search_finds_exactly_the_scores_above_threshold(
    monkeypatch, block_postings
):
    monkeypatch.setattr(bm25, "BLOCK_POSTINGS", block_postings)
    rng = np.random.default_rng(block_postings)
    weights = rng.integers(1, 9, (30, 200)) * (
        rng.random((30, 200)) < rng.random((30, 1)) / 2
    )
    thresholds = rng.integers(5, 30, 200) + 0.5
    query_terms = rng.random((300, 30)) < rng.random((300, 1))
    index = bm25.BlockMaxIndex(*np.nonzero(weights), weights[weights > 0], thresholds)
    queries, items, scores = index.search(*np.nonzero(query_terms))
    exact_scores = query_terms @ weights
    assert sorted(zip(queries, items)) == sorted(
        zip(*np.nonzero(exact_scores >= thresholds))
    )
    np.testing.assert_allclose(scores, exact_scores[queries, items], rtol=1e-4)


def test_flags_leaks_regardless_of_position_or_case_and_ignores_chance_overlap(
    table, documents
):
    rng = random.Random(8)
    question = random_words(rng, 30)
    answer = random_words(rng, 20)
    edited_question = [word if i % 10 else "other" for i, word in enumerate(question)]
    passages = [
        question + answer,
        question,
        answer,
        edited_question,
        question[5:18],
        question[:7],
        ["42"],
    ]
    texts = [
        f"{random_text(rng, 5000)}\n“{', '.join(passage).upper()}” {random_text(rng, 9)}"
        for passage in passages
    ]
    item = (7, " ".join(question), " ".join(answer))
    other_items = [(8, random_text(rng, 12), "42"), (9, None, ""), (None, "a b", None)]
    items_df = table(ITEM_SCHEMA, [item, item, *other_items])
    docs_df = documents([*texts, None, ""])

    rule = decontamination.ContaminationRule(answer_alone=True)
    flagged = (
        decontamination.flag_contaminated(docs_df, items_df, rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_items, row.item_id) for row in flagged] == [(1, 7)] * 5 + [
        (0, None)
    ] * 4
    assert [row.contaminated for row in flagged] == [True] * 5 + [False] * 4
    assert [row[-2:] for row in flagged[:3]] == [(1, 1), (1, 0), (0, 1)]
    assert_rows(
        decontamination.drop_contaminated(docs_df, items_df).drop("text"),
        zip([2, 5, 6, 7, 8]),
    )


def test_flags_short_and_cjk_items_and_ignores_boilerplate_answers(
    table, documents, caplog
):
    boilerplate = "none of the above statements can be said to be correct"
    items = [
        (
            0,
            "What is the capital city of Australia?",
            "The capital of Australia is Canberra.",
        ),
        (1, "Who wrote Hamlet?", "Shakespeare"),
        (2, "澳大利亚的首都是哪座城市？", "堪培拉"),
        (
            3,
            "Which of these claims about the tides of the made-up sea holds?",
            boilerplate,
        ),
        (4, "Why?", "Because."),
        (5, None, None),
    ]
    texts = [f"测验{question} {answer}，以上" for _, question, answer in items]
    texts[3] = f"In tax law, {boilerplate}."
    texts += [
        "Who wrote Hamlet? Nobody knows.",
        "Shakespeare wrote Hamlet.",
        "澳大利亚的海岸很长。",
    ]
    items = table(ITEM_SCHEMA, items)
    flagged_df = decontamination.flag_contaminated(documents(texts), items).filter(
        "contaminated"
    )
    expected = [(n, n, 1) for n in range(3)]
    assert_rows(flagged_df.select("doc_id", "item_id", "answer_overlap"), expected)
    assert_rows(decontamination.find_unsearchable_items(items), [(4,), (5,)])
    assert "2 items are too short" in caplog.text


def test_breaks_score_ties_by_lowest_item_id(table, documents):
    question = random_text(random.Random(29), 20)
    items_df = table(ITEM_SCHEMA, [(item_id, question, None) for item_id in (9, 3, 5)])
    flagged_df = decontamination.flag_contaminated(documents([question]), items_df)
    assert_rows(flagged_df.select("n_items", "item_id"), [(3, 3)])


@pytest.mark.parametrize("index_postings, answer_alone", [(250, False), (10**6, True)])
def test_retrieval_matches_brute_force_and_scans_corpus_once_regardless_of_index_sharding(
    spark, table, documents, monkeypatch, index_postings, answer_alone
):
    monkeypatch.setattr(decontamination, "INDEX_POSTINGS", index_postings)
    rng = random.Random(9)
    items = [
        [rng.choices("abcde", k=rng.randint(0, max_words)) for max_words in (25, 14)]
        for _ in range(60)
    ]
    texts = [rng.choices("abcde", k=rng.randint(0, 400)) for _ in range(60)]

    def ngrams(words, size):
        return list(zip(*(words[i:] for i in range(size))))

    def match_field(field, text, start):
        """Return (is long, is matched, overlap ratio) for a question or answer in one window."""
        size = min(len(field), 4)
        field_ngrams = set(ngrams(field, size))
        shared = field_ngrams & set(ngrams(text, size)[start : start + 256])
        # A partial match needs half the n-grams, clamped to 5-10 (the 4-grams in 8 to 13 words).
        is_match = shared == field_ngrams or len(shared) >= np.clip(
            len(field_ngrams) / 2, 5, 10
        )
        return len(field_ngrams) >= 5, is_match, len(shared) / max(len(field_ngrams), 1)

    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        for start in range(0, len(text), 128):
            is_long, matched, overlaps = zip(
                *(match_field(field, text, start) for field in item)
            )
            is_leak = (
                matched[0]
                and (is_long[0] or matched[1])
                or answer_alone
                and is_long[1]
                and matched[1]
            )
            if is_leak and sum(map(len, item)) >= 4:
                expected.append((doc_id, start, item_id, *overlaps))

    rows_read = spark.sparkContext.accumulator(0)
    docs_df = documents([" ".join(words) for words in texts])
    docs_df = docs_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs_df.schema,
    )
    items = table(
        ITEM_SCHEMA, [(n, *map(" ".join, item)) for n, item in enumerate(items)]
    )
    rule = decontamination.ContaminationRule(answer_alone=answer_alone)
    assert len(expected) > 50
    assert_rows(
        decontamination.find_leaks(docs_df, items, rule).drop("row_hash", "bm25"),
        expected,
    )
    assert rows_read.value == len(texts)
