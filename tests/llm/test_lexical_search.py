import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tastemill.llm import lexical_search, maxscore
from tastemill.llm.lexical_search import Bm25Params, build_index, search
from tastemill.operators import tiles
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows

DOCUMENTS = "doc_id bigint, text string"
QUERIES = "item_id string, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_search(docs, queries, k):
    docs = [
        (doc_id, doc_tf)
        for doc_id, text in docs
        if doc_id is not None and (doc_tf := count_terms(text))
    ]
    doc_freqs = Counter(term for _, doc_tf in docs for term in doc_tf)
    num_docs = len(docs)
    total_terms = sum(doc_tf.total() for _, doc_tf in docs)
    idf = {
        t: int(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }

    def bm25_score(query_tf, doc_tf):
        damping = 12 * (75 + 25 * doc_tf.total() * num_docs // total_terms)
        shared_terms = query_tf.keys() & doc_tf.keys()
        return sum(
            query_tf[t] * idf[t] * (10**9 * doc_tf[t] // (1000 * doc_tf[t] + damping))
            for t in shared_terms
        )

    for item_id, text in set(queries):
        query_tf = count_terms(text)
        top_k = sorted(
            (-bm25_score(query_tf, doc_tf), doc_id) for doc_id, doc_tf in docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def search_and_verify_shard(term_freqs, damping, query_weights, k):
    """Search a term-document matrix, verify against a dense product, and return the posting lists."""
    postings = (*np.nonzero(term_freqs), term_freqs[term_freqs > 0])
    posting_lists = maxscore.PostingLists(
        pa.table(maxscore.compress(*postings)), damping
    )
    doc_ids = np.arange(len(damping))[::-1]
    heaps = maxscore.TopKHeaps(len(query_weights), k)
    maxscore.search_shard(
        posting_lists,
        doc_ids,
        (*np.nonzero(query_weights), query_weights[query_weights > 0]),
        heaps,
    )
    expected = [
        (query, doc_ids[i], scores[i])
        for query, scores in enumerate(
            query_weights @ maxscore.compute_impact(term_freqs, damping)
        )
        for i in np.lexsort((doc_ids, -scores))[:k]
        if scores[i]
    ]
    assert list(zip(*heaps.best)) == expected
    return posting_lists


@pytest.mark.parametrize("block_postings, k", [(1, 1), (3, 7), (64, 20), (64, 5000)])
def test_pruning_preserves_top_k_results(monkeypatch, block_postings, k):
    monkeypatch.setattr(maxscore, "BLOCK_POSTINGS", block_postings)
    rng = np.random.default_rng(k)
    has_term = rng.random((120, 3000)) < rng.random((120, 1)) ** 6
    has_term[:, -1] = True
    term_freqs = rng.zipf(1.8, has_term.shape).clip(max=2**31 - 1) * has_term
    query_weights = rng.integers(1, 4, (40, 120)) * (
        rng.random((40, 120)) < rng.random((40, 1)) ** 2
    )
    search_and_verify_shard(
        term_freqs, np.sort(rng.integers(9, 14, 3000))[::-1] * 100, query_weights, k
    )


def test_block_max_prunes_candidates_without_decompressing():
    # The rare term yields a candidate in every block of the common term's posting list. The
    # list-wide upper bound cannot prune these candidates, but the per-block upper bound can.
    term_freqs = np.zeros((2, 6400), np.int64)
    term_freqs[0], term_freqs[0, 0], term_freqs[1, ::64] = 1, 50, 1
    posting_lists = search_and_verify_shard(
        term_freqs, np.full(6400, 1200), np.array([[1, 10]]), k=1
    )
    assert posting_lists.is_decompressed.tolist() == [True] + [False] * 99 + [True] * 2


@pytest.mark.parametrize("in_pieces", [False, True])
def test_persisted_index_matches_brute_force_ranking(
    spark, table, tmp_path, monkeypatch, request, in_pieces
):
    if in_pieces:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(lexical_search, "SHARD_BYTES", 9000)
        monkeypatch.setattr(lexical_search, "_TERMS_AT_ONCE", 200)
        monkeypatch.setattr(maxscore, "BLOCK_POSTINGS", 4)
        monkeypatch.setattr(maxscore, "_FIRST_WINDOW", 4)
        monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 1000)
    rng = random.Random(22)
    duplicate_text = random_text(rng, 8)
    texts = [
        random_text(rng, rng.randint(1, 60), rng.choice(["aa", "bb"])).title()
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, *[duplicate_text] * 150]
    docs = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    docs += [*docs[:2], (None, duplicate_text)]
    query_texts = [
        random_text(rng, rng.randint(1, 30), rng.choice(["aa", "bb"]))
        for _ in range(30)
    ]
    query_texts += [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        texts[0],
        "unheard of",
        random_text(rng, 5000),
    ]
    queries = [(f"q{n}", text) for n, text in enumerate(query_texts)]
    queries += [queries[0], ("q1", duplicate_text), (None, duplicate_text)]

    extra_columns = dict.fromkeys(
        ["term", "serial", "query", "score", "rank", "a.b"], lit("foreign")
    )
    build_index(table(DOCUMENTS, docs).withColumns(extra_columns)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    result_df = search(
        index_df, table(QUERIES, queries).withColumns(extra_columns), k=7
    )
    assert_rows(result_df, list(reference_search(docs, queries, 7)))


@pytest.mark.parametrize(
    "docs, queries",
    [([], [("q", "a")]), ([(1, None)], [("q", "a")]), ([(1, "a")], [])],
    ids=["no documents", "no terms", "no queries"],
)
def test_empty_input_returns_no_results(table, docs, queries):
    assert_rows(
        search(build_index(table(DOCUMENTS, docs)), table(QUERIES, queries)), []
    )


def test_damping_is_exact_for_long_document_in_large_corpus():
    [damping] = Bm25Params().damping(np.array([10**8]), 10**11, 3 * 10**13)
    assert damping == 12 * (75 + 25 * 10**19 // (3 * 10**13))
