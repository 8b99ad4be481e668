"""Detect benchmark items that have leaked into training documents.

Items are stored in a BM25 index whose terms are word 4-grams, ignoring case and punctuation.
Every passage of every document is a query. Block-max WAND retrieves all items that score above
their threshold, and each candidate is verified by its question and answer overlap with the
passage. An item's threshold is the lowest score that a passage could have and still pass
verification, so retrieval has no false negatives.

The corpus is scanned once and no text is shuffled: a bitset of all item terms is sent to the
executors, and only the matching term occurrences (`sightings`) are kept. A benchmark too large for
one index is split into shards, each of which is searched with those occurrences.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tastemill.functions import arrays
from tastemill.llm import bm25, words
from tastemill.llm.frames import (
    get_unused_column_name,
    materialize_for_join,
    iter_text_chunks,
    join_results,
)
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.sources.scratch import materialize, materialize_with_metrics

TERM_WORDS = 4

# Sliding window stride, in words. Each passage is two strides long.
PASSAGE_STRIDE = 128

# Approximate maximum postings per index shard, since every task holds a whole shard in memory.
INDEX_POSTINGS = 1_000_000

# Approximate bits per term in the bitset, and log2 of its maximum size.
_BITS_PER_TERM, _MOST_ADDRESS_BITS = 64, 28

# Batch sizes: term occurrences per search, and candidate item terms per verification.
_SEARCHED_TERMS = 1 << 17
_VERIFIED_TERMS = 1 << 20

_PARTS = ("question", "answer")
_ROW = ("doc_id", "row_hash")

# Scripts written without spaces between words, and the full-width punctuation used with them.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_WIDE_SIGNS = r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"


@dataclass(frozen=True)
class ContaminationRule:
    """Overlap thresholds that decide whether a passage leaks an item.

    A part (question or answer) matches if the passage contains `share` of its distinct terms. The
    required count is clamped between the number of terms in `min_words` and in `enough_words`
    consecutive words. A shorter part must match in full. The question must match, and a short
    question also requires its answer to match. A long answer is sufficient on its own only if
    `answer_alone` is set, since many answers are stock phrases.

    Items with fewer than `shortest_item` words in total would match by chance, and are skipped.
    """

    share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    answer_alone: bool = False
    shortest_item: int = 4

    def is_long(self, terms: np.ndarray) -> np.ndarray:
        """Return whether parts with these term counts are long enough to match on their own."""
        return terms >= _count_terms_in_run(self.min_words)

    def terms_needed(self, terms: np.ndarray) -> np.ndarray:
        """Return the number of terms that must match for parts with these term counts."""
        min_terms = _count_terms_in_run(self.min_words)
        max_terms = _count_terms_in_run(self.enough_words)
        return np.minimum(np.ceil(self.share * terms).clip(min_terms, max_terms), terms)

    def least_cost(self, terms: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Return each item's minimum cost over all the ways it can match.

        The cost of a match is the maximum cost among the parts it requires. Both arguments have
        one row for questions and one for answers.
        """
        (question_cost, answer_cost), (is_long_question, is_long_answer) = (
            costs,
            self.is_long(terms),
        )
        default_cost = np.where(
            is_long_question, question_cost, np.maximum(question_cost, answer_cost)
        )
        return np.where(
            is_long_answer & self.answer_alone,
            np.minimum(default_cost, answer_cost),
            default_cost,
        )


def _count_terms_in_run(run: int) -> int:
    return max(run - TERM_WORDS + 1, 1)


def _tokenize(texts: pa.Array) -> words.Words:
    """Split into words, ignoring case and punctuation. Unspaced scripts are split per character."""
    texts = words.normalize_text(texts)
    # Those scripts all use at least three UTF-8 bytes per character, so other text skips the regex.
    if words.buffers(texts)[0].max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(
            texts, f"({_UNSPACED})|{_WIDE_SIGNS}", r" \1 "
        )
    return words.split(texts, words.ALPHANUMERIC)


def _hash_terms(hashes: np.ndarray, size: int) -> np.ndarray:
    return words.gram_hashes(hashes, size).view(np.int64)


class _TermFilter:
    """A single-hash Bloom filter over all item terms, which are n-grams of the given `sizes`."""

    def __init__(self, postings: DataFrame, count: int, sizes: Sequence[int]) -> None:
        address_bits = min(
            ((count + 1) * _BITS_PER_TERM).bit_length(), _MOST_ADDRESS_BITS
        )
        self.shift, self.sizes = 64 - address_bits, sizes
        addresses = postings.select(
            shiftrightunsigned("term", self.shift).alias("address")
        )
        flags = bit_or(expr("shiftleft(1L, INT(address % 64))")).alias("flags")
        nonzero_words = (
            addresses.groupBy(expr("address DIV 64").alias("word")).agg(flags).toArrow()
        )
        self.bits = np.zeros(1 << address_bits - 6, np.int64)
        self.bits[arrays.values(nonzero_words, "word")] = arrays.values(
            nonzero_words, "flags"
        )

    def _passing(self, spelled: words.Words) -> Iterator[arrays.ColumnArrays]:
        """Yield the text index, position and hash of n-grams that pass the filter, for each size."""
        hashes = spelled.hashes()
        ends = np.cumsum(spelled.counts)
        for size in self.sizes:
            terms = _hash_terms(hashes, size)
            address = (terms.view(np.uint64) >> self.shift).view(np.int64)
            hits = np.flatnonzero(self.bits.take(address >> 6) >> (address & 63) & 1)
            hits = hits[hits + size <= ends[ends.searchsorted(hits, "right")]]
            text_idx = ends.searchsorted(hits, "right")
            yield text_idx, hits - spelled.firsts[text_idx], terms[hits]

    def sightings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield documents with filter hits, replacing the text with their `terms` and `places`."""
        for chunk, texts in iter_text_chunks(batches):
            text_idx, positions, terms = map(
                np.concatenate, zip(*self._passing(_tokenize(texts)))
            )
            order, (rows, counts) = np.argsort(text_idx), np.unique(
                text_idx, return_counts=True
            )
            hits = {"terms": terms[order], "places": positions[order]}
            list_columns = {
                name: arrays.to_list_array(values, counts)
                for name, values in hits.items()
            }
            yield pa.record_batch(
                {name: chunk[name].take(rows) for name in _ROW} | list_columns
            )


class _ItemIndex:
    """An index over one shard of the items, used for retrieval and verification."""

    def __init__(
        self,
        postings: pa.Table,
        total_items: int,
        mean_length: float,
        rule: ContaminationRule,
    ) -> None:
        postings = postings.sort_by("item")
        self.starts = arrays.find_run_starts(arrays.values(postings, "item"))
        self.sizes = np.diff(self.starts, append=postings.num_rows)
        self.item_ids = postings["item_id"].take(self.starts).combine_chunks()
        vocabulary, self.terms = np.unique(
            arrays.values(postings, "term"), return_inverse=True
        )
        self.vocabulary = pd.Index(vocabulary)
        term_freq, doc_freq, length = (
            arrays.values(postings, name) for name in ("frequency", "holders", "length")
        )
        weights = bm25.compute_term_weights(
            term_freq, doc_freq, length / mean_length, total_items
        )

        items = words.owners(self.sizes)
        num_items = len(self.sizes)
        self.in_part = np.array(
            [arrays.values(postings, part) for part in _PARTS], bool
        )
        self.part_sizes = np.array(
            [np.bincount(items[mask], None, num_items) for mask in self.in_part]
        )
        self.rule, self.needed = rule, rule.terms_needed(self.part_sizes)
        min_scores = []
        by_weight = np.lexsort((weights, items))
        for mask, required in zip(self.in_part, self.needed):
            ascending = by_weight[mask[by_weight]]
            lowest_weighted = ascending[
                arrays.places(items[ascending]) < required[items[ascending]]
            ]
            min_scores.append(
                np.bincount(items[lowest_weighted], weights[lowest_weighted], num_items)
            )
        thresholds = rule.least_cost(self.part_sizes, np.array(min_scores, float))
        self.index = bm25.BlockMaxIndex(self.terms, items, weights, thresholds)

    def _matched(
        self, passage_terms: np.ndarray, passages: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Count the matching question and answer terms for each (passage, item) pair."""
        pair_idx = words.owners(self.sizes[items])
        postings = arrays.concat_ranges(self.starts[items], self.sizes[items])
        lookup_keys = passages[pair_idx] << 32 | self.terms[postings]
        is_match = (
            passage_terms.take(passage_terms.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.array(
            [np.bincount(pair_idx, is_match & mask[postings]) for mask in self.in_part]
        )

    def _leaks_in(self, hits: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms = self.vocabulary.get_indexer(arrays.flatten_list_column(hits, "terms"))
        in_vocab = np.flatnonzero(terms >= 0)
        rows = words.owners(arrays.spans(hits, "terms")[1])[in_vocab]
        # Passages overlap: a term belongs to the one starting in its stride and the previous one.
        stride_idx = (
            arrays.flatten_list_column(hits, "places")[in_vocab] // PASSAGE_STRIDE
        )
        term_passages = rows << 32 | np.array(
            [stride_idx, np.maximum(stride_idx - 1, 0)]
        )
        passage_keys = arrays.distinct(term_passages.ravel())
        passage_terms = arrays.distinct(
            (passage_keys.searchsorted(term_passages) << 32 | terms[in_vocab]).ravel()
        )
        candidates = self.index.search(passage_terms >> 32, passage_terms & 0xFFFFFFFF)
        for chunk in arrays.chunk_by_cost(self.sizes[candidates[1]], _VERIFIED_TERMS):
            passages, items, scores = (column[chunk] for column in candidates)
            matched = self._matched(passage_terms, passages, items)
            sizes = self.part_sizes[:, items]
            overlaps = matched / np.maximum(sizes, 1)
            columns = {
                name: hits[name].take(passage_keys[passages] >> 32) for name in _ROW
            } | {
                "first_word": (passage_keys[passages] & 0xFFFFFFFF) * PASSAGE_STRIDE,
                "item_id": self.item_ids.take(items),
                "bm25": scores,
                "question_overlap": overlaps[0],
                "answer_overlap": overlaps[1],
            }
            missing_terms = self.rule.least_cost(sizes, self.needed[:, items] - matched)
            yield pa.record_batch(columns).filter(missing_terms <= 0)

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the `find_leaks` rows for one partition of term filter hits."""
        for batch in batches:
            for rows in arrays.chunk_by_cost(
                arrays.spans(batch, "terms")[1], _SEARCHED_TERMS
            ):
                yield from self._leaks_in(batch[rows])


def _extract_part_terms(spelled: words.Words) -> pa.ListArray:
    """Return each part's terms in order. A part shorter than `TERM_WORDS` is a single term."""
    sizes = np.minimum(spelled.counts, TERM_WORDS)
    hashes = spelled.hashes()
    term_counts = (spelled.counts - sizes + 1) * (sizes > 0)
    starts = arrays.concat_ranges(spelled.firsts, term_counts)
    sizes = np.repeat(sizes, term_counts)
    terms = np.empty(len(starts), np.int64)
    for size in arrays.distinct(sizes):
        terms[sizes == size] = _hash_terms(hashes, size)[starts[sizes == size]]
    return arrays.to_list_array(terms, term_counts)


def _extract_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = [_tokenize(batch[part]) for part in _PARTS]
        word_counts = arrays.matrix_to_list_array(
            np.column_stack([part.counts for part in tokenized])
        )
        columns = [
            batch["item_id"],
            batch["item"],
            *map(_extract_part_terms, tokenized),
            word_counts,
        ]
        yield pa.record_batch(columns, ["item_id", "item", *_PARTS, "words"])


def _prepare_items(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Deduplicate and tokenize items, adding word counts (`words`) and a searchable flag (`sought`)."""
    schema = (
        f"item_id {dict(items.dtypes)['item_id']}, item bigint, question array<bigint>,"
        " answer array<bigint>, words array<bigint>"
    )
    items = items.select(
        "item_id", *(make_valid_utf8(part).alias(part) for part in _PARTS)
    )
    items = items.distinct().withColumn("item", xxhash64("item_id", *_PARTS))
    is_searchable = col("words")[0] + col("words")[1] >= rule.shortest_item
    return items.mapInArrow(_extract_item_terms, schema).withColumn(
        "sought", is_searchable
    )


def find_unsearchable_items(
    items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the `item_id` of each distinct item that is too short to search for."""
    return _prepare_items(items, rule).where(~col("sought")).select("item_id")


def _build_item_indexes(
    items: DataFrame, rule: ContaminationRule
) -> tuple[_TermFilter, Iterator[_ItemIndex]]:
    """Build the term filter and bounded-size index shards that share global BM25 statistics."""
    length = F.size("question") + F.size("answer")
    is_searchable = col("sought")
    items, metrics = materialize_with_metrics(
        _prepare_items(items, rule),
        items=count_if(is_searchable),
        too_short=count_if(~is_searchable),
        terms=coalesce(F.sum(when(is_searchable, length)), lit(0)),
        has_size=array(
            *(bool_or(array_contains("words", n)) for n in range(TERM_WORDS))
        ),
    )
    if metrics["too_short"]:
        logging.getLogger("tastemill").warning(
            "%(too_short)d items are too short to seek", metrics
        )
    occurrences = items.where(is_searchable).select(
        "item",
        "item_id",
        length.alias("length"),
        F.size("question").alias("asked"),
        posexplode(concat(*_PARTS)).alias("place", "term"),
    )
    postings = materialize(
        occurrences.groupBy("item", "item_id", "length", "term").agg(
            F.count("*").alias("frequency"),
            bool_or(col("place") < col("asked")).alias("question"),
            bool_or(col("place") >= col("asked")).alias("answer"),
        )
    )
    doc_freqs = prepare_for_skew_join(
        postings.groupBy("term").agg(F.count("*").alias("holders"))
    )
    num_shards = max(1, math.ceil(metrics["terms"] / INDEX_POSTINGS))
    mean_length = metrics["terms"] / max(metrics["items"], 1)

    def build_shard(shard_id: int) -> _ItemIndex:
        shard_postings = postings.where(pmod("item", lit(num_shards)) == shard_id).join(
            doc_freqs, "term"
        )
        return _ItemIndex(shard_postings.toArrow(), metrics["items"], mean_length, rule)

    sizes = [size for size in range(1, TERM_WORDS) if metrics["has_size"][size]]
    return _TermFilter(postings, metrics["terms"], [*sizes, TERM_WORDS]), map(
        build_shard, range(num_shards)
    )


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row for each passage of `docs` and each item that it leaks.

    `docs` needs `doc_id` and `text`; `items` needs `item_id`, `question` and `answer`. The result
    has `doc_id`, a `row_hash` of id and text, the passage's `first_word`, `item_id`, the `bm25`
    score, and the fractions of the item's terms matched: `question_overlap` and `answer_overlap`.

    A null text, question or answer is treated as empty, and null ids are preserved. Each row of
    `docs` is searched independently, while duplicate items count once. The number of items too
    short to search for is logged; see `find_unsearchable_items`.
    """
    texts = docs.select(
        "doc_id", _row_hash().alias("row_hash"), make_valid_utf8("text").alias("text")
    )
    key_schema = f"doc_id {dict(docs.dtypes)['doc_id']}, row_hash bigint"
    schema = (
        f"{key_schema}, first_word bigint, item_id {dict(items.dtypes)['item_id']}, bm25 double,"
        " question_overlap double, answer_overlap double"
    )
    term_filter, indexes = _build_item_indexes(items, rule)
    hits = materialize(
        texts.mapInArrow(
            term_filter.sightings,
            f"{key_schema}, terms array<bigint>, places array<bigint>",
        )
    )
    shard_leaks = (
        materialize(hits.mapInArrow(index.leaks, schema)) for index in indexes
    )
    return reduce(DataFrame.union, shard_leaks)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add `contaminated`, the number of leaked items (`n_items`), and details of the top match.

    The details are the `item_id`, `bm25`, `question_overlap` and `answer_overlap` of the
    highest-scoring `find_leaks` row, with ties broken by lowest item id. They are null for clean
    documents. Texts are never truncated. Empty input gives empty output, and other columns pass
    through unless an output column has the same name.
    """
    detail_cols = ["item_id", "bm25", "question_overlap", "answer_overlap"]
    top_match = F.min(struct(-col("bm25"), *detail_cols)).alias("worst")
    by_item = (
        find_leaks(docs, items, rule).groupBy("row_hash", "item_id").agg(top_match)
    )
    by_row = by_item.groupBy("row_hash").agg(
        F.count("*").alias("n"), F.min("worst").alias("worst")
    )

    def build_output(leak_summary: Column) -> Column:
        return struct(
            leak_summary.isNotNull().alias("contaminated"),
            coalesce(leak_summary["n"], lit(0)).alias("n_items"),
            *(leak_summary["worst"][name].alias(name) for name in detail_cols),
        )

    return join_results(docs, _row_hash(), materialize_for_join(by_row), build_output)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_leaks` reports no leak."""
    hash_col = get_unused_column_name(docs)
    contaminated = (
        find_leaks(docs, items, rule).select(col("row_hash").alias(hash_col)).distinct()
    )
    return docs.join(
        materialize_for_join(contaminated), _row_hash() == col(hash_col), "left_anti"
    )
