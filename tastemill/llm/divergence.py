"""Measure term distribution divergence between the sources of a language, using bitmaps.

A *group* is one source in one language. It assigns every term of the language a smoothed
probability (its *share*), stored as an integer number of billionths. Two shares p and q contribute
(p - q)^2 / (p + q), rounded down. The sum over all terms is the triangular discrimination
(Topsoe, 2000).

A share depends only on the term's count in the group. Terms with the same count therefore form a
*level*, stored as a bitset of term ids, and the group's absent terms are the complement of all its
levels. For two levels, AND and popcount give the number of terms in both, each of which contributes
the same amount. Two groups can thus be compared without a join on terms.

Term ids are assigned in frequency order, so that neighboring terms span few levels. The bitsets are
partitioned into id ranges (*slabs*), and a slab with many groups is split into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    substring,
    when,
)

from tastemill.functions import arrays
from tastemill.functions.keys import explode_block_ids
from tastemill.llm import words
from tastemill.llm.term_tallies import tokenize_batches
from tastemill.operators import tiles
from tastemill.operators.ranking import rank_rows, top_k
from tastemill.operators.skew import prepare_for_skew_join
from tastemill.sources.scratch import materialize

# Fixed-point scale for shares.
SHARE_PARTS = 1_000_000_000

# Terms per bitset. Must be a multiple of 64 and at most 32,768, the size of a Spark bitmap.
SLAB_TERMS = 4096

# Bytes of text over which term counts are pre-aggregated before the shuffle.
TALLY_BYTES = 16 << 20

# Bitsets are intersected in stripes of 64-bit words, each with about this many nonzero words.
_STRIPE_WORDS = 2048
_CELLS_AT_ONCE = 1 << 17

# Per-group overhead in array elements, on top of its bitsets. Bounds the number of pairs per tile.
_GROUP_ENTRIES = 2048

# Bucket id offset between languages. It is prime so that their first slabs, which have by far the
# most levels, are assigned to different tasks.
_LANGUAGE_STRIDE = (1 << 28) + 3

_GROUP = ["lang", "source"]

_COUNTS = (
    "lang string, term string, documents bigint, source array<string>, count array<int>"
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and per-source counts for each chunk, language and term."""
    for chunk in tokenize_batches(batches, words.ALPHABETIC.lower(), TALLY_BYTES):
        (langs, lang), (sources, source) = (
            arrays.encode(chunk.rows[name]) for name in _GROUP
        )
        order = np.lexsort((source, lang))
        term, text_idx, occurrences = chunk.postings(order)
        lang, source = (
            codes[order].astype(np.int32)[text_idx] for codes in (lang, source)
        )
        lang_starts = arrays.find_run_starts(term, lang)
        group_starts = arrays.find_run_starts(term, lang, source)
        num_sources = np.diff(
            group_starts.searchsorted(lang_starts), append=len(group_starts)
        )
        counts = np.add.reduceat(occurrences, group_starts, dtype=np.int32)
        columns = {
            "lang": langs.take(lang[lang_starts]),
            "term": chunk.terms.take(term[lang_starts]),
            "documents": np.diff(lang_starts, append=len(term)),
            "source": arrays.to_list_array(
                sources.take(source[group_starts]), num_sources
            ),
            "count": arrays.to_list_array(counts, num_sources),
        }
        yield pa.record_batch(columns)


class _LevelBitsets(NamedTuple):
    """Levels of some groups in one slab. `bits` has a row per 64-bit word and a column per level."""

    group_ids: np.ndarray
    owners: np.ndarray
    shares: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _LevelBitsets:
        """Build from rows sorted by group, filling each group's empty level 0 with its absent terms."""
        group_ids, group_idx = np.unique(
            arrays.values(rows, "group_id"), return_inverse=True
        )
        data, _ = words.buffers(rows["bits"].combine_chunks())
        bits = data.copy().view(np.uint64).reshape(rows.num_rows, -1)
        is_term = (
            np.arange(64 * bits.shape[1]) < rows["slab_terms"].drop_null()[0].as_py()
        )
        all_terms = np.packbits(is_term, bitorder="little").view(np.uint64)
        present = np.bitwise_or.reduceat(bits, arrays.find_run_starts(group_idx))
        bits[arrays.values(rows, "count") == 0] = all_terms & ~present
        return cls(
            group_ids,
            group_idx,
            arrays.values(rows, "share"),
            np.ascontiguousarray(bits.T),
        )


def _count_shared_terms(
    left_bits: np.ndarray, right_bits: np.ndarray
) -> Iterator[arrays.ColumnArrays]:
    """Yield pairs of levels and their intersection sizes, one bitset stripe at a time."""
    nonzero_counts = np.maximum(
        np.count_nonzero(left_bits, axis=1), np.count_nonzero(right_bits, axis=1)
    )
    for stripe in arrays.chunk_by_cost(nonzero_counts, _STRIPE_WORDS):
        rows, columns = (
            np.flatnonzero(bits[stripe].any(axis=0)) for bits in (left_bits, right_bits)
        )
        for chunk in arrays.chunk_by_fixed_cost(
            len(rows), len(columns), _CELLS_AT_ONCE
        ):
            shared_counts = np.zeros((len(rows[chunk]), len(columns)), np.uint16)
            for left, right in zip(
                left_bits[stripe, rows[chunk]], right_bits[stripe, columns]
            ):
                shared_counts += np.bitwise_count(left[:, None] & right)
            row, column = np.nonzero(shared_counts)
            yield rows[chunk][row], columns[column], shared_counts[row, column]


def _compare_levels(left: pa.Table, right: pa.Table) -> Iterator[arrays.ColumnArrays]:
    """Yield one slab's contribution to the divergence of each pair of groups, lower id first."""
    left_levels = _LevelBitsets.of(left)
    right_levels = _LevelBitsets.of(right)
    sums = np.zeros((len(left_levels.group_ids), len(right_levels.group_ids)), np.int64)
    is_ordered_pair = left_levels.group_ids[:, None] < right_levels.group_ids
    for left_idx, right_idx, shared_counts in _count_shared_terms(
        left_levels.bits, right_levels.bits
    ):
        pair_idx = (
            left_levels.owners[left_idx] * sums.shape[1]
            + right_levels.owners[right_idx]
        )
        mask = is_ordered_pair.take(pair_idx)
        p = left_levels.shares[left_idx[mask]]
        q = right_levels.shares[right_idx[mask]]
        np.add.at(
            sums.ravel(), pair_idx[mask], (p - q) ** 2 // (p + q) * shared_counts[mask]
        )
    left_groups, right_groups = np.nonzero(is_ordered_pair)
    yield left_levels.group_ids[left_groups], right_levels.group_ids[
        right_groups
    ], sums[is_ordered_pair]


@dataclass(frozen=True)
class SourceProfiles:
    """Per-source term counts over each language's vocabulary.

    `cells` has `lang`, `source`, `term`, `term_id`, a positive `count` and the `lang_count`.
    `groups` has `lang`, `source`, `group_id`, the language's lowest group id (`lang_id`), its
    vocabulary size (`terms`), and total term counts for the group (`total`) and for the language
    (`lang_total`).
    """

    cells: DataFrame
    groups: DataFrame
    smoothing: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 10, smoothing: int = 2
    ) -> SourceProfiles:
        """Count the terms in `text` by `lang` and `source`; see `audit_sources`."""
        if smoothing < 1:
            raise ValueError("smoothing must be at least 1")
        group_cols = (
            coalesce(col(name).cast("string"), lit("")).alias(name) for name in _GROUP
        )
        docs = docs.select(*group_cols, make_valid_utf8("text").alias("text"))
        # Pre-aggregation limits skew: even a very common term has only one row per chunk.
        doc_freq = F.sum("documents").over(Window.partitionBy("term", "lang"))
        counts = materialize(
            docs.mapInArrow(_count_terms, _COUNTS)
            .withColumn("documents", doc_freq)
            .filter(col("documents") >= min_documents)
            .select(
                "term", "lang", "count", posexplode("source").alias("place", "source")
            )
            .groupBy("term", "lang", "source")
            .agg(F.sum(col("count")[col("place")]).alias("count"))
        )
        vocabulary = counts.groupBy("term", "lang").agg(
            F.sum("count").alias("lang_count")
        )
        # Rank globally rather than per language, so that even a single language spans many tasks.
        vocabulary = rank_rows(vocabulary, [], ["lang", desc("lang_count"), "term"])
        range_aggs = F.count("*").alias("terms"), F.min("rank").alias("start")
        vocab_ranges = materialize(vocabulary.groupBy("lang").agg(*range_aggs))
        term_id = (col("rank") - col("start")).alias("term_id")
        vocabulary = vocabulary.join(vocab_ranges, "lang").select(
            "term", "lang", "lang_count", term_id
        )

        padded_counts = counts.select(*_GROUP, "count").union(
            docs.select(*_GROUP, lit(0))
        )
        groups = padded_counts.groupBy(_GROUP).agg(F.sum("count").alias("total"))
        groups = rank_rows(groups, [], _GROUP, "group_id")
        languages = groups.groupBy("lang").agg(
            F.min("group_id").alias("lang_id"), F.sum("total").alias("lang_total")
        )
        languages = prepare_for_skew_join(
            languages.join(vocab_ranges.drop("start"), "lang", "left").fillna(0)
        )
        cells = counts.join(vocabulary, ["term", "lang"])
        return cls(cells, materialize(groups.join(languages, "lang")), smoothing)

    def _share(self, count: str, total: str) -> Column:
        """Return the smoothed share. Uses decimals, as a count of ten billion would overflow 64 bits."""
        scaled_count = (
            f"CAST({count} + {self.smoothing} AS DECIMAL(20)) * {SHARE_PARTS}"
        )
        return 1 + expr(
            f"{scaled_count} DIV greatest({total} + {self.smoothing} * terms, 1)"
        )

    def levels(self) -> DataFrame:
        """Return a term bitset (`bits`) for each `lang`, `source`, `slab` and positive `count`."""
        bitmap = bitmap_construct_agg(col("term_id") % SLAB_TERMS)
        slab = expr(f"term_id DIV {SLAB_TERMS}").alias("slab")
        bits = substring(bitmap, 1, SLAB_TERMS // 8).alias("bits")
        # Repartition first: partially aggregated bitmaps would be far larger to shuffle than ids.
        term_ids = self.cells.select(slab, *_GROUP, "count", "term_id").repartition(
            "slab", *_GROUP
        )
        return term_ids.groupBy("slab", "count", *_GROUP).agg(bits)

    def divergences(self) -> DataFrame:
        """Return the divergence (`value`) between each `source` and every `other` one in its `lang`."""
        num_slabs = greatest(ceil(col("terms") / SLAB_TERMS), lit(1))
        zero_levels = self.groups.select(
            *_GROUP, "terms", explode_block_ids(num_slabs).alias("slab")
        ).select(
            *_GROUP,
            "slab",
            lit(0).alias("count"),
            lit(bytes(SLAB_TERMS // 8)).alias("bits"),
            (col("terms") - col("slab") * SLAB_TERMS).alias("slab_terms"),
        )
        bucket = (col("lang_id") * _LANGUAGE_STRIDE + col("slab")).alias("bucket")
        share = self._share("count", "total").alias("share")
        levels = materialize(
            zero_levels.unionByName(self.levels(), allowMissingColumns=True)
            .join(self.groups, _GROUP)
            .select(bucket, "group_id", "count", share, "bits", "slab_terms")
        )
        weight = when(col("count") == 0, _GROUP_ENTRIES).otherwise(SLAB_TERMS // 64)
        schema = "group_id bigint, other_id bigint, value bigint"
        tile_input = tiles.TileInput(levels, "group_id", weight)
        partial_sums = tiles.map_self_tiles(tile_input, _compare_levels, schema)
        pair = struct("group_id", "other_id")
        reversed_pair = struct(
            col("other_id").alias("group_id"), col("group_id").alias("other_id")
        )
        return (
            partial_sums.groupBy("group_id", "other_id")
            .agg(F.sum("value").alias("value"))
            .select(inline(array(pair, reversed_pair)), "value")
            .join(self.groups, "group_id")
            .join(
                self.groups.select("group_id", "source").toDF("other_id", "other"),
                "other_id",
            )
            .select(*_GROUP, "other", "value")
        )

    def overused_terms(self) -> DataFrame:
        """Return each `term` with a larger share in a `source` than in its `lang`, scored by `value`."""
        shares = {
            "p": self._share("count", "total"),
            "q": self._share("lang_count", "lang_total"),
        }
        overused = (
            self.cells.join(self.groups, _GROUP).withColumns(shares).filter("p > q")
        )
        value = expr("(p - q) * (p - q) DIV (p + q)").alias("value")
        return overused.select(*_GROUP, "term", value)


def audit_sources(
    docs: DataFrame, *, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Report divergence from other sources and overrepresented terms, per `lang` and `source`.

    Where `part` is "pair", `item` is another source of the same language. Where it is "term",
    `item` is one of the `top_terms` most overrepresented terms. Each row has a `value` and a `rank`
    within its part, ordered by descending value with ties broken by ascending item.

    A term is a sequence of ASCII letters and non-ASCII characters, with A to Z lowercased. A
    language's vocabulary is the terms that occur in at least `min_documents` of its rows, and
    `smoothing` is added to every count.

    A null `text`, `lang` or `source` is treated as empty, and a source without terms is compared
    like any other. Duplicate rows are counted each time, and texts are never truncated. Empty input
    gives empty output. Other columns are ignored.
    """
    profiles = SourceProfiles.of(docs, min_documents, smoothing)
    order = [desc("value"), "item"]
    pairs = rank_rows(
        profiles.divergences().withColumnRenamed("other", "item"), _GROUP, order
    )
    terms = profiles.overused_terms().withColumnRenamed("term", "item")

    def label_part(part: str, ranked: DataFrame) -> DataFrame:
        rank = col("rank").cast("int").alias("rank")
        return ranked.select(*_GROUP, lit(part).alias("part"), "item", "value", rank)

    return label_part("pair", pairs).union(
        label_part("term", top_k(terms, _GROUP, order, top_terms))
    )
