"""BM25 keyword search over an inverted index sharded by document.

Each task indexes the texts it reads, so building the index needs no shuffle and posting list length
is bounded by shard size. A search uses only the posting lists of its query terms. Blocks of queries
are paired with groups of shards in tiles, `maxscore` finds each query's top-k documents per tile,
and the results are merged. Weights use corpus-wide statistics and scores are integers, so the
result does not depend on how the index is sharded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions import arrays
from tastemill.llm import maxscore, words
from tastemill.llm.frames import iter_sorted_groups
from tastemill.llm.term_tallies import tokenize_batches
from tastemill.operators import tiles
from tastemill.operators.ranking import top_k
from tastemill.operators.skew import group_for_collect_list, prepare_for_skew_join
from tastemill.session import single_row_df
from tastemill.sources.scratch import materialize

# Target bytes of text per shard.
SHARD_BYTES = 16 << 20

# Approximate number of terms per query batch, and the fixed overhead per query, counted in terms.
_TERMS_AT_ONCE, _TERMS_PER_QUERY = 8192, 8

# Sentinel term for the metadata row that lists a shard's documents. Real terms are never empty.
_ROSTER = ""

_TERMS = words.ALPHANUMERIC.lower()

_INDEX = (
    "shard bigint, term string, holders bigint, skips binary, blocks binary,"
    " doc_ids array<bigint>, lengths array<bigint>, total_length bigint"
)


@dataclass(frozen=True)
class Bm25Params:
    """The BM25 parameters as integers: k1 in tenths and b in percent."""

    saturation_tenths: int = 12
    length_percent: int = 25

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    def damping(
        self, lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return the BM25 length normalization term for each document length, in thousandths.

        Uses Python integers because the intermediate products may overflow 64 bits.
        """
        relative_lengths = (
            lengths.astype(object) * (self.length_percent * documents) // total_length
        )
        return self.saturation_tenths * (
            100 - self.length_percent + relative_lengths.astype(np.int64)
        )


def _build_index_shards(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for tokenized in tokenize_batches(batches, _TERMS, SHARD_BYTES):
        if not len(tokenized.terms):
            continue
        order = np.argsort(-tokenized.lengths, kind="stable")
        non_empty_rows = order[: np.count_nonzero(tokenized.lengths)]
        metadata = {
            "term": [_ROSTER],
            "holders": [len(non_empty_rows)],
            "doc_ids": [arrays.values(tokenized.rows, "doc_id")[non_empty_rows]],
            "lengths": [tokenized.lengths[non_empty_rows]],
            "total_length": [len(tokenized.codes)],
        }
        for columns in (
            metadata,
            {"term": tokenized.terms, **maxscore.compress(*tokenized.postings(order))},
        ):
            num_rows = len(columns["term"])
            null_columns = {
                field.name: pa.nulls(num_rows, field.type) for field in schema
            }
            shard_column = {"shard": pa.repeat(tokenized.rows["serial"][0], num_rows)}
            yield pa.record_batch(null_columns | shard_column | columns, schema=schema)


def build_index(
    docs_df: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build an inverted index with one row per shard and term. Persist it for reuse with `search`.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Texts are never truncated. Rows with no terms or no integer `key` are skipped. Every other row
    is indexed as a document, without deduplication. Empty input gives an empty index, and other
    columns are ignored.
    """
    texts_df = docs_df.select(
        col(key).cast("bigint").alias("doc_id"), make_valid_utf8(text).alias("text")
    )
    numbered_df = texts_df.dropna(subset="doc_id").withColumn(
        "serial", monotonically_increasing_id()
    )
    schema = to_arrow_schema(StructType.fromDDL(_INDEX))
    return numbered_df.mapInArrow(
        lambda batches: _build_index_shards(batches, schema), _INDEX
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokenized in tokenize_batches(batches, _TERMS, SHARD_BYTES):
        term_ids, row_indices, term_freqs = tokenized.postings(
            np.arange(len(tokenized.lengths))
        )
        query_ids = arrays.values(tokenized.rows, "query")[row_indices]
        yield pa.record_batch(
            {
                "query": query_ids,
                "term": tokenized.terms.take(term_ids),
                "repeats": term_freqs,
            }
        )


def _search_tile(
    queries: pa.Table,
    shards: pa.Table,
    k: int,
    damping_of: Callable[[np.ndarray], np.ndarray],
) -> Iterator[arrays.ColumnArrays]:
    """Yield each query's top `k` documents in a tile, carrying its heap across shards."""
    terms = pc.list_flatten(queries["terms"]).combine_chunks()
    weights, (starts, term_counts) = arrays.flatten_list_column(
        queries, "weights"
    ), arrays.spans(queries, "terms")
    query_batches = list(
        arrays.chunk_by_cost(term_counts + _TERMS_PER_QUERY, _TERMS_AT_ONCE)
    )
    heaps_by_batch = [
        maxscore.TopKHeaps(len(term_counts[batch]), k) for batch in query_batches
    ]
    for shard in iter_sorted_groups(shards.to_batches(), "shard"):
        is_metadata = pc.field("term") == _ROSTER
        metadata = shard.filter(is_metadata)
        posting_rows = shard.filter(~is_metadata)
        if not posting_rows.num_rows:
            continue
        postings = maxscore.PostingLists(
            posting_rows, damping_of(arrays.flatten_list_column(metadata, "lengths"))
        )
        posting_list_ids = (
            pc.index_in(terms, posting_rows["term"])
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for batch, heaps in zip(query_batches, heaps_by_batch):
            term_indices = arrays.concat_ranges(starts[batch], term_counts[batch])
            in_shard = posting_list_ids[term_indices] >= 0
            query_terms = (
                words.owners(term_counts[batch])[in_shard],
                posting_list_ids[term_indices[in_shard]],
                weights[term_indices[in_shard]],
            )
            maxscore.search_shard(
                postings,
                arrays.flatten_list_column(metadata, "doc_ids"),
                query_terms,
                heaps,
            )
    for batch, heaps in zip(query_batches, heaps_by_batch):
        query_indices, doc_ids, scores = heaps.best
        yield arrays.values(queries, "query")[batch][query_indices], doc_ids, scores


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    bm25_params: Bm25Params = Bm25Params(),
    *,
    key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return each query's top `k` hits in a persisted `index` as `key`, `rank`, `doc_id`, `score`.

    A term that occurs in n of N documents has IDF weight floor(1000 ln((2N + 2) / (2n + 1))). A
    score is the sum of weight times `maxscore.compute_impact` over the query's terms, including
    repeats. Only positive scores are returned, and ties go to the lower document ID.

    Queries are never truncated, and one that is null or has no indexed terms returns no rows.
    Queries are deduplicated on key and text, and a null key is treated like any other key. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select(col(key).alias("key"), make_valid_utf8(text).alias("text"))
    queries = materialize(
        queries.distinct().withColumn("query", monotonically_increasing_id())
    )
    query_terms_df = materialize(
        queries.drop("key").mapInArrow(
            _extract_query_terms, "query bigint, term string, repeats int"
        )
    )
    lookup_terms_df = query_terms_df.select("term").union(
        single_row_df(index.sparkSession).select(lit(_ROSTER))
    )
    postings_df = materialize(
        index.join(materialize(lookup_terms_df.distinct()), "term", "left_semi")
    )
    metadata_df = postings_df.where(col("term") == _ROSTER)
    num_docs, total_length = (
        metadata_df.groupBy().sum("holders", "total_length").fillna(0).first()
    )

    idf = floor(1000 * log((2 * num_docs + 2) / (2 * F.sum("holders") + 1)))
    idf_df = postings_df.groupBy("term").agg(idf.alias("rarity")).where("rarity > 0")
    weighted_term = struct("term", (col("rarity") * col("repeats")).alias("weight"))
    weighted_queries_df = materialize(
        group_for_collect_list(
            query_terms_df.join(prepare_for_skew_join(idf_df), "term"), "query"
        )
        .agg(collect_list(weighted_term).alias("entries"))
        .select("query", "entries.term", "entries.weight")
        .toDF("query", "terms", "weights")
    )
    length_norm_fn = partial(
        bm25_params.damping, documents=num_docs, total_length=total_length
    )
    candidates_df = tiles.map_tiles(
        tiles.TileInput(weighted_queries_df, "query", size("terms") + k),
        tiles.TileInput(postings_df, "shard", col("holders")),
        partial(_search_tile, k=k, damping_of=length_norm_fn),
        "query bigint, doc_id bigint, score bigint",
    )
    top_hits_df = top_k(candidates_df, ["query"], [desc("score"), "doc_id"], k).join(
        queries, "query"
    )
    return top_hits_df.select(col("key").alias(key), "rank", "doc_id", "score")
