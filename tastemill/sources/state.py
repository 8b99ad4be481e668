"""Keyed state that persists across batches, stored as Parquet partitioned by `batch` and `bucket`.

Each batch appends the rows it changed, and reads return the latest row per key. A batch replayed
after a restart appends the same rows again, and these are deduplicated on read. Storage is therefore
append-only, but a replay must have the same input as the first attempt.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit

from tastemill.functions.keys import hash_block
from tastemill.operators.ranking import first_per_group
from tastemill.operators.skew import repartition_by_size, partition_count_for
from tastemill.session import empty_df
from tastemill.sources.folders import escape_glob, list_completed_outputs
from tastemill.sources.scratch import materialize

# Number of batches between full snapshots. Reads never scan further back than one snapshot.
RESTATE_EVERY = 32

# Sized for tens of gigabytes of state.
BUCKETS = 16


@dataclass(frozen=True)
class KeyedState:
    """A state table at `path` with one row per non-null `key`, bucketed by the first key column.

    Batch ids are consecutive and start at 0. The number of `buckets` may change between batches.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    buckets: int = 1

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changed `rows`, and return all rows written for that batch."""
        if batch_id and batch_id % RESTATE_EVERY == 0:
            rows = materialize(rows)
            rows = rows.unionByName(
                self.read(batch_id - 1).join(rows, list(self.key), "left_anti")
            )
        bucketed_df = rows.withColumn("bucket", self._bucket())
        self._write(
            (
                bucketed_df.hint("rebalance", "bucket")
                if self.buckets > 1
                else bucketed_df
            ),
            batch_id,
        )
        return self._latest(self._scan(range(batch_id, batch_id + 1)))

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Upsert `increments_df`, adding its non-key columns to each key's existing values."""
        if batch_id > 0:
            increments_df = materialize(increments_df)
            value_columns = increments_df.drop(*self.key).columns
            combined_df = increments_df.unionByName(
                self.rows_of(increments_df, batch_id - 1)
            )
            increments_df = combined_df.groupBy(*self.key).agg(
                *(F.sum(name).alias(name) for name in value_columns)
            )
        self.upsert(increments_df, batch_id)

    def add_up(self, increments_df: DataFrame, batch_id: int, count: int) -> None:
        """Like `add`, for up to `count` rows that may have duplicate keys, summed in the write tasks.

        When duplicate keys are rare, this saves the shuffle needed to pre-aggregate them.
        """
        if batch_id and batch_id % RESTATE_EVERY == 0:
            count += (stored_count := self._up_to(batch_id - 1).count())
            increments_df = increments_df.unionByName(
                self._latest(self._up_to(batch_id - 1), stored_count)
            )
        elif batch_id:
            increments_df = materialize(increments_df)
            increments_df, count = (
                increments_df.unionByName(self.rows_of(increments_df, batch_id - 1)),
                2 * count,
            )
        partitions_per_bucket = math.ceil(partition_count_for(count) / self.buckets)
        partition_id = hash_block(self.key[0], self.buckets * partitions_per_bucket)
        sum_exprs = (
            F.sum(name).alias(name) for name in increments_df.drop(*self.key).columns
        )
        rows = (
            increments_df.withColumn("task", partition_id)
            .repartitionById(self.buckets * partitions_per_bucket, "task")
            .groupBy("task", *self.key)
            .agg(*sum_exprs)
            .drop("task")
            .withColumn("bucket", self._bucket())
        )
        # Sorting by the remaining key columns improves compression on disk and in downstream shuffles.
        self._write(rows.sortWithinPartitions("bucket", *self.key[1:]), batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the full state as of `batch_id`, which defaults to the latest batch."""
        return self._latest(
            self._up_to(self.last_number() if batch_id is None else batch_id)
        )

    def rows_of(
        self, keys_df: DataFrame, batch_id: int, count: int | None = None
    ) -> DataFrame:
        """Return the state as of `batch_id`, semi-joined to `keys_df` on the key columns it contains.

        If these include the first key column, Spark prunes all other buckets. Pass the estimated
        number of matches as `count` to keep partitions small for very large results.
        """
        rows = self._up_to(batch_id)
        join_keys = [name for name in self.key if name in keys_df.columns]
        if self.buckets > 1 and self.key[0] in join_keys:
            target_buckets = [
                bucket
                for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
            ]
            has_different_bucket_count = ~col("bucket").endswith(f"-of-{self.buckets}")
            rows = rows.filter(
                col("bucket").isin(target_buckets) | has_different_bucket_count
            )
        matched_df = rows.join(keys_df.select(join_keys), join_keys, "left_semi")
        return self._latest(matched_df.select(rows.columns), count)

    def last_number(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        folder_names = list_completed_outputs(self.spark, self.path)
        return max(
            (int(name.removeprefix("batch=")) for name in folder_names), default=-1
        )

    def _bucket(self) -> Column:
        if self.buckets == 1:
            return lit("0-of-1")
        return concat(hash_block(self.key[0], self.buckets), lit(f"-of-{self.buckets}"))

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/batch={batch_id}", mode="append", partitionBy="bucket"
        )

    def _up_to(self, batch_id: int) -> DataFrame:
        return self._scan(
            range(max(0, batch_id - batch_id % RESTATE_EVERY), batch_id + 1)
        )

    def _scan(self, batch_ids: range) -> DataFrame:
        schema = f"{self.schema}, batch bigint, bucket string"
        if not batch_ids:
            return empty_df(self.spark, schema)
        folders = (
            f"{escape_glob(self.path)}/batch={batch_id}" for batch_id in batch_ids
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _latest(self, rows: DataFrame, count: int | None = None) -> DataFrame:
        if count:
            rows = repartition_by_size(rows, count, *self.key)
        return first_per_group(rows, self.key, [desc("batch")]).drop("batch", "bucket")
