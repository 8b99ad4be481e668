from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tastemill.session import PLAN_SETTINGS, run_concurrently, apply_default_settings
from tastemill.sources import state
from tastemill.sources.folders import is_file
from tastemill.sources.scratch import (
    clears_scratch,
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)
from tastemill.sources.state import KeyedState
from tastemill.sources.stored import StoredTable
from tests.support import assert_rows

SCHEMA = "id bigint, text string"


def test_replace_supersedes_previous_version_without_deleting_it(
    spark, table, tmp_path
):
    target = StoredTable(spark, str(tmp_path / "odd [name]"))
    target.replace(table(SCHEMA, [(1, "old")]))
    target.replace(target.read().withColumn("text", lit("new")))
    assert_rows(target.read(), [(1, "new")])
    [superseded_path] = target.superseded()
    assert Path(superseded_path).exists()


def test_read_ignores_uncommitted_and_duplicate_writes(spark, table, tmp_path):
    target = StoredTable(spark, str(tmp_path), SCHEMA)
    for batch_id, text in [(0, "a"), (1, "b"), (1, "b"), (2, "unfinished")]:
        target.append(table(SCHEMA, [(batch_id, text)]), batch_id)
    next(tmp_path.glob("00000002-*/_SUCCESS")).unlink()
    assert_rows(target.read(), [(0, "a"), (1, "b")])
    assert target.last_number() == 1


def test_upsert_keeps_latest_row_and_read_skips_batches_before_snapshot(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "RESTATE_EVERY", 4)
    target = KeyedState(spark, str(tmp_path / "odd [name]"), SCHEMA, ("id",))
    expected_states = [{}]
    assert_rows(target.read(), [])
    for batch_id in range(6):
        updates = {
            0: f"always {batch_id}",
            batch_id + 1: None,
            batch_id % 2 + 1: f"often {batch_id}",
        }
        target.upsert(table(SCHEMA, updates.items()), batch_id)
        expected_states.append(expected_states[-1] | updates)
    target.upsert(table(SCHEMA, []), 6)
    assert target.last_number() == 6
    assert_rows(target.read(), expected_states[-1].items())
    assert_rows(target.read(2), expected_states[3].items())
    assert {Path(file).parts[-3] for file in target.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_small_batch_prunes_other_buckets_and_is_idempotent(spark, table, tmp_path):
    schema = "id bigint, amount bigint"
    target = KeyedState(spark, str(tmp_path), schema, ("id",), 8)
    batch_df = table(schema, [(7, 1)])
    target.add(table(schema, [(n, n) for n in range(100)]), 0)
    for batch_id in (1, 2, 2, 3):
        target.add(batch_df, batch_id)
    assert_rows(target.read(), [(n, n + 3 * (n == 7)) for n in range(100)])
    assert_rows(
        KeyedState(spark, str(tmp_path), schema, ("id",), 5).rows_of(batch_df, 3),
        [(7, 10)],
    )

    # Corrupt the files in all other buckets so the lookup fails unless they are pruned.
    [bucket_dir] = tmp_path.glob("batch=3/bucket=*")
    for file in tmp_path.glob("batch=0/*/*.parquet"):
        if file.parent.name != bucket_dir.name:
            file.write_bytes(b"garbled")
    assert_rows(target.rows_of(batch_df, 3), [(7, 10)])


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path / "none"), SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "none")).read()


def test_materialize_with_metrics_handles_empty_input(spark):
    df, metrics = materialize_with_metrics(
        spark.range(5).filter("id < 0"), n=count("*"), top=F.max("id")
    )
    assert df.count() == 0 and metrics == {"n": 0, "top": None}


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    path = scratch_path(spark, "x")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_file, *_] = materialize(spark.range(3)).inputFiles()
        assert is_file(spark, scoped_file)
    assert not is_file(spark, scoped_file) and outer_df.count() == 3


def test_clears_scratch_deletes_scratch_tables_and_keeps_output(spark):
    @clears_scratch
    def job(session, output_path):
        intermediate_df = materialize(session.range(3))
        return intermediate_df.inputFiles(), StoredTable(session, output_path).replace(
            intermediate_df
        )

    scratch_files, result = job(spark, scratch_path(spark, "out"))
    assert scratch_files and not any(is_file(spark, file) for file in scratch_files)
    assert result.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_default_settings_apply_only_to_unset_keys(spark):
    session, (unset_key, overridden_key, *_) = spark.newSession(), reversed(
        PLAN_SETTINGS
    )
    session.conf.unset(unset_key)
    session.conf.set(overridden_key, "3m")
    apply_default_settings(session)
    assert (session.conf.get(unset_key), session.conf.get(overridden_key)) == (
        PLAN_SETTINGS[unset_key],
        "3m",
    )


def test_concurrent_steps_overlap_and_inherit_scratch_scope_and_local_properties(spark):
    barrier = Barrier(2, timeout=60)
    context = spark.sparkContext

    def get_thread_context():
        barrier.wait()
        return Path(scratch_path(spark, "table")).parent, context.getLocalProperty(
            "owner"
        )

    context.setLocalProperty("owner", "caller")
    with scratch_scope(spark):
        expected = Path(scratch_path(spark, "table")).parent, "caller"
        assert run_concurrently(spark, get_thread_context, get_thread_context) == [
            expected,
            expected,
        ]
    context.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
