"""Tests for the table store and its atomic multi-table commits."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from shopsignals.sources.filesystem import Folder
from shopsignals.sources.store import Store, Table
from tests.helpers import assert_rows, create_df

SCHEMA = "key string, value bigint"
FIRST_TABLE = Table("first", SCHEMA, key=("key",), bucket_by="key")
SECOND_TABLE = Table("second", SCHEMA)
EXPORT_TABLE = Table("export", SCHEMA, "json")


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.root)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(FIRST_TABLE).dtypes == [("key", "string"), ("value", "bigint")]
    assert store.read(FIRST_TABLE).isEmpty()


def test_interrupted_commit_has_no_effect_and_can_be_retried(spark, store):
    def write_tables(value: int, interrupt: bool) -> None:
        with reopen_store(store).commit(value=value) as txn:
            txn.replace(FIRST_TABLE, create_df(spark, SCHEMA, [("a", value)]))
            txn.append(SECOND_TABLE, create_df(spark, SCHEMA, [("a", value)]))
            if interrupt:
                raise InterruptedError

    write_tables(1, interrupt=False)
    with pytest.raises(InterruptedError):
        write_tables(2, interrupt=True)
    snapshot_before_retry = reopen_store(store)
    write_tables(2, interrupt=False)

    assert snapshot_before_retry.notes == {"value": 1}
    assert_rows(snapshot_before_retry.read(FIRST_TABLE), [("a", 1)])
    assert_rows(snapshot_before_retry.read(SECOND_TABLE), [("a", 1)])
    assert_rows(reopen_store(store).read(FIRST_TABLE), [("a", 2)])
    assert_rows(reopen_store(store).read(SECOND_TABLE), [("a", 1), ("a", 2)])


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_upserts_and_deletes_rows_by_key(spark, store, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("shopsignals.plans.joins.BROADCAST_KEY_BYTES", broadcast_bytes)
    expected = {}
    for step in range(5):
        upserts, deleted_key = {
            None: step,
            f"k{step}": step,
            f"k{step % 3}": -step,
        }, f"k{step - 2}"
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | upserts
        with store.commit() as txn:
            txn.update(
                FIRST_TABLE,
                create_df(spark, "key string", [(deleted_key,)]),
                lambda df: df.limit(0),
            )
            txn.upsert(FIRST_TABLE, create_df(spark, SCHEMA, list(upserts.items())))

        assert_rows(reopen_store(store).read(FIRST_TABLE), expected.items())


def test_upsert_rewrites_only_affected_partition(spark, store):
    with store.commit() as txn:
        txn.replace(
            FIRST_TABLE, create_df(spark, SCHEMA, [(f"k{n}", 0) for n in range(100)])
        )
    paths_before = set(store.locations()["first"])

    with store.commit() as txn:
        txn.upsert(FIRST_TABLE, create_df(spark, SCHEMA, [("k7", 1)]))

    paths_after = set(store.locations()["first"])
    assert len(paths_after - paths_before) == 1 and store.superseded() == list(
        paths_before - paths_after
    )
    assert spark.read.parquet(*paths_after).count() == 100


def test_compaction_merges_directories_from_multiple_commits(spark, store):
    for value in range(3):
        with store.commit(value=value) as txn:
            txn.append(SECOND_TABLE, create_df(spark, SCHEMA, [("a", value)]))

    reopen_store(store).compact()

    assert len(reopen_store(store).locations()["second"]) == 1 and reopen_store(
        store
    ).notes == {"value": 2}
    assert_rows(
        reopen_store(store).read(SECOND_TABLE), [("a", value) for value in range(3)]
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_direct_path_read_returns_only_latest_export(
    spark, store, moves_before_the_stop
):
    def write_export(value: int) -> None:
        with reopen_store(store).commit() as txn:
            txn.replace(EXPORT_TABLE, create_df(spark, SCHEMA, [("a", value)]))

    def move_or_raise(*args) -> None:
        if not remaining_moves:
            raise InterruptedError
        remaining_moves.pop()(*args)

    write_export(1)
    write_export(2)
    assert_rows(spark.read.json(f"{store.root}/export"), [("a", 2)])
    remaining_moves = [Folder.move] * moves_before_the_stop
    with mock.patch.object(Folder, "move", move_or_raise), pytest.raises(
        InterruptedError
    ):
        write_export(3)

    assert_rows(reopen_store(store).read(EXPORT_TABLE), [("a", 3)])
    reopen_store(store).hand_over()
    assert_rows(spark.read.json(f"{store.root}/export"), [("a", 3)])
    assert_rows(spark.read.json(reopen_store(store).superseded()), [("a", 1), ("a", 2)])


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    df = create_df(spark, SCHEMA, [("a", 1)])
    with store.commit() as txn:
        txn.replace_all({FIRST_TABLE: df, SECOND_TABLE: df})

    with pytest.raises(AnalysisException), store.commit() as txn:
        txn.replace_all({FIRST_TABLE: df.limit(0), SECOND_TABLE: df.drop("value")})

    assert_rows(reopen_store(store).read(FIRST_TABLE), [("a", 1)])


def test_superseded_lists_only_replaced_versions(spark, store):
    df = create_df(spark, SCHEMA, [("a", 1)])
    version_paths = []
    for _ in range(2):
        with store.commit() as txn:
            txn.replace(SECOND_TABLE, df)
        version_paths += store.locations()["second"]

    with store.commit() as txn:
        txn.replace(SECOND_TABLE, df)
        assert reopen_store(store).superseded() == version_paths[:1]

    assert store.superseded() == version_paths
    assert all(Path(path).exists() for path in version_paths)


def test_conflicting_commit_is_rejected(store):
    stale_store = reopen_store(store)
    with store.commit(writer="first"):
        pass

    with pytest.raises(FileExistsError), stale_store.commit(writer="second"):
        pass
    assert reopen_store(store).notes == {"writer": "first"}
