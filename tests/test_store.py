"""Tests for the transactional table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom.session import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    create_scratch_folder,
    temporary_table,
)
from orderloom.sources.store import ConcurrentChangeError, Store
from tests.support import collect_tuples


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.begin() as txn:
        txn.append("a", spark.range(1))
        txn.append("b", spark.range(2))
        assert txn.read("b").count() == 2
        assert store.snapshot().names() == []
    assert store.snapshot().names() == ["a", "b"]


def test_failed_transaction_leaves_only_unused_folders(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish("a", spark.range(1))
    (tmp_path / "notes" / "2024").mkdir(parents=True)
    with pytest.raises(InterruptedError), store.begin() as txn:
        txn.append("a", spark.range(5, 6))
        raise InterruptedError
    assert collect_tuples(store.read("a")) == [(0,)]
    assert collect_tuples(spark.read.parquet(*store.unused_folders())) == [(5,)]
    assert len(store.unused_folders()) == 1


def test_earlier_versions_stay_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish("a", spark.range(1))
    store.publish("a", spark.range(7, 8))
    assert collect_tuples(store.read("a")) == [(7,)]
    assert collect_tuples(store.snapshot(version=1).read("a")) == [(0,)]
    with pytest.raises(FileNotFoundError):
        store.snapshot(version=3)


def test_stale_transaction_fails_on_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    stale_txn = store.begin()
    store.publish("a", spark.range(1))
    stale_txn.append("a", spark.range(9))
    with pytest.raises(ConcurrentChangeError):
        stale_txn.commit()
    assert store.read("a").count() == 1


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    store = Store(spark, tmp_path)

    def try_commit(txn):
        try:
            txn.commit()
        except ConcurrentChangeError:
            return None
        return txn.properties["writer"]

    for _ in range(10):
        transactions = [store.begin() for _ in range(6)]
        for writer_id, txn in enumerate(transactions, start=1):
            txn.properties["writer"] = writer_id
        outcomes = run_concurrently(
            spark, *(lambda t=txn: try_commit(t) for txn in transactions)
        )
        assert list(filter(None, outcomes)) == [store.snapshot().properties["writer"]]


def test_materialize_writes_to_checkpoint_folder(spark):
    root = spark.conf.get(CHECKPOINT_SETTING)
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_temporary_table_removes_only_its_own_folder(spark):
    root = Path(spark.conf.get(CHECKPOINT_SETTING))
    before = set(root.iterdir())
    with temporary_table(spark.range(3)) as df:
        assert df.count() == 3
        assert len(set(root.iterdir()) - before) == 1
    assert set(root.iterdir()) == before


def test_scratch_folder_requires_checkpoint_folder_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
