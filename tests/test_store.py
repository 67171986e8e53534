"""Tests for table commits and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from coverledger.concurrency import run_concurrently
from coverledger.sources.scratch import materialize, new_scratch_path
from coverledger.streaming.keyed_table import KeyedTable
from tests.support import executed_plan, make_df, read_export, rows_of


def test_failed_commit_publishes_nothing(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="broken"), store.commit() as txn:
        txn.state["mark"] = "moved"
        txn.replace_all(
            numbers=spark.range(9), other=spark.range(1).filter(failing_predicate())
        )
    assert rows_of(store.read("numbers")) == [(0,), (1,)]
    assert store.snapshot().state == {}


def failing_predicate():
    return raise_error("broken").isNull()


def test_table_can_be_overwritten_from_its_previous_version(spark, store):
    original_df = store.replace("numbers", spark.range(2))
    store.replace("numbers", original_df.select((col("id") + 10).alias("id")))
    assert rows_of(store.read("numbers")) == [(10,), (11,)]
    assert (
        rows_of(original_df)
        == rows_of(store.snapshot(1).read("numbers"))
        == [(0,), (1,)]
    )
    (superseded_dir,) = store.superseded_folders()
    assert all(superseded_dir in path for path in original_df.inputFiles())


def test_conflicting_concurrent_commit_is_rejected(store):
    first_txn = store.draft()
    second_txn = store.draft()
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()


def test_next_run_recovers_interrupted_export(spark, store, monkeypatch):
    with store.commit() as txn:
        txn.export("report.csv", spark.range(1))
        monkeypatch.setattr(txn, "release_exports", lambda: None)
    assert not Path(store.root, "report.csv").exists()
    store.draft()
    assert read_export(f"{store.root}/report.csv") == (["id"], [["0"]])


def test_appends_can_add_columns_but_not_change_types(spark, store):
    with store.commit() as txn:
        txn.append("t", make_df(spark, [(1,)], "a int"))
        txn.append("t", make_df(spark, [("x", 2)], "b string, a int"))
        with pytest.raises(TypeError):
            txn.append("t", make_df(spark, [("3",)], "a string"))
    assert rows_of(store.read("t")) == [(1, None), (2, "x")]


def test_repeated_appends_are_compacted(spark, store):
    for i in range(66):
        with store.commit() as txn:
            txn.append("t", spark.range(i, i + 1, numPartitions=1))
    assert rows_of(store.read("t")) == [(i,) for i in range(66)]
    assert len(store.snapshot().folders("t")) == 3


def test_partition_overwrite_preserves_other_partitions(spark, store):
    schema = "id int, month string"
    with store.commit() as txn:
        txn.replace(
            "t", make_df(spark, [(1, "01"), (2, "02"), (3, "03")], schema), "month"
        )
    original_files = set(store.read("t").inputFiles())
    with store.commit() as txn:
        txn.replace_partitions(
            "t", make_df(spark, [(4, "02")], schema), "month", ["02", "03"]
        )
    assert rows_of(store.read("t")) == [(1, "01"), (4, "02")]
    assert len(original_files & set(store.read("t").inputFiles())) == 1
    month_df = store.read("t").filter(col("month") == "01")
    assert "PartitionFilters: [isnotnull(month" in executed_plan(month_df)


def test_keyed_table_upserts_and_deletes_match_dict_reference(spark, store):
    table, expected = KeyedTable("t", ["key"]), {}
    for step in range(11):
        rows = [(step % 4, step), (step % 4, -step - 1)]
        deleted_key = (step * 3) % 5
        expected.pop(deleted_key, None)
        expected[step % 4] = rows
        with store.commit() as txn:
            table.write(
                txn,
                make_df(spark, rows, "key int, v int"),
                make_df(spark, [(deleted_key,)], "key int"),
            )
        assert rows_of(table.read(store.snapshot())) == sorted(
            sum(expected.values(), [])
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_concurrent_steps_inherit_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    results = run_concurrently(
        spark, lambda: context.getLocalProperty("spark.jobGroup.id"), lambda: 2
    )
    context.setLocalProperty("spark.jobGroup.id", None)
    assert results == ["nightly", 2]
