"""Micro-batch outputs: a replayed batch adds nothing, and snapshots are found by batch id."""

from __future__ import annotations

import os

from ledgerflow.streaming.sinks import batch_path, latest_batch, read_table, write_batch


def test_a_replayed_batch_is_not_written_twice(spark, scratch):
    root = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_batch(rows, root, 7)
    write_batch(rows, root, 7)
    write_batch(rows.limit(1), root, 8)
    assert read_table(spark, root).count() == 3
    assert os.path.exists(os.path.join(batch_path(root, 7), "_SUCCESS"))


def test_latest_batch_respects_the_bound(spark, scratch):
    root = os.path.join(scratch, "snapshots")
    assert latest_batch(spark, root) is None
    for batch in (1, 5, 3):
        write_batch(spark.createDataFrame([(batch,)], "n int"), root, batch)
    assert latest_batch(spark, root) == batch_path(root, 5)
    assert latest_batch(spark, root, before=5) == batch_path(root, 3)
    assert latest_batch(spark, root, before=1) is None


def test_a_half_stored_batch_is_completed(spark, scratch):
    for name, schema in (("with-ids", "msg_id string, n int"), ("without-ids", "topic string, n int")):
        root = os.path.join(scratch, name)
        rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema)
        rows.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(batch_path(root, 4))
        assert not os.path.exists(os.path.join(batch_path(root, 4), "_SUCCESS"))
        write_batch(rows, root, 4)
        write_batch(rows, root, 4)
        assert sorted(read_table(spark, root).collect()) == sorted(rows.collect())
