"""The command line runs a report end to end in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_command_writes_the_report(spark, small_dir, scratch):
    out = os.path.join(scratch, "keyed_sum")
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    done = subprocess.run(
        [sys.executable, "-m", "ledgerflow", "report", "profit.keyed_sum", "--tables", small_dir, "--out", out],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    from ledgerflow.plans import profit

    assert sorted(spark.read.parquet(out).collect()) == sorted(profit.keyed_sum(spark, small_dir).collect())


def test_archive_command_drains_the_topic(spark, odd_dir, scratch):
    source = os.path.join(scratch, "topic")
    spark.read.parquet(os.path.join(odd_dir, "transfer_msgs.parquet")).coalesce(1).write.parquet(source)
    out, rejects, ckpt = (os.path.join(scratch, n) for n in ("archive", "rejects", "ckpt"))
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    args = ["archive", "--source", source, "--archive", out, "--rejects", rejects, "--checkpoint", ckpt]
    done = subprocess.run([sys.executable, "-m", "ledgerflow", *args], cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    from ledgerflow.plans import archive
    from ledgerflow.streaming.sinks import read_table

    got = sorted(r.msg_id for r in read_table(spark, out).select("msg_id").collect())
    assert got == sorted(r.msg_id for r in archive.transfer_archive(spark, odd_dir).collect())
