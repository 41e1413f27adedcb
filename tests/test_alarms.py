"""The alarm job: stopped and restarted, it publishes what the report over the whole topic lists."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.profit import merged_baselines, window_moments, window_sums
from ledgerflow.plans import profit
from ledgerflow.sources.topics import ENVELOPE
from ledgerflow.streaming import alarms
from tests.test_streaming import _split_topic

LIMIT = 2.0


def _add(part: str, source: str, name: str) -> None:
    os.makedirs(source, exist_ok=True)
    for file in os.listdir(part):
        if file.endswith(".parquet"):
            os.rename(os.path.join(part, file), os.path.join(source, f"{name}-{file}"))


def test_stopped_runs_lose_and_repeat_no_alarm(spark, odd_dir, scratch, monkeypatch):
    early, late = _split_topic(spark, odd_dir, "profit_msgs", os.path.join(scratch, "parts"))
    last = spark.read.parquet(late).agg(F.max("timestamp")).first()[0]
    closing = os.path.join(scratch, "closing")
    # A made-up message a day later ends all windows; it has no body, so it counts in none.
    spark.createDataFrame([("closing-message", "BI_PROFIT", 0, 10**12, last + timedelta(days=1), None, None)], ENVELOPE).coalesce(1).write.parquet(closing)
    tables = alarms.AlarmTables(*(os.path.join(scratch, n) for n in ("alarms", "rejects", "sums", "moments")))
    source, checkpoint = os.path.join(scratch, "topic"), os.path.join(scratch, "checkpoint")

    def run():
        alarms.profit_alarm_job(spark, source, tables, checkpoint, LIMIT, max_files=1)

    _add(late, source, "a")
    alarms.take_in(spark, source, tables, checkpoint).awaitTermination()  # stopped before it published anything
    _add(early, source, "b")
    _add(closing, source, "c")

    def fail(*args):
        raise RuntimeError("the alarm topic cannot be reached")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(alarms, "send_batch", fail)
        run()
    run()
    run()
    want = {(r.address, r.window_start): (r.profit, r.value, round(r.score, 6)) for r in profit.profit_alarm_feed(spark, odd_dir, LIMIT).collect()}
    got = spark.read.parquet(tables.alarms).collect()
    assert want and len(got) == len(want)
    assert {(r.address, r.window_start): (r.profit, r.value, round(r.score, 6)) for r in got} == want
    rejected = profit.profit_outcome_counts(spark, odd_dir).filter("outcome = 'rejected'").first().messages
    assert spark.read.parquet(tables.rejects).count() == rejected


def test_baselines_merge_over_days(spark):
    rows = spark.sql("""SELECT if(id % 5 = 0, 'same', 'other') AS address, timestamp_seconds(id * 7000) AS timestamp,
        if(id % 5 = 0, 0.1BD, CAST(id * id AS DECIMAL(36,18))) AS profit FROM range(200)""")
    windows = window_sums(rows)
    got = {r.address: r for r in merged_baselines(window_moments(windows)).collect()}
    amount = F.col("profit").cast("double")
    for want in windows.groupBy("address").agg(F.count("*").alias("n"), F.avg(amount).alias("mean"), F.stddev_pop(amount).alias("spread")).collect():
        found = got[want.address]
        assert found.windows == want.n
        assert (found.mean_profit, found.spread) == pytest.approx((want.mean, want.spread), rel=1e-12)
    assert got["same"].spread == 0
