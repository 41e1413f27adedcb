"""Shape of the physical plans: what runs where, and how often."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import profit as profit_ops
from ledgerflow.plans import chain_log, profit, quality, strategy
from ledgerflow.sources.topics import ENVELOPE
from ledgerflow.streaming.sinks import record_messages, unseen_messages


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [profit.sliding_profit, profit.keyed_sum, chain_log.gas_filter, strategy.normalize_grid])
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sliding_profit_parses_once_and_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(profit.sliding_profit(spark, small_dir))
    assert plan.count("parseJson(") == 1
    assert plan.count("from_json(") == 1  # only for addresses that are objects or lists
    assert "partial_sum" in plan


def test_scan_reads_only_the_envelope_columns_it_needs(spark, small_dir):
    df = profit.keyed_sum(spark, small_dir)
    plan = _plan(df)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "key:" not in scan.split("ReadSchema:")[1]


def test_top_windows_limit_before_the_shuffle(spark, small_dir):
    plan = _plan(profit.top_profit_windows(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bodies_are_compared_without_shuffling_their_text(spark, small_dir):
    plan = _plan(quality.resent_bodies(spark, small_dir))
    dealt = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    assert dealt and not any("value#" in by for by in dealt)


def _messages(count: int) -> list[tuple]:
    """Made-up profit messages, each of an address of its own."""
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    return [(f"m{i}", "BI_PROFIT", 0, i, at, None, json.dumps({"address": f"0x{i}", "profit": i})) for i in range(count)]


@pytest.mark.parametrize(
    "query",
    [
        profit.profit_alarm_feed,
        profit.top_profit_windows,
        profit.profit_window_extremes,
        profit.profit_alarm_model,
        profit.sliding_profit,
        profit.sliding_profit_live,
        profit.profit_window_corrections,
        profit.publish_json,
    ],
)
def test_windows_are_formed_in_more_tasks_the_more_messages_there_are(spark, scratch, monkeypatch, query):
    spark.createDataFrame(_messages(45), ENVELOPE).write.parquet(os.path.join(scratch, "profit_msgs.parquet"))
    monkeypatch.setattr(profit_ops, "MESSAGES_PER_TASK", 2)
    assert re.search(r"hashpartitioning\(address#\d+, day#\d+, 23\), REPARTITION_BY_NUM", _plan(query(spark, scratch)))


@pytest.mark.parametrize("query", [profit.top_profit_windows, profit.profit_window_extremes, profit.profit_alarm_model, profit.publish_json])
def test_days_of_a_busy_address_go_to_different_tasks(spark, scratch, monkeypatch, query):
    # Made-up messages of one address, one an hour for 20 days.
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    body = json.dumps({"address": "0x1", "profit": 5})
    rows = [(f"m{i}", "BI_PROFIT", 0, i, start + timedelta(hours=i), None, body) for i in range(480)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(scratch, "profit_msgs.parquet"))
    formed = []

    def noted(*args, form=profit_ops.window_sums, **options):
        formed.append(form(*args, **options))
        return formed[-1]

    monkeypatch.setattr(profit_ops, "window_sums", noted)
    plan = _plan(query(spark, scratch))
    assert not re.search(r"windowspecdefinition\(address", plan)
    per_task = [r["count"] for r in formed[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4800 and max(per_task) < 2400


def test_ids_of_earlier_messages_are_not_broadcast(spark, scratch):
    session = spark.newSession()
    messages = session.createDataFrame(_messages(20), ENVELOPE)
    record_messages(messages.filter("offset < 15"), 0, scratch)
    fresh = unseen_messages(messages, 1, scratch).persist()
    assert sorted(r["offset"] for r in fresh.collect()) == [15, 16, 17, 18, 19]
    assert "BroadcastHashJoin" not in _plan(fresh)
    assert fresh.rdd.getNumPartitions() == 1  # not one for each shuffle partition
    fresh.unpersist()
