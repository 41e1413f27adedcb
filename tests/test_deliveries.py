"""Merged archives, sent messages, pseudonyms, gas prices and sessions against plain readings."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.addresses import sessions
from ledgerflow.operators.ordered import lower_medians
from ledgerflow.plans import archive, chain_log, exports, profit
from ledgerflow.streaming import compaction, jobs, sinks
from tests import plain_python as plain
from tests.test_alarms import _add
from tests.test_streaming import _split_topic


def test_merged_archives_stay_whole(spark, odd_dir, scratch, monkeypatch):
    early, late = _split_topic(spark, odd_dir, "recharge_msgs", os.path.join(scratch, "parts"))
    source, stored, rejects, merged, progress = (os.path.join(scratch, n) for n in ("topic", "archive", "rejects", "merged", "progress"))
    want = archive.recharge_archive(spark, odd_dir)

    def whole() -> list:
        return sorted(compaction.read_archive(spark, stored, merged).select(want.columns).collect())

    _add(late, source, "a")
    jobs.archive_job(spark, source, stored, rejects, progress).awaitTermination()
    compaction.compact_archive(spark, stored, merged)
    first = whole()
    _add(early, source, "b")
    jobs.archive_job(spark, source, stored, rejects, progress).awaitTermination()
    assert whole() == sorted(want.collect())  # the new batch is not merged yet

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(sinks, "write_batch", fail)
        compaction.compact_archive(spark, stored, merged)
    for _ in range(2):
        compaction.compact_archive(spark, stored, merged, file_bytes=1 << 30)
        assert whole() == sorted(want.collect()) and len(first) < len(whole())
        days = compaction.day_files(spark, merged).collect()
        assert {d.files for d in days} == {1} and sum(d.messages for d in days) == want.count()
    assert len(os.listdir(os.path.join(merged, "catalogue"))) == 2


def test_archives_are_merged_into_files_of_the_size_asked_for(spark, odd_dir):
    days = exports.archive_compaction(spark, odd_dir, file_bytes=2000).collect()
    assert max(d.files for d in days) > 1
    want = Counter()
    for table in ("recharge_msgs", "withdraw_msgs", "transfer_msgs", "chain_log_msgs"):
        want.update((r["topic"], r["timestamp"].date()) for r in plain.load(odd_dir, table) if plain.parse(r["value"])[0])
    assert {(d.topic, d.day): d.messages for d in days} == want


def test_everything_is_sent_and_recorded_once(spark, odd_dir, scratch):
    sent = [exports.broker_delivery(spark, odd_dir, scratch + "/sent") for _ in range(2)][1]
    assert sent.count() == profit.sliding_profit(spark, odd_dir).count() + chain_log.gas_filter(spark, odd_dir).count()
    got = Counter(r.value for r in sent.filter("topic = 'SYSTEM_CHAIN_GAS'").collect())
    assert got == Counter(r.value for r in chain_log.publish_raw(spark, odd_dir).collect())


def test_pseudonyms(spark, odd_dir):
    def name(found: re.Match) -> str:
        return "0x" + hashlib.sha256(("made up" + found[0].lower()).encode()).hexdigest()[: len(found[0]) - 2]

    want = {}
    for table in ("profit_msgs", "chain_log_msgs", "grid_msgs", "hoarding_msgs", "recharge_msgs", "withdraw_msgs", "transfer_msgs"):
        for r in plain.load(odd_dir, table):
            if plain.parse(r["value"])[0]:
                want[r["msg_id"]] = re.sub(r"0x(?:[0-9a-fA-F]{64}|[0-9a-fA-F]{40})(?![0-9a-fA-F])", name, r["value"])
    got = exports.pseudonymous_topics(spark, odd_dir, "made up").collect()
    assert len(got) == len(want) and {r.msg_id: r.value for r in got} == want


def test_gas_prices_against_the_day_before(spark, odd_dir):
    first = {}
    for r in sorted(plain.load(odd_dir, "chain_log_msgs"), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        ok, body = plain.parse(r["value"])
        if ok and isinstance(body.get("txHash"), str):
            chain, price = plain.integer(body.get("chainId")), plain.amount(body.get("gasPrice"))
            if isinstance(chain, int) and isinstance(price, Decimal):
                first.setdefault((chain, body["txHash"]), (r["msg_id"], r["timestamp"].date(), price))
    prices = defaultdict(list)
    for (chain, _), (_, day, price) in first.items():
        prices[chain, day].append(price)
    usual = {key: sorted(own)[(len(own) - 1) // 2] for key, own in prices.items()}
    for factor in (1.5, 10):
        want = {(m, usual[c, d - timedelta(1)]) for (c, _), (m, d, p) in first.items() if (c, d - timedelta(1)) in usual and p > Decimal(factor) * usual[c, d - timedelta(1)]}
        got = chain_log.gas_price_alerts(spark, odd_dir, factor).collect()
        assert len(got) == len(want) and {(r.msg_id, r.usual_price) for r in got} == want
        assert want or factor == 10


def test_medians_of_large_groups_are_exact(spark):
    rows = spark.range(200_001).select((F.col("id") % 2).alias("k"), (F.col("id") * 7919 % 200_003).cast("decimal(36,18)").alias("v"))
    want = defaultdict(list)
    for i in range(200_001):
        want[i % 2].append(i * 7919 % 200_003)
    got = {r.k: r.m for r in lower_medians(rows, ["k"], "v", "m").collect()}
    assert got == {k: sorted(v)[(len(v) - 1) // 2] for k, v in want.items()}


def test_sessions_split_at_pauses(spark):
    seconds = [0, 1800, 3601, 3601, 9000, 10_000, 11_801]
    rows = spark.createDataFrame([("A", s, f"t{s % 3}") for s in seconds] + [("B", 5, "x"), (None, 5, "x")], "address string, s long, topic string")
    got = sessions(rows.select("address", F.timestamp_seconds("s").alias("timestamp"), "topic")).select(
        "address", F.unix_seconds("session_start").alias("a"), F.unix_seconds("session_end").alias("b"), "messages", "topics")
    assert sorted(map(tuple, got.collect())) == [("A", 0, 1800, 2, 1), ("A", 3601, 3601, 2, 1), ("A", 9000, 10_000, 2, 2), ("A", 11_801, 11_801, 1, 1), ("B", 5, 5, 1, 1)]
