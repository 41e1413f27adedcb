"""Strategy normalisation and state against the plain-Python reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import strategy
from tests import plain_python as pp


def _records(df):
    rows = df.select(
        "msg_id", "id", "oriCoinAmount", "aviCoinAmount", "unsoldCoinAmount", "cumulativeUsageAmount",
        F.map_entries("fees").alias("fees"), F.unix_millis("startTime").alias("start"), F.unix_millis("endTime").alias("end"),
    ).collect()
    return {r.msg_id: r for r in rows}


@pytest.fixture(scope="module")
def grid_expected(odd_dir):
    return pp.grid_records(odd_dir)


@pytest.fixture(scope="module")
def hoarding_expected(odd_dir):
    return pp.hoarding_records(odd_dir)


def test_normalize_grid_matches_plain_python(spark, odd_dir, grid_expected):
    got = _records(strategy.normalize_grid(spark, odd_dir))
    assert set(got) == set(grid_expected)
    for msg_id, want in grid_expected.items():
        r = got[msg_id]
        assert (r.id, r.oriCoinAmount, r.aviCoinAmount, r.unsoldCoinAmount, r.cumulativeUsageAmount) == (
            want["id"], want["ori"], want["avi"], want["unsold"], want["used"]
        ), msg_id
        assert {e["key"]: e["value"] for e in r.fees} == want["fees"], msg_id


def test_normalize_hoarding_matches_plain_python(spark, odd_dir, hoarding_expected):
    got = _records(strategy.normalize_hoarding(spark, odd_dir))
    assert set(got) == set(hoarding_expected)
    for msg_id, want in hoarding_expected.items():
        r = got[msg_id]
        assert (r.id, r.oriCoinAmount, r.aviCoinAmount, r.unsoldCoinAmount, r.cumulativeUsageAmount, r.start, r.end) == (
            want["id"], want["ori"], want["avi"], want["unsold"], want["used"], want["start_ms"], want["end_ms"]
        ), msg_id
        assert {e["key"]: e["value"] for e in r.fees} == want["fees"], msg_id


def test_current_state_is_latest_record_per_id(spark, odd_dir, grid_expected, hoarding_expected):
    want = pp.latest({**grid_expected, **hoarding_expected})
    state = strategy.strategy_current_state(spark, odd_dir).select(
        "id", "oriCoinAmount", "cumulativeUsageAmount", F.map_entries("fees").alias("fees")
    ).collect()
    assert {r.id for r in state} == set(want)
    for r in state:
        w = want[r.id]
        assert (r.oriCoinAmount, r.cumulativeUsageAmount) == (w["ori"], w["used"])
        assert {e["key"]: e["value"] for e in r.fees} == w["fees"]


def test_keyed_upsert_counts_updates(spark, odd_dir, grid_expected, hoarding_expected):
    records = {**grid_expected, **hoarding_expected}
    counts: dict = {}
    for rec in records.values():
        counts[rec["id"]] = counts.get(rec["id"], 0) + 1
    got = {r.id: r.updates for r in strategy.keyed_upsert(spark, odd_dir).collect()}
    assert got == counts


def test_state_as_of_after_everything_equals_current(spark, small_dir):
    late = F.lit("2100-01-01 00:00:00").cast("timestamp")
    as_of = strategy.strategy_state_as_of(spark, small_dir, late).select("id", "oriCoinAmount", "status")
    current = strategy.strategy_current_state(spark, small_dir).select("id", "oriCoinAmount", "status")
    assert sorted(as_of.collect()) == sorted(current.collect())


def test_transitions_replay_status_sequence(spark, small_dir):
    log = strategy.strategy_change_log(spark, small_dir).select("id", "timestamp", "partition", "offset", "status").collect()
    by_id: dict = {}
    for r in sorted(log, key=lambda r: (r.timestamp, r.partition, r.offset)):
        seq = by_id.setdefault(r.id, [])
        if not seq or seq[-1] != r.status:
            seq.append(r.status)
    rows = strategy.strategy_status_transitions(spark, small_dir).collect()
    got: dict = {}
    for r in sorted(rows, key=lambda r: (r.timestamp,)):
        got.setdefault(r.id, []).append(r.to_status)
        assert r.first == (len(got[r.id]) == 1)
    assert got == by_id


def test_status_by_day_counts_ids_seen_so_far(spark, small_dir):
    log = strategy.strategy_change_log(spark, small_dir).select("id", F.to_date("timestamp").alias("day")).collect()
    first_day: dict = {}
    for r in log:
        first_day[r.id] = min(first_day.get(r.id, r.day), r.day)
    rows = strategy.strategy_status_by_day(spark, small_dir).collect()
    per_day: dict = {}
    for r in rows:
        per_day[r.day] = per_day.get(r.day, 0) + r.strategies
    for day, total in per_day.items():
        assert total == sum(1 for d in first_day.values() if d <= day)
    days = sorted(per_day)
    assert [per_day[d] for d in days] == sorted(per_day[d] for d in days)


def test_fee_overwrites_keep_the_last_fee(spark, odd_dir):
    fees = {(r.msg_id, r.coin): r.fee for r in strategy.fee_map(spark, odd_dir).collect()}
    for r in strategy.fee_overwrites(spark, odd_dir).collect():
        assert fees[(r.msg_id, r.coin)] == r.kept_fee
        assert r.entries in (2, 3)


def test_grid_balances_laws(spark, odd_dir):
    from decimal import Decimal

    bal = {r.msg_id: r for r in strategy.grid_balances(spark, odd_dir).collect()}
    texts = {r.msg_id: r for r in strategy.amount_text(spark, odd_dir).collect()}
    assert set(bal) == set(texts)
    for msg_id, b in bal.items():
        assert b.used + b.unsold == Decimal(texts[msg_id].oriCoinAmount)
        assert b.available == Decimal(texts[msg_id].aviCoinAmount)


def test_state_as_of_default_instant_and_transitions(spark, odd_dir, grid_expected, hoarding_expected):
    from datetime import datetime, timezone

    records = {**grid_expected, **hoarding_expected}
    cut = datetime(2026, 3, 5, tzinfo=timezone.utc)
    before = {m: r for m, r in records.items() if r["position"][0] < cut}
    want = {i: r["ori"] for i, r in pp.latest(before).items()}
    got = {r.id: r.oriCoinAmount for r in strategy.strategy_state_as_of(spark, odd_dir).collect()}
    assert got == want

    by_id: dict = {}
    for msg_id, r in sorted(records.items(), key=lambda kv: kv[1]["position"]):
        by_id.setdefault(r["id"], []).append((msg_id, r["status"]))
    expected = set()
    for ident, seq in by_id.items():
        previous = None
        for n, (msg_id, status) in enumerate(seq):
            if n == 0 or status != previous:
                expected.add((msg_id, ident, None if n == 0 else previous, status, n == 0))
            previous = status
    rows = strategy.strategy_status_transitions(spark, odd_dir).collect()
    assert {(r.msg_id, r.id, r.from_status, r.to_status, r.first) for r in rows} == expected
