"""Profit jobs against the plain-Python reading of the same tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import profit
from tests import plain_python as pp


@pytest.fixture(scope="module")
def expected(odd_dir):
    return pp.profit_outcomes(odd_dir)


def test_profit_extract_matches_plain_python(spark, odd_dir, expected):
    got = {r.msg_id: (r.address, r.profit) for r in profit.profit_extract(spark, odd_dir).collect()}
    want = {m: (o[1], o[2]) for m, o in expected.items() if o[0] == "kept"}
    assert got == want


def test_outcomes_cover_every_message_once(spark, odd_dir, expected):
    counts = {r.outcome: r.messages for r in profit.profit_outcome_counts(spark, odd_dir).collect()}
    want = {}
    for o in expected.values():
        want[o[0]] = want.get(o[0], 0) + 1
    assert counts == want


def test_sliding_profit_matches_plain_python(spark, odd_dir):
    rows = profit.sliding_profit(spark, odd_dir).select(
        "address", F.unix_millis("window_start").alias("start"), F.unix_millis("window_end").alias("end"), "profit"
    ).collect()
    assert all(r.end - r.start == 600_000 for r in rows)
    got = {(r.address, r.start): r.profit for r in rows}
    assert got == pp.window_sums(odd_dir)


def test_window_sums_total_ten_times_the_input(spark, small_dir):
    total_windows = profit.sliding_profit(spark, small_dir).agg(F.sum("profit")).first()[0]
    total_rows = profit.keyed_sum(spark, small_dir).agg(F.sum("profit")).first()[0]
    assert total_windows == 10 * total_rows


def test_keyed_sum_counts_and_sums(spark, odd_dir, expected):
    want: dict[str, list] = {}
    for o in expected.values():
        if o[0] == "kept":
            acc = want.setdefault(o[1], [Decimal(0), 0])
            acc[0] += o[2]
            acc[1] += 1
    got = {r.address: [r.profit, r.messages] for r in profit.keyed_sum(spark, odd_dir).collect()}
    assert got == want


def test_running_total_ends_at_keyed_sum(spark, small_dir):
    running = profit.profit_running_total(spark, small_dir)
    last = running.groupBy("address").agg(F.max_by("running_profit", F.struct("timestamp", "msg_id")).alias("last"))
    totals = {r.address: r.profit for r in profit.keyed_sum(spark, small_dir).collect()}
    assert {r.address: r.last for r in last.collect()} == totals


def test_top_windows_are_ranked_and_capped(spark, small_dir):
    top = profit.top_profit_windows(spark, small_dir).collect()
    by_window: dict = {}
    for r in top:
        by_window.setdefault(r.window_start, []).append(r)
    sums = profit.sliding_profit(spark, small_dir).collect()
    all_by_window: dict = {}
    for r in sums:
        all_by_window.setdefault(r.window_start, []).append((-r.profit, r.address))
    for start, rows in by_window.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        want = sorted(all_by_window[start])[:10]
        assert [(-r.profit, r.address) for r in rows] == want


def test_extremes_match_window_sums(spark, small_dir):
    sums = pp.window_sums(small_dir)
    best: dict = {}
    for (address, start), p in sums.items():
        b = best.setdefault(address, [p, start, p, start])
        if p > b[0] or (p == b[0] and start < b[1]):
            b[0], b[1] = p, start
        if p < b[2] or (p == b[2] and start < b[3]):
            b[2], b[3] = p, start
    got = profit.profit_window_extremes(spark, small_dir).select(
        "address", "max_profit", F.unix_millis("max_start").alias("ms"), "min_profit", F.unix_millis("min_start").alias("ns")
    ).collect()
    assert {r.address: [r.max_profit, r.ms, r.min_profit, r.ns] for r in got} == best


def test_active_addresses_close_to_exact(spark, odd_dir):
    exact: dict = {}
    for address, start in pp.window_sums(odd_dir):
        exact[start] = exact.get(start, 0) + 1
    got = profit.active_addresses_per_window(spark, odd_dir).select(F.unix_millis("window_start").alias("s"), "addresses").collect()
    assert {r.s for r in got} == set(exact)
    for r in got:
        n = exact[r.s]
        if n <= 100:
            assert r.addresses == n
        else:
            assert abs(r.addresses - n) <= 0.1 * n


def test_hot_addresses_hold_at_least_one_percent(spark, odd_dir, expected):
    kept = [o[1] for o in expected.values() if o[0] == "kept"]
    counts: dict = {}
    for a in kept:
        counts[a] = counts.get(a, 0) + 1
    got = {r.address: r.share for r in profit.profit_hot_addresses(spark, odd_dir).collect()}
    must = {a for a, n in counts.items() if n / len(kept) >= 0.01}
    assert must <= set(got)
    for a, share in got.items():
        assert abs(share - counts[a] / len(kept)) <= 0.001


def test_publish_json_bodies_hold_address_and_profit(spark, small_dir):
    import json

    msgs = profit.publish_json(spark, small_dir).collect()
    pairs = sorted((json.loads(m.value, parse_float=Decimal)["address"], Decimal(str(json.loads(m.value, parse_float=Decimal)["profit"]))) for m in msgs)
    assert all(m.topic == "SYSTEM_PROFIT_SLID" and m.tag == m.topic for m in msgs)
    assert all(set(json.loads(m.value)) == {"address", "profit"} for m in msgs)
    want = sorted((a, p) for (a, _), p in pp.window_sums(small_dir).items())
    assert pairs == want


def test_alarms_are_rare_and_far_from_the_baseline(spark, small_dir):
    from ledgerflow.operators import profit as ops

    sums = profit.sliding_profit(spark, small_dir)
    alarms = ops.window_alarms(sums, threshold=3.0).collect()
    assert len(alarms) < 0.05 * sums.count()
    for r in alarms:
        assert abs(float(r.profit) - r.mean_profit) > 3.0 * r.spread
        assert r.windows >= 10


def test_profit_by_strategy_matches_plain_python(spark, odd_dir):
    import json

    from tests.plain_python import grid_records, hoarding_records, latest

    kept = {m for m, o in pp.profit_outcomes(odd_dir).items() if o[0] == "kept"}
    outcomes = pp.profit_outcomes(odd_dir)
    want: dict = {}
    for row in pp.load(odd_dir, "profit_msgs"):
        if row["msg_id"] not in kept:
            continue
        sid = json.loads(row["value"], parse_float=Decimal).get("strategyId")
        sid = sid if isinstance(sid, str) else None
        acc = want.setdefault(sid, [0, Decimal(0)])
        acc[0] += 1
        acc[1] += outcomes[row["msg_id"]][2]
    state = latest({**grid_records(odd_dir), **hoarding_records(odd_dir)})
    got = {r.strategy_id: r for r in profit.profit_by_strategy(spark, odd_dir).collect()}
    assert {k: [r.messages, r.profit] for k, r in got.items()} == want
    for sid, r in got.items():
        assert (r.type is not None) == (sid in state)
