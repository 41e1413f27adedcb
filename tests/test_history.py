"""Reports that depend on the order of messages, against a plain-Python reading of the same tables."""

from __future__ import annotations

import json
import statistics
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import ordered
from ledgerflow.plans import profit, strategy, wallet
from tests import plain_python as pp


def _arrivals(tables_dir: str) -> dict[str, int]:
    """msg_id -> greatest timestamp (ms) of its partition up to its offset."""
    clock: dict[int, int] = {}
    out = {}
    for r in sorted(pp.load(tables_dir, "profit_msgs"), key=lambda r: (r["partition"], r["offset"])):
        clock[r["partition"]] = out[r["msg_id"]] = max(clock.get(r["partition"], 0), pp.millis(r["timestamp"]))
    return out


def test_window_corrections_list_every_missed_window(spark, odd_dir):
    arrival = _arrivals(odd_dir)
    published, late, total = defaultdict(Decimal), defaultdict(int), defaultdict(Decimal)
    in_time = set()
    for msg_id, outcome in pp.profit_outcomes(odd_dir).items():
        if outcome[0] != "kept":
            continue
        _, address, amount, ts = outcome
        for i in range(10):
            start = pp.millis(ts) // 60_000 * 60_000 - i * 60_000
            total[address, start] += amount
            if arrival[msg_id] >= start + 600_000:
                late[address, start] += 1
            else:
                published[address, start] += amount
                in_time.add((address, start))
    want = {k: (published[k] if k in in_time else None, n, total[k]) for k, n in late.items()}
    rows = profit.profit_window_corrections(spark, odd_dir).withColumn("start", F.unix_millis("window_start")).collect()
    assert want and len(rows) == len(want)
    assert {(r.address, r.start): (r.published_profit, r.late_messages, r.profit) for r in rows} == want


def test_live_windows_follow_arrival(spark, odd_dir):
    arrival, want = _arrivals(odd_dir), defaultdict(Decimal)
    for msg_id, outcome in pp.profit_outcomes(odd_dir).items():
        if outcome[0] == "kept":
            for i in range(10):
                want[outcome[1], arrival[msg_id] // 60_000 * 60_000 - i * 60_000] += outcome[2]
    rows = profit.sliding_profit_live(spark, odd_dir).withColumn("start", F.unix_millis("window_start")).collect()
    assert {(r.address, r.start): r.profit for r in rows} == want


def test_arrival_is_carried_over_chunks(spark):
    rows = [(0, o, o * 7 % 11) for o in range(40)] + [(1, o, 40 - o) for o in range(40)]
    messages = spark.createDataFrame(rows, "partition int, offset long, s long").withColumn("timestamp", F.timestamp_seconds("s"))
    got = ordered.with_arrival(messages, chunk=6).select("partition", "offset", F.unix_seconds("arrival").alias("a")).collect()
    assert len(got) == 80
    for r in got:
        assert r.a == max(s for p, o, s in rows if p == r.partition and o <= r.offset)


def test_alarm_feed(spark, small_dir):
    by_address = defaultdict(dict)
    for (address, start), amount in pp.window_sums(small_dir).items():
        by_address[address][start] = amount
    want = {}
    for address, sums in by_address.items():
        values = [float(v) for v in sums.values()]
        mean, spread = statistics.fmean(values), statistics.pstdev(values)
        for start, amount in sums.items():
            if spread > 0 and abs(float(amount) - mean) / spread > 3:
                want[address, start] = (amount, (float(amount) - mean) / spread)
    rows = profit.profit_alarm_feed(spark, small_dir).withColumn("start", F.unix_millis("window_start")).collect()
    got = {(r.address, r.start): r for r in rows}
    assert {k for k, v in want.items() if abs(abs(v[1]) - 3) > 1e-6} <= set(got)
    assert len(got) == len(rows)
    for key, r in got.items():
        assert r.profit == want[key][0] and abs(r.score - want[key][1]) < 1e-6
        assert json.loads(r.value, parse_float=Decimal) == {"address": r.address, "profit": r.profit}
    model = profit.profit_alarm_model(spark, small_dir).withColumn("start", F.unix_millis("window_start")).collect()
    assert {(r.address, r.start) for r in model} == {k for k, v in want.items() if abs(v[1]) > 6}


def test_messages_find_the_strategy_as_it_was(spark, odd_dir):
    records = {m: (int(r["id"][:3]), r) for m, r in {**pp.grid_records(odd_dir), **pp.hoarding_records(odd_dir)}.items()}
    by_id = defaultdict(list)
    for msg_id, (kind, r) in records.items():
        by_id[r["id"]].append((r["position"], msg_id, kind, r["status"]))
    bodies = {r["msg_id"]: r["value"] for r in pp.load(odd_dir, "profit_msgs")}
    want = {}
    for msg_id, outcome in pp.profit_outcomes(odd_dir).items():
        sid = pp.parse(bodies[msg_id])[1].get("strategyId") if outcome[0] == "kept" else None
        if isinstance(sid, str):
            seen = [s for s in by_id[sid] if s[0][0] <= outcome[3]]
            want[msg_id] = (sid, outcome[2], *(max(seen)[1:] if seen else (None, None, None)))
    rows = profit.profit_strategy_as_of(spark, odd_dir).collect()
    assert len(rows) == len(want)
    assert {r.msg_id: (r.strategy_id, r.profit, r.snapshot_msg_id, r.type, r.status) for r in rows} == want


def test_fee_history_gives_the_difference_to_the_record_before(spark, odd_dir):
    by_id = defaultdict(list)
    for msg_id, r in {**pp.grid_records(odd_dir), **pp.hoarding_records(odd_dir)}.items():
        by_id[r["id"]].append((r["position"], msg_id, {c: Decimal(f) for c, f in r["fees"].items()}))
    want = {}
    for snapshots in by_id.values():
        before, since = {}, None
        for position, msg_id, fees in sorted(snapshots, key=lambda s: s[0]):
            for coin in fees.keys() | before.keys():
                want[msg_id, coin] = (since, fees.get(coin, Decimal(0)) - before.get(coin, Decimal(0)))
            before, since = fees, pp.millis(position[0])
    rows = strategy.strategy_fee_history(spark, odd_dir).withColumn("since", F.unix_millis("from_time")).collect()
    assert len(rows) == len(want)
    assert {(r.msg_id, r.coin): (r.since, r.paid) for r in rows} == want


def test_ledger_balances_end_at_the_net_flow(spark, odd_dir):
    ledger = wallet.wallet_ledger(spark, odd_dir).collect()
    assert len({(r.topic, r.order_no, r.direction) for r in ledger}) == len(ledger)
    # Each side of a successful order is one entry; transfers also name a target.
    deposits = pp.wallet_orders(odd_dir, "recharge_msgs")
    good = {n for n, o in deposits.items() if (o["status"] or "").strip(" \t\r\n").lower() == "success" and o["party"] is not None}
    assert {r.order_no for r in ledger if r.topic == "BI-RECHARGE"} == good
    positions = {}
    for table, topic in (("recharge_msgs", "BI-RECHARGE"), ("withdraw_msgs", "BI-WITHDRAW"), ("transfer_msgs", "BI-TRANSFER")):
        for number, order in pp.wallet_orders(odd_dir, table).items():
            positions[topic, number] = (order["position"][0], topic, *order["position"][1:])
    balance = defaultdict(Decimal)
    for r in sorted(ledger, key=lambda r: (*positions[r.topic, r.order_no], r.direction == "in")):
        balance[r.address, r.coin] += r.amount
        assert r.balance == balance[r.address, r.coin]
    without_transfers = defaultdict(Decimal)
    for r in ledger:
        if r.topic != "BI-TRANSFER":
            without_transfers[r.address, r.coin] += r.amount
    assert {(r.address, r.coin): r.net for r in wallet.wallet_net_flow(spark, odd_dir).collect()} == without_transfers


def test_strategy_keys_states_and_stripped_texts(spark, odd_dir):
    grid, hoarding = pp.grid_records(odd_dir), pp.hoarding_records(odd_dir)
    keys = {r.msg_id: (r.id, r.type, r.addressType) for r in strategy.strategy_keys(spark, odd_dir).collect()}
    assert keys == {m: (r["id"], int(r["id"][:3]), 100) for m, r in {**grid, **hoarding}.items()}
    texts = {r.msg_id: tuple(r)[1:] for r in strategy.amount_text_stripped(spark, odd_dir).collect()}
    assert texts == {m: (r["ori"], r["avi"], r["unsold"], r["used"]) for m, r in hoarding.items()}
    for query, records in ((strategy.grid_strategy_state, grid), (strategy.hoarding_strategy_state, hoarding)):
        state = {r.id: (r.status, r.oriCoinAmount, r.fees) for r in query(spark, odd_dir).collect()}
        assert state == {i: (r["status"], r["ori"], r["fees"]) for i, r in pp.latest(records).items()}


def test_sliding_window_gives_ten_windows_per_message(spark, odd_dir):
    rows = profit.sliding_window(spark, odd_dir).select("msg_id", F.unix_millis("window_start").alias("s"), F.unix_millis("window_end").alias("e")).collect()
    want = {
        (m, pp.millis(o[3]) // 60_000 * 60_000 - i * 60_000)
        for m, o in pp.profit_outcomes(odd_dir).items() if o[0] == "kept" for i in range(10)
    }
    assert len(rows) == len(want) and {(r.msg_id, r.s) for r in rows} == want
    assert all(r.e - r.s == 600_000 for r in rows)
