"""Fund matching and tracing against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerflow.operators import funds
from ledgerflow.plans import wallet

ENTRY = "topic string, order_no string, direction string, address string, coin string, timestamp timestamp, partition int, offset long, amount decimal(36,18), _second boolean"
TRANSFER = "sender string, receiver string, at struct<timestamp timestamp, partition int, offset bigint>, order_no string"
T0 = datetime(2026, 3, 2)


def oldest_first(entries) -> dict:
    stock, used = defaultdict(deque), {}
    for e in sorted(entries, key=lambda e: (e["timestamp"], e["topic"], e["partition"], e["offset"], e["_second"])):
        queue = stock[e["address"], e["coin"]]
        if e["direction"] == "in":
            if e["amount"] > 0:
                queue.append([e["topic"], e["order_no"], e["timestamp"], e["amount"]])
            continue
        need = -e["amount"]
        while need > 0 and queue:
            part = min(need, queue[0][3])
            used[queue[0][0], queue[0][1], e["topic"], e["order_no"]] = (e["address"], e["coin"], queue[0][2], e["timestamp"], part)
            need -= part
            queue[0][3] -= part
            if not queue[0][3]:
                queue.popleft()
    return used


def as_dict(usage) -> dict:
    rows = usage.collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("busy", [funds.BUSY, 20])
def test_expenses_use_the_oldest_income(spark, busy):
    # Made-up entries; one account has half of them, some move nothing or the wrong way.
    rng = random.Random(5)
    rows = []
    for k in range(1200):
        direction = rng.choice(["in", "out"])
        amount = Decimal(rng.choice([0, -3, 5, 5, 10, 25, rng.randrange(1, 10**6)])) + Decimal(rng.choice([0, 0, 1])).scaleb(-18)
        account = ("0xhot", "C") if k % 2 else (f"0x{rng.randrange(6)}", rng.choice(["C", None]))
        rows.append((f"T{k % 3}", f"n{k}", direction, *account, T0 + timedelta(minutes=rng.randrange(600)), 0, k, amount if direction == "in" else -amount, direction == "in"))
    entries = spark.createDataFrame(rows, ENTRY)
    want = oldest_first([r.asDict() for r in entries.collect()])
    assert len(want) > 500
    assert as_dict(funds.fund_usage(entries, busy)) == want


def test_fund_usage_of_the_wallet_topics(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        entries = wallet._ledger_entries(spark, folder).collect()
        assert as_dict(wallet.wallet_fund_usage(spark, folder)) == oldest_first([e.asDict() for e in entries])


def traced(transfers, starts) -> dict:
    """Earliest arrivals from one pass in order of time; fewest hops from all chain lengths per address."""
    first, chains = {}, defaultdict(set)
    for t in sorted(transfers, key=lambda t: t["at"]):
        hops = {1} if t["sender"] in starts else {n + 1 for n in chains[t["sender"]] if n < 60}
        if hops and t["receiver"] not in starts:
            first.setdefault(t["receiver"], (t["at"][0], t["order_no"]))
            chains[t["receiver"]] |= hops
    return {a: (*f, min(chains[a])) for a, f in first.items()}


def test_money_is_followed_forward_in_time(spark):
    # Made-up transfers among few addresses, some to the sender itself.
    rng = random.Random(8)
    rows = [(f"a{rng.randrange(120)}", f"a{rng.randrange(120)}", (T0 + timedelta(seconds=rng.randrange(90)), k % 3, k), f"n{k}") for k in range(300)]
    rows += [(f"c{k}", f"c{k + 1}", (T0 + timedelta(seconds=k), 0, 1000 + k), f"c{k}") for k in range(6)]
    transfers = spark.createDataFrame(rows, TRANSFER)
    for starts in (["a1"], ["a3", "c0", "a3", None], ["nobody"], []):
        found = funds.fund_trace(transfers, spark.createDataFrame([(s,) for s in starts], "address string")).collect()
        assert {r.address: tuple(r)[1:] for r in found} == traced([r.asDict() for r in transfers.collect()], starts)


def test_trace_from_the_busiest_sender(spark, odd_dir):
    transfers = [r.asDict() for r in funds.traceable(wallet._orders(spark, odd_dir, "transfer_msgs")).collect()]
    sent = defaultdict(int)
    for t in transfers:
        sent[t["sender"]] += 1
    start = min(sent, key=lambda a: (-sent[a], a.encode()))
    assert {r.address: tuple(r)[1:] for r in wallet.transfer_fund_trace(spark, odd_dir).collect()} == traced(transfers, [start])
