"""Wallet, transfer-graph and address reports against plain Python."""

from __future__ import annotations

from decimal import Decimal

from ledgerflow.plans import strategy, wallet
from tests import plain_python as pp


def test_wallet_daily_totals(spark, odd_dir):
    want: dict = {}
    for table, topic in (("recharge_msgs", "BI-RECHARGE"), ("withdraw_msgs", "BI-WITHDRAW"), ("transfer_msgs", "BI-TRANSFER")):
        for order in pp.wallet_orders(odd_dir, table).values():
            key = (topic, order["timestamp"].date(), order["coin"], order["status"])
            acc = want.setdefault(key, [0, Decimal(0)])
            acc[0] += 1
            acc[1] += order["amount"]
    got = {(r.topic, r.day, r.coin, r.status): [r.orders, r.amount] for r in wallet.wallet_daily_totals(spark, odd_dir).collect()}
    assert got == want


def test_wallet_net_flow(spark, odd_dir):
    want: dict = {}
    for table, sign in (("recharge_msgs", 1), ("withdraw_msgs", -1)):
        for order in pp.wallet_orders(odd_dir, table).values():
            if order["party"] is None or not isinstance(order["status"], str) or order["status"].strip().lower() != "success":
                continue
            acc = want.setdefault((order["party"], order["coin"]), [Decimal(0), Decimal(0)])
            acc[0 if sign > 0 else 1] += order["amount"]
    got = {(r.address, r.coin): [r.deposited, r.withdrawn] for r in wallet.wallet_net_flow(spark, odd_dir).collect()}
    assert got == want
    for r in wallet.wallet_net_flow(spark, odd_dir).collect():
        assert r.net == r.deposited - r.withdrawn


def test_transfer_components_match_union_find(spark, odd_dir):
    edges = []
    for row in pp.load(odd_dir, "transfer_msgs"):
        ok, obj = pp.parse(row["value"])
        if not ok:
            continue
        a, b = obj.get("fromAddress"), obj.get("toAddress")
        if isinstance(a, str) and isinstance(b, str) and a and b:
            edges.append((a, b))
    want = pp.components(edges)
    got = {r.address: (r.component, r.size) for r in wallet.transfer_address_components(spark, odd_dir).collect()}
    assert got == want


def test_case_variants_share_a_normal_form(spark, small_dir):
    rows = wallet.address_case_variants(spark, small_dir).collect()
    for r in rows:
        assert len(r.spellings) >= 2 and r.spellings == sorted(r.spellings, key=lambda s: s.encode("utf-8"))
        assert all(s.strip().translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) == r.normal for s in r.spellings)
        assert r.mentions >= len(r.spellings)


def test_address_activity_counts_are_never_null(spark, small_dir):
    rows = wallet.address_activity(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert None not in (r.profit_messages, r.chain_logs, r.strategies, r.wallet_orders)
        assert r.first_seen is not None and r.first_seen <= r.last_seen
    state = strategy.strategy_current_state(spark, small_dir).filter("address IS NOT NULL").count()
    assert sum(r.strategies for r in rows) == state


def test_fee_and_amount_totals(spark, odd_dir):
    state = strategy.strategy_current_state(spark, odd_dir).collect()
    fees: dict = {}
    for r in state:
        for coin, fee in r.fees.items():
            acc = fees.setdefault(coin, [0, Decimal(0)])
            acc[0] += 1
            acc[1] += Decimal(fee)
    got = {r.coin: [r.strategies, r.total_fee] for r in strategy.strategy_fee_totals(spark, odd_dir).collect()}
    assert got == fees
    totals = strategy.strategy_amount_totals(spark, odd_dir).collect()
    assert sum(r.strategies for r in totals) == len(state)
    ori = sum(Decimal(r.oriCoinAmount) for r in state)
    assert sum(r.ori for r in totals) == ori


def test_case_variants_match_plain_python(spark, odd_dir):
    import json

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    mentions: list[str] = []
    for msg_id, o in pp.profit_outcomes(odd_dir).items():
        row_address = o[1] if o[0] == "kept" else None
        if isinstance(row_address, str):
            mentions.append(row_address)
    for row in pp.load(odd_dir, "chain_log_msgs"):
        ok, obj = pp.parse(row["value"])
        if ok:
            mentions += [obj[k] for k in ("from", "to") if isinstance(obj.get(k), str)]
    for kind, records in (("grid", pp.grid_records(odd_dir)), ("hoarding", pp.hoarding_records(odd_dir))):
        table = "grid_msgs" if kind == "grid" else "hoarding_msgs"
        bodies = {r["msg_id"]: r["value"] for r in pp.load(odd_dir, table)}
        for msg_id in records:
            address = json.loads(bodies[msg_id]).get("address")
            if isinstance(address, str):
                mentions.append(address)
    for table in ("recharge_msgs", "withdraw_msgs", "transfer_msgs"):
        for row in pp.load(odd_dir, table):
            ok, obj = pp.parse(row["value"])
            if ok:
                mentions += [obj[k] for k in ("address", "fromAddress", "toAddress") if isinstance(obj.get(k), str)]
    groups: dict = {}
    for m in mentions:
        normal = m.strip(" \t\n\r\f\v").translate(str.maketrans(upper, lower))
        g = groups.setdefault(normal, [set(), 0])
        g[0].add(m)
        g[1] += 1
    want = {n: (sorted(s, key=lambda x: x.encode("utf-8")), c) for n, (s, c) in groups.items() if len(s) >= 2}
    got = {r.normal: (list(r.spellings), r.mentions) for r in wallet.address_case_variants(spark, odd_dir).collect()}
    assert got == want


def test_net_flow_keeps_eighteen_fraction_digits(spark, scratch):
    from tests.test_cases import write_topic

    # Made-up orders whose amounts need all 18 fraction digits.
    deposit = '{"orderNo":"D1","address":"0xa","coin":"C","status":"SUCCESS","amount":123456789012345678.123456789012345678}'
    withdrawal = '{"orderNo":"W1","address":"0xa","coin":"C","status":"success","amount":0.000000000000000001}'
    write_topic(spark, scratch, "recharge_msgs", "BI-RECHARGE", [deposit])
    write_topic(spark, scratch, "withdraw_msgs", "BI-WITHDRAW", [withdrawal])
    [r] = wallet.wallet_net_flow(spark, scratch).collect()
    assert r.net == Decimal("123456789012345678.123456789012345677")


def test_a_long_chain_is_one_component(spark):
    from ledgerflow.operators.graph import connected_components

    names = [f"a{(k * 7919) % 3000:04d}" for k in range(3000)]
    edges = spark.createDataFrame([*zip(names, names[1:], strict=False), ("lone", "lone")], "src string, dst string")
    found = connected_components(edges).groupBy("component", "size").count().collect()
    assert sorted(tuple(r) for r in found) == [("a0000", 3000, 3000), ("lone", 1, 1)]
