"""More reports against plain Python over the odd tables."""

from __future__ import annotations

import hashlib
import json
import math
from datetime import timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans import archive, chain_log, profit, quality, strategy
from tests import plain_python as pp


def _obj(row):
    ok, obj = pp.parse(row["value"])
    return obj if ok else None


def test_chain_log_daily_and_hourly_counts(spark, odd_dir):
    logs = pp.chain_logs(odd_dir)
    rows = {r["msg_id"]: r for r in pp.load(odd_dir, "chain_log_msgs")}
    daily: dict = {}
    hourly: dict = {}
    for msg_id, w in logs.items():
        ts = rows[msg_id]["timestamp"].astimezone(timezone.utc)
        key = (ts.date(), w["function"])
        acc = daily.setdefault(key, [0, 0])
        acc[0] += 1
        acc[1] += int(w["forwarded"])
        if w["forwarded"]:
            hour = ts.replace(minute=0, second=0, microsecond=0)
            hourly[(int(hour.timestamp() * 1000), w["function"])] = hourly.get((int(hour.timestamp() * 1000), w["function"]), 0) + 1
    got = {(r.day, r.function): [r.messages, r.forwarded] for r in chain_log.chain_log_function_counts(spark, odd_dir).collect()}
    assert got == daily
    got = {(r.h, r.function): r.alerts for r in chain_log.gas_alert_counts_hourly(spark, odd_dir).select(F.unix_millis("hour").alias("h"), "function", "alerts").collect()}
    assert got == hourly


def test_gas_spend_and_unique_events(spark, odd_dir):
    spend: dict = {}
    events: dict = {}
    for row in pp.load(odd_dir, "chain_log_msgs"):
        obj = _obj(row)
        if obj is None:
            continue
        sender = obj.get("from")
        fee = pp.amount(obj.get("gasFee"))
        chain = pp.integer(obj.get("chainId"))
        chain = None if chain is pp.BAD else chain
        if sender is not None and fee is not None and fee is not pp.BAD:
            sender = sender if isinstance(sender, str) else json.dumps(sender)
            status = pp.integer(obj.get("status"))
            key = (sender, chain, row["timestamp"].astimezone(timezone.utc).date())
            acc = spend.setdefault(key, [0, 0, Decimal(0)])
            acc[0] += 1
            acc[1] += int(status == 0)
            acc[2] += fee
        tx = obj.get("txHash")
        if isinstance(tx, str):
            idx = pp.integer(obj.get("logIndex"))
            idx = None if idx is pp.BAD else idx
            pos = (row["timestamp"], row["partition"], row["offset"], row["msg_id"])
            e = events.setdefault((tx, idx), [pos, 0])
            e[0] = min(e[0], pos)
            e[1] += 1
    got = {(r.from_address, r.chain_id, r.day): [r.logs, r.failed, r.gas_fee] for r in chain_log.gas_spend_daily(spark, odd_dir).collect()}
    assert got == spend
    got = {(r.tx_hash, r.log_index): [r.msg_id, r.copies] for r in chain_log.chain_log_unique(spark, odd_dir).collect()}
    assert got == {k: [v[0][3], v[1]] for k, v in events.items()}


def test_resent_bodies(spark, odd_dir):
    want: dict = {}
    for table in ["profit_msgs", "chain_log_msgs", "grid_msgs", "hoarding_msgs", "recharge_msgs", "withdraw_msgs", "transfer_msgs"]:
        for row in pp.load(odd_dir, table):
            if _obj(row) is None:
                continue
            key = (row["topic"], hashlib.sha256(row["value"].encode()).hexdigest())
            pos = (row["timestamp"], row["partition"], row["offset"], row["msg_id"])
            acc = want.setdefault(key, [pos, 0])
            acc[0] = min(acc[0], pos)
            acc[1] += 1
    expected = sorted((t, v[0][3], v[1]) for (t, _), v in want.items() if v[1] >= 2)
    got = sorted((r.topic, r.first_msg_id, r.sends) for r in quality.resent_bodies(spark, odd_dir).collect())
    assert got == expected


def test_reject_counts_add_up(spark, odd_dir):
    rows = quality.reject_counts(spark, odd_dir).collect()
    outcomes = pp.profit_outcomes(odd_dir)
    profit_rows = [r for r in rows if r.topic == "BI_PROFIT"]
    assert sum(r.messages for r in profit_rows) == len(outcomes)
    assert sum(r.filtered for r in profit_rows) == sum(1 for o in outcomes.values() if o[0] == "filtered")
    assert sum(r.rejected for r in profit_rows) == sum(1 for o in outcomes.values() if o[0] == "rejected")
    recharge = [r for r in rows if r.topic == "BI-RECHARGE"]
    assert sum(r.rejected for r in recharge) == len(pp.load(odd_dir, "recharge_msgs")) - len(pp.archived(odd_dir, "recharge_msgs"))
    assert all(r.rejected + r.filtered <= r.messages for r in rows)


def test_daily_profit_and_quantiles(spark, odd_dir):
    kept = [o for o in pp.profit_outcomes(odd_dir).values() if o[0] == "kept"]
    daily: dict = {}
    values: dict = {}
    for _, address, p, ts in kept:
        day = ts.astimezone(timezone.utc).date()
        acc = daily.setdefault((address, day), [Decimal(0), 0])
        acc[0] += p
        acc[1] += 1
        values.setdefault(day, []).append(float(p))
    got = {(r.address, r.day): [r.profit, r.messages] for r in profit.profit_daily_by_address(spark, odd_dir).collect()}
    assert got == daily
    for r in profit.profit_quantiles_daily(spark, odd_dir).collect():
        vals = sorted(values[r.day])
        n = len(vals)
        assert r.messages == n
        for q, got_value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(1, math.floor((q - 0.005) * n)), n) - 1
            hi = min(max(1, math.ceil((q + 0.005) * n)), n) - 1
            assert vals[lo] <= got_value <= vals[hi], (r.day, q)


def test_decode_hoarding_fields(spark, odd_dir):
    got = {r.msg_id: r for r in strategy.decode_hoarding(spark, odd_dir).collect()}
    for row in pp.load(odd_dir, "hoarding_msgs"):
        obj = _obj(row)
        if obj is None:
            assert row["msg_id"] not in got
            continue
        r = got[row["msg_id"]]
        for name in ("amount", "usdtFee", "profitAmount", "totalTradedAmount"):
            want = pp.amount(obj.get(name))
            assert getattr(r, name) == (None if want is pp.BAD else want), (row["msg_id"], name)
        trade = obj.get("tradeStatus")
        want = 0 if trade is None else pp.integer(trade)
        assert r.tradeStatus == (None if want is pp.BAD else want)
        created = pp.integer(obj.get("createdTime"))
        assert r.createdTime == (None if created is pp.BAD else created)


def test_durations_and_address_summary(spark, odd_dir):
    state = strategy.strategy_current_state(spark, odd_dir).collect()
    durations = {r.id: r for r in strategy.strategy_durations(spark, odd_dir).collect()}
    for s in state:
        if s.startTime is not None and s.endTime is not None:
            d = durations[s.id]
            assert s.startTime + timedelta(milliseconds=d.duration_ms) == s.endTime
        else:
            assert s.id not in durations
    summary = {r.address: r for r in strategy.address_strategy_summary(spark, odd_dir).collect()}
    for address, r in summary.items():
        mine = [s for s in state if s.address == address]
        assert r.grid == sum(1 for s in mine if s.type == 200)
        assert r.hoarding == sum(1 for s in mine if s.type == 100)
        assert r.open == sum(1 for s in mine if s.status != 300)
        assert r.ori == sum(Decimal(s.oriCoinAmount) for s in mine)
    assert sum(r.grid + r.hoarding for r in summary.values()) == len(state)


def test_field_catalog_counts_documents(spark, odd_dir):
    catalog = {(r.topic, r.field): r for r in archive.archive_field_catalog(spark, odd_dir).collect()}
    fields = archive.document_append(spark, odd_dir).groupBy("field").count().collect()
    assert sum(r.documents for r in catalog.values()) == sum(r["count"] for r in fields)
    for r in catalog.values():
        assert r.kinds == sorted(set(r.kinds))


def test_flexible_times_match_plain_python(spark, odd_dir):
    import re
    from datetime import datetime

    def instant(v):
        if isinstance(v, dict):
            try:
                parts = [int(v[k]) for k in ("year", "monthValue", "dayOfMonth", "hour", "minute", "second")]
                nano = int(v.get("nano") or 0)
                ts = datetime(*parts, tzinfo=timezone.utc) + timedelta(milliseconds=nano // 1_000_000)
            except (KeyError, TypeError, ValueError):
                return None
            return int(ts.timestamp() * 1000)
        if isinstance(v, Decimal) and v == v.to_integral_value() and "." not in str(v) and "E" not in str(v):
            return int(v)
        if isinstance(v, str):
            s = v.strip()
            if re.fullmatch(r"-?[0-9]+", s):
                return int(s)
            m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", v)
            if m:
                try:
                    return int(datetime(*map(int, m.groups()), tzinfo=timezone.utc).timestamp() * 1000)
                except ValueError:
                    return None
        return None

    want = {}
    for row in pp.load(odd_dir, "grid_msgs"):
        obj = _obj(row)
        if obj is not None:
            want[row["msg_id"]] = tuple(instant(obj.get(k)) for k in ("createdAt", "endTime", "updatedAt"))
    got = strategy.flexible_times(spark, odd_dir).select(
        "msg_id", F.unix_millis("created_at").alias("c"), F.unix_millis("end_time").alias("e"), F.unix_millis("updated_at").alias("u")
    ).collect()
    assert {r.msg_id: (r.c, r.e, r.u) for r in got} == want
