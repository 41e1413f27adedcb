"""A deliberately simple, row-at-a-time Python reading of the topic tables.

It shares no code with the library: bodies are parsed with :mod:`json` into
:class:`decimal.Decimal` values, which keep both the exact value and the
written scale. Tests compare the Spark jobs against it on small tables.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone
import decimal
from decimal import Decimal

import pyarrow.parquet as pq

# Enough digits that no amount, difference or sum here is ever rounded.
decimal.getcontext().prec = 100

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
BAD = object()
LIMIT = Decimal(10) ** 18
GAS_CODES = {600, 700, 1000, 1200, 1300}


def load(tables_dir: str, table: str) -> list[dict]:
    """Distinct messages (first row of each msg_id)."""
    rows = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["msg_id"] not in seen:
            seen.add(r["msg_id"])
            out.append(r)
    return out


def parse(value):
    """(is_object, parsed) for a body; parsed is None when not JSON."""
    if value is None:
        return False, None
    try:
        obj = json.loads(value, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return False, None
    return isinstance(obj, dict), obj


def number(v):
    """Decimal for a JSON number or strict numeric string, None for absent/null, BAD otherwise."""
    if v is None:
        return None
    if isinstance(v, bool):
        return BAD
    if isinstance(v, Decimal):
        return v
    if isinstance(v, str) and v and set(v) <= set("0123456789+-.eE"):
        try:
            return Decimal(v)
        except decimal.InvalidOperation:
            return BAD
    return BAD


def amount(v):
    """Exact decimal within 18 integer and 18 fraction digits, None if absent/null, BAD otherwise."""
    d = number(v)
    if d is None or d is BAD:
        return d
    if not d.is_finite() or abs(d) >= LIMIT or d != d.quantize(Decimal(1).scaleb(-18)):
        return BAD
    return d


def integer(v):
    """Integer part toward zero of a number or strict numeric string."""
    d = number(v)
    if d is None or d is BAD:
        return d
    return int(d)


def plain(d: Decimal) -> str:
    return format(d, "f")


def stripped(d: Decimal) -> str:
    return format(d.normalize(), "f") if d != 0 else "0"


def millis(ts: datetime) -> int:
    return int((ts - EPOCH) / timedelta(milliseconds=1))


# ------------------------------------------------------------- profit


def profit_outcomes(tables_dir: str) -> dict[str, tuple]:
    """msg_id -> (outcome, address, profit)."""
    out = {}
    for r in load(tables_dir, "profit_msgs"):
        v = r["value"]
        ok, obj = parse(v)
        if v is None or (obj is None and v.strip() == "null"):
            out[r["msg_id"]] = ("filtered", None, None)
            continue
        if not ok:
            out[r["msg_id"]] = ("rejected", None, None)
            continue
        address = obj.get("address")
        if address is None:
            out[r["msg_id"]] = ("filtered", None, None)
            continue
        p = amount(obj.get("profit"))
        if p is None:
            out[r["msg_id"]] = ("filtered", None, None)
        elif p is BAD:
            out[r["msg_id"]] = ("rejected", None, None)
        else:
            if not isinstance(address, str):
                address = json.dumps(address)
            out[r["msg_id"]] = ("kept", address, p, r["timestamp"])
    return out


def window_sums(tables_dir: str) -> dict[tuple, Decimal]:
    """(address, window start ms) -> exact sum over 10-minute windows sliding by a minute."""
    sums: dict[tuple, Decimal] = defaultdict(Decimal)
    for outcome in profit_outcomes(tables_dir).values():
        if outcome[0] != "kept":
            continue
        _, address, p, ts = outcome
        minute = millis(ts) // 60_000 * 60_000
        for i in range(10):
            sums[(address, minute - i * 60_000)] += p
    return dict(sums)


# ---------------------------------------------------------- chain logs


def chain_logs(tables_dir: str) -> dict[str, dict]:
    """msg_id -> typed fields of every JSON-object chain log."""
    out = {}
    for r in load(tables_dir, "chain_log_msgs"):
        ok, obj = parse(r["value"])
        if not ok:
            continue
        f = obj.get("function")
        code = 0 if f is None else integer(f)
        code = None if code is BAD or (code is not None and not -(2**31) <= code < 2**31) else code
        fee = amount(obj.get("gasFee"))
        out[r["msg_id"]] = {
            "function": code,
            "gas_fee": None if fee is BAD else fee,
            "forwarded": code in GAS_CODES,
            "value": r["value"],
        }
    return out


# ------------------------------------------------------------ archives


def archived(tables_dir: str, table: str) -> set[str]:
    return {r["msg_id"] for r in load(tables_dir, table) if parse(r["value"])[0]}


# ---------------------------------------------------------- strategies


def hoarding_records(tables_dir: str) -> dict[str, dict]:
    """msg_id -> normalised record of every accepted coin-accumulation snapshot."""
    out = {}
    for r in load(tables_dir, "hoarding_msgs"):
        ok, obj = parse(r["value"])
        if not ok:
            continue
        created = integer(obj.get("createdTime"))
        amounts = {k: amount(obj.get(k)) for k in ("amount", "remainAmount", "notTradedAmount", "profitAmount", "goodsOFee", "goodsTFee", "usdtFee")}
        if created is None or created is BAD or any(a is None or a is BAD for a in amounts.values()):
            continue
        go, gt = obj.get("goodsO"), obj.get("goodsT")
        if go is None or gt is None:
            continue
        ident = obj.get("id")
        ident = "null" if ident is None else (ident if isinstance(ident, str) else json.dumps(ident) if not isinstance(ident, Decimal) else str(ident))
        fees = {}
        for coin, fee in ((go, amounts["goodsOFee"]), (gt, amounts["goodsTFee"]), ("USDT", amounts["usdtFee"])):
            fees[coin if isinstance(coin, str) else json.dumps(coin)] = plain(fee)
        end = integer(obj.get("endTime"))
        status = integer(obj.get("status"))
        out[r["msg_id"]] = {
            "id": "100_" + ident,
            "status": None if status is BAD or (status is not None and not -(2**31) <= status < 2**31) else status,
            "start_ms": created,
            "end_ms": None if end is BAD else end,
            "ori": stripped(amounts["amount"]),
            "avi": stripped(amounts["remainAmount"]),
            "unsold": stripped(amounts["notTradedAmount"]),
            "used": stripped(amounts["profitAmount"]),
            "fees": fees,
            "position": (r["timestamp"], r["partition"], r["offset"]),
        }
    return out


def grid_records(tables_dir: str) -> dict[str, dict]:
    """msg_id -> normalised record of every accepted grid snapshot."""
    out = {}
    for r in load(tables_dir, "grid_msgs"):
        ok, obj = parse(r["value"])
        if not ok:
            continue
        coin, goods = obj.get("coin"), obj.get("goods")
        if coin is None or goods is None:
            continue
        names = ("oriAmount", "coinAmount", "profitCoin", "extractedCoin", "coinFee", "goodsFee")
        a = {k: amount(obj.get(k)) for k in names}
        if any(v is None or v is BAD for v in a.values()):
            continue
        ident = integer(obj.get("id"))
        status = integer(obj.get("status"))
        fees = {}
        for c, fee in ((coin, a["coinFee"]), (goods, a["goodsFee"])):
            fees[c if isinstance(c, str) else json.dumps(c)] = plain(fee)
        out[r["msg_id"]] = {
            "id": "200_" + ("null" if ident is None or ident is BAD else str(ident)),
            "status": None if status is BAD or (status is not None and not -(2**31) <= status < 2**31) else status,
            "ori": plain(a["oriAmount"]),
            "avi": plain(a["profitCoin"] - a["extractedCoin"]),
            "unsold": plain(a["coinAmount"] - a["profitCoin"]),
            "used": plain(a["oriAmount"] - (a["coinAmount"] - a["profitCoin"])),
            "fees": fees,
            "position": (r["timestamp"], r["partition"], r["offset"]),
        }
    return out


def latest(records: dict[str, dict]) -> dict[str, dict]:
    """id -> record with the greatest position."""
    best: dict[str, dict] = {}
    for rec in records.values():
        cur = best.get(rec["id"])
        if cur is None or rec["position"] > cur["position"]:
            best[rec["id"]] = rec
    return best


# -------------------------------------------------------------- wallets

ORDER_NUMBER = {"recharge_msgs": "orderNo", "withdraw_msgs": "orderNo", "transfer_msgs": "transferNo"}
PARTY = {"recharge_msgs": "address", "withdraw_msgs": "address", "transfer_msgs": "fromAddress"}


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def wallet_orders(tables_dir: str, table: str) -> dict[str, dict]:
    """order number -> first valid message of the order."""
    best: dict[str, dict] = {}
    for r in load(tables_dir, table):
        ok, obj = parse(r["value"])
        if not ok:
            continue
        number = obj.get(ORDER_NUMBER[table])
        a = amount(obj.get("amount"))
        if not isinstance(number, str) or a is None or a is BAD:
            continue
        party = obj.get(PARTY[table])
        order = {
            "position": (r["timestamp"], r["partition"], r["offset"]),
            "timestamp": r["timestamp"],
            "party": party if isinstance(party, str) else None,
            "coin": _text(obj.get("coin")),
            "status": _text(obj.get("status")),
            "amount": a,
        }
        if number not in best or order["position"] < best[number]["position"]:
            best[number] = order
    return best


def components(edges: list[tuple[str, str]]) -> dict[str, tuple[str, int]]:
    """node -> (smallest node of its component, component size), by union-find."""
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (smallest, len(members))
    return out
