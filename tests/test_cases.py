"""Hand-worked cases on small tables the tests build themselves.

All addresses, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans import chain_log, profit, strategy
from ledgerflow.sources.topics import ENVELOPE

T0 = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)
ADDRESS = "0x" + "ab" * 20

# The grid snapshot a producer sends, reduced to the fields the job reads.
GRID_SAMPLE = {
    "id": 7300000000000000042, "address": ADDRESS, "coin": "USDT", "goods": "SOL",
    "coinFee": "@0", "goodsFee": "@0.00000731904466102", "oriAmount": "@3E+2", "coinAmount": "@7E+1",
    "profitCoin": "@0", "extractedCoin": "@0", "status": 300, "endTime": None,
    "createdAt": {"year": 2024, "monthValue": 11, "dayOfMonth": 5, "hour": 17, "minute": 8, "second": 26,
                  "nano": 0, "dayOfYear": 310, "month": "NOVEMBER", "dayOfWeek": "TUESDAY",
                  "chronology": {"calendarType": "iso8601", "id": "ISO"}},
}


def body(fields: dict) -> str:
    """JSON text where a string value starting with '@' is written as a bare number."""
    text = json.dumps(fields, separators=(",", ":"))
    for k, v in fields.items():
        if isinstance(v, str) and v.startswith("@"):
            text = text.replace(json.dumps(k) + ":" + json.dumps(v), json.dumps(k) + ":" + v[1:])
    return text


def write_topic(spark, folder: str, table: str, topic: str, bodies: list, start: datetime = T0, step=timedelta(seconds=1)):
    rows = []
    for i, b in enumerate(bodies):
        ts = b[1] if isinstance(b, tuple) else start + i * step
        value = b[0] if isinstance(b, tuple) else b
        rows.append((f"{table}-{i:04d}", topic, 0, i + 1, ts, None, value))
    spark.createDataFrame(rows, ENVELOPE).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))


def grid_case(spark, scratch, **changes):
    sample = {**GRID_SAMPLE, **changes}
    sample = {k: v for k, v in sample.items() if v != "<absent>"}
    write_topic(spark, scratch, "grid_msgs", "BI_GRID", [body(sample)])
    return strategy.normalize_grid(spark, scratch).collect()


def test_grid_sample(spark, scratch):
    [r] = grid_case(spark, scratch)
    assert r.id == "200_7300000000000000042"
    assert (r.type, r.addressType, r.status) == (200, 100, 300)
    assert (r.oriCoinAmount, r.aviCoinAmount, r.unsoldCoinAmount, r.cumulativeUsageAmount) == ("300", "0", "70", "230")
    assert r.fees == {"USDT": "0", "SOL": "0.00000731904466102"}
    assert r.endTime is None


def test_grid_differences_keep_the_largest_scale(spark, scratch):
    [r] = grid_case(spark, scratch, profitCoin="@1.50", extractedCoin="@2")
    assert (r.aviCoinAmount, r.unsoldCoinAmount, r.cumulativeUsageAmount) == ("-0.50", "68.50", "231.50")
    [r] = grid_case(spark, scratch, profitCoin="@0.000000000000000001")
    assert (r.unsoldCoinAmount, r.cumulativeUsageAmount) == ("69.999999999999999999", "230.000000000000000001")


def test_grid_goods_equal_to_coin_overwrites_the_fee(spark, scratch):
    [r] = grid_case(spark, scratch, goods="USDT")
    assert r.fees == {"USDT": "0.00000731904466102"}


def test_grid_start_time_in_three_forms(spark, scratch):
    want = datetime(2024, 11, 5, 17, 8, 26, tzinfo=timezone.utc)
    for created in (GRID_SAMPLE["createdAt"], 1730826506000, "1730826506000", "2024-11-05 17:08:26"):
        write_topic(spark, scratch, "grid_msgs", "BI_GRID", [body({**GRID_SAMPLE, "createdAt": created})])
        [r] = strategy.flexible_times(spark, scratch).select(F.unix_millis("created_at").alias("ms")).collect()
        assert r.ms == int(want.timestamp() * 1000)


def test_grid_missing_id_and_rejections(spark, scratch):
    [r] = grid_case(spark, scratch, id="<absent>")
    assert r.id == "200_null"
    assert grid_case(spark, scratch, coinFee="<absent>") == []
    assert grid_case(spark, scratch, coin="<absent>") == []
    assert grid_case(spark, scratch, oriAmount="@1E+19") == []


def test_hoarding_case(spark, scratch):
    snapshot = {
        "id": "7", "address": "0xaa", "status": 100, "createdTime": 1704067200123, "amount": "@1000.00",
        "remainAmount": "@250.500", "notTradedAmount": "@0.00", "profitAmount": "@-12.340", "goodsO": "BTC",
        "goodsOFee": "@0.00000010", "goodsT": "ETH", "goodsTFee": "@0.0020", "usdtFee": "@0.30", "addressType": 200,
    }
    write_topic(spark, scratch, "hoarding_msgs", "BI-HOARDING", [body(snapshot), body({**snapshot, "goodsT": "USDT"})])
    rows = strategy.normalize_hoarding(spark, scratch).orderBy("msg_id").collect()
    r = rows[0]
    assert (r.id, r.type, r.addressType, r.status) == ("100_7", 100, 100, 100)
    assert (r.oriCoinAmount, r.aviCoinAmount, r.unsoldCoinAmount, r.cumulativeUsageAmount) == ("1000", "250.5", "0", "-12.34")
    assert r.fees == {"BTC": "0.00000010", "ETH": "0.0020", "USDT": "0.30"}
    assert r.endTime is None
    [t] = strategy.epoch_times(spark, scratch).orderBy("msg_id").select(F.unix_millis("startTime").alias("ms")).limit(1).collect()
    assert t.ms == 1704067200123
    assert rows[1].fees == {"BTC": "0.00000010", "USDT": "0.30"}
    decoded = strategy.decode_hoarding(spark, scratch).orderBy("msg_id").first()
    assert decoded.tradeStatus == 0 and decoded.addressType == 200


def test_profit_events(spark, scratch):
    bodies = [
        '{"address":"A","profit":"2.50"}', '{"address":"","profit":0}', '{"profit":1}',
        '{"address":"A","profit":null}', "null", '{"address":"A","profit":"abc"}', "{bad",
    ]
    write_topic(spark, scratch, "profit_msgs", "BI_PROFIT", bodies)
    kept = sorted((r.address, r.profit) for r in profit.profit_extract(spark, scratch).collect())
    assert kept == [("", Decimal(0)), ("A", Decimal("2.5"))]
    counts = {r.outcome: r.messages for r in profit.profit_outcome_counts(spark, scratch).collect()}
    assert counts == {"kept": 2, "filtered": 3, "rejected": 2}


def test_sliding_windows_keep_zero_sums(spark, scratch):
    events = [
        ('{"address":"A","profit":0.1}', T0 + timedelta(seconds=30)),
        ('{"address":"A","profit":0.2}', T0 + timedelta(minutes=1)),
        ('{"address":"A","profit":-0.2}', T0 + timedelta(minutes=10)),
    ]
    write_topic(spark, scratch, "profit_msgs", "BI_PROFIT", events)
    rows = profit.sliding_profit(spark, scratch).select(
        ((F.unix_seconds("window_start") - int(T0.timestamp())) / 60).cast("int").alias("m"), "profit"
    ).collect()
    got = {r.m: r.profit for r in rows}
    want = {-9: Decimal("0.1"), **{m: Decimal("0.3") for m in range(-8, 1)}, 1: Decimal(0), **{m: Decimal("-0.2") for m in range(2, 11)}}
    assert got == want


def test_whole_record_replacement(spark, scratch):
    base = {**GRID_SAMPLE, "id": 7}
    first = body({**base, "status": 100, "endTime": 1730826506000, "goods": "BTC"})
    third = body({**base, "status": 300, "endTime": None, "goods": "ETH"})
    write_topic(spark, scratch, "grid_msgs", "BI_GRID", [first, third, first])
    hoard = {"id": "7", "createdTime": 1704067200123, "amount": 1, "remainAmount": 1, "notTradedAmount": 1,
             "profitAmount": 1, "goodsO": "BTC", "goodsOFee": 1, "goodsT": "ETH", "goodsTFee": 1, "usdtFee": 1}
    write_topic(spark, scratch, "hoarding_msgs", "BI-HOARDING", [json.dumps(hoard)])
    # The repeated first snapshot lands later, so it wins: the state follows position, not content.
    state = {r.id: r for r in strategy.strategy_current_state(spark, scratch).collect()}
    assert set(state) == {"200_7", "100_7"}
    assert state["200_7"].status == 100 and state["200_7"].fees == {"USDT": "0", "BTC": "0.00000731904466102"}
    write_topic(spark, scratch, "grid_msgs", "BI_GRID", [first, third])
    state = {r.id: r for r in strategy.strategy_current_state(spark, scratch).collect()}
    assert state["200_7"].status == 300 and state["200_7"].endTime is None
    assert state["200_7"].fees == {"USDT": "0", "ETH": "0.00000731904466102"}


def test_chain_log_routing_codes(spark, scratch):
    bodies = [json.dumps({"function": c, "txHash": f"0x{i}"}) for i, c in enumerate([600, 700, 1000, 1200, 1300, "1200", 1200.9, 1100, None])]
    bodies += [json.dumps({"txHash": "0xabsent"}), "{bad"]
    write_topic(spark, scratch, "chain_log_msgs", "BI_CHAIN_LOG", bodies)
    forwarded = {json.loads(r.value)["txHash"] for r in chain_log.gas_filter(spark, scratch).collect()}
    assert forwarded == {"0x0", "0x1", "0x2", "0x3", "0x4", "0x5", "0x6"}
    codes = {r.tx_hash: r.function for r in chain_log.extract_fields(spark, scratch).collect()}
    assert codes["0x6"] == 1200 and codes["0x8"] == 0 and codes["0xabsent"] == 0
    assert chain_log.chain_log_routing(spark, scratch).count() == 10


def test_archive_documents_and_landing(spark, scratch):
    from ledgerflow.operators.archive import document_fields, with_document
    from ledgerflow.plans import archive

    same = '{"address":"A","amount":1.50,"meta":{"tags":["x"]}}'
    bodies = [same, same, '{"a.b":1,"$x":2}', "{}", "null", "[1]", '{"a":1']
    write_topic(spark, scratch, "recharge_msgs", "BI-RECHARGE", bodies)
    stored = archive.recharge_archive(spark, scratch).orderBy("offset").collect()
    assert [r.value for r in stored] == [same, same, '{"a.b":1,"$x":2}', "{}"]
    odd = with_document(archive.recharge_archive(spark, scratch).filter("offset = 3"))
    row = odd.selectExpr("variant_get(doc, '$[\"a.b\"]', 'int') AS ab", "variant_get(doc, '$[\"$x\"]', 'int') AS x").first()
    assert (row.ab, row.x) == (1, 2)
    listed = document_fields(archive.recharge_archive(spark, scratch)).collect()
    fields = sorted((r.field, r.kind) for r in listed if r.msg_id.endswith("0002"))
    assert fields == [("$x", "number"), ("a.b", "number")]
    landed = {r.msg_id: r.radmon for r in archive.raw_landing(spark, scratch, "recharge_msgs").collect()}
    assert sorted(landed.values()) == sorted(bodies)


def test_nested_key_of_the_same_name_is_ignored(spark, scratch):
    # The date object carries its own "id"; here it is written before the snapshot's id.
    sample = {k: v for k, v in GRID_SAMPLE.items() if k != "id"}
    text = body({"createdAt": GRID_SAMPLE["createdAt"], **sample, "id": 42})
    write_topic(spark, scratch, "grid_msgs", "BI_GRID", [text])
    [r] = strategy.normalize_grid(spark, scratch).collect()
    assert r.id == "200_42"


def _parsed(spark, body: str, fields: dict):
    from ledgerflow.functions.json_values import parse_fields

    return parse_fields(spark.createDataFrame([(body,)], "value string"), fields).first()


def test_only_top_level_fields_count(spark):
    nested = '{"x":{"profit":null,"fee":9.9000,"n":"7"},"l":[{"fee":1}],"fee":1.50,"n":3}'
    row = _parsed(spark, nested, {"profit": "amount", "fee": "amount", "n": "text"})
    assert (row["profit__state"], row["fee__state"], row["fee__scale"], row["n"]) == ("missing", "ok", 2, None)
    row = _parsed(spark, '{"t":"a { \\" [","fee":{"a":1},"n":1199.9999999999999999999,"s":1.50}', {"fee": "amount", "n": "int", "s": "string"})
    assert (row["fee__state"], row["n"], row["s"]) == ("bad", 1199, "1.50")


def test_only_whole_json_objects_are_objects(spark):
    good = ['{}', ' {"a":1}\n', '{"a":1,"a":2,"b":3}', '{"a":{"b":[{}]}}']
    bad = ['{"a":1} junk', "{'a':1}", '{"a":1}],"b":[{"a":1}', '{"a":1}],0] junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":NaN}', "[{}]", "null", "", '{"a":1']
    assert [_parsed(spark, body, {"a": "int"})["is_object"] for body in good + bad] == [True] * len(good) + [False] * len(bad)


def test_very_long_strings_are_read(spark):
    text = '\\"x' * 100_000  # made-up text full of escaped quotes
    for kind in ("amount", "int", "text", "string"):
        row = _parsed(spark, f'{{"a":"{text}","b":2.50,"c":{{"d":"{text}"}}}}', {"a": kind, "b": "amount"})
        assert row["b__scale"] == 2 and row["is_object"]


def test_fields_are_told_apart_at_any_depth(spark):
    # Made-up bodies whose nested objects repeat the names of top-level fields.
    deep = '{"x":[' * 200 + '{"function":5,"profit":1,"orderNo":7}' + "]}" * 200
    assert _parsed(spark, f'{{"function":1200,"d":{deep}}}', {"function": "int"})["function"] == 1200
    assert _parsed(spark, f'{{"d":{deep},"profit":null}}', {"profit": "amount"})["profit__state"] == "missing"
    assert _parsed(spark, f'{{"orderNo":"A-1","d":{deep}}}', {"orderNo": "text"})["orderNo"] == "A-1"


def test_field_names_may_hold_escapes(spark):
    row = _parsed(spark, '{"ori\\u0041mount":1.50,"\\u006frderNo":"A-1"}', {"oriAmount": "amount", "orderNo": "text"})
    assert (row["oriAmount__scale"], row["orderNo"]) == (2, "A-1")


def test_numbers_of_every_form(spark):
    amounts = {
        "-12.34e1": ("-123.4", 1), '".5"': ("0.5", 1), "1E+2": ("100", -2), "100E-20": ("1E-18", 20), "0E-30": ("0", 30),
        "1E+999999999": None, "2E-999999999": None, '"1,5"': None, '" 2 "': None, "true": None, "[1]": None, '{"1":0}': None, '""': None,
    }
    for text, want in amounts.items():
        row = _parsed(spark, f'{{"a":{text}}}', {"a": "amount"})
        assert (row["a"], row.asDict().get("a__scale")) == (Decimal(want[0]), want[1]) if want else (row["a"], row["a__state"]) == (None, "bad"), text
    integers = {"-12.34e1": -123, "-12.34e-2": 0, "12.9999999999999999999999e2": 1299, '"007"': 7, '".5"': 0, "9223372036854775808": None, "1E+400": None}
    for text, whole in integers.items():
        assert _parsed(spark, f'{{"a":{text}}}', {"a": "long"})["a"] == whole, text


def test_nested_values_keep_their_text(spark):
    nested = '{"b":1.50,"a":[2,"x{\\"5\\":0}"]}'
    assert _parsed(spark, f'{{"address":{nested}}}', {"address": "string"})["address"] == nested


def test_only_whole_objects_are_listed_as_resent(spark, scratch):
    from ledgerflow.operators.quality import resent_object_bodies

    write_topic(spark, scratch, "profit_msgs", "BI_PROFIT", ['{"a":1}'] * 2 + ['{"a":1} junk'] * 2 + ["{'a':1}"] * 2)
    assert [r.sends for r in resent_object_bodies(spark.read.parquet(os.path.join(scratch, "profit_msgs.parquet"))).collect()] == [2]


def test_resent_bodies_with_copies_nulls_and_equal_texts_in_two_topics(spark):
    from ledgerflow.operators.quality import resent_object_bodies

    # Made-up messages: (msg_id, topic, offset, value).
    rows = [
        ("b", "X", 2, "{}"), ("a", "X", 3, "{}"), ("a", "X", 3, "{}"),  # the last one is a copy
        ("c", "Y", 1, "{}"), ("c", "Y", 1, "{}"),  # one message only
        ("d", None, 1, '{"k":"é"}'), ("e", None, 0, '{"k":"é"}'), ("f", None, 4, '{"k": "é"}'),
        ("g", "Y", 5, None), ("h", "Y", 6, None), ("i", "Y", 7, ""), ("j", "Y", 8, ""),
    ]
    messages = spark.createDataFrame(rows, "msg_id string, topic string, offset long, value string").selectExpr(
        "*", "0 AS partition", "CAST(NULL AS timestamp) AS timestamp", "CAST(NULL AS string) AS key")
    assert {tuple(r) for r in resent_object_bodies(messages).collect()} == {("X", "b", 2), (None, "e", 2)}
