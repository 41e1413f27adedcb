"""Chain-log routing, archives and data-quality reports."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerflow.plans import archive, chain_log, quality
from tests import plain_python as pp


def test_extract_fields_and_gas_filter(spark, odd_dir):
    want = pp.chain_logs(odd_dir)
    got = {r.msg_id: r for r in chain_log.extract_fields(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for msg_id, w in want.items():
        assert got[msg_id].function == w["function"], msg_id
        assert got[msg_id].gas_fee == w["gas_fee"], msg_id
    alerts = {r.msg_id: r.value for r in chain_log.gas_filter(spark, odd_dir).collect()}
    assert alerts == {m: w["value"] for m, w in want.items() if w["forwarded"]}


def test_publish_raw_forwards_bodies_unchanged(spark, odd_dir):
    sent = sorted(r.value for r in chain_log.publish_raw(spark, odd_dir).collect())
    selected = sorted(r.value for r in chain_log.gas_filter(spark, odd_dir).collect())
    assert sent == selected


def test_archives_split_objects_from_the_rest(spark, odd_dir):
    for table, fn in (("recharge_msgs", archive.recharge_archive), ("withdraw_msgs", archive.withdraw_archive), ("transfer_msgs", archive.transfer_archive)):
        got = {r.msg_id: r.value for r in fn(spark, odd_dir).collect()}
        assert set(got) == pp.archived(odd_dir, table)
        raw = {r["msg_id"]: r["value"] for r in pp.load(odd_dir, table)}
        assert all(raw[m] == v for m, v in got.items())
    routed = {r.msg_id for r in chain_log.chain_log_routing(spark, odd_dir).collect()}
    assert routed == pp.archived(odd_dir, "chain_log_msgs")


def test_every_message_is_accepted_rejected_or_filtered_once(spark, odd_dir):
    outcomes = archive.message_outcomes(spark, odd_dir)
    per_msg = outcomes.groupBy("topic", "msg_id").count().filter("count > 1").count()
    assert per_msg == 0
    rejected = {r.msg_id for r in quality.reject_routing(spark, odd_dir).collect()}
    flagged = {r.msg_id for r in outcomes.filter("outcome = 'rejected'").collect()}
    assert rejected == flagged
    for table in ("profit_msgs", "recharge_msgs", "grid_msgs", "hoarding_msgs"):
        assert outcomes.filter(F.col("topic") == pp.load(odd_dir, table)[0]["topic"]).count() == len(pp.load(odd_dir, table))


def test_document_fields_readable_by_name(spark, odd_dir):
    import json

    fields = archive.document_append(spark, odd_dir).collect()
    got: dict = {}
    for r in fields:
        got.setdefault(r.msg_id, {})[r.field] = r.kind
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    for table in ("recharge_msgs", "withdraw_msgs", "transfer_msgs", "chain_log_msgs"):
        for row in pp.load(odd_dir, table):
            ok, obj = pp.parse(row["value"])
            if not ok:
                continue
            pairs = json.loads(row["value"], object_pairs_hook=lambda p: p)
            if len({k for k, _ in pairs}) != len(pairs):
                continue
            want = {k: kinds.get(type(v), "number") for k, v in obj.items()}
            assert got.get(row["msg_id"], {}) == want, row["msg_id"]


def test_redelivered_and_gaps(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/profit_msgs.parquet").to_pylist()
    counts: dict = {}
    for r in rows:
        counts[r["msg_id"]] = counts.get(r["msg_id"], 0) + 1
    got = {r.msg_id: r.copies for r in quality.redelivered_messages(spark, odd_dir).filter("topic = 'BI_PROFIT'").collect()}
    assert got == {m: n for m, n in counts.items() if n > 1}
    offsets: dict = {}
    for r in rows:
        offsets.setdefault(r["partition"], set()).add(r["offset"])
    gaps = quality.offset_gaps(spark, odd_dir).filter("topic = 'BI_PROFIT'").collect()
    missing: dict = {}
    for g in gaps:
        assert g.first_missing <= g.last_missing
        missing[g.partition] = missing.get(g.partition, 0) + g.last_missing - g.first_missing + 1
    for p, present in offsets.items():
        assert len(present) + missing.get(p, 0) == max(present) - min(present) + 1


def test_late_rows_lag_behind_earlier_offsets(spark, odd_dir):
    rows = pp.load(odd_dir, "grid_msgs")
    lead: dict = {}
    want = set()
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        best = lead.get(r["partition"])
        if best is not None and (best - r["timestamp"]).total_seconds() * 1000 > 60_000:
            want.add(r["msg_id"])
        lead[r["partition"]] = r["timestamp"] if best is None else max(best, r["timestamp"])
    got = {r.msg_id for r in quality.late_rows(spark, odd_dir).filter("topic = 'BI_GRID'").collect()}
    assert got == want
