"""Streaming jobs: replay a topic in two runs (a restart from the checkpoint
in between) and compare with the batch queries over the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow.plans import archive, chain_log, strategy
from ledgerflow.sources.topics import ENVELOPE
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sinks import latest_batch, read_table


def _split_topic(spark, tables_dir: str, table: str, folder: str) -> list[str]:
    """Write a topic table as two files, earlier and later rows in time, and return their paths."""
    df = spark.read.schema(ENVELOPE).parquet(os.path.join(tables_dir, f"{table}.parquet"))
    cut = df.select(F.percentile(F.unix_micros("timestamp"), 0.5).cast("long")).first()[0]
    paths = []
    for i, part in enumerate((df.filter(F.unix_micros("timestamp") <= cut), df.filter(F.unix_micros("timestamp") > cut))):
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _replay(spark, parts: list[str], source: str, start_job) -> None:
    """Move the parts into the watched folder one run at a time, then run once more with nothing new."""
    os.makedirs(source)
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        start_job().awaitTermination()
    start_job().awaitTermination()


def test_archive_job_restarts_without_duplicates(spark, odd_dir, scratch):
    # The later half arrives first, and again at the end.
    early, late = _split_topic(spark, odd_dir, "recharge_msgs", os.path.join(scratch, "parts"))
    again = os.path.join(scratch, "parts", "again")
    spark.read.parquet(late).write.parquet(again)
    parts = [late, early, again]
    out, rejects, ckpt = (os.path.join(scratch, n) for n in ("archive", "rejects", "ckpt"))
    source = os.path.join(scratch, "topic")
    _replay(spark, parts, source, lambda: jobs.archive_job(spark, source, out, rejects, ckpt))
    got = read_table(spark, out)
    batch = archive.recharge_archive(spark, odd_dir)
    assert sorted(got.select(*batch.columns).collect()) == sorted(batch.collect())
    doc_fields = got.select(F.variant_get("doc", "$.orderNo", "string").alias("o"), F.get_json_object("value", "$.orderNo").alias("t"))
    assert doc_fields.filter("o <=> t").count() == got.count()
    rejected = read_table(spark, rejects).count()
    total = spark.read.parquet(os.path.join(odd_dir, "recharge_msgs.parquet")).select("msg_id").distinct().count()
    assert got.count() + rejected == total


def test_chain_log_job_archives_and_forwards(spark, odd_dir, scratch):
    parts = _split_topic(spark, odd_dir, "chain_log_msgs", os.path.join(scratch, "parts"))
    paths = {n: os.path.join(scratch, n) for n in ("archive", "rejects", "alerts", "ckpt")}
    source = os.path.join(scratch, "topic")
    _replay(spark, parts[::-1], source, lambda: jobs.chain_log_job(spark, source, paths["archive"], paths["rejects"], paths["alerts"], paths["ckpt"]))
    archived = read_table(spark, paths["archive"]).select("msg_id").collect()
    assert sorted(archived) == sorted(chain_log.chain_log_routing(spark, odd_dir).select("msg_id").collect())
    alerts = sorted(r.value for r in read_table(spark, paths["alerts"]).collect())
    assert alerts == sorted(r.value for r in chain_log.publish_raw(spark, odd_dir).collect())


def test_strategy_job_state_equals_batch_state(spark, odd_dir, scratch):
    sources, all_parts = {}, {}
    for kind, table in (("grid", "grid_msgs"), ("hoarding", "hoarding_msgs")):
        all_parts[kind] = _split_topic(spark, odd_dir, table, os.path.join(scratch, f"parts-{kind}"))
        sources[kind] = os.path.join(scratch, f"topic-{kind}")
        os.makedirs(sources[kind])
    log, state, rejects, ckpt = (os.path.join(scratch, n) for n in ("log", "state", "rejects", "ckpt"))
    for i in range(3):
        for kind, parts in all_parts.items():
            if i < len(parts):
                for name in os.listdir(parts[i]):
                    if name.endswith(".parquet"):
                        os.rename(os.path.join(parts[i], name), os.path.join(sources[kind], f"{i}-{name}"))
        jobs.strategy_job(spark, sources, log, state, rejects, ckpt, compact_every=2).awaitTermination()
    got = jobs.read_strategy_state(spark, (log, state)).select("id", "status", "oriCoinAmount", F.map_entries("fees").alias("f"))
    want = strategy.strategy_current_state(spark, odd_dir).select("id", "status", "oriCoinAmount", F.map_entries("fees").alias("f"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert read_table(spark, log).count() == strategy.strategy_change_log(spark, odd_dir).count()


def test_profit_job_publishes_each_closed_window_once(spark, odd_dir, scratch):
    from datetime import timedelta

    from ledgerflow.plans import profit

    parts = _split_topic(spark, odd_dir, "profit_msgs", os.path.join(scratch, "parts"))
    last = spark.read.parquet(os.path.join(odd_dir, "profit_msgs.parquet")).agg(F.max("timestamp")).first()[0]
    # A made-up closing message, a day after the last one, moves the watermark past every window.
    closing = os.path.join(scratch, "parts", "part2")
    spark.createDataFrame(
        [("closing-message", "BI_PROFIT", 0, 10**12, last + timedelta(days=1), None, None)], ENVELOPE
    ).coalesce(1).write.parquet(closing)
    tables = _profit_tables(scratch)
    source = os.path.join(scratch, "topic")
    _replay(spark, parts + [closing], source, lambda: jobs.profit_job(spark, source, tables, os.path.join(scratch, "ckpt")))
    got = sorted(spark.read.parquet(tables.alerts).select("value").collect())
    want = sorted(profit.publish_json(spark, odd_dir).select("value").collect())
    assert len(got) == len(want)
    assert got == want
    assert spark.read.parquet(tables.late).count() == 0
    assert spark.read.parquet(tables.rejects).count() == profit.profit_outcome_counts(spark, odd_dir).filter("outcome = 'rejected'").first().messages


def test_profit_job_keeps_rows_that_missed_a_window(spark, odd_dir, scratch):
    from ledgerflow.plans import profit

    # The later half comes first, so the earlier half misses windows already published.
    early, late = _split_topic(spark, odd_dir, "profit_msgs", os.path.join(scratch, "parts"))
    kept = profit.profit_extract(spark, odd_dir).select("msg_id")
    closed = spark.read.parquet(late).agg(F.max("timestamp") - F.expr("INTERVAL 1 hour")).first()[0]
    missed = spark.read.parquet(early).filter(F.window("timestamp", "1 minute").end <= F.lit(closed)).select("msg_id").distinct()
    want = sorted(missed.join(kept, "msg_id").collect())
    tables, source = _profit_tables(scratch), os.path.join(scratch, "topic")
    _replay(spark, [late, early], source, lambda: jobs.profit_job(spark, source, tables, os.path.join(scratch, "ckpt")))
    assert spark.read.parquet(tables.sums).agg(F.sum("messages")).first()[0] == kept.count()
    assert want and sorted(spark.read.parquet(tables.late).select("msg_id").collect()) == want


def _profit_tables(scratch: str) -> jobs.ProfitTables:
    return jobs.ProfitTables(*(os.path.join(scratch, n) for n in ("alerts", "rejects", "sums", "late")))


def test_live_profit_closes_windows_on_an_idle_topic(spark, scratch):
    import time

    from ledgerflow.streaming.jobs import Trigger
    from tests.test_cases import write_topic

    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    # Two made-up profit messages; after them the topic stays idle.
    write_topic(spark, scratch, "staged", "BI_PROFIT", ['{"address":"A","profit":1.5}', '{"address":"A","profit":"2.5"}'])
    staged = os.path.join(scratch, "staged.parquet")
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staged, name), os.path.join(source, name))
    tables, ckpt = _profit_tables(scratch), os.path.join(scratch, "ckpt")
    alerts = tables.alerts
    query = jobs.profit_live_job(
        spark, source, tables, ckpt, Trigger(available_now=False, interval="1 second"), length="4 seconds", slide="2 seconds",
    )
    try:
        deadline = time.time() + 90
        values = []
        while time.time() < deadline:
            time.sleep(2)
            assert query.exception() is None
            if latest_batch(spark, alerts):
                values = [r.value for r in read_table(spark, alerts).collect()]
                if len(values) >= 2:
                    break
    finally:
        query.stop()
    # Both rows share one micro-batch time, so they sit in the two windows holding it.
    assert len(values) == 2
    assert all(v == '{"address":"A","profit":4.000000000000000000}' for v in values)


def test_landing_job_keeps_every_body_once(spark, odd_dir, scratch):
    from ledgerflow.plans import archive

    parts = _split_topic(spark, odd_dir, "withdraw_msgs", os.path.join(scratch, "parts"))
    table, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    source = os.path.join(scratch, "topic")
    _replay(spark, parts[::-1], source, lambda: jobs.landing_job(spark, source, table, ckpt, body_field="radmon"))
    got = sorted(read_table(spark, table).collect())
    want = sorted(archive.raw_landing(spark, odd_dir, "withdraw_msgs").collect())
    assert got == want


def test_separate_grid_and_hoarding_jobs_share_one_table(spark, odd_dir, scratch):
    states = []
    for kind, table in (("grid", "grid_msgs"), ("hoarding", "hoarding_msgs")):
        parts = _split_topic(spark, odd_dir, table, os.path.join(scratch, f"parts-{kind}"))
        source = os.path.join(scratch, f"topic-{kind}")
        paths = [os.path.join(scratch, f"{n}-{kind}") for n in ("log", "state", "rejects", "ckpt")]
        _replay(spark, parts, source, lambda: jobs.strategy_job(spark, {kind: source}, *paths))
        states.append((paths[0], paths[1]))
    got = jobs.read_strategy_state(spark, *states).select("id", "status", "cumulativeUsageAmount", F.map_entries("fees").alias("f"))
    want = strategy.strategy_current_state(spark, odd_dir).select("id", "status", "cumulativeUsageAmount", F.map_entries("fees").alias("f"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_topics_are_exported_to_other_formats(spark, odd_dir, scratch):
    from ledgerflow.plans.exports import topic_export
    from ledgerflow.sources.topics import Storage

    want = sorted(archive.topic_scan(spark, odd_dir).collect(), key=lambda r: r.msg_id)
    for target in (Storage("orc"), Storage("json", {"compression": "gzip"})):
        out = os.path.join(scratch, target.format)
        for _ in range(2):
            copied = topic_export(spark, odd_dir, out, target=target)
            assert sorted(copied.collect(), key=lambda r: r.msg_id) == want


def test_archive_job_reads_and_writes_json_files(spark, odd_dir, scratch):
    from ledgerflow.sources.topics import ENVELOPE, Storage

    files = Storage("json")
    source, out, rejects, ckpt = (os.path.join(scratch, n) for n in ("topic", "archive", "rejects", "ckpt"))
    files.configure(spark.read.schema(ENVELOPE).parquet(os.path.join(odd_dir, "recharge_msgs.parquet")).write).save(source)
    jobs.archive_job(spark, source, out, rejects, ckpt, stored=files, target=files).awaitTermination()
    want = archive.recharge_archive(spark, odd_dir)
    assert sorted(files.read(spark, out, want.schema).select(want.columns).collect()) == sorted(want.collect())


def test_only_changed_buckets_are_rewritten(spark, odd_dir, scratch):
    from ledgerflow.sources.topics import PARQUET
    from ledgerflow.streaming.sinks import batch_path, read_catalogue

    records = strategy.strategy_change_log(spark, odd_dir).select("id").distinct().limit(40)
    schema = spark.createDataFrame([], jobs.strategy_ops.STORED_RECORD).schema
    log, state = os.path.join(scratch, "log"), os.path.join(scratch, "state")

    def store(rows, batch: int, offset: int) -> None:
        known = {"id": F.col("id"), "offset": F.lit(offset), "timestamp": F.timestamp_seconds(F.lit(offset)), "partition": F.lit(0)}
        rows.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(batch_path(log, batch))

    store(records, 0, 1)
    jobs._rewrite_buckets(spark, log, state, PARQUET, 0, 16)
    before = read_catalogue(spark, state)[1]
    store(records.orderBy("id").limit(1), 1, 2)
    for _ in range(2):
        jobs._rewrite_buckets(spark, log, state, PARQUET, 1, 16)
    through, after = read_catalogue(spark, state)
    assert through == 1 and sum(before[part] != after[part] for part in before) == 1
    offsets = sorted(r.offset for r in jobs._stored_records(spark, log, state, PARQUET).collect())
    assert offsets == [1] * (records.count() - 1) + [2]
    jobs._rewrite_buckets(spark, log, state, PARQUET, 1, 8)  # nothing new, so nothing is dealt anew
    assert read_catalogue(spark, state)[1] == after
