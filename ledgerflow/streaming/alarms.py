"""Alarms for window profits far outside what is usual for their address.

A run takes in all new messages of the profit topic as a checkpointed stream, and then
publishes the alarms that are due. What it keeps between runs is small: the profit per
address and minute, and for each address and day how many windows it had, their mean,
their squared deviation and their extremes. An address's baseline is merged from its
days, and only days whose extremes lie beyond the alarm limits are looked into again.

Baselines are learnt from all windows that have ended, also from those after a window.
So an alarm may come later than its window, when the baseline has settled. Each window
raises at most one alarm, and an alarm once published stays.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.times import utc_day
from ledgerflow.operators import profit as ops
from ledgerflow.sources.topics import PARQUET, PROFIT_ALARM_TOPIC, Storage, stream_topic
from ledgerflow.streaming.jobs import REJECT_COLUMNS, SUMS
from ledgerflow.streaming.sinks import (
    append_by_day, batch_number, is_stored, latest_batch, read_days, record_messages, send_batch, unseen_messages, write_batch,
)

MOMENTS = "address string, day date, windows long, mean double, squares double, lowest double, highest double, batch long"
KEY = ["address", "window_start"]


@dataclass
class AlarmTables:
    """Where the job keeps its outputs: published ``alarms``, quarantined ``rejects``,
    profit ``sums`` per address and minute, and the learnt ``moments`` per address and day."""

    alarms: str
    rejects: str
    sums: str
    moments: str


def take_in(
    spark: SparkSession, source: str | None, tables: AlarmTables, checkpoint: str, max_files: int | None = None,
    stored: Storage = PARQUET, target: Storage = PARQUET,
) -> StreamingQuery:
    """Read what is new in the topic: keep profit sums, quarantine bad bodies."""
    ids, clocks = os.path.join(checkpoint, "message_ids"), os.path.join(checkpoint, "clock")

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = ops.classify_profit(unseen_messages(batch, batch_id, ids)).persist()
        write_batch(classified.filter(F.col("outcome") == ops.REJECTED).select(*REJECT_COLUMNS), tables.rejects, batch_id, target)
        sums = ops.slide_sums(classified.filter(F.col("outcome") == ops.KEPT)).withColumn("day", utc_day(F.col("start"))).persist()
        append_by_day(sums, tables.sums, batch_id)
        record_messages(classified, batch_id, ids)
        seen = batch.agg(F.max("timestamp").alias("clock"))
        write_batch(seen.join(sums.agg(F.collect_set("day").alias("days"))), clocks, batch_id)
        sums.unpersist()
        classified.unpersist()

    progress = os.path.join(checkpoint, "progress")
    return stream_topic(spark, source, max_files, stored).writeStream.foreachBatch(write).option("checkpointLocation", progress).trigger(availableNow=True).start()


def _with_neighbours(days: set[date], *shifts: int) -> set[date]:
    return {day + timedelta(shift) for day in days for shift in (0, *shifts)}


def _closed_windows(spark: SparkSession, tables: AlarmTables, days: set[date], closed: Column, batch: int, only: DataFrame | None = None) -> DataFrame:
    """Windows that start on ``days`` and have ended, from the sums of these days and the next ones."""
    sums = read_days(spark, tables.sums, _with_neighbours(days, 1), SUMS, batch + 1)
    windows = ops.windows_of_slides(sums.join(only.select("address").distinct(), "address", "left_semi") if only else sums)
    windows = windows.filter((F.col("window_end") <= closed) & utc_day(F.col("window_start")).isin(sorted(days)))
    return windows.join(only, (windows.address == only.address) & (utc_day(windows.window_start) == only.day), "left_semi") if only else windows


def learnt_moments(spark: SparkSession, tables: AlarmTables, before: int | None = None) -> DataFrame:
    """What is known of each address and day: the newest entry, also for days that were learnt again."""
    stored = spark.read.schema(MOMENTS).parquet(tables.moments)
    stored = stored if before is None else stored.filter(F.col("batch") < before)
    newest = F.max_by(F.struct("windows", "mean", "squares", "lowest", "highest"), "batch")
    return stored.groupBy("address", "day").agg(newest.alias("m")).select("address", "day", "m.*")


def publish_alarms(
    spark: SparkSession, tables: AlarmTables, checkpoint: str, threshold: float, lateness: str,
    target: Storage = PARQUET, broker: Storage | None = None,
) -> None:
    """Learn from the windows that have ended since the last time, and publish the alarms that are due.

    A run that was stopped is completed by the next one.
    """
    clocks = os.path.join(checkpoint, "clock")
    newest = latest_batch(spark, clocks)
    if newest is None or is_stored(spark, tables.alarms, batch_number(newest)):
        return
    batch, last = batch_number(newest), latest_batch(spark, tables.alarms, before=batch_number(newest))
    done = batch_number(last) if last else -1
    late = F.expr(f"INTERVAL {lateness}")
    taken = spark.read.parquet(clocks).filter(F.col("batch") <= batch)
    new = F.col("batch") > done
    times = taken.agg(
        (F.max("clock") - late).alias("closed"), F.unix_micros(F.max("clock") - late).alias("micros"),
        utc_day(F.max("clock") - late).alias("to"),
        utc_day(F.max(F.when(~new, F.col("clock"))) - late - F.expr(f"INTERVAL {ops.WINDOW_LENGTH}")).alias("since"),
    ).first()
    if times["micros"] is None:
        return
    # Days with new messages, and those whose last windows have ended since.
    days = {r[0] for r in taken.filter(new).select(F.explode("days")).distinct().collect()}
    days |= {times["since"] + timedelta(n) for n in range((times["to"] - times["since"]).days + 1)} if times["since"] else set()
    days = _with_neighbours(days, -1)
    closed = F.timestamp_micros(F.lit(times["micros"]))

    write_batch(ops.window_moments(_closed_windows(spark, tables, days, closed, batch)), tables.moments, batch, key=["address", "day"])
    moments = learnt_moments(spark, tables, before=batch + 1)
    baselines = ops.merged_baselines(moments).filter("spread > 0")
    far = (F.col("highest") - F.col("mean_profit") > threshold * F.col("spread")) | (F.col("mean_profit") - F.col("lowest") > threshold * F.col("spread"))
    suspects = moments.join(baselines, "address").filter(far).select("address", "day").persist()
    windows = _closed_windows(spark, tables, {r[0] for r in suspects.select("day").distinct().collect()}, closed, batch, suspects)
    score = (F.col("profit").cast("double") - F.col("mean_profit")) / F.col("spread")
    alarms = windows.join(baselines, "address").withColumn("score", score).filter(F.abs("score") > threshold).select(
        *KEY, "window_end", "profit", "score", F.lit(PROFIT_ALARM_TOPIC).alias("topic"), F.lit(PROFIT_ALARM_TOPIC).alias("tag"), ops.message_body().alias("value")
    )
    if last:
        published = target.read(spark, tables.alarms, alarms.schema).filter(F.col("batch") < batch)
        alarms = alarms.join(published.select(*KEY), KEY, "left_anti").select(alarms.columns)
    send_batch(alarms, tables.alarms, batch, target, broker, KEY)
    suspects.unpersist()


def profit_alarm_job(
    spark: SparkSession, source: str | None, tables: AlarmTables, checkpoint: str, threshold: float = 3.0,
    allowed_lateness: str = "1 hour", max_files: int | None = None,
    stored: Storage = PARQUET, target: Storage = PARQUET, broker: Storage | None = None,
) -> None:
    """One run: take in what is new, then publish the alarms that are due.

    A window has ended when the newest message is ``allowed_lateness`` past its end. It
    raises an alarm if it lies more than ``threshold`` standard deviations from the mean.
    """
    take_in(spark, source, tables, checkpoint, max_files, stored, target).awaitTermination()
    publish_alarms(spark, tables, checkpoint, threshold, allowed_lateness, target, broker)
