"""Standalone streaming jobs over landed topics.

Every job takes its input topic folder(s), output folders and a checkpoint
folder as parameters, reads the topic as a checkpointed stream, and writes
outputs that a restart never duplicates:

* ``archive_job``: wallet topics (deposits, withdrawals, transfers). JSON
  objects go to the archive, raw text beside a VARIANT document; the rest to
  the rejects table with a reason.
* ``chain_log_job``: the chain-log topic, read once. Every object is archived
  and the gas-alert codes are also forwarded, body unchanged, to the gas-alert
  topic.
* ``strategy_job``: grid and/or coin-accumulation snapshots. Accepted records
  are appended, with their position, to the change log, from which the strategy
  table (the latest record per id, whole) is read.
* ``profit_job``: sliding 10-minute profit per address, one result per
  address and window after the window closes, published as
  ``{"address", "profit"}`` messages; rejected bodies are quarantined, and
  messages too late for a published window are kept in a table of their own.
* ``profit_live_job``: the same by processing time; a heartbeat stream moves
  the clock so idle windows still close.
* ``landing_job``: any topic, copied once per message to a table, either with
  its whole envelope or as the raw body in a single text field, bad bodies
  included.

Every job stores every message once, however late it or a copy of it arrives: the
ids of messages taken in are kept by day beside the checkpoint, and each batch is
compared with those of its own days. ``stored`` and ``target`` give the format and
options of what is read and written. A source that is no folder, such as a broker,
has no path (``source=None``); messages go to a ``broker`` where one is given.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.times import utc_day
from ledgerflow.operators import archive as archive_ops
from ledgerflow.operators import chain_log as chain_ops
from ledgerflow.operators import profit as profit_ops
from ledgerflow.operators import strategy as strategy_ops
from ledgerflow.sources.topics import GAS_ALERT_TOPIC, PARQUET, PROFIT_ALERT_TOPIC, Storage, stream_topic
from ledgerflow.streaming.sinks import (
    append_by_day, latest_batch, part_paths, read_batches, read_catalogue, read_days, record_messages, rewrite_parts, send_batch,
    topic_message, unseen_messages, write_batch,
)

REJECT_COLUMNS = ["msg_id", "topic", "partition", "offset", "timestamp", "value", "reject_reason"]


@dataclass
class Trigger:
    """How a job runs: until the topic is drained (``available_now``), or every ``interval``."""

    available_now: bool = True
    interval: str = "30 seconds"

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime=self.interval)


def _ids(checkpoint: str) -> str:
    """Where a job keeps the ids of the messages it has taken in."""
    return os.path.join(checkpoint, "message_ids")


def archive_job(
    spark: SparkSession, source: str | None, archive_path: str, rejects_path: str, checkpoint: str,
    trigger: Trigger | None = None, max_files: int | None = None,
    stored: Storage = PARQUET, target: Storage = PARQUET,
) -> StreamingQuery:
    """Archive JSON-object messages of one wallet topic; quarantine the rest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = archive_ops.flag_objects(unseen_messages(batch, batch_id, _ids(checkpoint))).persist()
        write_batch(archive_ops.with_document(batch.filter("_object").drop("_object")), archive_path, batch_id, target)
        rejected = batch.filter("NOT _object").drop("_object").withColumn("reject_reason", F.lit(archive_ops.NOT_OBJECT))
        write_batch(rejected.select(*REJECT_COLUMNS), rejects_path, batch_id, target)
        record_messages(batch, batch_id, _ids(checkpoint))
        batch.unpersist()

    writer = stream_topic(spark, source, max_files, stored).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer).start()


def chain_log_job(
    spark: SparkSession, source: str | None, archive_path: str, rejects_path: str, alerts_path: str, checkpoint: str,
    trigger: Trigger | None = None, max_files: int | None = None,
    stored: Storage = PARQUET, target: Storage = PARQUET, broker: Storage | None = None,
) -> StreamingQuery:
    """Archive every chain-log object and forward gas-alert codes unchanged; one read.

    With a ``broker``, ``alerts_path`` records what was sent to it.
    """
    envelope = ["topic", "partition", "offset", "timestamp", "forwarded"]

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_messages(batch, batch_id, _ids(checkpoint))
        batch = chain_ops.typed_chain_logs(fresh, envelope, keep_value=True).persist()
        archived = batch.filter("is_object").select(*archive_ops.ARCHIVE_COLUMNS)
        write_batch(archive_ops.with_document(archived), archive_path, batch_id, target)
        rejected = batch.filter("NOT is_object").withColumn("reject_reason", F.lit(archive_ops.NOT_OBJECT))
        write_batch(rejected.select(*REJECT_COLUMNS), rejects_path, batch_id, target)
        send_batch(topic_message(batch.filter("forwarded"), GAS_ALERT_TOPIC), alerts_path, batch_id, target, broker)
        record_messages(batch, batch_id, _ids(checkpoint))
        batch.unpersist()

    writer = stream_topic(spark, source, max_files, stored).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer).start()


def strategy_job(
    spark: SparkSession, sources: dict[str, str], log_path: str, state_path: str, rejects_path: str, checkpoint: str,
    trigger: Trigger | None = None, max_files: int | None = None,
    stored: Storage = PARQUET, target: Storage = PARQUET, compact_every: int = 50, buckets: int = 64,
) -> StreamingQuery:
    """Normalise strategy snapshots into a change log and keep the strategy table.

    ``sources`` maps ``"grid"`` and/or ``"hoarding"`` to topic folders; both kinds
    feed one query, so the shared table has a single writer. Each batch only appends
    its own records to the change log. The latest record per id is stored in
    ``buckets`` of ids; every ``compact_every`` batches, those buckets are rewritten
    that have new records in the log. So :func:`read_strategy_state` has little of the
    log to read.
    """
    parsers = {"grid": (strategy_ops.parse_grid, strategy_ops.grid_records), "hoarding": (strategy_ops.parse_hoarding, strategy_ops.hoarding_records)}
    topics = reduce(DataFrame.unionByName, [stream_topic(spark, path, max_files, stored).withColumn("kind", F.lit(kind)) for kind, path in sources.items()])

    def normalised(messages: DataFrame, kind: str) -> DataFrame:
        parse, to_records = parsers[kind]
        parsed = parse(messages.filter(F.col("kind") == kind).drop("kind"))
        accepted = to_records(parsed).withColumn("reject_reason", F.lit(None).cast("string")).withColumn("value", F.lit(None).cast("string"))
        rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_messages(batch, batch_id, _ids(checkpoint))
        batch = reduce(DataFrame.unionByName, [normalised(fresh, kind) for kind in sources]).persist()
        records = batch.filter("reject_reason IS NULL").drop("reject_reason", "value")
        write_batch(batch.filter("reject_reason IS NOT NULL").select(*REJECT_COLUMNS), rejects_path, batch_id, target)
        write_batch(strategy_ops.with_fee_map(records), log_path, batch_id, target)
        if (batch_id + 1) % compact_every == 0:
            _rewrite_buckets(spark, log_path, state_path, target, batch_id, buckets)
        record_messages(batch, batch_id, _ids(checkpoint))
        batch.unpersist()

    writer = topics.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer).start()


def _rewrite_buckets(spark: SparkSession, log_path: str, state_path: str, target: Storage, through: int, buckets: int) -> None:
    """Bring the stored table up to a batch of the change log, leaving buckets without new records alone.

    The number of buckets may change between runs: the whole table is dealt anew then.
    """
    done, folders = read_catalogue(spark, state_path)
    log = read_batches(spark, log_path, done, through, strategy_ops.STORED_RECORD, target)
    if done >= through or log is None:
        return
    named = F.concat_ws("-", F.lit(buckets), F.pmod(F.hash("id"), F.lit(buckets))).alias("part")
    if all(part.startswith(f"{buckets}-") for part in folders):
        changed = {r["part"] for r in log.select(named).distinct().collect()}
        old, kept = {p: f for p, f in folders.items() if p in changed}, folders
    else:
        old, kept = folders, {}
    if old:
        log = log.unionByName(target.read(spark, part_paths(state_path, old), strategy_ops.STORED_RECORD))
    rewrite_parts(strategy_ops.latest_records(log).drop("updates").select("*", named), state_path, through, kept, target)


def _stored_records(spark: SparkSession, log_path: str, state_path: str, target: Storage) -> DataFrame:
    """The stored buckets and the change log since."""
    done, folders = read_catalogue(spark, state_path)
    parts = [spark.createDataFrame([], strategy_ops.STORED_RECORD), read_batches(spark, log_path, done, None, strategy_ops.STORED_RECORD, target)]
    if folders:
        parts.append(target.read(spark, part_paths(state_path, folders), strategy_ops.STORED_RECORD))
    return reduce(DataFrame.unionByName, [part for part in parts if part is not None])


def read_strategy_state(spark: SparkSession, *tables: tuple[str, str], target: Storage = PARQUET) -> DataFrame:
    """The strategy table: the latest record per id, given the job's change log and table folders.

    A grid job and a coin-accumulation job may each keep their own pair of folders
    (one writer per folder, each restartable on its own); their ids never clash
    (``200_`` and ``100_`` prefixes), so the shared table is the union.
    """
    stored = reduce(DataFrame.unionByName, [_stored_records(spark, log, state, target) for log, state in tables])
    return strategy_ops.latest_records(stored).select(*strategy_ops.RECORD)


@dataclass
class ProfitTables:
    """Where a profit job keeps its outputs.

    ``alerts`` has the published messages, ``rejects`` the quarantined ones, ``sums``
    the profit per address and slide of the windows (a minute), by day, and ``late``
    the usable messages that came after one of their windows had been published.
    """

    alerts: str
    rejects: str
    sums: str
    late: str


SUMS = "address string, start timestamp, profit decimal(38,18), messages long"


def stored_sums(spark: SparkSession, root: str, first: datetime, last: datetime, before: int) -> DataFrame:
    """Profit per address and slide that earlier batches stored for the days from ``first`` to ``last``."""
    days = [first.date() + timedelta(n) for n in range((last.date() - first.date()).days + 1)]
    return read_days(spark, root, days, SUMS, before)


def _utc(micros: int) -> datetime:
    return datetime.fromtimestamp(micros // 1_000_000, timezone.utc)


def _publish_windows(
    messages: DataFrame, tables: ProfitTables, checkpoint: str, lateness: str, by_arrival: bool,
    length: str, slide: str, target: Storage, broker: Storage | None,
):
    """Writer that publishes each window once, when ``clock`` passes its end by ``lateness``.

    The clock is the greatest value of the column of that name so far. A batch adds
    its messages up per address and slide and stores these sums. The windows that
    close with it are formed from its own sums and the stored ones of their time span,
    at most ten per address and window for each batch that had messages of that time.
    With ``by_arrival``, a message counts at the clock of its batch instead of its own
    timestamp.
    """
    clock_path = os.path.join(checkpoint, "clock")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = latest_batch(spark, clock_path, before=batch_id)
        before = spark.read.parquet(last).first()["clock"] if last else None
        seen = batch.agg(F.max(F.unix_micros("clock"))).first()[0]
        clock = max((t for t in (before, seen) if t is not None), default=None)
        if clock is None:
            return
        closed = F.timestamp_micros(F.lit(clock)) - F.expr(f"INTERVAL {lateness}")
        closed_before = F.timestamp_micros(F.lit(before)) - F.expr(f"INTERVAL {lateness}") if last else F.lit(None).cast("timestamp")

        fresh = unseen_messages(batch.filter("msg_id IS NOT NULL").drop("clock"), batch_id, _ids(checkpoint))
        classified = profit_ops.classify_profit(fresh).persist()
        event_time = F.timestamp_micros(F.lit(clock)) if by_arrival else F.col("timestamp")
        kept = classified.filter(F.col("outcome") == profit_ops.KEPT).select(
            "msg_id", "timestamp", event_time.alias("event_time"), "address", F.col("profit").cast("decimal(36,18)").alias("profit")
        )
        sums = profit_ops.slide_sums(kept, "event_time", slide).persist()
        parts = sums
        if last:
            # The first window to close now started this long before the last clock.
            since = spark.range(1).select(F.unix_micros(closed_before - F.expr(f"INTERVAL {length}"))).first()[0]
            parts = sums.unionByName(stored_sums(spark, tables.sums, _utc(since), _utc(clock), batch_id))
            parts = parts.filter(F.col("start") >= F.timestamp_micros(F.lit(since)) - F.expr(f"INTERVAL {slide}"))
        windows = profit_ops.windows_of_slides(parts.filter(F.col("start") < closed), length, slide)
        due = F.col("window_end") <= closed
        alerts = profit_ops.publish_messages(windows.filter(due & (F.col("window_end") > closed_before) if last else due), PROFIT_ALERT_TOPIC).persist()
        # An idle batch leaves nothing behind; the next one starts from the same clock.
        if not (classified.isEmpty() and alerts.isEmpty()):
            write_batch(classified.filter(F.col("outcome") == profit_ops.REJECTED).select(*REJECT_COLUMNS), tables.rejects, batch_id, target)
            first_end = F.window("event_time", slide).end
            write_batch(kept.withColumn("first_end", first_end).filter(F.col("first_end") <= closed_before).drop("first_end"), tables.late, batch_id, target)
            append_by_day(sums.withColumn("day", utc_day(F.col("start"))), tables.sums, batch_id)
            send_batch(alerts, tables.alerts, batch_id, target, broker)
            record_messages(classified, batch_id, _ids(checkpoint))
            write_batch(spark.range(1).select(F.lit(clock).alias("clock")), clock_path, batch_id)
        for used in (alerts, sums, classified):
            used.unpersist()

    return messages.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(checkpoint, "progress"))


def profit_job(
    spark: SparkSession, source: str | None, tables: ProfitTables, checkpoint: str,
    trigger: Trigger | None = None, allowed_lateness: str = "1 hour", max_files: int | None = None,
    stored: Storage = PARQUET, target: Storage = PARQUET, broker: Storage | None = None,
) -> StreamingQuery:
    """Sliding profit by message time, published once per closed window.

    A window closes when the newest message is ``allowed_lateness`` past its end.
    """
    messages = stream_topic(spark, source, max_files, stored).withColumn("clock", F.col("timestamp"))
    writer = _publish_windows(
        messages, tables, checkpoint, allowed_lateness, False, profit_ops.WINDOW_LENGTH, profit_ops.WINDOW_SLIDE, target, broker
    )
    return (trigger or Trigger()).apply(writer).start()


def profit_live_job(
    spark: SparkSession, source: str | None, tables: ProfitTables, checkpoint: str, trigger: Trigger | None = None,
    max_files: int | None = None, length: str = profit_ops.WINDOW_LENGTH, slide: str = profit_ops.WINDOW_SLIDE,
    stored: Storage = PARQUET, target: Storage = PARQUET, broker: Storage | None = None,
) -> StreamingQuery:
    """Sliding profit by processing time, closing windows on the wall clock.

    A ``rate`` stream of heartbeats without a message id is read beside the topic,
    so that batches run, and windows close, while the topic is idle.
    """
    topic = stream_topic(spark, source, max_files, stored)
    beats = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")
    messages = topic.unionByName(beats, allowMissingColumns=True).withColumn("clock", F.current_timestamp())
    writer = _publish_windows(messages, tables, checkpoint, "0 seconds", True, length, slide, target, broker)
    return (trigger or Trigger(available_now=False, interval="10 seconds")).apply(writer).start()


def landing_job(
    spark: SparkSession, source: str | None, table_path: str, checkpoint: str, body_field: str | None = None,
    trigger: Trigger | None = None, max_files: int | None = None,
    stored: Storage = PARQUET, target: Storage = PARQUET,
) -> StreamingQuery:
    """Append every message of a topic once, unparsed.

    With ``body_field`` the rows are ``(msg_id, <body_field>)`` holding the body
    exactly as stored (null stays null); without it, the whole envelope.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_messages(batch, batch_id, _ids(checkpoint)).persist()
        write_batch(fresh.select("msg_id", F.col("value").alias(body_field)) if body_field else fresh, table_path, batch_id, target)
        record_messages(fresh, batch_id, _ids(checkpoint))
        fresh.unpersist()

    writer = stream_topic(spark, source, max_files, stored).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer).start()
