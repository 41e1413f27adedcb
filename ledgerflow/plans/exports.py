"""Reports that leave something behind: copies of topics, merged archives, messages sent.

Each takes the folder for it as ``out``, and adds only what is new when it runs again
with the same one. By default it is a new folder beside the session's checkpoints.
"""

from __future__ import annotations

import os
import uuid

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import archive as archive_ops
from ledgerflow.operators import chain_log as chain_ops
from ledgerflow.operators import profit as profit_ops
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.topics import (
    ALL_TABLES, ARCHIVE_TABLES, CHAIN_LOG, ENVELOPE, ENVELOPE_COLUMNS, GAS_ALERT_TOPIC, PARQUET, PROFIT, PROFIT_ALERT_TOPIC, Storage,
    read_topic, table_path,
)
from ledgerflow.streaming.compaction import FILE_BYTES, compact_archive, day_files
from ledgerflow.streaming.jobs import archive_job, chain_log_job, landing_job
from ledgerflow.streaming.sinks import send_new

ORC = Storage("orc")
NOWHERE = Storage("noop")  # Spark's own target without a folder, which takes messages and keeps none
OWN_SCHEMA = Storage(columns={name: f"`{name}`" for name in ENVELOPE_COLUMNS})


def _new_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4()}")


def topic_export(
    spark: SparkSession, tables_dir: str, out: str | None = None, stored: Storage = PARQUET, target: Storage = ORC
) -> DataFrame:
    """Copies every topic as a stream from one format to another, and returns the copied messages.

    ``out`` holds the copies and each topic's progress, so a second run with the same
    folder only adds new messages.
    """
    out = out or _new_folder(spark, "topic-export")
    copies = os.path.join(out, "messages")
    running = [
        landing_job(
            # A stream takes a table that is a single file only from a pattern.
            spark, table_path(tables_dir, f"{{{table}}}"), os.path.join(copies, f"table={table}"), os.path.join(out, "progress", table),
            stored=stored, target=target,
        )
        for table in ALL_TABLES
    ]
    for query in running:
        query.awaitTermination()
    return target.read(spark, copies, ENVELOPE).select(ENVELOPE.names)


def broker_delivery(
    spark: SparkSession, tables_dir: str, out: str | None = None, source: Storage = OWN_SCHEMA, broker: Storage = NOWHERE
) -> DataFrame:
    """Sends the profit of every window and every gas alert to a broker, and returns the record of what was sent.

    The record lies in ``out``. What it has is not sent again.
    """
    out = out or _new_folder(spark, "sent")
    topics = {t: source.messages(spark.read, table_path(tables_dir, t)) for t in (PROFIT, CHAIN_LOG)}
    sums = profit_ops.window_sums(profit_ops.valid_profit(topics[PROFIT]), tasks=profit_ops.window_tasks(topics[PROFIT]))
    windows = sums.withColumn("value", profit_ops.message_body())
    alerts = chain_ops.gas_alerts(topics[CHAIN_LOG]).select("msg_id", "value")
    named = [part.withColumn("topic", F.lit(topic)) for part, topic in ((windows, PROFIT_ALERT_TOPIC), (alerts, GAS_ALERT_TOPIC))]
    outgoing = named[0].unionByName(named[1], allowMissingColumns=True).withColumn("tag", F.col("topic"))
    columns = ["topic", "tag", "msg_id", "address", "window_start", "profit", "value"]
    send_new(outgoing.select(columns), out, ["topic", "msg_id", "address", "window_start"], broker)
    return spark.read.parquet(out).select(columns)


def archive_compaction(spark: SparkSession, tables_dir: str, out: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archives the wallet and chain-log topics, merges the archives into few files per day, and counts these."""
    out = out or _new_folder(spark, "archives")
    found = []
    for table in ARCHIVE_TABLES:
        archive, rejects, alerts, merged, progress = (os.path.join(out, table, name) for name in ("archive", "rejects", "alerts", "merged", "progress"))
        source = table_path(tables_dir, f"{{{table}}}")
        if table == CHAIN_LOG:
            job = chain_log_job(spark, source, archive, rejects, alerts, progress, max_files=4)
        else:
            job = archive_job(spark, source, archive, rejects, progress, max_files=4)
        job.awaitTermination()
        compact_archive(spark, archive, merged, file_bytes)
        found.append(day_files(spark, merged))
    return reduce(DataFrame.unionByName, found)


def pseudonymous_topics(spark: SparkSession, tables_dir: str, secret: str = "secret", out: str | None = None) -> DataFrame:
    """Copies all topics for analysts, addresses and transaction hashes replaced by stable pseudonyms.

    The copy is a table of its own in the new folder ``out``. The secret is not in it.
    """
    out = out or _new_folder(spark, "pseudonymous-topics")
    copies = [archive_ops.pseudonymous_objects(read_topic(spark, tables_dir, table), secret) for table in ALL_TABLES]
    reduce(DataFrame.unionByName, copies).write.parquet(out)
    return spark.read.parquet(out)
