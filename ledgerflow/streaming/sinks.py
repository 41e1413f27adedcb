"""Idempotent outputs for micro-batches.

``foreachBatch`` may run a batch again after a failure, with the same rows.
Every output of a batch goes to its own folder ``<table>/batch=<id>``: a batch
whose folder was already committed (it holds ``_SUCCESS``) is not written
again, and after an attempt that failed halfway only the rows that it had not
stored yet are added. Nothing is ever deleted.
Readers read ``<table>`` as a whole (``batch`` becomes a partition column).

What later batches must look up, such as the ids of messages taken in so far, lies
in folders by day instead, so that a batch opens only the files of its own days.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import utc_day
from ledgerflow.sources.topics import PARQUET, Storage


def batch_path(root: str, batch_id: int) -> str:
    """Folder holding the output of one micro-batch."""
    return os.path.join(root, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, root: str, batch_id: int, target: Storage = PARQUET, key: list[str] | None = None) -> None:
    """Store one micro-batch's rows under ``root``, each once however often it is retried.

    Rows stored by an earlier attempt are told by ``key``, by default their message or
    record id, or else by all their columns, counting repeats.
    """
    path = batch_path(root, batch_id)
    fs, folder = _fs(df.sparkSession, path)
    if is_stored(df.sparkSession, root, batch_id):
        return
    if fs.exists(folder) and any(s.getPath().getName()[0] not in "._" for s in fs.listStatus(folder)):
        stored = target.read(df.sparkSession, path, df.schema)
        key = key or [c for c in ("msg_id", "id") if c in df.columns][:1]
        df = _without(df, stored, key) if key else df.exceptAll(stored)
    target.configure(df.write).mode("append").save(path)


def is_stored(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether a micro-batch's output under ``root`` is complete."""
    fs, folder = _fs(spark, batch_path(root, batch_id))
    return fs.exists(folder.suffix("/_SUCCESS"))


def send_batch(
    df: DataFrame, root: str, batch_id: int, target: Storage = PARQUET, broker: Storage | None = None, key: list[str] | None = None
) -> None:
    """Publish one micro-batch's messages (``topic``, ``tag``, ``value``) and record them, with all columns, under ``root``.

    Without a ``broker``, the record is itself the published topic. With one, which
    needs no path, a batch is recorded once it has been sent, and a recorded batch is
    never sent again. A stop between the two sends it once more.
    """
    if broker is None:
        write_batch(df, root, batch_id, target, key)
    elif not is_stored(df.sparkSession, root, batch_id):
        df = df.persist()
        broker.configure(df.select("topic", "tag", "value").write).mode("append").save()
        write_batch(df, root, batch_id, target, key)
        df.unpersist()


def _without(df: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key, nulls included, is not among the known ones."""
    known = known.select(*[F.col(c).alias(f"_{c}") for c in key])
    return df.join(known, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "left_anti")


def send_new(df: DataFrame, root: str, key: list[str], broker: Storage | None = None, target: Storage = PARQUET) -> None:
    """Publish those messages of a report that the record under ``root`` doesn't have yet (see :func:`send_batch`)."""
    last = latest_batch(df.sparkSession, root)
    if last:
        df = _without(df, target.read(df.sparkSession, root, df.schema), key)
    send_batch(df, root, batch_number(last) + 1 if last else 0, target, broker, key)


def append_by_day(df: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's rows to the folders of ``root`` for their ``day``. A retry may add them again."""
    rows = df.withColumn("batch", F.lit(batch_id).cast("long"))
    rows.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(root)


def read_days(spark: SparkSession, root: str, days: Iterable[date], schema: str, before: int) -> DataFrame:
    """Distinct rows that batches before ``before`` added to some day folders; no other folder is opened."""
    fs, path = _fs(spark, root)
    present = [f"{root}/day={day}" for day in sorted(set(days)) if fs.exists(path.suffix(f"/day={day}"))]
    if not present:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, batch long").parquet(*present)
    return stored.filter(F.col("batch") < before).distinct().drop("batch")


def unseen_messages(batch: DataFrame, batch_id: int, index: str) -> DataFrame:
    """Each message of the batch once, without those that earlier batches took in.

    ``index`` has the ids taken in, by day (see :func:`record_messages`). However late
    a copy arrives, it has the timestamp of the first one, so it is found under its
    day. The batch's own ids are left out: a retry must see the same messages.

    The ids grow with the days' messages, so they are never broadcast: they meet the
    batch where it was brought together by id. The jobs persist what is returned; Spark
    merges its small partitions only if told to, and each costs tasks in all their outputs.
    """
    batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    fresh = batch.dropDuplicates(["msg_id"])
    days = [r["day"] for r in batch.select(utc_day(F.col("timestamp")).alias("day")).distinct().collect() if r["day"]]
    seen = read_days(batch.sparkSession, index, days, "msg_id string", batch_id)
    return fresh.join(seen.hint("merge"), "msg_id", "left_anti").select(batch.columns)


def record_messages(messages: DataFrame, batch_id: int, index: str) -> None:
    """Note the ids of a batch's messages, after all of its outputs."""
    append_by_day(messages.select("msg_id", utc_day(F.col("timestamp")).alias("day")), index, batch_id)


def topic_message(df: DataFrame, topic: str) -> DataFrame:
    """Rows shaped as outgoing topic messages: ``topic``, ``tag`` (= topic) and ``value``."""
    return df.selectExpr(f"'{topic}' AS topic", f"'{topic}' AS tag", "value")


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Everything written under ``root`` by :func:`write_batch`, without the batch column."""
    df = spark.read.parquet(root)
    return df.drop("batch") if "batch" in df.columns else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest complete batch under ``root`` (one with ``_SUCCESS``), if
    any; with ``before``, only batches with a smaller id count."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith("batch=") and (before is None or batch_number(name) < before) and fs.exists(path.suffix(f"/{name}/_SUCCESS")):
            return os.path.join(root, name)
    return None


def batch_number(path: str) -> int:
    """Id of the micro-batch whose output lies in a folder of :func:`batch_path`."""
    return int(path.rsplit("batch=", 1)[1])


def read_batches(
    spark: SparkSession, root: str, after: int, through: int | None = None, schema: str | None = None, target: Storage = PARQUET
) -> DataFrame | None:
    """Rows of the complete batches after ``after``, opening no other batch's files; null if there are none."""
    fs, path = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    numbers = sorted(batch_number(name) for name in names if name.startswith("batch="))
    wanted = [n for n in numbers if n > after and (through is None or n <= through) and is_stored(spark, root, n)]
    if not wanted:
        return None
    reader = target.configure(spark.read)
    return (reader.schema(schema) if schema else reader).load([batch_path(root, n) for n in wanted])


CATALOGUE = "catalogue"


def read_catalogue(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, dict]:
    """For a table kept in parts that are rewritten one by one: the last batch that is in it (-1: none), and each part's folder."""
    newest = latest_batch(spark, os.path.join(root, CATALOGUE), before)
    if newest is None:
        return -1, {}
    return batch_number(newest), {r["part"]: r["folder"] for r in spark.read.parquet(newest).collect()}


def rewrite_parts(rows: DataFrame, root: str, through: int, folders: dict[str, str], target: Storage = PARQUET) -> None:
    """Store the rows of some parts (column ``part``, text) anew, and then name all parts' folders in the catalogue.

    The catalogue is written last and in one piece, so readers always see a whole table.
    A run that was stopped leaves only files that no catalogue names.
    """
    spark, folder = rows.sparkSession, f"files-{uuid.uuid4()}"
    target.configure(rows.write).partitionBy("part").save(os.path.join(root, folder))
    fs, path = _fs(spark, os.path.join(root, folder))
    parts = [s.getPath().getName().removeprefix("part=") for s in fs.listStatus(path) if s.isDirectory()]
    listed = {**folders, **dict.fromkeys(parts, folder)}
    write_batch(spark.createDataFrame(list(listed.items()), "part string, folder string").coalesce(1), os.path.join(root, CATALOGUE), through)


def part_paths(root: str, folders: dict[str, str]) -> list[str]:
    """Folders with the current rows of some parts."""
    return [os.path.join(root, folder, f"part={part}") for part, folder in sorted(folders.items())]
