"""Merges the many small files of an archive into few files per day.

The archive jobs leave a folder of small files for each micro-batch. A run here takes
the batches completed since the last run, and writes the days that they have messages
of anew, together with what was merged of those days before. A catalogue then names the
folder of each day. It is written last and in one piece, so readers always see a whole
table: the catalogued days, and the batches that came after them. The archive jobs can
go on writing meanwhile, and a run that was stopped leaves only files that no catalogue
names. Nothing is deleted: the owner may remove merged batches once all readers use
:func:`read_archive`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import utc_day
from ledgerflow.streaming.sinks import batch_number, latest_batch, part_paths, read_batches, read_catalogue, rewrite_parts

FILE_BYTES = 128 << 20


def compact_archive(spark: SparkSession, archive: str, merged: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge what the archive received since the last run. Days are UTC days of the message's timestamp."""
    newest = latest_batch(spark, archive)
    done, folders = read_catalogue(spark, merged)
    if newest is None or batch_number(newest) <= done:
        return
    through, day = batch_number(newest), utc_day(F.col("timestamp")).cast("string")
    fresh = read_batches(spark, archive, done, through)
    days = {r["part"] for r in fresh.select(day.alias("part")).distinct().collect()}
    known = {part: folder for part, folder in folders.items() if part in days}
    parts = [fresh, spark.read.parquet(*part_paths(merged, known))] if known else [fresh]
    # How much a byte of text takes in a file, to tell how many files a day needs.
    read = reduce(DataFrame.unionByName, [p.select("_metadata.file_path", "_metadata.file_size") for p in parts]).distinct()
    stored = read.agg(F.sum("file_size")).first()[0] or 0
    rows = reduce(DataFrame.unionByName, parts).withColumn("part", day)
    sizes = {r["part"]: r["bytes"] for r in rows.groupBy("part").agg(F.sum(F.octet_length("value")).alias("bytes")).collect()}
    share = stored / max(1, sum(sizes.values()))
    planned = [(part, 1 + int(size * share / file_bytes)) for part, size in sizes.items()]
    counts = spark.createDataFrame(planned, "part string, files int")
    dealt = rows.join(F.broadcast(counts), "part").withColumn("_file", F.pmod(F.hash("msg_id"), "files"))  # one row per day
    # Spark would merge small partitions, and so files, if their number weren't given.
    dealt = dealt.repartition(max(1, 2 * sum(files for _, files in planned)), "part", "_file").drop("_file", "files")
    rewrite_parts(dealt, merged, through, folders)


def read_archive(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """The whole archive: merged days, and the batches that came since."""
    done, folders = read_catalogue(spark, merged)
    fresh = read_batches(spark, archive, done)
    parts = ([spark.read.parquet(*part_paths(merged, folders))] if folders else []) + ([fresh] if fresh else [])
    return reduce(DataFrame.unionByName, parts)


def day_files(spark: SparkSession, merged: str) -> DataFrame:
    """Messages, bytes of text and files of each topic and day, read back from the merged files."""
    rows = spark.read.parquet(*part_paths(merged, read_catalogue(spark, merged)[1]))
    per_file = rows.groupBy("topic", utc_day(F.col("timestamp")).alias("day"), F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("value")).alias("body_bytes")
    )
    return per_file.groupBy("topic", "day").agg(
        F.sum("messages").alias("messages"), F.sum("body_bytes").cast("long").alias("body_bytes"), F.count(F.lit(1)).alias("files")
    )
