"""Data-quality reports over landed topics: copies, resends, gaps, lateness, volume.

Per-partition orderings (offset gaps, lateness) are computed in offset buckets:
a window inside each ``(topic, partition, bucket)`` plus a small per-bucket
summary carried across bucket edges. A topic partition can hold billions of
messages, so it is never given to one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.json_values import is_object_sql
from ledgerflow.functions.times import utc_hour, utc_minute
from ledgerflow.sources.topics import distinct_messages

OFFSET_BUCKET = 1_000_000


def copies_per_message(messages: DataFrame) -> DataFrame:
    """Messages that landed more than once, with the number of rows carrying them."""
    counts = messages.groupBy("msg_id", "topic").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def resent_object_bodies(messages: DataFrame) -> DataFrame:
    """JSON object bodies sent under two or more message ids, per topic.

    Bodies are told apart by their SHA-256 digest, taken before copies of a message
    are dropped, so no text crosses a shuffle. ``min`` over the position struct finds
    the first sender as a partial aggregate, so a body sent very often fills no task.
    """
    objects = messages.filter(is_object_sql("value"))
    digest = F.unhex(F.sha2("value", 256)).alias("_digest")
    sent = distinct_messages(objects.select("msg_id", "topic", "partition", "offset", "timestamp", digest))
    first = F.min(F.struct("timestamp", "partition", "offset", "msg_id")).alias("_first")
    grouped = sent.groupBy("topic", "_digest").agg(first, F.count(F.lit(1)).alias("sends"))
    return grouped.filter(F.col("sends") >= 2).select("topic", F.col("_first.msg_id").alias("first_msg_id"), "sends")


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of offsets missing between each partition's least and greatest offset."""
    offsets = messages.select("topic", "partition", "offset").distinct().withColumn("_b", F.floor(F.col("offset") / bucket))
    inside = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    within = (
        offsets.withColumn("_next", F.lead("offset").over(inside))
        .filter(F.col("_next") > F.col("offset") + 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing"))
    )
    edges = offsets.groupBy("topic", "partition", "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across_w = Window.partitionBy("topic", "partition").orderBy("_b")
    across = (
        edges.withColumn("_next_lo", F.lead("_lo").over(across_w))
        .filter(F.col("_next_lo") > F.col("_hi") + 1)
        .select("topic", "partition", (F.col("_hi") + 1).alias("first_missing"), (F.col("_next_lo") - 1).alias("last_missing"))
    )
    return within.unionByName(across)


def late_messages(messages: DataFrame, delay_ms: int = 60_000, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages whose time is more than ``delay_ms`` behind the latest time seen
    at lower offsets of the same topic partition."""
    rows = distinct_messages(messages.select("msg_id", "topic", "partition", "offset", "timestamp")).withColumn(
        "_b", F.floor(F.col("offset") / bucket)
    )
    inside = Window.partitionBy("topic", "partition", "_b").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_lead_in", F.max("timestamp").over(inside))
    per_bucket = rows.groupBy("topic", "partition", "_b").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_lead_before", F.max("_bmax").over(earlier)).drop("_bmax")
    joined = rows.join(carried, ["topic", "partition", "_b"])
    lead = F.greatest(F.col("_lead_in"), F.col("_lead_before"))
    behind = F.unix_millis(lead) - F.unix_millis(F.col("timestamp"))
    return (
        joined.withColumn("behind_ms", behind)
        .filter(F.col("behind_ms") > F.lit(delay_ms))
        .select("msg_id", "topic", "partition", "offset", "timestamp", "behind_ms")
    )


def volume_by_minute(messages: DataFrame) -> DataFrame:
    """Distinct messages and UTF-8 body bytes per topic and minute."""
    rows = distinct_messages(messages.select("msg_id", "topic", "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes")))
    return rows.groupBy("topic", utc_minute(F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_bytes").cast("long").alias("bytes")
    )


def latest_per_key(messages: DataFrame) -> DataFrame:
    """Compacted topic: the latest message per non-null key by ``(timestamp, partition, offset)``."""
    keyed = messages.filter(F.col("key").isNotNull())
    winner = F.max_by(F.struct("msg_id", "value"), F.struct("timestamp", "partition", "offset"))
    return keyed.groupBy("topic", "key").agg(winner.alias("w")).select("topic", "key", "w.msg_id", "w.value")


def hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per topic and UTC hour: messages, rejected and filtered ones.

    ``outcomes`` holds one row per distinct message with ``outcome`` among
    accepted, rejected, filtered (and kept for profit).
    """
    return outcomes.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("outcome") == "rejected", F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("outcome") == "filtered", F.lit(1))).alias("filtered"),
    )
