"""Results that depend on the order of rows within a key, safe for busy keys.

A window over all rows of one key puts them in a single task, and one address or
strategy may hold a large share of a topic. Here the rows of a key are cut into
chunks of time (or of offsets), each chunk is ordered by itself, and a small table
with one row per key and chunk carries the result of the earlier chunks over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed
from ledgerflow.sources.topics import POSITION

SUM_TYPE = "decimal(38,18)"


def _chunk(length: str) -> Column:
    return F.window("timestamp", length).start


def running(
    rows: DataFrame, keys: list[str], order: list[str], values: dict[str, str], combine: Callable[[str], Column] = F.sum, chunk: str = "1 hour"
) -> DataFrame:
    """Adds one column per entry of ``values``: its source column's sum (or least value, with
    ``F.min``) over the key's rows up to each row in ``order``.

    Null keys form a group of their own. Each chunk gets one leading row that holds
    the result of the earlier chunks: adding two ``DECIMAL(38,18)`` values would round
    to 17 places, so the carry enters the same aggregate instead.
    """
    inner = {f"_{name}": F.col(value).cast(SUM_TYPE) for name, value in values.items()}
    staged = checkpointed(rows.withColumns(inner).withColumn("_chunk", _chunk(chunk)).withColumn("_row", F.lit(1)))
    totals = staged.groupBy(*keys, "_chunk").agg(*[combine(c).cast(SUM_TYPE).alias(c) for c in inner])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*keys, "_chunk", *[combine(c).over(earlier).cast(SUM_TYPE).alias(c) for c in inner], F.lit(0).alias("_row"))
    upto = Window.partitionBy(*keys, "_chunk").orderBy("_row", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = staged.unionByName(carries, allowMissingColumns=True).withColumns({c[1:]: combine(c).over(upto).cast(SUM_TYPE) for c in inner})
    return found.filter("_row = 1").drop(*inner, "_chunk", "_row")


def running_sum(rows: DataFrame, keys: list[str], order: list[str], value: str, total: str, chunk: str = "1 hour") -> DataFrame:
    """Adds ``total``: the exact sum of ``value`` over the key's rows up to each row in ``order``."""
    return running(rows, keys, order, {total: value}, chunk=chunk)


def with_previous(records: DataFrame, key: str, columns: list[str], chunk: str = "1 day") -> DataFrame:
    """Adds ``previous``: the ``columns`` of the key's record before this one by position.

    It is null for a key's first record only; the fields inside may be null. ``key``
    must not be null.
    """
    records = checkpointed(records).withColumn("_chunk", _chunk(chunk))
    own = F.struct(*columns)
    last = records.groupBy(key, "_chunk").agg(F.max_by(own, F.struct(*POSITION)).alias("_last"))
    carried = last.select(key, "_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_carried"))
    inside = F.lag(own).over(Window.partitionBy(key, "_chunk").orderBy(*POSITION))
    joined = records.withColumn("_inside", inside).join(carried, [key, "_chunk"])
    return joined.withColumn("previous", F.coalesce("_inside", "_carried")).drop("_chunk", "_inside", "_carried")


def latest_before(events: DataFrame, records: DataFrame, key: str, columns: list[str], chunk: str = "1 day") -> DataFrame:
    """Adds ``columns`` of the key's last record at or before each event's timestamp, null if there is none.

    Events and records share ``key`` and ``timestamp``. Records compare by position
    first, so the greatest one seen so far is the latest, whatever the order of arrival.
    """
    record = F.struct(*POSITION, *columns)
    both = events.withColumn("_event", F.lit(True)).unionByName(
        records.select(key, "timestamp", record.alias("_record")), allowMissingColumns=True
    )
    both = checkpointed(both.withColumn("_chunk", _chunk(chunk)))
    upto = Window.partitionBy(key, "_chunk").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "_chunk").agg(F.max("_record").alias("_last")).select(key, "_chunk", F.max("_last").over(earlier).alias("_carried"))
    found = both.withColumn("_inside", F.max("_record").over(upto)).filter("_event").join(carried, [key, "_chunk"])
    found = found.withColumn("_found", F.coalesce("_inside", "_carried"))
    return found.select(*events.columns, *[F.col(f"_found.{c}").alias(c) for c in columns])


def with_arrival(messages: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Adds ``arrival``: the greatest timestamp in the message's partition up to its offset.

    Producers stamp messages before sending them, so a late message has an older
    timestamp than messages at lower offsets; those tell when it really came.
    """
    staged = messages.withColumn("_chunk", F.floor(F.col("offset") / chunk))
    highest = staged.groupBy("partition", "_chunk").agg(F.max("timestamp").alias("_highest"))
    earlier = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = highest.select("partition", "_chunk", F.max("_highest").over(earlier).alias("_carried"))
    upto = Window.partitionBy("partition", "_chunk").orderBy("offset").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = staged.withColumn("_inside", F.max("timestamp").over(upto)).join(carried, ["partition", "_chunk"])
    return joined.withColumn("arrival", F.greatest("_inside", "_carried")).select(*messages.columns, "arrival")


def lower_medians(rows: DataFrame, keys: list[str], value: str, median: str) -> DataFrame:
    """The exact median of ``value`` per key; of two middle values, the lower one.

    A sketch narrows each key's median down to a thousandth of its rows or so. Only
    those are ordered, and the rest are counted, so no task orders a busy key whole.
    """
    near = F.col(value).cast("double")
    bounds = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(near, [0.499, 0.501], 10_000).alias("_b"))
    joined = rows.select(*keys, F.col(value).alias(median), near.alias("_near")).join(bounds, keys)
    inside = (F.col("_near") >= F.col("_b")[0]) & (F.col("_near") <= F.col("_b")[1])
    counted = joined.filter(F.col("_near") <= F.col("_b")[1]).groupBy(*keys, F.when(inside, F.col(median)).alias(median)).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_n").alias("_n")
    )
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.col(median).asc_nulls_first()))
    middle = F.ceil(F.col("_n") / 2)
    found = counted.withColumn("_upto", upto).filter((F.col("_upto") >= middle) & (F.col("_upto") - F.col("_rows") < middle))
    return found.select(*keys, median)
