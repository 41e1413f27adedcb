"""Address-level reports across topics.

Addresses are compared exactly as written everywhere else; these reports find
spellings that exact matching keeps apart and build one activity profile per
written address. Each source is reduced per address before the union, so hot
addresses are combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normal_form(address: Column) -> Column:
    """Leading and trailing white space removed, ASCII letters lower-cased."""
    trimmed = F.regexp_replace(address, r"^\s+|\s+$", "")
    return F.translate(trimmed, _UPPER, _UPPER.lower())


def case_variants(mentions: DataFrame) -> DataFrame:
    """Normal forms written in two or more spellings.

    ``mentions`` has one row per (message, field) occurrence with column
    ``address``. Spellings are first counted per written form (partial
    aggregate), then grouped by normal form.
    """
    per_spelling = mentions.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy(normal_form(F.col("address")).alias("normal")).agg(
        F.array_sort(F.collect_list("address")).alias("spellings"), F.sum("n").cast("long").alias("mentions")
    )
    return grouped.filter(F.size("spellings") >= 2)


def activity(sources: dict[str, DataFrame], strategies: DataFrame) -> DataFrame:
    """One profile per address.

    ``sources`` maps a count column name to rows ``(address, timestamp)``, one
    per message or order; a name starting with ``_`` only contributes times
    (first and last seen), not a count. ``strategies`` holds one ``address``
    row per current strategy id. Counts are zero, never null, where an address
    is absent from a source.
    """
    names = [n for n in sources if not n.startswith("_")]
    parts = []
    for name, rows in sources.items():
        counted = rows.filter(F.col("address").isNotNull()).groupBy("address").agg(
            F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
        )
        parts.append(
            counted.select(
                "address",
                *[(F.col("_n") if n == name else F.lit(0)).cast("long").alias(n) for n in names],
                F.lit(0).cast("long").alias("strategies"),
                "first_seen", "last_seen",
            )
        )
    held = strategies.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("_n"))
    parts.append(
        held.select(
            "address", *[F.lit(0).cast("long").alias(n) for n in names], F.col("_n").cast("long").alias("strategies"),
            F.lit(None).cast("timestamp").alias("first_seen"), F.lit(None).cast("timestamp").alias("last_seen"),
        )
    )
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("address").agg(
        *[F.sum(n).cast("long").alias(n) for n in names],
        F.sum("strategies").cast("long").alias("strategies"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def sessions(mentions: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """Each address's activity, split where it pauses for more than ``idle``.

    ``mentions`` has one row per message: ``address``, ``timestamp``, ``topic``. Messages
    within one span of the idle time belong together, so each such span is reduced to
    one row first, and a busy address has few rows to order.
    """
    spans = mentions.filter(F.col("address").isNotNull()).groupBy("address", F.window("timestamp", idle).start.alias("span")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("topic").alias("topics")
    )
    order = Window.partitionBy("address").orderBy("span")
    new = F.coalesce(F.col("first") > F.lag("last").over(order) + F.expr(f"INTERVAL {idle}"), F.lit(True))
    numbered = spans.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(order))
    return numbered.groupBy("address", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("messages"),
        F.size(F.array_distinct(F.flatten(F.collect_list("topics")))).cast("long").alias("topics"),
    ).drop("session")
