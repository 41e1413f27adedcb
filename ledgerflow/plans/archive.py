"""Archive, landing and quarantine views over the landed topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import archive as ops
from ledgerflow.operators import profit as profit_ops
from ledgerflow.operators import strategy as strategy_ops
from ledgerflow.sources.topics import (
    ALL_TABLES, ARCHIVE_TABLES, GRID, HOARDING, PROFIT, RECHARGE, TRANSFER, WITHDRAW, read_topic,
)

REJECT_COLUMNS = ["msg_id", "topic", "partition", "offset", "timestamp", "value", "reject_reason"]


def _archived(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return ops.split_archive(read_topic(spark, tables_dir, table))[0]


def topic_scan(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One row per distinct message, envelope unchanged: of one topic table, or of
    all seven when ``table`` is not given (message ids are unique across topics)."""
    tables = [table] if table else ALL_TABLES
    return reduce(DataFrame.unionByName, [ops.envelope_only(read_topic(spark, tables_dir, t)) for t in tables])


def raw_landing(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every distinct body, unparsed, in the field ``radmon``: of one topic table,
    or of all seven when ``table`` is not given."""
    tables = [table] if table else ALL_TABLES
    return reduce(DataFrame.unionByName, [ops.raw_landing(read_topic(spark, tables_dir, t)) for t in tables])


def recharge_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived deposit messages."""
    return _archived(spark, tables_dir, RECHARGE)


def withdraw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived withdrawal messages."""
    return _archived(spark, tables_dir, WITHDRAW)


def transfer_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived transfer messages."""
    return _archived(spark, tables_dir, TRANSFER)


def document_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields and their JSON types of every archived document."""
    parts = [ops.document_fields(_archived(spark, tables_dir, t)) for t in ARCHIVE_TABLES]
    return reduce(DataFrame.unionByName, parts).select("msg_id", "field", "kind")


def archive_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived topic and field: documents carrying it and the JSON types seen."""
    parts = [ops.document_fields(_archived(spark, tables_dir, t)) for t in ARCHIVE_TABLES]
    return ops.field_catalog(reduce(DataFrame.unionByName, parts))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages of all seven topics with the first failed check."""
    parts = [ops.split_archive(read_topic(spark, tables_dir, t))[1] for t in ARCHIVE_TABLES]
    profit = profit_ops.profit_outcomes(read_topic(spark, tables_dir, PROFIT)).filter(F.col("outcome") == profit_ops.REJECTED)
    parts.append(profit)
    for table, parse in ((GRID, strategy_ops.parse_grid), (HOARDING, strategy_ops.parse_hoarding)):
        parsed = parse(read_topic(spark, tables_dir, table)).filter(F.col("reject_reason").isNotNull())
        parts.append(parsed.select(*REJECT_COLUMNS).distinct())
    return reduce(DataFrame.unionByName, [p.select(*REJECT_COLUMNS) for p in parts])


def message_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(msg_id, topic, timestamp, outcome)`` for every distinct message of all topics.

    ``outcome`` is accepted, rejected or filtered (profit messages only). Each
    topic is read and classified in a single pass.
    """
    parts = []
    for table in ARCHIVE_TABLES:
        flagged = ops.flag_objects(read_topic(spark, tables_dir, table))
        parts.append(flagged.select("msg_id", "topic", "timestamp", F.when(F.col("_object"), "accepted").otherwise("rejected").alias("outcome")))
    profit = profit_ops.profit_outcomes(read_topic(spark, tables_dir, PROFIT))
    parts.append(profit.select("msg_id", "topic", "timestamp", F.when(F.col("outcome") == "kept", "accepted").otherwise(F.col("outcome")).alias("outcome")))
    for table, parse in ((GRID, strategy_ops.parse_grid), (HOARDING, strategy_ops.parse_hoarding)):
        parsed = parse(read_topic(spark, tables_dir, table))
        outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
        parts.append(parsed.select("msg_id", "topic", "timestamp", outcome.alias("outcome")).distinct())
    return reduce(DataFrame.unionByName, parts)


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the seven topic tables."""
    return reduce(DataFrame.unionByName, [read_topic(spark, tables_dir, t) for t in ALL_TABLES])


# Reference SQL (DuckDB, over views named like the topic tables) for checking
# some of these views with an independent engine.

TOPIC_SCAN_SQL = """
SELECT DISTINCT msg_id, topic, "partition", "offset", "timestamp", "key", value
FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
      UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
      UNION ALL SELECT * FROM transfer_msgs) AS m
"""

RAW_LANDING_SQL = """
SELECT DISTINCT msg_id, value AS radmon
FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
      UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
      UNION ALL SELECT * FROM transfer_msgs) AS m
"""

RECHARGE_ARCHIVE_SQL = """
SELECT DISTINCT msg_id, topic, "partition", "offset", "timestamp", value
FROM recharge_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

WITHDRAW_ARCHIVE_SQL = """
SELECT DISTINCT msg_id, topic, "partition", "offset", "timestamp", value
FROM withdraw_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

TRANSFER_ARCHIVE_SQL = """
SELECT DISTINCT msg_id, topic, "partition", "offset", "timestamp", value
FROM transfer_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""
