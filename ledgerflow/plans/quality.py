"""Data-quality reports over all seven landed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import quality as ops
from ledgerflow.plans.archive import all_messages, message_outcomes, rejected_messages


def reject_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined message of every topic with its reason."""
    return rejected_messages(spark, tables_dir)


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly messages, rejected and filtered per topic."""
    return ops.hourly_outcomes(message_outcomes(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that landed more than once."""
    return ops.copies_per_message(all_messages(spark, tables_dir))


def resent_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON object bodies sent under several message ids."""
    return ops.resent_object_bodies(all_messages(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset runs per topic partition."""
    return ops.offset_gaps(all_messages(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """Messages more than ``delay_ms`` behind earlier offsets of their partition."""
    return ops.late_messages(all_messages(spark, tables_dir), delay_ms)


def topic_volume_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and body bytes per topic and minute."""
    return ops.volume_by_minute(all_messages(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest message per key in every topic (a compacted view)."""
    return ops.latest_per_key(all_messages(spark, tables_dir))


# Reference SQL (DuckDB, over views named like the topic tables) for checking
# some of these reports with an independent engine.

REDELIVERED_MESSAGES_SQL = """
SELECT msg_id, topic, count(*) AS copies
FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
       UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
       UNION ALL SELECT * FROM transfer_msgs) AS m
GROUP BY msg_id, topic
HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
       UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
       UNION ALL SELECT * FROM transfer_msgs) AS m),
n AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing
FROM n WHERE nxt > "offset" + 1
"""

LATE_ROWS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, topic, "partition", "offset", "timestamp" FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
       UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
       UNION ALL SELECT * FROM transfer_msgs) AS a),
l AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_ts
  FROM m)
SELECT msg_id, topic, "partition", "offset", "timestamp", epoch_ms(lead_ts) - epoch_ms("timestamp") AS behind_ms
FROM l WHERE epoch_ms(lead_ts) - epoch_ms("timestamp") > 60000
"""

TOPIC_VOLUME_BY_MINUTE_SQL = """
WITH m AS (SELECT DISTINCT msg_id, topic, "timestamp", value FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
       UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
       UNION ALL SELECT * FROM transfer_msgs) AS a)
SELECT topic, to_timestamp(floor(epoch_ms("timestamp") / 60000) * 60) AS minute,
       count(*) AS messages, sum(coalesce(strlen(value), 0)) AS bytes
FROM m GROUP BY 1, 2
"""

LATEST_PER_KEY_SQL = """
WITH r AS (
  SELECT topic, "key", msg_id, value,
         row_number() OVER (PARTITION BY topic, "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
       UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
       UNION ALL SELECT * FROM transfer_msgs) AS a WHERE "key" IS NOT NULL)
SELECT topic, "key", msg_id, value FROM r WHERE rn = 1
"""

RESENT_BODIES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, topic, "timestamp", "partition", "offset", value FROM (SELECT * FROM profit_msgs UNION ALL SELECT * FROM chain_log_msgs UNION ALL SELECT * FROM grid_msgs
       UNION ALL SELECT * FROM hoarding_msgs UNION ALL SELECT * FROM recharge_msgs UNION ALL SELECT * FROM withdraw_msgs
       UNION ALL SELECT * FROM transfer_msgs) AS a
           WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT topic, arg_min(msg_id, ("timestamp", "partition", "offset")) AS first_msg_id, count(*) AS sends
FROM m GROUP BY topic, value HAVING count(*) >= 2
"""
