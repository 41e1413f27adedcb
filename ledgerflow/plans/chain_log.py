"""Chain-log reports over the landed ``BI_CHAIN_LOG`` topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import chain_log as ops
from ledgerflow.sources.topics import CHAIN_LOG, GAS_ALERT_TOPIC, read_topic


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, CHAIN_LOG)


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed chain-log fields, one row per distinct JSON-object message."""
    columns = ["tx_hash", "from_address", "function", "gas_used", "gas_fee", "event_time"]
    typed = ops.typed_chain_logs(_messages(spark, tables_dir), columns)
    return typed.filter(F.col("is_object")).select(
        "msg_id", "tx_hash", "from_address",
        F.col("function").cast("int").alias("function"), "gas_used", "gas_fee", "event_time",
    )


def gas_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-log messages with a gas-alert function code, body unchanged."""
    return ops.gas_alerts(_messages(spark, tables_dir)).select("msg_id", "topic", "partition", "offset", "timestamp", "value")


def publish_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages forwarded to the gas-alert topic."""
    return ops.forward_messages(ops.gas_alerts(_messages(spark, tables_dir)), GAS_ALERT_TOPIC)


def chain_log_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived chain-log messages (the forwarded ones are in :func:`publish_raw`)."""
    archived = ops.archived_chain_logs(_messages(spark, tables_dir), ["topic", "partition", "offset", "timestamp"], keep_value=True)
    return archived.select("msg_id", "topic", "partition", "offset", "timestamp", "value")


def gas_alert_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forwarded gas alerts per UTC hour and function code."""
    return ops.hourly_alert_counts(ops.gas_alerts(_messages(spark, tables_dir)))


def chain_log_function_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived chain logs per UTC day and function code."""
    return ops.daily_function_counts(ops.archived_chain_logs(_messages(spark, tables_dir), ["timestamp", "function", "forwarded"]))


def gas_spend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas spend per sending address, chain and UTC day."""
    columns = ["timestamp", "from_address", "chain_id", "status", "gas_fee"]
    return ops.daily_gas_spend(ops.typed_chain_logs(_messages(spark, tables_dir), columns))


def chain_log_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per on-chain log event, resent copies collapsed."""
    columns = ["timestamp", "partition", "offset", "tx_hash", "log_index"]
    return ops.unique_log_events(ops.typed_chain_logs(_messages(spark, tables_dir), columns))


def gas_price_alerts(spark: SparkSession, tables_dir: str, factor: float = 10) -> DataFrame:
    """Transactions that paid more than ``factor`` times the usual gas price of the day before."""
    return ops.gas_price_outliers(_messages(spark, tables_dir), factor)


# Reference SQL (DuckDB, over views named like the topic tables): the selected
# gas-alert messages, with the function code truncated toward zero.
GAS_FILTER_SQL = """
SELECT DISTINCT msg_id, topic, "partition", "offset", "timestamp", value
FROM chain_log_msgs
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND trunc(TRY_CAST(json_extract_string(value, '$.function') AS DOUBLE)) IN (600, 700, 1000, 1200, 1300)
"""

# Reference SQL (DuckDB): gas alerts per UTC hour and function code.
GAS_ALERT_COUNTS_HOURLY_SQL = """
WITH m AS (SELECT DISTINCT msg_id, "timestamp", value FROM chain_log_msgs
           WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (SELECT *, CAST(trunc(TRY_CAST(json_extract_string(value, '$.function') AS DOUBLE)) AS INTEGER) AS function FROM m)
SELECT to_timestamp(floor(epoch_ms("timestamp") / 3600000) * 3600) AS hour, function, count(*) AS alerts
FROM f WHERE function IN (600, 700, 1000, 1200, 1300)
GROUP BY 1, 2
"""

# Reference SQL (DuckDB): archived chain logs per UTC day and function code
# (0 when absent or null, null when not a number), with the forwarded ones.
CHAIN_LOG_FUNCTION_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, "timestamp", value FROM chain_log_msgs
           WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (
  SELECT *, CASE WHEN json_extract(value, '$.function') IS NULL OR json_type(value, '$.function') = 'NULL' THEN 0
                 ELSE TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.function') AS DOUBLE)) AS INTEGER) END AS function
  FROM m)
SELECT CAST(to_timestamp(floor(epoch_ms("timestamp") / 86400000) * 86400) AS DATE) AS day, function,
       count(*) AS messages, count(*) FILTER (WHERE function IN (600, 700, 1000, 1200, 1300)) AS forwarded
FROM f GROUP BY 1, 2
"""

# Reference SQL (DuckDB): one row per (txHash, logIndex) with its first message and copies.
CHAIN_LOG_UNIQUE_SQL = """
WITH m AS (SELECT DISTINCT msg_id, "timestamp", "partition", "offset", value FROM chain_log_msgs
           WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.txHash') = 'VARCHAR'),
e AS (SELECT *, json_extract_string(value, '$.txHash') AS tx_hash,
             TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.logIndex') AS DOUBLE)) AS INTEGER) AS log_index FROM m)
SELECT tx_hash, log_index, arg_min(msg_id, ("timestamp", "partition", "offset")) AS msg_id, count(*) AS copies
FROM e GROUP BY tx_hash, log_index
"""
