"""On-chain log events: typed fields, gas-alert routing and per-day reports.

Every chain-log object is archived. Those whose ``function`` code is one of
the gas-alert codes are also forwarded, body unchanged, to the gas-alert topic.
The code is read like every integer here: a JSON number or numeric string,
fraction dropped toward zero, so ``1200``, ``"1200"``, ``1200.0`` and
``1200.9`` all select the message. No gas amount is read for routing and no
threshold applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json_values import keep_where, parse_fields
from ledgerflow.functions.times import utc_day, utc_hour
from ledgerflow.operators.ordered import lower_medians
from ledgerflow.session import checkpointed
from ledgerflow.sources.topics import distinct_messages

# Function codes whose chain logs are forwarded to the gas-alert topic.
GAS_ALERT_CODES = (600, 700, 1000, 1200, 1300)

CHAIN_LOG_FIELDS = {
    "txHash": "text",
    "from": "string",
    "to": "string",
    "function": "int",
    "gasUsed": "long",
    "gasFee": "amount",
    "eventTime": "long",
    "chainId": "long",
    "logIndex": "int",
    "status": "int",
}
ENVELOPE = ["msg_id", "topic", "partition", "offset", "timestamp"]


TYPED_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "tx_hash", "from_address", "to_address", "function",
    "gas_used", "gas_fee", "event_time", "chain_id", "log_index", "status", "forwarded",
]


def typed_chain_logs(
    messages: DataFrame, columns: list[str] | None = None, keep_value: bool = False, text_addresses: bool = False
) -> DataFrame:
    """Every distinct chain-log message with ``msg_id``, ``is_object`` and the
    typed ``columns`` (default: all of :data:`TYPED_COLUMNS`).

    ``function`` follows the archive rules: 0 when absent or null, null when
    present but not numeric. ``forwarded`` is true for gas-alert codes.
    ``value`` is carried only when ``keep_value`` (forwarding needs the body).
    With ``text_addresses`` a non-string ``from``/``to`` reads as null. Only the
    requested columns cross the de-duplication shuffle.
    """
    wanted = columns or TYPED_COLUMNS
    cols = ENVELOPE + ["value"]
    fields = {**CHAIN_LOG_FIELDS, **({"from": "text", "to": "text"} if text_addresses else {})}
    parsed = parse_fields(messages.select(*cols), fields)
    code = F.when(F.col("function__state") == "missing", F.lit(0)).otherwise(F.col("function"))
    typed = {
        "topic": F.col("topic"), "partition": F.col("partition"), "offset": F.col("offset"), "timestamp": F.col("timestamp"),
        "tx_hash": F.col("txHash"), "from_address": F.col("from"), "to_address": F.col("to"), "function": code,
        "gas_used": F.col("gasUsed"), "gas_fee": F.col("gasFee"), "event_time": F.col("eventTime"),
        "chain_id": F.col("chainId"), "log_index": F.col("logIndex"), "status": F.col("status"),
        "forwarded": F.col("is_object") & F.coalesce(code.isin(*GAS_ALERT_CODES), F.lit(False)),
    }
    selected = parsed.select(
        "msg_id", *(["value"] if keep_value else []), "is_object", *[typed[c].alias(c) for c in wanted]
    )
    return distinct_messages(selected)


def archived_chain_logs(
    messages: DataFrame, columns: list[str] | None = None, keep_value: bool = False, text_addresses: bool = False
) -> DataFrame:
    """Chain-log messages whose body is a JSON object, typed (see :func:`typed_chain_logs`)."""
    typed = typed_chain_logs(messages, columns, keep_value, text_addresses)
    return keep_where(typed, F.col("is_object"), [c for c in typed.columns if c != "is_object"])


def gas_alerts(messages: DataFrame) -> DataFrame:
    """Messages forwarded to the gas-alert topic: envelope, code and the body unchanged."""
    cols = ENVELOPE + ["value"]
    parsed = parse_fields(messages.select(*cols), {"function": "int"})
    selected = keep_where(
        parsed,
        F.col("is_object") & F.coalesce(F.col("function").isin(*GAS_ALERT_CODES), F.lit(False)),
        cols + ["function"],
    )
    return distinct_messages(selected)


def forward_messages(alerts: DataFrame, topic: str) -> DataFrame:
    """Outgoing gas-alert messages: the body byte for byte, tag = topic, no key."""
    return alerts.select(F.lit(topic).alias("topic"), F.lit(topic).alias("tag"), "value")


def hourly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Forwarded alerts per UTC hour and function code."""
    return alerts.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "function").agg(F.count(F.lit(1)).alias("alerts"))


def daily_function_counts(archived: DataFrame) -> DataFrame:
    """Archived chain logs per UTC day and function code, with how many were forwarded."""
    return archived.groupBy(utc_day(F.col("timestamp")).alias("day"), "function").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("forwarded"), F.lit(1))).alias("forwarded"),
    )


def daily_gas_spend(typed: DataFrame) -> DataFrame:
    """Gas fees per sending address, chain and UTC day (exact sums)."""
    kept = typed.filter(F.col("is_object") & F.col("from_address").isNotNull() & F.col("gas_fee").isNotNull())
    return kept.groupBy("from_address", "chain_id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(F.col("status") == 0, F.lit(1))).alias("failed"),
        F.sum("gas_fee").cast("decimal(38,18)").alias("gas_fee"),
    )


def unique_log_events(typed: DataFrame) -> DataFrame:
    """One row per ``(txHash, logIndex)``: its first message and how many carried it.

    ``min`` over ``(timestamp, partition, offset, msg_id)`` structs is a partial
    aggregate, so resent copies are combined before the shuffle.
    """
    kept = typed.filter(F.col("is_object") & F.col("tx_hash").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset", "msg_id"))
    return kept.groupBy("tx_hash", "log_index").agg(first.alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "tx_hash", "log_index", F.col("first.msg_id").alias("msg_id"), "copies"
    )


def gas_price_outliers(messages: DataFrame, factor: float = 10) -> DataFrame:
    """Transactions whose gas price is more than ``factor`` times what was usual on their chain the day before.

    A transaction counts once, by its first message that names a hash, a chain and an
    exact price. The usual price is the median of the chain's transactions of a day.
    """
    parsed = parse_fields(messages.select(*ENVELOPE, "value"), {"txHash": "text", "chainId": "long", "gasPrice": "amount"})
    usable = F.col("is_object") & F.col("txHash").isNotNull() & F.col("chainId").isNotNull() & F.col("gasPrice").isNotNull()
    priced = keep_where(parsed, usable, [
        F.col("chainId").alias("chain_id"), F.col("txHash").alias("tx_hash"), F.struct("timestamp", "partition", "offset", "msg_id", "gasPrice").alias("first")
    ])
    first = priced.groupBy("chain_id", "tx_hash").agg(F.min("first").alias("first"))
    transactions = checkpointed(first.select(
        "chain_id", "tx_hash", "first.msg_id", "first.timestamp", F.col("first.gasPrice").alias("gas_price"), utc_day(F.col("first.timestamp")).alias("day")
    ))
    usual = lower_medians(transactions, ["chain_id", "day"], "gas_price", "usual_price").withColumn("day", F.date_add("day", 1))
    times = F.lit(str(factor)).cast("decimal(18,6)")
    alerts = transactions.join(usual, ["chain_id", "day"]).filter(F.col("gas_price") / times > F.col("usual_price"))
    return alerts.select("chain_id", "tx_hash", "msg_id", "timestamp", "gas_price", "usual_price")
