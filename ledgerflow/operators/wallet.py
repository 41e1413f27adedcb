"""Wallet orders from the deposit, withdrawal and transfer archives.

An order is ``(topic, order number)``; a resent order counts once, taken from
its first message by ``(timestamp, partition, offset)``. Only archived
messages (JSON objects) whose order number is a JSON string and whose amount
is an exact decimal count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json_values import parse_fields
from ledgerflow.functions.times import utc_day
from ledgerflow.operators.ordered import running_sum
from ledgerflow.sources.topics import RECHARGE, TRANSFER, WITHDRAW

SUCCESS = "success"
ORDER_NUMBER = {RECHARGE: "orderNo", WITHDRAW: "orderNo", TRANSFER: "transferNo"}
ACCOUNT = ["address", "coin"]
LEDGER_ORDER = ["timestamp", "topic", "partition", "offset", "_second"]
PARTY = {RECHARGE: "address", WITHDRAW: "address", TRANSFER: "fromAddress"}


def wallet_messages(messages: DataFrame, table: str) -> DataFrame:
    """Typed wallet messages of one topic: order number, parties, coin, status, amount.

    A message delivered twice gives two equal rows.
    """
    fields = {
        ORDER_NUMBER[table]: "text", "address": "text", "fromAddress": "text", "toAddress": "text",
        "coin": "string", "status": "string", "amount": "amount",
    }
    parsed = parse_fields(messages.select("msg_id", "topic", "partition", "offset", "timestamp", "value"), fields)
    return parsed.select(
        "msg_id", "topic", "partition", "offset", "timestamp", "is_object",
        F.col(ORDER_NUMBER[table]).alias("order_no"),
        F.col(PARTY[table]).alias("party"),
        "address", "fromAddress", "toAddress", "coin", "status", "amount",
    )


def distinct_orders(typed: DataFrame) -> DataFrame:
    """One row per order: the first valid message of each ``(topic, order_no)``.

    ``min_by`` is a partial aggregate, so resent copies collapse map-side.
    """
    valid = typed.filter(F.col("is_object") & F.col("order_no").isNotNull() & F.col("amount").isNotNull())
    first = F.min_by(
        F.struct("msg_id", "timestamp", "partition", "offset", "party", "address", "fromAddress", "toAddress", "coin", "status", "amount"),
        F.struct("timestamp", "partition", "offset"),
    )
    return valid.groupBy("topic", "order_no").agg(first.alias("o")).select("topic", "order_no", "o.*")


def successful(orders: DataFrame) -> DataFrame:
    """Orders whose status reads success, white space around it and case aside."""
    return orders.filter(F.lower(F.btrim("status", F.lit(" \t\r\n"))) == SUCCESS)


def ledger_entries(deposits: DataFrame, withdrawals: DataFrame, transfers: DataFrame) -> DataFrame:
    """One entry per successful order and side, to be read in :data:`LEDGER_ORDER`.

    An account is an address and a coin, both exactly as written; a null coin is a
    coin of its own. Entries follow the position of the order's first message, and a
    transfer leaves its source before it reaches its target. Fees are not included.
    """
    def side(orders: DataFrame, direction: str, address: str) -> DataFrame:
        amount = F.col("amount") if direction == "in" else -F.col("amount")
        return successful(orders).filter(F.col(address).isNotNull()).select(
            "topic", "order_no", F.lit(direction).alias("direction"), F.col(address).alias("address"), "coin",
            "timestamp", "partition", "offset", amount.cast("decimal(36,18)").alias("amount"), F.lit(direction == "in").alias("_second"),
        )

    return (
        side(deposits, "in", "party").unionByName(side(withdrawals, "out", "party"))
        .unionByName(side(transfers, "out", "fromAddress")).unionByName(side(transfers, "in", "toAddress"))
    )


def ledger(entries: DataFrame) -> DataFrame:
    """The entries with the account's balance after each."""
    return running_sum(entries, ACCOUNT, LEDGER_ORDER, "amount", "balance").drop("partition", "offset", "_second")


def daily_totals(orders: DataFrame) -> DataFrame:
    """Orders and exact amounts per topic, UTC day, coin and status."""
    return orders.groupBy("topic", utc_day(F.col("timestamp")).alias("day"), "coin", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,18)").alias("amount")
    )


def net_flow(recharge_orders: DataFrame, withdraw_orders: DataFrame) -> DataFrame:
    """Successful deposits minus successful withdrawals per address and coin."""
    def signed(orders: DataFrame, sign: int) -> DataFrame:
        ok = successful(orders).filter(F.col("party").isNotNull())
        return ok.select(
            F.col("party").alias("address"), "coin",
            (F.col("amount") if sign > 0 else F.lit(0).cast("decimal(36,18)")).alias("_in"),
            (F.col("amount") if sign < 0 else F.lit(0).cast("decimal(36,18)")).alias("_out"),
        )

    both = signed(recharge_orders, 1).unionByName(signed(withdraw_orders, -1))
    # net is its own sum of signed amounts: subtracting two DECIMAL(38,18) sums
    # would round to 17 fraction digits.
    return both.groupBy("address", "coin").agg(
        F.sum("_in").cast("decimal(38,18)").alias("deposited"),
        F.sum("_out").cast("decimal(38,18)").alias("withdrawn"),
        F.sum(F.col("_in") - F.col("_out")).cast("decimal(38,18)").alias("net"),
    )
