"""Wallet and address reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import addresses as address_ops
from ledgerflow.operators import chain_log as chain_ops
from ledgerflow.operators import funds, graph
from ledgerflow.operators import profit as profit_ops
from ledgerflow.operators import strategy as strategy_ops
from ledgerflow.operators import wallet as ops
from ledgerflow.session import checkpointed
from ledgerflow.sources.topics import (
    CHAIN_LOG, GRID, HOARDING, PROFIT, RECHARGE, TOPIC_OF_TABLE, TRANSFER, WALLET_TABLES, WITHDRAW, distinct_messages, read_topic,
)


def _orders(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return ops.distinct_orders(ops.wallet_messages(read_topic(spark, tables_dir, table), table))


def wallet_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amounts per wallet topic, day, coin and status."""
    orders = reduce(DataFrame.unionByName, [_orders(spark, tables_dir, t) for t in WALLET_TABLES])
    return ops.daily_totals(orders)


def wallet_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful deposits minus successful withdrawals per address and coin."""
    return ops.net_flow(_orders(spark, tables_dir, RECHARGE), _orders(spark, tables_dir, WITHDRAW))


def _ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ledger_entries(*[_orders(spark, tables_dir, table) for table in (RECHARGE, WITHDRAW, TRANSFER)])


def wallet_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful deposit, withdrawal and transfer with the running balance per address and coin."""
    return ops.ledger(_ledger_entries(spark, tables_dir))


def wallet_fund_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which deposits and incoming transfers each outgoing order was paid from, oldest first."""
    return funds.fund_usage(_ledger_entries(spark, tables_dir))


def transfer_fund_trace(spark: SparkSession, tables_dir: str, suspects: list[str] | None = None) -> DataFrame:
    """Every address that money from the ``suspects`` may have reached; by default from the busiest sender."""
    transfers = checkpointed(funds.traceable(_orders(spark, tables_dir, TRANSFER)))
    starts = spark.createDataFrame([(a,) for a in suspects], "address string") if suspects is not None else funds.busiest_sender(transfers)
    return funds.fund_trace(transfers, starts)


def transfer_address_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses linked by transfers, grouped into connected components."""
    typed = ops.wallet_messages(read_topic(spark, tables_dir, TRANSFER), TRANSFER)
    edges = typed.filter(
        F.col("is_object") & (F.length("fromAddress") > 0) & (F.length("toAddress") > 0)
    ).select(F.col("fromAddress").alias("src"), F.col("toAddress").alias("dst"))
    return graph.connected_components(edges)


def _address_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    profit = profit_ops.valid_profit(read_topic(spark, tables_dir, PROFIT), address_kind="text").select("msg_id", "address")
    chain = chain_ops.archived_chain_logs(read_topic(spark, tables_dir, CHAIN_LOG), ["from_address", "to_address"], text_addresses=True)
    chain_rows = chain.select("msg_id", F.explode(F.array("from_address", "to_address")).alias("address"))
    log = strategy_ops.change_log(read_topic(spark, tables_dir, GRID), read_topic(spark, tables_dir, HOARDING), address_kind="text")
    wallet = []
    for table in WALLET_TABLES:
        typed = distinct_messages(ops.wallet_messages(read_topic(spark, tables_dir, table), table).filter(F.col("is_object")))
        wallet.append(typed.select("msg_id", F.explode(F.array("address", "fromAddress", "toAddress")).alias("address")))
    parts = [profit, chain_rows, log.select("msg_id", "address"), *wallet]
    return reduce(DataFrame.unionByName, parts)


def address_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses written in more than one spelling (case or padding)."""
    return address_ops.case_variants(_address_mentions(spark, tables_dir))


def address_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity profile per address across all topics."""
    profit = profit_ops.valid_profit(read_topic(spark, tables_dir, PROFIT)).select("address", "timestamp")
    chain = chain_ops.archived_chain_logs(read_topic(spark, tables_dir, CHAIN_LOG), ["from_address", "timestamp"]).select(
        F.col("from_address").alias("address"), "timestamp"
    )
    orders = reduce(DataFrame.unionByName, [_orders(spark, tables_dir, t) for t in WALLET_TABLES])
    log = checkpointed(strategy_ops.change_log(read_topic(spark, tables_dir, GRID), read_topic(spark, tables_dir, HOARDING)))
    state = strategy_ops.current_state(log)
    sources = {
        "profit_messages": profit,
        "chain_logs": chain,
        "wallet_orders": orders.select(F.col("party").alias("address"), "timestamp"),
        "_strategy_records": log.select("address", "timestamp"),
    }
    profile = address_ops.activity(sources, state.select("address"))
    return profile.select("address", "profit_messages", "chain_logs", "strategies", "wallet_orders", "first_seen", "last_seen")


def address_sessions(spark: SparkSession, tables_dir: str, idle: str = "30 minutes") -> DataFrame:
    """Each address's activity over all topics, split where it pauses for more than ``idle``."""
    def messages(table: str) -> DataFrame:
        return read_topic(spark, tables_dir, table)

    profit = profit_ops.valid_profit(messages(PROFIT)).select("address", "timestamp", F.lit(TOPIC_OF_TABLE[PROFIT]).alias("topic"))
    log = strategy_ops.change_log(messages(GRID), messages(HOARDING)).select("address", "timestamp", "topic")
    chain = chain_ops.archived_chain_logs(messages(CHAIN_LOG), ["topic", "timestamp", "from_address"], text_addresses=True)
    wallet = [
        distinct_messages(ops.wallet_messages(messages(t), t).filter("is_object").select("msg_id", F.col("party").alias("address"), "timestamp", "topic"))
        for t in WALLET_TABLES
    ]
    parts = [profit, log, chain.withColumnRenamed("from_address", "address"), *wallet]
    return address_ops.sessions(reduce(DataFrame.unionByName, [p.select("address", "timestamp", "topic") for p in parts]), idle)
