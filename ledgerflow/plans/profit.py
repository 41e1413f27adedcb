"""Profit reports over the landed ``BI_PROFIT`` topic.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one Parquet table per topic (see :mod:`ledgerflow.sources.topics`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import profit as ops
from ledgerflow.operators import strategy as strategy_ops
from ledgerflow.operators.ordered import with_arrival
from ledgerflow.sources.topics import (
    GRID, HOARDING, PROFIT, PROFIT_ALERT_TOPIC, distinct_messages, read_topic,
)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.valid_profit(read_topic(spark, tables_dir, PROFIT))


def _window_tasks(spark: SparkSession, tables_dir: str) -> int:
    return ops.window_tasks(read_topic(spark, tables_dir, PROFIT))


def profit_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ``(address, profit)`` pairs, one per distinct message."""
    return _valid(spark, tables_dir).select("msg_id", "address", "profit")


def sliding_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept message with the ten 10-minute windows holding its time."""
    rows = ops.assign_windows(_valid(spark, tables_dir).select("msg_id", "timestamp"))
    return rows.select("msg_id", "window_start", "window_end")


def sliding_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profit per address and 10-minute window sliding every minute."""
    return _window_sums(spark, tables_dir)


def _window_sums(spark: SparkSession, tables_dir: str, with_day: bool = False) -> DataFrame:
    return ops.window_sums(_valid(spark, tables_dir), tasks=_window_tasks(spark, tables_dir), with_day=with_day)


def _arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept profit rows with the time at which they arrived, told from all messages of their partition."""
    columns = ["msg_id", "partition", "offset", "timestamp", "address", F.col("profit").cast("decimal(36,18)").alias("profit"), "outcome"]
    classified = ops.classify_profit(read_topic(spark, tables_dir, PROFIT)).select(*columns)
    kept = with_arrival(classified).filter(F.col("outcome") == ops.KEPT)
    return distinct_messages(kept.select("msg_id", "timestamp", "arrival", "address", "profit"))


def sliding_profit_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding profit by arrival: what the live job would have published had it run all along.

    The live job times a message by the clock when it comes in. For a landed topic
    that clock is the latest timestamp seen in the message's partition so far, so
    the result is the same on every run.
    """
    return ops.window_sums(_arrived(spark, tables_dir), time_col="arrival", tasks=_window_tasks(spark, tables_dir))


def profit_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published windows that late messages change, with the sum published and the full sum."""
    return ops.window_corrections(_arrived(spark, tables_dir), _window_tasks(spark, tables_dir))


def keyed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profit and message count per address over the whole topic."""
    return ops.keyed_totals(_valid(spark, tables_dir))


def profit_daily_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily profit and count per address (UTC days)."""
    return ops.daily_totals(_valid(spark, tables_dir))


def profit_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running profit per address in arrival order."""
    return ops.running_totals(ops.valid_profit(read_topic(spark, tables_dir, PROFIT), position=True))


def top_profit_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten addresses by profit in every sliding window."""
    return ops.top_addresses_per_window(sliding_profit(spark, tables_dir))


def profit_window_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst window profit per address and when they started."""
    return ops.window_extremes(sliding_profit(spark, tables_dir))


def publish_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert messages the sliding profit job publishes."""
    return ops.publish_messages(sliding_profit(spark, tables_dir), PROFIT_ALERT_TOPIC)


def active_addresses_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per sliding window."""
    return ops.active_addresses(_valid(spark, tables_dir))


def profit_hot_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses carrying at least 1% of all kept profit messages."""
    return ops.hot_addresses(_valid(spark, tables_dir))


def profit_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and approximate median, p90 and p99 of profit values."""
    return ops.daily_quantiles(_valid(spark, tables_dir))


def profit_alarm_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window profits far outside each address's learnt normal range."""
    return ops.window_alarms(_window_sums(spark, tables_dir, with_day=True))


def profit_alarm_feed(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """The alarm message of every window more than ``threshold`` deviations from its address's mean."""
    alarms = ops.window_alarms(_window_sums(spark, tables_dir, with_day=True), threshold)
    return alarms.select("address", "window_start", "window_end", "profit", "score", ops.message_body().alias("value"))


def profit_strategy_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit messages with the type and status their strategy had when they were sent."""
    log = strategy_ops.snapshots(read_topic(spark, tables_dir, GRID), read_topic(spark, tables_dir, HOARDING))
    return ops.message_strategies(read_topic(spark, tables_dir, PROFIT), log)


def profit_by_strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profit per strategy id, with the strategy's current type, status and address."""
    state = strategy_ops.current_state(
        strategy_ops.snapshots(read_topic(spark, tables_dir, GRID), read_topic(spark, tables_dir, HOARDING))
    )
    return ops.profit_per_strategy(read_topic(spark, tables_dir, PROFIT), state)


def profit_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept, filtered and rejected profit messages (for checks of the classifier)."""
    outcomes = ops.profit_outcomes(read_topic(spark, tables_dir, PROFIT))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
