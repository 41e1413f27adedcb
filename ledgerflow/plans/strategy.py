"""Strategy reports over the landed ``BI_GRID`` and ``BI-HOARDING`` topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import flexible_time_sql
from ledgerflow.operators import strategy as ops
from ledgerflow.sources.topics import GRID, HOARDING, read_topic

STATE_COLUMNS = ops.RECORD


def _grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, GRID)


def _hoarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, HOARDING)


def _accepted_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ops.parse_grid(_grid(spark, tables_dir))
    return ops.grid_texts(ops.grid_balances(parsed.filter(F.col("reject_reason").isNull())))


def _accepted_hoarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hoarding_fee_texts(ops.parse_hoarding(_hoarding(spark, tables_dir)).filter(F.col("reject_reason").isNull()))


def _log(spark: SparkSession, tables_dir: str, grid: bool = True, hoarding: bool = True) -> DataFrame:
    return ops.change_log(_grid(spark, tables_dir) if grid else None, _hoarding(spark, tables_dir) if hoarding else None)


def _snapshots(spark: SparkSession, tables_dir: str, grid: bool = True, hoarding: bool = True) -> DataFrame:
    return ops.snapshots(_grid(spark, tables_dir) if grid else None, _hoarding(spark, tables_dir) if hoarding else None)


def decode_hoarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hoarding bodies bound to the 24-field schema (JSON objects only)."""
    parsed = ops.parse_hoarding(_hoarding(spark, tables_dir)).filter(F.col("is_object"))
    return parsed.select("msg_id", *ops.HOARDING_COLUMNS).distinct()


def normalize_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted grid snapshots as strategy records."""
    return ops.with_fee_map(_log(spark, tables_dir, hoarding=False)).select("msg_id", *STATE_COLUMNS)


def normalize_hoarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted coin-accumulation snapshots as strategy records."""
    return ops.with_fee_map(_log(spark, tables_dir, grid=False)).select("msg_id", *STATE_COLUMNS)


def strategy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record id, type and address type of every accepted snapshot."""
    return _log(spark, tables_dir).select("msg_id", "id", "type", "addressType")


def grid_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available, unsold and used amounts of every accepted grid snapshot."""
    return _accepted_grid(spark, tables_dir).select("msg_id", "available", "unsold", "used").distinct()


def amount_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid amounts, differences and fees as text keeping the written scale."""
    return _accepted_grid(spark, tables_dir).select(
        "msg_id", "oriCoinAmount", "aviCoinAmount", "unsoldCoinAmount", "cumulativeUsageAmount", "coin_fee", "goods_fee"
    ).distinct()


def amount_text_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hoarding amounts as text without trailing zeros."""
    return _log(spark, tables_dir, grid=False).select(
        "msg_id", "oriCoinAmount", "aviCoinAmount", "unsoldCoinAmount", "cumulativeUsageAmount"
    )


def fee_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accepted snapshot and fee coin."""
    log = _log(spark, tables_dir)
    return log.select("msg_id", F.explode("fee_entries").alias("e")).select("msg_id", "e.coin", "e.fee")


def fee_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee entries lost to a later entry naming the same coin."""
    grid = ops.fee_overwrites(_accepted_grid(spark, tables_dir), ops.GRID_FEE_PAIRS)
    hoarding = ops.fee_overwrites(_accepted_hoarding(spark, tables_dir), ops.HOARDING_FEE_PAIRS)
    return grid.unionByName(hoarding).distinct()


def epoch_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end instants of accepted hoarding snapshots."""
    return _log(spark, tables_dir, grid=False).select("msg_id", "startTime", "endTime")


def flexible_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid time fields in any accepted form as UTC instants (JSON objects only)."""
    parsed = ops.parse_grid(_grid(spark, tables_dir)).filter(F.col("is_object"))
    return parsed.selectExpr(
        "msg_id",
        f"{flexible_time_sql('createdAt')} AS created_at",
        f"{flexible_time_sql('endTime')} AS end_time",
        f"{flexible_time_sql('updatedAt')} AS updated_at",
    ).distinct()


def strategy_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted snapshot, normalised, with its position."""
    return ops.with_fee_map(_log(spark, tables_dir)).select("msg_id", "topic", "partition", "offset", "timestamp", *STATE_COLUMNS)


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning message position and number of updates per record id."""
    return ops.latest_records(_log(spark, tables_dir)).select("id", "topic", "partition", "offset", "updates")


def grid_strategy_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of every grid strategy."""
    return ops.current_state(_snapshots(spark, tables_dir, hoarding=False))


def hoarding_strategy_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of every coin-accumulation strategy."""
    return ops.current_state(_snapshots(spark, tables_dir, grid=False))


def strategy_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared strategy table: current record per id over both kinds."""
    return ops.current_state(_snapshots(spark, tables_dir))


def strategy_state_as_of(spark: SparkSession, tables_dir: str, instant: Column | None = None) -> DataFrame:
    """The strategy table as it stood at ``instant`` (default 2026-03-05 00:00 UTC)."""
    return ops.state_as_of(_snapshots(spark, tables_dir), ops.as_of_default() if instant is None else instant)


def strategy_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of every strategy, with the status before and after."""
    return ops.status_transitions(_log(spark, tables_dir))


def strategy_fee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees each strategy paid between consecutive snapshots, per coin."""
    return ops.fee_history(_log(spark, tables_dir))


def strategy_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strategies per type and status at the end of each day."""
    return ops.status_counts_by_day(_snapshots(spark, tables_dir))


def strategy_fee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee totals of the current strategies per coin."""
    return ops.fee_totals(strategy_current_state(spark, tables_dir))


def strategy_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount totals of the current strategies per type and status."""
    return ops.amount_totals(strategy_current_state(spark, tables_dir))


def address_strategy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current strategies per address."""
    return ops.address_summary(strategy_current_state(spark, tables_dir))


def strategy_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time of ended strategies in the current state."""
    return ops.durations(strategy_current_state(spark, tables_dir))
