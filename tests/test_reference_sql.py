"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ledgerflow.plans import archive, chain_log, quality
from ledgerflow.sources.topics import ALL_TABLES

CASES = [
    (archive.topic_scan, archive.TOPIC_SCAN_SQL),
    (archive.raw_landing, archive.RAW_LANDING_SQL),
    (archive.recharge_archive, archive.RECHARGE_ARCHIVE_SQL),
    (archive.withdraw_archive, archive.WITHDRAW_ARCHIVE_SQL),
    (archive.transfer_archive, archive.TRANSFER_ARCHIVE_SQL),
    (chain_log.gas_filter, chain_log.GAS_FILTER_SQL),
    (chain_log.gas_alert_counts_hourly, chain_log.GAS_ALERT_COUNTS_HOURLY_SQL),
    (chain_log.chain_log_function_counts, chain_log.CHAIN_LOG_FUNCTION_COUNTS_SQL),
    (chain_log.chain_log_unique, chain_log.CHAIN_LOG_UNIQUE_SQL),
    (quality.redelivered_messages, quality.REDELIVERED_MESSAGES_SQL),
    (quality.resent_bodies, quality.RESENT_BODIES_SQL),
    (quality.offset_gaps, quality.OFFSET_GAPS_SQL),
    (quality.late_rows, quality.LATE_ROWS_SQL),
    (quality.topic_volume_by_minute, quality.TOPIC_VOLUME_BY_MINUTE_SQL),
    (quality.latest_per_key, quality.LATEST_PER_KEY_SQL),
]


def _normal(value):
    if isinstance(value, date) and not isinstance(value, datetime):
        return value.isoformat()
    if isinstance(value, datetime):
        return int(value.replace(tzinfo=value.tzinfo or timezone.utc).timestamp() * 1000)
    if isinstance(value, (Decimal, float)):
        return Decimal(str(value))
    return value


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, table + '.parquet')}')")
    return sorted((tuple(_normal(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def run_spark(df) -> list[tuple]:
    cols = [F.unix_millis(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(_normal(v) for v in row) for row in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, odd_dir, query, sql, scale):
    tables = os.path.join(os.path.dirname(odd_dir), scale)
    assert run_spark(query(spark, tables)) == run_sql(tables, sql)
