"""Trading-strategy snapshots: normalisation, change log and current state.

Two kinds of snapshot feed one strategy table:

* grid snapshots (``BI_GRID``) become records with id ``200_<id>`` and amount
  texts that keep the written scale; differences take the largest operand
  scale;
* coin-accumulation snapshots (``BI-HOARDING``) become records with id
  ``100_<id>`` and amount texts with trailing zeros stripped (fees keep their
  scale).

Accepted snapshots are appended, with their position, to a change log. The
strategy table is the change log's latest record per id by
``(timestamp, partition, offset)``: each new snapshot replaces the stored
record whole, so a field missing from the winner stays null.

Records are deduplicated while their fees are still an entry array (maps
cannot be grouped on); the fee map is built afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.decimal_text import fixed_text_sql, max_scale_sql, plain_text_sql, stripped_text_sql
from ledgerflow.functions.fees import fee_entries_sql, overwritten_fees_sql
from ledgerflow.functions.json_values import AMOUNT, parse_fields
from ledgerflow.functions.times import day_start, flexible_time_sql, utc_day
from ledgerflow.operators.ordered import SUM_TYPE, with_previous
from ledgerflow.session import checkpointed
from ledgerflow.sources.topics import POSITION, distinct_messages

GRID_TYPE, HOARDING_TYPE, ADDRESS_TYPE = 200, 100, 100
ENDED_STATUS = 300
ENVELOPE = ["msg_id", "topic", "partition", "offset", "timestamp"]
RECORD = [
    "id", "type", "startTime", "endTime", "address", "addressType", "status",
    "oriCoinAmount", "aviCoinAmount", "unsoldCoinAmount", "cumulativeUsageAmount", "fees",
]
# Columns of the stored strategy table: a record and its position.
STORED_RECORD = """id string, type int, startTime timestamp, endTime timestamp, address string, addressType int, status int,
    oriCoinAmount string, aviCoinAmount string, unsoldCoinAmount string, cumulativeUsageAmount string, fees map<string, string>,
    topic string, partition int, offset bigint, timestamp timestamp"""
NOT_OBJECT = "body is not a JSON object"

GRID_AMOUNTS = ["oriAmount", "coinAmount", "profitCoin", "extractedCoin", "coinFee", "goodsFee"]
GRID_FIELDS = {
    "id": "long", "address": "string", "coin": "string", "goods": "string", "status": "int",
    "createdAt": "json", "endTime": "json", "updatedAt": "json",
    **{name: "amount" for name in GRID_AMOUNTS},
}

# The 24 fields of a coin-accumulation snapshot, by kind.
HOARDING_STRINGS = ["id", "goodsO", "goodsT", "address", "feeCoin"]
HOARDING_LONGS = ["createdTime", "endTime"]
HOARDING_INTS = ["addressType", "status", "tradeStatus"]
HOARDING_AMOUNTS = [
    "goodsOAmount", "goodsTAmount", "amount", "remainAmount", "notTradedAmount", "tradedAmount",
    "profitAmount", "fee", "goodsTFee", "goodsOFee", "usdtFee", "goodsOTradedAmount",
    "goodsTTradedAmount", "totalTradedAmount",
]
HOARDING_COLUMNS = [
    "id", "goodsO", "goodsT", "goodsOAmount", "goodsTAmount", "createdTime", "endTime", "address",
    "addressType", "status", "amount", "remainAmount", "notTradedAmount", "tradedAmount",
    "profitAmount", "fee", "feeCoin", "tradeStatus", "goodsTFee", "goodsOFee", "usdtFee",
    "goodsOTradedAmount", "goodsTTradedAmount", "totalTradedAmount",
]
HOARDING_FIELDS = {
    **{n: "string" for n in HOARDING_STRINGS},
    **{n: "long" for n in HOARDING_LONGS},
    **{n: "int" for n in HOARDING_INTS},
    **{n: "amount" for n in HOARDING_AMOUNTS},
}
HOARDING_REQUIRED_AMOUNTS = ["amount", "remainAmount", "notTradedAmount", "profitAmount", "goodsOFee", "goodsTFee", "usdtFee"]
USDT = "USDT"


def _ok(name: str) -> Column:
    return F.col(f"{name}__state") == "ok"


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failed check, null when all pass."""
    reason = None
    for passed, text in reversed(checks):
        reason = F.when(~passed, F.lit(text)) if reason is None else F.when(~passed, F.lit(text)).otherwise(reason)
    return reason


# ---------------------------------------------------------------- grid


def parse_grid(messages: DataFrame, address_kind: str = "string") -> DataFrame:
    """Grid messages with typed fields and ``reject_reason`` (null when accepted)."""
    parsed = parse_fields(messages.select(*ENVELOPE, "value"), {**GRID_FIELDS, "address": address_kind})
    checks = [(F.col("is_object"), NOT_OBJECT), (F.col("coin").isNotNull() & F.col("goods").isNotNull(), "coin or goods missing")]
    checks += [(_ok(name), f"{name} missing or not a decimal within 18 integer and 18 fraction digits") for name in GRID_AMOUNTS]
    return parsed.withColumn("reject_reason", _first_failure(checks))


def grid_balances(accepted: DataFrame) -> DataFrame:
    """Adds ``available``, ``unsold``, ``used`` (exact, may be negative) and their scales."""
    return accepted.selectExpr(
        "*",
        "CAST(profitCoin - extractedCoin AS DECIMAL(38,18)) AS available",
        "CAST(coinAmount - profitCoin AS DECIMAL(38,18)) AS unsold",
        "CAST(oriAmount - (coinAmount - profitCoin) AS DECIMAL(38,18)) AS used",
        f"{max_scale_sql('profitCoin__scale', 'extractedCoin__scale')} AS available__scale",
        f"{max_scale_sql('coinAmount__scale', 'profitCoin__scale')} AS unsold__scale",
        f"{max_scale_sql('oriAmount__scale', 'coinAmount__scale', 'profitCoin__scale')} AS used__scale",
    )


def grid_texts(balanced: DataFrame) -> DataFrame:
    """Adds the amount texts of a grid record (written scale kept).

    Each value is formatted once, in its own projection, and only cut after.
    """
    values = ["oriAmount", "available", "unsold", "used", "coinFee", "goodsFee"]
    fixed = balanced.selectExpr("*", *[f"{fixed_text_sql(v)} AS __fixed_{v}" for v in values])
    names = ["oriCoinAmount", "aviCoinAmount", "unsoldCoinAmount", "cumulativeUsageAmount", "coin_fee", "goods_fee"]
    texts = fixed.selectExpr("*", *[f"{plain_text_sql('__fixed_' + v, v + '__scale')} AS {n}" for v, n in zip(values, names)])
    return texts.drop(*[f"__fixed_{v}" for v in values])


# Fee entries of a grid record, in the order they are written: (coin, fee text).
GRID_FEE_PAIRS = [("coin", "coin_fee"), ("goods", "goods_fee")]


def grid_records(parsed: DataFrame) -> DataFrame:
    """Accepted grid snapshots as strategy records (fees as a sorted entry array)."""
    texts = grid_texts(grid_balances(parsed.filter(F.col("reject_reason").isNull())))
    return texts.selectExpr(
        *ENVELOPE,
        f"concat('{GRID_TYPE}_', coalesce(CAST(id AS STRING), 'null')) AS id",
        f"{GRID_TYPE} AS type",
        f"{flexible_time_sql('createdAt')} AS startTime",
        f"{flexible_time_sql('endTime')} AS endTime",
        "address",
        f"{ADDRESS_TYPE} AS addressType",
        "status",
        "oriCoinAmount", "aviCoinAmount", "unsoldCoinAmount", "cumulativeUsageAmount",
        f"{fee_entries_sql(GRID_FEE_PAIRS)} AS fee_entries",
    )


# ------------------------------------------------------------ hoarding


def parse_hoarding(messages: DataFrame, address_kind: str = "string") -> DataFrame:
    """Hoarding messages bound to the 24-field schema, with ``reject_reason``.

    ``tradeStatus`` is 0 when absent or null.
    """
    parsed = parse_fields(messages.select(*ENVELOPE, "value"), {**HOARDING_FIELDS, "address": address_kind})
    parsed = parsed.withColumn(
        "tradeStatus", F.when(F.col("tradeStatus__state") == "missing", F.lit(0)).otherwise(F.col("tradeStatus"))
    )
    checks = [(F.col("is_object"), NOT_OBJECT), (F.col("createdTime").isNotNull(), "createdTime missing or not an integer")]
    checks += [(F.col(name).isNotNull(), f"{name} missing or not a decimal within 18 integer and 18 fraction digits") for name in HOARDING_REQUIRED_AMOUNTS]
    checks += [(F.col("goodsO").isNotNull() & F.col("goodsT").isNotNull(), "goodsO or goodsT missing")]
    return parsed.withColumn("reject_reason", _first_failure(checks))


# Fee entries of a hoarding record, in the order they are written: (coin, fee text).
HOARDING_FEE_PAIRS = [("goodsO", "goods_o_fee"), ("goodsT", "goods_t_fee"), (f"'{USDT}'", "usdt_fee")]


def hoarding_fee_texts(accepted: DataFrame) -> DataFrame:
    """Adds the fee texts of a hoarding record (written scale kept)."""
    fees = {"goodsOFee": "goods_o_fee", "goodsTFee": "goods_t_fee", "usdtFee": "usdt_fee"}
    fixed = accepted.selectExpr("*", *[f"{fixed_text_sql(v)} AS __fixed_{v}" for v in fees])
    texts = fixed.selectExpr("*", *[f"{plain_text_sql('__fixed_' + v, v + '__scale')} AS {n}" for v, n in fees.items()])
    return texts.drop(*[f"__fixed_{v}" for v in fees])


def hoarding_records(parsed: DataFrame) -> DataFrame:
    """Accepted hoarding snapshots as strategy records (fees as a sorted entry array)."""
    accepted = hoarding_fee_texts(parsed.filter(F.col("reject_reason").isNull()))
    return accepted.selectExpr(
        *ENVELOPE,
        f"concat('{HOARDING_TYPE}_', coalesce(id, 'null')) AS id",
        f"{HOARDING_TYPE} AS type",
        "timestamp_millis(createdTime) AS startTime",
        "timestamp_millis(endTime) AS endTime",
        "address",
        f"{ADDRESS_TYPE} AS addressType",
        "status",
        f"{stripped_text_sql('amount')} AS oriCoinAmount",
        f"{stripped_text_sql('remainAmount')} AS aviCoinAmount",
        f"{stripped_text_sql('notTradedAmount')} AS unsoldCoinAmount",
        f"{stripped_text_sql('profitAmount')} AS cumulativeUsageAmount",
        f"{fee_entries_sql(HOARDING_FEE_PAIRS)} AS fee_entries",
    )


# ----------------------------------------------------- change log, state


def snapshots(grid_messages: DataFrame | None, hoarding_messages: DataFrame | None, address_kind: str = "string") -> DataFrame:
    """Every accepted snapshot of both kinds, normalised, with its position.

    A message delivered twice gives two equal rows. That changes nothing for
    results that take one record per id, which therefore read this directly. With
    ``address_kind="text"``, an address that is not a JSON string is null.
    """
    parts = []
    if grid_messages is not None:
        parts.append(grid_records(parse_grid(grid_messages, address_kind)))
    if hoarding_messages is not None:
        parts.append(hoarding_records(parse_hoarding(hoarding_messages, address_kind)))
    return reduce(DataFrame.unionByName, parts)


def change_log(grid_messages: DataFrame | None, hoarding_messages: DataFrame | None, address_kind: str = "string") -> DataFrame:
    """The :func:`snapshots`, each message once."""
    return distinct_messages(snapshots(grid_messages, hoarding_messages, address_kind))


def with_fee_map(records: DataFrame) -> DataFrame:
    """Replace the fee entry array by the ``fees`` map."""
    return records.withColumn("fees", F.map_from_entries("fee_entries")).drop("fee_entries")


def latest_records(log: DataFrame) -> DataFrame:
    """The last record per id by ``(timestamp, partition, offset)``, whole.

    ``max_by`` is a partial aggregate: each task keeps one candidate per id
    before the shuffle, so a hot id is combined on the map side. Also returns
    the winner's position and the number of records (``updates``).
    """
    fields = [c for c in log.columns if c not in ("id",)]
    winner = F.max_by(F.struct(*fields), F.struct("timestamp", "partition", "offset"))
    return log.groupBy("id").agg(winner.alias("w"), F.count(F.lit(1)).alias("updates")).select("id", "w.*", "updates")


def current_state(log: DataFrame) -> DataFrame:
    """The strategy table: one whole record per id, fees as a map."""
    return with_fee_map(latest_records(log)).select(*RECORD)


def state_as_of(log: DataFrame, instant: Column) -> DataFrame:
    """The strategy table as it stood just before ``instant``."""
    return current_state(log.filter(F.col("timestamp") < instant))


def status_transitions(log: DataFrame) -> DataFrame:
    """Records at which a strategy's status changed (null-safe), plus each id's first."""
    records = with_previous(log.select("msg_id", "id", *POSITION, "status"), "id", ["status"])
    first = F.col("previous").isNull()
    return records.filter(first | ~F.col("previous.status").eqNullSafe(F.col("status"))).select(
        "msg_id", "id", "timestamp", F.col("previous.status").alias("from_status"), F.col("status").alias("to_status"), first.alias("first")
    )


def fee_history(log: DataFrame) -> DataFrame:
    """Fees paid per coin between each record and the one before it.

    A record's fees are totals so far, so the fee paid is the difference; a coin
    missing on either side, and everything before the first record, counts as 0.
    """
    entries = F.transform("fee_entries", lambda e: F.struct(e["coin"], e["fee"].cast(AMOUNT)))
    records = with_previous(log.select("msg_id", "id", *POSITION, F.map_from_entries(entries).alias("fees")), "id", ["timestamp", "fees"])
    paid = f"""map_zip_with(fees, coalesce(previous.fees, map_filter(fees, (coin, fee) -> false)),
        (coin, now, before) -> CAST(coalesce(now, 0BD) - coalesce(before, 0BD) AS {SUM_TYPE}))"""
    return records.select(
        "msg_id", "id", F.col("previous.timestamp").alias("from_time"), F.col("timestamp").alias("to_time"),
        F.explode(F.expr(paid)).alias("coin", "paid"),
    )


def status_counts_by_day(log: DataFrame) -> DataFrame:
    """Ids per (type, status) as the table stood at the end of each UTC day.

    Each id's records are reduced to its last record per day; consecutive days
    give the interval over which that status held. Each interval becomes a +1
    on its first day and a -1 on the day it ends, a running sum per (type,
    status) gives the counts at each change, and each count is spread over the
    days until the next change. Work grows with records and days, never with
    ids times days.
    """
    daily = (
        log.withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("id", "day")
        .agg(F.max_by(F.struct("type", "status"), F.struct("timestamp", "partition", "offset")).alias("s"))
        .select("id", "day", "s.type", "s.status")
    )
    spans = daily.withColumn("until", F.lead("day").over(Window.partitionBy("id").orderBy("day")))
    changes = spans.selectExpr(
        "inline(array_compact(array("
        "named_struct('day', day, 'type', type, 'status', status, 'delta', 1), "
        "CASE WHEN until IS NOT NULL THEN named_struct('day', until, 'type', type, 'status', status, 'delta', -1) END)))"
    )
    # One row per (day, type, status) at most, read twice: for the counts and for the log's last day.
    per_day = checkpointed(changes.groupBy("day", "type", "status").agg(F.sum("delta").alias("delta")).withColumn("_one", F.lit(1)))
    last_day = per_day.groupBy("_one").agg(F.max("day").alias("last_day"))
    group = Window.partitionBy("type", "status").orderBy("day")
    counted = (
        per_day.withColumn("strategies", F.sum("delta").over(group.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_day", F.lead("day").over(group))
        .join(F.broadcast(last_day), "_one")  # a single row
    )
    through = F.coalesce(F.date_sub(F.col("next_day"), 1), F.col("last_day"))
    return counted.filter(F.col("strategies") > 0).select(
        F.explode(F.sequence(F.col("day"), through)).alias("day"), "type", "status", F.col("strategies").cast("long").alias("strategies")
    )


def fee_totals(state: DataFrame) -> DataFrame:
    """Exact fee total and number of strategies per fee coin."""
    entries = state.select(F.explode("fees").alias("coin", "fee"))
    return entries.groupBy("coin").agg(
        F.count(F.lit(1)).alias("strategies"),
        F.sum(F.col("fee").try_cast("decimal(36,18)")).cast("decimal(38,18)").alias("total_fee"),
    )


def amount_totals(state: DataFrame) -> DataFrame:
    """Exact sums of the four amounts per (type, status)."""
    def total(name: str) -> Column:
        return F.sum(F.col(name).try_cast("decimal(38,18)")).cast("decimal(38,18)")

    return state.groupBy("type", "status").agg(
        F.count(F.lit(1)).alias("strategies"),
        total("oriCoinAmount").alias("ori"),
        total("aviCoinAmount").alias("available"),
        total("unsoldCoinAmount").alias("unsold"),
        total("cumulativeUsageAmount").alias("used"),
    )


def address_summary(state: DataFrame) -> DataFrame:
    """Per address: grid and hoarding strategies, open ones, and capital put in."""
    return state.groupBy("address").agg(
        F.count(F.when(F.col("type") == GRID_TYPE, F.lit(1))).alias("grid"),
        F.count(F.when(F.col("type") == HOARDING_TYPE, F.lit(1))).alias("hoarding"),
        F.count(F.when(~F.coalesce(F.col("status") == ENDED_STATUS, F.lit(False)), F.lit(1))).alias("open"),
        F.coalesce(F.sum(F.col("oriCoinAmount").try_cast("decimal(36,18)")), F.lit(0)).cast("decimal(38,18)").alias("ori"),
    )


def durations(state: DataFrame) -> DataFrame:
    """Run time of strategies with both a start and an end time."""
    both = state.filter(F.col("startTime").isNotNull() & F.col("endTime").isNotNull())
    return both.select(
        "id", "type", "status", "startTime", "endTime",
        (F.unix_millis("endTime") - F.unix_millis("startTime")).alias("duration_ms"),
    )


def as_of_default() -> Column:
    """Default instant for point-in-time views: 2026-03-05 00:00:00 UTC."""
    return day_start(F.make_date(F.lit(2026), F.lit(3), F.lit(5)))


def fee_overwrites(records: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Fee entries lost to a later entry naming the same coin."""
    return records.selectExpr("msg_id", f"explode({overwritten_fees_sql(pairs)}) AS o").select(
        "msg_id", "o.coin", "o.lost_fee", "o.kept_fee", F.col("o.entries").cast("int").alias("entries")
    )
