"""Profit events: validation, sliding windows and per-address aggregates.

A profit body is ``{"address": ..., "profit": ...}`` plus fields no job reads.
Each message is classified once:

* filtered: null body, JSON ``null``, address absent/null, profit absent/null;
* rejected: not a JSON object, or a profit that is not an exact decimal within
  18 integer and 18 fraction digits;
* kept: an ``(address, profit)`` pair. Addresses are compared exactly as
  written (case, padding and the empty address are distinct keys).

Scale notes. Classification runs before the ``msg_id`` deduplication, so the
JSON is parsed once, on the map side, and only narrow rows cross the shuffle.
Aggregations by address use Spark's partial aggregation, so an address holding
a large share of all rows collapses to one row per task before the shuffle.
Windows are ten times as many rows as the minutes that they are formed from, so
the number of tasks forming them follows the number of messages, and an address's
days are dealt out to different tasks: a busy address with a long history fills none.
Per-address orderings are split into time chunks (see
:mod:`ledgerflow.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.json_values import AMOUNT, is_json_null, keep_where, parse_fields
from ledgerflow.functions.times import utc_day, utc_minute
from ledgerflow.operators.ordered import SUM_TYPE, latest_before, running_sum
from ledgerflow.session import checkpointed
from ledgerflow.sources.topics import POSITION, distinct_messages

PROFIT_FIELDS = {"address": "string", "profit": "amount"}
WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "1 minute"
MESSAGES_PER_TASK = 50_000  # whose windows one task forms: half a million at most, if addresses and days are spread evenly

KEPT, FILTERED, REJECTED = "kept", "filtered", "rejected"
NOT_OBJECT = "body is not a JSON object"
BAD_PROFIT = "profit is not a decimal within 18 integer and 18 fraction digits"


def classify_profit(messages: DataFrame, address_kind: str = "string", extra: dict[str, str] | None = None) -> DataFrame:
    """Envelope position plus ``address``, ``profit``, ``outcome`` and ``reject_reason``.

    ``value`` is kept only on rejected rows (for the quarantine table), so kept
    rows stay narrow. With ``address_kind="text"`` a non-string address counts
    as missing instead of being kept as its JSON text.
    """
    fields = {**PROFIT_FIELDS, "address": address_kind, **(extra or {})}
    parsed = parse_fields(messages.select("msg_id", "topic", "partition", "offset", "timestamp", "value"), fields)
    value = F.col("value")
    outcome = (
        F.when(value.isNull() | is_json_null(value), F.lit(FILTERED))
        .when(~F.col("is_object"), F.lit(REJECTED))
        .when(F.col("address").isNull(), F.lit(FILTERED))
        .when(F.col("profit__state") == "missing", F.lit(FILTERED))
        .when(F.col("profit__state") == "bad", F.lit(REJECTED))
        .otherwise(F.lit(KEPT))
    )
    reason = F.when(~F.col("is_object"), F.lit(NOT_OBJECT)).otherwise(F.lit(BAD_PROFIT))
    staged = parsed.withColumn("outcome", outcome)
    return staged.select(
        "msg_id", "topic", "partition", "offset", "timestamp", "address", "profit", *(extra or {}), "outcome",
        F.when(F.col("outcome") == REJECTED, reason).alias("reject_reason"),
        F.when(F.col("outcome") == REJECTED, value).alias("value"),
    )


def profit_outcomes(messages: DataFrame) -> DataFrame:
    """One classified row per distinct message (see :func:`classify_profit`)."""
    return distinct_messages(classify_profit(messages))


def valid_profit(messages: DataFrame, address_kind: str = "string", position: bool = False) -> DataFrame:
    """Kept profit rows: ``msg_id, address, profit, timestamp``, plus ``partition``
    and ``offset`` with ``position``.

    Every column crosses the de-duplication shuffle, the one full shuffle of
    the topic, so the position is carried only for reports that order messages.
    """
    classified = classify_profit(messages, address_kind)
    columns = ["msg_id", "address", F.col("profit").cast(AMOUNT).alias("profit"), "timestamp"]
    kept = keep_where(classified, F.col("outcome") == KEPT, columns + (["partition", "offset"] if position else []))
    return distinct_messages(kept)


def assign_windows(rows: DataFrame, time_col: str = "timestamp", length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Adds ``window_start``/``window_end``: one row per window holding the time.

    Windows are half-open and aligned to the epoch, so with a 10-minute length
    and a 1-minute slide every row lies in exactly ten windows.
    """
    w = F.window(F.col(time_col), length, slide)
    return rows.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w")


def window_tasks(messages: DataFrame) -> int:
    """Number of tasks to form the windows of these messages in. Counting stored messages reads none of their columns."""
    return max(messages.sparkSession.sparkContext.defaultParallelism, 1 + messages.count() // MESSAGES_PER_TASK)


def window_sums(
    valid: DataFrame, time_col: str = "timestamp", length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, tasks: int | None = None,
    with_day: bool = False,
) -> DataFrame:
    """Exact profit per ``(address, window)`` holding at least one row; zero sums stay.

    ``length`` is a multiple of ``slide``. ``tasks`` is best taken from :func:`window_tasks`.
    ``with_day`` keeps the ``day`` on which a window starts, by which the sums lie together.
    """
    return windows_of_slides(slide_sums(valid, time_col, slide), length, slide, tasks, with_day)


def slide_sums(valid: DataFrame, time_col: str = "timestamp", slide: str = WINDOW_SLIDE) -> DataFrame:
    """Exact profit and messages per address and slide (a minute, named by its ``start``)."""
    return valid.groupBy("address", F.window(time_col, slide).start.alias("start")).agg(
        F.sum("profit").cast(SUM_TYPE).alias("profit"), F.count(F.lit(1)).alias("messages")
    )


def _spread_over_windows(rows: DataFrame, held: str, tasks: int | None, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Each row of a slide starting at ``held`` once per window holding it: adds ``day`` and
    ``window_start``, and the window's ``place`` among the slide's windows.

    Rows are first brought together by address and the day on which windows start, in
    ``tasks`` partitions or, without it, as few as Spark finds fit for their size. A slide
    just after midnight goes to both days, and each day forms its own windows.
    """
    first = F.expr(f"{held} - (INTERVAL {length} - INTERVAL {slide})")
    dealt = rows.select(*[c for c in rows.columns if c != "day"], F.explode(F.sequence(utc_day(first), utc_day(F.col(held)))).alias("day"))
    dealt = dealt.repartition(tasks, "address", "day") if tasks else dealt.repartition("address", "day")
    spread = dealt.select("*", F.posexplode(_window_starts(held, length, slide)).alias("place", "window_start"))
    return spread.filter(utc_day(F.col("window_start")) == F.col("day"))


def windows_of_slides(
    sums: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE, tasks: int | None = None, with_day: bool = False
) -> DataFrame:
    """Window sums from :func:`slide_sums`, of which an address has at most 1,440 a day.

    They are spread over their ten windows after they have been brought together by
    address and day, so no window sum is shuffled.
    """
    spread = _spread_over_windows(sums.select("address", "start", "profit"), "start", tasks, length, slide)
    sums = spread.groupBy("address", "day", "window_start").agg(F.sum("profit").cast(SUM_TYPE).alias("profit"))
    window_end = (F.col("window_start") + F.expr(f"INTERVAL {length}")).alias("window_end")
    return sums.select("address", "window_start", window_end, "profit", *(["day"] if with_day else []))


def _window_starts(held: str, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> Column:
    """Starts of the windows that hold the slide starting at ``held``, earliest first."""
    return F.expr(f"sequence({held} - (INTERVAL {length} - INTERVAL {slide}), {held}, INTERVAL {slide})")


def window_corrections(arrived: DataFrame, tasks: int | None = None) -> DataFrame:
    """Windows that were published before all of their rows had arrived.

    ``arrived`` are kept rows with their ``arrival`` (see
    :func:`ledgerflow.operators.ordered.with_arrival`). A window is published at its
    end; a row arriving then or later has missed it. One row per address and window
    missed by a row: the sum published (null if no row was in time), the number of
    late rows, and the full sum. ``tasks`` is best taken from :func:`window_tasks`.
    """
    minute, arrival = utc_minute(F.col("timestamp")), utc_minute(F.col("arrival"))
    # The windows of a minute end 1 to 10 minutes later, so whole minutes of delay tell how many were missed.
    missed = F.least(F.lit(10), F.floor((F.unix_micros(arrival) - F.unix_micros(minute)) / 60_000_000)).cast("int")
    minutes = arrived.groupBy("address", minute.alias("minute"), missed.alias("missed")).agg(
        F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("messages")
    )
    late = F.col("place") < F.col("missed")
    sums = _spread_over_windows(minutes, "minute", tasks).groupBy("address", "day", "window_start").agg(
        F.sum(F.when(~late, F.col("profit"))).cast(SUM_TYPE).alias("published_profit"),
        F.sum(F.when(late, F.col("messages")).otherwise(0)).alias("late_messages"),
        F.sum("profit").cast(SUM_TYPE).alias("profit"),
    )
    window_end = (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_LENGTH}")).alias("window_end")
    return sums.filter("late_messages > 0").select("address", "window_start", window_end, "published_profit", "late_messages", "profit")


def keyed_totals(valid: DataFrame) -> DataFrame:
    """Exact profit and message count per address over all rows."""
    return valid.groupBy("address").agg(F.sum("profit").cast(SUM_TYPE).alias("profit"), F.count(F.lit(1)).alias("messages"))


def daily_totals(valid: DataFrame) -> DataFrame:
    """Exact profit and message count per address and UTC day."""
    return (
        valid.groupBy("address", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.sum("profit").cast(SUM_TYPE).alias("profit"), F.count(F.lit(1)).alias("messages"))
    )


def running_totals(valid: DataFrame) -> DataFrame:
    """Running profit per address in ``(timestamp, partition, offset)`` order."""
    running = running_sum(valid, ["address"], POSITION, "profit", "running_profit")
    return running.select("msg_id", "address", "timestamp", "profit", "running_profit")


def top_addresses_per_window(sums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the largest sum in each window (ties: address ascending).

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so each task sends at most ``k`` rows per window and no task
    ever ranks all addresses of a busy window.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("profit").desc(), F.col("address").asc())
    return (
        sums.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("window_start", F.col("rank").cast("int").alias("rank"), "address", "profit")
    )


def window_extremes(sums: DataFrame) -> DataFrame:
    """Best and worst window sum per address, each with its earliest window start.

    ``max``/``min`` over ``(profit, start)`` structs are plain partial
    aggregates, so a hot address is combined on the map side.
    """
    start_us = F.unix_micros("window_start")
    best = F.max(F.struct(F.col("profit").alias("p"), (-start_us).alias("s")))
    worst = F.min(F.struct(F.col("profit").alias("p"), start_us.alias("s")))
    agg = sums.groupBy("address").agg(best.alias("best"), worst.alias("worst"))
    return agg.select(
        "address",
        F.col("best.p").alias("max_profit"),
        F.timestamp_micros(-F.col("best.s")).alias("max_start"),
        F.col("worst.p").alias("min_profit"),
        F.timestamp_micros(F.col("worst.s")).alias("min_start"),
    )


def active_addresses(valid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct addresses per sliding window from mergeable sketches.

    One HLL sketch is built per minute, then the ten minute-sketches of each
    window are unioned; the data shrinks to one sketch per minute before any
    window is formed. With ``lg_config_k`` 14 the relative standard error is
    about 0.8%; small windows are counted exactly by the sketch's list mode.
    """
    per_minute = valid.groupBy(utc_minute(F.col("timestamp")).alias("minute")).agg(
        # The sketch ignores empty strings, and '' is a real address: prefix every one.
        F.hll_sketch_agg(F.concat(F.lit("#"), F.col("address")), lg_config_k).alias("sketch")
    )
    ten = F.sequence(F.lit(0), F.lit(9))
    expanded = per_minute.select(
        F.explode(F.transform(ten, lambda i: F.timestamp_micros(F.unix_micros("minute") - i * F.lit(60_000_000)))).alias("window_start"),
        "sketch",
    )
    return (
        expanded.groupBy("window_start")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(600_000_000)).alias("window_end"),
            F.greatest(F.lit(1.0), F.hll_sketch_estimate("sketch").cast("double")).alias("addresses"),
        )
    )


def hot_addresses(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``min_share`` of all kept rows, with their share.

    Counts per address are a partial aggregate (one row per address and task
    before the shuffle); the total is the sum of those counts.
    """
    counts = checkpointed(valid.groupBy("address").agg(F.count(F.lit(1)).alias("n")))
    # One row (a global aggregate), broadcast and joined on a constant key.
    total = counts.agg(F.sum("n").alias("total")).withColumn("_k", F.lit(0))
    return (
        counts.withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .select("address", (F.col("n") / F.col("total")).alias("share"))
        .filter(F.col("share") >= F.lit(min_share))
    )


def daily_quantiles(valid: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Exact count and approximate p50/p90/p99 of profit per UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 20000 the rank error is at most 0.005% of the day's rows.
    """
    q = F.percentile_approx(F.col("profit").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select("day", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def window_alarms(sums: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Windows whose profit lies far outside the address's usual window profit.

    The baseline of an address is the mean and population standard deviation of all
    its window sums. ``score`` is a window's distance from the mean in deviations,
    negative below it; an alarm has a score above ``threshold`` or below its
    negative. An address whose windows are all equal raises none.

    Baselines are merged from figures per address and day, and only windows of days
    whose extremes lie beyond the alarm limits are scored, so no task holds all windows
    of an address. Sums that have their ``day`` already lie together by it and aren't shuffled.
    """
    sums = _with_day(sums)
    moments = window_moments(sums)

    def score(amount: Column) -> Column:
        return (amount - F.col("mean_profit")) / F.col("spread")

    far = (score(F.col("highest")) > threshold) | (score(F.col("lowest")) < -threshold)
    days = moments.select("address", "day", "lowest", "highest").join(merged_baselines(moments).filter("spread > 0"), "address").filter(far)
    scored = sums.join(days, ["address", "day"]).withColumn("score", score(F.col("profit").cast("double")))
    return scored.filter(F.abs("score") > threshold).select(
        "address", "window_start", "window_end", "profit", "mean_profit", "spread", "score", "windows"
    )


def _with_day(windows: DataFrame) -> DataFrame:
    return windows if "day" in windows.columns else windows.withColumn("day", utc_day(F.col("window_start")))


def window_moments(windows: DataFrame) -> DataFrame:
    """What is known of each address's windows that start on a ``day``: how many, their
    mean, the sum of squared deviations from it, and the lowest and highest profit.

    These merge: :func:`merged_baselines` needs no window again.
    """
    amount = F.col("profit").cast("double")
    # The mean of equal values is that value, without the rounding of their sum.
    mean = F.when(F.min(amount) == F.max(amount), F.min(amount)).otherwise(F.avg(amount))
    return _with_day(windows).groupBy("address", "day").agg(
        F.count(F.lit(1)).alias("windows"), mean.alias("mean"), (F.var_pop(amount) * F.count(F.lit(1))).alias("squares"),
        F.min(amount).alias("lowest"), F.max(amount).alias("highest"),
    )


def merged_baselines(moments: DataFrame) -> DataFrame:
    """Each address's mean window profit and its population standard deviation, over all its days.

    Equal means merge without rounding, so windows that are all equal keep a deviation of 0.
    """
    merge = """aggregate(parts, named_struct('windows', 0L, 'mean', 0D, 'squares', 0D), (a, b) -> named_struct(
        'windows', a.windows + b.windows,
        'mean', if(a.windows = 0, b.mean, a.mean + (b.mean - a.mean) * b.windows / (a.windows + b.windows)),
        'squares', a.squares + b.squares + if(a.windows = 0, 0D, pow(b.mean - a.mean, 2) * a.windows * b.windows / (a.windows + b.windows))))"""
    parts = F.sort_array(F.collect_list(F.struct("day", "windows", "mean", "squares"))).alias("parts")
    merged = moments.groupBy("address").agg(parts).select("address", F.expr(merge).alias("b"))
    return merged.select("address", F.col("b.windows").alias("windows"), F.col("b.mean").alias("mean_profit"), F.sqrt(F.col("b.squares") / F.col("b.windows")).alias("spread"))


def message_strategies(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Each kept profit message naming a strategy, with the strategy's type and status when it was sent."""
    classified = classify_profit(messages, extra={"strategyId": "text"})
    kept = keep_where(
        classified, (F.col("outcome") == KEPT) & F.col("strategyId").isNotNull(),
        ["msg_id", F.col("strategyId").alias("id"), "timestamp", F.col("profit").cast(AMOUNT).alias("profit")],
    )
    records = log.withColumnRenamed("msg_id", "snapshot_msg_id")
    found = latest_before(distinct_messages(kept), records, "id", ["snapshot_msg_id", "type", "status"])
    return found.withColumnRenamed("id", "strategy_id")


def profit_per_strategy(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Exact profit and message count per strategy id named by kept profit
    messages, with the strategy's current type, status and address.

    Profit is summed per id before the join (a partial aggregate, so a busy
    strategy is combined map-side); the join then pairs one row per id with one
    row per current strategy. Ids unknown to the strategy table keep null
    attributes; messages without a strategy id form the null group.
    """
    classified = classify_profit(messages, extra={"strategyId": "text"})
    kept = keep_where(classified, F.col("outcome") == KEPT, ["msg_id", "strategyId", F.col("profit").cast(AMOUNT).alias("profit")])
    totals = distinct_messages(kept).groupBy(F.col("strategyId").alias("strategy_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("profit").cast(SUM_TYPE).alias("profit")
    )
    current = state.select(F.col("id").alias("strategy_id"), "type", "status", "address")
    return totals.join(current, "strategy_id", "left").select("strategy_id", "type", "status", "address", "messages", "profit")


def publish_messages(sums: DataFrame, topic: str) -> DataFrame:
    """Outgoing alert messages: body ``{"address":..,"profit":..}``, tag = topic."""
    return sums.select(
        F.lit(topic).alias("topic"),
        F.lit(topic).alias("tag"),
        message_body().alias("value"),
    )


def message_body() -> Column:
    """Body of an outgoing profit message: ``{"address":..,"profit":..}``."""
    return F.to_json(F.struct("address", "profit"))
