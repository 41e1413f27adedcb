"""Where money went: which income paid for each expense, and whom money has reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import running
from ledgerflow.operators.wallet import ACCOUNT, LEDGER_ORDER, successful
from ledgerflow.session import checkpointed

BUSY = 1_000_000  # entries of an account from which on its matching is spread over tasks
PARTS = 200  # tasks that such an account is spread over


def _less(a: str | Column, b: str | Column) -> Column:
    """``a - b`` with all 18 places; totals of one account stay below 10^19."""
    return (F.col(a) if isinstance(a, str) else a).cast("decimal(37,18)") - (F.col(b) if isinstance(b, str) else b).cast("decimal(37,18)")


def _spans(entries: DataFrame) -> DataFrame:
    """Each entry's span ``(start, end]`` of the money that its account ever received.

    Income lies end to end in the order of arrival. Expenses use it up from the
    beginning, so they lie end to end too. What an expense could not get is gone for
    good: it moves all later ones back. After an entry, that shortfall is the lowest
    balance so far, if it is below zero.
    """
    zero = F.lit(0).cast("decimal(36,18)")
    amount = F.abs("amount").cast("decimal(36,18)")
    incoming = F.col("direction") == "in"
    moved = entries.filter(F.when(incoming, F.col("amount") > 0).otherwise(F.col("amount") < 0)).withColumns(
        {"_got": F.when(incoming, amount).otherwise(zero), "_paid": F.when(incoming, zero).otherwise(amount)}
    )
    summed = running(moved, ACCOUNT, LEDGER_ORDER, {"received": "_got", "spent": "_paid"})
    before = _less(_less("received", "_got"), _less("spent", "_paid"))
    lowest = running(summed.withColumn("_before", before), ACCOUNT, LEDGER_ORDER, {"lowest": "_before"}, F.min)
    shortfall = F.least(F.col("lowest"), _less("received", "spent"))
    start = F.when(incoming, _less("received", "_got")).otherwise(_less(_less("spent", "_paid"), -F.col("lowest")))
    end = F.when(incoming, F.col("received")).otherwise(_less("spent", -shortfall))
    return lowest.withColumns({"start": start.cast("decimal(38,18)"), "end": end.cast("decimal(38,18)")}).filter("end > start")


def fund_usage(entries: DataFrame, busy: int = BUSY) -> DataFrame:
    """One row per expense and income that paid for it, the oldest income first.

    ``entries`` are those of :func:`ledgerflow.operators.wallet.ledger_entries`. Entries
    that move nothing, or the other way, are left out. An expense above the account's
    stock takes all of it; the rest stays unmatched, even if money comes in later.

    Income and expenses are spans of one line (see :func:`_spans`). Every end of a span
    closes one overlap, between the nearest income and the nearest expense that end there
    or further on. An account with over ``busy`` entries is cut into pieces of the line,
    and each piece gets the nearest spans of the next ones as its first row.
    """
    span = F.struct("topic", "order_no", "timestamp", "start", "end")
    spans = checkpointed(
        _spans(entries).select(*ACCOUNT, "end", F.when(F.col("direction") == "in", span).alias("source"), F.when(F.col("direction") == "out", span).alias("use"))
    )
    near = F.col("end").cast("double")
    cuts = spans.groupBy(*ACCOUNT).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(near, [k / PARTS for k in range(1, PARTS)], 10_000).alias("cuts"))
    cuts = cuts.filter(F.col("n") > busy).select(F.col("address").alias("_address"), F.col("coin").alias("_coin"), "cuts")
    same = (F.col("address") == F.col("_address")) & F.col("coin").eqNullSafe(F.col("_coin"))
    piece = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < near)), F.lit(0))
    parts = spans.join(cuts, same, "left").select(*ACCOUNT, "end", "source", "use", F.when(F.col("cuts").isNull(), 0).otherwise(piece).alias("piece"), F.lit(1).alias("_row"))

    nearest = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("end"))).alias(c) for c in ("source", "use")]
    further = Window.partitionBy(*ACCOUNT).orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    carries = parts.groupBy(*ACCOUNT, "piece").agg(*nearest).select(
        *ACCOUNT, "piece", *[F.last(c, ignorenulls=True).over(further).alias(c) for c in ("source", "use")], F.lit(0).alias("_row")
    )
    # Ordered from the line's end back; spans that end at one point see each other.
    back = Window.partitionBy(*ACCOUNT, "piece").orderBy("_row", F.desc("end")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = parts.unionByName(carries, allowMissingColumns=True).select(
        *ACCOUNT, "_row", F.col("use").isNotNull().alias("_use"), *[F.last(c, ignorenulls=True).over(back).alias(c) for c in ("source", "use")]
    )
    once = F.col("_use") | (F.col("source.end") < F.col("use.end"))
    amount = _less(F.least("source.end", "use.end"), F.greatest("source.start", "use.start"))
    return met.filter((F.col("_row") == 1) & F.col("source").isNotNull() & F.col("use").isNotNull() & once).select(
        F.col("source.topic").alias("in_topic"), F.col("source.order_no").alias("in_order_no"),
        F.col("use.topic").alias("out_topic"), F.col("use.order_no").alias("out_order_no"),
        *ACCOUNT, F.col("source.timestamp").alias("received"), F.col("use.timestamp").alias("spent"), amount.cast("decimal(36,18)").alias("amount"),
    )


def traceable(orders: DataFrame) -> DataFrame:
    """Successful transfers between two known addresses: ``sender``, ``receiver``, position ``at`` and order number."""
    known = successful(orders).filter(F.col("fromAddress").isNotNull() & F.col("toAddress").isNotNull())
    return known.select(
        F.col("fromAddress").alias("sender"), F.col("toAddress").alias("receiver"), F.struct("timestamp", "partition", "offset").alias("at"), "order_no"
    )


def busiest_sender(transfers: DataFrame) -> DataFrame:
    """The ``address`` that sends the most transfers; of several, the smallest."""
    return transfers.groupBy(F.col("sender").alias("address")).count().orderBy(F.desc("count"), "address").limit(1).select("address")


def fund_trace(transfers: DataFrame, starts: DataFrame) -> DataFrame:
    """Every address that money from ``starts`` (``address``) may have reached by later and later transfers.

    ``reached_at`` and ``transfer_no`` tell the earliest arrival, ``hops`` the fewest
    transfers of any chain, even of one that arrives later. Starting addresses are
    left out; coins and amounts don't matter.

    Each round follows one more transfer from the addresses whose earliest arrival has
    changed, and only those transfers that the change has added, so every transfer is
    followed once. There are as many rounds as the longest chain that still brings an
    arrival forward.
    """
    arrival = F.struct(F.col("at"), F.col("order_no"))
    none = F.lit(None).cast(transfers.select(arrival.alias("a")).schema["a"].dataType)
    reached = checkpointed(starts.filter("address IS NOT NULL").distinct().select("address", none.alias("first"), none.alias("before"), F.lit(0).alias("hops"), F.lit(True).alias("changed")))
    hop = 0
    while not reached.filter("changed").isEmpty():
        hop += 1
        # A start has no first arrival: all its transfers count.
        later = F.col("first").isNull() | (F.col("at") > F.col("first.at"))
        added = F.col("before").isNull() | (F.col("at") <= F.col("before.at"))
        followed = transfers.join(reached.filter("changed"), (F.col("sender") == F.col("address")) & later & added)
        arrivals = followed.groupBy(F.col("receiver").alias("address")).agg(F.min(arrival).alias("new"))
        known = reached.select("address", "first", "hops")
        both = known.join(arrivals, "address", "full")
        sooner = F.col("new").isNotNull() & (F.col("hops").isNull() | (F.col("new") < F.col("first")))
        reached = checkpointed(
            both.select(
                "address", F.when(sooner, F.col("new")).otherwise(F.col("first")).alias("first"), F.col("first").alias("before"),
                F.coalesce("hops", F.lit(hop)).alias("hops"), F.coalesce(sooner, F.lit(False)).alias("changed"),
            )
        )
    return reached.filter("hops > 0").select("address", F.col("first.at.timestamp").alias("reached_at"), F.col("first.order_no").alias("transfer_no"), "hops")
