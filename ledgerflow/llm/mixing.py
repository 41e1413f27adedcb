"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be copied ``target / size of the source``
times on average. The whole part is certain; the fraction is a probability. To
turn the probabilities into whole copies, two documents meet and one hands
probability mass to the other until one of them is decided. The mass is weighted
by document size, so the expected size of the mix never changes, and who gives is
drawn so that each document's chance stays what it was.

Documents meet in groups of about :data:`GROUP`, large ones first, so what stays
undecided at the end is small. Each group leaves one undecided
document, and those meet again in the next level of the tree, until each source
has one left. Draws are hashes of the documents that meet, so reruns agree.

Only built-in functions are used. Sources are spread over many tasks by salting,
so one that holds most documents is no bottleneck.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
MOST = 3  # no source grows beyond so many times its size
GROUP = 64
SALTS = 64

# One meeting: `a` and `b` are documents (k, w: size, p: probability). `up` is the
# mass that could go from b to a before one is decided, `down` from a to b.
_MEET = """
aggregate(slice(items, 2, size(items)), named_struct('open', items[0], 'done', slice(items, 1, 0)), (s, b) ->
  transform(array(named_struct('a', s.open, 'b', b,
      'up', least(s.open.w * (1 - s.open.p), b.w * b.p),
      'down', least(s.open.w * s.open.p, b.w * (1 - b.p)),
      'draw', pmod(xxhash64(s.open.k, b.k, {seed}), 1000003) / 1000003D)), m ->
    transform(array(IF(m.draw * (m.up + m.down) < m.down,
        named_struct('p', IF(m.up >= m.a.w * (1 - m.a.p), 1D, m.a.p + m.up / m.a.w), 'q', IF(m.up >= m.b.w * m.b.p, 0D, m.b.p - m.up / m.b.w)),
        named_struct('p', IF(m.down >= m.a.w * m.a.p, 0D, m.a.p - m.down / m.a.w), 'q', IF(m.down >= m.b.w * (1 - m.b.p), 1D, m.b.p + m.down / m.b.w)))), r ->
      IF(r.p IN (0D, 1D),
        named_struct('open', named_struct('w', m.b.w, 'k', m.b.k, 'p', r.q), 'done', concat(s.done, array(named_struct('w', m.a.w, 'k', m.a.k, 'p', r.p)))),
        named_struct('open', named_struct('w', m.a.w, 'k', m.a.k, 'p', r.p), 'done', concat(s.done, array(named_struct('w', m.b.w, 'k', m.b.k, 'p', r.q))))))[0])[0])
"""


def source_targets(sized: DataFrame) -> DataFrame:
    """``source_rank``, ``source``, ``source_size`` and ``target`` per source.

    Sources are ordered by code point, null last. Together the targets equal all
    sizes. A source at :data:`MOST` times its size stops there, and the rest is
    shared by weight again. The windows run over one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = totals.withColumn("source_rank", F.row_number().over(order)).withColumn(
        "weight", weights[(F.col("source_rank") - 1) % len(WEIGHTS)]
    )
    # Sources reach their cap in this order as the share per weight rises.
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), "source_rank")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(MOST * F.sum("source_size").over(before), F.lit(0))) / (
        F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    leveled = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= MOST * F.col("source_size"))
    share = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "source_rank", "level"))).over(Window.partitionBy())["level"]
    target = F.least(F.lit(float(MOST)) * F.col("source_size"), F.coalesce(share, F.lit(0.0)) * F.col("weight"))
    return leveled.select("source_rank", "source", "source_size", target.alias("target"))


def _decided(items: DataFrame, seed: int) -> list[DataFrame]:
    """``(k, bit)`` of every item ``(source_rank, groups, k, w, p)``, in parts."""
    done, level = [], 0
    while True:
        group = F.pmod(F.xxhash64("k", F.lit(seed + level)), F.col("groups"))
        # Dealt by group: the rows may still lie together by source, a large one in one task.
        dealt = items.withColumn("group", group).repartition("source_rank", "group")
        met = checkpointed(
            dealt.groupBy("source_rank", "group")
            .agg(F.sort_array(F.collect_list(F.struct("w", "k", "p")), asc=False).alias("items"))
            .select("source_rank", F.expr(_MEET.format(seed=seed + level)).alias("met"))
        )
        done.append(met.select(F.explode("met.done").alias("d")).selectExpr("d.k", "d.p > 0.5 AS bit"))
        left = met.groupBy("source_rank").agg(F.count(F.lit(1)).alias("n"))
        if not left.filter("n > 1").limit(1).count():
            draw = F.pmod(F.xxhash64("met.open.k", F.lit(seed - 1)), F.lit(1000003)) / 1000003
            return [*done, met.select(F.col("met.open.k").alias("k"), (draw < F.col("met.open.p")).alias("bit"))]
        groups = left.select("source_rank", F.ceil(F.col("n") / GROUP).alias("groups"))
        items = met.select("source_rank", "met.open.*").join(groups, "source_rank")
        level += 1


def mix_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``source``, ``text``) enters the mix.

    Size is the number of words (runs outside ASCII white space; null text: 0).
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``. Each source's copied words miss its target by less than one
    document (its last undecided one). No row is copied more than three times.
    Rows with the same id, source and size are decided together and all returned;
    rows of size 0 are never copied. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    units = checkpointed(docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")))
    counts = units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    sources = targets.join(counts, targets["source"].eqNullSafe(counts["source"])).drop(counts["source"])
    salted = checkpointed(sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salt = F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)).cast("int")
    salted_units = units.withColumn("salt", salt)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = checkpointed(
        salted_units.join(salted, salted_units["source"].eqNullSafe(salted["source"]) & (salted_units["salt"] == salted["salt"]))
        .drop(salted["source"], salted_units["salt"], salted["salt"])
        .withColumns({"k": F.xxhash64("doc_id", "source", "size"), "share": share})
    )
    open_items = rated.filter("size > 0 AND share > floor(share)").selectExpr(
        "source_rank", "groups", "k", "CAST(size * rows AS double) AS w", "share - floor(share) AS p"
    )
    bits = reduce(DataFrame.unionByName, _decided(open_items, seed))
    copies = F.expr("IF(size > 0, CAST(floor(share) AS long) + IF(coalesce(bit, false), 1, 0), 0)")
    return (
        rated.join(bits, "k", "left")
        .withColumn("copies", copies.cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row"))
        .drop("_row")
    )


def mix_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_copies` says, with all columns unchanged."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    chosen = mix_copies(docs, seed).filter("copies > 0").select("doc_id", "source", "size", "copies").distinct()
    chosen = checkpointed(chosen.select(F.struct("doc_id", "source", "size").alias("_unit"), "copies"))
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.struct("doc_id", "source", words.alias("size")).alias("_unit"))
    copied = rows.join(chosen, rows["_unit"].eqNullSafe(chosen["_unit"]))
    return copied.select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_doc.*")
