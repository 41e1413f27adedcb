"""Connected components of an undirected graph, as iterated Spark joins.

Each round rewires the edges in two steps. In the first, every node hands its
larger neighbours to the smallest node it knows; in the second, it does so with
its smaller neighbours and itself. No step changes which nodes are connected,
and the edges shrink to stars around the smallest node of each component. Long
chains are halved every round, so the number of rounds grows with the logarithm
of the longest chain and needs no limit.

Scale notes: each step is one partial ``min`` aggregate and one join, so a hub
with millions of edges is combined on the map side and AQE splits its join
partition. Edges are written to the shared checkpoint folder once a round, so a
lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges ``(u, v)`` with ``u > v``."""
    both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
    larger = both.filter("v > u").join(least, "u").selectExpr("v AS u", "m AS v").distinct()
    least = larger.groupBy("u").agg(F.min("v").alias("m"))
    smaller = larger.join(least, "u").select("u", "v", "m")
    return smaller.selectExpr("inline(array(struct(u, m AS v), struct(v AS u, m AS v)))").filter("u <> v").distinct()


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge between two nodes.

    The component is its smallest node. Null ends, loops and repeated edges add
    nothing; without edges the result is empty.
    """
    pairs = edges.selectExpr(f"greatest(`{src}`, `{dst}`) AS u", f"least(`{src}`, `{dst}`) AS v", f"`{src}` <> `{dst}` AS apart")
    links = checkpointed(pairs.filter("apart").select("u", "v").distinct())
    print_of = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = links.agg(print_of).first()[0]
    while before[0]:
        links = checkpointed(_stars(links))
        after = links.agg(print_of).first()[0]
        if after == before:
            break
        before = after
    return links.selectExpr("u AS node", "v AS component").unionByName(links.selectExpr("v AS node", "v AS component").distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(address, component, size)`` for every node on an edge, loops included."""
    loops = edges.filter(f"`{src}` = `{dst}`").selectExpr(f"`{src}` AS node").distinct()
    labels = component_labels(edges, src, dst)
    alone = loops.join(labels, "node", "left_anti").selectExpr("node", "node AS component")
    nodes = labels.unionByName(alone)
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "component").selectExpr("node AS address", "component", "size")
