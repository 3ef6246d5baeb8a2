"""Iterative graph algorithms on edge DataFrames: connected components and PageRank.

Each round is a few joins and aggregations over the vertex and edge tables,
written once as a table in the shared folder together with what the driver
needs to decide whether to stop (whether all links lead to a root, how far the
ranks moved), which is then read back as one value. The stored table also cuts the
lineage, so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.scratch import ScratchTables


def _star(tables: ScratchTables, pairs: DataFrame, large: bool) -> DataFrame:
    """One star step over undirected ``pairs`` (a, b), a > b.

    The large star links every greater neighbour of a vertex to the least vertex
    it sees; the small star does so for its lesser neighbours and the vertex
    itself. The least neighbours are stored before they are joined back, so both
    sides of that join are plain exchanges that adaptive execution can split when
    one vertex has a large part of all links.
    """
    if large:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = tables.put(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")))
        linked = pairs.select(F.col("b").alias("u"), F.col("a").alias("v")).join(
            least.select(F.col("a").alias("u"), "m"), "u"
        )
        out = linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        least = tables.put(pairs.groupBy("a").agg(F.min("b").alias("m")))
        linked = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        out = linked.unionByName(least.select("a", F.col("m").alias("b")))
    stored = tables.put(out.where(F.col("a") != F.col("b")).distinct())
    tables.drop(least)
    return stored


def _settled(pairs: DataFrame) -> bool:
    """Whether ``pairs`` (a, b) link every vertex to one other, which is itself linked to none."""
    ends = pairs.select(F.col("a").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        pairs.select(F.col("b").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    ends = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where(F.col("up") + F.col("down") > 1).where(F.col("up") > 0).isEmpty()


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "id",
    max_rounds: int = 64,
) -> DataFrame:
    """(``vertex``, component): each vertex labelled with the least vertex of its component.

    Alternates large-star and small-star steps until every vertex is linked to the
    least one of its component alone; the rounds grow with the logarithm of the
    number of vertices, whatever the shape of the graph. Raises if ``max_rounds``
    do not suffice. Vertices in ``vertices`` without edges form their own
    component. Vertex values only need to be orderable (strings, numbers or structs).
    """
    tables = ScratchTables(edges.sparkSession, "components")
    a, b = F.col(src), F.col(dst)
    own = tables.put(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    pairs, first = own.where(F.col("a") != F.col("b")), True
    for _ in range(max_rounds):
        far = _star(tables, pairs, large=True)
        near = _star(tables, far, large=False)
        tables.drop(far)
        if not first:
            tables.drop(pairs)
        pairs, first = near, False
        if _settled(pairs):
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    ends = own.select(F.col("a").alias("v")).unionByName(own.select(F.col("b").alias("v")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select(F.col(vertex).alias("v")))
    roots = ends.distinct().join(pairs.select(F.col("a").alias("v")), "v", "left_anti")
    return pairs.select(F.col("a").alias(vertex), F.col("b").alias("component")).unionByName(
        roots.select(F.col("v").alias(vertex), F.col("v").alias("component"))
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 300,
) -> DataFrame:
    """(node, rank): the PageRank fixed point of a weighted directed graph.

    Nodes are every endpoint of an edge. A node passes ``damping`` of its rank
    along its out-edges in proportion to weight; nodes without out-edges spread
    theirs evenly over all nodes; every node also receives (1 - damping) / N.
    Ranks sum to 1. Stops when the L1 change falls below ``tol``.
    """
    tables = ScratchTables(edges.sparkSession, "pagerank")
    w = edges.where(F.col(src) != F.col(dst)).groupBy(F.col(src).alias("s"), F.col(dst).alias("d")).agg(
        F.sum(weight).cast("double").alias("w")
    )
    out_w = w.groupBy("s").agg(F.sum("w").alias("tot"))
    share = tables.put(w.join(out_w, "s").select("s", "d", (F.col("w") / F.col("tot")).alias("p")))
    nodes = w.select(F.col("s").alias("node")).unionByName(w.select(F.col("d").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("s").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    nodes = tables.put(nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = tables.put(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        flow = share.join(ranks.select(F.col("node").alias("s"), "rank"), "s").groupBy(F.col("d").alias("node")).agg(
            F.sum(F.col("p") * F.col("rank")).alias("inflow")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(flow, "node", "left").select(
            "node", "has_out", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        new = new.join(ranks.select("node", F.col("rank").alias("old")), "node")
        new = tables.put(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        tables.drop(ranks)
        ranks, dangling = new, stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle in {max_rounds} rounds")
    return ranks.select("node", "rank")
