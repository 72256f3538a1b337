"""Connected components of very large graphs.

Rows that share a value of any link attribute belong together.  Instead of
the pairs of each group (quadratic in a hot group), every member is linked to
the group's smallest id, which connects the same rows with one edge each.

Components then come from alternating star operations: every node hands its
larger neighbours to the smallest node it knows, then does the same with its
smaller ones.  Distances about halve each time, so a chain of a million links
settles in some twenty passes; passes go on until an edge set repeats.  The
smallest neighbours are stored before they are joined, so that Spark
broadcasts them while they are few and splits a hot node's edges when not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored


def link_values(df: DataFrame, id_col: str, links: dict[str, Column]) -> DataFrame:
    """``(id, value)`` memberships: one per row and non-NULL link value, the
    value tagged with its attribute so different attributes never collide."""
    parts = [
        df.select(F.col(id_col).alias("id"), F.concat(F.lit(name + ":"), expr.cast("string")).alias("value")).where(
            expr.isNotNull()
        )
        for name, expr in links.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def shared_value_edges(memberships: DataFrame) -> DataFrame:
    """``(a, b)``: each id of ``(id, value)`` with the smallest id of its value."""
    members = stored(memberships, "members")
    least = stored(members.groupBy("value").agg(F.min("id").alias("b")), "value-heads")
    return members.join(least, "value").select(F.col("id").alias("a"), "b")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Each node's larger (or smaller) neighbours, linked to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    heads = stored(both.groupBy("a").agg(F.min("b").alias("head")), "heads")
    known = both.join(heads, "a")
    if larger:
        return known.where("b > a").select(F.col("b").alias("a"), F.least("a", "head").alias("b"))
    rest = known.where("b > head").select(F.col("b").alias("a"), F.col("head").alias("b"))
    return rest.unionByName(heads.select("a", F.col("head").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id connected to each id that has an
    edge to another; ids without one are left out.

    ``edges`` has columns ``a`` and ``b`` in any direction; repeated edges,
    loops and NULLs do no harm.
    """

    def tidy(e: DataFrame) -> tuple[DataFrame, tuple]:
        e = stored(e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
        mark = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        return e, tuple(mark)

    edges, mark = tidy(edges)
    while mark[0]:
        before = mark
        edges, mark = tidy(_star(_star(edges, larger=True), larger=False))
        if mark == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
