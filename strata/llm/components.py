"""Connected components of an edge table, by alternating star contraction.

Each round links every node to the smallest node it knows about (large star,
then small star), so a chain of n nodes is resolved in about log n rounds and
no component is ever gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

MAX_ROUNDS = 60


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per node of an edge, component being its smallest member.

    Self links and rows with a null end are ignored, so a node without any
    other link has no row.  An empty edge table gives an empty result.
    """
    state = materialize(
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).alias("_l"), F.col(right).alias("_r"))
        .where("_l is not null and _r is not null and a != b")
        .select("a", "b")
        .distinct(),
        "edges",
    )
    seen = _checksum(state)
    for _ in range(MAX_ROUNDS if seen[0] else 0):
        state = materialize(_small_star(_large_star(state)), "edges")
        now = _checksum(state)
        if now == seen:
            break
        seen = now
    else:
        if seen[0]:
            raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    members = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
