"""A Merkle manifest: proves that single documents, and whole datasets, are unchanged.

Every document is a leaf, the SHA-256 of its columns.  Within a group (a source,
say) the leaves follow each other by id, and every three neighbours become their
common hash, level by level, until one subroot is left.  The subroots likewise
give one root.  A leaf and the hashes beside its way up, its proof, are enough
to recompute the root.

A level is never a set of rows: an aligned block of 243 nodes keeps each of its
levels as one string of hexadecimal digests.  Fixed-width substrings of it are
hashed to the next level, and the substrings that flank a node are its
siblings.  The tops of the blocks are the nodes of the next pass, so no task
ever holds more than a block, however large a group is.

Null columns are part of a leaf, a null group is one of its own and comes first,
as do null ids.  Documents that share an id are ordered by their leaf; repeated
rows are leaves each.  An empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize

#: Neighbours that are hashed together.
ARITY = 3
#: Levels that one block spans.
LEVELS = 5
BLOCK = ARITY**LEVELS
#: Hexadecimal digits of a digest.
WIDTH = 64


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns, each as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to, along a proof; it differs from the manifest's if the leaf has changed."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """Nodes (group, order, digest, row) with their place in the group, from 0, and the number of its nodes.

    Ranges of the sort order are numbered by themselves; the counts of earlier ranges are added.
    """
    keys = ["group", "order", "digest"]
    ranged = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    staged = materialize(ranged, "manifest-nodes").withColumn("part", F.shiftright("place", 33))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = staged.groupBy("group", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    ranges = ranges.select(
        F.col("group").alias("in_group"), F.col("part").alias("in_part"), (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n")
    )
    ranges = broadcast_if_small(materialize(ranges, "manifest-ranges"))
    joined = staged.join(ranges, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("part") == F.col("in_part")))
    return joined.select("group", (F.col("place") + F.col("shift")).alias("at"), "n", "digest", "row")


def _parents(level: str) -> Column:
    """The next level's string: the hash of every run of ARITY digests, the last of which may be shorter."""
    width = ARITY * WIDTH
    starts = F.sequence(F.lit(1), F.greatest(F.length(level), F.lit(1)), F.lit(width))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substr(F.col(level), i, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block: its nodes, and its levels as strings level0 to level5.

    A level is hashed only while the whole group has more than one node on it.
    """
    blocks = nodes.groupBy("group", "n", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.collect_list(F.struct((F.col("at") % BLOCK).alias("i"), "digest", "row")).alias("nodes"))
    ordered = F.array_sort(F.transform("nodes", lambda x: F.struct(x["i"], x["digest"])))
    blocks = blocks.withColumn("level0", F.array_join(F.transform(ordered, lambda x: x["digest"]), ""))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("n") > ARITY**k, _parents(f"level{k}")).otherwise(F.col(f"level{k}")))
    return blocks


def _siblings(place: Column, k: int) -> Column:
    """What flanks the node above ``place`` on level k within its run; null where the group has only one node."""
    level, step = F.col(f"level{k}"), ARITY**k
    before = (F.floor(place / step) % ARITY).cast("int")
    start = (F.floor(place / (step * ARITY)) * (ARITY * WIDTH)).cast("int") + 1
    own = start + before * WIDTH
    flanks = F.struct(F.substr(level, start, before * WIDTH).alias("left"), F.substr(level, own + WIDTH, (ARITY - 1 - before) * WIDTH).alias("right"))
    return F.when(F.col("n") > step, flanks)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass, and the one node that each group ends with."""
    passes = []
    while (nodes.agg(F.max("n")).first()[0] or 0) > 1:
        blocks = materialize(_blocks(nodes), "manifest-blocks")
        passes.append(blocks)
        nodes = blocks.select(
            "group", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col(f"level{LEVELS}").alias("digest"), F.lit(None).cast("string").alias("row")
        )
    return passes, nodes


def _descend(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The rows of the first pass's nodes with their whole proof, from the top nodes' (group, at, proof, top values)."""
    for blocks in reversed(passes):
        above = tops.select(F.col("group").alias("in_group"), F.col("at").alias("in_block"), "proof", "top")
        joined = blocks.join(above, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("block") == F.col("in_block")))
        within = lambda x: F.filter(F.array(*[_siblings(x["i"], k) for k in range(LEVELS)]), lambda s: s.isNotNull())
        nodes = F.transform("nodes", lambda x: F.struct(x["i"].alias("i"), x["row"].alias("row"), F.concat(within(x), F.col("proof")).alias("proof")))
        each = joined.select("group", "block", "top", F.explode(nodes).alias("x"))
        tops = each.select("group", (F.col("block") * BLOCK + F.col("x.i")).alias("at"), "x.row", "x.proof", "top")
    return tops


def manifest(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """The given rows with their proof, the subroot of their group and the root of all.

    ``leaves`` has one row per document, with its digest in the column ``leaf``;
    its other columns are kept and should be small.  proof is an array of
    (left, right), the siblings on each level.  Columns named proof, subroot or
    root are replaced.
    """
    kept = [F.col(c) for c in leaves.columns if c not in ("proof", "subroot", "root")]
    nodes = _placed(leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")))
    passes, subroots = _climb(nodes)
    alone = F.lit(0).alias("group")
    tops = _placed(subroots.select(alone, F.col("group").alias("order"), "digest", F.struct("group", "at", "digest", "row").alias("row")))
    upper, roots = _climb(tops)
    no_proof = F.array().cast("array<struct<left:string,right:string>>").alias("proof")
    ended = _descend(upper, roots.select("group", "at", "row", no_proof, F.col("digest").alias("top")))
    top = F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root")).alias("top")
    found = _descend(passes, ended.select("row.group", "row.at", "row.row", "proof", top))
    return found.select("row.*", "proof", "top.subroot", "top.root")
