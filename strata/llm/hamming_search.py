"""Exact nearest neighbours of binary codes, by multi-index hashing.

Vectors become 64-bit codes of their signs.  Every code is filed under each of
its segments of 8 or 16 bits.  Of two codes within b bits, one of the m segments
differs in at most b / m bits, so a search with a known bound only compares codes
filed under segments that close to its own.

The bound is the distance of the k-th neighbour in a sample.  Each sample is
sixteen times the one before, and the last one is the whole table, so a search
meets about as many codes within its bound in a large table as in a small one.
Codes and searches are shuffled in blocks of limited size; only the first sample,
a few thousand codes, is known to every task.

Vectors with one code are one entry, which keeps its k + 1 smallest ids, enough
for any answer.  Neighbours are ordered by distance and then id, and a vector is
not its own neighbour.  Rows without an id or a vector take no part; with fewer
than k other vectors, all of them are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import known_rows, materialize

CODE_BITS = 64
#: From this many codes on, segments have 16 bits instead of 8.
MANY_CODES = 1_000_000
#: Codes in the first sample, at most about this many.
FIRST_SAMPLE = 4096
#: How many times larger each sample is than the one before.
GROWTH = 16
#: Filed codes, and searches, that meet in one task at once.
BLOCK_ROWS = 250_000
#: Distances computed at once.
PAIRS_AT_ONCE = 2_000_000


def sign_codes(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, code) with a bit set for each positive one of the first 64 components."""
    bits = F.transform(
        F.slice(vector, 1, 64), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    )
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(F.coalesce(x, F.lit(0))))
    usable = F.col(vector_id).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)
    return vectors.where(usable).select(F.col(vector_id).cast("long").alias("id"), code.alias("code")).distinct()


def _first_bounds(asked: DataFrame, sample: np.ndarray, k: int) -> DataFrame:
    """(query, bound): the distance within which the sample has k + 1 codes, or 64."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            queries = rows["query"].to_numpy(np.int64)
            bounds = np.full(len(queries), CODE_BITS, np.int32)
            step = max(1, PAIRS_AT_ONCE // max(1, len(sample)))
            for at in range(0, len(queries) if len(sample) > k else 0, step):
                distances = np.bitwise_count((queries[at : at + step, None] ^ sample).view(np.uint64))
                bounds[at : at + step] = np.partition(distances, k, axis=1)[:, k]
            yield pd.DataFrame({"query": queries, "bound": bounds})

    return asked.mapInPandas(run, "query long, bound int")


def _segment(codes: np.ndarray, number: int, width: int) -> np.ndarray:
    return (codes.view(np.uint64) >> np.uint64(number * width)).astype(np.uint16) & np.uint16((1 << width) - 1)


def _matches(width: int):
    """Compares a block of filed codes with a block of searches."""
    segments = CODE_BITS // width

    def run(filed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        queries, bounds = asked["query"].to_numpy(np.int64), asked["bound"].to_numpy(np.int32)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))]
        for number, rows in filed.groupby("segment"):
            codes = rows["code"].to_numpy(np.int64)
            values, own = _segment(codes, number, width), _segment(queries, number, width)
            order = np.argsort(values, kind="stable")
            codes, values = codes[order], values[order]
            starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(values)], strict=True):
                near = np.flatnonzero(np.bitwise_count(own ^ values[start]) <= bounds // segments)
                step = max(1, PAIRS_AT_ONCE // max(1, len(near)))
                for at in range(start, end if len(near) else start, step):
                    some = codes[at : min(at + step, end)]
                    distances = np.bitwise_count((some[:, None] ^ queries[near]).view(np.uint64))
                    row, column = np.nonzero(distances <= bounds[near])
                    found.append((queries[near[column]], some[row], distances[row, column].astype(np.int32)))
        return pd.DataFrame(dict(zip(("query", "code", "distance"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def _nearest(codes: DataFrame, rows: int, asked: DataFrame, searches: int, k: int) -> DataFrame:
    """(query, code, distance) of the k + 1 nearest codes within each bound and all others as near as the last."""
    width = 16 if rows >= MANY_CODES else 8
    segments = CODE_BITS // width
    blocks, parts = (max(1, -(-n // BLOCK_ROWS)) for n in (rows * segments, searches))
    values = F.array(*[F.shiftrightunsigned("code", width * k).bitwiseAND(F.lit((1 << width) - 1)) for k in range(segments)])
    # The code itself is part of the order, so that a frequent segment is spread over several blocks.
    filed = codes.select("code", F.posexplode(values).alias("segment", "value")).repartitionByRange(blocks, "segment", "value", "code")
    filed = filed.select("code", "segment", F.spark_partition_id().alias("block")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sent = asked.select("query", "bound", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int").alias("part")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    pairs = filed.groupBy("block", "part").cogroup(sent.groupBy("block", "part")).applyInPandas(_matches(width), "query long, code long, distance int")
    # A pair is found once for each segment that is close enough.
    nearer = F.rank().over(Window.partitionBy("query").orderBy("distance"))
    return pairs.distinct().withColumn("nearer", nearer).where(F.col("nearer") <= k + 1).drop("nearer")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors of each query: (query_id, rank, neighbour_id, distance).

    Both tables have the columns id and code.
    """
    ranked = codes.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k + 1)
    entries = materialize(ranked.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "codes")
    asked = materialize(queries.select(F.col("code").alias("query")).distinct(), "queries")
    rows, searches, share = known_rows(entries), known_rows(asked), 1
    while rows > FIRST_SAMPLE * share:
        share *= GROWTH

    def sample(share: int) -> DataFrame:
        return entries.select("code").where(F.pmod(F.xxhash64("code"), F.lit(share)) == 0)

    bounds = _first_bounds(asked, np.array([r.code for r in sample(share).collect()], np.int64), k)
    while share > GROWTH:
        share //= GROWTH
        nearest = _nearest(sample(share), rows // share, bounds, searches, k)
        last = F.when(F.count(F.lit(1)) > k, F.max("distance")).otherwise(CODE_BITS).alias("bound")
        bounds = materialize(nearest.groupBy("query").agg(last), "bounds")
    hits = _nearest(entries.select("code"), rows, bounds, searches, k)
    listed = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(
        hits.join(entries, "code").select("query", "distance", F.explode("ids").alias("neighbour_id")), "query"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return listed.where("query_id != neighbour_id").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
