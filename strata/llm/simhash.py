"""SimHash near-duplicates, with candidate pairs discarded by pivot distances.

Each document gets a 64-bit fingerprint of its three-word shingles.  Documents
with one fingerprint are one class, and only distinct fingerprints are compared.
A table of their Hamming distances to reference fingerprints (the pivots) is
computed beforehand: two fingerprints within k bits of each other have
distances to any pivot that differ by k at most, so a pair with a larger
difference is discarded, and only survivors are verified bit by bit.  Pairs
meet in the first place if they agree in all but k of the blocks that the bits
are cut into, which holds for every pair within k bits.

A null text counts as an empty one; texts without words have fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.operators.materialize import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Reference fingerprints in two packs of eight; a pack's distances fill one long.
PIVOTS = tuple(tuple(xxhash.xxh64_intdigest(f"pivot {p}.{k}") - (1 << 63) for k in range(8)) for p in range(2))


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text, as an unsigned 64-bit number.

    A-Z are lower-cased, words are cut at ASCII white space, and every shingle
    counts as often as it occurs.  A bit is set if most shingles' XXH64 have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return hashed(joined, 42)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle_words].tolist()]
    hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist(), strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash as a signed long."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _blocks(max_bits: int) -> list[int]:
    """Masks that together cover 64 bits; any pair within ``max_bits`` agrees in two of them at least."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    return [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def close_pairs(prints: DataFrame, column: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in 1 to ``max_bits`` bits."""
    packs = [
        sum((F.shiftleft(F.bit_count(F.col(column).bitwiseXOR(F.lit(p))).cast("long"), 8 * k) for k, p in enumerate(pack[1:], 1)), F.bit_count(F.col(column).bitwiseXOR(F.lit(pack[0]))).cast("long"))
        for pack in PIVOTS
    ]
    masks = F.array(*[F.lit(_signed(x | y)) for x, y in combinations(_blocks(max_bits), 2)])
    table = prints.select(F.col(column).alias("f"), *[p.alias(f"p{k}") for k, p in enumerate(packs)], F.posexplode(masks).alias("block", "mask"))
    table = table.select("f", "p0", "p1", "block", F.col("f").bitwiseAND(F.col("mask")).alias("key"))
    a, b = table.alias("a"), table.alias("b")

    def distance(side: str, pack: int, k: int) -> Column:
        return F.shiftright(f"{side}.p{pack}", 8 * k).bitwiseAND(F.lit(127))

    near = (F.col("a.block") == F.col("b.block")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.f") < F.col("b.f"))
    for pack in range(len(PIVOTS)):
        for k in range(8):
            near &= F.abs(distance("a", pack, k) - distance("b", pack, k)) <= max_bits
    near &= F.bit_count(F.col("a.f").bitwiseXOR(F.col("b.f"))) <= max_bits
    return a.join(b, near).select(F.col("a.f").alias("a"), F.col("b.f").alias("b")).distinct()


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint, component and component_id.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer.  component is the smallest fingerprint reachable over such links and
    names the group; component_id is the smallest doc_id there, null if no
    document has an id, and the same for two groups that share this id.
    """
    marked = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    members = connected_components(close_pairs(classes, max_bits=max_bits), "a", "b")
    grouped = materialize(
        classes.join(members, classes["fingerprint"] == members["node"], "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "classes"
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents with one of each group of near-duplicates left: that of the smallest id.

    Among rows that share this id, the one with the smallest text hash stays,
    once.  Where no document of a group has an id, one of them stays.
    """
    grouped = group_near_copies(docs, doc_id, text, **options)
    chosen = (
        grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component", "component_id")
        .agg(F.min("text_hash").alias("_kept_hash"), F.count(F.lit(1)).alias("_rows"))
        .select(F.col("component_id").alias("_kept_id"), "_kept_hash", "_rows")
    )
    chosen = materialize(chosen, "kept")
    same = docs[doc_id].eqNullSafe(F.col("_kept_id")) & (F.xxhash64(docs[text]) == F.col("_kept_hash"))
    once = docs.join(chosen.where("_rows = 1"), same, "left_semi")
    # Only rows whose id occurs repeatedly can be repeated rows.
    return once.unionByName(docs.join(chosen.where("_rows > 1"), same, "left_semi").dropDuplicates([doc_id, text]))
