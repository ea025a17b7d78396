"""Removing passages that repeat across documents, by MinHash over sliding paragraphs.

A paragraph is any run of 50 words, wherever it starts, so a passage is found
no matter what surrounds it.  Its MinHash is the least hash of its five-word
shingles.  Neighbouring paragraphs mostly share it, so each document keeps one
row per band and place of a minimum.  A band has one minimum; the number of bands
follows from the wanted recall.  Documents whose minima collide, with the words
that follow them, are aligned around the collisions, past inserted and deleted
words, and the stretch they share counts if it is long enough and the Jaccard
similarity of its shingles reaches the limit.  A key's documents are compared
with the one of the smallest id.  Should that have only part of what others
share, the others are compared again, by the words around the key: they meet
surely if they have 50 words in a row in common, and near-copies if they have a
shorter run there that the first document lacks.  The document with the
smallest id keeps the passage, the others lose it; components of such links are
the groups reported.

Documents without an id, with null text or with fewer words than a paragraph
are never compared and keep their text.  Rows with one id count as one
document, also where their texts differ.  Words are cut at ASCII white space and compared in lower case (A-Z).
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.workers import TEXTS_AT_ONCE, few_texts_at_once, return_memory
from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize, release, shuffles_removed_early

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PARAGRAPH_WORDS = 50
#: Words that must agree from the least shingle on before two documents are compared.
ANCHOR_WORDS = 10
RECALL = 0.95
#: Unlike words in a row that end a shared stretch.
MAX_GAP = 15
#: Words fetched on both sides of a collision; the next one can't be farther away.
MARGIN = PARAGRAPH_WORDS + ANCHOR_WORDS
#: Length of runs around an anchor, and how many words each begins before it.  A shared paragraph
#: holds one of the longest; near-copies with an edit share a shorter one to a side of it.
NEAR_RUNS = {
    PARAGRAPH_WORDS - ANCHOR_WORDS: tuple(range(0, PARAGRAPH_WORDS - ANCHOR_WORDS, ANCHOR_WORDS)),
    **{n: (0, n - ANCHOR_WORDS) for n in range(2 * ANCHOR_WORDS, PARAGRAPH_WORDS - ANCHOR_WORDS, ANCHOR_WORDS)},
}
#: All whole paragraphs that hold such a longest run.
PARAGRAPHS = {PARAGRAPH_WORDS: tuple(range(ANCHOR_WORDS + 1))}
#: Up to so many document keys are broadcast, about 50 MB; beyond, Spark shuffles.
BROADCAST_DOCS = 1_000_000


def bands_for(recall: float = RECALL, similarity: float = SIMILARITY) -> int:
    """Bands of one minimum each that find a pair of the given similarity with this probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity) - 1e-9))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _runs(hashes: np.ndarray, length: int, apart: int = 1) -> np.ndarray:
    """A hash of each ``length`` values that follow each other ``apart`` places."""
    n = max(0, len(hashes) - (length - 1) * apart)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k * apart : k * apart + n]
    return _mix(total)


def _sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """Minimum (or maximum) of each ``width`` neighbours, from running ones within blocks of that width."""
    n = len(values)
    blocks = np.pad(values, (0, -n % width), mode="edge").reshape(-1, width)
    ahead = least.accumulate(blocks, axis=1).reshape(-1)
    back = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return least(back[: n - width + 1], ahead[width - 1 : n])


def paragraph_minima(texts: list[str], bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minima of all paragraphs at every place: key, number of the text, and word position there.

    All texts are handled as one sequence of words.  Paragraphs that reach from
    one text into the next can only add rows, never remove any.
    """
    words = [t.encode().lower().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.uint64, int(sizes.sum()))
    width = PARAGRAPH_WORDS - ANCHOR_WORDS + 1
    if len(hashes) < PARAGRAPH_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    shingles = _runs(hashes, SHINGLE_WORDS)
    anchors = _runs(shingles, ANCHOR_WORDS // SHINGLE_WORDS, SHINGLE_WORDS)
    shingles = shingles[: len(anchors)]
    begins = np.cumsum(sizes) - sizes
    keys, owners, places = [], [], []
    for band in range(bands):
        ranked = _mix(shingles + np.uint64(band * 7919 + 1))
        minima = np.pad(_sliding(ranked, width, np.minimum), width - 1)
        # The largest minimum of the paragraphs around a shingle is its own hash only if it is one of them.
        least = np.flatnonzero(_sliding(minima, width, np.maximum) == ranked)
        owner = np.searchsorted(begins, least, side="right") - 1
        place = least - begins[owner]
        whole = (place + ANCHOR_WORDS <= sizes[owner]) & (sizes[owner] >= PARAGRAPH_WORDS)
        keys.append(_mix(anchors[least[whole]] + np.uint64(band)).view(np.int64))
        owners.append(owner[whole])
        places.append(place[whole].astype(np.int32))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(places)


def _minima(docs: DataFrame, bands: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), TEXTS_AT_ONCE):
                part = rows.iloc[k : k + TEXTS_AT_ONCE]
                key, owner, place = paragraph_minima(list(part["text"]), bands)
                yield pd.DataFrame({"key": key, "doc": part["doc"].to_numpy()[owner], "at": place})
        return_memory()

    return docs.select("doc", "text").mapInPandas(run, "key long, doc long, at int")


def _stretches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words that ``wanted`` (doc, start, stop) names, as one string each, with the hash of their text; materialised."""

    @F.pandas_udf("array<string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            out = []
            for text, each in zip(texts, spans, strict=True):
                words = text.encode().lower().split()
                out.append([b" ".join(words[s["start"] : s["stop"]]).decode() for s in each])
            yield pd.Series(out)
        return_memory()

    per_doc = materialize(wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "wanted")
    # While few documents are concerned, only their texts are shuffled.
    few = docs.join(broadcast_if_small(per_doc.select("doc"), BROADCAST_DOCS), "doc", "left_semi")
    joined = few.join(per_doc, "doc").select("doc", "hash", F.explode(F.arrays_zip("spans", cut("text", "spans").alias("words"))).alias("x"))
    # Equal rows of the input give each stretch again.
    stretches = materialize(joined.select("doc", "hash", "x.spans.start", "x.spans.stop", "x.words").dropDuplicates(["doc", "hash", "start", "stop"]), "stretches")
    release(per_doc)
    return stretches


def _equal_runs(one: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs (place, place in the other, length) of equal values, in the order of ``one``, none of which overlap there.

    Of several places in the other, that with the longest run is taken, and of
    equal ones that nearest to where the run before ended.
    """
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    low, high = np.searchsorted(ranked, one, "left"), np.searchsorted(ranked, one, "right")
    found = np.flatnonzero(high > low)
    at = shift = 0
    while (k := np.searchsorted(found, at)) < len(found):
        at = int(found[k])
        places, length = order[low[at] : high[at]], 1
        while len(places) > 1 and length < PARAGRAPH_WORDS and at + length < len(one):
            longer = places[places + length < len(other)]
            longer = longer[other[longer + length] == one[at + length]]
            if not len(longer):
                break
            places, length = longer, length + 1
        place = int(places[np.abs(places - at - shift).argmin()])
        step = PARAGRAPH_WORDS
        while True:
            a, b = one[at + length : at + length + step], other[place + length : place + length + step]
            n = min(len(a), len(b))
            unlike = np.flatnonzero(a[:n] != b[:n])
            length += int(unlike[0]) if len(unlike) else n
            if len(unlike) or n < step:
                break
            step *= 2
        yield at, place, length
        at, shift = at + length, place - at


def _similar_parts(runs: np.ndarray, least: int, similarity: float) -> list[tuple[int, int]]:
    """The longest parts of a stretch that reach length and similarity; a part may overlap the next, but never holds it.

    runs has the begin, the end, the end in the other list and the unlike shingles before, of each equal run.
    """
    begins, ends, unlike = runs[:, 0], runs[:, 1], runs[:, 3]
    # common >= similarity * (common + unlike) holds from run i to run j if after[j] >= before[i].
    common = np.cumsum(ends - begins) * (1 - similarity)
    after = common - np.cumsum(unlike) * similarity
    before = after - (ends - begins) * (1 - similarity)
    # The last run whose sum is high enough: the best sum from there on falls from left to right.
    best = np.maximum.accumulate(after[::-1])
    last = len(runs) - 1 - np.searchsorted(best, before - 1e-9)
    spans, reached = [], -1
    for i, j in enumerate(last.tolist()):
        start, stop = int(begins[i]), int(ends[j]) + SHINGLE_WORDS - 1
        if j > reached and stop - start >= least:
            spans.append((start, stop))
            reached = j
    return spans


def shared_spans(one: list[str], other: list[str], least: int = PARAGRAPH_WORDS, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Spans (start, stop) of the first word list that are near-duplicates of a stretch of the other.

    Equal runs of shingles that follow each other in both lists, at most
    MAX_GAP words apart, form a stretch.  Its similarity is the Jaccard index
    of the shingles, those in equal runs being the common ones.  Where a whole
    stretch isn't similar enough, its parts may be.
    """
    k = SHINGLE_WORDS
    if min(len(one), len(other)) < k:
        return []
    number: dict[str, int] = {}
    x, y = (_runs(np.array([number.setdefault(w, len(number)) for w in words], np.uint64), k) for words in (one, other))
    # An edit also leaves up to k - 1 shingles beside it without a partner.
    reach = MAX_GAP + k
    chains: list[list[tuple[int, int, int, int]]] = []
    live: list[list[tuple[int, int, int, int]]] = []
    for at, place, length in _equal_runs(x, y):
        live = [c for c in live if at - c[-1][1] < reach]
        near = min(live, key=lambda c: abs(place - c[-1][2]), default=None)
        # Begin and end of the run, its end in the other list, and the unlike shingles before it in both.
        if near and abs(place - near[-1][2]) < reach:
            near.append((at, at + length, place + length, at - near[-1][1] + abs(place - near[-1][2])))
        else:
            live.append([(at, at + length, place + length, 0)])
            chains.append(live[-1])
    return [span for runs in chains for span in _similar_parts(np.array(runs), least, similarity)]


def _beside_first(places: DataFrame) -> DataFrame:
    """Places (key, doc, at, ...) of keys that an earlier document has, with the smallest such id and its first and last place; materialised.

    The places given are released.
    """
    keys = places.groupBy("key").agg(F.min("doc").alias("doc2"), F.max("doc").alias("last")).where("doc2 != last").drop("last")
    # Stored apart from the join, so that Spark can split the places of a frequent key.
    keys = materialize(keys, "shared-keys")
    shared = materialize(places.join(keys, "key"), "shared-places")
    release(places, keys)
    first = materialize(shared.where("doc = doc2").groupBy("key").agg(F.min("at").alias("at2"), F.max("at").alias("to2")), "first-places")
    met = materialize(shared.where("doc != doc2").join(first, "key"), "met")
    release(shared, first)
    return met


def _verified(docs: DataFrame, met: DataFrame) -> DataFrame:
    """The passages that documents share with those they met: doc, hash, start, stop, doc2; materialised."""
    begin, end = lambda at: F.greatest(F.min(at) - MARGIN, F.lit(0)), lambda at: F.max(at) + ANCHOR_WORDS + MARGIN
    # All that two documents may share lies between their first and last collisions.
    pairs = met.groupBy("doc", "doc2").agg(begin("at").alias("start"), end("at").alias("stop"), begin("at2").alias("start2"), end("to2").alias("stop2"))
    pairs = materialize(pairs, "pairs")
    theirs = pairs.select(F.col("doc2").alias("doc"), F.col("start2").alias("start"), F.col("stop2").alias("stop"))
    stretches = _stretches(docs, pairs.select("doc", "start", "stop").unionByName(theirs).distinct())

    @F.pandas_udf("array<struct<a:int,b:int>>")
    def verify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for one, other in batches:
            yield pd.Series([[{"a": a, "b": b} for a, b in shared_spans(x.split(" "), y.split(" "))] for x, y in zip(one, other, strict=True)])
        return_memory()

    second = stretches.select(F.col("doc").alias("doc2"), F.col("start").alias("start2"), F.col("stop").alias("stop2"), F.col("words").alias("words2"))
    compared = pairs.join(stretches, ["doc", "start", "stop"]).join(second, ["doc2", "start2", "stop2"])
    found = compared.select("doc", "hash", "doc2", "start", F.explode(verify("words", "words2")).alias("s"))
    found = materialize(found.select("doc", "hash", (F.col("start") + F.col("s.a")).alias("start"), (F.col("start") + F.col("s.b")).alias("stop"), "doc2"), "found")
    release(pairs, stretches)
    return found


def surroundings(text: str, places: np.ndarray, spans: list[tuple[int, int]], runs_around: dict[int, tuple[int, ...]]) -> tuple[np.ndarray, ...]:
    """Runs of words around the places: their hash, first word and length, and whether no span holds the run."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    keys, at, lengths, free = [], [], [], []
    for length, back in runs_around.items():
        runs = _runs(hashes, length)
        # Places near each other have runs in common.
        start = np.unique(places[:, None] - np.array(back))
        start = start[(start >= 0) & (start < len(runs))]
        held = np.zeros(len(start), bool)
        for a, b in spans:
            held |= (start >= a) & (start + length <= b)
        keys.append(runs[start].view(np.int64))
        at.append(start)
        lengths.append(np.full(len(start), length))
        free.append(~held)
    return tuple(map(np.concatenate, (keys, at, lengths, free)))


def _surroundings(docs: DataFrame, met: DataFrame, found: DataFrame, runs_around: dict[int, tuple[int, ...]], reach: int) -> DataFrame:
    """Surroundings (key, doc, at, length, free) of places whose key two later documents have, one of them outside the passages found; materialised.

    A paragraph around a place begins at most ``reach`` words before it.
    """
    spans = found.groupBy("doc").agg(F.collect_set(F.struct("hash", "start", "stop")).alias("spans"))
    least, most = F.greatest(F.col("at") - reach, F.lit(0)), F.col("at") + PARAGRAPH_WORDS
    held = F.coalesce(F.exists("spans", lambda s: (s["start"] <= least) & (s["stop"] >= most)), F.lit(False))
    keys = met.join(spans, "doc", "left").groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.min(held).alias("held")).where("a != b and not held")
    per_doc = materialize(met.join(keys, "key", "left_semi").groupBy("doc").agg(F.collect_set("at").alias("places")).join(spans, "doc", "left"), "places")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            around = []
            for mark, text, places, each in zip(rows["hash"], rows["text"], rows["places"], rows["spans"], strict=True):
                known = [(s["start"], s["stop"]) for s in (each if each is not None else ()) if s["hash"] == mark]
                around.append(surroundings(text, np.asarray(places, np.int64), known, runs_around))
            if around:
                key, at, length, free = map(np.concatenate, zip(*around, strict=True))
                yield pd.DataFrame({"key": key, "doc": np.repeat(rows["doc"].to_numpy(), [len(x[0]) for x in around]), "at": at, "length": length, "free": free})
        return_memory()

    few = docs.join(broadcast_if_small(per_doc.select("doc"), BROADCAST_DOCS), "doc", "left_semi")
    around = few.join(per_doc, "doc").select("doc", "hash", "text", "places", "spans").mapInPandas(run, "key long, doc long, at int, length int, free boolean")
    around = materialize(around, "surroundings")
    release(per_doc)
    return around


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", recall: float = RECALL) -> DataFrame:
    """Passages that an earlier document has as well: one row (doc_id, text_hash, start, stop, first_doc_id).

    start and stop count words; first_doc_id is the document that keeps the passage.
    """
    named = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).alias("text")
    )
    with few_texts_at_once(docs.sparkSession), shuffles_removed_early(docs.sparkSession):
        met = again = _beside_first(materialize(_minima(named, bands_for(recall)), "minima"))
        found = _verified(named, met)
        # The first document may have only part of what later ones share, so these also meet by the words around:
        # first by a few runs, and where the first document with such a run has too little, by whole paragraphs.
        for runs_around, reach in ((NEAR_RUNS, PARAGRAPH_WORDS - ANCHOR_WORDS), (PARAGRAPHS, ANCHOR_WORDS)):
            around = _surroundings(named, met, found, runs_around, reach)
            release(again)
            again = _beside_first(around)
            before, more = found, _verified(named, again.where("free"))
            found = materialize(before.unionByName(more).distinct(), "found")
            release(before, more)
            met = again.where(F.col("length") == max(runs_around))
        release(again)
    return found.select(F.col("doc").alias("doc_id"), F.col("hash").alias("text_hash"), "start", "stop", F.col("doc2").alias("first_doc_id"))


def passage_groups(docs: DataFrame, **options) -> DataFrame:
    """Repeated passages with the group of documents, by its smallest id, that such passages connect."""
    found = materialize(repeated_passages(docs, **options), "passages")
    with shuffles_removed_early(docs.sparkSession):
        groups = connected_components(found.select("doc_id", "first_doc_id"), "doc_id", "first_doc_id")
    return found.join(groups, found["doc_id"] == groups["node"]).select(
        "doc_id", "first_doc_id", F.col("component").alias("group_id"), "text_hash", F.col("start").alias("start_word"), (F.col("stop") - F.col("start")).alias("n_words")
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the given spans and the white space after them."""
    starts = [m.start() for m in re.finditer(r"[^\t-\r ]+", text)] + [len(text)]
    kept, at = [], 0
    for start, stop in sorted(spans):
        kept.append(text[at : max(at, starts[min(start, len(starts) - 1)])])
        at = max(at, starts[min(stop, len(starts) - 1)])
    return "".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without passages that an earlier one keeps; those of which nothing is left go."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, [(s["start"], s["stop"]) for s in each]) for t, each in zip(texts, spans, strict=True)], dtype=object)

    spans = materialize(
        repeated_passages(docs, doc_id, text, **options).groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(F.collect_set(F.struct("start", "stop")).alias("_spans")),
        "spans",
    )
    same = (docs[doc_id] == F.col("_doc")) & (F.xxhash64(docs[text]) == F.col("_hash"))
    keys = broadcast_if_small(spans.select("_doc", "_hash"), BROADCAST_DOCS)
    changed = docs.join(keys, same, "left_semi").join(spans, same).withColumn(text, cut(docs[text], F.col("_spans"))).where(F.col(text).rlike(r"[^\t-\r ]")).select(*docs.columns)
    return docs.join(keys, same, "left_anti").unionByName(changed)
