"""Choosing documents that resemble a target corpus, by importance resampling.

Words and runs of words are hashed into buckets.  How much more frequent a
bucket is in the target than in the documents is its gain, in thousandths of a
natural logarithm; a document weighs the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to the exponential of their weight.  The noise
depends on seed and id alone, so a draw can be repeated.

Texts are handled as UTF-8 bytes: one table of 256 bytes lower-cases A-Z and
blanks ASCII separators, splitting gives the words, and the checksum of a run of
words seeds that of the next longer one.

Null texts and texts without words have no features and weight 0.  Documents
without an id share one noise value; ties go to the smaller id, null first.
Repeated rows are documents each.  An empty target makes all gains follow the
documents' own counts; an empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_key
from strata.operators.materialize import known_rows, materialize

BUCKETS = 10_000
#: The longest run of words that is a feature.
RUN_WORDS = 2
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
#: A-Z in lower case, all other ASCII characters but letters and digits as blanks.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: bytes, buckets: int = BUCKETS, run_words: int = RUN_WORDS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to ``run_words`` words."""
    words = text.translate(FOLDED).split()
    sums = list(map(zlib.crc32, words))
    found = list(sums)
    for n in range(1, run_words):
        # The checksum of a run goes on from that of the run before its last word.
        sums = list(map(zlib.crc32, words[n:], map(zlib.crc32, repeat(b" "), sums)))
        found += sums
    return len(words), np.array(found, np.int64) % buckets


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS, run_words: int = RUN_WORDS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for rows in batches:
            for value in rows.column(0):
                counts.update(feature_buckets(value.as_py(), buckets, run_words)[1].tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(list(counts.keys()), pa.int32()), "n": pa.array(list(counts.values()), pa.int64())})

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary"))
    total = np.zeros(buckets, np.int64)
    # One row per bucket, however many documents there are.
    for bucket, n in texts.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the documents."""
    s_all, t_all, buckets = int(raw.sum()), int(target.sum()), len(raw)
    ratio = lambda s, t: (t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def importance_scores(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_features, weight and score, the weight with its noise."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for value in rows.column(2):
                n_words, found = feature_buckets(value.as_py(), len(gains), run_words)
                out.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
            sizes = [pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else ([], [], []))]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *sizes], ["doc_id", "text_hash", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    weighed = rows.mapInArrow(run, "doc_id long, text_hash long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))))


def ranked_draw(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    share_percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    run_words: int = RUN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """The scores of all documents, with the rank (1, 2, ...) of those drawn; null for the others."""
    gains = bucket_gains(bucket_counts(docs, text, buckets, run_words), bucket_counts(target, target_text, buckets, run_words))
    scored = materialize(importance_scores(docs, gains, doc_id, text, run_words, seed), "scores")
    long_enough = F.col("n_words") >= least_words
    ranked = with_surrogate_key(scored.where(long_enough), [F.col("score").desc(), "doc_id", "text_hash"], "rank")
    drawn = known_rows(ranked) * share_percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(*scored.columns, rank).unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents drawn, with their own columns; copies of a drawn row that share its id stay with it."""
    drawn = ranked_draw(docs, target, doc_id, text, **options).where("rank is not null").select(F.struct("doc_id", "text_hash").alias("drawn")).distinct()
    same = F.struct(docs[doc_id].cast("long").alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash")).eqNullSafe(drawn["drawn"])
    return docs.join(drawn, same, "left_semi")
