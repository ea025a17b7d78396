"""Toxicity scores from a linear classifier over character n-grams.

Features are hashed byte n-grams of the lower-cased text, present or absent,
scaled by their naive Bayes log-count ratio between toxic and clean documents.
n-grams whose counts could be chance are left out, so a long clean text does not
gather a score from thousands of small weights.  Ratios and weights are learnt
from a bounded, balanced sample of labelled documents; scoring covers whole
texts.  A null text counts as empty and gets the score of a text without any
known n-gram; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

GRAMS = (4, 5, 6)
BUCKETS = 1 << 20
#: Labelled documents of each kind to learn from, give or take a few per cent.
SAMPLE_PER_LABEL = 4000
#: n-grams with a smaller likelihood-ratio statistic are taken for chance; this is the square of four standard errors.
LEAST_STATISTIC = 16.0
TEXTS_AT_ONCE = 256


@dataclass
class NgramClassifier:
    """One weight per bucket, most of them 0, and a constant."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: list[str]) -> np.ndarray:
        total = np.full(len(texts), self.constant)
        known = self.weights != 0
        owner, bucket = present_grams(texts, known)
        np.add.at(total, owner, self.weights[bucket])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def present_grams(texts: list[str], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (number of the text, bucket) of all n-grams, or of those in known buckets."""
    encoded = [t.lower().encode() for t in texts]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    ends = np.cumsum(sizes)
    found = []
    for n in GRAMS:
        count = len(data) - n + 1
        if count <= 0:
            continue
        hashes = np.zeros(count, np.uint32)
        for k in range(n):
            hashes *= np.uint32(0x01000193)
            hashes += data[k : k + count]
        hashes *= np.uint32(0x9E3779B1)
        bucket = hashes >> np.uint32(12)
        at = np.arange(count) if known is None else np.flatnonzero(known[bucket])
        owner = np.searchsorted(ends, at, side="right")
        inside = at + n <= ends[owner]
        found.append(owner[inside] * BUCKETS + bucket[at[inside]])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // BUCKETS, pairs % BUCKETS


def _bucket_counts(sample: DataFrame) -> DataFrame:
    """Documents of each label that hold a bucket's n-grams: (bucket, toxic, clean)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for rows in batches:
            for k in range(0, len(rows), TEXTS_AT_ONCE):
                part = rows.iloc[k : k + TEXTS_AT_ONCE]
                owner, bucket = present_grams(list(part["text"]))
                toxic = part["label"].to_numpy()[owner] == 1
                counts[1] += np.bincount(bucket[toxic], minlength=BUCKETS).astype(np.int32)
                counts[0] += np.bincount(bucket[~toxic], minlength=BUCKETS).astype(np.int32)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": seen, "toxic": counts[1, seen], "clean": counts[0, seen]})

    return sample.mapInPandas(run, "bucket long, toxic long, clean long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _likelihood_ratio(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """The G statistic of an n-gram found in so many documents of each kind; it holds for counts of 0 as well."""
    share = (toxic + clean) / (n_toxic + n_clean)
    cells = [(toxic, share * n_toxic), (clean, share * n_clean), (n_toxic - toxic, (1 - share) * n_toxic), (n_clean - clean, (1 - share) * n_clean)]
    return 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def fit_weights(features: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled present/absent features, with a small ridge penalty.

    prior is the share of label 1 among all documents; the constant is moved
    there from the share in the sample.
    """
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    column = np.concatenate(features).astype(np.int64) if len(row) else np.zeros(0, np.int64)
    value = scale[column]
    weights, constant, speed, lift = np.zeros(len(scale)), 0.0, np.zeros(len(scale)), 0.0
    # No step is longer than the steepest curvature allows.
    longest = np.bincount(row, weights=value * value, minlength=len(features)).max(initial=1.0) + 1
    rate = 4.0 / longest
    for _ in range(steps):
        total = np.bincount(row, weights=value * weights[column], minlength=len(features)) + constant
        miss = (1 / (1 + np.exp(-total)) - labels) / len(labels)
        speed = 0.95 * speed - rate * (np.bincount(column, weights=value * miss[row], minlength=len(scale)) + 1e-5 * weights)
        lift = 0.95 * lift - rate * miss.sum()
        weights, constant = weights + speed, constant + lift
    share = labels.mean()
    return weights * scale, constant + np.log(prior / (1 - prior)) - np.log(share / (1 - share))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> NgramClassifier | None:
    """Learn from about ``per_label`` labelled documents of each kind, or all if there are fewer; None if a kind is missing."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    # A fixed share of the ids by their hash: two bounded groups, chosen without moving any label.
    share = F.when(F.col("label") == 1, per_label / counts[1]).otherwise(per_label / counts[0])
    chosen = F.broadcast(marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < share * (1 << 40)))
    sample = materialize(docs.join(chosen, docs[doc_id] == F.col("id")).select(F.coalesce(docs[text], F.lit("")).alias("text"), "label"), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    ratio = F.log(toxic / (sizes[1] + 1)) - F.log(clean / (sizes[0] + 1))
    kept = _bucket_counts(sample).where(_likelihood_ratio(F.col("toxic"), F.col("clean"), sizes[1], sizes[0]) >= LEAST_STATISTIC).select("bucket", ratio.alias("ratio"))
    # At most one row per bucket.
    found = kept.toPandas().sort_values("bucket")
    number = np.full(BUCKETS, -1, np.int64)
    number[found["bucket"]] = np.arange(len(found))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), TEXTS_AT_ONCE):
                part = rows.iloc[k : k + TEXTS_AT_ONCE]
                owner, bucket = present_grams(list(part["text"]), number >= 0)
                yield pd.DataFrame({"label": part["label"], "features": np.split(number[bucket], np.searchsorted(owner, np.arange(1, len(part))))})

    rows = sample.mapInPandas(run, "label int, features array<int>").toPandas()
    fitted, constant = fit_weights(list(rows["features"]), rows["label"].to_numpy(float), found["ratio"].to_numpy(), counts[1] / (counts[0] + counts[1]))
    weights = np.zeros(BUCKETS, np.float32)
    weights[found["bucket"]] = fitted
    return NgramClassifier(weights, float(constant))


def toxicity_score(model: NgramClassifier | None, text: Column) -> Column:
    """The probability, for each whole text, that it is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None:
                yield pd.Series(np.zeros(len(texts)))
                continue
            plain = [t or "" for t in texts]
            yield pd.Series(np.concatenate([model.scores(plain[k : k + TEXTS_AT_ONCE]) for k in range(0, len(plain), TEXTS_AT_ONCE)] or [np.zeros(0)]))

    return score.asNondeterministic()(text)
