"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows, labels every position with a
distribution over the languages, and a document's probabilities are the mean
over all its positions.  It is trained here, in numpy, by backpropagation
through time on snippets of a bounded sample of labelled documents; scoring
runs in Spark tasks over whole texts.

A text that is null or has no letter is ``und`` with score 0.  With no labelled
document to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes per window; the network starts anew in each.
STEPS = 64
HIDDEN = 6
#: Sampled documents per language, and characters taken from each, to learn from.
SAMPLE_PER_LANGUAGE = 600
SNIPPET_CHARS = 400
#: Windows that are advanced together; their state stays in the CPU's cache.
SCORE_WINDOWS = 1024


def _cell(gates: np.ndarray, h: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step for all windows: gates holds what the bytes add to reset, update and candidate.

    Arrays are (unit, window), so that each gate is one block of memory.  Both
    gates are sigmoids, computed as (1 + tanh(x / 2)) / 2.
    """
    n = len(h)
    back = recur @ h
    ru = gates[: 2 * n]
    ru += back[: 2 * n]
    ru *= 0.5
    np.tanh(ru, out=ru)
    ru += 1
    ru *= 0.5
    r, u = ru[:n], ru[n:]
    c = gates[2 * n :]
    c += r * back[2 * n :]
    np.tanh(c, out=c)
    after = h - c
    after *= u
    after += c
    return after, r, u, c, back[2 * n :]


@dataclass
class ByteGru:
    """Weights per direction (bytes to gates, recurrence) and of the output layer."""

    languages: list[str]
    emit: list[np.ndarray]
    recur: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, seed: int) -> ByteGru:
        rng = np.random.default_rng(seed)

        def draw(rows: int, columns: int, scale: float) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) * scale).astype(np.float32)

        return cls(
            languages,
            [draw(3 * hidden, 256, 0.3) for _ in range(2)],
            [draw(3 * hidden, hidden, hidden**-0.5) for _ in range(2)],
            draw(len(languages), 2 * hidden, 0.3),
            np.zeros((len(languages), 1), np.float32),
        )

    def states(self, x: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """Hidden states (position, unit, window) of one direction; keep gets what training needs."""
        steps, rows = x.shape
        n = self.recur[way].shape[1]
        h, found = np.zeros((n, rows), np.float32), np.empty((steps, n, rows), np.float32)
        # Rows are fetched whole and turned by a product with the identity, far faster than picking columns.
        table, turn = np.ascontiguousarray(self.emit[way].T), np.eye(3 * n, dtype=np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            before = h
            h, *parts = _cell(turn @ table.take(x[t], axis=0).T, before, self.recur[way])
            found[t] = h
            if keep is not None:
                keep.append((t, before, *parts))
        return found

    def position_probabilities(self, x: np.ndarray) -> np.ndarray:
        """(position, language, window) probabilities for bytes x of shape (position, window)."""
        n = self.recur[0].shape[1]
        scores = self.out[:, :n] @ self.states(x, 0)
        scores += self.out[:, n:] @ self.states(x, 1)
        scores += self.bias
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, x: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        n, (steps, rows) = self.recur[0].shape[1], x.shape
        kept: list[list] = [[], []]
        h = np.concatenate([self.states(x, way, kept[way]) for way in (0, 1)], axis=1)
        p = np.exp(self.out @ h + self.bias)
        p /= p.sum(axis=1, keepdims=True)
        p[:, wanted, np.arange(rows)] -= 1
        p /= steps * rows
        grads = [np.tensordot(p, h, axes=([0, 2], [0, 2])), p.sum(axis=(0, 2))[:, None]]
        above = self.out.T @ p
        for way in (0, 1):
            recur, d_recur = self.recur[way], np.zeros_like(self.recur[way])
            d_gates, flow = np.empty((3 * n, steps, rows), np.float32), np.zeros((n, rows), np.float32)
            for t, before, r, u, c, back_c in reversed(kept[way]):
                flow = flow + above[t, way * n : (way + 1) * n]
                d_c = flow * (1 - u) * (1 - c * c)
                d_back = np.concatenate([d_c * back_c * r * (1 - r), flow * (before - c) * u * (1 - u), d_c * r])
                d_gates[: 2 * n, t], d_gates[2 * n :, t] = d_back[: 2 * n], d_c
                d_recur += d_back @ before.T
                flow = flow * u + recur.T @ d_back
            grads += [np.stack([np.bincount(x.reshape(-1), weights=g.reshape(-1), minlength=256) for g in d_gates]), d_recur]
        return grads


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in windows: bytes (window, position), how many count, and the text of each."""
    sizes = np.array([len(t) for t in texts], np.int64)
    per_text = -(-sizes // STEPS)
    owner = np.repeat(np.arange(len(texts)), per_text)
    grid = np.full(int(per_text.sum()) * STEPS, 32, np.uint8)
    at = np.concatenate([[0], np.cumsum(per_text)[:-1]]) * STEPS
    for text, start in zip(texts, at, strict=True):
        grid[start : start + len(text)] = np.frombuffer(text, np.uint8)
    filled = np.full(len(owner), STEPS, np.int64)
    last = np.cumsum(per_text)[per_text > 0] - 1
    filled[last] = (sizes - (per_text - 1) * STEPS)[per_text > 0]
    return grid.reshape(-1, STEPS), filled, owner


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, rounds: int = 500, batch: int = 192, seed: int = 7) -> ByteGru:
    """Fit the network with Adam on batches that draw each language equally often."""
    languages = sorted(set(labels))
    model = ByteGru.fresh(languages, hidden, seed)
    grid, _, owner = windows_of(texts)
    target = np.array([languages.index(x) for x in labels])[owner] if len(owner) else np.zeros(0, int)
    of_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    of_language = [x for x in of_language if len(x)]
    if len(of_language) < 2:
        return model
    rng = np.random.default_rng(seed)
    weights = [model.out, model.bias, model.emit[0], model.recur[0], model.emit[1], model.recur[1]]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1):
        rows = np.concatenate([rng.choice(x, -(-batch // len(of_language))) for x in of_language])
        rate = 0.02 * min(1.0, 2 * (1 - k / (rounds + 1)))
        for w, g, m, v in zip(weights, model.gradients(np.ascontiguousarray(grid[rows].T), target[rows]), mean, spread, strict=True):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-7)
    return model


def document_probabilities(model: ByteGru, texts: list[bytes]) -> np.ndarray:
    """Mean over all positions of each text; zeros for an empty text."""
    grid, filled, owner = windows_of(texts)
    total = np.zeros((len(texts), len(model.languages)))
    for k in range(0, len(owner), SCORE_WINDOWS):
        p = model.position_probabilities(np.ascontiguousarray(grid[k : k + SCORE_WINDOWS].T))
        n = filled[k : k + SCORE_WINDOWS]
        sums = p.sum(axis=0).T
        for j in np.flatnonzero(n < STEPS):
            sums[j] = p[: n[j], :, j].sum(axis=0)
        np.add.at(total, owner[k : k + SCORE_WINDOWS], sums)
    return total / np.maximum([[len(t)] for t in texts], 1)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> ByteGru | None:
    """Train on up to ``per_language`` documents of each language, one snippet from a fixed place in each.

    Rows without a language, or whose text has no letter, are left out.
    """
    counts = {r["lang"]: r["count"] for r in labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()}
    if not counts:
        return None
    shuffled = F.xxhash64(order, text)
    # Twice the wanted share of each language, by hash, so that ranking sees few rows at any size.
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(2 * per_language / n)) for k, n in counts.items()))[F.col(lang)]
    place = F.pmod(shuffled, F.greatest(F.length(text) - SNIPPET_CHARS, F.lit(1))).cast("int") + 1
    rows = (
        labelled.where(F.col(lang).isNotNull() & (F.pmod(shuffled, F.lit(1 << 40)) < share * (1 << 40)) & F.col(text).rlike(r"\p{L}"))
        .select(F.col(lang).alias("lang"), F.substring(text, place, F.lit(SNIPPET_CHARS)).alias("snippet"), shuffled.alias("o"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("o", "snippet")))
        .where(F.col("rank") <= per_language)
        .orderBy("lang", "rank")
        .collect()
    )
    return train([r["snippet"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def predict_language(model: ByteGru | None, text: Column) -> Column:
    """A struct (lang, score) for each whole text."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if model is None:
                yield pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            p = document_probabilities(model, [(t or "").encode() for t in texts])
            yield pd.DataFrame({"lang": np.array(model.languages, object)[p.argmax(axis=1)], "score": np.clip(p.max(axis=1), 0, 1)})

    # Spark would otherwise run the network once for each use of its result.
    found = predict.asNondeterministic()(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")))


def identify(docs: DataFrame, model: ByteGru | None, text: str = "text", column: str = "language") -> DataFrame:
    """The documents with a struct column (lang, score) added."""
    return docs.withColumn(column, predict_language(model, F.col(text)))
