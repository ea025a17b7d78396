"""Token ids of a corpus in wavelet matrix shards.

A shard holds the tokens of consecutive documents as one bit-plane per binary
digit of the ids.  Each plane keeps the order of the one before, but with all
elements whose digit was 0 in front.  With counts of ones at every block of a
plane, a shard answers which token stands at a place, how often an id occurs
before it, and where its k-th occurrence is, without being unpacked.

Spark writes the shards as a Parquet table, in ascending document order: one
row per shard, with the planes in one binary value.  Null texts count as empty;
rows without an id come first.  An end id follows the tokens of each document.
"""

from __future__ import annotations

import struct
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 1
#: Tokens after which a shard is closed; a longer document still stays in one shard.
SHARD_TOKENS = 1 << 21
BLOCK_BITS = 512
WHITE = " \t\n\v\f\r"
#: Each byte's kind: white space, a letter, another ASCII character, or a part of a longer character.
KINDS = bytes(3 if i > 127 else 0 if chr(i) in WHITE else 1 if chr(i).isalpha() else 2 for i in range(256))
#: Which characters of two bytes are letters.
LETTERS = np.array([chr(i).isalpha() for i in range(1 << 11)])


class WaveletMatrix:
    """A sequence of non-negative integers as bit-planes with rank and select."""

    def __init__(self, length: int, planes: np.ndarray, ranks: np.ndarray):
        self.length, self.planes, self.ranks = length, planes, ranks
        self.depth = len(planes)
        self.zeros = [length - self._ones(k, length) for k in range(self.depth)]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(values.max(initial=0)).bit_length())
        width = -(-len(values) // BLOCK_BITS) * (BLOCK_BITS // 8)
        planes = np.zeros((depth, width), np.uint8)
        for k in range(depth):
            ones = (values & values.dtype.type(1 << (depth - 1 - k))) != 0
            packed = np.packbits(ones)
            planes[k, : len(packed)] = packed
            # Taking places is several times faster than a mask where digits change often.
            values = np.concatenate([values.take(np.flatnonzero(~ones)), values.take(np.flatnonzero(ones))])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(depth, -1, BLOCK_BITS // 64).sum(axis=2, dtype=np.uint32)
        ranks = np.zeros((depth, counts.shape[1] + 1), np.uint32)
        np.cumsum(counts, axis=1, out=ranks[:, 1:])
        return cls(len(values), planes, ranks)

    def to_bytes(self) -> bytes:
        return struct.pack("<QII", self.length, self.depth, self.planes.shape[1]) + self.ranks.tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, depth, width = struct.unpack_from("<QII", data)
        blocks = width * 8 // BLOCK_BITS + 1
        ranks = np.frombuffer(data, np.uint32, depth * blocks, 16).reshape(depth, blocks)
        return cls(length, np.frombuffer(data, np.uint8, depth * width, 16 + ranks.nbytes).reshape(depth, width), ranks)

    def _ones(self, plane: int, stop: int) -> int:
        """Ones of a plane before ``stop``."""
        block = stop // BLOCK_BITS
        rest = np.unpackbits(self.planes[plane, block * BLOCK_BITS // 8 : (stop + 7) // 8])[: stop - block * BLOCK_BITS]
        return int(self.ranks[plane, block]) + int(rest.sum())

    def _find(self, plane: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) element with the given digit in a plane."""
        ones = self.ranks[plane].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        digits = np.unpackbits(self.planes[plane, block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8])
        return block * BLOCK_BITS + int(np.flatnonzero(digits == bit)[k - int(before[block])])

    def __getitem__(self, place: int) -> int:
        value = 0
        for k in range(self.depth):
            ones = self._ones(k, place)
            bit = self._ones(k, place + 1) - ones
            value = value << 1 | bit
            place = self.zeros[k] + ones if bit else place - ones
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of value before ``stop`` lie behind the last plane."""
        start = 0
        if value >> self.depth:
            return 0, 0
        for k in range(self.depth):
            a, b = self._ones(k, start), self._ones(k, stop)
            if value >> (self.depth - 1 - k) & 1:
                start, stop = self.zeros[k] + a, self.zeros[k] + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, value: int, stop: int | None = None) -> int:
        """How often value occurs before ``stop``, or at all."""
        start, end = self._range(value, self.length if stop is None else stop)
        return end - start

    def locate(self, value: int, k: int) -> int:
        """Place of the k-th (from 0) occurrence of value."""
        start, stop = self._range(value, self.length)
        if not 0 <= k < stop - start:
            raise IndexError(f"{value} occurs {stop - start} times")
        place = start + k
        for plane in range(self.depth - 1, -1, -1):
            bit = value >> (self.depth - 1 - plane) & 1
            place = self._find(plane, bit, place - self.zeros[plane] if bit else place)
        return place

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        found = np.zeros(self.length, np.uint32 if self.depth > 16 else np.uint16)
        for k in range(self.depth - 1, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.length).view(bool)
            before = np.empty_like(found)
            before[np.flatnonzero(~ones)] = found[: self.zeros[k]]
            before[np.flatnonzero(ones)] = found[self.zeros[k] :] | found.dtype.type(1 << (self.depth - 1 - k))
            found = before
        return found


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, ignores case and never joins words.

    Each distinct word passes through the tokenizer once and is then looked up.
    """

    #: Distinct words beyond which only the most frequent half is kept for the next call; texts that hold more in one call are still learnt whole.
    KEPT_WORDS = 400_000

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence

        self.tokenizer, self.normalizing = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        # It gets only words of small ASCII letters, which have one form.
        self.tokenizer.normalizer = Sequence([])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        # Looking up a word that isn't known gives it the next number.
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.begin, self.length, self.uses = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the words used most, half of those there is room for at most."""
        half = self.KEPT_WORDS // 2
        frequent = self.uses > -np.partition(-self.uses, half)[half]
        kept = list(compress(self.number, frequent))
        self.number = defaultdict(count(len(kept)).__next__, zip(kept, range(len(kept)), strict=True))
        begin, self.length, self.uses = self.begin[frequent], self.length[frequent], self.uses[frequent]
        ends = np.cumsum(self.length)
        self.ids = self.ids[np.repeat(begin - (ends - self.length), self.length) + np.arange(int(self.length.sum()))]
        self.begin = ends - self.length

    def _learn(self) -> None:
        """Encode the words that have a number, but no ids yet."""
        words = list(islice(reversed(self.number), len(self.number) - len(self.begin)))[::-1]
        if not words:
            return
        # Small ASCII letters, other letters, and the rest.
        kind = np.fromiter((2 if not w.isalpha() else 0 if w.isascii() and w.islower() else 1 for w in words), np.int8, len(words))
        ids, lengths = [], []
        for k, tokenizer in enumerate([self.tokenizer, self.normalizing]):
            plain = list(compress(words, kind == k))
            for at in range(0, len(plain), 1000):
                # A word of letters only is one unit, whose last token is marked.
                some = plain[at : at + 1000]
                found = np.array(tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
                ends = np.flatnonzero(self.ends_word[found])
                if len(ends) == len(some):
                    ids.append(found)
                    lengths.append(np.diff(ends, prepend=-1))
                else:  # a letter came apart into a letter and a mark
                    each = [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]
                    ids.append(np.fromiter(chain.from_iterable(each), np.uint32))
                    lengths.append(np.fromiter(map(len, each), np.int64))
        each = [e.ids for e in self.normalizing.encode_batch(list(compress(words, kind == 2)), add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(each), np.uint32))
        lengths.append(np.fromiter(map(len, each), np.int64))
        length = np.concatenate(lengths)
        # Back from the order of their kinds to that of their numbers.
        order = np.argsort(np.argsort(kind, kind="stable"))
        begin = (len(self.ids) + np.cumsum(length) - length)[order]
        self.ids = np.concatenate([self.ids, *ids])
        self.length = np.concatenate([self.length, length[order]])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.begin = np.concatenate([self.begin, begin])

    def _plain(self, text: str) -> tuple[str, bool]:
        """The text in small letters and True, or as it is and False where these may change its tokens."""
        # The capital sigma has two small forms; the tokenizer always takes this one.
        plain = text.replace("Σ", "σ").lower()
        normal = text.isascii() or (unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", plain))
        if normal and not any(s.lower() in plain for s in self.special):
            return plain, True
        return text, False

    def _words(self, texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Words of all texts in a row, and how many each text has.

        A word starts at each white space and, in texts of small letters, where
        letters end, for the tokenizer never joins a letter with what isn't one.
        Each text has one word at least, if only an empty one.
        """
        plain, small = zip(*map(self._plain, texts), strict=True)
        # With a space before each text.
        parts = [t.encode() for t in plain]
        data = b" ".join([b"", *parts])
        begin = np.cumsum([0, *(len(t) + 1 for t in parts)])
        kinds, code = np.frombuffer(data.translate(KINDS), np.uint8), np.frombuffer(data, np.uint8)
        starts = kinds == 0
        starts[1:] |= (kinds[1:] == 2) & (kinds[:-1] == 1)
        if not data.isascii():
            behind = np.flatnonzero((kinds[1:] == 2) & (kinds[:-1] == 3)) + 1
            lead = code[behind - 2].astype(np.int64)
            two = (lead >= 0xC2) & (lead < 0xE0)
            starts[behind[two]] = LETTERS[(lead[two] & 31) << 6 | code[behind[two] - 1] & 63]
        for k in np.flatnonzero(~np.array(small)):
            starts[begin[k] : begin[k + 1]] = kinds[begin[k] : begin[k + 1]] == 0
        places = np.flatnonzero(starts)
        offsets = np.append(places, len(data))
        words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(data))
        return words, np.diff(np.searchsorted(places, begin))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by END_ID, and how many each has."""
        if len(self.number) > self.KEPT_WORDS:
            self._forget_rare()
        words, sizes = self._words(texts)
        found = words.dictionary_encode()
        distinct = pc.utf8_ltrim(found.dictionary, WHITE).to_numpy(zero_copy_only=False)
        kind = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        self._learn()
        self.uses += np.bincount(kind, minlength=len(self.uses))
        length = self.length[kind]
        ends = np.cumsum(length)
        stops = ends[np.cumsum(sizes) - 1]
        total = np.diff(stops, prepend=0) + 1
        flat = self.ids[np.repeat(self.begin[kind] - (ends - length), length) + np.arange(int(length.sum()))]
        return np.insert(flat, stops, END_ID), total


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python process, so that later tasks find its words learnt."""
    return WordTokenizer(definition)


def write_shards(docs: DataFrame, definition: str, path: str, doc_id: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all documents and write their shards as a Parquet table.

    definition is the tokenizer's JSON.  Shards follow each other by the
    columns part and shard.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Imported by name, for a function sent along would have a cache of its own in each task.
        from strata.llm import wavelet_tokens

        tokenizer, part = wavelet_tokens._tokenizer(definition), TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        count = shard = 0

        def close() -> pd.DataFrame:
            ids, sizes, names = (np.concatenate(x) for x in zip(*held, strict=True))
            kind = np.uint16 if ids.max() < 1 << 16 else np.uint32
            tokens = WaveletMatrix.build(ids.astype(kind)).to_bytes()
            return pd.DataFrame({"part": [part], "shard": [shard], "n_tokens": [len(ids)], "doc_ids": [names], "sizes": [sizes], "tokens": [tokens]})

        for rows in batches:
            # About as many characters at once as a shard has tokens, for texts may be long.
            for _, few in rows.groupby(rows["text"].str.len().cumsum() // shard_tokens):
                ids, sizes = tokenizer.encode(list(few["text"]))
                held.append((ids, sizes, few["doc_id"].to_numpy(object)))
                count += len(ids)
                if count >= shard_tokens:
                    yield close()
                    held, count, shard = [], 0, shard + 1
        if held:
            yield close()

    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
        # The hash parts rows that share an id.
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    shards = ordered.mapInPandas(run, "part int, shard int, n_tokens long, doc_ids array<long>, sizes array<long>, tokens binary")
    shards.write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a shard table: doc_id, start (tokens of all before it), n_tokens and ids.

    ids is a binary of little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per shard.
    offsets = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part, shard, names, sizes, tokens in zip(rows["part"], rows["shard"], rows["doc_ids"], rows["sizes"], rows["tokens"], strict=True):
                ids, ends = WaveletMatrix.from_bytes(tokens).values().astype("<u4"), np.cumsum(sizes)
                for k in range(0, len(sizes), 1000):
                    spans = list(zip((ends - sizes)[k : k + 1000].tolist(), ends[k : k + 1000].tolist(), strict=True))
                    yield pd.DataFrame(
                        {
                            "part": part,
                            "shard": shard,
                            "doc_id": pd.array([None if x is None or x != x else int(x) for x in names[k : k + 1000]], "Int64"),
                            "at": [a for a, _ in spans],
                            "n_tokens": [b - a for a, b in spans],
                            "ids": [ids[a:b].tobytes() for a, b in spans],
                        }
                    )

    found = shards.select("part", "shard", "doc_ids", "sizes", "tokens").mapInPandas(run, "part int, shard int, doc_id long, at long, n_tokens long, ids binary")
    return found.join(offsets, ["part", "shard"]).select("doc_id", (F.col("at") + F.col("offset")).alias("start"), "n_tokens", "ids")
