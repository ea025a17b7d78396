"""Sampled SentencePiece segmentations, by forward filtering and backward sampling.

A piece vocabulary spans a lattice over a text: every way to write it as pieces
is a path.  Forward filtering sums the weights of all paths to each place;
backward sampling then draws one whole path, piece by piece from the end, with
its exact probability.  Draws depend only on the row's key and the place in the
text, so a row is always segmented alike.  Where no piece joins two words, the
lattice of a text is a chain of small ones, and each distinct word is filtered
once and then kept for later texts.  Without such places a text is one word, and
time and memory grow in proportion to its length: a word of 100,000 letters
takes seconds.

A piece weighs more the earlier its vocabulary lists it (Zipf's law), to the
power ``sharpness``: 0 draws all paths alike, larger values favour few, frequent
pieces.  Characters without a piece, and U+2581 itself, which marks spaces in
pieces, are written as byte pieces.  Decoding thus returns every text exactly.
Null texts have null pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.workers import return_memory

SHARPNESS = 1.0
#: Texts whose distinct words are filtered together.
SAMPLED_AT_ONCE = 64
#: Filtered words kept for later texts, about 50 MB; texts with more distinct words are still filtered whole.
KEPT_WORDS = 80_000
SPACE = "▁"
#: Ways to cut a text into words, the finest first; the first that no piece of the vocabulary crosses is used.
WORDS = tuple(map(re.compile, (r" *(?:[^\W_²]+|(?:[^\w \n]|[_²])+)|\n| +", r" *[^ \n]+|\n| +", r"(?s).+")))


def pieces_as_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text; nothing for control pieces."""
    spelled = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            spelled.append(bytes([int(piece[3:-1], 16)]))
        else:
            silent = pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)
            spelled.append(b"" if silent else piece.replace(SPACE, " ").encode())
    return spelled


class _Growing:
    """An array that values are appended to."""

    def __init__(self, kind: type):
        self.room, self.size = np.empty(1 << 16, kind), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            room = np.empty(max(end, 2 * len(self.room)), self.room.dtype)
            room[: self.size] = self.room[: self.size]
            self.room = room
        self.room[self.size : end] = values
        self.size = end


class PieceLattice:
    """The pieces of a vocabulary, and sampling of segmentations for many texts at once."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = pieces_as_bytes(pieces)
        self.byte_piece = np.full(256, -1, np.int32)
        plain: dict[str, int] = {}
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_piece[self.bytes_of[i][0]] = i
            elif self.bytes_of[i]:
                plain[piece.replace(SPACE, " ")] = i
        if (self.byte_piece < 0).any():
            raise ValueError("the vocabulary has no byte pieces, so it can't write every text")
        self.word = next(w for w in WORDS if all(w.fullmatch(p) for p in plain))
        self.log_weight = -sharpness * np.log(np.arange(len(self.bytes_of)) + 10.0)
        # Of every length, the hashes of all beginnings of pieces, and the piece that each one is, or -1.
        self.beginnings = []
        for n in range(1, max(map(len, plain)) + 1):
            found = sorted({p[:n] for p in plain if len(p) >= n})
            hashes = np.zeros(len(found), np.uint64)
            for k in range(n):
                hashes = _extended(hashes, np.array([ord(p[k]) for p in found], np.uint64))
            order = np.argsort(hashes)
            self.beginnings.append((hashes[order], np.array([plain.get(p, -1) for p in found], np.int32)[order]))
        self._forget()

    def _forget(self) -> None:
        # Looking up a word that isn't known gives it the next number.
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.share, self.source, self.piece = _Growing(np.float64), _Growing(np.int32), _Growing(np.int32)
        self.edge_of, self.is_first = _Growing(np.int32), _Growing(np.bool_)
        self.first, self.length = _Growing(np.int32), _Growing(np.int32)

    def _forget_late(self, kept: int) -> None:
        """Forget all but the ``kept`` words that were met first, most of which are frequent."""
        if len(self.number) > kept:
            self.number = defaultdict(count(kept).__next__, islice(self.number.items(), kept))
            nodes = int(self.first.room[kept])
            edges = int(self.edge_of.room[nodes])
            for values, size in ((self.first, kept), (self.length, kept), (self.edge_of, nodes), (self.is_first, nodes), (self.share, edges), (self.source, edges), (self.piece, edges)):
                values.size = size

    def _learn(self) -> None:
        """Filter the words that have a number, but no lattice yet."""
        new = list(islice(reversed(self.number), len(self.number) - self.first.size))[::-1]
        if not new:
            return
        share, source, piece, edge_of, first, length = self._filter(new)
        nodes, edges = self.edge_of.size, self.share.size
        is_first = np.zeros(len(edge_of), np.bool_)
        is_first[first] = True
        for kept, values in (
            (self.share, share),
            (self.source, source + nodes),
            (self.piece, piece),
            (self.edge_of, edge_of + edges),
            (self.is_first, is_first),
            (self.first, first + nodes),
            (self.length, length),
        ):
            kept.extend(values)

    def _edges(self, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the words: first character, length and piece; room is what each word has left there.

        A character that no piece stands for has an edge with minus its code.
        """
        at, hashes = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        found = []
        for n, (known, pieces) in enumerate(self.beginnings, 1):
            fits = room[at] >= n
            at = at[fits]
            hashes = _extended(hashes[fits], chars[at + n - 1])
            where = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[where] == hashes
            if n == 1:
                single = np.where(hit, pieces[where], -1)
                found.append((at, np.ones(len(at), np.int64), np.where(single >= 0, single, -chars.astype(np.int64))))
                at, hashes = at[hit], hashes[hit]
                continue
            at, hashes, piece = at[hit], hashes[hit], pieces[where[hit]]
            whole = piece >= 0
            found.append((at[whole], np.full(int(whole.sum()), n), piece[whole]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _filter(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Forward filtering: running shares of the edges into each node, their sources and pieces, each node's first edge, and each word's first node and length."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        first_char = np.cumsum(sizes) - sizes
        word_of = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(chars)) - first_char[word_of]
        at, length, piece = self._edges(chars, sizes[word_of] - place)
        # A word of n characters has n + 1 nodes.
        source = at + word_of[at]
        target, depth = source + length, place[at] + length
        order = np.lexsort((target, depth))
        source, target, depth, piece = source[order], target[order], depth[order], piece[order]
        weight = np.where(piece >= 0, self.log_weight[np.maximum(piece, 0)], 2 * self.log_weight[-1])
        total = np.zeros(len(chars) + len(words))
        share = np.empty(len(piece))
        steps = np.flatnonzero(np.diff(depth, prepend=0, append=depth[-1] + 1 if len(depth) else 1))
        for low, high in zip(steps, steps[1:], strict=False):
            into, sums = target[low:high], total[source[low:high]] + weight[low:high]
            new = np.flatnonzero(np.diff(into, prepend=-1))
            count = np.diff(np.append(new, high - low))
            most = np.maximum.reduceat(sums, new)
            parts = np.exp(sums - np.repeat(most, count))
            whole = np.add.reduceat(parts, new)
            total[into[new]] = most + np.log(whole)
            running = np.cumsum(parts / np.repeat(whole, count))
            share[low:high] = running - np.repeat(np.arange(len(new)), count)
            share[low + np.append(new[1:], high - low) - 1] = 1.0
        order = np.argsort(target, kind="stable")
        edge_of = np.searchsorted(target[order], np.arange(len(total)))
        return share[order], source[order], piece[order], edge_of, first_char + np.arange(len(words)), sizes

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts in a row, and how many each text has."""
        words = [self.word.findall(" " + t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if len(self.number) > KEPT_WORDS:
            self._forget_late(KEPT_WORDS // 2)
        kind = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
        self._learn()
        if not len(kind):
            return np.zeros(0, np.int32), sizes
        kept = (self.share, self.source, self.piece, self.edge_of, self.first, self.length, self.is_first)
        share, source, piece, edge_of, first, length, is_first = (x.room for x in kept)
        node, number = (first + length)[kind], np.arange(len(kind)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = np.repeat(keys.astype(np.int64).view(np.uint64), sizes) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        left, steps, drawn = np.arange(len(node)), np.zeros(len(node), np.int64), []
        while len(left):
            edge, drawn_at = edge_of[node], _uniform(seed, len(drawn))
            beyond = np.flatnonzero(share[edge] <= drawn_at)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[share[edge[beyond]] <= drawn_at[beyond]]
            drawn.append((left, piece[edge]))
            steps[left] += 1
            node = source[edge]
            more = ~is_first[node]
            left, node, seed = left[more], node[more], seed[more]
        last = np.cumsum(steps) - 1
        out = np.empty(int(steps.sum()), np.int64)
        for k, (word, drawn_piece) in enumerate(drawn):
            out[last[word] - k] = drawn_piece
        owner = np.repeat(np.repeat(np.arange(len(texts)), sizes), steps)
        out, owner = self._spelled(out, owner)
        return out.astype(np.int32), np.bincount(owner, minlength=len(texts))

    def _spelled(self, pieces: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece (minus their code) replaced by their byte pieces."""
        spelled = {int(c): self.byte_piece[list(chr(-int(c)).encode())] for c in np.unique(pieces[pieces < 0])}
        width = np.ones(len(pieces), np.int64)
        for code, parts in spelled.items():
            width[pieces == code] = len(parts)
        out, begin = np.repeat(pieces, width), np.cumsum(width) - width
        for code, parts in spelled.items():
            at = begin[pieces == code]
            for k, part in enumerate(parts):
                out[at + k] = part
        return out, np.repeat(owner, width)


def _extended(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    x = (hashes + chars + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1), from SplitMix64 of seed and step."""
    x = seed + np.uint64((step + 1) * 0xD1342543DE82EF95 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53


@lru_cache(maxsize=1)
def _lattice(model: bytes, sharpness: float) -> PieceLattice:
    """One lattice per Python process, so that later tasks find its tables built."""
    return PieceLattice(model, sharpness)


def _added(docs: DataFrame, column: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*docs.schema.fields, T.StructField(column, kind)])


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", column: str = "pieces", sharpness: float = SHARPNESS) -> DataFrame:
    """The documents with a sampled segmentation of their text as an array of piece ids."""
    seeded = docs.select(F.xxhash64(key), "*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Imported by name, for a function sent along would have a cache of its own in each task.
        from strata.llm import piece_lattice

        lattice = piece_lattice._lattice(model, sharpness)
        try:
            for rows in batches:
                names = rows.schema.names[1:]
                # Few texts at a time, so that the working arrays stay small.
                for k in range(0, rows.num_rows, SAMPLED_AT_ONCE):
                    part = rows.slice(k, SAMPLED_AT_ONCE)
                    seeds, *columns = part.columns
                    texts = columns[names.index(text)].to_pylist()
                    ids, sizes = lattice.sample([t or "" for t in texts], seeds.to_numpy(zero_copy_only=False))
                    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                    missing = pa.array([t is None for t in texts])
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=missing)
                    yield pa.RecordBatch.from_arrays([*columns, lists], [*names, column])
        finally:
            # Spark keeps idle workers, so the words go with the task.
            lattice._forget()
            return_memory()

    return seeded.mapInArrow(run, _added(docs, column, T.ArrayType(T.IntegerType())))


def spelled_texts(lists: pa.ListArray, spelled: list[bytes]) -> list[str | None]:
    """The text of each list of pieces; spelled has what each piece stands for."""
    # Numbers leave Arrow one list at a time, not one by one.
    ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
    each = zip(lists.is_valid().to_pylist(), ends, ends[1:], strict=False)
    # The first piece begins with a space that the text doesn't have.
    return [b"".join(map(spelled.__getitem__, ids[a:b].tolist())).decode(errors="replace")[1:] if valid else None for valid, a, b in each]


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces", column: str = "decoded") -> DataFrame:
    """The documents with the text that their pieces spell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pieces_as_bytes(sentencepiece.SentencePieceProcessor(model_proto=model))
        for rows in batches:
            texts = spelled_texts(rows.column(rows.schema.names.index(pieces)), spelled)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, column])

    return docs.mapInArrow(run, _added(docs, column, T.StringType()))
