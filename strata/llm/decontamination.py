"""Removing benchmark passages from training documents.

The benchmark is cut into windows of ten words.  Each window is filed under its
longest word, which is seldom a common one, and that table is broadcast while
it is small.  Documents are scanned once: every word is looked up, and where a
window is filed under it, the words around it are compared with the window
itself, so each hit is an exact one.  Everything is DataFrame code and runs
inside the JVM.

Words are what remains after lower-casing A-Z and cutting at every ASCII
character that is neither a letter nor a digit.  An item shorter than a window
is one window by itself.  Documents and items with null or wordless text have
no words and no hits.  Rows that agree in id and text have the same hits, and
each keeps its own row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize

WINDOW_WORDS = 10
#: Above this many rows, windows or contaminated documents are not broadcast, and Spark shuffles for the join.
BROADCAST_WINDOWS = 1_000_000
#: Words per piece of a document; a piece also holds the words that a window may need beyond it.
PIECE_WORDS = 48

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The words of a text as an array, in the text's own case; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP + "+"), "")


def _lowered(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: their words, length, the ids of all items that hold them, and the word they are filed under."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(_lowered(F.col(text))).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    runs = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window_words))).alias("run"))
    longest = F.array_max(F.transform("run", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("word"), i.alias("offset"))))
    return (
        runs.groupBy("run")
        .agg(F.collect_set("item").alias("items"))
        .select(F.array_join("run", " ").alias("window"), F.size("run").alias("length"), "items", longest.alias("filed"))
        .select("window", "length", "items", F.lower("filed.word").alias("filed_under"), F.col("filed.offset").alias("offset"))
    )


def scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per distinct (id, text): how many rows have it, its words, hit word positions and items found.

    ``hits`` holds the positions, from 0, of all words inside an occurrence of
    a window; ``items`` the ids of the items with occurring windows, sorted as
    strings.
    """
    windows = materialize(benchmark_windows(benchmark, item_id, item_text, window_words), "windows")
    windows = broadcast_if_small(windows, BROADCAST_WINDOWS)
    split = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("w"))
    # The first piece holds a single null: it matches nothing and so stands for the document itself.
    itself = F.array(F.struct(F.lit(0).alias("start"), F.array(F.lit(None).cast("string")).alias("words")))
    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(PIECE_WORDS)),
        lambda i: F.struct(i.alias("start"), F.slice("w", i + 1, PIECE_WORDS + window_words - 1).alias("words")),
    )
    pieced = split.select("id", "text_hash", F.size("w").alias("n_words"), F.explode(F.concat(itself, pieces)).alias("p"))
    each = pieced.select("id", "text_hash", "n_words", "p.start", F.col("p.words").alias("near"), F.posexplode("p.words").alias("i", "word"))
    begin = F.col("i") - F.col("offset")
    around = F.array_join(F.slice("near", F.greatest(begin + 1, F.lit(1)), F.col("length")), " ")
    found = each.join(
        windows, (F.lower("word") == F.col("filed_under")) & (begin >= 0) & (_lowered(around) == F.col("window")), "left"
    ).where("word is null or window is not null")
    span = F.when(F.col("window").isNotNull(), F.struct((F.col("start") + begin).alias("at"), F.col("length").alias("n")))
    scanned = found.groupBy("id", "text_hash").agg(
        F.count_if(F.col("word").isNull()).alias("rows"),
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(span).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["n"] - 1)))
    return scanned.select("id", "text_hash", "rows", "n_words", F.array_distinct(inside).alias("hits"), "items")


def contamination_report(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """One row per document: its words, the number of hit words, and the items found."""
    scanned = scan_documents(docs, benchmark, **columns)
    return scanned.select(
        F.col("id").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"), "items", F.explode(F.sequence(F.lit(1), "rows")).alias("copy")
    ).drop("copy")


def _hits(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    return (
        scan_documents(docs, benchmark, **columns)
        .where(F.size("hits") > 0)
        .select(F.col("id").alias("_hit_id"), F.col("text_hash").alias("_hit_hash"), F.col("hits").alias("_hits"))
    )


def _same_document(docs: DataFrame, doc_id: str, text: str) -> Column:
    return docs[doc_id].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs[text]) == F.col("_hit_hash"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **columns) -> DataFrame:
    """The documents without any benchmark window, with their columns unchanged."""
    hits = materialize(_hits(docs, benchmark, doc_id=doc_id, text=text, **columns).select("_hit_id", "_hit_hash"), "hits")
    hits = broadcast_if_small(hits, BROADCAST_WINDOWS)
    return docs.join(hits, _same_document(docs, doc_id, text), "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **columns) -> DataFrame:
    """All documents, with hit words and the separators after them cut from the text."""
    hits = _hits(docs, benchmark, doc_id=doc_id, text=text, **columns)
    pieces = F.regexp_extract_all(docs[text], F.lit(f"{WORD}+{GAP}*"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.array_contains("_hits", i))
    cut = F.concat(F.regexp_extract(docs[text], f"^{GAP}*", 0), F.array_join(kept, ""))
    joined = docs.join(hits, _same_document(docs, doc_id, text), "left")
    return joined.select(*[F.when(F.col("_hits").isNull(), docs[c]).otherwise(cut).alias(c) if c == text else docs[c] for c in docs.columns])
