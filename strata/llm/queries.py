"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, hamming_search, language_id, passages, personal_data, piece_lattice, quality, resampling, simhash, toxicity, wavelet_tokens
from strata.llm.tokenizer_files import vocabulary
from strata.operators.materialize import materialize, scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, and how many of its words they cover."""
    report = decontamination.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of the documents is never learnt from."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the group of near-duplicates it belongs to."""
    grouped = simhash.group_near_copies(read(spark, folder, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that also stand in an earlier document."""
    return passages.passage_groups(read(spark, folder, "documents")).drop("text_hash")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's tokens, read back from wavelet matrix shards."""
    path = scratch_path(spark, "token-shards")
    wavelet_tokens.write_shards(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json").decode(), path)
    found = wavelet_tokens.read_documents(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document, and whether it decodes to the very text."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = piece_lattice.encode_pieces(read(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = piece_lattice.decode_pieces(encoded, model)
    return decoded.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; labels of a quarter of the documents are never learnt from."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.learn_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, by its text, by its metadata and by both."""
    scores = quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scores.withColumn("keep", F.col("score") >= 0.5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by the signs of their components, of every hundredth one."""
    codes = materialize(hamming_search.sign_codes(read(spark, folder, "embeddings")), "vector-codes")
    return hamming_search.nearest_codes(codes, codes.where("id % 100 = 0"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark, with the scores of all."""
    ranked = resampling.ranked_draw(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, counted by kind, and where it stands with the words that reveal it."""
    found = personal_data.personal_spans(read(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    base = personal_data.described(F.filter("spans", lambda s: s["kind"] != personal_data.TERM))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), personal_data.described(F.col("spans")).alias("spans"))
