"""From raw documents to sampled piece ids: five stages, each stored before the next one reads it.

A stage takes (spark, docs, sf_dir), docs being what its predecessor kept, and
returns the documents it keeps with their columns; the last adds the pieces.
Stages leave the session set to pass few texts at a time to Python workers, for
what they return is computed when it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language_id, passages, piece_lattice, simhash
from strata.llm.tokenizer_files import vocabulary
from strata.llm.workers import hand_over_few_texts
from strata.operators.materialize import materialize

#: Documents whose most likely language is less likely than this are rejected, as are those without letters.
LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the network can tell."""
    model = language_id.learn_languages(docs)
    hand_over_few_texts(spark)
    found = language_id.identify(docs, model, column="_language")
    return found.where((F.col("_language.lang") != language_id.UNDETERMINED) & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    hand_over_few_texts(spark)
    return simhash.keep_one_of_each(docs)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; n_chars follows the text."""
    hand_over_few_texts(spark)
    return passages.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a sampled segmentation of their text."""
    hand_over_few_texts(spark)
    return piece_lattice.encode_pieces(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_near_copies),
    ("repeated passages", unrepeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one made."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
