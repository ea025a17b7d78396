"""Document quality by co-training a text classifier and a metadata classifier.

One logistic regression sees only how the text is written, the other only what
is known about the document: source, language and length.  Both start from the
labelled documents.  In each round, either one labels the unlabelled documents
it is sure of, and the other learns from them as well.  At the end each view's
score is calibrated on labelled documents that it never learnt from, and the
two are combined as independent evidence.

Features are computed once for all documents, and all of them are scored.  A
classifier is fitted on a bounded sample of the documents that have a label or
pseudo-label, so the passes of its solver cost the same at any size.  Documents
without an id teach nothing.  Null texts count as empty, missing metadata is a value of its
own, and without labels of both kinds every document gets the score 0.5.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

ROUNDS = 2
#: A view labels a document for the other if it is at least this sure.
SURE = 0.95
#: Documents, give or take a few per cent, that one classifier is fitted on, and the tasks they are dealt to.
SAMPLE_ROWS = 50_000
SAMPLE_TASKS = 8
#: Labelled documents kept from learning, to calibrate the scores: one in so many.
CALIBRATION_FOLDS = 4
TEXT_FEATURES = ("log_words", "word_length", "distinct_share", "capital_share", "symbol_share", "digit_share", "mark_share", "line_words")


def text_features(text: Column) -> list[Column]:
    """How a text is written, as numbers that are all 0 for an empty one."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    share = [(size - F.length(F.translate(text, drop, ""))) / size for drop in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "|%$&*#@<>{}[]=+~^_\\/", "0123456789", "!?")]
    values = [
        F.log1p(F.size(words)),
        F.length(text) / F.size(words),
        F.size(F.array_distinct(words)) / F.size(words),
        *share,
        F.log1p(F.size(words) / F.size(F.split(text, "\n"))),
    ]
    return [F.when(F.length(text) > 0, v).otherwise(0.0).cast("double").alias(n) for n, v in zip(TEXT_FEATURES, values, strict=True)]


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _fit(rows: DataFrame, view: str, label: Column):
    """A classifier on one view's features, or None where only one label is left."""
    taught = rows.withColumn("target", label.cast("double")).where("target is not null and doc_id is not null").select("doc_id", view, "target")
    counts = [r["count"] for r in taught.groupBy("target").count().collect()]
    if len(counts) < 2:
        return None
    # One share for both labels, so that scores keep their meaning as probabilities.
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    taught = materialize(taught.where(chance < SAMPLE_ROWS / sum(counts)).select(view, "target").repartition(SAMPLE_TASKS), "quality-sample")
    return LogisticRegression(featuresCol=view, labelCol="target", regParam=1e-4, maxIter=50).fit(taught)


def _scored(rows: DataFrame, model, view: str, column: str) -> DataFrame:
    model = model.copy().setFeaturesCol(view).setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_c")
    return model.transform(rows).withColumn(column, vector_to_array("_p")[1]).drop("_p", "_r", "_c")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: tuple[str, ...] = ("source", "lang"),
    length: str = "n_chars",
    rounds: int = ROUNDS,
) -> DataFrame:
    """One row per document: doc_id, text_score, metadata_score and score, each the probability of label 1."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max(label).alias("label"))
    # Lengths count by their power of two.
    sizes = F.coalesce(F.length(F.bin(F.greatest(F.col(length), F.lit(0)))), F.lit(-1))
    facts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("missing"))) for c in metadata] + [F.concat(F.lit("length="), sizes)]
    slim = docs.select(
        F.col(doc_id).alias("doc_id"),
        *text_features(F.col(text)),
        F.array(*facts).alias("facts"),
    )
    rows = VectorAssembler(inputCols=list(TEXT_FEATURES), outputCol="text_view").transform(slim)
    rows = HashingTF(inputCol="facts", outputCol="metadata_view", numFeatures=1024, binary=True).transform(rows)
    rows = rows.select("doc_id", "text_view", "metadata_view").join(known, F.col("doc_id") == F.col("labelled_id"), "left").drop("labelled_id")
    calibrates = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0, F.lit(False))
    rows = materialize(rows.withColumn("taught", F.when(~calibrates, F.col("label"))), "quality-features")

    models = {view: _fit(rows, view, F.col("taught")) for view in ("text_view", "metadata_view")}
    if None in models.values():
        return rows.select("doc_id", *[F.lit(0.5).alias(c) for c in ("text_score", "metadata_score", "score")])
    for _ in range(rounds):
        scored = _scored(_scored(rows, models["text_view"], "text_view", "by_text"), models["metadata_view"], "metadata_view", "by_metadata")
        for view, other in (("text_view", "by_metadata"), ("metadata_view", "by_text")):
            told = F.when(F.col("label").isNull(), F.when(F.col(other) >= SURE, 1).when(F.col(other) <= 1 - SURE, 0))
            models[view] = _fit(scored, view, F.coalesce("taught", told)) or models[view]
    scored = _scored(_scored(rows, models["text_view"], "text_view", "by_text"), models["metadata_view"], "metadata_view", "by_metadata")

    # Platt scaling: a logistic regression of the held-out labels on each view's log-odds.
    held = F.when(F.col("label").isNotNull() & F.col("taught").isNull(), F.col("label"))
    parts = []
    for column in ("by_text", "by_metadata"):
        view = f"{column}_view"
        scored = VectorAssembler(inputCols=[f"{column}_odds"], outputCol=view).transform(scored.withColumn(f"{column}_odds", _logit(F.col(column))))
        scale = _fit(scored, view, held)
        slope, shift = (float(scale.coefficients[0]), float(scale.intercept)) if scale else (1.0, 0.0)
        parts.append(F.col(f"{column}_odds") * slope + shift)
    good = rows.agg(F.avg("label")).first()[0]
    odds = parts[0] + parts[1] - _logit(F.lit(good))
    return scored.select("doc_id", *[(1 / (1 + F.exp(-x))).alias(n) for x, n in ((parts[0], "text_score"), (parts[1], "metadata_score"), (odds, "score"))])
