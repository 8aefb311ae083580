"""Predicting a category (flair) for posts that have none, from their title and body.

A Spark ML pipeline: letter/digit word tokens of title and body, hashed term
frequencies (fixed-width vectors, no vocabulary to collect), IDF weights and a
multinomial naive Bayes model. Fitting is two distributed aggregations (document
frequencies, then per-class term sums), so training cost grows linearly with the
posts and the model size is ``classes x features`` whatever the data size. A held-out
tenth of the labelled posts decides whether the text model beats simply predicting the
most common category; when titles and bodies carry no category signal, the prior wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def _text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("text", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("body", F.lit(""))))


@dataclass
class CategoryModel:
    """A fitted text model, or the class prior when the text model did not beat it on held-out posts."""

    pipeline: PipelineModel | None
    prior_label: str
    prior_share: float
    validation_accuracy: float


def _pipeline(smoothing: float) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\p{L}\p{N}]+", gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def fit_category_model(labelled: DataFrame, smoothing: float = 1.0, seed: int = 11) -> CategoryModel:
    """Fit on posts that carry a category, validating on a held-out tenth of them.

    The class prior (the most frequent category) is the baseline; the text model is
    kept only when its held-out accuracy beats the prior's.
    """
    data = _text(labelled.where(F.col("category").isNotNull()))
    counts = data.groupBy("category").count()
    top = counts.orderBy(F.desc("count"), F.asc("category")).first()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if top is None:
        raise ValueError("no posts with a category to learn from")
    train, valid = data.randomSplit([0.9, 0.1], seed=seed)
    model = _pipeline(smoothing).fit(train)
    scored = model.transform(valid).select("label", "prediction")
    n_valid = scored.count()
    acc = scored.where(F.col("label") == F.col("prediction")).count() / n_valid if n_valid else 0.0
    prior_acc = valid.where(F.col("category") == F.lit(top["category"])).count() / n_valid if n_valid else 1.0
    chosen = _pipeline(smoothing).fit(data) if acc > prior_acc else None
    return CategoryModel(chosen, top["category"], top["count"] / total, acc)


def apply_category_model(model: CategoryModel, posts: DataFrame) -> DataFrame:
    """``(post_id, predicted_category, confidence)`` for each post given."""
    if model.pipeline is None:
        return posts.select(
            "post_id", F.lit(model.prior_label).alias("predicted_category"), F.lit(model.prior_share).alias("confidence")
        )
    labels = model.pipeline.stages[0].labels
    scored = model.pipeline.transform(_text(posts).withColumn("category", F.lit(labels[0])))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_name.transform(scored).select(
        "post_id", "predicted_category", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def predict_missing_category(posts: DataFrame) -> DataFrame:
    """Train on posts with a category; predict one for every post without."""
    model = fit_category_model(posts.where(F.col("category").isNotNull()))
    return apply_category_model(model, posts.where(F.col("category").isNull()))
