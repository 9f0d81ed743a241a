"""Training, scoring and evaluating the sentiment classifier.

Examples are the posts with a consensus label, each once, with the clean
text of its post. Posts whose id is divisible by 5 are held out. The fitted
model is saved in the shared folder, and the scoring job only loads it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import path_exists, shared_root
from postlytics.operators.model import fit, predict
from postlytics.operators.posts import one_per_record, with_clean_text
from postlytics.plans.frames import kept_posts, posts
from postlytics.plans.labels import label_consensus


def default_model_path(spark: SparkSession, base: str) -> str:
    """Where the model trained on ``base`` is kept, under the shared folder."""
    digest = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return shared_root(spark).rstrip("/") + f"/models/polarity-{digest}"


def labelled_examples(spark: SparkSession, base: str) -> DataFrame:
    """post_id, label, clean and held_out for every post with a consensus label."""
    human = label_consensus(spark, base).where(F.col("label").isNotNull()).select("post_id", "label")
    text = (posts(spark, base).select("post_id", "text").join(human.select("post_id"), "post_id", "left_semi")
            .dropDuplicates(["post_id"]))
    return (with_clean_text(text).join(human, "post_id")
            .select("post_id", "label", "clean", (F.col("post_id") % 5 == 0).alias("held_out")))


def train_model(spark: SparkSession, base: str, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training posts, save the model and its held-out accuracy."""
    path = model_path or default_model_path(spark, base)
    shared_root(spark)
    examples = labelled_examples(spark, base).checkpoint()
    model = fit(examples.where(~F.col("held_out")))
    model.write().overwrite().save(path)
    held = predict(model, examples.where(F.col("held_out"))).select(
        "post_id", F.col("label").alias("label_true"), "label_pred").checkpoint()
    stats = held.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("label_true") == F.col("label_pred")).cast("double")).alias("accuracy"))
    stats.coalesce(1).write.mode("overwrite").parquet(path + "-metrics")
    return model, held


def polarity_model_train(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Held-out posts with their consensus label and the model's label."""
    return train_model(spark, base, model_path)[1]


def load_model(spark: SparkSession, base: str, model_path: str | None = None) -> PipelineModel:
    """The model saved by the training job."""
    path = model_path or default_model_path(spark, base)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no sentiment model at {path}: run polarity_model_train first")
    return PipelineModel.load(path)


def score_posts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model label and polarity of rows with a ``clean`` text column."""
    return predict(model, rows).withColumnRenamed("label_pred", "label")


def polarity_model_score(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Model label and polarity of every kept post record.

    Only loads a saved model: the one at ``model_path``, or else the one
    that the training job saved for this base folder.
    """
    model = load_model(spark, base, model_path)
    k = one_per_record(kept_posts(spark, base).select("record_id", "clean"))
    return score_posts(model, k).select("record_id", "label", "polarity")


def polarity_model_eval(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Confusion counts of the model on held-out posts."""
    held = polarity_model_train(spark, base, model_path)
    return held.groupBy("label_true", "label_pred").agg(F.count(F.lit(1)).alias("posts"))
