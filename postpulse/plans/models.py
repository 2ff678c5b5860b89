"""Learned job-post classifier over the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import classifier
from ..session import scratch_dir
from ..sources.tables import read_table


def train_job_classifier(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Train on reviewer labels, save the model to ``model_path``; AUC per split."""
    _, summary = classifier.train(read_table(spark, base_dir, "post_archive"), model_path)
    return summary


def job_classifier_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the classifier (under the checkpoint root); AUC per split."""
    return train_job_classifier(spark, base_dir, scratch_dir(spark, "job_classifier") + "/model")


def job_classifier_score(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability per archived post id from the saved classifier (trained
    first when no model path is given)."""
    if model_path is None:
        model_path = scratch_dir(spark, "job_classifier") + "/model"
        train_job_classifier(spark, base_dir, model_path)
    model = classifier.load(model_path)
    return classifier.score(model, read_table(spark, base_dir, "post_archive"))
