"""Model jobs: train on prepared tables, record history, save the model, score held-out rows.

Each job takes ``(spark, data_dir)``; models, histories and checkpoints are
written under the session's shared folder.  Test rows are never used for
training or for choices; validation rows come from an exact holdout of the
training rows, and only training rows with a label in range are learned from
(every test row is scored).
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import pixels as PX
from feedwright.operators import images as I
from feedwright.operators import inference
from feedwright.operators import models as M
from feedwright.operators import splits as S
from feedwright.plans.images import records
from feedwright.plans.reviews import holdout_split_exact, reviews
from feedwright.session import scratch_path, ship_package

SEED = 42


def _history(spark: SparkSession, rows: list, columns: str, name: str) -> None:
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(scratch_path(spark, name))


def train_review_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Fit the text pipeline on the training set, save it with its signature; return (path, test scores).

    Texts are turned into features once; fitting, metrics and scores read those.
    """
    path = scratch_path(spark, "review-model")
    *to_features, classifier = M.text_pipeline().getStages()
    rows = reviews(spark, data_dir).select("filepath", "value", "set", "label")
    PipelineModel(to_features).transform(rows).select("filepath", "set", "label", "features").write.parquet(f"{path}/features")
    stored = spark.read.parquet(f"{path}/features")
    train, test = stored.where(F.col("set") == "train"), stored.where(F.col("set") == "test")
    fitted = classifier.fit(train)
    PipelineModel([*to_features, fitted]).save(f"{path}/model")
    M.save_signature(spark, path, {"value": "string"}, {"probability": "double"})
    scored, train_scored = (M.positive_probability(fitted.transform(part)) for part in (test, train))
    metrics = M.binary_metrics(train_scored, "train").unionByName(M.binary_metrics(scored, "test"))
    metrics.coalesce(1).write.parquet(f"{path}/metrics")
    return path, scored


def train_review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = train_review_model(spark, data_dir)
    return scored.select("filepath", "probability", "predicted")


def score_reviews_with_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every review with a saved text model (trained here when no path is given)."""
    if model_path is None:
        model_path, _ = train_review_model(spark, data_dir)
    rows = reviews(spark, data_dir).select("filepath", "set", "value")
    scored = M.score_with_saved_text_model(spark, model_path, rows)
    return scored.select("filepath", "set", F.col("probability").alias("score"))


def train_grey_image_mlp(spark: SparkSession, data_dir: str, epochs: int = 10, iters_per_epoch: int = 20) -> DataFrame:
    """Two hidden layers of 64 units on flat grey tensors; per-epoch history; scores of every test image."""
    grey = M.with_vector(I.grey_tensors(records(spark, data_dir)))
    train_all = grey.where((F.col("split") == "train") & F.col("label").between(0, 9))
    held = S.holdout_exact(train_all, "image_id", SEED, 0.1, ("fit", "val"))
    model, history = M.mlp_epochs(held.where(F.col("subset") == "fit"), held.where(F.col("subset") == "val"),
                                  [784, 64, 64, 10], epochs, iters_per_epoch)
    path = scratch_path(spark, "grey-mlp")
    model.save(f"{path}/model")
    _history(spark, history, "epoch int, train_loss double, val_loss double, val_accuracy double", "grey-mlp-history")
    test = grey.where(F.col("split") == "test")
    scored = M.class_scores(model.transform(test))
    return scored.select("image_id", "label", "predicted", "probability")


def small_images(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """The valid small images of one split."""
    rows = records(spark, data_dir).where((F.col("dataset") == "tiny10") & (F.col("split") == split) & I.usable())
    return rows.select("image_id", "label", "pixels")


def tensors(images: DataFrame) -> DataFrame:
    """Small images with ``values``, their normalized tensors, in place of pixels."""
    return I.normalized_images(images, PX.SMALL_MEAN, PX.SMALL_STD, 32)


def small_tensors(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return tensors(small_images(spark, data_dir, split))


def train_image_head_data_parallel(spark: SparkSession, data_dir: str, workers: int = 2, epochs: int = 8,
                                   steps_per_epoch: int = 10) -> DataFrame:
    """Linear softmax head on normalized small-image tensors, trained synchronously over ``workers``."""
    ship_package(spark)
    train_all = small_images(spark, data_dir, "train").where(F.col("label").between(0, 9))
    held = S.holdout_exact(train_all, "image_id", SEED, 0.1, ("fit", "val"))
    run = f"{scratch_path(spark, 'image-head')}/{M.run_folder_name()}"

    def save_epoch(epoch, w):
        spark.createDataFrame([(epoch, w.reshape(-1).tolist())], "epoch int, weights array<double>").coalesce(1) \
            .write.parquet(f"{run}/epoch-{epoch:03d}")

    w, history = M.train_softmax_head(tensors(held.where(F.col("subset") == "fit")), tensors(held.where(F.col("subset") == "val")),
                                      3072, 10, workers, epochs, steps_per_epoch, on_epoch=save_epoch)
    spark.createDataFrame([(w.shape[0], w.shape[1], w.reshape(-1).tolist())],
                          "rows int, cols int, weights array<double>").coalesce(1).write.parquet(f"{run}/model")
    M.save_signature(spark, run, {"values": "array<float>[3072]"}, {"predicted": "int", "probability": "double"})
    _history(spark, history, "epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double",
             "image-head-history")
    scored = M.score_head(small_tensors(spark, data_dir, "test"), w)
    return scored.select("image_id", "label", "predicted", "probability")


def save_class_means(images: DataFrame, folder: str, n_inputs: int, n_classes: int) -> None:
    """Save a classifier that knows each class by the mean of its training tensors; other and missing labels are left out."""
    known = images.where(F.col("label").between(0, n_classes - 1)).select("label", F.posexplode("values").alias("at", "value"))
    means: list[list[float] | None] = [None] * n_classes
    for r in known.groupBy("label", "at").agg(F.avg("value").alias("mean")).collect():
        means[r.label] = means[r.label] or [0.0] * n_inputs
        means[r.label][r["at"]] = r["mean"]
    inference.save_model_file(images.sparkSession, folder, json.dumps(means), n_inputs, n_classes)


def open_class_means(path: str) -> inference.Predict:
    """Open the classifier that ``save_class_means`` saved; a class's score is minus the mean squared distance to its mean."""
    with open(path, encoding="utf-8") as file:
        means = json.load(file)

    def predict(images: np.ndarray) -> np.ndarray:
        scores = np.full((len(images), len(means)), np.nan)
        for i, mean in enumerate(means):
            if mean:
                scores[:, i] = -np.square(images.astype(np.float64) - np.array(mean)).mean(axis=1)
        return scores

    return predict


def score_images_with_loaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every small test image with a saved classifier, opened from its file once per worker."""
    folder = scratch_path(spark, "class-means")
    save_class_means(small_tensors(spark, data_dir, "train"), folder, 3072, 10)
    scored = inference.score_with_loader(small_tensors(spark, data_dir, "test"), folder, open_class_means)
    return scored.select("image_id", "label", "scores", inference.best_class("scores").alias("predicted"))


def train_review_head_data_parallel(spark: SparkSession, data_dir: str, workers: int = 2, batch: int = 64, epochs: int = 5) -> DataFrame:
    """Train a sentiment head over repeatable global mini-batches; return the history of every step.

    Words' leanings are learned from the training files, then the head on top of
    them.  The run's folder keeps both with their signature, and the accuracy of
    the model as read back on the test set.
    """
    ship_package(spark)
    run = f"{scratch_path(spark, 'review-head')}/{M.run_folder_name()}"
    rows = reviews(spark, data_dir).select("filepath", "set", "value", "label")
    train = rows.join(holdout_split_exact(spark, data_dir), "filepath")
    M.word_polarity(train.where(F.col("subset") == "training")).write.parquet(f"{run}/polarity")
    polarity = spark.read.parquet(f"{run}/polarity")
    M.polarity_features(train, polarity).select("filepath", "subset", "label", "values").write.parquet(f"{run}/features")
    features = spark.read.parquet(f"{run}/features")
    fit, val = (features.where(F.col("subset") == s) for s in ("training", "validation"))

    together = workers * batch
    per_epoch = max(1, fit.count() // together)
    ordered = S.hash_positions(S.epochs(fit, epochs), "filepath", SEED, S.epoch_salt("batch"), ["epoch"])
    step = (F.col("epoch") - 1) * per_epoch + F.floor(F.col("position") / together)
    dealt = ordered.where(F.col("position") < per_epoch * together).select(
        "filepath", "label", "values", step.alias("step"), F.floor(F.col("position") % together / batch).alias("worker"))
    # Files hold ranges of steps, so a step reads only its own.
    dealt.repartitionByRange("step").sortWithinPartitions("step").write.parquet(f"{run}/feed")
    w, history = M.train_binary_head(spark.read.parquet(f"{run}/feed"), val, epochs * per_epoch, per_epoch, M.POLAR_GROUPS)

    spark.createDataFrame([(w.tolist(),)], "weights array<double>").coalesce(1).write.parquet(f"{run}/model")
    M.save_signature(spark, run, {"value": "string"}, {"logit": "double"})
    saved = np.array(spark.read.parquet(f"{run}/model").first().weights)
    test = M.polarity_features(rows.where(F.col("set") == "test"), polarity)
    spark.createDataFrame([("test", M.binary_accuracy(test, saved))], "set string, accuracy double").coalesce(1).write.parquet(f"{run}/metrics")
    found = spark.createDataFrame(history, "step long, epoch int, rate double, train_loss double, val_accuracy double")
    found.coalesce(1).write.parquet(f"{run}/history")
    return spark.read.parquet(f"{run}/history")
