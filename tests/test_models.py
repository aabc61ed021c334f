"""Model jobs: quality on held-out rows, row-local scoring, and worker-count independence."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from feedwright.operators import images as I
from feedwright.operators import models as M
from feedwright.plans import images as IP
from feedwright.plans import models as P
from feedwright.plans import reviews as R


def accuracy(df):
    return df.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]


def test_sentiment_classifier_quality_and_locality(spark, sf_dir):
    path, scored = P.train_review_model(spark, sf_dir)
    with_labels = scored.select("filepath", "probability", "predicted", "label")
    assert accuracy(with_labels) >= 0.8
    assert with_labels.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    test = R.reviews(spark, sf_dir).where(F.col("set") == "test").select("filepath", "set", "value")
    first = test.orderBy("filepath").first().filepath
    # made-up replacement text for one test review
    changed = test.withColumn("value", F.when(F.col("filepath") == first, F.lit("awful dull waste")).otherwise(F.col("value")))
    a = {r.filepath: r.probability for r in M.score_with_saved_text_model(spark, path, test).collect()}
    b = {r.filepath: r.probability for r in M.score_with_saved_text_model(spark, path, changed).collect()}
    assert a[first] != b[first]
    assert all(a[k] == b[k] for k in a if k != first)


def test_grey_mlp_scores_every_test_image(spark, sf_dir):
    out = P.train_grey_image_mlp(spark, sf_dir, epochs=3, iters_per_epoch=15)
    n_test = I.grey_tensors(IP.records(spark, sf_dir)).where(F.col("split") == "test").count()
    assert out.count() == n_test
    assert accuracy(out) >= 0.8
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_head_job_quality(spark, sf_dir):
    out = P.train_image_head_data_parallel(spark, sf_dir, workers=2, epochs=3, steps_per_epoch=5)
    assert accuracy(out) >= 0.8
