"""Scoring with a model that the caller opens, and the binary head over mini-batches."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedwright.operators import inference
from feedwright.operators import models as M
from feedwright.plans import models as P
from feedwright.session import scratch_path

ROWS = [(1, [1.0, 2.0, 3.0]), (2, [0.0, 0.0, 0.0]), (3, [-1.0, 5.0, 0.5])]


def open_matrix(path):
    with open(path) as file:
        matrix = np.array(json.load(file))
    return lambda x: x.astype(np.float64) @ matrix


def saved(spark, n_outputs=2):
    folder = scratch_path(spark, "matrix")
    inference.save_model_file(spark, folder, json.dumps([[1, 0], [0, 1], [1, 1]]), 3, n_outputs)
    return folder


def test_a_file_opened_by_the_caller_scores_every_row(spark):
    rows = spark.createDataFrame(ROWS, "id long, values array<float>")
    got = inference.score_with_loader(rows, saved(spark), open_matrix).withColumn("best", inference.best_class("scores"))
    assert {r.id: (r.scores, r.best) for r in got.collect()} == {1: ([4.0, 5.0], 1), 2: ([0.0, 0.0], 0), 3: ([-0.5, 5.5], 1)}


def test_what_breaks_the_signature_is_refused(spark):
    with pytest.raises(ValueError):
        inference.score_with_loader(spark.createDataFrame(ROWS, "id long, values array<double>"), saved(spark), open_matrix)
    with pytest.raises(ValueError):
        inference.score_with_loader(spark.createDataFrame(ROWS, "id long, other array<float>"), saved(spark), open_matrix)
    rows = spark.createDataFrame(ROWS, "id long, values array<float>")
    with pytest.raises(Exception, match="instead of 5 doubles"):
        inference.score_with_loader(rows, saved(spark, 5), open_matrix).collect()
    short = spark.createDataFrame([(1, [1.0])], "id long, values array<float>")
    with pytest.raises(Exception, match="shape"):
        inference.score_with_loader(short, saved(spark), open_matrix).collect()


def test_class_means_are_those_of_the_training_images(spark):
    rows = [(0, [0.0, 0.0]), (0, [2.0, 4.0]), (2, [1.0, 1.0]), (None, [9.0, 9.0]), (7, [9.0, 9.0])]
    folder = scratch_path(spark, "means")
    P.save_class_means(spark.createDataFrame(rows, "label int, values array<float>"), folder, 2, 3)
    scored = inference.score_with_loader(spark.createDataFrame([([1.0, 2.0],)], "values array<float>"), folder, P.open_class_means)
    assert scored.first().scores == [0.0, None, -0.5]


def test_workers_change_nothing_but_rounding(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(90, 3))
    rows = [(str(i), i // 30, x[i].tolist(), int(x[i, 0] > 0)) for i in range(90)]
    feed = spark.createDataFrame(rows, "filepath string, step long, values array<double>, label int")
    number = F.substring("filepath", -1, 1).cast("long")
    (one, history), (four, _) = (M.train_binary_head(feed.withColumn("worker", number % n), feed, 3, 1, 3) for n in (1, 4))
    assert np.allclose(one, four, rtol=1e-9) and [h[:2] for h in history] == [(0, 1), (1, 2), (2, 3)]
    assert abs(history[0][3] - np.log(2)) < 1e-9 and history[-1][4] > 0.7


def test_the_rate_warms_up_and_falls():
    assert [M.learning_rate(s, 40) for s in (0, 2, 4, 20)] == [0, 0.5, 0.9, 0.5]


def test_review_head_learns(spark, sf_dir):
    history = P.train_review_head_data_parallel(spark, sf_dir).orderBy("step").collect()
    assert [r.step for r in history] == list(range(len(history))) and history[-1].epoch == 5
    assert history[-1].train_loss < history[0].train_loss and history[-1].val_accuracy >= 0.7


def test_tensors_keep_missing_labels(spark, tmp_path):
    rows = [(i, "tiny10", split, label, 32, 32, 3, bytes(3072)) for i, split, label in [(1, "test", None), (2, "test", 7), (3, "train", 1)]]
    columns = "image_id long, dataset string, split string, label int, height int, width int, channels int, pixels binary"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/image_records.parquet")
    got = P.small_tensors(spark, str(tmp_path), "test").collect()
    assert {r.image_id: (r.label, len(r["values"])) for r in got} == {1: (None, 3072), 2: (7, 3072)}


def test_gradients_hold_few_rows_at_once(monkeypatch):
    draw = np.random.default_rng(5)
    rows = pd.DataFrame({"values": list(draw.normal(size=(700, 3))), "label": draw.integers(0, 2, 700)})
    w = draw.normal(size=(4, 2))
    held, stack = [], np.stack
    monkeypatch.setattr(M.np, "stack", lambda x: held.append(len(x)) or stack(x))
    (got,) = M._gradient_sums(w, 2)(iter([rows]))
    monkeypatch.setattr(M, "ROWS_AT_ONCE", 1000)
    (whole,) = M._gradient_sums(w, 2)(iter([rows]))
    assert held == [256, 256, 188, 700] and got.n[0] == 700 and np.allclose(got.grad[0], whole.grad[0])


def test_matrices_hold_all_rows_few_at_a_time(spark):
    rows = spark.range(700, numPartitions=1).selectExpr("array(id + 0.5D, 2D, -1D) AS values", "cast(id % 2 AS int) AS label")
    matrices = M._matrices(rows, 3)
    assert matrices.map(lambda m: len(m[0])).collect() == [256, 256, 188]
    assert matrices.map(lambda m: (m[0][:, 0].sum(), m[1].sum())).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1])) == (245_000, 350)


def test_a_step_reads_few_shares_besides_its_own(spark):
    feed = spark.range(140).selectExpr("string(id) AS filepath", "id div 2 AS step", "id % 2 AS worker", "array(double(id)) AS values", "1 AS label")
    dealt = M._dealt_shares(feed, 2, 70)
    parts = spark.sparkContext.runJob(dealt, lambda shares: [sorted((step, x[0, 0]) for step, x, _ in shares)], [2, 3])
    assert parts == [[(step, 2.0 * step + worker) for step in range(32, 64)] for worker in (0, 1)]
