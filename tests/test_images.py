"""Image jobs against reference SQL, numpy statements and the draws' promises."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from feedwright.operators import images as I
from feedwright.plans import images as P
from tests.frames import assert_same_rows

CASES = [
    (P.image_quality_quarantine, P.IMAGE_QUARANTINE_SQL, ["image_id"]),
    (P.image_class_balance, P.IMAGE_CLASS_BALANCE_SQL, ["dataset", "split", "class_name"]),
    (P.duplicate_image_leakage, P.DUPLICATE_IMAGE_SQL, ["first_image_id"]),
    (P.decode_packed_images, P.DECODE_PACKED_SQL, ["image_id"]),
    (P.shard_rows, P.SHARD_ROWS_SQL, ["image_id"]),
    (P.batch_rows, P.BATCH_ROWS_SQL, ["batch_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    expected = duck.execute(sql).fetchdf()
    assert len(expected) > 0
    assert_same_rows(job(spark, sf_dir).toPandas(), expected, key)


def _images(spark, sf_dir, where):
    return [r.asDict() for r in P.records(spark, sf_dir).where(where).collect()]


def test_small_test_feed_values(spark, sf_dir):
    got = {r.image_id: r for r in P.small_image_test_feed(spark, sf_dir).collect()}
    rows = _images(spark, sf_dir, (F.col("dataset") == "tiny10") & (F.col("split") == "test") & I.usable())
    assert set(got) == {r["image_id"] for r in rows}
    mean = np.array([125.3, 123.0, 113.9]) / 255
    std = np.array([63.0, 62.1, 66.7]) / 255
    for r in rows:
        b = np.frombuffer(r["pixels"], dtype=np.uint8)
        want = [(b[(y * 32 + x) * 3 + c] / 255 - mean[c]) / std[c] for c in range(3) for y in range(32) for x in range(32)]
        assert list(got[r["image_id"]].shape) == [3, 32, 32]
        assert np.allclose(got[r["image_id"]].values, want, rtol=1e-5, atol=1e-6)


def test_grey_tensors(spark, sf_dir):
    got = P.image_to_tensor(spark, sf_dir).collect()
    assert got and all(list(r.shape) == [1, 28, 28] and len(r.values) == 784 for r in got)
    assert all(0.0 <= min(r.values) and max(r.values) <= 1.0 for r in got)


def test_draws_do_not_depend_on_partitioning(spark, sf_dir):
    images = P.small_train(spark, sf_dir)
    a = {(r.epoch, r.image_id): (r.off_y, r.off_x, r.flipped) for r in
         I.crop_flip_draws(I.epochs(images, 2), 11).select("epoch", "image_id", "off_y", "off_x", "flipped").collect()}
    b = {(r.epoch, r.image_id): (r.off_y, r.off_x, r.flipped) for r in
         I.crop_flip_draws(I.epochs(images.repartition(3).sortWithinPartitions(F.rand(5)), 2), 11)
         .select("epoch", "image_id", "off_y", "off_x", "flipped").collect()}
    assert a == b
    assert any(a[(1, k)] != a[(2, k)] for (_, k) in a)


def test_folder_labels_on_odd_rows(spark):
    """Made-up folder images: case-variant class folders, a grey and an RGBA image, one truncated."""
    grey = bytes([10] * 4)
    rgba = bytes([1, 2, 3, 255] * 4)
    rows = [
        (1, "folder10", "train", "p", None, "anvil", None, None, 2, 2, 1, grey),
        (2, "folder10", "train", "p", None, "Cobra", None, None, 2, 2, 4, rgba),
        (3, "folder10", "train", "p", None, "cobra", None, None, 2, 2, 3, bytes(12)),
        (4, "folder10", "val", "p", None, "cobra", None, None, 2, 2, 3, bytes(11)),
        (5, "folder10", "val", "p", None, "anvil", None, None, 2, 2, 3, bytes(12)),
    ]
    schema = ("image_id long, dataset string, split string, source_path string, record_index int, class_name string, "
              "label int, coarse_label int, height int, width int, channels int, pixels binary")
    df = spark.createDataFrame(rows, schema)
    got = {r.image_id: r for r in I.folder_rgb(I.valid_folder(df)).collect()}
    assert {k: (v.split, v.label) for k, v in got.items()} == {1: ("train", 1), 2: ("train", 0), 3: ("train", 2), 5: ("val", 0)}
    assert bytes(got[1].pixels) == bytes([10] * 12) and bytes(got[2].pixels) == bytes([1, 2, 3] * 4)
    assert {r.image_id: r.reason for r in I.quarantine(df).collect()} == {4: "truncated"}


def test_folder_eval_images_are_enlarged_and_normalized_in_one_pass(spark, sf_dir):
    plan = P.folder_image_eval_feed(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1


def naive_resize_axis(values, m):
    """Triangle-filter resize of one list of numbers, written out pixel by pixel."""
    n = len(values)
    scale = n / m
    support = max(scale, 1.0)
    out = []
    for i in range(m):
        centre = (i + 0.5) * scale - 0.5
        weights = [max(0.0, 1 - abs((j - centre) / support)) for j in range(n)]
        total = sum(weights)
        out.append(sum(w * v for w, v in zip(weights, values)) / total)
    return out


def test_resizing_leaves_session_settings_alone(spark, sf_dir):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    assert P.resize_images(spark, sf_dir).count() and P.folder_image_train_feed(spark, sf_dir).count()
    assert spark.conf.get(key) == before


def test_crops_leave_python_in_small_pieces(spark):
    rows = spark.createDataFrame([(1, bytes(3072), 32, 32, 3)], "image_id long, pixels binary, height int, width int, channels int")
    plan = I.augmented_small(rows, 0, 1, crop=True, flip=True)._jdf.queryExecution().toString()
    assert "MapInPandas" in plan and "ArrowEvalPython" not in plan
