"""Chains of functions over images and targets together."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow.parquet as pq

from feedwright.operators import annotations as A
from feedwright.operators.transforms import write_example_batches
from feedwright.session import scratch_path


def plain_image(row):
    return np.arange(row["height"] * row["width"]).reshape(row["height"], row["width"])


def mirror(image, target):
    x1, y1, x2, y2 = target["boxes"].T
    return image[:, ::-1], target | {"boxes": np.stack([image.shape[1] - x2, y1, image.shape[1] - x1, y2], axis=1)}


def test_both_chains_apply_in_order_and_batches_keep_all_shapes(spark):
    rows = [(f"f{i}", i + 1, 3, [[0.0, 0.0, 1.0, 1.0]] * (i % 3), [5] * (i % 3)) for i in range(10)]
    frame = spark.createDataFrame(rows, "filename string, height int, width int, boxes array<array<float>>, labels array<int>")
    runs = [
        write_example_batches(frame.repartition(n), scratch_path(spark, "feed"), plain_image, [mirror], [lambda x: x + 1, lambda x: x * 2], 4).collect()
        for n in (1, 3)
    ]
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str)
    assert sorted(r.batch for r in runs[0]) == [0] * 4 + [1] * 4 + [2] * 2
    for r in runs[0]:
        i = int(r.filename[1:])
        want = (np.arange((i + 1) * 3).reshape(-1, 3)[:, ::-1] + 1) * 2
        assert r.shape == [i + 1, 3] and r["values"] == want.reshape(-1).tolist()
        assert r.boxes == [[2.0, 0.0, 3.0, 1.0]] * (i % 3) and r.labels == [5] * (i % 3)


def test_readers_get_one_batch_of_images_at_a_time(spark, tmp_path):
    rows = spark.range(300).selectExpr("concat('f', id) filename", "2 height", "2 width", "array(array(0f, 0f, 1f, 1f)) boxes", "array(1) labels")
    write_example_batches(rows.coalesce(1), f"{tmp_path}/feed", plain_image, size=50)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_path}/feed/*.parquet")]
    assert sum(m.num_rows for m in files) == 300
    assert max(m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)) <= 50


def test_a_flag_that_is_no_number_rejects_its_file_only(spark):
    # Made-up annotations; the second has a flag that cannot be read.
    box = ("1", "1", "5", "5")
    rows = [(f"2012_00000{i}.jpg", (9, 9, 3), [("cat", "", "0", flag, box)]) for i, flag in enumerate(["1", "maybe"])]
    files = spark.createDataFrame(rows, "filename string, size struct<width int, height int, depth int>, object array<struct<name string, "
                                        "pose string, truncated string, difficult string, bndbox struct<xmin string, ymin string, xmax string, ymax string>>>")
    targets, rejected = A.detection_targets(files)
    assert [r.iscrowd for r in targets.collect()] == [[1]] and [r.reason for r in rejected.collect()] == ["missing_difficult"]
