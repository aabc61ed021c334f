"""Training examples for detection: images and targets through chains of functions that the caller supplies.

A mirrored image needs mirrored boxes, so the first chain gets both.  What only
concerns pixels comes after it.  Images keep their own sizes all the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.splits import hash_positions
from feedwright.session import ship_package

Target = dict
ReadImage = Callable[[dict], np.ndarray]
Both = Callable[[np.ndarray, Target], tuple[np.ndarray, Target]]
ImageOnly = Callable[[np.ndarray], np.ndarray]

EXAMPLE = pa.schema([
    ("filename", pa.string()), ("batch", pa.int64()), ("shape", pa.list_(pa.int32())), ("values", pa.list_(pa.float32())),
    ("boxes", pa.list_(pa.list_(pa.float32()))), ("labels", pa.list_(pa.int32())),
])
EXAMPLE_DDL = "filename string, batch long, shape array<int>, values array<float>, boxes array<array<float>>, labels array<int>"


def transformed_examples(rows: DataFrame, read_image: ReadImage, both: Sequence[Both] = (), image_only: Sequence[ImageOnly] = ()) -> DataFrame:
    """One example per row, with its final image as ``shape`` and flat ``values`` and its final ``boxes`` and ``labels``.

    ``rows`` has ``filename``, ``batch``, ``boxes`` (four numbers each), ``labels`` and
    whatever else the functions need.  ``read_image`` turns a row into an array; the
    functions of ``both`` take and return an image and a target, which is the row
    with boxes and labels as arrays; those of ``image_only`` take and return an
    image.  A task holds one image at a time.
    """
    ship_package(rows.sparkSession)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                image = read_image(row)
                target = row | {
                    "boxes": np.array(row["boxes"], dtype=np.float32).reshape(-1, 4), "labels": np.array(row["labels"], dtype=np.int32),
                }
                for step in both:
                    image, target = step(image, target)
                for step in image_only:
                    image = step(image)
                values = pa.ListArray.from_arrays([0, image.size], pa.array(np.asarray(image, dtype=np.float32).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["filename"]]), pa.array([row["batch"]]), pa.array([image.shape], EXAMPLE.field("shape").type), values,
                        pa.array([np.asarray(target["boxes"]).tolist()], EXAMPLE.field("boxes").type),
                        pa.array([np.asarray(target["labels"]).tolist()], EXAMPLE.field("labels").type),
                    ],
                    schema=EXAMPLE,
                )

    return rows.mapInArrow(transform, EXAMPLE_DDL)


def write_example_batches(rows: DataFrame, path: str, read_image: ReadImage, both: Sequence[Both] = (), image_only: Sequence[ImageOnly] = (),
                          size: int = 16, seed: int = 0) -> DataFrame:
    """Shuffle rows repeatably by their file names, cut them into batches of ``size`` and write the transformed examples.

    A batch's examples lie together in one file, as images of different shapes cannot be stacked.
    Files keep at most ``size`` examples in a row group, as readers take up to thousands of rows of a group at once.
    """
    placed = hash_positions(rows, "filename", seed, "order")
    batch = F.floor(F.col("position") / size).cast("long")
    placed = placed.withColumn("batch", batch).drop("position").repartition("batch").sortWithinPartitions("batch", "filename")
    transformed_examples(placed, read_image, both, image_only).write.option("parquet.block.row.count.limit", size).parquet(path)
    return rows.sparkSession.read.parquet(path)
