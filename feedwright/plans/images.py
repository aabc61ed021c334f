"""Jobs over decoded image records (``image_records``) of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that must
leave records or feeds behind write them under the session's shared folder.
Random augmentations take a seed and a number of epochs; their draws depend on
(seed, epoch, image_id) only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import pixels as PX
from feedwright.operators import images as I
from feedwright.operators import splits as S
from feedwright.operators.ranks import sorted_positions
from feedwright.session import scratch_path, ship_package
from feedwright.sources.tables import read_table

AUGMENT_SEED = 0
BATCH_ROWS = 64
SHARDS = 4
FEED_WORKERS = 2
FEED_FILE_ROWS = 20_000


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "image_records")


def _write(df: DataFrame, name: str, partition_cols: list[str] | None = None) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_cols) if partition_cols else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def decode_packed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid packed images; invalid records are written to a report with file and position."""
    valid, invalid = I.packed_images(records(spark, data_dir))
    _write(invalid, "packed-image-rejects")
    return valid


def read_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = I.folder_rgb(I.valid_folder(records(spark, data_dir)))
    return folder.select("image_id", "split", "class_name", "label", "height", "width", "pixels")


def image_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(I.quarantine(records(spark, data_dir)), "image-quarantine")


def image_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.channel_stats(records(spark, data_dir))


def image_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.class_balance(records(spark, data_dir))


def duplicate_image_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.duplicate_groups(records(spark, data_dir))


def image_to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.grey_tensors(records(spark, data_dir))


def resize_images(spark: SparkSession, data_dir: str, size: int = 224) -> DataFrame:
    return I.resized_folder(I.valid_folder(records(spark, data_dir), "val"), size)


def small_train(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = records(spark, data_dir).where((F.col("dataset") == "tiny10") & (F.col("split") == "train") & I.usable())
    return rows.select("image_id", "label", *I.PIXEL_COLS)


def random_crop_padded(spark: SparkSession, data_dir: str, seed: int = AUGMENT_SEED, epochs: int = 1) -> DataFrame:
    out = I.augmented_small(small_train(spark, data_dir), seed, epochs, crop=True, flip=False)
    return out.select("epoch", "image_id", "label", "off_y", "off_x", "pixels")


def random_flip_images(spark: SparkSession, data_dir: str, seed: int = AUGMENT_SEED, epochs: int = 1) -> DataFrame:
    out = I.augmented_small(small_train(spark, data_dir), seed, epochs, crop=False, flip=True, pad=0)
    return out.select("epoch", "image_id", "label", "flipped", "pixels")


def random_resized_crop(spark: SparkSession, data_dir: str, seed: int = AUGMENT_SEED, epochs: int = 1) -> DataFrame:
    images = I.valid_folder(records(spark, data_dir), "train")
    out = I.random_resized_crops(images, seed, epochs)
    return out.select("epoch", "image_id", "top", "left", "box_h", "box_w", "pixels")


def small_image_test_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = records(spark, data_dir).where((F.col("dataset") == "tiny10") & (F.col("split") == "test") & I.usable())
    images = I.normalized_images(rows.select("image_id", "label", "pixels"), PX.SMALL_MEAN, PX.SMALL_STD, 32)
    return images.select("image_id", "label", F.array(*[F.lit(v) for v in (3, 32, 32)]).alias("shape"), "values")


def _shuffled_feed(df: DataFrame, seed: int, name: str, workers: int) -> DataFrame:
    """Write per-epoch rows in a fresh hash order, dealt round-robin to worker shards.

    A shard's files each hold one run of positions, so that many tasks write it.
    """
    ranked = S.hash_positions(df, "image_id", seed, F.concat(F.lit(name + ":"), F.col("epoch").cast("string")), ["epoch"])
    dealt = ranked.withColumn("worker", (F.col("position") % F.lit(workers)).cast("int"))
    path = scratch_path(df.sparkSession, name)
    run = F.floor(F.col("position") / F.lit(workers * FEED_FILE_ROWS))
    dealt.repartition("epoch", "worker", run).sortWithinPartitions("epoch", "worker", "position").write.partitionBy(
        "epoch", "worker").parquet(path)
    return df.sparkSession.read.schema(dealt.schema).parquet(path)


def small_image_train_feed(spark: SparkSession, data_dir: str, seed: int = AUGMENT_SEED, epochs: int = 1) -> DataFrame:
    out = I.augmented_small(small_train(spark, data_dir), seed, epochs, crop=True, flip=True)
    feed = I.normalized_images(out.select("epoch", "image_id", "label", "off_y", "off_x", "flipped", "pixels"), PX.SMALL_MEAN, PX.SMALL_STD, 32)
    written = _shuffled_feed(feed, seed, "small-image-feed", FEED_WORKERS)
    return written.select("epoch", "image_id", "label", "off_y", "off_x", "flipped", "values")


def folder_image_eval_feed(spark: SparkSession, data_dir: str, size: int = 224) -> DataFrame:
    images = I.with_folder_labels(I.valid_folder(records(spark, data_dir), "val"))
    return I.resized_tensors(images.select("image_id", "label", *I.PIXEL_COLS), PX.FOLDER_MEAN, PX.FOLDER_STD, size).select(
        "image_id", "label", F.array(*[F.lit(v) for v in (3, size, size)]).alias("shape"), "values")


def folder_image_train_feed(spark: SparkSession, data_dir: str, seed: int = AUGMENT_SEED, epochs: int = 1,
                            size: int = 224) -> DataFrame:
    images = I.with_folder_labels(I.valid_folder(records(spark, data_dir), "train"))
    out = I.random_resized_crops(images, seed, epochs, size, flip=True)
    kept = out.select("epoch", "image_id", "label", "top", "left", "box_h", "box_w", "flipped", "pixels")
    return I.normalized_images(kept, PX.FOLDER_MEAN, PX.FOLDER_STD, size)


def batch_rows(spark: SparkSession, data_dir: str, batch: int = BATCH_ROWS) -> DataFrame:
    """tiny10 test rows by image_id in batches of ``batch``; the short last batch is kept."""
    rows = records(spark, data_dir).where((F.col("dataset") == "tiny10") & (F.col("split") == "test"))
    ranked = sorted_positions(rows.select("image_id", "label", "pixels"), [], ["image_id"])
    batches = S.batch_groups(ranked, [], F.floor(F.col("position") / F.lit(batch)), ["image_id", "label", "pixels"])
    return batches.select(F.col("_batch").cast("long").alias("batch_id"), "n_rows",
                          F.col("image_id").alias("image_ids"), F.col("label").alias("labels"), "pixels")


def shard_rows(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """tiny10 train rows by image_id, element i to shard i mod ``shards``."""
    rows = records(spark, data_dir).where((F.col("dataset") == "tiny10") & (F.col("split") == "train"))
    ranked = sorted_positions(rows.select("image_id"), [], ["image_id"])
    return ranked.select("image_id", "position", (F.col("position") % F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("position") / F.lit(shards)).cast("long").alias("index_in_shard"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_VALID_BYTES = "pixels IS NOT NULL AND height > 0 AND width > 0 AND channels IN (1, 3, 4) AND octet_length(pixels) = height * width * channels"
_FIXED_SHAPE = """CASE dataset WHEN 'tiny10' THEN height = 32 AND width = 32 AND channels = 3
                       WHEN 'tiny100' THEN height = 32 AND width = 32 AND channels = 3
                       WHEN 'mono28' THEN height = 28 AND width = 28 AND channels = 1 ELSE true END"""

IMAGE_QUARANTINE_SQL = f"""
SELECT image_id, dataset, split, reason, CAST(octet_length(pixels) AS INTEGER) AS n_bytes FROM (
  SELECT *, CASE
      WHEN pixels IS NULL OR height <= 0 OR width <= 0 THEN 'undecodable'
      WHEN channels NOT IN (1, 3, 4) THEN 'bad_channels'
      WHEN octet_length(pixels) <> height * width * channels THEN 'truncated'
      WHEN NOT ({_FIXED_SHAPE}) THEN 'wrong_shape' END AS reason
  FROM image_records)
WHERE reason IS NOT NULL
"""

IMAGE_CLASS_BALANCE_SQL = f"""
SELECT dataset, split, class_name, count(*) AS n_images,
       count(*) FILTER (WHERE {_VALID_BYTES} AND {_FIXED_SHAPE}) AS n_valid,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, split) AS share
FROM image_records GROUP BY dataset, split, class_name
"""

DUPLICATE_IMAGE_SQL = f"""
SELECT min(image_id) AS first_image_id, dataset, count(*) AS n_images,
       list_sort(list_distinct(list(split))) AS splits, count(DISTINCT split) > 1 AS cross_split,
       count(DISTINCT class_name) > 1 AS label_conflict
FROM image_records WHERE {_VALID_BYTES}
GROUP BY dataset, height, width, channels, pixels HAVING count(*) >= 2
"""

DECODE_PACKED_SQL = f"""
SELECT image_id, dataset, split, label, CASE WHEN dataset = 'tiny100' THEN coarse_label END AS coarse_label,
       height, width, channels, pixels
FROM image_records
WHERE dataset IN ('tiny10', 'tiny100', 'mono28') AND {_VALID_BYTES} AND {_FIXED_SHAPE}
"""

SHARD_ROWS_SQL = f"""
SELECT image_id, position, CAST(position % {SHARDS} AS INTEGER) AS shard, position // {SHARDS} AS index_in_shard
FROM (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS position
      FROM image_records WHERE dataset = 'tiny10' AND split = 'train')
"""

BATCH_ROWS_SQL = f"""
SELECT batch_id, CAST(count(*) AS INTEGER) AS n_rows, list(image_id ORDER BY image_id) AS image_ids,
       list(label ORDER BY image_id) AS labels, list(pixels ORDER BY image_id) AS pixels
FROM (SELECT *, (row_number() OVER (ORDER BY image_id) - 1) // {BATCH_ROWS} AS batch_id
      FROM image_records WHERE dataset = 'tiny10' AND split = 'test')
GROUP BY batch_id
"""
