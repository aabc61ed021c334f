"""Decoded image records as tables: validation, labels, statistics and tensors.

Validation, labels, class counts, duplicate detection and every random draw
are Spark expressions (draws are keyed hashes of seed, epoch and image id, so
they repeat on any cluster layout).  Only the per-image pixel arithmetic runs
in Python, as Arrow-batched pandas UDFs over the numpy helpers of
:mod:`feedwright.functions.pixels`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, StructField, StructType

from feedwright.functions import pixels as PX
from feedwright.functions.keys import epoch_salt, uniform, uniform_int

PACKED_SHAPES = {"tiny10": (32, 32, 3), "tiny100": (32, 32, 3), "mono28": (28, 28, 1)}
FOLDER_SET = "folder10"


# Validity rules ------------------------------------------------------------------

def decodable() -> Column:
    return F.col("pixels").isNotNull() & (F.col("height") > 0) & (F.col("width") > 0)


def good_channels() -> Column:
    return F.col("channels").isin(1, 3, 4)


def whole_bytes() -> Column:
    return F.octet_length("pixels") == F.col("height") * F.col("width") * F.col("channels")


def fixed_shape() -> Column:
    """Packed sets must have their fixed shape; folder images may have any size."""
    cond = F.lit(True)
    for name, (h, w, c) in PACKED_SHAPES.items():
        cond = F.when(F.col("dataset") == name, (F.col("height") == h) & (F.col("width") == w) & (F.col("channels") == c)).otherwise(cond)
    return cond


def usable() -> Column:
    """Passes every rule: decodable, channels 1, 3 or 4, whole bytes, fixed shape where there is one."""
    return F.coalesce(decodable() & good_channels() & whole_bytes() & fixed_shape(), F.lit(False))


def failed_rule() -> Column:
    """The first rule an image breaks, or null."""
    return (
        F.when(~F.coalesce(decodable(), F.lit(False)), "undecodable")
        .when(~good_channels(), "bad_channels")
        .when(~whole_bytes(), "truncated")
        .when(~fixed_shape(), "wrong_shape")
    )


def quarantine(records: DataFrame) -> DataFrame:
    tagged = records.withColumn("reason", failed_rule())
    return tagged.where(F.col("reason").isNotNull()).select(
        "image_id", "dataset", "split", "reason", F.octet_length("pixels").cast("int").alias("n_bytes")
    )


def class_balance(records: DataFrame) -> DataFrame:
    counts = records.groupBy("dataset", "split", "class_name").agg(
        F.count(F.lit(1)).alias("n_images"), F.count(F.when(usable(), 1)).alias("n_valid")
    )
    total = Window.partitionBy("dataset", "split")
    return counts.withColumn("share", F.col("n_images") / F.sum("n_images").over(total))


def packed_images(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid packed images, invalid ones with file and record position)."""
    packed = records.where(F.col("dataset").isin(*PACKED_SHAPES))
    ok = usable()
    valid = packed.where(ok).select(
        "image_id", "dataset", "split", "label",
        F.when(F.col("dataset") == "tiny100", F.col("coarse_label")).cast("int").alias("coarse_label"),
        "height", "width", "channels", "pixels",
    )
    invalid = packed.where(~ok).select("image_id", "dataset", "split", "source_path", "record_index",
                                       failed_rule().alias("reason"))
    return valid, invalid


def valid_folder(records: DataFrame, split: str | None = None) -> DataFrame:
    rows = records.where((F.col("dataset") == FOLDER_SET) & usable())
    return rows.where(F.col("split") == split) if split else rows


def class_numbers(images: DataFrame) -> DataFrame:
    """Per split, distinct class names sorted by code point, numbered from 0 (a small table)."""
    classes = images.select("split", "class_name").distinct()
    return classes.withColumn(
        "label", (F.row_number().over(Window.partitionBy("split").orderBy("class_name")) - 1).cast("int")
    )


def with_folder_labels(images: DataFrame) -> DataFrame:
    return images.drop("label").join(class_numbers(images), ["split", "class_name"], "inner")


# Pixel UDFs --------------------------------------------------------------------

@F.pandas_udf(BinaryType())
def rgb_bytes(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    return pd.Series([
        PX.to_rgb(PX.as_image(p, h, w, c)).tobytes() for p, h, w, c in zip(pixels, height, width, channels)
    ])


def resize_udf(out_h: int, out_w: int):
    @F.pandas_udf(BinaryType())
    def resized(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
        return pd.Series([
            PX.resize(PX.to_rgb(PX.as_image(p, h, w, c)), out_h, out_w).tobytes()
            for p, h, w, c in zip(pixels, height, width, channels)
        ])

    return resized


def tensor_udf(mean: np.ndarray | None, std: np.ndarray | None):
    @F.pandas_udf(ArrayType(FloatType()))
    def tensor(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
        return pd.Series([
            PX.channel_major(PX.as_image(p, h, w, c), mean, std) for p, h, w, c in zip(pixels, height, width, channels)
        ])

    return tensor


def resized_tensor_udf(size: int, mean: np.ndarray, std: np.ndarray):
    @F.pandas_udf(ArrayType(FloatType()))
    def tensor(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
        return pd.Series([
            PX.channel_major(PX.resize(PX.to_rgb(PX.as_image(p, h, w, c)), size, size), mean, std)
            for p, h, w, c in zip(pixels, height, width, channels)
        ])

    return tensor


def crop_flip_udf(pad: int, size: int):
    @F.pandas_udf(BinaryType())
    def crop_flip(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series,
                  off_y: pd.Series, off_x: pd.Series, flipped: pd.Series) -> pd.Series:
        out = []
        for p, h, w, c, oy, ox, fl in zip(pixels, height, width, channels, off_y, off_x, flipped):
            img = PX.padded_crop(PX.as_image(p, h, w, c), pad, oy, ox, size)
            out.append((PX.mirror(img) if fl else img).tobytes())
        return pd.Series(out)

    return crop_flip


def box_resize_udf(out_h: int, out_w: int):
    @F.pandas_udf(BinaryType())
    def box_resize(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series,
                   top: pd.Series, left: pd.Series, box_h: pd.Series, box_w: pd.Series, flipped: pd.Series) -> pd.Series:
        out = []
        for p, h, w, c, t, l, bh, bw, fl in zip(pixels, height, width, channels, top, left, box_h, box_w, flipped):
            img = PX.to_rgb(PX.as_image(p, h, w, c))[t:t + bh, l:l + bw, :]
            img = PX.resize(img, out_h, out_w)
            out.append((PX.mirror(img) if fl else img).tobytes())
        return pd.Series(out)

    return box_resize


@F.pandas_udf(ArrayType(ArrayType(DoubleType())))
def channel_sums(pixels: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    """Per image and channel: [sum of byte/255, sum of its square]."""
    out = []
    for p, h, w, c in zip(pixels, height, width, channels):
        x = PX.as_image(p, h, w, c).reshape(-1, c).astype(np.float64) / 255.0
        out.append(np.stack([x.sum(axis=0), (x * x).sum(axis=0)], axis=1).tolist())
    return pd.Series(out)


PIXEL_COLS = ["pixels", "height", "width", "channels"]


def _px() -> list[Column]:
    return [F.col(c) for c in PIXEL_COLS]


OUTPUT_BYTES = 8 * 1024 * 1024


def with_pixels(rows: DataFrame, column: str, udf, args: list[str], row_bytes: int) -> DataFrame:
    """Add or replace ``column`` by what ``udf`` makes of the columns ``args``.

    A pandas UDF returns as many rows at once as it is given, which is too much where each
    result is far larger than its input.  Here results leave Python in pieces of about
    ``OUTPUT_BYTES``, taking ``row_bytes`` as the size of one.
    """
    step, function = max(1, OUTPUT_BYTES // row_bytes), udf.func

    def compute(batches):
        for batch in batches:
            for i in range(0, len(batch), step):
                part = batch.iloc[i:i + step].reset_index(drop=True)
                yield part.assign(**{column: function(*(part[a] for a in args))})

    kept = [f for f in rows.schema.fields if f.name != column]
    ordered = rows.select(*(f.name for f in kept), *([column] if column in rows.columns else []))
    return ordered.mapInPandas(compute, StructType([*kept, StructField(column, udf.returnType)]))


# Jobs over images -----------------------------------------------------------------

def folder_rgb(images: DataFrame) -> DataFrame:
    """Folder images as RGB bytes (three channels), labels numbered per split."""
    labelled = with_folder_labels(images)
    return labelled.select("image_id", "split", "class_name", "label", "height", "width",
                           rgb_bytes(*_px()).alias("pixels"))


def channel_stats(records: DataFrame) -> DataFrame:
    """Mean and population std of byte/255 per dataset and channel over valid training images.

    Each image contributes per-channel sums of values and squares (a fixed
    size per image); Spark adds them up with partial aggregation.
    """
    train = records.where(F.col("dataset").isin(*PACKED_SHAPES) & (F.col("split") == "train") & usable())
    sums = train.select("dataset", (F.col("height") * F.col("width")).alias("_hw"),
                        F.posexplode(channel_sums(*_px())).alias("channel", "_s"))
    agg = sums.groupBy("dataset", F.col("channel").cast("int").alias("channel")).agg(
        F.sum("_hw").alias("n_values"), F.sum(F.col("_s")[0]).alias("_sum"), F.sum(F.col("_s")[1]).alias("_sq")
    )
    mean = F.col("_sum") / F.col("n_values")
    return agg.select(
        "dataset", "channel", "n_values", mean.alias("mean"),
        F.sqrt(F.greatest(F.col("_sq") / F.col("n_values") - mean * mean, F.lit(0.0))).alias("std"),
    )


def duplicate_groups(records: DataFrame) -> DataFrame:
    """Groups of two or more valid images with equal dataset, shape and pixel bytes.

    ``label_conflict`` is true when class names differ; a missing name differs from any name.
    Images are grouped by shape and SHA-256 of their bytes, so only digests
    travel through the shuffle; every aggregate is partial and bounded.
    """
    valid = records.where(F.coalesce(decodable() & good_channels() & whole_bytes(), F.lit(False)))
    keyed = valid.select("image_id", "dataset", "split", "class_name", "height", "width", "channels",
                         F.sha2("pixels", 256).alias("_digest"))
    groups = keyed.groupBy("dataset", "height", "width", "channels", "_digest").agg(
        F.min("image_id").alias("first_image_id"), F.count(F.lit(1)).alias("n_images"),
        F.array_sort(F.collect_set("split")).alias("splits"),
        (F.coalesce(F.min("class_name") != F.max("class_name"), F.lit(False)) | F.count("class_name").between(1, F.count(F.lit(1)) - 1))
        .alias("label_conflict"),
    )
    return groups.where(F.col("n_images") >= 2).select(
        "first_image_id", "dataset", "n_images", "splits", (F.size("splits") > 1).alias("cross_split"), "label_conflict"
    )


def grey_tensors(records: DataFrame) -> DataFrame:
    mono = records.where((F.col("dataset") == "mono28") & usable())
    return mono.select("image_id", "split", "label", F.array(F.col("channels"), F.col("height"), F.col("width")).alias("shape"),
                       tensor_udf(None, None)(*_px()).alias("values"))


def resized(images: DataFrame, size: int) -> DataFrame:
    """The images with ``pixels`` as RGB of ``size`` by ``size``."""
    return with_pixels(images, "pixels", resize_udf(size, size), PIXEL_COLS, size * size * 3)


def resized_folder(images: DataFrame, size: int = 224) -> DataFrame:
    return resized(images.select("image_id", "class_name", *PIXEL_COLS), size).select(
        "image_id", "class_name", F.lit(size).alias("height"), F.lit(size).alias("width"), "pixels")


def epochs(df: DataFrame, n_epochs: int) -> DataFrame:
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_epochs))).alias("epoch"))


def crop_flip_draws(df: DataFrame, seed: int, pad: int = 4, crop: bool = True, flip: bool = True) -> DataFrame:
    """Offsets 0..2*pad per axis and a fair flip, drawn per (seed, epoch, image_id)."""
    out = df
    if crop:
        out = out.withColumn("off_y", uniform_int(seed, epoch_salt("crop_y"), 2 * pad + 1, "image_id")).withColumn(
            "off_x", uniform_int(seed, epoch_salt("crop_x"), 2 * pad + 1, "image_id"))
    else:
        out = out.withColumn("off_y", F.lit(pad)).withColumn("off_x", F.lit(pad))
    flipped = uniform(seed, epoch_salt("flip"), "image_id") < F.lit(0.5) if flip else F.lit(False)
    return out.withColumn("flipped", flipped)


def augmented_small(images: DataFrame, seed: int, n_epochs: int, crop: bool, flip: bool, pad: int = 4) -> DataFrame:
    drawn = crop_flip_draws(epochs(images, n_epochs), seed, pad, crop, flip)
    return with_pixels(drawn, "pixels", crop_flip_udf(pad, 32), [*PIXEL_COLS, "off_y", "off_x", "flipped"], 32 * 32 * 3)


def resized_crop_box(seed: int, tries: int = 10, scale=(0.08, 1.0), ratio=(3 / 4, 4 / 3)) -> Column:
    """Struct (top, left, box_h, box_w) of a random area-and-aspect box, drawn per epoch and image.

    Up to ``tries`` candidates, each with area fraction uniform in ``scale`` and
    log-uniform aspect w/h in ``ratio``; the first that fits is placed
    uniformly, else the centred largest box with the aspect clamped.
    """
    h, w = F.col("height"), F.col("width")
    lo, hi = math.log(ratio[0]), math.log(ratio[1])

    def draw(name: str, i) -> Column:
        return uniform(seed, F.concat(epoch_salt(name), F.lit(":"), i.cast("string")), "image_id")

    def candidate(i):
        area = (F.lit(scale[0]) + draw("rrc_area", i) * F.lit(scale[1] - scale[0])) * h * w
        aspect = F.exp(F.lit(lo) + draw("rrc_aspect", i) * F.lit(hi - lo))
        bw = F.round(F.sqrt(area * aspect)).cast("int")
        bh = F.round(F.sqrt(area / aspect)).cast("int")
        top = F.floor(draw("rrc_top", i) * (h - bh + 1)).cast("int")
        left = F.floor(draw("rrc_left", i) * (w - bw + 1)).cast("int")
        return F.struct(top.alias("top"), left.alias("left"), bh.alias("box_h"), bw.alias("box_w"))

    fits = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(tries - 1)), candidate),
        lambda b: (b["box_w"] > 0) & (b["box_h"] > 0) & (b["box_w"] <= w) & (b["box_h"] <= h),
    )
    in_ratio = w / h
    fb_w = F.when(in_ratio < ratio[0], w).when(in_ratio > ratio[1], F.round(h * F.lit(ratio[1])).cast("int")).otherwise(w)
    fb_h = F.when(in_ratio < ratio[0], F.round(w / F.lit(ratio[0])).cast("int")).when(in_ratio > ratio[1], h).otherwise(h)
    fallback = F.struct(
        F.floor((h - fb_h) / 2).cast("int").alias("top"), F.floor((w - fb_w) / 2).cast("int").alias("left"),
        fb_h.cast("int").alias("box_h"), fb_w.cast("int").alias("box_w"),
    )
    return F.when(F.size(fits) > 0, F.element_at(fits, 1)).otherwise(fallback)


def random_resized_crops(images: DataFrame, seed: int, n_epochs: int, size: int = 224, flip: bool = False) -> DataFrame:
    drawn = epochs(images, n_epochs).withColumn("_box", resized_crop_box(seed)).select("*", "_box.*").drop("_box")
    drawn = drawn.withColumn("flipped", (uniform(seed, epoch_salt("flip"), "image_id") < F.lit(0.5)) if flip else F.lit(False))
    return with_pixels(drawn, "pixels", box_resize_udf(size, size), [*PIXEL_COLS, "top", "left", "box_h", "box_w", "flipped"], size * size * 3)


def normalized(df: DataFrame, mean: np.ndarray, std: np.ndarray, size: int) -> Column:
    return tensor_udf(mean, std)(F.col("pixels"), F.lit(size), F.lit(size), F.lit(3))


def resized_tensors(images: DataFrame, mean: np.ndarray, std: np.ndarray, size: int) -> DataFrame:
    """Images with ``values``, their normalized floats at ``size`` by ``size``, in place of pixels.

    One pass does both, so enlarged images never wait in a batch between two.
    """
    return with_pixels(images, "values", resized_tensor_udf(size, mean, std), PIXEL_COLS, size * size * 3 * 4).drop(*PIXEL_COLS)


def normalized_images(images: DataFrame, mean: np.ndarray, std: np.ndarray, size: int) -> DataFrame:
    """RGB images of ``size`` by ``size`` with ``values``, their normalized floats, channel by channel, in place of pixels."""
    square = images.withColumns({"height": F.lit(size), "width": F.lit(size), "channels": F.lit(3)})
    return with_pixels(square, "values", tensor_udf(mean, std), PIXEL_COLS, size * size * 3 * 4).drop(*PIXEL_COLS)
