"""Class folders of image files as labelled RGB images."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedwright.functions import pixels as PX
from feedwright.operators.copying import _filesystem
from feedwright.operators.images import class_numbers
from feedwright.session import local_form, ship_package
from feedwright.sources.filesystem import list_files


def _starts_with_zeros(path: str) -> bool:
    fs, inner = _filesystem(path)
    with fs.open_input_stream(inner, compression=None) as reader:
        return reader.read(2) == b"\0\0"


@F.pandas_udf(BinaryType())
def _rgb(path: pd.Series, data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    """Decoded pixels, blue first, as RGB; null for what only passes for an image.

    Wireless bitmaps have no signature: two zeros and a small size are enough for
    other bytes to be read as one.  They are black and white, so few files are looked at again.
    """
    def convert(p, d, h, w, c):
        if h <= 0:
            return None
        image = PX.to_rgb(PX.as_image(d, h, w, c))
        if np.isin(image, (0, 255)).all() and _starts_with_zeros(p):
            return None
        return image[:, :, ::-1].tobytes()

    return pd.Series([convert(*row) for row in zip(path, data, height, width, channels)], dtype=object)


def _decoded(name: Column) -> Column:
    """A percent-encoded name as it was; '+' stands for itself."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _class_files(files: DataFrame, encoded_names: bool) -> DataFrame:
    """Split, class and name of the visible files that lie directly in a class folder."""
    parts = F.split("rel_path", "/")
    name = parts[1]
    return files.where((F.size(parts) == 3) & ~F.col("rel_path").rlike(r"(^|/)[._]")).select(
        "*", parts[0].alias("split"), (_decoded(name) if encoded_names else name).alias("class_name"), parts[2].alias("file_name"))


def read_class_folders(spark: SparkSession, root: str, encoded_names: bool = False) -> DataFrame:
    """One row per file in ``root``'s folders ``<split>/<class>``, with pixels as row-major RGB.

    Grey is copied to all channels and alpha dropped.  ``label`` numbers the class folders of
    a split from 0 by code point, those without a readable image included.  ``readable`` is
    false and size and pixels are null where a file is not an image.  Hidden files are left
    out.  With ``encoded_names``, folder names are percent-encoded class names, as needed for
    names that a file system does not take.
    """
    ship_package(spark)
    files = list_files(spark, root, files_only=True, levels=3).select("rel_path", "size")
    pictures = spark.read.format("image").option("recursiveFileLookup", "true").load(root).select("image.*")
    # The image source gives its paths percent-encoded and passes over empty files.
    path = F.regexp_replace(_decoded(F.col("origin")), "^file:(//)?", "")
    decoded = pictures.withColumn("path", path).select(
        F.substring("path", len(local_form(root)) + 1, 1 << 30).alias("rel_path"), "height", "width",
        _rgb("path", "data", "height", "width", "nChannels").alias("pixels"))
    nothing = files.where(F.col("size") == 0).select("rel_path")
    images = _class_files(decoded.unionByName(nothing, allowMissingColumns=True), encoded_names)
    readable = F.col("pixels").isNotNull()
    return images.join(class_numbers(_class_files(files, encoded_names)), ["split", "class_name"]).select(
        "split", "class_name", "file_name", "label", readable.alias("readable"),
        F.when(readable, F.col("height")).alias("height"), F.when(readable, F.col("width")).alias("width"), "pixels",
    )
