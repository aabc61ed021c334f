"""Detection annotations read from XML files, one file per image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.sources.filesystem import list_files, with_bytes

BOX = ["xmin", "ymin", "xmax", "ymax"]
TEXTS = ["name", "pose", "truncated", "difficult"]
FIELDS = (
    "folder string, size struct<width string, height string, depth string>, segmented string, object array<struct<"
    + ", ".join(f"{t}: string" for t in TEXTS) + ", bndbox: struct<" + ", ".join(f"{c}: string" for c in BOX) + ">>>, broken string"
)
AS_WRITTEN = {"rowTag": "annotation", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "broken"}


def read_annotation_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``.xml`` file under ``root``, with its objects in file order.

    Texts keep their white space; an empty element gives ``''`` and a missing one null.  A
    lone object gives an array of one, none an empty array.  ``readable`` is false where the
    file is not well-formed XML in UTF-8; what it holds is null then.
    """
    files = list_files(spark, root, files_only=True).where(F.endswith(F.lower("rel_path"), F.lit(".xml")))
    text = F.coalesce(F.try_validate_utf8(F.col("bytes").cast("string")), F.lit(""))
    parsed = with_bytes(files.select("path", "rel_path", "size")).select(
        "path", "rel_path", F.from_xml(text, FIELDS, AS_WRITTEN).alias("a"))
    readable = F.col("a").isNotNull() & F.col("a.broken").isNull()
    boxes = F.transform("a.object", lambda o: F.struct(*(o[t].alias(t) for t in TEXTS), *(o["bndbox"][c].alias(c) for c in BOX)))
    held = {
        "folder": F.col("a.folder"), **{side: F.col(f"a.size.{side}").try_cast("int") for side in ("width", "height", "depth")},
        "segmented": F.col("a.segmented"), "object": F.coalesce(boxes, F.array()),
    }
    return parsed.select("path", "rel_path", readable.alias("readable"), *(F.when(readable, c).alias(n) for n, c in held.items()))
