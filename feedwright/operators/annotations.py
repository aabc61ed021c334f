"""Detection annotations (one parsed annotation file per row) as tables.

Objects stay nested in their file's row wherever the result is per file
(targets are built with array transforms, no explode and regroup); box-level
results explode once and aggregate by (class, file) before the class total,
so a very common class still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 20 object classes of the detection benchmark, in label order (label 1 is the first; 0 is background).
CLASSES = [
    "aeroplane", "bicycle", "bird", "boat", "bottle", "bus", "car", "cat", "chair", "cow",
    "diningtable", "dog", "horse", "motorbike", "person", "pottedplant", "sheep", "sofa", "train", "tvmonitor",
]
COORDS = ["xmin", "ymin", "xmax", "ymax"]
WHOLE_NUMBER = r"^[0-9]+$"


def distinct_files(annotations: DataFrame) -> DataFrame:
    """One row per filename; rows sharing a filename are copies."""
    return annotations.dropDuplicates(["filename"])


def trimmed_name(col: str = "image_name") -> Column:
    """A listed name without surrounding white space, carriage returns included."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def listed_names(image_sets: DataFrame, year: str, image_set: str) -> DataFrame:
    return (
        image_sets.where((F.col("year") == year) & (F.col("image_set") == image_set))
        .select(trimmed_name().alias("name"))
        .distinct()
    )


def split_files(annotations: DataFrame, image_sets: DataFrame, year: str, image_set: str) -> tuple[DataFrame, DataFrame]:
    """(annotation rows of the listed names, listed names without an annotation)."""
    names = listed_names(image_sets, year, image_set).withColumn("filename", F.concat("name", F.lit(".jpg")))
    files = distinct_files(annotations)
    found = files.join(names.select("filename"), "filename", "left_semi")
    missing = names.join(files.select("filename"), "filename", "left_anti").select("name")
    return found.select("filename", "folder", "size", "object"), missing


def image_id(filename: Column) -> Column:
    """The six digits after '<year>_' as an integer, null for other names."""
    return F.regexp_extract(filename, r"^[0-9]{4}_([0-9]{6})", 1).try_cast("long")


def class_label(name: Column) -> Column:
    """1-based position of ``name`` among the classes, null for any other name."""
    pos = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), name)
    return F.when(pos > 0, pos.cast("int"))


def number(text: Column) -> Column:
    """A coordinate read as a number, null when it is not one."""
    return text.try_cast("double")


def boxes_of(files: DataFrame) -> DataFrame:
    """One row per object of every file, with its 0-based position in the stored list."""
    return files.select(
        "filename", "size", F.posexplode("object").alias("box_index", "obj")
    ).withColumn("box_index", F.col("box_index").cast("int"))


def box_table(annotations: DataFrame) -> DataFrame:
    """Every labelled box of every distinct annotation file, coordinates made 0-based."""
    boxes = boxes_of(distinct_files(annotations))
    c = {k: number(F.col(f"obj.bndbox.{k}")) - F.lit(1.0) for k in COORDS}
    return boxes.select(
        "filename", "box_index", image_id(F.col("filename")).alias("image_id"),
        F.col("obj.name").alias("name"), class_label(F.col("obj.name")).alias("label"),
        *[c[k].alias(k) for k in COORDS],
        ((c["xmax"] - c["xmin"]) * (c["ymax"] - c["ymin"])).alias("area"),
        F.col("obj.difficult").try_cast("int").alias("iscrowd"),
    )


def object_issues(obj: Column, size: Column) -> dict[str, Column]:
    """Per-object checks: each entry is true when the object has that problem."""
    raw = {k: obj["bndbox"][k] for k in COORDS}
    num = {k: number(raw[k]) for k in COORDS}
    return {
        "unknown_class": class_label(obj["name"]).isNull(),
        "non_integer_coordinate": F.greatest(*[F.coalesce(~v.rlike(WHOLE_NUMBER), F.lit(True)) for v in raw.values()]),
        "inverted_box": (num["xmin"] >= num["xmax"]) | (num["ymin"] >= num["ymax"]),
        "outside_image": (num["xmin"] < 1) | (num["ymin"] < 1) | (num["xmax"] > size["width"]) | (num["ymax"] > size["height"]),
        "missing_difficult": obj["difficult"].isNull(),
    }


def quarantine(annotations: DataFrame) -> DataFrame:
    """(filename, issue, n_objects) for every problem of every distinct file."""
    files = distinct_files(annotations)
    empty = files.where(F.coalesce(F.size("object"), F.lit(0)) <= 0).select(
        "filename", F.lit("no_objects").alias("issue"), F.lit(0).alias("n_objects")
    )
    boxes = boxes_of(files)
    checks = object_issues(F.col("obj"), F.col("size"))
    flagged = boxes.select(
        "filename",
        F.explode(F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
            lambda x: x.isNotNull(),
        )).alias("issue"),
    )
    per_issue = flagged.groupBy("filename", "issue").agg(F.count(F.lit(1)).cast("int").alias("n_objects"))
    return per_issue.unionByName(empty)


def detection_targets(files: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(targets, rejected) for annotation rows, one target row per usable file.

    A file is rejected whole when an object has an unknown class, a coordinate
    that is not a whole number, or no difficult flag that is a number; the reason
    names the first failing check in that order.  ``keep`` names further columns of
    the files that the targets carry.
    """
    objs = F.coalesce(F.col("object"), F.array())

    def any_obj(pred) -> Column:
        return F.exists(objs, pred)

    reason = (
        F.when(any_obj(lambda o: class_label(o["name"]).isNull()), "unknown_class")
        .when(any_obj(lambda o: F.greatest(*[F.coalesce(~o["bndbox"][k].rlike(WHOLE_NUMBER), F.lit(True))
                                                for k in COORDS])), "non_integer_coordinate")
        .when(any_obj(lambda o: o["difficult"].try_cast("int").isNull()), "missing_difficult")
    )
    tagged = files.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select("filename", "reason")
    good = tagged.where(F.col("reason").isNull())

    def coord(o, k):
        return o["bndbox"][k].cast("float")

    targets = good.select(
        "filename",
        image_id(F.col("filename")).alias("image_id"),
        F.transform(objs, lambda o: F.array(*[coord(o, k) - F.lit(1.0).cast("float") for k in COORDS])).alias("boxes"),
        F.transform(objs, lambda o: class_label(o["name"])).alias("labels"),
        F.transform(objs, lambda o: ((coord(o, "xmax") - coord(o, "xmin")) * (coord(o, "ymax") - coord(o, "ymin"))).cast("float")).alias("area"),
        F.transform(objs, lambda o: o["difficult"].try_cast("int")).alias("iscrowd"),
        *keep,
    )
    return targets, rejected


def class_stats(annotations: DataFrame) -> DataFrame:
    """Objects, images, hard examples and mean box area per object name as stored."""
    boxes = boxes_of(distinct_files(annotations))
    num = {k: number(F.col(f"obj.bndbox.{k}")) for k in COORDS}
    area = (num["xmax"] - num["xmin"]) * (num["ymax"] - num["ymin"])
    per_file = boxes.groupBy(F.col("obj.name").alias("name"), "filename").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("obj.difficult") == "1", 1)).alias("d"),
        F.sum(area).alias("a"),
        F.count(area).alias("na"),
    )
    return per_file.groupBy("name").agg(
        F.sum("n").alias("n_objects"), F.count(F.lit(1)).alias("n_images"), F.sum("d").alias("n_difficult"),
        (F.sum("a") / F.sum("na")).alias("mean_area"),
    )


def set_consistency(annotations: DataFrame, image_sets: DataFrame) -> DataFrame:
    """Per year: annotations, listed names per set, and disagreements between them."""
    ann = annotations.select(
        F.substring("filename", 1, 4).alias("year"),
        F.regexp_replace("filename", r"\.jpg$", "").alias("name"),
        F.lit(True).alias("_annotated"),
    ).distinct()
    listed = image_sets.select("year", "image_set", trimmed_name().alias("name")).distinct().groupBy("year", "name").agg(
        *[F.max(F.col("image_set") == s).alias(f"_in_{s}") for s in ["train", "val", "trainval"]]
    )
    both = ann.join(listed, ["year", "name"], "full_outer")
    t, v, tv = (F.coalesce(F.col(f"_in_{s}"), F.lit(False)) for s in ["train", "val", "trainval"])
    annotated = F.coalesce(F.col("_annotated"), F.lit(False))
    any_set = t | v | tv
    mismatch = (tv & ~t & ~v) | ((t | v) & ~tv)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return both.groupBy("year").agg(
        n(annotated).alias("n_annotations"), n(t).alias("n_train"), n(v).alias("n_val"), n(tv).alias("n_trainval"),
        n(any_set & ~annotated).alias("n_missing"), n(annotated & ~any_set).alias("n_unlisted"),
        n(t & v).alias("n_overlap"), n(mismatch).alias("n_trainval_mismatch"),
    )
