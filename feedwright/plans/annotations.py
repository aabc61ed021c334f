"""Jobs over detection annotations (``voc_annotations``) and image-set lists
(``image_sets``) of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Reports that a
job must leave behind (listed names without an annotation, rejected files, the
quarantine table) are written under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import annotations as A
from feedwright.operators.transforms import Both, ImageOnly, ReadImage, write_example_batches
from feedwright.session import scratch_path
from feedwright.sources.tables import read_table

DEFAULT_YEAR = "2012"
DEFAULT_SET = "train"


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "voc_annotations")


def image_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_sets")


def _write_report(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_voc_split(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                   image_set: str = DEFAULT_SET) -> DataFrame:
    """Annotation rows of one year's image set; names without annotation go to a report."""
    found, missing = A.split_files(annotations(spark, data_dir), image_sets(spark, data_dir), year, image_set)
    _write_report(missing, f"missing-annotations-{year}-{image_set}")
    return found


def voc_detection_targets(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR,
                          image_set: str = DEFAULT_SET) -> DataFrame:
    """Detection targets of one year's image set; unusable files are quarantined with the reason."""
    found, missing = A.split_files(annotations(spark, data_dir), image_sets(spark, data_dir), year, image_set)
    _write_report(missing, f"missing-annotations-{year}-{image_set}")
    targets, rejected = A.detection_targets(found)
    _write_report(rejected, f"target-quarantine-{year}-{image_set}")
    return targets


def detection_feed(spark: SparkSession, data_dir: str, read_image: ReadImage, both: Sequence[Both] = (), image_only: Sequence[ImageOnly] = (),
                   year: str = DEFAULT_YEAR, image_set: str = DEFAULT_SET, batch: int = 16, seed: int = 0) -> DataFrame:
    """Written training batches of one year's image set: each file's image and targets through the caller's functions.

    Rows given to ``read_image`` have ``filename``, ``image_id``, ``size`` and the targets.
    Files without usable targets or a positive size are quarantined with the reason.
    """
    found, missing = A.split_files(annotations(spark, data_dir), image_sets(spark, data_dir), year, image_set)
    _write_report(missing, f"missing-annotations-{year}-{image_set}")
    targets, rejected = A.detection_targets(found, keep=("size",))
    sized = F.coalesce((F.col("size.width") > 0) & (F.col("size.height") > 0), F.lit(False))
    unsized = targets.where(~sized).select("filename", F.lit("no_size").alias("reason"))
    _write_report(rejected.unionByName(unsized), f"feed-quarantine-{year}-{image_set}")
    return write_example_batches(targets.where(sized), scratch_path(spark, "detection-feed"), read_image, both, image_only, batch, seed)


def detection_box_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.box_table(annotations(spark, data_dir))


def annotation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_report(A.quarantine(annotations(spark, data_dir)), "annotation-quarantine")


def detection_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.class_stats(annotations(spark, data_dir))


def image_set_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.set_consistency(annotations(spark, data_dir), image_sets(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_CLASS_LIST = "[" + ", ".join(f"'{c}'" for c in A.CLASSES) + "]"

READ_VOC_SPLIT_SQL = f"""
WITH names AS (
  SELECT DISTINCT regexp_replace(image_name, '^\\s+|\\s+$', '', 'g') || '.jpg' AS filename
  FROM image_sets WHERE year = '{DEFAULT_YEAR}' AND image_set = '{DEFAULT_SET}')
SELECT DISTINCT ON (filename) filename, folder, size, object
FROM voc_annotations JOIN names USING (filename)
"""

DETECTION_BOX_TABLE_SQL = f"""
WITH files AS (SELECT DISTINCT ON (filename) * FROM voc_annotations),
boxes AS (
  SELECT filename, CAST(i - 1 AS INTEGER) AS box_index, object[i] AS o
  FROM files, range(1, len(object) + 1) AS r(i)
  WHERE object IS NOT NULL),
nums AS (
  SELECT *, TRY_CAST(o.bndbox.xmin AS DOUBLE) - 1 AS xmin, TRY_CAST(o.bndbox.ymin AS DOUBLE) - 1 AS ymin,
         TRY_CAST(o.bndbox.xmax AS DOUBLE) - 1 AS xmax, TRY_CAST(o.bndbox.ymax AS DOUBLE) - 1 AS ymax
  FROM boxes)
SELECT filename, box_index, CAST(substr(filename, 6, 6) AS BIGINT) AS image_id, o.name AS name,
       CAST(nullif(list_position({_CLASS_LIST}, o.name), 0) AS INTEGER) AS label,
       xmin, ymin, xmax, ymax, (xmax - xmin) * (ymax - ymin) AS area,
       TRY_CAST(o.difficult AS INTEGER) AS iscrowd
FROM nums
"""

DETECTION_CLASS_STATS_SQL = """
WITH files AS (SELECT DISTINCT ON (filename) * FROM voc_annotations),
boxes AS (SELECT filename, unnest(object) AS o FROM files),
a AS (
  SELECT filename, o.name AS name, o.difficult AS difficult,
         (TRY_CAST(o.bndbox.xmax AS DOUBLE) - TRY_CAST(o.bndbox.xmin AS DOUBLE))
         * (TRY_CAST(o.bndbox.ymax AS DOUBLE) - TRY_CAST(o.bndbox.ymin AS DOUBLE)) AS area
  FROM boxes)
SELECT name, count(*) AS n_objects, count(DISTINCT filename) AS n_images,
       count(*) FILTER (WHERE difficult = '1') AS n_difficult, avg(area) AS mean_area
FROM a GROUP BY name
"""

ANNOTATION_QUARANTINE_SQL = f"""
WITH files AS (SELECT DISTINCT ON (filename) * FROM voc_annotations),
boxes AS (SELECT filename, size, unnest(object) AS o FROM files),
checked AS (
  SELECT filename,
    list_position({_CLASS_LIST}, o.name) IS NULL OR list_position({_CLASS_LIST}, o.name) = 0 AS unknown_class,
    NOT (coalesce(regexp_full_match(o.bndbox.xmin, '[0-9]+'), false) AND coalesce(regexp_full_match(o.bndbox.ymin, '[0-9]+'), false)
         AND coalesce(regexp_full_match(o.bndbox.xmax, '[0-9]+'), false) AND coalesce(regexp_full_match(o.bndbox.ymax, '[0-9]+'), false))
      AS non_integer_coordinate,
    coalesce(TRY_CAST(o.bndbox.xmin AS DOUBLE) >= TRY_CAST(o.bndbox.xmax AS DOUBLE)
          OR TRY_CAST(o.bndbox.ymin AS DOUBLE) >= TRY_CAST(o.bndbox.ymax AS DOUBLE), false) AS inverted_box,
    coalesce(TRY_CAST(o.bndbox.xmin AS DOUBLE) < 1 OR TRY_CAST(o.bndbox.ymin AS DOUBLE) < 1
          OR TRY_CAST(o.bndbox.xmax AS DOUBLE) > size.width OR TRY_CAST(o.bndbox.ymax AS DOUBLE) > size.height, false)
      AS outside_image,
    o.difficult IS NULL AS missing_difficult
  FROM boxes),
issues AS (
  SELECT filename, 'unknown_class' AS issue FROM checked WHERE unknown_class
  UNION ALL SELECT filename, 'non_integer_coordinate' FROM checked WHERE non_integer_coordinate
  UNION ALL SELECT filename, 'inverted_box' FROM checked WHERE inverted_box
  UNION ALL SELECT filename, 'outside_image' FROM checked WHERE outside_image
  UNION ALL SELECT filename, 'missing_difficult' FROM checked WHERE missing_difficult)
SELECT filename, issue, CAST(count(*) AS INTEGER) AS n_objects FROM issues GROUP BY filename, issue
UNION ALL
SELECT filename, 'no_objects', 0 FROM files WHERE object IS NULL OR len(object) = 0
"""

IMAGE_SET_CONSISTENCY_SQL = """
WITH ann AS (SELECT DISTINCT substr(filename, 1, 4) AS year, regexp_replace(filename, '\\.jpg$', '') AS name FROM voc_annotations),
listed AS (
  SELECT year, name, bool_or(image_set = 'train') AS t, bool_or(image_set = 'val') AS v, bool_or(image_set = 'trainval') AS tv
  FROM (SELECT DISTINCT year, image_set, regexp_replace(image_name, '^\\s+|\\s+$', '', 'g') AS name FROM image_sets)
  GROUP BY year, name),
both_sides AS (
  SELECT coalesce(a.year, l.year) AS year, a.name IS NOT NULL AS annotated,
         coalesce(t, false) AS t, coalesce(v, false) AS v, coalesce(tv, false) AS tv
  FROM ann a FULL JOIN listed l ON a.year = l.year AND a.name = l.name)
SELECT year,
  count(*) FILTER (WHERE annotated) AS n_annotations, count(*) FILTER (WHERE t) AS n_train,
  count(*) FILTER (WHERE v) AS n_val, count(*) FILTER (WHERE tv) AS n_trainval,
  count(*) FILTER (WHERE (t OR v OR tv) AND NOT annotated) AS n_missing,
  count(*) FILTER (WHERE annotated AND NOT (t OR v OR tv)) AS n_unlisted,
  count(*) FILTER (WHERE t AND v) AS n_overlap,
  count(*) FILTER (WHERE (tv AND NOT t AND NOT v) OR ((t OR v) AND NOT tv)) AS n_trainval_mismatch
FROM both_sides GROUP BY year
"""
