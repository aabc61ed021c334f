"""Annotation jobs against reference SQL and a plain-Python statement of the targets."""

from __future__ import annotations

import re

import pytest

from feedwright.operators import annotations as A
from feedwright.plans import annotations as P
from tests.frames import assert_same_rows

CASES = [
    (P.read_voc_split, P.READ_VOC_SPLIT_SQL, ["filename"]),
    (P.detection_box_table, P.DETECTION_BOX_TABLE_SQL, ["filename", "box_index"]),
    (P.annotation_quarantine, P.ANNOTATION_QUARANTINE_SQL, ["filename", "issue"]),
    (P.detection_class_stats, P.DETECTION_CLASS_STATS_SQL, ["name"]),
    (P.image_set_consistency, P.IMAGE_SET_CONSISTENCY_SQL, ["year"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    expected = duck.execute(sql).fetchdf()
    assert len(expected) > 0
    assert_same_rows(job(spark, sf_dir).toPandas(), expected, key)


def python_targets(row):
    """Targets of one annotation file, or None when the file must be quarantined."""
    objs = row["object"] or []
    boxes, labels, areas, crowd = [], [], [], []
    for o in objs:
        if o["name"] not in A.CLASSES or o["difficult"] is None:
            return None
        coords = [o["bndbox"][k] for k in A.COORDS]
        if any(c is None or not re.fullmatch(r"[0-9]+", c) for c in coords):
            return None
        x0, y0, x1, y1 = (float(c) for c in coords)
        boxes.append((x0 - 1, y0 - 1, x1 - 1, y1 - 1))
        labels.append(A.CLASSES.index(o["name"]) + 1)
        areas.append((x1 - x0) * (y1 - y0))
        crowd.append(int(o["difficult"]))
    return int(row["filename"][5:11]), boxes, labels, areas, crowd


def test_targets_match_python_statement(spark, sf_dir):
    found = P.read_voc_split(spark, sf_dir, "2012", "trainval")
    rows = [r.asDict(recursive=True) for r in found.collect()]
    targets, rejected = A.detection_targets(found)
    got = {r.filename: r for r in targets.collect()}
    bad = {r.filename for r in rejected.collect()}
    for row in rows:
        want = python_targets(row)
        if want is None:
            assert row["filename"] in bad and row["filename"] not in got
            continue
        t = got[row["filename"]]
        assert t.image_id == want[0]
        assert [tuple(b) for b in t.boxes] == [tuple(b) for b in want[1]]
        assert list(t.labels) == want[2]
        assert list(t.area) == pytest.approx(want[3])
        assert list(t.iscrowd) == want[4]


def test_odd_annotation_files(spark):
    """Made-up annotation files: no objects, null list, a stray class name, a half-pixel box."""
    schema = (
        "filename string, folder string, size struct<width:int,height:int,depth:int>, segmented string, "
        "object array<struct<name:string,pose:string,truncated:string,difficult:string,"
        "bndbox:struct<xmin:string,ymin:string,xmax:string,ymax:string>>>"
    )
    good = ("dog", "Left", "0", "1", ("1", "2", "10", "20"))
    rows = [
        ("2012_000001.jpg", "VOC2012", (50, 50, 3), "0", [good]),
        ("2012_000002.jpg", "VOC2012", (50, 50, 3), "0", []),
        ("2012_000003.jpg", "VOC2012", (50, 50, 3), "0", None),
        ("2012_000004.jpg", "VOC2012", (50, 50, 3), "0", [good, ("Dog ", "Left", "0", "0", ("1", "1", "5", "5"))]),
        ("2012_000005.jpg", "VOC2012", (50, 50, 3), "0", [("cat", "Left", "0", "0", ("104.5", "1", "60", "5"))]),
        ("2012_000005.jpg", "VOC2012", (50, 50, 3), "0", [("cat", "Left", "0", "0", ("104.5", "1", "60", "5"))]),
    ]
    df = spark.createDataFrame(rows, schema)
    targets, rejected = A.detection_targets(A.distinct_files(df))
    t = {r.filename: r for r in targets.collect()}
    assert set(t) == {"2012_000001.jpg", "2012_000002.jpg", "2012_000003.jpg"}
    assert list(t["2012_000001.jpg"].boxes[0]) == [0.0, 1.0, 9.0, 19.0]
    assert list(t["2012_000001.jpg"].area) == [162.0] and list(t["2012_000001.jpg"].iscrowd) == [1]
    assert list(t["2012_000003.jpg"].labels) == []
    assert {r.filename: r.reason for r in rejected.collect()} == {
        "2012_000004.jpg": "unknown_class", "2012_000005.jpg": "non_integer_coordinate",
    }
    issues = {(r.filename, r.issue): r.n_objects for r in A.quarantine(df).collect()}
    assert issues == {
        ("2012_000002.jpg", "no_objects"): 0, ("2012_000003.jpg", "no_objects"): 0,
        ("2012_000004.jpg", "unknown_class"): 1, ("2012_000005.jpg", "non_integer_coordinate"): 1,
        ("2012_000005.jpg", "inverted_box"): 1, ("2012_000005.jpg", "outside_image"): 1,
    }
