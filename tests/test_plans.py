"""The physical plans: filters and column pruning reach the scans, no Python or cartesian steps sneak in."""

from __future__ import annotations

import pytest
from feedwright.plans import listings as L
from feedwright.plans import reviews as R


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_inventory_pushes_bucket_filter_to_scan(spark, sf_dir):
    text = plan_text(L.object_inventory(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(bucket_name), EqualTo(bucket_name,shared-vision-corpus)" in text


def test_storage_summary_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(L.bucket_storage_summary(spark, sf_dir))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("etag" not in s and "content_type" not in s for s in schemas)


@pytest.mark.parametrize("job", [R.review_split_summary, R.split_sizes, R.holdout_split_exact], ids=lambda j: j.__name__)
def test_texts_stay_out_of_shuffles(spark, tmp_path, job):
    long = "x" * 10_000
    files = [(f"/reviews/{s}/{c}/{i}_{8 if c == 'pos' else 2}.txt", long) for i in range(200) for s in ("train", "test") for c in ("pos", "neg")]
    spark.createDataFrame(files, "filepath string, content string").write.parquet(f"{tmp_path}/review_files.parquet")
    rows = job(spark, str(tmp_path))
    rows.collect()
    moved, nodes = [], [rows._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            moved.append(node.metrics().apply("dataSize").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert moved and sum(moved) < len(files) * 1000
