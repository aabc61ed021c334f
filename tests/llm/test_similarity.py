"""How similar texts find each other: digests of equal sets and signatures of similar ones."""

import random

import numpy as np
import pytest

import corpus_pipeline


def test_texts_of_single_documents_stay_where_they_are(spark):
    # Made-up texts without a word in common.
    docs = spark.createDataFrame([(i, " ".join(f"{i}.{k}" for k in range(20))) for i in range(50)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    plan = kept._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().head().toString()
    assert kept.count() == 50
