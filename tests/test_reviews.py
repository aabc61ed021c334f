"""Review-tree jobs against reference SQL and the split promises."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedwright.plans import reviews as P
from tests.frames import assert_same_rows

CASES = [
    (P.ingest_review_table, P.INGEST_REVIEWS_SQL, ["filepath"]),
    (P.review_quarantine, P.REVIEW_QUARANTINE_SQL, ["filepath"]),
    (P.review_length_stats, P.REVIEW_LENGTH_STATS_SQL, ["set", "label"]),
    (P.build_word_vocabulary, P.WORD_VOCABULARY_SQL, ["id"]),
    (P.parse_sample_paths, P.PARSE_SAMPLE_PATHS_SQL, ["filepath"]),
    (P.select_examples, P.SELECT_EXAMPLES_SQL, ["filepath"]),
    (P.read_review_lines, P.READ_REVIEW_LINES_SQL, ["filepath", "line_no"]),
    (P.read_review_whole, P.READ_REVIEW_WHOLE_SQL, ["filepath"]),
    (P.read_text_folder, P.READ_TEXT_FOLDER_SQL, ["filepath"]),
    (P.vocabulary_coverage, P.VOCABULARY_COVERAGE_SQL, ["set"]),
    (P.encode_text_ids, P.ENCODE_TEXT_IDS_SQL, ["filepath"]),
    (P.random_split_train_val, P.RANDOM_SPLIT_SQL, ["filepath"]),
    (P.holdout_split_exact, P.HOLDOUT_SPLIT_SQL, ["filepath"]),
    (P.review_split_summary, P.REVIEW_SPLIT_SUMMARY_SQL, ["split"]),
    (P.split_sizes, P.SPLIT_SIZES_SQL, ["subset", "shard"]),
    (P.step_budget, P.STEP_BUDGET_SQL, ["subset"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    expected = duck.execute(sql).fetchdf()
    assert len(expected) > 0
    assert_same_rows(job(spark, sf_dir).toPandas(), expected, key)


def test_split_summary_promises(spark, sf_dir, duck):
    got = {r.split: r for r in P.review_split_summary(spark, sf_dir).collect()}
    sizes = dict(duck.execute(f"WITH {P._REVIEWS} SELECT set, count(*) FROM reviews GROUP BY set").fetchall())
    assert got["test"].n_rows == sizes["test"]
    n = sizes["train"]
    assert got["train"].n_rows + got["val"].n_rows == n
    assert abs(got["val"].n_rows - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    for r in got.values():
        assert r.steps_per_epoch == r.n_rows // 128
    again = {r.split: r.n_rows for r in P.review_split_summary(spark, sf_dir).collect()}
    assert again == {k: v.n_rows for k, v in got.items()}


def test_holdout_is_exact_and_repeatable(spark, sf_dir):
    first = P.holdout_split_exact(spark, sf_dir)
    rows = {r.filepath: r.subset for r in first.collect()}
    n = len(rows)
    assert sum(s == "validation" for s in rows.values()) == n // 5
    second = {r.filepath: r.subset for r in P.holdout_split_exact(spark, sf_dir).collect()}
    assert rows == second


def test_epoch_orders_are_permutations(spark, sf_dir):
    orders = P.shuffle_epoch_order(spark, sf_dir).toPandas()
    for (epoch, subset), g in orders.groupby(["epoch", "subset"]):
        assert sorted(g.position) == list(range(len(g)))
        assert g.filepath.is_unique
    sequences = orders.sort_values("position").groupby(["subset", "epoch"])["filepath"].agg(tuple)
    different = {subset: own.nunique() for subset, own in sequences.groupby(level="subset")}
    n_epochs = orders.epoch.nunique()
    assert n_epochs > 1 and sorted(different.values()) == [1, n_epochs]


def test_split_sizes_deal_batches(spark, sf_dir):
    sizes = P.split_sizes(spark, sf_dir).toPandas()
    for subset, g in sizes.groupby("subset"):
        n = g.n_rows.iloc[0]
        b = math.ceil(n / 32)
        assert sorted(g.n_batches) == sorted([len(range(s, b, 2)) for s in range(2)])
        assert (g.n_rows_padded == g.n_batches * 32).all()


def test_leakage_and_conflicts_on_made_up_files(spark):
    """Made-up review files: the same text in train and test, and under both classes, with edge white space."""
    from datetime import datetime

    from feedwright.operators import reviews as RO

    root = "file:/mnt/corpora/reviews"
    t = datetime(2024, 5, 1)
    rows = [
        (f"{root}/train/pos/1_8.txt", "  great film\n", 12, t),
        (f"{root}/test/pos/1_9.txt", "great film", 10, t),
        (f"{root}/test/neg/2_1.txt", "great film\r\n", 12, t),
        (f"{root}/train/neg/3_2.txt", "Great film", 10, t),
        (f"{root}/train/neg/3_2.txt", "Great film", 10, t),
        (f"{root}/train/pos/4_7.txt", "", 0, t),
        (f"{root}/test/neg/5_3.txt", "", 0, t),
    ]
    files = spark.createDataFrame(rows, "filepath string, content string, size_bytes long, modified timestamp")
    table = RO.review_table(files)
    leak = {r.text: (r.n_train, r.n_test) for r in RO.split_leakage(table).collect()}
    assert leak == {"great film": (1, 2), "": (1, 1)}
    conflicts = {r.text: (r.n_neg, r.n_pos) for r in RO.label_conflicts(table).collect()}
    assert conflicts == {"great film": (1, 2), "": (1, 1)}
    dups = {(r.set, r.text): (r.n_files, r.n_neg, r.n_pos) for r in RO.duplicate_texts(table).collect()}
    assert dups == {("test", "great film"): (2, 1, 1)}
