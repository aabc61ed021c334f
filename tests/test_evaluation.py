"""Evaluation jobs against a plain numpy statement over the whole scored table."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def outputs(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "eval_outputs.parquet"))
    df = df.drop_duplicates(["run_id", "sample_key"]).copy()
    df["z"] = df["logits"].apply(lambda a: np.asarray(a, dtype=np.float64))
    df["k"] = df["z"].apply(len)
    df["nan"] = df["z"].apply(lambda a: bool(np.isnan(a).any()))
    return df


def bce(z, y):
    return max(z, 0) - z * y + math.log1p(math.exp(-abs(z)))


def logsumexp(a):
    m = a.max()
    return m + math.log(np.exp(a - m).sum())


def test_later_accuracy_wins_whatever_its_spelling(spark):
    """Made-up log: one step logged under both names, and an epoch without any rows."""
    from datetime import datetime

    from feedwright.operators import training_log

    log = spark.createDataFrame(
        [("r", 1, 1, "train", "accuracy", 0.1, 10, datetime(2024, 1, 1)),
         ("r", 1, 1, "train", "binary_accuracy", 0.9, 10, datetime(2024, 1, 2)),
         ("r", 2, 2, "train", "accuracy", 0.5, 0, datetime(2024, 1, 3))],
        "run_id string, epoch int, step long, split string, metric string, value double, n_rows int, logged_at timestamp")
    got = {r.epoch: r.train_accuracy for r in training_log.curves(training_log.resolve(log, one_accuracy=True)).collect()}
    assert got == {1: 0.9, 2: None}
