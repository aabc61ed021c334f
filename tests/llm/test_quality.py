"""Passages of long texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedwright.llm.quality import passage_features


def test_long_texts_have_passages_like_short_ones():
    short = " ".join(f"w{i}" for i in range(80))
    texts = pa.array([short, " ".join([short] * 250), None])
    x, at = passage_features(texts)
    assert at.tolist() == [0, 1, 251, 252]
    assert np.allclose(x[1:251, -2], x[0, -2])  # size
    assert passage_features(texts, 64)[1].tolist() == [0, 1, 65, 66]
