"""Keeping the documents that a judgement of their texts accepts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.llm.words import slices
from feedwright.session import ship_package


def accepted(docs: DataFrame, accepts: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` is accepted.

    ``accepts`` gets some texts at a time and returns a boolean for each.  Rows are
    judged where they are read, so nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            good = [accepts(texts.slice(a, b - a)) for a, b in slices(texts)]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)
