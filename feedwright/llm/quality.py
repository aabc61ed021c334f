"""Document quality by attention-based multiple-instance learning.

Labels belong to whole documents, while what spoils a document may be one of its
passages.  Every passage is encoded on its own; a gated attention layer learns
from the document labels alone how much each passage says, and the classifier
scores the attention-weighted mean of the passage encodings.

The network is small and is fitted on a bounded sample of labelled documents;
scoring runs over whole texts on all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.training import Adam, fold_of, labelled_sample, sigmoid
from feedwright.llm.words import SPACED, find_words, mixed, slices, text_bytes
from feedwright.session import ship_package

TRAINING_ROWS = 6000
PASSAGE_WORDS = 80
MOST_PASSAGES = 64  # of a document that the network is fitted on
PAIRS = 64
HIDDEN = 16
FEATURES = 128 + PAIRS + 4


def passage_features(texts: pa.Array, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One row of numbers per passage, and the first passage of each text (one more marks the end).

    A passage is 80 words, the last one fewer.  With ``most``, texts of more passages
    are cut into at most so many longer ones, so every word counts while rows stay few.
    Features: share of each ASCII character, hashed pairs of neighbouring
    characters, word length, repetition of words and size.  An empty text has
    one passage of zeros.
    """
    data, begin = text_bytes(texts)
    words = find_words(texts, SPACED)
    n = np.diff(words.offsets)
    long = np.maximum(PASSAGE_WORDS, -(-n // most) if most else np.zeros_like(n))
    passages = np.maximum(1, -(-n // long))
    at = np.concatenate([[0], np.cumsum(passages)])
    rows = int(at[-1])
    text_of = np.repeat(np.arange(len(texts)), passages)
    nth = np.arange(rows) - at[text_of]
    first = words.offsets[text_of] + nth * long[text_of]

    # A text's bytes fall to its passages in order, white space included.
    from_byte = np.where(nth == 0, begin[text_of], np.append(words.starts, 0)[first])
    chars = np.repeat(np.arange(rows), np.diff(np.append(from_byte, len(data))))
    ascii_only = np.minimum(data, 127)
    single = np.bincount(chars * 128 + ascii_only, minlength=rows * 128).reshape(rows, 128)
    pair = (data[:-1] * np.uint8(31) + data[1:] * np.uint8(17) + (data[:-1] == data[1:]) * np.uint8(7)) % np.uint8(PAIRS)
    double = np.bincount(chars[:-1] * PAIRS + pair, minlength=rows * PAIRS).reshape(rows, PAIRS)
    total = np.maximum(1, np.bincount(chars, minlength=rows))[:, None]

    count = np.diff(np.append(first, len(words.hashes)))
    passage = np.repeat(np.arange(rows), count)
    _, fresh = np.unique(mixed(words.hashes + passage.astype(np.uint64)), return_index=True)
    different = np.bincount(passage[fresh], minlength=rows)
    some = np.maximum(1, count)
    shape = np.stack([different / some, np.minimum(total[:, 0] / some, 40) / 10, np.log1p(count) / 5, count == 0], axis=1)
    return np.concatenate([np.sqrt(single / total), np.sqrt(double / total), shape], axis=1).astype(np.float32), at


class AttentionModel:
    """Passage encoder, gated attention and a logistic head, on standardized features."""

    def __init__(self, features: int = FEATURES, hidden: int = HIDDEN, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        scale = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.weights = {
            "encode": scale(features, hidden), "lift": np.zeros(hidden),
            "tanh": scale(hidden, hidden), "gate": scale(hidden, hidden), "attend": scale(hidden),
            "head": scale(hidden), "bias": np.zeros(1),
        }
        self.mean, self.spread = np.zeros(features), np.ones(features)

    def forward(self, x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        """Score of each document whose passages are rows ``at[i]`` to ``at[i + 1]``, with the steps to it."""
        w = self.weights
        x = np.clip((x - self.mean) / self.spread, -6, 6)
        code = np.tanh(x @ w["encode"] + w["lift"])
        tanh, gate = np.tanh(code @ w["tanh"]), sigmoid(code @ w["gate"])
        pull = (tanh * gate) @ w["attend"]
        doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
        share = np.exp(pull - np.maximum.reduceat(pull, at[:-1])[doc])
        share /= np.add.reduceat(share, at[:-1])[doc]
        whole = np.add.reduceat(share[:, None] * code, at[:-1])
        return {"x": x, "code": code, "tanh": tanh, "gate": gate, "share": share, "doc": doc, "whole": whole,
                "score": sigmoid(whole @ w["head"] + w["bias"])}

    def gradient(self, f: dict[str, np.ndarray], label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, doc, share = self.weights, f["doc"], f["share"]
        off = (f["score"] - label) * weight / len(label)
        d_whole = off[:, None] * w["head"]
        # The softmax passes on how far a passage's code lies from the document's mean along the error.
        d_pull = share * ((f["code"] - f["whole"][doc]) * d_whole[doc]).sum(1)
        d_tanh = d_pull[:, None] * w["attend"] * f["gate"] * (1 - f["tanh"] ** 2)
        d_gate = d_pull[:, None] * w["attend"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        d_code = share[:, None] * d_whole[doc] + d_tanh @ w["tanh"].T + d_gate @ w["gate"].T
        d_in = d_code * (1 - f["code"] ** 2)
        return {
            "encode": f["x"].T @ d_in + 1e-4 * w["encode"], "lift": d_in.sum(0),
            "tanh": f["code"].T @ d_tanh, "gate": f["code"].T @ d_gate,
            "attend": (f["tanh"] * f["gate"]).T @ d_pull,
            "head": f["whole"].T @ off + 1e-4 * w["head"], "bias": np.array([off.sum()]),
        }

    def fit(self, x: np.ndarray, at: np.ndarray, label: np.ndarray, epochs: int = 30, batch: int = 128, seed: int = 7) -> None:
        """Learn from labelled documents; the rarer label counts more, half way to balance."""
        self.mean, self.spread = x.mean(0), x.std(0) + 0.02
        share = np.clip(label.mean(), 0.01, 0.99)
        weight = np.where(label > 0, 1 / share, 1 / (1 - share)) ** 0.5
        weight /= weight.mean()
        steps, draw = Adam(self.weights, 0.005), np.random.default_rng(seed)
        for _ in range(epochs):
            order = draw.permutation(len(label))
            for part in np.array_split(order, max(1, len(order) // batch)):
                rows = np.concatenate([np.arange(at[i], at[i + 1]) for i in part])
                inner = np.concatenate([[0], np.cumsum(at[part + 1] - at[part])])
                steps.step(self.gradient(self.forward(x[rows], inner), label[part], weight[part]))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AttentionModel:
    """Fit on at most ``rows`` documents with a ``quality`` label of 0 or 1.

    Texts are turned into passage features by the tasks that read them; only those
    come to the driver, at most 64 passages for each document.  Without any
    labelled document the model scores everything alike.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                x, at = passage_features(batch.column(0).slice(a, b - a), MOST_PASSAGES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i:j].tobytes() for i, j in zip(at[:-1], at[1:])]), batch.column(1).slice(a, b - a)],
                    names=["passages", "quality"],
                )

    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    sample = labelled_sample(docs, known, rows).select("text", "quality").mapInArrow(encode, "passages binary, quality int").toArrow()
    model = AttentionModel()
    if len(sample):
        bags = [np.frombuffer(p, dtype=np.float32).reshape(-1, FEATURES) for p in sample["passages"].to_pylist()]
        label = sample["quality"].to_numpy().astype(np.float64)
        order = np.lexsort(([b.sum() for b in bags], [len(b) for b in bags], label))  # whatever order the tasks ended in
        bags, label = [bags[i] for i in order], label[order]
        model.fit(np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags]), label)
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Quality from 0 to 1 of every document's whole text: ``doc_id`` and ``score``, one row per input row.

    A null text scores as an empty one.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                scores = model.forward(*passage_features(batch.column(1).slice(a, b - a)))["score"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learned without a third of them that is held out by id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold_of("doc_id", 3) == 1
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
