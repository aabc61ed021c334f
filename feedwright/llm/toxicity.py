"""Toxicity of documents by a chain of linear classifiers.

Categories are predicted one after another.  Each category's logistic model sees
the document's telling words and the probabilities of the categories before it.
For training those come out of fold: from models that have not seen the
document, so that later models learn to trust them as far as they deserve.

The label table marks documents as toxic or not.  Two graded categories are
derived from it: ``marked`` (the text has a word that is typical of toxic texts)
and ``heavy`` (it has three or more).  ``toxic``, the label itself, comes last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.training import Adam, float_rows, fold_of, labelled_sample, sigmoid
from feedwright.llm.words import ALPHANUMERIC, find_words, mixed, slices, text_bytes
from feedwright.session import shared_dir, ship_package

TRAINING_ROWS = 12_000
TERMS = 512
STEMS = (4, 5, 6)  # bytes; languages that inflect spread one insult over many forms
CATEGORIES = ("marked", "heavy", "toxic")
FOLDS = 5


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' words, then their beginnings of each length in ``STEMS``: hashes, and the text that each is in."""
    data, _ = text_bytes(texts)
    lower = np.frombuffer(data.tobytes().lower() + bytes(max(STEMS)), dtype=np.uint8)
    words = find_words(texts, ALPHANUMERIC)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    yield words.hashes, text_of
    stem = np.zeros(len(words.hashes), dtype=np.uint64)
    for i in range(max(STEMS)):
        stem = stem * np.uint64(256) + lower[words.starts + i]
        if i + 1 in STEMS:
            long = words.ends - words.starts > i + 1
            yield mixed(stem[long] + np.uint64(i + 1)), text_of[long]


class Terms:
    """A small set of term hashes that counts their occurrences in texts."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes.astype(np.uint64))
        self.may_hold = np.zeros(1 << 16, dtype=bool)
        self.may_hold[(self.hashes & np.uint64(0xFFFF)).astype(np.int64)] = True

    def counts(self, texts: pa.Array) -> np.ndarray:
        """log(1 + occurrences) of every term in every text."""
        size = len(self.hashes)
        out = np.zeros(len(texts) * size)
        for hashes, text_of in text_terms(texts) if size else ():
            at = np.flatnonzero(self.may_hold[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), size - 1)
            hit = self.hashes[place] == hashes[at]
            out += np.bincount(text_of[at][hit] * size + place[hit], minlength=len(out))
        return np.log1p(out).reshape(len(texts), size)


def _logistic(x: np.ndarray, label: np.ndarray, steps: int = 250) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant."""
    weights = {"w": np.zeros(x.shape[1] + 1)}
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    weights["w"][-1] = np.log(share / (1 - share))
    adam = Adam(weights, 0.05)
    for _ in range(steps):
        off = (_probability(x, weights["w"]) - label) / len(label)
        adam.step({"w": np.append(x.T @ off + 1e-4 * weights["w"][:-1], off.sum())})
    return weights["w"]


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])


class ClassifierChain:
    """Logistic models for categories in a fixed order, each fed with the probabilities of those before it."""

    def __init__(self, categories: tuple[str, ...]) -> None:
        self.categories = categories
        self.models: list[np.ndarray] = []

    def fit(self, x: np.ndarray, labels: dict[str, np.ndarray], folds: int = FOLDS) -> ClassifierChain:
        fold = np.arange(len(x)) % folds
        for category in self.categories:
            label, outside = labels[category], np.zeros(len(x))
            for k in range(folds):
                held = fold == k
                if held.any() and not held.all():
                    outside[held] = _probability(x[held], _logistic(x[~held], label[~held]))
            self.models.append(_logistic(x, label))
            x = np.column_stack([x, outside])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of every category, one column each."""
        first = x.shape[1]
        for model in self.models:
            x = np.column_stack([x, _probability(x, model)])
        return x[:, first:]


class ToxicityModel:
    def __init__(self, terms: Terms, chain: ClassifierChain) -> None:
        self.terms, self.chain = terms, chain

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.chain.predict(self.terms.counts(texts))


def _telling_terms(sample: DataFrame, terms: int) -> np.ndarray:
    """Hashes of the terms whose documents are toxic more often than chance explains, the strongest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                toxic = batch.column(1).slice(a, b - a).to_numpy(zero_copy_only=False)
                for hashes, text_of in text_terms(batch.column(0).slice(a, b - a)):
                    _, first = np.unique(mixed(hashes + text_of.astype(np.uint64)), return_index=True)
                    term, which = np.unique(hashes[first], return_inverse=True)
                    bad = np.bincount(which, weights=toxic[text_of[first]], minlength=len(term))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(term.view(np.int64)), pa.array(np.bincount(which, minlength=len(term))), pa.array(bad)],
                        names=["term", "n", "bad"],
                    )

    base = sample.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:
        return np.zeros(0, dtype=np.uint64)
    excess = (F.col("bad") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    best = (
        sample.select("text", "toxic").mapInArrow(count, "term long, n long, bad double")
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .filter("n >= 5").select("term", excess.alias("excess")).filter("excess > 3")
        .orderBy(F.desc("excess"), "term").limit(terms)
    )
    return np.array([r.term for r in best.collect()], dtype=np.int64).view(np.uint64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, terms: int = TERMS) -> ToxicityModel:
    """Fit on at most ``rows`` documents with a ``toxic`` label of 0 or 1.

    Telling terms are counted by Spark; the driver receives ``terms`` numbers for
    each sampled document.  Without labels of both kinds nothing counts as toxic.
    """
    ship_package(docs.sparkSession)
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    shared_dir(docs.sparkSession)
    sample = labelled_sample(docs, known, rows).checkpoint()
    found = _telling_terms(sample, terms)
    vocabulary, strong = Terms(found), Terms(found[:64])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                texts = batch.column(1).slice(a, b - a)
                x = vocabulary.counts(texts).astype(np.float32)
                kinds = np.expm1(strong.counts(texts)).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([v.tobytes() for v in x]), pa.array(kinds), batch.column(2).slice(a, b - a)],
                    names=["doc_id", "x", "strong", "toxic"],
                )

    chain = ClassifierChain(CATEGORIES)
    got = None
    if len(found):
        kind = docs.schema["doc_id"].dataType.simpleString()
        got = sample.select("doc_id", "text", "toxic").mapInArrow(
            features, f"doc_id {kind}, x binary, strong double, toxic int"
        ).toArrow().sort_by("doc_id")
    if got is None or not len(got):
        chain.models = [np.append(np.zeros(len(vocabulary.hashes) + i), -30.0) for i in range(len(CATEGORIES))]
        return ToxicityModel(vocabulary, chain)
    x = float_rows(got["x"]).reshape(len(got), -1).astype(np.float64)
    toxic, strength = got["toxic"].to_numpy().astype(float), got["strong"].to_numpy().copy()
    del got
    pa.default_memory_pool().release_unused()
    # A word and its beginnings each count, so one word brings up to four terms.
    return ToxicityModel(vocabulary, chain.fit(x, {
        "marked": toxic * (strength > 0), "heavy": toxic * (strength >= 3 * (1 + len(STEMS))), "toxic": toxic,
    }))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability of each category for every document's whole text, one row per input row; null reads as empty."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found = model.scores(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(column.copy()) for column in found.T)],
                    names=["doc_id", *CATEGORIES],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, " + ", ".join(f"{c} double" for c in CATEGORIES))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without a fifth of them that is held out by id.

    ``score`` is the probability that a document is toxic; ``predicted`` is 1 from one half.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold_of("doc_id", 5) == 1
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("marked").alias("marked_score"), F.col("heavy").alias("heavy_score"),
        F.col("toxic").alias("score"), (F.col("toxic") >= 0.5).cast("int").alias("predicted"),
    )
