"""Training and scoring small models on prepared tables.

Text and grey-image classifiers use Spark ML estimators, which train
data-parallel (gradients are tree-aggregated over partitions).  The softmax
head over image tensors is written out as synchronous data-parallel gradient
descent: every step is one Spark job in which each worker partition returns
the gradient sum of its rows for the current weights, and the driver averages
the sums over the whole global batch and updates one weight matrix, so every
worker sees the same weights at the next step.  The driver only ever holds one
gradient per worker (a fixed number of floats), never rows.
"""

from __future__ import annotations

import json
import time

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from feedwright.session import shared_dir, write_marker

TEXT_WORDS = r"[^\p{L}\p{N}']+"


def text_pipeline(num_features: int = 1 << 18, reg: float = 1.0, max_iter: int = 60) -> Pipeline:
    """Lower-cased words, hashed word presence (binary), L2-regularized logistic regression on ``value``.

    Word presence with strong regularization suits long, noisy reviews better
    than weighted counts, as measured on a holdout of the training files.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="value", outputCol="_words", pattern=TEXT_WORDS, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=num_features, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           maxIter=max_iter, probabilityCol="_prob"),
    ])


def positive_probability(scored: DataFrame) -> DataFrame:
    p1 = vector_to_array("_prob")[1]
    return scored.withColumn("probability", p1).withColumn("predicted", (p1 >= 0.5).cast("int"))


def binary_metrics(scored: DataFrame, name: str) -> DataFrame:
    """Log loss and accuracy of ``probability`` against ``label``."""
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-12)), F.lit(1 - 1e-12))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(
        F.lit(name).alias("split"), F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )


def save_signature(spark, model_path: str, inputs: dict, outputs: dict) -> None:
    write_marker(spark, f"{model_path}/signature.json", json.dumps({"inputs": inputs, "outputs": outputs}))


def read_signature(spark, model_path: str) -> dict:
    text = spark.read.text(f"{model_path}/signature.json", wholetext=True).first()[0]
    return json.loads(text)


def score_with_saved_text_model(spark, model_path: str, rows: DataFrame) -> DataFrame:
    """Apply a saved text model under its declared signature: the input column in, one score out."""
    sig = read_signature(spark, model_path)
    (in_col,) = sig["inputs"]
    model = PipelineModel.load(f"{model_path}/model")
    scored = positive_probability(model.transform(rows.withColumnRenamed(in_col, "value") if in_col != "value" else rows))
    return scored


def mlp_epochs(train: DataFrame, val: DataFrame, layers: list[int], epochs: int, iters_per_epoch: int,
               seed: int = 7):
    """Train a multilayer perceptron epoch by epoch, warm-starting each epoch from the last weights.

    Returns (model, history rows (epoch, train_loss, val_loss, val_accuracy)).
    """
    history, weights, model = [], None, None
    for epoch in range(1, epochs + 1):
        est = MultilayerPerceptronClassifier(layers=layers, maxIter=iters_per_epoch, seed=seed, blockSize=128,
                                             featuresCol="features", labelCol="label", probabilityCol="_prob")
        if weights is not None:
            est.setInitialWeights(weights)
        model = est.fit(train)
        weights = model.weights
        train_loss = float(model.summary().objectiveHistory[-1]) if model.summary().objectiveHistory else None
        v = model.transform(val).select(
            "label", F.col("prediction").cast("int").alias("predicted"),
            F.element_at(vector_to_array("_prob"), F.col("label").cast("int") + 1).alias("_pl"))
        stats = v.agg(F.avg(-F.log(F.greatest(F.col("_pl"), F.lit(1e-12)))).alias("loss"),
                      F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc")).first()
        history.append((epoch, train_loss, stats["loss"], stats["acc"]))
    return model, history


def with_vector(df: DataFrame, array_col: str = "values") -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(array_col)))


def class_scores(scored: DataFrame) -> DataFrame:
    """Predicted class (first index on ties) and its probability from a probability vector."""
    probs = vector_to_array("_prob")
    best = F.array_max(probs)
    return scored.withColumn("probability", best).withColumn(
        "predicted", (F.array_position(probs, best) - 1).cast("int"))


# Synchronous data-parallel softmax head ------------------------------------------

ROWS_AT_ONCE = 256  # rows held as a matrix of doubles
PARTS_PER_WORKER = 8


def _matrices(rows: DataFrame, n_features: int) -> RDD:
    """``values`` and ``label`` as pairs of a matrix, of ``ROWS_AT_ONCE`` rows at most, and its labels.

    Training reads its rows once per step.  As matrices they reach Python as they are
    stored, one at a time, however many rows there are.
    """
    kind = np.float32 if rows.schema["values"].dataType == ArrayType(FloatType()) else np.float64

    def packed(batches):
        for part in (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, len(batch), ROWS_AT_ONCE)):
            x, y = part.column("values").flatten(), part.column("label")
            stored = [c.to_numpy(zero_copy_only=False).astype(t).tobytes() for c, t in ((x, kind), (y, np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in stored], ["x", "y"])

    def opened(row):
        return np.frombuffer(row.x, kind).reshape(-1, n_features), np.frombuffer(row.y, np.int64)

    return rows.select("values", "label").mapInArrow(packed, "x binary, y binary").rdd.map(opened).persist(StorageLevel.MEMORY_AND_DISK)


def _gradient_sums(weights: np.ndarray, n_classes: int):
    """Per partition: [loss sum, hit count, row count, gradient sums of W and b] for the given weights."""
    w = weights

    def grads(batches):
        d = w.shape[0] - 1
        g = np.zeros_like(w)
        loss, hits, n = 0.0, 0, 0
        for pdf in (batch[i:i + ROWS_AT_ONCE] for batch in batches for i in range(0, len(batch), ROWS_AT_ONCE)):
            x = np.stack(pdf["values"].to_numpy()).astype(np.float64)
            y = pdf["label"].to_numpy().astype(np.int64)
            z = x @ w[:d] + w[d]
            z -= z.max(axis=1, keepdims=True)
            e = np.exp(z)
            p = e / e.sum(axis=1, keepdims=True)
            loss += float(-np.log(np.maximum(p[np.arange(len(y)), y], 1e-300)).sum())
            hits += int((p.argmax(axis=1) == y).sum())
            n += len(y)
            p[np.arange(len(y)), y] -= 1.0
            g[:d] += x.T @ p
            g[d] += p.sum(axis=0)
        yield pd.DataFrame({"loss": [loss], "hits": [hits], "n": [n], "grad": [g.reshape(-1).tolist()]})

    return grads


def _sums(matrices: RDD, weights: np.ndarray) -> pd.DataFrame:
    """What ``_gradient_sums`` finds in each partition."""
    sums = _gradient_sums(weights, weights.shape[1])
    parts = matrices.mapPartitions(lambda part: sums(pd.DataFrame({"values": list(x), "label": y}) for x, y in part))
    return pd.concat(parts.collect() or [pd.DataFrame({"loss": [], "hits": [], "n": [], "grad": []})])


def _means(sums: pd.DataFrame) -> tuple[float | None, float | None]:
    """Loss and accuracy."""
    n = int(sums["n"].sum())
    return (float(sums["loss"].sum()) / n, int(sums["hits"].sum()) / n) if n else (None, None)


def train_softmax_head(train: DataFrame, val: DataFrame, n_features: int, n_classes: int, workers: int,
                       epochs: int, steps_per_epoch: int, lr: float = 0.05, l2: float = 1e-4,
                       on_epoch=None) -> tuple[np.ndarray, list]:
    """Full-batch synchronous training of a linear softmax layer over ``workers`` (Adam steps).

    Each worker's share of the batch lies in ``PARTS_PER_WORKER`` partitions.  Each step's
    gradient is the sum over every partition divided by the global batch size, so the
    result does not depend on ``workers`` beyond rounding.
    """
    data = _matrices(train.select("values", "label").repartition(workers * PARTS_PER_WORKER), n_features)
    held = _matrices(val, n_features)
    w = np.zeros((n_features + 1, n_classes))
    m, v = np.zeros_like(w), np.zeros_like(w)
    b1, b2, eps, t = 0.9, 0.999, 1e-8, 0
    history = []
    for epoch in range(1, epochs + 1):
        for _ in range(steps_per_epoch):
            sums = _sums(data, w)
            g = sum((np.asarray(grad) for grad in sums["grad"]), np.zeros(w.size)).reshape(w.shape) / max(int(sums["n"].sum()), 1)
            g[:-1] += l2 * w[:-1]
            t += 1
            m = b1 * m + (1 - b1) * g
            v = b2 * v + (1 - b2) * g * g
            w = w - lr * (m / (1 - b1**t)) / (np.sqrt(v / (1 - b2**t)) + eps)
        history.append((epoch, *_means(_sums(data, w)), *_means(_sums(held, w))))
        if on_epoch:
            on_epoch(epoch, w)
    data.unpersist()
    held.unpersist()
    return w, history


def score_head(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Predicted class (first on ties) and its softmax probability for each row's ``values``."""
    w = weights

    @F.pandas_udf("struct<predicted:int, probability:double>")
    def score(values: pd.Series) -> pd.DataFrame:
        found = [best(values[i:i + ROWS_AT_ONCE]) for i in range(0, len(values), ROWS_AT_ONCE)]
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"predicted": [], "probability": []})

    def best(values: pd.Series) -> pd.DataFrame:
        x = np.stack(values.to_numpy()).astype(np.float64)
        z = x @ w[:-1] + w[-1]
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        k = p.argmax(axis=1)
        return pd.DataFrame({"predicted": k.astype(np.int32), "probability": p[np.arange(len(k)), k]})

    return rows.withColumn("_s", score("values")).select("*", "_s.*").drop("_s")


# Binary head over mini-batches -----------------------------------------------------

POLAR_GROUPS = 32


def word_polarity(train: DataFrame, least: int = 3, weakest: float = 0.2) -> DataFrame:
    """How much more often each word is in positive than in negative texts, as a logarithm.

    Rare words and words without a leaning are left out, so the frequent function
    words never reach a join.
    """
    said = train.select("label", F.explode(F.array_distinct(_words_of("value"))).alias("word"))
    counts = said.groupBy("word").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    positive, every = train.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    leaning = F.log((F.col("pos") + 1) / (positive + 2)) - F.log((F.col("n") - F.col("pos") + 1) / (every - positive + 2))
    return counts.select("word", leaning.alias("polarity")).where(F.abs("polarity") >= weakest)


def _words_of(column: str):
    return F.filter(F.split(F.lower(F.coalesce(column, F.lit(""))), TEXT_WORDS), lambda w: w != "")


def polarity_features(rows: DataFrame, polarity: DataFrame, groups: int = POLAR_GROUPS) -> DataFrame:
    """Add ``values``: the polarity of a text's different words summed up in ``groups`` groups of words, over the root of how many lean."""
    said = rows.select("filepath", F.explode(F.array_distinct(_words_of("value"))).alias("word")).join(polarity, "word")
    group = F.pmod(F.xxhash64("word"), F.lit(groups))
    sums = said.groupBy("filepath").agg(
        F.array(*(F.sum(F.when(group == g, F.col("polarity")).otherwise(0.0)) / F.sqrt(F.count(F.lit(1))) for g in range(groups))).alias("values")
    )
    none = F.array(*[F.lit(0.0)] * groups)
    return rows.drop("value").join(sums, "filepath", "left").withColumn("values", F.coalesce("values", none))


def learning_rate(step: int, steps: int) -> float:
    """Share of the peak rate: up over the first tenth of all steps, then down to zero."""
    warm = steps // 10
    return step / warm if step < warm else 1 - step / steps


def binary_logits(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the head's ``logit``; the last weight is the constant."""
    products = F.zip_with("values", F.array(*(F.lit(float(w)) for w in weights[:-1])), lambda x, w: x * w)
    return rows.withColumn("logit", F.aggregate(products, F.lit(float(weights[-1])), lambda a, b: a + b))


def binary_accuracy(rows: DataFrame, weights: np.ndarray) -> float | None:
    return binary_logits(rows, weights).agg(F.avg(((F.col("logit") > 0) == (F.col("label") == 1)).cast("double"))).first()[0]


STEPS_TOGETHER = 32  # steps whose shares lie in one partition


def _dealt_shares(feed: DataFrame, workers: int, steps: int) -> RDD:
    """Each worker's share of each batch as (step, matrix with a column of ones, labels), some steps of a worker per partition."""
    def share(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("filepath")
        x = np.column_stack([np.stack(rows["values"].to_numpy()), np.ones(len(rows))])
        return pd.DataFrame({"step": rows["step"].iloc[:1], "worker": rows["worker"].iloc[:1], "x": [x.astype(np.float64).tobytes()],
                             "y": [rows["label"].to_numpy().astype(np.float64).tobytes()]})

    def opened(row):
        y = np.frombuffer(row.y)
        return row.step // STEPS_TOGETHER * workers + row.worker, (row.step, np.frombuffer(row.x).reshape(len(y), -1), y)

    shares = feed.groupBy("step", "worker").applyInPandas(share, "step long, worker long, x binary, y binary")
    n_parts = (steps // STEPS_TOGETHER + 1) * workers
    dealt = shares.rdd.map(opened).partitionBy(n_parts, int).values().persist(StorageLevel.MEMORY_AND_DISK)
    shared_dir(feed.sparkSession)
    dealt.checkpoint()  # else every step's job looks through all that the shares were made from
    dealt.count()
    return dealt


def _share_gradient(step: int, w: np.ndarray):
    """(row count, loss sum, gradient sum) of a worker's share of one step."""
    def gradient(shares):
        for at, x, y in shares:
            if at == step:
                z = x @ w
                yield len(y), (np.logaddexp(0, z) - y * z).sum(), x.T @ (1 / (1 + np.exp(-z)) - y)

    return gradient


def train_binary_head(feed: DataFrame, val: DataFrame, steps: int, steps_per_epoch: int, n_features: int,
                      peak: float = 0.1) -> tuple[np.ndarray, list[tuple]]:
    """Train one logit over the global mini-batches of ``feed`` (``step``, ``worker``, ``values``, ``label``).

    Each step every worker returns the gradient sum of its share of the batch, and
    the driver divides their total by the rows of the whole batch, so the number of
    workers changes nothing but rounding.  Shares are dealt out once; a step then is a
    small job on the partitions that hold its own.  Returns the weights and per step
    (step, epoch, rate, train_loss, val_accuracy), the last after whole epochs only.
    """
    workers = 1 + (feed.agg(F.max("worker")).first()[0] or 0)
    dealt = _dealt_shares(feed, workers, steps)
    w = np.zeros(n_features + 1)
    mean, square, history = np.zeros_like(w), np.zeros_like(w), []
    for step in range(steps):
        first = step // STEPS_TOGETHER * workers
        shares = dealt.context.runJob(dealt, _share_gradient(step, w), range(first, first + workers))
        n, rate = max(1, sum(share[0] for share in shares)), learning_rate(step, steps)
        g = np.sum([share[2] for share in shares], axis=0) / n if shares else np.zeros_like(w)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w = w - peak * rate * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-8)
        last = (step + 1) % steps_per_epoch == 0
        loss = float(sum(share[1] for share in shares)) / n
        history.append((step, step // steps_per_epoch + 1, rate, loss, binary_accuracy(val, w) if last else None))
    dealt.unpersist()
    return w, history


def run_folder_name() -> str:
    return time.strftime("run-%Y%m%dT%H%M%SZ", time.gmtime())
