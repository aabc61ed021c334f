"""Training logs: resolving repeated and redone steps, learning curves and run summaries.

A run that stops and restarts logs the steps of the redone epoch again with
later ``logged_at`` and new values; rows may also arrive late or twice.  The
resolved view keeps, per (run_id, epoch, step, split, metric), the row with the
latest ``logged_at`` (the larger value on equal times).  Resolution is one
grouped ``max`` of a struct ordered (logged_at, value, n_rows): associative and
commutative, so it merges batches in any order and is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["run_id", "epoch", "step", "split", "metric"]
ACCURACY_NAMES = ("binary_accuracy", "accuracy")


def normalized_metric(col: str = "metric") -> F.Column:
    """Metric name trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def metric_kind(name: F.Column) -> F.Column:
    """'accuracy' for both accuracy spellings, otherwise the name itself."""
    return F.when(name.isin(*ACCURACY_NAMES), F.lit("accuracy")).otherwise(name)


def upsert_rows(log: DataFrame, one_accuracy: bool = False) -> DataFrame:
    """Rows in the shape of the resolved table: one per raw row, with its logged time as a set.

    With ``one_accuracy`` both spellings of accuracy are one metric, so the later of the two wins.
    """
    name = normalized_metric()
    return log.select(
        "run_id",
        "epoch",
        "step",
        "split",
        (metric_kind(name) if one_accuracy else name).alias("metric"),
        F.struct("logged_at", "value", "n_rows").alias("_latest"),
        F.array("logged_at").alias("_seen"),
    )


def merge_resolved(rows: DataFrame) -> DataFrame:
    """Collapse rows of the resolved shape (raw rows or earlier resolved rows) per key.

    The latest (logged_at, value, n_rows) wins; the set of logged times seen is
    unioned, so merging a batch twice or in another order changes nothing.
    """
    merged = rows.groupBy(*KEY).agg(
        F.max("_latest").alias("_latest"),
        F.array_distinct(F.flatten(F.collect_set("_seen"))).alias("_seen"),
    )
    return merged


def resolved_view(state: DataFrame) -> DataFrame:
    """Public columns of the resolved table."""
    return state.select(
        *KEY,
        F.col("_latest.value").alias("value"),
        F.col("_latest.n_rows").alias("n_rows"),
        F.col("_latest.logged_at").alias("logged_at"),
        F.size("_seen").cast("int").alias("attempts"),
    )


def resolve(log: DataFrame, one_accuracy: bool = False) -> DataFrame:
    """Resolved metrics of a whole log: one row per key, latest wins, with attempts."""
    return resolved_view(merge_resolved(upsert_rows(log, one_accuracy)))


def _with_kind(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("kind", metric_kind(F.col("metric")))


def curves(resolved: DataFrame) -> DataFrame:
    """Per run and epoch: n_rows-weighted train loss and accuracy, and the epoch's val values."""
    r = _with_kind(resolved)
    usable = ~F.isnan("value") & F.col("n_rows").isNotNull()
    is_train = F.col("split") == "train"

    def wmean(kind: str) -> F.Column:
        sel = is_train & (F.col("kind") == kind) & usable
        num = F.sum(F.when(sel, F.col("value") * F.col("n_rows")))
        den = F.sum(F.when(sel, F.col("n_rows")))
        return F.try_divide(num, den)

    def val_last(kind: str) -> F.Column:
        sel = (F.col("split") == "val") & (F.col("kind") == kind)
        v = F.max_by(F.when(sel, F.col("value")), F.when(sel, F.col("step")))
        return F.when(~F.isnan(v), v)

    loss_rows = F.sum(F.when(is_train & (F.col("kind") == "loss") & usable, F.col("n_rows")))
    return r.groupBy("run_id", "epoch").agg(
        wmean("loss").alias("train_loss"),
        wmean("accuracy").alias("train_accuracy"),
        loss_rows.cast("long").alias("train_rows"),
        val_last("loss").alias("val_loss"),
        val_last("accuracy").alias("val_accuracy"),
    ).select("run_id", F.col("epoch").cast("int"), "train_loss", "train_accuracy", "train_rows", "val_loss", "val_accuracy")


def run_summary(log: DataFrame) -> DataFrame:
    """Task, length, final and best validation results, time span and redone epochs per run."""
    raw = log.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.max((normalized_metric() == "binary_accuracy").cast("int")).alias("_binary"),
    )
    resolved = resolve(log, one_accuracy=True)
    shape = resolved.groupBy("run_id").agg(
        F.max("epoch").cast("int").alias("n_epochs"),
        F.max("step").cast("long").alias("last_step"),
    )
    restarted = (
        resolved.where(F.col("attempts") >= 2)
        .groupBy("run_id")
        .agg(F.countDistinct("epoch").cast("int").alias("restarted_epochs"))
    )
    val_epochs = _with_kind(resolved).where(F.col("split") == "val").groupBy("run_id").agg(
        F.max("epoch").alias("_final_epoch")
    )
    c = curves(resolved)
    final = c.join(val_epochs, "run_id").where(F.col("epoch") == F.col("_final_epoch")).select(
        "run_id", F.col("val_loss").alias("final_val_loss"), F.col("val_accuracy").alias("final_val_accuracy")
    )
    best_w = Window.partitionBy("run_id").orderBy(F.col("val_accuracy").desc(), F.col("epoch").asc())
    best = (
        c.where(F.col("val_accuracy").isNotNull())
        .withColumn("_r", F.row_number().over(best_w))
        .where("_r = 1")
        .select("run_id", F.col("epoch").alias("best_val_epoch"), F.col("val_accuracy").alias("best_val_accuracy"))
    )
    out = (
        raw.join(shape, "run_id", "left")
        .join(final, "run_id", "left")
        .join(best, "run_id", "left")
        .join(restarted, "run_id", "left")
    )
    return out.select(
        "run_id",
        F.when(F.col("_binary") == 1, "binary").otherwise("multiclass").alias("task"),
        "n_epochs",
        "last_step",
        "final_val_loss",
        "final_val_accuracy",
        F.col("best_val_epoch").cast("int"),
        "best_val_accuracy",
        "started_at",
        "ended_at",
        F.coalesce("restarted_epochs", F.lit(0)).cast("int").alias("restarted_epochs"),
    )


HOUR_US = 3_600_000_000


def throughput(log: DataFrame) -> DataFrame:
    """Speed of every run's epochs: steps, rows, seconds, rows per second and the longest pause between steps.

    A step counts at its latest log time, with the most rows logged then.  Pauses are
    taken within each hour first and then between hours, so a long epoch spreads over many tasks.
    """
    steps = log.where("split = 'train'").groupBy("run_id", "epoch", "step").agg(
        F.max(F.struct(F.unix_micros("logged_at").alias("at"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n"))).alias("last")
    ).select("run_id", "epoch", "step", "last.at", "last.n", F.floor(F.col("last.at") / HOUR_US).alias("hour"))
    in_hour = Window.partitionBy("run_id", "epoch", "hour").orderBy("at", "step")
    hours = steps.withColumn("pause", F.col("at") - F.lag("at").over(in_hour)).groupBy("run_id", "epoch", "hour").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("n").alias("rows"), F.min(F.struct("at", "step", "n")).alias("first"),
        F.max("at").alias("to"), F.max("pause").alias("pause"),
    )
    before = F.lag("to").over(Window.partitionBy("run_id", "epoch").orderBy("hour"))
    epochs = hours.withColumn("pause", F.greatest("pause", F.col("first.at") - before)).groupBy("run_id", "epoch").agg(
        F.sum("steps").alias("n_steps"), F.sum("rows").alias("n_rows"), F.min("first").alias("first"),
        F.max("to").alias("to"), F.max("pause").alias("pause"),
    )
    seconds = (F.col("to") - F.col("first.at")) / 1e6
    return epochs.select(
        "run_id", "epoch", "n_steps", "n_rows", seconds.alias("seconds"),
        F.try_divide(F.col("n_rows") - F.col("first.n"), seconds).alias("rows_per_second"),
        (F.col("pause") / 1e6).alias("longest_pause"),
    )
