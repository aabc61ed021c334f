"""Repeatable splits, shuffles, shards and batches of example tables.

Every random choice is a keyed hash of (seed, use, row key), see
:mod:`feedwright.functions.keys`, so membership and order are the same on every
run, cluster size and input order.  Exact-size choices and orders need global
positions, which :func:`feedwright.operators.ranks.rank_rows` computes in
hash-ordered buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.keys import epoch_salt, uniform
from feedwright.operators.ranks import default_buckets, hash_bucket, rank_rows


def random_split(df: DataFrame, key: str, seed: int, val_weight: float = 0.2,
                 names: tuple[str, str] = ("train", "val"), out_col: str = "split") -> DataFrame:
    """Each row independently goes to ``names[1]`` with probability ``val_weight``."""
    u = uniform(seed, "split", key)
    return df.withColumn(out_col, F.when(u < F.lit(val_weight), names[1]).otherwise(names[0]))


def hash_positions(df: DataFrame, key: str, seed, salt, group_cols: list[str] | None = None,
                   position_col: str = "position", count_col: str | None = None) -> DataFrame:
    """0-based positions in the order of a keyed hash, per group (a repeatable shuffle).

    ``salt`` may be a string or a column (for example one salt per epoch).
    """
    spark = df.sparkSession
    n_buckets = default_buckets(spark)
    u = uniform(seed, salt, key)
    tagged = df.withColumn("_u", u)
    bucket = F.floor(F.col("_u") * F.lit(n_buckets)).cast("int")
    out = rank_rows(tagged, [F.col("_u"), F.col(key)], bucket, group_cols, position_col, count_col)
    return out.drop("_u")


def holdout_exact(df: DataFrame, key: str, seed: int, fraction: float = 0.2,
                  names: tuple[str, str] = ("training", "validation"), out_col: str = "subset",
                  group_cols: list[str] | None = None) -> DataFrame:
    """Exactly floor(fraction * n) rows (per group) go to ``names[1]``: the first ones of a hash order."""
    ranked = hash_positions(df, key, seed, "holdout", group_cols, "_pos", "_n")
    held = F.col("_pos") < F.floor(F.col("_n") * F.lit(fraction))
    return ranked.withColumn(out_col, F.when(held, names[1]).otherwise(names[0])).drop("_pos", "_n")


def epochs(df: DataFrame, n_epochs: int) -> DataFrame:
    """One copy of every row per epoch 1..n_epochs."""
    return df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(n_epochs)).cast("array<int>")))


def epoch_orders(df: DataFrame, key: str, subset_col: str, fixed_subsets: list[str], n_epochs: int,
                 seed) -> DataFrame:
    """Positions per (epoch, subset): a fresh hash order each epoch, fixed for ``fixed_subsets``."""
    salt = F.when(F.col(subset_col).isin(*fixed_subsets), F.lit("order:fixed")).otherwise(epoch_salt("order"))
    return hash_positions(epochs(df, n_epochs), key, seed, salt, ["epoch", subset_col])


def batch_groups(positions: DataFrame, group_cols: list[str], batch_col: Column, value_cols: list[str],
                 position_col: str = "position") -> DataFrame:
    """Collect the rows of each batch into arrays in position order, one row per batch.

    A batch is a bounded group (its batch size), so the collect is safe at any scale.
    """
    cols = [F.col(position_col).alias("_p")] + [F.col(c) for c in value_cols]
    grouped = positions.groupBy(*group_cols, batch_col.alias("_batch")).agg(
        F.array_sort(F.collect_list(F.struct(*cols))).alias("_rows")
    )
    return grouped.select(
        *group_cols,
        "_batch",
        F.size("_rows").cast("int").alias("n_rows"),
        *[F.transform("_rows", _field(c)).alias(c) for c in value_cols],
    )


def _field(name: str):
    return lambda r: r[name]


def shard_counts(n_rows: Column, batch: int, shards: int, shard: Column) -> Column:
    """Batches that shard ``shard`` gets when ceil(n/batch) batches are dealt round-robin."""
    n_batches = F.ceil(n_rows / F.lit(batch))
    return F.floor((n_batches - shard + F.lit(shards - 1)) / F.lit(shards)).cast("long")
