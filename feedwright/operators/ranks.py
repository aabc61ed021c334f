"""Global row positions without funnelling all rows through one task.

``row_number().over(Window.orderBy(...))`` with no partition sends every row to
a single task.  Instead rows are cut into ordered buckets (a bucket column that
never decreases along the order), each bucket is counted, the small table of
counts is turned into running offsets with Spark itself, and every row gets
``offset of its bucket + row_number within its bucket``.  Buckets are sized so
that each fits one task comfortably; the offsets table has one row per (group,
bucket) and is joined back through an ordinary (adaptive) join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwright.functions.keys import uniform
from feedwright.session import shared_dir


def default_buckets(spark: SparkSession) -> int:
    """Bucket count: a few per shuffle partition, so each bucket is a modest task."""
    return max(8, 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def hash_bucket(seed, salt, keys: list, n_buckets: int) -> Column:
    """Bucket of a hash order: floor(u * n) is monotone in u."""
    return F.floor(uniform(seed, salt, *keys) * F.lit(n_buckets)).cast("int")


def quantile_bucket(df: DataFrame, col: str, n_buckets: int) -> Column:
    """Bucket of a numeric column's order from approximate quantile boundaries.

    The boundaries are n_buckets - 1 numbers computed in one pass; the bucket of
    a value is the number of boundaries below it, which never decreases with
    the value, so buckets follow the order whatever the distribution.
    """
    if n_buckets <= 1:
        return F.lit(0)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(col, probs, 1.0 / (10 * n_buckets))
    bounds = sorted(set(b for b in bounds if b is not None))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(col))).cast("int")


def rank_rows(
    df: DataFrame,
    order: list,
    bucket: Column,
    group_cols: list[str] | None = None,
    position_col: str = "position",
    count_col: str | None = None,
) -> DataFrame:
    """Add a 0-based position along ``order`` within each group.

    ``bucket`` must be monotone along ``order`` (rows of a lower bucket come
    first) and ``order`` must be a total order (end it with a unique key).
    With ``count_col`` the group's row count is added too.
    """
    groups = list(group_cols or [])
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.select(
        *groups,
        "_bucket",
        (F.sum("_n").over(running) - F.col("_n")).alias("_offset"),
        *([F.sum("_n").over(Window.partitionBy(*groups)).alias(count_col)] if count_col else []),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = tagged.withColumn("_rn", F.row_number().over(within))
    out = ranked.join(offsets, on=[*groups, "_bucket"], how="inner")
    return out.withColumn(
        position_col, (F.col("_offset") + F.col("_rn") - 1).cast("long")
    ).drop("_bucket", "_rn", "_offset")


def group_quantile_buckets(
    df: DataFrame, group_cols: list[str], col: str, n_buckets: int = 256, accuracy: int = 10000
) -> DataFrame:
    """Add ``_bucket``: the order bucket of ``col`` within each group.

    Boundaries come from one ``percentile_approx`` aggregation per group (a
    mergeable sketch, combined map-side), so a hot group costs no more than a
    partial aggregate.  The boundary table has ``n_buckets - 1`` values per
    group and is joined back by group key; the bucket of a value is the number
    of boundaries strictly below it, so buckets never decrease along ``col``.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(F.col(col), probs, accuracy))).alias("_bounds")
    )
    # A sketch's answer depends on the order rows and partial sketches meet, so
    # two evaluations of the same plan can disagree.  Callers read the buckets
    # more than once; the small boundary table is computed once and kept.
    shared_dir(df.sparkSession)
    bounds = bounds.checkpoint(eager=True)
    joined = df.join(bounds, on=group_cols, how="inner")
    return joined.withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(col))).cast("int")
    ).drop("_bounds")


def exclusive_running_sum(
    df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out_col: str, n_buckets: int = 256
) -> DataFrame:
    """Sum of ``value_col`` over rows of the group with a smaller ``order_col``.

    ``df`` must hold one row per (group, order value).  Rows are cut into order
    buckets per group; bucket totals become offsets through a window over the
    small (group, bucket) table, and the running sum within a bucket is a
    window over that bucket only, so no task holds a whole group.
    """
    tagged = group_quantile_buckets(df, group_cols, order_col, n_buckets)
    totals = tagged.groupBy(*group_cols, "_bucket").agg(F.sum(value_col).alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(*group_cols, "_bucket", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = tagged.withColumn("_in", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    return (
        ranked.join(offsets, on=[*group_cols, "_bucket"], how="inner")
        .withColumn(out_col, F.col("_off") + F.col("_in"))
        .drop("_bucket", "_in", "_off")
    )


def sorted_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                     position_col: str = "position") -> DataFrame:
    """Add a 0-based position along ``order_cols`` within each group, for any orderable keys.

    Rows are range-partitioned and sorted on (group, order) as ``orderBy``
    would, so every task holds a contiguous slice of the order.  The slice
    index and the row's index inside its slice give a per-(group, slice)
    count table, small enough to turn into running offsets with a window,
    which is joined back.  ``order_cols`` must make the order total within a
    group, so positions follow that order on every run and after task retries.
    """
    spark = df.sparkSession
    keys = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(default_buckets(spark), *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_slice", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # Range boundaries come from a sample whose rows depend on input order, so
    # two evaluations may cut slices differently.  The sliced rows are read
    # twice below (counts and join), so they are computed once and kept in the
    # shared checkpoint folder.
    shared_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    slices = tagged.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        *group_cols, "_slice", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(offsets, [*group_cols, "_slice"], "inner")
        .withColumn(position_col, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("long"))
        .drop("_slice", "_local", "_first", "_offset")
    )
