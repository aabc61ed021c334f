"""Numerically safe expressions over stored model logits.

Logits arrive as ``array<float>``: one value for a binary model, several for a
multi-class one.  Everything here is a Spark SQL expression (higher-order
functions over the array), so scoring stays inside whole-stage code generation
and never leaves the JVM.  Logits of +-1000 give finite results; a row with a
NaN logit is detected with :func:`has_nan`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(logits: Column) -> Column:
    return F.transform(logits, lambda z: z.cast("double"))


def has_nan(logits: Column) -> Column:
    return F.exists(logits, lambda z: F.isnan(z))


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)); exp overflows to infinity, which still yields 0 or 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def binary_cross_entropy(z: Column, y: Column) -> Column:
    """max(z, 0) - z*y + ln(1 + exp(-|z|)): cross-entropy from a logit, finite for any z."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def argmax(logits: Column) -> Column:
    """0-based index of the largest value, the first one on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def log_sum_exp(logits: Column) -> Column:
    """ln(sum exp z_i), shifted by the maximum so that large logits stay finite."""
    m = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m))
    return m + F.log(total)


def softmax(logits: Column) -> Column:
    """exp(z_i - max z) / sum_j exp(z_j - max z)."""
    m = F.array_max(logits)
    shifted = F.transform(logits, lambda z: F.exp(z - m))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(shifted, lambda e: e / total)


def nll_at(logits: Column, label: Column) -> Column:
    """Minus the log-softmax at a 0-based label."""
    return log_sum_exp(logits) - F.get(logits, label)
