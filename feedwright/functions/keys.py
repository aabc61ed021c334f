"""Repeatable randomness from keyed hashes.

``rand()`` and ``randomSplit`` depend on how rows are laid out in partitions,
so a rerun on another cluster size draws differently.  Here every random draw is
a pure function of a seed, a salt naming the use, and the row's key:

    u(seed, salt, key) = first 13 hex digits of md5("seed:salt:key") / 2**52

which is exact in a double, uniform on [0, 1), and independent across salts.
The same formula is easy to state in SQL, which makes draws checkable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int | str, salt, *keys) -> Column:
    """Uniform draw in [0, 1) determined by (seed, salt, keys); keys must not be NULL."""
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    parts = [F.lit(str(seed)), salt_col] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)


def uniform_int(seed, salt, high: int, *keys) -> Column:
    """Integer draw uniform on 0..high-1."""
    return F.floor(uniform(seed, salt, *keys) * F.lit(high)).cast("int")


def epoch_salt(name: str, epoch_col: str | Column = "epoch") -> Column:
    """Salt ``name:<epoch>`` so each epoch draws afresh."""
    return F.concat(F.lit(name + ":"), _as_col(epoch_col).cast("string"))
