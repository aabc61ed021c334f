"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the sorted list of the k smallest hashes among a text's shingles of
five words.  Two sketches estimate how much their texts resemble or contain each
other, one sketch estimates how many different shingles its text has, and the
sketch of a whole follows from the sketches of its parts.  All of it is made of
SQL functions over array columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = 128
SHINGLE = 5
BITS = 56


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may read it for every element of another array."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = SHINGLE) -> Column:
    """Hashes from 0 to 2**56 of every run of ``words`` words, lower-cased and parted by white space.

    A shorter text that has words is one shingle; a text without words or null has none.
    """
    clean = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\r\f\v"))
    hashes = F.transform(F.split(clean, "[ \t\n\r\f\x0b]+"), lambda w: F.xxhash64(w))
    run = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - words), lambda i: F.shiftrightunsigned(F.xxhash64(*(h[i + k] for k in range(words))), 64 - BITS)
    )
    some = _let(hashes, lambda h: F.when(F.size(h) >= words, run(h)).otherwise(F.array(F.shiftrightunsigned(F.xxhash64(h), 64 - BITS))))
    return F.when(clean == "", F.array().cast("array<long>")).otherwise(some)


def sketch(text: Column, kept: int = KEPT, words: int = SHINGLE) -> Column:
    """The ``kept`` smallest different shingle hashes of a text, in order."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, words))), 1, kept)


def merged(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, kept)


def merge_sketches(df: DataFrame, group: list[str], column: str = "sketch", kept: int = KEPT) -> DataFrame:
    """One sketch for each group of rows.

    Hashes are made distinct and cut to the smallest ones within every task
    before they move, so a group of any size sends a bounded number.  Groups
    whose texts all lack words get an empty sketch.
    """
    hashes = df.select(*group, F.explode_outer(column).alias("_hash")).distinct()
    smallest = Window.partitionBy(*group).orderBy(F.col("_hash").asc_nulls_last())
    best = hashes.withColumn("_rank", F.row_number().over(smallest)).filter(F.col("_rank") <= kept)
    return best.groupBy(*group).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the two texts' shingles that both have; 1 for two texts without any."""
    both = lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(_let(merged(a, b, kept), both))


def distinct_shingles(a: Column, kept: int = KEPT) -> Column:
    """Estimated number of different shingles; exact below ``kept``."""
    return F.when(F.size(a) < kept, F.size(a).cast("double")).otherwise(
        (kept - 1) * F.lit(float(1 << BITS)) / (F.element_at(a, kept) + 1)
    )


def containment(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the first text's shingles that the second also has; 1 if the first has none."""
    shared = _let(resemblance(a, b, kept), lambda j: j / (1 + j) * (distinct_shingles(a, kept) + distinct_shingles(b, kept)))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, kept)))


def as_text(a: Column) -> Column:
    """A sketch as a string: its hashes of seven bytes each in base 64."""
    digits = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")
    return F.base64(F.unhex(digits))
