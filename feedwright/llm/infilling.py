"""Rearranging documents so that a model learns to fill in what is missing between two parts.

A text is cut at two places into a prefix, a middle and a suffix, and the middle
moves to the end.  Cuts fall between units: runs of letters, or single other
characters.  One match of a repeated group covers the whole text, and the regex
library keeps the end of every repetition, so the number of units and both cuts
are read off one list.  Texts stay in the JVM, which needs only the cuts to put
the parts together.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.session import ship_package

UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
LETTERS = regex.compile(r"[A-Za-z]*+")
AT_ONCE = 1 << 20  # characters; the library refuses to keep some millions of repetitions of one group

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
CUTS = T.StructType().add("n", T.LongType()).add("first", T.IntegerType()).add("last", T.IntegerType())


def unit_ends(text: str) -> list[int]:
    """Where each unit of a text ends.  Texts over a million characters are matched in parts that end with a unit."""
    ends, at = [], 0
    while at < len(text):
        to = LETTERS.match(text, min(at + AT_ONCE, len(text))).end()
        ends += UNITS.fullmatch(text, at, to).ends(1)
        at = to
    return ends


@F.arrow_udf(CUTS)
def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Number of units, and the characters before the first and before the last cut that two random numbers choose."""
    found = []
    for value, *draws in zip(text, one.to_pylist(), two.to_pylist()):
        ends = unit_ends(value.as_py())
        first, last = sorted(d % (len(ends) + 1) for d in draws)
        found.append((len(ends), ends[first - 1] if first else 0, ends[last - 1] if last else 0))
    n, first, last = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["n", "first", "last"])


def _draw(seed: int, i: int) -> Column:
    """The ``i``-th random number below 2**32 that seed and document id determine."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substr(digest, F.lit(8 * i + 1), F.lit(8)), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Rearrange every document's whole text.

    ``plain`` percent of the documents stay as they are, and so do empty texts and
    texts that hold one of the marks.  Of the others, ``suffix_first`` percent start
    with the suffix (``spm``), the rest with the prefix (``psm``).  Seed and id alone
    decide, so rows with equal ids are treated alike.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` (units), ``form`` (``plain``,
    ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``.  A null text reads as empty, a null id as an empty one.
    """
    ship_package(docs.sparkSession)
    text, first, last = F.col("text"), F.col("cut.first"), F.col("cut.last")
    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("cut", _cuts("text", _draw(seed, 0), _draw(seed, 1)))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (_draw(seed, 2) % 100 >= 100 - plain), "plain")
        .when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    )
    before = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), first))
    after = F.concat(F.lit(SUFFIX), F.substr(text, last + 1))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, first + 1, last - first))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "cut.n", "form",
        F.when(moved, first.cast("long")).alias("prefix_chars"),
        F.when(moved, (last - first).cast("long")).alias("middle_chars"),
        F.when(~moved, text).when(F.col("form") == "psm", F.concat(before, after, middle)).otherwise(F.concat(after, before, middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given.  Marks in the output are its own, as no rearranged text holds any."""
    parts = F.split(output, ANY_MARK)
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, three, two)).otherwise(F.concat(two, three, one))


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the output and of the text rebuilt from it."""
    done = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
