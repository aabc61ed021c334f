"""The labelled review corpus: from a file tree to examples, checks and statistics.

The input is a table of files as read (``filepath, content, size_bytes,
modified``) laid out as ``<root>/<set>/<class>/<id>_<rating>.txt``.  Rows with the
same filepath are copies of one file, so every operator first keeps one row per
filepath (a shuffle on filepath; repeated rows collapse map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import paths as P
from feedwright.functions import text as T

LABELLED_CLASSES = {"neg": 0, "pos": 1}
LABELLED_SETS = ("train", "test")

REVIEW_COLUMNS = [
    "sample_id",
    "value",
    "sample_label",
    "filepath",
    "filename",
    "extension",
    "set",
    "label",
]


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per filepath; rows sharing a filepath are copies of one file."""
    return files.dropDuplicates(["filepath"])


def without_texts(files: DataFrame) -> DataFrame:
    """The files with only a mark of what is readable as ``content``.

    For jobs that count, split or order files: texts then stay out of every shuffle.
    """
    return files.select("filepath", F.when(F.col("content").isNotNull(), F.lit(True)).alias("content"))


def with_tree_fields(files: DataFrame) -> DataFrame:
    """Add name, set folder and class folder parsed from the path."""
    path = F.col("filepath")
    return files.withColumns(
        {
            "_name": P.file_name(path),
            "_set": P.segment(path, 3),
            "_class": P.segment(path, 2),
        }
    )


def parse_sample_paths(files: DataFrame) -> DataFrame:
    """filename, extension, sample_id and sample_label of every distinct path."""
    named = distinct_files(files.select("filepath")).withColumn("_name", P.file_name(F.col("filepath")))
    parts = P.parse_sample_name(F.col("_name"))
    return named.select("filepath", *[parts[k].alias(k) for k in ("filename", "extension", "sample_id", "sample_label")])


def _labelled_condition() -> F.Column:
    return (
        F.col("_set").isin(*LABELLED_SETS)
        & F.col("_class").isin(*LABELLED_CLASSES)
        & ~P.is_hidden(F.col("_name"))
    )


def review_table(files: DataFrame) -> DataFrame:
    """The review table: labelled, visible, readable files, one row per filepath."""
    tagged = with_tree_fields(distinct_files(files))
    kept = tagged.where(_labelled_condition() & F.col("content").isNotNull())
    parts = P.parse_sample_name(F.col("_name"))
    return kept.select(
        parts["sample_id"].alias("sample_id"),
        F.col("content").alias("value"),
        parts["sample_label"].alias("sample_label"),
        "filepath",
        parts["filename"].alias("filename"),
        parts["extension"].alias("extension"),
        F.col("_set").alias("set"),
        F.when(F.col("_class") == "pos", 1).otherwise(0).cast("int").alias("label"),
    )


def unreadable_labelled_files(files: DataFrame) -> DataFrame:
    """Labelled, visible files whose content could not be read."""
    tagged = with_tree_fields(distinct_files(files.select("filepath", "content")))
    return tagged.where(_labelled_condition() & F.col("content").isNull()).select(
        "filepath", F.lit("unreadable").alias("reason")
    )


GOOD_NAME = r"^[0-9]+_[0-9]+\.txt$"


def review_quarantine(files: DataFrame) -> DataFrame:
    """Every file that cannot become a clean labelled example, with the first failed rule."""
    per_path = files.groupBy("filepath").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("content").isNull().cast("int")).alias("_null"),
    )
    tagged = with_tree_fields(per_path)
    rating = F.expr("try_cast(get(split(substring_index(_name, '.', 1), '_'), 1) AS DECIMAL(38, 0))")
    reason = (
        F.when(P.is_hidden(F.col("_name")), "hidden")
        .when(F.col("_null") == 1, "unreadable")
        .when(~(F.col("_set").isin(*LABELLED_SETS) & F.col("_class").isin(*LABELLED_CLASSES)), "unlabelled")
        .when(~F.col("_name").rlike(GOOD_NAME), "bad_name")
        .when((F.col("_class") == "neg") & ~rating.between(1, 4), "bad_rating")
        .when((F.col("_class") == "pos") & ~rating.between(7, 10), "bad_rating")
    )
    return tagged.select("filepath", reason.alias("reason"), "copies").where(F.col("reason").isNotNull())


def select_examples(reviews: DataFrame) -> DataFrame:
    """Training-set examples: text, 0/1 class and the integer rating."""
    rating = F.expr("try_cast(sample_label AS INT)")
    whole = F.col("sample_label").rlike(r"^\s*[+-]?[0-9]+\s*$")
    return reviews.where(F.col("set") == "train").select(
        "filepath",
        F.col("value").alias("text"),
        "label",
        F.when(whole, rating).cast("int").alias("rating"),
    )


def preview(reviews: DataFrame, n: int = 5, width: int = 100) -> DataFrame:
    """The first n rows of each set by filepath, texts cut to ``width`` characters.

    The ranking window is per set with a row-number limit, which Spark turns
    into a per-partition top-n before the shuffle, so only n rows per set and
    partition move.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("set").orderBy(F.col("filepath").cast("binary"))
    ranked = reviews.select("set", "filepath", "value", "label").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "set", F.col("rank").cast("int"), "filepath", F.substring("value", 1, width).alias("text"), "label"
    )


def _trimmed_text_counts(reviews: DataFrame, by: str, values: dict) -> DataFrame:
    text = T.strip_ws(F.col("value"))
    # The review table holds one row per filepath, so a plain count is the
    # number of distinct files and combines map-side even for a hot text.
    aggs = [F.count(F.when(F.col(by) == v, F.lit(1))).alias(name) for name, v in values.items()]
    counted = reviews.select(text.alias("text"), by, "filepath").groupBy("text").agg(*aggs)
    cond = None
    for name in values:
        c = F.col(name) > 0
        cond = c if cond is None else cond & c
    return counted.where(cond)


def duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Trimmed texts carried by two or more files of the same set, with how many and which labels.

    Repeated examples weigh twice in training; the groups are counted by
    (set, trimmed text) with map-side partial counts, so one very common text
    costs no more than any other key.
    """
    text = T.strip_ws(F.col("value"))
    groups = reviews.select("set", text.alias("text"), "label").groupBy("set", "text").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("label") == 0, 1)).alias("n_neg"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_pos"),
    )
    return groups.where(F.col("n_files") >= 2)


def split_leakage(reviews: DataFrame) -> DataFrame:
    """Trimmed texts present in both the train and the test set."""
    return _trimmed_text_counts(reviews, "set", {"n_train": "train", "n_test": "test"})


def label_conflicts(reviews: DataFrame) -> DataFrame:
    """Trimmed texts filed under both classes."""
    return _trimmed_text_counts(reviews, "label", {"n_neg": 0, "n_pos": 1})


TRUNCATE_WORDS = 126


def length_stats(reviews: DataFrame) -> DataFrame:
    """Files, bytes and white-space word counts per set and label."""
    words = T.whitespace_word_count(F.col("value"))
    return (
        reviews.select("set", "label", F.octet_length("value").alias("_bytes"), words.alias("_w"))
        .groupBy("set", "label")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("_bytes").cast("long").alias("total_bytes"),
            F.min("_w").cast("int").alias("min_words"),
            F.max("_w").cast("int").alias("max_words"),
            F.avg("_w").alias("avg_words"),
            F.count(F.when(F.col("_w") > TRUNCATE_WORDS, 1)).alias("n_truncated"),
        )
    )


def approx_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile word counts per set and label in one pass.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost is one
    partial aggregation and a small final merge whatever the group sizes.
    """
    words = T.whitespace_word_count(F.col("value"))
    q = F.percentile_approx(F.col("_w"), [0.5, 0.9, 0.99], accuracy)
    return (
        reviews.select("set", "label", words.alias("_w"))
        .groupBy("set", "label")
        .agg(F.count(F.lit(1)).alias("n_files"), q.alias("_q"))
        .select(
            "set",
            "label",
            "n_files",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def lines_of_files(files: DataFrame) -> DataFrame:
    """One row per line of every visible, readable file (line-oriented reading)."""
    visible = with_tree_fields(distinct_files(files)).where(
        ~P.is_hidden(F.col("_name")) & F.col("content").isNotNull()
    )
    return visible.select(
        "filepath", F.posexplode(T.lines(F.col("content"))).alias("_pos", "value")
    ).select("filepath", (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def whole_files(files: DataFrame) -> DataFrame:
    """One row per visible, readable file with uniform line ends and its line count."""
    visible = with_tree_fields(distinct_files(files)).where(
        ~P.is_hidden(F.col("_name")) & F.col("content").isNotNull()
    )
    content = F.col("content")
    return visible.select(
        "filepath",
        T.uniform_line_ends(content).alias("value"),
        F.size(T.lines(content)).cast("int").alias("n_lines"),
        F.octet_length(content).cast("long").alias("size_bytes"),
    )


def text_folder(files: DataFrame) -> DataFrame:
    """Class-per-folder text examples, classes numbered by sorted folder name per set.

    The class list of a set is small (its folder names); it is ranked with a
    window over the distinct (set, class) pairs only and joined back.
    """
    from pyspark.sql import Window

    tagged = with_tree_fields(distinct_files(files)).where(
        F.col("_set").isin(*LABELLED_SETS)
        & F.lower(F.col("_name")).endswith(".txt")
        & F.col("content").isNotNull()
    )
    classes = tagged.select("_set", "_class").distinct()
    w = Window.partitionBy("_set").orderBy(F.col("_class").cast("binary"))
    numbered = classes.withColumn("label", (F.row_number().over(w) - 1).cast("int"))
    return tagged.join(numbered, ["_set", "_class"]).select(
        F.col("_set").alias("set"),
        "filepath",
        F.col("content").alias("text"),
        F.col("_class").alias("class_name"),
        "label",
    )


def loader_parity(table_side: DataFrame, folder_side: DataFrame) -> DataFrame:
    """Compare two multisets of (set, text, label) examples per set.

    Both sides are counted per example, joined on the example, and the excess
    of each side summed per set: a distributed multiset difference.
    """
    t = table_side.groupBy("set", "text", "label").agg(F.count(F.lit(1)).alias("nt"))
    f = folder_side.groupBy("set", "text", "label").agg(F.count(F.lit(1)).alias("nf"))
    j = t.join(f, ["set", "text", "label"], "full_outer").fillna(0, ["nt", "nf"])
    sets = F.array(*[F.lit(s) for s in LABELLED_SETS])
    out = j.groupBy("set").agg(
        F.sum("nt").cast("long").alias("n_table"),
        F.sum("nf").cast("long").alias("n_folder"),
        F.sum(F.greatest(F.col("nt") - F.col("nf"), F.lit(0))).cast("long").alias("only_table"),
        F.sum(F.greatest(F.col("nf") - F.col("nt"), F.lit(0))).cast("long").alias("only_folder"),
    )
    spark = table_side.sparkSession
    all_sets = spark.range(1).select(F.explode(sets).alias("set"))
    out = all_sets.join(out, "set", "left").fillna(0, ["n_table", "n_folder", "only_table", "only_folder"])
    return out.withColumn("match", (F.col("only_table") == 0) & (F.col("only_folder") == 0))
