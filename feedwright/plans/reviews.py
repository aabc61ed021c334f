"""Jobs over the labelled review file tree (table ``review_files`` of a data folder).

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that publish
tables or files write them under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import reviews as R
from feedwright.operators import splits as S
from feedwright.session import delete_own_path, scratch_path, shared_dir
from feedwright.sources.compaction import compact_table, read_compacted
from feedwright.sources.tables import publish_table, read_table

DATABASE = "feedwright"
SPLIT_SEED = 12345
HOLDOUT_SEED = 42
BATCH_PER_WORKER = 64
WORKERS = 2
FOLDER_BATCH = 32
FOLDER_SHARDS = 2


def review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_files")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_table(review_files(spark, data_dir))


def listed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the review table without their texts."""
    return R.review_table(R.without_texts(review_files(spark, data_dir))).drop("value")


def _with_texts(spark: SparkSession, data_dir: str, placed: DataFrame) -> DataFrame:
    """Add the texts of files that already have their places, so that each moves once for every written copy."""
    texts = R.distinct_files(review_files(spark, data_dir).select("filepath", F.col("content").alias("texts")))
    return placed.join(texts, "filepath")


def table_location(spark: SparkSession, table: str) -> str:
    return f"{shared_dir(spark)}/tables/{table}"


def ingest_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review table, set unreadable files aside, then compact the table."""
    files = review_files(spark, data_dir)
    R.unreadable_labelled_files(files).write.mode("overwrite").parquet(
        table_location(spark, "review_unreadable")
    )
    table = f"{DATABASE}.reviews"
    publish_table(R.review_table(files), table, table_location(spark, "reviews"))
    old = compact_table(spark, table)
    if old != spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()[1]:
        delete_own_path(spark, old)
    return spark.table(table)


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected files with their reason; written next to the tables for follow-up."""
    out = R.review_quarantine(review_files(spark, data_dir))
    path = table_location(spark, "review_quarantine")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and steps per epoch of the test set and the 80/20 train/val split."""
    rows = listed_reviews(spark, data_dir).select("filepath", "set", "label")
    split = S.random_split(rows, "filepath", SPLIT_SEED)
    split_col = F.when(F.col("set") == "test", F.lit("test")).otherwise(F.col("split"))
    per = split.groupBy(split_col.alias("split")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("long").alias("n_pos")
    )
    return per.select(
        "split",
        "n_rows",
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.floor(F.col("n_rows") / F.lit(BATCH_PER_WORKER * WORKERS)).cast("long").alias("steps_per_epoch"),
    )


def parse_sample_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_sample_paths(review_files(spark, data_dir))


def select_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.select_examples(reviews(spark, data_dir))


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lines_of_files(review_files(spark, data_dir))


def read_review_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.whole_files(review_files(spark, data_dir))


def read_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.text_folder(review_files(spark, data_dir))


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview(reviews(spark, data_dir))


def review_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.split_leakage(reviews(spark, data_dir))


def review_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_texts(reviews(spark, data_dir))


def review_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_conflicts(reviews(spark, data_dir))


def review_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.length_stats(reviews(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_length_quantiles(reviews(spark, data_dir))


def loader_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    table_side = reviews(spark, data_dir).select("set", F.col("value").alias("text"), "label")
    folder_side = R.text_folder(review_files(spark, data_dir)).select("set", "text", "label")
    return R.loader_parity(table_side, folder_side)


def random_split_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = listed_reviews(spark, data_dir).where(F.col("set") == "train").select("filepath")
    return S.random_split(ex, "filepath", SPLIT_SEED)


def holdout_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = listed_reviews(spark, data_dir).where(F.col("set") == "train").select("filepath")
    return S.holdout_exact(ex, "filepath", HOLDOUT_SEED)


def shuffle_epoch_order(spark: SparkSession, data_dir: str, n_epochs: int = 3, seed: int = 0) -> DataFrame:
    ex = holdout_split_exact(spark, data_dir)
    ordered = S.epoch_orders(ex, "filepath", "subset", ["validation"], n_epochs, seed)
    return ordered.select("epoch", "subset", "filepath", "position")


def listed_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder-loader examples, without texts, with subset training / validation (exact 20%, seed 42) / test."""
    files = R.text_folder(R.without_texts(review_files(spark, data_dir))).drop("text")
    train = S.holdout_exact(files.where(F.col("set") == "train"), "filepath", HOLDOUT_SEED)
    test = files.where(F.col("set") == "test").withColumn("subset", F.lit("test"))
    return train.unionByName(test)


def folder_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples of every subset with their texts."""
    return _with_texts(spark, data_dir, listed_subsets(spark, data_dir)).withColumnRenamed("texts", "text")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    sizes = listed_subsets(spark, data_dir).groupBy("subset").agg(F.count(F.lit(1)).alias("n_rows"))
    shards = sizes.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(FOLDER_SHARDS - 1))))
    n_batches = S.shard_counts(F.col("n_rows"), FOLDER_BATCH, FOLDER_SHARDS, F.col("shard"))
    return shards.select(
        "subset",
        F.col("shard").cast("int"),
        "n_rows",
        n_batches.alias("n_batches"),
        (n_batches * F.lit(FOLDER_BATCH)).cast("long").alias("n_rows_padded"),
    )


def step_budget(spark: SparkSession, data_dir: str, epochs: int = 5, base_lr: float = 3e-5) -> DataFrame:
    sizes = split_sizes(spark, data_dir).where("shard = 0").select("subset", "n_rows")
    global_batch = BATCH_PER_WORKER * WORKERS
    steps = F.floor(F.col("n_rows") / F.lit(global_batch)).cast("long")
    return sizes.select(
        "subset",
        "n_rows",
        F.lit(global_batch).cast("int").alias("global_batch"),
        steps.alias("steps_per_epoch"),
        (steps * F.lit(epochs)).cast("long").alias("total_steps"),
        F.floor(steps * F.lit(epochs) / F.lit(10)).cast("long").alias("warmup_steps"),
        F.lit(base_lr * WORKERS).cast("double").alias("learning_rate"),
    )


def repartition_for_workers(spark: SparkSession, data_dir: str, per_worker: int = 4) -> DataFrame:
    """Deal examples to workers x per_worker partitions by position in a hash order."""
    n = WORKERS * per_worker
    ex = select_examples(spark, data_dir).select("filepath", "text", "label")
    ranked = S.hash_positions(ex, "filepath", SPLIT_SEED, "deal")
    dealt = ranked.withColumn("partition", (F.col("position") % F.lit(n)).cast("int"))
    spread = dealt.repartitionById(n, "partition")
    placed = spread.select(F.spark_partition_id().alias("partition"))
    return placed.groupBy("partition").agg(F.count(F.lit(1)).alias("n_rows"))


def materialize_training_cache(spark: SparkSession, data_dir: str, shards: int = 2) -> DataFrame:
    """Write (value, label) per set and shard, with a row-count file beside the data."""
    rows = listed_reviews(spark, data_dir).select("filepath", "set", "label")
    ranked = S.hash_positions(rows, "filepath", SPLIT_SEED, "cache", ["set"])
    dealt = ranked.withColumn("shard", (F.col("position") % F.lit(shards)).cast("int"))
    path = scratch_path(spark, "training-cache")
    frozen = _with_texts(spark, data_dir, dealt).select("set", "shard", "position", F.col("texts").alias("value"), "label")
    frozen.write.partitionBy("set", "shard").parquet(path)
    written = spark.read.schema(frozen.schema).parquet(path)
    counts = written.groupBy("set", "shard").agg(F.count(F.lit(1)).alias("n_rows"))
    counts.coalesce(1).write.json(path + "/_row_counts")
    return spark.read.schema("set string, shard int, n_rows bigint").json(path + "/_row_counts")


def write_table_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a first version with an extra column, then overwrite with the full table."""
    table = f"{DATABASE}.reviews_versioned"
    location = table_location(spark, "reviews_versioned")
    full = reviews(spark, data_dir)
    files = review_files(spark, data_dir).select("filepath", "modified").dropDuplicates(["filepath"])
    v1 = (
        full.join(files, "filepath")
        .where(F.col("modified") < F.lit("2024-07-01 00:00:00+00:00").cast("timestamp"))
        .drop("modified", "extension")
        .withColumn("origin", F.lit("v1"))
    )
    publish_table(v1, table, location)
    return publish_table(full, table, location)


def compact_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_compacted(spark, f"{data_dir.rstrip('/')}/review_files.parquet")


def _write_with_counts(df: DataFrame, partition_cols: list[str], count_cols: list[str], name: str) -> str:
    """Write batches partitioned by ``partition_cols`` and store beside them how many rows they hold."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.partitionBy(*partition_cols).parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    written.groupBy(*count_cols).agg(F.sum("n_rows").alias("n_rows")).coalesce(1).write.json(path + "/_row_counts")
    return path


def table_training_feed(spark: SparkSession, data_dir: str, epochs: int = 5) -> DataFrame:
    """Per split, epoch and worker: full batches of 64 examples, frozen as files trainers read.

    Every epoch of a split is a hash order of its rows (fresh per epoch for
    train, fixed for val); position p goes to step p div 128 and worker
    (p mod 128) div 64, and the n mod 128 rows at the end sit the epoch out.
    """
    global_batch = BATCH_PER_WORKER * WORKERS
    rows = listed_reviews(spark, data_dir).where(F.col("set") == "train").select("filepath", "label")
    split = S.random_split(rows, "filepath", SPLIT_SEED)
    salt = F.when(F.col("split") == "val", F.lit("feed:fixed")).otherwise(F.concat(F.lit("feed:"), F.col("epoch").cast("string")))
    ranked = S.hash_positions(S.epochs(split, epochs), "filepath", SPLIT_SEED, salt, ["split", "epoch"], "position", "_n")
    used = ranked.where(F.col("position") < F.floor(F.col("_n") / F.lit(global_batch)) * F.lit(global_batch))
    placed = used.select(
        "split",
        "epoch",
        (F.floor(F.col("position") % F.lit(global_batch) / F.lit(BATCH_PER_WORKER))).cast("int").alias("worker"),
        F.floor(F.col("position") / F.lit(global_batch)).cast("int").alias("_step"),
        "position",
        "filepath",
        F.col("label").alias("labels"),
    )
    batches = S.batch_groups(_with_texts(spark, data_dir, placed), ["split", "epoch", "worker"], F.col("_step"), ["texts", "labels"])
    feed = batches.select("split", "epoch", "worker", F.col("_batch").cast("int").alias("step"), "n_rows", "texts", "labels")
    path = _write_with_counts(feed, ["split", "worker"], ["split", "epoch"], "table-feed")
    return spark.read.schema(feed.schema).parquet(path).select("split", "epoch", "worker", "step", "n_rows", "texts", "labels")


def folder_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 32 per subset in a repeatable order, batch i dealt to shard i mod 2."""
    subsets = listed_subsets(spark, data_dir)
    ranked = S.hash_positions(subsets, "filepath", HOLDOUT_SEED, "batches", ["subset"])
    placed = ranked.select(
        "subset",
        F.floor(F.col("position") / F.lit(FOLDER_BATCH)).cast("int").alias("_b"),
        "position",
        "filepath",
        F.col("label").alias("labels"),
    )
    batches = S.batch_groups(_with_texts(spark, data_dir, placed), ["subset"], F.col("_b"), ["texts", "labels"])
    return batches.select(
        "subset",
        F.col("_batch").cast("int").alias("batch_index"),
        (F.col("_batch") % F.lit(FOLDER_SHARDS)).cast("int").alias("shard"),
        "n_rows",
        "texts",
        "labels",
    )


VOCABULARY_SIZE = 20000


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    from feedwright.operators import vocabulary as V

    return V.build_vocabulary(reviews(spark, data_dir).where(F.col("set") == "train"), VOCABULARY_SIZE)


def build_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_vocabulary(spark, data_dir)


def encode_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from feedwright.operators import vocabulary as V

    vocab = word_vocabulary(spark, data_dir)
    return V.encode(reviews(spark, data_dir).where(F.col("set") == "test"), vocab)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    from feedwright.operators import vocabulary as V

    return V.coverage(reviews(spark, data_dir), word_vocabulary(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_REVIEWS = """
files AS (SELECT DISTINCT ON (filepath) * FROM review_files),
parts AS (
  SELECT *, string_split(filepath, '/')[-1] AS name, string_split(filepath, '/')[-2] AS cls,
         string_split(filepath, '/')[-3] AS st
  FROM files),
reviews AS (
  SELECT split_part(split_part(name, '.', 1), '_', 1) AS sample_id, content AS value,
         CASE WHEN len(string_split(split_part(name, '.', 1), '_')) >= 2
              THEN string_split(split_part(name, '.', 1), '_')[2] END AS sample_label,
         filepath, split_part(name, '.', 1) AS filename,
         CASE WHEN len(string_split(name, '.')) >= 2 THEN string_split(name, '.')[2] END AS extension,
         st AS set, CASE cls WHEN 'neg' THEN 0 ELSE 1 END AS label
  FROM parts
  WHERE st IN ('train', 'test') AND cls IN ('neg', 'pos') AND content IS NOT NULL
    AND NOT (starts_with(name, '.') OR starts_with(name, '_')))"""

INGEST_REVIEWS_SQL = f"WITH {_REVIEWS}\nSELECT * FROM reviews\n"

REVIEW_QUARANTINE_SQL = """
WITH files AS (SELECT filepath, count(*) AS copies, any_value(content) AS content FROM review_files GROUP BY filepath),
parts AS (
  SELECT *, string_split(filepath, '/')[-1] AS name, string_split(filepath, '/')[-2] AS cls,
         string_split(filepath, '/')[-3] AS st
  FROM files),
checked AS (
  SELECT filepath, copies, CASE
      WHEN starts_with(name, '.') OR starts_with(name, '_') THEN 'hidden'
      WHEN content IS NULL THEN 'unreadable'
      WHEN cls NOT IN ('neg', 'pos') OR st NOT IN ('train', 'test') THEN 'unlabelled'
      WHEN NOT regexp_full_match(name, '[0-9]+_[0-9]+\\.txt') THEN 'bad_name'
      WHEN (cls = 'neg' AND NOT TRY_CAST(regexp_extract(name, '_([0-9]+)\\.', 1) AS BIGINT) BETWEEN 1 AND 4)
        OR (cls = 'pos' AND NOT TRY_CAST(regexp_extract(name, '_([0-9]+)\\.', 1) AS BIGINT) BETWEEN 7 AND 10) THEN 'bad_rating'
    END AS reason
  FROM parts)
SELECT filepath, reason, copies FROM checked WHERE reason IS NOT NULL
"""

REVIEW_LENGTH_STATS_SQL = f"""
WITH {_REVIEWS},
words AS (SELECT set, label, octet_length(encode(value)) AS n_bytes, len(regexp_extract_all(value, '\\S+')) AS n_words FROM reviews)
SELECT set, label, count(*) AS n_files, sum(n_bytes) AS total_bytes, CAST(min(n_words) AS INTEGER) AS min_words,
       CAST(max(n_words) AS INTEGER) AS max_words, avg(n_words) AS avg_words,
       count(*) FILTER (WHERE n_words > 126) AS n_truncated
FROM words GROUP BY set, label
"""

WORD_VOCABULARY_SQL = f"""
WITH {_REVIEWS},
words AS (
  SELECT unnest(regexp_extract_all(replace(lower(value), '<br />', ' '), '[\\p{{L}}\\p{{N}}'']+')) AS token
  FROM reviews WHERE set = 'train'),
counted AS (SELECT token, count(*) AS count FROM words GROUP BY token),
ranked AS (SELECT token, count, row_number() OVER (ORDER BY count DESC, token) AS r FROM counted)
SELECT token, CAST(r + 3 AS INTEGER) AS id, count FROM ranked WHERE r <= 20000
UNION ALL
SELECT * FROM (VALUES ('[PAD]', 0, NULL), ('[UNK]', 1, NULL), ('[CLS]', 2, NULL), ('[SEP]', 3, NULL)) AS s(token, id, count)
"""

_NAMES = """
names AS (SELECT DISTINCT ON (filepath) filepath, content, string_split(filepath, '/')[-1] AS name,
                 string_split(filepath, '/')[-2] AS cls, string_split(filepath, '/')[-3] AS st
          FROM review_files)"""

_WORDS = "regexp_extract_all(replace(lower(value), '<br />', ' '), '[\\p{L}\\p{N}'']+')"

PARSE_SAMPLE_PATHS_SQL = f"""
WITH {_NAMES}
SELECT filepath, split_part(name, '.', 1) AS filename,
       CASE WHEN contains(name, '.') THEN split_part(name, '.', 2) END AS extension,
       split_part(split_part(name, '.', 1), '_', 1) AS sample_id,
       CASE WHEN contains(split_part(name, '.', 1), '_') THEN split_part(split_part(name, '.', 1), '_', 2) END AS sample_label
FROM names
"""

SELECT_EXAMPLES_SQL = f"""
WITH {_REVIEWS}
SELECT filepath, value AS text, label,
       CASE WHEN regexp_full_match(sample_label, '[0-9]+') THEN TRY_CAST(sample_label AS INTEGER) END AS rating
FROM reviews WHERE set = 'train'
"""

READ_REVIEW_LINES_SQL = f"""
WITH {_NAMES},
readable AS (SELECT filepath, content FROM names WHERE content IS NOT NULL AND content <> ''
             AND NOT (starts_with(name, '.') OR starts_with(name, '_'))),
parts AS (SELECT filepath, string_split_regex(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS lines
          FROM readable)
SELECT filepath, CAST(i AS INTEGER) AS line_no, lines[i] AS value FROM parts, range(1, len(lines) + 1) AS r(i)
"""

READ_REVIEW_WHOLE_SQL = f"""
WITH {_NAMES},
readable AS (SELECT filepath, content FROM names WHERE content IS NOT NULL
             AND NOT (starts_with(name, '.') OR starts_with(name, '_')))
SELECT filepath, regexp_replace(regexp_replace(content, '\\r\\n|\\r', chr(10), 'g'), '\\n$', '') AS value,
       CAST(CASE WHEN content = '' THEN 0
                 ELSE len(string_split_regex(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) END
            AS INTEGER) AS n_lines,
       CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes
FROM readable
"""

SPLIT_LEAKAGE_SQL = f"""
WITH {_REVIEWS},
texts AS (SELECT regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS text, set, filepath FROM reviews)
SELECT text, count(DISTINCT filepath) FILTER (WHERE set = 'train') AS n_train,
       count(DISTINCT filepath) FILTER (WHERE set = 'test') AS n_test
FROM texts GROUP BY text HAVING n_train > 0 AND n_test > 0
"""

LABEL_CONFLICTS_SQL = f"""
WITH {_REVIEWS},
texts AS (SELECT regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS text, label, filepath FROM reviews)
SELECT text, count(DISTINCT filepath) FILTER (WHERE label = 0) AS n_neg,
       count(DISTINCT filepath) FILTER (WHERE label = 1) AS n_pos
FROM texts GROUP BY text HAVING n_neg > 0 AND n_pos > 0
"""

READ_TEXT_FOLDER_SQL = f"""
WITH {_NAMES},
files AS (SELECT * FROM names WHERE st IN ('train', 'test') AND ends_with(lower(name), '.txt') AND content IS NOT NULL),
classes AS (SELECT st, cls, row_number() OVER (PARTITION BY st ORDER BY cls) - 1 AS label
            FROM (SELECT DISTINCT st, cls FROM files))
SELECT st AS set, filepath, content AS text, cls AS class_name, CAST(label AS INTEGER) AS label
FROM files JOIN classes USING (st, cls)
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH {_REVIEWS},
vocab AS (SELECT token FROM ({WORD_VOCABULARY_SQL}) WHERE id >= 4),
words AS (SELECT set, {_WORDS} AS words FROM reviews),
texts AS (SELECT set, count(*) FILTER (WHERE len(words) > 126) AS n_texts_truncated FROM words GROUP BY set),
occ AS (SELECT set, unnest(words) AS token FROM words),
counted AS (SELECT o.set, count(*) AS n_words, count(v.token) AS n_known FROM occ o LEFT JOIN vocab v USING (token) GROUP BY o.set)
SELECT t.set, coalesce(n_words, 0) AS n_words, coalesce(n_known, 0) AS n_known,
       n_known / nullif(n_words, 0) AS coverage, n_texts_truncated
FROM texts t LEFT JOIN counted USING (set)
"""

ENCODE_TEXT_IDS_SQL = f"""
WITH {_REVIEWS},
vocab AS (SELECT token, id FROM ({WORD_VOCABULARY_SQL}) WHERE id >= 4),
words AS (SELECT filepath, {_WORDS}[1:126] AS words FROM reviews WHERE set = 'test'),
each_word AS (SELECT filepath, i, words[i] AS token FROM words, range(1, len(words) + 1) AS r(i)),
ids AS (SELECT filepath, list(coalesce(v.id, 1) ORDER BY i) AS ids FROM each_word LEFT JOIN vocab v USING (token) GROUP BY filepath),
seq AS (SELECT w.filepath, [2] || coalesce(ids.ids, []) || [3] AS s FROM words w LEFT JOIN ids USING (filepath))
SELECT filepath, s || list_transform(range(128 - len(s)), lambda x: 0) AS input_ids,
       list_transform(range(len(s)), lambda x: 1) || list_transform(range(128 - len(s)), lambda x: 0) AS input_mask,
       list_transform(range(128), lambda x: 0) AS type_ids
FROM seq
"""

DUPLICATE_TEXTS_SQL = f"""
WITH {_REVIEWS},
texts AS (SELECT set, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS text, label FROM reviews)
SELECT set, text, count(*) AS n_files, count(*) FILTER (WHERE label = 0) AS n_neg,
       count(*) FILTER (WHERE label = 1) AS n_pos
FROM texts GROUP BY set, text HAVING count(*) >= 2
"""


def _draw_sql(seed: int, salt: str, key: str) -> str:
    """The keyed uniform draw of :func:`feedwright.functions.keys.uniform`, in SQL."""
    return f"CAST('0x' || substr(md5('{seed}:{salt}:' || {key}), 1, 13) AS BIGINT) / 4503599627370496.0"


RANDOM_SPLIT_SQL = f"""
WITH {_REVIEWS}
SELECT filepath, CASE WHEN {_draw_sql(SPLIT_SEED, 'split', 'filepath')} < 0.2 THEN 'val' ELSE 'train' END AS split
FROM reviews WHERE set = 'train'
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_REVIEWS},
drawn AS (SELECT filepath, {_draw_sql(HOLDOUT_SEED, 'holdout', 'filepath')} AS u FROM reviews WHERE set = 'train'),
ranked AS (SELECT filepath, row_number() OVER (ORDER BY u, filepath) - 1 AS pos, count(*) OVER () AS n FROM drawn)
SELECT filepath, CASE WHEN pos < floor(n * 0.2) THEN 'validation' ELSE 'training' END AS subset FROM ranked
"""

REVIEW_SPLIT_SUMMARY_SQL = f"""
WITH {_REVIEWS},
drawn AS (SELECT CASE WHEN set = 'test' THEN 'test'
                      WHEN {_draw_sql(SPLIT_SEED, 'split', 'filepath')} < 0.2 THEN 'val' ELSE 'train' END AS split,
                 label
          FROM reviews)
SELECT split, count(*) AS n_rows, coalesce(sum(label), 0) AS n_pos,
       floor(count(*) / {BATCH_PER_WORKER * WORKERS}) AS steps_per_epoch
FROM drawn GROUP BY split
"""

_FOLDER_SUBSETS = f"""
{_NAMES},
files AS (SELECT filepath, st FROM names
          WHERE st IN ('train', 'test') AND ends_with(lower(name), '.txt') AND content IS NOT NULL),
drawn AS (SELECT filepath, {_draw_sql(HOLDOUT_SEED, 'holdout', 'filepath')} AS u FROM files WHERE st = 'train'),
ranked AS (SELECT filepath, row_number() OVER (ORDER BY u, filepath) - 1 AS pos, count(*) OVER () AS n FROM drawn),
subsets AS (
  SELECT CASE WHEN pos < floor(n * 0.2) THEN 'validation' ELSE 'training' END AS subset FROM ranked
  UNION ALL
  SELECT 'test' FROM files WHERE st = 'test'),
sizes AS (SELECT subset, count(*) AS n_rows FROM subsets GROUP BY subset)"""

SPLIT_SIZES_SQL = f"""
WITH {_FOLDER_SUBSETS},
shards AS (SELECT subset, n_rows, s.shard,
                  floor((ceil(n_rows / {FOLDER_BATCH}) - s.shard + {FOLDER_SHARDS - 1}) / {FOLDER_SHARDS}) AS n_batches
           FROM sizes, range({FOLDER_SHARDS}) AS s(shard))
SELECT subset, CAST(shard AS INTEGER) AS shard, n_rows, n_batches, n_batches * {FOLDER_BATCH} AS n_rows_padded FROM shards
"""

STEP_BUDGET_SQL = f"""
WITH {_FOLDER_SUBSETS},
steps AS (SELECT subset, n_rows, floor(n_rows / {BATCH_PER_WORKER * WORKERS}) AS steps FROM sizes)
SELECT subset, n_rows, {BATCH_PER_WORKER * WORKERS} AS global_batch, steps AS steps_per_epoch, steps * 5 AS total_steps,
       floor(steps * 5 / 10) AS warmup_steps, {3e-5 * WORKERS} AS learning_rate
FROM steps
"""
