"""Filtering web addresses by rules and by learned path templates.

Rules decide first: each names a host and the beginning of a path.  The addresses
they decide are also what the templates learn from.  Per host, paths form a tree;
variable segments such as numbers and rare names become wildcards, branches whose
share of blocked pages does not differ beyond chance are merged, and a template is
blocked when its decided pages show with confidence that most under it are blocked.
What is known of one rare name says little about another, so under their common
wildcard each name counts once, however many pages it has.  Addresses under
templates without decided pages are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.session import shared_dir

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
DEPTH = 5  # segments of a path with a place in the tree; what follows is one more, a wildcard
COMMON = 5  # pages on which a segment must stand to keep its name
Z = 1.96  # standard errors by which branches must differ to stay apart
BLOCKED_SHARE = 0.8  # share of blocked pages that a template must surpass with confidence
SPREAD = 16  # parts into which the pages of one template are dealt for the join
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...], index: int) -> Column:
    """Field ``index`` (0: action, 1: the rule) of the longest rule that fits a host or its parent and the path's beginning."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1]), r)):
        name, _, begin = rule[1].partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{begin}")
        found = F.when(fits, F.lit(rule[index])).otherwise(found)
    return found


def _first_template(path: Column) -> Column:
    """The path's segments in order, those with a digit and those beyond ``DEPTH`` as wildcards."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    named = F.transform(F.slice(parts, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    return F.when(F.size(parts) > DEPTH, F.concat(named, F.array(F.lit("*")))).otherwise(named)


def _without_rare_segments(tree: DataFrame, common: int) -> DataFrame:
    """Walk down the tree and turn segments that stand on few pages below their parent into wildcards.

    ``rare`` is the path down to the first name lost that way, null if all are kept.
    """
    tree = tree.withColumn("template", F.lit("")).withColumn("rare", F.lit(None).cast("string"))
    for level in range(DEPTH):
        step = tree.withColumn("segment", F.get("parts", F.lit(level)))
        pages = step.groupBy("host", "template", "segment").agg(F.sum("pages").alias("here"))
        step = step.join(pages.filter("here >= %d and segment is not null" % common), ["host", "template", "segment"], "left")
        name = F.when(F.col("segment").isNull(), F.lit("")).otherwise(
            F.concat(F.lit("/"), F.when(F.col("here").isNull(), F.lit("*")).otherwise(F.col("segment")))
        )
        lost = F.when(F.col("here").isNull() & (F.col("segment") != "*"), F.concat("template", F.lit("/"), "segment"))
        step = step.withColumn("rare", F.coalesce("rare", lost))
        # Each level reads the one before twice; written down, the plan doesn't double with every level.
        tree = step.withColumn("template", F.concat("template", name)).drop("segment", "here").checkpoint()
    return tree.withColumn("template", F.when(F.size("parts") > DEPTH, F.concat("template", F.lit("/*"))).otherwise(F.col("template")))


def _surely_blocked(bad: Column, n: Column) -> Column:
    """Lower end of Wilson's interval for the share of blocked ones, of which ``bad`` in ``n`` were seen; 0 if none was."""
    middle = bad + Z * Z / 2
    return (middle - Z * F.sqrt(bad * (1 - bad / F.greatest(n, F.lit(1))) + Z * Z / 4)) / (n + Z * Z)


def path_templates(pages: DataFrame, common: int = COMMON) -> DataFrame:
    """Learn templates from pages with ``host``, ``parts`` (see ``judge_urls``) and ``blocked`` (null: undecided).

    Returns one row per host and ``parts`` with its ``template`` and the template's
    ``purity``, the share of blocked pages that its decided pages make sure of.  Pages
    are counted before they move, so a host's size doesn't matter.
    """
    shared_dir(pages.sparkSession)
    counts = pages.groupBy("host", "parts").agg(
        F.count(F.lit(1)).alias("pages"), F.count("blocked").alias("decided"), F.sum(F.coalesce("blocked", F.lit(0))).alias("bad")
    )
    tree = _without_rare_segments(counts, common).withColumn("pooled", F.col("rare").isNotNull())
    seen = tree.groupBy("host", "template", "pooled", "rare").agg(F.sum("decided").alias("n"), F.sum("bad").alias("b"))
    # A rare name is one observation, blocked if all its decided pages are.
    once = F.col("pooled") & (F.col("n") > 0)
    seen = seen.select(
        "host", "template", "pooled", F.when(once, F.lit(1)).otherwise(F.col("n")).alias("n"),
        F.when(once, (F.col("b") == F.col("n")).cast("long")).otherwise(F.col("b")).alias("b"),
    )
    branch = seen.groupBy("host", "template", "pooled").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    # Siblings differ in their last named segment.
    branch = branch.withColumn("family", F.regexp_replace("template", r"/[^/*]+((?:/\*)*)$", "/*$1"))
    family = branch.groupBy("host", "family", "pooled").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    branch = branch.join(family, ["host", "family", "pooled"])
    pooled = F.col("all_b") / F.col("all_n")
    apart = F.abs(F.col("b") / F.col("n") - (F.col("all_b") - F.col("b")) / (F.col("all_n") - F.col("n")))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / (F.col("all_n") - F.col("n"))))
    # Under rare names the same name may be behind several branches and would count again for each.
    alike = ~F.col("pooled") & (F.col("n") > 0) & (F.col("all_n") > F.col("n"))
    branch = branch.withColumn("merged", F.when(alike, apart <= Z * error).otherwise(F.lit(False)))
    branch = branch.withColumn("group", F.when(F.col("merged"), F.col("family")).otherwise(F.col("template")))
    judged = branch.groupBy("host", "group", "merged", "pooled").agg(_surely_blocked(F.sum("b"), F.sum("n")).alias("purity"))
    judged = branch.select("host", "template", "group", "merged", "pooled").join(judged, ["host", "group", "merged", "pooled"])
    return tree.select("host", "parts", "template", "pooled").join(judged, ["host", "template", "pooled"]).select(
        "host", "parts", F.col("group").alias("template"), "purity"
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Judge the ``url`` of every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``rule`` is null where none fits, and the template decides.  An address that is
    null or has no ``://`` has an empty host and path, fits no rule and is judged like
    the others of that kind.  Repeated rows are judged alike.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.select(
        "*", matching_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
        matching_rule(F.col("host"), F.col("path"), rules, 0).alias("action"), _first_template(F.col("path")).alias("parts"),
    )
    blocked = F.when(F.col("action").isNotNull(), (F.col("action") == "block").cast("int"))
    templates = path_templates(pages.withColumn("blocked", blocked))
    # One template may hold most pages: its row is repeated, and its pages are dealt over the copies.
    templates = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int"))
    by_template = F.when(F.col("purity") >= BLOCKED_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return dealt.join(templates, ["host", "parts", "part"]).select(
        "page_id", "host", "path", "rule", F.coalesce("action", by_template).alias("verdict"), "template", "purity"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all pages."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
