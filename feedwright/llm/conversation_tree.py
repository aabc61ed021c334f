"""The tree of beginnings that conversations share, with what training them together would save.

Conversations often start alike: the same system prompt, the same first question.
Every different sequence of first turns is a node; below it are its continuations.

Most beginnings belong to one conversation only and need no grouping.  A count-min
table of digests tells which: it never counts too low, so a count of one is
certain, and from there on the conversation is on its own.  That part of it is
put out where it is read.  Only the turns before, which others may share, go
through exact grouping; if the table counted one of them too high, it just turns
out to have a single member.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import scratch_path, ship_package

TABLE_BITS = 26  # the table has two rows of at most 2**26 places; with a bit for each, 16 MB go to every machine
POPULAR = 10_000  # nodes at most that are broadcast because of their many children
NO_ENDS = sha256().hexdigest()


def _write_beginnings(chats: DataFrame, path: str) -> None:
    """For every conversation the digests of its beginnings, from no turn to all, and the bytes of text from each turn on."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, rest = [], []
            for turns in batch.column(1):
                mark, own, size = bytes(16), [bytes(16)], [0]
                for turn in turns.as_py() or ():
                    role, text = ((turn and turn[k] or "").encode() for k in ("role", "text"))
                    mark = blake2b(mark + len(role).to_bytes(8) + role + text, digest_size=16).digest()
                    own.append(mark)
                    size.append(len(text))
                marks.append(b"".join(own))
                rest.append(np.append(np.cumsum(size[::-1])[::-1], 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.binary()), pa.array(rest, pa.list_(pa.int64()))], names=["conv_id", "marks", "rest"]
            )

    kind = chats.schema["conv_id"].dataType.simpleString()
    made = chats.select("conv_id", "turns").filter("conv_id is not null").mapInArrow(digest, f"conv_id {kind}, marks binary, rest array<long>")
    made.groupBy("conv_id").agg(F.min(F.struct("marks", "rest")).alias("own")).select("conv_id", "own.*").write.parquet(path)


def _places(marks: pa.Array, bits: int) -> np.ndarray:
    """Each digest's place in both rows of the count-min table."""
    halves = np.frombuffer(b"".join(marks.to_pylist()), dtype=np.uint64).reshape(-1, 2)
    return (halves >> np.uint64(64 - bits)).astype(np.int64) + np.array([0, 1 << bits])


def _counted_twice(beginnings: DataFrame, bits: int) -> np.ndarray:
    """A bit for every place of the count-min table that was counted more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, n = np.unique(_places(batch.column(0), bits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], names=["place", "n"])

    twice = beginnings.select("marks").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).filter("n > 1")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(63).cast("int"))
    words = twice.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(2 << bits >> 6, dtype=np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _write_screened(beginnings: DataFrame, bits: int, path: str) -> None:
    """Keep the digests of those first beginnings that others may share; ``shared`` is their number."""
    table = beginnings.sparkSession.sparkContext.broadcast(_counted_twice(beginnings, bits))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _places(batch.column(1), bits)
            alone = ((table.value[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 0).any(1)
            marks = batch.column(1).to_pylist()
            size = np.array([len(m) // 16 for m in marks])
            first = np.cumsum(size) - size
            depth = np.arange(len(alone)) - np.repeat(first, size)
            shared = np.minimum(np.minimum.reduceat(np.where(alone, depth, len(alone)), first), size) if len(size) else size
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(size - 1), pa.array(shared), batch.column(2),
                    pa.array([[m[i : i + 16] for i in range(0, 16 * n, 16)] for m, n in zip(marks, shared)], pa.list_(pa.binary())),
                ],
                names=["conv_id", "n", "shared", "rest", "marks"],
            )

    kind = beginnings.schema["conv_id"].dataType.simpleString()
    beginnings.select("conv_id", "marks", "rest").mapInArrow(
        screen, f"conv_id {kind}, n long, shared long, rest array<long>, marks array<binary>"
    ).write.parquet(path)


def _ends(screened: DataFrame) -> DataFrame:
    """Digest of the ids of all conversations that end at a node which others may share.

    Ids arrive in order and are digested as they come, so a node may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark, running = None, None
        for batch in batches:
            marks, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            done = []
            starts = [i for i, m in enumerate(marks) if not i or m != marks[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(marks)]):
                if marks[a] == mark:
                    running.update(b",")
                else:
                    done.append((mark, running))
                    mark, running = marks[a], sha256()
                running.update(",".join(ids[a:b]).encode())
            yield finished(done)
        yield finished([(mark, running)])

    def finished(done: list) -> pa.RecordBatch:
        done = [(mark, running.hexdigest()) for mark, running in done if running]
        return pa.RecordBatch.from_pylist([{"mark": m, "ends": e} for m, e in done], pa.schema([("mark", pa.binary()), ("ends", pa.string())]))

    last = screened.filter("shared > n").select(F.element_at("marks", -1).alias("mark"), "conv_id")
    ordered = last.repartition("mark").sortWithinPartitions("mark", "conv_id")
    return ordered.select("mark", F.col("conv_id").cast("string")).mapInArrow(digest, "mark binary, ends string")


def conversation_tree(chats: DataFrame, table_bits: int = TABLE_BITS) -> DataFrame:
    """All different beginnings of conversations, from the empty one to whole conversations.

    ``chats`` has a row per conversation with ``conv_id`` and ``turns``, a list of
    ``role`` and ``text``.  A missing list has no turns, and a missing role or text is
    empty.  Rows without an id are left out; of several rows with one id, one counts.

    Returns one row per node: ``conv_id`` (the smallest conversation that starts
    with it), ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (bytes of
    text in its subtree that repeat what another conversation has) and
    ``ends_sha256`` (of the ids of conversations that end there, in order).
    ``conv_id`` and ``depth`` name a node.  No conversation, no node.
    """
    spark = chats.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "conversation-tree")
    _write_beginnings(chats, f"{folder}/beginnings")
    beginnings = spark.read.parquet(f"{folder}/beginnings")
    total = beginnings.agg(F.sum(F.octet_length("marks") / 16)).first()[0] or 1
    _write_screened(beginnings, int(np.clip(np.ceil(np.log2(4 * total)), 6, table_bits)), f"{folder}/screened")
    screened = spark.read.parquet(f"{folder}/screened")

    each = lambda rows, *columns: rows.select(*columns, F.posexplode("marks").alias("depth", "mark"))
    count = lambda condition: F.sum(condition.cast("long"))
    each(screened, "conv_id", "n").groupBy("mark").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"), count(F.col("depth") == F.col("n")).alias("n_ends"),
    ).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # A conversation that is the smallest at one depth is so at all later ones, so each puts out its nodes from ``top`` on.
    owned = members.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max(F.col("n_ends") == F.col("n_convs")).alias("leaf"))
    screened.join(owned, "conv_id", "left").withColumns({
        "top": F.coalesce("top", "shared"), "leaf": (F.col("shared") <= F.col("n")) | F.coalesce("leaf", F.lit(False)),
    }).write.parquet(f"{folder}/chains")
    chains = spark.read.parquet(f"{folder}/chains")

    # Every conversation adds to its nodes the texts that it shares with smaller ones, its leaf and its first own child.
    repeated = F.when(F.col("depth") < F.col("top"), F.get("rest", F.col("depth")) - F.get("rest", F.col("top"))).otherwise(0)
    sums = each(chains, "n", "top", "leaf", "rest").groupBy("mark").agg(
        count((F.col("depth") >= F.col("top") - 1) & (F.col("depth") < F.col("n"))).alias("n_children"),
        count(F.col("leaf")).alias("n_leaves"), F.sum(repeated).alias("saved_tokens"),
    )
    members.join(sums, "mark").join(_ends(screened), "mark", "left").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # Nodes with very many children are few, as every node is one node's child.
    above = nodes.select("mark", F.col("conv_id").alias("parent_conv_id"), "n_children")
    popular = above.filter(F.col("n_children") > total / POPULAR).drop("n_children")
    joining = chains.filter("top > 0").select("conv_id", "n", "shared", "top", F.get("marks", F.col("top") - 1).alias("mark"))
    met = joining.join(F.broadcast(popular), "mark", "left")
    usual = met.filter("parent_conv_id is null").drop("parent_conv_id").join(above.drop("n_children"), "mark")
    parents = met.filter("parent_conv_id is not null").unionByName(usual)

    tops = parents.filter("top < shared").select("conv_id", F.col("top").alias("depth"), "parent_conv_id")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id")
    grouped = nodes.join(tops, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")
    )

    def alone(rows: DataFrame) -> DataFrame:
        """Nodes of a single conversation."""
        last, one = F.col("depth") == F.col("n"), F.lit(1).cast("long")
        return rows.select(
            "conv_id", "depth", parent, one.alias("n_convs"), (~last).cast("long").alias("n_children"), one.alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"),
            F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"),
        )

    first = parents.filter("top = shared and shared <= n").withColumn("depth", F.col("shared"))
    begin = F.col("shared") + ((F.col("top") == F.col("shared")) & (F.col("top") > 0)).cast("long")
    later = chains.filter(begin <= F.col("n")).select(
        "conv_id", "n", F.lit(None).cast(chains.schema["conv_id"].dataType).alias("parent_conv_id"), F.explode(F.sequence(begin, F.col("n"))).alias("depth")
    )
    return grouped.unionByName(alone(first)).unionByName(alone(later))
