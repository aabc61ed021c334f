"""Turning chat records of different layouts into one training format.

Chat data comes as lists of messages, as prompt and answer, as instruction, input
and output, and so on, often in one table whose columns are the union of all.
Which layout a row has shows in the nested fields it fills.  The paths of those
fields are hashed, the hash selects a declared mapping, and the mapping yields
the same thing for every layout: a list of turns with a role and a text.

The format marks turns with control strings and escapes these in texts, so the
turns can be read back exactly.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MessageList(NamedTuple):
    """A layout with one list of messages; ``roles`` renames roles."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = {}


class Fields(NamedTuple):
    """A layout with one field or more for each turn; several are joined by an empty line.

    ``turns`` has (role, fields); fields named in ``optional`` may be missing, and
    a turn without any of its fields is left out.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()


LAYOUTS: dict[str, MessageList | Fields] = {
    "messages": MessageList("messages", "role", "content"),
    "conversations": MessageList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "instruction": Fields(
        (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")
    ),
    "prompt": Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    "question": Fields((("user", ("context", "question")), ("assistant", ("answer",))), ("context",)),
}
TURNS = "array<struct<role:string,text:string>>"
LEARNED_ROLE = "assistant"


def _layout_paths(layout: MessageList | Fields) -> list[tuple[str, ...]]:
    """Every set of field paths that a row of the layout may fill."""
    if isinstance(layout, MessageList):
        return [tuple(sorted(f"{layout.items}[].{x}" for x in (layout.role, layout.text)))]
    fields = [f for _, names in layout.turns for f in names]
    left_out = [set(c) for n in range(len(layout.optional) + 1) for c in combinations(layout.optional, n)]
    return [tuple(sorted(f for f in fields if f not in out)) for out in left_out]


def _schema_paths(schema: T.StructType, before: str = "", here: Column | None = None) -> dict[str, Column]:
    """Whether a row fills each nested field path of a schema; a list's fields are filled if the list is there."""
    found: dict[str, Column] = {}
    for field in schema.fields:
        value = F.col(f"`{field.name}`") if here is None else here.getField(field.name)
        kind = field.dataType
        if isinstance(kind, T.StructType):
            found |= _schema_paths(kind, f"{before}{field.name}.", value)
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found |= {f"{before}{field.name}[].{x.name}": value.isNotNull() for x in kind.elementType.fields}
        else:
            found[f"{before}{field.name}"] = value.isNotNull()
    return found


def schema_fingerprint(records: DataFrame, layouts: dict[str, MessageList | Fields] = LAYOUTS) -> Column:
    """Hash of the field paths that a row fills, of those that any layout knows; other columns don't matter."""
    known = {path for layout in layouts.values() for paths in _layout_paths(layout) for path in paths}
    there = sorted((path, filled) for path, filled in _schema_paths(records.schema).items() if path in known)
    return F.xxhash64(F.concat_ws("\n", *(F.when(filled, F.lit(path)) for path, filled in there), F.lit("")))


def _fingerprint_of(paths: tuple[str, ...]) -> Column:
    return F.xxhash64(F.lit("\n".join([*paths, ""])))


def _turns(layout: MessageList | Fields, columns: set[str]) -> Column:
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    if isinstance(layout, MessageList):
        def turn(item: Column) -> Column:
            role = text(item.getField(layout.role))
            for old, new in layout.roles.items():
                role = F.when(role == old, F.lit(new)).otherwise(role)
            return F.struct(role.alias("role"), text(item.getField(layout.text)).alias("text"))

        return F.transform(F.col(layout.items), turn)
    made = []
    for role, names in layout.turns:
        own = [F.col(n).cast("string") for n in names if n in columns]
        if own:
            some = F.coalesce(*own).isNotNull()
            made.append(F.when(some, F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *own).alias("text"))))
    return F.array_compact(F.array(*made))


def canonical_turns(records: DataFrame, layouts: dict[str, MessageList | Fields] = LAYOUTS) -> DataFrame:
    """Add ``layout``, the name of the layout found, and ``turns``, a list of role and text.

    Both are null where the filled fields fit no layout.  Null roles and texts in
    a message read as empty.  Columns of these names are replaced.
    """
    there, columns = set(_schema_paths(records.schema)), set(records.columns)
    tagged = records.withColumn("_fingerprint", schema_fingerprint(records, layouts))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for key, layout in layouts.items():
        possible = [paths for paths in _layout_paths(layout) if set(paths) <= there]
        if possible:
            fits = F.col("_fingerprint").isin([_fingerprint_of(paths) for paths in possible])
            name, turns = F.when(fits, F.lit(key)).otherwise(name), F.when(fits, _turns(layout, columns)).otherwise(turns)
    return tagged.withColumns({"layout": name, "turns": turns}).drop("_fingerprint")


def escaped(text: Column) -> Column:
    """Text without ``<`` and ``>``, which only control strings have."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given.  Every backslash there starts a pair, so the pairs can be replaced in turn."""
    return F.replace(F.replace(F.replace(text, F.lit("\\g"), F.lit(">")), F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def with_format(chats: DataFrame) -> DataFrame:
    """Add ``segments`` and ``formatted`` to rows that have ``turns``.

    ``formatted`` is the training text, ``<turn ROLE>TEXT</turn>`` for each turn.
    ``segments`` cuts it into pieces with a flag ``loss``: true for what the
    assistant says, which is what a model learns to write.
    """

    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit("<turn "), escaped(turn["role"]), F.lit(">")), F.lit(False)),
            piece(escaped(turn["text"]), turn["role"] == LEARNED_ROLE),
            piece(F.lit("</turn>"), F.lit(False)),
        )

    cut = chats.withColumn("segments", F.flatten(F.transform("turns", pieces)))
    return cut.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""

    def turn(piece: Column) -> Column:
        end = F.locate(">", piece)
        return F.struct(
            unescaped(F.substr(piece, F.lit(len("<turn ") + 1), end - len("<turn ") - 1)).alias("role"),
            unescaped(F.substr(piece, end + 1)).alias("text"),
        )

    return F.transform(F.filter(F.split(formatted, "</turn>"), lambda piece: piece != ""), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def records_of_turn_rows(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as records with a list of messages, ordered by turn.

    Equal turn numbers are ordered by role and text, a null number comes first,
    and repeated rows stay repeated.
    """
    item = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(item)).alias("messages"))


def format_digests(records: DataFrame) -> DataFrame:
    """Format records and describe each one by sizes and digests of what reads back from the result."""
    done = with_format(canonical_turns(records)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
