"""Path parsing for file trees and object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment(path: Column, index_from_end: int) -> Column:
    """Segment of a '/'-separated path counted from the end (1 = last); NULL if absent."""
    return F.try_element_at(F.split(path, "/"), F.lit(-index_from_end))


def file_name(path: Column) -> Column:
    return segment(path, 1)


def parse_sample_name(name: Column) -> dict[str, Column]:
    """Split ``<id>_<rating>.<ext>`` names into their parts, keeping odd names as parsed.

    filename is the name up to its first '.', extension the second '.'-separated
    piece (NULL without a '.'), sample_id the filename up to its first '_' and
    sample_label the second '_'-separated piece of filename (NULL without '_').
    """
    filename = F.substring_index(name, ".", 1)
    return {
        "filename": filename,
        "extension": F.get(F.split(name, r"\."), 1),
        "sample_id": F.substring_index(filename, "_", 1),
        "sample_label": F.get(F.split(filename, "_"), 1),
    }


def is_hidden(name: Column) -> Column:
    return name.startswith(".") | name.startswith("_")


def join_root(root: Column, rel: Column) -> Column:
    """Join a root and a relative path with exactly one '/'."""
    return F.concat(F.regexp_replace(root, "/+$", ""), F.lit("/"), F.regexp_replace(rel, "^/+", ""))


def depth(rel_path: Column) -> Column:
    """Number of '/' in a path, not counting a final one, plus 1."""
    trimmed = F.regexp_replace(rel_path, "/$", "")
    return (F.length(trimmed) - F.length(F.regexp_replace(trimmed, "/", "")) + 1).cast("int")


def dir_prefixes(name: Column) -> Column:
    """Every prefix of a name that ends in '/' ('a//b/c' gives 'a/', 'a//', 'a//b/')."""
    parts = F.split(name, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )


def has_dir_prefixes(name: Column) -> Column:
    return F.instr(name, "/") > 0
