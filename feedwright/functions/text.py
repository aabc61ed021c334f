"""Text helpers: white space, line ends and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separators that Python's str.strip also removes.
_WS = r"[\s\x1c-\x1f]"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(text, rf"(?U)^{_WS}+|{_WS}+$", "")


def drop_final_line_end(text: Column) -> Column:
    return F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")


def lines(text: Column) -> Column:
    """Lines of a text: split at \\r\\n, \\r or \\n; a final line end starts no line; '' has none."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(drop_final_line_end(text), r"\r\n|\r|\n", -1)
    )


def uniform_line_ends(text: Column) -> Column:
    return F.regexp_replace(drop_final_line_end(text), r"\r\n|\r", "\n")


def whitespace_word_count(text: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)[^\s\x1c-\x1f]+")), F.lit(0)).cast("int")


VOCAB_WORD = r"[\p{L}\p{Nd}']+"


def vocabulary_words(text: Column) -> Column:
    """Lower-case, '<br />' to space, then maximal runs of letters, digits and apostrophes."""
    cleaned = F.regexp_replace(F.lower(text), "<br />", " ")
    return F.regexp_extract_all(cleaned, F.lit(f"({VOCAB_WORD})"), 1)
