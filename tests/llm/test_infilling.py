"""Rearranged documents against a plain restatement that goes through the units one by one."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from feedwright.llm import infilling

TEXTS = [
    None, "", " ", "word", "two words", "a1b22 c", "é日本 🙂 mixed\r\n\x00 text", "\n\n\n", "x" * 3000, "holds <P> a mark", "<S>", "almost <P",
    "< S> <", "S>M><P", *(f"Sentence {i}, with <b>tags</b> & numbers {i * i}." for i in range(150)), "same text", "same text",
]
SCHEMA = "doc_id long, text string, n string, cut int"  # the last two clash with names used inside


def plainly(doc_id, text, plain=10, suffix_first=20):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return len(units), "plain", None, None, text
    before, middle, after = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


@pytest.mark.parametrize("plain, suffix_first", [(10, 20), (0, 60)])
def test_rearranged_texts_are_as_stated_and_read_back(spark, plain, suffix_first):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    done = infilling.fill_in_middle(docs, plain=plain, suffix_first=suffix_first)
    rows = done.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, TEXTS[r.doc_id], plain, suffix_first)
        assert r.back == (TEXTS[r.doc_id] or "")


def test_long_texts_have_the_same_units_as_when_cut_by_hand(monkeypatch):
    monkeypatch.setattr(infilling, "AT_ONCE", 7)
    text = "abc def ghijklmnopqrst 12345678 u\n" * 20
    assert infilling.unit_ends(text) == [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
    monkeypatch.undo()
    assert len(infilling.unit_ends("1" * 5_000_000)) == 5_000_000


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = infilling.fill_in_middle(spark.createDataFrame([(None, "a b c", "x", 1)] * 2 + [(1, "a", "x", 1)] * 2, SCHEMA)).collect()
    assert len(rows) == 4 and len({tuple(r) for r in rows}) == 2
    assert infilling.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
