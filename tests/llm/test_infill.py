"""Rearranged documents against a plain loop over units."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from linkledger.llm.infill import fill_in_middle, restore_text


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_against_a_plain_loop(spark):
    draw = random.Random(3)
    texts = [None, "", "a", "\n", "a <P> b", "<S", "<<P>", "x<M>", "one two", "one two", "é😀ß a\u0000b", "<P" * 40, "<" * 50, ">" * 50, "P>S>M>" * 9, "word, " * 200_000]
    texts += ["".join(draw.choice("ab <>PSM\n.é😀") for _ in range(draw.randint(0, 60))) for _ in range(300)]
    rows = [(None, "no id"), (4, "another text of the fourth"), (-5, "minus five"), *enumerate(texts)]
    docs = spark.createDataFrame([(*r, "f", 1, "o") for r in rows], "doc_id bigint, text string, form string, n int, output string")
    out = fill_in_middle(docs).withColumn("back", restore_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, ((r["doc_id"], *r[1:6]) for r in out))) == sorted(repr((i, *_expected(i, t))) for i, t in rows)
    assert sorted(r["back"] for r in out) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_markers_that_overlap_are_refused(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert fill_in_middle(docs, markers=("[pre]", "[suf]", "[mid]"), plain=0).first()["output"].count("[") == 3
    for markers in [("<P>", "<P>x", "<M>"), ("", "a", "b"), ("aba", "c", "d"), ("xy", "yz", "q")]:
        with pytest.raises(ValueError, match="overlap"):
            fill_in_middle(docs, markers=markers)
