"""Rearranging documents so that a model learns to fill in their middle.

A text is cut into words and single other characters.  One match of the repeated unit keeps the end of
every repetition, which gives the number of units and both cuts at once.  Hashes of the document's id
choose the cuts and the order of the parts, so a rerun gives the same output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stand before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")


def _cuts(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The number of units of each text and the code points before two drawn places, smaller first."""
    for texts, one, two in columns:
        rows = []
        for text, a, b in zip(texts, one, two, strict=True):
            ends = UNITS.fullmatch(text).ends(1)
            n = len(ends)
            a, b = sorted((a % (n + 1), b % (n + 1)))
            rows.append((n, ends[a - 1] if a else 0, ends[b - 1] if b else 0))
        yield pd.DataFrame(rows, columns=["n", "first", "second"])


def fill_in_middle(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", seed: int = 1, markers: tuple[str, str, str] = MARKERS, plain: int = 10, suffix_first: int = 20
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``n`` counts the units of the text.  ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix,
    middle; ``suffix_first`` percent of the rearranged texts) or "plain".  Plain texts stay as they are:
    ``plain`` percent of all, empty ones and those that hold a marker.  Their part lengths are null.  A null
    text counts as empty and a null id as an empty one.  Rows with the same id draw the same numbers, each
    for its own text.  Other columns are ignored.  While a text is matched it takes about 100 bytes a unit.
    """
    _check(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), *(d.alias(f"h{i}") for i, d in enumerate(draws, 1)))
    rows = rows.withColumn("cut", F.pandas_udf(_cuts, "n long, first int, second int")("text", "h1", "h2"))
    stays = (F.col("text") == "") | (F.col("h3") % 100 >= 100 - plain)
    for marker in markers:
        stays |= F.contains("text", F.lit(marker))
    prefix = F.substring("text", 1, F.col("cut.first"))
    middle = F.substring("text", F.col("cut.first") + 1, F.col("cut.second") - F.col("cut.first"))
    suffix = F.substring("text", F.col("cut.second") + 1, F.length("text"))
    p, s, m = map(F.lit, markers)
    form = F.when(stays, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.first").cast("long")).alias("prefix_chars"),
        F.when(moved, (F.col("cut.second") - F.col("cut.first")).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)).when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(F.col("text")).alias("output"),
    )


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    _check(markers)
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers))  # an empty string comes first
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def _check(markers: tuple[str, str, str]) -> None:
    """Refuse markers that could arise where a part and a marker meet."""
    whole = len(set(markers)) < 3 or any(not a or r"\E" in a or (a != b and a in b) for a in markers for b in markers)
    if whole or any(a.endswith(b[:i]) for a in markers for b in markers for i in range(1, len(b))):
        raise ValueError(f"the markers {markers} overlap")
