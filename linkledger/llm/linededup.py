"""Removing lines that many documents repeat, such as notices and navigation.

Every document sends one row for each distinct line key.  The rows are range-
partitioned by key and document, largest document first, so that a line found
in a third of all documents spreads over many tasks.  Each task reads its rows
in order and keeps nothing but the current key: the first row of a key is the
document that keeps the line.  Only the first and the last key of a task can go
on in another one; they are settled from one total for each such edge.  What
comes back is a compressed bitmap for each document that loses lines, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.storage import field, packed, stored

_SPACE = " \t\n\x0b\x0c\r"


def line_rows(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """(h, doc_id, text_hash, lines): for each distinct line key of a text, its 128-bit hash and its line numbers.

    A key is the line without white space at its ends and with ASCII letters lower-cased.  Keys shorter
    than ``min_chars`` code points are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, places = [], [], []
            for row, value in enumerate(batch.column(2)):
                found: dict[bytes, list[int]] = {}
                for i, line in enumerate((value.as_py() or "").split("\n")):
                    if len(line) >= min_chars and len(short := line.strip(_SPACE)) >= min_chars:
                        found.setdefault(xxhash.xxh3_128_digest(short.encode("utf-8", "surrogatepass").lower()), []).append(i)
                rows += [row] * len(found)
                hashes += found
                places += [np.array(x, "<u4").tobytes() for x in found.values()]
            ids, marks = (batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), ids, marks, pa.array(places, pa.binary())], ["h", "doc_id", "text_hash", "lines"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text), F.col(text)).mapInArrow(run, f"h binary, doc_id {kind}, text_hash bigint, lines binary")


def repeated_lines(rows: DataFrame, min_docs: int) -> DataFrame:
    """The rows of keys found in ``min_docs`` documents or more, without those of each key's largest document."""
    schema = rows.select("h", "doc_id", "text_hash", "lines").schema.add("n", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows to drop have a null ``n``; rows still open have 0; a total for a key at an edge has its documents."""
        key = top = last = None
        n, first, held = 0, True, []
        for batch in batches:
            out: list[tuple] = []
            for h, doc, mark, lines in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if h != key:
                    if key is not None:
                        if first:
                            out.append((key, top, None, None, n))
                        first = False
                    key, top, last, n, held = h, doc, None, 0, []
                n += doc != last
                last = doc
                if first:
                    out.append((h, doc, mark, lines, 0))
                elif doc != top:
                    held.append((h, doc, mark, lines))
                    if n >= min_docs:
                        out += [(*row, None) for row in held]
                        held = []
            yield _batch(out, batch)
        if key is not None:
            yield _batch([*((*row, 0) for row in held), (key, top, None, None, n)], batch)

    order = [F.col("h"), F.col("doc_id").desc()]
    ordered = rows.select("h", "doc_id", "text_hash", "lines").repartitionByRange(*order).sortWithinPartitions(*order)
    seen = stored(ordered.mapInArrow(run, schema), "repeated-lines")
    edges = seen.where("n > 0").groupBy("h").agg(F.sum("n").alias("docs"), F.max("doc_id").alias("keeper")).where(F.col("docs") >= min_docs)
    # Every task has two edges at most, so they can go to all tasks and a common line needs no shuffle.
    late = seen.where("n = 0").join(F.broadcast(edges), "h").where("doc_id <> keeper")
    return seen.where("n is null").drop("n").union(late.select("h", "doc_id", "text_hash", "lines"))


def _batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [*like.schema.types, pa.int64()], strict=True)], [*like.schema.names, "n"])


def keep_bitmap(dropped: np.ndarray) -> bytes:
    """A compressed bitmap with a zero for each dropped line; lines beyond its end are kept."""
    keep = np.ones((int(dropped.max()) // 8 + 1) * 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes())


def dropped_lines(bitmap: bytes) -> set[int]:
    """The line numbers for which a keep bitmap has a zero."""
    return set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little") == 0).tolist())


def line_bitmaps(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, text_hash, n_dropped, keep) for every document that loses lines.

    A line of at least ``min_chars`` code points found in ``min_docs`` documents or more stays only in the
    document with the largest id, with all its copies there.  A null text is one empty line.  Rows that
    repeat an id count as one document, each text with a bitmap of its own.  Rows with a null id take no
    part and lose nothing.  Columns other than the two named are ignored.
    """

    @F.pandas_udf("struct<n_dropped bigint, keep binary>")
    def packed(lists: pd.Series) -> pd.DataFrame:
        numbers = [np.unique(np.frombuffer(b"".join(x), "<u4")) for x in lists]
        return pd.DataFrame({"n_dropped": [len(x) for x in numbers], "keep": [keep_bitmap(x) for x in numbers]})

    lost = repeated_lines(line_rows(docs.where(F.col(doc_id).isNotNull()), doc_id, text, min_chars), min_docs)
    lists = lost.groupBy("doc_id", "text_hash").agg(F.collect_list("lines").alias("lines"))
    return lists.select("doc_id", "text_hash", packed("lines").alias("b")).select("doc_id", "text_hash", "b.n_dropped", "b.keep")


def drop_lines(docs: DataFrame, bitmaps: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines that ``bitmaps`` marks taken out of ``text``; a null text without losses stays null.

    Columns and their order stay as they are.
    """
    joined = _with_bitmaps(packed(docs, doc_id=field(doc_id), text=field(text)), bitmaps, "doc_id", "text")
    return joined.select(*[(F.col("__kept") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with two more columns: __kept, the text that stays, and __n_dropped."""

    @F.pandas_udf("string")
    def kept(texts: pd.Series, maps: pd.Series) -> pd.Series:
        out = []
        for value, bitmap in zip(texts, maps, strict=True):
            if bitmap is None:
                out.append(None)
                continue
            gone = dropped_lines(bitmap)
            out.append("\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone))
        return pd.Series(out, dtype=object)

    found = bitmaps.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("n_dropped").alias("__n_dropped"), F.col("keep").alias("__keep"))
    joined = docs.join(found, (docs[doc_id] == F.col("__id")) & (F.xxhash64(docs[text]) == F.col("__hash")), "left")
    hit = F.col("__keep").isNotNull()  # other texts stay out of Python
    return joined.withColumn("__kept", F.when(hit, kept(F.when(hit, docs[text]), "__keep")).otherwise(docs[text]))


def line_summary(docs: DataFrame, bitmaps: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) for every row of ``docs``, from the lines that stay."""
    return _with_bitmaps(docs.select(doc_id, text), bitmaps, doc_id, text).select(
        F.col(doc_id).alias("doc_id"),
        F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("bigint").alias("n_lines"),
        F.coalesce("__n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(F.coalesce("__kept", F.lit("")), 256).alias("kept_sha256"),
    )
