"""Finding benchmark items inside training documents.

An item counts as leaked into a document that holds at least ``containment`` of
the item's distinct word shingles, wherever they stand.  Documents are far
longer than items, so their similarity as sets says little.  The search
therefore sketches only the items, by size: an item of n shingles may miss at
most ``n - ceil(containment * n)`` of them, so one more than that, those with the
smallest hashes, make a min-hash sketch which every leaked copy must hit.
Documents that hit a sketch are then verified on all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.llm.blocks import shingle_hashes, text_blocks
from linkledger.llm.storage import stored

#: log2 of the bits in each filter sent to the tasks: 2 MiB whatever the number of items.
FILTER_BITS = 24


def _item_shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, text number, hash) of the shingles of each text; one with fewer than ``words`` words is a single shingle."""
    yield words, *shingle_hashes(data, bounds, words, scripts=True)
    for length in range(1, words):
        at, h = shingle_hashes(data, bounds, length, scripts=True)
        alone = np.bincount(at, minlength=len(bounds))[at] == 1
        yield length, at[alone], h[alone]


def word_shingles(df: DataFrame, key: str, text: str, words: int, lengths: list[int] | None = None, filters: dict | None = None) -> DataFrame:
    """(key, h, length) for each distinct word shingle of each text.

    Without ``lengths`` these are runs of ``words`` words, or the whole text if it is shorter; with it, all
    runs of these lengths.  ``filters`` keeps texts and shingles that can matter.  It holds two bit arrays over
    the low bits of the hashes: a text is kept if any of its shingles is in ``sketch``, and then sends its
    shingles in ``all``.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters) if filters else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value if shared else None
        for batch in batches:
            for row, data, bounds in text_blocks(pc.utf8_lower(batch.column(1))):
                found = [(n, *shingle_hashes(data, bounds, n, scripts=True)) for n in lengths] if lengths else _item_shingles(data, bounds, words)
                if bits:
                    found, hit = list(found), np.zeros(len(bounds), bool)
                    for _, at, h in found:
                        hit[at[_has(bits["sketch"], h)]] = True
                for length, at, h in found:
                    if bits:
                        keep = hit[at]
                        at, h = at[keep], h[keep]
                        keep = _has(bits["all"], h)
                        at, h = at[keep], h[keep]
                    order = np.lexsort((h, at))
                    at, h = at[order], h[order]
                    first = np.ones(len(h), bool)
                    first[1:] = (at[1:] != at[:-1]) | (h[1:] != h[:-1])
                    columns = [batch.column(0).take(pa.array(at[first] + row)), pa.array(h[first].view(np.int64)), pa.array(np.full(first.sum(), length, np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "h", "length"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, f"key {kind}, h bigint, length int")


def _has(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    low = h & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) > 0


def hash_filter(shingles: DataFrame) -> np.ndarray:
    """A bit array with the low ``FILTER_BITS`` bits of every ``h`` set; its size does not depend on the input."""
    low = F.col("h").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = (
        shingles.select(F.shiftright(low, 6).cast("int").alias("word"), F.expr("shiftleft(1L, cast(h & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Pairs (doc_id, item_id, shared, item_shingles, containment) of documents and the items leaked into them.

    Case and punctuation do not matter.  An item of fewer than ``words`` words counts where all its words stand
    in a row; leave out items that are common speech.  In scripts written without spaces every character is a
    word.  Null and empty texts are never reported.  Rows with a null id are left
    out, because a pair could not name them.  Rows that repeat an id are read as one text each and reported
    once, with the union of their shingles.  Columns other than the four named are ignored.
    """
    rare = Window.partitionBy("key").orderBy("h")
    n = F.count("*").over(Window.partitionBy("key"))
    wanted = stored(
        word_shingles(items.where(F.col(item_id).isNotNull()), item_id, item_text, words)
        .distinct()
        .select(F.col("key").alias("item_id"), "h", "length", n.alias("n"), F.row_number().over(rare).alias("place"))
        .withColumn("need", F.ceil(F.col("n") * F.lit(containment) - F.lit(1e-9)))
        .select("item_id", "h", "length", "n", "need", (F.col("place") <= F.col("n") - F.col("need") + 1).alias("in_sketch")),
        "leak-items",
    )
    filters = {"all": hash_filter(wanted), "sketch": hash_filter(wanted.where("in_sketch"))}
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect()) or [words]
    hits = stored(word_shingles(docs.where(F.col(doc_id).isNotNull()), doc_id, text, words, lengths, filters).distinct(), "leak-hits")
    candidates = hits.join(wanted.where("in_sketch"), ["h", "length"]).select("key", "item_id").distinct()
    return (
        hits.join(wanted, ["h", "length"])
        .join(candidates, ["key", "item_id"], "left_semi")
        .groupBy("key", "item_id")
        .agg(F.count("*").alias("shared"), F.first("n").alias("n"), F.first("need").alias("need"))
        .where("shared >= need")
        .select(F.col("key").alias("doc_id"), "item_id", "shared", F.col("n").alias("item_shingles"), (F.col("shared") / F.col("n")).alias("containment"))
    )


def drop_leaked(docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without those that ``find_leaks`` reported, columns unchanged."""
    found = leaks.select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(found, docs[doc_id] == found["__leaked"], "left_anti")
