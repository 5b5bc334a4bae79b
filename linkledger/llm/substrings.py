"""Finding every long byte string that occurs more than once in a corpus.

A string of ``length`` bytes is looked up by its anchor: of all its
``GRAM``-byte pieces, the one with the smallest hash.  Equal strings have equal
anchors at the same place, so they meet when the corpus is dealt out by anchor,
and there is only one anchor in about 150 bytes.  Around each anchor stands its
context, all that a string with this anchor can cover.  Contexts that are equal
as a whole need no more work.  The others are put in suffix order column by
column from their ends: each round puts one more byte in front of every context,
which updates the order (a Burrows-Wheeler transform of the collection) and the
common prefixes of neighbours.  Where neighbours share ``length`` bytes, both
hold a repeated string.

The contexts of a very common anchor would fill a task.  They are dealt out by
hashes of the bytes that equal strings in them must share instead.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.blocks import prefix_hash, span_hash, text_blocks
from linkledger.llm.storage import stored

GRAM = 100
#: Contexts put in order together, and the most places of one anchor for which that is done.
TOGETHER = 1 << 15
#: Neighbouring starts of strings that are looked up together before each is by itself.
NEAR = 64
#: Fills contexts that a document's start or end cuts short; it is never part of UTF-8.
_FILL = 255


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, place in the block, hash) of the anchor of every ``length``-byte string of the texts."""
    n, wide = len(data) - GRAM + 1, length - GRAM + 1
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) if b - a >= length] or [np.zeros(0, np.int64)])
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    at = np.arange(n)
    h = span_hash(prefix_hash(data), at, at + GRAM)
    ranked = (h & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # the leftmost of equal hashes wins
    padded = np.full(-(-n // wide) * wide, np.iinfo(np.uint64).max)
    padded[:n] = ranked
    blocks = padded.reshape(-1, wide)  # the minimum of any stretch is that of a block's end and of the next one's start
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    least = (np.minimum(after[starts], before[starts + wide - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = least[np.diff(least, prepend=-1) != 0]
    return np.searchsorted(bounds, place, side="right") - 1, place, h[place]


def anchor_rows(docs: DataFrame, doc_id: str, text: str, length: int) -> DataFrame:
    """(doc_id, h, context, start, place, end): each anchor, a hash of its context, and where both stand in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                text_no, place, h = anchors(data, bounds, length)
                begin = bounds[text_no]
                start, end = np.maximum(begin, place + GRAM - length), np.minimum(bounds[text_no + 1], place + length)
                context = span_hash(prefix_hash(data), start, end) if len(place) else h
                context = context ^ ((place - start) * 1024 + end - place).astype(np.uint64)
                columns = [batch.column(0).take(pa.array(text_no + row)), pa.array(h.view(np.int64)), pa.array(context.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array((x - begin).astype(np.int32)) for x in (start, place, end))], ["doc_id", "h", "context", "start", "place", "end"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, h bigint, context bigint, start int, place int, end int")


def repeated_starts(columns: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(context, column) of every string of ``length`` bytes that starts at a column and occurs in another context too.

    ``columns`` has a row for each column of the aligned contexts.  It is read from the last row to the first,
    so it may be a file; what stays in memory is the order and one common prefix for each context.
    """
    n = columns.shape[1]
    order, common = np.arange(n), np.zeros(n + 1, np.int32)  # common[i]: bytes shared with the one before in order
    found = []
    for c in range(len(columns) - 1, -1, -1):
        symbol = np.asarray(columns[c])[order]
        step = np.argsort(symbol, kind="stable")
        ranked = symbol[step]
        # Two neighbours in the new order share one byte more than the least shared anywhere between them before.
        cuts = np.empty(2 * (n - 1), np.int64)
        cuts[::2], cuts[1::2] = step[:-1] + 1, step[1:] + 1
        same = ranked[1:] == ranked[:-1]
        cuts = cuts.reshape(-1, 2)[same].ravel()
        shared = np.zeros(n + 1, np.int32)
        if len(cuts):
            shared[1:n][same] = np.minimum.reduceat(common, cuts)[::2] + 1
        order, common = order[step], shared
        if c <= len(columns) - length:
            long = common >= length
            hit = order[long[:-1] | long[1:]]
            found.append(np.stack([hit, np.full(len(hit), c)]))
    where = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return where[0], where[1]


def _runs(which: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, first, last): the starts of repeated strings as runs of neighbouring columns."""
    order = np.lexsort((column, which))
    which, column = which[order], column[order]
    new = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(column, prepend=-2) != 1))
    return which[new], column[new], column[np.append(new[1:], len(which))[: len(new)] - 1]


def partial_spans(reps: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) of what repeats in contexts that share an anchor but aren't equal as a whole."""
    kind = reps.schema["doc_id"].dataType.simpleString()
    before, width = length - GRAM, 2 * length - GRAM

    def work(rows: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(rows).combine_chunks()
        start, place, end = (table[c].to_numpy().astype(np.int64) for c in ("start", "place", "end"))
        with tempfile.TemporaryFile() as file:
            columns = np.memmap(file, np.uint8, "w+", shape=(width, len(table)))
            for i in range(0, len(table), 4096):
                part = np.full((min(4096, len(table) - i), width), _FILL, np.uint8)
                for row, (text, skip) in enumerate(zip(table["bytes"].slice(i, 4096), (before - place + start)[i : i + 4096].tolist(), strict=True)):
                    raw = np.frombuffer(text.as_buffer(), np.uint8)
                    part[row, skip : skip + len(raw)] = raw
                columns[:, i : i + len(part)] = part.T
            which, first, last = _runs(*repeated_starts(columns, length))
            del columns
        shift = (place - before)[which]
        low, high = np.maximum(first + shift, start[which]), np.minimum(last + shift + length, end[which])  # without filling
        keep = (high - low >= length) & table["alone"].to_numpy(zero_copy_only=False)[which]
        low, high = low[keep], high[keep]
        yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks().take(pa.array(which[keep])), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by anchor; work starts between two anchors once enough contexts are there."""
        held, n = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(pa.Table.from_batches([batch]))
            n += batch.num_rows
            if n >= TOGETHER:
                table = pa.concat_tables(held)
                h = table["h"].to_numpy()
                cut = int(np.searchsorted(h, h[-1]))
                if cut:
                    yield from work([table.slice(0, cut)])
                held, n = [table.slice(cut)], len(table) - cut
        if n:
            yield from work(held)

    return reps.repartition("h").sortWithinPartitions("h").mapInArrow(run, f"doc_id {kind}, start int, end int")


def _met_again(contexts: DataFrame, length: int, step: int) -> DataFrame:
    """Each context cut down to ``step`` neighbouring starts of strings, where another context has the bytes that all of these strings share."""
    spread = contexts.withColumn("low", F.explode(F.sequence("low", "high", F.lit(step)))).withColumn("high", F.least(F.col("low") + (step - 1), "high"))
    start, first, last = F.col("start"), F.col("place") - (length - GRAM) + F.col("low"), F.col("place") - (length - GRAM) + F.col("high")
    begin, stop = F.greatest(start, first), F.least("end", last + length)
    cut = spread.where((last >= start) & (first + length <= F.col("end"))).select(
        *("doc_id", "h", "alone", "place", "low", "high"),
        begin.alias("start"),
        stop.alias("end"),
        F.substring("bytes", begin - start + 1, stop - begin).alias("bytes"),
        F.xxhash64(F.substring("bytes", last - start + 1, first + length - last)).alias("shared"),
    )
    key = ["h", "low", "shared"]
    return cut.join(cut.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), key, "left_semi")


def crowded_spans(reps: DataFrame, length: int) -> DataFrame:
    """What ``partial_spans`` finds, for anchors with any number of contexts: these never meet in one task."""
    every = reps.withColumn("low", F.lit(0)).withColumn("high", F.lit(length - GRAM))
    near = stored(_met_again(every, length, NEAR), "crowded-contexts")
    return _met_again(near, length, 1).where("alone").select("doc_id", "start", "end")


def repeated_spans(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """(doc_id, text_hash, start, end): byte spans of each text made of strings of ``length`` bytes that also start elsewhere.

    Elsewhere is another place in the same text or in another one; strings don't cross texts.  Spans may
    overlap.  Texts are UTF-8; null, empty and shorter ones have none.  Rows with a null id are left out.  Rows that
    repeat an id are texts of their own, told apart by ``text_hash``; exact copies of a row repeat each other.
    Other columns are ignored.
    """
    row = F.struct(F.col(doc_id).alias("id"), _text_hash(text).alias("text_hash"))
    docs = docs.where(F.col(doc_id).isNotNull()).select(row.alias("doc_id"), F.col(text).cast("string").alias("text"))
    return _repeated_spans(docs, length).select(F.col("doc_id.id").alias("doc_id"), "doc_id.text_hash", "start", "end")


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("string"))


def _repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) for ``docs`` (doc_id, text), whose ids differ unless their texts agree."""
    found = stored(anchor_rows(docs, "doc_id", "text", length), "anchors")
    often = found.groupBy("h").agg(F.count("*").alias("n_anchor")).where("n_anchor > 1")
    found = stored(found.join(often, "h"), "repeated-anchors")  # most anchors occur once and end here
    one = F.min(F.struct("doc_id", "place", "start", "end")).alias("one")
    met = found.groupBy("h", "context").agg(F.count("*").alias("n"), F.first("n_anchor").alias("n_anchor"), one)
    whole = found.join(met.where("n > 1").select("h", "context"), ["h", "context"], "left_semi").select("doc_id", "start", "end")
    reps = met.where("n < n_anchor").select("h", (F.col("n") == 1).alias("alone"), "one.*")
    wanted = reps.groupBy("doc_id").agg(F.collect_list(F.struct("h", "alone", "place", "start", "end")).alias("parts"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("bytes")).join(wanted, "doc_id")
    part = F.transform("parts", lambda p: F.struct(p["h"].alias("h"), p["alone"].alias("alone"), p["place"].alias("place"), p["start"].alias("start"), p["end"].alias("end"), F.substring("bytes", p["start"] + 1, p["end"] - p["start"]).alias("bytes")))
    cut = texts.select("doc_id", F.explode(part).alias("p")).select("doc_id", "p.*")
    crowded = found.where(F.col("n_anchor") > TOGETHER).select("h").distinct()
    if crowded.isEmpty():
        return whole.union(partial_spans(cut, length))
    cut, crowded = stored(cut, "contexts"), F.broadcast(crowded)  # few anchors, as each has many places
    return whole.union(partial_spans(cut.join(crowded, "h", "left_anti"), length)).union(crowded_spans(cut.join(crowded, "h", "left_semi"), length))


def remove_spans(docs: DataFrame, spans: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``; ``kept`` has the bytes outside all spans.

    ``n_spans`` counts stretches removed in one piece.  A cut may fall inside a character, so ``kept`` is binary.
    """

    @F.pandas_udf("struct<n_removed bigint, n_spans bigint, kept binary>")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        out = []
        for raw, packed in zip(texts, lists, strict=True):
            if raw is None:
                out.append((0, 0, None))
                continue
            change = np.zeros(len(raw) + 1, np.int64)
            np.add.at(change, np.minimum(packed >> 32, len(raw)), 1)
            np.add.at(change, np.minimum(packed & 0xFFFFFFFF, len(raw)), -1)
            gone = np.cumsum(change)[:-1] > 0
            out.append((int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    packed = F.shiftleft(F.col("start").cast("bigint"), 32).bitwiseOR(F.col("end").cast("bigint"))
    lists = spans.groupBy(F.col("doc_id").alias("__id"), "text_hash").agg(F.collect_set(packed).alias("spans"))
    read = docs.select(F.col(doc_id).alias("doc_id"), _text_hash(text).alias("__hash"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("bytes"))
    joined = read.join(lists, (read["doc_id"] == lists["__id"]) & (read["__hash"] == lists["text_hash"]), "left")
    hit = F.col("spans").isNotNull()  # other texts stay out of Python
    done = joined.withColumn("cut", F.when(hit, cut(F.when(hit, F.col("bytes")), "spans")))
    return done.select(
        "doc_id",
        F.octet_length("bytes").cast("bigint").alias("n_bytes"),
        F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"),
        F.when(hit, F.col("cut.kept")).otherwise(F.col("bytes")).alias("kept"),
    )
