"""Mixing sources to target weights by repeating and leaving out whole documents.

A source that should give t words out of s gives each of its documents t / s
copies on average.  The whole part is certain.  The fractions are settled by
pivotal rounding: two documents meet, and words move at random from one to the
other until one of them has a whole number of copies; the other goes on to the
next meeting.  Large documents meet first, so that a small one is left in the end.  The words a source gives stay the same all along, and each
document keeps its expected number of copies.  One document may be open in the end.  It is rounded, and of several
draws the one counts in which that changes least.  Documents meet within buckets
first; what each bucket leaves over, one document, meets the leftovers of other
buckets, so even one huge source is worked on everywhere at once.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linkledger.llm.storage import field, packed, stored

#: Documents (or leftovers) that meet in one bucket, on average.
BUCKET = 4096
#: The last documents of a source are drawn up to so often, until rounding the one left over changes their words by this share at most.
DRAWS, CLOSE = 64, 0.002
#: Up to so many sources, their plan goes to every task; beyond that Spark shuffles for it.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float, most: float) -> dict[str | None, float]:
    """Words each source should give: ``share`` times all words, dealt by weight, at most ``most`` times a source's own.

    What a source can't give is dealt among the others by weight, until none is above its limit.
    """
    left, total, out = {s for s in sizes if sizes[s] > 0 and weights.get(s, 0) > 0}, share * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    while left:
        unit = total / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * unit > most * sizes[s]}
        for s in full or left:
            out[s] = most * sizes[s] if full else weights[s] * unit
        if not full:
            break
        total -= sum(out[s] for s in full)
        left -= full
    return out


def _meet(a: list, b: list, draw: random.Random) -> tuple[list, list]:
    """Move words between two documents until one has a whole number of copies; returns (settled, open)."""
    size_a, size_b, part_a, part_b = a[2], b[2], a[3] - int(a[3]), b[3] - int(b[3])
    gain = min((1 - part_a) * size_a, part_b * size_b)  # words that a can take
    loss = min(part_a * size_a, (1 - part_b) * size_b)  # and give
    moved = gain if draw.random() * (gain + loss) < loss else -loss
    a[3] += moved / size_a
    b[3] -= moved / size_b
    return (a, b) if abs(a[3] - round(a[3])) <= abs(b[3] - round(b[3])) else (b, a)


def _settled(doc: list) -> bool:
    """Whether a document has a whole number of copies; rounding errors are taken off."""
    if abs(doc[3] - round(doc[3])) < 1e-9:
        doc[3] = float(round(doc[3]))
        return True
    return False


def _settle_bucket(docs: list[list], draw: random.Random) -> tuple[list[list], list | None]:
    """Let documents meet in their order: (those with a whole number of copies, the one still open if any)."""
    out, waiting = [], None
    for doc in docs:
        if _settled(doc):
            out.append(doc)
        elif waiting is None:
            waiting = doc
        else:
            done, waiting = _meet(waiting, doc, draw)
            done[3] = float(round(done[3]))
            out.append(done)
            if _settled(waiting):
                out.append(waiting)
                waiting = None
    return out, waiting


def _settle_last(docs: list[list], seed: str) -> list[list]:
    """Settle all documents, rounding the last one: of up to ``DRAWS`` draws, the one that this changes least."""
    best, near = None, CLOSE * sum(doc[2] * doc[3] for doc in docs)
    for k in range(DRAWS):
        out, last = _settle_bucket([doc.copy() for doc in docs], random.Random(f"{seed} {k}"))
        off = abs(last[3] - round(last[3])) * last[2] if last else 0.0
        if best is None or off < best[0]:
            best = off, out, last
        if off <= near:
            break
    _, out, last = best
    return [*out, [*last[:3], float(round(last[3])), *last[4:]]] if last else out


def settle(docs: DataFrame, seed: int) -> DataFrame:
    """Give every document of ``docs`` (source, doc_id, size, copies, place) a whole number of copies.

    ``place`` is a hash that decides who meets whom, so that a rerun agrees.
    """

    schema = docs.schema

    def meet(final: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come ordered by source and bucket; a task holds one bucket at a time."""
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            for (source, bucket), group in groupby(rows, lambda row: (row[0], row[5])):
                met = [list(row[:5]) for row in group]
                name = f"{seed} {source!r} {bucket} {met[0][4]}"
                if final:
                    yield _batch(_settle_last(met, name), schema)
                else:
                    out, last = _settle_bucket(met, random.Random(name))
                    yield _batch([*out, last] if last else out, schema)

        return run

    whole, level, done = F.col("copies") == F.round("copies"), 0, []
    while True:
        largest = docs.groupBy("source").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
        buckets = -(-largest // BUCKET) or 1
        dealt = docs.withColumn("bucket", F.pmod(F.xxhash64("place", F.lit(level)), F.lit(buckets)))
        ordered = dealt.repartition("source", "bucket").sortWithinPartitions("source", "bucket", F.desc("size"), "place", "doc_id")
        met = stored(ordered.mapInArrow(meet(buckets == 1), schema), "mixture")
        if buckets == 1:
            return reduce(DataFrame.union, [*done, met])
        done.append(met.where(whole))
        docs, level = met.where(~whole), level + 1


def _batch(rows: list[list], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, to_arrow_type(f.dataType)) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema.names)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken): how often the mix takes each document.

    ``size`` is the number of words between ASCII white space (null text: 0) and ``taken`` is size times copies.
    The mix has ``share`` times the words of ``docs``, dealt to the sources by ``weights``; none gives more than
    ``most`` times its words.  Without weights the sources, in order of their names, null last, weigh 3, 1, 2
    and so on.  There is one total and one weight for each source, which the job handles in one place.

    Null is a source like any other.  Rows that repeat an id within a source are one document with the words
    of all.  Documents without words are taken as often as their source's share says, rounded down.  An empty
    table gives an empty mix.  Other columns are ignored.  The same rows and seed give the same mix.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("bigint")
    sized = docs.select(F.col(source).cast("string").alias("source"), F.col(doc_id).alias("doc_id"), words.alias("size"))
    sized = stored(sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "mixture-sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    if weights is None:
        weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets = source_targets(sizes, weights, share, most)
    plan = docs.sparkSession.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "s string, source_size bigint, target double")
    if len(sizes) <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = planned.select("source", "doc_id", "size", F.when(F.col("size") > 0, rate).otherwise(F.floor(rate)).alias("copies"), F.xxhash64("doc_id", F.lit(seed)).alias("place"))
    mixed = settle(start, seed)
    return (
        mixed.join(plan, F.col("source").eqNullSafe(F.col("s")))
        .select("doc_id", "source", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def apply_mix(docs: DataFrame, mix: DataFrame, *, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Every row of ``docs`` as often as ``mix`` takes its document, with the columns of ``docs``."""
    wanted = mix.where("copies > 0").select(F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), "copies")
    rows = packed(docs, id=field(doc_id), source=field(source).cast("string"))
    taken = rows.join(wanted, F.col("id").eqNullSafe(F.col("mix_id")) & rows["source"].eqNullSafe(F.col("mix_source")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
