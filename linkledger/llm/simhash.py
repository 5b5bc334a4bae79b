"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_distance`` bits.  Finding such pairs uses the general pigeonhole rule: the
bits are split into m parts with thresholds that add up to max_distance - m + 1,
and every linked pair is within the threshold in at least one part.  Bits that
tend to agree share a part, and the thresholds go where they are expected to
give the fewest candidates; a threshold of -1 leaves a part out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.llm.blocks import mix
from linkledger.llm.components import connected_components
from linkledger.llm.storage import field, packed, stored

#: Counters for each self-join size estimate; its relative error is about sqrt(2 / SKETCH).
SKETCH = 512
_ONE = np.uint64(1)


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text: bit i is set if it is set in over half the hashes of the text's word shingles.

    ASCII letters are lower-cased and words end at ASCII white space.  Repeated shingles count each time.
    A text of fewer than ``words`` words is one shingle; a null text or one without words gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    last = ends[words - 1 :].tolist() or [len(line)]
    first = [0, *(ends + 1)[: len(last) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], 42) for i, j in zip(first, last, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = np.array([fingerprint(x.as_py(), words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, fp bigint")


def _bits(fp: np.ndarray) -> np.ndarray:
    return np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_parts(nodes: DataFrame, parts: int) -> list[list[int]]:
    """Split the 64 bits into ``parts`` groups of almost equal size, each of bits that tend to agree or to oppose.

    The counts come from every fingerprint: each task sends one small matrix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for batch in batches:
            x = np.ones((batch.num_rows, 65), np.float32)
            x[:, :64] = _bits(batch.column(0).to_numpy())
            for i in range(0, len(x), 1 << 16):
                total += x[i : i + (1 << 16)].T @ x[i : i + (1 << 16)]
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i * 65 + j), pa.array(total[i, j].astype(np.int64))], ["cell", "n"])

    counts = nodes.select("fp").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros(65 * 65)
    both[counts["cell"]] = counts["n"]
    both = both.reshape(65, 65) / max(1.0, both[-1])
    mean = both[64, :64]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    like = np.abs((both[:64, :64] - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(like, 0)
    left, out = set(range(64)), []
    for k in range(parts):
        group: list[int] = []
        for _ in range((64 + k) // parts):
            near = like[:, group or sorted(left)].sum(axis=1)
            group.append(max(sorted(left), key=lambda b: near[b]))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def _masks(part: list[int]) -> list[int]:
    """The part itself, then the part without each of its bits: two values within one bit agree on one of the latter."""
    whole = sum(1 << b for b in part)
    return [whole, *(whole & ~(1 << b) for b in part)]


def _keys(fp: np.ndarray, mask: int) -> np.ndarray:
    return mix((fp & np.uint64(mask)) ^ mix(np.array([mask], np.uint64)))


def candidate_counts(nodes: DataFrame, parts: list[list[int]]) -> list[dict[int, float]]:
    """For each part, the expected comparisons and rows sent at thresholds -1, 0 and 1, from all fingerprints.

    The number of pairs that agree under a mask is a self-join size, estimated by signed counters of fixed size.
    """
    masks = [m for part in parts for m in _masks(part)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(masks), SKETCH))
        rows = 0
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            rows += len(fp)
            for i, mask in enumerate(masks):
                key = _keys(fp, mask)
                sign = 1.0 - 2.0 * (key >> np.uint64(63))
                total[i] += np.bincount((key % np.uint64(SKETCH)).astype(np.int64), sign, SKETCH)
        cells = np.arange(total.size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.append(total.ravel(), rows).astype(np.int64))], ["cell", "n"])

    sums = nodes.select("fp").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    flat = np.zeros(len(masks) * SKETCH + 1)
    flat[sums["cell"]] = sums["n"]
    pairs, rows, at, out = (flat[:-1].reshape(-1, SKETCH) ** 2).sum(axis=1), flat[-1], 0, []
    for part in parts:
        own = pairs[at : at + len(part) + 1]
        out.append({-1: 0.0, 0: own[0] + rows, 1: own[1:].sum() + rows * len(part)})
        at += len(part) + 1
    return out


def allocate_thresholds(costs: list[dict[int, float]], total: int) -> list[int]:
    """One threshold for each part, adding up to ``total``, at the least summed cost (dynamic programming)."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for t, c in cost.items():
                if spent + t not in step or so_far + c < step[spent + t][0]:
                    step[spent + t] = (so_far + c, [*chosen, t])
        best = step
    return best[total][1]


def _linked(fp: np.ndarray, node: np.ndarray, far: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is linked within one bucket: at most one for each member."""
    left = np.arange(1, len(fp))
    queue = [0]
    while queue or len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        i = queue.pop()
        near = np.bitwise_count(fp[left] ^ fp[i]) <= far
        if near.any():
            found = left[near]
            yield np.full(len(found), node[i]), node[found]
            queue.extend(found.tolist())
            left = left[~near]


def link_fingerprints(nodes: DataFrame, max_distance: int = 3, parts: int = 3) -> DataFrame:
    """Links (a, b) between the ``node`` ids of distinct fingerprints within ``max_distance`` bits.

    Not every close pair gets a row, but every close pair is connected through the links returned.
    Three parts give buckets of about 21 bits; for billions of fingerprints take two.
    """
    if 2 * parts < max_distance + 1:
        raise ValueError("thresholds go up to 1, so parts must be at least (max_distance + 1) / 2")
    groups = correlated_parts(nodes, parts)
    chosen = allocate_thresholds(candidate_counts(nodes, groups), max_distance - parts + 1)
    masks = [m for part, t in zip(groups, chosen, strict=True) for m in (_masks(part)[:1] if t == 0 else _masks(part)[1:] if t == 1 else [])]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            for mask in masks:
                yield pa.RecordBatch.from_arrays([pa.array(_keys(fp, mask).view(np.int64)), batch.column(0), batch.column(1)], ["key", "fp", "node"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare within runs of equal keys; the last run of a batch waits for the next batch."""
        rest = [np.zeros(0, np.int64)] * 3
        for batch in _with_end(batches):
            now = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns, strict=True)] if batch else rest
            cut = len(now[0]) if batch is None else int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            rest = [x[cut:] for x in now]
            key, fp, node = (x[:cut] for x in now)
            yield from _verified(key, fp.view(np.uint64), node, max_distance)

    kind = nodes.schema["node"].dataType.simpleString()
    probes = nodes.select("fp", "node").mapInArrow(probe, f"key bigint, fp bigint, node {kind}")
    return probes.repartition("key").sortWithinPartitions("key").mapInArrow(verify, f"a {kind}, b {kind}")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _verified(key: np.ndarray, fp: np.ndarray, node: np.ndarray, far: int) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    sizes = np.diff(starts, append=len(key))
    a, b = [], []
    pair = starts[sizes == 2]  # by far the most common bucket with anything to compare
    close = pair[np.bitwise_count(fp[pair] ^ fp[pair + 1]) <= far]
    a.append(node[close])
    b.append(node[close + 1])
    for i, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        for x, y in _linked(fp[i : i + n], node[i : i + n], far):
            a.append(x)
            b.append(y)
    if sum(map(len, a)):
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 3, parts: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest id reachable over links, the
    row's own id included.  Ids are integers.  Rows without words have fingerprint zero and are linked like
    any other.  Rows that repeat an id count as one document: what either is linked to, both are.  A row with
    a null id gets a fingerprint but no component, and links nothing.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, doc_id, text, words), "fingerprints")
    nodes = stored(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").cast("bigint").alias("node")), "fingerprint-nodes")
    links = link_fingerprints(nodes, max_distance, parts)
    named = prints.where("doc_id is not null")
    mixed = named.groupBy("doc_id").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high").select("doc_id")
    ties = named.join(mixed, "doc_id").join(nodes, "fp").select(F.col("doc_id").cast("bigint").alias("a"), F.col("node").alias("b"))
    roots = connected_components(links.union(ties))
    group = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    kind = docs.schema[doc_id].dataType
    return prints.join(group, "fp", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).cast(kind).alias("component_id"),
    )


def keep_one(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each component of ``near_duplicates``; rows with a null id stay.  Columns are unchanged.

    Of rows that repeat the id, a hash of their columns chooses one, so reruns agree.
    """
    hashed = [field(f.name) for f in docs.schema.fields if not any(k in f.dataType.simpleString() for k in ("map<", "variant"))]
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    rows = packed(docs, id=field(doc_id), draw=F.xxhash64(*hashed)).join(first, F.col("id") == F.col("first"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("draw"))
    return rows.withColumn("place", place).where("place = 1").select("row.*").union(docs.where(field(doc_id).isNull()))
