"""Telling good documents from bad ones with naive Bayes support vectors.

A text is the set of byte n-grams and repeated words found in it, hashed into a fixed number of
features.  Each feature is scaled by its log-count ratio, how much commoner it
is among good documents than among bad ones, counted over every labelled
document.  A linear hinge-loss model is then fitted on the scaled features by
dual coordinate descent, on a sample of bounded size, and a logistic curve turns
its margin into the chance that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.blocks import mix, shingle_hashes, text_blocks
from linkledger.llm.storage import stored

#: log2 of the number of features.
FEATURE_BITS = 16
GRAM = 4
REPEATS = 5
N_FEATURES = (1 << FEATURE_BITS) + REPEATS - 1
#: Labels of up to so many bytes are copied to the executors to meet the texts there; more are joined by a shuffle.
COPIED_LABELS = 10 << 20
#: Added to the number of features of a text, so that the few features of a short text don't decide alone.
SHORT = 100


def gram_features(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each text of a block, the numbers of the features it has, ascending.

    Besides byte grams there is a feature each for the word pair, triple and so on up to ``REPEATS`` whose
    words are all the same.
    """
    total = 1 << FEATURE_BITS
    code = np.zeros(len(data), np.int32)
    if len(data) >= GRAM:
        grams = data[: len(data) - GRAM + 1].astype(np.uint64)
        for i in range(1, GRAM):
            grams |= data[i : len(data) - GRAM + 1 + i].astype(np.uint64) << np.uint64(8 * i)
        code[: len(grams)] = mix(grams) >> np.uint64(64 - FEATURE_BITS)
    text, word = shingle_hashes(data, bounds, 1)
    repeats = np.zeros((len(bounds) - 1, REPEATS - 1), bool)
    same = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    for n in range(REPEATS - 1):
        alike = np.logical_and.reduce([same[i : len(same) - n + i] for i in range(n + 1)]) if len(same) > n else same[:0]
        repeats[text[: len(alike)][alike], n] = True
    seen = np.zeros(total, bool)
    for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        own = code[a : max(a, b - GRAM + 1)]
        seen[own] = True
        grams = np.flatnonzero(seen) if len(own) > total >> 4 else np.unique(own)
        seen[own] = False
        yield np.concatenate([grams, total + np.flatnonzero(repeats[k])]).astype(np.int32)


@dataclass
class QualityModel:
    """Weights by feature, and the logistic curve from margin to chance."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) / (len(features) + SHORT) ** 0.5

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -50, 50))))


def log_count_ratios(good: np.ndarray, bad: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """How much commoner each feature is among good documents than among bad ones, on a logarithmic scale."""
    p, q = good + smooth, bad + smooth
    return np.log((p / p.sum()) / (q / q.sum()))


def descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float, rounds: int, seed: int = 7) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent over documents in random order.

    A document has x = ratios[features] / sqrt(number of features + SHORT) and y = 1 or -1.
    """
    draw = np.random.default_rng(seed)
    w, y = np.zeros(len(ratios)), np.where(labels > 0, 1.0, -1.0)
    x = [ratios[r] / (len(r) + SHORT) ** 0.5 for r in rows]
    norm, alpha = np.array([v @ v for v in x]), np.zeros(len(rows))
    limit = cost * np.where(y > 0, len(y) / max(1, 2 * (y > 0).sum()), len(y) / max(1, 2 * (y < 0).sum()))  # both classes weigh the same
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            if norm[i] > 0:
                step = np.clip(alpha[i] - (y[i] * (w[rows[i]] @ x[i]) - 1) / norm[i], 0, limit[i]) - alpha[i]
                if step:
                    alpha[i] += step
                    w[rows[i]] += step * y[i] * x[i]
    return w * ratios


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make margins into chances, by Newton's method on slightly softened labels."""
    good = labels > 0
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    scale = margins.std() or 1.0
    x, b = np.column_stack([margins / scale, np.ones(len(margins))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -50, 50)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (aim - p) - 1e-3 * b)
    return float(b[0] / scale), float(b[1])


def fit_model(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 0.1, rounds: int = 10) -> QualityModel:
    """Fit the weights on all rows; fit the curve on margins that come from models which did not see their row."""
    n = len(rows)
    if not n or labels.min() == labels.max():
        return QualityModel(np.zeros(len(ratios)), 0.0, float(np.log((labels.sum() + 1) / (n - labels.sum() + 1))) if n else 0.0)
    fold, unseen = np.arange(n) % 3, np.zeros(n)
    for k in range(3):
        w = descend([r for r, f in zip(rows, fold, strict=True) if f != k], labels[fold != k], ratios, cost, rounds)
        one = QualityModel(w, 1, 0)
        unseen[fold == k] = [one.margin(r) for r, f in zip(rows, fold, strict=True) if f == k]
    return QualityModel(descend(rows, labels, ratios, cost, rounds), *logistic_curve(unseen, labels))


def train_quality(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality", fit_rows: int = 4000
) -> QualityModel:
    """Learn what tells documents labelled 1 from those labelled 0.

    The log-count ratios come from every labelled document; the weights are fitted on about ``fit_rows`` of
    them, chosen by a hash of their ids, so a rerun agrees.  Labels that are null, or whose id is null or has
    no document, are left out; an id with both labels counts as bad.  Without examples of both kinds the
    model gives every text the share of good examples (or one half).  Other columns are ignored.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.min(F.col(label).cast("int")).alias("y"))
    size = marks.agg(F.count("*").alias("rows"), F.sum(F.length(F.col("id").cast("string")) + 24).alias("bytes")).first()
    share = fit_rows / max(1, size["rows"])
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The features of chosen documents as they come, then the task's counts for each feature."""
        counts = np.zeros((2, N_FEATURES), np.int64)
        for batch in batches:
            y, fit = (batch.column(i).to_pylist() for i in (1, 2))
            for row, data, bounds in text_blocks(batch.column(0)):
                kept = []
                for i, features in enumerate(gram_features(data, bounds), row):
                    counts[int(y[i] > 0), features] += 1
                    if fit[i]:
                        kept.append((None, None, None, int(y[i] > 0), features.tobytes()))
                yield _rows(*zip(*kept, strict=True)) if kept else _rows()
        met = np.flatnonzero(counts.any(axis=0))
        if len(met):
            yield _rows(met, counts[1, met], counts[0, met], [None] * len(met), [None] * len(met))

    if (size["bytes"] or 0) <= COPIED_LABELS:
        marks = F.broadcast(marks)
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).join(marks, "id").select("text", "y", chosen)
    found = stored(labelled.mapInArrow(run, "feature int, good bigint, bad bigint, label int, features binary"), "quality-examples")
    sums = found.where("feature is not null").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow()
    counts = np.zeros((2, N_FEATURES))
    for i, name in enumerate(("good", "bad")):
        counts[i, sums["feature"].to_numpy()] = sums[name].to_numpy()
    sample = sorted((r["features"], r["label"]) for r in found.where("features is not null").select("features", "label").toArrow().to_pylist())
    rows = [np.frombuffer(f, np.int32) for f, _ in sample]
    return fit_model(rows, np.array([y for _, y in sample], np.int64), log_count_ratios(*counts))


def _rows(*columns) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns or [()] * 5, kinds, strict=True)], ["feature", "good", "bad", "label", "features"])


def score_quality(docs: DataFrame, model: QualityModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the chance from 0 to 1 that its text is good.

    Nothing but the text counts.  Null and empty texts get the score of a text without features.  Ids may be
    null or repeat, each row being scored by itself.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(f) for _, data, bounds in text_blocks(batch.column(1)) for f in gram_features(data, bounds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, *, text: str = "text", least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string())
        return pd.Series([shared.value.score(f) for _, data, bounds in text_blocks(column) for f in gram_features(data, bounds)], dtype=float)

    return docs.where(score(F.col(text).cast("string")) >= least)
