"""Finding toxic texts by how well toxic language helps to compress them.

Two zstandard dictionaries are trained: one on ordinary texts, and one on the strings that toxic texts
share with each other but hardly with ordinary ones.  Letters at the beginning of a word are changed by their
place in it, so that an insult doesn't match the same letters inside ordinary words.  A text is cut into short windows, and each is compressed
with the ordinary dictionary alone and with both.  Windows that the toxic dictionary shortens by more
than a calibrated number of bytes count against the text; a calibrated curve turns their sum into a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.blocks import text_blocks
from linkledger.llm.quality import logistic_curve

#: Bytes of a window.
WINDOW = 100
#: Windows added to those of a text, so that a short text isn't judged by a single one.
SHORT = 3
ORDINARY_BYTES, TOXIC_BYTES = 1 << 15, 1 << 12
#: Toxic strings are built of runs of so many bytes, found in this share of the toxic texts at least and so much rarer in ordinary ones.
GRAM, SHARE, RARER = 6, 0.03, 8
LEVEL = 3
#: Letters of a word that its beginning has, and what each place adds to a byte.
BEGINNING, STEP = 6, 37
_LOWER = np.array([b | 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def spelled(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts in lower case, with bytes that tell their place in a word: 1 to ``BEGINNING``, which later ones share."""
    lower, at = _LOWER[data], np.arange(len(data))
    before = np.where(lower <= 32, at, -1)
    starts = bounds[:-1][np.diff(bounds) > 0]
    before[starts] = np.maximum(before[starts], starts - 1)
    place = np.minimum(at - np.maximum.accumulate(before), BEGINNING)
    return lower + (place * STEP).astype(np.uint8)


def _grams(text: np.ndarray) -> np.ndarray:
    """Every run of ``GRAM`` bytes as a number."""
    wide, n = text.astype(np.uint64), max(0, len(text) - GRAM + 1)
    return sum((wide[i : i + n] << np.uint64(8 * i) for i in range(GRAM)), np.zeros(n, np.uint64))


def _text_counts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All grams of the texts, ascending, and how many texts hold each."""
    return np.unique(np.concatenate([np.unique(_grams(t)) for t in texts]), return_counts=True)


def telling_strings(toxic: list[np.ndarray], ordinary: list[np.ndarray]) -> list[bytes]:
    """The longest stretches of the toxic texts that consist of grams typical of them."""
    (gram, n), (other, m) = _text_counts(toxic), _text_counts(ordinary)
    at = np.minimum(np.searchsorted(other, gram), max(0, len(other) - 1))
    seen = np.where(other[at] == gram, m[at], 0) if len(other) else np.zeros(len(gram))
    typical = gram[(n >= max(2, SHARE * len(toxic))) & ((n + 0.5) / (len(toxic) + 1) > RARER * (seen + 0.5) / (len(ordinary) + 1))]
    out = []
    for text in toxic:
        depth = np.zeros(len(text) + 1, np.int64)
        starts = np.flatnonzero(np.isin(_grams(text), typical))
        depth[starts] += 1
        depth[starts + GRAM] -= 1
        edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
        out += [text[a:b].tobytes() for a, b in edges.reshape(-1, 2)]
    return out


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary; the end of the samples themselves if they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples, d=GRAM, k=32, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """Both dictionaries, the bytes that a window must save to count, and the curve from evidence to chance."""

    ordinary: bytes
    toxic: bytes
    least: int = 1
    slope: float = 0.0
    offset: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One with the ordinary dictionary alone, one with both."""
        bare = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_checksum=0, write_content_size=0, write_dict_id=0)
        out = []
        for content in (self.ordinary, self.ordinary + self.toxic):
            data = zstandard.ZstdCompressionDict(content.ljust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=bare)
            out.append(zstandard.ZstdCompressor(dict_data=data, compression_params=bare))
        return out

    def savings(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text number, bytes that the toxic dictionary saves) for every window of a block of texts."""
        sizes = np.diff(bounds)
        count = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        starts = bounds[text] + nth * sizes[text] // count[text]
        ends = bounds[text] + (nth + 1) * sizes[text] // count[text]
        if not len(text):
            return text, text
        windows = zstandard.BufferWithSegments(spelled(data, bounds).tobytes(), np.column_stack([starts, ends - starts]).astype(np.uint64).tobytes())
        alone, both = (np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(text)) for c in self.compressors)
        return text, alone - both

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate([np.zeros(0), *self._evidence(texts)]) + self.offset, -50, 50)))

    def _evidence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, bounds in text_blocks(texts):
            yield evidence(*self.savings(data, bounds), len(bounds) - 1, self.least)


def evidence(text: np.ndarray, saved: np.ndarray, n: int, least: int) -> np.ndarray:
    """For each of ``n`` texts the bytes saved by windows that save ``least`` or more, by its number of windows."""
    return np.bincount(text, np.where(saved >= least, saved, 0), n) / (np.bincount(text, minlength=n) + SHORT)


def _learn(texts: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    bad, good = ([t for t, y in zip(texts, toxic, strict=True) if y == kind] for kind in (True, False))
    passages = [t[i : i + 200].tobytes() for t in good for i in range(0, len(t), 200)]
    return ToxicityModel(_dictionary(ORDINARY_BYTES, passages), _dictionary(TOXIC_BYTES, telling_strings(bad, good)))


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, odds: float = 1.0) -> ToxicityModel:
    """Learn from texts and their labels; ``odds`` is how much commoner toxic texts are in truth than among these.

    The thresholds are set on savings of dictionaries trained on the other half of the texts.
    """
    flat = [t for _, data, bounds in text_blocks(texts) for t in np.split(spelled(data, bounds), bounds[1:-1])]
    half, n = np.arange(len(flat)) % 2, len(flat)
    if min(len(np.unique(toxic[half == k])) for k in (0, 1)) < 2:
        share = (toxic.sum() * odds + 1) / (toxic.sum() * odds + (~toxic).sum() + 2)
        return ToxicityModel(b"", b"", offset=float(np.log(share / (1 - share))))
    places, saved = [], []
    for k in (0, 1):
        own = np.flatnonzero(half == k)
        model = _learn([flat[i] for i in np.flatnonzero(half != k)], toxic[half != k])
        row = 0
        for _, data, bounds in text_blocks(texts.take(pa.array(own))):
            text, x = model.savings(data, bounds)
            places.append(own[text + row])
            saved.append(x)
            row += len(bounds) - 1
    places, saved = np.concatenate(places), np.concatenate(saved)
    tried = {least: evidence(places, saved, n, least) for least in range(1, 9)}
    best = max(tried, key=lambda least: _order(tried[least], toxic))
    slope, offset = logistic_curve(tried[best], toxic.astype(int))
    out = _learn(flat, toxic)
    return ToxicityModel(out.ordinary, out.toxic, best, slope, offset + float(np.log(odds)))


def _order(x: np.ndarray, toxic: np.ndarray) -> float:
    """How often a toxic text has more evidence than an ordinary one."""
    ordinary = np.sort(x[~toxic])
    return float(np.mean(np.searchsorted(ordinary, x[toxic], "left") + np.searchsorted(ordinary, x[toxic], "right")))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", fit_rows: int = 3000, fit_chars: int = 50_000
) -> ToxicityModel:
    """Learn what tells documents labelled 1 from those labelled 0.

    About ``fit_rows`` labelled documents are used, as many toxic as ordinary ones where there are enough,
    chosen by a hash of their ids.  A text of over ``fit_chars`` characters gives a stretch of that length from a place
    that the same hash chooses.  Labels that are null, or whose id is null or has no document, are left out;
    an id with both labels counts as toxic.  With fewer than two examples of a kind every text gets the
    same score.  Other columns are ignored.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg((F.max(F.col(label).cast("int")) > 0).alias("y"))
    sizes = {r["y"]: r["count"] for r in marks.groupBy("y").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    share = {y: min(1.0, fit_rows / 2 / n) for y, n in sizes.items()}
    chosen = marks.where(draw < F.when(F.col("y"), share.get(True, 0) * (1 << 30)).otherwise(share.get(False, 0) * (1 << 30)))
    length, whole = F.length("text"), docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    part = F.when(length > fit_chars, F.substring("text", (1 + F.pmod(F.xxhash64("id"), length - fit_chars)).cast("int"), F.lit(fit_chars))).otherwise(F.col("text"))
    sample = whole.join(F.broadcast(chosen), "id").select("y", part.alias("text")).toArrow().combine_chunks()
    sample = sample.sort_by([("y", "ascending"), ("text", "ascending")])
    return fit_toxicity(sample["text"].combine_chunks(), sample["y"].to_numpy().astype(bool), share.get(False, 1.0) / share.get(True, 1.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the chance from 0 to 1 that its text is toxic.

    Whole texts are read and nothing else counts.  Null and empty texts score as texts without evidence.  Ids
    may be null or repeat, each row being scored by itself.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)), pa.float64())], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, score double")
