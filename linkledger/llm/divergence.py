"""How the word use of each source differs from that of the other sources in its language.

Every language gets its own count vectoriser with all terms that enough of its documents hold.  The exact
sparse count vectors of the documents are summed by source.  Two sources are then compared over the whole
vocabulary from the terms that they do use: terms missing from a source all have the same share there,
so they are counted and not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkledger.llm.blocks import text_blocks
from linkledger.llm.storage import stored
from linkledger.sources.workspace import new_work_dir

#: The byte of a term for each byte of text, with 0 for ASCII other than letters.
_TERM_BYTE = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 0 for b in range(256)], np.uint8)
UNIT = 1_000_000_000
_ALL_TERMS = (1 << 31) - 1


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences in billionths, rounded down, plus one."""
    exact = [F.lit(UNIT).cast("decimal(10,0)"), (count + 2).cast("decimal(20,0)"), (total + 2 * terms).cast("decimal(20,0)")]
    return F.call_function("div", exact[0] * exact[1], exact[2]) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def split_terms(texts: pa.Array) -> pa.Array:
    """The terms of every text, in order: runs of letters and non-ASCII characters, ASCII letters in lower case."""
    parts = []
    for _, data, bounds in text_blocks(texts):
        low = _TERM_BYTE[data]
        inside = low > 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[bounds[:-1][bounds[:-1] < len(data)]] |= inside[bounds[:-1][bounds[:-1] < len(data)]]
        starts = np.flatnonzero(first)
        letters = np.concatenate([[0], np.cumsum(inside)])  # letters before each byte
        offsets = np.append(letters[starts], letters[-1]).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(low[inside]))
        parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int32()), terms))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["part"], batch["source"], split_terms(batch["text"])], ["part", "source", "terms"])


def _sum_by(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its values."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(value[order], first) if len(first) else value[:0]


def _vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sparse vectors (source, i, n) summed by source within each batch, one row for each entry."""
    for batch in batches:
        source = batch["source"].dictionary_encode()
        owner = np.repeat(source.indices.to_numpy().astype(np.int64), batch["i"].value_lengths().to_numpy())
        key, n = _sum_by(owner << 32 | batch["i"].flatten().to_numpy(), batch["n"].flatten().to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_arrays([source.dictionary.take(pa.array(key >> 32)), pa.array((key & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], ["source", "i", "n"])


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, a, b, x): what the terms that two sources both use change in their distance; rows come ordered by term."""

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        lang, source = (rows[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
        in_lang, by = (c.indices.to_numpy().astype(np.int64) for c in (lang, source))
        p, none, run, n = rows["p"].to_numpy(), rows["none"].to_numpy(), starts(rows).cumsum(), len(source.dictionary)
        for step in range(1, len(rows)):  # each row with the one so many places on, as long as any two share a term
            a = np.flatnonzero(run[step:] == run[:-step])
            if not len(a):
                return
            b = a + step
            x = gap(p[a], p[b]) - gap(p[a], none[b]) - gap(none[a], p[b]) + gap(none[a], none[b])
            key, x = _sum_by((in_lang[a] * n + by[a]) * n + by[b], x)
            names = lang.dictionary.take(pa.array(key // (n * n))), source.dictionary.take(pa.array(key // n % n)), source.dictionary.take(pa.array(key % n))
            yield pa.RecordBatch.from_arrays([*names, pa.array(x)], ["lang", "a", "b", "x"])

    def starts(rows: pa.Table) -> np.ndarray:
        """Whether each row is the first of its term."""
        codes = [rows[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "term")]
        return np.logical_or.reduce([np.diff(c, prepend=-1) != 0 for c in codes])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        if len(held):
            last = int(np.flatnonzero(starts(held))[-1])  # the last term may go on in the next batch
            yield from pairs(held.slice(0, last))
            held = held.slice(last)
    if held:
        yield from pairs(held)


def term_counts(docs: DataFrame, languages: list[str], min_docs: int) -> Iterator[DataFrame]:
    """(lang, source, term, n) for each language: occurrences by source of the terms that ``min_docs`` of its documents hold.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "language-terms")
    kind = "part string, source string, terms array<string>"
    found = docs.select(F.md5("lang").alias("part"), "source", "text").mapInArrow(_terms, kind)
    found.write.partitionBy("part").option("parquet.enable.dictionary", "false").parquet(path)  # too many terms for one
    rows = spark.read.schema(kind).parquet(path)
    # The vectoriser refuses to learn nothing, so it also learns a blank, which no text has as a term.
    blank = spark.createDataFrame([([" "],)] * min_docs, "terms array<string>")
    for lang in languages:
        own = rows.where(F.col("part") == F.md5(F.lit(lang))).select("source", "terms")
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=_ALL_TERMS).fit(own.select("terms").union(blank))
        words = pa.array(model.vocabulary, pa.string())
        names = spark.createDataFrame(pa.table({"i": np.arange(len(words), dtype=np.int32), "term": words}))
        vector = F.unwrap_udt("vector")
        vectors = model.transform(own).select("source", vector["indices"].alias("i"), vector["values"].alias("n"))
        sums = vectors.mapInArrow(_vector_sums, "source string, i int, n long").groupBy("source", "i").agg(F.sum("n").alias("n"))
        yield sums.join(names, "i").select(F.lit(lang).alias("lang"), "source", "term", "n")


def source_divergence(docs: DataFrame, *, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source stands from the others, and by which terms.

    Part "pair" has a row for each other source of the language, with the sum over all terms of
    (p - q)^2 / (p + q), where p and q are a term's shares in the two sources.  Part "term" has the ``top``
    terms that the source uses more than its language does, by the same measure.  Ranks go by falling value,
    then by item.  Terms are runs of letters and non-ASCII characters; ASCII letters are lower-cased.

    Nulls count as empty strings.  Every row is a document of its own, repeated or not.  A language without
    any term in ``min_docs`` documents has pairs of value 0 and no terms.  Other columns are ignored.
    The vocabulary of one language at a time passes through the driver, and so does a row for each language.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))))
    sizes = stored(docs.groupBy("lang", "source").agg(F.count("*").alias("docs")), "source-sizes")
    languages = [r["lang"] for r in sizes.groupBy("lang").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).orderBy("lang").collect()]
    path = new_work_dir(docs.sparkSession, "term-counts")
    kind = "lang string, source string, term string, n long"
    docs.sparkSession.createDataFrame([], kind).write.parquet(path)
    for counts in term_counts(docs, languages, min_docs) if languages else []:
        counts.write.mode("append").parquet(path)
    return compare_sources(sizes, docs.sparkSession.read.schema(kind).parquet(path), top)


def compare_sources(sizes: DataFrame, counts: DataFrame, top: int) -> DataFrame:
    """The result of ``source_divergence`` from its sources (lang, source) and their counts (lang, source, term, n)."""
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("total"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = sizes.select("lang", "source").join(used, ["lang", "source"], "left").join(langs, "lang").select("lang", "source", "v", F.coalesce("n", F.lit(0)).alias("size"))
    groups = groups.withColumn("none", _share(F.lit(0), F.col("size"), F.col("v")))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", "none", _share(F.col("n"), F.col("size"), F.col("v")).alias("p"))

    a, b = ("lang", F.col("source").alias("a")), ("lang", F.col("source").alias("b"))
    others = groups.select(*b, F.col("none").alias("none_b"))
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    # As if neither source used any term, then corrected for the terms of each, then for those of both.
    neither = _gap(F.col("none_a"), F.col("none_b"))
    base = groups.select(*a, "v", F.col("none").alias("none_a")).join(others, "lang").where("a <> b").select("lang", "a", "b", (F.col("v") * neither).alias("x"))
    alike = shares.groupBy(*a, F.col("none").alias("none_a"), "p").agg(F.count("*").alias("terms"))
    single = alike.join(others, "lang").where("a <> b").groupBy("lang", "a", "b").agg(F.sum(F.col("terms") * (_gap(F.col("p"), F.col("none_b")) - neither)).alias("x"))
    together = shares.select("lang", "term", "source", "p", "none").repartition("lang", "term").sortWithinPartitions("lang", "term")
    common = together.mapInArrow(_common_terms, "lang string, a string, b string, x long")
    parts = base.union(single.union(common).select("lang", both_ways, "x").select("lang", "way.a", "way.b", "x"))
    unknown = sizes.join(langs, "lang", "left_anti").select("lang", "source")
    empty = unknown.select(*a).join(unknown.select(*b), "lang").where("a <> b").select("lang", "a", "b", F.lit(0).cast("long").alias("x"))
    pairs = parts.union(empty).groupBy("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item")).agg(F.sum("x").alias("value"))

    usual = whole.join(langs, "lang").select("lang", "term", _share(F.col("all"), F.col("total"), F.col("v")).alias("q"))
    more = shares.join(usual, ["lang", "term"]).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
