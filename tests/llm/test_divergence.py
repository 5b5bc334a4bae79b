"""Differences between sources against exact arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linkledger.llm.divergence import compare_sources, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows, min_docs, top):
    docs, held, counts = defaultdict(list), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        docs[lang].append(source)
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    return _compare(docs, {lang: {t for t, n in c.items() if n >= min_docs} for lang, c in held.items()}, counts, top)


def _compare(docs, kept, counts, top):
    out = []
    for lang, sources in docs.items():
        terms, whole = kept[lang], Counter()
        for s in set(sources):
            whole.update({t: n for t, n in counts[lang, s].items() if t in terms})

        def shares(count, terms=terms):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        by, usual = {s: shares(counts[lang, s]) for s in set(sources)}, shares(whole)
        for s, p in by.items():
            pairs = [(o, sum(gap(p[t], q[t]) for t in terms)) for o, q in by.items() if o != s]
            more = [(t, gap(p[t], usual[t])) for t in terms if counts[lang, s][t] and p[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", more)):
                ranked = enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1)
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in ranked if part == "pair" or rank <= top]
    return sorted(out)


def test_sources_against_exact_arithmetic(spark):
    draw = random.Random(12)
    words = ["the", "The", "Éa", "éa", "über", "日本", "x1y", "don't", "a\u0000b", "😀z", "ﬁ", "İ"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(None, None, None), ("", "s", "the"), ("en", "bare", None), ("en", "bare", "123 ..."), ("tiny", "a", "the the"), ("tiny", None, "the"), ("no/ne", "b", "1")]
    for lang, n in (("en", 150), ("de", 60), (None, 40), ("a/b =%", 20)):
        for _ in range(n):
            source = draw.choice(["s1", "s1", "s2", "S3", None, "é"])
            rows.append((lang, source, draw.choice([" ", "\n", "-"]).join(draw.choices(words[draw.randint(0, 9) :], k=draw.randint(0, 30)))))
    rows += rows[40:60] + [("en", "long", "the " * 50_000)]
    docs = spark.createDataFrame([(*r, "i", 1) for r in rows], "lang string, source string, text string, item string, n int")
    for min_docs, top in ((10, 10), (25, 2)):
        assert sorted(map(tuple, source_divergence(docs, min_docs=min_docs, top=top).collect())) == _expected(rows, min_docs, top)
    assert source_divergence(docs.limit(0)).count() == 0
    assert {r["value"] for r in source_divergence(docs, min_docs=10_000).collect()} == {0}


def test_counts_beyond_floating_point_stay_exact(spark):
    counts = {("en", "a"): Counter(x=9 * 10**15 + 1, y=3, z=7 * 10**14), ("en", "b"): Counter(x=2 * 10**15 + 7, z=10**15 + 1), ("en", "c"): Counter()}
    rows = [(*g, t, n) for g, c in counts.items() for t, n in c.items()]
    got = compare_sources(spark.createDataFrame(list(counts), "lang string, source string"), spark.createDataFrame(rows, "lang string, source string, term string, n long"), 10)
    assert sorted(map(tuple, got.collect())) == _compare({"en": ["a", "b", "c"]}, {"en": set("xyz")}, counts, 10)
    assert got.where(F.col("value") < 0).count() == 0
