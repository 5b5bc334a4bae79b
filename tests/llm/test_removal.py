"""Line removal, repeated passages and near copies against plain loops over small tables."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from linkledger.llm import substrings
from linkledger.llm.linededup import drop_lines, line_bitmaps, line_summary
from linkledger.llm.simhash import allocate_thresholds, fingerprint, keep_one, near_duplicates
from linkledger.llm.substrings import remove_spans, repeated_spans

SCHEMA = "doc_id bigint, text string, lang string, h string"


def _table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in zip(ids or range(len(texts)), texts, strict=True)], SCHEMA)


def _words(draw, n):
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(n))


def test_lines_against_a_plain_loop(spark):
    draw = random.Random(1)
    lines = [_words(draw, 6) for _ in range(12)] + ["short", "", "   ", "x" * 19, "y" * 20]
    texts = ["\n".join(f"  {draw.choice(lines).upper() if draw.random() < 0.2 else draw.choice(lines)}\t" for _ in range(draw.randint(0, 9))) for _ in range(60)] + [None, "", "\n"]
    space = " \t\n\x0b\x0c\r"

    def key(line):
        return line.strip(space).encode().lower().decode()

    holders = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    docs = _table(spark, texts)
    got = {r["doc_id"]: r for r in line_summary(docs, line_bitmaps(docs)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        own = (t or "").split("\n")
        keep = [x for x in own if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i)]
        want = (len(own), len(own) - len(keep), hashlib.sha256("\n".join(keep).encode()).hexdigest())
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_sha256"]) == want


def test_dropping_lines_keeps_columns_and_rows(spark):
    line = "a line that everyone repeats"
    docs = _table(spark, [line, f"{line}\nown", line, None, line], [1, 2, 2, 3, None])
    assert line_bitmaps(docs, min_docs=3).count() == 0  # two ids hold the line
    out = drop_lines(docs, line_bitmaps(docs, min_docs=2))
    assert out.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out.where("text is not null").collect()) == [(0, line), (1, ""), (2, line), (2, f"{line}\nown")]
    assert line_summary(docs.limit(0), line_bitmaps(docs.limit(0))).count() == 0


def _repeats(texts, length):
    starts = {}
    for i, t in enumerate(texts):
        for j in range(len(t) - length + 1):
            starts.setdefault(t[j : j + length], []).append((i, j))
    gone = [bytearray(len(t)) for t in texts]
    for places in starts.values():
        for i, j in places if len(places) > 1 else []:
            gone[i][j : j + length] = b"\1" * length
    return gone


@pytest.mark.parametrize("length", [110, 400])
def test_passages_against_a_plain_search(spark, length):
    draw = random.Random(length)
    shared = [_words(draw, 90) for _ in range(4)]
    texts = []
    for i in range(40):
        cut = [s[draw.randint(0, 60) : len(s) - draw.randint(0, 60)] for s in draw.choices(shared, k=draw.randint(0, 2))]
        texts.append("".join(_words(draw, draw.randint(0, 40)) + c for c in cut) + _words(draw, draw.randint(0, 30)))
    texts += [None, "", texts[3], texts[3] + "!", "ab" * 700, "c" * 399, "c" * 401, shared[0][:400], "é" * 300]
    raw = [(t or "").encode() for t in texts]
    docs = _table(spark, texts)
    got = {r["doc_id"]: r for r in remove_spans(docs, repeated_spans(docs, length=length)).collect()}
    assert len(got) == len(texts)
    for i, gone in enumerate(_repeats(raw, length)):
        kept = bytes(b for b, g in zip(raw[i], gone, strict=True) if not g)
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(raw[i]), sum(gone), spans, kept), i


def test_texts_that_share_an_id_are_told_apart(spark):
    draw = random.Random(5)
    shared, own = _words(draw, 130), _words(draw, 130)
    docs = _table(spark, [shared, own, shared, None], [1, 1, 2, 1])
    got = remove_spans(docs, repeated_spans(docs)).collect()
    assert sorted(bytes(r["kept"]).decode() for r in got) == ["", "", "", own]


def test_passages_around_a_very_common_notice(spark, monkeypatch):
    monkeypatch.setattr(substrings, "TOGETHER", 8)
    ordered, largest = substrings.partial_spans, []

    def watched(reps, length):
        largest.append(reps.groupBy("h").count().agg(F.max("count")).first()[0] or 0)
        return ordered(reps, length)

    monkeypatch.setattr(substrings, "partial_spans", watched)
    draw = random.Random(8)
    notice, before, after = (_words(draw, n) for n in (120, 60, 60))
    texts = []
    for i in range(60):
        size = draw.choice([150, 340, 390, 399, 400, 430])
        around = draw.randint(0, 120), draw.randint(0, 120)
        texts.append(_words(draw, draw.randint(0, 60)) + before[len(before) - around[0] :] + notice[:size] + after[: around[1]] + _words(draw, draw.randint(0, 60)))
    texts += [texts[0], notice[:400], notice[:399], _words(draw, 200)]
    docs = _table(spark, texts)
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_spans(docs, repeated_spans(docs)).collect()}
    raw = [t.encode() for t in texts]
    gone = _repeats(raw, 400)
    assert 0 < sum(map(any, gone)) < len(texts)
    assert got == {i: bytes(b for b, g in zip(raw[i], gone[i], strict=True) if not g) for i in range(len(raw))}
    assert max(largest) <= 8  # no task has to hold all contexts of the notice


def test_passages_of_odd_tables(spark):
    docs = _table(spark, ["z" * 500, "z" * 500, "q" * 30, None], [1, 1, None, None])
    assert sorted((r["n_bytes"], r["n_removed"]) for r in remove_spans(docs, repeated_spans(docs)).collect()) == [(0, 0), (30, 0), (500, 500), (500, 500)]
    assert remove_spans(docs.limit(0), repeated_spans(docs.limit(0))).count() == 0


def _slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_against_all_pairs(spark):
    draw = random.Random(5)
    base = [_words(draw, 150).split() for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "two words", *(" ".join(b) for b in base)]
    for _ in range(150):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice("xyz")
        texts.append(" ".join(words))
    ids = [10 * i + 3 for i in range(len(texts))]
    draw.shuffle(ids)
    prints = {i: _slow_fingerprint(t) for i, t in zip(ids, texts, strict=True)}
    assert all(fingerprint(t) == prints[i] for i, t in zip(ids, texts, strict=True))
    root = {i: i for i in ids}
    for _ in ids:
        step = {i: min(root[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= 3) for i in ids}
        if step == root:
            break
        root = step
    assert len(set(root.values())) < len(ids) - 20
    docs = _table(spark, texts, ids)
    groups = near_duplicates(docs)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in groups.collect()} == {i: (f"{prints[i]:016x}", root[i]) for i in ids}
    kept = keep_one(docs, groups)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_near_copies_of_odd_tables(spark):
    docs = _table(spark, ["a b c d e", "a b c d e", "v w x y z", None, "a b c d e"], [4, 4, 4, None, 9])
    groups = near_duplicates(docs)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in groups.collect()) == [(0, 0), (4, 4), (4, 4), (4, 4), (9, 4)]
    assert sorted(r["doc_id"] or 0 for r in keep_one(docs, groups).collect()) == [0, 4]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(docs.select("doc_id", F.lit("same").alias("text"))).count() == 5


def test_thresholds_add_up_at_the_least_cost():
    cheap, dear = {-1: 0.0, 0: 5.0, 1: 6.0}, {-1: 0.0, 0: 50.0, 1: 900.0}
    assert allocate_thresholds([dear, cheap, cheap], 1) == [-1, 1, 1]
    assert sum(allocate_thresholds([cheap, dear, dear], 0)) == 0
