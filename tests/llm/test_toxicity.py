"""Toxicity scores: accuracy on labels held out, and odd tables."""

import zlib

import numpy as np
import pyarrow as pa

from linkledger.llm import jobs
from linkledger.llm.toxicity import ToxicityModel, evidence, score_toxicity, spelled, train_toxicity


def test_toxicity_on_documents_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.document_toxicity(spark, folder)
    rows = scored.join(jobs.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert len(rows) > 400
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    caught = [r["predicted"] for r in rows if r["toxic"] and r["lang"] == "en"]
    others = [r["predicted"] for r in rows if r["toxic"] and r["lang"] in ("de", "fr")]
    wrong = [r["predicted"] for r in rows if not r["toxic"]]
    assert np.mean(caught) > 0.75 and np.mean(others) > 0.5 and np.mean(wrong) < 0.02


def test_toxicity_of_odd_tables(spark):
    # Insults and plain sentences made up for the test.
    rows = [(i, f"Report {i} on the harvest of the year {i * 7} was read and noted." + " You utter nincompoop, you blithering fool!" * (i % 2)) for i in range(80)]
    odd = [(None, "x"), (500, None), (500, ""), (501, "A nincompoop, you blithering fool! " * 9), (502, "The harvest was noted. " * 20_000), (502, "ß" * 301)]
    docs = spark.createDataFrame([(*r, 0.5, "y") for r in rows + odd], "doc_id bigint, text string, score double, y string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(1, 1), (3, None), (None, 1), (900, 0)], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels)
    got = score_toxicity(docs, model).collect()
    assert len(got) == len(rows + odd) and all(0 <= r["score"] <= 1 for r in got)
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[501] > 0.5 > score[502]
    assert sorted(map(str, got)) == sorted(map(str, score_toxicity(docs.repartition(5), train_toxicity(docs.repartition(3), labels)).collect()))
    assert len({r["score"] for r in score_toxicity(docs, train_toxicity(docs, labels.where("toxic = 1"))).collect()}) == 1
    assert len({r["score"] for r in score_toxicity(docs, train_toxicity(docs.limit(0), labels)).collect()}) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0


def in_bytes(text: str) -> bytes:
    return spelled(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())])).tobytes()


def test_beginnings_of_words_match_only_beginnings():
    texts = ["Bad badly", "", " unbad", "bad"]
    bounds = np.cumsum([0, *map(len, texts)])
    whole = spelled(np.frombuffer("".join(texts).encode(), np.uint8), bounds).tobytes()
    assert whole == b"".join(map(in_bytes, texts))
    assert in_bytes("bad") in in_bytes("a badly") and in_bytes("bad") not in in_bytes("unbad")


def test_savings_are_those_of_single_windows():
    model = ToxicityModel(in_bytes("the harvest of the year was noted " * 9), in_bytes("blithering fool " * 3), 1, 1.0, 0.0)
    texts = ["Blithering fool of the year " * 9, "", "short", "the harvest " * 30]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    text, saved = model.savings(data, bounds)
    assert np.bincount(text, minlength=4).tolist() == [3, 0, 1, 4] and saved[0] > 0
    first = in_bytes(texts[0])[: len(texts[0]) // 3]
    assert saved[0] == len(model.compressors[0].compress(first)) - len(model.compressors[1].compress(first))
    want = evidence(text, saved, 4, 1)
    assert np.allclose(model.scores(pa.array(texts)), 1 / (1 + np.exp(-want)))
