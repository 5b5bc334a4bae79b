"""Tokens, mixing, page text, quality and benchmark leaks over small tables made up for the tests."""

import json

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkledger.llm import jobs, tokenfiles
from linkledger.llm.blocks import text_blocks
from linkledger.llm.decontaminate import drop_leaked, find_leaks
from linkledger.llm.maintext import extract_main_text
from linkledger.llm.mixture import _settle_bucket, apply_mix, mix_sources, source_targets
from linkledger.llm.quality import gram_features, keep_good, score_quality, train_quality
from linkledger.llm.linededup import drop_lines, line_bitmaps
from linkledger.llm.rules import judge_documents
from linkledger.llm.simhash import keep_one, near_duplicates
from linkledger.llm.tokencount import count_tokens
from linkledger.llm.tokenfiles import read_token_files, write_token_files

SCHEMA = "doc_id bigint, text string, source string, n string, h string, key string"


def _table(spark, rows):
    return spark.createDataFrame([(i, t, s, "n", "h", "key") for i, t, s in rows], SCHEMA)


def _texts(seed, n=60):
    draw = random.Random(seed)
    odd = [None, "", "  ", " a", "a  b   c ", "x <|endoftext|> y  <|endoftext|>", "a" * 300, "it's we'll", "日本語 123４", "\n\na \t b", "é ́x ﬁ ß", "q\x85r\x1cs"]
    return odd + ["".join(draw.choice("ab '\n\t0é!_<|>") for _ in range(draw.randint(0, 90))) for _ in range(n)]


def test_token_counts_agree_with_the_tokenizer(spark):
    content = jobs.tokenizer_file("byte_bpe_50k.json")
    reference = Tokenizer.from_str(content)
    draw = random.Random(9)
    texts = [*_texts(1), "a \xa0 \xa0 b", "a\n ", *("".join(draw.choice("ab  \xa0\n\u3000") for _ in range(12)) for _ in range(200))]
    rows = count_tokens(_table(spark, [(i, t, None) for i, t in enumerate(texts)]), content, limit=20).collect()
    want = [len(reference.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in rows} == {i: (len((t or "").encode()), n, n > 20) for i, (t, n) in enumerate(zip(texts, want, strict=True))}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, scratch, name):
    content = jobs.tokenizer_file(name)
    reference = Tokenizer.from_str(content)
    texts = _texts(2)
    ids = [None, 7, 7, *range(100, 100 + len(texts) - 3)]
    path = write_token_files(_table(spark, list(zip(ids, texts, [None] * len(texts), strict=True))), f"{scratch}/corpus", content, end_id=1)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == ids
    want = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 1] for i, t in zip(ids[3:], texts[3:], strict=True)}
    at = 0
    for r in rows:
        got = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == at and (r["doc_id"] in (None, 7) or got == want[r["doc_id"]])
        at += len(got)
    with open(f"{path}/corpus.json", encoding="utf-8") as f:
        assert json.load(f)["ids"] == at
    empty = write_token_files(_table(spark, []), f"{scratch}/empty", content, end_id=1)
    assert read_token_files(spark, empty).count() == 0


def test_each_word_is_learnt_once_and_few_at_a_time(monkeypatch):
    monkeypatch.setattr(tokenfiles, "LEARNT_TOGETHER", 7)
    coder = tokenfiles.WordEncoder(jobs.tokenizer_file("word_bpe_49k.json"))
    reference, asked = coder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, words, **options):
            asked.append(words)
            return reference.encode_batch_fast(words, **options)

    coder.tokenizer = Watched()
    texts = [" ".join(f"{a}{b}{mark}" for a in "abcde" for b in "xyz") for mark in (",", ".", "", "!?")] + [None, ""]
    for _ in range(2):
        ids, bounds = coder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [reference.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert max(map(len, asked)) <= 7
    assert max(Counter(w for words in asked for w in words).values()) == 1 and sum(map(len, asked)) <= 15 + 4
    monkeypatch.setattr(tokenfiles, "REMEMBERED_WORDS", 8)
    for i in range(9):  # a word that keeps coming back stays known while others are forgotten
        coder.encode(pa.array([f"aware {'b' * (i + 1)}q {'c' * (i + 1)}q {'d' * (i + 1)}q"]))
    assert sum("aware" in words for words in asked) == 1 and len(coder.known) + len(coder.earlier) < 20


def test_new_words_reach_the_tokenizer_in_few_texts():
    coder = tokenfiles.WordEncoder(jobs.tokenizer_file("word_bpe_49k.json"))
    reference, asked = coder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return reference.encode_batch_fast(texts, **options)

    coder.tokenizer = Watched()
    plain = [f"{a}{b}{c}{mark}" for a in "bdfgklmnéß" for b in "aeiouáö" for c in "prstvxyz" for mark in ("", ",")]
    odd = ["İzmir", "J\u030c", "j\u030c", "ΟΔΟΣ", "\u0958", "<|ENDOFTEXT|>", "<|endoftext|>", "it'S", "a.b.", "</w>"]  # letters that change their number or parts
    for words, most in ((plain, 20), ([w.upper() for w in plain if w.isascii()], 20), (odd + plain[::3], 200), ([*map(chr, range(0xC0, 0x250))], 500)):
        asked.clear()
        ids, bounds = coder.encode(pa.array([" ".join(words), *words]))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [reference.encode(t, add_special_tokens=False).ids for t in (" ".join(words), *words)]
        assert len(asked) <= most


def test_targets_share_out_what_capped_sources_leave():
    assert source_targets({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 1.5, 2) == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3})
    assert source_targets({"a": 0, None: 5}, {"a": 1, None: 1}, 1.5, 2) == pytest.approx({"a": 0, None: 7.5})


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr("linkledger.llm.mixture.BUCKET", 16)  # several levels of leftovers
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randint(0, 40)), draw.choice(["big"] * 8 + ["b", "c", None])) for i in range(600)] + [(None, None, "b"), (5, "more words", "b"), (5, "more words", "b")]
    docs = _table(spark, rows)
    mix = mix_sources(docs).collect()
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert {(r["doc_id"], r["source"]) for r in mix} == {(i, s) for i, _, s in rows}
    for source in {r["source"] for r in mix}:
        own = [r for r in mix if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
    out = apply_mix(docs, mix_sources(docs))
    assert out.columns == docs.columns
    copies = {(r["doc_id"], r["source"]): r["copies"] for r in mix}
    assert Counter((r["doc_id"], r["source"]) for r in out.collect()) == Counter({k: n * [(i, s) for i, _, s in rows].count(k) for k, n in copies.items() if n})
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_mix_of_small_sources_is_near_its_targets(spark, data_root, folder):
    sources = mix_sources(jobs.table(spark, f"{data_root}/{folder}", "documents")).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.02 * r["target"] for r in sources)


def test_meetings_keep_words_and_expected_copies():
    docs = [["s", i, size, 1.3, i] for i, size in enumerate([900, 400, 90, 41, 40, 7, 3])]
    copies = np.zeros(len(docs))
    for k in range(4000):
        out, last = _settle_bucket([d.copy() for d in docs], random.Random(k))
        assert all(d[3] in (1, 2) for d in out) and (last is None or 1 < last[3] < 2)
        met = [*out, last] if last else out
        assert sum(d[2] * d[3] for d in met) == pytest.approx(1.3 * 1481)
        for d in met:
            copies[d[1]] += d[3] / 4000
    assert copies == pytest.approx(1.3, abs=0.04)


def test_mix_counts_words_between_ascii_white_space(spark):
    texts = ["before six Boxes of 100 x", "a\x0bb\x0cc\td\r\ne", "f", "x0B", " \x0b\x0c ", "no\xa0break caf\xe9", "", None]
    got = {r["doc_id"]: r["size"] for r in mix_sources(_table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert got == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}


def test_pages_keep_the_article_only(spark):
    page = (
        "<html><head><title>t</title><script>x='</p>'</script></head><body class='no-comments'><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>"
        "<div class='post post-{0}'><h1>Head &amp; {0}</h1><p>First   part<br>goes\non.</p><ul><li>One item<li>Two items</ul><p>Last &lt;p&gt; words here.</div>"
        "<div class='sidebar'>More</div><div id=comments><p>Nice post by a reader!</p></div><form>Name</form><footer>(c)</footer>{1}"
    )
    want = "Head & {0}\nFirst part goes on.\nOne item\nTwo items\nLast <p> words here."
    rows = [(i, "http://a.example/x", page.format(i, "</body></html>" if i % 2 else "<div cla")) for i in range(4)]
    rows += [(9, None, None), (9, "", ""), (10, "https://a.example/", "plain text, a < b"), (11, "no url", "<p>only this</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, path string")
    got = sorted((r["page_id"], r["text"]) for r in extract_main_text(pages).collect())
    assert got == [*((i, want.format(i)) for i in range(4)), (9, ""), (9, ""), (10, "plain text, a < b"), (11, "only this")]
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["article", "main", "div class=story"])
def test_pages_keep_what_stands_around_the_largest_part(spark, tag):
    body = "".join(f"<p>Paragraph {i} of the article says something at length.</p>" for i in range(20))
    page = (
        f"<html><body><div class=top><a href=/>Home</a></div><div class=page><{tag}><h1><a href=/x>Title</a></h1><p>An intro.</p><div class=content>{body}</div><p>The end.</p></{tag.split()[0]}>"
        "<ul><li><a href=/1>Another story</a><li><a href=/2>One more story</a></ul></div><div>Imprint</div></body></html>"
    )
    pages = spark.createDataFrame([(1, "http://a.example/x", page)], "page_id bigint, url string, html string")
    lines = extract_main_text(pages).first()["text"].split("\n")
    assert lines == ["Title", "An intro.", *(f"Paragraph {i} of the article says something at length." for i in range(20)), "The end."]


def test_pages_of_a_host_with_two_templates_and_inserted_adverts(spark):
    # Pages made up for the test.
    prose = [f"Paragraph {i} of the story says something at length." for i in range(12)]
    body = "".join(f"<p>{x}</p>" for x in prose)
    bare = f"<div><a href=/>Home</a> <a href=/n>News</a></div><div>{body}</div><div>Imprint of the publisher</div>"
    teaser = f"<div class=story><p>A short teaser.</p></div><div class=long>{body}</div>"
    advert = f"<main><header><h1>Title</h1></header><p class='advert'>Buy now</p><p class=cookie-notice>We store things<p>Start <span class=\"ad\">cheap</span> here.</p>{body}</main>"
    pages = [(1, "http://bare.example/1", bare), (2, "http://two.example/1", teaser), (6, "http://ads.example/1", advert)]
    pages += [(i, f"http://two.example/{i}", f"<div class=story>{body}{body}</div>") for i in (3, 4, 5)]
    got = {r["page_id"]: r["text"].split("\n") for r in extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[1] == prose and got[2] == prose and got[3] == prose + prose
    assert got[6] == ["Title", "Start here.", *prose]


def test_quality_on_documents_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = jobs.document_quality(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert len(rows) > 500
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.97
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)


def test_quality_of_odd_tables(spark):
    docs = _table(spark, [(1, "good plain words here", None), (2, "### $$$ %%% ###", None), (3, None, None), (3, "", None), (None, "x", None)])
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (77, 0)], "doc_id bigint, quality int")
    model = train_quality(docs, labels)
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, model).collect())
    assert keep_good(docs, model, least=0.0).count() == 5 and keep_good(docs, model).columns == docs.columns
    assert {r["score"] for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def _slow_figures(text):
    space = " \t\n\x0b\x0c\r"
    words = [w.decode() for w in (text or "").encode().split()]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    twice = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if x.strip(space)]
    failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(twice), failed


def test_rules_against_plain_loops(spark):
    draw = random.Random(4)
    run = "one two three four five six seven eight nine ten".split()
    texts = _texts(5, 20) + [" ".join(draw.choice(run) if draw.random() < 0.2 else run[i % 10] for i in range(draw.randint(0, 90))) + draw.choice(["", "\nx.\nx.\n x."]) for _ in range(60)]
    rows = judge_documents(_table(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == _slow_figures(texts[r["doc_id"]])
        assert not (r["base_failed"] and r["kept"])
    good = " ".join(f"Sentence number {i} says something of its own." for i in range(9))
    menu = "\n".join(f"Home | News {i} | About" for i in range(20))
    judged = {r["doc_id"]: r for r in judge_documents(_table(spark, [(1, f"{good}\nHome | News | About", None), (2, f"{menu}\nA sentence.", None)])).collect()}
    assert (judged[1]["kept"], judged[1]["clean_text"]) == (True, good)
    assert (judged[2]["kept"], judged[2]["clean_text"]) == (False, "A sentence.")


def test_leaks_against_sets_of_shingles(spark):
    draw = random.Random(6)
    pool = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(draw.choices(pool, k=draw.randint(1, 40)))) for i in range(25)] + [(25, None), (None, "a b c d e f"), (3, "extra words for the third item here")]
    docs = []
    for i in range(80):
        words = draw.choices(pool, k=draw.randint(0, 200))
        if draw.random() < 0.5:
            item = items[draw.randrange(25)][1].split()
            for _ in range(draw.randint(0, 2)):
                item[draw.randrange(len(item))] = "changed"
            words[5:5] = item
        docs.append((i, ", ".join(words).upper(), None))
    docs += [(None, items[0][1], None), (200, None, None), (7, items[1][1], None)]

    def runs(texts, n):
        words = ((t or "").lower().replace(",", "").split() for t in texts)
        return {tuple(w[i : i + n]) for w in words for i in range(len(w) - n + 1)}

    def shingles(texts):  # a text of fewer than five words is one shingle
        return set().union(*(runs([t], min(5, len((t or "").split()))) for t in texts if (t or "").split()))

    ids = {i for i, *_ in docs if i is not None}
    have = {i: set().union(*(runs([t for j, t, _ in docs if j == i], n) for n in range(1, 6))) for i in ids}
    want = {}
    for item in {i for i, _ in items if i is not None}:
        own = shingles(t for j, t in items if j == item)
        want |= {(d, item): (len(own & s), len(own)) for d, s in have.items() if own and len(own & s) >= 0.8 * len(own)}
    assert any(n == 1 for _, n in want.values())
    assert len(want) > 10
    table = _table(spark, docs)
    leaks = find_leaks(table, spark.createDataFrame([(*i, "h") for i in items], "item_id bigint, text string, h string"))
    assert {(r["doc_id"], r["item_id"]): (r["shared"], r["item_shingles"]) for r in leaks.collect()} == want
    clean = drop_leaked(table, leaks)
    assert clean.columns == table.columns and clean.where("doc_id is null").count() == 1
    assert {r["doc_id"] for r in clean.collect()} == {i for i, *_ in docs} - {d for d, _ in want}
    assert find_leaks(table.limit(0), table.limit(0).withColumnRenamed("doc_id", "item_id")).count() == 0


def test_leaks_of_short_items_and_unspaced_scripts(spark):
    docs = ["On a log sat four little green frogs, asleep.", "昨日は雨が降りました。東京の桜はとても綺麗です。また来ます", "Four little frogs, green", "東京の桜。はとても綺麗", "« Été », dit-il", None, "ฝนตกหนักมากที่กรุงเทพ"]
    items = ["four little green frogs", "東京の桜はとても綺麗です", "été dit", "", "ตกหนักมาก"]
    items = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = find_leaks(_table(spark, [(i, t, None) for i, t in enumerate(docs)]), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1), (4, 2), (6, 4)}


def test_steps_take_columns_of_any_name(spark):
    names = ["a.b", "__kept", "__row", "__copy", "__keep", "__id", "row", "id", "first", "place", "draw", "copies", "mix_id", "n"]
    texts = [(1, "one two three four", "s"), (1, "five six seven", "s"), (2, "one two three four", "s"), (None, None, None)]
    docs = spark.createDataFrame([(*r, *names) for r in texts], f"doc_id bigint, text string, source string, {', '.join(f'`{n}` string' for n in names)}")
    one = keep_one(docs, near_duplicates(docs))
    assert one.columns == docs.columns and one.count() == 2
    assert sorted(map(str, one.collect())) == sorted(map(str, keep_one(docs.repartition(3), near_duplicates(docs)).collect()))
    mixed = apply_mix(docs, mix_sources(docs))
    assert mixed.columns == docs.columns and {r["a.b"] for r in mixed.collect()} == {"a.b"}
    dropped = drop_lines(docs, line_bitmaps(docs, min_chars=5, min_docs=2))
    assert dropped.columns == docs.columns and sorted(str(r["text"]) for r in dropped.collect()) == ["", "None", "five six seven", "one two three four"]


def test_rules_know_the_stops_of_many_scripts(spark):
    # Lines made up for the test: the same words in another order each.
    draw = random.Random(2)

    def lines(words, stop):
        return "\n".join(" ".join(draw.sample(words.split(), 12)) + stop for _ in range(8))

    hindi = lines("गाँव के लोग सुबह खेत में काम करने जाते हैं और शाम को लौटते", "।")
    thai = lines("ชาวบ้าน ออกไป ทำงาน ในไร่ ในนา ตอนเช้า และ กลับมา บ้าน ตอนเย็น ทุกวัน เสมอ ครับ", "")
    english = lines("villagers go to work in the fields each morning and return home at dusk", "")
    judged = judge_documents(_table(spark, [(1, hindi, None), (2, thai, None), (3, english, None)]))
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {1: True, 2: True, 3: False}


def test_pipeline_runs_on_odd_tables(spark, data_root):
    docs = jobs.table(spark, f"{data_root}/odd", "documents")
    for name, step in corpus_pipeline.STAGES:
        out = step(spark, docs, f"{data_root}/odd")
        assert name == corpus_pipeline.STAGES[-1][0] or out.columns == docs.columns
        docs = out if name == "token files" else spark.createDataFrame(out.collect(), out.schema)
    sizes = docs.agg(F.sum("n_tokens"), F.max(F.col("start") + F.col("n_tokens"))).first()
    assert sizes[0] == sizes[1]


def test_texts_of_a_block_start_anew():
    from linkledger.llm.blocks import shingle_hashes

    texts = pa.array(["a b", None, "c d e", "", "a b"])
    (_, data, bounds), = text_blocks(texts)
    at, h = shingle_hashes(data, bounds, 2)
    assert at.tolist() == [0, 2, 2, 4] and h[0] == h[3] and len(set(h.tolist())) == 3


def test_features_of_many_texts_take_little_memory():
    texts = pa.array([f"text {i} " + "some words of it " * 50 for i in range(5000)])
    tracemalloc.start()
    n = sum(1 for _, data, bounds in text_blocks(texts) for _ in gram_features(data, bounds))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(texts) and peak < 50 << 20
