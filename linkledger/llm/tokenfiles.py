"""Writing a corpus as flat files of token ids, and reading them back.

A corpus folder holds, for each shard, the ids of its documents one after the
other (``.ids``, unsigned 16- or 32-bit), where each document starts in the
shard (``.starts``, unsigned 64-bit, one more than there are documents) and the
document ids (``.docs``, signed 64-bit; the smallest value stands for null).
``corpus.json`` lists the shards in order with the documents and ids before
each, so a training job can map the files into memory and find any document
without reading the rest.  All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, batched, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkledger.llm.blocks import text_blocks

#: About how many distinct words a worker remembers; those not met for longest go first.
REMEMBERED_WORDS = 1 << 19
#: Words given to the tokenizer at a time.
LEARNT_TOGETHER = 1 << 7
#: From how many words on these are given as one text, if the ids show where each word ends.
JOINED_WORDS = 1 << 4
#: Bytes of text whose words are looked up together, each distinct word once.
ENCODED_BYTES = 1 << 22
_NULL_ID = np.iinfo(np.int64).min
_PROBE = ["It's", "12", "<|x|>", "Éá,", "a-b", "..."]
#: Marks that often follow a word without white space.
_MARKS = ".,;:!?*#$%&"
_MARKED_WORD = rf"([A-Za-z])([{_MARKS}]+)(\s|$)"


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path in it."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class WordEncoder:
    """Encodes texts with a tokenizer, remembering the ids of words if the tokenizer drops white space.

    Such a tokenizer treats the words between white space one by one, so the ids of a text are those of
    its words in a row.  If it also parts words from the marks after them, each is looked up by itself, so "word"
    and "word," are learnt and remembered once, as are "word" and "Word" if case makes no difference to it.  Any other
    tokenizer gets each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        apart = [i for word in _PROBE for i in self._ids(word)]
        self.by_word = all(self._ids(gap.join(["", *_PROBE, ""])) == apart for gap in (" ", "\n", " \t\r\n  "))
        marks = [*_MARKS, "...", "!?", ".,", "***"]
        self.apart = self.by_word and all(self._ids(w + m) == self._ids(w) + self._ids(m) for w in ("It", "it's", "wordplay", "Éa") for m in marks)
        self.any_case = self.by_word and self._ids(ascii_uppercase) == self._ids(ascii_lowercase)
        self.ends_word = self._last_ids()
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def _last_ids(self) -> np.ndarray | None:
        """Which ids stand at the end of a word only, if every word must end in one of them."""
        suffix, vocab = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        if not suffix or any(c + suffix not in vocab for c in ByteLevel.alphabet()):
            return None
        last = np.zeros(max(vocab.values()) + 1, bool)
        last[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        return last

    def _ask(self, words: tuple[bytes, ...], letters: bool) -> list[bytes]:
        """The tokenizer's ids of some words; many words of letters only cost half as much in one text as one by one."""
        if letters and self.ends_word is not None and len(words) >= JOINED_WORDS:
            [found] = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
            ids = np.array(found.ids, self.kind)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * self.kind.itemsize
            if len(ends) == len(words):  # else a letter was taken apart, as a dotted capital I is
                data = ids.tobytes()
                return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def _learn(self, words: set[bytes]) -> None:
        """Bring some words into ``known``: from earlier ones, or a few at a time from the tokenizer, whose answers take much memory."""
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.earlier = {}, self.known
        words = words.difference(self.known)
        self.known.update((w, self.earlier[w]) for w in words if w in self.earlier)
        words = words.difference(self.known)
        letters = {w for w in words if w.decode().isalpha()}
        for group in (letters, words - letters):
            for some in batched(group, LEARNT_TOGETHER):
                self.known.update(zip(some, self._ask(some, group is letters), strict=True))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all texts in a row, and where each text starts and the last one ends."""
        if not self.by_word:
            found = [self._ids(t or "") for t in texts.to_pylist()]
            return np.array([i for ids in found for i in ids], self.kind), np.cumsum([0, *map(len, found)])
        texts = texts.fill_null("")
        if self.apart:
            texts = pc.replace_substring_regex(texts, _MARKED_WORD, r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct, which = words.dictionary, words.indices
        if self.any_case:
            folded = pc.if_else(pc.ascii_is_alpha(distinct), pc.ascii_lower(distinct), distinct).dictionary_encode()
            distinct, which = folded.dictionary, folded.indices.take(which)
        wanted = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        self._learn(set(wanted))
        found = [self.known[w] for w in wanted]
        ends = np.cumsum([0, *map(len, found)]) // self.kind.itemsize
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), self.kind))).take(which)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[np.cumsum([0, *split.value_lengths().to_numpy()])]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process, kept from task to task.

    Spark already keeps every core busy with a task, so the tokenizer starts no threads of its own unless told to.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, *, end_id: int, doc_id: str = "doc_id", text: str = "text") -> str:
    """Encode every text, add ``end_id`` to each and write the corpus folder ``path`` in ascending order of ids.

    ``tokenizer_json`` is the content of a tokenizer file.  Special tokens are not added.  A null text is
    empty and so holds ``end_id`` alone.  Rows with a null id come first; rows that repeat an id stand next to each
    other, each a document of its own.  An empty table gives a corpus without shards.  Other columns are
    ignored.  Returns ``path``.

    Each attempt of a task writes files under names of its own, and only the names that reached the index
    count, so tasks may be repeated or lost at any time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        fs, folder = file_system(path)
        stem, names, sizes, out = uuid.uuid4().hex, [], [], None
        for batch in batches:
            names.append(np.array(batch.column(0).fill_null(_NULL_ID), "<i8"))
            if out is None and batch.num_rows:
                fs.create_dir(folder)
                out = fs.open_output_stream(f"{folder}/{stem}.ids")
            for row, _, texts in text_blocks(batch.column(1), ENCODED_BYTES):
                ids, bounds = coder.encode(batch.column(1).slice(row, len(texts) - 1))
                out.write(np.insert(ids, bounds[1:], end_id).tobytes())
                sizes.append(np.diff(bounds) + 1)
        if out is None:
            return
        out.close()
        starts = np.cumsum(np.concatenate([[0], *sizes])).astype("<u8")
        for name, data in (("starts", starts), ("docs", np.concatenate(names))):
            with fs.open_output_stream(f"{folder}/{stem}.{name}") as f:
                f.write(data.tobytes())
        yield pa.RecordBatch.from_pylist([{"name": stem, "part": TaskContext.get().partitionId(), "docs": len(starts) - 1, "tokens": int(starts[-1]), "width": coder.kind.itemsize}])

    ordered = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    shards = sorted(ordered.mapInArrow(run, "name string, part bigint, docs bigint, tokens bigint, width bigint").collect(), key=lambda s: s["part"])
    docs_before = [0, *accumulate(s["docs"] for s in shards)]
    ids_before = [0, *accumulate(s["tokens"] for s in shards)]
    index = [{"name": s["name"], "docs": s["docs"], "ids": s["tokens"], "width": s["width"], "docs_before": d, "ids_before": t} for s, d, t in zip(shards, docs_before, ids_before, strict=False)]
    fs, folder = file_system(path)
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/corpus.json") as f:
        f.write(json.dumps({"shards": index, "docs": docs_before[-1], "ids": ids_before[-1]}, indent=1).encode())
    return path


def mapped(path: str, name: str, kind: str) -> np.ndarray:
    """A file of numbers: mapped into memory if it is on a mounted disk, read from other stores."""
    fs, folder = file_system(path)
    if isinstance(fs, pa.fs.LocalFileSystem):
        return np.memmap(f"{folder}/{name}", kind, "r")
    with fs.open_input_file(f"{folder}/{name}") as f:
        return np.frombuffer(f.read_buffer(), kind)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document of a corpus folder, in no order.

    ``start`` is the number of ids of all documents before it; ``ids`` holds its ids as unsigned 32-bit
    little-endian integers.
    """
    fs, folder = file_system(path)
    with fs.open_input_file(f"{folder}/corpus.json") as f:
        shards = json.loads(f.read())["shards"]
    rows = [(s["name"], s["ids_before"], s["width"]) for s in shards]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = mapped(path, f"{shard['name']}.ids", f"<u{shard['width']}")
                starts = mapped(path, f"{shard['name']}.starts", "<u8").astype(np.int64)
                names = mapped(path, f"{shard['name']}.docs", "<i8")
                i = 0
                while i < len(names):  # about 4 MB of ids at a time
                    j = max(i + 1, int(np.searchsorted(starts, starts[i] + (1 << 20), side="right")) - 1)
                    parts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[i:j], starts[i + 1 : j + 1], strict=True)]
                    doc = pa.array(np.array(names[i:j]), mask=np.array(names[i:j]) == _NULL_ID)
                    yield pa.RecordBatch.from_arrays([doc, pa.array(starts[i:j] + shard["ids_before"]), pa.array(parts, pa.binary())], ["doc_id", "start", "ids"])
                    i = j

    table = spark.createDataFrame(rows, "name string, ids_before bigint, width int").repartition(max(1, len(rows)))
    return table.mapInArrow(run, "doc_id bigint, start bigint, ids binary")
