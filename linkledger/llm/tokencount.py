"""Counting byte-level BPE tokens with array operations.

A text falls into pre-tokens, and a pre-token starts as its bytes.  Many
pre-tokens are held at once as one array of symbols with the borders between
them.  In each round every pre-token merges its lowest-ranked pair of neighbours
wherever it occurs, all pre-tokens at the same time, until no pair has a rank.
The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text: contractions, then words, numbers and signs with the space before, then white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space inside a run of white space that is one pre-token: it follows white space, and no word comes next.
INNER_SPACE = regex.compile(r"\s (?!\S)")
#: Counts that a worker remembers; beyond that it starts anew.
REMEMBERED = 1 << 20
_NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that vocabulary files write for each byte: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class MergeTable:
    """Merge ranks of a byte-level BPE tokenizer file, and the counts of what was met before."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or spec["normalizer"] or model.get("ignore_merges") or not pre.get("use_regex", True) or pre.get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        ids = model["vocab"]
        self.of_byte = np.array([ids[c] for c in byte_letters()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, _NO_RANK)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pieces: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each non-empty pre-token."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        out = size.copy()
        symbol, owner = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)], np.repeat(np.arange(len(raw)), size)
        while len(symbol) > 1:
            key = (symbol[:-1] << 32) | symbol[1:]
            at = np.searchsorted(self.keys, key)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], _NO_RANK)
            rank = np.append(rank, _NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, first)
            lowest = np.repeat(lowest, np.diff(first, append=len(owner)))
            live = lowest != _NO_RANK
            hit = np.flatnonzero((rank == lowest) & live)
            if not len(hit):
                break
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)  # pairs that overlap, as in "aaaa": every second one merges
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            np.subtract.at(out, owner[hit], 1)
            live[hit + 1] = False
            symbol, owner = symbol[live], owner[live]
        return out

    def _learn(self, pieces: set[str]) -> None:
        if new := [p for p in pieces if p not in self.pieces]:
            self.pieces.update(zip(new, self.count_pieces(new).tolist(), strict=True))

    def count_texts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text.

        Only runs of white space go on past a space, so most texts are sums over their words.  Texts with
        a space inside such a run, with two spaces in a row or with an added token are split as a whole.
        """
        if len(self.pieces) > REMEMBERED or len(self.words) > REMEMBERED:
            self.pieces, self.words = {}, {}
        odd = {i: [PRE_TOKEN.findall(part) for part in (self.added.split(t) if self.added else [t])] for i, t in enumerate(texts) if "  " in t or t[:1] == " " or INNER_SPACE.search(t) or (self.added and self.added.search(t))}
        plain = {i: t.split(" ") for i, t in enumerate(texts) if i not in odd}
        new = {w: PRE_TOKEN.findall(" " + w) for w in set().union(*plain.values()) if w not in self.words}
        heads = {i: PRE_TOKEN.findall(w[0]) for i, w in plain.items()}
        self._learn(set().union(*new.values(), *heads.values(), *(part for parts in odd.values() for part in parts)))
        count = self.pieces.__getitem__
        self.words.update((w, sum(map(count, p))) for w, p in new.items())
        out = [0] * len(texts)
        for i, parts in odd.items():
            out[i] = sum(sum(map(count, p)) for p in parts) + len(parts) - 1
        for i, words in plain.items():
            out[i] = sum(map(self.words.__getitem__, words)) - self.words[words[0]] + sum(map(count, heads[i]))
        return out


@lru_cache(maxsize=1)
def merge_table(tokenizer_json: str) -> MergeTable:
    """One table for each worker process, kept from task to task."""
    return MergeTable(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, *, doc_id: str = "doc_id", text: str = "text", limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``, as a byte-level BPE tokenizer splits its text.

    ``tokenizer_json`` is the content of the tokenizer's file.  No tokens are added; the strings of added
    tokens inside a text count as one token each.  A null or empty text has none.  Ids may be null or
    repeat; other columns are ignored.  ``over_limit`` tells texts of more than ``limit`` tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(shared.value)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            ends, start, counts = np.cumsum(size.to_numpy()), 0, []
            while start < batch.num_rows:  # about a megabyte of text at a time
                end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + (1 << 20), side="right")))
                counts += table.count_texts([t or "" for t in batch.column(1)[start:end].to_pylist()])
                start = end
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
