"""Arrow text columns as numpy byte blocks, and hashes of byte spans inside them.

Hashing a whole block of texts with a few array passes costs nanoseconds a byte,
where a Python loop over words costs microseconds a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer single text makes a block of its own.
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_tables: dict[str, np.ndarray] = {}


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, bounds) for runs of whole texts; a null text counts as empty.

    ``bounds`` has one entry more than the run has texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, flat[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def _powers(kind: str, size: int) -> np.ndarray:
    """Powers 0, 1, 2, ... of the hash base or of its inverse, modulo 2**64."""
    if len(_tables.get(kind, ())) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), _BASE if kind == "base" else _INVERSE, np.uint64)
        steps[0] = 1
        _tables[kind] = np.cumprod(steps, dtype=np.uint64)
    return _tables[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a block, from which ``span_hash`` reads the hash of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers("base", len(data) + 1)[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``data[start:end]``; equal bytes hash alike wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _powers("inverse", len(prefix))[starts])


def _part_scripts(data: np.ndarray, letter: np.ndarray, cut: np.ndarray) -> None:
    """Take non-ASCII punctuation out of ``letter`` and cut around characters of scripts that don't part words."""
    lead = np.flatnonzero(data >= 0xC2)
    one, two = data[lead].astype(np.int32), data[lead + 1].astype(np.int32)
    at = one << 8 | two
    three = np.minimum(lead + 2, len(data) - 1)
    wide = (at == 0xEFBC) & ((data[three] <= 0x8F) | (data[three] >= 0x9A)) | (at == 0xEFBD) & (data[three] >= 0x9B) & (data[three] <= 0xA5)
    marks = (at == 0xE280) | (at == 0xE281) | (at == 0xE380) | wide
    for i in range(3):
        letter[lead[marks] + i] = False
    letter[lead[one == 0xC2]] = letter[lead[one == 0xC2] + 1] = False
    han = (one >= 0xE3) & (one <= 0xE9) & (at != 0xE380) | (one == 0xF0) & (two >= 0xA0)  # Chinese characters and kana
    other = (at >= 0xE0B8) & (at <= 0xE0BB) | (at >= 0xE180) & (at <= 0xE182) | (at == 0xE19E) | (at == 0xE19F)  # Thai, Lao, Burmese, Khmer
    single = han | other
    cut[lead[single]] = cut[lead[single] + np.where(one[single] == 0xF0, 4, 3)] = True


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, words: int, scripts: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``words`` words in a block of lower-cased texts, in text order.

    A word is a run of ASCII letters and digits and of non-ASCII characters.  With ``scripts`` non-ASCII punctuation
    parts words too, and each character of a script written without spaces is a word.
    """
    letter = _WORD_BYTE[data]
    cut = np.zeros(len(data) + 1, bool)  # where a new text or such a character begins
    cut[bounds] = True
    if scripts:
        _part_scripts(data, letter, cut)
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~letter[:-1], ~letter[1:]
    starts = np.flatnonzero(letter & (before | cut[:-1]))
    ends = np.flatnonzero(letter & (after | cut[1:])) + 1
    n = len(starts) - words + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.searchsorted(bounds, starts, side="right") - 1
    word = span_hash(prefix_hash(data), starts, ends)
    total = np.zeros(n, np.uint64)
    for i in range(words):
        total = total * np.uint64(_BASE) + word[i : i + n]
    whole = text[:n] == text[words - 1 :]
    return text[:n][whole], mix(total[whole])
