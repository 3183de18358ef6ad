"""Words of whole Arrow batches as numpy arrays: positions, 64-bit codes, windows and shingles.

A word is a run of bytes other than ASCII white space (space, tab to carriage return), cut at the
ends of its text. Everything here is vectorised over a batch of texts; nothing loops over words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_TAIL_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=None)
def salt(number: int) -> np.uint64:
    """The `number`-th of a fixed series of unrelated 64-bit values."""
    return mix(np.array([number + 1], dtype=np.uint64) * _GOLDEN)[0]


@dataclass
class Words:
    """The words of a batch in text order; word i of text r lies at `first[r] <= i < first[r + 1]`."""

    data: np.ndarray  # bytes of all texts, lower-cased if asked for, padded
    text_start: np.ndarray  # where each text begins in `data`; one more entry than texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    code: np.ndarray  # 64-bit code of each word's bytes
    first: np.ndarray  # number of words before each text; one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one padded array, and where each begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(8, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    values = texts.buffers()[2]
    raw = np.frombuffer(values, dtype=np.uint8)[offsets[0] : offsets[-1]] if values else np.zeros(0, np.uint8)
    data = np.zeros(len(raw) + 8, dtype=np.uint8)
    data[: len(raw)] = _LOWER[raw] if lower else raw
    return data, offsets - offsets[0]


def spans_code(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes of each span, eight bytes at a time."""
    length = end - start
    code = mix(length.astype(np.uint64) * _GOLDEN)
    eights = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    live = np.arange(len(start))
    done = 0
    while len(live):
        rest = length[live] - done
        more = rest > 0
        if not more.all():
            live, rest = live[more], rest[more]
        if len(live):
            part = eights[start[live] + done] & _TAIL_MASKS[np.minimum(rest, 8)]
            code[live] = mix(code[live] * _GOLDEN ^ part)
        done += 8
    return code


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text of a batch and give each a code."""
    data, text_start = text_bytes(texts, lower)
    size = text_start[-1]
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = ~_SPACE[data[:size]]
    cut = np.zeros(size + 1, dtype=bool)
    cut[text_start] = True
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (cut | ~before))
    end = np.flatnonzero(before & (cut | ~inside))
    first = np.searchsorted(start, text_start)
    return Words(data, text_start, start, end, spans_code(data, start, end), first)


def windows(words: Words, width: int) -> np.ndarray:
    """The index of the first word of every window of `width` words that lies within one text."""
    room = np.maximum(words.counts - width + 1, 0)
    begin = np.cumsum(room) - room
    return np.arange(room.sum()) + np.repeat(words.first[:-1] - begin, room)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's distinct shingles, and how many come before each text.

    A shingle is `width` consecutive words; a shorter text gives its whole word sequence as one
    shingle, and a text without words gives none. Codes are sorted within each text.
    """
    at = windows(words, width)
    code = np.full(len(at), salt(width), dtype=np.uint64)
    for step in range(width):
        code = mix(code * _GOLDEN ^ words.code[at + step])
    room = np.maximum(words.counts - width + 1, 0)
    ends = np.cumsum(room)
    for begin, end in zip((ends - room).tolist(), ends.tolist()):
        code[begin:end].sort()
    row = np.repeat(np.arange(len(room)), room)
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    code, row = code[new], row[new]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        whole = np.full(len(short), salt(0), dtype=np.uint64)
        for step in range(width - 1):
            more = words.counts[short] > step
            whole[more] = mix(whole[more] * _GOLDEN ^ words.code[words.first[short[more]] + step])
        at = np.searchsorted(row, short)
        code, row = np.insert(code, at, whole), np.insert(row, at, short)
    return code, np.searchsorted(row, np.arange(len(room) + 1))
