"""Benchmark items that occur in documents, with up to a share of their words changed.

Windows of an item's size are embedded by a random walk (Chakraborty, Goldenberg, Koucky): each step
writes the current word and moves on by zero or one word, depending on the step and the word. Two word
sequences that differ by few edits then agree at most places of their embeddings. Several independent
walks, each sampled at a few places, find the items a window may hold; the edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from incidentflow.llm.words import mix, salt, split_words

#: Independent walks. Each samples an embedding at one place in each of these parts of it; the first is
#: short, since most windows drop out there.
WALKS, PARTS = 16, ((0.0, 0.12), (0.12, 0.5), (0.5, 1.0))

#: Bytes of item text that go to every task at once; more items are looked for in further passes.
ITEM_BYTES = 8_000_000

#: Items of similar size share their windows: sizes grow by this factor.
_GROWTH = 1.2

_TABLE = np.uint64((1 << 16) - 1)


@dataclass
class _Size:
    """The items of about one size, and what their embeddings hold at the sampled places."""

    least_known: int  # of the first `reach` words of a window, so many must occur in these items
    reach: int
    items: list[int]
    words: np.ndarray  # marks the low bits of the items' words
    places: list[list[int]]
    seen: list[list[np.ndarray]]  # for each walk and place, marks the low bits of the items' words there
    keys: list[tuple[np.ndarray, np.ndarray]]  # for each walk, sorted keys and their items


def _marks(codes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 16, dtype=bool)
    table[(codes & _TABLE).astype(np.int64)] = True
    return table


def _embed(codes: np.ndarray, start: np.ndarray, stop: np.ndarray, walk: int, places: list[int], seen: list[np.ndarray] | None = None):
    """Walk from each start and combine the words at the sampled places; gives which starts are left,
    their keys, and the words at each place. With `seen`, starts with another word there drop out."""
    left, at, key, found = np.arange(len(start)), start.copy(), np.zeros(len(start), np.uint64), []
    for step in range(places[-1] + 1):
        word = np.where(at < stop[left], codes[np.minimum(at, len(codes) - 1)], np.uint64(0))
        if step in places:
            if seen is not None:
                same = seen[len(found)][(word & _TABLE).astype(np.int64)]
                left, at, key, word = left[same], at[same], key[same], word[same]
            found.append(word)
            key = mix(key ^ word ^ salt(step))
        at = at + ((word * (salt(10_000 * (walk + 1) + step) | np.uint64(1))) >> np.uint64(63)).astype(np.int64)
    return left, key, found


class LeakIndex:
    """Finds a fixed list of items in texts."""

    def __init__(self, texts: pa.Array, share: float, least_words: int):
        words = split_words(texts, lower=True)
        self.codes = [words.code[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.edits = [int(share * len(codes)) for codes in self.codes]
        grouped: dict[int, list[int]] = {}
        for item, codes in enumerate(self.codes):
            if len(codes) >= least_words:
                grouped.setdefault(int(math.log(len(codes), _GROWTH) + 1e-9), []).append(item)
        self.sizes = [self._size(items, words.first, words.code, share) for items in grouped.values()]

    def _size(self, items: list[int], first: np.ndarray, codes: np.ndarray, share: float) -> _Size:
        least = min(len(self.codes[i]) for i in items)
        reach = least - int(share * least)
        start, stop = first[items], first[np.array(items) + 1]
        places, seen, keys = [], [], []
        for walk in range(WALKS):
            draw = np.random.default_rng([walk, least])
            places.append(sorted({int(2 * least * draw.uniform(*part)) for part in PARTS}))
            _, key, found = _embed(codes, start, stop, walk, places[-1])
            seen.append([_marks(word) for word in found])
            order = np.argsort(key)
            keys.append((key[order], np.array(items)[order]))
        known = _marks(np.concatenate([self.codes[i] for i in items]))
        return _Size(reach - max(self.edits[i] for i in items), reach, items, known, places, seen, keys)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Items found: the text, the item, the first word of the window and the edit distance."""
        words = split_words(texts, lower=True)
        codes, row = words.code, words.row
        stop = words.first[1:][row]
        low = (codes & _TABLE).astype(np.int64)
        pairs = set()
        for size in self.sizes:
            known = np.concatenate([[0], np.cumsum(size.words[low])])
            end = np.minimum(np.arange(len(codes)) + size.reach, stop)
            start = np.flatnonzero(known[end] - known[:-1] >= size.least_known)
            for walk in range(WALKS):
                left, key, _ = _embed(codes, start, stop[start], walk, size.places[walk], size.seen[walk])
                keys, items = size.keys[walk]
                begin, end = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
                hit = np.flatnonzero(end > begin)
                for at, a, b in zip(start[left[hit]].tolist(), begin[hit].tolist(), end[hit].tolist()):
                    pairs.update((item, at) for item in items[a:b].tolist())
        best: dict[tuple[int, int], tuple[int, int]] = {}
        by_item: dict[int, list[int]] = {}
        for item, at in pairs:
            by_item.setdefault(item, []).append(at)
        for item, places in by_item.items():
            at = np.array(sorted(places))
            distance = edit_distances(self.codes[item], codes, at, words.first[row[at]], stop[at], self.edits[item])
            for place, edits in zip(at[distance <= self.edits[item]].tolist(), distance[distance <= self.edits[item]].tolist()):
                key = int(row[place]), item
                best[key] = min(best.get(key, (edits, place)), (edits, place))
        return [(text, item, place - int(words.first[text]), edits) for (text, item), (edits, place) in sorted(best.items())]


def edit_distances(item: np.ndarray, codes: np.ndarray, at: np.ndarray, first: np.ndarray, stop: np.ndarray, slack: int) -> np.ndarray:
    """The least number of words to insert, drop or change between an item and any run of words near
    each place: one that begins up to `slack` words from it, within the text from `first` to `stop`."""
    out = []
    for begin in range(0, len(at), 2000):
        part = slice(begin, begin + 2000)
        column = at[part, None] - slack + np.arange(len(item) + 3 * slack)
        inside = (column >= first[part, None]) & (column < stop[part, None])
        text = np.where(inside, codes[np.clip(column, 0, len(codes) - 1)], np.uint64(0))
        steps = np.arange(text.shape[1] + 1)
        cost = np.zeros((len(text), len(steps)), dtype=np.int64)
        for word in item:
            changed = np.concatenate([cost[:, :1] + 1, np.minimum(cost[:, 1:] + 1, cost[:, :-1] + (text != word))], axis=1)
            cost = np.minimum.accumulate(changed - steps, axis=1) + steps
        out.append(cost.min(axis=1))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.int64)


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.2, least_words: int = 8) -> DataFrame:
    """Benchmark items found in documents: a row for each document and item.

    items has item_id and text. An item counts as found if a run of the document's words is within an
    edit distance of `share` of the item's words (A-Z in lower case). Returns doc_id, item_id, n_words
    (of the item), first_word (where in the document, counted from 0, the best match begins, give or take
    the edits) and edits.

    Items with fewer than `least_words` words, null ones too, are not looked for: they occur by chance.
    Null and empty documents hold nothing. Rows with equal doc_id are judged one by one. Further columns
    are ignored. Items are sent to every task in passes of at most ITEM_BYTES, or one item.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(size / ITEM_BYTES) or 1
    ids = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, n_words int, first_word int, edits int"
    found = None
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow()
        part = docs.select("doc_id", "text").mapInArrow(_finder(own, share, least_words), schema)
        found = part if found is None else found.union(part)
    return found


def _finder(items: pa.Table, share: float, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LeakIndex(items["text"], share, least_words)
        item_ids = items["item_id"].combine_chunks()
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                rows = np.array(index.find(part["text"]), dtype=np.int64).reshape(-1, 4)
                counts = [len(index.codes[item]) for item in rows[:, 1]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows[:, 0])), item_ids.take(pa.array(rows[:, 1])), pa.array(counts, pa.int32()), *(pa.array(rows[:, i], pa.int32()) for i in (2, 3))],
                    ["doc_id", "item_id", "n_words", "first_word", "edits"],
                )

    return run
