"""Removal of passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash. Shards of the hashes find the smallest
doc_id in which each window occurs; a document loses the words of every window that also starts in a
document with a smaller doc_id. Overlapping windows merge, so whole repeated passages go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from incidentflow.llm.chunks import chunk_count, deal, group_by_shard, pack, shard_parts, unpack
from incidentflow.llm.words import Words, mix, salt, split_words, windows

_LAST = np.iinfo(np.int64).max


def rolling_hash(codes: np.ndarray, width: int, base: int) -> np.ndarray:
    """Rabin-Karp hashes modulo 2**64 of all runs of `width` codes, from sums over prefixes."""
    powers = np.full((2, len(codes) + 1), 1, dtype=np.uint64)
    powers[0, 1:], powers[1, 1:] = base, pow(base, -1, 1 << 64)
    np.cumprod(powers, axis=1, out=powers)
    prefix = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[0, :-1], out=prefix[1:])
    return mix((prefix[width:] - prefix[:-width]) * powers[1, : len(codes) - width + 1])


class _ChunkWindows:
    """The windows of a chunk's documents, grouped by shard and hash, smallest doc_id first."""

    def __init__(self, docs: pa.Table, width: int, n_shards: int):
        ids = docs["doc_id"].cast(pa.int64()).fill_null(_LAST).to_numpy()
        by_id = np.argsort(ids, kind="stable")
        self.docs = docs.take(pa.array(by_id))
        self.words: Words = split_words(self.docs["text"])
        self.at = windows(self.words, width)
        shape = np.uint16 if n_shards < 1 << 16 else np.int64
        if len(self.at):
            codes = rolling_hash(self.words.code, width, 0x9E3779B97F4A7C15)[self.at]
            # A second hash picks the shard, so that its bits also tell windows apart.
            shards = (rolling_hash(self.words.code ^ salt(1), width, 0xD1342543DE82EF95)[self.at] % np.uint64(n_shards)).astype(shape)
        else:
            codes, shards = np.zeros(0, np.uint64), np.zeros(0, shape)
        owner = np.repeat(ids[by_id], np.maximum(self.words.counts - width + 1, 0))
        self.order, new = group_by_shard(codes, shards)
        self.group = np.cumsum(new) - 1
        first = self.order[new]
        self.codes, self.shards, self.owners = codes[first], shards[first], owner[first]
        self.owner = owner


def remove_repeats(docs: DataFrame, width: int = 50, count: int | None = None) -> DataFrame:
    """Each document without the passages that documents with a smaller doc_id hold too.

    A word goes if it lies in a run of `width` words that also starts in a document with a smaller
    doc_id. Runs are compared as the documents came, not as they are left. Returns doc_id, n_words,
    n_removed and kept (the words left, joined by one space), one row for each input row.

    A null or empty text has no words. Rows with equal doc_id don't take words from each other; a null
    doc_id counts as larger than all others. Further input columns are ignored. `count` sets the number
    of chunks and of shards, else taken from the size of the texts.
    """
    n = count or chunk_count(docs)
    dealt = deal(docs.select("doc_id", "text"), n)

    def ask(table: pa.Table) -> pa.Table:
        chunk = _ChunkWindows(table, width, n)
        parts = shard_parts(chunk.shards)
        return pa.table({
            "shard": pa.array([shard for shard, _ in parts], pa.int32()),
            "chunk": pa.array([table["chunk"][0].as_py()] * len(parts), pa.int32()),
            "codes": pa.array([pack(chunk.codes[part]) for _, part in parts], pa.binary()),
            "owners": pa.array([pack(chunk.owners[part]) for _, part in parts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        asked = [unpack(data.as_py(), "<u8") for data in table["codes"]]
        owners = np.concatenate([unpack(data.as_py(), "<i8") for data in table["owners"]])
        codes = np.concatenate(asked)
        order = np.argsort(codes)
        new = np.ones(len(codes), dtype=bool)
        new[1:] = codes[order[1:]] != codes[order[:-1]]
        smallest = np.minimum.reduceat(owners[order], np.flatnonzero(new))
        earlier = np.empty(len(codes), dtype=bool)
        earlier[order] = smallest[np.cumsum(new) - 1] < owners[order]
        flags = np.split(earlier, np.cumsum([len(part) for part in asked])[:-1])
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "earlier": pa.array([np.packbits(x).tobytes() for x in flags], pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _ChunkWindows(table, width, n)
        told = {shard.as_py(): data.as_py() for shard, data in zip(answers["shard"], answers["earlier"])}
        earlier = np.zeros(len(chunk.codes), dtype=bool)
        for shard, part in shard_parts(chunk.shards):
            earlier[part] = np.unpackbits(np.frombuffer(told[shard], np.uint8), count=part.stop - part.start)
        repeated = np.zeros(len(chunk.at), dtype=bool)
        repeated[chunk.order] = earlier[chunk.group] | (chunk.owners[chunk.group] < chunk.owner[chunk.order])
        words, gone = chunk.words, chunk.at[repeated]
        cover = np.zeros(len(words.code) + 1, dtype=np.int64)
        np.add.at(cover, gone, 1)
        np.add.at(cover, gone + width, -1)
        keep = np.cumsum(cover[:-1]) == 0
        left = np.concatenate([[0], np.cumsum(keep)])[words.first]
        return pa.table({
            "doc_id": chunk.docs["doc_id"],
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(words.counts - np.diff(left), pa.int64()),
            "kept": _joined(words, keep, left),
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    questions = dealt.groupBy("chunk").applyInArrow(ask, "shard int, chunk int, codes binary, owners binary")
    answers = questions.groupBy("shard").applyInArrow(answer, "chunk int, shard int, earlier binary")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, f"doc_id {id_type}, n_words long, n_removed long, kept string")


def _joined(words: Words, keep: np.ndarray, left: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space; `left` counts them before each text."""
    start, end = words.start[keep], words.end[keep]
    last = np.zeros(len(start), dtype=bool)
    last[left[1:][np.diff(left) > 0] - 1] = True
    gaps = end[~last]  # a later word follows in the same text, so this byte is white space
    step = np.zeros(len(words.data) + 1, dtype=np.int8)
    step[start] += 1
    step[end] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    inside[gaps] = True
    data = words.data.copy()
    data[gaps] = 0x20
    size = end - start
    total = np.concatenate([[0], np.cumsum(size + ~last)])[left]
    kept = data[inside]
    return pa.LargeStringArray.from_buffers(len(left) - 1, pa.py_buffer(total.astype(np.int64)), pa.py_buffer(kept)).cast(pa.string())
