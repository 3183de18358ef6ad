"""Chunks of documents that put questions to shards of corpus-wide statistics.

Some operators need to know, for each of the many windows or n-grams of a text, something about the
whole corpus. Sending a row for each would cost more than the work itself. Instead documents are dealt
into chunks of bounded size; a chunk sends each shard one packed row with its distinct codes, and gets
one packed row of answers back in the same order. A code costs a few bytes in the shuffle, and a very
common code arrives at its shard once for each chunk, however often the chunk holds it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Bytes of text in a chunk, about, and the least number of chunks and shards.
CHUNK_BYTES, LEAST = 8_000_000, 64


def chunk_count(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """How many chunks of about `chunk_bytes` the texts of docs make."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST, math.ceil(size / chunk_bytes))


def deal(docs: DataFrame, count: int) -> DataFrame:
    """docs with a column `chunk` from 0 to count - 1, the same for the same doc_id."""
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int"))


def pack(values: np.ndarray) -> bytes:
    """Numbers in compressed form: first the lowest byte of each, then the next, so that the upper bytes
    of sorted or small numbers take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype: str) -> np.ndarray:
    width, count = np.dtype(dtype).itemsize, int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], width * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).reshape(-1).view(dtype)


def coarse(values: np.ndarray) -> np.ndarray:
    """Numbers rounded to eleven binary digits, which compress better."""
    bits = np.ascontiguousarray(values, dtype="<f4").view(np.uint32)
    return ((bits + np.uint32(1 << 12)) & np.uint32(0xFFFFE000)).view("<f4")


def group_by_shard(codes: np.ndarray, shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by shard and code, keeping equal ones as they are, and where a new pair begins."""
    order = np.argsort(codes, kind="stable")
    order = order[np.argsort(shards[order], kind="stable")]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (codes[order[1:]] != codes[order[:-1]]) | (shards[order[1:]] != shards[order[:-1]])
    return order, new


def shard_parts(shards: np.ndarray) -> list[tuple[int, slice]]:
    """Each shard in a sorted array, with the part it takes up."""
    numbers, begin = np.unique(shards, return_index=True)
    return [(int(shard), slice(a, b)) for shard, a, b in zip(numbers, begin, [*begin[1:], len(shards)])]


class Asked:
    """The distinct codes of a chunk, as it asks shards about them.

    `index` tells for each code given which distinct one it is. Values about the distinct codes travel
    in packed parts, one for each shard, in the order of `codes`. `spare` low bits of a code only help to pick its shard.
    """

    def __init__(self, codes: np.ndarray, n_shards: int, spare: int = 0):
        distinct, inverse = np.unique(codes, return_inverse=True)
        shards = (distinct % np.uint64(n_shards)).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.codes, self.index, self.parts = distinct[order] >> np.uint64(spare), place[inverse], shard_parts(shards[order])

    def parted(self, values: np.ndarray) -> pa.Array:
        return pa.array([pack(np.ascontiguousarray(values[part])) for _, part in self.parts], pa.binary())

    def rows(self, chunk: int, **values: np.ndarray) -> pa.Table:
        """A row for each shard, with its part of each of the values."""
        shards = pa.array([shard for shard, _ in self.parts], pa.int32())
        return pa.table({"shard": shards, "chunk": pa.array([chunk] * len(self.parts), pa.int32()), **{name: self.parted(x) for name, x in values.items()}})

    def told(self, answers: pa.Table, name: str, dtype: str) -> np.ndarray:
        """The values that the shards sent back, one for each distinct code."""
        by_shard = dict(zip(answers["shard"].to_pylist(), answers[name]))
        parts = [unpack(by_shard[shard].as_py(), dtype) for shard, _ in self.parts]
        return np.concatenate(parts) if parts else np.zeros(0, dtype)


class Gathered:
    """What several chunks ask one shard: the rows, and the distinct codes among all of them."""

    def __init__(self, table: pa.Table):
        self.table = table
        asked = [unpack(data.as_py(), "<u8") for data in table["codes"]]
        self.ends = np.cumsum([len(codes) for codes in asked])[:-1]
        self.codes, self.index = np.unique(np.concatenate(asked), return_inverse=True)

    def values(self, name: str, dtype: str) -> np.ndarray:
        return np.concatenate([unpack(data.as_py(), dtype) for data in self.table[name]])

    def total(self, name: str, dtype: str) -> np.ndarray:
        """The sum over all chunks for each distinct code."""
        return np.bincount(self.index, weights=self.values(name, dtype), minlength=len(self.codes))

    def parted(self, values: np.ndarray) -> pa.Array:
        """Values of the distinct codes, packed for each row in the order of its codes."""
        return pa.array([pack(np.ascontiguousarray(part)) for part in np.split(values[self.index], self.ends)], pa.binary())
