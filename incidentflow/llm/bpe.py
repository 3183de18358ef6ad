"""Byte-level BPE encoding and decoding of whole texts by a tree of joined halves.

A text is halved until the parts are small, each part is encoded, and neighbours are joined. A cut
can fall inside a word, so a join encodes a window around the cut again. The window grows outwards
until it ends, on both sides, at a place where the split pattern always starts a new match: after a
letter or digit run. No token outside the window can differ from the encoding of the whole text, so
the result equals a single pass over it, while work on a very long text stays in small pieces.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: How a text is split before merging; merges never cross a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The end of a letter or digit run: no match of the split pattern goes on beyond it.
_RUN_END = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})")

#: Characters of the parts that are encoded at once; all but short texts are halved and joined.
PART_CHARS = 1024


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as the lines of its rank file."""

    def __init__(self, rank_lines: bytes, part_chars: int = PART_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(token) for token in self.tokens])
        self.part_chars = max(2, part_chars)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as one pass of the library over the whole text gives them."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self.part_chars:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _part(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4")

    def _encode(self, text: str, start: int, stop: int) -> np.ndarray:
        if stop - start <= self.part_chars:
            return self._part(text[start:stop])
        middle = (start + stop) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, stop)
        begin, end = _last_run_end(text, start, middle), _first_run_end(text, middle, stop)
        return np.concatenate([
            left[: len(left) - self._count(left[::-1], text[begin:middle])],
            self._part(text[begin:end]),
            right[self._count(right, text[middle:end]) :],
        ])

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids make up the given text."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0


def _last_run_end(text: str, start: int, stop: int) -> int:
    width = 64
    while True:
        begin = max(start, stop - width)
        ends = [found.end() for found in _RUN_END.finditer(text, begin, stop)]
        if ends or begin == start:
            return ends[-1] if ends else start
        width *= 4


def _first_run_end(text: str, start: int, stop: int) -> int:
    width = 64
    while True:
        end = min(stop, start + width)
        found = _RUN_END.search(text, start, end)
        if found or end == stop:
            return found.end() if found else stop
        width *= 4


@lru_cache(maxsize=2)
def byte_bpe(rank_lines: bytes) -> ByteBpe:
    """The encoder for a rank file's content, built once per process."""
    return ByteBpe(rank_lines)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Every text's token ids and the bytes they decode to, with the text's doc_id.

    Returns doc_id, ids (little-endian unsigned 32-bit integers) and decoded (bytes), one row for
    each input row; a null text counts as empty and gives no ids. Further input columns are ignored.
    """
    rank_lines = Path(rank_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_lines)
        for batch in batches:
            for part in _slices(batch, 512):
                ids = [bpe.encode(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token counts and digests of every text's ids and of the bytes they decode to.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256, one row for each input row. Digests are
    taken where the texts are encoded, so neither ids nor texts leave their task.
    """
    rank_lines = Path(rank_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_lines)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
