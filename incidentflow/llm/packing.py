"""Token ids packed into training sequences of one length.

Texts are encoded, cut losslessly where they exceed a sequence, and packed best-fit-decreasing: the
longest piece first, each into the open sequence with the least room that still takes it. A segment
tree over the amounts of room finds that sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from incidentflow.llm.bpe import byte_bpe


class RoomTree:
    """Which amounts of room from 0 to `size` occur, with the least one of at least a given amount."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def least(self, room: int) -> int | None:
        """The least amount present that is `room` or more."""
        node = room + self.leaves
        if self.counts[node]:
            return room
        while node > 1:
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.counts[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Pack pieces into sequences of `size`: for each sequence, the numbers of its pieces."""
    tree, open_by_room, packs = RoomTree(size), {}, []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = tree.least(lengths[piece])
        if room is None:
            pack, room = len(packs), size
            packs.append([])
        else:
            pack = open_by_room[room].pop()
            tree.add(room, -1)
        packs[pack].append(piece)
        if left := room - lengths[piece]:
            open_by_room.setdefault(left, []).append(pack)
            tree.add(left, 1)
    return packs


def pack_tokens(docs: DataFrame, rank_file: str, size: int = 2048, block_tokens: int = 2_000_000) -> DataFrame:
    """Every token of every text, packed into sequences of `size` ids.

    Returns one row for each sequence:
    pack_id; doc_ids, the text behind each segment; offsets, where in its text's ids the segment
    begins; cu_seqlens, 0 and the end of each segment; input_ids, `size` little-endian unsigned
    integers (16 bits each if the vocabulary allows, else 32), filled up with 0 after the last
    segment; position_ids, of the same shape, starting again from 0 at each segment.

    Each task packs its own texts in blocks of at least `block_tokens` ids, so nothing is shuffled and
    memory stays bounded. Null and empty texts have no tokens and appear in no sequence. Texts with a
    null doc_id are packed like others. Further input columns are ignored.
    """
    rank_lines = Path(rank_file).read_bytes()
    ids_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(rank_lines)
        width = "<u2" if len(encoder.tokens) <= 1 << 16 and size <= 1 << 16 else "<u4"
        waiting, tokens = [], 0
        doc_type = None
        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text.as_py() or "").astype(width)
                waiting += [(doc_id.as_py(), at, ids[at : at + size]) for at in range(0, len(ids), size)]
                tokens += len(ids)
                if tokens >= block_tokens:
                    yield from _sequences(waiting, size, width, doc_type)
                    waiting, tokens = [], 0
        if waiting:
            yield from _sequences(waiting, size, width, doc_type)

    packed = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_ids array<{ids_type}>, offsets array<int>, cu_seqlens array<int>, input_ids binary, position_ids binary"
    )
    return packed.select(F.monotonically_increasing_id().alias("pack_id"), "*")


def _sequences(pieces: list[tuple], size: int, width: str, doc_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    packs = best_fit([len(ids) for _, _, ids in pieces], size)
    for begin in range(0, len(packs), 1000):
        part = packs[begin : begin + 1000]
        ids, positions = np.zeros((2, len(part), size), dtype=width)
        ends = []
        for row, pack in enumerate(part):
            end = 0
            ends.append([0])
            for piece in pack:
                tokens = pieces[piece][2]
                ids[row, end : end + len(tokens)] = tokens
                positions[row, end : end + len(tokens)] = np.arange(len(tokens))
                end += len(tokens)
                ends[-1].append(end)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([[pieces[i][0] for i in pack] for pack in part], pa.list_(doc_type)),
                pa.array([[pieces[i][1] for i in pack] for pack in part], pa.list_(pa.int32())),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([row.tobytes() for row in ids], pa.binary()),
                pa.array([row.tobytes() for row in positions], pa.binary()),
            ],
            ["doc_ids", "offsets", "cu_seqlens", "input_ids", "position_ids"],
        )
