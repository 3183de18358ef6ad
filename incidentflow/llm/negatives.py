"""Hard negatives for contrastive training: vectors of another label that score almost like the positives.

The angles of every vector to a set of orthogonal reference directions are stored beside it. The triangle
inequality on the sphere then gives an interval for the cosine between any two vectors: the product of
their parts along the references, give or take that of the sines to them. Multiplied by both norms, and
widened by more than any rounding, this bounds the score of a pair. Only pairs whose bounds reach into the
window that is asked for are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from incidentflow.llm.whitening import by_length, eigen, moments
from incidentflow.session import new_workspace

#: The references take in this share of all squared lengths; the rest widens the intervals.
SHARE = 0.9

#: Candidates and anchors that a task holds against each other, about, and the least number of groups of candidates.
CANDIDATES, ANCHORS, LEAST = 100_000, 5_000, 16

#: Anchors, and chosen pairs, that are worked on at once.
ROWS, PAIRS = 256, 1 << 16

_PACKED = "length int, ids binary, labels binary, vectors binary, along binary, off binary, norms binary, limits binary"


class Packed:
    """Vectors of one length with their labels, norms and stored angles; `limits` has the scores of an anchor's positives."""

    #: The parts of a packed row, and their types.
    PARTS = {"ids": "<i8", "labels": "<i8", "vectors": "<i8", "along": "<f4", "off": "<f4", "norms": "<f8", "limits": "<i8"}

    def __init__(self, rows: pa.Table):
        read = lambda name, kind: np.concatenate([np.frombuffer(part.as_py(), kind) for part in rows[name]])
        for name, kind in self.PARTS.items():
            setattr(self, name, read(name, kind))
        count = len(self.ids)
        self.vectors, self.along, self.limits = (x.reshape(count, -1) for x in (self.vectors, self.along, self.limits))

    @staticmethod
    def row(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray, limits: np.ndarray) -> dict[str, bytes]:
        norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        along = vectors / np.maximum(norms, 1)[:, None] @ references
        off = np.sqrt(np.maximum(1 - (along**2).sum(axis=1), 0) + 1e-12)
        parts = dict(ids=ids, labels=labels, vectors=vectors, along=along, off=off, norms=norms, limits=limits)
        return {name: np.ascontiguousarray(parts[name], dtype=kind).tobytes() for name, kind in Packed.PARTS.items()}


def score_bounds(anchors: Packed, at: np.ndarray, others: Packed, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each of the anchors `at` can have with each of the others `of`."""
    middle = anchors.along[at] @ others.along[of].T
    rounding = (anchors.along.shape[1] + 8) * 2.0**-22
    spread = np.outer(anchors.off[at], others.off[of]) + np.float32(rounding)
    norms = np.outer(anchors.norms[at], others.norms[of]).astype(np.float32)
    return (middle - spread) * norms - 1, (middle + spread) * norms + 1


def exact_scores(anchors: Packed, at: np.ndarray, others: Packed, of: np.ndarray) -> np.ndarray:
    """The inner products of pairs of vectors, in whole numbers."""
    # No partial sum exceeds the product of the norms, so below 2**53 floating point is exact.
    exact = float if anchors.norms.max(initial=0) * others.norms.max(initial=0) < 2**53 else object
    scores = [np.zeros(0, np.int64)]
    for begin in range(0, len(at), PAIRS):
        part = slice(begin, begin + PAIRS)
        scores.append((anchors.vectors[at[part]].astype(exact) * others.vectors[of[part]].astype(exact)).sum(axis=1).astype(np.int64))
    return np.concatenate(scores)


class Best:
    """The k highest scores seen so far for each of many places, ties to the smaller id."""

    def __init__(self, places: int, k: int):
        self.k, self.place, self.score, self.id = k, *(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(places, -np.inf)  # a score below this one cannot be among the k

    def add(self, place: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        place, score, ids = (np.concatenate(pair) for pair in ((self.place, place), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, place))
        place, score, ids = place[order], score[order], ids[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        keep = rank < self.k
        self.place, self.score, self.id, rank = place[keep], score[keep], ids[keep], rank[keep]
        full = rank == self.k - 1
        self.least[self.place[full]] = self.score[full]


def find_positives(anchors: Packed, blocks: Iterator[Packed], k: int) -> tuple[Best, int]:
    """The k best others with each anchor's label, and how many pairs were scored for them."""
    best, scored = Best(len(anchors.ids), k), 0
    for block in blocks:
        for label in np.intersect1d(anchors.labels, block.labels):
            own, others = np.flatnonzero(anchors.labels == label), np.flatnonzero(block.labels == label)
            for at in (own[begin : begin + ROWS] for begin in range(0, len(own), ROWS)):
                low, high = score_bounds(anchors, at, block, others)
                same = anchors.ids[at][:, None] == block.ids[others]
                low[same], high[same] = -np.inf, -np.inf
                least = best.least[at]
                if len(others) >= k:
                    least = np.maximum(least, np.partition(low, len(others) - k, axis=1)[:, len(others) - k])
                row, column = np.nonzero((high >= least[:, None]) & ~same)
                best.add(at[row], exact_scores(anchors, at[row], block, others[column]), block.ids[others[column]])
                scored += len(row)
    return best, scored


def find_negatives(anchors: Packed, blocks: Iterator[Packed], k: int, percent: int) -> tuple[Best, int]:
    """The k best vectors of another label in the window below each positive's score, and how many pairs were scored.

    Places count positives: that number i of anchor a is a * (positives of an anchor at most) + i.
    """
    width = anchors.limits.shape[1]
    best, scored = Best(anchors.limits.size, k), 0
    top = anchors.limits.max(axis=1).astype(float)
    for block in blocks:
        others = np.arange(len(block.ids))
        for begin in range(0, len(anchors.ids), ROWS):
            at = np.arange(begin, min(begin + ROWS, len(anchors.ids)))
            low, high = score_bounds(anchors, at, block, others)
            # A place whose positive is missing has a limit below 0, and so an empty window.
            floor = np.maximum(anchors.limits[at] * (percent / 100), best.least.reshape(-1, width)[at])
            floor = np.where(anchors.limits[at] >= 0, floor, np.inf).min(axis=1)
            reach = (high >= floor[:, None]) & (low <= top[at][:, None]) & (anchors.labels[at][:, None] != block.labels)
            row, column = np.nonzero(reach & (anchors.ids[at][:, None] != block.ids))
            score = exact_scores(anchors, at[row], block, column)
            scored += len(row)
            for i in range(width):
                limit = anchors.limits[at[row], i]
                fits = (limit >= 0) & (percent * limit <= 100 * score) & (score <= limit)
                best.add(at[row[fits]] * width + i, score[fits], block.ids[column[fits]])
    return best, scored


def _pack(vectors: DataFrame, references: dict[int, np.ndarray], width: int) -> DataFrame:
    """One row for each batch of vectors and length of vector, with all that is known about them; see Packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, matrix in by_length(batch["vector"]):
                ids, labels = (batch[name].to_numpy()[rows] for name in ("vec_id", "label"))
                limits = np.full((len(rows), width), -1)
                for place, scores in enumerate(batch["limits"].take(pa.array(rows)).to_pylist()):
                    limits[place, : len(scores)] = scores
                yield pa.RecordBatch.from_pylist([{"length": length, **Packed.row(ids, labels, matrix, references[length], limits)}], schema)

    schema = pa.schema([("length", pa.int32()), *((name, pa.binary()) for name in Packed.PARTS)])
    return vectors.select("vec_id", "label", "vector", "limits").mapInArrow(run, _PACKED)


def _everywhere(packed: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
    """Deal packed rows into groups by their content, and copy each to every group of the other side."""
    dealt = packed.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(own_count)).cast("int"))
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score at least `percent` of the positive.

    vectors has vec_id, label (whole numbers) and vector (array<long>); is_anchor is an SQL condition on
    vec_id. A score is the inner product with the anchor; higher ones come first, ties by smaller vec_id. An
    anchor's positives are its first `positives` other rows of the same label. Its negatives for one of
    them are the first `negatives` rows of other labels that score no more than the positive, and no less
    than `percent` of its score. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. A positive with a score below 0 has no such window, and so no negatives.

    Rows with a null vec_id or label, or a vector that is null, empty or has a null component, take no
    part, and only vectors of the same length meet. If several rows share an anchor's vec_id, the one with
    the smallest label and vector is the anchor, and none of them is a candidate. Ties and repeated vectors count
    row by row. Further input columns are ignored.
    """
    folder = new_workspace(vectors.sparkSession, "hard-negatives")
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector").where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    )
    references, count = {}, 0
    for length, sums in moments(usable).items():
        values, directions = eigen((sums[1:, 1:] / sums[0, 0]).astype(float))
        references[length] = directions[:, : int(np.searchsorted(np.cumsum(values), SHARE * values.sum())) + 1]
        count += sums[0, 0]
    none = F.array().cast("array<long>").alias("limits")
    _pack(usable.select("*", none), references, positives).write.parquet(f"{folder}/candidates")
    chosen = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    chosen.write.parquet(f"{folder}/anchors")
    stored, anchors = (vectors.sparkSession.read.parquet(f"{folder}/{name}") for name in ("candidates", "anchors"))
    groups = max(LEAST, math.ceil(count / CANDIDATES)), max(1, math.ceil(anchors.count() / ANCHORS))
    candidates = _everywhere(stored, "block", groups[0], "anchors", groups[1]).groupBy("block", "anchors", "length")

    def meet(asked: DataFrame, find, schema: str) -> DataFrame:
        """What `find` makes of each group of anchors and group of candidates."""

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left) or not len(right):
                return pa.table({name: pa.array([], pa.int64()) for name in names})
            return pa.table(dict(zip(names, find(Packed(right), (Packed(left.slice(i, 1)) for i in range(len(left)))))))

        names = [column.split()[0] for column in schema.split(", ")]
        packed = _everywhere(_pack(asked, references, positives), "anchors", groups[1], "block", groups[0])
        return candidates.cogroup(packed.groupBy("block", "anchors", "length")).applyInArrow(run, schema)

    def near(own: Packed, blocks: Iterator[Packed]) -> tuple[np.ndarray, ...]:
        best, _ = find_positives(own, blocks, positives)
        return own.ids[best.place], best.id, best.score

    def hard(own: Packed, blocks: Iterator[Packed]) -> tuple[np.ndarray, ...]:
        best, _ = find_negatives(own, blocks, negatives, percent)
        return own.ids[best.place // positives], best.place % positives, best.id, best.score

    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys[:-2]).orderBy(F.desc(keys[-2]), keys[-1]))
    found = meet(anchors.select("*", none), near, "anchor_id long, positive_id long, positive_score long")
    found = found.withColumn("place", first("anchor_id", "positive_score", "positive_id") - 1).where(F.col("place") < positives)
    found.write.parquet(f"{folder}/positives")
    found = vectors.sparkSession.read.parquet(f"{folder}/positives")
    limits = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("ranked"))
    asked = anchors.join(limits.select("vec_id", F.col("ranked.positive_score").alias("limits")), "vec_id")
    mined = meet(asked, hard, "anchor_id long, place long, negative_id long, negative_score long")
    mined = mined.withColumn("rank", first("anchor_id", "place", "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return mined.join(found, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
