"""Whitening and hard negatives against plain versions of the same rules, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from incidentflow.llm import jobs, negatives, whitening

VECTORS = "vec_id long, label int, vector array<long>, n string, length int"


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (5, 3), (64, 64), (33, 20)])
def test_eigenvectors(size, rank):
    root = np.random.default_rng(size).normal(size=(size, rank)) * np.linspace(0.01, 3, rank)
    matrix = root @ root.T
    values, vectors = whitening.eigen(matrix)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:rank], rel=1e-9)
    assert vectors.T @ vectors == pytest.approx(np.eye(rank), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12 * values[0])


def test_products_are_exact():
    for largest in (9, 2**26, 2**40):
        matrix = np.random.default_rng(1).integers(-largest, largest, size=(50, 3))
        assert (whitening.products(matrix) == matrix.astype(object).T @ matrix.astype(object)).all()


def some_vectors(count: int, size: int) -> list[tuple]:
    draw = np.random.default_rng(count)
    rows = [(i, int(draw.integers(3)), draw.integers(-99, 99, size=size).tolist()) for i in range(count)]
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(40)]  # a vector that many rows repeat
    rows += [(2000, 1, None), (2001, 1, []), (2002, 1, [1, None, *[1] * (size - 2)]), (2003, None, rows[7][2]), (None, 1, rows[8][2])]
    return [(*row, "x", 7) for row in rows]


def check_whitening(found: list, vectors: dict[int, np.ndarray]) -> None:
    fitted = np.unique(np.array(list(vectors.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T.astype(float), bias=True)
    values, directions = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    assert sorted((row.vec_id, row.component) for row in found) == [(i, k) for i in sorted(vectors) for k in range(1, 5)]
    signs: dict[int, float] = {}
    for row in found:
        own, at = vectors[row.vec_id], row.component - 1
        assert row.n == n and row.deviation == sum(int(x) ** 2 for x in n * own - sums)
        assert row.explained == pytest.approx(values[at] / values.sum(), rel=1e-9) and row.identity_error < 1e-9
        plain = (own - sums / n) @ directions[:, at] / np.sqrt(values[at])
        if abs(plain) > 1e-3:
            sign = signs.setdefault(at, np.sign(plain * row.whitened))
            assert row.whitened == pytest.approx(sign * plain, rel=1e-6)


def test_whitening_matches_a_plain_version(spark):
    rows = [row for row in some_vectors(300, 6) if row[0] is not None]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    check_whitening(found, {row[0]: np.array(row[2]) for row in rows if row[2] and None not in row[2]})


def test_whitening_of_few_vectors(spark):
    rows = [(1, 1, [3, 4]), (1, 1, [3, 4]), (None, 1, [5, 8]), (4, 1, [7]), (5, 1, [9])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")).collect()
    assert sorted((row.vec_id or 0, row.component, row.n, row.deviation, round(abs(row.whitened), 9)) for row in found) == [
        (0, 1, 2, 20, 1), (1, 1, 2, 20, 1), (1, 1, 2, 20, 1), (4, 1, 2, 4, 1), (5, 1, 2, 4, 1),
    ]
    for condition in ("vec_id < 0", "vec_id = 1"):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").where(condition)).count() == 0


def plain_negatives(rows: list[tuple[int, int, np.ndarray]]) -> list[tuple]:
    """The rules pair by pair: anchors are rows with vec_id % 100 = 0."""
    ids, labels, matrix = np.array([row[0] for row in rows]), np.array([row[1] for row in rows]), np.stack([row[2] for row in rows])
    expected = []
    for anchor in np.flatnonzero(ids % 100 == 0):
        scores = matrix @ matrix[anchor]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in others if 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]][:5]
            expected += [(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(fits, start=1)]
    return sorted(tuple(map(int, row)) for row in expected)


def test_hard_negatives_match_a_plain_version(spark):
    rows = some_vectors(900, 6)
    found = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), "vec_id % 100 = 0").collect()
    expected = plain_negatives([(row[0], row[1], np.array(row[2])) for row in rows if None not in row[:2] and row[2] and None not in row[2]])
    assert sorted(map(tuple, found)) == expected and len(expected) > 200


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, 1, [1, 1]), (0, 2, [5, 5]), (1, 1, [2, 2]), (2, 2, [2, 1]), (2, 2, [2, 1]), (3, 2, [9, 9]), (4, 3, [1, 1, 1]), (100, 3, [0, 0]), (200, 5, [1, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = sorted(map(tuple, negatives.hard_negatives(vectors, "vec_id % 100 = 0", percent=75).collect()))
    assert found == [(0, 1, 1, 2, 4, 3), (0, 1, 2, 2, 4, 3)]
    assert negatives.hard_negatives(vectors.where("vec_id > 500"), "true").count() == 0
    assert negatives.hard_negatives(vectors, "false").count() == 0


def test_angles_leave_few_pairs_to_score():
    """Vectors that mostly lie along a few directions: one in fifty pairs is scored, or fewer."""
    draw = np.random.default_rng(2)
    matrix = np.rint(draw.normal(size=(3000, 32)) * np.where(np.arange(32) < 6, 300, 15)).astype(np.int64)
    _, references = whitening.eigen((matrix.T @ matrix / len(matrix)).astype(float))
    labels, limits = draw.integers(4, size=3000), np.full((3000, 5), -1)
    block = negatives.Packed(pa.table({name: [value] for name, value in negatives.Packed.row(np.arange(3000), labels, matrix, references[:, :6], limits).items()}))
    _, scored = negatives.find_positives(block, iter([block]), 5)
    assert scored < 3000 * 3000 / 4 / 50


def test_registered_vector_jobs(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    whole = lambda steps: {row.vec_id: np.floor(np.array(row.embedding, dtype=float) * steps).astype(np.int64) for row in rows if row.embedding}
    check_whitening(jobs.whitened_embeddings(spark, small).collect(), whole(256))
    labelled = [(row.vec_id, (row.label + 1) % 10 if row.vec_id % 7 == 0 else row.label, whole(256)[row.vec_id]) for row in rows if row.embedding and row.label is not None]
    assert sorted(map(tuple, jobs.hard_negatives(spark, small).collect())) == plain_negatives(labelled)
