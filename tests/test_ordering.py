"""Global numbering and running maxima against brute force, including hot keys."""

from __future__ import annotations

import datetime as dt
import random

from incidentflow.operators import ordering


def test_numbering_is_gapless_and_ordered(spark):
    rng = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    # A third of the rows are copies of one row, to check that a hot key still splits.
    rows = [(base + dt.timedelta(minutes=rng.randrange(500)), rng.randrange(50)) for _ in range(2000)]
    rows += [(base, 1)] * 1000
    df = spark.createDataFrame(rows, "t timestamp, id long")
    got = ordering.number_rows(df, ["t", "id"], "seq").collect()
    seqs = sorted(r["seq"] for r in got)
    assert seqs == list(range(1, len(rows) + 1))
    by_seq = sorted(got, key=lambda r: r["seq"])
    keys = [(r["t"], r["id"]) for r in by_seq]
    assert keys == sorted(keys)


def test_each_row_is_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(5000).mapInArrow(count, "id long")
    assert ordering.number_rows(rows, ["id"]).count() == seen.value == 5000


def test_running_max_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(i, rng.randrange(4), rng.randrange(10_000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "arrival long, part int, v long")
    got = {(r["arrival"], r["part"]): r["seen"] for r in ordering.running_max_before(df, ["arrival", "part"], "v", "seen").collect()}
    best = None
    for arrival, part, v in sorted(rows):
        assert got[(arrival, part)] == best
        best = v if best is None else max(best, v)
