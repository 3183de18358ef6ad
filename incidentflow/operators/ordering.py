"""Computations over one global order: gapless numbering and a running maximum.

A window function over a whole table without a partition key runs in a single
task. Instead, the rows are checkpointed, so that what they come from is worked
out once, and then range-partitioned on the full ordering key into
balanced chunks (the key is made unique, so even a hot value or many identical
rows split evenly; finding the ranges reads the checkpointed rows). The chunked
rows are checkpointed so chunk numbers stay fixed if a task is retried, a per-chunk summary (a count, a maximum) is folded
into a prefix over the small chunk table, and each chunk finishes the work with
a window function partitioned by chunk. Only the chunk table, one row per
chunk, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

CHUNK = "_chunk"


def chunk_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def range_chunks(df: DataFrame, order: list[Column], chunks: int | None = None) -> DataFrame:
    """``df`` with ``_chunk``: the index of its range of ``order`` (ascending), checkpointed.

    ``order`` must be unique per row for chunks to balance.
    """
    checkpoint_root(df.sparkSession)
    n = chunks or chunk_count(df)
    chunked = df.checkpoint().repartitionByRange(n, *order).withColumn(CHUNK, F.spark_partition_id())
    return chunked.checkpoint(eager=True)


def _chunk_prefix(summary: DataFrame, value: str, agg, out: str) -> DataFrame:
    """Fold ``value`` over all earlier chunks (one row per chunk, a small table)."""
    w = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(CHUNK, agg(F.col(value)).over(w).alias(out))


def number_rows(df: DataFrame, order: list[str], out: str = "seq") -> DataFrame:
    """Number the rows 1, 2, 3 ... without gaps in ascending ``order``; ties take any order."""
    tie = "_tie"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    order_cols = [F.col(c) for c in order] + [F.col(tie)]
    chunked = range_chunks(keyed, order_cols)
    sizes = chunked.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("rows"))
    before = _chunk_prefix(sizes, "rows", F.sum, "before")
    within = Window.partitionBy(CHUNK).orderBy(*order_cols)
    numbered = chunked.join(F.broadcast(before), CHUNK).withColumn(
        out, F.coalesce(F.col("before"), F.lit(0)) + F.row_number().over(within)
    )
    return numbered.drop(CHUNK, tie, "before")


def running_max_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly earlier in ``order`` (null for the first).

    ``order`` must be unique per row.
    """
    order_cols = [F.col(c) for c in order]
    chunked = range_chunks(df, order_cols)
    tops = chunked.groupBy(CHUNK).agg(F.max(value).alias("top"))
    before = _chunk_prefix(tops, "top", F.max, "before")
    within = Window.partitionBy(CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out_col = F.greatest(F.col("before"), F.max(value).over(within))
    return chunked.join(F.broadcast(before), CHUNK).withColumn(out, out_col).drop(CHUNK, "before")
