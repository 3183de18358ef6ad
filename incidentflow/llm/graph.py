"""Connected components of a graph that Spark holds, by spreading the smallest label."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from incidentflow.session import checkpoint_root


def star_edges(members: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Distinct edges, a row each, that connect the members of each group to the smallest of them.

    `members` come group by group and `new` marks the first of each. Groups that share many members
    mostly share the smallest one too, and so give the same edges.
    """
    if not len(members):
        return np.zeros((0, 2), dtype=members.dtype)
    begin = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(members, begin), np.diff(np.append(begin, len(members))))
    edges = np.stack([members, least], axis=1)[members != least]
    return np.unique(edges, axis=0)


def components(edges: DataFrame) -> DataFrame:
    """The component of every vertex of an undirected graph given as rows (a, b).

    Returns vertex and component, the smallest vertex that can be reached. Edges may repeat or join a
    vertex to itself; edges with a null end are left out. Each round takes the smallest label among a
    vertex and its neighbours, and then the label of that label, so the number of rounds grows with the
    logarithm of a component's size. Labels and edges are checkpointed, which also lets Spark split
    the joins on a vertex with many edges and on a label that a large component shares.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    both = both.union(both.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("vertex")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    total = None
    while (now := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        near = both.join(labels, both.b == labels.vertex).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels.vertex == near.a, "left").select("vertex", F.least("label", "near").alias("label")).checkpoint()
        of_label = closer.select(F.col("vertex").alias("label"), F.col("label").alias("next"))
        labels = closer.join(of_label, "label").select("vertex", F.col("next").alias("label")).checkpoint()
    return labels.select("vertex", F.col("label").alias("component"))
