"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Each document is the set of its distinct shingles. In each of several independent trees, documents
start at the root and branch by tokens: a node names one or two of a document's minwise tokens, and
documents with the same token go on to the same child. Similar documents are likely to end in a
common leaf, others are not. Leaves give groups of candidates, which are then compared exhaustively on
their full sets. Exact copies have one set and are handled as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from incidentflow.llm.chunks import group_by_shard, pack, shard_parts, unpack
from incidentflow.llm.graph import components, star_edges
from incidentflow.llm.words import mix, salt, shingles, split_words
from incidentflow.session import new_workspace

#: Minwise tokens of a document, independent trees, and branchings from root to leaf. Two documents at
#: a similarity of 0.75 share a leaf of some tree with a probability of over 0.998.
TOKENS, TREES, DEPTH = 64, 16, 6

#: A group of candidates is compared in pairs of blocks: of BLOCK documents as long as that makes no more
#: than SPREAD blocks, else of more documents, up to LARGE.
BLOCK, SPREAD, LARGE = 64, 32, 4000

_SCAN = "kind string, shard int, codes binary, members binary, left array<long>, right array<long>, sizes array<long>, hashes array<long>"


_WITH_HASH = ("doc_id", "text", "xxhash64(text) AS text_hash")


def set_codes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit code for each set of shingles; empty sets get 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes ^ salt(7)))])
    return np.where(np.diff(first) > 0, mix(sums[first[1:]] - sums[first[:-1]]), 0).view(np.int64)


def minwise(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The minwise tokens of each non-empty set, a row each."""
    begin = first[:-1][np.diff(first) > 0]
    return np.stack([np.minimum.reduceat(codes * (salt(100 + i) | np.uint64(1)), begin) for i in range(TOKENS)], axis=1)


def leaves(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that each document reaches over all trees: leaf codes, and the document of each."""
    count = len(tokens)
    node = np.repeat(np.array([salt(1000 + tree) for tree in range(TREES)]), count)
    doc = np.tile(np.arange(count), TREES)
    for _ in range(DEPTH):
        pick = mix(node)
        again = np.flatnonzero(pick % np.uint64(3) == 0)  # 4/3 tokens on average: one over the similarity sought
        node = np.concatenate([node, node[again] ^ salt(1)])
        doc = np.concatenate([doc, doc[again]])
        chosen = (mix(node) >> np.uint64(40)) % np.uint64(TOKENS)
        node = mix(node ^ mix(tokens[doc, chosen.astype(np.int64)] + chosen))
    return node, doc


def _scan(docs: DataFrame, width: int, n_shards: int) -> DataFrame:
    """Packed rows of three kinds: documents with their sets, local candidate pairs, and leaves by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sets, sizes = [], [], []
            for begin in range(0, batch.num_rows, 1000):
                codes, first = shingles(split_words(batch["text"].slice(begin, 1000), lower=True), width)
                sets.append(set_codes(codes, first))
                sizes.append(np.diff(first))
                if len(codes):
                    tokens.append(minwise(codes, first))
            if not sets:
                continue
            sets, sizes = np.concatenate(sets), np.concatenate(sizes)
            rows = [("docs", 0, b"", b"", batch["doc_id"].to_pylist(), sets, sizes, batch["text_hash"])]
            if tokens:
                distinct, at = np.unique(sets[sizes > 0], return_index=True)
                leaf, doc = leaves(np.concatenate(tokens)[at])
                shard, member = (leaf % np.uint64(n_shards)).astype(np.int64), distinct[doc]
                order, new = group_by_shard(leaf, shard)
                rows.append(("edges", 0, b"", b"", *star_edges(member[order], new).T, [], []))
                head = order[new]
                rows += [("leaves", number, pack(leaf[head[part]]), pack(member[head[part]]), [], [], [], []) for number, part in shard_parts(shard[head])]
            numbers = pa.list_(pa.int64())
            kinds = (pa.string(), pa.int32(), pa.binary(), pa.binary(), numbers, numbers, numbers, numbers)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "shard", "codes", "members", "left", "right", "sizes", "hashes"])

    return docs.selectExpr(*_WITH_HASH).mapInArrow(run, _SCAN)


def _meet(table: pa.Table) -> pa.Table:
    """Connect the sets that share a leaf, over all parts of a shard."""
    leaf = np.concatenate([unpack(part.as_py(), "<u8") for part in table["codes"]])
    member = np.concatenate([unpack(part.as_py(), "<i8") for part in table["members"]])
    order = np.argsort(leaf)
    new = np.ones(len(order), dtype=bool)
    new[1:] = leaf[order[1:]] != leaf[order[:-1]]
    pairs = star_edges(member[order], new)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def linked(codes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are linked, directly or through others of these: a group number for each set.

    Two sets are linked if the intersection is at least `percent` of the union. Every set is held
    against all others that no chain of links has reached yet.
    """
    group = np.full(len(first) - 1, -1)
    _, codes = np.unique(codes, return_inverse=True)
    sizes, mark = np.diff(first), np.zeros(codes.max(initial=0) + 1, dtype=np.int64)
    rest, rest_codes = np.arange(len(group)), codes
    for start in range(len(group)):
        if group[start] >= 0:
            continue
        group[start], reached = start, [start]
        while reached:
            at = reached.pop()
            if (gone := group[rest] >= 0).any():
                rest_codes, rest = rest_codes[np.repeat(~gone, sizes[rest])], rest[~gone]
            if not len(rest):
                break
            own = codes[first[at] : first[at + 1]]
            mark[own] = 1
            shared = np.add.reduceat(mark[rest_codes], np.cumsum(sizes[rest]) - sizes[rest])
            mark[own] = 0
            near = rest[100 * shared >= percent * (sizes[at] + sizes[rest] - shared)]
            group[near] = start
            reached += near.tolist()
    return group


def _some_sets(codes: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets of the given rows alone, in the same form: all codes, and where each set begins."""
    sizes = first[rows + 1] - first[rows]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    return codes[np.arange(begin[-1]) + np.repeat(first[rows] - begin[:-1], sizes)], begin


def _groups_edges(members: np.ndarray, group: np.ndarray) -> np.ndarray:
    order = np.argsort(group, kind="stable")
    return star_edges(members[order], np.concatenate([[True], np.diff(group[order]) > 0]))


def _block_edges(vertex: np.ndarray, block: np.ndarray | None, codes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Edges that connect linked sets, from each to the smallest vertex it is linked with.

    If the sets are of two blocks, each block's own links are left to the task that has it alone: only the
    smallest vertices of what these links connect are joined, so edges do not multiply with the blocks.
    """
    group = linked(codes, first, percent)
    if block is None:
        return _groups_edges(vertex, group)
    smallest = vertex.copy()
    for number in np.unique(block):
        rows = np.flatnonzero(block == number)
        _, own = np.unique(linked(*_some_sets(codes, first, rows), percent), return_inverse=True)
        least = np.full(own.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, own, vertex[rows])
        smallest[rows] = least[own]
    return _groups_edges(smallest, group)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept for each row.

    A document's set holds its distinct shingles of `width` words, A-Z in lower case; a text with fewer
    words gives its whole word sequence as one shingle. Documents are linked if the intersection of
    their sets is at least `percent` of the union, and component_id is the smallest doc_id that links
    reach. kept tells whether that is the document itself: one document of each group is kept.

    Null and empty texts, and texts without words, have no shingles and are linked with nothing, as are
    rows with a null doc_id (these get a null component_id and are kept). Further input columns are
    ignored. Trees and tokens are set so that a link at a similarity of 0.75 is found with a probability
    of over 0.998; every link is confirmed on full sets.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "near-duplicates")
    n_docs = docs.count()
    n_shards = max(64, math.ceil(n_docs / 10_000))
    _scan(docs, width, n_shards).write.parquet(f"{folder}/scan")
    scan = spark.read.parquet(f"{folder}/scan")
    zipped = scan.where("kind = 'docs'").select(F.inline(F.arrays_zip("left", "right", "sizes", "hashes")))
    sets = zipped.select(F.col("left").alias("doc_id"), F.when(F.col("sizes") > 0, F.col("right")).alias("set"), F.col("sizes").alias("n_shingles"), "hashes")
    local = scan.where("kind = 'edges'").select(F.inline(F.arrays_zip("left", "right"))).toDF("a", "b")
    met = scan.where("kind = 'leaves'").select("shard", "codes", "members").groupBy("shard").applyInArrow(_meet, "a long, b long")
    candidates = components(local.union(met))

    first_row = F.min(F.struct("doc_id", F.col("hashes").alias("text_hash"))).alias("row")
    smallest = sets.where("doc_id IS NOT NULL AND set IS NOT NULL").groupBy("set").agg(first_row).select("set", "row.*").checkpoint()
    links = _confirm(docs, smallest, candidates, width, percent, n_docs)
    reached = components(links)
    named = smallest.join(reached, smallest.set == reached.vertex, "left").select("set", "doc_id", F.coalesce("component", "set").alias("component")).checkpoint()
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id")).checkpoint()
    of_set = named.join(first, "component").select("set", "component_id").checkpoint()
    found = sets.join(of_set, "set", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _confirm(docs: DataFrame, smallest: DataFrame, candidates: DataFrame, width: int, percent: int, n_docs: int) -> DataFrame:
    """Edges (a, b) between sets that connect just those which links on full sets connect."""
    count = F.col("count")
    blocks = F.greatest(F.least(F.ceil(count / BLOCK), F.lit(SPREAD)), F.ceil(count / LARGE)).cast("int")
    large = candidates.groupBy("component").count().where(count > BLOCK).select(F.col("component").alias("large"), blocks.alias("blocks")).checkpoint()
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks"), F.lit(1)) - 1))
    bins = max(64, math.ceil(n_docs / 1000))
    dealt = (
        candidates.join(smallest, candidates.vertex == smallest.set)
        .join(docs.selectExpr(*_WITH_HASH), ["doc_id", "text_hash"])
        .join(large, F.col("component") == F.col("large"), "left")
        .select("vertex", "component", "text", "large", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))  # a group's blocks meet in pairs
        .withColumn("bin", F.when(F.col("large").isNull(), F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("large")))
        .withColumn("low", F.when(F.col("large").isNull(), -1).otherwise(F.least("own", "other")))
        .withColumn("high", F.greatest("own", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        codes, first = shingles(split_words(table["text"], lower=True), width)
        vertex, component, own = (table[name].to_numpy() for name in ("vertex", "component", "own"))
        # Each block connects its own documents where it meets itself, or where its group has no other.
        pair = table["low"][0].as_py() not in (-1, table["high"][0].as_py())
        edges = [np.zeros((0, 2), dtype=np.int64)]
        for rows in np.split(np.arange(len(vertex)), np.flatnonzero(np.diff(component)) + 1):
            if len(rows) > 1:
                edges.append(_block_edges(vertex[rows], own[rows] if pair else None, *_some_sets(codes, first, rows), percent))
        edges = np.concatenate(edges)
        return pa.table({"a": pa.array(edges[:, 0]), "b": pa.array(edges[:, 1])})

    return dealt.select("bin", "low", "high", "own", "vertex", "component", "text").groupBy("bin", "low", "high").applyInArrow(compare, "a long, b long")
