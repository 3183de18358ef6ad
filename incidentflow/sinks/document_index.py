"""A document index kept as Parquet, and the bulk requests that load a search server.

Documents carry an id derived from their source (a message's partition and
offset, or the id they already have), so writing a document again replaces it
instead of adding a copy. Each write lands in its own folder named by a batch
id and overwrites that folder, so a retried or replayed batch replaces its own
earlier output; a reader keeps, per id, the document of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import json_object, json_string


def bulk_action(index: str, doc_id: Column) -> Column:
    """The action line of a bulk index request: ``{"index":{"_index":…,"_id":…}}``."""
    return json_object([("index", json_object([("_index", json_string(F.lit(index))), ("_id", json_string(doc_id))]))])


def bulk_lines(docs: DataFrame, index: str) -> DataFrame:
    """Bulk index requests as text lines: an action line, then the document, per document."""
    pair = F.array(bulk_action(index, F.col("doc_id")), F.col("document"))
    return docs.select(F.explode(pair).alias("value"))


class DocumentIndex:
    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name

    def write_batch(self, docs: DataFrame, batch_id: int) -> None:
        """Index ``docs`` (doc_id, document and any extra columns) as batch ``batch_id``."""
        docs.withColumn("index_name", F.lit(self.name)).write.mode("overwrite").parquet(
            f"{self.path}/batch={int(batch_id)}"
        )

    def write_bulk_files(self, batch_id: int) -> str:
        """Write a batch of the index as newline-delimited bulk requests, ready to post to a search server."""
        docs = self.spark.read.parquet(f"{self.path}/batch={int(batch_id)}")
        target = f"{self.path}/_bulk/batch={int(batch_id)}"
        bulk_lines(docs, self.name).write.mode("overwrite").text(target)
        return target

    def read(self) -> DataFrame:
        """The index's content: one row per doc_id, from the latest batch that wrote it."""
        all_docs = self.spark.read.parquet(self.path)
        others = [c for c in all_docs.columns if c not in ("doc_id", "batch")]
        latest = all_docs.groupBy("doc_id").agg(F.max_by(F.struct(*others), F.col("batch")).alias("d"))
        return latest.select("doc_id", *[F.col("d")[c].alias(c) for c in others])
