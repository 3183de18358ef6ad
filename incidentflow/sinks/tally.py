"""Running totals of a stream, to which each micro-batch adds once however often it is repeated.

A row holds its totals after the last batch that changed it, the totals before that batch, and the batch's number.
A batch that runs again after a failure finds its own number and starts from the totals before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType

from .keyed_table import KeyedTable


class Tally:
    def __init__(self, spark: SparkSession, path: str, keys: StructType, sums: StructType, latest: StructType = StructType([]), stored_by: str | None = None):
        """Totals for each combination of ``keys`` (never null): ``sums`` are added up, of ``latest`` the greatest value stays."""
        self.spark, self.keys, self.sums, self.latest = spark, keys.names, sums.names, latest.names
        totals = StructType([*sums, *latest])
        schema = StructType([*keys, StructField("now", totals), StructField("before", totals), StructField("batch", LongType())])
        self.table = KeyedTable(spark, path, self.keys, schema.names, schema, stored_by)
        if not self.table.exists():
            self.table.create(spark.createDataFrame([], schema))

    def before(self, batch_id: int) -> DataFrame:
        """The totals before a batch, the last one or a new one: the keys and ``was``, null where there was nothing yet."""
        return self.table.read().select(*self.keys, F.when(F.col("batch") < batch_id, F.col("now")).otherwise(F.col("before")).alias("was"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's ``rows``, one for each key that it changes."""
        known = rows.join(self.before(batch_id), self.keys, "left")
        sums = [(F.coalesce(F.col("was")[name], F.lit(0)) + F.col(name)).alias(name) for name in self.sums]
        latest = [F.greatest(F.col("was")[name], F.col(name)).alias(name) for name in self.latest]
        now = F.struct(*sums, *latest).alias("now")
        self.table.upsert(known.select(*self.keys, now, F.col("was").alias("before"), F.lit(batch_id).cast("long").alias("batch")))

    def read(self) -> DataFrame:
        """The keys, their totals and ``batch``, the last one that changed them."""
        return self.table.read().select(*self.keys, "now.*", "batch")
