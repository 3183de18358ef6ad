"""Daily counts that late incidents correct instead of being dropped.

A watermark drops what comes after its day has closed, and how much that is depends on how the stream was cut into
micro-batches. Here each incident is judged by the incidents that arrived before it, so the result does not depend
on batches. Counts of all days are kept as running totals; a day goes to the result table when it closes, and
again whenever a late incident changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..operators import messages, ordering, windows
from ..plans.store_jobs import BY_DAY
from ..schema import DAILY_COLUMNS, DAILY_KEY
from ..session import new_workspace
from ..sinks.keyed_table import KeyedTable
from ..sinks.tally import Tally
from .jobs import batch_sink, quarantine_job, run_until_done, stored_topic

CORRECTED_COLUMNS = (*DAILY_COLUMNS, "late_crimes", "last_late_at")
CORRECTED_SCHEMA = T.StructType(
    [
        T.StructField("total_crimes", T.IntegerType()), T.StructField("domestic_crimes", T.IntegerType()), T.StructField("district", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("late_crimes", T.IntegerType()), T.StructField("last_late_at", T.TimestampType()),
    ]
)
_KEYS = T.StructType().add("district", T.IntegerType()).add("window_start", T.TimestampType())
_SUMS = T.StructType().add("total_crimes", T.LongType()).add("domestic_crimes", T.LongType()).add("late_crimes", T.LongType())
_LATEST = T.StructType().add("last_late_at", T.TimestampType())
_ARRIVAL = ["arrived_at", "partition", "offset"]


def corrected_table(spark: SparkSession, path: str) -> KeyedTable:
    """The result table, created empty if it does not exist: CORRECTED_COLUMNS, one row for each closed day of a district."""
    table = KeyedTable(spark, path, DAILY_KEY, CORRECTED_COLUMNS, CORRECTED_SCHEMA, BY_DAY)
    return table if table.exists() else table.create(spark.createDataFrame([], CORRECTED_SCHEMA))


def _latest(spark: SparkSession, work: str, batch_id: int) -> Column:
    """The latest event time up to the end of a batch; null before the first one."""
    micros = spark.read.schema("latest long").parquet(f"{work}/seen/{batch_id}").first()[0] if batch_id >= 0 else None
    return F.timestamp_micros(F.lit(micros).cast("long"))


def corrections_job(topic: DataFrame, table: KeyedTable, work: str) -> list[DataStreamWriter]:
    """Store each day's counts in ``table`` when it closes, and correct them for every late incident.

    A day closes when an incident of a later day arrives. Incidents that come after that go to ``work``/late too,
    with ``seen``, the latest event time before them; rejected messages go to ``work``/quarantine. ``work`` also
    holds the progress. Messages must arrive in the order of their timestamps from one micro-batch to the next.
    """
    spark = topic.sparkSession
    classified = messages.classify_messages(topic.withColumnRenamed("timestamp", "arrived_at"), carry=("arrived_at",))
    running = Tally(spark, f"{work}/running", _KEYS, _SUMS, _LATEST, BY_DAY)

    def count(batch: DataFrame, batch_id: int) -> None:
        before = _latest(spark, work, batch_id - 1)
        day = F.window("occurred_at", windows.DAY)
        arrived = ordering.running_max_before(batch.select(*_ARRIVAL, "occurred_at", "district", "domestic"), _ARRIVAL, "occurred_at", "seen")
        seen = F.greatest("seen", before)
        judged = arrived.select("*", day.start.alias("window_start"), day.end.alias("window_end")).withColumn("seen", seen)
        judged = judged.withColumn("late", F.coalesce(F.col("window_end") <= F.col("seen"), F.lit(False)))
        late = judged.where("late").select("partition", "offset", "arrived_at", "occurred_at", "district", "domestic", "seen")
        late.write.mode("overwrite").parquet(f"{work}/late/batch={batch_id}")
        judged.agg(F.unix_micros(F.greatest(F.max("occurred_at"), before)).alias("latest")).write.mode("overwrite").parquet(f"{work}/seen/{batch_id}")
        counts = judged.where("district IS NOT NULL").groupBy(*DAILY_KEY).agg(
            F.count(F.lit(1)).alias("total_crimes"),
            F.count_if("domestic").alias("domestic_crimes"),
            F.count_if("late").alias("late_crimes"),
            F.max(F.when(F.col("late"), F.col("arrived_at"))).alias("last_late_at"),
        )
        running.add(counts, batch_id)
        end = F.col("window_start") + F.expr(f"INTERVAL {windows.DAY}")
        changed = (F.col("batch") == batch_id) | F.coalesce(end > before, F.lit(True))
        closed = running.read().withColumn("window_end", end).where((end <= _latest(spark, work, batch_id)) & changed)
        table.upsert(closed.select(*[F.col(field.name).cast(field.dataType) for field in CORRECTED_SCHEMA]))

    return [quarantine_job(classified, work), batch_sink(messages.accepted_incidents(classified), count, f"{work}/checkpoints/corrections")]


def stream_late_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected daily counts once the whole stored topic is read."""
    work = new_workspace(spark, "late-corrections")
    topic = stored_topic(spark, folder)
    table = corrected_table(spark, f"{work}/corrected")
    run_until_done(*corrections_job(topic, table, work))
    return table.read()
