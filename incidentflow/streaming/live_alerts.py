"""Alerts on series of similar incidents, raised by the incident that takes a window above the threshold.

Closed windows tell of a burst hours later. Here the counts of all sliding windows are kept as running totals, and the
incident that brings a window to one above the threshold raises an alert, unless a window that overlaps or touches
it was above before. How messages are cut into micro-batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..operators import messages, windows
from ..plans.store_jobs import BY_DAY
from ..session import new_workspace
from ..sinks.tally import Tally
from .jobs import batch_sink, quarantine_job, run_until_done, stored_topic

ALERT_SCHEMA = "partition int, offset bigint, primary_type string, district int, occurred_at timestamp, raised_at timestamp, window_start timestamp"
# A series is one type and district as JSON text, which is never null, even where the type is.
_SERIES = "to_json(struct(primary_type, district))"
_KEYS = T.StructType().add("series", T.StringType()).add("window_start", T.TimestampType())
_SUMS = T.StructType().add("total_crimes", T.LongType())


def new_alerts(incidents: DataFrame, before: DataFrame, threshold: int = windows.THRESHOLD) -> DataFrame:
    """The alerts that ``incidents`` raise, in order of arrived_at, partition and offset.

    ``before`` has the counts from earlier incidents: series, window_start and total_crimes.
    """
    arrival = F.struct("arrived_at", "partition", "offset")
    order = ("arrived_at", "partition", "offset")
    slide = F.window("occurred_at", f"{windows.SLIDE_MINUTES} minutes").start
    keyed = incidents.where("district IS NOT NULL").select("*", F.expr(_SERIES).alias("series"), slide.alias("slide"))
    # The first of a window are among the first of their slide, so others need not be spread over the windows.
    in_slide = Window.partitionBy("series", "slide").orderBy(*order)
    keyed = keyed.withColumn("nth", F.row_number().over(in_slide)).where(F.col("nth") <= threshold + 1).drop("slide", "nth")
    span = F.window("occurred_at", f"{windows.WINDOW_HOURS} hours", f"{windows.SLIDE_MINUTES} minutes")
    held = keyed.select("*", span.start.alias("window_start"))
    in_window = Window.partitionBy("series", "window_start").orderBy(*order)
    # The incident that takes a window above the threshold is one of the first of this batch.
    first = held.withColumn("nth", F.row_number().over(in_window)).where(F.col("nth") <= threshold + 1)
    crossing = first.join(before, ["series", "window_start"], "left").where(F.col("nth") + F.coalesce("total_crimes", F.lit(0)) == threshold + 1)
    crossing = crossing.withColumn("above_since", arrival).drop("nth", "total_crimes")
    above = before.where(F.col("total_crimes") > threshold).select("series", "window_start")
    hours = windows.WINDOW_HOURS * 3600
    around = Window.partitionBy("series").orderBy(F.unix_seconds("window_start")).rangeBetween(-hours, hours)
    quiet = ~F.max("earlier").over(around) & (F.min("above_since").over(around) == F.col("above_since"))
    known = above.join(crossing.select("series").distinct(), "series", "left_semi").withColumn("earlier", F.lit(True))
    judged = crossing.withColumn("earlier", F.lit(False)).unionByName(known, allowMissingColumns=True).withColumn("quiet", quiet)
    return (
        judged.where("NOT earlier")
        .groupBy("partition", "offset", "primary_type", "district", "occurred_at", F.col("arrived_at").alias("raised_at"))
        .agg(F.min("window_start").alias("window_start"), F.every("quiet").alias("quiet"))
        .where("quiet")
        .drop("quiet")
    )


def live_alerts_job(topic: DataFrame, work: str) -> list[DataStreamWriter]:
    """Write alerts to ``work``/alerts as their incidents arrive, and rejected messages to ``work``/quarantine.

    ``work`` also holds the progress. Messages must arrive in the order of their timestamps from one micro-batch to
    the next; an incident counts however late it comes.
    """
    classified = messages.classify_messages(topic.withColumnRenamed("timestamp", "arrived_at"), carry=("arrived_at",))
    running = Tally(topic.sparkSession, f"{work}/running", _KEYS, _SUMS, stored_by=BY_DAY)

    def judge(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("partition", "offset", "arrived_at", "primary_type", "district", "occurred_at").checkpoint()
        # Alerts depend on windows within ten hours only; the bounds let the read skip other days.
        first, last = arrived.where("district IS NOT NULL").agg(F.min(F.unix_micros("occurred_at")), F.max(F.unix_micros("occurred_at"))).first()
        reach = 2 * windows.WINDOW_HOURS * 3_600_000_000
        near = F.col("window_start").between(F.timestamp_micros(F.lit((first or 0) - reach)), F.timestamp_micros(F.lit((last or 0) + reach)))
        before = running.before(batch_id).where(near).select("series", "window_start", F.col("was.total_crimes").alias("total_crimes"))
        new_alerts(arrived, before).write.mode("overwrite").parquet(f"{work}/alerts/batch={batch_id}")
        running.add(windows.sliding_counts(arrived).select(F.expr(_SERIES).alias("series"), "window_start", "total_crimes"), batch_id)

    return [quarantine_job(classified, work), batch_sink(messages.accepted_incidents(classified), judge, f"{work}/checkpoints/alerts")]


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    """All alerts that ``live_alerts_job`` has raised."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts/batch=*")


def stream_live_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that the stored topic raises, read as a stream."""
    work = new_workspace(spark, "live-alerts")
    run_until_done(*live_alerts_job(stored_topic(spark, folder), work))
    return read_alerts(spark, work)
