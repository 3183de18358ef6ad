"""Streaming transformations: decoded incidents in, windowed counts out.

These are the batch operators' streaming forms. Windows use ``window`` on the
event time directly (a late row still counts in the windows that are open),
and a watermark with a configurable delay closes windows; append mode emits
each window once, when it closes.

Catalyst pushes filters that do not mention the event time below the
watermark. A district filter placed there would keep district-less incidents
from advancing the watermark, so the filter here is written to mention the
event time and stays above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.zones import UTC, event_time
from ..operators import geo, windows


def watermarked(accepted: DataFrame, zone: str = UTC, delay_seconds: int = 0) -> DataFrame:
    """Accepted incidents with ``event_time`` and a watermark ``delay_seconds`` behind the latest one."""
    return accepted.withColumn("event_time", event_time(F.col("occurred_at"), zone)).withWatermark(
        "event_time", f"{int(delay_seconds)} seconds"
    )


def _has_district() -> Column:
    # Mentions event_time so that it is evaluated after the watermark (see module notes).
    return F.when(F.col("event_time").isNotNull(), F.col("district").isNotNull())


def daily_counts_stream(accepted: DataFrame, zone: str = UTC, delay_seconds: int = 0) -> DataFrame:
    """Daily per-district counts, each emitted once when the watermark closes its day."""
    events = watermarked(accepted, zone, delay_seconds).where(_has_district())
    return (
        events.groupBy(F.col("district"), F.window("event_time", windows.DAY).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("domestic")).alias("d"))
        .select(
            F.col("n").cast("int").alias("total_crimes"),
            F.col("d").cast("int").alias("domestic_crimes"),
            "district",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
        )
    )


def anomalies_stream(
    accepted: DataFrame, zone: str = UTC, delay_seconds: int = 0, threshold: int = windows.THRESHOLD
) -> DataFrame:
    """Closed sliding windows with more than ``threshold`` incidents of one type in one district."""
    events = watermarked(accepted, zone, delay_seconds).where(_has_district())
    w = F.window("event_time", f"{windows.WINDOW_HOURS} hours", f"{windows.SLIDE_MINUTES} minutes")
    counts = events.groupBy("primary_type", "district", w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > F.lit(threshold)).select(
        F.col("n").cast("int").alias("total_crimes"),
        "primary_type",
        "district",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def map_cells_stream(accepted: DataFrame) -> DataFrame:
    """Running counts per map grid cell (emit with output mode ``update``)."""
    return geo.map_cells(accepted)


def location_documents_stream(accepted: DataFrame) -> DataFrame:
    """One map document per incident, with an id from the message identity."""
    return geo.geo_documents(accepted).withColumn("doc_id", geo.document_id(F.col("partition"), F.col("offset")))
