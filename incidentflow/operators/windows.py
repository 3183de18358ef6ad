"""Event-time window counts: daily per district, sliding per type and district, and bursts.

Windows are aligned to the epoch in UTC and hold ``start <= t < end``. Counts are
32-bit ints, as the result tables store them. Incidents without a district are
left out of every per-district count.

The batch sliding count first counts incidents per 30-minute bucket and only
then spreads each bucket over the ten 5-hour windows that contain it, so the
tenfold expansion runs over bucket counts, not over incidents. (A stream uses
the direct ``window`` form instead; see ``incidentflow.streaming``.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.zones import UTC, event_time, local_reading

DAY = "1 day"
SLIDE_MINUTES = 30
WINDOW_HOURS = 5
THRESHOLD = 14


def _keyed(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("district").isNotNull())


def daily_district_counts(incidents: DataFrame, zone: str = UTC) -> DataFrame:
    """Incidents and domestic incidents per district and UTC day of their event time.

    Columns: total_crimes, domestic_crimes, district, window_start, window_end.
    """
    w = F.window(event_time(F.col("occurred_at"), zone), DAY)
    return (
        _keyed(incidents)
        .groupBy(F.col("district"), w.alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("domestic")).alias("d"))
        .select(
            F.col("n").cast("int").alias("total_crimes"),
            F.col("d").cast("int").alias("domestic_crimes"),
            "district",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
        )
    )


def daily_totals(incidents: DataFrame, zone: str = UTC) -> DataFrame:
    """Incidents per district and day: district, window_start, total_crimes."""
    return daily_district_counts(incidents, zone).select("district", "window_start", "total_crimes")


def sliding_counts(
    incidents: DataFrame,
    zone: str = UTC,
    window_hours: int = WINDOW_HOURS,
    slide_minutes: int = SLIDE_MINUTES,
) -> DataFrame:
    """Incidents per primary type and district in every sliding window that holds any.

    Columns: total_crimes, primary_type, district, window_start, window_end.
    """
    if (window_hours * 60) % slide_minutes:
        raise ValueError("the window length must be a whole number of slides")
    per_window = window_hours * 60 // slide_minutes
    slide = F.expr(f"INTERVAL {slide_minutes} MINUTES")
    buckets = (
        _keyed(incidents)
        .groupBy("primary_type", "district", F.window(event_time(F.col("occurred_at"), zone), f"{slide_minutes} minutes").start.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spread = buckets.select(
        "primary_type",
        "district",
        "n",
        F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("k"),
        "bucket",
    ).withColumn("window_start", F.col("bucket") - F.col("k") * slide)
    return (
        spread.groupBy("primary_type", "district", "window_start")
        .agg(F.sum("n").alias("n"))
        .select(
            F.col("n").cast("int").alias("total_crimes"),
            "primary_type",
            "district",
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {window_hours} HOURS")).alias("window_end"),
        )
    )


def above_threshold(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Windows whose count is strictly above ``threshold``; overlapping windows are all kept."""
    return counts.where(F.col("total_crimes") > F.lit(threshold))


def anomalies(incidents: DataFrame, zone: str = UTC, threshold: int = THRESHOLD) -> DataFrame:
    return above_threshold(sliding_counts(incidents, zone), threshold)


def closed_daily_district_counts(incidents: DataFrame, zone: str = UTC, delay_seconds: int = 0) -> DataFrame:
    """Daily counts of the days a watermark of ``delay_seconds`` has closed after all incidents.

    One aggregation serves both the counts and the horizon: district-less
    incidents form their own group, which only contributes its latest event
    time, so the incidents are decoded and shuffled once. The horizon is then
    a maximum over the aggregate, one row per district and day, which stays
    small however many incidents there are.
    """
    et = event_time(F.col("occurred_at"), zone)
    per_day = incidents.groupBy(F.col("district"), F.window(et, DAY).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("domestic")).alias("d"), F.max(et).alias("latest")
    )
    horizon = F.max("latest").over(Window.partitionBy())
    closed = per_day.withColumn("horizon", horizon).where(
        F.col("district").isNotNull() & (F.col("w.end") + F.expr(f"INTERVAL {delay_seconds} SECONDS") <= F.col("horizon"))
    )
    return closed.select(
        F.col("n").cast("int").alias("total_crimes"),
        F.col("d").cast("int").alias("domestic_crimes"),
        "district",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def with_local_bounds(windows: DataFrame, zone: str) -> DataFrame:
    """Window bounds as zone-less wall-clock readings in ``zone``, as a result table stores them."""
    return windows.withColumn("window_start", local_reading(F.col("window_start"), zone)).withColumn(
        "window_end", local_reading(F.col("window_end"), zone)
    )


def latest_per_local_start(windows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key over local bounds: the window that started last in real time wins.

    When clocks go back, two windows can share a local start; a store that
    upserts windows in order of their end keeps the later one. ``windows`` must
    carry ``utc_start``, the real start instant.
    """
    others = [c for c in windows.columns if c not in key and c != "utc_start"]
    picked = windows.groupBy(*key).agg(F.max_by(F.struct(*others), F.col("utc_start")).alias("r"))
    return picked.select(*key, *[F.col("r")[c].alias(c) for c in others])
