"""Batch jobs over the message topic: decoding, counts, bursts, late data, zones and map data.

Each job takes a session and the folder holding the topic table and returns
its result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import iso_local_text
from ..functions.zones import event_time, local_reading
from ..operators import alerts, geo, messages, ordering, windows
from ..operators.encode import anomaly_line, daily_line
from ..schema import ANOMALY_COLUMNS
from ..session import prepare
from ..sources.tables import MESSAGES, table_path
from ..sources.topic import raw_messages, read_topic

LOCAL_ZONE = "America/New_York"  # zone of the deployment the local-clock jobs reproduce


def topic(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, table_path(folder, MESSAGES))


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted, typed incidents of the topic."""
    return messages.decode_messages(topic(spark, folder))


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every message once, from the earliest offset: partition, offset, timestamp, value text."""
    return raw_messages(topic(spark, folder))


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    return incidents(spark, folder)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_rejects(topic(spark, folder))


def unkeyed_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """accepted and without_district: how many accepted incidents lack a district."""
    return incidents(spark, folder).agg(
        F.count(F.lit(1)).alias("accepted"), F.count_if(F.col("district").isNull()).alias("without_district")
    )


def daily_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.daily_district_counts(incidents(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return windows.daily_totals(incidents(spark, folder))


def sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_counts(incidents(spark, folder))


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return windows.anomalies(incidents(spark, folder))


def closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows whose window a no-delay watermark has closed after the whole topic."""
    return windows.closed_daily_district_counts(incidents(spark, folder))


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages per publish day and reason, to watch the producer's data quality.

    Columns: publish_day, reason, messages.
    """
    classified = messages.classify_messages(topic(spark, folder).withColumnRenamed("timestamp", "published_at"), carry=("published_at",))
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.groupBy(F.to_date("published_at").alias("publish_day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that arrive after their day's window closed under a no-delay watermark.

    ``seen`` is the latest event time among incidents that arrived earlier
    (arrival order: publish time, partition, offset).
    """
    classified = messages.classify_messages(topic(spark, folder).withColumnRenamed("timestamp", "arrived_at"), carry=("arrived_at",))
    accepted = messages.accepted_incidents(classified).select("partition", "offset", "arrived_at", "occurred_at")
    seen = ordering.running_max_before(accepted, ["arrived_at", "partition", "offset"], "occurred_at", "seen")
    day_end = F.window(F.col("occurred_at"), windows.DAY).end
    return seen.where(day_end <= F.col("seen")).select("partition", "offset", "occurred_at", "seen")


def event_times(spark: SparkSession, folder: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """partition, offset, occurred_at and event_time, the instant the reading names in ``zone``."""
    return incidents(spark, folder).select(
        "partition", "offset", "occurred_at", event_time(F.col("occurred_at"), zone).alias("event_time")
    )


def window_labels(spark: SparkSession, folder: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily counts over event time in ``zone``, with bounds rendered as local ISO text."""
    daily = windows.daily_district_counts(incidents(spark, folder), zone)
    return daily.select(
        "total_crimes",
        "domestic_crimes",
        "district",
        iso_local_text(local_reading(F.col("window_start"), zone)).alias("window_start_label"),
        iso_local_text(local_reading(F.col("window_end"), zone)).alias("window_end_label"),
    )


def window_bounds(spark: SparkSession, folder: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily counts over event time in ``zone``, bounds stored as zone-less local readings."""
    return windows.with_local_bounds(windows.daily_district_counts(incidents(spark, folder), zone), zone)


def anomalies_local_zone(spark: SparkSession, folder: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Bursts over event time in ``zone`` with local bounds; at a clock change the later window wins."""
    found = windows.anomalies(incidents(spark, folder), zone).withColumn("utc_start", F.col("window_start"))
    local = windows.with_local_bounds(found, zone)
    picked = windows.latest_per_local_start(local, ["primary_type", "district", "window_start"])
    return picked.select(*ANOMALY_COLUMNS)


def project_location(spark: SparkSession, folder: str) -> DataFrame:
    return geo.project_location(incidents(spark, folder))


def geo_documents(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geo_documents(incidents(spark, folder))


def map_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geo.map_cells(incidents(spark, folder))


def map_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Map cells in whose surroundings incidents lie closer together than chance explains."""
    return geo.map_hotspots(map_cells(spark, folder))


def daily_console_lines(spark: SparkSession, folder: str) -> DataFrame:
    return daily_line(windows.daily_district_counts(incidents(spark, folder)))


def anomaly_console_lines(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_line(windows.anomalies(incidents(spark, folder)))


def incident_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping anomaly windows merged into bursts, one alert for each series of incidents."""
    return alerts.incident_bursts(incidents(spark, folder))


def unusual_district_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a district has far more incidents than its last four weeks suggest."""
    return alerts.unusual_district_days(incidents(spark, folder))
