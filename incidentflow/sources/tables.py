"""Reading the stored tables a deployment keeps in one folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read.
MESSAGES = "crime_messages"  # the topic as delivered: key, value, topic, partition, offset, timestamp
INCIDENT_CSV = "incident_csv"  # CSV export rows as a headed reader yields them, all text
EXPORT_LINES = "export_lines"  # raw text lines of CSV export files
LOCATION_DOCS = "location_docs"  # documents of the map indexes
DAILY_TABLE = "crime_per_district_day"  # stored daily counts
ANOMALY_TABLE = "crimes_anomaly"  # stored anomalies


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """A stored table, dealt anew into ``partitions`` if given (for a table stored as a few unsplittable files)."""
    table = spark.read.parquet(table_path(folder, name))
    return table.repartition(partitions) if partitions else table
