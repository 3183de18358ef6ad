"""Batch jobs over CSV exports: typing, validation, loading, numbering, encoding and publishing.

Two inputs carry CSV data: ``incident_csv`` (rows as a headed reader yields
them, all text) and ``export_lines`` (the raw lines of the export files, parsed
here with ``incidentflow.sources.csv_export``). Jobs that keep results write
them under a fresh folder in the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, ordering, records, reports, windows
from ..operators.encode import encode_json as encode_rows
from ..operators.encode import message_value
from ..schema import FIELDS
from ..session import new_workspace, prepare
from ..sources import csv_export
from ..sources.tables import EXPORT_LINES, INCIDENT_CSV, read_table
from ..sources.topic import publish_messages, read_published
from .store_jobs import stored_daily

SEQUENCE_ORDER = ["occurred_at", "id", "updated_on"]


def csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, INCIDENT_CSV)


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, EXPORT_LINES)


def cast_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return records.cast_numbers(csv_rows(spark, folder))


def parse_flags(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_flags(csv_rows(spark, folder))


def parse_csv_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_csv_timestamps(csv_rows(spark, folder))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.validate_records(csv_rows(spark, folder))


def load_validated(rows: DataFrame, workspace: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows as a typed table and rejected rows with reasons aside; read both back.

    The rows are validated once: they are written with their reasons,
    partitioned by outcome, so the rejects table is the rejected partition and
    the typed table is built from the accepted one without re-reading the
    source.
    """
    spark = rows.sparkSession
    classified = records.with_reasons(rows).withColumn("accepted", F.size("reasons") == 0)
    classified.write.partitionBy("accepted").parquet(f"{workspace}/classified")
    stored = spark.read.schema(classified.schema).parquet(f"{workspace}/classified")
    accepted = stored.where("accepted").drop("accepted")
    extra = [c for c in rows.columns if c not in {f.csv_name for f in FIELDS}]
    accepted.select(*extra, *records.typed_columns()).write.parquet(f"{workspace}/incidents")
    rejects = stored.where("NOT accepted").drop("accepted")
    typed_schema = rows.select(*extra, *records.typed_columns()).schema
    return spark.read.schema(typed_schema).parquet(f"{workspace}/incidents"), rejects


def accepted_csv_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted incident_csv rows, typed (not stored)."""
    return records.split_valid(csv_rows(spark, folder))[0]


def csv_load_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Load incident_csv into a typed table, rejects with reasons written aside; returns the typed table."""
    typed, _ = load_validated(csv_rows(spark, folder), new_workspace(spark, "csv-load"))
    return typed.select(*[f.column for f in FIELDS])


def csv_latest_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident: its accepted version with the latest ``updated_on``, so corrections replace originals."""
    return records.latest_versions(accepted_csv_incidents(spark, folder).select(*[f.column for f in FIELDS]))


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that follow others of their type within two weeks and close by, each incident in its current version."""
    return alerts.near_repeats(csv_latest_incidents(spark, folder))


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly incident report over the current version of each incident."""
    return reports.monthly_report(csv_latest_incidents(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return csv_export.csv_scan(export_lines(spark, folder))


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export records that fail the record rules: file_name, line_no, reasons; written to a rejects table."""
    scanned = csv_export.csv_scan(export_lines(spark, folder))
    failing = records.with_reasons(scanned).where(F.size("reasons") > 0)
    target = f"{new_workspace(spark, 'csv-rejects')}/rejects"
    failing.write.parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "reasons")


def number_in_time_order(incidents: DataFrame) -> DataFrame:
    """Accepted incidents numbered 1, 2, 3 … in order of occurred_at, id, updated_on (column ``seq``)."""
    return ordering.number_rows(incidents, SEQUENCE_ORDER, "seq")


def sequence_key(spark: SparkSession, folder: str) -> DataFrame:
    numbered = number_in_time_order(accepted_csv_incidents(spark, folder).select(*SEQUENCE_ORDER))
    return numbered.select("seq", "id", "occurred_at", "updated_on")


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    return encode_rows(accepted_csv_incidents(spark, folder))


def keyed_messages(incidents: DataFrame) -> DataFrame:
    """key (the sequence number as text) and value (the JSON message) per incident."""
    numbered = number_in_time_order(incidents)
    return numbered.select(F.col("seq").cast("string").alias("key"), message_value().alias("value"))


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted incident_csv rows as keyed JSON messages; returns the published key and value."""
    target = f"{new_workspace(spark, 'topic-publish')}/topic"
    publish_messages(keyed_messages(accepted_csv_incidents(spark, folder)), target)
    return read_published(spark, target)


def publish_export(lines: DataFrame, work: str) -> None:
    """Publish the valid records of export files, given as lines, to the topic ``work``/topic in time order.

    Rejected records stay in ``work``/classified with their reasons, typed ones in ``work``/incidents. Each
    message's offset is its number less one, as a broker with one partition would have it.
    """
    typed, _ = load_validated(csv_export.csv_scan(lines), work)
    keyed = keyed_messages(typed.select(*[f.column for f in FIELDS]))
    place = {"partition": F.lit(0), "offset": F.col("key").cast("long") - 1, "timestamp": F.current_timestamp()}
    publish_messages(keyed.withColumns(place), f"{work}/topic")


def csv_export_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job: export files -> records -> validation (rejects aside) -> numbering -> JSON -> topic."""
    work = new_workspace(spark, "csv-export-to-topic")
    publish_export(export_lines(spark, folder), work)
    return read_published(spark, f"{work}/topic")


def csv_daily_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.daily_district_counts(accepted_csv_incidents(spark, folder))


def csv_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return windows.anomalies(accepted_csv_incidents(spark, folder))


def csv_daily_backfill_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the stored daily table from the CSV export: validate (rejects aside), count, upsert."""
    work = new_workspace(spark, "csv-daily-backfill")
    typed, _ = load_validated(csv_rows(spark, folder), work)
    table = stored_daily(spark, folder, work)
    table.upsert(windows.daily_district_counts(typed))
    return table.read()
