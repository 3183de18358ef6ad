"""Batch jobs on the stored result tables: reading, upserting recomputed rows, repairing.

The stored tables are first copied into a keyed table in the session's shared
checkpoint folder; the job then changes that copy, never the source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import windows
from ..schema import ANOMALY_COLUMNS, ANOMALY_KEY, DAILY_COLUMNS, DAILY_KEY, DAILY_SCHEMA
from ..session import new_workspace, prepare
from ..sinks.jdbc import JdbcKeyedTable
from ..sinks.keyed_table import KeyedTable
from ..sources.tables import ANOMALY_TABLE, DAILY_TABLE, read_table
from .topic_jobs import incidents


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily table as it is: no filter, deduplication or recomputation."""
    prepare(spark)
    return read_table(spark, folder, DAILY_TABLE).select(*DAILY_COLUMNS)


BY_DAY = "to_date(window_start)"


def stored_daily(spark: SparkSession, folder: str, workspace: str) -> KeyedTable:
    """A copy of the stored daily table, by day."""
    table = KeyedTable(spark, f"{workspace}/{DAILY_TABLE}", DAILY_KEY, DAILY_COLUMNS, stored_by=BY_DAY)
    return table.create(read_table(spark, folder, DAILY_TABLE))


def stored_anomalies(spark: SparkSession, folder: str, workspace: str) -> KeyedTable:
    """A copy of the stored anomaly table, by day."""
    table = KeyedTable(spark, f"{workspace}/{ANOMALY_TABLE}", ANOMALY_KEY, ANOMALY_COLUMNS, stored_by=BY_DAY)
    return table.create(read_table(spark, folder, ANOMALY_TABLE))


def district_day_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily rows against counts recomputed from the topic, keys that differ only.

    One row per (district, window_start) where the stored and recomputed rows
    disagree or only one exists: district, window_start, stored_total,
    recomputed_total, stored_domestic, recomputed_domestic, stored_end,
    recomputed_end and status (missing_in_store, not_in_topic, differs).
    """
    prepare(spark)
    stored = read_table(spark, folder, DAILY_TABLE).select(
        "district",
        "window_start",
        F.col("total_crimes").alias("stored_total"),
        F.col("domestic_crimes").alias("stored_domestic"),
        F.col("window_end").alias("stored_end"),
    )
    fresh = windows.daily_district_counts(incidents(spark, folder)).select(
        "district",
        "window_start",
        F.col("total_crimes").alias("recomputed_total"),
        F.col("domestic_crimes").alias("recomputed_domestic"),
        F.col("window_end").alias("recomputed_end"),
    )
    both = stored.withColumn("in_store", F.lit(True)).join(
        fresh.withColumn("in_topic", F.lit(True)), ["district", "window_start"], "full_outer"
    )
    differs = (
        ~F.col("stored_total").eqNullSafe(F.col("recomputed_total"))
        | ~F.col("stored_domestic").eqNullSafe(F.col("recomputed_domestic"))
        | ~F.col("stored_end").eqNullSafe(F.col("recomputed_end"))
    )
    status = (
        F.when(F.col("in_topic").isNull(), F.lit("not_in_topic"))
        .when(F.col("in_store").isNull(), F.lit("missing_in_store"))
        .when(differs, F.lit("differs"))
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).drop("in_store", "in_topic")


def daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute daily counts from the topic and upsert them into the stored daily table."""
    prepare(spark)
    table = stored_daily(spark, folder, new_workspace(spark, "daily-upsert"))
    table.upsert(windows.daily_district_counts(incidents(spark, folder)))
    return table.read()


def anomaly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute bursts from the topic and upsert them, with their true window end."""
    prepare(spark)
    table = stored_anomalies(spark, folder, new_workspace(spark, "anomaly-upsert"))
    table.upsert(windows.anomalies(incidents(spark, folder)))
    return table.read()


def anomaly_end_repair(spark: SparkSession, folder: str, window_hours: int = windows.WINDOW_HOURS) -> DataFrame:
    """Bring every window_end of the stored anomaly table to window_start plus the window length."""
    prepare(spark)
    table = stored_anomalies(spark, folder, new_workspace(spark, "anomaly-end-repair"))
    true_end = F.col("window_start") + F.expr(f"INTERVAL {window_hours} HOURS")
    table.upsert(table.read().where(~F.col("window_end").eqNullSafe(true_end)).withColumn("window_end", true_end))
    return table.read()


EMBEDDED_DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def embedded_database_url(spark: SparkSession, name: str) -> str:
    """A JDBC URL of an embedded (in-process, serverless) Derby database under the local checkpoint folder.

    Only for single-machine sessions: an embedded database lives in one JVM.
    """
    root = new_workspace(spark, name)
    if root.startswith("file:"):
        root = root[len("file:") :]
    if "://" in root:
        raise ValueError("an embedded database needs a local checkpoint folder; pass a database URL instead")
    return f"jdbc:derby:{root}/db;create=true"


def batched_db_write(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    driver: str | None = None,
    table: str = "CRIME_PER_DISTRICT_DAY",
) -> DataFrame:
    """Write recomputed daily counts to a keyed database table in batches of at most 1,000 rows.

    Without ``url`` an embedded Derby database is created for the run. The
    rows are staged and merged by (district, window_start), with up to five
    retries, so the table holds each row exactly once. Returns the table read
    back, split into four reads by district.
    """
    prepare(spark)
    if url is None:
        url, driver = embedded_database_url(spark, "batched-db-write"), EMBEDDED_DERBY_DRIVER
    target = JdbcKeyedTable(spark, url, table, DAILY_KEY, DAILY_SCHEMA, driver=driver).create()
    target.upsert(windows.daily_district_counts(incidents(spark, folder)))
    return target.read("district", 1, 32, 4)
