"""A whole run from CSV export files to results: publish them to a topic, and read that topic as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import geo
from ..plans.csv_jobs import export_lines, publish_export
from ..plans.store_jobs import BY_DAY
from ..schema import ANOMALY_KEY, ANOMALY_SCHEMA, DAILY_KEY, DAILY_SCHEMA
from ..session import new_workspace
from ..sinks.document_index import DocumentIndex
from ..sinks.keyed_table import KeyedTable
from ..sources.tables import ANOMALY_TABLE, DAILY_TABLE
from ..sources.topic import stream_topic
from .jobs import anomaly_job, both_results, daily_counts_job, decoded_stream, decoding_job, map_index_job, run_until_done


def result_stores(spark: SparkSession, work: str) -> tuple[KeyedTable, KeyedTable, DocumentIndex]:
    """The daily table, the anomaly table and the map index below ``work``; tables are created empty if they do not exist."""
    tables = []
    for name, key, schema in ((DAILY_TABLE, DAILY_KEY, DAILY_SCHEMA), (ANOMALY_TABLE, ANOMALY_KEY, ANOMALY_SCHEMA)):
        table = KeyedTable(spark, f"{work}/{name}", key, schema.names, schema, BY_DAY)
        tables.append(table if table.exists() else table.create(spark.createDataFrame([], schema)))
    return *tables, DocumentIndex(spark, f"{work}/{geo.MAP_INDEX}", geo.MAP_INDEX)


def fill_stores(spark: SparkSession, work: str) -> tuple[KeyedTable, KeyedTable, DocumentIndex]:
    """Bring the stores below ``work`` up to date with the topic ``work``/topic, from where the last run ended.

    Each message is decoded once for all three. No watermark delay: messages must come in time order.
    """
    daily, found, index = result_stores(spark, work)
    run_until_done(*decoding_job(stream_topic(spark, f"{work}/topic"), work))
    topic = decoded_stream(spark, work)
    _, bursts = anomaly_job(topic, found, work, echo=False)  # the daily job's quarantine serves both
    run_until_done(*daily_counts_job(topic, daily, work, echo=False), bursts, *map_index_job(topic, index, work))
    return daily, found, index


def full_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the export files to a new topic and fill new stores from it; returns the daily and the anomaly rows."""
    work = new_workspace(spark, "full-replay")
    publish_export(export_lines(spark, folder), work)
    daily, found, _ = fill_stores(spark, work)
    return both_results(daily.read(), found.read())
