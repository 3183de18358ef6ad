"""Keeping one current row per incident from CSV export files that arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..operators.records import latest_versions, typed_columns, with_reasons
from ..schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from ..session import prepare
from ..sinks.keyed_table import KeyedTable
from ..sources.csv_export import csv_scan, number_lines


def arriving_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The lines of all files under a path as a stream that picks up each file once."""
    reader = prepare(spark).readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select("value", "_metadata")


def incident_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored incident table at a path, created empty if it has no content yet."""
    table = KeyedTable(spark, path, ["id"], INCIDENT_COLUMNS, INCIDENT_SCHEMA)
    return table if table.exists() else table.create(spark.createDataFrame([], INCIDENT_SCHEMA))


def refresh_job(files: DataFrame, table: KeyedTable, work: str) -> DataStreamWriter:
    """Merge the records of arriving export files into ``table``; failing ones go to ``work``/rejects with reasons.

    Of all versions of an incident, stored or new, the one with the latest updated_on stays, so neither the
    order of the files nor a repeated batch changes the table. ``work`` also holds the progress: the same
    folder resumes the job.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        judged = with_reasons(csv_scan(number_lines(batch)))
        rejects = judged.where(F.size("reasons") > 0).select("file_name", "line_no", "reasons")
        rejects.write.mode("overwrite").parquet(f"{work}/rejects/batch={batch_id}")
        arrived = latest_versions(judged.where(F.size("reasons") == 0).select(*typed_columns()))
        stored = table.read().join(arrived.select("id"), "id", "left_semi").select(*INCIDENT_COLUMNS)
        table.upsert(latest_versions(stored.unionByName(arrived)))

    return files.writeStream.option("checkpointLocation", f"{work}/checkpoints/exports").foreachBatch(merge)
