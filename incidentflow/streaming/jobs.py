"""Streaming jobs: messages of a topic in, stored tables, an index and archives out.

The jobs (``daily_counts_job``, ``anomaly_job``, ``map_index_job``, ``archive_job``) take any
stream of messages with the Kafka source's columns and return their queries, not yet started, so
a deployment chooses the trigger:

    topic = stream_topic(spark, source="", bootstrap_servers="broker:9092")
    for query in daily_counts_job(topic, table, "/data/progress"):
        query.trigger(processingTime="10 seconds").start()

Where several jobs need the same topic, ``decoding_job`` decodes each message once into a typed table, and
``decoded_stream`` follows that table; the jobs take such a stream in place of the topic.

Each query keeps its progress in a checkpoint folder, so it can stop and resume without
counting a message twice or skipping one. Sinks are idempotent: file sinks commit through Spark's
sink log, ``foreachBatch`` sinks either upsert by key (replace, never add) or overwrite the folder
of their batch id. Aggregation always happens in the stateful streaming operators, never inside
``foreachBatch``, where a window spanning batches would be overwritten by a partial count.

The functions of a session and a folder run these jobs on a stored topic table until all of it is read.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..functions.zones import UTC
from ..operators import geo, messages, windows
from ..operators.encode import anomaly_line, daily_line
from ..plans.store_jobs import EMBEDDED_DERBY_DRIVER, embedded_database_url, stored_anomalies, stored_daily
from ..plans.topic_jobs import LOCAL_ZONE
from ..schema import ANOMALY_COLUMNS, ANOMALY_KEY, ANOMALY_SCHEMA, DAILY_COLUMNS, DAILY_KEY, DAILY_SCHEMA, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from ..session import new_workspace, prepare
from ..sinks.document_index import DocumentIndex
from ..sinks.jdbc import JdbcKeyedTable
from ..sinks.keyed_table import KeyedTable
from ..sinks.search import Post, deliver
from ..sources.tables import ANOMALY_TABLE, DAILY_TABLE, MESSAGES, read_table, table_path
from ..sources.topic import stream_topic
from . import queries

DELAY_HOURS = 6  # watermark delay of the jobs for topics with several partitions
QUARANTINE_SCHEMA = "partition int, offset bigint, reason string"
DAY_FILES = 4  # files that a micro-batch adds to a day of the archive at most
FLUSH_INTERVAL = "200 milliseconds"  # how long finished results wait at most before they go to a database
DECODED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *INCIDENT_SCHEMA, T.StructField("reason", T.StringType())]
)


def stored_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of a stored topic table as a stream."""
    # A pattern, because a file stream takes a table that is a single file only through one.
    return stream_topic(prepare(spark), f"{table_path(folder, MESSAGES)}*")


def run_until_done(*writers: DataStreamWriter) -> None:
    """Run queries side by side until each has processed all that is available; a failed one raises its error."""
    running = [writer.trigger(availableNow=True).start() for writer in writers]
    for query in running:
        query.awaitTermination()


def run_then_stop(writer: DataStreamWriter, batches: int, seconds: int = 1) -> int:
    """Run until ``batches`` micro-batches have finished, then stop between two batches.

    The stop waits for a moment when no batch is running, so a batch's sink
    (for instance a ``foreachBatch`` upsert) is never cut off halfway and left
    running beside the resumed query, however long it takes. Batches start every
    ``seconds``; a query whose batches take longer has no such moment until it has
    caught up. A failed query raises its error. Returns the last finished batch id.
    """
    query = writer.trigger(processingTime=f"{seconds} seconds").start()
    last = -1
    while True:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        progress = query.lastProgress
        if progress is not None:
            last = int(progress["batchId"])
            if last + 1 >= batches and not query.status["isTriggerActive"]:
                break
        time.sleep(0.05)
    query.stop()
    return last


def echo_lines(lines: DataFrame) -> None:
    """Print text lines to the console (standard error) from the executors, not the driver."""

    def show(rows) -> None:
        for row in rows:
            print(row.line, file=sys.stderr)

    lines.foreachPartition(show)


def quarantine_query(classified: DataFrame) -> DataFrame:
    """The rejected messages of a stream, to be written to the quarantine folder."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def _file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append", partition_by: list[str] | None = None) -> DataStreamWriter:
    writer = df.writeStream.format("parquet").outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def batch_sink(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> DataStreamWriter:
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)


# -- jobs on any stream of messages --------------------------------------------


def decoding_job(topic: DataFrame, work: str) -> list[DataStreamWriter]:
    """Decode every message once into the typed table ``work``/decoded, rejected ones with their reason."""
    return [_file_sink(messages.classify_messages(topic), f"{work}/decoded", f"{work}/checkpoints/decoded")]


def decoded_stream(spark: SparkSession, work: str) -> DataFrame:
    """What ``decoding_job`` stores, as a stream; its first batch must have been stored."""
    return prepare(spark).readStream.schema(DECODED_SCHEMA).parquet(f"{work}/decoded")


def _classified(topic: DataFrame) -> DataFrame:
    """Typed fields and reasons of a stream of messages, or of one that is decoded already."""
    return topic if "reason" in topic.columns else messages.classify_messages(topic)


def quarantine_job(classified: DataFrame, work: str) -> DataStreamWriter:
    return _file_sink(quarantine_query(classified), f"{work}/quarantine", f"{work}/checkpoints/quarantine")


def stored_rows(closed: DataFrame, key: list[str] | tuple[str, ...], zone: str = UTC) -> DataFrame:
    """Closed windows as a result table holds them: bounds are readings of the clock in ``zone``.

    Where two windows share a start because the clock went back, the later one stays.
    """
    if zone == UTC:
        return closed
    local = windows.with_local_bounds(closed.withColumn("utc_start", F.col("window_start")), zone)
    return windows.latest_per_local_start(local, list(key)).select(*closed.columns)


def _upserts(
    closed: DataFrame,
    table: KeyedTable | JdbcKeyedTable,
    key: list[str] | tuple[str, ...],
    checkpoint: str,
    zone: str,
    lines: Callable[[DataFrame], DataFrame] | None,
) -> DataStreamWriter:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = stored_rows(batch, key, zone).persist()
        if not rows.isEmpty():
            table.upsert(rows)
            if lines is not None:
                echo_lines(lines(rows))
        rows.unpersist()

    return batch_sink(closed, upsert, checkpoint)


def daily_counts_job(
    topic: DataFrame, table: KeyedTable | JdbcKeyedTable, work: str, zone: str = UTC, delay_seconds: int = 0, echo: bool = True
) -> list[DataStreamWriter]:
    """Upsert the counts of each closed day into ``table``; rejected messages go to ``work``/quarantine.

    Times are readings of the clock in ``zone``, in messages and in the table. ``work`` also holds the
    progress: the same folder resumes the job. With ``echo`` each row is printed as a console line.
    """
    classified = _classified(topic)
    closed = queries.daily_counts_stream(messages.accepted_incidents(classified), zone, delay_seconds)
    return [
        quarantine_job(classified, work),
        _upserts(closed, table, DAILY_KEY, f"{work}/checkpoints/daily", zone, daily_line if echo else None),
    ]


def anomaly_job(
    topic: DataFrame, table: KeyedTable | JdbcKeyedTable, work: str, zone: str = UTC, delay_seconds: int = 0, echo: bool = True
) -> list[DataStreamWriter]:
    """Upsert closed 5-hour windows with more than 14 incidents into ``table``; else as ``daily_counts_job``."""
    classified = _classified(topic)
    closed = queries.anomalies_stream(messages.accepted_incidents(classified), zone, delay_seconds)
    return [
        quarantine_job(classified, work),
        _upserts(closed, table, ANOMALY_KEY, f"{work}/checkpoints/anomalies", zone, anomaly_line if echo else None),
    ]


def results_database_job(
    topic: DataFrame, daily: JdbcKeyedTable, found: JdbcKeyedTable, work: str, zone: str = LOCAL_ZONE, delay_seconds: int = 0
) -> list[DataStreamWriter]:
    """Upsert closed days and bursts into two database tables, with times as the clock in ``zone`` shows them.

    The tables may hold rows already. New results go there within FLUSH_INTERVAL, if the database keeps up.
    """
    _, bursts = anomaly_job(topic, found, work, zone, delay_seconds, echo=False)  # the daily job's quarantine serves both
    writers = [*daily_counts_job(topic, daily, work, zone, delay_seconds, echo=False), bursts]
    return [writer.trigger(processingTime=FLUSH_INTERVAL) for writer in writers]


def map_index_job(topic: DataFrame, index: DocumentIndex, work: str) -> list[DataStreamWriter]:
    """Write one map document per incident into ``index``, with an id from the message identity."""
    accepted = messages.accepted_incidents(_classified(topic))
    return [batch_sink(queries.location_documents_stream(accepted), index.write_batch, f"{work}/checkpoints/index")]


def search_delivery_job(topic: DataFrame, post: Post, work: str) -> list[DataStreamWriter]:
    """Send one map document per incident to the geo-typed index of a search server.

    ``post`` reaches the server (see ``sinks.search.server``). What became of each document, with the reason if
    the server refused it, goes to ``work``/deliveries; rejected messages go to ``work``/quarantine.
    """
    classified = _classified(topic)

    def send(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, geo.GEO_INDEX, post).write.mode("overwrite").parquet(f"{work}/deliveries/batch={batch_id}")

    documents = queries.location_documents_stream(messages.accepted_incidents(classified))
    return [quarantine_job(classified, work), batch_sink(documents, send, f"{work}/checkpoints/deliveries")]


def archive_job(topic: DataFrame, work: str) -> list[DataStreamWriter]:
    """Append typed incidents to ``work``/incidents, stored by event day, and rejects to ``work``/quarantine.

    The incidents of a day are brought together first, in up to DAY_FILES tasks, so that a micro-batch
    writes few files for each day however many tasks read it.
    """
    classified = _classified(topic)
    archive = messages.accepted_incidents(classified).withColumn("event_day", F.to_date("occurred_at"))
    archive = archive.repartition("event_day", F.pmod("offset", F.lit(DAY_FILES)))
    return [
        quarantine_job(classified, work),
        _file_sink(archive, f"{work}/incidents", f"{work}/checkpoints/incidents", partition_by=["event_day"]),
    ]


def read_archive(spark: SparkSession, work: str) -> DataFrame:
    """The incidents that ``archive_job`` has stored."""
    schema = T.StructType().add("partition", T.IntegerType()).add("offset", T.LongType())
    return spark.read.schema(T.StructType([*schema, *INCIDENT_SCHEMA])).parquet(f"{work}/incidents").select("partition", "offset", *INCIDENT_COLUMNS)


def both_results(daily: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of a daily and an anomaly table together, with the table that each is from in ``result_table``."""
    columns = ("total_crimes", "domestic_crimes", "primary_type", "district", "window_start", "window_end")
    missing = {"primary_type": F.lit(""), "domestic_crimes": F.lit(None).cast("int")}
    rows = [
        table.select(F.lit(name).alias("result_table"), *[c if c in table.columns else missing[c].alias(c) for c in columns])
        for name, table in ((DAILY_TABLE, daily), (ANOMALY_TABLE, found))
    ]
    return rows[0].unionByName(rows[1])


# -- the same on a stored topic table ------------------------------------------


def _emitted(spark: SparkSession, folder: str, build: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    work = new_workspace(spark, name)
    out = build(messages.accepted_incidents(messages.classify_messages(stored_topic(spark, folder))))
    run_until_done(_file_sink(out, f"{work}/out", f"{work}/checkpoints/out"))
    return spark.read.schema(out.schema).parquet(f"{work}/out")


def stream_daily(spark: SparkSession, folder: str, delay_hours: int = 0) -> DataFrame:
    """Daily per-district counts from the topic as a stream, emitted once per closed day.

    The watermark tolerates ``delay_hours`` of disorder.
    """
    build = lambda accepted: queries.daily_counts_stream(accepted, delay_seconds=delay_hours * 3600)
    return _emitted(spark, folder, build, "stream-daily").select(*DAILY_COLUMNS)


def stream_daily_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """As ``stream_daily`` with a watermark that tolerates six hours of disorder."""
    return stream_daily(spark, folder, DELAY_HOURS)


def stream_anomalies(spark: SparkSession, folder: str, delay_hours: int = 0) -> DataFrame:
    """Closed 5-hour windows with more than 14 incidents of one type in one district, from the stream.

    The watermark tolerates ``delay_hours`` of disorder.
    """
    build = lambda accepted: queries.anomalies_stream(accepted, delay_seconds=delay_hours * 3600)
    return _emitted(spark, folder, build, "stream-anomalies").select(*ANOMALY_COLUMNS)


def stream_anomalies_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """As ``stream_anomalies`` with a watermark that tolerates six hours of disorder."""
    return stream_anomalies(spark, folder, DELAY_HOURS)


def stream_map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Running incident counts per map cell, kept in a keyed table updated as messages arrive."""
    work = new_workspace(spark, "stream-map-cells")
    accepted = messages.accepted_incidents(messages.classify_messages(stored_topic(spark, folder)))
    cells = KeyedTable(spark, f"{work}/map_cells", ["lat_cell", "lon_cell"], ["lat_cell", "lon_cell", "total_crimes"])
    cells.create(spark.createDataFrame([], "lat_cell bigint, lon_cell bigint, total_crimes bigint"))
    run_until_done(
        batch_sink(queries.map_cells_stream(accepted), lambda b, _: cells.upsert(b), f"{work}/checkpoints/cells", "update")
    )
    return cells.read()


def stream_daily_counts_job(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """Bring the stored daily table up to date from the topic; returns its content."""
    work = new_workspace(spark, "stream-daily-counts-job")
    table = stored_daily(spark, folder, work)
    run_until_done(*daily_counts_job(stored_topic(spark, folder), table, work, echo=echo))
    return table.read()


def stream_anomaly_job(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """Bring the stored anomaly table up to date from the topic; returns its content."""
    work = new_workspace(spark, "stream-anomaly-job")
    table = stored_anomalies(spark, folder, work)
    run_until_done(*anomaly_job(stored_topic(spark, folder), table, work, echo=echo))
    return table.read()


def stream_map_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index one map document per incident of the topic; returns the documents."""
    work = new_workspace(spark, "stream-map-index-job")
    index = DocumentIndex(spark, f"{work}/{geo.MAP_INDEX}", geo.MAP_INDEX)
    run_until_done(*map_index_job(stored_topic(spark, folder), index, work))
    return index.read().select("partition", "offset", "document")


def topic_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's messages in a typed incident table stored by event day; returns that table."""
    work = new_workspace(spark, "topic-archive")
    run_until_done(*decoding_job(stored_topic(spark, folder), work))
    run_until_done(*archive_job(decoded_stream(spark, work), work))
    return read_archive(spark, work)


def streaming_three_outputs_job(spark: SparkSession, folder: str, echo: bool = False) -> DataFrame:
    """One topic, decoded once, feeding the daily upsert, the anomaly upsert and the map index, each with its own progress.

    Returns, per output, its name and how many rows it holds at the end.
    """
    work = new_workspace(spark, "streaming-three-outputs")
    run_until_done(*decoding_job(stored_topic(spark, folder), work))
    topic = decoded_stream(spark, work)
    daily, found = stored_daily(spark, folder, work), stored_anomalies(spark, folder, work)
    index = DocumentIndex(spark, f"{work}/{geo.MAP_INDEX}", geo.MAP_INDEX)
    _, anomalies = anomaly_job(topic, found, work, echo=echo)  # the daily job's quarantine serves both
    run_until_done(*daily_counts_job(topic, daily, work, echo=echo), anomalies, *map_index_job(topic, index, work))

    def summary(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")

    return (
        summary(DAILY_TABLE, daily.read())
        .unionByName(summary(ANOMALY_TABLE, found.read()))
        .unionByName(summary(geo.MAP_INDEX, index.read()))
        .unionByName(summary("quarantine", spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/quarantine")))
    )


def stream_results_database_job(spark: SparkSession, folder: str, url: str | None = None, driver: str | None = None) -> DataFrame:
    """Bring the daily and the anomaly table of a database up to date from the topic, in local time.

    Both tables are created with the stored rows first. Without ``url`` an embedded database serves, which only
    this session's process can see. Returns both tables' rows with the table they are from.
    """
    work = new_workspace(spark, "results-database")
    topic = stored_topic(spark, folder)
    if url is None:
        url, driver = embedded_database_url(spark, "results-database"), EMBEDDED_DERBY_DRIVER
    tables = {}
    for name, key, schema in ((DAILY_TABLE, DAILY_KEY, DAILY_SCHEMA), (ANOMALY_TABLE, ANOMALY_KEY, ANOMALY_SCHEMA)):
        tables[name] = JdbcKeyedTable(spark, url, name.upper(), key, schema, driver=driver, text_type="VARCHAR(255)").create()
        tables[name].upsert(read_table(spark, folder, name))
    run_until_done(*decoding_job(topic, work))
    run_until_done(*results_database_job(decoded_stream(spark, work), *tables.values(), work))
    return both_results(tables[DAILY_TABLE].read(), tables[ANOMALY_TABLE].read())
