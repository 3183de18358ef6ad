"""Real Structured Streaming runs: watermark behaviour, bounds on real data, restarts."""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

import pytest
from pyspark.sql import functions as F

from incidentflow.operators import messages, ordering
from incidentflow.schema import DAILY_COLUMNS, MESSAGE_SCHEMA
from incidentflow.session import checkpoint_root
from incidentflow.plans import topic_jobs
from incidentflow.sources.topic import stream_topic
from incidentflow.streaming import jobs, late, queries

D = dt.datetime


def message(i: int, at: dt.datetime, primary_type: str = "THEFT", district: int | None = 18):
    # A made-up incident message.
    value = {
        "ID": i, "Case_Number": f"ZZ{i}", "Date": at.strftime("%Y-%m-%dT%H:%M:%S"), "Block": "B", "IUCR": "0820",
        "Primary_Type": primary_type, "Description": "D", "Location_Description": "", "Arrest": False,
        "Domestic": False, "Beat": 1, "District": district, "Ward": None, "Community_Area": None, "FBI_Code": "06",
        "X_Coordinate": None, "Y_Coordinate": None, "Year": at.year, "Updated_On": None, "Latitude": None,
        "Longitude": None, "Location": "",
    }
    return (str(i).encode(), json.dumps(value).encode(), "crime", 0, i, D(2024, 3, 1) + dt.timedelta(seconds=i), 0)


def one_event_per_batch(spark, events: list[dt.datetime]) -> str:
    """Write each event as its own file, in order, so each becomes one micro-batch."""
    folder = f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"
    for i, at in enumerate(events):
        spark.createDataFrame([message(i, at)], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
    return folder


def run(spark, folder: str, build) -> list:
    accepted = messages.accepted_incidents(messages.classify_messages(stream_topic(spark, f"{folder}/topic", max_per_trigger=1)))
    out = build(accepted)
    jobs.run_until_done(
        out.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ck")
    )
    return spark.read.schema(out.schema).parquet(f"{folder}/out").collect()


def day(d: int, h: int = 0) -> dt.datetime:
    return D(2022, 7, d, h)


@pytest.mark.parametrize(
    "events, expected",
    [
        ([day(8, 10), day(9, 0)], {8: 1}),
        ([day(8, 10), day(8, 20), day(8, 21), day(8, 9), day(9, 0)], {8: 4}),
        ([day(8, 10), day(9, 0), day(8, 23), day(10, 0)], {8: 2, 9: 1}),
        ([day(8, 10), day(9, 0), day(9, 1), day(8, 23), day(10, 0)], {8: 1, 9: 2}),
    ],
)
def test_daily_watermark_cases(spark, events, expected):
    rows = run(spark, one_event_per_batch(spark, events), queries.daily_counts_stream)
    assert {r["window_start"].day: r["total_crimes"] for r in rows} == expected


def test_sliding_windows_partly_late(spark):
    folder = one_event_per_batch(spark, [day(8, 12), day(8, 12), day(8, 10), day(9, 0)])
    rows = run(spark, folder, lambda acc: queries.anomalies_stream(acc, threshold=0))
    got = {r["window_start"]: r["total_crimes"] for r in rows}
    for k in range(10):
        start = D(2022, 7, 8, 7, 30) + dt.timedelta(minutes=30 * k)
        assert got.get(start) == (3 if start <= D(2022, 7, 8, 10, 0) else 2)
    assert min(got) == D(2022, 7, 8, 7, 30)


def late_bounds(spark, folder: str, delay_seconds: int = 0):
    """Per closed daily window: the full count and the count of messages not late for it."""
    from incidentflow.plans import topic_jobs

    topic = topic_jobs.topic(spark, folder).withColumnRenamed("timestamp", "arrived_at")
    acc = messages.accepted_incidents(messages.classify_messages(topic, carry=("arrived_at",)))
    seen = ordering.running_max_before(acc, ["arrived_at", "partition", "offset"], "occurred_at", "seen")
    w = F.window("occurred_at", "1 day")
    horizon = acc.agg(F.max("occurred_at")).first()[0]
    per = (
        seen.where(F.col("district").isNotNull())
        .withColumn("window_start", w.start)
        .withColumn("window_end", w.end)
        .groupBy("district", "window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("full"),
            F.count_if(F.coalesce(F.col("seen") < F.col("window_end") + F.expr(f"INTERVAL {delay_seconds} SECONDS"), F.lit(True))).alias("low"),
        )
    )
    return {(r["district"], r["window_start"]): r for r in per.collect()}, horizon


def check_daily_bounds(rows, bounds, horizon, delay_seconds=0):
    keys = [(r["district"], r["window_start"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        b = bounds[(r["district"], r["window_start"])]
        assert r["window_end"] + dt.timedelta(seconds=delay_seconds) <= horizon
        assert b["low"] <= r["total_crimes"] <= b["full"]
    emitted = set(keys)
    for key, b in bounds.items():
        if b["window_end"] + dt.timedelta(seconds=delay_seconds) <= horizon and b["low"] > 0:
            assert key in emitted


def test_stream_daily_within_bounds(spark, small):
    bounds, horizon = late_bounds(spark, small)
    check_daily_bounds(jobs.stream_daily(spark, small).collect(), bounds, horizon)


def test_stream_daily_delayed_within_bounds(spark, small):
    bounds, horizon = late_bounds(spark, small, 6 * 3600)
    check_daily_bounds(jobs.stream_daily_delayed(spark, small).collect(), bounds, horizon, 6 * 3600)


def test_archive_holds_each_message_once(spark, small):
    from incidentflow.plans import topic_jobs

    archived = jobs.topic_archive_stream(spark, small)
    decoded = topic_jobs.decode_json(spark, small)
    assert archived.count() == archived.select("partition", "offset").distinct().count()
    assert archived.exceptAll(decoded.select(*archived.columns)).count() == 0
    assert decoded.select(*archived.columns).exceptAll(archived).count() == 0


def test_archive_writes_few_files_for_a_day(spark):
    folder = f"{checkpoint_root(spark)}/tests/archive-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([message(i, day(8, 10)) for i in range(64)], MESSAGE_SCHEMA).repartition(8).write.parquet(f"{folder}/topic")
    jobs.run_until_done(*jobs.archive_job(stream_topic(spark, f"{folder}/topic", partitions=8), folder))
    archived = jobs.read_archive(spark, folder)
    assert (archived.count(), len(archived.inputFiles()) <= jobs.DAY_FILES) == (64, True)


def test_stream_map_cells_equal_batch_cells(spark, small):
    from incidentflow.plans import topic_jobs

    got = sorted(tuple(r) for r in jobs.stream_map_cells(spark, small).collect())
    assert got == sorted(tuple(r) for r in topic_jobs.map_cells(spark, small).select("lat_cell", "lon_cell", "total_crimes").collect())


def test_map_index_has_one_document_per_message(spark, small):
    from incidentflow.plans import topic_jobs

    got = sorted(tuple(r) for r in jobs.stream_map_index_job(spark, small).collect())
    assert got == sorted(tuple(r) for r in topic_jobs.geo_documents(spark, small).collect())


@pytest.mark.parametrize("job, delay", [(jobs.stream_anomalies, 0), (jobs.stream_anomalies_delayed, 6)])
def test_stream_anomalies_within_bounds(spark, medium, job, delay):
    """Emitted bursts are closed under the delayed watermark, unique, and never above the full count; a closed window
    with more than 14 incidents in time for it is among them."""
    from incidentflow.plans import topic_jobs

    rows = job(spark, medium).collect()
    assert rows
    full = {(r["primary_type"], r["district"], r["window_start"]): r["total_crimes"] for r in topic_jobs.sliding_counts(spark, medium).collect()}
    horizon = topic_jobs.incidents(spark, medium).agg(F.max("occurred_at")).first()[0]
    keys = [(r["primary_type"], r["district"], r["window_start"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r, key in zip(rows, keys):
        assert 14 < r["total_crimes"] <= full[key]
        assert r["window_end"] + dt.timedelta(hours=delay) <= horizon
    topic = topic_jobs.topic(spark, medium).withColumnRenamed("timestamp", "arrived_at")
    accepted = messages.accepted_incidents(messages.classify_messages(topic, carry=("arrived_at",)))
    seen = ordering.running_max_before(accepted, ["arrived_at", "partition", "offset"], "occurred_at", "seen").where("district IS NOT NULL")
    windowed = seen.withColumn("w", F.window("occurred_at", "5 hours", "30 minutes"))
    closes = F.col("w.end") + F.expr(f"INTERVAL {delay} HOURS")
    in_time = windowed.where((closes <= F.lit(horizon)) & F.coalesce(F.col("seen") < closes, F.lit(True)))
    least = in_time.groupBy("primary_type", "district", F.col("w.start").alias("start")).count().where("count > 14").collect()
    emitted = {key: r["total_crimes"] for r, key in zip(rows, keys)}
    assert least and all(emitted.get((r["primary_type"], r["district"], r["start"]), 0) >= r["count"] for r in least)


def test_district_less_messages_advance_the_watermark(spark):
    """A district-less message still closes earlier days (the filter stays above the watermark)."""
    folder = f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"
    events = [message(0, day(8, 10)), message(1, day(9, 0), district=None)]
    for row in events:
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
    rows = run(spark, folder, queries.daily_counts_stream)
    assert [(r["district"], r["window_start"].day, r["total_crimes"]) for r in rows] == [(18, 8, 1)]


def test_a_stop_waits_for_the_running_batch(spark):
    begun, ended = [], []

    def take_time(batch, number):
        begun.append(number)
        time.sleep(0.5)
        ended.append(number)

    folder = one_event_per_batch(spark, [day(8, hour) for hour in range(8)])
    source = stream_topic(spark, f"{folder}/topic", max_per_trigger=1)
    last = jobs.run_then_stop(source.writeStream.option("checkpointLocation", f"{folder}/slow").foreachBatch(take_time), 2)
    assert begun == ended and last == ended[-1] and 2 <= len(ended) < 8


def test_three_outputs_match_the_single_jobs(spark, small):
    rows = {row.output: row.rows for row in jobs.streaming_three_outputs_job(spark, small).collect()}
    assert rows["crime_per_district_day"] == jobs.stream_daily_counts_job(spark, small, echo=False).count()
    assert rows["crimes_anomaly"] == jobs.stream_anomaly_job(spark, small, echo=False).count() > 0
    assert rows["location"] == topic_jobs.geo_documents(spark, small).count()
    assert rows["quarantine"] == topic_jobs.message_rejects(spark, small).count()


def test_the_scan_gives_every_message(spark, small):
    stored = spark.read.parquet(f"{small}/crime_messages.parquet").collect()
    found = {(row.partition, row.offset): row.value for row in topic_jobs.topic_scan(spark, small).collect()}
    expected = {}
    for row in stored:
        try:
            expected[row.partition, row.offset] = None if row.value is None else bytes(row.value).decode()
        except UnicodeDecodeError:
            expected[row.partition, row.offset] = None
    assert found == expected


def test_dropped_rows_are_reported(spark):
    """The fourth event comes when its day has closed; the third is of an open day."""
    dropped = late.DroppedRows()
    spark.streams.addListener(dropped)
    folder = one_event_per_batch(spark, [day(8, 10), day(9, 0), day(9, 1), day(8, 23), day(10, 0)])
    accepted = messages.accepted_incidents(messages.classify_messages(stream_topic(spark, f"{folder}/topic", max_per_trigger=1)))
    counts = queries.daily_counts_stream(accepted).writeStream.queryName("daily").format("noop")
    jobs.run_until_done(counts.option("checkpointLocation", f"{folder}/ck"))
    for _ in range(100):  # progress is reported aside
        if dropped.rows["daily"]:
            break
        time.sleep(0.1)
    spark.streams.removeListener(dropped)
    assert dropped.rows == {"daily": 1}


def test_results_in_a_database(spark, small):
    """Local windows of the topic replace stored rows with the same key; all other stored rows stay."""
    found = jobs.stream_results_database_job(spark, small).cache()
    key = ("result_table", "primary_type", "district", "window_start")
    assert found.count() == found.select(*key).distinct().count()
    daily = found.where("result_table = 'crime_per_district_day'")
    stored = spark.read.parquet(f"{small}/crime_per_district_day.parquet")
    full = topic_jobs.window_bounds(spark, small).withColumnRenamed("total_crimes", "most")
    emitted = daily.join(full, ["district", "window_start", "window_end"])
    assert emitted.count() > 100 and emitted.where("total_crimes > most").count() == 0
    untouched = stored.join(full, ["district", "window_start"], "left_anti")
    assert untouched.count() > 0 and untouched.select(*DAILY_COLUMNS).exceptAll(daily.select(*DAILY_COLUMNS)).count() == 0
    assert daily.join(stored, ["district", "window_start"], "left_anti").join(full, ["district", "window_start"], "left_anti").count() == 0
