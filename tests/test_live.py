"""Jobs that follow incidents as they arrive: corrected days and live alerts, whole and cut into batches."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

from pyspark.sql import types as T

from incidentflow.plans import oracles, topic_jobs
from incidentflow.schema import MESSAGE_SCHEMA
from incidentflow.session import checkpoint_root
from incidentflow.sinks.tally import Tally
from incidentflow.sources.topic import stream_topic
from incidentflow.streaming import corrections, jobs, live_alerts

from .helpers import assert_same_rows, duckdb_rows, spark_rows
from .test_streaming import message

HALF_HOUR = dt.timedelta(minutes=30)


def written(spark, batches: list[list[tuple]]) -> str:
    """A topic whose files arrive one by one."""
    folder = f"{checkpoint_root(spark)}/tests/live-{uuid.uuid4().hex[:8]}"
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
    return folder


def expected_alerts(incidents: list) -> list[tuple]:
    """Incident by incident, in order of arrival."""
    counts, alerts = Counter(), []
    for row in sorted((row for row in incidents if row.district is not None), key=lambda row: (row.timestamp, row.partition, row.offset)):
        series = (row.primary_type, row.district)
        last = row.occurred_at.replace(minute=row.occurred_at.minute // 30 * 30, second=0, microsecond=0)
        own = [last - i * HALF_HOUR for i in range(10)]
        raised = [start for start in own if counts[series, start] == 14]
        if raised and not any(counts[series, start + i * HALF_HOUR] > 14 for start in raised for i in range(-10, 11)):
            alerts.append((row.partition, row.offset, *series, row.occurred_at, row.timestamp, min(raised)))
        counts.update((series, start) for start in own)
    return sorted(alerts, key=repr)


def test_alerts_equal_one_by_one(spark, medium):
    arrivals = topic_jobs.topic(spark, medium).select("partition", "offset", "timestamp")
    incidents = topic_jobs.incidents(spark, medium).join(arrivals, ["partition", "offset"]).collect()
    found = live_alerts.stream_live_alerts_job(spark, medium).collect()
    assert sorted(map(tuple, found), key=repr) == expected_alerts(incidents) != []


def test_batches_and_a_restart_change_no_alert(spark):
    pick = random.Random(5)
    start = dt.datetime(2022, 7, 8)
    events = [message(i, start + dt.timedelta(minutes=pick.randrange(2400)), pick.choice(["THEFT", None]), pick.choice([1, None, 1])) for i in range(400)]
    results = []
    for size in (400, 90):
        folder = written(spark, [events[i : i + size] for i in range(0, 400, size)])
        topic = stream_topic(spark, f"{folder}/topic", max_per_trigger=1)
        if size < 400:
            jobs.run_then_stop(live_alerts.live_alerts_job(topic, folder)[1], 2, seconds=5)
        jobs.run_until_done(*live_alerts.live_alerts_job(topic, folder))
        results.append(sorted(map(tuple, live_alerts.read_alerts(spark, folder).collect()), key=repr))
    assert results[0] == results[1] != []


def test_fifteenth_incident_raises_one_alert(spark):
    start = dt.datetime(2022, 7, 8, 10)
    folder = written(spark, [[message(i, start + dt.timedelta(minutes=i)) for i in range(20)]])
    jobs.run_until_done(*live_alerts.live_alerts_job(stream_topic(spark, f"{folder}/topic"), folder))
    assert [(row.offset, row.window_start) for row in live_alerts.read_alerts(spark, folder).collect()] == [(14, dt.datetime(2022, 7, 8, 5, 30))]


def test_corrected_days_match_statement(spark, medium):
    columns, found = spark_rows(corrections.stream_late_corrections_job(spark, medium))
    assert sum(row[columns.index("late_crimes")] for row in found) > 0
    assert_same_rows(found, duckdb_rows(medium, oracles.CORRECTED_DAYS_SQL, columns))


def test_late_incidents_correct_a_closed_day_once(spark):
    day = lambda d, h: dt.datetime(2022, 7, d, h)
    times = [day(8, 10), day(8, 20), day(9, 1), day(8, 23), day(10, 2), day(8, 22), day(9, 3), day(10, 5)]
    events = [message(i, at) for i, at in enumerate(times)]
    for size in (8, 3):
        folder = written(spark, [events[i : i + size] for i in range(0, 8, size)])
        topic, table = stream_topic(spark, f"{folder}/topic", max_per_trigger=1), corrections.corrected_table(spark, f"{folder}/table")
        jobs.run_until_done(*corrections.corrections_job(topic, table, folder))
        found = sorted((r.window_start.day, r.total_crimes, r.late_crimes, r.last_late_at) for r in table.read().collect())
        assert found == [(8, 4, 2, events[5][5]), (9, 2, 1, events[6][5])]
        assert spark.read.parquet(f"{folder}/late").count() == 3


def test_a_repeated_batch_counts_once(spark):
    tally = Tally(spark, f"{checkpoint_root(spark)}/tests/tally-{uuid.uuid4().hex[:8]}", T.StructType().add("k", "string"), T.StructType().add("n", "long"))
    for batch_id, rows in ((0, [("a", 2)]), (1, [("a", 3), ("b", 1)]), (1, [("a", 3), ("b", 1)]), (2, [("b", 5)])):
        tally.add(spark.createDataFrame(rows, "k string, n long"), batch_id)
    assert sorted(map(tuple, tally.read().collect())) == [("a", 5, 1), ("b", 6, 2)]
