"""Laws of the jobs that have no SQL statement to compare with."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from incidentflow.operators import messages
from incidentflow.plans import csv_jobs, index_jobs, store_jobs, topic_jobs


def test_sequence_key_laws(spark, medium):
    rows = csv_jobs.sequence_key(spark, medium).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["occurred_at"], r["id"], r["updated_on"]) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == csv_jobs.accepted_csv_incidents(spark, medium).count()


def published_decode(spark, published):
    as_messages = published.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("crime").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("key").cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    return messages.classify_messages(as_messages)


def test_topic_publish_numbers_in_time_order(spark, medium):
    published = csv_jobs.topic_publish(spark, medium)
    decoded = published_decode(spark, published)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    ordered = decoded.orderBy("offset").select("offset", "occurred_at", "id", "updated_on").collect()
    assert [r["offset"] for r in ordered] == list(range(1, len(ordered) + 1))
    keys = [(r["occurred_at"], r["id"], r["updated_on"]) for r in ordered]
    assert keys == sorted(keys)
    assert published.count() == csv_jobs.accepted_csv_incidents(spark, medium).count()


def test_ingest_job_publishes_each_accepted_record_once(spark, medium):
    published = csv_jobs.csv_export_to_topic(spark, medium)
    scanned = csv_jobs.csv_scan(spark, medium).count()
    rejected = csv_jobs.csv_rejects(spark, medium).count()
    assert published.count() == scanned - rejected
    assert published.select("key").distinct().count() == published.count()
    assert published_decode(spark, published).where(F.col("reason").isNotNull()).count() == 0


def test_console_lines(spark, medium):
    daily = topic_jobs.daily_console_lines(spark, medium).first()["line"]
    assert re.fullmatch(
        r"AgregatedCrimeRecord\{crimeSum=\d+, domesticCrimeSum=\d+, district=\d+, "
        r"windowStartDate=\d{4}-\d\d-\d\dT00:00:00, windowEndDate='\d{4}-\d\d-\d\dT00:00:00'\}",
        daily,
    )
    burst = topic_jobs.anomaly_console_lines(spark, medium).first()["line"]
    assert re.fullmatch(
        r"AnomaliaRecord\(countOfCrimes=\d+, primaryType=[^,]+, district=\d+, "
        r"windowStartData=\d{4}-\d\d-\d\dT\d\d:[03]0:00, windowEndData=\d{4}-\d\d-\d\dT\d\d:[03]0:00\)",
        burst,
    )
    assert topic_jobs.anomaly_console_lines(spark, medium).count() == topic_jobs.anomalies(spark, medium).count()


def test_labels_and_local_bounds_agree(spark, medium):
    labels = topic_jobs.window_labels(spark, medium)
    bounds = topic_jobs.window_bounds(spark, medium)
    as_text = bounds.select(
        "district",
        F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss").alias("window_start_label"),
        F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss").alias("window_end_label"),
        "total_crimes",
    )
    assert labels.select(*as_text.columns).exceptAll(as_text).count() == 0
    july = labels.where(F.col("window_start_label").startswith("2023-07-07")).first()
    assert july["window_start_label"] == "2023-07-07T20:00:00" and july["window_end_label"] == "2023-07-08T20:00:00"
    hours = bounds.select(((F.unix_timestamp("window_end") - F.unix_timestamp("window_start")) / 3600).alias("h")).distinct()
    assert {r["h"] for r in hours.collect()} <= {23.0, 24.0, 25.0}


def test_local_zone_bursts_are_unique_per_local_start(spark, medium):
    found = topic_jobs.anomalies_local_zone(spark, medium)
    assert found.count() == found.select("primary_type", "district", "window_start").distinct().count()
    assert found.where(F.col("total_crimes") <= 14).count() == 0


def test_event_time_shift(spark, medium):
    rows = topic_jobs.event_times(spark, medium).limit(200).collect()
    for r in rows:
        hours = (r["event_time"] - r["occurred_at"]).total_seconds() / 3600
        assert hours in (4.0, 5.0)


def test_reindex_keeps_only_points_with_unique_ids(spark, medium):
    got = index_jobs.reindex_geo_points(spark, medium)
    points = index_jobs.geo_points(spark, medium)
    assert got.count() == got.select("doc_id").distinct().count() == points.count()
    assert got.where(~F.col("lat").between(-90, 90) | ~F.col("lon").between(-180, 180)).count() == 0


def test_geo_index_write_ids_from_message_identity(spark, medium):
    written = index_jobs.geo_index_write(spark, medium)
    assert written.count() == topic_jobs.decode_json(spark, medium).count()
    assert written.select("partition", "offset").distinct().count() == written.count()
    assert written.where(F.col("index_name") != "location").count() == 0
    sample = written.first()
    assert set(json.loads(sample["document"])) == {"location"}


def test_anomaly_upsert_writes_true_end(spark, medium):
    table = store_jobs.anomaly_upsert(spark, medium)
    fresh = topic_jobs.anomalies(spark, medium).select("primary_type", "district", "window_start")
    joined = table.join(fresh, ["primary_type", "district", "window_start"])
    assert joined.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 5 HOURS")).count() == 0


def test_rejects_by_reason_counts_every_rejected_message(spark, medium):
    summary = topic_jobs.rejects_by_reason(spark, medium)
    assert summary.agg(F.sum("messages")).first()[0] == topic_jobs.message_rejects(spark, medium).count()
    assert summary.count() == summary.select("publish_day", "reason").distinct().count()
