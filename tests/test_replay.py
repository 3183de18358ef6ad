"""From export files to stored results, against the batch counts of the same records."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from incidentflow.operators import windows
from incidentflow.plans import csv_jobs
from incidentflow.session import checkpoint_root
from incidentflow.streaming import jobs, replay


def test_replay_stores_what_batch_jobs_count(spark, small):
    work = f"{checkpoint_root(spark)}/tests/replay-{uuid.uuid4().hex[:8]}"
    csv_jobs.publish_export(csv_jobs.export_lines(spark, small), work)
    for _ in range(2):  # a second run finds nothing new
        daily, found, index = replay.fill_stores(spark, work)
    typed = spark.read.parquet(f"{work}/incidents")
    horizon = typed.agg(F.max("occurred_at")).scalar()
    bursts = windows.anomalies(typed).where(F.col("window_end") <= horizon)
    expected = sorted(map(tuple, jobs.both_results(windows.closed_daily_district_counts(typed), bursts).collect()), key=repr)
    assert sorted(map(tuple, jobs.both_results(daily.read(), found.read()).collect()), key=repr) == expected != []
    assert index.read().count() == typed.count() > 0
