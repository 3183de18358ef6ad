"""Window counts, bursts and zones on hand-made incidents with hand-computed answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from incidentflow.functions.zones import event_time, local_reading
from incidentflow.operators import windows

D = dt.datetime


def incidents(spark, rows):
    """rows: (occurred_at, primary_type, district, domestic)."""
    return spark.createDataFrame(rows, "occurred_at timestamp, primary_type string, district int, domestic boolean")


def test_daily_counts_from_the_four_sample_rows(spark):
    df = incidents(
        spark,
        [
            (D(2022, 7, 8, 9, 20), "BATTERY", 18, True),
            (D(2022, 7, 8, 23, 59, 59), "THEFT", 18, False),
            (D(2022, 7, 9, 0, 0), "THEFT", 18, False),
            (D(2022, 7, 9, 12, 0), "THEFT", None, True),
        ],
    )
    got = [tuple(r) for r in windows.daily_district_counts(df).orderBy("window_start").collect()]
    assert got == [
        (2, 1, 18, D(2022, 7, 8), D(2022, 7, 9)),
        (1, 0, 18, D(2022, 7, 9), D(2022, 7, 10)),
    ]


def burst(spark, times):
    return incidents(spark, [(t, "THEFT", 18, False) for t in times])


def starts(df):
    return sorted((r["window_start"], r["total_crimes"]) for r in df.collect())


def test_fourteen_is_not_a_burst(spark):
    times = [D(2022, 7, 8, 10, 0) + dt.timedelta(minutes=i) for i in range(14)]
    assert windows.anomalies(burst(spark, times)).count() == 0


def test_fifteen_a_minute_apart_fill_ten_windows(spark):
    times = [D(2022, 7, 8, 10, 0) + dt.timedelta(minutes=i) for i in range(15)]
    got = starts(windows.anomalies(burst(spark, times)))
    assert got == [(D(2022, 7, 8, 5, 30) + dt.timedelta(minutes=30 * k), 15) for k in range(10)]


def test_fifteen_twenty_minutes_apart_fill_one_window(spark):
    times = [D(2022, 7, 8, 10, 0) + dt.timedelta(minutes=20 * i) for i in range(15)]
    got = windows.anomalies(burst(spark, times)).collect()
    assert [(r["window_start"], r["window_end"], r["total_crimes"]) for r in got] == [
        (D(2022, 7, 8, 10, 0), D(2022, 7, 8, 15, 0), 15)
    ]


def test_window_end_is_exclusive(spark):
    inside = [D(2022, 7, 8, 10, 0)] * 14 + [D(2022, 7, 8, 14, 59, 59)]
    outside = [D(2022, 7, 8, 10, 0)] * 14 + [D(2022, 7, 8, 15, 0)]
    assert starts(windows.anomalies(burst(spark, inside))) == [(D(2022, 7, 8, 10, 0), 15)]
    assert windows.anomalies(burst(spark, outside)).count() == 0


def test_sliding_counts_sum_to_ten_times_the_rows(spark, medium):
    from incidentflow.plans import topic_jobs

    inc = topic_jobs.incidents(spark, medium).where(F.col("district").isNotNull())
    total = windows.sliding_counts(inc).agg(F.sum("total_crimes")).first()[0]
    assert total == 10 * inc.count()


def test_daily_laws(spark, medium):
    from incidentflow.plans import topic_jobs

    inc = topic_jobs.incidents(spark, medium)
    daily = windows.daily_district_counts(inc)
    assert daily.where(F.col("domestic_crimes") > F.col("total_crimes")).count() == 0
    assert daily.agg(F.sum("total_crimes")).first()[0] == inc.where(F.col("district").isNotNull()).count()


def test_zone_conversions(spark):
    df = spark.createDataFrame(
        [(D(2022, 3, 13, 2, 30),), (D(2022, 11, 6, 1, 30),), (D(2022, 7, 8, 9, 20),)], "t timestamp"
    )
    got = [r[0] for r in df.select(event_time(F.col("t"), "America/Chicago")).collect()]
    assert got == [D(2022, 3, 13, 8, 30), D(2022, 11, 6, 6, 30), D(2022, 7, 8, 14, 20)]
    ny = [r[0] for r in spark.createDataFrame([(D(2023, 3, 12, 2, 30),), (D(2023, 11, 5, 1, 30),)], "t timestamp")
          .select(event_time(F.col("t"), "America/New_York")).collect()]
    assert ny == [D(2023, 3, 12, 7, 30), D(2023, 11, 5, 5, 30)]


def test_local_day_bounds(spark):
    df = incidents(spark, [(D(2022, 7, 8, 9, 20), "THEFT", 18, False)])
    daily = windows.with_local_bounds(windows.daily_district_counts(df, "America/Chicago"), "America/Chicago")
    row = daily.first()
    assert (row["window_start"], row["window_end"]) == (D(2022, 7, 7, 19, 0), D(2022, 7, 8, 19, 0))


def test_local_zone_bursts_keep_the_later_window_at_the_clock_change(spark):
    from incidentflow.plans.topic_jobs import LOCAL_ZONE

    # 15 incidents at 01:10 local on 2023-11-05 in New York, first and second
    # time round: the UTC windows starting 05:30Z (EDT) and 06:30Z (EST) differ
    # by an hour but both read 01:30 locally.
    first = [D(2023, 11, 5, 5, 10)] * 15
    second = [D(2023, 11, 5, 6, 10)] * 16
    utc_rows = [(t, "THEFT", 18, False) for t in first + second]
    df = spark.createDataFrame(utc_rows, "occurred_at timestamp, primary_type string, district int, domestic boolean")
    found = windows.anomalies(df).withColumn("utc_start", F.col("window_start"))
    local = windows.with_local_bounds(found, LOCAL_ZONE)
    picked = windows.latest_per_local_start(local, ["primary_type", "district", "window_start"])
    starts_seen = [r["window_start"] for r in picked.collect()]
    assert len(starts_seen) == len(set(starts_seen))
    clash = picked.where(F.col("window_start") == F.lit(D(2023, 11, 5, 1, 0))).first()
    assert clash is not None and clash["total_crimes"] == 16
    assert [r[0] for r in spark.createDataFrame([(D(2023, 11, 5, 6, 0),)], "t timestamp")
            .select(local_reading(F.col("t"), LOCAL_ZONE)).collect()] == [D(2023, 11, 5, 1, 0)]
