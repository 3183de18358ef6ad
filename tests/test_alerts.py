"""Bursts, unusual days, current versions of incidents, and input without bad or without good rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from incidentflow.functions.formatting import plain_double
from incidentflow.functions.parsing import json_value, parse_int, parse_us_timestamp, whole_json
from incidentflow.operators import alerts, records, windows
from incidentflow.plans import csv_jobs, topic_jobs

INCIDENTS = "primary_type string, district int, occurred_at timestamp, domestic boolean"
START = dt.datetime(2023, 5, 1, 10)


def test_a_series_of_incidents_is_one_burst(spark):
    rows = [("THEFT", 1, START + dt.timedelta(minutes=i), False) for i in range(15)]
    found = alerts.incident_bursts(spark.createDataFrame(rows, INCIDENTS)).collect()
    hours = dt.timedelta(hours=1)
    assert [tuple(row) for row in found] == [("THEFT", 1, START - 4.5 * hours, START + 5 * hours, 10, 15, 15, START, START + dt.timedelta(minutes=14))]


def test_bursts_cover_all_anomalies(spark, medium):
    incidents = topic_jobs.incidents(spark, medium)
    assert alerts.incident_bursts(incidents).agg(F.sum("windows")).first()[0] == windows.anomalies(incidents).count() > 0


def test_days_above_a_steady_level_are_unusual(spark):
    day = dt.timedelta(days=1)
    rows = [("THEFT", 1, START + i * day, False) for i in range(30) for _ in range(6 if i == 28 else 5)]
    rows += [("THEFT", 2, START + 29 * day, False)]
    found = {(row.district, row.window_start.date(), row.total_crimes, row.expected, row.spread) for row in alerts.unusual_district_days(spark.createDataFrame(rows, INCIDENTS)).collect()}
    assert found == {(1, (START + 28 * day).date(), 6, 5.0, 0.0), (2, (START + 29 * day).date(), 1, 0.0, 0.0)}


def test_unusual_days_read_incidents_once(spark, tmp_path):
    spark.createDataFrame([("THEFT", 1, START, False)], INCIDENTS).write.parquet(f"{tmp_path}/incidents")
    found = alerts.unusual_district_days(spark.read.parquet(f"{tmp_path}/incidents"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_near_repeats_match_brute_force(spark):
    draw = random.Random(4)
    place = lambda: draw.choice([None, 0, -300, 1, 600, 661, 1200, draw.randrange(-3000, 3000)])
    rows = [(i, draw.choice(["THEFT", "ARSON", ""]), START + dt.timedelta(days=draw.randrange(40), seconds=draw.randrange(2)), place(), place()) for i in range(500)]
    expected = set()
    for i, kind, at, x, y in rows:
        before = [
            other for _, same, other, near_x, near_y in rows
            if x and y and near_x and near_y and same == kind and dt.timedelta(0) < at - other <= dt.timedelta(days=14) and (x - near_x) ** 2 + (y - near_y) ** 2 <= 660**2
        ]
        if before:
            expected.add((i, kind, at, len(before), max(before)))
    incidents = spark.createDataFrame(rows, "id long, primary_type string, occurred_at timestamp, x_coordinate int, y_coordinate int")
    assert set(map(tuple, alerts.near_repeats(incidents).collect())) == expected


def test_near_repeats_are_not_broadcast(spark, tmp_path):
    rows = [(i, "THEFT", START + dt.timedelta(hours=i), 5000 + i, 5000) for i in range(20)]
    spark.createDataFrame(rows, "id long, primary_type string, occurred_at timestamp, x_coordinate int, y_coordinate int").write.parquet(f"{tmp_path}/incidents")
    found = alerts.near_repeats(spark.read.parquet(f"{tmp_path}/incidents"))
    assert found.count() == 19
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_latest_version_is_taken_whole(spark):
    rows = [(7, "a", True, 1), (7, "b", None, 2), (7, "a", True, 2), (8, None, False, None), (8, None, True, None), (8, None, True, None)]
    found = records.latest_versions(spark.createDataFrame(rows, "id long, block string, arrest boolean, updated_on int"))
    assert sorted(map(tuple, found.collect())) == [(7, "b", None, 2), (8, None, True, None)]


@pytest.mark.parametrize("good", [True, False])
def test_csv_load_of_only_good_or_only_bad_rows(spark, small, tmp_path, good):
    judged = records.with_reasons(csv_jobs.csv_rows(spark, small))
    chosen = judged.where((F.size("reasons") == 0) == good).drop("reasons")
    typed, rejects = csv_jobs.load_validated(chosen, str(tmp_path / "load"))
    assert (typed.count(), rejects.count())[:: 1 if good else -1] == (chosen.count(), 0)
    assert chosen.count() > 0


def test_only_one_json_value_is_accepted(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1}{"b":2}', '{"a":1} x}', '{"a":1},{"a":2}', '{"a":1}] {}', '{"a":1', "", None]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    value = json_value(whole_json(F.col("text")), F.col("text"), "map<string,int>")
    assert [row.i for row in df.where(value.isNotNull()).orderBy("i").collect()] == [0, 1]


def test_a_trailing_line_break_is_refused(spark):
    df = spark.createDataFrame([("12\n", "01/02/2023 03:04:05 AM\n")], "n string, at string")
    assert tuple(df.select(parse_int(F.col("n")), parse_us_timestamp(F.col("at"))).first()) == (None, None)


def test_decimals_are_the_shortest(spark):
    values = [2.0**-24, 2.0**-44, 0.1 + 0.2, 123456789.12345679, -2.0**-24]
    found = [row[0] for row in spark.createDataFrame([(x,) for x in values], "x double").select(plain_double(F.col("x"))).collect()]
    assert [float(text) for text in found] == values
    assert [len(text.strip("-").replace(".", "").strip("0")) for text in found] == [len(repr(abs(x)).split("e")[0].replace(".", "").strip("0")) for x in values]
