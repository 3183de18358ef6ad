"""Every job with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from incidentflow.plans import csv_jobs, index_jobs, oracles, store_jobs, topic_jobs

from .helpers import assert_same_rows, duckdb_rows, spark_rows

JOBS = {
    "monthly_report": csv_jobs.monthly_report,
    "index_pages": index_jobs.index_pages,
    "decode_json": topic_jobs.decode_json,
    "daily_district_counts": topic_jobs.daily_district_counts,
    "daily_totals": topic_jobs.daily_totals,
    "sliding_counts": topic_jobs.sliding_counts,
    "anomalies": topic_jobs.anomalies,
    "closed_windows": topic_jobs.closed_windows,
    "unkeyed_incidents": topic_jobs.unkeyed_incidents,
    "map_cells": topic_jobs.map_cells,
    "project_location": topic_jobs.project_location,
    "late_rows": topic_jobs.late_rows,
    "geo_points": index_jobs.geo_points,
    "index_overview": index_jobs.index_overview,
    "index_map_cells": index_jobs.index_map_cells,
    "read_results": store_jobs.read_results,
    "anomaly_end_repair": store_jobs.anomaly_end_repair,
    "cast_numbers": csv_jobs.cast_numbers,
    "parse_flags": csv_jobs.parse_flags,
    "parse_csv_timestamps": csv_jobs.parse_csv_timestamps,
    "validate_records": csv_jobs.validate_records,
    "csv_load_incidents": csv_jobs.csv_load_incidents,
    "csv_daily_district_counts": csv_jobs.csv_daily_district_counts,
    "csv_anomalies": csv_jobs.csv_anomalies,
    "daily_upsert": store_jobs.daily_upsert,
    "batched_db_write": store_jobs.batched_db_write,
    "anomaly_upsert": store_jobs.anomaly_upsert,
    "csv_daily_backfill_upsert": csv_jobs.csv_daily_backfill_upsert,
    "district_day_reconciliation": store_jobs.district_day_reconciliation,
}


def test_every_statement_has_a_job():
    assert set(oracles.ORACLES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, medium, name):
    columns, got = spark_rows(JOBS[name](spark, medium))
    assert_same_rows(got, duckdb_rows(medium, oracles.ORACLES[name], columns))


@pytest.mark.parametrize("name", ["decode_json", "daily_district_counts", "anomalies", "validate_records", "late_rows"])
def test_job_matches_statement_on_odd_tables(spark, data_root, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    columns, got = spark_rows(JOBS[name](spark, folder))
    assert_same_rows(got, duckdb_rows(folder, oracles.ORACLES[name], columns))
