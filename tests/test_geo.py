"""Map documents, geographic typing and grid cells."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from incidentflow.operators import geo
from incidentflow.plans import oracles, topic_jobs

from .helpers import duckdb_rows, spark_rows


def test_documents_write_nulls_and_plain_numbers(spark):
    df = spark.createDataFrame(
        [(0, 1, 41.752618394, -87.604427153), (0, 2, None, None), (0, 3, 0.0001, 100.0)],
        "partition int, offset long, latitude double, longitude double",
    )
    got = {r["offset"]: r["document"] for r in geo.geo_documents(df).collect()}
    assert got[1] == '{"location":{"lat":41.752618394,"lon":-87.604427153}}'
    assert got[2] == '{"location":{"lat":null,"lon":null}}'
    assert got[3] == '{"location":{"lat":0.0001,"lon":100.0}}'


def test_geo_points_need_complete_in_range_numbers(spark):
    # Made-up index documents.
    sources = [
        ("a", '{"location":{"lat":41.9,"lon":-87.6}}'),
        ("b", '{"location":{"lat":null,"lon":null}}'),
        ("c", '{"location":{"lat":-90.292291075,"lon":38.74168297}}'),
        ("d", '{"location":{"lat":"41.9","lon":-87.6}}'),
        ("e", "not json"),
        ("f", '{"location":{"lat":90,"lon":-180}}'),
        ("g", '{"location":{"lon":1.0}}'),
    ]
    df = spark.createDataFrame([(i, "location", s) for i, s in sources], "doc_id string, index_name string, source string")
    got = sorted((r["doc_id"], r["lat"], r["lon"]) for r in geo.geo_points(df).collect())
    assert got == [("a", 41.9, -87.6), ("f", 90.0, -180.0)]


def test_geo_documents_match_python_rendering(spark, medium):
    docs = topic_jobs.geo_documents(spark, medium)
    inc = topic_jobs.incidents(spark, medium).select("partition", "offset", "latitude", "longitude")
    for r in docs.join(inc, ["partition", "offset"]).collect():
        expected = json.dumps({"location": {"lat": r["latitude"], "lon": r["longitude"]}}, separators=(",", ":"))
        assert r["document"] == expected


def test_map_cells_floor_negative_coordinates(spark):
    df = spark.createDataFrame([(41.999, -87.001), (41.991, -87.009), (None, 1.0), (91.0, 1.0)], "latitude double, longitude double")
    got = sorted(tuple(r) for r in geo.map_cells(df).collect())
    assert got == [(4199, -8701, 2)]
    assert geo.map_cells(df).where(F.col("total_crimes") > 0).count() == 1


def test_pages_found_one_by_one_join_up(spark):
    ids = [f"{letter}{i}" for letter in "aBé" for i in range(11)]
    docs = spark.createDataFrame([(doc_id, name, f"{name} {doc_id}") for doc_id in ids for name in ("one", "two")], "doc_id string, index_name string, source string")
    seen, last = [], None
    while page := geo.page_after(docs, "two", last).collect():
        assert len(page) == min(10, len(ids) - len(seen))
        seen += [row.doc_id for row in page]
        last = seen[-1]
    assert seen == sorted(ids)
    found = geo.index_pages(docs).where("index_name = 'two'").orderBy("page", "position").collect()
    assert [(row.page, row.position, row.doc_id) for row in found] == [(i // 10 + 1, i % 10 + 1, doc_id) for i, doc_id in enumerate(seen)]


def test_hotspots_match_statement_and_ignore_copies(spark, medium):
    """Scores agree to nine digits; every message twice gives the same cells."""
    cells = topic_jobs.map_cells(spark, medium)
    score = F.round("score", 9).alias("score")
    columns, found = spark_rows(geo.map_hotspots(cells).withColumn("score", score))
    expected = duckdb_rows(medium, oracles.MAP_HOTSPOTS_SQL, columns)
    keys = lambda rows: [row[:-1] for row in rows]
    assert keys(found) == keys(expected) != [] and all(abs(a[-1] - b[-1]) < 1e-8 for a, b in zip(found, expected))
    twice = geo.map_hotspots(cells.withColumn("total_crimes", F.col("total_crimes") * 2))
    assert twice.count() == len(found)


def test_no_hotspots_without_spread(spark):
    schema = "lat_cell long, lon_cell long, total_crimes long"
    for rows in ([], [(1, 1, 5)], [(1, 1, 5), (9, 9, 5)], [(1, 1, 5), (1, 2, 9)]):
        assert geo.map_hotspots(spark.createDataFrame(rows, schema)).collect() == []
