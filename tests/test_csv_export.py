"""The export-file CSV scanner against Python's csv module, on real and on tricky made-up files."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from incidentflow.schema import FIELDS
from incidentflow.operators.records import latest_versions, split_valid
from incidentflow.sources.csv_export import csv_scan, read_export_files
from incidentflow.streaming.exports import arriving_files, incident_table, refresh_job
from incidentflow.streaming.jobs import run_until_done

HEADER = ",".join(f.message_name for f in FIELDS)


def expected_records(files: dict[str, list[str]]) -> list[tuple]:
    out = []
    for name, lines in files.items():
        text = "\n".join(lines)
        if text.startswith("﻿"):
            text = text[1:]
        reader = csv.reader(io.StringIO(text, newline=""))
        header, previous_end = None, 0
        for record in reader:
            start, previous_end = previous_end + 1, reader.line_num
            if not record:
                continue
            if header is None:
                header = record
                continue
            values = []
            for f in FIELDS:
                i = header.index(f.message_name) if f.message_name in header else -1
                values.append(record[i] if 0 <= i < len(record) else None)
            out.append((name, start, *values))
    return sorted(out, key=repr)


def scanned(spark, files: dict[str, list[str]], chunk_lines: int) -> list[tuple]:
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return sorted((tuple(r) for r in csv_scan(df, chunk_lines).collect()), key=repr)


# Made-up export files exercising quoting rules, blank lines and short or broken records.
TRICKY = {
    "a.csv": [
        "﻿" + HEADER,
        '1,ZZ1,03/14/2023 09:26:00 AM,"001XX W ""SAMPLE"" ST",0486,BATTERY,"SMALL, RETAIL",,false,TRUE,1832,018,42,8,08B,1,2,2022,10/02/2023 04:51:37 PM,41.9,-87.6,"(41.9, -87.6)"',
        "",
        '2,ZZ2,07/08/2022 11:59:59 PM,BLK,0820,THEFT,"line one',
        "line two, still quoted",
        '",,true,false,1832,18,,,06,,,2022,10/02/2023 04:51:37 PM,,,',
        '3,ZZ3,date,BL"OCK,0820,"THEFT"X,"a""',
        '""b",STREET',
        "4,ZZ4",
        '"5",ZZ5,"","",,,,,,,,,,,,,,,,,,,extra,fields',
    ],
    "b.csv": [
        "Location,ID,Date",
        '"(1, 2)",9,01/01/2023 12:00:00 AM',
        "",
        "",
        '"x",10,"never closed',
        "rest of file",
    ],
}


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1_000_000])
def test_tricky_files(spark, chunk_lines):
    assert scanned(spark, TRICKY, chunk_lines) == expected_records(TRICKY)


def test_real_export_files(spark, medium):
    lines = spark.read.parquet(f"{medium}/export_lines.parquet")
    files: dict[str, list[str]] = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    got = sorted((tuple(r) for r in csv_scan(lines, 7).collect()), key=repr)
    assert got == expected_records(files)


def test_files_are_read_by_path(spark, tmp_path):
    for name, lines in TRICKY.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")  # several blocks a file
    try:
        found = read_export_files(spark, str(tmp_path)).withColumn("file_name", F.element_at(F.split("file_name", "/"), -1)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found), key=repr) == expected_records(TRICKY)


def test_arriving_files_keep_the_current_version_of_each_incident(spark, medium, tmp_path):
    lines = spark.read.parquet(f"{medium}/export_lines.parquet")
    accepted, rejected = split_valid(csv_scan(lines))
    expected = latest_versions(accepted.drop("file_name", "line_no")).collect()
    files: dict[str, list[str]] = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(row.file_name.replace("/", "-"), []).append(row.line)
    (tmp_path / "arrived").mkdir()
    table, work = incident_table(spark, str(tmp_path / "table")), str(tmp_path / "work")
    names = sorted(files, reverse=True)
    for part in (names[:1], names[1:], []):  # the job is stopped and resumed in between
        for name in part:
            (tmp_path / "arrived" / name).write_bytes("\n".join(files[name]).encode())
        run_until_done(refresh_job(arriving_files(spark, str(tmp_path / "arrived"), files_per_batch=2), table, work))
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(map(tuple, expected), key=repr)
    assert spark.read.parquet(f"{work}/rejects").count() == rejected.count() > 0
