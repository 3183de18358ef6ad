"""Property tests: generated CSV files scan back exactly; doubles render plainly and read back."""

from __future__ import annotations

import csv
import io
import random
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incidentflow.functions.formatting import plain_double
from incidentflow.schema import FIELDS
from incidentflow.sources.csv_export import csv_scan

from .test_csv_export import expected_records

HEADER = [f.message_name for f in FIELDS]
field_text = st.text(alphabet=st.sampled_from(list('ab ,"\n1é')), max_size=8)
record = st.lists(field_text, min_size=1, max_size=len(HEADER) + 2)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.lists(record, min_size=0, max_size=6), min_size=1, max_size=3), chunk=st.integers(1, 4))
def test_written_files_scan_back(spark, files, chunk):
    texts = {}
    for i, rows in enumerate(files):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(HEADER)
        for r in rows:
            # A record of one empty field is written as an empty line, which readers skip.
            writer.writerow(r if r != [""] else ["", ""])
        texts[f"f{i}.csv"] = out.getvalue().rstrip("\n").split("\n")
    rows = [(name, n + 1, line) for name, lines in texts.items() for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted((tuple(r) for r in csv_scan(df, chunk).collect()), key=repr)
    assert got == expected_records(texts)


def test_plain_doubles_read_back(spark):
    rng = random.Random(3)
    values = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    values += [rng.uniform(-180, 180) for _ in range(3000)] + [10.0 ** e for e in range(-20, 25)]
    values = [v for v in values if v == v and abs(v) != float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in df.select("v", plain_double(F.col("v")).alias("t")).collect():
        assert "E" not in text and "e" not in text
        assert float(text) == v
