"""Hand-made edge cases for the text parsers and number rendering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from incidentflow.functions.formatting import plain_double
from incidentflow.functions.parsing import parse_double, parse_flag, parse_int, parse_iso_local, parse_us_timestamp


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_us_timestamps(spark):
    got = one_column(
        spark,
        [
            "01/01/2023 12:00:00 AM",
            "01/01/2023 12:00:00 PM",
            "7/8/2023 1:02:03 pm",
            "02/30/2023 01:00:00 AM",
            "01/01/2023 13:00:00 PM",
            "07/08/23 10:38:00 AM",
            "07/08/2023  10:38:00 AM",
            "07/08/2023 0:38:00 AM",
            "07/08/2023 10:38:60 AM",
            "",
            None,
        ],
        parse_us_timestamp,
    )
    assert got == [
        dt.datetime(2023, 1, 1, 0, 0),
        dt.datetime(2023, 1, 1, 12, 0),
        dt.datetime(2023, 7, 8, 13, 2, 3),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_integers(spark):
    got = one_column(spark, ["007", "0", " 12", "-5", "+5", "7.0", "N/A", "0x1", "3000000000", "", None], lambda c: parse_int(c, 32))
    assert got == [7, 0, 12, -5, 5, None, None, None, None, None, None]
    big = one_column(spark, ["3000000000", "9223372036854775808", "000000000000000000000042"], lambda c: parse_int(c, 64))
    assert big == [3000000000, None, 42]


def test_decimals(spark):
    got = one_column(spark, ["41.9", " -87.6 ", "1e2", "0", "NaN", "Infinity", "1e400", "4 1", ""], parse_double)
    assert got == [41.9, -87.6, 100.0, 0.0, None, None, None, None, None]


def test_flags(spark):
    got = one_column(spark, ["TRUE", "True", "true", "yes", "1", "Y", " true", "false", "", None], parse_flag)
    assert got == [True, True, True, False, False, False, False, False, False, False]


def test_iso_local_readings(spark):
    got = one_column(
        spark,
        ["2023-07-08T10:38:00", "2023-07-08T10:38:00.5", "2023-07-08T10:38:00Z", "2023-02-30T10:00:00", "2023-07-08 10:38:00", None],
        parse_iso_local,
    )
    assert got == [dt.datetime(2023, 7, 8, 10, 38), None, None, None, None, None]


def test_plain_doubles_round_trip(spark):
    values = [41.752618394, -87.604427153, 0.0001, -0.00012345, 1.0e7, 12345678.9, 41.0, 0.5, 1e22, None]
    got = one_column(spark, values, plain_double, "double")
    assert got[:9] == ["41.752618394", "-87.604427153", "0.0001", "-0.00012345", "10000000.0", "12345678.9", "41.0", "0.5", "10000000000000000000000.0"]
    assert got[9] is None
    for text, value in zip(got[:9], values[:9]):
        assert "E" not in text and float(text) == value
