"""Typing and validating CSV export rows (22 text columns named like the lower-case header).

Rules of the record rules:

* id (64-bit), beat and year (32-bit) are required integers;
* district, ward, community_area, x_coordinate, y_coordinate (integers) and
  latitude, longitude (decimals) may be empty or null, otherwise they must parse;
* date and updated_on are required 12-hour US timestamps;
* arrest, domestic and the text columns never fail.

A non-empty optional value that fails to parse is a failure, not a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_double, parse_flag, parse_int, parse_us_timestamp
from ..schema import FIELDS, OPTIONAL_DOUBLES, OPTIONAL_INTS


def typed_value(column: str) -> Column:
    """The typed value of one CSV column (null when empty or unparsable)."""
    c = F.col(column)
    if column == "id":
        return parse_int(c, 64)
    if column in ("beat", "year") or column in OPTIONAL_INTS:
        return parse_int(c, 32)
    if column in OPTIONAL_DOUBLES:
        return parse_double(c)
    if column in ("arrest", "domestic"):
        return parse_flag(c)
    if column in ("date", "updated_on"):
        return parse_us_timestamp(c)
    return F.coalesce(c, F.lit(""))


def cast_numbers(rows: DataFrame) -> DataFrame:
    """The ten numeric columns typed: id bigint, beat … y_coordinate int, latitude and longitude double."""
    cols = ["id", "beat", "year", "district", "ward", "community_area", "x_coordinate", "y_coordinate", "latitude", "longitude"]
    return rows.select(*[typed_value(c).alias(c) for c in cols])


def parse_flags(rows: DataFrame) -> DataFrame:
    """id as raw text, arrest and domestic as booleans (true only for ``true`` in any case)."""
    return rows.select("id", typed_value("arrest").alias("arrest"), typed_value("domestic").alias("domestic"))


def parse_csv_timestamps(rows: DataFrame) -> DataFrame:
    """id as raw text, occurred_at and updated_on as wall-clock timestamps (null when malformed)."""
    return rows.select("id", typed_value("date").alias("occurred_at"), typed_value("updated_on").alias("updated_on"))


def failing_columns() -> Column:
    """The lower-case names of the columns that break the record rules, in ascending order."""
    checks: list[Column] = []
    for name in ("id", "beat", "year", "date", "updated_on"):
        checks.append(F.when(typed_value(name).isNull(), F.lit(name)))
    for name in OPTIONAL_INTS + OPTIONAL_DOUBLES:
        raw = F.col(name)
        filled = raw.isNotNull() & (raw != F.lit(""))
        checks.append(F.when(filled & typed_value(name).isNull(), F.lit(name)))
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def validate_records(rows: DataFrame) -> DataFrame:
    """id as raw text, valid, and reasons (failing column names, empty when valid)."""
    reasons = failing_columns()
    return rows.select("id", reasons.alias("reasons")).select(
        "id", (F.size("reasons") == 0).alias("valid"), "reasons"
    )


def with_reasons(rows: DataFrame) -> DataFrame:
    """CSV rows with a ``reasons`` column added."""
    return rows.withColumn("reasons", failing_columns())


def typed_columns() -> list[Column]:
    """The 22 typed incident columns computed from the CSV text columns."""
    renamed = {"occurred_at": "date", "location_text": "location"}
    return [typed_value(renamed.get(f.column, f.column)).alias(f.column) for f in FIELDS]


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed incidents, rejected rows with their reasons) from raw CSV rows.

    Both come from one classified frame; extra columns of ``rows`` (such as the
    file and line of an export record) are carried to both sides.
    """
    extra = [c for c in rows.columns if c not in {f.csv_name for f in FIELDS}]
    classified = with_reasons(rows)
    accepted = classified.where(F.size("reasons") == 0).select(*extra, *typed_columns())
    rejected = classified.where(F.size("reasons") > 0)
    return accepted, rejected


def latest_versions(incidents: DataFrame) -> DataFrame:
    """One row per ``id``, taken whole: the one with the latest ``updated_on``.

    Ties go to the row whose other columns, compared in order, hold the greater
    value at the first difference (null is lowest). The maximum is taken before
    the shuffle too, so many versions of one incident meet as a few rows.
    """
    order = ["updated_on", *[c for c in incidents.columns if c not in ("id", "updated_on")]]
    latest = incidents.groupBy("id").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select(*["id" if c == "id" else F.col("latest")[c].alias(c) for c in incidents.columns])
