"""The incident record: one field list from which every other schema derives.

An incident travels in three shapes: a CSV export row (all text, lower-case
header names), a JSON message on the topic (original field spelling), and the
typed row the analytics run on (snake-case names, Date as ``occurred_at`` and
Location as ``location_text``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    message_name: str  # key in the JSON message and name in the CSV header
    column: str  # name in the typed incident table
    kind: str  # id | int | double | text | flag | time

    @property
    def csv_name(self) -> str:
        return self.message_name.lower()

    @property
    def spark_type(self) -> T.DataType:
        return {
            "id": T.LongType(),
            "int": T.IntegerType(),
            "double": T.DoubleType(),
            "text": T.StringType(),
            "flag": T.BooleanType(),
            "time": T.TimestampType(),
        }[self.kind]


# The 22 fields of an incident, in header and message order.
FIELDS: tuple[Field, ...] = (
    Field("ID", "id", "id"),
    Field("Case_Number", "case_number", "text"),
    Field("Date", "occurred_at", "time"),
    Field("Block", "block", "text"),
    Field("IUCR", "iucr", "text"),
    Field("Primary_Type", "primary_type", "text"),
    Field("Description", "description", "text"),
    Field("Location_Description", "location_description", "text"),
    Field("Arrest", "arrest", "flag"),
    Field("Domestic", "domestic", "flag"),
    Field("Beat", "beat", "int"),
    Field("District", "district", "int"),
    Field("Ward", "ward", "int"),
    Field("Community_Area", "community_area", "int"),
    Field("FBI_Code", "fbi_code", "text"),
    Field("X_Coordinate", "x_coordinate", "int"),
    Field("Y_Coordinate", "y_coordinate", "int"),
    Field("Year", "year", "int"),
    Field("Updated_On", "updated_on", "time"),
    Field("Latitude", "latitude", "double"),
    Field("Longitude", "longitude", "double"),
    Field("Location", "location_text", "text"),
)

MESSAGE_NAMES: tuple[str, ...] = tuple(f.message_name for f in FIELDS)
CSV_COLUMNS: tuple[str, ...] = tuple(f.csv_name for f in FIELDS)
INCIDENT_COLUMNS: tuple[str, ...] = tuple(f.column for f in FIELDS)

# Integer fields that a record cannot do without; a missing one is 0 in a message.
REQUIRED_INTS: tuple[str, ...] = ("id", "beat", "year")
# Integer and decimal fields that may be empty.
OPTIONAL_INTS: tuple[str, ...] = ("district", "ward", "community_area", "x_coordinate", "y_coordinate")
OPTIONAL_DOUBLES: tuple[str, ...] = ("latitude", "longitude")
FLAGS: tuple[str, ...] = ("arrest", "domestic")
TEXT_COLUMNS: tuple[str, ...] = tuple(f.column for f in FIELDS if f.kind == "text")

INCIDENT_SCHEMA = T.StructType([T.StructField(f.column, f.spark_type, True) for f in FIELDS])

CSV_SCHEMA = T.StructType([T.StructField(f.csv_name, T.StringType(), True) for f in FIELDS])

# A message as a topic delivers it (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

DAILY_COLUMNS: tuple[str, ...] = ("total_crimes", "domestic_crimes", "district", "window_start", "window_end")
DAILY_KEY: tuple[str, ...] = ("district", "window_start")
ANOMALY_COLUMNS: tuple[str, ...] = ("total_crimes", "primary_type", "district", "window_start", "window_end")
ANOMALY_KEY: tuple[str, ...] = ("primary_type", "district", "window_start")

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("total_crimes", T.IntegerType(), True),
        T.StructField("domestic_crimes", T.IntegerType(), True),
        T.StructField("district", T.IntegerType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
    ]
)

ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("total_crimes", T.IntegerType(), True),
        T.StructField("primary_type", T.StringType(), True),
        T.StructField("district", T.IntegerType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
    ]
)

TOPIC = "crime"
