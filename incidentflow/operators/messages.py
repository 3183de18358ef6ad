"""Decoding topic messages into typed incidents, and quarantining the ones that fail.

A message value is accepted only when it is UTF-8 text of one JSON object whose
keys are among the 22 field names and whose values have the field's JSON type:
integers for the integer fields (64 bits for ID, 32 for the rest), numbers for
the coordinates, booleans for the flags, strings for text, and a
``yyyy-MM-ddTHH:mm:ss`` string naming a real time for Date (required) and
Updated_On (optional). A string of digits is not an integer.

The object is read into typed columns at once, and once more into a VARIANT, whose
type text shows every key with the JSON type of its value: one pattern accepts the
text as a whole. Keys and ranges are looked at one by one only where it does not, or
where a number is missing. Messages in the plain form that producers write, keys in the order of
the fields and no spaces or escapes, are accepted by one pattern over their text instead, without
the VARIANT. Everything stays in JVM expressions, so the same code decodes a batch table and a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import json_value, parse_iso_local, whole_json
from ..schema import FIELDS, MESSAGE_NAMES

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ("null_value", "not_utf8", "not_json_object", "unknown_key", "bad_date", "wrong_type")


# The JSON types a field accepts, as a VARIANT's type text names them, and the type its value is read as.
_JSON_TYPES = {"id": "BIGINT", "int": "BIGINT", "double": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)", "flag": "BOOLEAN"}
_READ_AS = {"id": "bigint", "int": "int", "double": "double", "flag": "boolean"}

_OBJECT = "struct<" + ", ".join(f"{f.message_name}: {_READ_AS.get(f.kind, 'string')}" for f in FIELDS) + ">"

# The type text of an object that has known keys only, each with a right value or null; keys come sorted.
_ACCEPTED = (
    "^OBJECT<"
    + "".join(
        rf"(?:{f.message_name}: (?:{_JSON_TYPES.get(f.kind, 'STRING')}|VOID)(?:, |(?=>\z)))?+"
        for f in sorted(FIELDS, key=lambda f: f.message_name)
    )
    + r">\z"
)


# Texts in plain form that are sure to be accepted but for their times. Lengths are bounded, so that every value is in range.
_PLAIN_VALUES = {
    "id": r"-?(?:0|[1-9][0-9]{0,17})",
    "int": r"-?(?:0|[1-9][0-9]{0,8})",
    "double": r"-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?",
    "flag": "true|false",
}
_PLAIN_TEXT = r'"[^"\\\x00-\x1f]{0,65535}+"'
_PLAIN = (
    r"^\{"
    + "".join(rf'(?:"{f.message_name}":(?:{_PLAIN_VALUES.get(f.kind, _PLAIN_TEXT)}|null)(?:,(?=")|(?=\}}\z)))?+' for f in FIELDS)
    + r"\}\z"
)


def classify_messages(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its typed fields and ``reason`` (null when accepted).

    Output: partition, offset, the columns named in ``carry``, the 22 typed
    incident columns, reason.

    The work is split into successive projections (parse once, then take the
    fields) so that no expression is evaluated again for every place that uses it.
    """
    keep = ["partition", "offset", *carry]
    text = F.col("value").cast("string")
    parsed = messages.select(
        *keep,
        F.col("value").isNull().alias("_null"),
        F.is_valid_utf8(text).alias("_utf8"),
        text.alias("_text"),
        F.from_json(text, _OBJECT).alias("_fields"),
        F.coalesce(text.rlike(_PLAIN), F.lit(False)).alias("_plain"),
    ).withColumn("_parsed", F.when(~F.col("_plain"), whole_json(F.col("_text"))))
    types = F.schema_of_variant(json_value(F.col("_parsed"), F.col("_text"), "variant"))
    parsed = parsed.select(*keep, "_null", "_utf8", "_text", "_fields", "_plain", F.when(~F.col("_plain"), types).alias("_types"))
    # A field that is read as text keeps its JSON form if it is none, which no time looks like.
    typed = parsed.select(
        *keep, "_null", "_utf8", "_text", "_plain", "_types", (F.col("_plain") | F.col("_types").rlike(_ACCEPTED)).alias("_accepted"), F.col("_fields.Updated_On").alias("_updated_on"),
        *[parse_iso_local(value).alias(f.column) if f.kind == "time" else value.alias(f.column) for f in FIELDS for value in [F.col("_fields")[f.message_name]]],
    )
    unknown = F.size(F.array_except(F.json_object_keys("_text"), F.array(*map(F.lit, MESSAGE_NAMES)))) > 0
    bad_date = F.col("occurred_at").isNull() | (F.col("updated_on").isNull() & F.col("_updated_on").isNotNull())
    too_large = [F.col(f.column).isNull() & F.col("_types").contains(f"{f.message_name}: BIGINT") for f in FIELDS if f.kind == "int"]
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~F.col("_plain") & ~F.coalesce(F.col("_types").startswith("OBJECT<"), F.lit(False)), F.lit("not_json_object"))
        .when(~F.col("_accepted") & unknown, F.lit("unknown_key"))
        .when(bad_date, F.lit("bad_date"))
        .when(~F.col("_accepted") | reduce(or_, too_large), F.lit("wrong_type"))
    )
    defaults = {"id": F.lit(0).cast("bigint"), "beat": F.lit(0), "year": F.lit(0), "arrest": F.lit(False), "domestic": F.lit(False)}
    # A filter on ``reason`` would otherwise be pushed below these projections
    # with every alias inlined into its condition, re-parsing the JSON once per
    # reference. Catalyst never pushes a filter through a projection holding a
    # nondeterministic expression, so ``reason`` is tied to the partition id.
    barrier = F.spark_partition_id() >= F.lit(0)
    return typed.select(
        *keep,
        *[F.coalesce(f.column, defaults[f.column]).alias(f.column) if f.column in defaults else f.column for f in FIELDS],
        F.when(barrier, reason).alias("reason"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """The accepted messages as typed incidents: partition, offset and the 22 incident columns."""
    return classify_messages(messages).where(F.col("reason").isNull()).drop("reason")


def message_rejects(messages: DataFrame) -> DataFrame:
    """The messages that fail decoding: partition, offset and the first reason that applies."""
    return classify_messages(messages).where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def accepted_incidents(classified: DataFrame) -> DataFrame:
    """Accepted rows of an already classified frame, without the reason column."""
    return classified.where(F.col("reason").isNull()).drop("reason")
