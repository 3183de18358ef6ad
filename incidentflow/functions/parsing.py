"""Strict text-to-value parsers, all built from Spark SQL expressions.

Every parser returns null for text it does not accept instead of raising, so a
caller can tell "empty" from "unparsable" and route the row to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits; leading zeros are allowed.
_INT_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# month/day/year hour:minute:second AM|PM, with one- or two-digit month, day and hour.
_US_TIME_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])\z"
# The ISO local date-time form of the messages, whole seconds, no zone.
_ISO_LOCAL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_LOCAL_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def _spaces_trimmed(c: Column) -> Column:
    return F.trim(c)


def parse_int(c: Column, bits: int = 32) -> Column:
    """Integer text -> int (32 bits) or bigint (64 bits); null when not an in-range integer.

    Surrounding spaces are ignored. ``"007"`` is 7; ``"7.0"``, ``"0x1"`` or an
    out-of-range value give null.
    """
    t = _spaces_trimmed(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(t.rlike(_INT_TEXT), t.try_cast(target))


def parse_double(c: Column) -> Column:
    """Decimal text -> double; null unless the trimmed text is a finite decimal number."""
    t = _spaces_trimmed(c)
    d = t.try_cast("double")
    finite = F.abs(d) < F.lit(float("inf"))
    return F.when(t.rlike(_DECIMAL_TEXT) & finite, d)


def parse_flag(c: Column) -> Column:
    """A flag is true exactly when its text is ``true`` in any letter case; never null."""
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def parse_us_timestamp(c: Column) -> Column:
    """``M/d/yyyy h:mm:ss AM`` text -> wall-clock timestamp; null when malformed or not a real time.

    Hours run 1 to 12 (12 AM is midnight); minutes and seconds take two digits.
    The value is built from its parts with ``try_make_timestamp`` under the
    session zone, so the reading is kept as written.
    """
    parts = [F.regexp_extract(c, _US_TIME_TEXT, i) for i in range(1, 8)]
    month, day, year, hour, minute, second, half = parts
    h = hour.try_cast("int")
    m = minute.try_cast("int")
    s = second.try_cast("int")
    hour24 = (h % 12) + F.when(F.upper(half) == "PM", F.lit(12)).otherwise(F.lit(0))
    ok = c.rlike(_US_TIME_TEXT) & h.between(1, 12) & m.between(0, 59) & s.between(0, 59)
    return F.when(
        ok,
        F.try_make_timestamp(
            year.try_cast("int"), month.try_cast("int"), day.try_cast("int"), hour24, m, s.cast("decimal(16,6)")
        ),
    )


def parse_iso_local(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text -> wall-clock timestamp; null for any other form or an impossible time."""
    return F.when(c.rlike(_ISO_LOCAL_TEXT), c.try_cast("timestamp"))


def whole_json(text: Column) -> Column:
    """JSON text in an array with a hash of itself, as a variant; null if it does not parse.

    Spark's parser stops after the first complete value and ignores what
    follows. If the text is more than one value, the hash is not the second
    element; see ``json_value``.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def json_value(parsed: Column, text: Column, kind: str) -> Column:
    """The value that ``text`` holds, from ``whole_json(text)``; null if there is more than one."""
    single = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(single, F.try_variant_get(parsed, "$[0]", kind))
