"""Value-to-text renderers for JSON documents and console lines.

JSON text is assembled from pieces with ``concat`` so that key order, key
spelling and the absence of white space are fixed by the code, not by a JSON
writer's defaults. Every renderer returns the JSON literal ``null`` for a null
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import ISO_LOCAL_PATTERN

_EXPONENT_FORM = r"^(-?)([0-9]+)\.?([0-9]*)[eE]([+-]?[0-9]+)$"


def plain_double(c: Column) -> Column:
    """A double as the shortest decimal that reads back to it, never in exponent form.

    Spark renders doubles as Java does, which before version 19 sometimes gives a
    digit too many; sixteen digits are taken where they read back too. Java switches
    to an exponent below 1e-3 and from 1e7. Such forms are rewritten positionally from
    their digits: ``1.0E-4`` becomes ``0.0001`` and ``1.25E7`` ``12500000.0``.
    """
    shorter = F.format_string("%.15e", c)
    text = c.cast("string")
    s = F.when((F.length(text) >= 17) & (shorter.try_cast("double") == c), shorter).otherwise(text)
    sign = F.regexp_extract(s, _EXPONENT_FORM, 1)
    whole = F.regexp_extract(s, _EXPONENT_FORM, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _EXPONENT_FORM, 3), "0+$", "")
    exp = F.regexp_extract(s, _EXPONENT_FORM, 4).try_cast("int")
    digits = F.concat(whole, frac)
    point = F.length(whole) + exp  # digits before the decimal point
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.concat(sign, digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    inner = F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n))
    rewritten = F.when(point <= 0, small).when(point >= n, large).otherwise(inner)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(s.rlike(_EXPONENT_FORM), rewritten).otherwise(s)


def json_number(c: Column) -> Column:
    """An int, bigint or double as a JSON number, or ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_double(c: Column) -> Column:
    """A double as a plain JSON number, or ``null``."""
    return F.coalesce(plain_double(c), F.lit("null"))


def json_bool(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).when(c, F.lit("true")).otherwise(F.lit("false"))


def json_string(c: Column) -> Column:
    """Text as a quoted, escaped JSON string (non-ASCII kept as is), or ``null``.

    The JSON writer escapes the value inside a one-element array; the brackets
    are then cut off.
    """
    arr = F.to_json(F.array(c))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def iso_local_text(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss`` wall-clock text under the session zone."""
    return F.date_format(c, ISO_LOCAL_PATTERN)


def json_timestamp(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), iso_local_text(c), F.lit('"')))


def json_object(pairs: list[tuple[str, Column]]) -> Column:
    """``{"k1":v1,"k2":v2}`` from keys and already-rendered JSON values, in the given order."""
    pieces: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(pairs):
        pieces.append(F.lit(("," if i else "") + '"' + key + '":'))
        pieces.append(value)
    pieces.append(F.lit("}"))
    return F.concat(*pieces)
