"""Cleaning rules that turn raw station values into typed silver columns.

The silver layer's rules: times are stripped, every
``Z`` is deleted and a few sentinel strings mean "missing"; counts and
coordinates are read as numbers with zero for anything unusable; flags follow
truthiness. Each rule is a column expression, so a whole batch is cleaned in
one projection with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velolake.functions import variants as V

# Strings the transform treats as a missing time after stripping.
MISSING_TIME_TEXTS = ("", "None", "nan")

# ISO 8601 with a full date: date, optional time (hour, minutes, seconds,
# fraction) after 'T' or a space, optional numeric UTC offset.
ISO_DATE_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?"
    r"(?:[+-]\d{2}(?::?\d{2})?)?$"
)

# Inclusive range of plausible station times, as epoch seconds:
# 2000-01-01 00:00 and 2100-01-01 00:00 UTC.
VALID_TIME_FROM_EPOCH = 946684800
VALID_TIME_TO_EPOCH = 4102444800

# Outcomes of normalising a station time.
TIME_OK = "ok"
TIME_ABSENT = "absent"
TIME_NUMERIC = "numeric"
TIME_EMPTY = "empty"
TIME_UNPARSEABLE = "unparseable"
TIME_OUT_OF_RANGE = "out_of_range"


def strip_text(c: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def remove_literal(c: Column, text: str) -> Column:
    """Delete every occurrence of ``text``."""
    return F.replace(c, F.lit(text), F.lit(""))


def null_sentinels(c: Column, values=MISSING_TIME_TEXTS) -> Column:
    """Map the exact sentinel strings to NULL."""
    return F.when(~c.isin(*values), c)


def parse_timestamp_utc(text: Column) -> Column:
    """Parse ISO 8601 text to a UTC timestamp; NULL when it is not ISO 8601.

    Offsets are converted to UTC and text without one is read as UTC (the
    session zone). Fractions beyond microseconds are truncated. The pattern
    guard rejects forms Spark would otherwise complete, such as a bare clock
    time (today's date) or a year and month alone.
    """
    return F.when(text.rlike(ISO_DATE_TIME_PATTERN), F.try_to_timestamp(text))


def valid_time(ts: Column) -> Column:
    """True when a time lies in the plausible range, bounds included."""
    return ts.between(
        F.timestamp_seconds(F.lit(VALID_TIME_FROM_EPOCH)),
        F.timestamp_seconds(F.lit(VALID_TIME_TO_EPOCH)),
    )


def normalized_time_text(raw: Column) -> Column:
    """A raw string time after stripping, deleting 'Z' and mapping sentinels."""
    return null_sentinels(remove_literal(strip_text(raw), "Z"))


def station_time(v: Column) -> Column:
    """Normalise a raw JSON time value: ``struct<outcome, ts>``.

    ``ts`` is set for ``ok`` and ``out_of_range``. A JSON number is reported
    as ``numeric`` and never converted (see :func:`epoch_time` for an explicit
    unit).
    """
    kind = V.json_kind(v)
    text = normalized_time_text(V.get(v, "$", "string"))
    parsed = parse_timestamp_utc(text)
    outcome = (
        F.when(kind.isNull() | (kind == V.NULL), F.lit(TIME_ABSENT))
        .when(kind == V.NUMBER, F.lit(TIME_NUMERIC))
        .when(kind != V.STRING, F.lit(TIME_UNPARSEABLE))
        .when(text.isNull(), F.lit(TIME_EMPTY))
        .when(parsed.isNull(), F.lit(TIME_UNPARSEABLE))
        .when(~valid_time(parsed), F.lit(TIME_OUT_OF_RANGE))
        .otherwise(F.lit(TIME_OK))
    )
    ts = F.when(kind == V.STRING, parsed)
    return F.struct(outcome.alias("outcome"), ts.alias("ts"))


UNITS_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}


def epoch_time(v: Column, unit: str) -> Column:
    """A JSON number counted in ``unit`` (s, ms, us or ns) from 1970 as ``struct<outcome, ts>``.

    The time is exact to the microsecond; smaller fractions are cut off.
    """
    if unit not in UNITS_PER_SECOND:
        raise ValueError(f"unknown epoch unit {unit!r}")
    per_second = UNITS_PER_SECOND[unit]
    kind = V.json_kind(v)
    number = V.get(v, "$", "decimal(38,18)")
    # Within these bounds the arithmetic below cannot overflow.
    plausible = F.when(number.between(0, 2 * VALID_TIME_TO_EPOCH * per_second), number)
    whole = F.floor(plausible).cast("bigint")
    if per_second > 1_000_000:
        parts = per_second // 1_000_000
        micros = F.call_function("div", whole, F.lit(parts))
    else:
        scale = 1_000_000 // per_second
        micros = whole * scale + F.floor((plausible % 1).cast("decimal(19,18)") * scale)
    ts = F.timestamp_micros(micros.cast("bigint"))
    outcome = (
        F.when(kind.isNull() | (kind == V.NULL), F.lit(TIME_ABSENT))
        .when(kind != V.NUMBER, F.lit(TIME_UNPARSEABLE))
        .when(F.coalesce(valid_time(ts), F.lit(False)), F.lit(TIME_OK))
        .otherwise(F.lit(TIME_OUT_OF_RANGE))
    )
    return F.struct(outcome.alias("outcome"), ts.alias("ts"))


DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
WHOLE_NUMBER = r"^\s*[+-]?\d+\s*\z"


def read_number(v: Column) -> Column:
    """A JSON number, or a string reading as one, as DOUBLE; else NULL.

    Text must be a decimal number, so ``NaN``, ``Infinity``, hexadecimal
    numbers and type suffixes count as missing. Booleans, objects and arrays
    are not numbers. A number too large for DOUBLE reads as infinite.
    """
    kind = V.json_kind(v)
    text = V.get(v, "$", "string")
    return F.when(kind == V.NUMBER, V.get(v, "$", "double")).when(
        (kind == V.STRING) & text.rlike(DECIMAL_NUMBER), F.trim(text).try_cast("double")
    )


def number_or_zero(number: Column) -> Column:
    """A number as :func:`read_number` gives it; 0.0 when missing or infinite."""
    return F.when(F.abs(number) < F.lit(float("inf")), number).otherwise(F.lit(0.0))


def whole_count(value: Column, name: str) -> Column:
    """A non-null DOUBLE count as BIGINT; a fractional value fails the job."""
    return F.when(
        (value % 1) != 0,
        F.raise_error(F.concat(F.lit(f"fractional {name}: "), value.cast("string"))),
    ).otherwise(value.cast("bigint"))


def coerce_count(v: Column, number: Column, name: str) -> Column:
    """A count: a number or numeric text, zero when unusable, never fractional.

    ``number`` is the column that holds :func:`read_number` of ``v``. Whole
    numbers keep every digit that BIGINT holds.
    """
    text = F.when(number.isNotNull(), V.get(v, "$", "string"))
    exact = F.when(text.rlike(WHOLE_NUMBER), F.regexp_replace(text, r"\s", "").try_cast("bigint"))
    return F.coalesce(exact, whole_count(number_or_zero(number), name))


def coerce_boolean(v: Column) -> Column:
    """Truthiness of a JSON value; an absent key or JSON null is false.

    Booleans stay; numbers are true unless zero; strings, arrays and objects
    are true when non-empty, so the strings ``"false"`` and ``"0"`` are true.
    """
    kind = V.json_kind(v)
    return (
        F.when(kind == V.BOOLEAN, V.get(v, "$", "boolean"))
        .when(kind == V.NUMBER, V.get(v, "$", "double") != 0)
        .when(kind == V.STRING, F.length(V.get(v, "$", "string")) > 0)
        .when(kind == V.ARRAY, F.array_size(V.as_array(v)) > 0)
        .when(kind == V.OBJECT, F.schema_of_variant(v) != "OBJECT<>")
        .otherwise(F.lit(False))
    )


def uid_text(v: Column) -> Column:
    """A station uid as text: strings as sent, integral numbers as digits.

    Other numbers keep their JSON rendering, other types their JSON text;
    an absent key or JSON null gives NULL.
    """
    kind = V.json_kind(v)
    as_double = V.get(v, "$", "double")
    return (
        F.when(kind.isNull() | (kind == V.NULL), F.lit(None).cast("string"))
        .when(kind == V.STRING, V.get(v, "$", "string"))
        .when(
            (kind == V.NUMBER) & ((as_double % 1) == 0),
            V.get(v, "$", "decimal(38,0)").cast("string"),
        )
        .when(kind == V.NUMBER, V.get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )
