"""Parsing of the raw accelerometer text fields.

Every field of an export line arrives as text. These expressions turn that text
into typed values on the JVM side (no Python UDF), never raise on bad input and
give NULL for anything unreadable:

* time: digits only are epoch milliseconds, so ``0`` is 1970-01-01; otherwise
  ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits, in UTC.
* x, y, z: a finite decimal number with optional sign, fraction and exponent.
  Empty or blank text, ``NaN``, ``inf`` and anything else are NULL.

Surrounding white space is ignored in all fields before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field before parsing.
WHITE_SPACE = " \t\r\n"

# Epoch-millisecond time text: digits only.
EPOCH_MS_PATTERN = r"^[0-9]+$"
# UTC date-time text with an optional fraction of up to six digits.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# A decimal number: optional sign, digits with optional fraction or a fraction
# alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Largest epoch-millisecond value whose microseconds still fit a Spark timestamp.
_MAX_EPOCH_MS = 9_223_372_036_854_775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """The field with surrounding white space removed (NULL stays NULL)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the field is NULL, empty or only white space."""
    t = clean_text(c)
    return t.isNull() | (t == F.lit(""))


def epoch_ms_value(clean: Column) -> Column:
    """Cleaned time text of digits only as epoch milliseconds (NULL if it overflows)."""
    return F.when(clean.rlike(EPOCH_MS_PATTERN), clean.try_cast("bigint"))


def event_time_from(clean: Column, millis: Column) -> Column:
    """Event time from cleaned time text and its :func:`epoch_ms_value`."""
    return F.when(
        millis.isNotNull(),
        F.when(millis <= F.lit(_MAX_EPOCH_MS), F.timestamp_millis(millis)),
    ).when(clean.rlike(DATETIME_PATTERN), F.concat(clean, F.lit("Z")).try_cast("timestamp"))


def event_time(c: Column | str) -> Column:
    """Parse time text to a ``timestamp`` instant, NULL when unreadable.

    The date-time form is read with an explicit ``Z`` zone, so the result does
    not depend on the session time zone.
    """
    t = clean_text(c)
    return event_time_from(t, epoch_ms_value(t))


def axis_value_from(clean: Column, number: Column) -> Column:
    """Axis value from cleaned text and its ``try_cast`` to double.

    The cast alone is too lenient (it reads ``1d``, hex floats and infinities),
    so a finite number must also have decimal form.
    """
    finite = number.isNotNull() & (F.abs(number) < F.lit(float("inf")))
    return F.when(finite & clean.rlike(DECIMAL_PATTERN), number)


def axis_value(c: Column | str) -> Column:
    """Parse axis text to a finite ``double``, NULL otherwise."""
    t = clean_text(c)
    return axis_value_from(t, t.try_cast("double"))


def vector_magnitude(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Euclidean norm sqrt(x² + y² + z²), terms added left to right.

    NULL when any component is NULL.
    """
    x, y, z = _col(x), _col(y), _col(z)
    return F.sqrt(x * x + y * y + z * z)


def time_encoding(c: Column | str) -> Column:
    """Classify how the time text is written.

    One of ``epoch_ms`` (digits, not zero), ``zero`` (digits with value 0),
    ``datetime_text``, ``other`` (any other text, empty included) or
    ``missing`` (NULL).
    """
    raw = _col(c)
    t = clean_text(raw)
    digits = t.rlike(EPOCH_MS_PATTERN)
    is_zero = t.rlike(r"^0+$")
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(is_zero, F.lit("zero"))
        .when(digits, F.lit("epoch_ms"))
        .when(t.rlike(DATETIME_PATTERN), F.lit("datetime_text"))
        .otherwise(F.lit("other"))
    )
