"""Typed views of raw accelerometer lines and per-line quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.functions.parsing import (
    axis_value_from,
    clean_text,
    epoch_ms_value,
    event_time_from,
    is_blank,
    vector_magnitude,
)

AXES = ("x", "y", "z")

# Reasons a line is set aside, in the order they are checked.
REJECT_REASONS = ("pid_missing", "time_invalid", "axis_missing", "axis_invalid")

# Conditions on parsed values belong after an aggregate or window where
# possible: a filter right above these projections is pushed into the scan by
# the optimizer and parses every field a second time.


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Add event_time, x_num, y_num, z_num and mag next to the raw text fields.

    Parsing runs in layers (cleaned text, then casts, then checked values), each
    a projection that refers to the one below, so every field is trimmed and
    cast once per row instead of once per use.
    """
    cleaned = df.withColumns({f"__t_{c}": clean_text(c) for c in ("time", *AXES)})
    cast = cleaned.withColumns(
        {"__ms": epoch_ms_value(F.col("__t_time"))}
        | {f"__d_{c}": F.col(f"__t_{c}").try_cast("double") for c in AXES}
    )
    typed = cast.withColumns(
        {"event_time": event_time_from(F.col("__t_time"), F.col("__ms"))}
        | {f"{c}_num": axis_value_from(F.col(f"__t_{c}"), F.col(f"__d_{c}")) for c in AXES}
    )
    helpers = [f"__t_{c}" for c in ("time", *AXES)] + ["__ms"] + [f"__d_{c}" for c in AXES]
    return typed.withColumn("mag", vector_magnitude("x_num", "y_num", "z_num")).drop(*helpers)


def reject_reason(df: DataFrame) -> Column:
    """The first failing check of a line with typed fields, NULL when valid."""
    return (
        F.when(is_blank("pid"), F.lit("pid_missing"))
        .when(F.col("event_time").isNull(), F.lit("time_invalid"))
        .when(is_blank("x") | is_blank("y") | is_blank("z"), F.lit("axis_missing"))
        .when(
            F.col("x_num").isNull() | F.col("y_num").isNull() | F.col("z_num").isNull(),
            F.lit("axis_invalid"),
        )
    )
