"""SQL pieces shared by the result statements of the accelerometer jobs.

``TYPED_LINES_SQL`` is a CTE named ``typed``: every line of accel_readings with
its text fields and the parsed t (event time), mx, my, mz (axes) and mag, by
the same rules as :mod:`windlass.functions.parsing`.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13)"


def trim_sql(c: str) -> str:
    return f"trim({c}, {_WS})"


def _time_sql(c: str) -> str:
    t = trim_sql(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN epoch_ms(TRY_CAST({t} AS BIGINT)) "
        f"WHEN regexp_full_match({t}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END"
    )


def _axis_sql(c: str) -> str:
    t = trim_sql(c)
    return (
        f"CASE WHEN regexp_full_match({t}, "
        r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def typed_cte(source: str = "accel_readings", keep: tuple[str, ...] = ()) -> str:
    """CTE ``typed`` over ``source``: text fields, ``keep`` columns and parsed values."""
    cols = "".join(f"{c}, " for c in keep)
    return f"""
typed0 AS (
  SELECT {cols}line_no, time, pid, x, y, z, {_time_sql("time")} AS t,
         {_axis_sql("x")} AS mx, {_axis_sql("y")} AS my, {_axis_sql("z")} AS mz
  FROM {source}
), typed AS (SELECT *, sqrt(mx * mx + my * my + mz * mz) AS mag FROM typed0)"""


# Typed lines of accel_readings: t (event time), mx, my, mz (axes) and mag.
TYPED_LINES_SQL = typed_cte()
