"""Column selection, key splits and checked casts over raw text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.functions.parsing import axis_value, clean_text, event_time


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the given order; Catalyst prunes the rest from the scan."""
    return df.select(*cols)


def first_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a top-n, planned as one sorted take.

    Without ``order_by`` the rows are whichever arrive first, as with ``head``.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def split_by_key(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``keys`` exactly (NULL matches nothing).

    The key list is a literal ``IN`` filter, pushed down to the Parquet scan;
    for key lists that grow with the data, join with a table of keys instead.
    """
    wanted = list(dict.fromkeys(keys))
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(wanted))


def _checked(parsed: Column, raw: Column, what: str, strict: bool) -> Column:
    if not strict:
        return parsed
    bad = raw.isNotNull() & (clean_text(raw) != F.lit("")) & parsed.isNull()
    message = F.concat(F.lit(f"unreadable {what}: "), raw)
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def cast_double(df: DataFrame, cols: Sequence[str], *, strict: bool = False) -> DataFrame:
    """Replace text columns by finite doubles.

    Unreadable text gives NULL, or fails the query when ``strict``; NULL and
    blank text are NULL in both modes.
    """
    return df.withColumns({c: _checked(axis_value(c), F.col(c), c, strict) for c in cols})


def cast_timestamp(df: DataFrame, col: str, *, out: str | None = None, strict: bool = False) -> DataFrame:
    """Parse time text (epoch milliseconds or UTC date-time) to a timestamp.

    Unreadable text gives NULL, or fails the query when ``strict``.
    """
    return df.withColumn(out or col, _checked(event_time(col), F.col(col), col, strict))
