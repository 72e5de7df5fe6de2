"""Ordered numbering and running values within a key, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sorts every row of a key in
one task, so a participant with a third of all lines would land on a single
executor. Here each key's order values are cut into ranges of ``span``
consecutive values. Per-range counts (or maxima) are small, so their running
totals over the ranges are cheap; every row then only needs a window over its
own (key, range) group, which holds at most ``span`` rows when ``order`` is
unique within the key. The join and the window share one hash partitioning on
(key, range), so the big side is shuffled once. NULL keys are a group too: both
steps use a text form of the key that is never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per range: bounds the rows one task sorts for one key.
DEFAULT_SPAN = 1 << 16

_RANGE = "__range"


def _keys(key: str | Sequence[str] | None) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def _places(keys: list[str]) -> list[str]:
    """The columns that place a row in its group: one per key, and the range."""
    return [*(f"__key_{k}" for k in keys), _RANGE]


def _with_places(df: DataFrame, keys: list[str]) -> DataFrame:
    text = {f"__key_{k}": F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for k in keys}
    return df.withColumns(text) if keys else df


def _joined(ranged: DataFrame, per_range: DataFrame, keys: list[str]) -> DataFrame:
    """``ranged`` with the values of each row's (key, range); NULL keys are equal."""
    return _with_places(ranged, keys).join(_with_places(per_range, keys).drop(*keys), _places(keys))


def _with_range(df: DataFrame, order: str, span: int) -> DataFrame:
    return df.withColumn(_RANGE, F.floor(F.col(order) / F.lit(span)))


def numbering_offsets(
    df: DataFrame, key: str | Sequence[str] | None, order: str, *, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Per (key, range of ``order``): rows in the range, in earlier ranges and in all.

    Columns: the keys, ``__range``, ``__n``, ``__offset`` and ``__rows``. The table
    has one row per non-empty range of a key, so it is small next to ``df``.
    """
    keys = _keys(key)
    counts = _with_range(df, order, span).groupBy(*keys, _RANGE).agg(
        F.count(F.lit(1)).alias("__n")
    )
    by_key = Window.partitionBy(*keys).orderBy(_RANGE)
    earlier = F.sum("__n").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    every = F.sum("__n").over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.withColumn("__offset", F.coalesce(earlier, F.lit(0))).withColumn("__rows", every)


def apply_numbering(
    df: DataFrame,
    offsets: DataFrame,
    key: str | Sequence[str] | None,
    order: str,
    *,
    out: str = "seq",
    total_out: str | None = None,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Number ``df``'s rows with offsets from :func:`numbering_offsets` of the same rows."""
    keys = _keys(key)
    joined = _joined(_with_range(df, order, span), offsets.drop("__n"), keys)
    local = Window.partitionBy(*_places(keys)).orderBy(order)
    numbered = joined.withColumn(out, F.row_number().over(local) + F.col("__offset"))
    if total_out:
        numbered = numbered.withColumn(total_out, F.col("__rows"))
    return numbered.drop(*_places(keys), "__offset", "__rows")


def number_within_key(
    df: DataFrame,
    key: str | Sequence[str] | None,
    order: str,
    *,
    out: str = "seq",
    total_out: str | None = None,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... per key in ascending ``order``.

    ``order`` must be an integer column, unique within each key (ties would get
    an arbitrary order). With ``key=None`` the numbering is global. When
    ``total_out`` is given, the key's row count is added as well.
    """
    offsets = numbering_offsets(df, key, order, span=span)
    return apply_numbering(df, offsets, key, order, out=out, total_out=total_out, span=span)


def max_of_earlier(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str,
    *,
    out: str,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``out`` = greatest ``value`` among the key's rows with smaller ``order``.

    NULL values are ignored; ``out`` is NULL when no earlier row has a value.
    """
    keys = _keys(key)
    ranged = _with_range(df, order, span)
    range_max = ranged.groupBy(*keys, _RANGE).agg(F.max(value).alias("__max"))
    by_key = Window.partitionBy(*keys).orderBy(_RANGE)
    carry = range_max.withColumn(
        "__carry", F.max("__max").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("__max")
    joined = _joined(ranged, carry, keys)
    local = Window.partitionBy(*_places(keys)).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier: Column = F.greatest(F.max(value).over(local), F.col("__carry"))
    return joined.withColumn(out, earlier).drop(*_places(keys), "__carry")


def time_slices(df: DataFrame, time: str, length: int, *, before: int = 0, after: int = 0) -> DataFrame:
    """Cut rows into time slices that windows can treat apart, so that no key fills a task.

    ``time`` is a whole number, as are the lengths. Each row gets its ``slice``
    and ``own`` true. Copies with ``own`` false go to neighbouring slices that
    look back by ``before`` or ahead by ``after``, at most one slice away.
    """
    home = F.floor(F.col(time) / F.lit(length)).cast("bigint")
    offset = F.pmod(F.col(time), F.lit(length))
    slices = F.array_compact(
        F.array(home, F.when(offset < after, home - 1), F.when(length - offset <= before, home + 1))
    )
    return df.withColumn("slice", F.explode(slices)).withColumn("own", F.col("slice") == home)
