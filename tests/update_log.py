"""The update log of a watermarked windowed sum as a batch computation, to compare streams with."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windlass.operators.microbatch import kept_in_window


def windowed_update_log(
    rows: DataFrame,
    *,
    event: str,
    value: str | None,
    size: str,
    slide: str | None = None,
    keys: tuple[str, ...] = (),
    total_name: str = "total",
    count_name: str = "kept",
) -> DataFrame:
    """The update-mode output of a watermarked windowed sum, one row per revision.

    ``rows`` carry batch_id and drop_cutoff. For each window (and key) and each
    batch in which it kept a row: the running sum of ``value`` and the running
    count over its kept rows in batches 0..batch_id. Rows are pre-aggregated per
    (window, batch) before the running totals, so each window's revisions are
    a handful of rows however many inputs they summarise.
    """
    win = F.window(event, size, slide) if slide else F.window(event, size)
    placed = rows.select(
        *keys, win.alias("window"), *( [value] if value else []), "batch_id", "drop_cutoff"
    ).where(kept_in_window(F.col("window.end")))
    aggs = [F.count(F.lit(1)).alias("__n")]
    if value:
        aggs.append(F.sum(value).alias("__delta"))
    per = placed.groupBy(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "batch_id",
    ).agg(*aggs)
    running = Window.partitionBy(*keys, "window_start").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = per.withColumn(count_name, F.sum("__n").over(running))
    if value:
        out = out.withColumn(total_name, F.sum("__delta").over(running))
    return out.drop("__n", "__delta")
