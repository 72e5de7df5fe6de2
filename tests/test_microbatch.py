"""The micro-batch model of watermarked window sums."""

import datetime as dt

from pyspark.sql import functions as F

from tests.windows_fixtures import SCHEMA, at, late_rows
from tests.update_log import windowed_update_log
from windlass.operators.microbatch import (
    assign_delivery_batches,
    delivery_batches,
)

EPOCH = dt.datetime(1970, 1, 1)


def test_window_edges(spark):
    df = spark.createDataFrame(
        [(i, EPOCH + dt.timedelta(seconds=i)) for i in range(60)], "value bigint, ts timestamp"
    )

    def sums(slide):
        w = F.window("ts", "30 seconds", slide) if slide else F.window("ts", "30 seconds")
        rows = df.groupBy(w.alias("w")).agg(F.sum("value").alias("s")).collect()
        return {int((r.w.start - EPOCH).total_seconds()): r.s for r in rows}

    assert sums(None) == {0: 435, 30: 1335}
    assert sums("15 seconds") == {-15: 105, 0: 435, 15: 885, 30: 1335, 45: 780}


def test_delivery_batches_watermark(spark):
    df = spark.createDataFrame(late_rows(), SCHEMA)
    got = delivery_batches(df).orderBy("batch_id").collect()
    assert [r.batch_id for r in got] == [0, 1, 2, 3]
    assert [r.watermark for r in got] == [at(25), at(65), at(66), at(95)]
    assert [r.drop_cutoff for r in got] == [None, None, at(25), at(65)]
    assert [r.rows for r in got] == [3, 2, 2, 3]


def _log(spark, slide=None):
    rows = assign_delivery_batches(spark.createDataFrame(late_rows(), SCHEMA))
    log = windowed_update_log(rows, event="timestamp", value="value", size="30 seconds", slide=slide)
    return sorted((r.batch_id, r.window_start, r.total) for r in log.collect())


def test_late_rows_update_log(spark):
    assert _log(spark) == [
        (0, at(0), 3), (0, at(30), 4),
        (1, at(0), 11), (1, at(60), 16),
        (2, at(0), 43), (2, at(60), 80),
        (3, at(60), 336), (3, at(90), 512),
    ]


def test_late_rows_sliding_final(spark):
    final = {}
    for _, start, total in _log(spark, "15 seconds"):
        final[start] = total
    assert final == {at(-15): 9, at(0): 43, at(15): 6, at(30): 4, at(45): 336,
                     at(60): 336, at(75): 512, at(90): 512}
