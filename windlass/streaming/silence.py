"""Alarms for participants whose phone has sent nothing new for a while.

The clock is the greatest event time on any line so far. A participant is silent
while the clock is more than ten seconds past its own greatest time. Between two
of its lines that greatest time stands still and the clock only rises, so a
silence that begins there begins where the clock first passes the limit. Every
batch stores its alarms, those that it ended, and each participant's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windlass.functions.parsing import clean_text, epoch_ms_value, event_time_from
from windlass.operators.joins import bounded_side
from windlass.operators.sequence import max_of_earlier

ALARM_SCHEMA = "pid string, last_time timestamp, alarm_line bigint, back_line bigint"
#: A participant's greatest time and, while it is silent, its alarm.
STATE_SCHEMA = "pid string, last bigint, last_time timestamp, alarm_line bigint, clock bigint"
SILENCE = 10_000_000
#: Line numbers that one task puts in order at a time.
SPAN = 1 << 16
#: Event time, in half microseconds, that one task searches at a time.
SEARCHED = 2 * 600_000_000


def _first_past(wanted: DataFrame, clock: DataFrame) -> DataFrame:
    """Add ``passed``: the first line whose clock is past ``limit``.

    ``clock`` has the batch's first line and those at which the clock rises. Both
    are put in falling order of time; the clock never falls, so of the lines
    before a limit in that order the smallest is the first one.
    """
    steps = clock.select((-2 * F.col("clock")).alias("place"), (-F.col("line_no")).alias("back"))
    limits = wanted.select((-2 * F.col("limit") - 1).alias("place"), F.lit(None).cast("long").alias("back"), F.struct("*").alias("row"))
    both = steps.unionByName(limits, allowMissingColumns=True)
    found = max_of_earlier(both, None, "place", "back", out="passed", span=SEARCHED)
    return found.where("row is not null").select("row.*", (-F.col("passed")).alias("passed"))


def add_silences(lines: DataFrame, batch_id: int, path: str, silence: int = SILENCE) -> None:
    """Continue from the state of the batch before and store this one's below ``path``.

    A retried batch starts from the same state and replaces its own rows.
    """
    spark = lines.sparkSession
    state = spark.createDataFrame([], STATE_SCHEMA)
    if batch_id > 0:
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{path}/state/batch={batch_id - 1}")
    start = state.agg(F.max("clock")).first()[0]
    # Texts are stored parsed before any is filtered: a filter on parsed values would parse them again.
    texts = lines.select("line_no", F.upper(clean_text("pid")).alias("pid"), clean_text("time").alias("text"))
    parsed = texts.withColumn("ms", epoch_ms_value(F.col("text"))).select(
        "line_no", "pid", F.unix_micros(event_time_from(F.col("text"), F.col("ms"))).alias("time"), F.floor(F.col("line_no") / SPAN).alias("span")
    )
    sent = bounded_side(parsed).where("pid <> '' and time <> 0")

    def past(clock: str, last: str) -> Column:
        return F.coalesce(F.col(clock) > F.col(last) + silence, F.lit(False))

    # What earlier spans of lines hand on: the clock, and each participant's greatest time and last line.
    spans = bounded_side(sent.groupBy("span", "pid").agg(F.max("time").alias("time"), F.max("line_no").alias("line"), F.min("line_no").alias("first")))
    handed = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    clocks = spans.groupBy("span").agg(F.max("time").alias("time")).select("span", F.max("time").over(handed).alias("span_clock"))
    handed = Window.partitionBy("pid").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("span", "pid", F.max("time").over(handed).alias("span_last"), F.max("line").over(handed).alias("span_line"))
    end, first = spans.agg(F.greatest(F.max("time"), F.lit(start).cast("long")), F.min("first")).first()

    # One shuffle by span serves the clock and every participant's own lines.
    earlier = Window.partitionBy("span").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    own_earlier = Window.partitionBy("span", "pid").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    clocked = (
        sent.join(bounded_side(clocks), "span")
        .withColumn("before", F.greatest(F.max("time").over(earlier), "span_clock", F.lit(start).cast("long")))
        .withColumn("clock", F.greatest("before", "time"))
        .withColumn("earlier", F.max("time").over(own_earlier))
        .withColumn("line_before", F.max("line_no").over(own_earlier))
        .drop("span_clock")
    )
    # Where the clock has not left the participant behind within the span, the line neither ends nor begins a silence.
    clocked = clocked.withColumn("heard", F.coalesce(F.col("before") <= F.col("earlier") + silence, F.lit(False)))
    clocked = bounded_side(clocked.withColumn("rises", (F.col("line_no") == F.lit(first)) | (F.col("time") > F.col("before"))))
    known = state.select("pid", F.col("last").alias("state_last"), F.col("alarm_line").alias("open_line"))
    own = clocked.where("not heard").join(carried, ["span", "pid"]).join(known, "pid", "left")
    own = own.withColumn("last_before", F.greatest("earlier", "span_last", "state_last")).withColumn(
        "line_before", F.greatest("line_before", "span_line")
    )
    # The state after the batch, as if each participant had one more line that changes nothing.
    ends = spans.groupBy("pid").agg(F.max("time").alias("time"), F.max("line").alias("line_before")).join(known, "pid", "full")
    ends = ends.select(
        "pid", F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("long").alias("time"), F.lit(end).cast("long").alias("before"),
        F.lit(end).cast("long").alias("clock"), "line_before", "open_line", F.greatest("time", "state_last").alias("last_before"),
    )
    own = own.select(ends.columns).unionByName(ends).withColumn("last", F.greatest("last_before", "time"))
    own = bounded_side(own.withColumn("silent_before", past("before", "last_before")).withColumn("silent", past("clock", "last")))

    # Silent before this line, and not yet after the participant's line before it.
    waiting = own.where("silent_before and (line_before is not null or open_line is null)")
    between = _first_past(waiting.withColumn("limit", F.col("last_before") + silence), clocked.where("rises")).where(
        "line_before is null or passed > line_before"
    )
    event = "struct<line:bigint,last:bigint,begins:boolean>"
    begun = between.select("pid", F.struct("passed", "last_before", F.lit(True)).cast(event).alias("e")).unionByName(
        own.where("silent and not silent_before and line_no is not null").select("pid", F.struct("line_no", "last", F.lit(True)).cast(event).alias("e"))
    ).unionByName(
        state.where("alarm_line is not null").select("pid", F.struct("alarm_line", F.unix_micros("last_time"), F.lit(True)).cast(event).alias("e"))
    )
    ended = own.where("silent_before and not silent and line_no is not null").select(
        "pid", F.struct("line_no", "last", F.lit(False)).cast(event).alias("e")
    )
    following = F.lead("e.line").over(Window.partitionBy("pid").orderBy("e.line"))
    alarms = bounded_side(
        begun.unionByName(ended).select("pid", "e.*", following.alias("back_line")).where("begins")
        .select("pid", F.timestamp_micros("last").alias("last_time"), F.col("line").alias("alarm_line"), "back_line")
    )
    alarms.write.mode("overwrite").parquet(f"{path}/alarms/batch={batch_id}")
    open_now = alarms.where("back_line is null").select("pid", "last_time", "alarm_line")
    ends.join(open_now, "pid", "left").select("pid", F.col("last_before").alias("last"), "last_time", "alarm_line", "clock").write.mode(
        "overwrite"
    ).parquet(f"{path}/state/batch={batch_id}")


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """All alarms so far, each as the latest batch left it: back_line is null while the silence lasts."""
    stored = spark.read.schema(f"{ALARM_SCHEMA}, batch bigint").parquet(f"{path}/alarms")
    return stored.groupBy("pid", "alarm_line").agg(F.max_by(F.struct("last_time", "back_line"), "batch").alias("latest")).select(
        "pid", "latest.last_time", "alarm_line", "latest.back_line"
    )


def start_silence_alarms(lines: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alarms at ``path`` from a stream of lines (line_no, time, pid) in line order."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: add_silences(batch, number, path)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
