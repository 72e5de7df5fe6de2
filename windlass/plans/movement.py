"""Movement analysis: sudden movements, a common sampling rate, movement types.

All jobs here work on readings: lines of ``accel_readings`` with a participant,
a time and three readable axes. White space and the case of participant codes
do not count, a time of 0 means an unset clock, and lines that say the same are
one reading, sent again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.functions.parsing import clean_text
from windlass.operators.joins import bounded_side
from windlass.operators.phases import phase_starts
from windlass.operators.readings import AXES, with_typed_fields
from windlass.operators.recurrence import nearest_stretches
from windlass.operators.rollup import QUANTILES, add_portion, merged_summaries, quantiles, read_summaries
from windlass.operators.sequence import time_slices
from windlass.plans.reading_sql import TYPED_LINES_SQL, trim_sql
from windlass.session import new_work_dir
from windlass.sources.tables import read_table

SECOND = 1_000_000
#: A participant's readings are spread over tasks in slices of this length.
SLICE = 600 * SECOND
#: Readings are compared with those of this long before them, if there are enough.
LOOK_BACK = 30 * SECOND
LEAST_BEFORE = 20
OUTLIER_DEVIATIONS = 3
#: The common rate of 20 Hz, and the longest pause that is filled.
GRID = SECOND // 20
LONGEST_PAUSE = SECOND
MOVEMENT_TYPES = 4
#: Recurring movements are looked for at 10 values a second.
SLOT = SECOND // 10
#: Movements this far apart at most are shared.
TOGETHER = 2 * SECOND
#: Steps a 30-second window, for 0.5 to 5 a second.
CADENCES = range(15, 151)
#: Starts of the clustering; the tightest result counts.
CLUSTER_SEEDS = range(1, 6)


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines with a participant, a set clock and three axes: pid, micros (since the epoch), x, y, z, mag, line_no."""
    typed = with_typed_fields(lines).select(
        F.upper(clean_text("pid")).alias("pid"), F.unix_micros("event_time").alias("micros"),
        *(F.col(f"{c}_num").alias(c) for c in AXES), "mag", "line_no",
    )
    # The observed count keeps the filter above the parsing, which would else run twice.
    return typed.observe("movement_lines", F.count(F.lit(1)).alias("lines")).where(
        "pid <> '' and micros <> 0 and mag is not null"
    )


def readings(lines: DataFrame) -> DataFrame:
    """Each usable reading once, with its first line_no."""
    return usable_lines(lines).groupBy("pid", "micros", *AXES).agg(F.min("line_no").alias("line_no"), F.first("mag").alias("mag"))


def sliced_readings(lines: DataFrame, length: int, *, before: int = 0) -> DataFrame:
    """Each usable reading once in every time slice that needs it (see :func:`time_slices`).

    Few lines are repeats, so looking for them before the shuffle would keep
    nearly every line of a file in memory. They are dealt out by participant and
    slice first; each task then holds a few slices, and no second shuffle follows.
    """
    sliced = time_slices(usable_lines(lines), "micros", length, before=before).repartition("pid", "slice")
    return sliced.groupBy("pid", "slice", "own", "micros", *AXES).agg(F.min("line_no").alias("line_no"), F.first("mag").alias("mag"))


def trailing_moments(times: np.ndarray, values: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and population deviation of the values in [t - span, t), for each of the ascending times t.

    Every stretch is put together from blocks of 1, 2, 4... values, whose means
    and squared deviations are merged, so the work per value grows with the
    logarithm of the stretch and no large sums cancel out.
    """
    at = np.searchsorted(times, times - span, "left")
    size = np.searchsorted(times, times, "left") - at
    count, mean, squares = (np.zeros(len(times)) for _ in range(3))
    block_mean, block_squares, width = values.astype(float), np.zeros(len(times)), 1
    while width <= size.max(initial=0):
        rows = np.flatnonzero(size & width)
        blocks, total = at[rows], count[rows] + width
        gap = block_mean[blocks] - mean[rows]
        mean[rows] += gap * width / total
        squares[rows] += block_squares[blocks] + gap * gap * count[rows] * width / total
        count[rows] = total
        at[rows] += width
        gap = block_mean[width:] - block_mean[:-width]
        block_squares = block_squares[width:] + block_squares[:-width] + gap * gap * width / 2
        block_mean = (block_mean[width:] + block_mean[:-width]) / 2
        width *= 2
    return size, mean, np.sqrt(squares / np.maximum(size, 1))


def magnitude_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sudden movements: readings far from the participant's preceding 30 seconds.

    A reading is returned if its magnitude is more than three standard
    deviations off the mean of at least 20 readings before it.
    """

    def outliers(part: pa.Table) -> pa.Table:
        part = part.sort_by("micros")
        mag = part["mag"].to_numpy()
        size, mean, deviation = trailing_moments(part["micros"].to_numpy(), mag, LOOK_BACK)
        far = np.abs(mag - mean) > OUTLIER_DEVIATIONS * deviation
        part = part.append_column("mean_before", pa.array(mean)).append_column("sd_before", pa.array(deviation))
        return part.filter(pa.array(part["own"].to_numpy() & (size >= LEAST_BEFORE) & far)).drop(["slice", "own"])

    slices = sliced_readings(read_table(spark, root, "accel_readings"), SLICE, before=LOOK_BACK)
    found = slices.select("line_no", "pid", "micros", "mag", "slice", "own").groupBy("pid", "slice").applyInArrow(
        outliers, "line_no long, pid string, micros long, mag double, mean_before double, sd_before double"
    )
    return found.select("line_no", "pid", F.timestamp_micros("micros").alias("time"), "mag", "mean_before", "sd_before")


def shared_movements(spark: SparkSession, root: str) -> DataFrame:
    """Sudden movements of two participants at most two seconds apart.

    Movements meet in cells of two seconds, each one also in the cells beside its own.
    """
    found = bounded_side(magnitude_outliers(spark, root).select("line_no", "pid", "time"))
    cell = F.floor(F.unix_micros("time") / F.lit(TOGETHER))
    one = found.withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    other = found.select(*(F.col(c).alias(f"other_{c}") for c in found.columns)).withColumn(
        "cell", F.floor(F.unix_micros("other_time") / F.lit(TOGETHER))
    )
    apart = F.abs(F.unix_micros("time") - F.unix_micros("other_time"))
    return one.join(other, "cell").where((F.col("pid") < F.col("other_pid")) & (apart <= TOGETHER)).drop("cell")


def followed(times: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values that start at the first row and move towards each later one by 1 - exp(-seconds passed).

    Each step is an affine map of the value before it. Composing neighbouring
    maps, then pairs, then fours gives all of them in a few rounds.
    """
    passed = np.diff(times) / SECOND
    kept = np.append(0.0, np.exp(-passed))[:len(times), None]
    moved = values * np.append(1.0, -np.expm1(-passed))[:len(times), None]
    step = 1
    while step < len(times) and kept[step:].any():
        moved[step:] = moved[step:] + kept[step:] * moved[:-step]
        kept[step:] = kept[step:] * kept[:-step]
        step *= 2
    return moved


def gravity_split(spark: SparkSession, root: str) -> DataFrame:
    """Gravity and own movement in every reading, over each participant's whole recording.

    Different readings at one time count as their mean. A slice of the recording
    looks back by a minute, after which a reading's share in gravity is below
    1e-26 of its size.
    """
    gravity = ["gravity_x", "gravity_y", "gravity_z"]

    def split(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("micros")
        values = part[list(AXES)].to_numpy()
        steady = followed(part["micros"].to_numpy(), values)
        part[gravity] = steady
        part["motion"] = np.sqrt(((values - steady) ** 2).sum(axis=1))
        return part.loc[part["own"], ["pid", "micros", *gravity, "motion"]]

    means = readings(read_table(spark, root, "accel_readings")).groupBy("pid", "micros").agg(
        *(F.avg(c).alias(c) for c in AXES)
    )
    found = time_slices(means, "micros", SLICE, before=60 * SECOND).groupBy("pid", "slice").applyInPandas(
        split, "pid string, micros long, gravity_x double, gravity_y double, gravity_z double, motion double"
    )
    return found.select("pid", F.timestamp_micros("micros").alias("time"), *gravity, "motion")


def strengths(seconds: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How strongly the values of each window swing at each of the cadences, 0 to 1.

    ``first`` has the place of each window's first value. A window that does not
    swing at all has no strengths.
    """
    size = np.diff(np.append(first, len(values)))
    off = values - np.repeat(np.add.reduceat(values, first) / size, size)
    still = np.maximum.reduceat(np.abs(off), first) < 1e-9
    whole = size * np.add.reduceat(off * off, first)
    turn = np.exp(-2j * np.pi * seconds / 30)
    wave, found = off * turn ** CADENCES[0], []
    for _ in CADENCES:
        found.append(np.abs(np.add.reduceat(wave, first)) ** 2)
        wave = wave * turn
    return np.where(still, np.nan, np.array(found) / np.where(still, 1, whole)).T


def step_cadence(spark: SparkSession, root: str) -> DataFrame:
    """The frequency from 0.5 to 5 Hz at which each participant moves most, per 30-second window.

    Readings need no even spacing. Of frequencies that are equally strong, the lowest counts.
    """

    def cadence(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("micros")
        window = part["micros"].to_numpy() // (30 * SECOND)
        starts, first, size = np.unique(window, return_index=True, return_counts=True)
        found = strengths(part["micros"].to_numpy() % (30 * SECOND) / SECOND, part["mag"].to_numpy(), first)
        top = found.max(axis=1)
        lowest = (found >= top[:, None] - 1e-6).argmax(axis=1) + CADENCES[0]
        return pd.DataFrame({
            "pid": part["pid"].iloc[0], "start": starts * 30 * SECOND, "readings": size,
            "cadence_hz": np.where(np.isnan(top), np.nan, lowest / 30), "strength": top,
        })

    rows = readings(read_table(spark, root, "accel_readings")).select("pid", "micros", "mag")
    found = rows.groupBy("pid", F.floor(F.col("micros") / F.lit(SLICE))).applyInPandas(
        cadence, "pid string, start long, readings long, cadence_hz double, strength double"
    )
    return found.select(
        "pid", F.timestamp_micros("start").alias("window_start"), "readings",
        *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("cadence_hz", "strength")),
    )


def activity_phases(spark: SparkSession, root: str) -> DataFrame:
    """Phases of steady activity, such as sitting or walking, in each participant's recording.

    A recording is cut where the strength of movement changes: the deviation of
    the magnitude within each second. Readings are summed up per second before
    they meet, so a participant's task holds a few numbers per recorded second,
    however many readings were sent.
    """

    def phases(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("second")
        second, strength = part["second"].to_numpy(), part["strength"].to_numpy()
        first = phase_starts(strength)
        size = np.diff(np.append(first, len(second)))
        return pd.DataFrame({
            "pid": part["pid"].iloc[0], "first": second[first], "last": second[first + size - 1],
            "seconds": size, "level": np.add.reduceat(strength, first) / size,
        })

    strengths_by_second = (
        readings(read_table(spark, root, "accel_readings"))
        .groupBy("pid", F.floor(F.col("micros") / F.lit(SECOND)).alias("second"))
        .agg(F.stddev_pop("mag").alias("strength"))
    )
    found = strengths_by_second.groupBy("pid").applyInPandas(
        phases, "pid string, first long, last long, seconds long, level double"
    )
    return found.select(
        "pid", F.timestamp_seconds("first").alias("phase_start"), F.timestamp_seconds("last").alias("phase_end"),
        "seconds", "level",
    )


def recurring_movements(spark: SparkSession, root: str) -> DataFrame:
    """For every 5-second stretch of a participant's recording, the most similar other stretch.

    Shapes are compared, not strengths: the same gesture done harder is near.
    """
    series = (
        readings(read_table(spark, root, "accel_readings"))
        .groupBy("pid", F.floor(F.col("micros") / F.lit(SLOT)).alias("slot"))
        .agg(F.avg("mag").alias("value"))
    )
    time = {c: F.timestamp_micros(F.col(c) * SLOT) for c in ("start", "match")}
    return nearest_stretches(series).select(
        "pid", time["start"].alias("start_time"), time["match"].alias("match_time"), "distance"
    )


def quantile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of every participant's magnitudes per hour and per day, from stored hourly summaries."""
    path = f"{new_work_dir(spark, 'quantile_rollup')}/summaries"
    add_portion(usable_lines(read_table(spark, root, "accel_readings")), "mag", path, 0)
    hours = read_summaries(spark, path, 0)
    days = merged_summaries(hours.withColumn("hour", F.floor(F.col("hour") / 24) * 24), "pid", "hour")
    both = hours.withColumn("period", F.lit("hour")).unionByName(days.withColumn("period", F.lit("day")))
    return quantiles(both).select(
        "pid", "period", F.timestamp_seconds(F.col("hour") * 3600).alias("period_start"), "readings", *QUANTILES
    )


def common_rate(spark: SparkSession, root: str) -> DataFrame:
    """All participants' readings on one 20 Hz grid, on straight lines between neighbours.

    Pauses longer than a second are not filled. Different readings of a
    participant at the same time count as their mean.
    """
    means = readings(read_table(spark, root, "accel_readings")).groupBy("pid", "micros").agg(
        *(F.avg(c).alias(c) for c in AXES)
    )
    following = Window.partitionBy("pid", "slice").orderBy("micros")
    pairs = time_slices(means, "micros", SLICE, after=LONGEST_PAUSE).select(
        "*", F.lead(F.struct("micros", *AXES)).over(following).alias("next")
    )
    first = F.col("micros") + F.pmod(-F.col("micros"), F.lit(GRID))
    joined = F.col("next.micros") - F.col("micros") <= LONGEST_PAUSE
    last = F.when(joined, F.col("next.micros") - 1).otherwise(F.col("micros"))
    instants = F.when(first <= last, F.sequence(first, last, F.lit(GRID).cast("long")))
    share = (F.col("instant") - F.col("micros")) / (F.col("next.micros") - F.col("micros"))
    return pairs.where("own").withColumn("instant", F.explode(instants)).select(
        "pid", F.timestamp_micros("instant").alias("time"),
        *(
            F.when(F.col("instant") == F.col("micros"), F.col(c))
            .otherwise(F.col(c) + (F.col(f"next.{c}") - F.col(c)) * share).alias(c)
            for c in AXES
        ),
    )


def movement_types(spark: SparkSession, root: str) -> DataFrame:
    """Every participant's 30-second windows in four types, from still (0) to vigorous (3).

    Windows are clustered by how much each axis varies, on a common scale.
    """
    window = F.floor(F.col("micros") / (30 * SECOND)) * (30 * SECOND)
    spread = [f"sd_{c}" for c in AXES]
    windows = bounded_side(
        readings(read_table(spark, root, "accel_readings"))
        .groupBy("pid", F.timestamp_micros(window).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("readings"), *(F.stddev_pop(c).alias(s) for c, s in zip(AXES, spread)))
    )
    scales = [x or 1.0 for x in windows.agg(*(F.stddev_pop(s) for s in spread)).first()]
    scaled = windows.withColumn("features", array_to_vector(F.array(*(F.col(s) / x for s, x in zip(spread, scales)))))
    if windows.isEmpty():
        return windows.withColumn("movement_type", F.lit(0))
    models = [KMeans(k=MOVEMENT_TYPES, seed=s, maxIter=100, tol=1e-6).fit(scaled) for s in CLUSTER_SEEDS]
    model = min(models, key=lambda m: m.summary.trainingCost)
    vigour = [sum(a * b for a, b in zip(centre, scales)) for centre in model.clusterCenters()]
    types = F.array(*(F.lit(sorted(vigour).index(v)) for v in vigour))
    return model.transform(scaled).select(*windows.columns, types[F.col("prediction")].alias("movement_type"))


_READINGS_SQL = f"""
{TYPED_LINES_SQL}, r AS (
  SELECT upper({trim_sql("pid")}) AS pid, epoch_us(t) AS us, mx, my, mz, min(line_no) AS line_no, min(mag) AS mag
  FROM typed WHERE {trim_sql("pid")} <> '' AND epoch_us(t) <> 0 AND mag IS NOT NULL GROUP BY ALL
)"""

MAGNITUDE_OUTLIERS_SQL = f"""
WITH {_READINGS_SQL}, c AS (
  SELECT *, avg(mag) OVER w AS mean_before, stddev_pop(mag) OVER w AS sd_before, count(*) OVER w AS n
  FROM r WINDOW w AS (PARTITION BY pid ORDER BY us RANGE BETWEEN 30000000 PRECEDING AND 1 PRECEDING)
)
SELECT line_no, pid, make_timestamp(us) AS "time", mag, mean_before, sd_before
FROM c WHERE n >= 20 AND abs(mag - mean_before) > 3 * sd_before
"""

COMMON_RATE_SQL = f"""
WITH {_READINGS_SQL}, m AS (
  SELECT pid, us, avg(mx) AS x, avg(my) AS y, avg(mz) AS z FROM r GROUP BY pid, us
), g AS (
  SELECT pid, unnest(range(min(us) // 50000 * 50000, max(us) + 1, 50000)) AS instant FROM m GROUP BY pid
), b AS (
  SELECT g.pid, g.instant, p.us AS u0, p.x AS x0, p.y AS y0, p.z AS z0 FROM g ASOF JOIN m p ON g.pid = p.pid AND g.instant >= p.us
), e AS (
  SELECT b.*, n.us AS u1, n.x AS x1, n.y AS y1, n.z AS z1 FROM b ASOF JOIN m n ON b.pid = n.pid AND b.instant <= n.us
)
SELECT pid, make_timestamp(instant) AS "time",
       CASE WHEN u0 = instant THEN x0 ELSE x0 + (x1 - x0) * ((instant - u0) / (u1 - u0)) END AS x,
       CASE WHEN u0 = instant THEN y0 ELSE y0 + (y1 - y0) * ((instant - u0) / (u1 - u0)) END AS y,
       CASE WHEN u0 = instant THEN z0 ELSE z0 + (z1 - z0) * ((instant - u0) / (u1 - u0)) END AS z
FROM e WHERE u0 = instant OR u1 - u0 <= 1000000
"""

SHARED_MOVEMENTS_SQL = f"""
WITH o AS ({MAGNITUDE_OUTLIERS_SQL})
SELECT a.line_no, a.pid, a.time, b.line_no AS other_line_no, b.pid AS other_pid, b.time AS other_time
FROM o a JOIN o b ON a.pid < b.pid AND abs(epoch_us(a.time) - epoch_us(b.time)) <= 2000000
"""

STEP_CADENCE_SQL = f"""
WITH {_READINGS_SQL}, d AS (
  SELECT pid, us // 30000000 AS w, us % 30000000 / 1e6 AS s, mag - avg(mag) OVER (PARTITION BY pid, us // 30000000) AS d FROM r
), f AS (
  SELECT pid, w, k, count(*) AS n, max(abs(d)) >= 1e-9 AS moves,
         (sum(d * cos(2 * pi() * k * s / 30)) ** 2 + sum(d * sin(2 * pi() * k * s / 30)) ** 2) / (count(*) * nullif(sum(d * d), 0)) AS strength
  FROM d, range(15, 151) t(k) GROUP BY pid, w, k
), b AS (SELECT *, max(strength) OVER (PARTITION BY pid, w) AS top FROM f)
SELECT pid, make_timestamp(w * 30000000) AS window_start, min(n) AS readings,
       CASE WHEN bool_or(moves) THEN min(k) FILTER (WHERE strength >= top - 1e-6) / 30 END AS cadence_hz,
       CASE WHEN bool_or(moves) THEN min(top) END AS strength
FROM b GROUP BY pid, w
"""
