"""The most similar other stretch for every stretch of a series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windlass.operators.sequence import time_slices
from windlass.session import new_work_dir

#: Adjacent slots that make up a stretch.
STRETCH = 50
#: Values this close together have no shape to compare.
STILL = 1e-9
#: Slots a block covers. Two blocks' likenesses fit into a processor's cache.
BLOCK = 1024
#: Blocks without a gap that are compared in one go.
BUNDLE = 16
#: More than a likeness in single precision can be off, twice over.
ROUNDING = 1e-5
#: With more likely matches a stretch than this, all are compared in double precision.
MOST_HITS = 16


def shapes(slots: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First slot and shape of every stretch without a gap, for ascending slots.

    A shape is the stretch's values less their mean, scaled to length 1.
    Stretches without movement, or with an infinite value, are left out.
    """
    if len(slots) < STRETCH:
        return slots[:0], np.zeros((0, STRETCH))
    whole = np.flatnonzero(slots[STRETCH - 1:] - slots[:1 - STRETCH] == STRETCH - 1)
    rows = np.lib.stride_tricks.sliding_window_view(values, STRETCH)[whole]
    spread = np.ptp(rows, axis=1)
    moving = (spread > STILL) & (spread < np.inf)
    rows = rows[moving] - rows[moving].mean(axis=1, keepdims=True)
    return slots[whole[moving]], rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Stretches:
    """Stretches of a recording in ascending order, each with its nearest other one so far."""

    def __init__(self, starts: np.ndarray, rows: np.ndarray) -> None:
        self.starts, self.rows, self.rough = starts, rows, rows.astype(np.float32)
        self.match, self.distance = np.zeros_like(starts), np.full(len(starts), np.inf)

    def take_nearer(self, at: int, other: Stretches, other_at: int, alike: np.ndarray, axis: int) -> None:
        """Keep what is nearer among the others from ``other_at`` on, given rough likenesses.

        The others lie along ``axis`` of ``alike``. Whatever rounding may have put
        behind the best one is measured too, so the result is exact.
        """
        top = alike.max(axis=axis)
        known = 1 - self.distance[at:at + len(top)] ** 2 / (2 * STRETCH)
        least = (np.maximum(top, known) - ROUNDING).astype(np.float32)
        # Stretches that share a slot have a likeness of minus infinity.
        mine = np.flatnonzero((top >= least) & (top > -np.inf))
        lines = alike.take(mine, 1 - axis)
        hits = np.divmod(np.flatnonzero(lines >= np.expand_dims(least[mine], axis)), lines.shape[1])
        if len(hits[0]) > MOST_HITS * len(top):
            fine = self.rows[at + mine] @ other.rows[other_at:other_at + alike.shape[axis]].T
            fine[np.isneginf(lines if axis else lines.T)] = -np.inf
            theirs = fine.argmax(axis=1)
        else:
            mine, theirs = mine[hits[1 - axis]], hits[axis]
        mine, theirs = mine + at, theirs + other_at
        distance = np.sqrt(STRETCH) * np.linalg.norm(self.rows[mine] - other.rows[theirs], axis=1)
        nearer = np.flatnonzero(distance < self.distance[mine])
        # Of several for one stretch the last stays: the nearest.
        nearer = nearer[np.argsort(-distance[nearer])]
        self.distance[mine[nearer]] = distance[nearer]
        self.match[mine[nearer]] = other.starts[theirs[nearer]]

    def found(self) -> pd.DataFrame:
        return pd.DataFrame({"start": self.starts, "match": self.match, "distance": self.distance})[np.isfinite(self.distance)]


def compare_all(one: Stretches, two: Stretches, block: int) -> None:
    """Find each stretch's nearest one on the other side that shares no slot with it.

    The product of two shapes is their correlation, so one matrix product
    compares ``block`` stretches with as many others. It is taken in single
    precision; only the likeliest matches are measured in double precision.
    Both sides may be the same.
    """
    room = np.empty(block * block, np.float32)
    for a in range(0, len(one.starts), block):
        for b in range(a if one is two else 0, len(two.starts), block):
            starts, others = one.starts[a:a + block], two.starts[b:b + block]
            alike = room[:len(starts) * len(others)].reshape(len(starts), len(others))
            np.matmul(one.rough[a:a + block], two.rough[b:b + block].T, out=alike)
            if starts[0] - others[-1] < STRETCH and others[0] - starts[-1] < STRETCH:
                near = np.searchsorted(others, starts - STRETCH, "right"), np.searchsorted(others, starts + STRETCH)
                for line, first, end in zip(alike, *near):
                    line[first:end] = -np.inf
            one.take_nearer(a, two, b, alike, 1)
            if one is not two or a != b:
                two.take_nearer(b, one, a, alike, 0)


def meetings(blocks: DataFrame, values: int) -> DataFrame:
    """Every block once for each group (pid, one, two) in which its bundle meets another or itself.

    A bundle is made of a recording's adjacent blocks, pid and slice, that
    hold about ``values`` values by their ``size``.
    """
    of_pid = Window.partitionBy("pid")
    earlier = F.sum("size").over(of_pid.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    bundles = (
        blocks.select("pid", "slice", F.floor(F.coalesce(earlier, F.lit(0)) / F.lit(values)).alias("bundle"))
        .withColumn("last", F.max("bundle").over(of_pid))
    )
    return (
        blocks.join(bundles, ["pid", "slice"])
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .withColumns({"one": F.least("bundle", "other"), "two": F.greatest("bundle", "other")})
        .drop("size", "last", "other")
    )


def nearest_stretches(series: DataFrame, block: int = BLOCK, bundle: int = BUNDLE) -> DataFrame:
    """Every stretch's nearest other stretch of the same participant, by shape.

    Takes pid, slot (a whole number, once per pid) and value. Returns pid, start
    and match (first slots) and distance, Euclidean between stretches brought
    to mean 0 and deviation 1. Stretches without movement, or without another
    that shares no slot with them, are left out.

    A recording is cut into blocks of ``block`` slots. Adjacent blocks are bundled
    until they hold enough values, so that pauses cost nothing, and every two
    bundles of a participant meet in a group of their own: a long recording is
    spread over all tasks. The result is exact, and the work grows with the
    square of a recording's length.
    """
    path = f"{new_work_dir(series.sparkSession, 'recurrence')}/blocks"
    time_slices(series, "slot", block, after=STRETCH - 1).groupBy("pid", "slice").agg(
        F.array_sort(F.collect_list(F.struct("slot", "value"))).alias("part"), F.count_if("own").alias("size")
    ).select("pid", "slice", "size", F.col("part.slot").alias("slots"), F.col("part.value").alias("values")).write.parquet(path)
    blocks = series.sparkSession.read.parquet(path)

    def compare(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for _, part in pair.sort_values("slice").groupby("bundle"):
            found = []
            for home, slots, values in zip(part["slice"], part["slots"], part["values"]):
                starts, rows = shapes(np.asarray(slots), np.asarray(values))
                own = starts // block == home
                found.append((starts[own], rows[own]))
            sides.append(Stretches(*map(np.concatenate, zip(*found))))
        compare_all(sides[0], sides[-1], block)
        return pd.concat([s.found() for s in sides]).assign(pid=key[0])

    found = meetings(blocks, bundle * block).groupBy("pid", "one", "two").applyInPandas(compare, "pid string, start long, match long, distance double")
    return found.groupBy("pid", "start").agg(
        F.min_by("match", "distance").alias("match"), F.min("distance").alias("distance")
    )
