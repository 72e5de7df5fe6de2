"""Periodic runs of words: stretches that repeat one phrase over and over.

A run of period q is a stretch of words where words q apart are equal. Texts
are searched by internal pattern matching:

1. Prefix doubling sorts all suffixes of a batch of texts. On the way it gives
   every stretch of 1, 2, 4... words a class of equal stretches.
2. A text is cut into blocks of each such length. A wavelet tree over the suffix
   array finds where a block occurs next in the neighbouring window. Many
   occurrences there form a progression, so three of them tell all.
3. Each distance from a block to an occurrence is a candidate period. It is
   extended to both sides as far as words stay equal; stretches long enough are
   runs, and the smallest period of equal stretches counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windlass.llm.texts import SPACED, flat, ranges, slices, span_hashes, word_spans

#: Fewer words than this are no run.
LEAST_WORDS = 12


class SuffixOrder:
    """The suffix array of texts that lie end to end, and the classes of their stretches.

    ``classes[k][i]`` is the first place in the array of all suffixes that share
    their first 2^k words with suffix i. One more entry, -1, stands after the end.
    """

    def __init__(self, words: np.ndarray, row: np.ndarray) -> None:
        total = len(words)
        end = np.searchsorted(row, row, "right")
        order = np.lexsort((words, row))
        changed = np.append(True, (np.diff(row[order]) != 0) | (np.diff(words[order]) != 0))[:total]
        rank = np.zeros(total, np.int64)
        rank[order] = np.maximum.accumulate(np.where(changed, np.arange(total), 0))
        self.classes, length = [np.append(rank, -1)], 1
        while True:
            # Only texts that repeat a stretch of this length go on; a text keeps its places.
            shared = np.bincount(rank, minlength=total)[rank] > 1
            going = np.flatnonzero(np.bincount(row[shared], minlength=row[-1] + 1 if total else 1)[row] > 0)
            if not len(going):
                break
            after = going + length
            following = np.where(after < end[going], rank[np.minimum(after, total - 1)] + 1, 0)
            key = rank[going] * (total + 1) + following
            order = np.argsort(key, kind="stable")
            changed = np.append(True, np.diff(key[order]) != 0)
            rank = rank.copy()
            rank[going[order]] = np.maximum.accumulate(np.where(changed, going, 0))
            self.classes.append(np.append(rank, -1))
            length *= 2
        self.array = np.zeros(total, np.int64)
        self.array[rank] = np.arange(total)

    def ahead(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words are equal from two places on, the first one lying before the other."""
        one, other, found = one.copy(), other.copy(), np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.classes))):
            rank = self.classes[k]
            step = (rank[one] == rank[other]).astype(np.int64) << k
            for x in (one, other, found):
                x += step
        return found

    def behind(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words are equal before two places, the first one lying before the other."""
        one, other, found = one.copy(), other.copy(), np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.classes))):
            rank, size = self.classes[k], 1 << k
            same = (one >= size) & (rank[np.maximum(one - size, 0)] == rank[np.maximum(other - size, 0)])
            found[same] += size
            one[same] -= size
            other[same] -= size
        return found


class WaveletTree:
    """Range successor over an array of distinct numbers below its length."""

    def __init__(self, values: np.ndarray) -> None:
        self.size, self.levels = len(values), []
        for bit in reversed(range(max(len(values) - 1, 1).bit_length())):
            high = values >> bit & 1 == 1
            lows = np.concatenate([[0], np.cumsum(~high)])
            self.levels.append((bit, lows))
            values = np.concatenate([values[~high], values[high]])

    def successor(self, begin: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number from ``least`` on among the values at begin .. end - 1, or the array's length."""
        smaller = np.zeros(len(begin), np.int64)
        a, b = begin, end
        for bit, lows in self.levels:
            low_a, low_b, high = lows[a], lows[b], least >> bit & 1 == 1
            smaller += np.where(high, low_b - low_a, 0)
            a, b = np.where(high, lows[-1] + a - low_a, low_a), np.where(high, lows[-1] + b - low_b, low_b)
        found = np.full(len(begin), self.size)
        some = np.flatnonzero((smaller < end - begin) & (least < self.size))
        a, b, nth, value = begin[some], end[some], smaller[some], np.zeros(len(some), np.int64)
        for bit, lows in self.levels:
            low_a, low_b = lows[a], lows[b]
            high = nth >= low_b - low_a
            nth = np.where(high, nth - low_b + low_a, nth)
            value += high.astype(np.int64) << bit
            a, b = np.where(high, lows[-1] + a - low_a, low_a), np.where(high, lows[-1] + b - low_b, low_b)
        found[some] = value
        return found


def _candidates(order: SuffixOrder, total: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of blocks and their occurrences in the windows after them.

    A run of period q holds, before its last q words, a whole block of some
    length b with q from 2b - 1 to 4b - 2; blocks of two words also serve q = 1
    and 2. Each window has room for b places, so that more than two occurrences
    in it are a progression whose step is the block's own period.
    """
    tree = WaveletTree(order.array)
    places, distances = [], []
    for k in range(1, len(order.classes)):
        size, rank = 1 << k, order.classes[k][:-1]
        block = np.arange(0, total, size)
        count = np.bincount(rank, minlength=total)[rank[block]]
        block, count = block[count > 1], count[count > 1]
        for near in (1, 3, 5) if k == 1 else (2 * size - 1, 3 * size - 1):
            begin, far = rank[block], np.minimum(block + near + size, total) - 1

            def following(held: np.ndarray, least: np.ndarray) -> np.ndarray:
                found = tree.successor(begin[held], begin[held] + count[held], least)
                return np.where(found <= far[held], found, -1)

            first = following(np.arange(len(block)), block + near)
            one = np.flatnonzero(first >= 0)
            first = first[one]
            second = following(one, first + 1)
            two = np.flatnonzero(second >= 0)
            places += [block[one], block[one[two]]]
            distances += [first - block[one], second[two] - block[one[two]]]
            held, at, step = one[two], second[two], second[two] - first[two]
            # Occurrences that repeat the block's own period from the block on belong to a run of that period.
            apart = order.ahead(block[held], block[held] + step) + step < at - block[held] + size
            held, at, step = held[apart], at[apart], step[apart]
            more = (order.ahead(at - step, at) - size) // step
            more = np.clip(np.minimum(more, (far[held] - at) // step), 0, None)
            places.append(np.repeat(block[held], more))
            distances.append(np.repeat(at - block[held], more) + np.repeat(step, more) * (ranges(np.zeros(len(more), np.int64), more) + 1))
    return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*distances, np.zeros(0, np.int64)])


def periodic_runs(words: np.ndarray, row: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of at least ``least`` words (5 or more) and two periods: (start, length, period), in order.

    ``words`` are hashes, ``row`` the text of each, ascending. Starts count over all texts.
    """
    order = SuffixOrder(words, row)
    place, period = _candidates(order, len(words))
    start = place - order.behind(place, place + period)
    length = place + period + order.ahead(place, place + period) - start
    long = length >= np.maximum(least, 2 * period)
    runs = np.unique(np.stack([start, length, period], axis=1)[long], axis=0)
    first = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find every text's periodic runs and reduce each to its first period.

    Words end at ASCII white space and are compared as they are. Returns, per
    row of ``docs`` (doc_id, text): doc_id; runs, an array of (start, length,
    period) in words, by start and period, each stretch with its smallest
    period; and text, the kept words joined by one blank. A word goes if a run
    holds it after that run's first period. Null, empty and blank texts have no
    runs and an empty text. Memory grows with the longest text: a text is never
    cut, as a run may span all of it.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at):
                part, edge = data[at[a]:at[b]], at[a:b + 1] - at[a]
                starts, ends = word_spans(part, edge, SPACED)
                row = np.searchsorted(edge, starts, "right") - 1
                runs = periodic_runs(span_hashes(part, starts, ends), row, least)
                depth = np.zeros(len(starts) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
                size = ends[kept] - starts[kept] + 1
                out = np.append(part, np.uint8(32))[ranges(starts[kept], size)]
                total = np.concatenate([[0], np.cumsum(size)])
                out[total[1:] - 1] = 32
                text_at = total[np.searchsorted(row[kept], np.arange(b - a + 1))]
                raw = out.tobytes()
                texts = [raw[x:max(y - 1, x)].decode() for x, y in zip(text_at[:-1], text_at[1:])]
                first_word = np.searchsorted(row, np.arange(b - a))
                run_row = row[runs[:, 0]]
                run_at = pa.array(np.searchsorted(run_row, np.arange(b - a + 1)), pa.int32())
                columns = (runs[:, 0] - first_word[run_row], runs[:, 1], runs[:, 2])
                spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.ListArray.from_arrays(run_at, spans), pa.array(texts, pa.string())],
                    ["doc_id", "runs", "text"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"
    )
