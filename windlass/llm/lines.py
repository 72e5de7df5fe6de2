"""Lines that many documents share, found with two Bloom filters.

1. Every task hashes its documents' lines into two filters: one marks bits hit
   once, the other bits hit again. Merged, the second one holds every line that
   comes back anywhere in the corpus, and a few others.
2. Only lines that the second filter suspects are shuffled. Exact counts per
   line confirm them and choose the document that has each one first.
3. Documents are joined with their own confirmed lines and lose them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.stored import stored
from windlass.llm.texts import LOWER_ASCII, SPACED, flat, slices, span_hashes
from windlass.sources.tables import read_table

#: Filter bits for each line of the corpus, up to a fixed size that bounds what
#: tasks are sent. A larger corpus fills its filters more, so more lines are
#: suspected and counted; the result stays the same.
LINE_BITS = 4
MOST_BITS = 1 << 28
#: Filters travel in segments of this many bytes.
SEGMENT = 1 << 17
#: Hashes that a task gathers before it marks them.
HELD_HASHES = 1 << 20


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of every line and where its key starts and ends, white space at both ends left out."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    inside = np.append(np.flatnonzero(SPACED[data]), len(data))
    first, last = np.searchsorted(inside[:-1], starts), np.searchsorted(inside[:-1], ends) - 1
    blank = first > last
    return row, np.where(blank, starts, inside[first]), np.where(blank, starts, inside[last] + 1)


def _keys(data: np.ndarray, offsets: np.ndarray, least_chars: int) -> tuple[np.ndarray, ...]:
    """(row, number in its text, start, end, hash) of every line whose key is long enough."""
    row, start, end = line_spans(data, offsets)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    held = np.flatnonzero(letters[end] - letters[start] >= max(least_chars, 1))
    number = held - np.searchsorted(row, row[held])
    row, start, end = row[held], start[held], end[held]
    return row, number, start, end, span_hashes(LOWER_ASCII[data], start, end)


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The two bits of each hash in a filter of ``size`` bits, a power of two."""
    return np.stack([hashes, hashes >> np.uint64(32)]) & np.uint64(size - 1)


def _held(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Sightings:
    """Two Bloom filters: the bits that lines hit, and those that were hit again."""

    def __init__(self, size: int) -> None:
        self.size, self.once, self.again = size, np.zeros(size // 8, np.uint8), np.zeros(size // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        bits, hits = np.unique(_bits(hashes, self.size), return_counts=True)
        repeated = bits[(hits > 1) | _held(self.once, bits)]
        for table, spots in ((self.once, bits), (self.again, repeated)):
            place, first = np.unique(spots >> np.uint64(3), return_index=True)
            if len(place):
                values = np.left_shift(1, spots & np.uint64(7), dtype=np.uint64).astype(np.uint8)
                table[place] |= np.bitwise_or.reduceat(values, first)


def _repeated_filter(texts: DataFrame, size: int, least_chars: int) -> np.ndarray:
    """The bits that lines of at least two documents hit."""
    segment = min(SEGMENT, size // 8)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = Sightings(size), []
        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at):
                row, *_, hashes = _keys(data[at[a]:at[b]], at[a:b + 1] - at[a], least_chars)
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                held.append(hashes[np.append(True, (np.diff(row) != 0) | (np.diff(hashes) != 0))[:len(hashes)]])
                if sum(map(len, held)) >= HELD_HASHES:
                    seen.add(np.concatenate(held))
                    held = []
        if held:
            seen.add(np.concatenate(held))
        packer = zstandard.ZstdCompressor()
        for at in range(0, size // 8, segment):
            if seen.once[at:at + segment].any():
                parts = ([packer.compress(x[at:at + segment].tobytes())] for x in (seen.once, seen.again))
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), *map(pa.array, parts)], ["at", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, packer, at, once, again = zstandard.ZstdDecompressor(), zstandard.ZstdCompressor(), None, None, None

        def done() -> Iterator[pa.RecordBatch]:
            if at is not None and again.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at], pa.int32()), pa.array([packer.compress(again.tobytes())])], ["at", "again"]
                )

        for batch in batches:
            for place, *parts in zip(*(batch.column(c).to_pylist() for c in ("at", "once", "again"))):
                new_once, new_again = (np.frombuffer(unpacker.decompress(x), np.uint8) for x in parts)
                if place != at:
                    yield from done()
                    at, once, again = place, new_once.copy(), new_again.copy()
                else:
                    again |= new_again | (once & new_once)
                    once |= new_once
        yield from done()

    marked = texts.select("text").mapInArrow(mark, "at int, once binary, again binary")
    merged = marked.repartition("at").sortWithinPartitions("at").mapInArrow(merge, "at int, again binary")
    table, unpacker = np.zeros(size // 8, np.uint8), zstandard.ZstdDecompressor()
    for at, again in zip(*(c.to_pylist() for c in merged.toArrow().columns)):
        table[at:at + segment] = np.frombuffer(unpacker.decompress(again), np.uint8)
    return table


def _suspects(texts: DataFrame, again: np.ndarray, least_chars: int) -> DataFrame:
    """(key, doc_id, mark, lines): every suspected line of a document and where it stands there."""
    size = 8 * len(again)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at):
                part = LOWER_ASCII[data[at[a]:at[b]]]
                row, number, start, end, hashes = _keys(part, at[a:b + 1] - at[a], least_chars)
                places: dict[tuple[int, bytes], list[int]] = {}
                for i in np.flatnonzero(_held(again, _bits(hashes, size)).all(axis=0)).tolist():
                    key = hashlib.blake2b(part[start[i]:end[i]], digest_size=16).digest()
                    places.setdefault((int(row[i]), key), []).append(int(number[i]))
                rows = pa.array([a + r for r, _ in places], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for _, k in places], pa.binary()), *(batch.column(c).take(rows) for c in ("doc_id", "mark")),
                     pa.array(places.values(), pa.list_(pa.int32()))],
                    ["key", "doc_id", "mark", "lines"],
                )

    return texts.mapInArrow(suspect, "key binary, doc_id long, mark long, lines array<int>")


def without_repeated_lines(
    docs: DataFrame, least_documents: int = 10, least_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Take lines that at least ``least_documents`` (two or more) documents share out of all texts.

    Lines are compared without white space at both ends and without regard to
    the case of A-Z; keys of fewer than ``least_chars`` characters are left
    alone, blank ones always. With ``keep_first``, the document with the
    smallest doc_id keeps each line once. Takes doc_id and text and returns, per
    row, doc_id, n_lines (before), n_dropped and text. A null or empty text is
    one empty line. Rows equal in doc_id and text count as one document and
    each come back; a null doc_id is a value like others.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", body.alias("text"), F.xxhash64("doc_id", body).alias("mark"))
    lines = texts.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    size = min(max(1 << (LINE_BITS * lines).bit_length(), 1 << 12), MOST_BITS)
    suspects = stored(_suspects(texts, _repeated_filter(texts, size, least_chars), least_chars), "lines")
    repeated = stored(
        suspects.groupBy("key", "doc_id", "mark").agg(F.lit(1))
        .groupBy("key").agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "mark")).alias("first"))
        .where(F.col("documents") >= least_documents).select("key", "first"),
        "lines",
    )
    lost = F.col("lines")
    if keep_first:
        lost = F.when(F.struct("doc_id", "mark").eqNullSafe(F.col("first")), F.slice("lines", 2, F.size("lines"))).otherwise(lost)
    drops = stored(
        suspects.join(repeated, "key").groupBy("doc_id", "mark").agg(F.flatten(F.collect_set(lost)).alias("lost")), "lines"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, dropped = [], [], []
            for text, lost in zip(batch.column("text"), batch.column("lost").to_pylist()):
                text, gone = text.as_py(), set(lost or ())
                before.append(text.count("\n") + 1)
                dropped.append(len(gone))
                kept.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"],
            )

    same = texts["doc_id"].eqNullSafe(drops["doc_id"]) & (texts["mark"] == drops["mark"])
    joined = texts.join(drops, same, "left").select(texts["doc_id"], "text", "lost")
    return joined.mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, text string")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more share; a digest stands for what is kept."""
    kept = without_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
