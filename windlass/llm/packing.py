"""Packing documents into training sequences of equal length and similar cost.

A sequence costs a linear share per token and a quadratic one per document
piece, as attention does. Pieces are dealt out from the longest to the one
with the least cost so far that still has room; what fits nowhere whole is cut
to fill the gaps. Sequences come out full, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from windlass.llm.bpe import ENCODE_BYTES, BytePairs, vocabulary_path
from windlass.llm.texts import flat, slices
from windlass.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
#: Tokens that are packed together, about 128 sequences.
WINDOW_TOKENS = 1 << 18
#: Model width: a piece of 6 widths costs as much for attention as for all else.
WIDTH = 1024


def piece_cost(length: np.ndarray | int, width: int = WIDTH) -> np.ndarray | float:
    return length + length * length / (6.0 * width)


def arranged(sizes: np.ndarray, capacity: int = CAPACITY, width: int = WIDTH) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts; ``capacity`` is a power of two.

    Returns pieces (document, start, length, sequence, offset). All sequences
    are full. The last tokens, too few for a whole sequence, go to shorter
    ones whose lengths are powers of two.
    """
    pieces, sequences = [], 0
    for doc in np.flatnonzero(sizes >= capacity).tolist():
        for start in range(0, int(sizes[doc]) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequences, 0))
            sequences += 1
    left = sizes % capacity
    total = int(left.sum())
    rooms = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length()) if total % capacity >> b & 1][::-1]
    room, cost = np.array(rooms, np.int64), np.zeros(len(rooms))
    size = room.copy()

    def place(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, sequences + at, int(size[at] - room[at])))
        room[at] -= length
        cost[at] += piece_cost(length, width)

    uncut = []
    for doc in np.argsort(-left, kind="stable").tolist():
        length = int(left[doc])
        if not length:
            break
        at = int(np.argmin(np.where(room >= length, cost, np.inf)))
        if room[at] >= length:
            place(doc, int(sizes[doc]) - length, length, at)
        else:
            uncut.append(doc)
    for doc in uncut:
        length = int(left[doc])
        while length:
            at = int(np.argmin(np.where(room > 0, cost, np.inf)))
            part = min(length, int(room[at]))
            place(doc, int(sizes[doc]) - length, part, at)
            length -= part
    return pieces


def packed(docs: DataFrame, path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text); one row per piece.

    Every document is its ids by the vocabulary at ``path`` and an end id, so a
    null or empty text is one token. Each id lies in exactly one piece: doc_id,
    start (ids of the document before it), length, ids_crc32, doc_tokens,
    sequence_id, offset and, unless left out, the ids. Tasks pack their own
    rows, window by window; nothing is shuffled. Repeated rows are packed as
    often as they come, and a null doc_id stays null.
    """
    pairs = BytePairs(path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        names: list[pa.Array] = []
        texts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def window() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            if not names:
                return
            ids, size = np.concatenate(texts), np.concatenate(sizes)
            begin = np.cumsum(size) - size
            doc, start, length, sequence, offset = np.array(arranged(size, capacity), np.int64).T
            at = begin[doc] + start
            raw = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = {
                "doc_id": pa.chunked_array(names, pa.int64()).combine_chunks().take(pa.array(doc)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array(size[doc]),
                "sequence_id": pa.array(sequence + next_id),
                "offset": pa.array(offset),
            }
            if with_ids:
                columns["ids"] = pa.array([ids[a:a + n] for a, n in zip(at, length)], pa.list_(pa.int32()))
            next_id += int(sequence.max()) + 1
            names.clear(), texts.clear(), sizes.clear()
            yield pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at, ENCODE_BYTES):
                ids, edge = pairs.encode(data[at[a]:at[b]], at[a:b + 1] - at[a])
                names.append(batch.column("doc_id").slice(a, b - a))
                texts.append(np.insert(ids, edge[1:], END_ID))
                sizes.append(np.diff(edge) + 1)
                if sum(map(len, texts)) >= WINDOW_TOKENS:
                    yield from window()
        yield from window()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, schema + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; checksums stand for the ids."""
    return packed(read_table(spark, root, "documents"), vocabulary_path(), with_ids=False)
