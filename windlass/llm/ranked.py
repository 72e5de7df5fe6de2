"""Ranked lexical search with Block-Max MaxScore.

Documents are indexed in shards. A shard has one postings list per term, packed
in blocks; each block states the highest term frequency and the shortest
document in it, which bound any score the block can give. A query splits its
lists by their bounds: only documents on an essential list can reach the best k
so far. Their scores are completed list by list, and a block is unpacked only if
its own bound leaves a candidate a chance. The shards' best are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.llm.stored import stored
from windlass.llm.texts import LETTERS, LOWER_ASCII, flat, ranges, slices, span_hashes, word_spans
from windlass.sources.tables import read_table

BLOCK = 128
#: A shard is closed once it has this many postings.
SHARD_POSTINGS = 1_000_000
#: Index rows that leave a task at a time.
ROWS_OUT = 20_000
#: Query terms that are sent to the shards together, about.
QUERY_TERMS = 100_000
#: The first documents of a shard are searched alone, then twice as many each time.
FIRST_WINDOW = 1024

_BLOCKS = ("block_tf", "block_words", "block_end", "block_at")
#: A row is a term's postings list in a shard or, where the term is null, the shard's documents and their lengths.
_INTS = pa.list_(pa.int32())
INDEX = pa.schema([
    ("shard", pa.int64()), ("term", pa.int64()), ("size", pa.int64()), *((c, _INTS) for c in _BLOCKS),
    ("packed", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("words", _INTS),
])


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every term: runs of ASCII letters, digits and all other characters, A-Z as a-z."""
    starts, ends = word_spans(data, offsets, LETTERS)
    return np.searchsorted(offsets, starts, "right") - 1, span_hashes(LOWER_ASCII[data], starts, ends).view(np.int64)


def packed_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2^35, seven bits to a byte, and where each one begins."""
    size = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    at = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    for k in range(5):
        held = np.flatnonzero(size > k)
        out[at[held] + k] = (values[held] >> 7 * k & 127) | (size[held] > k + 1) << 7
    return out, at


def unpacked_numbers(raw: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(raw < 128)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(raw)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((raw & 127).astype(np.int64) << 7 * place, starts)


def _lists(shard: int, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per term from postings in any order."""
    order = np.lexsort((doc, term))
    term, doc, tf = term[order], doc[order], tf[order]
    first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    size = np.diff(np.append(first, len(term)))
    place = np.arange(len(term)) - np.repeat(first, size)
    heads = np.flatnonzero(place % BLOCK == 0)
    gap = np.diff(doc, prepend=0)
    gap[heads] = doc[heads]
    raw, at = packed_numbers(np.stack([gap, tf], axis=1).reshape(-1))
    ends = np.append(heads[1:], len(term)) - 1
    list_at = at[2 * first]
    blocks = -(-size // BLOCK)
    edge = pa.array(np.concatenate([[0], np.cumsum(blocks)]), pa.int32())
    columns = (
        np.maximum.reduceat(tf, heads), np.minimum.reduceat(words[doc], heads), doc[ends], at[2 * heads] - np.repeat(list_at, blocks)
    )
    table = pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(first), shard)), pa.array(term[first]), pa.array(size),
            *(pa.ListArray.from_arrays(edge, pa.array(c, pa.int32())) for c in columns),
            pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(np.append(list_at, len(raw)).astype(np.int32)), pa.py_buffer(raw)]),
        ],
        INDEX.names[:8],
    )
    for start in range(0, len(first), ROWS_OUT):
        yield table.slice(start, ROWS_OUT)


def index(docs: DataFrame) -> DataFrame:
    """Index ``docs`` (doc_id, text), as INDEX says.

    Rows without a doc_id are left out, as no result could name them. Repeated
    rows are documents of their own; a null text has no terms.
    """

    def filled(columns: list[pa.Array], at: int) -> pa.RecordBatch:
        rest = [pa.nulls(len(columns[0]), t) for t in INDEX.types]
        return pa.RecordBatch.from_arrays([columns[0], *rest[1:at], *columns[1:], *rest[at + len(columns) - 1:]], schema=INDEX)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids, words, found = [], [], []

        def closed() -> Iterator[pa.RecordBatch]:
            names, lengths = pa.chunked_array(ids, pa.int64()).combine_chunks(), np.concatenate(words)
            edge = pa.array([0, len(names)], pa.int32())
            lists = (pa.ListArray.from_arrays(edge, x) for x in (names, pa.array(lengths, pa.int32())))
            yield filled([pa.array([shard]), *lists], 8)
            doc, term, tf = (np.concatenate(x) for x in zip(*found))
            for batch in _lists(shard, term, doc, tf, lengths) if len(doc) else ():
                yield filled(batch.columns, 1)

        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at):
                row, term = terms(data[at[a]:at[b]], at[a:b + 1] - at[a])
                order = np.lexsort((term, row))
                row, term = row[order], term[order]
                first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[:len(row)])
                found.append((row[first] + sum(map(len, ids)), term[first], np.diff(np.append(first, len(row)))))
                ids.append(batch.column("doc_id").slice(a, b - a))
                words.append(np.bincount(row, minlength=b - a))
                if sum(len(x) for x, *_ in found) >= SHARD_POSTINGS:
                    yield from closed()
                    shard, ids, words, found = shard + 1, [], [], []
        if ids:
            yield from closed()

    empty = docs.sparkSession.createDataFrame(INDEX.empty_table())
    return stored(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(build, empty.schema), "ranked")


def part_of_score(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight; ``length`` is the document's, 100 on average."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * length)


class Postings:
    """One term's list in a shard, with the lengths of the shard's documents."""

    def __init__(self, size: int, tf: np.ndarray, shortest: np.ndarray, ends: np.ndarray, at: np.ndarray, raw: np.ndarray, lengths: np.ndarray) -> None:
        self.size, self.ends, self.at, self.raw, self.lengths = size, ends, np.append(at, len(raw)), raw, lengths
        self.bounds = part_of_score(tf.astype(np.int64), shortest)
        self.bound, self.whole = int(self.bounds.max()), None

    def unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of these blocks, ascending, and what each one's score gains."""
        gap, tf = unpacked_numbers(self.raw[ranges(self.at[blocks], self.at[blocks + 1] - self.at[blocks])]).reshape(-1, 2).T
        count = np.minimum(BLOCK, self.size - BLOCK * blocks)
        total = np.cumsum(gap)
        heads = np.cumsum(count) - count
        doc = total - np.repeat(total[heads] - gap[heads], count)
        return doc, part_of_score(tf, self.lengths[doc])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.unpacked(np.arange(len(self.ends)))
        return self.whole


def best(lists: list[tuple[int, Postings]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents (by place) with the highest scores above 0, ties to smaller ids, unordered."""
    lists = sorted(lists, key=lambda x: x[0] * x[1].bound)
    below = np.cumsum([0] + [w * p.bound for w, p in lists])
    docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    start, width = 0, FIRST_WINDOW
    while start < len(ids) and below[-1] >= least:
        end = min(start + width, len(ids))
        # Documents on the first lists alone stay below the best k so far.
        split = int(np.searchsorted(below, least, "left")) - 1
        total = np.zeros(end - start, np.int64)
        for weight, postings in lists[split:]:
            doc, gain = postings.all()
            a, b = np.searchsorted(doc, [start, end])
            total[doc[a:b] - start] += weight * gain[a:b]
        found = np.flatnonzero(total)
        found = found[total[found] + below[split] >= least]
        for i in reversed(range(split)):
            weight, postings = lists[i]
            block = np.searchsorted(postings.ends, found + start)
            limit = weight * np.append(postings.bounds, 0)[block] + below[i]
            held = total[found] + limit >= least
            found, block = found[held], block[held]
            needed = np.unique(block[block < len(postings.ends)])
            if len(needed):
                doc, gain = postings.whole or postings.unpacked(needed)
                at = np.minimum(np.searchsorted(doc, found + start), len(doc) - 1)
                total[found] += np.where(doc[at] == found + start, weight * gain[at], 0)
        docs, scores = np.append(docs, found + start), np.append(scores, total[found])
        if len(docs) > k:
            top = np.lexsort((ids[docs], -scores))[:k]
            docs, scores = docs[top], scores[top]
        if len(docs) == k:
            least = max(int(scores.min()), 1)
        start, width = end, 2 * width
    return docs[scores > 0], scores[scores > 0]


def _search(shard: pa.Table, queries: list[tuple], k: int, documents: int, words: int) -> pa.Table:
    def relative(length: np.ndarray) -> np.ndarray:
        return 50 + 50 * length.astype(np.int64) * documents // words

    held = pc.is_valid(shard["term"])
    docs = shard.filter(pc.invert(held))
    ids, lengths = (docs[c].combine_chunks().flatten().to_numpy() for c in ("doc_ids", "words"))
    lists, lengths = shard.filter(held).combine_chunks(), relative(lengths)
    blocks = []
    for name in _BLOCKS:
        column = lists[name].combine_chunks() if len(lists) else pa.array([], _INTS)
        blocks.append((column.offsets.to_numpy(), column.values.to_numpy()))
    postings = {}
    for i, (term, size, raw) in enumerate(zip(lists["term"].to_pylist(), lists["size"].to_pylist(), lists["packed"])):
        tf, shortest, ends, at = (values[edge[i]:edge[i + 1]] for edge, values in blocks)
        postings[term] = Postings(size, tf, relative(shortest), ends, at, np.frombuffer(raw.as_buffer(), np.uint8), lengths)
    out = []
    for number, asked, weights in queries:
        places, scores = best([(w, postings[t]) for t, w in zip(asked, weights) if t in postings], ids, k)
        out.append((np.full(len(places), number), ids[places], scores))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query", "doc_id", "score"), columns)))


def ranked(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Rank ``docs`` (doc_id, text) for every item (item_id, text): item_id, rank, doc_id, score.

    A term weighs more the fewer documents have it, and adds more the more often
    it stands in a document and the shorter that is. Each item gets its ``k``
    best documents with a score above 0, ties to the smaller doc_id. Rows that
    share an item_id are one item with all their terms. An item without terms
    finds nothing.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term = terms(*flat(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(row)), pa.array(term)], ["item", "term"])

    def searching(queries: list[tuple]) -> Callable[[pa.Table], pa.Table]:
        return lambda shard: _search(shard, queries, k, documents, words)

    table = index(docs)
    documents, words = (
        table.where("term is null").select(F.explode("words").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    )
    names = stored(items.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "ranked")
    texts = items.join(names, items["item_id"].eqNullSafe(names["item_id"])).select("item", "text")
    wanted = stored(texts.mapInArrow(asked, "item long, term long").distinct(), "ranked")
    lists = table.join(wanted.select("term").distinct(), "term", "left_semi")
    holders = lists.groupBy("term").agg(F.sum("size").alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * (documents or 0) + 2) / (2.0 * F.col("holders") + 1)))
    blocks = -(-wanted.count() // QUERY_TERMS)
    weighted = stored(
        wanted.join(holders, "term").groupBy("item")
        .agg(F.collect_list("term").alias("terms"), F.collect_list(weight).alias("weights"))
        .withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1)))),
        "ranked",
    )
    found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    for block in range(blocks):
        part = weighted.where(F.col("block") == block)
        # At most about QUERY_TERMS terms and weights.
        queries = [tuple(r) for r in part.select("item", "terms", "weights").collect()]
        needed = table.join(part.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi")
        shards = needed.select(INDEX.names).unionByName(table.where("term is null")).groupBy("shard")
        found = found.unionByName(shards.applyInArrow(searching(queries), "query long, doc_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(names, top["query"] == names["item"]).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
