"""Exact top-k search by inner product, one term at a time.

Vectors are sparse integer rows. A block of candidates is an inverted index:
for each term (dimension) the rows that have it and their weights. A query adds
each of its terms' weighted postings to a dense array of scores, so every
candidate is scored exactly; the best k per block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.sources.tables import read_table

BLOCK_CANDIDATES = 4096
BLOCK_QUERIES = 4096
#: A term held by this share of a block keeps a weight for every row.
FULL_TERM = 0.5


def quantized(vector: Column, scale: int = 64) -> Column:
    """Components as floor(scale * x); null for a vector that holds null or a non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _postings(rows: list[np.ndarray], kind: type) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    size = np.array([len(r) for r in rows])
    weight = np.concatenate(rows).astype(kind)
    row = np.repeat(np.arange(len(rows)), size)
    term = np.arange(len(weight)) - np.repeat(np.cumsum(size) - size, size)
    held = np.flatnonzero(weight)
    held = held[np.argsort(term[held], kind="stable")]
    terms = np.split(held, np.searchsorted(term[held], np.arange(1, max(size.max(), 1))))
    out = []
    for spots in terms:
        if len(spots) >= FULL_TERM * len(rows):
            full = np.zeros(len(rows), kind)
            full[row[spots]] = weight[spots]
            out.append((slice(None), full))
        else:
            out.append((row[spots], weight[spots]))
    return out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the first."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        found = np.flatnonzero(scores >= least)
    else:
        found = np.arange(len(scores))
    return found[np.argsort(-scores[found], kind="stable")][:k]


def _search(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("vec_id")
    ids, is_query = block["vec_id"].to_numpy(), block["is_query"].to_numpy()
    values = block["weights"].combine_chunks()
    at, flat = values.offsets.to_numpy(), values.values.to_numpy()
    rows = [flat[a:b] for a, b in zip(at[:-1], at[1:])]
    candidates, names = [r for r, q in zip(rows, is_query) if not q], ids[~is_query]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if candidates:
        widest, top = max(map(len, rows)), int(np.abs(flat).max(initial=0))
        kind = np.int32 if top * top * widest < 1 << 31 else np.int64
        postings = _postings(candidates, kind)
        for number, query in zip(ids[is_query].tolist(), (r for r, q in zip(rows, is_query) if q)):
            scores = np.zeros(len(names), kind)
            for term in np.flatnonzero(query[:len(postings)]).tolist():
                spots, weights = postings[term]
                scores[spots] += weights * kind(query[term])
            own = np.searchsorted(names, number)
            found = _best(scores, k + 1)
            found = found[found != own][:k] if own < len(names) and names[own] == number else found[:k]
            out.append((np.full(len(found), number), names[found], scores[found].astype(np.int64)))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` best other rows: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and weights, an array of integers that may differ in
    length; missing terms count as zero. Queries are the rows where ``is_query``
    holds. Ties go to the smaller vec_id. Rows with null weights or a null id
    take no part; of rows that share a vec_id the smallest vector counts. Scores
    must fit a 64-bit integer.
    """
    rows = (
        vectors.where("vec_id is not null and weights is not null")
        .groupBy("vec_id").agg(F.min("weights").alias("weights"))
        .select("vec_id", "weights", is_query.alias("is_query"))
    )
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    candidate_blocks, query_blocks = -(-total // BLOCK_CANDIDATES) or 1, -(-asked // BLOCK_QUERIES) or 1

    def side(query: bool) -> DataFrame:
        def block(count: int, own: bool) -> Column:
            if own:
                return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        chosen = rows.where("is_query") if query else rows
        return chosen.withColumn("is_query", F.lit(query)).withColumn(
            "one", block(query_blocks, query)).withColumn("two", block(candidate_blocks, not query))

    found = (
        side(True).unionByName(side(False))
        .groupBy("one", "two")
        .applyInArrow(lambda block: _search(block.select(["vec_id", "weights", "is_query"]), k),
                      "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all embeddings."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("weights"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
