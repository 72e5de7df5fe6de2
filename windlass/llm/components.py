"""Connected components of a large link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.llm.stored import stored

#: Links that one union-find takes at a time.
CHUNK_LINKS = 500_000


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the smallest node it is joined with."""
    nodes, index = np.unique(np.concatenate([u, v]), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(index[:len(u)].tolist(), index[len(u):].tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    top = np.array([root(x) for x in range(len(nodes))], np.int64)
    moved = top != np.arange(len(nodes))
    return nodes[moved], nodes[top[moved]]


def forest_links(links: DataFrame) -> DataFrame:
    """Drop links (u, v) that others in the same partition make needless; u > v in the result."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            if parts:
                u, v = _forest(*(np.concatenate(x) for x in zip(*parts)))
                for at in range(0, len(u), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(u[at:at + 50_000]), pa.array(v[at:at + 50_000])], ["u", "v"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column("u").to_numpy(), batch.column("v").to_numpy()))
            if sum(len(x) for x, _ in held) >= CHUNK_LINKS:
                yield from out(held)
                held = []
        yield from out(held)

    return links.select("u", "v").mapInArrow(shrink, "u long, v long")


def _mark(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """Label every node of the links (u, v) with the smallest node it can reach.

    Returns (node, component), one row for each node that is linked with
    another. Star contraction: each round hangs every node's larger neighbours,
    then its smaller ones, on the smallest neighbour, until only stars are
    left. The number of rounds grows with the logarithm of the longest chain,
    and a node with very many links is summed up before it is shuffled.
    """
    links = stored(forest_links(links.where("u <> v")), "components")
    before = _mark(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "components")
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        up = stored(up, "components")
        low = stored(up.groupBy("u").agg(F.min("v").alias("m")), "components")
        down = (
            up.join(low, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
            .select("x.*")
            .where("u <> v")
            .distinct()
        )
        links = stored(down, "components")
        after = _mark(links)
        if after == before:
            break
        before = after
    tops = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)
