"""Near-duplicate documents: SuperMinHash signatures, banding, verification, union-find.

A document is the set of its distinct word shingles. Two documents are linked
when their sets' Jaccard similarity reaches a threshold; linked documents form
groups, and the smallest ``doc_id`` of a group is kept.

1. Every text gets a SuperMinHash signature, cut into bands. Equal sets share
   a 128-bit key, so exact copies count as one from here on.
2. Sets that share a band are joined to that band's smallest set key. The
   resulting neighbourhoods hold every possible link, however many copies a
   band has, without listing pairs.
3. Each neighbourhood's texts meet once, in blocks of bounded size, where links
   are confirmed on the full sets. Only a spanning forest of them leaves a task.
   Texts that share little but a common passage can chain into a neighbourhood
   of very many blocks. Such a one is taken apart into its bands' buckets where
   that copies fewer texts.
4. The forests are merged into groups by union-find within tasks and star
   contraction between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.components import components
from windlass.llm.stored import stored
from windlass.llm.texts import flat, mixed, ranges, shingle_sets, slices
from windlass.sources.tables import read_table

SIGNATURE = 256
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-4
#: Bytes of text that are sketched at a time; larger slices are slower and hold more memory.
SKETCH_BYTES = 256 << 10
#: Shingles that one verification block holds, about 2 MB of hashes.
BLOCK_SHINGLES = 250_000
#: Blocks up to which a neighbourhood always stays whole.
FEW_BLOCKS = 4

_STEP = np.uint64(0xA0761D6478BD642F)


def band_rows(threshold: float, size: int = SIGNATURE, miss: float = MISS) -> int:
    """Signature entries per band: as many as keep the chance of a missed pair below ``miss``."""
    fitting = [r for r in range(1, 33) if (1 - threshold ** r) ** (size // r) <= miss]
    return max(fitting, default=1)


def signatures(sets: np.ndarray, offsets: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """One SuperMinHash signature per set; ``size`` is a power of two.

    In round j every element offers the value j + (a fraction of 1) to the
    entry at place j of its own permutation of the entries. An entry keeps the
    smallest offer. Later rounds only offer more, so a set whose entries are
    all taken stops: large sets after a round or two.
    """
    rows, last = len(offsets) - 1, np.uint64(size - 1)
    best = np.full((rows, size), np.iinfo(np.uint64).max)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    element = sets
    first = mixed(element ^ _STEP)
    stride = (first >> np.uint64(32)) | np.uint64(1)
    steps = _STEP * np.arange(1, size + 1, dtype=np.uint64)
    for j in range(size):
        if not len(element):
            break
        place = ((first + stride * np.uint64(j)) & last).astype(np.int64)
        offer = (np.uint64(j) << np.uint64(52)) | (mixed(element + steps[j]) >> np.uint64(12))
        np.minimum.at(best.reshape(-1), row * size + place, offer)
        going = (best >= np.uint64(j + 1) << np.uint64(52)).any(axis=1)[row]
        element, row, first, stride = element[going], row[going], first[going], stride[going]
    return best


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A key per band of ``rows`` signature entries."""
    count = signature.shape[1] // rows
    weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    parts = signature[:, :count * rows].reshape(len(signature), count, rows)
    keys = (mixed(parts) * weights).sum(axis=2, dtype=np.uint64)
    return mixed(keys + _STEP * np.arange(1, count + 1, dtype=np.uint64))


def _set_keys(sets: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets ^ np.uint64(salt)), dtype=np.uint64)])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def sketches(docs: DataFrame, words: int, rows: int, size: int = SIGNATURE) -> DataFrame:
    """Per document: set size, the set's two keys and its band keys (keys are null where there are no words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at, SKETCH_BYTES):
                sets, edge = shingle_sets(data[at[a]:at[b]], at[a:b + 1] - at[a], words)
                empty = np.diff(edge) == 0
                bands = band_keys(signatures(sets, edge, size), rows).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(b - a + 1) * bands.shape[1], pa.int32()), pa.array(bands.reshape(-1))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(np.diff(edge)),
                        pa.array(_set_keys(sets, edge, 0x51).view(np.int64), mask=empty),
                        pa.array(_set_keys(sets, edge, 0xA7).view(np.int64), mask=empty),
                        lists,
                    ],
                    ["doc_id", "n_shingles", "set_key", "set_check", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key long, set_check long, bands array<long>"
    )


def linked(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """A spanning forest of the sets whose Jaccard similarity reaches ``threshold``.

    An inverted index gives the overlap of one set with all others at once.
    """
    exact = Fraction(str(threshold))
    over, under = exact.numerator, exact.denominator
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(token, kind="stable")
    holders, edge = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
    at = np.concatenate([[0], np.cumsum(sizes)])
    seen, links = np.zeros(len(sets), bool), []
    for start in range(len(sets)):
        if seen[start]:
            continue
        seen[start], queue = True, [start]
        while queue:
            x = queue.pop()
            tokens = token[at[x]:at[x + 1]]
            spot = ranges(edge[tokens], edge[tokens + 1] - edge[tokens])
            common = np.bincount(holders[spot], minlength=len(sets))
            near = np.flatnonzero((common * under >= over * (sizes + sizes[x] - common)) & ~seen)
            seen[near] = True
            links += [(x, int(y)) for y in near]
            queue += near.tolist()
    return links


def _verified(candidates: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links between the documents of each (hood, one, two) block, as a forest (u, v)."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def found() -> Iterator[pa.RecordBatch]:
            links = linked(sets, threshold) if len(sets) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[x] for x, _ in links], pa.int64()), pa.array([ids[y] for _, y in links], pa.int64())],
                    ["u", "v"],
                )

        for batch in batches:
            data, at = flat(batch.column("text"))
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("hood", "one", "two"))))
            docs = batch.column("doc_id").to_pylist()
            for a, b in slices(at, SKETCH_BYTES):
                tokens, edge = shingle_sets(data[at[a]:at[b]], at[a:b + 1] - at[a], words)
                for i in range(a, b):
                    if keys[i] != key:
                        yield from found()
                        key, ids, sets = keys[i], [], []
                    ids.append(docs[i])
                    sets.append(tokens[edge[i - a]:edge[i - a + 1]].copy())
        yield from found()

    return (
        candidates.repartition("hood", "one", "two")
        .sortWithinPartitions("hood", "one", "two", "doc_id")
        .mapInArrow(check, "u long, v long")
    )


def _block_counts(members: DataFrame) -> DataFrame:
    blocks = F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))
    return stored(members.groupBy("hood").agg(blocks.alias("blocks"), F.count("*").alias("texts")), "near-duplicates")


def _placed(members: DataFrame, banded: DataFrame) -> DataFrame:
    """Where each text is compared: its hood, its block and the blocks it has to meet.

    A text is copied once for every other block of its hood. A hood of more
    than ``FEW_BLOCKS`` gives way to the buckets of its bands, where a text is
    copied once for each band it shares, if that makes fewer copies in all.
    Both ways every two texts that share a band meet.
    """
    hoods = _block_counts(members)
    wide = hoods.where(F.col("blocks") > FEW_BLOCKS)
    if not wide.isEmpty():
        buckets = stored(
            members.join(wide.select("hood"), "hood").join(banded.distinct(), "set_key")
            .select(F.col("hood").alias("whole"), F.col("band").alias("hood"), "set_key", "doc_id", "n_shingles"),
            "near-duplicates",
        )
        copies = F.col("texts") * F.greatest(F.col("blocks") - 1, F.lit(1))
        bucket_counts = _block_counts(buckets)
        parts = buckets.select("whole", "hood").distinct().join(bucket_counts, "hood")
        apart = stored(
            parts.groupBy("whole").agg(F.sum(copies).alias("apart"))
            .join(wide.select(F.col("hood").alias("whole"), copies.alias("together")), "whole")
            .where("apart < together").select("whole"),
            "near-duplicates",
        )
        members = members.join(apart, members["hood"] == apart["whole"], "left_anti").unionByName(
            buckets.join(apart, "whole", "left_semi").drop("whole")
        )
        hoods = hoods.unionByName(bucket_counts)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("block"))
    )
    return (
        members.join(hoods, "hood")
        .withColumn("block", block)
        .select("doc_id", "hood", "block", others.alias("others"))
    )


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, size: int = SIGNATURE) -> DataFrame:
    """Group documents whose word shingles overlap by ``threshold`` (Jaccard) or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns, per row:
    doc_id, n_shingles (distinct shingles), component_id (the smallest doc_id
    of its group) and kept (doc_id = component_id). A null, empty or blank text
    has no shingles and stands alone. Rows repeated with the same doc_id each
    come back. Rows whose doc_id is null link nothing and keep a null component.
    """
    texts = docs.select("doc_id", "text")
    rows = stored(sketches(texts, words, band_rows(threshold, size), size), "near-duplicates")
    known = rows.where("doc_id is not null and set_key is not null")
    classes = stored(
        known.groupBy("set_key", "set_check").agg(F.min("doc_id").alias("rep"), F.max("n_shingles").alias("n_shingles")),
        "near-duplicates",
    )

    banded = known.select("set_key", F.explode("bands").alias("band"))
    hubs = stored(
        banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("other")).where("hub < other")
        .select("band", "hub"),
        "near-duplicates",
    )
    hoods = components(
        banded.join(hubs, "band").select(F.col("set_key").alias("u"), F.col("hub").alias("v"))
    )

    members = stored(
        hoods.select(F.col("node").alias("set_key"), F.col("component").alias("hood"))
        .join(classes, "set_key")
        .select("hood", "set_key", F.col("rep").alias("doc_id"), "n_shingles"),
        "near-duplicates",
    )
    placed = _placed(members, banded.join(hubs, "band").select("set_key", "band"))
    candidates = (
        texts.join(placed, "doc_id")
        .withColumn("with", F.explode("others"))
        .select("doc_id", "text", "hood", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
    )
    groups = components(_verified(candidates, words, threshold))

    classes = stored(
        classes.join(groups, classes.rep == groups.node, "left").select(
            "set_key", "set_check", F.coalesce("component", "rep").alias("class_component")
        ),
        "near-duplicates",
    )
    component = F.least(F.coalesce("class_component", "doc_id"), F.col("doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "set_key", "set_check")
        .join(classes, ["set_key", "set_check"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose three-word shingles overlap by 85 % or more."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, threshold=0.85)
