"""Severity of abusive text by cumulative-link ordinal regression.

Grades 0 to 3 share one weight per word; ordered thresholds cut the weighted
sum into grades. An L1 penalty leaves only words that carry evidence, so a long
clean text does not drift towards a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.samples import labelled_sample
from windlass.llm.minhash import band_keys, signatures
from windlass.llm.texts import LETTERS, LOWER_ASCII, flat, shingle_sets, slices, span_hashes, word_spans
from windlass.sources.tables import read_table

BUCKETS = 1 << 20
#: Longer words also count by their first bytes, which inflected forms share.
STEM_BYTES = (6, 8)
#: Documents of each label to fit on, about.
SAMPLE_DOCUMENTS = 2_500
#: Documents that must have a word before it gets a weight.
LEAST_DOCUMENTS = 4
L1 = 5e-4
ROUNDS = 400
#: Least distance between two thresholds.
LEAST_GAP = 0.1
#: Signature entries that tell near copies in the sample, in bands of two.
COPY_SIGNATURE = 16
#: Marker words in a toxic document that make it grade 2 and 3.
GRADE_MARKERS = (3, 8)


@dataclass
class SeverityModel:
    """Word weights by bucket, and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 on, or a higher one, per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def word_counts(data: np.ndarray, offsets: np.ndarray, held: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(row, bucket, occurrences) of each row's words and stems; with ``held``, only in the buckets it marks."""
    starts, ends = word_spans(data, offsets, LETTERS)
    spans = [(starts, ends)] + [(at := starts[ends - starts > n], at + n) for n in STEM_BYTES]
    starts, ends = (np.concatenate(x) for x in zip(*spans))
    row = np.searchsorted(offsets, starts, "right") - 1
    bucket = (span_hashes(LOWER_ASCII[data], starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    if held is not None:
        row, bucket = row[held[bucket]], bucket[held[bucket]]
    key, count = np.unique(row * BUCKETS + bucket, return_counts=True)
    return key // BUCKETS, key % BUCKETS, count


def severity_grades(row: np.ndarray, bucket: np.ndarray, count: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Turn yes/no labels into grades by how many marker words a toxic text has.

    Markers are words that at least 2 % of the toxic texts have and at most one
    in twenty of the texts that have them is clean.
    """
    with_it = np.bincount(bucket, minlength=BUCKETS)
    toxic_with_it = np.bincount(bucket, weights=toxic[row], minlength=BUCKETS)
    marker = (toxic_with_it >= max(2, 0.02 * toxic.sum())) & (toxic_with_it >= 0.95 * with_it)
    found = np.bincount(row, weights=count * marker[bucket], minlength=len(toxic))
    return toxic * (1 + sum(found >= n for n in GRADE_MARKERS))


def fitted(row: np.ndarray, bucket: np.ndarray, count: np.ndarray, grade: np.ndarray, l1: float = L1) -> SeverityModel:
    """Fit by accelerated proximal gradient steps on the penalised likelihood."""
    size, top = len(grade), max(int(grade.max(initial=0)), 1)
    common = np.bincount(bucket, minlength=BUCKETS) >= LEAST_DOCUMENTS
    held = common[bucket]
    row, value = row[held], 1 + np.log(count[held])
    used, column = np.unique(bucket[held], return_inverse=True)
    share = np.array([(grade >= k).mean() for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    cuts = np.log((1 - share) / share)
    apart = LEAST_GAP * np.arange(top)
    cuts = np.maximum.accumulate(cuts - apart) + apart

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=value * w[column], minlength=size)

    probe = np.ones(len(used)) / max(len(used), 1) ** 0.5
    norm = 1.0
    for _ in range(15):
        probe = np.bincount(column, weights=value * scores(probe)[row], minlength=len(used))
        norm = max(float(np.linalg.norm(probe)), 1e-9)
        probe /= norm
    step = size / (0.5 * norm + size)
    weights, ahead, momentum = np.zeros(len(used)), np.zeros(len(used)), 1.0
    for _ in range(ROUNDS):
        edge = np.concatenate([[-np.inf], cuts, [np.inf]])
        score = scores(ahead)
        low, high = (1 / (1 + np.exp(-np.clip(edge[grade + k] - score, -50, 50))) for k in (0, 1))
        chance = np.maximum(high - low, 1e-12)
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        pull = (slope_high - slope_low) / chance
        new = ahead - step * np.bincount(column, weights=value * pull[row], minlength=len(used)) / size
        new = np.sign(new) * np.maximum(np.abs(new) - step * l1, 0)
        for k in range(top):
            at, above = grade == k, grade == k + 1
            cuts[k] += ((slope_high / chance)[at].sum() - (slope_low / chance)[above].sum()) / size
        cuts = np.maximum.accumulate(cuts - apart) + apart
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    table = np.zeros(BUCKETS, np.float32)
    table[used] = weights
    return SeverityModel(table, cuts)


def _first_copies(table: pa.Table) -> pa.Table:
    """Drop near copies, whose equal labels would make their rare words look telling."""
    seen: set[int] = set()
    kept = []
    for i, keys in enumerate(table["copy_keys"].to_pylist()):
        if seen.isdisjoint(keys):
            kept.append(i)
        seen.update(keys)
    return table.take(kept)


def severity_model(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCUMENTS) -> SeverityModel:
    """Fit on a bounded sample of documents with a ``toxic`` label of 0 or 1."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at):
                row, bucket, count = word_counts(data[at[a]:at[b]], at[a:b + 1] - at[a])
                edge = pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32())
                sets = shingle_sets(data[at[a]:at[b]], at[a:b + 1] - at[a], 5)
                keys = band_keys(signatures(*sets, COPY_SIGNATURE), 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        batch.column("label").slice(a, b - a).cast(pa.int32()),
                        *(pa.ListArray.from_arrays(edge, pa.array(x, pa.int32())) for x in (bucket, count)),
                        pa.array(list(keys.view(np.int64))),
                    ],
                    ["doc_id", "label", "buckets", "counts", "copy_keys"],
                )

    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), size)
    table = sample.mapInArrow(
        counts, "doc_id long, label int, buckets array<int>, counts array<int>, copy_keys array<long>"
    ).toArrow()
    if not len(table):
        return SeverityModel(np.zeros(BUCKETS, np.float32), np.array([np.inf]))
    table = _first_copies(table.sort_by("doc_id"))
    lists = table["buckets"].combine_chunks()
    row = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
    bucket = lists.flatten().to_numpy().astype(np.int64)
    count = table["counts"].combine_chunks().flatten().to_numpy()
    toxic = (table["label"].to_numpy() > 0).astype(np.int64)
    return fitted(row, bucket, count, severity_grades(row, bucket, count, toxic))


def severity(text: str | Column, model: SeverityModel) -> Column:
    """Struct of expected_severity, grade and toxic for a text column.

    Grade is the highest one more likely reached than not, and toxic means
    grade 1 or more. A null or empty text has no evidence against it.
    """
    weights, used = model.weights, model.weights != 0

    @F.arrow_udf("struct<expected_severity:double,grade:int,toxic:boolean>")
    def judged(column: pa.Array) -> pa.Array:
        data, at = flat(column)
        scores = np.zeros(len(column))
        for a, b in slices(at):
            row, bucket, count = word_counts(data[at[a]:at[b]], at[a:b + 1] - at[a], used)
            scores[a:b] = np.bincount(row, weights=(1 + np.log(count)) * weights[bucket], minlength=b - a)
        reached = model.at_least(scores)
        grade = (reached > 0.5).sum(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(reached.sum(axis=1)), pa.array(grade), pa.array(grade > 0)],
            ["expected_severity", "grade", "toxic"],
        )

    return judged(text)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity and grade of every document."""
    docs = read_table(spark, root, "documents")
    model = severity_model(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", severity("text", model).alias("s")).select("doc_id", "s.*")
