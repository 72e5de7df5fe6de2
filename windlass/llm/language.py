"""Language of pages and documents from several pieces of evidence.

The text gives a likelihood per language. The language that the markup
declares, the suffix of the address and the host add theirs: how far each may
be trusted is learnt from the corpus itself by grouped sums. A host's prior is
smoothed towards its suffix's, and that towards the whole corpus's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.stored import stored
from windlass.llm.texts import LETTERS, LOWER_ASCII, flat, slices
from windlass.sources.tables import read_table

#: Documents of each known language to fit on, about; rarer languages give all of theirs.
SAMPLE_DOCUMENTS = 4000
BUCKETS = 1 << 16
#: The language of texts that none of the known ones explains.
UNKNOWN = "und"
#: Letters in a row are not independent: beyond this many groups, evidence stops growing.
EVIDENCE_GROUPS = 60
#: Rows that a parent's shares weigh as in a suffix's or a host's prior.
SMOOTHING = 10.0
#: Share of the corpus that every language is granted at least.
FLOOR = 1e-3
#: A text's smaller shares in a language do not count towards anyone's prior.
LEAST_SHARE = 1e-9
#: Tasks that count the sample, and languages that one of them counts at a time.
SAMPLE_TASKS, HELD_LANGUAGES = 16, 64


@dataclass
class LetterModel:
    """Log likelihood of three bytes in a row, per language; the last language is UNKNOWN."""

    languages: list[str]
    table: np.ndarray


def _groups(data: np.ndarray, offsets: np.ndarray, markup: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each three bytes in a row that hold a letter; tags are skipped in markup."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = LOWER_ASCII[data].astype(np.uint32)
    letter = LETTERS[data] & ((data < 48) | (data > 57))
    code = np.where(letter, low, 32)
    bucket = ((code[:-2] * 961 + code[1:-1]) * 961 + code[2:]) * np.uint32(2654435761) >> np.uint32(16)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    held = (letter[:-2] | letter[1:-1] | letter[2:]) & (row[:-2] == row[2:])
    if markup:
        depth = np.cumsum((data == 60).astype(np.int32) - np.concatenate([[0], data[:-1] == 62]).astype(np.int32))
        held &= (depth - np.minimum.accumulate(depth))[1:-1] == 0
    return row[:-2][held], bucket[held].astype(np.int64)


def language_code(label: str | Column) -> Column:
    """The two or three letters at the start of a label such as ``pt-BR``; null for any other text."""
    code = F.lower(F.regexp_extract(F.trim(label), r"^([A-Za-z]{2,3})([-_].*)?$", 1))
    return F.when(code != "", code)


def _language_sample(docs: DataFrame, size: int) -> DataFrame:
    """(lang, text) of about ``size`` documents per language, or of all if it has fewer.

    Languages are counted over the whole table, so none is too rare to be
    known. Documents are chosen by hash, the same ones every time.
    """
    known = docs.select("doc_id", language_code("lang").alias("lang"), "text").where("lang is not null and text is not null")
    shares = known.groupBy("lang").agg((F.lit(float(size)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text")


def letter_model(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> LetterModel:
    """Fit every language code in ``lang`` of ``docs`` on a bounded sample of its documents.

    A language costs 256 KB on the driver and in each task that uses the model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for name, counts in total.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": [name], "buckets": [used], "counts": [counts[used]]})
            total.clear()

        for batch in batches:
            data, at = flat(batch.column("text"))
            names = batch.column("lang").to_pylist()
            for a, b in slices(at):
                row, bucket = _groups(data[at[a]:at[b]], at[a:b + 1] - at[a], False)
                edge = np.searchsorted(row, np.arange(b - a + 1))
                for i in range(a, b):
                    held = total.setdefault(names[i], np.zeros(BUCKETS, np.int64))
                    held += np.bincount(bucket[edge[i - a]:edge[i - a + 1]], minlength=BUCKETS)
                    if len(total) >= HELD_LANGUAGES:
                        yield from out()
        yield from out()

    # Only the sample is shuffled, so all tasks share the scan.
    sample = _language_sample(docs, size).repartition(SAMPLE_TASKS)
    found = sample.mapInArrow(count, "lang string, buckets array<long>, counts array<long>")
    counts: dict[str, np.ndarray] = {}
    for name, buckets, more in zip(*found.toArrow().columns):
        held = counts.setdefault(name.as_py(), np.zeros(BUCKETS, np.int64))
        held[buckets.values.to_numpy()] += more.values.to_numpy()
    names = sorted(counts)
    tables = [np.log((counts[n] + 0.1) / (counts[n].sum() + 0.1 * BUCKETS)) for n in names]
    return LetterModel([*names, UNKNOWN], np.array([*tables, np.full(BUCKETS, -np.log(BUCKETS))], np.float32))


def text_evidence(text: str | Column, model: LetterModel, markup: bool = False) -> Column:
    """Log likelihood of a text per language; all zero for a text without letters."""
    table = model.table

    @F.arrow_udf("array<double>")
    def likelihood(column: pa.Array) -> pa.Array:
        data, at = flat(column)
        out = np.zeros((len(column), len(table)))
        for a, b in slices(at):
            row, bucket = _groups(data[at[a]:at[b]], at[a:b + 1] - at[a], markup)
            size = np.bincount(row, minlength=b - a)
            weight = np.minimum(size, EVIDENCE_GROUPS) / np.maximum(size, 1)
            for k, logs in enumerate(table):
                out[a:b, k] = np.bincount(row, weights=logs[bucket], minlength=b - a) * weight
        edge = pa.array(np.arange(len(column) + 1) * len(table), pa.int32())
        return pa.ListArray.from_arrays(edge, pa.array(out.reshape(-1)))

    return likelihood(text)


def _shares(logs: Column) -> Column:
    """Log likelihoods as shares of 1."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(raised, F.lit(0.0), lambda t, x: t + x)
    return F.transform(raised, lambda x: x / total)


def fused(rows: DataFrame, model: LetterModel) -> DataFrame:
    """Combine the evidence of ``rows`` (key, declared, suffix, host, logs) per row.

    Returns key, language, confidence and text_language, the one the text alone
    gives. Null declared languages, suffixes and hosts are groups of their own.
    A row never counts towards its own host's prior.
    """
    spark, names = rows.sparkSession, model.languages
    count, known = len(names), F.array(*map(F.lit, names))
    declared = F.when(F.array_contains(known, F.col("declared")), F.col("declared")).otherwise("")
    rows = rows.select(
        "key", declared.alias("declared"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("suffix", "host")), "logs"
    )
    rows = stored(rows.withColumn("shares", _shares(F.col("logs"))), "language")

    held = rows.select("declared", "suffix", "host", F.posexplode("shares").alias("nth", "share"))
    summed = stored(
        held.where(F.col("share") > LEAST_SHARE).groupBy("declared", "suffix", "host", "nth").agg(F.sum("share").alias("n")),
        "language",
    )

    def listed(*by: str) -> DataFrame:
        """A list of the languages' sums per group."""
        pairs = summed.groupBy(*by, "nth").agg(F.sum("n").alias("n")).groupBy(*by).agg(
            F.map_from_entries(F.collect_list(F.struct("nth", "n"))).alias("found")
        )
        places = F.sequence(F.lit(0), F.lit(count - 1))
        return pairs.select(*by, F.transform(places, lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0.0))).alias("n"))

    # How often each language declares what, from at most one row per known language.
    trust = {r["declared"]: np.array(r["n"]) for r in listed("declared").collect()}
    whole = sum(trust.values(), np.zeros(count)) + 1e-9
    everywhere = F.lit(np.maximum(whole / whole.sum(), FLOOR).tolist())
    told = spark.createDataFrame(
        [(d, np.log((n + 0.5) / (whole + 0.5 * count + 0.5)).tolist()) for d, n in trust.items()], "declared string, told array<double>"
    )

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda t, y: t + y)

    parent = F.zip_with("n", everywhere, lambda n, e: (n + SMOOTHING * e) / (total(F.col("n")) + SMOOTHING))
    parents = stored(listed("suffix").select("suffix", parent.alias("parent")), "language")
    hosts = stored(listed("suffix", "host").join(parents, "suffix").withColumn("rows", total(F.col("n"))), "language")

    own = F.zip_with("n", "shares", lambda n, p: F.greatest(n - p, F.lit(0.0)))
    prior = F.zip_with(own, "parent", lambda n, q: F.log((n + SMOOTHING * q) / (F.greatest(F.col("rows") - 1, F.lit(0.0)) + SMOOTHING)))
    evidence = F.zip_with(F.zip_with("logs", "told", lambda x, y: x + y), prior, lambda x, y: x + y)
    scored = rows.join(hosts, ["suffix", "host"]).join(F.broadcast(told), "declared").select("key", "logs", evidence.alias("evidence"))

    def best(logs: str) -> Column:
        return F.element_at(known, F.array_position(logs, F.array_max(logs)).cast("int"))

    return scored.select(
        "key", best("evidence").alias("language"), F.array_max(_shares(F.col("evidence"))).alias("confidence"),
        best("logs").alias("text_language"),
    )


def page_evidence(pages: DataFrame, model: LetterModel) -> DataFrame:
    """Evidence for web pages (page_id, url, html): the html tag's language, address suffix and host."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1))
    html = F.coalesce("html", F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]{2,3})""", 1))
    return pages.select(
        F.col("page_id").alias("key"), declared.alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"),
        text_evidence("html", model, markup=True).alias("logs"),
    )


def in_known_language(docs: DataFrame, model: LetterModel, host: str = "source") -> DataFrame:
    """Drop documents in none of the known languages, by text, declared ``lang`` and ``host`` together.

    A document without letters is judged by the other two. Only the ids of
    dropped documents are joined, so texts stay where they are.
    """
    mark = F.xxhash64("doc_id", "text")
    evidence = docs.select(
        F.struct("doc_id", mark.alias("mark")).alias("key"), language_code("lang").alias("declared"),
        F.lit("").alias("suffix"), F.col(host).cast("string").alias("host"), text_evidence("text", model).alias("logs"),
    )
    unknown = fused(evidence, model).where(F.col("language") == UNKNOWN).select("key.*").distinct()
    unknown = stored(unknown.toDF("unknown_id", "unknown_mark"), "language")
    same = docs["doc_id"].eqNullSafe(unknown["unknown_id"]) & (mark == unknown["unknown_mark"])
    return docs.join(unknown, same, "left_anti")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, with a letter model fitted on the labelled documents."""
    model = letter_model(read_table(spark, root, "documents"))
    return fused(page_evidence(read_table(spark, root, "pages"), model), model).withColumnRenamed("key", "page_id")
