"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The fraction is the same for all documents, so a sketch grows with its text.
The union of two sketches is the sketch of both texts together, and the share
of one sketch in another estimates containment however unequal the texts are.
Half of all hashes are retained, in 32 bits each, so that a passage of a few
words still has some of them in common with the long text around it.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.llm.stored import stored
from windlass.sources.tables import read_table

SHINGLE_WORDS = 5
#: One hash in this many is retained.
SCALE = 2
#: Bits of a hash.
BITS = 32
#: Ranges of doc_id per shuffle partition when documents are put in order.
RANGES = 4


def with_sketch(docs: DataFrame, text: str, sketch: str, words: int = SHINGLE_WORDS, scale: int = SCALE) -> DataFrame:
    """Add the sketch of column ``text``: its retained hashes, sorted.

    Words are lower-cased and end at white space. A text with fewer than
    ``words`` words is one shingle. Where no hash falls below the threshold, the
    smallest one stands in, so only a text without words has an empty sketch.
    """
    held = f"{sketch}_words"
    tokens = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    col = F.col(held)

    def shingle(i: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*(F.get(col, i + k) for k in range(words))), 64 - BITS)

    hashes = F.transform(F.sequence(F.lit(0), F.greatest(F.size(col) - words, F.lit(0))), shingle)
    threshold = F.lit((1 << BITS) // scale)
    df = docs.withColumn(held, tokens).withColumn(sketch, F.when(F.size(col) > 0, hashes))
    retained = F.array_sort(F.array_distinct(F.filter(sketch, lambda h: h < threshold)))
    return df.withColumn(
        sketch,
        F.when(F.col(sketch).isNull(), F.array().cast("array<long>"))
        .when(F.exists(sketch, lambda h: h < threshold), retained)
        .otherwise(F.array(F.array_min(sketch))),
    ).drop(held)


def merged(one: Column, other: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts together, from their sketches."""
    both, threshold = F.array_sort(F.array_union(one, other)), F.lit((1 << BITS) // scale)
    below = F.filter(both, lambda h: h < threshold)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of the smaller text's shingles found in the other, 0 to 1.

    Two texts without words are alike; one without words is like no other.
    """
    least = F.least(F.size(one), F.size(other))
    return (
        F.when(F.greatest(F.size(one), F.size(other)) == 0, 1.0)
        .when(least == 0, 0.0)
        .otherwise(F.size(F.array_intersect(one, other)) / least)
    )


def fingerprint(sketch: Column) -> Column:
    """The sketch as text, 8 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")


def with_next(docs: DataFrame, columns: list[str], prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``next_<column>`` from the next row by doc_id; the last row gets the first's.

    ``prepare`` adds the columns that cost work, once for each row.

    Rows are sorted within ranges of doc_id, and each range's last row takes
    the head of the following range, so no task orders the whole table. Rows
    with equal doc_id follow one another by their columns; null comes first.
    """
    spark = docs.sparkSession
    count = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(
        F.percentile_approx("doc_id", [i / count for i in range(1, count)], 100 * count).alias("cuts")
    ).first()["cuts"]
    bounds = F.array(*(F.lit(c) for c in sorted(set(cuts or [])))).cast("array<long>")
    place = F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))))
    ranged = docs.withColumn("range", place)
    row = F.struct("doc_id", *columns)

    first_ids = stored(ranged.groupBy("range").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    first_rows = ranged.join(F.broadcast(first_ids), "range").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    heads = prepare(first_rows.repartition("range")).groupBy("range").agg(F.min(row).alias("head"))
    order = Window.orderBy("range")
    around = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = first_ids.select(
        "range", F.coalesce(F.lead("range").over(order), F.first("range").over(around)).alias("following")
    )
    heads = follows.join(heads.withColumnRenamed("range", "following"), "following").select("range", "head")
    inside = Window.partitionBy("range").orderBy("doc_id", *columns)
    after = prepare(ranged.repartition("range")).withColumn("after", F.lead(row).over(inside))
    following = F.coalesce("after", "head")
    return after.join(heads, "range").select(
        "doc_id", *columns, *(following[c].alias(f"next_{c}") for c in columns)
    )


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint compares with an edited copy's and its neighbour's.

    The edited copy has the second half of its characters replaced by the
    start of the next document. A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, ["text", "sketch"], lambda df: with_sketch(df, "text", "sketch"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half)
    )
    rows = with_sketch(rows.withColumn("edited", edited), "edited", "edited_sketch")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and their edited copies."""
    return edit_likeness(read_table(spark, root, "documents"))
