"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.bpe import vocabulary_path
from windlass.llm.language import in_known_language, letter_model
from windlass.llm.minhash import near_duplicates
from windlass.llm.packing import packed
from windlass.llm.secrets import masked
from windlass.llm.stored import stored
from windlass.llm.toxicity import severity, severity_model
from windlass.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of severity grade 1 or more."""
    model = severity_model(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return docs.where(~severity("text", model)["toxic"])


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text none of the labelled languages explains."""
    return in_known_language(docs, letter_model(read_table(spark, root, "documents")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    surplus = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(surplus, docs["doc_id"] == surplus["doc_id"], "left_anti")


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials that look live; widely copied examples stay."""
    return masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 2048 tokens."""
    return packed(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
