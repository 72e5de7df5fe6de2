"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """The texts of about ``size`` documents of each label, or of all if it has fewer.

    ``labels`` has doc_id and a column ``label``. Documents are chosen by the
    hash of their id, the same ones every time, so the sample is spread over the
    whole table and a rare label gives as many as a common one.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    shares = known.groupBy("label").agg((F.lit(float(size)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.join(F.broadcast(shares), "label").where(place < F.col("share")).select("doc_id", "label")
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
