"""Bounded, repeatable samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, use: Column | None = None) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of doc_id.

    ``use`` says which rows of ``labels`` may be learned from.  Null labels, and labels of
    unknown documents, are left out.  Only the chosen ids are broadcast.
    """
    known = labels.where(F.col(label).isNotNull() if use is None else F.col(label).isNotNull() & use)
    chosen = (
        known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
