"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def label_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` documents of each label, spread over all of them, as (doc_id, label).

    Takes the smallest doc_id of each of ``per_label`` hash buckets, so equal
    input gives an equal sample and no label is sorted or collected as a whole.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(per_label))
    rows = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    return rows.groupBy(F.col(label).alias("label"), bucket.alias("bucket")).agg(F.min("doc_id").alias("doc_id")).drop("bucket")


def sample_texts(docs: DataFrame, labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """The whole text of each document of a ``label_sample``, as (label, text).

    Rows that repeat a doc_id count as one document, with the smallest of
    their texts, so no more rows come out than were sampled.
    """
    sample = F.broadcast(label_sample(labelled, label, per_label))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").where("text is not null")
    return rows.groupBy("label", "doc_id").agg(F.min("text").alias("text")).select("label", "text")
