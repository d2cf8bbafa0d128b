"""Labelled documents to fit a classifier on: a bounded, even sample that leaves a fold out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier is fitted on, at most. All documents are scored.
TRAINING_ROWS = 20_000


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the checksum of its id as text; a null id doesn't."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                  limit: int = TRAINING_ROWS) -> DataFrame:
    """``id, text, label`` of up to ``limit`` labelled documents outside the held-out fold.

    Rows are taken in the order of a hash of their id, so the sample is even
    and the same in every run. Only ids and labels of the sample are broadcast.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~in_fold("doc_id", folds, fold))
              .select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(limit))
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")
