"""From raw documents to packed training sequences, one stage after the other.

Every stage reads what the one before it kept. ``run`` writes each stage's
result as Parquet in the session's shared folder and reads it back, so a lost
executor never repeats earlier stages. Once a result is written, the tables it
was made from are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.llm.exact_index import keep_last_copy
from rankfolio.llm.host_rules import apply_rules
from rankfolio.llm.near_copies import near_copy_groups
from rankfolio.llm.packing import pack_documents
from rankfolio.llm.row_numbers import numbered
from rankfolio.llm.substring_suffix import remove_repeated_strings
from rankfolio.scratch import Scratch, released_after


#: A passage of fifty words has about 300 bytes, one of short words 250. It must not be shorter than the strings sought.
REPEATED_BYTES = 250
#: Verdicts go back to documents by this number, since document ids may be missing or repeat.
ROW = "row_in_stage"


def _without(rows: DataFrame, rejected: Callable[[], DataFrame]) -> DataFrame:
    """The rows whose number isn't among the rejected ones.

    Only these numbers are kept of all that was written to find them. Spark
    sends them to the texts if they are few, and shuffles both otherwise.
    """
    keep = Scratch(rows.sparkSession)
    with released_after():
        numbers = keep.write(rejected().select(ROW), "rejected")
    return rows.join(numbers, ROW, "left_anti").drop(ROW)


def _all_but_one(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """Every row but the one of its group that ``chosen``, an aggregate of structs ending in the row's number, picks."""
    members = rows.select(ROW, "doc_id").join(groups, ROW)
    picked = members.groupBy("group").agg(chosen.alias("chosen")).select(F.col("chosen")[ROW].alias(ROW))
    return members.join(picked, ROW, "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    rows = numbered(docs, ROW)
    return _without(rows, lambda: apply_rules(rows, id_col=ROW).where("not kept").select(F.col("doc_id").alias(ROW)))


def exact_copies(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """One row of every group of equal texts: one with the largest id, or without an id if none has one."""
    rows = numbered(docs, ROW)

    def others() -> DataFrame:
        copies = keep_last_copy(rows, id_col=ROW).where("group_size > 1")
        groups = copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
        return _all_but_one(rows, groups, F.max(F.struct("doc_id", ROW)))
    return _without(rows, others)


def near_copies(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """One row of every group of near copies: one with the smallest id, or without an id if none has one."""
    rows = numbered(docs, ROW)

    def others() -> DataFrame:
        groups = near_copy_groups(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
        return _all_but_one(rows, groups, F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", ROW)))
    return _without(rows, others)


def repeated_strings(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """Documents without the long strings that occur more than once; a document with no word left goes."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_strings(docs, REPEATED_BYTES, with_text=True, carried=others).withColumnRenamed("kept_text", "text")
    return (cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """The training sequence of every part of every document left."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated strings", repeated_strings),
    ("packing", packed),
]


def run(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a landed folder."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{landed_dir.rstrip('/')}/documents.parquet")
    before = None
    for name, stage in STAGES:
        with released_after():
            docs = scratch.write(stage(spark, docs, landed_dir), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
