"""The operators applied to the landed corpus tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.llm import (exact_index, host_rules, near_copies, packing, pieces, quality_model, substring_cover,
                           substring_suffix, token_alignment, toxic_passages, vector_search, warc)


def _table(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{landed_dir.rstrip('/')}/{name}.parquet")


def repeated_strings_removed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Bytes of every document left after removing 400-byte strings that occur more than once."""
    return substring_suffix.remove_repeated_strings(_table(spark, landed_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Words of every document left after removing 50-word passages that a document with a smaller id has too."""
    return substring_cover.remove_repeated_passages(_table(spark, landed_dir, "documents"))


def exact_copies(spark: SparkSession, landed_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many copies there are."""
    return exact_index.keep_last_copy(_table(spark, landed_dir, "documents"))


def quality_rules(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rule measures of every document and whether it stays, given how its whole source does."""
    return host_rules.apply_rules(_table(spark, landed_dir, "documents"))


def near_copies_grouped(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The group of near copies of every document, judged on two-word shingles."""
    return near_copies.near_copy_groups(_table(spark, landed_dir, "documents"), shingle_words=2)


def toxicity_scores(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labelled ones."""
    return toxic_passages.score_toxicity(_table(spark, landed_dir, "documents"), _table(spark, landed_dir, "labels"))


def quality_scores(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How likely every document is good text, learnt from the labelled ones."""
    return quality_model.score_quality(_table(spark, landed_dir, "documents"), _table(spark, landed_dir, "labels"))


def pages_archived(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every page written to WARC archives, equal payloads once, and read back."""
    return warc.archive_pages(_table(spark, landed_dir, "pages"))


def packed_sequences(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The training sequence that every part of every document goes to."""
    return packing.pack_documents(_table(spark, landed_dir, "documents"))


def piece_segmentations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The five best segmentations of every document into pieces of the vocabulary in ``TOKENIZER_DIR``.

    The best one is decoded again, and the digest of its text returned.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(_table(spark, landed_dir, "documents"), model_file, with_digest=True)


def nearest_vectors(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten vectors most like every hundredth one, by exact integer inner product."""
    return vector_search.nearest_by_inner_product(_table(spark, landed_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def tokenizers_aligned(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How two public vocabularies of ``TOKENIZER_DIR`` line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        _table(spark, landed_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))[0]


def toxic_passage_spans(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Byte ranges of the toxic passages of every document, to review them or cut them out."""
    return toxic_passages.toxic_spans(_table(spark, landed_dir, "documents"), _table(spark, landed_dir, "labels"))
