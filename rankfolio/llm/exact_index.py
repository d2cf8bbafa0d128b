"""Exact de-duplication over an extendible-hash index kept on shared files.

Texts are equal when they match byte for byte after lower-casing A to Z. The
index holds one entry per document: the 64-bit hash of its text, its id and
its digest, never the text. A directory maps the leading bits of a hash to a
bucket; where a bucket would hold more than its capacity, the directory
doubles and the bucket splits, so buckets stay of even size whatever the
hashes. Only texts whose hash has several entries are read again and compared
by their bytes. Each bucket has one owner task. It gets the bucket's entries
and the compared texts of its key range, and follows the chains under each
hash to tell every entry which document stays.

Everything is DataFrame code. Copies are counted on the map side before any
shuffle, and entries of very common texts are settled where they lie, so one
text that fills a third of the table burdens no task.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.scratch import Scratch

#: Hashes a bucket holds before it splits: the least, and more once that would make over ``MOST_BUCKETS``.
BUCKET_HASHES, MOST_BUCKETS = 1000, 2**15
MAX_DEPTH = 18
#: A text with more than this share of all rows is common. Fewer than 10,000 texts can be.
COMMON_SHARE = 1 / 10_000
#: Tasks that compare the copies of a common text before they are put together.
COMMON_TASKS = 64

_BLOOM = "spark.sql.optimizer.runtime.bloomFilter."
#: A filter of 4 MB for any number of keys. Past 4 million keys it lets more texts through, and the join still decides.
PREFILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    _BLOOM + "applicationSideScanSizeThreshold": "0",
    _BLOOM + "creationSideThreshold": str(2**62),
    _BLOOM + "expectedNumItems": "4000000",
    _BLOOM + "numBits": str(2**25),
}


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and other characters untouched; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def directory_bits(hashes: int, capacity: int) -> int:
    """Leading hash bits the directory looks at: enough for even buckets, and two more for uneven ones."""
    return min(MAX_DEPTH, (hashes // capacity).bit_length() + 2)


def plan_directory(hashes: DataFrame, bits: int, capacity: int) -> DataFrame:
    """The directory of an extendible hash: ``slot`` (leading hash bits) to ``bucket`` and its ``depth``.

    ``hashes`` has each ``key`` once. A bucket covers all slots that share its
    first ``depth`` bits. It splits while it holds more than ``capacity``
    hashes, to ``bits`` at most.
    """
    slots = hashes.groupBy(_slot("key", bits).alias("slot")).agg(F.count("*").alias("n"))
    first = F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
    levels = (slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
              .withColumn("prefix", first))
    fitting = (levels.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
               .where((F.col("held") <= capacity) | (F.col("depth") == bits)).select("depth", "prefix"))
    return (levels.join(fitting, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth"))
            .select("slot", "depth", (first * (MAX_DEPTH + 1) + F.col("depth")).alias("bucket")))


def _slot(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


@contextmanager
def _prefiltered_joins(spark: SparkSession) -> Iterator[None]:
    """Joins run inside test their larger side against a Bloom filter of the other's keys before moving it."""
    before = {name: spark.conf.get(name, None) for name in PREFILTER}
    for name, value in PREFILTER.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def keep_last_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int | None = None, hash_text: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row, which document of its group of equal texts stays: the one with the largest id.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row. Null and empty texts are equal. Rows that repeat an id each
    count in ``group_size`` and are all kept if their id is; a null id is
    smaller than any other, and kept only if its whole group has null ids.
    Other columns are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    keyed = texts.select("id", "body", hash_text(F.col("body")).cast("long").alias("key"))

    entries = scratch.write(keyed.select("id", "key", F.sha2("body", 256).alias("digest")), "entries")
    hashes = scratch.write(entries.groupBy("key").agg(F.count("*").alias("n")), "hashes")
    held = hashes.count()
    capacity = capacity or max(BUCKET_HASHES, held // MOST_BUCKETS)
    bits = directory_bits(held, capacity)
    directory = scratch.write(plan_directory(hashes, bits, capacity).select("slot", "bucket"), "directory")

    many = entries.count() * COMMON_SHARE
    parts = F.when(F.col("n") > many, COMMON_TASKS).otherwise(1)
    chained = scratch.write(hashes.where("n > 1").select(
        "key", "n", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")), "chained")
    spread = F.broadcast(hashes.where(F.col("n") > many).select("key", F.lit(COMMON_TASKS).alias("parts")))
    dealt = keyed.join(spread, "key", "left").withColumn(
        "part", F.pmod(F.hash("id"), F.coalesce("parts", F.lit(1))))
    compared = (dealt.join(chained.where("n > 1").select("key", "part"), ["key", "part"], "left_semi")
                .groupBy("key", "body")
                .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                .select("key", F.sha2("body", 256).alias("digest"), "keep_id", "group_size"))
    with _prefiltered_joins(docs.sparkSession):
        compared = scratch.write(compared, "compared")
    is_common = F.col("group_size") > many
    common = F.broadcast(compared.where(is_common))

    def with_owner(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slot", _slot("key", bits)).join(F.broadcast(directory), "slot").drop("slot")

    chain = Window.partitionBy("bucket", "key", "digest")
    owned = (entries.join(common, ["key", "digest"], "left_anti").withColumn("entry", F.lit(True))
             .unionByName(compared.where(~is_common).withColumn("entry", F.lit(False)), allowMissingColumns=True))
    owned = (with_owner(owned).repartition("bucket")
             .withColumns({c: F.max(c).over(chain) for c in ("keep_id", "group_size")}).where("entry"))
    found = ["id", "digest", "keep_id", "group_size"]
    settled = owned.select(found).unionByName(entries.join(common, ["key", "digest"]).select(found))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return settled.select(F.col("id").alias("doc_id"), keep.alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                          F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
