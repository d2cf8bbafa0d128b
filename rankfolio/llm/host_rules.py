"""Quality rules for documents, with a verdict on each host learnt from all of its documents.

Rule measures are taken from whole texts with built-in functions. Failures are
then counted by host. A host with few documents says little about itself, so
its failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to them. The host's verdict goes back to its documents: a host that
fails most of the time loses all of them, and one that fails often loses those
that break a rule themselves. A document of a sound host is dropped only for
failing the base rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.scratch import Scratch

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class RuleLimits:
    """Limits of the rules; shares are of words, or of lines for repeated lines."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbol_share: float = 0.1
    max_duplicate_line_share: float = 0.3
    min_word_chars: float = 2.0
    max_word_chars: float = 15.0
    doubtful_host_rate: float = 0.4
    rejected_host_rate: float = 0.8


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row: ``doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    triples = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    counted = split.select(
        "doc_id", "host", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        triples.alias("triples"))
    return counted.withColumn("n_repeat_words", _words_in_repeats("triples")).drop("triples")


def _words_in_repeats(triples: str) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Sorting windows with their positions puts equal ones side by side. Each
    repeated window then adds the words up to the next repeated one, three at
    most. Texts whose windows all differ skip the sort.
    """
    placed = F.array_sort(F.transform(triples, lambda t, i: F.struct(t.alias("t"), i.alias("i"))))

    def repeated(windows: Column) -> Column:
        return F.array_sort(F.transform(F.filter(
            windows, lambda w, j: F.coalesce(F.get(windows, j - 1)["t"] == w["t"], F.lit(False))
            | F.coalesce(F.get(windows, j + 1)["t"] == w["t"], F.lit(False))), lambda w: w["i"]))

    def total(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))),
                           F.lit(0).cast("long"), lambda a, b: a + b)

    # one-element arrays bind a value to a name, so that it is computed once and not for every element
    positions = F.transform(F.array(placed), repeated)
    found = F.get(F.transform(positions, total), 0)
    return F.when(F.size(F.array_distinct(triples)) == F.size(triples), F.lit(0).cast("long")).otherwise(found)


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: ``n, failures`` and the failure rate after shrinking by a beta prior fitted to all hosts.

    ``judged`` has the columns ``host`` and ``failed``. The prior matches the
    mean and variance of the hosts' rates; if hosts do not differ, it is as
    strong as one document.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    m, v = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    m = m or 0.0
    strength = max(1.0, m * (1 - m) / v - 1) if v else 1.0
    return hosts.withColumn("rate", (F.col("failures") + F.lit(m * strength)) / (F.col("n") + F.lit(strength)))


def apply_rules(docs: DataFrame, limits: RuleLimits = RuleLimits(), id_col: str = "doc_id", text_col: str = "text",
                host_col: str = "source") -> DataFrame:
    """Measures, base verdict and final verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rate``, one row per input row. A
    null text has no words and fails. Documents without a host are one host.
    Rows that repeat an id are judged one by one. Other columns are ignored.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    words = F.col("n_words")
    base = (words < limits.min_words) | (100 * F.col("n_repeat_words") > 100 * limits.max_repeat_share * words)
    broken = (base | (F.col("n_symbols") > limits.max_symbol_share * words)
              | (F.col("n_dup_lines") > limits.max_duplicate_line_share * F.col("n_lines"))
              | ~(F.col("word_chars") / F.greatest(words, F.lit(1))).between(limits.min_word_chars, limits.max_word_chars))
    judged = scratch.write(measures(docs, id_col, text_col, host_col)
                           .withColumns({"base_failed": base, "failed": broken}), "judged")
    rates = host_rates(judged).select(F.col("host").alias("rated"), F.col("rate").alias("host_rate"))
    sound = ((F.col("host_rate") < limits.rejected_host_rate)
             & ~(F.col("failed") & (F.col("host_rate") >= limits.doubtful_host_rate)))
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & sound).alias("kept"), "host_rate"))
