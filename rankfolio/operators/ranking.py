"""Exact cross-sectional ranks and percentile-band membership.

Ranking each period inside one window task would put a whole cross-section
(every asset that period, or every tied value) into a single sort. Instead
the candidates are range-partitioned and sorted on the full key
(period, sort key, tiebreak): Spark samples the key to place partition
bounds, so a hot period or a large block of ties is split over many tasks.
Each row's partition id and position are stamped as it is written to the
checkpoint folder; that position plus a small per-(period, partition)
count table gives its exact rank in the period.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.sinks import lineage_cut

RANK_DECIMALS = 10


def sort_key(value: Column, descending: bool = False) -> Column:
    """Signal rounded to 10 decimals (float noise must not reorder assets), sign folded in.

    ``0.0 - x`` and ``x + 0.0`` also turn -0.0 into 0.0, so zero ties break on the id.
    """
    rounded = F.round(value, RANK_DECIMALS)
    return (F.lit(0.0) - rounded) if descending else (rounded + F.lit(0.0))


def place_and_rank(df: DataFrame, group: str | Sequence[str], key: Column, tiebreak: str, candidate: Column | None = None,
                   partitions: int | None = None, label: str = "ranked") -> tuple[DataFrame, DataFrame]:
    """Write ``df`` range-sorted once; return (every row, ranked candidates).

    Rows where ``candidate`` holds are ranked within their group (0-based,
    ascending ``key``, NULL keys last, ties by ``tiebreak``; ``n`` counts
    the group's candidates). Other rows are written too, after the
    candidates of their group, so one write serves both the full table and
    the ranking. ``group`` is one column or several. (group, tiebreak) must identify a row, which makes the
    order total and the ranks deterministic. Partition id and position are
    stamped while the sorted partitions are written, so a retried task
    reproduces them exactly. The count table has at most one row per
    partition plus one per group, so it is broadcast.
    """
    group = [group] if isinstance(group, str) else list(group)
    flag = F.lit(True) if candidate is None else F.coalesce(candidate, F.lit(False))
    keyed = df.withColumn("_cand", flag).withColumn("_k", F.when(F.col("_cand"), key))
    order = [*[F.col(g).asc() for g in group], F.col("_cand").desc(), F.col("_k").asc_nulls_last(), F.col(tiebreak).asc()]
    ranged = keyed.repartitionByRange(partitions, *order) if partitions else keyed.repartitionByRange(*order)
    stamped = (ranged.sortWithinPartitions(*order)
                     .withColumn("_pid", F.spark_partition_id())
                     .withColumn("_row", F.monotonically_increasing_id()))
    placed = lineage_cut(stamped, label)
    cands = placed.where(F.col("_cand"))
    counts = cands.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_row").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid")
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                    F.lit(0)))
                     .withColumn("n", F.sum("_c").over(Window.partitionBy(*group)))
                     .drop("_c"))
    ranked = cands.join(F.broadcast(offsets), [*group, "_pid"])
    ranked = (ranked.withColumn("rank", F.col("_off") + F.col("_row") - F.col("_first"))
                    .drop("_cand", "_k", "_pid", "_row", "_first", "_off"))
    return placed.drop("_cand", "_k", "_pid", "_row"), ranked


def rank_within(df: DataFrame, group: str, key: Column, tiebreak: str, partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (0-based, ascending ``key``, NULL keys last, ties by ``tiebreak``) and ``n``.

    ``n`` counts every row of the group, NULL keys included. See
    :func:`place_and_rank`.
    """
    return place_and_rank(df, group, key, tiebreak, partitions=partitions)[1]


@dataclass(frozen=True)
class Band:
    """A percentile band; the pair may be given in either order."""

    lo: float
    hi: float

    @staticmethod
    def of(pair: Sequence[float]) -> "Band":
        a, b = float(pair[0]), float(pair[1])
        return Band(min(a, b), max(a, b))


DECILES = tuple((10.0 * i, 10.0 * (i + 1)) for i in range(10))
EXTREME_BANDS = ((0.0, 1.0), (0.0, 5.0), (0.0, 10.0), (90.0, 100.0), (95.0, 100.0), (99.0, 100.0))


def normalise_bands(bands: Iterable[Sequence[float]]) -> list[Band]:
    """Bands as (lo, hi) with lo <= hi, duplicates removed, order kept."""
    out: list[Band] = []
    for pair in bands:
        band = pair if isinstance(pair, Band) else Band.of(pair)
        if band not in out:
            out.append(band)
    return out


def bands_array(bands: Iterable[Sequence[float]]) -> Column:
    """The band list as a literal array of (lo, hi) structs, carried in the plan itself."""
    return F.array(*[F.struct(F.lit(b.lo).alias("lo"), F.lit(b.hi).alias("hi")) for b in normalise_bands(bands)])


def band_edges(lo: Column, hi: Column, n: Column, widen: bool) -> tuple[Column, Column]:
    """First and one-past-last 0-based rank of a band among ``n`` ranked rows.

    Edges are floors of lo*n/100 and hi*n/100. With ``widen`` an empty band
    that starts below n takes the single asset at its start.
    """
    start = F.floor(lo * n / 100)
    end = F.floor(hi * n / 100)
    if widen:
        end = F.when((start == end) & (end < n), start + 1).otherwise(end)
    return start, end


def band_members(ranked: DataFrame, bands: Iterable[Sequence[float]], widen: bool,
                 at_least_one_divisor: bool = False) -> DataFrame:
    """One row per band and ranked row inside it, with its equal weight.

    ``ranked`` carries ``rank`` and ``n``. The band list is a literal array, so
    membership is a filter plus explode per row: no join, and only actual
    memberships are emitted. Weight is 1/(end - start); with
    ``at_least_one_divisor`` the divisor is never below 1.
    """
    def inside(b):
        start, end = band_edges(b["lo"], b["hi"], F.col("n"), widen)
        return (F.col("rank") >= start) & (F.col("rank") < end)

    exploded = ranked.withColumn("_band", F.explode(F.filter(bands_array(bands), inside)))
    lo, hi = F.col("_band.lo"), F.col("_band.hi")
    start, end = band_edges(lo, hi, F.col("n"), widen)
    size = F.greatest(end - start, F.lit(1)) if at_least_one_divisor else (end - start)
    return (exploded.withColumn("lo", lo).withColumn("hi", hi)
                    .withColumn("weight", F.lit(1.0) / size.cast("double"))
                    .drop("_band"))
