"""Exact top-k search by inner product, reading sorted lists without random access.

Each cell of candidates keeps one list a dimension, sorted by component. For a
query, the lists are read from the end that scores best, all down to the same
contribution. A candidate with ``u`` components still unread then scores
between ``seen + u * lowest`` and ``seen + u * frontier``. Reading stops once
candidates never met can't qualify and few others still can; only those few
get their final scores. The k-th best score found so far carries over to the
next block, so later blocks are left early.

Spark cuts candidates and queries into cells of bounded size by a hash of
their ids and pairs every query cell with every candidate cell, so neither
side has to fit in one task or a broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.scratch import Scratch

CANDIDATES = 16_384
QUERIES = 4_096
BLOCK = 4_096
#: Shares of a block's list entries after which the bounds are looked at again.
DEPTHS = (0.3, 0.5, 0.7, 0.85)
#: Largest scaled component: scores of a few hundred dimensions then fit in 64 bits.
LARGEST = 2**27


class _Lists:
    """The sorted lists of one block of candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(vectors.T, self.order, 1).astype(np.float64)

    def contenders(self, query: np.ndarray, own: np.ndarray, k: int, known: float) -> np.ndarray:
        """Candidates that may be among the ``k`` best, given the k-th best score ``known`` elsewhere."""
        size, n_lists = len(self.ids), len(query)
        if size <= 4 * k or not query.any():
            return np.flatnonzero(~own)
        weights = query.astype(np.float64)
        ends = np.stack([self.values[:, 0] * weights, self.values[:, -1] * weights])
        lowest, slack = ends.min(), 1e-9 * np.abs(ends).max() * n_lists
        # contributions met at even steps of each list tell how far down a share of all entries reaches
        probe = np.sort((self.values[:, ::max(1, size // 64)] * weights[:, None]).ravel())
        begin = np.where(weights > 0, size, 0)
        seen, n_seen = np.zeros(size), np.zeros(size)
        for depth in DEPTHS:
            frontier = probe[int(len(probe) * (1 - depth))]
            rows, gains = [], []
            for d in np.flatnonzero(weights):
                if weights[d] > 0:
                    stop = int(np.searchsorted(self.values[d], frontier / weights[d]))
                    part = slice(min(stop, begin[d]), begin[d])
                else:
                    stop = int(np.searchsorted(self.values[d], frontier / weights[d], "right"))
                    part = slice(begin[d], max(stop, begin[d]))
                begin[d] = part.start if weights[d] > 0 else part.stop
                rows.append(self.order[d, part])
                gains.append(self.values[d, part] * weights[d])
            rows = np.concatenate(rows)
            seen += np.bincount(rows, np.concatenate(gains), size)
            n_seen += np.bincount(rows, minlength=size)
            unread = np.count_nonzero(weights) - n_seen
            least = np.where(own, -np.inf, seen + unread * min(lowest, 0.0))
            bound = max(known, np.partition(least, size - k)[size - k]) - slack
            able = ~own & (seen + unread * frontier >= bound)
            if np.count_nonzero(able) <= max(4 * k, size // 16):
                break
        return np.flatnonzero(able)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """List rows as a matrix; shorter rows end in zeros."""
    flat, row = at.list_column(column.combine_chunks())
    sizes = np.bincount(row, minlength=len(column))
    out = np.zeros((len(column), width), np.int64)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat.to_numpy(zero_copy_only=False)
    return out


def _search_cell(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of a cell for each of its queries."""
    asks = table.column("is_query").to_numpy()
    ids = table.column("id").to_numpy()
    width = max(1, int(pa.compute.max(pa.compute.list_value_length(table.column("vector"))).as_py() or 0))
    vectors = _matrix(table.column("vector"), width)
    rows = np.flatnonzero(~asks)
    blocks = [_Lists(ids[rows[i:i + BLOCK]], vectors[rows[i:i + BLOCK]]) for i in range(0, len(rows), BLOCK)]
    out = []
    for q in np.flatnonzero(asks):
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for block in blocks:
            known = float(best[k - 1]) if len(best) >= k else -np.inf
            able = block.contenders(vectors[q], block.ids == ids[q], k, known)
            best_ids = np.concatenate([best_ids, block.ids[able]])
            best = np.concatenate([best, block.vectors[able] @ vectors[q]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        out.append((np.full(len(best), ids[q]), best_ids, best))
    columns = [np.concatenate(c) if out else np.empty(0, np.int64) for c in zip(*out)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                             id_col: str = "vec_id", vector_col: str = "embedding", candidates: int = CANDIDATES,
                             queries: int = QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` picks, never the row itself.

    Components become the integers ``floor(scale * x)``, so scores are exact.
    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the
    smaller id, fewer rows where fewer candidates exist. Rows with a null id,
    a null vector, a null or non-finite component, or one of ``LARGEST`` or
    more after scaling take no part. Of rows that repeat an id, the one with
    the greatest vector counts. Vectors of different lengths are compared as
    if the shorter ended in zeros. Other columns are ignored. An empty table
    gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession)
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = (vectors.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), scaled.alias("scaled"), is_query.alias("is_query"))
            .where(usable)
            .select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"),
                    F.coalesce("is_query", F.lit(False)).alias("is_query"))
            .groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")))
    rows = scratch.write(rows, "scaled")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    cells, query_cells = max(1, -(-n // candidates)), max(1, -(-n_queries // queries))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    pairs = (rows.select("id", "vector", F.lit(False).alias("is_query"), own(cells).alias("cell"),
                         every(query_cells).alias("query_cell"))
             .unionByName(rows.where("is_query").select("id", "vector", "is_query", every(cells).alias("cell"),
                                                        own(query_cells).alias("query_cell"))))
    found = pairs.groupBy("cell", "query_cell").applyInArrow(
        lambda t: _search_cell(t, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
