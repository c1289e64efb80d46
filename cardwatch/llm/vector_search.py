"""Exact top-k search by inner product: columnar branch-and-bound over blocks of dimensions.

Vectors lie column by column.  Scores add up one block of dimensions after
another; the part still missing is at most the product of what is left of both
vectors' lengths.  Candidates that can't reach the k-th best score any more are
dropped and the rest is packed together before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import written

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
DIMENSIONS = 16
"""Dimensions that are added up between two rounds of dropping."""


def top_candidates(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """For each query the ``k`` candidates of highest inner product: (query id, id, score), ties to the smaller id.

    ``queries`` and ``vectors`` are matrices of whole numbers; a query is never its own candidate.
    """
    order = np.argsort(ids, kind="stable")
    ids, columns = ids[order], np.ascontiguousarray(vectors[order].T)
    width = len(columns)
    cuts = range(0, width, DIMENSIONS)
    left = [np.sqrt((columns[c + DIMENSIONS :].astype(float) ** 2).sum(axis=0)) for c in cuts]
    rest = [np.sqrt((queries[:, c + DIMENSIONS :].astype(float) ** 2).sum(axis=1)) for c in cuts]
    first = queries[:, :DIMENSIONS] @ columns[:DIMENSIONS]
    out = []
    for i, query in enumerate(queries):
        score, alive = first[i], np.flatnonzero(ids != query_ids[i])
        # Full scores of the most promising candidates give a floor for the k-th best.
        guess = score[alive] + left[0][alive] * rest[0][i]
        seeds = alive[np.argpartition(-guess, k - 1)[:k]] if len(alive) > k else alive
        floor = np.sort(query @ columns[:, seeds])[0] if len(alive) > k else -np.inf
        score = score[alive]
        for step, c in enumerate(cuts):
            if step:
                score = score + query[c : c + DIMENSIONS] @ columns[c : c + DIMENSIONS, alive]
            # A little room keeps rounding in the square roots from dropping a tie.
            keep = score + left[step][alive] * rest[step][i] * (1 + 1e-9) + 1e-6 >= floor
            if not keep.all():
                alive, score = alive[keep], score[keep]
        best = np.lexsort((alive, -score))[:k]
        out += [(int(query_ids[i]), int(ids[alive[b]]), int(score[b])) for b in best]
    return out


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component as long; null where the vector or a component is null or not finite."""
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v * scale)))


def top_k(rows: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` best partners of every query row among all other rows: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)`` and scores are exact whole numbers
    up to 2**53.  Vectors that are null, or hold null or non-finite components,
    take no part; shorter ones count as filled up with zeros.  Rows that repeat
    an id count one by one, and none is a partner of a query with its own id.

    Queries and candidates are dealt into blocks of bounded size, and each pair
    of blocks is searched in a task of its own.
    """
    sound = written(
        rows.select(F.col(id_column).cast("long").alias("id"), is_query.alias("is_query"), whole_vectors(rows, vector, scale).alias("x"))
        .where("id is not null and x is not null"),
        "vector_search",
    )
    n, n_queries = sound.agg(F.count("*"), F.count_if("is_query")).first()
    candidate_blocks, query_blocks = -(-n // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda seed, blocks: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int")
    queries = sound.where("is_query").select(own(1, query_blocks).alias("q"), every(candidate_blocks).alias("c"), "id", "x")
    candidates = sound.select(every(query_blocks).alias("q"), own(2, candidate_blocks).alias("c"), "id", "x")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            width = max(_width(left), _width(right))
            found = top_candidates(left["id"].to_numpy(), _matrix(left, width), right["id"].to_numpy(), _matrix(right, width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array([r[i] for r in found], pa.int64()) for i in range(3)))))

    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _width(rows: pa.Table) -> int:
    return max((len(x) for x in rows["x"]), default=0)


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    x = rows["x"].combine_chunks()
    sizes = np.diff(x.offsets.to_numpy())
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = x.flatten().to_numpy()
    return out
