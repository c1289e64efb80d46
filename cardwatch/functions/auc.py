"""Area under the ROC curve, exact and binned, as distributed aggregations.

The exact area counts, over every (positive, negative) pair, a win when the
positive scores higher and half a win on a tie:

    AUC = sum over scores v of pos(v) * (neg_below(v) + neg(v) / 2) / (P * N)

``neg_below`` is a prefix sum over the sorted scores.  A single ordered
window would move every score of a group into one task, so the prefix sum
is split in two levels: scores are cut into blocks by a monotone map of the
score (so every score of a block lies above every score of earlier blocks),
the running sum inside a block is a window partitioned by block, and the
offset of each block comes from a small table of per-block totals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS = 4096


def _block(score: str, center, scale, blocks: int):
    # atan is semi-monotone in Java and every other step rounds monotonically,
    # so a larger score never gets a smaller block; +-infinity land in the end blocks.
    return F.floor(
        F.lit(float(blocks)) * (F.atan((F.col(score) - center) / scale) / F.lit(math.pi) + F.lit(0.5))
    ).cast("int")


def exact_auc(
    df: DataFrame,
    score: str,
    label: str,
    by: list[str] | tuple = (),
    blocks: int = _BLOCKS,
) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label``, per ``by`` group.

    Rows with a null or NaN score, or a label other than 0 or 1, are left
    out.  Returns ``by`` columns plus ``rows``, ``positives`` and ``auc``
    (null when a class is absent).
    """
    g = list(by)
    base = df.select(*g, F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y")).where(
        F.col("_s").isNotNull() & ~F.isnan("_s") & F.col("_y").isin(0.0, 1.0)
    )
    # Centre and spread of the finite scores set the block map; a cheap
    # algebraic aggregate whose result has one row per group.
    finite = F.when(F.abs(F.col("_s")) < F.lit(float("inf")), F.col("_s"))
    stats = base.groupBy(*g).agg(F.avg(finite).alias("_c"), F.stddev_pop(finite).alias("_sd"))
    if g:
        keyed = base.join(F.broadcast(stats), g)  # one row per feature
        center = F.coalesce(F.col("_c"), F.lit(0.0))
        scale = F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0))
    else:
        # Without groups the statistics are one row: bring the two numbers
        # to the driver instead of joining.
        row = stats.first()
        c = row["_c"] if row is not None and row["_c"] is not None else 0.0
        sd = row["_sd"] if row is not None and row["_sd"] else 1.0
        keyed, center, scale = base, F.lit(float(c)), F.lit(float(sd))
    keyed = keyed.withColumn("_b", _block("_s", center, scale, blocks))

    counts = keyed.groupBy(*g, "_b", "_s").agg(
        F.sum(F.col("_y")).alias("_p"), F.sum(F.lit(1.0) - F.col("_y")).alias("_n")
    )
    within = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_nb", F.coalesce(F.sum("_n").over(within), F.lit(0.0)))
    per_block = counts.groupBy(*g, "_b").agg(
        F.sum(F.col("_p") * (F.col("_nb") + F.col("_n") / 2)).alias("_part"),
        F.sum("_p").alias("_pb"),
        F.sum("_n").alias("_nbk"),
    )
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_off", F.coalesce(F.sum("_nbk").over(earlier), F.lit(0.0)))
    res = per_block.groupBy(*g).agg(
        F.sum(F.col("_part") + F.col("_off") * F.col("_pb")).alias("_num"),
        F.sum("_pb").alias("_P"),
        F.sum("_nbk").alias("_N"),
    )
    return res.select(
        *g,
        (F.col("_P") + F.col("_N")).cast("long").alias("rows"),
        F.col("_P").cast("long").alias("positives"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )


def auc_from_bins(bins: DataFrame, bin_col: str, by: list[str] | tuple = ()) -> DataFrame:
    """ROC AUC from per-bin positive and negative counts (``_p``, ``_n``), ties within a bin half.

    ``bins`` has at most a few thousand rows per group, so the ordered
    window per group is small.
    """
    g = list(by)
    earlier = Window.partitionBy(*g).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    b = bins.withColumn("_nb", F.coalesce(F.sum("_n").over(earlier), F.lit(0.0)))
    res = b.groupBy(*g).agg(
        F.sum(F.col("_p") * (F.col("_nb") + F.col("_n") / 2)).alias("_num"),
        F.sum("_p").alias("_P"),
        F.sum("_n").alias("_N"),
    )
    return res.select(
        *g,
        (F.col("_P") + F.col("_N")).cast("long").alias("rows"),
        F.col("_P").cast("long").alias("positives"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )


def binned_auc(
    df: DataFrame,
    score: str,
    label: str,
    by: list[str] | tuple = (),
    bins: int = 1000,
) -> DataFrame:
    """ROC AUC estimated from at most ``bins`` score bins per group; ``rows`` and ``positives`` exact.

    Bins are equal steps of the same monotone map as the exact form, on a
    robust scale (median and interquartile range from a small
    ``percentile_approx`` sketch), so outliers do not squeeze the bulk of
    the scores into a few bins.  Ties inside a bin count half.
    """
    g = list(by)
    base = df.select(*g, F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y")).where(
        F.col("_s").isNotNull() & ~F.isnan("_s") & F.col("_y").isin(0.0, 1.0)
    )
    finite = F.when(F.abs(F.col("_s")) < F.lit(float("inf")), F.col("_s"))
    stats = base.groupBy(*g).agg(F.percentile_approx(finite, [0.25, 0.5, 0.75], 10000).alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    stats = stats.select(
        *g,
        F.coalesce(F.col("_q")[1], F.lit(0.0)).alias("_c"),
        F.when(iqr > 0, iqr / F.lit(1.349)).otherwise(F.lit(1.0)).alias("_sd"),
    )
    if g:
        keyed = base.join(F.broadcast(stats), g)  # one row per feature
        center, scale = F.col("_c"), F.col("_sd")
    else:
        row = stats.first()
        keyed, center, scale = base, F.lit(float(row["_c"])), F.lit(float(row["_sd"]))
    keyed = keyed.withColumn("_b", _block("_s", center, scale, bins - 1))
    counts = keyed.groupBy(*g, "_b").agg(F.sum("_y").alias("_p"), F.sum(F.lit(1.0) - F.col("_y")).alias("_n"))
    return auc_from_bins(counts, "_b", by=g)


def auc_interval(df: DataFrame, score: str, label: str, share: float = 0.95, resamples: int = 4000, seed: int = 1) -> tuple[float, float] | None:
    """The middle ``share`` of the ROC AUC over random resamples of the rows; None if a class is absent.

    Drawing rows with replacement gives each a random number of copies, close to a
    Poisson number.  The copies of all rows with like scores are then a Poisson number
    too, so rows are counted by score in one pass and only the counts are
    resampled.  ``score`` must lie in [0, 1]; steps of 1/8192 bound the counts.
    """
    y = F.col(label).cast("double")
    step = F.floor(F.col(score) * 8192).alias("step")
    counts = df.where(F.col(score).between(0, 1) & y.isin(0.0, 1.0)).groupBy(step).agg(F.count_if(y == 1.0), F.count_if(y == 0.0))
    table = np.array(sorted(map(tuple, counts.collect())), np.int64).reshape(-1, 3)
    ones, zeros = table[:, 1], table[:, 2]
    if not ones.sum() or not zeros.sum():
        return None

    def area(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        won = ones * (np.cumsum(zeros, axis=-1) - zeros / 2)
        with np.errstate(invalid="ignore"):
            return won.sum(axis=-1) / (ones.sum(axis=-1) * zeros.sum(axis=-1).astype(float))

    rng = np.random.default_rng(seed)
    drawn = [area(rng.poisson(ones, (100, len(ones))), rng.poisson(zeros, (100, len(zeros)))) for _ in range(resamples // 100)]
    low, high = np.nanquantile(np.concatenate(drawn), [(1 - share) / 2, (1 + share) / 2])
    return float(low), float(high)
