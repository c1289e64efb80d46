"""Profiles of the labelled transaction history, computed before training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.auc import binned_auc, exact_auc
from cardwatch.functions.features import usable_features
from cardwatch.schema import FEATURES, TRANSACTION_FIELDS

_INF = float("inf")


def long_features(df: DataFrame, features: list[str] = FEATURES, keep: list[str] = ()) -> DataFrame:
    """One row per (row, feature): ``name`` and ``value``, via ``unpivot``."""
    return df.select(*keep, *features).unpivot(list(keep), list(features), "name", "value")


def duplicate_rows(df: DataFrame, cols: list[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Rows, distinct rows, repeated rows and groups of equal rows (null equals null, NaN equals NaN).

    Grouping treats nulls as equal and normalises NaN, so one aggregate by
    all columns counts the copies of each distinct row.
    """
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_c") > 1).alias("groups"),
    )


def feature_profile(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: rows, nulls, NaNs, infinities, finite values and their mean, sample stddev, min, max."""
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(_INF))
    fv = F.when(finite, v)
    prof = long_features(df, features).groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.count_if(F.abs(v) == F.lit(_INF)).alias("infinities"),
        F.count_if(finite).alias("finite"),
        F.avg(fv).alias("mean"),
        F.stddev_samp(fv).alias("stddev"),
        F.min(fv).alias("min"),
        F.max(fv).alias("max"),
    )
    return prof


def label_balance(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows per Class value (null included), and those whose features the model can use."""
    return df.groupBy("Class").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(usable_features(features)).alias("usable_rows")
    )


def amount_by_class(df: DataFrame) -> DataFrame:
    """Amount statistics per Class value over rows with an amount."""
    a = F.col("Amount")
    return df.where(a.isNotNull()).groupBy("Class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(a).alias("avg_amount"),
        F.max(a).alias("max_amount"),
        F.count_if(a == 0.0).alias("zero_amount"),
        F.count_if(a == 1.0).alias("one_amount"),
    )


def feature_auc(df: DataFrame, features: list[str] = FEATURES, label: str = "Class") -> DataFrame:
    """Exact ROC AUC of each single feature against the label, ties counted half."""
    long = long_features(df.where(F.col(label).isNotNull()), features, [label])
    return exact_auc(long, "value", label, by=["name"])


def feature_auc_binned(
    df: DataFrame, features: list[str] = FEATURES, label: str = "Class", bins: int = 1000
) -> DataFrame:
    """ROC AUC of each feature estimated from at most ``bins`` bins per feature.

    One small sketch per feature (median and interquartile range) sets a
    robust scale, each value falls in one of ``bins`` equal steps of a
    monotone map of that scale, and the AUC is read off per-bin counts
    with ties inside a bin counted half.  ``rows`` and ``positives`` stay
    exact.  All features run in one job over the unpivoted rows.
    """
    long = long_features(df.where(F.col(label).isNotNull()), features, [label])
    return binned_auc(long, "value", label, by=["name"], bins=bins)


def train_test_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 1, key: str | None = None) -> DataFrame:
    """Every row once with ``is_train``, from one seeded uniform draw per row.

    ``rand(seed)`` is seeded per partition, so the same input and
    partitioning give the same split; unlike two ``randomSplit`` samples,
    the rows are read once and each lands on exactly one side.  With
    ``key`` the draw is a hash of that column and the seed instead, so a
    row keeps its side whatever the partitioning.
    """
    share = weights[0] / float(sum(weights))
    if key is None:
        draw = F.rand(seed)
    else:
        draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.withColumn("is_train", draw < F.lit(share))
