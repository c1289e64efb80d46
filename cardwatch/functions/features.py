"""Feature selection and feature validity predicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schema import FEATURES


def feature_columns(df: DataFrame, prefix: str = "V") -> list[str]:
    """Columns whose names start with ``prefix`` (case-sensitive), in table order.

    Names are never sorted, so V10 follows V9.  An empty selection or a
    non-numeric selected column is an error.
    """
    names = [f.name for f in df.schema.fields if f.name.startswith(prefix)]
    if not names:
        raise ValueError(f"no column starts with {prefix!r}")
    bad = [f.name for f in df.schema.fields if f.name in names and not isinstance(f.dataType, T.NumericType)]
    if bad:
        raise ValueError(f"feature columns are not numeric: {bad}")
    return names


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


def usable_features(features: list[str] = FEATURES) -> Column:
    """True when every feature is non-null and not NaN; infinities are allowed.

    This is the rule the scorer applies: the feature assembler skips rows
    with a null or NaN feature.
    """
    return _all([F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in features])


def finite_features(features: list[str] = FEATURES) -> Column:
    """True when every feature is a finite number (the rule for training rows)."""
    inf = float("inf")
    return _all(
        [
            F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) != F.lit(inf)) & (F.col(c) != F.lit(-inf))
            for c in features
        ]
    )


def drop_invalid_feature_rows(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows the model can score: no null or NaN feature (repeats kept)."""
    return df.where(usable_features(features))


def assemble_feature_array(df: DataFrame, features: list[str] = FEATURES, keep=("Time", "Amount", "Class")) -> DataFrame:
    """Usable rows with their features packed, unscaled and in order, into one array."""
    return drop_invalid_feature_rows(df, features).select(
        *keep, F.array(*[F.col(c).cast("double") for c in features]).alias("features")
    )
