"""Jobs over the labelled history: feature selection, validity and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.features import assemble_feature_array, drop_invalid_feature_rows as _drop_invalid
from cardwatch.functions.features import feature_columns
from cardwatch.operators import history as H
from cardwatch.schema import FEATURES, TRANSACTION_FIELDS
from cardwatch.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_history")


def _nan(f: str) -> str:
    # NaN and infinity tested on the text form: DuckDB can fold isnan() from
    # Parquet statistics that do not record NaN.
    return f"\"{f}\"::VARCHAR IN ('nan', '-nan')"


def _inf(f: str) -> str:
    return f"\"{f}\"::VARCHAR IN ('inf', '-inf')"


def _finite(f: str) -> str:
    return f'"{f}" IS NOT NULL AND NOT {_nan(f)} AND NOT {_inf(f)}'


_USABLE_SQL = " AND ".join(f'"{f}" IS NOT NULL AND NOT {_nan(f)}' for f in FEATURES)


def select_feature_columns(spark: SparkSession, data_dir: str, prefix: str = "V") -> DataFrame:
    """The model's feature columns by name prefix, in table order, with 1-based positions.

    Only the table's schema is read; the result is a small table built
    from the column list.
    """
    names = feature_columns(_history(spark, data_dir), prefix)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, name string")


DROP_INVALID_FEATURE_ROWS_SQL = f"SELECT * FROM txn_history WHERE {_USABLE_SQL}"


def drop_invalid_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose features the model can use (no null or NaN feature), repeats kept."""
    return _drop_invalid(_history(spark, data_dir)).select(*TRANSACTION_FIELDS)


ASSEMBLE_FEATURE_VECTORS_SQL = (
    'SELECT "Time", "Amount", "Class", ['
    + ", ".join(f'"{f}"' for f in FEATURES)
    + f"]::DOUBLE[] AS features FROM txn_history WHERE {_USABLE_SQL}"
)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows with the 28 features packed, unscaled and in order, into one array."""
    return assemble_feature_array(_history(spark, data_dir))


DUPLICATE_HISTORY_ROWS_SQL = (
    "WITH g AS (SELECT count(*) AS c FROM txn_history GROUP BY ALL_COLS) "
    "SELECT coalesce(sum(c), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, "
    "coalesce(sum(c - 1), 0)::BIGINT AS repeated_rows, count(*) FILTER (WHERE c > 1)::BIGINT AS groups FROM g"
).replace("ALL_COLS", ", ".join(f'"{c}"' for c in TRANSACTION_FIELDS))


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in the history: rows, distinct rows, repeats and repeated groups."""
    return H.duplicate_rows(_history(spark, data_dir))


FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "{f}" IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE {_nan(f)})::BIGINT AS nans, count(*) FILTER (WHERE {_inf(f)})::BIGINT AS infinities,
  count(*) FILTER (WHERE {_finite(f)})::BIGINT AS finite,
  avg("{f}") FILTER (WHERE {_finite(f)}) AS mean, stddev_samp("{f}") FILTER (WHERE {_finite(f)}) AS stddev,
  min("{f}") FILTER (WHERE {_finite(f)}) AS min, max("{f}") FILTER (WHERE {_finite(f)}) AS max FROM txn_history"""
    for f in FEATURES
)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and infinite counts per feature, and the spread of its finite values."""
    return H.feature_profile(_history(spark, data_dir))


TRAINING_LABEL_BALANCE_SQL = f"""
SELECT "Class", count(*)::BIGINT AS rows, count(*) FILTER (WHERE {_USABLE_SQL})::BIGINT AS usable_rows
FROM txn_history GROUP BY 1"""


def training_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per class, all rows and those the model can use."""
    return H.label_balance(_history(spark, data_dir))


AMOUNT_BY_CLASS_SQL = """
SELECT "Class", count(*)::BIGINT AS rows, avg("Amount") AS avg_amount, max("Amount") AS max_amount,
       count(*) FILTER (WHERE "Amount" = 0)::BIGINT AS zero_amount, count(*) FILTER (WHERE "Amount" = 1)::BIGINT AS one_amount
FROM txn_history WHERE "Amount" IS NOT NULL GROUP BY 1"""


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amounts of fraud against genuine history rows."""
    return H.amount_by_class(_history(spark, data_dir))


FEATURE_ROC_AUC_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH v AS (SELECT "{f}" AS s, "Class" AS y FROM txn_history
          WHERE "{f}" IS NOT NULL AND NOT {_nan(f)} AND "Class" IS NOT NULL),
      g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM v GROUP BY s),
      c AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
      SELECT '{f}' AS name, (sum(p) + sum(n))::BIGINT AS rows, sum(p)::BIGINT AS positives,
             CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END::DOUBLE AS auc FROM c)"""
    for f in FEATURES
)


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each single feature against the label (below 0.5 when lower for fraud)."""
    return H.feature_auc(_history(spark, data_dir))


def feature_roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Per-feature ROC AUC estimated from at most ``bins`` quantile bins: a cheap screen."""
    return H.feature_auc_binned(_history(spark, data_dir), bins=bins)


def random_train_test_split(spark: SparkSession, data_dir: str, weights=(0.7, 0.3), seed: int = 1) -> DataFrame:
    """Every history row, invalid ones included, once with ``is_train`` (70/30, seed 1)."""
    return H.train_test_split(_history(spark, data_dir).select(*TRANSACTION_FIELDS), weights, seed)
