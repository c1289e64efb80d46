"""History jobs against their reference SQL, and checks for the jobs without one."""

from __future__ import annotations

import math
import os

import pytest

from cardwatch.plans import history_jobs as J
from tests.oracle import assert_same, duck, rows_of_sql

CASES = [
    (J.drop_invalid_feature_rows, J.DROP_INVALID_FEATURE_ROWS_SQL),
    (J.assemble_feature_vectors, J.ASSEMBLE_FEATURE_VECTORS_SQL),
    (J.duplicate_history_rows, J.DUPLICATE_HISTORY_ROWS_SQL),
    (J.feature_profile, J.FEATURE_PROFILE_SQL),
    (J.training_label_balance, J.TRAINING_LABEL_BALANCE_SQL),
    (J.amount_by_class, J.AMOUNT_BY_CLASS_SQL),
    (J.feature_roc_auc, J.FEATURE_ROC_AUC_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, sf, job, sql):
    data_dir = os.path.join(root, sf)
    df = job(spark, data_dir)
    if "features" in df.columns:
        from pyspark.sql import functions as F

        # One column per value, so that the values themselves are compared.
        df = df.select("Time", "Amount", "Class", *(F.get("features", F.lit(i)).alias(f"f{i}") for i in range(28)))
        sql = "SELECT Time, Amount, Class, " + ", ".join(f"features[{i}]" for i in range(1, 29)) + f" FROM ({sql})"
    assert_same(df, duck(data_dir), sql)


def test_feature_columns_in_table_order(spark, root):
    rows = J.select_feature_columns(spark, os.path.join(root, "sf0.001")).collect()
    assert [r.name for r in rows] == [f"V{i}" for i in range(1, 29)]
    assert [r.position for r in rows] == list(range(1, 29))


def test_feature_columns_rejects_empty_and_text(spark):
    from cardwatch.functions.features import feature_columns

    with pytest.raises(ValueError):
        feature_columns(spark.createDataFrame([(1.0,)], "Time double"))
    with pytest.raises(ValueError):
        feature_columns(spark.createDataFrame([(1.0, "x")], "V1 double, Vendor string"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_binned_auc_close_to_exact(spark, root, sf):
    data_dir = os.path.join(root, sf)
    exact = {r[0]: r for r in rows_of_sql(duck(data_dir), J.FEATURE_ROC_AUC_SQL)}
    got = J.feature_roc_auc_binned(spark, data_dir).collect()
    assert len(got) == 28
    for r in got:
        e = exact[r.name]
        assert r.rows == e[1] and r.positives == e[2]
        assert math.isclose(r.auc, e[3], rel_tol=0.005)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_split_covers_every_row_once(spark, root, sf):
    data_dir = os.path.join(root, sf)
    df = J.random_train_test_split(spark, data_dir)
    n = df.count()
    train = df.where("is_train").count()
    assert n == duck(data_dir).execute("SELECT count(*) FROM txn_history").fetchone()[0]
    assert abs(train / n - 0.7) <= 5 * math.sqrt(0.21 / n)
    # Same input and partitioning give the same split.
    again = J.random_train_test_split(spark, data_dir).where("is_train").count()
    assert again == train
