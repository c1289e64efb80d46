"""Jobs that gather training data, choose a model's settings and test new models before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.auc import exact_auc
from cardwatch.operators import model as Mo
from cardwatch.operators import training as Tr
from cardwatch.operators.messages import decoded_records
from cardwatch.plans.csv_jobs import CLASSIFIED_CTE, load_export
from cardwatch.plans.message_jobs import DECODED_CTE
from cardwatch.plans.model_jobs import saved_model
from cardwatch.schema import FEATURES, TRANSACTION_FIELDS
from cardwatch.session import default_model_path, run_dir
from cardwatch.sources.tables import read_table

HALF_DAYS = [43_200.0, 86_400.0, 129_600.0]
TREES, DEPTHS = (20, 50), (3, 5, 8)

_FIELDS = ", ".join(f'"{c}"' for c in TRANSACTION_FIELDS)
_TRAINABLE = '"Class" IN (0, 1) AND ' + " AND ".join(f'isfinite("{c}")' for c in FEATURES)

# Reference SQL: all distinct trainable transactions with their count in each source.
TRAINING_SET_SQL = (
    "WITH " + DECODED_CTE + "," + CLASSIFIED_CTE + ", exported AS (SELECT "
    + ", ".join(f'vals[{i}]::DOUBLE AS "{c}"' for i, c in enumerate(TRANSACTION_FIELDS, 1))
    + " FROM c WHERE kind = 'data'), kept AS ("
    + " UNION ALL ".join(
        f"SELECT {_FIELDS}, '{name}' AS source FROM {table} WHERE {_TRAINABLE}"
        for name, table in (("history", "txn_history"), ("csv", "exported"), ("message", "out"))
    )
    + f") SELECT {_FIELDS.replace('"Class"', '"Class"::INT')}, "
    + ", ".join(f"count(*) FILTER (source = '{name}') AS {name}_rows" for name in ("history", "csv", "message"))
    + f" FROM kept GROUP BY {_FIELDS}"
)


def build_training_set(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge labelled history, CSV exports and labelled topic records into one table without repeats."""
    sources = {
        "history": read_table(spark, data_dir, "txn_history"),
        "csv": load_export(spark, data_dir),
        "message": decoded_records(read_table(spark, data_dir, "txn_messages")),
    }
    path = table or run_dir(spark, "build_training_set") + "/transactions"
    Tr.merge_sources(sources).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tune_fraud_forest(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Compare forests of different size and depth by cross-validation; the best one is trained on all rows and saved.

    It is saved apart from the current model, which stays as it is.
    """
    rows = Tr.labelled_rows(read_table(spark, data_dir, "txn_history"))
    settings = [(trees, depth) for trees in TREES for depth in DEPTHS]
    forests = [{"numTrees": trees, "maxDepth": depth} for trees, depth in settings]
    areas = Tr.cross_validate(rows, forests, run_dir(spark, "tune_fraud_forest") + "/scored")
    # Of equal areas, the first setting is the smallest.
    best = max((i for i, area in enumerate(areas) if area is not None), key=lambda i: areas[i], default=None)
    if best is not None:
        Mo.save_model(Tr.fit_forest(rows, **forests[best]), model_path or default_model_path(spark, data_dir) + "_tuned")
    table = [(*setting, area, i == best) for i, (setting, area) in enumerate(zip(settings, areas))]
    return spark.createDataFrame(table, "trees int, max_depth int, avg_auc double, best boolean")


def backtest_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on everything before each half-day and test on what came in it; no model is saved."""
    rows = Tr.labelled_rows(read_table(spark, data_dir, "txn_history")).where(F.abs("Time") < float("inf"))
    return Tr.backtest(rows, HALF_DAYS, run_dir(spark, "backtest_fraud_model") + "/scored")


def retrain_with_stream_labels(
    spark: SparkSession, data_dir: str, model_path: str | None = None, retrained_path: str | None = None
) -> DataFrame:
    """Train a forest on history and newly labelled topic records, and compare it with the current model.

    Both score the new records that trained neither.  Records with the same
    payload count once.  The new model is saved apart from the current one.
    """
    current = saved_model(spark, data_dir, model_path)
    old = Tr.labelled_rows(read_table(spark, data_dir, "txn_history"))
    new = Tr.labelled_rows(decoded_records(read_table(spark, data_dir, "txn_messages"))).distinct()
    path = run_dir(spark, "retrain_with_stream_labels")
    new.withColumn("tests", Tr.row_draw(10) >= 7).write.parquet(f"{path}/new_rows")
    new = spark.read.parquet(f"{path}/new_rows")
    tested = new.where("tests")

    retrained = Tr.fit_forest(old.union(new.where("not tests").drop("tests")))
    if retrained is None:
        raise ValueError("training rows hold a single class; a fraud model needs both")
    Mo.save_model(retrained, retrained_path or default_model_path(spark, data_dir) + "_retrained")
    sizes = new.agg(F.count("*"), F.count_if("tests"), F.count_if(F.col("tests") & (F.col("Class") == 1))).first()
    areas = [
        found.auc if (found := exact_auc(Mo.score(model, tested, keep=["Class"]), "fraud_probability", "Class").first()) else None
        for model in (current, retrained)
    ]
    better = None not in areas and areas[1] > areas[0]
    return spark.createDataFrame(
        [(old.count(), *sizes, *areas, better)],
        "old_rows bigint, new_rows bigint, test_rows bigint, test_fraud bigint, current_auc double, retrained_auc double, replace boolean",
    )
