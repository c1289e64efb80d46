"""The fraud model: a feature assembler and a random forest in one pipeline.

Features are the ``V``-prefixed columns in table order.  Training uses
rows with a label and finite features; scoring uses rows whose features
are non-null and not NaN (the assembler skips the others, infinities
pass).  ``fraud_probability`` is the forest's probability of class 1 and
``prediction`` is 1.0 only when it is above 0.5, so a tie predicts 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.auc import exact_auc
from cardwatch.functions.bands import DECISION_THRESHOLD
from cardwatch.functions.features import feature_columns, finite_features, usable_features
from cardwatch.operators.history import train_test_split

# Forest settings: 20 trees of depth 5, Spark's other defaults, a fixed seed.
FOREST_PARAMS = {"numTrees": 20, "maxDepth": 5, "seed": 1}


@dataclass
class FittedModel:
    """A trained pipeline with the rows it was trained and tested on."""

    model: PipelineModel
    train: DataFrame
    test: DataFrame
    features: list[str]
    train_rows: int = 0
    test_rows: int = 0
    split: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached split.  Use ``train`` and ``test`` before: a split computed anew can differ."""
        if self.split is not None:
            self.split.unpersist()


def build_pipeline(features: list[str], label: str = "Class", **forest) -> Pipeline:
    """Assembler (skipping rows with a null or NaN feature) followed by the forest."""
    params = {**FOREST_PARAMS, **forest}
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", **params)
    return Pipeline(stages=[assembler, rf])


def training_rows(df: DataFrame, features: list[str], label: str = "Class") -> DataFrame:
    """Rows a forest can learn from: a label and every feature finite."""
    return df.where(F.col(label).isNotNull() & finite_features(features))


def fit_model(history: DataFrame, label: str = "Class", prefix: str = "V", weights=(0.7, 0.3), seed: int = 1, **forest) -> FittedModel:
    """Split all rows 70/30 with ``seed``, leave the unusable ones out of both sides, and fit the forest.

    The split is cached for the passes that follow (sizes, fit, test
    scoring); the sizes and the class check come from one aggregate.
    One-class input is rejected: the forest would give a one-element
    probability vector and no fraud probability.
    """
    features = feature_columns(history, prefix)
    split = training_rows(train_test_split(history, weights, seed), features, label).persist()
    is_train = F.col("is_train")
    stats = split.agg(
        F.count_if(is_train).alias("train"),
        F.count_if(~is_train).alias("test"),
        F.min(F.when(is_train, F.col(label))).alias("lo"),
        F.max(F.when(is_train, F.col(label))).alias("hi"),
    ).first()
    if stats["lo"] is None or stats["lo"] == stats["hi"]:
        split.unpersist()
        raise ValueError("training rows hold a single class; a fraud model needs both")
    train = split.where(is_train).drop("is_train")
    test = split.where(~is_train).drop("is_train")
    model = build_pipeline(features, label, **forest).fit(train)
    return FittedModel(model, train, test, features, int(stats["train"]), int(stats["test"]), split)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the pipeline, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows with usable features: ``fraud_probability`` and ``prediction`` added.

    The model's JVM transformers run inside the plan; the probability
    vector is read with ``get`` so a malformed vector gives null instead of
    failing the job.
    """
    features = model.stages[0].getInputCols()
    keep = list(df.columns) if keep is None else list(keep)
    scored = model.transform(df.where(usable_features(features)))
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select(
        *keep,
        p.alias("fraud_probability"),
        (p > F.lit(DECISION_THRESHOLD)).cast("double").alias("prediction"),
    )


def fit_calibration(scored: DataFrame, label: str = "Class") -> IsotonicRegressionModel | None:
    """How often each fraud probability was right: the non-decreasing function that fits ``scored`` best.

    None without a labelled row.  Rows of equal probability are counted together first.
    """
    rows = scored.where(F.col(label).isin(0, 1)).groupBy("fraud_probability")
    points = rows.agg(F.avg(F.col(label).cast("double")).alias("label"), F.count("*").cast("double").alias("weight")).persist()
    try:
        if points.isEmpty():
            return None
        return IsotonicRegression(featuresCol="fraud_probability", labelCol="label", weightCol="weight").fit(points)
    finally:
        points.unpersist()


def calibrated(scored: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``calibrated_probability``; null without a calibration."""
    if calibration is None:
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    return calibration.setFeaturesCol("fraud_probability").setPredictionCol("calibrated_probability").transform(scored)


def feature_effects(model: PipelineModel, rows: DataFrame, typical: dict[str, float], key: list[str]) -> DataFrame:
    """How much each feature of scored ``rows`` raised their fraud probability.

    The effect is what the probability falls by when only that feature is changed to
    its ``typical`` value.  One row per row and feature: the columns of ``rows`` but the
    features, then rank (1 for the largest effect), feature, value, typical_value and effect.
    """
    features = model.stages[0].getInputCols()
    place = F.col("_place")
    kept = [c for c in rows.columns if c not in features]
    changed = rows.select(
        *(F.col(c).alias(f"_{c}") for c in kept),
        F.array(*features).alias("_values"),
        *features,
        F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))).alias("_place"),
    )
    changed = changed.withColumns({c: F.when(place == i, F.lit(typical[c])).otherwise(F.col(c)) for i, c in enumerate(features)})
    scored = score(model, changed, keep=[*(f"_{c}" for c in kept), "_values", "_place"])
    effect = F.col("_fraud_probability") - F.col("fraud_probability")
    order = Window.partitionBy(*(f"_{c}" for c in key)).orderBy(effect.desc(), place)
    at = lambda values: F.get(F.array(*map(F.lit, values)), place)
    return scored.select(
        *(F.col(f"_{c}").alias(c) for c in kept),
        F.row_number().over(order).alias("rank"),
        at(features).alias("feature"),
        F.get("_values", place).alias("value"),
        at([typical[c] for c in features]).alias("typical_value"),
        effect.alias("effect"),
    )


def evaluate(scored: DataFrame, label: str = "Class") -> DataFrame:
    """One row: rows, positives, exact AUC of ``fraud_probability`` and the confusion counts.

    The scored rows are cached while the AUC and the counts are computed,
    then the one-row result is returned as a small DataFrame.
    """
    y = F.col(label).cast("double")
    labelled = scored.where(y.isin(0.0, 1.0)).select(F.col(label), "fraud_probability", "prediction").persist()
    try:
        auc = exact_auc(labelled, "fraud_probability", label).first()
        pred = F.col("prediction") == 1.0
        conf = labelled.agg(
            F.count_if(pred & (y == 1.0)).alias("tp"),
            F.count_if(pred & (y == 0.0)).alias("fp"),
            F.count_if(~pred & (y == 1.0)).alias("fn"),
            F.count_if(~pred & (y == 0.0)).alias("tn"),
        ).first()
    finally:
        labelled.unpersist()
    rows = conf["tp"] + conf["fp"] + conf["fn"] + conf["tn"]
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(rows, conf["tp"] + conf["fn"], auc["auc"] if auc else None, conf["tp"], conf["fp"], conf["fn"], conf["tn"])],
        "rows bigint, positives bigint, auc double, tp bigint, fp bigint, fn bigint, tn bigint",
    )
