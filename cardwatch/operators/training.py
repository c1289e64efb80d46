"""Training data from several sources, and ways to test a forest on rows it hasn't seen."""

from __future__ import annotations

from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.auc import exact_auc
from cardwatch.functions.features import finite_features
from cardwatch.operators import model as Mo
from cardwatch.schema import FEATURES, TRANSACTION_FIELDS

FITS_AT_ONCE = 4
"""Forests trained side by side; a single fit leaves many cores idle between its short jobs."""


def labelled_rows(df: DataFrame) -> DataFrame:
    """The rows a forest can learn from, as 31 doubles: Class 0 or 1 and every feature finite."""
    typed = df.select(*(F.col(c).try_cast("double").alias(c) for c in TRANSACTION_FIELDS))
    return typed.where(F.col("Class").isin(0.0, 1.0) & finite_features())


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct transaction of all sources, with ``<name>_rows``, how often each source has it.

    Rows are equal if all 31 fields are; null equals null and NaN equals NaN.
    Copies are counted before the shuffle, so a row repeated very often costs no more than others.
    """
    tagged = [labelled_rows(df).withColumn("_source", F.lit(name)) for name, df in sources.items()]
    counts = [F.count_if(F.col("_source") == name).alias(f"{name}_rows") for name in sources]
    merged = reduce(DataFrame.union, tagged).groupBy(*TRANSACTION_FIELDS).agg(*counts)
    return merged.withColumn("Class", F.col("Class").cast("int"))


def row_draw(parts: int, seed: int = 1) -> Column:
    """A random number from 0 to ``parts`` - 1 for each row; rows equal in all 31 fields have the same."""
    return F.pmod(F.xxhash64(*TRANSACTION_FIELDS, F.lit(seed)), F.lit(parts))


def fit_forest(rows: DataFrame, **forest) -> PipelineModel | None:
    """A forest trained on all ``rows``; None if they lack a class."""
    if rows.select("Class").distinct().count() < 2:
        return None
    return Mo.build_pipeline(FEATURES, **forest).fit(rows)


def side_by_side(spark: SparkSession, tasks: list, at_once: int = FITS_AT_ONCE) -> list:
    """Results of some functions that each run Spark jobs, ``at_once`` at a time."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda task: task()), tasks)


def cross_validate(rows: DataFrame, candidates: list[dict], path: str, folds: int = 3) -> list[float | None]:
    """Mean AUC of each candidate's forest over ``folds``, in the order of ``candidates``.

    Rows equal in all fields share a fold, so none is tested on a copy of what
    trained it.  A fold doesn't count if it or the rest lacks a class; None if no
    fold counts.  The scored rows are kept at ``path``.
    """
    dealt = rows.withColumn("fold", row_draw(folds)).persist()

    def test(number: int, fold: int) -> bool:
        model = fit_forest(dealt.where(F.col("fold") != fold), **candidates[number])
        if model:
            Mo.score(model, dealt.where(F.col("fold") == fold), keep=["Class"]).write.parquet(f"{path}/candidate={number}/fold={fold}")
        return model is not None

    try:
        tasks = [partial(test, number, fold) for number in range(len(candidates)) for fold in range(folds)]
        if not any(side_by_side(rows.sparkSession, tasks)):
            return [None] * len(candidates)
    finally:
        dealt.unpersist()
    areas = exact_auc(rows.sparkSession.read.parquet(path), "fraud_probability", "Class", by=["candidate", "fold"])
    means = {r.candidate: r.auc for r in areas.groupBy("candidate").agg(F.avg("auc").alias("auc")).collect()}
    return [means.get(number) for number in range(len(candidates))]


def backtest(rows: DataFrame, cuts: list[float], path: str) -> DataFrame:
    """Train on all rows before each cut and test on those from there to the next cut.

    One row per cut: sizes, the exact AUC, and how many test rows with a fraud
    probability above one half are fraud (``caught``) or not (``false_alarms``).  The
    scored rows are kept at ``path``.
    """
    rows = rows.persist()
    time = F.col("Time")

    def test(cut: float, end: float) -> tuple:
        train, tested = rows.where(time < cut), rows.where((time >= cut) & (time < end))
        sizes = train.count(), *tested.agg(F.count("*"), F.count_if(F.col("Class") == 1)).first()
        model = fit_forest(train)
        if model is None:
            return cut, *sizes, None, None, None
        Mo.score(model, tested, keep=["Class"]).write.parquet(f"{path}/cut={cut}")
        found = Mo.evaluate(rows.sparkSession.read.parquet(f"{path}/cut={cut}")).first()
        return cut, *sizes, found.auc, found.tp, found.fp

    try:
        results = side_by_side(rows.sparkSession, [partial(test, cut, end) for cut, end in zip(cuts, [*cuts[1:], float("inf")])])
    finally:
        rows.unpersist()
    schema = "cut double, train_rows bigint, test_rows bigint, test_fraud bigint, auc double, caught bigint, false_alarms bigint"
    return rows.sparkSession.createDataFrame(results, schema)
