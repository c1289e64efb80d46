"""The quality model on held-out rows, its figures one by one, and odd tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardwatch.llm import jobs
from cardwatch.llm.quality import FIGURES, figures, fit, score_quality
from tests.llm.conftest import ODD


def test_held_out_labels_are_found(spark, root):
    data = f"{root}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = jobs.document_quality(spark, data).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert len(rows) > 700 and rows.score.between(0, 1).all()
    assert (good[:, None] > bad).mean() > 0.97 and (rows.predicted == rows.quality).mean() > 0.95


def test_figures_of_plain_texts():
    texts = ["One two, TWO two\n9 two!", None, " \n", "# # # #", "é a"]
    rows = {name: column for name, column in zip(FIGURES, figures(pa.array(texts)).T)}
    assert not figures(pa.array(texts))[1:3].any()
    near = lambda name, i, value: np.isclose(rows[name][i], value)
    # 19 characters without blanks but with the line feed, 15 of them letters.
    assert near("capitals", 0, 4 / 15) and near("digits", 0, 1 / 19) and near("marks", 0, 2 / 19) and near("word_length", 0, 19 / 6)
    assert near("distinct_words", 0, 5 / 6) and near("doubled_words", 0, 1 / 6)
    assert near("symbols", 3, 1) and near("doubled_words", 3, 3 / 4) and near("distinct_runs", 3, 1 / 2)
    assert near("beyond_ascii", 4, 1 / 2)


def test_pairs_of_figures_matter():
    # Label 1 where exactly one of two figures is high: no single figure tells.
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 3)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    assert (0, 1) in model.pairs


def test_odd_tables(spark, odd, empty):
    labels = spark.createDataFrame([(4, 1), (4, 1), (5, 0), (7, None), (8, 2), (99, 1), (None, 1)], "doc_id long, quality int")
    docs = odd.withColumn("learn", F.when(F.col("doc_id") < 8, True))
    out = score_quality(docs, labels).collect()
    assert len(out) == len(ODD) and all(0 <= r.score <= 1 for r in out)
    unlabelled = score_quality(docs, labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}
    assert score_quality(empty.withColumn("learn", F.lit(True)), labels).collect() == []
