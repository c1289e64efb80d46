"""Every stage of the corpus pipeline on odd, empty and clashing tables, and the whole of it."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm import words
from corpus_pipeline import STAGES

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def docs(odd):
    # Names that stages might use inside, and a row without an id.
    odd = odd.withColumn("n_chars", F.char_length("text").cast("long")).drop("size")
    named = odd.selectExpr("*", "1 as _found", "2 as pieces", "3 as _id", "4 as doc", "5 as id", "6 as same")
    return named.union(named.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))


# The rows that each stage keeps of the odd table.
KEPT = {
    "language": [None, 4, 4, 5, 6, 7],
    "line dedup": [None, 4, 4, 5, 6, 7, 8],
    "near duplicates": [None, 1, 2, 3, 4, 6, 7, 8],
}


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_copes_with_odd_tables(spark, docs, name, stage):
    before = spark.conf.get(BATCH)
    try:
        out = stage(spark, docs, "")
        rows = out.collect()
        assert stage(spark, docs.limit(0), "").collect() == []
    finally:
        spark.conf.set(BATCH, before)
    ids = sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    if name == "encoding":
        assert len(rows) == docs.count() and all(r.n_tokens == len(r.ids) for r in rows)
        return
    assert out.columns == docs.columns and all((r._found, r.pieces, r.doc) == (1, 2, 4) for r in rows)
    if name == "mixing":
        assert set(ids) <= {None, 4, 5, 6, 7, 8} and len(ids) <= 3 * docs.count()
    else:
        assert ids == KEPT[name]


def test_language_of_a_text_is_found_once(spark, docs, capsys):
    before = spark.conf.get(BATCH)
    try:
        corpus_pipeline.keep_known_languages(spark, docs, "").explain()
    finally:
        spark.conf.set(BATCH, before)
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_pipeline_ends_in_tokens(spark, root):
    before = spark.conf.get(BATCH)
    out = corpus_pipeline.run(spark, os.path.join(root, "sf0.01"))
    sizes = out.agg(F.count("*").alias("rows"), F.sum("n_tokens").alias("tokens"), F.countDistinct("doc_id").alias("ids")).first()
    assert sizes.ids > 500 and sizes.tokens > 100 * sizes.rows
    assert spark.conf.get(BATCH) == before


def test_workers_drop_helpers_of_earlier_stages(monkeypatch):
    made = []
    make = lambda: made.append(1) or len(made)
    monkeypatch.setattr(words, "_stage", lambda: 1)
    text = pa.array(["a text"])
    assert words.kept_helper("k", make) == words.kept_helper("k", make) == 1
    words.text_bytes(text)
    assert words.kept_helper("k", make) == 1
    monkeypatch.setattr(words, "_stage", lambda: 2)
    words.text_bytes(text)
    assert words.kept_helper("k", make) == 2
