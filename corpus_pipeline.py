"""From raw documents to training tokens: language, boilerplate, near copies, mixture, piece ids.

Each stage takes (spark, docs, data_dir) and returns what it keeps; the result
is written before the next stage reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.boilerplate import without_boilerplate
from cardwatch.llm.languages import fit_languages, language_of
from cardwatch.llm.mixing import mixed_documents
from cardwatch.llm.near_duplicates import near_duplicate_groups
from cardwatch.llm.pieces import encode_pieces, load_vocabulary
from cardwatch.llm.tables import documents, written
from cardwatch.session import with_settings

# Whole texts are long rows; the default of 10,000 a batch takes much memory on both sides.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def _small_batches(spark: SparkSession) -> None:
    # A stage runs when its result is written, so the setting must outlast the stage's function.
    for key, value in SMALL_BATCHES.items():
        spark.conf.set(key, value)


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    # n_chars follows the text, which a stage may have changed.
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set every document's language by its text; documents far from every known language go.

    Null texts and texts without a letter have no language, so they go too.
    """
    _small_batches(spark)
    model = fit_languages(docs)
    # One struct holds the columns, so none of their names can clash.
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_of(F.col("text"), model).alias("found")).where("found.accepted")
    return found.select(F.col("doc").withField("lang", F.col("found.language")).alias("doc")).select("doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that a tenth of a source's documents share; documents left without text go."""
    return _measured(without_boilerplate(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; of rows that repeat a doc_id, one stays too.

    Null and blank texts are copies of nothing and stay, as do rows without a doc_id.
    """
    _small_batches(spark)
    kept = near_duplicate_groups(docs, percent=80).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each source its share of the words; a document that is taken twice comes as two rows.

    Documents stay whole.  Null and blank texts have no words to give, so they go.
    """
    return _measured(mixed_documents(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text: doc_id, source, n_tokens and ids; null and empty texts have none."""
    _small_batches(spark)
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = docs.select("doc_id", "source", encode_pieces(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = documents(spark, data_dir)
    with with_settings(spark, SMALL_BATCHES):
        for _, stage in STAGES:
            docs = written(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
