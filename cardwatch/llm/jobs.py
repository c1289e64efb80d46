"""One runnable job per text operator: each reads its whole table and returns one digest row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.boilerplate import without_boilerplate
from cardwatch.llm.exact_duplicates import exact_duplicates
from cardwatch.llm.language_model import score_texts
from cardwatch.llm.languages import fit_languages, language_of
from cardwatch.llm.mixing import mix_sources
from cardwatch.llm.near_duplicates import near_duplicate_groups
from cardwatch.llm.personal_data import personal_data
from cardwatch.llm.pieces import decode_pieces, encode_pieces, load_vocabulary
from cardwatch.llm.quality import score_quality
from cardwatch.llm.ranked_search import build_index, search
from cardwatch.llm.tables import documents
from cardwatch.llm.token_files import token_file_index, write_token_files
from cardwatch.llm.vector_search import top_k
from cardwatch.session import run_dir
from cardwatch.sources.tables import read_table

GOOD = 0.3
"""Quality score from which a document counts as good."""


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """True for the rows that no model may learn from: one part of a split by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % of their five-word shingles, directly or through others."""
    return near_duplicate_groups(documents(spark, data_dir), percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, learning from the three quarters not held out."""
    docs = documents(spark, data_dir).withColumn("held_out", held_out("doc_id", 4, 2))
    model = fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out",
        F.col("found.language").alias("lang_pred"), F.col("found.similarity").alias("score"), F.col("found.accepted").alias("accepted"),
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in ASCII white space, and name the one that stays."""
    return exact_duplicates(spark, f"{data_dir}/documents.parquet").withColumnRenamed("digest", "text_sha256")


def document_line_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the lines that a tenth of a source's documents share out of every document."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    lines_left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return without_boilerplate(docs).withColumn("n_kept", lines_left)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources with weights 1, 2, 3 in turn, none beyond three times its own size."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners, by inner product, of every twentieth embedding among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every whole text into SentencePiece ids, and decode them again to see that nothing is lost."""
    vocabulary = load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = documents(spark, data_dir).select("doc_id", "text", encode_pieces(F.col("text"), vocabulary).alias("ids"))
    same = decode_pieces(F.col("ids"), vocabulary) == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return ids.select("doc_id", F.size("ids").alias("n_tokens"), "ids", same.alias("round_trip"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers, URLs and account numbers in every whole text."""
    found = documents(spark, data_dir).select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to compact files and list what the files hold."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_dir(spark, "token_files")
    write_token_files(documents(spark, data_dir), path, tokenizer, end_id=2)
    return token_file_index(spark, path)


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every whole text with a language model of the four fifths that aren't held out."""
    docs = documents(spark, data_dir).withColumn("learn", ~held_out("doc_id", 5, 1))
    return score_texts(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the weight of the words they share."""
    return search(build_index(documents(spark, data_dir)), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every whole text for quality, learning from the labels of the four fifths that aren't held out."""
    docs = documents(spark, data_dir).withColumn("learn", ~held_out("doc_id", 5, 0))
    scored = score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
